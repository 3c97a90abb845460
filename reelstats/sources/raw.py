"""The raw tables of the rating service, read with declared schemas.

Column names keep the source's camelCase; nothing is cleaned here. A declared
schema means no inference pass and a fixed, checked shape for the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

RATINGS_SCHEMA = StructType(
    [
        StructField("userId", LongType()),
        StructField("movieId", LongType()),
        StructField("rating", DoubleType()),
        StructField("timestamp", LongType()),
    ]
)
CATALOG_SCHEMA = StructType(
    [
        StructField("movieId", LongType()),
        StructField("title", StringType()),
        StructField("genres", StringType()),
    ]
)
LINKS_SCHEMA = StructType(
    [
        StructField("movieId", LongType()),
        StructField("imdbId", StringType()),
        StructField("tmdbId", LongType()),
    ]
)
TAGS_SCHEMA = StructType(
    [
        StructField("userId", LongType()),
        StructField("movieId", LongType()),
        StructField("tag", StringType()),
        StructField("timestamp", LongType()),
    ]
)
UPDATES_SCHEMA = StructType(
    [
        StructField("userId", LongType()),
        StructField("movieId", LongType()),
        StructField("rating", DoubleType()),
        StructField("timestamp", LongType()),
        StructField("arrivedAt", TimestampType()),
        StructField("batchId", LongType()),
    ]
)
REQUESTS_SCHEMA = StructType(
    [
        StructField("requestId", LongType()),
        StructField("requestedAt", TimestampType()),
        StructField("method", StringType()),
        StructField("path", StringType()),
        StructField("formField", StringType()),
        StructField("formValue", StringType()),
    ]
)

RAW_SCHEMAS: dict[str, StructType] = {
    "movie_ratings": RATINGS_SCHEMA,
    "movie_catalog": CATALOG_SCHEMA,
    "movie_links": LINKS_SCHEMA,
    "movie_tags": TAGS_SCHEMA,
    "rating_updates": UPDATES_SCHEMA,
    "app_requests": REQUESTS_SCHEMA,
}

RAW_TABLES = list(RAW_SCHEMAS)

RESPONSES_SCHEMA = StructType([StructField("requestId", LongType()), StructField("answeredAt", TimestampType())])
# The web app's answers are read like the other tables, but are not part of the dataset's profile.
TABLE_SCHEMAS = RAW_SCHEMAS | {"app_responses": RESPONSES_SCHEMA}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw table from ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))
