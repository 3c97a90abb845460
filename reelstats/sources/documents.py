"""Document collections: bulk load and filtered reads.

The store is a Spark data source named by ``fmt`` with caller-supplied
options (a document-database connector in production; JSON files work the
same way). Reads use a declared schema, never sampling, and the store's own
identifier field is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

STORE_ID_FIELD = "_id"

# JSON repeats its field names in every document, so files are compressed. A compressed
# file is read by one task, which bounds its rows.
JSON_FILE_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": "2000000"}


def load_documents(
    df: DataFrame, location: str, mode: str, fmt: str = "json", options: dict[str, str] | None = None
) -> None:
    """One document per row. ``mode`` has no default: 'overwrite' makes a rerun
    leave one copy, 'append' adds another copy per load. JSON files are compressed
    unless ``options`` say otherwise."""
    if mode not in ("overwrite", "append"):
        raise ValueError("mode must be 'overwrite' or 'append'")
    file_options = JSON_FILE_OPTIONS if fmt == "json" else {}
    df.write.mode(mode).format(fmt).options(**(file_options | (options or {}))).save(location)


def read_documents(
    spark: SparkSession, location: str, schema: StructType, fmt: str = "json", options: dict[str, str] | None = None
) -> DataFrame:
    df = spark.read.schema(schema).format(fmt).options(**(options or {})).load(location)
    return df.drop(STORE_ID_FIELD) if STORE_ID_FIELD in df.columns else df


def read_ratings_above(
    spark: SparkSession,
    location: str,
    schema: StructType,
    threshold: float = 4.0,
    fmt: str = "json",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Documents whose rating is a number strictly above ``threshold``.

    The comparison is handed to the source as a pushed filter, so the store
    skips non-matching documents while reading; NaN (which Spark orders above
    every number) is excluded explicitly.
    """
    docs = read_documents(spark, location, schema, fmt, options)
    return docs.where((F.col("rating") > F.lit(float(threshold))) & ~F.isnan("rating"))


RATINGS_COLLECTION_SQL = "SELECT userId, movieId, rating, timestamp FROM movie_ratings"
RATINGS_ABOVE_4_DOCUMENTS_SQL = (
    "SELECT userId, movieId, rating, timestamp FROM movie_ratings WHERE rating > 4 AND NOT isnan(rating)"
)
