"""Profiling of the raw tables: shape, repeated rows and missing values.

Each table is profiled in one aggregation pass; the per-table results are
unioned into one small DataFrame.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from reelstats.functions.times import truncate_to_day


def table_shape(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count, column count and column names of each table."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"),
            F.col("n_rows"),
            F.lit(len(df.columns)).alias("n_columns"),
            F.array(*[F.lit(c) for c in df.columns]).alias("column_names"),
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def duplicate_rows(df: DataFrame, name: str) -> DataFrame:
    """Rows minus distinct rows over all columns (null equals null, NaN equals NaN)."""
    return (
        df.groupBy(*df.columns)
        .agg(F.count(F.lit(1)).alias("_copies"))
        .agg(F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).cast("bigint").alias("n_duplicate_rows"))
        .select(F.lit(name).alias("table_name"), "n_duplicate_rows")
    )


def duplicate_row_count(tables: dict[str, DataFrame]) -> DataFrame:
    """Repeated rows per table, plus ``movie_ratings_by_day``: the ratings with
    their time cut to the UTC day, as the profiling notebook compares them."""
    parts = [duplicate_rows(df, name) for name, df in tables.items()]
    if "movie_ratings" in tables:
        by_day = tables["movie_ratings"].withColumn("timestamp", truncate_to_day(F.col("timestamp")))
        parts.append(duplicate_rows(by_day, "movie_ratings_by_day"))
    return reduce(DataFrame.unionByName, parts)


def null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Missing values per column: null, or NaN for floating-point columns."""
    parts = []
    for name, df in tables.items():
        counts = []
        for field in df.schema.fields:
            c = F.col(field.name)
            missing = c.isNull()
            if isinstance(field.dataType, (DoubleType, FloatType)):
                missing = missing | F.isnan(c)
            counts.append(F.count_if(missing).alias(field.name))
        wide = df.agg(*counts)
        stacked = wide.unpivot([], df.columns, "column_name", "n_missing")
        parts.append(
            stacked.select(
                F.lit(name).alias("table_name"), "column_name", F.col("n_missing").cast("bigint")
            )
        )
    return reduce(DataFrame.unionByName, parts)


def _count_sql(name: str) -> str:
    return f"SELECT '{name}' AS table_name, count(*) AS n_rows FROM {name}"


TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    _count_sql(n)
    for n in ["movie_ratings", "movie_catalog", "movie_links", "movie_tags", "rating_updates", "app_requests"]
)


def _dup_sql(name: str, source: str, columns: str) -> str:
    return (
        f"SELECT '{name}' AS table_name, CAST(coalesce(sum(c - 1), 0) AS BIGINT) AS n_duplicate_rows "
        f"FROM (SELECT count(*) AS c FROM {source} GROUP BY {columns})"
    )


DUPLICATE_ROW_COUNT_SQL = "\nUNION ALL\n".join(
    [
        _dup_sql("movie_ratings", "movie_ratings", "userId, movieId, rating, timestamp"),
        _dup_sql("movie_catalog", "movie_catalog", "movieId, title, genres"),
        _dup_sql("movie_links", "movie_links", "movieId, imdbId, tmdbId"),
        _dup_sql("movie_tags", "movie_tags", "userId, movieId, tag, timestamp"),
        _dup_sql("rating_updates", "rating_updates", "userId, movieId, rating, timestamp, arrivedAt, batchId"),
        _dup_sql("app_requests", "app_requests", "requestId, requestedAt, method, path, formField, formValue"),
        _dup_sql(
            "movie_ratings_by_day",
            "(SELECT userId, movieId, rating, timestamp - (timestamp % 86400 + 86400) % 86400 AS t FROM movie_ratings)",
            "userId, movieId, rating, t",
        ),
    ]
)


def _null_sql(name: str, columns: list[str], floats: set[str]) -> str:
    parts = []
    for c in columns:
        cond = f"{c} IS NULL" + (f" OR isnan({c})" if c in floats else "")
        parts.append(
            f"SELECT '{name}' AS table_name, '{c}' AS column_name, "
            f"CAST(count(*) FILTER (WHERE {cond}) AS BIGINT) AS n_missing FROM {name}"
        )
    return "\nUNION ALL\n".join(parts)


NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    [
        _null_sql("movie_ratings", ["userId", "movieId", "rating", "timestamp"], {"rating"}),
        _null_sql("movie_catalog", ["movieId", "title", "genres"], set()),
        _null_sql("movie_links", ["movieId", "imdbId", "tmdbId"], set()),
        _null_sql("movie_tags", ["userId", "movieId", "tag", "timestamp"], set()),
        _null_sql(
            "rating_updates",
            ["userId", "movieId", "rating", "timestamp", "arrivedAt", "batchId"],
            {"rating"},
        ),
        _null_sql(
            "app_requests",
            ["requestId", "requestedAt", "method", "path", "formField", "formValue"],
            set(),
        ),
    ]
)


def _shape_sql(name: str, columns: list[str]) -> str:
    listed = ", ".join(f"'{c}'" for c in columns)
    return (
        f"SELECT '{name}' AS table_name, count(*) AS n_rows, CAST({len(columns)} AS INTEGER) AS n_columns, "
        f"[{listed}] AS column_names FROM {name}"
    )


TABLE_SHAPE_SQL = "\nUNION ALL\n".join(
    [
        _shape_sql("movie_ratings", ["userId", "movieId", "rating", "timestamp"]),
        _shape_sql("movie_catalog", ["movieId", "title", "genres"]),
        _shape_sql("movie_links", ["movieId", "imdbId", "tmdbId"]),
        _shape_sql("movie_tags", ["userId", "movieId", "tag", "timestamp"]),
        _shape_sql("rating_updates", ["userId", "movieId", "rating", "timestamp", "arrivedAt", "batchId"]),
        _shape_sql("app_requests", ["requestId", "requestedAt", "method", "path", "formField", "formValue"]),
    ]
)
