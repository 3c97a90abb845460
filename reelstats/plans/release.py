"""Writing a release of the dataset: headed CSV files in order, with checksums, and the user ids kept apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators import release
from reelstats.plans.inputs import Inputs
from reelstats.session import scratch_path
from reelstats.sources.csv import WRITE_OPTIONS, read_csv_typed
from reelstats.sources.raw import RATINGS_SCHEMA

# Keeps every file small enough to be read whole for its checksum.
ROWS_PER_FILE = 1_000_000


def write_in_order(table: DataFrame, path: str, *order: str) -> None:
    """Headed CSV files whose names follow the order of their rows."""
    ordered = table.repartitionByRange(*order).sortWithinPartitions(*order, *[c for c in table.columns if c not in order])
    ordered.write.mode("overwrite").options(**WRITE_OPTIONS).option("maxRecordsPerFile", ROWS_PER_FILE).csv(path)


def write_checksums(spark: SparkSession, root: str, tables: list[str]) -> None:
    """One line for each file of the tables, as ``sha256sum --check`` reads them from the folder ``root``."""
    files = spark.read.format("binaryFile").load([f"{root}/{name}/*.csv" for name in tables])
    name = F.regexp_extract("path", "[^/]+/[^/]+$", 0)
    lines = files.select(F.concat(F.sha2("content", 256), F.lit("  "), name).alias("line"))
    lines.repartition(1).write.mode("overwrite").text(f"{root}/checksums")


def release_dataset(
    spark: SparkSession, data_dir: str, target: str | None = None, secret: str | None = None, min_movies: int = release.MIN_MOVIES
) -> DataFrame:
    """Write the release to ``<target>/public`` and the old and new user ids to ``<target>/private``; return its ratings.

    A rerun replaces the files. New ids depend on ``secret``; by default it follows
    from the raw ratings, so that the same data get the same ids. Without a
    ``target``, each run writes to a new scratch folder.
    """
    t = Inputs(spark, data_dir)
    root = target or scratch_path(spark, "release")
    public, private = f"{root}/public", f"{root}/private"
    raw = t.raw("movie_ratings")
    release.active_ratings(raw, t.movies, min_movies).write.mode("overwrite").parquet(f"{private}/ratings")
    ratings = spark.read.parquet(f"{private}/ratings")
    release.new_user_ids(ratings, secret or release.secret_of(raw)).write.mode("overwrite").parquet(f"{private}/user_ids")
    tables = release.release_tables(ratings, spark.read.parquet(f"{private}/user_ids"), t.raw("movie_tags"), t.movies, t.raw("movie_links"))
    write_in_order(tables.ratings, f"{public}/ratings", "userId", "movieId")
    write_in_order(tables.tags, f"{public}/tags", "userId", "movieId")
    write_in_order(tables.movies, f"{public}/movies", "movieId")
    write_in_order(tables.links, f"{public}/links", "movieId")
    write_checksums(spark, public, ["ratings", "tags", "movies", "links"])
    return read_csv_typed(spark, f"{public}/ratings", RATINGS_SCHEMA, multi_line=False)
