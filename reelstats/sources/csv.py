"""Headed CSV in the layout of the original rating files.

Fields holding the separator, quotes or line breaks are enclosed in double
quotes with inner quotes doubled (``escape='"'``; Spark's default backslash
escape would let a quoted comma spill into the next column). Leading and
trailing white space is kept on write, because a trailing space in a title
changes its year. A null is written as an empty field and an empty string as
``""``, so both survive the round trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
# On read, only an unquoted empty field is null: the null marker is set to a
# NUL character (which text fields never hold) so that a quoted empty field
# stays an empty string.
READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "nullValue": "\u0000",
}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.write.mode(mode).options(**WRITE_OPTIONS).csv(path)


def read_csv_typed(spark: SparkSession, path: str, schema: StructType, multi_line: bool = True) -> DataFrame:
    """Read with a declared schema; malformed rows fail the read rather than
    turning silently into nulls. ``multi_line`` allows quoted line breaks."""
    return (
        spark.read.schema(schema)
        .options(**READ_OPTIONS)
        .option("multiLine", str(multi_line).lower())
        .option("mode", "FAILFAST")
        .csv(path)
    )


def read_csv_raw(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read with the header only: every column is text, named by the header."""
    return (
        spark.read.options(**READ_OPTIONS)
        .option("inferSchema", "false")
        .option("multiLine", str(multi_line).lower())
        .csv(path)
    )


CATALOG_ROUND_TRIP_SQL = "SELECT movieId, title, genres FROM movie_catalog"
CATALOG_AS_TEXT_SQL = (
    "SELECT CAST(movieId AS VARCHAR) AS movieId, title, genres FROM movie_catalog"
)
