"""Time conversions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_to_utc(seconds: Column) -> Column:
    """Epoch seconds to a TIMESTAMP_NTZ holding the UTC wall-clock time."""
    return F.timestamp_add(
        "SECOND", seconds, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    )


def utc_to_epoch(wall_clock: Column) -> Column:
    """Inverse of :func:`epoch_to_utc` for TIMESTAMP_NTZ values."""
    return F.timestamp_diff(
        "SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), wall_clock
    )


def day_month_year(wall_clock: Column) -> Column:
    """Date written dd-mm-yyyy, zero padded (29-02-2024)."""
    return F.date_format(wall_clock, "dd-MM-yyyy")


def one_calendar_year_before(wall_clock: Column) -> Column:
    """The same wall-clock time one calendar year earlier (29 February -> 28 February)."""
    return wall_clock - F.expr("INTERVAL 1 YEAR")


def truncate_to_day(seconds: Column) -> Column:
    """Epoch seconds cut to the start of their UTC day; null stays null."""
    return seconds - F.pmod(seconds, F.lit(86400))
