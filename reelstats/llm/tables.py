"""Intermediate results as written tables, and joins with a side of checked size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.session import scratch_path

# A side with at most this many values (about 100 MB) is broadcast.
BROADCAST_VALUES = 6_000_000


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared scratch folder and read again.

    Lost executors then cost nothing done before, and the plans built on the
    result start afresh, which matters in loops.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, values: Column | None = None) -> DataFrame:
    """``df``, marked for broadcast if its counted values are few; else it is shuffled.

    ``values`` is the number of values in a row, by default one.
    """
    total = df.agg(F.sum(values if values is not None else F.lit(1))).head()[0] or 0
    return F.broadcast(df) if total <= BROADCAST_VALUES else df
