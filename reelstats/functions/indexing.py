"""Exact row positions and dense ids without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned and sorted, checkpointed so that the
partitioning is fixed, and each row's position is its partition's offset
(from a per-partition count, one row per partition) plus its place inside the
partition. Only the partition counts reach the driver side of the plan, and
they are broadcast: their size is the number of partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.session import checkpoint_root


def with_position(
    df: DataFrame, order: list[Column], name: str = "position", start: int = 1
) -> DataFrame:
    """Add ``name``: the row's place (from ``start``) in the total order ``order``.

    ``order`` should be total (end it with a unique key) when ties matter;
    rows equal in every ordering column get consecutive positions in any order.
    The sorted rows are checkpointed to the session's checkpoint folder.
    """
    checkpoint_root(df.sparkSession)
    pinned = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = pinned.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_mono").alias("_first")
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", "_first", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")
    )
    return (
        pinned.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + (F.col("_mono") - F.col("_first")) + F.lit(start))
        .drop("_part", "_mono", "_first", "_offset")
    )


def dense_index(ids: DataFrame, id_col: str, name: str) -> DataFrame:
    """Map each distinct value of ``id_col`` to a dense integer 0..n-1 (in id order)."""
    distinct = ids.select(id_col).where(F.col(id_col).isNotNull()).distinct()
    return with_position(distinct, [F.col(id_col)], name=name, start=0).withColumn(
        name, F.col(name).cast("int")
    )


def with_running_total(df: DataFrame, order: list[Column], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows up to and including
    this one in the total order ``order``, computed like :func:`with_position`
    (per-partition sums and offsets; each window covers one partition)."""
    checkpoint_root(df.sparkSession)
    pinned = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sums = pinned.groupBy("_part").agg(F.sum(value).alias("_sum"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_part").orderBy("_mono").rowsBetween(Window.unboundedPreceding, 0)
    return (
        pinned.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + F.sum(value).over(within))
        .drop("_part", "_mono", "_offset")
    )
