"""Deal records to weighted shards by rendezvous hashing.

Every shard draws a score for a record from a hash of the record's key and the
shard's number; the highest score wins. The choice needs no table and no
shuffle, and adding a shard moves only the records that the new shard wins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.session import checkpoint_root


def rendezvous_shard(key: Column | Sequence[Column], weights: Sequence[float]) -> Column:
    """Shard number (0 to ``len(weights) - 1``) of the record with this key.

    A shard's expected share of the keys is its weight over the sum of weights;
    a weight of 0 empties the shard. Equal keys share a shard; a null key
    counts as one key. The key's type is part of the hash: keep it stable.
    """
    if not weights or min(weights) < 0 or max(weights) <= 0:
        raise ValueError("weights must hold a positive number and no negative one")
    columns = [key] if isinstance(key, Column) else list(key)
    draws = []
    for shard, weight in enumerate(weights):
        bits = F.shiftrightunsigned(F.xxhash64(F.lit(shard), *columns), 11)
        uniform = (bits.cast("double") + 0.5) * F.lit(2.0**-53)
        draws.append(F.struct((F.lit(float(weight)) / -F.ln(uniform)).alias("score"), F.lit(shard).alias("shard")))
    return F.array_max(F.array(*draws))["shard"]


def with_slots(df: DataFrame, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0 without gaps, in no promised order.

    The rows stay where they are: each task numbers its own rows per shard, and
    per-task counts give the offsets, so a shard of any size is never gathered.
    The rows are checkpointed to keep the numbering stable when a task is run
    again, so pass only the columns needed. A column named ``slot`` is replaced.
    """
    checkpoint_root(df.sparkSession)
    pinned = (
        df.drop(slot)
        .sortWithinPartitions(shard)
        .withColumn("_task", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint()
    )
    before = Window.partitionBy(shard).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        pinned.groupBy("_task", shard)
        .agg(F.count(F.lit(1)).alias("_rows"), F.min("_row").alias("_first"))
        .select("_task", shard, (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    )
    return (
        pinned.join(offsets, ["_task", shard])
        .withColumn(slot, F.col("_row") + F.col("_shift"))
        .select(*[c for c in pinned.columns if not c.startswith("_")], slot)
    )
