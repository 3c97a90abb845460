"""Exact quantiles of many groups, however many rows one of them has."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Values that share all but their last bits are counted together first.
LOW_BITS = 20


def exact_quantiles(df: DataFrame, keys: list[str], value: str, fractions: dict[str, int]) -> DataFrame:
    """Per group of ``keys`` a column for each of ``fractions`` (in percent): the value at
    position ``ceil(percent * n / 100)`` in ascending order. ``value`` and the keys are
    never null, and ``value`` is a whole number.

    Rows are counted by the leading bits of their value, which tells for each
    quantile the range that holds it. Only the rows in those ranges are then
    counted by value, so a window never sees more than 2^20 counts, and no group
    meets in one task.
    """
    split = df.withColumn("_range", F.shiftright(F.col(value), LOW_BITS))
    ranges = split.groupBy(*keys, "_range").agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy(*keys).orderBy("_range")) - F.col("_n")
    total = F.sum("_n").over(Window.partitionBy(*keys))
    place = lambda percent: F.expr(f"({percent} * _total + 99) div 100")
    targets = F.array(*[F.struct(F.lit(name).alias("name"), (place(percent) - F.col("_before")).alias("place")) for name, percent in fractions.items()])
    wanted = (
        ranges.withColumn("_before", before)
        .withColumn("_total", total)
        .select(*keys, "_range", "_n", F.explode(targets).alias("_target"))
        .where((F.col("_target.place") > 0) & (F.col("_target.place") <= F.col("_n")))
        .select(*keys, "_range", "_target")
    )
    counted = (
        split.join(wanted.select(*keys, "_range").distinct(), [*keys, "_range"], "left_semi").groupBy(*keys, "_range", value).agg(F.count("*").alias("_n"))
    )
    upto = F.sum("_n").over(Window.partitionBy(*keys, "_range").orderBy(value))
    hits = (
        counted.withColumn("_upto", upto)
        .join(wanted, [*keys, "_range"])
        .where((F.col("_target.place") <= F.col("_upto")) & (F.col("_target.place") > F.col("_upto") - F.col("_n")))
    )
    return hits.groupBy(*keys).agg(*[F.max(F.when(F.col("_target.name") == name, F.col(value))).alias(name) for name in fractions])
