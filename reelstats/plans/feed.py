"""Applying the hourly rating feed to the current ratings table.

The current table lives in versioned folders ``<root>/v=<batch>``: version
``b`` holds the base ratings merged with every feed batch up to ``b``
(``v=-1`` is the base alone). A version counts only once Spark has committed
it (its ``_SUCCESS`` marker). A run starts from the newest committed version,
applies the pending batches in batch order in groups of ``batches_per_commit``
and commits one new version per group; invalid feed rows go to
``<root>/rejects`` partitioned by batch. A stop at any point leaves a
committed version to resume from, and since merging is idempotent a replayed
batch changes nothing.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats import fs
from reelstats.operators import updates
from reelstats.plans.inputs import Inputs
from reelstats.session import scratch_path

_VERSION = re.compile(r"^v=(-?\d+)$")


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    out = []
    for name in fs.list_names(spark, root):
        m = _VERSION.match(name)
        if m and fs.exists(spark, f"{root}/{name}/_SUCCESS"):
            out.append(int(m.group(1)))
    return sorted(out)


def latest_version(spark: SparkSession, root: str) -> DataFrame | None:
    versions = committed_versions(spark, root)
    return spark.read.parquet(f"{root}/v={versions[-1]}") if versions else None


def apply_feed(
    spark: SparkSession,
    root: str,
    raw_ratings: DataFrame,
    raw_updates: DataFrame,
    batches_per_commit: int | None = None,
    stop_after_commits: int | None = None,
) -> DataFrame:
    """Bring the current table under ``root`` up to date with ``raw_updates``.

    ``stop_after_commits`` ends the run early (as a stop would); calling again
    resumes at the first batch not applied.
    """
    versions = committed_versions(spark, root)
    if not versions:
        base = updates.merge_versions(updates.base_versions(raw_ratings))
        base.write.mode("overwrite").parquet(f"{root}/v=-1")
        versions = [-1]
    applied = versions[-1]
    pending_ids = sorted(
        r[0]
        for r in raw_updates.where(F.col("batchId") > F.lit(applied))
        .select("batchId")
        .distinct()
        .collect()
    )
    group = batches_per_commit or max(len(pending_ids), 1)
    commits = 0
    for start in range(0, len(pending_ids), group):
        ids = pending_ids[start : start + group]
        chunk = raw_updates.where(F.col("batchId").isin(ids))
        current = spark.read.parquet(f"{root}/v={applied}")
        merged = updates.merge_versions(current, updates.update_versions(chunk))
        # Rejects first: once the version exists, its batches count as applied.
        (
            updates.update_rejects(chunk)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batchId")
            .parquet(f"{root}/rejects")
        )
        merged.write.mode("overwrite").parquet(f"{root}/v={ids[-1]}")
        applied = ids[-1]
        commits += 1
        if stop_after_commits is not None and commits >= stop_after_commits:
            break
    return spark.read.parquet(f"{root}/v={applied}")


def upsert_rating_updates(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Merge every feed batch into the current table; return it canonical.

    A run with the ``target`` folder of an earlier one applies only the batches
    that are not in it yet. Without one, each run starts anew in scratch space.
    """
    t = Inputs(spark, data_dir)
    root = target or scratch_path(spark, "current_ratings")
    table = apply_feed(spark, root, t.raw("movie_ratings"), t.raw("rating_updates"))
    return updates.current_ratings(table)


def update_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return updates.update_rejects(Inputs(spark, data_dir).raw("rating_updates"))


def dedupe_latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return updates.dedupe_latest_ratings(Inputs(spark, data_dir).valid)
