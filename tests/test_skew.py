"""Results stay exact when one movie and one user each hold a third of all ratings."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from reelstats.operators import joins
from reelstats.plans import jobs
from reelstats.session import scratch_path
from reelstats.sources.raw import RAW_TABLES, read_raw
from tests.compare import assert_same_rows

ROWS = 90_000


@pytest.fixture(scope="module")
def skewed_dir(spark, small_dir):
    """Made-up tables: the small catalog and side tables, and generated ratings
    where movie 1 and user 1 each take a third of the rows; some rows are
    invalid (NaN, off-grid, out-of-range time) and some repeat."""
    path = scratch_path(spark, "skewed-tables")
    movie_ids = [r[0] for r in read_raw(spark, small_dir, "movie_catalog").select("movieId").distinct().collect()]
    movie_ids = sorted(movie_ids)
    n_movies = len(movie_ids)
    ids = F.array(*[F.lit(m) for m in movie_ids])
    i = F.col("id")
    slot = i % 3
    movie = F.when(slot == 0, F.lit(movie_ids[0])).otherwise(F.element_at(ids, (i % n_movies + 1).cast("int")))
    user = F.when(slot == 1, F.lit(1)).otherwise(i % 2000 + 2)
    stars = ((i * 7) % 10 + 1).cast("double") / 2
    rating = (
        F.when(i % 997 == 0, F.lit(float("nan")))
        .when(i % 991 == 0, F.lit(2.25))
        .otherwise(stars)
    )
    ts = F.when(i % 983 == 0, F.lit(0)).otherwise(F.lit(946684800) + (i * 104729) % 700_000_000)
    ratings = spark.range(ROWS).select(
        user.cast("bigint").alias("userId"),
        movie.cast("bigint").alias("movieId"),
        rating.alias("rating"),
        ts.cast("bigint").alias("timestamp"),
    )
    repeats = ratings.where((F.col("userId") == 1) & (F.col("timestamp") % 61 == 0))
    ratings.unionByName(repeats).write.parquet(os.path.join(path, "movie_ratings.parquet"))
    for name in RAW_TABLES:
        if name != "movie_ratings":
            read_raw(spark, small_dir, name).write.parquet(os.path.join(path, f"{name}.parquet"))
    return path


def test_hot_movie_holds_a_third(spark, skewed_dir):
    valid = jobs.Inputs(spark, skewed_dir).valid
    top = valid.groupBy("movie_id").count().orderBy(F.desc("count")).first()
    assert top["count"] >= valid.count() // 3 - 1000


def test_shuffle_join_beyond_the_broadcast_bound(spark, skewed_dir, monkeypatch):
    from reelstats.functions import sizing
    from reelstats.operators import joins as join_ops

    monkeypatch.setattr(join_ops, "DEFAULT_BROADCAST_ROWS", 0)
    monkeypatch.setattr(sizing, "DEFAULT_BROADCAST_ROWS", 0)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    adaptive = spark.conf.get("spark.sql.adaptive.autoBroadcastJoinThreshold", None)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        df = jobs.join_inner(spark, skewed_dir)
        assert_same_rows(df, skewed_dir, joins.JOIN_INNER_SQL)
        plan = spark.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
        assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        if adaptive is None:
            spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
        else:
            spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", adaptive)
