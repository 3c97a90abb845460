"""Reruns leave one copy; saved models are replaced only when asked."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelstats import fs
from reelstats.operators import recommend
from reelstats.plans import jobs, modeling
from reelstats.session import scratch_path
from reelstats.sources.raw import RAW_SCHEMAS, read_raw


def test_ingest_rerun_leaves_one_copy(spark, odd_dir):
    raw = read_raw(spark, odd_dir, "movie_ratings")
    root = scratch_path(spark, "ingest-rerun")
    jobs.write_ratings_tables(raw, root)
    first = spark.read.parquet(f"{root}/ratings").count(), spark.read.parquet(f"{root}/rating_rejects").count()
    jobs.write_ratings_tables(raw, root)
    second = spark.read.parquet(f"{root}/ratings").count(), spark.read.parquet(f"{root}/rating_rejects").count()
    assert first == second
    assert sum(first) == raw.count()


def test_saved_model_is_replaced_only_when_asked(spark, small_dir):
    rec = modeling.shared_recommender(spark, small_dir)
    path = scratch_path(spark, "model-overwrite")
    recommend.save_recommender(rec, path)
    with pytest.raises(Exception):
        recommend.save_recommender(rec, path)
    recommend.save_recommender(rec, path, overwrite=True)
    loaded = recommend.load_recommender(spark, path)
    original = sorted((r.id, tuple(r.features)) for r in rec.model.itemFactors.collect())
    assert sorted((r.id, tuple(r.features)) for r in loaded.model.itemFactors.collect()) == original


def test_replaced_model_does_not_keep_the_old_id_index(spark, small_dir):
    rec = modeling.shared_recommender(spark, small_dir)
    path = scratch_path(spark, "model-index")
    index = spark.range(3).select("id", F.col("id").cast("int").alias("idx"))
    recommend.save_recommender(recommend.Recommender(rec.model, index, index), path)
    assert recommend.load_recommender(spark, path).user_index.count() == 3
    recommend.save_recommender(recommend.Recommender(rec.model, None, None), path, overwrite=True)
    loaded = recommend.load_recommender(spark, path)
    assert loaded.user_index is None and loaded.item_index is None


def test_table_shape_counts_columns_outside_the_declared_schema(spark, odd_dir):
    root = scratch_path(spark, "table-shape")
    for name in RAW_SCHEMAS:
        table = read_raw(spark, odd_dir, name)
        (table.withColumn("extra", F.lit(1)) if name == "movie_links" else table).write.parquet(f"{root}/{name}.parquet")
    shapes = {r["table_name"]: r["column_names"] for r in jobs.table_shape(spark, root).collect()}
    assert shapes["movie_links"][-1] == "extra" and "extra" not in shapes["movie_tags"]
