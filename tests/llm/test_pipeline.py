"""The steps from raw documents to training shards on small tables with odd rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reelstats.session import scratch_path
from tests.conftest import small_dir, spark

__all__ = ["small_dir", "spark"]

# Made up: names that the steps or their operators use for columns of their own.
CLASHING = ["source", "n_chars", "rate", "copies", "n_words", "membership", "quality", "_score", "_text", "whole_text", "Score", "label", "copy", "kept"]
GOOD, BAD = "the quiet river carries small boats past green fields in early summer", "buy $$$ now click >>> win 999 free free free"


def sentence(made: random.Random, words: str, n: int = 60) -> str:
    return " ".join(made.choice(words.split()) + str(made.randrange(50) if words == BAD else "") for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark):
    """Documents with labels and benchmark items; one document quotes an item, one is a near copy."""
    made = random.Random(2)
    texts = [sentence(made, BAD if i % 4 == 0 else GOOD) for i in range(80)]
    texts += [texts[1] + " again", "a quoted item: " + (item := sentence(made, GOOD, 40)), None, "", "x"]
    rows = [(i, t, "en", *[f"{name} {i}" for name in CLASHING]) for i, t in enumerate(texts)]
    rows += [rows[2], (None, texts[3], None, *[None] * len(CLASHING))]
    path = scratch_path(spark, "pipeline-test")
    spark.createDataFrame(rows, ", ".join(["doc_id long", "text string", "lang string", *[f"`{c}` string" for c in CLASHING]])).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 != 0), None) for i in range(80)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_other_columns_pass_through_and_empty_tables_stay_empty(spark, folder, name, stage):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = stage(spark, docs, folder)
    assert kept.columns == docs.columns + ["shard"] * (name == "sharding")
    given = {tuple(r) for r in docs.collect()}
    rows = [tuple(r)[: len(docs.columns)] for r in kept.collect()]
    assert rows and set(rows) <= given
    assert stage(spark, docs.where("false"), folder).isEmpty()


def test_each_step_takes_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    ids = lambda name: {r.doc_id for r in stages[name](spark, docs, folder).select("doc_id").collect()}
    good = ids("quality_classifier")
    assert len(good & {i for i in range(80) if i % 4}) >= 58 and len(good & set(range(0, 80, 4))) <= 10
    assert set(range(85)) - ids("near_duplicates") == {80}
    assert set(range(85)) - ids("benchmark_decontamination") == {81}
    assert stages["sharding"](spark, docs, folder).where(~F.col("shard").between(0, 7)).isEmpty()


def test_the_whole_run_keeps_clean_documents(spark, folder):
    found = {r.doc_id for r in corpus_pipeline.run(spark, folder).select("doc_id").collect()}
    assert not found & {80, 81} and len(found & {i for i in range(80) if i % 4}) >= 57
