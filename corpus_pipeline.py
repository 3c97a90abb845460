"""From raw documents to training shards: filter, deduplicate, decontaminate, mix, shard.

``STAGES`` lists the steps in order. Each takes (spark, docs, data_dir) and
returns the documents it keeps, with the columns of ``documents``; the last adds
the shard. ``run`` applies them all, writing each step's result to the shared
scratch folder, so that a lost executor costs no more than the step at hand.

For all steps: a null text is an empty one, equal rows get the same decision, an
empty table stays empty, and any further columns pass through unchanged,
whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm import compression_quality, decontaminate, near_duplicates, queries, sharding
from reelstats.session import scratch_path

MIN_QUALITY = 0.3
READ = ("doc_id", "text", "lang")


def set_apart(docs: DataFrame) -> DataFrame:
    """The documents with numbered names for the columns that no step reads, so that none meets a step's own columns."""
    return docs.toDF(*[c if c in READ else f"passed_{i}" for i, c in enumerate(docs.columns)])


def named_like(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """Rows of ``set_apart(docs)`` under the columns of ``docs`` again, without any others."""
    return kept.select(*[F.col(own).alias(name) for own, name in zip(set_apart(docs).columns, docs.columns, strict=True)])


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose compression-based quality score is at least 0.3.

    The score learns from labelled documents; labels of unknown ones are ignored.
    """
    model = queries.fitted_quality_model(spark, data_dir, docs.select("doc_id", "text"))
    scored = compression_quality.score_quality(set_apart(docs), model, name="quality")
    return named_like(docs, scored.where(F.col("quality") >= MIN_QUALITY))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles, the one with the smallest doc_id.

    Documents without words are no duplicates. Those without a doc_id all stay,
    and so do rows that repeat the doc_id that is kept.
    """
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_quotes(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that quote no benchmark item, not even with words replaced; those without a doc_id stay."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated as often as the target shares of the languages ask for.

    A document's language is estimated from its text; ``lang`` only teaches that.
    Documents without words keep their single copy.
    """
    rated = queries.language_mix(set_apart(docs).withColumn("whole_text", F.col("text")))
    times = F.explode(F.sequence(F.lit(1), F.col("copies")))
    return named_like(docs, rated.where("copies > 0").withColumn("copy", times).withColumnRenamed("whole_text", "text"))


def deal_to_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with their shard, which depends on doc_id alone; a column of that name is replaced."""
    return docs.withColumn("shard", sharding.rendezvous_shard(F.col("doc_id"), [1.0] * queries.SHARDS))


STAGES = [
    ("quality_classifier", keep_good_text),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_quotes),
    ("source_mixing", mix_languages),
    ("sharding", deal_to_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    path = scratch_path(spark, "corpus")
    docs = queries.documents(spark, data_dir)
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs
