"""The text operators applied to the whole tables of a data folder.

Each function takes (spark, data_dir) and returns one row for each document
(or conversation, or overlap) with counts and digests of what its operator made.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm import compression_quality, licenses, mixing, near_duplicates, quality_rules, repeats, sharding, token_counts
from reelstats.llm.expressions import text_bytes

SHARDS = 8
MAX_TOKENS = 1024
# Share of the training mix's words by language.
LANGUAGE_WEIGHTS = {"de": 0.15, "en": 0.55, "es": 0.15, "fr": 0.15}


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard among eight, its place there, and its shard if a ninth were added."""
    sized = documents(spark, data_dir).select(
        "doc_id",
        (text_bytes(F.col("text")) + 1).alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        sharding.rendezvous_shard(F.col("doc_id"), [1.0] * SHARDS).alias("shard"),
        sharding.rendezvous_shard(F.col("doc_id"), [1.0] * (SHARDS + 1)).alias("grown_shard"),
    )
    columns = ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"]
    return sharding.with_slots(sized).select(*columns)


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence statements found in every document."""
    return licenses.scan_licenses(documents(spark, data_dir).select("doc_id", "text"))


def quality_judgements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, distances to the language norms and the verdict for every document."""
    judged = quality_rules.judge_documents(documents(spark, data_dir).select("doc_id", "lang", "text"))
    return judged.drop("lang")


def near_duplicates_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near duplicates on two-word shingles."""
    return near_duplicates.near_duplicate_groups(documents(spark, data_dir), size=2)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token count with the tokenizer byte_bpe_50k.json of the folder TOKENIZER_DIR."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = token_counts.count_tokens(documents(spark, data_dir).select("doc_id", "text"), tokenizer)
    return counted.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)


def repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that occur earlier."""
    cut = repeats.remove_repeats(documents(spark, data_dir))
    return cut.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def held_out(key: str = "doc_id"):
    """A fifth of the keys, never used for fitting."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def fitted_quality_model(spark: SparkSession, data_dir: str, docs: DataFrame) -> compression_quality.CompressionModel:
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out())
    return compression_quality.fit_compression_model(docs, labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score, from labels of other documents than the held-out fifth."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    scored = compression_quality.score_quality(docs, fitted_quality_model(spark, data_dir, docs))
    return scored.select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def language_mix(docs: DataFrame) -> DataFrame:
    """Sampling rates that bring the documents' languages to ``LANGUAGE_WEIGHTS``, fitted on rows that name theirs."""
    model = mixing.fit_domain_model(docs.select("text", F.col("lang").alias("domain")), sorted(LANGUAGE_WEIGHTS))
    return mixing.mix_to_weights(docs, model, LANGUAGE_WEIGHTS)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language memberships, sampling rate and number of copies in the training mix."""
    return language_mix(documents(spark, data_dir).select("doc_id", "lang", "text"))
