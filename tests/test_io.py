"""Round trips through CSV, document collections and the exports."""

from __future__ import annotations

import glob
import os

import pytest
from reelstats.session import scratch_path
from reelstats.sources import csv, documents
from reelstats.sources.raw import RATINGS_SCHEMA, read_raw
from tests.compare import assert_same_rows


def test_csv_keeps_quotes_commas_spaces_and_nulls(spark):
    # Invented titles, made up for this test.
    rows = [
        (1, '"Birch", Thé (1999)', "Drama"),
        (2, "Cedar (2001) ", None),
        (3, "  two  spaces ", ""),
        (4, "line\nbreak (2000)", "A|B"),
    ]
    df = spark.createDataFrame(rows, "movieId bigint, title string, genres string")
    path = scratch_path(spark, "csv-edge")
    csv.write_csv(df, path)
    back = csv.read_csv_typed(spark, path, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_json_documents_are_written_compressed(spark):
    rows = spark.range(20_000).selectExpr("id AS userId", "id % 7 AS movieId", "4.5D AS rating", "id AS timestamp")
    location = scratch_path(spark, "compressed-documents")
    documents.load_documents(rows, location, mode="overwrite")
    size = spark.read.format("binaryFile").load(location).selectExpr("sum(length)").head()[0]
    assert size < 20 * 20_000
    back = documents.read_documents(spark, location, RATINGS_SCHEMA)
    assert sorted(back.collect()) == sorted(rows.collect())


def test_filtered_document_read_pushes_the_rating_filter(spark, odd_dir):
    location = scratch_path(spark, "docs")
    documents.load_documents(read_raw(spark, odd_dir, "movie_ratings"), location, mode="overwrite")
    df = documents.read_ratings_above(spark, location, RATINGS_SCHEMA, 4.0)
    assert_same_rows(df, odd_dir, documents.RATINGS_ABOVE_4_DOCUMENTS_SQL)
    plan = spark.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert "GreaterThan(rating,4.0)" in plan
