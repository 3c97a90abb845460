"""Releases and refreshed serving tables: their rows, reruns and stopped runs."""

from __future__ import annotations

import hashlib
from pathlib import Path
from urllib.parse import urlparse

import pytest
from reelstats.operators import release
from reelstats.plans.inputs import Inputs
from reelstats.plans.release import release_dataset
from reelstats.session import scratch_path
from reelstats.sources import csv
from reelstats.sources.raw import RATINGS_SCHEMA
from reelstats.sql_text import VALID_RATINGS_CTE, with_ctes
from tests.compare import assert_same_rows, duckdb_rows


def _sql(body):
    return with_ctes(VALID_RATINGS_CTE, release.RELEASED_RATINGS_UNDER_OLD_IDS, body=body)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_a_release_holds_the_active_users_under_new_ids(spark, request, which):
    data_dir = request.getfixturevalue(which)
    target = scratch_path(spark, "release_test")
    rows = release_dataset(spark, data_dir, target)
    assert rows.schema == RATINGS_SCHEMA
    ids = spark.read.parquet(f"{target}/private/user_ids")
    new_ids = [r.new_id for r in ids.orderBy("user_id").collect()]
    assert sorted(new_ids) == list(range(1, len(new_ids) + 1))
    assert len(new_ids) < 3 or new_ids not in (sorted(new_ids), sorted(new_ids, reverse=True))

    old = lambda df: df.withColumnRenamed("userId", "new_id").join(ids, "new_id")
    assert_same_rows(old(rows).select("user_id", "movieId", "rating", "timestamp"), data_dir, _sql('SELECT user_id, movie_id AS "movieId", rating, timestamp FROM released'))
    public = f"{target}/public"
    tags = csv.read_csv_typed(spark, f"{public}/tags", Inputs(spark, data_dir).raw("movie_tags").schema)
    assert_same_rows(old(tags).select("user_id", "movieId", "tag", "timestamp"), data_dir, _sql('SELECT user_id, movie_id AS "movieId", tag, timestamp FROM released_tags'))
    named = {r[0] for r in duckdb_rows(data_dir, _sql("SELECT movie_id FROM named"))[1]}
    movies = csv.read_csv_typed(spark, f"{public}/movies", "movieId bigint, title string, genres string")
    titles = {r.movie_id: (r.title, r.genres) for r in Inputs(spark, data_dir).movies.collect()}
    assert {r.movieId: (r.title, r.genres) for r in movies.collect()} == {m: titles[m] for m in named}
    links = csv.read_csv_typed(spark, f"{public}/links", "movieId bigint, imdbId string, tmdbId bigint")
    assert_same_rows(links, data_dir, _sql("SELECT movieId, imdbId, tmdbId FROM movie_links WHERE movieId IN (SELECT movie_id FROM named)"))

    folder = Path(urlparse(public).path)
    files = sorted(folder.glob("ratings/*.csv"))
    pairs = [tuple(map(int, line.split(",")[:2])) for f in files for line in f.read_text().splitlines()[1:]]
    assert pairs == sorted(set(pairs))
    checksums = dict(reversed(r.value.split("  ")) for r in spark.read.text(f"{public}/checksums").collect())
    assert checksums == {str(f.relative_to(folder)): hashlib.sha256(f.read_bytes()).hexdigest() for f in folder.glob("*/*.csv")}

    first = {tuple(r) for r in rows.collect()}
    again = release_dataset(spark, data_dir, target)
    assert again.count() == len(first) and {tuple(r) for r in again.collect()} == first
