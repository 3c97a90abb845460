"""Properties that hold for any input, on generated rating tables."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelstats.operators import clean, stats, training
from reelstats.sources.raw import CATALOG_SCHEMA, RATINGS_SCHEMA

# Generated rows mix valid values with nulls, NaN, off-grid ratings and
# out-of-range times.
_rating = st.one_of(
    st.sampled_from([0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]),
    st.sampled_from([None, math.nan, 0.0, 2.25, 5.5]),
)
_time = st.one_of(st.integers(788918400, 1709251199), st.sampled_from([None, 0, 1709251200, 1709251200000]))
_row = st.tuples(st.integers(1, 30), st.one_of(st.integers(1, 12), st.none()), _rating, _time)
_rows = st.lists(_row, min_size=0, max_size=60)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _ratings(spark, rows):
    return spark.createDataFrame(rows, RATINGS_SCHEMA)


def _catalog(spark):
    # A small made-up catalog with a repeated id and messy genres.
    rows = [(m, f"Title {m} ({1990 + m})", "Drama| Comedy" if m % 2 else "Action||Drama") for m in range(1, 10)]
    rows.append((3, "Title 3 (1993)", "Horror"))
    return spark.createDataFrame(rows, CATALOG_SCHEMA)


@SETTINGS
@given(rows=_rows)
def test_valid_plus_rejected_equals_input_and_histogram_sums(spark, rows):
    raw = _ratings(spark, rows)
    valid = clean.valid_ratings(raw)
    n_valid = valid.count()
    assert n_valid + clean.rating_rejects(raw).count() == len(rows)
    total = stats.rating_histogram(valid).agg(F.sum("n_ratings")).first()[0] or 0
    assert total == n_valid


@SETTINGS
@given(rows=_rows)
def test_genre_shares_sum_to_100(spark, rows):
    valid = clean.valid_ratings(_ratings(spark, rows))
    movies = clean.canonical_movies(_catalog(spark))
    shares = stats.genre_share(stats.genre_counts(valid, movies)).collect()
    if shares:
        assert abs(sum(r.share_pct for r in shares) - 100.0) < 1e-9
        assert len(shares) <= 10


@SETTINGS
@given(rows=_rows, parts=st.integers(1, 7))
def test_split_is_disjoint_complete_and_partition_free(spark, rows, parts):
    valid = clean.valid_ratings(_ratings(spark, rows)).select("user_id", "movie_id", "rating")
    a = training.train_test_split(valid).collect()
    b = training.train_test_split(valid.repartition(parts)).collect()
    assert sorted(a) == sorted(b)
    assert len(a) == valid.count()
    sides = {}
    for r in a:
        sides.setdefault((r.user_id, r.movie_id), set()).add(r.split)
    assert all(len(s) == 1 for s in sides.values())


@SETTINGS
@given(rows=_rows, parts=st.integers(1, 7))
def test_means_do_not_depend_on_partitioning(spark, rows, parts):
    valid = clean.valid_ratings(_ratings(spark, rows))
    a = sorted(stats.movie_avg_rating(valid).collect())
    b = sorted(stats.movie_avg_rating(valid.repartition(parts)).collect())
    assert a == b
