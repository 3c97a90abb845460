"""Approximate distinct counts stay within their stated error."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from reelstats.plans import jobs
from tests.conftest import data_root


def _check(estimates: dict, exact: dict) -> None:
    assert estimates.keys() == exact.keys()
    for key, n in exact.items():
        est = estimates[key]
        if n < 100:
            assert est == n, (key, est, n)
        else:
            assert abs(est - n) <= 0.05 * n, (key, est, n)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_distinct_raters_by_movie(spark, scale):
    data_dir = os.path.join(data_root(), scale)
    est = {r.movie_id: r.n_users_approx for r in jobs.approx_distinct_raters_by_movie(spark, data_dir).collect()}
    valid = jobs.Inputs(spark, data_dir).valid
    exact = {r.movie_id: r.n for r in valid.groupBy("movie_id").agg(F.countDistinct("user_id").alias("n")).collect()}
    _check(est, exact)


def test_active_users_per_year(spark, odd_dir):
    est = {r.year: (r.n_users_approx, r.n_ratings) for r in jobs.approx_active_users_per_year(spark, odd_dir).collect()}
    valid = jobs.Inputs(spark, odd_dir).valid
    exact = {
        r.year: (r.n, r.c)
        for r in valid.groupBy(F.year("rated_at").alias("year"))
        .agg(F.countDistinct("user_id").alias("n"), F.count("*").alias("c"))
        .collect()
    }
    assert {k: v[1] for k, v in est.items()} == {k: v[1] for k, v in exact.items()}
    _check({k: v[0] for k, v in est.items()}, {k: v[0] for k, v in exact.items()})
