"""Tuning and backtesting: counts, saved models and reruns; exports of what the app serves."""

from __future__ import annotations

import json
import math

import pytest

from reelstats.operators import audit, recommend, tags
from reelstats.plans import jobs
from reelstats.session import scratch_path


def _rmse(rec, rows):
    errors = [(r.rating - r.prediction) ** 2 for r in recommend.predict(rec, rows).collect()]
    return math.sqrt(sum(errors) / len(errors))


def test_every_breaking_row_is_kept_with_its_rule(spark, odd_dir):
    target = scratch_path(spark, "audit")
    counts = {r.rule: r.n_bad for r in jobs.audit_dataset(spark, odd_dir, target).collect()}
    written = spark.read.parquet(target).collect()
    assert all(sum(r.rule == rule for r in written) == n for rule, n in counts.items()) and len(counts) == 9
    scales = [json.loads(r.row)["rating"] for r in written if r.rule == "rating_scale"]
    assert None in scales and all(s not in [x / 2 for x in range(1, 11)] for s in scales)
    names = [json.loads(r.row)["genres"] for r in written if r.rule == "genre_names"]
    assert all(n is None or set(n.split("|")) - set(audit.GENRES) for n in names)


def test_tags_that_look_alike_count_together(spark):
    # Made-up tags: case, spacing and accents written in several ways.
    written = ["Café  noir", "café noir ", " CAFÉ NOIR", "cafe noir", " 　", "", None, "\U0001f3ac", "\U0001f3ac"]
    df = spark.createDataFrame([(i % 2, i, t, 0) for i, t in enumerate(written)] * 2, "userId long, movieId long, tag string, timestamp long")
    assert {tuple(r) for r in tags.tag_usage(df).collect()} == {("café noir", 2, 3), ("cafe noir", 1, 1), ("\U0001f3ac", 2, 2)}
