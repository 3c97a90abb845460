"""Mined hard negatives against a search over all pairs."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelstats.llm import hard_negatives
from tests.conftest import small_dir, spark

__all__ = ["small_dir", "spark"]

SCHEMA = "vec_id long, label int, embedding array<float>, score string, part string"


def usable(row) -> bool:
    return None not in (row[0], row[1], row[2]) and all(x is not None and math.isfinite(x) for x in row[2])


def expected(rows, every):
    rows = {r[0]: (r[1], np.floor(256 * np.array(r[2], dtype=np.float32).astype(float)).astype(int)) for r in rows if usable(r)}
    out = set()
    for anchor in (i for i in rows if i % every == 0):
        label, vector = rows[anchor]
        scored = sorted((-int(v @ vector), i) for i, (_, v) in rows.items() if i != anchor)
        for positive, i in [x for x in scored if rows[x[1]][0] == label][:5]:
            fits = [x for x in scored if rows[x[1]][0] != label and 50 * -positive <= 100 * -x[0] <= 95 * -positive]
            out |= {(anchor, i, rank, j, -positive, -s) for rank, (s, j) in enumerate(fits[:3], 1)}
    return out


def mined(spark, rows, every):
    df = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    return {tuple(r) for r in hard_negatives.mine_hard_negatives(df, F.col("vec_id") % every == 0).collect()}


@pytest.mark.parametrize("part_rows", [2048, 60])
def test_negatives_are_those_of_a_full_search(spark, monkeypatch, part_rows):
    """Vectors around a few directions, one of them repeated often, and rows that take no part."""
    monkeypatch.setattr(hard_negatives, "PART_ROWS", part_rows)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 8))
    vectors = centres[rng.integers(0, 6, 1500)] + rng.normal(scale=0.5, size=(1500, 8))
    vectors[::3] = vectors[0]
    rows = [(i, random.Random(i).randrange(3), [float(np.float32(x)) for x in v / 4]) for i, v in enumerate(vectors)]
    odd = [(2000, None, [1.0] * 8), (2005, 1, None), (2010, 1, [None] * 8), (2015, 1, [math.nan] * 8), (2020, 1, [math.inf] * 8), (2025, 2, [0.0] * 8), (None, 1, [1.0] * 8)]
    found = mined(spark, [*rows, *odd, rows[5]], 5)
    assert found == expected([*rows, *odd], 5) and len(found) > 1000


def test_tables_without_rows_or_anchors_give_nothing(spark):
    assert mined(spark, [], 5) == set()
    assert mined(spark, [(1, 1, [1.0]), (2, 1, [1.0])], 5) == set()


def test_vectors_too_long_for_exact_scores_are_refused(spark):
    with pytest.raises(Exception, match="too long for exact scores"):
        mined(spark, [(5, 1, [1e9]), (6, 1, [1e9])], 5)
