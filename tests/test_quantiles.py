"""Exact quantiles and automatic bins against plain Python."""

from __future__ import annotations

import math
import random
from fractions import Fraction

import pytest

from reelstats.functions import quantiles
from reelstats.operators import stats


@pytest.mark.parametrize("low_bits", [20, 3])
def test_quantiles_are_the_values_at_their_places(spark, monkeypatch, low_bits):
    """With few low bits, every group spreads over many ranges."""
    monkeypatch.setattr(quantiles, "LOW_BITS", low_bits)
    made = random.Random(4)
    groups = {g: sorted(made.choice([7, made.randrange(100), made.randrange(10**7)]) for _ in range(n)) for g, n in enumerate([1, 2, 19, 20, 21, 500])}
    df = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "g int, v long")
    found = {r.g: (r.median, r.p95) for r in quantiles.exact_quantiles(df, ["g"], "v", {"median": 50, "p95": 95}).collect()}
    assert found == {g: (v[(len(v) + 1) // 2 - 1], v[(95 * len(v) + 99) // 100 - 1]) for g, v in groups.items()}


def _bins(values: list[int]) -> int:
    """The rules in exact fractions; a cube root is compared through its cube."""
    n, spread = len(values), max(values) - min(values)

    def at(place: Fraction) -> Fraction:
        whole = math.floor(place)
        return values[whole] + (place - whole) * (values[min(whole + 1, n - 1)] - values[whole])

    inner = at(Fraction(3 * (n - 1), 4)) - at(Fraction(n - 1, 4))
    by_count = next(b for b in range(1, 99) if 2 ** (b - 1) >= n)
    return by_count if not inner else max(by_count, next(b for b in range(1, 10**6) if (2 * inner * b) ** 3 >= spread**3 * n))


def test_automatic_bins_follow_both_rules():
    made = random.Random(8)
    for _ in range(300):
        values = sorted(min(50, max(5, round(made.gauss(made.randrange(10, 45), made.choice([1, 5, 12]))))) for _ in range(made.choice([2, 3, 8, 9, 64, 65, 1000])))
        if values[0] != values[-1]:
            assert stats.automatic_bins({v: values.count(v) for v in values}) == _bins(values)


def test_histogram_picks_its_bins_and_holds_every_movie(spark):
    means = [1.0, 1.5, 2.0, 2.0, 2.0, 3.0, 4.5, 5.0]
    valid = spark.createDataFrame([(i, m) for i, m in enumerate(means)], "movie_id int, rating double")
    rows = stats.movie_mean_histogram(valid, "auto").orderBy("bin").collect()
    assert [r.bin for r in rows] == list(range(1, _bins([int(10 * m) for m in means]) + 1))
    assert rows[0].lower_edge == 1.0 and rows[-1].upper_edge == 5.0 and sum(r.n_movies for r in rows) == len(means)
    assert [tuple(r) for r in stats.movie_mean_histogram(valid.where("movie_id = 0"), "auto").collect()] == [(1, 1.0, 1.0, 1)]
    assert stats.movie_mean_histogram(valid.where("false"), "auto").isEmpty()
