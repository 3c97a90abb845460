"""Spelling variants against a comparison of all words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from reelstats.llm import spelling
from tests.conftest import small_dir, spark

__all__ = ["small_dir", "spark"]


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(texts):
    runs = (w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = Counter("".join(c.lower() if c.isascii() else c for c in w) for w in runs)
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in words if one_edit_apart(v, w)] for w in words}
    best = {w: min(near[w], key=lambda v: (-words[v], v), default=None) for w in words}
    form = {w: v if v and words[v] >= 5 * words[w] else None for w, v in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, n, len(near[w]), form[w], words.get(form[w]), root(w)) for w, n in words.items()}


def grouped(spark, texts):
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, n long, word string")
    return {tuple(r) for r in spelling.group_variants(docs).collect()}


@pytest.mark.parametrize("letters", [400_000, 300])
def test_words_forms_and_roots_match_a_full_comparison(spark, monkeypatch, letters):
    """With few letters an index, the words that start or end alike are split over several."""
    monkeypatch.setattr(spelling, "INDEX_LETTERS", letters)
    made = random.Random(3)
    stems = ["".join(made.choice("abÉé") for _ in range(made.randint(6, 9))) for _ in range(150)]
    chain = ["marine"] * 5 + ["marines"] * 25 + ["mariners"] * 2 + ["Mariness"] * 130 + ["marinesse"] * 700
    words = [w for k, w in enumerate(stems) for _ in range(5 + k % 40)] + chain + ["rare-spelling", "x" * 3000, "y"] * 5
    made.shuffle(words)
    texts = [" ".join(words[i : i + 50]) for i in range(0, len(words), 50)] + [None, "", "12 34", texts_twice := "commonly twice-told", texts_twice]
    found = grouped(spark, texts)
    assert found == expected(texts)
    assert {r[0]: r[5] for r in found}["marine"] == "marinesse"


def test_texts_without_words_give_nothing(spark):
    assert grouped(spark, [None, "", "one two"]) == set()
    assert grouped(spark, []) == set()
