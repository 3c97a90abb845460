"""The quality of recommended lists against plain Python over the same split."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from reelstats.operators import ranking_quality, recommend
from reelstats.plans import modeling
from reelstats.session import scratch_path


def _expected(split, ranking_for, k):
    train, test = [r for r in split if r.split == "train"], [r for r in split if r.split == "test"]
    seen = defaultdict(set)
    for r in train:
        seen[r.user_id].add(r.movie_id)
    trained = {r.movie_id for r in train}
    liked = defaultdict(set)
    for r in test:
        if r.rating > 4 and r.movie_id in trained and r.user_id in seen:
            liked[r.user_id].add(r.movie_id)
    lists = {u: [m for m in ranking_for(u) if m not in seen[u]][:k] for u in liked}
    shares = [len(liked[u] & set(lists[u])) / len(liked[u]) for u in liked]
    n = len(liked)
    return n, sum(s > 0 for s in shares) / n, sum(shares) / n, len({m for listed in lists.values() for m in listed})


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_both_models_match_plain_python(spark, request, which):
    data_dir = request.getfixturevalue(which)
    target = scratch_path(spark, "lists")
    got = {r.model: tuple(r)[1:] for r in modeling.evaluate_recommendations(spark, data_dir, target=target).collect()}
    split = modeling.prepared_split(spark, data_dir).collect()
    counts = Counter(r.movie_id for r in split if r.split == "train")
    popular = sorted(counts, key=lambda m: (-counts[m], m))
    assert got["most_rated"] == pytest.approx(_expected(split, lambda u: popular, 10))

    rec = modeling.shared_recommender(spark, data_dir)
    users, movies = ({r.id: r.features for r in side.collect()} for side in (recommend.user_factors(rec), recommend.movie_factors(rec)))
    score = lambda u, m: sum(a * b for a, b in zip(users[u], movies[m]))
    lists = defaultdict(list)
    for r in spark.read.parquet(target).where("model = 'als'").orderBy("rank").collect():
        lists[r.user_id].append(r.movie_id)
    seen = {(r.user_id, r.movie_id) for r in split if r.split == "train"}
    for user in sorted(lists)[:20]:
        open_scores = sorted((score(user, m) for m in movies if (user, m) not in seen), reverse=True)[:10]
        assert not any((user, m) in seen for m in lists[user])
        assert [score(user, m) for m in lists[user]] == pytest.approx(open_scores, rel=1e-4, abs=1e-5)
    assert got["als"] == pytest.approx(_expected(split, lambda u: lists[u], 10))


def test_without_liked_movies_shares_are_null(spark):
    lists = spark.createDataFrame([], "model string, user_id bigint, rank int, movie_id bigint, liked boolean")
    liked = spark.createDataFrame([], "user_id bigint, movie_id bigint")
    assert {tuple(r) for r in ranking_quality.list_quality(lists, liked).collect()} == {("als", 0, None, None, 0), ("most_rated", 0, None, None, 0)}
