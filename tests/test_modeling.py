"""Linear baseline, request validation and the ALS recommender."""

from __future__ import annotations

import math
from types import SimpleNamespace

import numpy as np
import pytest

from reelstats.operators import latency, recommend, requests, training
from reelstats.plans import modeling
from reelstats.plans.inputs import Inputs
from tests.compare import assert_same_rows

SQL_CASES = {
    "training_set": (modeling.training_set, training.TRAINING_SET_SQL, 10),
    "train_test_split": (modeling.train_test_split, training.TRAIN_TEST_SPLIT_SQL, 10),
    "assemble_features": (modeling.assemble_features, training.ASSEMBLE_FEATURES_SQL, 10),
    "linear_fit": (modeling.linear_fit, training.LINEAR_FIT_SQL, 6),
    "linear_predict": (modeling.linear_predict, training.LINEAR_PREDICT_SQL, 6),
    "regression_metrics": (modeling.regression_metrics, training.REGRESSION_METRICS_SQL, 6),
    "linear_baseline": (modeling.linear_baseline, training.LINEAR_BASELINE_SQL, 6),
    "validate_app_requests": (modeling.validate_app_requests, requests.VALIDATE_APP_REQUESTS_SQL, 10),
    "request_latency_mix": (modeling.request_latency_mix, latency.REQUEST_LATENCY_MIX_SQL, 10),
    "answer_movie_rating_requests": (
        modeling.answer_movie_rating_requests, requests.ANSWER_MOVIE_RATING_REQUESTS_SQL, 10),
    "answer_listing_requests": (modeling.answer_listing_requests, requests.ANSWER_LISTING_REQUESTS_SQL, 10),
}


@pytest.mark.parametrize("name", sorted(SQL_CASES))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_sql(spark, small_dir, odd_dir, name, which):
    job, sql, digits = SQL_CASES[name]
    data_dir = small_dir if which == "small" else odd_dir
    assert_same_rows(job(spark, data_dir), data_dir, sql, digits)


def _factor_maps(spark, data_dir):
    rows = modeling.als_fit(spark, data_dir).collect()
    users = {r.id: np.array(r.factors, dtype=np.float64) for r in rows if r.kind == "user"}
    movies = {r.id: np.array(r.factors, dtype=np.float64) for r in rows if r.kind == "movie"}
    return users, movies


def test_als_fit_laws(spark, small_dir):
    users, movies = _factor_maps(spark, small_dir)
    split = modeling.prepared_split(spark, small_dir)
    train = split.where("split = 'train'").select("user_id", "movie_id", "rating").collect()
    assert set(users) == {r.user_id for r in train}
    assert set(movies) == {r.movie_id for r in train}
    assert all(len(v) == 10 and np.isfinite(v).all() for v in list(users.values()) + list(movies.values()))
    errors = [float(users[r.user_id] @ movies[r.movie_id]) - r.rating for r in train]
    rmse = math.sqrt(sum(e * e for e in errors) / len(errors))
    assert rmse < float(np.std([r.rating for r in train]))


def test_als_predict_is_semi_join_with_dot_products(spark, small_dir):
    users, movies = _factor_maps(spark, small_dir)
    split = modeling.prepared_split(spark, small_dir)
    test_rows = split.where("split = 'test'").collect()
    expected = sorted(
        (r.user_id, r.movie_id, r.rating) for r in test_rows if r.user_id in users and r.movie_id in movies
    )
    got = modeling.als_predict(spark, small_dir).collect()
    assert sorted((r.user_id, r.movie_id, r.rating) for r in got) == expected
    for r in got:
        dot = float(users[r.user_id] @ movies[r.movie_id])
        assert abs(r.prediction - dot) <= 1e-5 * max(1.0, abs(dot))


def test_save_load_scores_identically(spark, small_dir):
    before = {(r.user_id, r.movie_id, r.rating, r.prediction) for r in modeling.als_predict(spark, small_dir).collect()}
    after = {(r.user_id, r.movie_id, r.rating, r.prediction) for r in modeling.als_save_load(spark, small_dir).collect()}
    assert before == after


def test_subset_recommendations_match_all(spark, small_dir):
    everyone = {(r.user_id, r.rank): r.score for r in modeling.recommend_for_all_users(spark, small_dir).collect()}
    subset = modeling.recommend_for_users(spark, small_dir).collect()
    assert subset
    for r in subset:
        assert abs(everyone[(r.user_id, r.rank)] - r.score) <= 1e-5 * max(1.0, abs(r.score))


def test_train_recommender_counts(spark, small_dir):
    row = modeling.train_recommender(spark, small_dir).first()
    split = modeling.prepared_split(spark, small_dir)
    assert row.n_train == split.where("split = 'train'").count()
    assert row.n_test == split.where("split = 'test'").count()
    assert row.n_scored == modeling.als_predict(spark, small_dir).count()
    assert math.isfinite(row.rmse) and row.rmse > 0


def test_titles_for_user_and_users_for_movie(spark, small_dir):
    top = modeling.recommend_titles_for_user(spark, small_dir).collect()
    assert [r.rank for r in sorted(top, key=lambda r: r.rank)] == list(range(1, len(top) + 1))
    assert all(r.title is not None for r in top)
    users = modeling.recommend_users_for_movie(spark, small_dir).collect()
    assert len({r.title for r in users}) <= 1
    none = modeling.recommend_titles_for_user(spark, small_dir, user_id=-5).count()
    assert none == 0


def test_recommendation_answers_are_the_lists_of_the_asked_ids(spark, small_dir):
    asked = {}
    for r in modeling.validate_app_requests(spark, small_dir).where("status = 'ok'").collect():
        asked.setdefault(r.route, {})[r.request_id] = r.target_id
    lists = {(r.user_id, r["rank"]): r.movie_id for r in modeling.recommend_for_all_users(spark, small_dir).collect()}
    answers = {(r.request_id, r["rank"]): r.movie_id for r in modeling.answer_recommend_movies_requests(spark, small_dir).collect()}
    wanted = {(q, k): lists[u, k] for q, u in asked["recommend_movies"].items() for k in range(1, 11) if (u, k) in lists}
    assert answers == wanted and answers
    lists = {(r.movie_id, r["rank"]): r.user_id for r in modeling.recommend_for_all_movies(spark, small_dir).collect()}
    answers = {(r.request_id, r["rank"]): r.user_id for r in modeling.answer_recommend_users_requests(spark, small_dir).collect()}
    wanted = {(q, k): lists[m, k] for q, m in asked["recommend_users"].items() for k in range(1, 11) if (m, k) in lists}
    assert answers == wanted and answers


def test_recommend_from_ratings_laws(spark, small_dir):
    rows = modeling.recommend_from_ratings(spark, small_dir).collect()
    per_user = {}
    for r in rows:
        per_user.setdefault(r.user_id, []).append(r)
    for recs in per_user.values():
        recs.sort(key=lambda r: r.rank)
        assert len({r.movie_id for r in recs}) == len(recs)
        assert all(a.score >= b.score - 1e-6 for a, b in zip(recs, recs[1:]))


def _assert_top_k(rows, query, match, score, queries, matches, k):
    """Every query has its k distinct best matches, in order, with the dot products of the factors."""
    by_query = {}
    for r in sorted(rows, key=lambda r: r["rank"]):
        by_query.setdefault(r[query], []).append(r)
    assert by_query.keys() == queries.keys()
    ids = sorted(matches)
    table = np.stack([matches[i] for i in ids])
    for q, found in by_query.items():
        exact = dict(zip(ids, table @ queries[q], strict=True))
        exact.pop(q if query == "movie_id" and match == "similar_movie_id" else None, None)
        assert [r["rank"] for r in found] == list(range(1, min(k, len(exact)) + 1))
        assert len({r[match] for r in found}) == len(found)
        scores = [r[score] for r in found]
        assert scores == sorted(scores, reverse=True)
        assert np.allclose(scores, [exact[r[match]] for r in found], rtol=1e-5, atol=1e-5)
        assert np.allclose(scores, sorted(exact.values(), reverse=True)[: len(found)], rtol=1e-5, atol=1e-5)


def test_vectors_without_direction_are_similar_to_nothing(spark):
    rows = [(1, [0.0, 0.0]), (2, [3.0, 0.0]), (3, [-1.0, 0.0])]
    factors = spark.createDataFrame(rows, "id int, features array<float>")
    rec = recommend.Recommender(SimpleNamespace(itemFactors=factors), None, None)
    titles = spark.createDataFrame([(2, "Two")], "movie_id long, title string")
    found = {(r.movie_id, r.similar_movie_id): (r.title, r.similarity) for r in recommend.similar_movies(rec, titles, 2).collect()}
    assert found == {(1, 2): ("Two", 0.0), (1, 3): (None, 0.0), (2, 1): (None, 0.0), (2, 3): (None, -1.0), (3, 1): (None, 0.0), (3, 2): ("Two", -1.0)}


def test_large_training_sets_are_fitted_in_more_blocks_and_leave_few_shuffles(spark, monkeypatch):
    settings = []
    monkeypatch.setattr(recommend, "BLOCK_RATINGS", 5)
    monkeypatch.setattr(recommend.ALS, "fit", lambda als, rows: settings.append((als.getNumUserBlocks(), als.getNumItemBlocks(), als.getCheckpointInterval())))
    rows = spark.range(200).selectExpr("id as user_id", "id % 7 as movie_id", "3.0 as rating")
    recommend.fit_recommender(rows)
    assert settings == [(40, 40, 1)]
