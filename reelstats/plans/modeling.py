"""Model jobs: the linear baseline, the ALS recommender and the app's answers.

The train/test split is written once per session and state of the data folder
(so fit and evaluation see the same rows, and lineage is cut), and one fitted
factorization is saved and shared by every serving job in the session, as
the web app shares one model object. Both are made anew when the tables change.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats import fs
from reelstats.functions.validity import is_valid_update_row
from reelstats.operators import backtest, latency, ranking_quality, rankings, recommend, requests, stats, training, tuning, updates
from reelstats.operators.joins import movie_side
from reelstats.plans.inputs import Inputs
from reelstats.plans.jobs import top_movie_id, top_user_id
from reelstats.session import scratch_path
from reelstats.sources.raw import table_path

log = logging.getLogger(__name__)


@dataclass
class _Prepared:
    split: DataFrame
    rec: recommend.Recommender | None = None
    model_path: str | None = None


_PREPARED: dict[tuple, _Prepared] = {}


def _key(spark: SparkSession, data_dir: str) -> tuple:
    written = (fs.modified(spark, table_path(data_dir, name)) for name in ("movie_ratings", "movie_catalog"))
    return spark.sparkContext.applicationId, data_dir.rstrip("/"), *written


def prepared_split(spark: SparkSession, data_dir: str, seed: int = 42, train_pct: int = 80) -> DataFrame:
    """The split training triples, written to the checkpoint folder once."""
    key = _key(spark, data_dir)
    if key not in _PREPARED or (seed, train_pct) != (42, 80):
        t = Inputs(spark, data_dir)
        split = training.train_test_split(
            training.training_set(t.valid, t.movies, t.catalog_rows), seed, train_pct
        )
        path = scratch_path(spark, "train_test_split")
        split.write.mode("overwrite").parquet(path)
        written = spark.read.parquet(path)
        if (seed, train_pct) != (42, 80):
            return written
        _PREPARED[key] = _Prepared(split=written)
    return _PREPARED[key].split


def _train(split: DataFrame) -> DataFrame:
    return split.where(F.col("split") == "train").select("user_id", "movie_id", "rating")


def _test(split: DataFrame) -> DataFrame:
    return split.where(F.col("split") == "test").select("user_id", "movie_id", "rating")


def shared_recommender(spark: SparkSession, data_dir: str) -> recommend.Recommender:
    """The session's factorization for ``data_dir``: fitted on the 'train'
    rows with the app's settings, saved, and reused by later jobs."""
    split = prepared_split(spark, data_dir)
    prepared = _PREPARED[_key(spark, data_dir)]
    if prepared.rec is None:
        rec = recommend.fit_recommender(_train(split))
        path = scratch_path(spark, "recommender")
        recommend.save_recommender(rec, path)
        prepared.rec = recommend.load_recommender(spark, path)
        prepared.model_path = path
    return prepared.rec


# ---------------------------------------------------------------- linear baseline
def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return training.training_set(t.valid, t.movies, t.catalog_rows)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepared_split(spark, data_dir)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.assemble_features(prepared_split(spark, data_dir))


def linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    train = _train(prepared_split(spark, data_dir))
    return training.linear_coefficients(training.fit_linear(train), train)


def linear_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    split = prepared_split(spark, data_dir)
    return training.linear_predict(_test(split), training.fit_linear(_train(split)))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.regression_metrics(linear_predict(spark, data_dir))


def linear_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare, split (persisted), fit, score and evaluate: after the fit, one
    pass over the split yields the metrics and both row counts."""
    split = prepared_split(spark, data_dir)
    model = training.fit_linear(_train(split))
    intercept, coef_user, coef_movie = training.model_coefficients(model)
    is_test = F.col("split") == "test"
    prediction = (
        F.lit(intercept)
        + F.lit(coef_user) * F.col("user_id").cast("double")
        + F.lit(coef_movie) * F.col("movie_id").cast("double")
    )
    test_rating = F.when(is_test, F.col("rating"))
    sse = F.sum(F.when(is_test, F.pow(F.col("rating") - prediction, 2)))
    n_test = F.count_if(is_test)
    return split.agg(
        sse.alias("sse"),
        (F.var_pop(test_rating) * n_test).alias("sst"),
        n_test.alias("n_test"),
        F.count_if(F.col("split") == "train").alias("n_train"),
    ).select(
        F.lit(intercept).alias("intercept"),
        F.lit(coef_user).alias("coef_user"),
        F.lit(coef_movie).alias("coef_movie"),
        F.sqrt(F.col("sse") / F.col("n_test")).alias("rmse"),
        (F.lit(1.0) - F.col("sse") / F.col("sst")).alias("r2"),
        "n_train",
        "n_test",
    )


# ---------------------------------------------------------------- factorization
def als_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.factors(shared_recommender(spark, data_dir))


def als_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    rec = shared_recommender(spark, data_dir)
    return recommend.predict(rec, _test(prepared_split(spark, data_dir)))


def als_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the shared model to a new folder, load it back and score with the copy."""
    rec = shared_recommender(spark, data_dir)
    path = scratch_path(spark, "als_save_load")
    recommend.save_recommender(rec, path)
    loaded = recommend.load_recommender(spark, path)
    return recommend.predict(loaded, _test(prepared_split(spark, data_dir)))


def train_recommender(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The app's start-up job: split (persisted), fit and save the model, write
    per-movie means for the app, and report held-out error.

    With a ``target`` folder, the model, ``movie_means`` and ``evaluation`` in it are
    replaced, where ``recommend.load_recommender`` finds the model in any session.
    """
    t = Inputs(spark, data_dir)
    split = prepared_split(spark, data_dir)
    rec = shared_recommender(spark, data_dir)
    path = target or _PREPARED[_key(spark, data_dir)].model_path
    if target:
        recommend.save_recommender(rec, target, overwrite=True)
    stats.movie_avg_rating(t.valid).write.mode("overwrite").parquet(f"{path}/movie_means")
    counts = split.agg(F.count_if(F.col("split") == "train").alias("n_train"), F.count_if(F.col("split") == "test").alias("n_test"))
    error = recommend.held_out_error(rec, _test(split))
    result = counts.select("*", *[error.select(c).scalar().alias(c) for c in error.columns])
    result.write.mode("overwrite").parquet(f"{path}/evaluation")
    written = spark.read.parquet(f"{path}/evaluation")
    row = written.first()
    log.info("held-out rmse %s over %s scored pairs", row.rmse, row.n_scored)
    return written


def tune_recommender(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The error of each rank and regularization on validation ratings; the best setting is
    refitted, tested once and saved to ``target``, by default a new scratch folder."""
    return tuning.tune_recommender(prepared_split(spark, data_dir), target or scratch_path(spark, "tuned_recommender"))


def backtest_models(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The models' errors on ratings that arrived after the export; the factorization is
    saved to ``target``, by default a new scratch folder."""
    t = Inputs(spark, data_dir)
    training_rows = _written(spark, training_set(spark, data_dir), "backtest_training")
    return backtest.backtest_models(training_rows, t.raw("rating_updates"), target or scratch_path(spark, "backtested_recommender"))


def evaluate_recommendations(spark: SparkSession, data_dir: str, k: int = 10, target: str | None = None) -> DataFrame:
    """Hit share and recall of the factorization's lists and of plain popularity; the lists, with
    liked movies marked, are written to ``target``, by default a new scratch folder."""
    split = prepared_split(spark, data_dir)
    liked = _written(spark, ranking_quality.liked_movies(split), "liked_movies")
    path = target or scratch_path(spark, "recommended_lists")
    ranking_quality.recommended_lists(split, liked, shared_recommender(spark, data_dir), k).write.mode("overwrite").parquet(path)
    return ranking_quality.list_quality(spark.read.parquet(path), liked)


def _written(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    path = scratch_path(spark, purpose)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def recommend_for_all_users(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    rec = shared_recommender(spark, data_dir)
    return _written(spark, recommend.recommend_for_all_users(rec, k), "recommend_for_all_users")


def recommend_for_all_movies(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    rec = shared_recommender(spark, data_dir)
    return _written(spark, recommend.recommend_for_all_movies(rec, k), "recommend_for_all_movies")


def similar_movies(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Every trained movie's ``k`` most similar movies, written as a table for the app."""
    t = Inputs(spark, data_dir)
    titles = movie_side(t.movies, t.catalog_rows, ["title"])
    return _written(spark, recommend.similar_movies(shared_recommender(spark, data_dir), titles, k), "similar_movies")


def _requested_ids(spark: SparkSession, data_dir: str, route: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    valid_requests = requests.validate_app_requests(t.raw("app_requests"))
    return requests.requests_for(valid_requests, route).select("target_id").distinct()


def recommend_for_users(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    rec = shared_recommender(spark, data_dir)
    return recommend.recommend_for_users(rec, _requested_ids(spark, data_dir, requests.RECOMMEND_MOVIES), k)


def recommend_for_movies(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    rec = shared_recommender(spark, data_dir)
    return recommend.recommend_for_movies(rec, _requested_ids(spark, data_dir, requests.RECOMMEND_USERS), k)


def recommend_titles_for_user(spark: SparkSession, data_dir: str, user_id: int | None = None) -> DataFrame:
    t = Inputs(spark, data_dir)
    rec = shared_recommender(spark, data_dir)
    uid = top_user_id(t.valid) if user_id is None else user_id
    return recommend.recommend_titles_for_user(rec, t.movies, -1 if uid is None else uid)


def recommend_users_for_movie(spark: SparkSession, data_dir: str, movie_id: int | None = None) -> DataFrame:
    t = Inputs(spark, data_dir)
    rec = shared_recommender(spark, data_dir)
    mid = top_movie_id(t.valid) if movie_id is None else movie_id
    return recommend.recommend_users_for_movie(rec, t.movies, -1 if mid is None else mid)


def recommendations_with_titles(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Every trained user's top ``k`` with titles in one join, not one lookup per movie."""
    t = Inputs(spark, data_dir)
    rec = shared_recommender(spark, data_dir)
    titles = movie_side(t.movies, t.catalog_rows, ["title"])
    return recommend.recommend_for_all_users(rec, k).join(titles, "movie_id", "left").select(
        "user_id", "rank", "movie_id", "title", "score"
    )


def recommend_from_ratings(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Recommend for users first seen in the rating feed, from the ratings they
    supplied: their valid feed rows (redeliveries once) join the training rows
    and the factorization is refitted with the same settings."""
    t = Inputs(spark, data_dir)
    updates = t.raw("rating_updates")
    u = updates
    new_rows = (
        u.where(is_valid_update_row(u.userId, u.movieId, u.rating, u.timestamp, u.arrivedAt))
        .select(
            F.col("userId").alias("user_id"),
            F.col("movieId").alias("movie_id"),
            "rating",
            "timestamp",
        )
        .distinct()
        .join(
            t.raw("movie_ratings").select(F.col("userId").alias("user_id")).distinct(),
            "user_id",
            "left_anti",
        )
    )
    new_rows = _written(spark, new_rows, "new_user_ratings")
    train = _train(prepared_split(spark, data_dir)).unionByName(
        new_rows.select("user_id", "movie_id", "rating")
    )
    refit = recommend.fit_recommender(train)
    return recommend.recommend_for_users(refit, new_rows.select("user_id"), k)


# ---------------------------------------------------------------- the app's answers
def _valid_requests(t: Inputs) -> DataFrame:
    return requests.validate_app_requests(t.raw("app_requests"))


def validate_app_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return _valid_requests(Inputs(spark, data_dir))


def answer_movie_rating_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    asked = requests.requests_for(_valid_requests(t), requests.MOVIE_RATING).select(
        "request_id", F.col("target_id").alias("movie_id")
    )
    ids = asked.select("movie_id").distinct()
    means = (
        t.valid.groupBy("movie_id")
        .agg(F.avg("rating").alias("avg_rating"))
        .join(ids, "movie_id", "left_semi")
        .join(movie_side(t.movies, t.catalog_rows, ["title"]), "movie_id", "left")
    )
    return asked.join(means, "movie_id", "inner").select("request_id", "movie_id", "title", "avg_rating")


def answer_listing_requests(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """Each listing request gets its page: the ``3 * k`` listed rows are
    computed once and broadcast (their size is fixed by ``k``)."""
    t = Inputs(spark, data_dir)
    pages = (
        rankings.movie_avg_page(t.valid, t.movies, k, t.catalog_rows)
        .withColumn("route", F.lit(requests.MOVIE_RATINGS_PAGE))
        .unionByName(
            rankings.best_movies(t.valid, t.movies, k, t.catalog_rows).withColumn(
                "route", F.lit(requests.BEST_MOVIES)
            )
        )
        .unionByName(
            rankings.worst_movies(t.valid, t.movies, k, t.catalog_rows).withColumn(
                "route", F.lit(requests.WORST_MOVIES)
            )
        )
    )
    asked = _valid_requests(t).where(
        F.col("route").isin(requests.MOVIE_RATINGS_PAGE, requests.BEST_MOVIES, requests.WORST_MOVIES)
        & (F.col("status") == "ok")
    )
    return asked.join(F.broadcast(pages), "route", "inner").select(
        "request_id", "rank", "movie_id", "title", "avg_rating"
    )


def answer_recommend_movies_requests(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    t = Inputs(spark, data_dir)
    rec = shared_recommender(spark, data_dir)
    asked = requests.requests_for(_valid_requests(t), requests.RECOMMEND_MOVIES).select(
        "request_id", F.col("target_id").alias("user_id")
    )
    recs = recommend.recommend_for_users(rec, asked.select("user_id"), k).join(
        movie_side(t.movies, t.catalog_rows, ["title"]), "movie_id", "left"
    )
    return asked.join(recs, "user_id", "inner").select("request_id", "rank", "movie_id", "title", "score")


def answer_recommend_users_requests(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    t = Inputs(spark, data_dir)
    rec = shared_recommender(spark, data_dir)
    asked = requests.requests_for(_valid_requests(t), requests.RECOMMEND_USERS).select(
        "request_id", F.col("target_id").alias("movie_id")
    )
    recs = recommend.recommend_for_movies(rec, asked.select("movie_id"), k).join(
        movie_side(t.movies, t.catalog_rows, ["title"]), "movie_id", "inner"
    )
    return asked.join(recs, "movie_id", "inner").select("request_id", "rank", "user_id", "score", "title")


def request_latency_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route and hour of the request log: outcomes and answer times."""
    t = Inputs(spark, data_dir)
    known = latency.answerable_ids(_train(prepared_split(spark, data_dir)), t.valid)
    return latency.request_latency_mix(_valid_requests(t), t.raw("app_responses"), known)
