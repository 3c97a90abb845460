"""Explicit-feedback matrix factorization (MLlib ALS) and top-k serving.

MLlib's ALS takes 32-bit integer ids. When every training id already lies in
[0, 2^31 - 1] the ids are used as they are; otherwise each side gets a dense
index built by a distributed numbering (see ``functions.indexing``), and all
outputs are mapped back to the original 64-bit ids. Top-k lists come from
``operators.top_matches`` over the two factor tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.indexing import dense_index
from reelstats.operators.top_matches import top_matches
from reelstats.session import checkpoint_root

INT_MAX = 2**31 - 1

# Settings of the factorization the app serves from.
DEFAULT_RANK = 10
DEFAULT_MAX_ITER = 5
DEFAULT_REG_PARAM = 0.01
DEFAULT_SEED = 42

# Training rows in one block, which one task holds.
BLOCK_RATINGS = 2_000_000


@dataclass
class Recommender:
    """A fitted factorization plus, per side, the id index it was fitted on
    (``None`` when original ids were used directly)."""

    model: ALSModel
    user_index: DataFrame | None
    item_index: DataFrame | None


def _needs_index(lo, hi) -> bool:
    return lo is not None and (lo < 0 or hi > INT_MAX)


def _to_model_ids(df: DataFrame, column: str, index: DataFrame | None, idx_name: str) -> DataFrame:
    """Add ``idx_name`` (int) for ``column``; rows whose id the model cannot
    know are dropped."""
    if index is None:
        in_range = (F.col(column) >= 0) & (F.col(column) <= F.lit(INT_MAX))
        return df.where(in_range).withColumn(idx_name, F.col(column).cast("int"))
    return df.join(index, column, "inner")


def _from_model_ids(df: DataFrame, idx_name: str, column: str, index: DataFrame | None) -> DataFrame:
    if index is None:
        return df.withColumn(column, F.col(idx_name).cast("bigint")).drop(idx_name)
    return df.join(index, idx_name, "inner").drop(idx_name)


def fit_recommender(
    train_rows: DataFrame,
    rank: int = DEFAULT_RANK,
    max_iter: int = DEFAULT_MAX_ITER,
    reg_param: float = DEFAULT_REG_PARAM,
    seed: int = DEFAULT_SEED,
    num_blocks: int | None = None,
) -> Recommender:
    """Fit ALS on ``user_id, movie_id, rating`` rows (repeats count as
    separate observations, as in the training table).

    ``num_blocks`` (user and item blocks) defaults to the cluster's default
    parallelism, at least MLlib's 10, so the fit spreads over every core, and to
    more where a block would hold over ``BLOCK_RATINGS`` rows. Each iteration's movie
    factors are checkpointed, so that the shuffle files behind them are deleted at once.
    """
    spark = train_rows.sparkSession
    checkpoint_root(spark)
    bounds = train_rows.agg(
        F.count("*").alias("n"),
        F.min("user_id").alias("ul"),
        F.max("user_id").alias("uh"),
        F.min("movie_id").alias("ml"),
        F.max("movie_id").alias("mh"),
    ).first()
    user_index = dense_index(train_rows, "user_id", "user_idx") if _needs_index(bounds.ul, bounds.uh) else None
    item_index = dense_index(train_rows, "movie_id", "movie_idx") if _needs_index(bounds.ml, bounds.mh) else None
    rows = _to_model_ids(train_rows, "user_id", user_index, "user_idx")
    rows = _to_model_ids(rows, "movie_id", item_index, "movie_idx")
    als = ALS(
        rank=rank,
        maxIter=max_iter,
        regParam=reg_param,
        userCol="user_idx",
        itemCol="movie_idx",
        ratingCol="rating",
        coldStartStrategy="drop",
        implicitPrefs=False,
        nonnegative=False,
        seed=seed,
        checkpointInterval=1,
    )
    blocks = num_blocks or max(10, spark.sparkContext.defaultParallelism, -(-bounds.n // BLOCK_RATINGS))
    als = als.setNumUserBlocks(blocks).setNumItemBlocks(blocks)
    model = als.fit(rows.select("user_idx", "movie_idx", "rating"))
    return Recommender(model, user_index, item_index)


def user_factors(rec: Recommender) -> DataFrame:
    """``id, features`` of every trained user, under the original ids."""
    users = rec.model.userFactors.withColumnRenamed("id", "user_idx")
    return _from_model_ids(users, "user_idx", "id", _renamed(rec.user_index, "user_id")).select("id", "features")


def movie_factors(rec: Recommender) -> DataFrame:
    """``id, features`` of every trained movie, under the original ids."""
    movies = rec.model.itemFactors.withColumnRenamed("id", "movie_idx")
    return _from_model_ids(movies, "movie_idx", "id", _renamed(rec.item_index, "movie_id")).select("id", "features")


def _renamed(index: DataFrame | None, column: str) -> DataFrame | None:
    return None if index is None else index.withColumnRenamed(column, "id")


def factors(rec: Recommender) -> DataFrame:
    """``kind, id, factors``: one row per trained user and per trained movie."""
    sides = {"user": user_factors(rec), "movie": movie_factors(rec)}
    rows = [side.select(F.lit(kind).alias("kind"), "id", F.col("features").alias("factors")) for kind, side in sides.items()]
    return rows[0].unionByName(rows[1])


def predict(rec: Recommender, rows: DataFrame) -> DataFrame:
    """Score ``user_id, movie_id, rating`` rows; pairs with an untrained user
    or movie are dropped (never given NaN)."""
    mapped = _to_model_ids(rows, "user_id", rec.user_index, "user_idx")
    mapped = _to_model_ids(mapped, "movie_id", rec.item_index, "movie_idx")
    return rec.model.transform(mapped).select("user_id", "movie_id", "rating", "prediction")


def held_out_error(rec: Recommender, rows: DataFrame) -> DataFrame:
    """One row: ``n_scored`` of ``rows`` whose user and movie were trained, and their ``rmse``."""
    error = F.pow(F.col("rating") - F.col("prediction"), 2)
    return predict(rec, rows).agg(F.count("*").alias("n_scored"), F.sqrt(F.avg(error)).alias("rmse"))


def _movies_for(rec: Recommender, users: DataFrame, k: int) -> DataFrame:
    return top_matches(users, movie_factors(rec), k).toDF("user_id", "rank", "movie_id", "score")


def _users_for(rec: Recommender, movies: DataFrame, k: int) -> DataFrame:
    return top_matches(movies, user_factors(rec), k).toDF("movie_id", "rank", "user_id", "score")


def _listed(side: DataFrame, ids: DataFrame) -> DataFrame:
    return side.join(ids.select(F.col(ids.columns[0]).cast("bigint").alias("id")), "id", "left_semi")


def recommend_for_all_users(rec: Recommender, k: int = 10) -> DataFrame:
    """Top ``k`` movies per trained user: ``user_id, rank, movie_id, score``."""
    return _movies_for(rec, user_factors(rec), k)


def recommend_for_all_movies(rec: Recommender, k: int = 10) -> DataFrame:
    """Top ``k`` users per trained movie: ``movie_id, rank, user_id, score``."""
    return _users_for(rec, movie_factors(rec), k)


def recommend_for_users(rec: Recommender, users: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` movies for each supplied user id (first column of ``users``)."""
    return _movies_for(rec, _listed(user_factors(rec), users), k)


def recommend_for_movies(rec: Recommender, movies: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` users for each supplied movie id (first column of ``movies``)."""
    return _users_for(rec, _listed(movie_factors(rec), movies), k)


def similar_movies(rec: Recommender, movies: DataFrame, k: int = 10) -> DataFrame:
    """For each trained movie the ``k`` others whose factors point most nearly its way.

    ``movie_id, rank, similar_movie_id, title, similarity``: the cosine of the
    factor vectors, 0 if one is all zeros. ``movies`` gives the titles.
    """
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    unit = F.transform("features", lambda x: F.coalesce(F.try_divide(x.cast("double"), length), F.lit(0.0)).cast("float"))
    directions = movie_factors(rec).select("id", unit.alias("features"))
    similar = top_matches(directions, directions, k, skip_same_id=True)
    titles = movies.select(F.col("movie_id").alias("match_id"), "title")
    return similar.join(titles, "match_id", "left").select(
        F.col("query_id").alias("movie_id"), "rank", F.col("match_id").alias("similar_movie_id"), "title", F.col("score").cast("double").alias("similarity")
    )


def recommend_titles_for_user(rec: Recommender, movies: DataFrame, user_id: int, k: int = 10) -> DataFrame:
    """One user's top ``k`` as ``rank, movie_id, title, score``; no rows for an
    unknown user."""
    spark = movies.sparkSession
    one = spark.range(1).select(F.lit(int(user_id)).cast("bigint").alias("user_id"))
    top = recommend_for_users(rec, one, k)
    return top.join(movies.select("movie_id", "title"), "movie_id", "left").select(
        "rank", "movie_id", "title", "score"
    )


def recommend_users_for_movie(rec: Recommender, movies: DataFrame, movie_id: int, k: int = 10) -> DataFrame:
    """One movie's top ``k`` users with the movie's title; no rows when the
    movie is unknown to the catalog or untrained."""
    mid = F.lit(int(movie_id)).cast("bigint")
    title = movies.where(F.col("movie_id") == mid).select("movie_id", "title")
    top = recommend_for_movies(rec, title.select("movie_id"), k)
    return top.join(title, "movie_id", "inner").select("rank", "user_id", "score", "movie_id", "title")


def save_recommender(rec: Recommender, path: str, overwrite: bool = False) -> None:
    """Write the model and its id indexes under ``path``.

    An existing saved model is replaced only when ``overwrite`` is set. A list
    of the model's own indexes is written too, so that an index left by a
    replaced model is never loaded with this one.
    """
    writer = rec.model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(f"{path}/model")
    mode = "overwrite" if overwrite else "errorifexists"
    if rec.user_index is not None:
        rec.user_index.write.mode(mode).parquet(f"{path}/user_index")
    if rec.item_index is not None:
        rec.item_index.write.mode(mode).parquet(f"{path}/item_index")
    own = rec.user_index is not None, rec.item_index is not None
    spark = rec.model.userFactors.sparkSession
    spark.range(1).select(F.lit(own[0]).alias("user_index"), F.lit(own[1]).alias("item_index")).write.mode(mode).parquet(f"{path}/indexes")


def load_recommender(spark: SparkSession, path: str) -> Recommender:
    model = ALSModel.load(f"{path}/model")
    own = spark.read.parquet(f"{path}/indexes").head()
    user_index = spark.read.parquet(f"{path}/user_index") if own["user_index"] else None
    item_index = spark.read.parquet(f"{path}/item_index") if own["item_index"] else None
    return Recommender(model, user_index, item_index)
