"""How good the recommended lists themselves are: do they hold movies that the user turned out to like?"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.indexing import with_position
from reelstats.operators.recommend import Recommender, movie_factors, user_factors
from reelstats.operators.top_matches import top_matches

LIKED_ABOVE = 4.0
MODELS = ("als", "most_rated")


def liked_movies(split: DataFrame) -> DataFrame:
    """``user_id, movie_id``: trained movies that trained users rated above 4 in their test rows."""
    train = split.where("split = 'train'")
    liked = split.where((F.col("split") == "test") & (F.col("rating") > LIKED_ABOVE)).select("user_id", "movie_id").distinct()
    return liked.join(train, "movie_id", "left_semi").join(train, "user_id", "left_semi")


def seen_movies(split: DataFrame, users: DataFrame) -> DataFrame:
    """``user_id, seen``: the distinct movies in each user's train rows, at most the whole catalog."""
    train = split.where("split = 'train'").join(users, "user_id", "left_semi")
    return train.groupBy("user_id").agg(F.collect_set("movie_id").alias("seen"))


def unseen_best_scored(rec: Recommender, seen: DataFrame, k: int) -> DataFrame:
    """``user_id, rank, movie_id``: each user's ``k`` movies of the highest score among those not seen."""
    asking = user_factors(rec).join(seen.select(F.col("user_id").alias("id"), F.col("seen").alias("skipped")), "id")
    return top_matches(asking, movie_factors(rec), k).select(F.col("query_id").alias("user_id"), "rank", F.col("match_id").alias("movie_id"))


def unseen_most_rated(split: DataFrame, seen: DataFrame, k: int) -> DataFrame:
    """``user_id, rank, movie_id``: each user's ``k`` movies with the most train rows among those not seen.

    Movies are numbered by popularity once. A user who has seen n movies finds
    ``k`` others among the first n + k numbers.
    """
    counts = split.where("split = 'train'").groupBy("movie_id").agg(F.count("*").alias("n"))
    placed = with_position(counts, [F.desc("n"), F.col("movie_id")], name="place").select("movie_id", "place")
    places = seen.select("user_id", F.explode("seen").alias("movie_id")).join(placed, "movie_id").groupBy("user_id").agg(F.collect_set("place").alias("taken"))
    free = F.slice(F.array_except(F.sequence(F.lit(1).cast("long"), F.size("taken") + F.lit(k).cast("long")), "taken"), 1, k)
    listed = places.select("user_id", F.posexplode(free).alias("index", "place"))
    return listed.join(placed, "place").select("user_id", (F.col("index") + 1).alias("rank"), "movie_id")


def recommended_lists(split: DataFrame, liked: DataFrame, rec: Recommender, k: int = 10) -> DataFrame:
    """``model, user_id, rank, movie_id, liked``: both models' lists for every user of ``liked``."""
    seen = seen_movies(split, liked)
    lists = {"als": unseen_best_scored(rec, seen, k), "most_rated": unseen_most_rated(split, seen, k)}
    als, most_rated = (lists[model].select(F.lit(model).alias("model"), "user_id", "rank", "movie_id") for model in MODELS)
    marked = als.unionByName(most_rated).join(liked.withColumn("liked", F.lit(True)), ["user_id", "movie_id"], "left")
    return marked.select("model", "user_id", "rank", "movie_id", F.coalesce("liked", F.lit(False)).alias("liked"))


def list_quality(lists: DataFrame, liked: DataFrame) -> DataFrame:
    """``model, n_users, hit_share, recall, n_movies``: one row per model.

    ``hit_share`` is the share of users with a liked movie in their list, ``recall``
    the mean share of a user's liked movies that are listed, ``n_movies`` the
    number of distinct movies over all lists. Shares are null without users.
    """
    per_user = liked.groupBy("user_id").agg(F.count("*").alias("n_liked"))
    hits = lists.where("liked").groupBy("model", "user_id").agg(F.count("*").alias("n_hits")).join(per_user, "user_id")
    found = hits.groupBy("model").agg(F.count("*").alias("n_hit"), F.sum(F.col("n_hits") / F.col("n_liked")).alias("recalled"))
    variety = lists.groupBy("model").agg(F.count_distinct("movie_id").alias("n_movies"))
    models = liked.sparkSession.range(1).select(F.explode(F.array(*[F.lit(m) for m in MODELS])).alias("model"))
    n_users = per_user.agg(F.count("*")).scalar()
    share = lambda total: F.try_divide(F.coalesce(total, F.lit(0)).cast("double"), F.col("n_users"))
    return (
        models.withColumn("n_users", n_users)
        .join(found, "model", "left")
        .join(variety, "model", "left")
        .select("model", "n_users", share("n_hit").alias("hit_share"), share("recalled").alias("recall"), F.coalesce("n_movies", F.lit(0)).alias("n_movies"))
    )
