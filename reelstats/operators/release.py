"""A publishable release of the dataset: active users under new ids, with all that belongs to their ratings."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.indexing import with_position
from reelstats.operators.updates import base_versions, merge_versions

MIN_MOVIES = 20


def active_ratings(raw_ratings: DataFrame, movies: DataFrame, min_movies: int = MIN_MOVIES) -> DataFrame:
    """``user_id, movie_id, rating, ts``: the current ratings of catalog movies by users with at least ``min_movies`` of them."""
    current = merge_versions(base_versions(raw_ratings)).join(movies.select("movie_id"), "movie_id", "left_semi")
    active = current.groupBy("user_id").agg(F.count("*").alias("n")).where(F.col("n") >= min_movies)
    return current.join(active, "user_id", "left_semi").select("user_id", "movie_id", "rating", "ts")


def secret_of(raw_ratings: DataFrame) -> str:
    """A text that follows from all raw ratings together, so that only those who hold them can work it out."""
    digest = lambda seed: F.sum(F.xxhash64(F.lit(seed), *[F.col(c) for c in raw_ratings.columns]).cast("decimal(20,0)"))
    return ":".join(str(total) for total in raw_ratings.agg(digest(1), digest(2)).head())


def new_user_ids(users: DataFrame, secret: str) -> DataFrame:
    """``user_id, new_id``: the distinct users numbered from 1 in an order that only ``secret`` explains.

    The same users and secret always get the same numbers.
    """
    shuffled = F.sha2(F.concat_ws(":", F.lit(secret), F.col("user_id")), 256)
    return with_position(users.select("user_id").distinct(), [shuffled, F.col("user_id")], name="new_id").select("user_id", "new_id")


@dataclass
class Release:
    """The four tables in the columns of their files."""

    ratings: DataFrame
    tags: DataFrame
    movies: DataFrame
    links: DataFrame


def release_tables(ratings: DataFrame, user_ids: DataFrame, raw_tags: DataFrame, movies: DataFrame, raw_links: DataFrame) -> Release:
    """The released ratings under new user ids, their users' tags, and the movies and links that either names.

    Equal tag rows are released once, null and empty tags and tags of unknown movies not at all.
    """
    released = ratings.join(user_ids, "user_id").select(F.col("new_id").alias("userId"), F.col("movie_id").alias("movieId"), "rating", F.col("ts").alias("timestamp"))
    catalog = movies.select(F.col("movie_id").alias("movieId"), "title", "genres")
    tags = (
        raw_tags.where("tag <> ''")
        .distinct()
        .join(catalog, "movieId", "left_semi")
        .join(user_ids.withColumnRenamed("user_id", "userId"), "userId")
        .select(F.col("new_id").alias("userId"), "movieId", "tag", "timestamp")
    )
    named = released.select("movieId").distinct().unionByName(tags.select("movieId").distinct())
    return Release(released, tags, catalog.join(named, "movieId", "left_semi"), raw_links.join(named, "movieId", "left_semi").select("movieId", "imdbId", "tmdbId"))


# The release under the old user ids.
RELEASED_RATINGS_UNDER_OLD_IDS = """
current AS (SELECT user_id, movie_id, arg_max(rating, (epoch_s, rating)) AS rating, max(epoch_s) AS timestamp
            FROM valid WHERE movie_id IN (SELECT movieId FROM movie_catalog) GROUP BY user_id, movie_id),
released AS (SELECT * FROM current WHERE user_id IN (SELECT user_id FROM current GROUP BY user_id HAVING count(*) >= 20)),
released_tags AS (SELECT DISTINCT userId AS user_id, movieId AS movie_id, tag, timestamp FROM movie_tags
                  WHERE tag <> '' AND userId IN (SELECT user_id FROM released) AND movieId IN (SELECT movieId FROM movie_catalog)),
named AS (SELECT movie_id FROM released UNION SELECT movie_id FROM released_tags)"""
