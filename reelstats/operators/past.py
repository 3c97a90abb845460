"""Training features that know only the past of each rating.

Rows are dealt by user once, which serves both to find repeats and to sum a user's
earlier ratings. A movie may have a large share of all ratings. Its earlier ones are
summed in two steps: whole years before the rating's year, from one row per movie and
year, then earlier seconds of the same year. So no task holds all ratings of a movie.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions.times import epoch_to_utc
from reelstats.operators.updates import base_versions
from reelstats.sql_text import VALID_RATINGS_CTE, with_ctes

YEAR = 365 * 86_400


def _earlier(*keys: str) -> tuple[Column, Column]:
    """Number and sum of the ratings with equal ``keys`` and a smaller ``ts``."""
    before = Window.partitionBy(*keys).orderBy("ts").rangeBetween(Window.unboundedPreceding, -1)
    return F.count("rating").over(before), F.coalesce(F.sum("rating").over(before), F.lit(0.0))


def _with_earlier_of_movie(ratings: DataFrame) -> DataFrame:
    """Add ``movie_n`` and ``movie_stars`` over the earlier ratings of the same movie."""
    dated = ratings.withColumn("year", F.floor(F.col("ts") / YEAR).cast("int"))
    per_year = dated.groupBy("movie_id", "year").agg(F.count("*").alias("n"), F.sum("rating").alias("stars"))
    years = Window.partitionBy("movie_id").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    before = per_year.select("movie_id", "year", F.sum("n").over(years).alias("n_before"), F.sum("stars").over(years).alias("stars_before"))
    n, stars = _earlier("movie_id", "year")
    return dated.join(before, ["movie_id", "year"]).select(
        *ratings.columns, (F.coalesce("n_before", F.lit(0)) + n).alias("movie_n"), (F.coalesce("stars_before", F.lit(0.0)) + stars).alias("movie_stars")
    )


def past_rating_features(raw_ratings: DataFrame) -> DataFrame:
    """Each distinct valid rating with the number and mean of its user's and its movie's earlier ratings.

    Ratings of the same second don't see each other, so the features of a rating
    never depend on anything that came with or after it. Half stars add up exactly in
    any order. A mean is null where there is nothing earlier.
    """
    distinct = base_versions(raw_ratings).select("user_id", "movie_id", "rating", "ts").repartition("user_id").distinct()
    n, stars = _earlier("user_id")
    featured = _with_earlier_of_movie(distinct.select("*", n.alias("user_n"), stars.alias("user_stars")))
    means = [F.try_divide(f"{side}_stars", f"{side}_n").alias(f"{side}_mean") for side in ("user", "movie")]
    return featured.select("user_id", "movie_id", "rating", epoch_to_utc(F.col("ts")).alias("rated_at"), "user_n", means[0], "movie_n", means[1])


PAST_RATING_FEATURES_SQL = with_ctes(
    VALID_RATINGS_CTE,
    "once AS (SELECT DISTINCT user_id, movie_id, rating, rated_at, epoch_s FROM valid)",
    body="""SELECT user_id, movie_id, rating, rated_at,
       count(*) OVER by_user AS user_n, avg(rating) OVER by_user AS user_mean,
       count(*) OVER by_movie AS movie_n, avg(rating) OVER by_movie AS movie_mean
FROM once
WINDOW by_user AS (PARTITION BY user_id ORDER BY epoch_s RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       by_movie AS (PARTITION BY movie_id ORDER BY epoch_s RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)""",
)
