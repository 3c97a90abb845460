"""Films entered in the catalog under several movie ids, brought together under one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.words import words
from reelstats.sql_text import MOVIES_CTE, VALID_RATINGS_CTE, with_ctes


def merge_movie_ids(movies: DataFrame, valid: DataFrame) -> DataFrame:
    """One row per movie with its film, and how often and how well all ids of the film were rated.

    Ids are one film if their titles have the same words in any order, each
    equally often, and one of them is a year of four digits. Titles without a
    year are too vague to compare. ``film_id`` is the film's smallest id.
    Ratings are summed per movie before they meet the catalog.
    """
    title_words = F.array_sort(words(F.col("title")))
    has_year = F.exists("title_words", lambda w: w.rlike("^[0-9]{4}$"))
    # No word holds a number sign, so a single movie's key never equals that of a title.
    key = F.when(has_year, F.array_join("title_words", " ")).otherwise(F.concat(F.lit("#"), F.col("movie_id")))
    keyed = movies.select("movie_id", "title", title_words.alias("title_words")).select("movie_id", "title", key.alias("film_key"))
    per_movie = valid.groupBy("movie_id").agg(F.count("*").alias("n"), F.sum("rating").alias("stars"))
    films = (
        keyed.join(per_movie, "movie_id", "left")
        .groupBy("film_key")
        .agg(
            F.min("movie_id").alias("film_id"),
            F.count("*").alias("n_ids"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("n_ratings"),
            (F.sum("stars") / F.sum("n")).alias("avg_rating"),
        )
    )
    return keyed.join(films, "film_key").select("movie_id", "title", "film_id", "n_ids", "n_ratings", "avg_rating")


MERGE_MOVIE_IDS_SQL = with_ctes(
    VALID_RATINGS_CTE,
    MOVIES_CTE,
    r"""title_words AS (
  SELECT movie_id, title, list_sort(regexp_extract_all(nfc_normalize(lower(title)), '[\p{L}\p{N}][\p{L}\p{N}\p{M}]*')) AS w FROM movies)""",
    """keyed AS (
  SELECT movie_id, title, CASE WHEN len(list_filter(w, lambda x: regexp_full_match(x, '[0-9]{4}'))) > 0
                               THEN array_to_string(w, ' ') ELSE '#' || movie_id END AS film_key
  FROM title_words)""",
    """films AS (
  SELECT film_key, min(k.movie_id) AS film_id, count(DISTINCT k.movie_id) AS n_ids, count(v.rating) AS n_ratings, avg(v.rating) AS avg_rating
  FROM keyed k LEFT JOIN valid v ON k.movie_id = v.movie_id GROUP BY film_key)""",
    body="SELECT movie_id, title, film_id, n_ids, n_ratings, avg_rating FROM keyed JOIN films USING (film_key)",
)
