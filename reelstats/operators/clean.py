"""Cleaning: valid ratings, the rejects quarantine, one row per catalog movie.

The canonical ratings table has ``user_id, movie_id, rating, rated_at`` with
``rated_at`` the UTC wall-clock time. A raw row is valid when all four fields
are present, the rating is one of the ten star values, and the time lies in
[1995-01-01, 2024-03-01). Everything else goes to the quarantine with the
first rule it breaks, so valid plus rejected rows always equal the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.genres import genre_list
from reelstats.functions.times import epoch_to_utc
from reelstats.functions.validity import is_valid_rating_row, rating_row_reject_reason
from reelstats.sql_text import MOVIE_GENRES_CTE, MOVIES_CTE, VALID_RATINGS_CTE, with_ctes


def valid_ratings(raw_ratings: DataFrame) -> DataFrame:
    """Canonical ratings: every valid raw row, repeats and re-ratings kept."""
    r = raw_ratings
    return r.where(is_valid_rating_row(r.userId, r.movieId, r.rating, r.timestamp)).select(
        F.col("userId").alias("user_id"),
        F.col("movieId").alias("movie_id"),
        F.col("rating"),
        epoch_to_utc(F.col("timestamp")).alias("rated_at"),
    )


def rating_rejects(raw_ratings: DataFrame) -> DataFrame:
    """Invalid raw rows with their raw values and the first rule they break."""
    r = raw_ratings
    reason = rating_row_reject_reason(r.userId, r.movieId, r.rating, r.timestamp)
    return (
        r.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("userId", "movieId", "rating", "timestamp", "reason")
    )


def canonical_movies(catalog: DataFrame) -> DataFrame:
    """One row per catalog movieId.

    ``title`` is the title most of the id's rows carry, ties to the smallest by
    code point (Spark compares strings by UTF-8 bytes, which is code point
    order); kept exactly as written. ``genres`` is the smallest non-null genres
    among rows with that title. ``n_rows`` counts the id's catalog rows.
    """
    per_title = catalog.groupBy("movieId", "title").agg(
        F.count(F.lit(1)).alias("n"), F.min("genres").alias("genres")
    )
    picked = per_title.groupBy("movieId").agg(
        F.min_by(
            F.struct("title", "genres"), F.struct((-F.col("n")).alias("k"), F.col("title"))
        ).alias("pick"),
        F.sum("n").alias("n_rows"),
    )
    return picked.select(
        F.col("movieId").alias("movie_id"),
        F.col("pick.title").alias("title"),
        F.col("pick.genres").alias("genres"),
        genre_list(F.col("pick.genres")).alias("genre_list"),
        F.col("n_rows"),
    )


def movie_titles(catalog: DataFrame) -> DataFrame:
    """``movie_id, title`` of :func:`canonical_movies` (the per-movie lookup)."""
    return canonical_movies(catalog).select("movie_id", "title")


def canonical_tags(raw_tags: DataFrame) -> DataFrame:
    """Tags in snake_case with UTC times; no row dropped, tag text untouched."""
    return raw_tags.select(
        F.col("userId").alias("user_id"),
        F.col("movieId").alias("movie_id"),
        F.col("tag"),
        epoch_to_utc(F.col("timestamp")).alias("tagged_at"),
    )


def canonical_links(raw_links: DataFrame) -> DataFrame:
    """External ids; the IMDb id stays text so its leading zeros survive."""
    return raw_links.select(
        F.col("movieId").alias("movie_id"),
        F.col("imdbId").alias("imdb_id"),
        F.col("tmdbId").alias("tmdb_id"),
    )


INGEST_RATINGS_SQL = with_ctes(
    VALID_RATINGS_CTE, body="SELECT user_id, movie_id, rating, rated_at FROM valid"
)

RATING_REJECTS_SQL = """
SELECT userId, movieId, rating, timestamp,
  CASE WHEN userId IS NULL OR movieId IS NULL OR rating IS NULL OR timestamp IS NULL THEN 'missing_field'
       WHEN isnan(rating) OR rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) THEN 'bad_rating'
       WHEN timestamp < 788918400 OR timestamp >= 1709251200 THEN 'bad_timestamp' END AS reason
FROM movie_ratings
WHERE NOT (userId IS NOT NULL AND movieId IS NOT NULL AND rating IS NOT NULL AND timestamp IS NOT NULL
           AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
           AND timestamp >= 788918400 AND timestamp < 1709251200)
"""

INGEST_MOVIES_SQL = with_ctes(
    MOVIES_CTE,
    MOVIE_GENRES_CTE,
    body="""SELECT m.movie_id, m.title, m.genres, coalesce(g.genre_list, []) AS genre_list, m.n_rows
FROM movies m LEFT JOIN (
  SELECT movie_id, list(genre ORDER BY pos) AS genre_list FROM (
    SELECT movie_id, genre, min(pos) AS pos FROM genre_pieces WHERE genre <> '' GROUP BY movie_id, genre)
  GROUP BY movie_id) g ON m.movie_id = g.movie_id""",
)

INGEST_TAGS_SQL = """
SELECT userId AS user_id, movieId AS movie_id, tag,
       make_timestamp(timestamp * 1000000) AS tagged_at
FROM movie_tags
"""

INGEST_LINKS_SQL = """
SELECT movieId AS movie_id, imdbId AS imdb_id, tmdbId AS tmdb_id FROM movie_links
"""

MOVIE_TITLE_SQL_TEMPLATE = with_ctes(
    MOVIES_CTE, body="SELECT movie_id, title FROM movies WHERE movie_id = {movie_id}"
)


# Epoch seconds that map to a representable timestamp (years 1 to 9999).
_FIRST_REPRESENTABLE_SECOND = -62135596800
_LAST_REPRESENTABLE_SECOND = 253402300799


def epoch_to_timestamp(seconds):
    """Epoch seconds to UTC wall-clock time; null (not an error) when the
    value is outside the representable years, as millisecond values are."""
    in_range = seconds.between(_FIRST_REPRESENTABLE_SECOND, _LAST_REPRESENTABLE_SECOND)
    return F.when(in_range, epoch_to_utc(seconds))


def normalize_columns(raw_ratings: DataFrame) -> DataFrame:
    """Every raw rating row in snake_case with canonical types, unvalidated:
    times outside the representable range become null instead of failing."""
    return raw_ratings.select(
        F.col("userId").alias("user_id"),
        F.col("movieId").alias("movie_id"),
        F.col("rating"),
        epoch_to_timestamp(F.col("timestamp")).alias("rated_at"),
    )


def rating_triples(valid: DataFrame) -> DataFrame:
    """The ``user_id, movie_id, rating`` columns models train on."""
    return valid.select("user_id", "movie_id", "rating")


RATING_TRIPLES_SQL = with_ctes(VALID_RATINGS_CTE, body="SELECT user_id, movie_id, rating FROM valid")
NORMALIZE_COLUMNS_SQL = """
SELECT userId AS user_id, movieId AS movie_id, rating,
  CASE WHEN timestamp BETWEEN -62135596800 AND 253402300799 THEN make_timestamp(timestamp * 1000000) END AS rated_at
FROM movie_ratings
"""
EPOCH_TO_TIMESTAMP_SQL = """
SELECT DISTINCT timestamp,
  CASE WHEN timestamp BETWEEN -62135596800 AND 253402300799 THEN make_timestamp(timestamp * 1000000) END AS rated_at
FROM movie_ratings
"""
