"""The recommendation web app's request log as typed requests.

Retried requests are logged again with the same id and values, so requests
collapse to one row per id. Each request gets a route and, for routes that
need one, the id it asks about; an unusable id text marks it ``bad_id``
instead of dropping it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.ids import parse_id_text

# Route names.
RECOMMEND_MOVIES = "recommend_movies"
RECOMMEND_USERS = "recommend_users"
MOVIE_RATINGS_PAGE = "movie_ratings_page"
MOVIE_RATING = "movie_rating"
BEST_MOVIES = "best_movies"
WORST_MOVIES = "worst_movies"
OTHER = "other"

# Paths of the app and the routes they serve.
_MOVIE_PAGE_PREFIX = "/move_ratings/"


def validate_app_requests(raw_requests: DataFrame) -> DataFrame:
    """One row per request id: ``request_id, requested_at, route, target_id, status``."""
    path = F.col("path")
    method = F.upper(F.col("method"))
    route = (
        F.when(path == "/recommend_movies", F.lit(RECOMMEND_MOVIES))
        .when(path == "/recommend_users", F.lit(RECOMMEND_USERS))
        .when((path == "/movie_ratings") & (method == "GET"), F.lit(MOVIE_RATINGS_PAGE))
        .when((path == "/movie_ratings") & (method == "POST"), F.lit(MOVIE_RATING))
        .when(path.startswith(_MOVIE_PAGE_PREFIX), F.lit(MOVIE_RATING))
        .when(path == "/movie_ratings/sorted/0", F.lit(BEST_MOVIES))
        .when(path == "/movie_ratings/sorted/1", F.lit(WORST_MOVIES))
        .otherwise(F.lit(OTHER))
    )
    path_id = F.substring(path, len(_MOVIE_PAGE_PREFIX) + 1, 1 << 30)
    id_text = F.when(
        path.startswith(_MOVIE_PAGE_PREFIX) & (method == "GET"), path_id
    ).otherwise(F.col("formValue"))
    needs_id = F.col("route").isin(RECOMMEND_MOVIES, RECOMMEND_USERS, MOVIE_RATING)
    one_per_id = raw_requests.dropDuplicates(["requestId"])
    return (
        one_per_id.select(
            F.col("requestId").alias("request_id"),
            F.col("requestedAt").alias("requested_at"),
            route.alias("route"),
            parse_id_text(id_text).alias("_id"),
        )
        .select(
            "request_id",
            "requested_at",
            "route",
            F.when(needs_id, F.col("_id")).alias("target_id"),
            F.when(needs_id & F.col("_id").isNull(), F.lit("bad_id")).otherwise(F.lit("ok")).alias("status"),
        )
    )


def requests_for(valid_requests: DataFrame, route: str) -> DataFrame:
    """Answerable requests of one route."""
    return valid_requests.where((F.col("route") == route) & (F.col("status") == "ok"))


VALIDATE_APP_REQUESTS_SQL = """
SELECT * FROM (
WITH one AS (SELECT DISTINCT ON (requestId) * FROM app_requests ORDER BY requestId),
routed AS (
  SELECT requestId AS request_id, requestedAt AS requested_at,
    CASE WHEN path = '/recommend_movies' THEN 'recommend_movies'
         WHEN path = '/recommend_users' THEN 'recommend_users'
         WHEN path = '/movie_ratings' AND upper(method) = 'GET' THEN 'movie_ratings_page'
         WHEN path = '/movie_ratings' AND upper(method) = 'POST' THEN 'movie_rating'
         WHEN starts_with(path, '/move_ratings/') THEN 'movie_rating'
         WHEN path = '/movie_ratings/sorted/0' THEN 'best_movies'
         WHEN path = '/movie_ratings/sorted/1' THEN 'worst_movies'
         ELSE 'other' END AS route,
    CASE WHEN starts_with(path, '/move_ratings/') AND upper(method) = 'GET' THEN substring(path, 15)
         ELSE formValue END AS id_text
  FROM one),
parsed AS (
  SELECT *, CASE WHEN regexp_matches(trim(id_text, ' '), '^[0-9]+$') THEN TRY_CAST(trim(id_text, ' ') AS BIGINT) END AS id
  FROM routed)
SELECT request_id, requested_at, route,
  CASE WHEN route IN ('recommend_movies', 'recommend_users', 'movie_rating') THEN id END AS target_id,
  CASE WHEN route IN ('recommend_movies', 'recommend_users', 'movie_rating') AND id IS NULL THEN 'bad_id' ELSE 'ok' END AS status
FROM parsed)
"""


_VALID = """valid AS (
  SELECT userId AS user_id, movieId AS movie_id, rating FROM movie_ratings
  WHERE userId IS NOT NULL AND movieId IS NOT NULL AND rating IS NOT NULL AND timestamp IS NOT NULL
    AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
    AND timestamp >= 788918400 AND timestamp < 1709251200),
title_counts AS (SELECT movieId, title, count(*) AS n FROM movie_catalog GROUP BY movieId, title),
titles AS (SELECT movieId AS movie_id, title FROM (
  SELECT *, row_number() OVER (PARTITION BY movieId ORDER BY n DESC, title) AS k FROM title_counts) WHERE k = 1),
means AS (SELECT a.movie_id, t.title, a.avg_rating FROM
  (SELECT movie_id, avg(rating) AS avg_rating FROM valid GROUP BY movie_id) a
  LEFT JOIN titles t ON a.movie_id = t.movie_id)"""

ANSWER_MOVIE_RATING_REQUESTS_SQL = (
    "WITH " + _VALID + ",\nreq AS (" + VALIDATE_APP_REQUESTS_SQL + ")\n"
    + """SELECT request_id, m.movie_id, m.title, m.avg_rating
FROM req JOIN means m ON req.target_id = m.movie_id
WHERE route = 'movie_rating' AND status = 'ok'"""
)

ANSWER_LISTING_REQUESTS_SQL = (
    "WITH " + _VALID + ",\nreq AS (" + VALIDATE_APP_REQUESTS_SQL + """),
pages AS (
  SELECT 'movie_ratings_page' AS route, CAST(row_number() OVER (ORDER BY movie_id) AS INTEGER) AS rank, * FROM means
  UNION ALL
  SELECT 'best_movies', CAST(row_number() OVER (ORDER BY avg_rating DESC, movie_id) AS INTEGER), * FROM means
  UNION ALL
  SELECT 'worst_movies', CAST(row_number() OVER (ORDER BY avg_rating, movie_id) AS INTEGER), * FROM means)
SELECT request_id, rank, movie_id, title, avg_rating
FROM req JOIN pages p ON req.route = p.route
WHERE p.rank <= 50 AND status = 'ok'"""
)
