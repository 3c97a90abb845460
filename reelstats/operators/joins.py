"""Ratings joined to the movie catalog.

All joins are equi-joins on ``movie_id`` against the catalog reduced to one
row per movie, so a repeated catalog id never multiplies ratings. The movie
side is broadcast only when the caller passes an upper bound of its rows that
is within :data:`DEFAULT_BROADCAST_ROWS`; otherwise it is a shuffle join and
adaptive execution splits the blockbuster's skewed partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelstats.functions.sizing import DEFAULT_BROADCAST_ROWS, broadcast_if_within
from reelstats.sql_text import MOVIES_CTE, VALID_RATINGS_CTE, with_ctes


def movie_side(movies: DataFrame, catalog_rows: int | None, columns: list[str]) -> DataFrame:
    side = movies.select("movie_id", *columns)
    if catalog_rows is None:
        return side
    return broadcast_if_within(side, catalog_rows, DEFAULT_BROADCAST_ROWS)


def join_inner(valid: DataFrame, movies: DataFrame, catalog_rows: int | None = None) -> DataFrame:
    """Ratings of catalog movies with title and genres; unknown movies drop out."""
    side = movie_side(movies, catalog_rows, ["title", "genres"])
    return valid.join(side, "movie_id", "inner").select(
        "user_id", "movie_id", "rating", "rated_at", "title", "genres"
    )


def join_left(valid: DataFrame, movies: DataFrame, catalog_rows: int | None = None) -> DataFrame:
    """Every rating; title and genres are null for a movie not in the catalog."""
    side = movie_side(movies, catalog_rows, ["title", "genres"])
    return valid.join(side, "movie_id", "left").select(
        "user_id", "movie_id", "rating", "rated_at", "title", "genres"
    )


def join_right(valid: DataFrame, movies: DataFrame, catalog_rows: int | None = None) -> DataFrame:
    """The rows of :func:`join_left`, movie columns first (as the recommender
    prepares them). Written as a left join from the ratings side so the movie
    side stays the build side."""
    return join_left(valid, movies, catalog_rows).select(
        "movie_id", "title", "genres", "user_id", "rating", "rated_at"
    )


def attach_titles(per_movie: DataFrame, movies: DataFrame, catalog_rows: int | None = None) -> DataFrame:
    """Add ``title`` to a per-movie result (null for movies not in the catalog)."""
    side = movie_side(movies, catalog_rows, ["title"])
    return per_movie.join(side, "movie_id", "left")


JOIN_INNER_SQL = with_ctes(
    VALID_RATINGS_CTE,
    MOVIES_CTE,
    body="SELECT user_id, v.movie_id, rating, rated_at, title, genres FROM valid v JOIN movies m ON v.movie_id = m.movie_id",
)
JOIN_LEFT_SQL = with_ctes(
    VALID_RATINGS_CTE,
    MOVIES_CTE,
    body="SELECT user_id, v.movie_id, rating, rated_at, title, genres FROM valid v LEFT JOIN movies m ON v.movie_id = m.movie_id",
)
JOIN_RIGHT_SQL = with_ctes(
    VALID_RATINGS_CTE,
    MOVIES_CTE,
    body="SELECT v.movie_id, title, genres, user_id, rating, rated_at FROM movies m RIGHT JOIN valid v ON v.movie_id = m.movie_id",
)
