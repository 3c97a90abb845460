"""Per-movie facts derived from the catalog: years, decades, genre lists.

Titles are parsed once per movie, never per rating.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.genres import genre_text
from reelstats.functions.titles import (
    decade_label,
    keeps_prefix_year,
    title_tail,
    year_lenient,
    year_prefix,
    year_strict,
)
from reelstats.operators.stats import movie_avg_rating
from reelstats.sql_text import MOVIE_GENRES_CTE, MOVIES_CTE, TITLE_YEARS_CTE, VALID_RATINGS_CTE, with_ctes


def title_year_rules(movies: DataFrame) -> DataFrame:
    """Release year of each movie under the prefix, strict and lenient rules."""
    t = F.col("title")
    return movies.select(
        "movie_id",
        "title",
        title_tail(t).alias("tail"),
        keeps_prefix_year(t).alias("keep_prefix"),
        year_prefix(t).alias("year_prefix"),
        year_strict(t).alias("year_strict"),
        year_lenient(t).alias("year_lenient"),
        decade_label(year_lenient(t)).alias("decade"),
    )


def genre_lists(movies: DataFrame) -> DataFrame:
    """Each movie's genre list and the list joined back as comparable text."""
    return movies.select("movie_id", "genre_list", genre_text(F.col("genre_list")).alias("genre_text"))


def movie_facts(valid: DataFrame, movies: DataFrame) -> DataFrame:
    """One row per catalog movie: title, strict year, genres, rating count and mean.

    Ratings are reduced per movie first; the join is per-movie on both sides.
    """
    per_movie = movie_avg_rating(valid)
    return movies.join(per_movie, "movie_id", "left").select(
        "movie_id",
        "title",
        year_strict(F.col("title")).alias("year"),
        "genre_list",
        F.coalesce(F.col("n_ratings"), F.lit(0)).cast("bigint").alias("n_ratings"),
        "avg_rating",
    )


TITLE_YEAR_RULES_SQL = with_ctes(
    MOVIES_CTE,
    TITLE_YEARS_CTE,
    body="""SELECT movie_id, title, tail, keep_prefix, year_prefix, year_strict, year_lenient,
  CAST(year_lenient - ((year_lenient % 10) + 10) % 10 AS VARCHAR) || 's' AS decade
FROM title_years""",
)
GENRE_LISTS_SQL = with_ctes(
    MOVIES_CTE,
    MOVIE_GENRES_CTE,
    body="""SELECT m.movie_id, coalesce(g.genre_list, []) AS genre_list, coalesce(array_to_string(g.genre_list, '|'), '') AS genre_text
FROM movies m LEFT JOIN (
  SELECT movie_id, list(genre ORDER BY pos) AS genre_list FROM (
    SELECT movie_id, genre, min(pos) AS pos FROM genre_pieces WHERE genre <> '' GROUP BY movie_id, genre)
  GROUP BY movie_id) g ON m.movie_id = g.movie_id""",
)
MOVIE_FACTS_SQL = with_ctes(
    VALID_RATINGS_CTE,
    MOVIES_CTE,
    MOVIE_GENRES_CTE,
    TITLE_YEARS_CTE,
    body="""SELECT m.movie_id, m.title, y.year_strict AS year, coalesce(g.genre_list, []) AS genre_list,
  CAST(coalesce(a.n, 0) AS BIGINT) AS n_ratings, a.avg_rating
FROM movies m
JOIN title_years y ON m.movie_id = y.movie_id
LEFT JOIN (SELECT movie_id, count(*) AS n, avg(rating) AS avg_rating FROM valid GROUP BY movie_id) a ON m.movie_id = a.movie_id
LEFT JOIN (SELECT movie_id, list(genre ORDER BY pos) AS genre_list FROM (
    SELECT movie_id, genre, min(pos) AS pos FROM genre_pieces WHERE genre <> '' GROUP BY movie_id, genre)
  GROUP BY movie_id) g ON m.movie_id = g.movie_id""",
)


def dated_movies(movies: DataFrame) -> DataFrame:
    """Catalog movies whose title passes the prefix year rule (the training filter)."""
    return movies.where(keeps_prefix_year(F.col("title"))).select("movie_id", "title", "genres")


def release_year(movies: DataFrame) -> DataFrame:
    """Prefix-rule movies with their year (null when the tail is not a number)."""
    return movies.where(keeps_prefix_year(F.col("title"))).select(
        "movie_id", "title", year_prefix(F.col("title")).alias("year")
    )


def release_year_strict(movies: DataFrame) -> DataFrame:
    """Movies whose tail is a four-digit year starting with 1 or 2."""
    y = year_strict(F.col("title"))
    return movies.select("movie_id", "title", y.alias("year")).where(F.col("year").isNotNull())


def release_decade(movies: DataFrame) -> DataFrame:
    """Movies with a lenient year, with their decade."""
    y = year_lenient(F.col("title"))
    return movies.select(
        "movie_id",
        "title",
        y.alias("year"),
        decade_label(y).alias("decade"),
    ).where(F.col("year").isNotNull())


def split_genres(movies: DataFrame) -> DataFrame:
    """One row per movie and genre, with the genre's place in the list."""
    return movies.select("movie_id", F.posexplode("genre_list").alias("pos", "genre")).select(
        "movie_id", (F.col("pos") + 1).cast("int").alias("position"), "genre"
    )


def genres_to_string(movies: DataFrame) -> DataFrame:
    """Each movie's cleaned genre list as comparable text."""
    return movies.select("movie_id", genre_text(F.col("genre_list")).alias("genre_text"))


DATED_MOVIES_SQL = with_ctes(
    MOVIES_CTE, TITLE_YEARS_CTE,
    body="SELECT m.movie_id, m.title, m.genres FROM movies m JOIN title_years y ON m.movie_id = y.movie_id WHERE keep_prefix",
)
RELEASE_YEAR_SQL = with_ctes(
    MOVIES_CTE, TITLE_YEARS_CTE, body="SELECT movie_id, title, year_prefix AS year FROM title_years WHERE keep_prefix"
)
RELEASE_YEAR_STRICT_SQL = with_ctes(
    MOVIES_CTE, TITLE_YEARS_CTE,
    body="SELECT movie_id, title, year_strict AS year FROM title_years WHERE year_strict IS NOT NULL",
)
RELEASE_DECADE_SQL = with_ctes(
    MOVIES_CTE, TITLE_YEARS_CTE,
    body="""SELECT movie_id, title, year_lenient AS year,
  CAST(year_lenient - ((year_lenient % 10) + 10) % 10 AS VARCHAR) || 's' AS decade
FROM title_years WHERE year_lenient IS NOT NULL""",
)
SPLIT_GENRES_SQL = with_ctes(
    MOVIES_CTE, MOVIE_GENRES_CTE,
    body="""SELECT movie_id, CAST(row_number() OVER (PARTITION BY movie_id ORDER BY pos) AS INTEGER) AS position, genre
FROM (SELECT movie_id, genre, min(pos) AS pos FROM genre_pieces WHERE genre <> '' GROUP BY movie_id, genre)""",
)
GENRES_TO_STRING_SQL = with_ctes(
    MOVIES_CTE, MOVIE_GENRES_CTE,
    body="""SELECT m.movie_id, coalesce(array_to_string(g.genre_list, '|'), '') AS genre_text
FROM movies m LEFT JOIN (
  SELECT movie_id, list(genre ORDER BY pos) AS genre_list FROM (
    SELECT movie_id, genre, min(pos) AS pos FROM genre_pieces WHERE genre <> '' GROUP BY movie_id, genre)
  GROUP BY movie_id) g ON m.movie_id = g.movie_id""",
)
