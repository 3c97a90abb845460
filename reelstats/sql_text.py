"""Building blocks for the DuckDB SQL that states what a query returns.

Each operator module keeps, beside its code, SQL constants over the raw tables
(registered as views under their own names). The tests run them in DuckDB
and compare the rows with the Spark result. These fragments are the shared
common table expressions.
"""

from __future__ import annotations

# Valid ratings in canonical form.
VALID_RATINGS_CTE = """valid AS (
  SELECT userId AS user_id, movieId AS movie_id, rating,
         make_timestamp(timestamp * 1000000) AS rated_at, timestamp AS epoch_s
  FROM movie_ratings
  WHERE userId IS NOT NULL AND movieId IS NOT NULL AND rating IS NOT NULL
    AND timestamp IS NOT NULL
    AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
    AND timestamp >= 788918400 AND timestamp < 1709251200)"""

# One row per catalog movie: most frequent title (ties: smallest), and the
# smallest non-null genres among rows carrying that title.
MOVIES_CTE = """title_counts AS (
  SELECT movieId, title, count(*) AS n, min(genres) AS genres
  FROM movie_catalog GROUP BY movieId, title),
movies AS (
  SELECT movieId AS movie_id, title, genres, n_rows FROM (
    SELECT *, sum(n) OVER (PARTITION BY movieId) AS n_rows,
           row_number() OVER (PARTITION BY movieId ORDER BY n DESC, title) AS pick
    FROM title_counts)
  WHERE pick = 1)"""

# Genre list per movie (split on '|', trimmed, empties and repeats dropped).
MOVIE_GENRES_CTE = """genre_pieces AS (
  SELECT movie_id, trim(p.piece, ' \t\n\r\x0b\x0c') AS genre, p.pos
  FROM movies, unnest(string_split(coalesce(genres, ''), '|')) WITH ORDINALITY AS p(piece, pos)),
movie_genres AS (
  SELECT movie_id, genre FROM (
    SELECT movie_id, genre, row_number() OVER (PARTITION BY movie_id, genre ORDER BY pos) AS k
    FROM genre_pieces WHERE genre <> '')
  WHERE k = 1)"""

# Release-year rules on the title's tail (the 4 code points starting 5 from the end).
TITLE_YEARS_CTE = """title_tails AS (
  SELECT movie_id, title,
         substring(title, greatest(length(title) - 4, 1), greatest(least(4, length(title) - 1), 0)) AS tail
  FROM movies),
title_years AS (
  SELECT movie_id, title, tail,
         regexp_matches(tail, '^[12]') AS keep_prefix,
         CASE WHEN regexp_matches(tail, '^[12]') AND regexp_matches(tail, '^ *[+-]?[0-9]+ *$')
              THEN CAST(trim(tail) AS INTEGER) END AS year_prefix,
         CASE WHEN regexp_matches(tail, '^[12][0-9]{3}$') THEN CAST(tail AS INTEGER) END AS year_strict,
         CASE WHEN regexp_matches(tail, '^ *[+-]?[0-9]+ *$') THEN CAST(trim(tail) AS INTEGER) END AS year_lenient
  FROM title_tails)"""


def with_ctes(*ctes: str, body: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n" + body
