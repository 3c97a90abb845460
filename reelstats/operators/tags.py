"""What users call movies: tags compared by their text, not by how it was typed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.functions.words import composed


def tag_text(tag: Column) -> Column:
    """In lower case and composed form, with every run of Unicode white space as one space and none at the ends."""
    return composed(F.lower(F.trim(F.regexp_replace(tag, r"(?U)\s+", " "))))


def tag_usage(raw_tags: DataFrame) -> DataFrame:
    """``tag, n_taggers, n_movies``: distinct users and movies of each tag; null and empty tags are left out.

    Rows that repeat user, movie and written tag are dropped before their text is compared.
    """
    written = raw_tags.select("userId", "movieId", "tag").where("tag is not null").distinct()
    return (
        written.select("userId", "movieId", tag_text(F.col("tag")).alias("tag"))
        .where(F.col("tag") != "")
        .groupBy("tag")
        .agg(F.count_distinct("userId").alias("n_taggers"), F.count_distinct("movieId").alias("n_movies"))
    )


# White space here is what Unicode gives that property.
TAG_USAGE_SQL = """
WITH texts AS (
  SELECT userId, movieId, nfc_normalize(lower(trim(regexp_replace(tag, '[\\t-\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+', ' ', 'g')))) AS tag
  FROM movie_tags)
SELECT tag, count(DISTINCT userId) AS n_taggers, count(DISTINCT movieId) AS n_movies FROM texts WHERE tag <> '' GROUP BY tag"""
