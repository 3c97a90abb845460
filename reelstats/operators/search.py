"""A word index over titles and tags, for finding movies by what they are called."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.words import search_words
from reelstats.sql_text import MOVIES_CTE, with_ctes


def movie_search_index(movies: DataFrame, raw_tags: DataFrame) -> DataFrame:
    """``word, movie_id, in_title, n_taggers``: one row per word and catalog movie whose title or tags hold it.

    Case, accents and spacing don't matter. ``n_taggers`` counts the distinct
    users with a tag holding the word; tags of unknown movies are left out.
    """
    titles = movies.select("movie_id", F.lit(None).cast("bigint").alias("user_id"), F.lit(True).alias("in_title"), F.col("title").alias("text"))
    known = raw_tags.where("tag is not null").join(movies.select(F.col("movie_id").alias("movieId")), "movieId", "left_semi")
    tags = known.select(F.col("movieId").alias("movie_id"), F.col("userId").alias("user_id"), F.lit(False).alias("in_title"), F.col("tag").alias("text")).distinct()
    return (
        titles.unionByName(tags)
        .select(F.explode(F.array_distinct(search_words(F.col("text")))).alias("word"), "movie_id", "user_id", "in_title")
        .groupBy("word", "movie_id")
        .agg(F.bool_or("in_title").alias("in_title"), F.count_distinct("user_id").alias("n_taggers"))
    )


def write_search_index(index: DataFrame, path: str) -> None:
    """Write the index in order of its words, so that a search skips the files and row groups of all others.

    A word of very many movies spreads over several files.
    """
    index.repartitionByRange("word", "movie_id").sortWithinPartitions("word", "movie_id").write.mode("overwrite").parquet(path)


def find_movies(index: DataFrame, text: str) -> DataFrame:
    """The movies that hold every word of ``text``: ``movie_id, n_in_title, n_taggers``, summed over the words.

    A text without words finds nothing.
    """
    asked = index.sparkSession.range(1).select(F.array_distinct(search_words(F.lit(text)))).head()[0]
    return (
        index.where(F.col("word").isin(asked))
        .groupBy("movie_id")
        .agg(F.count("*").alias("n_words"), F.count_if("in_title").alias("n_in_title"), F.sum("n_taggers").alias("n_taggers"))
        .where(F.col("n_words") == len(asked))
        .drop("n_words")
    )


# strip_accents also removes marks of other scripts than those this index removes; titles and tags hold none.
MOVIE_SEARCH_INDEX_SQL = with_ctes(
    MOVIES_CTE,
    """texts AS (
  SELECT movie_id, NULL AS user_id, true AS in_title, title AS text FROM movies
  UNION ALL
  SELECT movieId, userId, false, tag FROM movie_tags WHERE movieId IN (SELECT movie_id FROM movies))""",
    r"""found AS (
  SELECT unnest(regexp_extract_all(nfc_normalize(strip_accents(lower(text))), '[\p{L}\p{N}][\p{L}\p{N}\p{M}]*')) AS word,
         movie_id, user_id, in_title FROM texts)""",
    body="SELECT word, movie_id, bool_or(in_title) AS in_title, count(DISTINCT user_id) AS n_taggers FROM found GROUP BY word, movie_id",
)
