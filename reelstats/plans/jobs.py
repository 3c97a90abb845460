"""Analytics jobs: cleaning, lookups, joins, profiles, statistics, rankings.

Each function reads the raw tables under ``data_dir`` and returns the
query's DataFrame; jobs that must leave a table behind write it under the
session's checkpoint folder and return the table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators import audit, catalog, clean, films, joins, lookups, past, profile, rankings, search, stats, tags
from reelstats.plans.inputs import Inputs
from reelstats.session import scratch_path
from reelstats.sources.raw import RAW_SCHEMAS, RAW_TABLES, table_path


# ---------------------------------------------------------------- cleaning
def ingest_ratings(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Validate every raw rating; write the canonical table and the quarantine
    side by side; return the canonical table as written.

    A rerun with the same ``target`` folder replaces both tables. Without one,
    each run writes to a new folder of the shared scratch space.
    """
    t = Inputs(spark, data_dir)
    root = target or scratch_path(spark, "ingest_ratings")
    write_ratings_tables(t.raw("movie_ratings"), root)
    return spark.read.parquet(f"{root}/ratings")


def write_ratings_tables(raw_ratings: DataFrame, root: str) -> None:
    """Write ``<root>/ratings`` and ``<root>/rating_rejects``.

    Both writes overwrite, so a rerun after a stop leaves the same tables,
    never a second copy.
    """
    clean.valid_ratings(raw_ratings).write.mode("overwrite").parquet(f"{root}/ratings")
    clean.rating_rejects(raw_ratings).write.mode("overwrite").parquet(f"{root}/rating_rejects")


def rating_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    root = scratch_path(spark, "ingest_ratings")
    write_ratings_tables(t.raw("movie_ratings"), root)
    return spark.read.parquet(f"{root}/rating_rejects")


def ingest_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    path = scratch_path(spark, "ingest_movies")
    t.movies.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def ingest_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    path = scratch_path(spark, "ingest_tags")
    clean.canonical_tags(t.raw("movie_tags")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def ingest_links(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    path = scratch_path(spark, "ingest_links")
    clean.canonical_links(t.raw("movie_links")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- lookups
def top_user_id(valid: DataFrame) -> int | None:
    """The most active user (ties: smallest id): a data-derived lookup key."""
    row = valid.groupBy("user_id").count().orderBy(F.desc("count"), "user_id").select("user_id").first()
    return None if row is None else row[0]


def top_movie_id(valid: DataFrame) -> int | None:
    """The most rated movie (ties: smallest id)."""
    row = valid.groupBy("movie_id").count().orderBy(F.desc("count"), "movie_id").select("movie_id").first()
    return None if row is None else row[0]


def top_pair(valid: DataFrame) -> tuple[int, int] | None:
    """The most repeated (user, movie) pair (ties: smallest ids)."""
    row = (
        valid.groupBy("user_id", "movie_id")
        .count()
        .orderBy(F.desc("count"), "user_id", "movie_id")
        .select("user_id", "movie_id")
        .first()
    )
    return None if row is None else (row[0], row[1])


def ratings_by_user(spark: SparkSession, data_dir: str, user_id: int | None = None) -> DataFrame:
    t = Inputs(spark, data_dir)
    uid = top_user_id(t.valid) if user_id is None else user_id
    return lookups.ratings_by_user(t.valid, -1 if uid is None else uid)


def ratings_by_movie(spark: SparkSession, data_dir: str, movie_id: int | None = None) -> DataFrame:
    t = Inputs(spark, data_dir)
    mid = top_movie_id(t.valid) if movie_id is None else movie_id
    return lookups.ratings_by_movie(t.valid, -1 if mid is None else mid)


def ratings_by_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings of every movie that carries a tag (ids given as a table)."""
    t = Inputs(spark, data_dir)
    tagged = t.raw("movie_tags").select("movieId")
    return lookups.ratings_by_movies(t.valid, tagged)


def rating_by_user_and_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    pair = top_pair(t.valid) or (-1, -1)
    return lookups.rating_by_user_and_movie(t.valid, *pair)


def ratings_above(spark: SparkSession, data_dir: str, threshold: float = 4.0) -> DataFrame:
    return lookups.ratings_above(Inputs(spark, data_dir).valid, threshold)


def recent_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.recent_ratings(Inputs(spark, data_dir).valid)


def ratings_head(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    return lookups.ratings_head(Inputs(spark, data_dir).valid, n)


def distinct_ids(spark: SparkSession, data_dir: str, kind: str = "user") -> DataFrame:
    return lookups.distinct_ids(Inputs(spark, data_dir).valid, kind)


def id_subset(spark: SparkSession, data_dir: str, kind: str = "user", n: int = 3) -> DataFrame:
    return lookups.id_subset(Inputs(spark, data_dir).valid, kind, n)


def movie_title(spark: SparkSession, data_dir: str, movie_id: int | None = None) -> DataFrame:
    t = Inputs(spark, data_dir)
    mid = top_movie_id(t.valid) if movie_id is None else movie_id
    return lookups.movie_title(t.movies, -1 if mid is None else mid)


# ---------------------------------------------------------------- joins
def join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return joins.join_inner(t.valid, t.movies, t.catalog_rows)


def join_left(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return joins.join_left(t.valid, t.movies, t.catalog_rows)


def join_right(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return joins.join_right(t.valid, t.movies, t.catalog_rows)


def attach_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return stats.movie_means_with_titles(t.valid, t.movies, t.catalog_rows)


# ---------------------------------------------------------------- profiles
def _raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    t = Inputs(spark, data_dir)
    return {name: t.raw(name) for name in RAW_TABLES if name in RAW_SCHEMAS}


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns as the files have them, columns beyond the declared schema included."""
    return profile.table_shape({name: spark.read.parquet(table_path(data_dir, name)) for name in RAW_SCHEMAS})


def duplicate_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.duplicate_row_count(_raw_tables(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.null_counts(_raw_tables(spark, data_dir))


# ---------------------------------------------------------------- catalog facts
def title_year_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.title_year_rules(Inputs(spark, data_dir).movies)


def genre_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.genre_lists(Inputs(spark, data_dir).movies)


def movie_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the movie facts table and return it as written."""
    t = Inputs(spark, data_dir)
    path = scratch_path(spark, "movie_facts")
    catalog.movie_facts(t.valid, t.movies).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def rating_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    from reelstats.functions.times import day_month_year

    v = Inputs(spark, data_dir).valid
    return v.select(
        "user_id",
        "movie_id",
        "rated_at",
        day_month_year(F.col("rated_at")).alias("updated_date"),
        F.year("rated_at").cast("int").alias("rating_year"),
    )


# ---------------------------------------------------------------- statistics
def movie_avg_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.movie_avg_rating(Inputs(spark, data_dir).valid)


def rounded_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.rounded_means(Inputs(spark, data_dir).valid)


def movie_avg_rating_by_id(spark: SparkSession, data_dir: str, movie_id: int | None = None) -> DataFrame:
    t = Inputs(spark, data_dir)
    mid = top_movie_id(t.valid) if movie_id is None else movie_id
    return stats.movie_avg_rating_by_id(t.valid, t.movies, -1 if mid is None else mid)


def movie_avg_rating_above(spark: SparkSession, data_dir: str, threshold: float = 2.0) -> DataFrame:
    t = Inputs(spark, data_dir)
    return stats.movie_avg_rating_above(t.valid, t.movies, threshold, t.catalog_rows)


def movie_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return stats.movie_stats(t.valid, t.movies, t.catalog_rows)


def user_stats(spark: SparkSession, data_dir: str, with_titles: bool = True) -> DataFrame:
    t = Inputs(spark, data_dir)
    return stats.user_stats(t.valid, t.movies, with_titles, t.catalog_rows)


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.rating_histogram(Inputs(spark, data_dir).valid)


def movie_mean_histogram(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    return stats.movie_mean_histogram(Inputs(spark, data_dir).valid, bins)


def movie_mean_histogram_auto(spark: SparkSession, data_dir: str) -> DataFrame:
    """The histogram with as many bins as the data ask for."""
    return stats.movie_mean_histogram(Inputs(spark, data_dir).valid, "auto")


def movies_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.movies_per_genre(Inputs(spark, data_dir).movies)


def movie_mean_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.movie_mean_density(Inputs(spark, data_dir).valid)


def genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return stats.genre_counts(t.valid, t.movies, t.catalog_rows)


def genre_share(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return stats.genre_share(stats.genre_counts(t.valid, t.movies, t.catalog_rows))


def ratings_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.ratings_per_year(Inputs(spark, data_dir).valid)


def avg_rating_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return stats.avg_rating_by_decade(t.valid, t.movies, t.catalog_rows)


def genre_year_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return stats.genre_year_ratings(t.valid, t.movies, t.catalog_rows)


def genre_decade_means(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return stats.genre_decade_means(t.valid, t.movies, t.catalog_rows)


def recent_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.recent_user_activity(Inputs(spark, data_dir).valid)


def approx_distinct_raters_by_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.approx_distinct_raters_by_movie(Inputs(spark, data_dir).valid)


def approx_active_users_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.approx_active_users_per_year(Inputs(spark, data_dir).valid)


def approx_median_rating_by_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.median_rating_by_movie(Inputs(spark, data_dir).valid)


# ---------------------------------------------------------------- rankings
def most_rated_movies(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    t = Inputs(spark, data_dir)
    return rankings.most_rated_movies(t.valid, t.movies, k, t.catalog_rows)


def highest_rated_movies(spark: SparkSession, data_dir: str, k: int = 5, min_ratings: int = 1) -> DataFrame:
    t = Inputs(spark, data_dir)
    return rankings.highest_rated_movies(t.valid, t.movies, k, min_ratings, t.catalog_rows)


def most_active_users(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    t = Inputs(spark, data_dir)
    return rankings.most_active_users(t.valid, t.movies, k, t.catalog_rows)


def highest_rating_users(spark: SparkSession, data_dir: str, k: int = 5, min_ratings: int = 1) -> DataFrame:
    t = Inputs(spark, data_dir)
    return rankings.highest_rating_users(t.valid, t.movies, k, min_ratings, t.catalog_rows)


def top_recent_users(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return rankings.top_recent_users(Inputs(spark, data_dir).valid, k)


def recent_users_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.recent_users_ranked(Inputs(spark, data_dir).valid)


def movie_avg_page(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    t = Inputs(spark, data_dir)
    return rankings.movie_avg_page(t.valid, t.movies, k, t.catalog_rows)


def best_movies(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    t = Inputs(spark, data_dir)
    return rankings.best_movies(t.valid, t.movies, k, t.catalog_rows)


def worst_movies(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    t = Inputs(spark, data_dir)
    return rankings.worst_movies(t.valid, t.movies, k, t.catalog_rows)


RATING_DATE_PARTS_SQL = """
SELECT userId AS user_id, movieId AS movie_id, make_timestamp(timestamp * 1000000) AS rated_at,
       strftime(make_timestamp(timestamp * 1000000), '%d-%m-%Y') AS updated_date,
       CAST(year(make_timestamp(timestamp * 1000000)) AS INTEGER) AS rating_year
FROM movie_ratings
WHERE userId IS NOT NULL AND movieId IS NOT NULL AND rating IS NOT NULL AND timestamp IS NOT NULL
  AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
  AND timestamp >= 788918400 AND timestamp < 1709251200
"""


# ---------------------------------------------------------------- building blocks
def rating_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.rating_triples(Inputs(spark, data_dir).valid)


def normalize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.normalize_columns(Inputs(spark, data_dir).raw("movie_ratings"))


def epoch_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw rating time with its UTC wall-clock time."""
    raw = Inputs(spark, data_dir).raw("movie_ratings").select("timestamp").distinct()
    return raw.select("timestamp", clean.epoch_to_timestamp(F.col("timestamp")).alias("rated_at"))


def dated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.dated_movies(Inputs(spark, data_dir).movies)


def release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.release_year(Inputs(spark, data_dir).movies)


def release_year_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.release_year_strict(Inputs(spark, data_dir).movies)


def release_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.release_decade(Inputs(spark, data_dir).movies)


def split_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.split_genres(Inputs(spark, data_dir).movies)


def genres_to_string(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.genres_to_string(Inputs(spark, data_dir).movies)


# ---------------------------------------------------------------- audit and tags
def audit_dataset(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Checked and breaking rows per rule; every breaking row is written to ``target``,
    by default a new scratch folder."""
    t = Inputs(spark, data_dir)
    tables = {name: t.raw(name) for name in audit.rules()}
    path = target or scratch_path(spark, "rule_breaks")
    audit.breaking_rows(tables).write.mode("overwrite").partitionBy("rule").parquet(path)
    breaking = spark.read.schema("table_name string, row string, rule string").parquet(path)
    return audit.audit_summary(tables, breaking)


def tag_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return tags.tag_usage(Inputs(spark, data_dir).raw("movie_tags"))


# ---------------------------------------------------------------- films, search and features
def merge_movie_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return films.merge_movie_ids(t.movies, t.valid)


def movie_search_index(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The word index as written to ``target``, by default a new scratch folder."""
    t = Inputs(spark, data_dir)
    path = target or scratch_path(spark, "movie_search_index")
    search.write_search_index(search.movie_search_index(t.movies, t.raw("movie_tags")), path)
    return spark.read.parquet(path)


def past_rating_features(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The feature table as written to ``target``, by default a new scratch folder."""
    path = target or scratch_path(spark, "past_rating_features")
    past.past_rating_features(Inputs(spark, data_dir).raw("movie_ratings")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
