"""The dataset's documented rules, checked across ratings, tags, movies and links."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.functions.validity import rating_on_grid

# The genre names that the dataset's description lists.
GENRES = [
    "Action", "Adventure", "Animation", "Children's", "Comedy", "Crime", "Documentary", "Drama", "Fantasy", "Film-Noir",
    "Horror", "Musical", "Mystery", "Romance", "Sci-Fi", "Thriller", "War", "Western", "(no genres listed)",
]


def _movie_facts(tables: dict[str, DataFrame]) -> DataFrame:
    """Per movie id that any table names: catalog rows, and whether it has links and is rated or tagged."""
    source = lambda name: tables[name].select("movieId", F.lit(name).alias("source"))
    named = reduce(DataFrame.union, map(source, ["movie_catalog", "movie_links", "movie_ratings", "movie_tags"]))
    rows = named.where("movieId is not null").groupBy("movieId")
    in_ = lambda *names: F.count_if(F.col("source").isin(*names))
    return rows.agg(in_("movie_catalog").alias("n_catalog"), in_("movie_links").alias("n_links"), in_("movie_ratings", "movie_tags").alias("n_used"))


def rules() -> dict[str, dict[str, Column]]:
    """For each table the condition that a row keeps under each of its rules.

    Conditions may use the counts of :func:`_movie_facts`; null counts as broken.
    """
    in_catalog = F.col("n_catalog") > 0
    pieces = F.split("genres", r"\|")
    return {
        "movie_ratings": {"rating_scale": rating_on_grid(F.col("rating")), "rating_movie": in_catalog},
        "movie_tags": {"tag_movie": in_catalog},
        "movie_links": {"link_movie": in_catalog},
        "movie_catalog": {
            "movie_once": F.col("n_catalog") == 1,
            "movie_link": F.col("n_links") > 0,
            "movie_used": F.col("n_used") > 0,
            "title_year": F.col("title").rlike(r"\([0-9]{4}\)\z"),
            "genre_names": F.size(F.array_except(pieces, F.array(*map(F.lit, GENRES)))) == 0,
        },
    }


def breaking_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """``rule, table_name, row``: every row under each rule that it breaks, as JSON with its null fields.

    Each table is read once for all of its rules.
    """
    facts = _movie_facts(tables)
    parts = []
    for name, conditions in rules().items():
        table = tables[name]
        broken = F.array(*[F.when(~F.coalesce(keeps, F.lit(False)), F.lit(rule)) for rule, keeps in conditions.items()])
        row = F.to_json(F.struct(*table.columns), {"ignoreNullFields": "false"})
        listed = table.join(facts, "movieId", "left").select(F.explode(F.array_compact(broken)).alias("rule"), F.lit(name).alias("table_name"), row.alias("row"))
        parts.append(listed)
    return reduce(DataFrame.union, parts)


def audit_summary(tables: dict[str, DataFrame], breaking: DataFrame) -> DataFrame:
    """``rule, n_checked, n_bad`` for every rule, kept or not."""
    names = {name: F.array(*map(F.lit, conditions)) for name, conditions in rules().items()}
    checked = reduce(DataFrame.union, [tables[n].agg(F.count("*").alias("n_checked")).select(F.explode(listed).alias("rule"), "n_checked") for n, listed in names.items()])
    bad = breaking.groupBy("rule").agg(F.count("*").alias("n_bad"))
    return checked.join(bad, "rule", "left").select("rule", "n_checked", F.coalesce("n_bad", F.lit(0)).alias("n_bad"))


_GENRE_LIST_SQL = ", ".join("'" + g.replace("'", "''") + "'" for g in GENRES)
AUDIT_DATASET_SQL = f"""
WITH ids AS (SELECT DISTINCT movieId FROM movie_catalog),
used AS (SELECT movieId FROM movie_ratings UNION SELECT movieId FROM movie_tags),
repeated AS (SELECT movieId FROM movie_catalog GROUP BY movieId HAVING count(*) > 1),
checks AS (
  SELECT 'rating_scale' AS rule, coalesce(rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0), false) AS ok FROM movie_ratings
  UNION ALL SELECT 'rating_movie', coalesce(movieId IN (FROM ids), false) FROM movie_ratings
  UNION ALL SELECT 'tag_movie', coalesce(movieId IN (FROM ids), false) FROM movie_tags
  UNION ALL SELECT 'link_movie', coalesce(movieId IN (FROM ids), false) FROM movie_links
  UNION ALL SELECT 'movie_once', movieId NOT IN (FROM repeated) FROM movie_catalog
  UNION ALL SELECT 'movie_link', movieId IN (SELECT movieId FROM movie_links) FROM movie_catalog
  UNION ALL SELECT 'movie_used', movieId IN (FROM used WHERE movieId IS NOT NULL) FROM movie_catalog
  UNION ALL SELECT 'title_year', coalesce(regexp_matches(title, '\\([0-9]{{4}}\\)\\z'), false) FROM movie_catalog
  UNION ALL SELECT 'genre_names', coalesce(len(list_filter(string_split(genres, '|'), lambda g: g NOT IN ({_GENRE_LIST_SQL}))) = 0, false) FROM movie_catalog)
SELECT rule, count(*) AS n_checked, count(*) FILTER (NOT ok) AS n_bad FROM checks GROUP BY rule"""
