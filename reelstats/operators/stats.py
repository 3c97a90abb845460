"""Statistics by movie, user, rating value, genre, year and decade.

Aggregates run before joins: ratings are first reduced per movie (partial
aggregation on the map side absorbs the blockbuster's skew), and only the
per-movie rows meet the catalog. Histograms and densities work on the few
distinct rounded means, never on a cross product of raw rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions.numeric import round_half_even
from reelstats.functions.titles import decade_label, decade_start, year_lenient
from reelstats.operators.joins import movie_side
from reelstats.operators.lookups import recent_ratings
from reelstats.sql_text import (
    MOVIE_GENRES_CTE,
    MOVIES_CTE,
    TITLE_YEARS_CTE,
    VALID_RATINGS_CTE,
    with_ctes,
)


def movie_avg_rating(valid: DataFrame) -> DataFrame:
    """Mean and count of all valid ratings per movie, catalog or not."""
    return valid.groupBy("movie_id").agg(
        F.avg("rating").alias("avg_rating"), F.count(F.lit(1)).alias("n_ratings")
    )


def rounded_means(valid: DataFrame) -> DataFrame:
    """Per-movie means rounded half to even to one and two decimals."""
    means = movie_avg_rating(valid)
    return means.select(
        "movie_id",
        "avg_rating",
        round_half_even(F.col("avg_rating"), 1).alias("avg_1"),
        round_half_even(F.col("avg_rating"), 2).alias("avg_2"),
    )


def movie_avg_rating_by_id(
    valid: DataFrame, movies: DataFrame, movie_id: int
) -> DataFrame:
    """Id, title and mean of one movie; no row when it has no valid rating."""
    mid = F.lit(int(movie_id)).cast("bigint")
    one = valid.where(F.col("movie_id") == mid).groupBy("movie_id").agg(F.avg("rating").alias("avg_rating"))
    titles = movies.where(F.col("movie_id") == mid).select("movie_id", "title")
    return one.join(titles, "movie_id", "left").select("movie_id", "title", "avg_rating")


def movie_means_with_titles(
    valid: DataFrame, movies: DataFrame, catalog_rows: int | None = None
) -> DataFrame:
    """Every rated movie's mean with its catalog title (null if not in the catalog)."""
    means = valid.groupBy("movie_id").agg(F.avg("rating").alias("avg_rating"))
    side = movie_side(movies, catalog_rows, ["title"])
    return means.join(side, "movie_id", "left").select("movie_id", "title", "avg_rating")


def movie_avg_rating_above(
    valid: DataFrame, movies: DataFrame, threshold: float = 2.0, catalog_rows: int | None = None
) -> DataFrame:
    """Mean per catalog movie of the ratings strictly above ``threshold``.

    Means are formed before the semi-join, so a movie with very many ratings
    reaches the shuffle as partial sums; Spark moves a broadcast semi-join
    below the aggregation by itself.
    """
    side = movie_side(movies, catalog_rows, [])
    above = valid.where(F.col("rating") > F.lit(float(threshold)))
    return above.groupBy("movie_id").agg(F.avg("rating").alias("avg_rating")).join(side, "movie_id", "left_semi")


def movie_stats(valid: DataFrame, movies: DataFrame, catalog_rows: int | None = None) -> DataFrame:
    """Count, mean and catalog title per rated movie (null title if unknown)."""
    per_movie = movie_avg_rating(valid)
    side = movie_side(movies, catalog_rows, ["title"])
    return per_movie.join(side, "movie_id", "left").select(
        "movie_id", "n_ratings", "avg_rating", "title"
    )


def user_counts(valid: DataFrame) -> DataFrame:
    return valid.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating")
    )


def user_titles(
    valid: DataFrame, movies: DataFrame, catalog_rows: int | None = None
) -> DataFrame:
    """Per user: count and mean of the ratings, and the titles of those of catalog
    movies, repeats included, ordered by movie id then time. One array per user:
    its size is that user's rating count."""
    side = movie_side(movies, catalog_rows, ["title"])
    entry = F.when(F.col("title").isNotNull(), F.struct("movie_id", "rated_at", "title"))
    return valid.join(side, "movie_id", "left").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.avg("rating").alias("avg_rating"),
        F.transform(F.array_sort(F.collect_list(entry)), lambda e: e["title"]).alias("titles"),
    )


def user_stats(
    valid: DataFrame,
    movies: DataFrame,
    with_titles: bool = True,
    catalog_rows: int | None = None,
) -> DataFrame:
    """Count, mean and ordered list of rated titles per user.

    ``with_titles=False`` skips the lists (a null column) for very heavy
    users; counts and means are plain aggregates either way.
    """
    if not with_titles:
        return user_counts(valid).withColumn("titles", F.lit(None).cast("array<string>"))
    return user_titles(valid, movies, catalog_rows)


def rating_histogram(valid: DataFrame) -> DataFrame:
    return valid.groupBy("rating").agg(F.count(F.lit(1)).alias("n_ratings"))


def _rounded_tenths(valid: DataFrame) -> DataFrame:
    """Per-movie mean in whole tenths of a star, rounded half to even."""
    return movie_avg_rating(valid).select(F.rint(F.col("avg_rating") * 10).cast("bigint").alias("t"))


def movie_mean_histogram(valid: DataFrame, bins: int | str = 10) -> DataFrame:
    """Equal-width binned counts of per-movie means rounded to one decimal.

    ``bins`` is their number, or ``"auto"`` for :func:`automatic_bins`. Binning is
    done on whole tenths with integer arithmetic, so edges do not depend on float
    error; the last bin is closed. Empty bins are listed. The counts per tenth
    are at most 46 rows, so the rest of the work is done on those.
    """
    if bins != "auto" and bins < 1:
        raise ValueError("bins must be at least 1")
    counts = {r.t: r.n for r in _rounded_tenths(valid).groupBy("t").agg(F.count("*").alias("n")).collect()}
    schema = "bin int, lower_edge double, upper_edge double, n_movies bigint"
    if not counts:
        return valid.sparkSession.createDataFrame([], schema)
    low, high = min(counts), max(counts)
    number = 1 if low == high else automatic_bins(counts) if bins == "auto" else bins
    held = [0] * number
    for tenth, n in counts.items():
        held[min(number - 1, (tenth - low) * number // max(1, high - low))] += n
    edge = lambda i: (low * number + i * (high - low)) / (10 * number)
    return valid.sparkSession.createDataFrame([(i + 1, edge(i), edge(i + 1), n) for i, n in enumerate(held)], schema)


def automatic_bins(counts: dict[int, int]) -> int:
    """The number of equal bins for whole values with their counts: the larger that the two
    common rules give, one by the number of values, one by their interquartile range.

    Whole numbers throughout: quartiles are kept in quarters, and the rules'
    logarithm and cube root are compared as powers.
    """
    n, spread = sum(counts.values()), max(counts) - min(counts)
    by_count = (n - 1).bit_length() + 1
    quarters = _at(counts, 3 * (n - 1)) - _at(counts, n - 1)
    if not quarters:
        return by_count
    by_range = 1
    while (by_range * quarters) ** 3 < 8 * spread**3 * n:
        by_range *= 2
    low = by_range // 2
    while low + 1 < by_range:
        middle = (low + by_range) // 2
        low, by_range = (middle, by_range) if (middle * quarters) ** 3 < 8 * spread**3 * n else (low, middle)
    return max(by_count, by_range)


def _at(counts: dict[int, int], place: int) -> int:
    """Four times the value at ``place`` quarters from the first, between neighbours in proportion."""
    whole, part = divmod(place, 4)
    upto, found = 0, []
    for value, n in sorted(counts.items()):
        upto += n
        while len(found) < 2 and whole + len(found) < upto:
            found.append(value)
    return 4 * found[0] + part * (found[-1] - found[0])


def movie_mean_density(valid: DataFrame, points: int = 200) -> DataFrame:
    """Gaussian kernel density of per-movie means (rounded to one decimal).

    Scott's bandwidth ``h = stddev_samp * n^(-1/5)``; ``points`` grid points
    from the least to the greatest value. The values are gathered as
    (value, multiplicity) pairs: rounded means take at most 46 distinct values
    between 0.5 and 5.0, so this array is bounded whatever the data size. No
    rows when fewer than two values or zero spread.
    """
    values = movie_avg_rating(valid).select((F.rint(F.col("avg_rating") * 10) / 10).alias("v"))
    by_value = values.groupBy("v").agg(F.count(F.lit(1)).alias("w"))
    summary = by_value.agg(
        F.sum("w").alias("n"),
        F.min("v").alias("lo"),
        F.max("v").alias("hi"),
        F.collect_list(F.struct("v", "w")).alias("vw"),
        # sample standard deviation from weighted moments
        F.sum(F.col("w") * F.col("v")).alias("s1"),
        F.sum(F.col("w") * F.col("v") * F.col("v")).alias("s2"),
    )
    mean = F.col("s1") / F.col("n")
    var = (F.col("s2") - F.col("n") * mean * mean) / (F.col("n") - 1)
    stats = summary.select(
        "n", "lo", "hi", "vw", (F.sqrt(F.greatest(var, F.lit(0.0))) * F.pow(F.col("n"), -0.2)).alias("h")
    ).where((F.col("n") >= 2) & (F.col("lo") < F.col("hi")))  # equal values can leave a tiny rounding error in h
    grid = stats.select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point")
    ).withColumn(
        "x", F.col("lo") + F.col("point") * (F.col("hi") - F.col("lo")) / F.lit(float(points - 1))
    )
    norm = F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi))
    kernel_sum = F.aggregate(
        F.col("vw"),
        F.lit(0.0),
        lambda acc, e: acc
        + e["w"] * F.exp(-0.5 * F.pow((F.col("x") - e["v"]) / F.col("h"), 2)),
    )
    return grid.select(
        F.col("point").cast("int").alias("point"), "x", (kernel_sum / norm).alias("density")
    )


def movies_per_genre(movies: DataFrame) -> DataFrame:
    """Catalog movies in each genre, rated or not."""
    return movies.select(F.explode("genre_list").alias("genre")).groupBy("genre").agg(F.count("*").alias("n_movies"))


def _movie_rating_sums(valid: DataFrame, *extra_keys) -> DataFrame:
    return valid.groupBy("movie_id", *extra_keys).agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")
    )


def genre_counts(valid: DataFrame, movies: DataFrame, catalog_rows: int | None = None) -> DataFrame:
    """Ratings per genre; a rating counts once for each genre of its movie."""
    per_movie = _movie_rating_sums(valid)
    side = movie_side(movies, catalog_rows, ["genre_list"])
    return (
        per_movie.join(side, "movie_id", "inner")
        .select(F.explode("genre_list").alias("genre"), "n")
        .groupBy("genre")
        .agg(F.sum("n").cast("bigint").alias("n_ratings"))
    )


def genre_share(genre_count_rows: DataFrame, named: int = 9) -> DataFrame:
    """The ``named`` most rated genres plus ``Others``, with percentage shares.

    The genre table is small (one row per distinct genre text), so the
    ranking window over all of it is cheap.
    """
    ranked = genre_count_rows.withColumn(
        "_rank", F.row_number().over(Window.orderBy(F.desc("n_ratings"), F.asc("genre")))
    )
    grouped = (
        ranked.withColumn(
            "genre", F.when(F.col("_rank") <= named, F.col("genre")).otherwise(F.lit("Others"))
        )
        .groupBy("genre")
        .agg(F.sum("n_ratings").cast("bigint").alias("n_ratings"))
    )
    total = F.sum("n_ratings").over(Window.partitionBy())
    return grouped.select(
        "genre", "n_ratings", (F.lit(100.0) * F.col("n_ratings") / total).alias("share_pct")
    )


def ratings_per_year(valid: DataFrame) -> DataFrame:
    return valid.groupBy(F.year("rated_at").alias("year")).agg(
        F.count(F.lit(1)).alias("n_ratings")
    )


def movie_decades(movies: DataFrame) -> DataFrame:
    """Lenient release year and decade of each catalog movie."""
    y = year_lenient(F.col("title"))
    return movies.select(
        "movie_id",
        "genre_list",
        decade_label(y).alias("decade"),
        decade_start(y).cast("int").alias("decade_start"),
    )


def avg_rating_by_decade(valid: DataFrame, movies: DataFrame, catalog_rows: int | None = None) -> DataFrame:
    """Mean of individual ratings per release decade (lenient rule); ratings of
    unknown movies or movies without a year are skipped."""
    per_movie = _movie_rating_sums(valid)
    decades = movie_side(movie_decades(movies), catalog_rows, ["decade", "decade_start"])
    return (
        per_movie.join(decades, "movie_id", "inner")
        .where(F.col("decade").isNotNull())
        .groupBy("decade", "decade_start")
        .agg(F.sum("s").alias("s"), F.sum("n").alias("n"))
        .select(
            "decade",
            "decade_start",
            (F.col("s") / F.col("n")).alias("avg_rating"),
            F.col("n").cast("bigint").alias("n_ratings"),
        )
    )


def genre_year_ratings(valid: DataFrame, movies: DataFrame, catalog_rows: int | None = None) -> DataFrame:
    """Ratings and mean per genre and UTC year the rating was given."""
    per_movie_year = _movie_rating_sums(valid, F.year("rated_at").alias("year"))
    side = movie_side(movies, catalog_rows, ["genre_list"])
    return (
        per_movie_year.join(side, "movie_id", "inner")
        .select(F.explode("genre_list").alias("genre"), "year", "n", "s")
        .groupBy("genre", "year")
        .agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
        .select(
            "genre",
            F.col("year").cast("int"),
            F.col("n").cast("bigint").alias("n_ratings"),
            (F.col("s") / F.col("n")).alias("avg_rating"),
        )
    )


def genre_decade_means(valid: DataFrame, movies: DataFrame, catalog_rows: int | None = None) -> DataFrame:
    """Ratings and mean per genre and release decade of the rated movie."""
    per_movie = _movie_rating_sums(valid)
    decades = movie_side(movie_decades(movies), catalog_rows, ["genre_list", "decade"])
    return (
        per_movie.join(decades, "movie_id", "inner")
        .where(F.col("decade").isNotNull())
        .select(F.explode("genre_list").alias("genre"), "decade", "n", "s")
        .groupBy("genre", "decade")
        .agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
        .select(
            "genre",
            "decade",
            F.col("n").cast("bigint").alias("n_ratings"),
            (F.col("s") / F.col("n")).alias("avg_rating"),
        )
    )


def recent_user_activity(valid: DataFrame) -> DataFrame:
    """Ratings per user within the last calendar year of the data."""
    return recent_ratings(valid).groupBy("user_id").agg(F.count(F.lit(1)).alias("n_ratings"))


def approx_distinct_raters_by_movie(valid: DataFrame, lg_entries: int = 14) -> DataFrame:
    """Estimated distinct raters per movie from mergeable theta sketches.

    A sketch keeps the 64-bit hashes of up to ``2^lg_entries`` users and counts
    them exactly; beyond that it holds a sample with a relative error of about
    ``2^(-lg_entries/2)`` (under 1% at 14). Sketches merge across tasks, so a
    blockbuster never gathers its raters in one place.
    """
    return valid.groupBy("movie_id").agg(_distinct_users(lg_entries).alias("n_users_approx"))


def _distinct_users(lg_entries: int) -> Column:
    return F.theta_sketch_estimate(F.theta_sketch_agg("user_id", lg_entries))


def approx_active_users_per_year(valid: DataFrame, lg_entries: int = 14) -> DataFrame:
    """Estimated distinct active users and exact rating count per UTC year."""
    return valid.groupBy(F.year("rated_at").alias("year")).agg(_distinct_users(lg_entries).alias("n_users_approx"), F.count("*").alias("n_ratings"))


def median_rating_by_movie(valid: DataFrame) -> DataFrame:
    """Lower median rating per movie, exactly, from a per-movie star histogram.

    Ratings take ten values, so each movie reduces to at most ten
    (value, count) rows before any window runs: the median search never sees
    more than ten rows per movie, however skewed the movie is.
    """
    hist = valid.groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("movie_id").orderBy("rating")
    running = hist.select(
        "movie_id",
        "rating",
        F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("upto"),
        F.sum("c").over(Window.partitionBy("movie_id")).alias("n"),
    )
    return (
        running.where(F.col("upto") >= F.ceil(F.col("n") / 2))
        .groupBy("movie_id")
        .agg(F.min("rating").alias("median_approx"), F.first("n").alias("n_ratings"))
        .select("movie_id", "median_approx", F.col("n_ratings").cast("bigint"))
    )


MOVIE_AVG_RATING_SQL = with_ctes(
    VALID_RATINGS_CTE,
    body="SELECT movie_id, avg(rating) AS avg_rating, count(*) AS n_ratings FROM valid GROUP BY movie_id",
)
ROUNDED_MEANS_SQL = with_ctes(
    VALID_RATINGS_CTE,
    body="""SELECT movie_id, avg(rating) AS avg_rating,
  round_even(avg(rating) * 10, 0) / 10 AS avg_1, round_even(avg(rating) * 100, 0) / 100 AS avg_2
FROM valid GROUP BY movie_id""",
)
ATTACH_TITLES_SQL = with_ctes(
    VALID_RATINGS_CTE,
    MOVIES_CTE,
    body="""SELECT a.movie_id, m.title, a.avg_rating FROM
  (SELECT movie_id, avg(rating) AS avg_rating FROM valid GROUP BY movie_id) a
  LEFT JOIN movies m ON a.movie_id = m.movie_id""",
)
MOVIE_AVG_RATING_OF_TOP_MOVIE_SQL = with_ctes(
    VALID_RATINGS_CTE,
    MOVIES_CTE,
    body="""SELECT a.movie_id, m.title, a.avg_rating FROM
  (SELECT movie_id, avg(rating) AS avg_rating FROM valid GROUP BY movie_id) a
  LEFT JOIN movies m ON a.movie_id = m.movie_id
WHERE a.movie_id = (SELECT movie_id FROM valid GROUP BY movie_id ORDER BY count(*) DESC, movie_id LIMIT 1)""",
)
MOVIE_AVG_RATING_ABOVE_SQL = with_ctes(
    VALID_RATINGS_CTE,
    body="""SELECT movie_id, avg(rating) AS avg_rating FROM valid
WHERE rating > 2 AND movie_id IN (SELECT movieId FROM movie_catalog) GROUP BY movie_id""",
)
MOVIE_STATS_SQL = with_ctes(
    VALID_RATINGS_CTE,
    MOVIES_CTE,
    body="""SELECT a.movie_id, a.n_ratings, a.avg_rating, m.title FROM
  (SELECT movie_id, count(*) AS n_ratings, avg(rating) AS avg_rating FROM valid GROUP BY movie_id) a
  LEFT JOIN movies m ON a.movie_id = m.movie_id""",
)
USER_STATS_SQL = with_ctes(
    VALID_RATINGS_CTE,
    MOVIES_CTE,
    body="""SELECT u.user_id, u.n_ratings, u.avg_rating, coalesce(t.titles, []) AS titles FROM
  (SELECT user_id, count(*) AS n_ratings, avg(rating) AS avg_rating FROM valid GROUP BY user_id) u
  LEFT JOIN (SELECT v.user_id, list(m.title ORDER BY v.movie_id, v.rated_at) AS titles
             FROM valid v JOIN movies m ON v.movie_id = m.movie_id GROUP BY v.user_id) t
  ON u.user_id = t.user_id""",
)
RATING_HISTOGRAM_SQL = with_ctes(
    VALID_RATINGS_CTE, body="SELECT rating, count(*) AS n_ratings FROM valid GROUP BY rating"
)
MOVIE_MEAN_HISTOGRAM_SQL = with_ctes(
    VALID_RATINGS_CTE,
    body=""", t AS (SELECT CAST(round_even(avg(rating) * 10, 0) AS BIGINT) AS t FROM valid GROUP BY movie_id),
b AS (SELECT min(t) AS lo, max(t) AS hi, CASE WHEN min(t) = max(t) THEN 1 ELSE 10 END AS nb FROM t),
placed AS (SELECT CASE WHEN hi = lo THEN 1 ELSE least(nb, CAST(floor((t - lo) * nb / (hi - lo)) AS INTEGER) + 1) END AS bin
           FROM t, b),
counts AS (SELECT bin, count(*) AS n FROM placed GROUP BY bin)
SELECT CAST(g.bin AS INTEGER) AS bin,
       (lo * nb + (g.bin - 1) * (hi - lo)) / (nb * 10.0) AS lower_edge,
       (lo * nb + g.bin * (hi - lo)) / (nb * 10.0) AS upper_edge,
       CAST(coalesce(n, 0) AS BIGINT) AS n_movies
FROM b, range(1, b.nb + 1) g(bin) LEFT JOIN counts c ON c.bin = g.bin""",
)
MOVIE_MEAN_DENSITY_SQL = with_ctes(
    VALID_RATINGS_CTE,
    body=""", v AS (SELECT round_even(avg(rating) * 10, 0) / 10 AS v FROM valid GROUP BY movie_id),
s AS (SELECT count(*) AS n, min(v) AS lo, max(v) AS hi, stddev_samp(v) * pow(count(*), -0.2) AS h FROM v),
grid AS (SELECT p AS point, lo + p * (hi - lo) / 199.0 AS x, n, h FROM s, range(0, 200) r(p) WHERE n >= 2 AND h > 0)
SELECT CAST(point AS INTEGER) AS point, x,
       sum(exp(-0.5 * pow((x - v) / h, 2))) / (n * h * sqrt(2 * pi())) AS density
FROM grid, v GROUP BY point, x, n, h""",
)
GENRE_COUNTS_SQL = with_ctes(
    VALID_RATINGS_CTE,
    MOVIES_CTE,
    MOVIE_GENRES_CTE,
    body="SELECT genre, count(*) AS n_ratings FROM valid v JOIN movie_genres g ON v.movie_id = g.movie_id GROUP BY genre",
)
MOVIES_PER_GENRE_SQL = with_ctes(MOVIES_CTE, MOVIE_GENRES_CTE, body="SELECT genre, count(*) AS n_movies FROM movie_genres GROUP BY genre")

GENRE_SHARE_SQL = with_ctes(
    VALID_RATINGS_CTE,
    MOVIES_CTE,
    MOVIE_GENRES_CTE,
    body=""", gc AS (SELECT genre, count(*) AS n FROM valid v JOIN movie_genres g ON v.movie_id = g.movie_id GROUP BY genre),
ranked AS (SELECT CASE WHEN row_number() OVER (ORDER BY n DESC, genre) <= 9 THEN genre ELSE 'Others' END AS genre, n FROM gc),
grouped AS (SELECT genre, CAST(sum(n) AS BIGINT) AS n_ratings FROM ranked GROUP BY genre)
SELECT genre, n_ratings, 100.0 * n_ratings / sum(n_ratings) OVER () AS share_pct FROM grouped""",
)
RATINGS_PER_YEAR_SQL = with_ctes(
    VALID_RATINGS_CTE,
    body="SELECT CAST(year(rated_at) AS INTEGER) AS year, count(*) AS n_ratings FROM valid GROUP BY 1",
)
AVG_RATING_BY_DECADE_SQL = with_ctes(
    VALID_RATINGS_CTE,
    MOVIES_CTE,
    TITLE_YEARS_CTE,
    body="""SELECT CAST(year_lenient - ((year_lenient % 10) + 10) % 10 AS VARCHAR) || 's' AS decade,
       CAST(year_lenient - ((year_lenient % 10) + 10) % 10 AS INTEGER) AS decade_start,
       avg(rating) AS avg_rating, count(*) AS n_ratings
FROM valid v JOIN title_years t ON v.movie_id = t.movie_id
WHERE year_lenient IS NOT NULL GROUP BY 1, 2""",
)
GENRE_YEAR_RATINGS_SQL = with_ctes(
    VALID_RATINGS_CTE,
    MOVIES_CTE,
    MOVIE_GENRES_CTE,
    body="""SELECT genre, CAST(year(rated_at) AS INTEGER) AS year, count(*) AS n_ratings, avg(rating) AS avg_rating
FROM valid v JOIN movie_genres g ON v.movie_id = g.movie_id GROUP BY 1, 2""",
)
GENRE_DECADE_MEANS_SQL = with_ctes(
    VALID_RATINGS_CTE,
    MOVIES_CTE,
    MOVIE_GENRES_CTE,
    TITLE_YEARS_CTE,
    body="""SELECT genre, CAST(year_lenient - ((year_lenient % 10) + 10) % 10 AS VARCHAR) || 's' AS decade,
       count(*) AS n_ratings, avg(rating) AS avg_rating
FROM valid v JOIN movie_genres g ON v.movie_id = g.movie_id JOIN title_years t ON v.movie_id = t.movie_id
WHERE year_lenient IS NOT NULL GROUP BY 1, 2""",
)
RECENT_USER_ACTIVITY_SQL = with_ctes(
    VALID_RATINGS_CTE,
    body="""SELECT user_id, count(*) AS n_ratings FROM valid
WHERE rated_at >= (SELECT max(rated_at) - INTERVAL 1 YEAR FROM valid) GROUP BY user_id""",
)
MEDIAN_RATING_BY_MOVIE_SQL = with_ctes(
    VALID_RATINGS_CTE,
    body="""SELECT movie_id, quantile_disc(rating, 0.5) AS median_approx, count(*) AS n_ratings
FROM valid GROUP BY movie_id""",
)
