"""Films under several ids, the word index and features of the past, on rows made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelstats.operators import films, past, search
from reelstats.session import scratch_path

MOVIES = "movie_id bigint, title string"
TAGS = "userId bigint, movieId bigint, tag string, timestamp bigint"
RATINGS = "userId bigint, movieId bigint, rating double, timestamp bigint"


def test_films_are_joined_by_the_words_of_their_titles(spark):
    movies = spark.createDataFrame(
        [(5, "The Tide (1987)"), (3, "Tide, The  (1987) "), (8, "THE TIDE (1988)"), (9, "The The Tide (1987)"), (1, "Tide"), (2, "Tide"),
         (11, "Café (2001)"), (12, "café 2001"), (13, "(١٩٨٧)"), (14, "١٩٨٧"), (15, "")],
        MOVIES,
    )
    valid = spark.createDataFrame([(1, 5, 4.0), (1, 3, 1.0), (2, 3, 1.0), (1, 99, 5.0)], "user_id bigint, movie_id bigint, rating double")
    rows = {r.movie_id: r for r in films.merge_movie_ids(movies, valid).collect()}
    assert {i: r.film_id for i, r in rows.items()} == {5: 3, 3: 3, 8: 8, 9: 9, 1: 1, 2: 2, 11: 11, 12: 11, 13: 13, 14: 14, 15: 15}
    assert rows[5][3:] == rows[3][3:] == (2, 3, 2.0)
    assert rows[1][3:] == (1, 0, None)


def test_the_index_finds_movies_whatever_the_accents(spark):
    movies = spark.createDataFrame([(1, "Amélie (2001)"), (2, "Paris (1929)"), (3, "...")], MOVIES)
    tags = spark.createDataFrame(
        [(7, 1, " PARÍS  at night", 1), (7, 1, "paris", 2), (8, 1, "paris", 3), (8, 2, None, 3), (8, 4, "paris", 3), (9, 3, "が", 3), (9, 2, "", 3)], TAGS
    )
    path = scratch_path(spark, "search_test")
    search.write_search_index(search.movie_search_index(movies, tags), path)
    index = spark.read.parquet(path)
    assert {tuple(r) for r in index.where("word = 'paris'").collect()} == {("paris", 1, False, 2), ("paris", 2, True, 0)}
    # A voiced kana keeps its mark, which is no accent.
    assert [r.word for r in index.where("movie_id = 3").collect()] == ["が"]
    assert [tuple(r) for r in search.find_movies(index, "AmÉLIE, Paris!").collect()] == [(1, 1, 2)]
    assert search.find_movies(index, "?!").count() == 0


def test_features_never_see_the_present_or_the_future(spark):
    start = 1_000_000_000 - 1_000_000_000 % 86_400
    rows = [(u, m, r, start + s) for u, m, r, s in [
        (1, 1, 4.0, 0), (1, 1, 4.0, 0), (1, 2, 2.0, 0), (1, 3, 5.0, 1), (2, 1, 1.0, 86_399), (3, 1, 3.0, 86_400), (1, 1, 0.5, 900_000)]]
    features = past.past_rating_features(spark.createDataFrame(rows, RATINGS))
    got = {(r.user_id, r.movie_id, r.rating): tuple(r[4:]) for r in features.collect()}
    assert got == {
        (1, 1, 4.0): (0, None, 0, None), (1, 2, 2.0): (0, None, 0, None), (1, 3, 5.0): (2, 3.0, 0, None),
        (2, 1, 1.0): (0, None, 1, 4.0), (3, 1, 3.0): (0, None, 2, 2.5), (1, 1, 0.5): (3, 11 / 3, 3, 8 / 3),
    }
    earlier = past.past_rating_features(spark.createDataFrame(rows, RATINGS).where(F.col("timestamp") < start + 86_400))
    assert {tuple(r) for r in earlier.collect()} < {tuple(r) for r in features.collect()}


def test_features_add_up_over_years(spark):
    year = past.YEAR
    times = [26 * year, 34 * year - 1, 34 * year, 34 * year + 1, 50 * year]
    rows = [(user, 1, 1.0 + user, at) for user, at in enumerate(times)]
    got = {r.user_id: (r.movie_n, r.movie_mean) for r in past.past_rating_features(spark.createDataFrame(rows, RATINGS)).collect()}
    assert got == {0: (0, None), 1: (1, 1.0), 2: (2, 1.5), 3: (3, 2.0), 4: (4, 2.5)}
