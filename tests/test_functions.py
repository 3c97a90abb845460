"""Column functions and operators on small invented rows with known answers."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from reelstats.functions.genres import genre_list, genre_text
from reelstats.functions.ids import parse_id_text
from reelstats.functions.numeric import round_half_even
from reelstats.functions.times import epoch_to_utc
from reelstats.functions.titles import decade_label, keeps_prefix_year, title_tail, year_lenient, year_prefix, year_strict
from reelstats.operators import clean
from reelstats.operators.catalog import title_year_rules


def test_title_rules_disagree_on_odd_titles(spark):
    # Invented titles, made up for this test.
    titles = ["Alder (1995)", "Cedar (2001) ", "Dogwood 2nds.", "Elm 30001", "ab", "", "Fir -5 .", "Oak ( 12 )"]
    df = spark.createDataFrame([(t,) for t in titles], "title string")
    t = F.col("title")
    rows = df.select(
        "title",
        title_tail(t).alias("tail"),
        keeps_prefix_year(t).alias("keep"),
        year_prefix(t).alias("p"),
        year_strict(t).alias("s"),
        year_lenient(t).alias("l"),
        decade_label(year_lenient(t)).alias("d"),
    ).collect()
    got = {r.title: (r.tail, r.keep, r.p, r.s, r.l, r.d) for r in rows}
    assert got["Alder (1995)"] == ("1995", True, 1995, 1995, 1995, "1990s")
    assert got["Cedar (2001) "] == ("001)", False, None, None, None, None)
    assert got["Dogwood 2nds."] == ("2nds", True, None, None, None, None)
    assert got["Elm 30001"] == ("3000", False, None, None, 3000, "3000s")
    assert got["ab"] == ("a", False, None, None, None, None)
    assert got[""] == ("", False, None, None, None, None)
    assert got["Fir -5 ."][4] == -5 and got["Fir -5 ."][5] == "-10s"
    assert got["Oak ( 12 )"][4] == 12


def test_genre_lists(spark):
    df = spark.createDataFrame(
        [(1, "Drama | drama|Drama||Action|"), (2, None), (3, "(no genres listed)"), (4, "")], "id int, g string"
    )
    rows = {r.id: (r.l, r.t) for r in df.select("id", genre_list(F.col("g")).alias("l")).select(
        "id", "l", genre_text(F.col("l")).alias("t")).collect()}
    assert rows[1] == (["Drama", "drama", "Action"], "Drama|drama|Action")
    assert rows[2] == ([], "")
    assert rows[3] == (["(no genres listed)"], "(no genres listed)")
    assert rows[4] == ([], "")


def test_half_even_rounding_and_id_parsing(spark):
    df = spark.createDataFrame([(3.25, " 42 "), (3.35, "４２"), (2.5, "42.0"), (0.05, "9223372036854775808")], "x double, s string")
    rows = df.select(round_half_even(F.col("x"), 1).alias("r"), parse_id_text(F.col("s")).alias("i")).collect()
    assert [r.r for r in rows] == [3.2, 3.4, 2.5, 0.0]
    assert [r.i for r in rows] == [42, None, None, None]


def test_epoch_to_utc_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        row = spark.range(1).select(epoch_to_utc(F.lit(946684800)).alias("t")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row.t == datetime.datetime(2000, 1, 1, 0, 0, 0)


@pytest.fixture(scope="module")
def tiny(spark):
    # Invented catalog and ratings, made up for this test; movie 3's title ends in a space.
    catalog = spark.createDataFrame(
        [
            (1, "Alder (1995)", "Comedy|Drama"),
            (2, '"Birch", Thé (1999)', "Drama"),
            (3, "Cedar (2001) ", "Action|Drama"),
            (4, "Dogwood 2nds.", "(no genres listed)"),
            (5, "Elm 30001", "Action"),
            (6, "Fir (2010)", "Horror"),
        ],
        "movieId bigint, title string, genres string",
    )
    ratings = spark.createDataFrame(
        [
            (1, 1, 4.0, 946684799),
            (1, 2, 2.0, 946684800),
            (1, 3, 5.0, 1677542399),
            (2, 1, 2.5, 1677542400),
            (2, 4, 5.0, 1709164800),
            (3, 2, 3.5, 1700000000),
            (3, 2, 3.5, 1700000000),
            (3, 5, 0.5, 1700000000),
            (4, 99, 1.0, 1700000000),
            (5, 1, float("nan"), 1700000000),
            (5, 1, 4.0, 1709251200),
            (5, None, 4.0, 1700000000),
        ],
        "userId bigint, movieId bigint, rating double, timestamp bigint",
    )
    return clean.valid_ratings(ratings), clean.canonical_movies(catalog), ratings


def test_running_total(spark):
    from reelstats.functions.indexing import with_running_total

    df = spark.createDataFrame([(i, i % 3) for i in range(1, 200)], "k int, v int").repartition(5)
    rows = with_running_total(df, [F.col("k")], "v", "total").orderBy("k").collect()
    running = 0
    for r in rows:
        running += r.v
        assert r.total == running
