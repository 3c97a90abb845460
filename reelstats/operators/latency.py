"""How the recommendation web app did: outcomes and answer times per route and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.quantiles import exact_quantiles
from reelstats.functions.times import epoch_to_utc
from reelstats.operators import requests
from reelstats.operators.training import TRAIN_TEST_SPLIT_SQL
from reelstats.sql_text import VALID_RATINGS_CTE, with_ctes

KEYS = ["route", "hour"]


def answerable_ids(train: DataFrame, valid: DataFrame) -> DataFrame:
    """``route, target_id`` of every user and movie that the app can say something about."""
    sides = [
        train.select(F.lit(requests.RECOMMEND_MOVIES).alias("route"), F.col("user_id").alias("target_id")),
        train.select(F.lit(requests.RECOMMEND_USERS), "movie_id"),
        valid.select(F.lit(requests.MOVIE_RATING), "movie_id"),
    ]
    return sides[0].union(sides[1]).union(sides[2]).distinct()


def request_latency_mix(valid_requests: DataFrame, responses: DataFrame, known: DataFrame) -> DataFrame:
    """Per route and UTC hour: requests, the shares of their outcomes, and the median and 95th percentile of answer times.

    A request was answered when its first answer not before it was sent; earlier
    stamps come from a clock that runs behind. ``known`` lists the ids with an answer.
    """
    second = F.unix_seconds("requested_at")
    hour = epoch_to_utc(second - F.pmod(second, F.lit(3600)))
    asked = valid_requests.withColumn("hour", hour)

    needs_id = F.col("route").isin(requests.RECOMMEND_MOVIES, requests.RECOMMEND_USERS, requests.MOVIE_RATING)
    bad = F.col("status") == "bad_id"
    missing = ~bad & needs_id & F.col("known").isNull()
    mix = (
        asked.join(known.withColumn("known", F.lit(True)), ["route", "target_id"], "left")
        .groupBy(*KEYS)
        .agg(F.count("*").alias("n_requests"), F.count_if(missing).alias("not_found"), F.count_if(bad).alias("bad"))
    )

    answers = responses.select(F.col("requestId").alias("request_id"), F.col("answeredAt").alias("answered_at")).where("answered_at is not null")
    micros = F.unix_micros("answered_at") - F.unix_micros("requested_at")
    timed = asked.join(answers, "request_id").where(F.col("answered_at") >= F.col("requested_at")).groupBy("request_id", *KEYS).agg(F.min(micros).alias("micros"))
    n_timed = timed.groupBy(*KEYS).agg(F.count("*").alias("n_timed"))
    times = exact_quantiles(timed, KEYS, "micros", {"median": 50, "p95": 95})
    share = lambda count: F.col(count) / F.col("n_requests")
    return (
        mix.withColumn("answered", F.col("n_requests") - F.col("not_found") - F.col("bad"))
        .join(n_timed.join(times, KEYS), KEYS, "left")
        .select(
            *KEYS,
            "n_requests",
            share("answered").alias("answered_share"),
            share("not_found").alias("not_found_share"),
            share("bad").alias("bad_id_share"),
            F.coalesce("n_timed", F.lit(0)).alias("n_timed"),
            (F.col("median") / 1000).alias("median_ms"),
            (F.col("p95") / 1000).alias("p95_ms"),
        )
    )


REQUEST_LATENCY_MIX_SQL = f"""
WITH req AS ({requests.VALIDATE_APP_REQUESTS_SQL}),
train AS (SELECT * FROM ({TRAIN_TEST_SPLIT_SQL}) WHERE split = 'train'),
rated AS ({with_ctes(VALID_RATINGS_CTE, body="SELECT movie_id FROM valid")}),
judged AS (
  SELECT *, date_trunc('hour', requested_at AT TIME ZONE 'UTC') AS hour,
    CASE WHEN status = 'bad_id' THEN 'bad_id'
         WHEN route = 'recommend_movies' AND target_id NOT IN (SELECT user_id FROM train) THEN 'not found'
         WHEN route = 'recommend_users' AND target_id NOT IN (SELECT movie_id FROM train) THEN 'not found'
         WHEN route = 'movie_rating' AND target_id NOT IN (SELECT movie_id FROM rated) THEN 'not found'
         ELSE 'answered' END AS outcome,
    (SELECT min(epoch_us(answeredAt) - epoch_us(requested_at)) FROM app_responses
     WHERE requestId = request_id AND answeredAt >= requested_at) AS micros
  FROM req),
mix AS (
  SELECT route, hour, count(*) AS n_requests, count(*) FILTER (outcome = 'answered') / count(*) AS answered_share,
         count(*) FILTER (outcome = 'not found') / count(*) AS not_found_share,
         count(*) FILTER (outcome = 'bad_id') / count(*) AS bad_id_share, count(micros) AS n_timed,
         list_sort(list(micros) FILTER (micros IS NOT NULL)) AS times
  FROM judged GROUP BY route, hour)
SELECT * EXCLUDE (times), times[(n_timed + 1) // 2] / 1000 AS median_ms, times[(95 * n_timed + 99) // 100] / 1000 AS p95_ms
FROM mix"""
