"""Streaming jobs over the rating feed.

The feed is read with ``readStream`` from a folder where its files land in
arrival order. What a job must remember of single ratings is kept by Spark's
state store. Each micro-batch adds only its own rows to plain tables, in a
folder ``batch=<number>`` that a repeated batch replaces; reading a table sums or
merges them. So a job that is stopped and started again with the same folders
goes on where it stopped, and nothing counts twice.

* :func:`run_current_ratings` adds feed rows to the current ratings and corrects
  the movies' counts and sums, replacing a changed rating's old value.
* :func:`run_user_activity` counts each user's distinct feed ratings.
* :func:`run_hourly_volume` counts ratings per event hour, judging each rating by
  its earliest arrival, emits an hour once no on-time row can still arrive,
  and emits it again when late ones do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats import fs
from reelstats.functions.sizing import broadcast_if_within
from reelstats.functions.times import epoch_to_utc
from reelstats.functions.validity import is_valid_update_row
from reelstats.operators import updates
from reelstats.sources.raw import UPDATES_SCHEMA

RATING_KEY = ["userId", "movieId", "rating", "timestamp"]

# Pairs of a micro-batch whose hashes are broadcast, at most; some 16 bytes each.
BROADCAST_PAIRS = 10_000_000

ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed to the
    checkpoint folder) instead of executor memory. Call before a query first
    starts: a query keeps the provider it was started with."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)


def read_feed(spark: SparkSession, landing: str, max_files_per_trigger: int = 4) -> DataFrame:
    """The feed as a stream of files (oldest first), with its declared schema."""
    return (
        spark.readStream.schema(UPDATES_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing)
    )


def _run(stream_writer, checkpoint: str, available_now: bool) -> None:
    writer = stream_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))
    return query


def _store(rows: DataFrame, root: str, table: str, batch: int) -> DataFrame:
    """The rows written as one batch of a table, and read again."""
    path = f"{root}/{table}/batch={batch}"
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _stored(spark: SparkSession, root: str, table: str) -> DataFrame:
    """All batches of a table, with their number as ``batch``."""
    return spark.read.parquet(f"{root}/{table}")


# ---------------------------------------------------------------- current ratings and movie means
def _movie_sums(versions: DataFrame, sign: int = 1) -> DataFrame:
    return versions.groupBy("movie_id").agg((F.count("*") * sign).alias("n"), (F.sum("rating") * sign).alias("s"))


def _start_from(spark: SparkSession, raw_ratings: DataFrame, root: str) -> None:
    """Batch -1: the base ratings, one version per pair, and their movie sums."""
    if not fs.exists(spark, f"{root}/movie_sums/batch=-1/_SUCCESS"):
        base = _store(updates.merge_versions(updates.base_versions(raw_ratings)), root, "versions", -1)
        _store(_movie_sums(base), root, "movie_sums", -1)


def _apply_ratings(batch: DataFrame, number: int, root: str) -> None:
    """Store the batch's rating versions, and per movie what they add to its count and sum.

    Only the pairs of the batch are looked up in what was stored before. They are found by
    their hashes, so that the stored versions stay in place. A pair of equal hash that comes
    along is taken off as it was added.
    """
    spark = batch.sparkSession
    arrived = _store(updates.merge_versions(updates.update_versions(batch)), root, "versions", number)
    before = _stored(spark, root, "versions").where(F.col("batch") < number)
    pair = F.xxhash64("user_id", "movie_id").alias("pair")
    wanted = broadcast_if_within(arrived.select(pair), arrived.count(), BROADCAST_PAIRS)
    old = updates.merge_versions(before.select("*", pair).join(wanted, "pair", "left_semi"))
    changes = _movie_sums(updates.merge_versions(old, arrived)).union(_movie_sums(old, -1))
    _store(changes.groupBy("movie_id").agg(F.sum("n").alias("n"), F.sum("s").alias("s")), root, "movie_sums", number)


def run_current_ratings(spark: SparkSession, feed: DataFrame, raw_ratings: DataFrame, root: str, checkpoint: str, available_now: bool = True):
    """Apply the feed to the ratings under ``root``, which start as ``raw_ratings``."""
    _start_from(spark, raw_ratings, root)
    writer = feed.writeStream.foreachBatch(lambda df, number: _apply_ratings(df, number, root))
    return _run(writer, checkpoint, available_now)


def current_ratings(spark: SparkSession, root: str) -> DataFrame:
    return updates.current_ratings(updates.merge_versions(_stored(spark, root, "versions")))


def movie_means(spark: SparkSession, root: str) -> DataFrame:
    sums = _stored(spark, root, "movie_sums").groupBy("movie_id").agg(F.sum("n").alias("n_ratings"), F.sum("s").alias("s"))
    return sums.select("movie_id", "n_ratings", (F.col("s") / F.col("n_ratings")).alias("avg_rating"))


# ---------------------------------------------------------------- user activity
def user_activity_updates(feed: DataFrame) -> DataFrame:
    """Per user: distinct valid feed ratings and the latest rating time.

    Redelivered rows are dropped by Spark's streaming de-duplication; both
    operators keep their state in the query's checkpoint.
    """
    f = feed
    valid = f.where(is_valid_update_row(f.userId, f.movieId, f.rating, f.timestamp, f.arrivedAt))
    return valid.dropDuplicates(RATING_KEY).groupBy(F.col("userId").alias("user_id")).agg(F.count("*").alias("n_ratings"), F.max("timestamp").alias("last_ts"))


def run_user_activity(spark: SparkSession, feed: DataFrame, root: str, checkpoint: str, available_now: bool = True):
    """Store the new totals of the users whose ratings arrive."""
    writer = user_activity_updates(feed).writeStream.outputMode("update").foreachBatch(lambda df, number: _store(df, root, "user_totals", number))
    return _run(writer, checkpoint, available_now)


def user_activity(spark: SparkSession, root: str) -> DataFrame:
    """Each user's latest totals. Totals only grow, so these are the largest."""
    latest = _stored(spark, root, "user_totals").groupBy("user_id").agg(F.max("n_ratings").alias("n_ratings"), F.max("last_ts").alias("last_ts"))
    return latest.select("user_id", "n_ratings", epoch_to_utc(F.col("last_ts")).alias("last_rated_at"))


# ---------------------------------------------------------------- hourly volume
def first_arrivals(feed: DataFrame) -> DataFrame:
    """Each rating that arrived in a micro-batch, with its earliest arrival and the times of its first and latest batch.

    A redelivered rating comes again with a later batch than its first.
    """
    now = feed.withColumn("batch_time", F.current_timestamp())
    return now.groupBy(*RATING_KEY).agg(F.min("arrivedAt").alias("first_arrival"), F.min("batch_time").alias("first_batch"), F.max("batch_time").alias("last_batch"))


def _apply_volume(arrivals: DataFrame, number: int, root: str, lateness: int) -> None:
    """Store the batch's new ratings and their counts per hour, then the hours that are final and changed.

    An hour is final once a rating arrived more than ``lateness`` seconds after its end.
    """
    spark = arrivals.sparkSession
    hour = F.col("timestamp") - F.pmod("timestamp", F.lit(3600))
    late = F.col("first_arrival") > F.timestamp_seconds(F.col("hour") + 3600 + lateness)
    fresh = arrivals.where("first_batch = last_batch").select(*RATING_KEY, "first_arrival", hour.alias("hour")).withColumn("late", late)
    stored = _store(fresh, root, "arrivals", number)
    counts = stored.groupBy("hour").agg(F.count_if(~F.col("late")).alias("n_ratings"), F.count_if("late").alias("n_late"), F.max("first_arrival").alias("arrival"))
    _store(counts, root, "hours", number)

    upto = _stored(spark, root, "hours").where(F.col("batch") <= number)
    progress = upto.agg(F.unix_seconds(F.max("arrival")).alias("now"), F.unix_seconds(F.max(F.when(F.col("batch") < number, F.col("arrival")))).alias("before")).head()
    final_at = lambda second: F.coalesce(F.col("hour") + 3600 + lateness < F.lit(second).cast("long"), F.lit(False))
    totals = upto.groupBy("hour").agg(F.sum("n_ratings").alias("n_ratings"), F.sum("n_late").alias("n_late"), F.max("batch").alias("changed"))
    due = totals.where(final_at(progress["now"]) & (~final_at(progress["before"]) | (F.col("changed") == number)))
    _store(due.drop("changed"), root, "final_hours", number)


def run_hourly_volume(spark: SparkSession, feed: DataFrame, root: str, checkpoint: str, lateness_seconds: int = 24 * 3600, available_now: bool = True):
    """Count the feed per event hour. The feed must come in the order of arrival."""
    writer = first_arrivals(feed).writeStream.outputMode("update").foreachBatch(lambda df, number: _apply_volume(df, number, root, lateness_seconds))
    return _run(writer, checkpoint, available_now)


def hourly_volume(spark: SparkSession, root: str) -> DataFrame:
    """Counts per event hour over the whole feed read so far."""
    hours = _stored(spark, root, "hours").groupBy("hour").agg(F.sum("n_ratings").alias("n_ratings"), F.sum("n_late").alias("n_late"))
    return hours.select(epoch_to_utc(F.col("hour")).alias("event_hour"), "n_ratings", "n_late")


def late_ratings(spark: SparkSession, root: str) -> DataFrame:
    """The ratings set aside as late, with their first arrival."""
    return _stored(spark, root, "arrivals").where("late").select(*RATING_KEY, "first_arrival")


def final_hours(spark: SparkSession, root: str) -> DataFrame:
    """The hours emitted as final, each as it was emitted last, and how often that was."""
    emitted = _stored(spark, root, "final_hours").groupBy("hour").agg(F.max_by(F.struct("n_ratings", "n_late"), "batch").alias("last"), F.count("*").alias("n_emitted"))
    return emitted.select(epoch_to_utc(F.col("hour")).alias("event_hour"), "last.*", "n_emitted")
