"""ALS learns a planted low-rank matrix, and ids beyond 32 bits survive."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from reelstats.operators import recommend, training


def _planted(spark, user_offset: int = 0):
    # A made-up full 200 x 100 matrix of rank at most 3, in half stars.
    grid = spark.range(200 * 100).select((F.col("id") / 100).cast("bigint").alias("u"), (F.col("id") % 100).alias("i"))
    rating = (1 + (F.col("u") % 4) * (F.col("i") % 3) + (F.col("u") % 2) * (F.col("i") % 4)).cast("double") / 2
    return grid.select(
        (F.col("u") + F.lit(user_offset)).alias("user_id"), F.col("i").alias("movie_id"), rating.alias("rating")
    )


def _rmse(pred):
    row = pred.agg(F.sqrt(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2))).alias("r")).first()
    return row.r


def test_planted_matrix_is_recovered(spark):
    split = training.train_test_split(_planted(spark)).cache()
    rec = recommend.fit_recommender(split.where("split = 'train'"))
    err = _rmse(recommend.predict(rec, split.where("split = 'test'")))
    assert err < 0.2


def test_ids_beyond_32_bits_are_mapped_and_restored(spark):
    offset = 2**40
    data = _planted(spark, offset)
    split = training.train_test_split(data).cache()
    train = split.where("split = 'train'")
    rec = recommend.fit_recommender(train)
    assert rec.user_index is not None and rec.item_index is None
    users = {r.id for r in recommend.factors(rec).where("kind = 'user'").collect()}
    assert users == {r.user_id for r in train.select("user_id").distinct().collect()}
    assert min(users) >= offset
    recs = recommend.recommend_for_all_users(rec, 5)
    assert recs.select("user_id").distinct().count() == len(users)
    assert recs.agg(F.min("user_id")).first()[0] >= offset
    err = _rmse(recommend.predict(rec, split.where("split = 'test'")))
    assert math.isfinite(err) and err < 0.2
