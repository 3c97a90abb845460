"""Values at the edge of the rules: line breaks in ids and titles, equal means, a stop between two writes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelstats.functions import ids, titles
from reelstats.operators import stats
from reelstats.plans import feed


def test_a_line_break_is_not_part_of_an_integer_text(spark):
    df = spark.createDataFrame([("123\n",), ("123",)], "t string")
    assert [r[0] for r in df.select(ids.parse_id_text(F.col("t"))).collect()] == [None, 123]
    assert [r[0] for r in df.select(titles.integer_value(F.col("t"))).collect()] == [None, 123]


def test_equal_movie_means_have_no_density(spark):
    rows = [(m, s) for m in range(3) for s in (3.0, 3.5, 3.5)]
    valid = spark.createDataFrame(rows, "movie_id long, rating double")
    assert stats.movie_mean_density(valid).isEmpty()


def test_a_stop_before_the_new_version_keeps_its_rejects(spark, odd_dir, tmp_path, monkeypatch):
    root = str(tmp_path / "current")
    ratings, changes = (spark.read.parquet(f"{odd_dir}/{name}.parquet") for name in ("movie_ratings", "rating_updates"))
    merge = feed.updates.merge_versions

    def stopping(current, later=None):
        return merge(current) if later is None else current.select(*[F.raise_error(F.lit("stopped")).alias(c) for c in current.columns])

    monkeypatch.setattr(feed.updates, "merge_versions", stopping)
    with pytest.raises(Exception, match="stopped"):
        feed.apply_feed(spark, root, ratings, changes)
    assert spark.read.parquet(f"{root}/rejects").count() == feed.update_rejects(spark, odd_dir).count() > 0
