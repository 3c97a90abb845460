"""Shared inputs of the jobs: raw tables, canonical ratings and movies."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from reelstats.operators.clean import canonical_movies, valid_ratings
from reelstats.session import configure
from reelstats.sources.raw import read_raw


class Inputs:
    """Lazily built DataFrames over one data folder.

    ``catalog_rows`` is an exact row count of the raw catalog (cheap on
    Parquet: footers only). It bounds the per-movie lookup, which is
    broadcast only when that bound is small enough.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = configure(spark)
        self.data_dir = data_dir

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.data_dir, name)

    @cached_property
    def valid(self) -> DataFrame:
        return valid_ratings(self.raw("movie_ratings"))

    @cached_property
    def movies(self) -> DataFrame:
        return canonical_movies(self.raw("movie_catalog"))

    @cached_property
    def catalog_rows(self) -> int:
        return self.raw("movie_catalog").count()
