"""Readers for the raw feeds: one Parquet dataset per table under a root folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyspark.session import limit_tasks
from tallyspark.sources import schemas


def feed_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw feed with its declared schema (no inference). From now on, the session's tasks are kept small."""
    limit_tasks(spark)
    return spark.read.schema(schemas.FEEDS[name]).parquet(feed_path(root, name))


@dataclass(frozen=True)
class Feeds:
    """Lazy handles on the raw feeds under one root folder."""

    spark: SparkSession
    root: str

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.FEEDS:
            return read_feed(self.spark, self.root, name)
        raise AttributeError(name)

    def table(self, name: str) -> DataFrame:
        return read_feed(self.spark, self.root, name)
