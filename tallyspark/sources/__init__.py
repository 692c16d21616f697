"""Schemas, raw feed readers and the Parquet table store."""

from tallyspark.sources.feeds import Feeds, read_feed

__all__ = ["Feeds", "read_feed"]
