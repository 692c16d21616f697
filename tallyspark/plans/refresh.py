"""Materialized reporting datasets: the dashboard refresh and the incremental variance table."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.ordering import as_timestamp
from tallyspark.operators import reports
from tallyspark.operators.variance import VARIANCE_COLUMNS, daily_variance, flagged_anomalies
from tallyspark.sources.feeds import Feeds
from tallyspark.sources.store import TableStore, new_run_id

DASHBOARD_DATASETS = ("daily_variance", "anomaly_table", "location_options", "summary_kpis",
                      "revenue_trend", "avg_variance_by_location")
VERSIONS = "_versions"


def dashboard_refresh(spark: SparkSession, raw_root: str, out_root: str, run_id: str | None = None) -> DataFrame:
    """Build and publish every dataset the reporting page shows; return their row counts.

    ``daily_variance`` is computed once and written first; the other five are
    derived from the written copy, so the reconciliation runs once per
    refresh. All six are written under a new version folder, and only when
    every one is written is the version appended to ``_versions``, which is
    what readers follow (:func:`current_dashboard`). A failed refresh leaves
    the previous version in place.
    """
    fd = Feeds(spark, raw_root)
    out = TableStore(spark, out_root)
    version = run_id or new_run_id()

    def path(name):
        return f"v={version}/{name}"

    out.create(daily_variance(fd.daily_flash, fd.daily_actuals, fd.locations), path("daily_variance"))
    variance = out.read(path("daily_variance"), schema=None).select(*VARIANCE_COLUMNS)
    anomalies = flagged_anomalies(variance, ordered=False)
    derived = {
        "anomaly_table": reports.anomaly_table(anomalies),
        "location_options": reports.location_options(variance),
        "summary_kpis": reports.summary_kpis(variance),
        "revenue_trend": reports.revenue_trend(variance),
        "avg_variance_by_location": reports.avg_variance_by_location(variance),
    }
    for name, df in derived.items():
        out.create(df, path(name))
    counts = None
    for name in DASHBOARD_DATASETS:
        part = out.read(path(name), schema=None).agg(F.count(F.lit(1)).alias("row_count")) \
            .select(F.lit(name).alias("dataset"), "row_count")
        counts = part if counts is None else counts.unionByName(part)
    stamp = datetime.now(timezone.utc).replace(tzinfo=None)
    out.append(spark.createDataFrame([(version, stamp)], "version string, published_at timestamp"),
               VERSIONS, by_date=False)
    return counts


def current_dashboard(spark: SparkSession, out_root: str, name: str) -> DataFrame:
    """Read one dataset of the latest published dashboard version."""
    out = TableStore(spark, out_root)
    latest = out.read(VERSIONS, schema=None).orderBy(F.col("published_at").desc()).first()
    return out.read(f"v={latest['version']}/{name}", schema=None)


def variance_incremental_merge(spark: SparkSession, raw_root: str, store_root: str, cutoff,
                               table: str = "daily_variance") -> DataFrame:
    """Keep a stored ``daily_variance`` table current by rewriting only touched dates.

    The table (partitioned by ``date``) first receives the reconciliation of
    feed rows loaded before ``cutoff``. The batch is every row loaded at or
    after it; the dates it touches are recomputed from all feed rows of those
    dates and written with dynamic partition overwrite, so untouched dates are
    not rewritten. Because the first delivery of a key wins, the recomputed
    dates equal the reconciliation over all rows, and replaying the batch
    rewrites the same values. Returns the stored table.
    """
    fd = Feeds(spark, raw_root)
    store = TableStore(spark, store_root)
    loaded_before = F.col("loaded_at") < as_timestamp(cutoff)
    flash, actuals, locations = fd.daily_flash, fd.daily_actuals, fd.locations

    initial = daily_variance(flash.where(loaded_before), actuals.where(loaded_before), locations)
    store.replace(initial, table, by_date=True)
    merge_batch(spark, raw_root, store_root, cutoff, table)
    return store.read(table, schema=None).select(*VARIANCE_COLUMNS)


def batch_variance(feeds: Feeds, cutoff) -> DataFrame:
    """The reconciliation of every date that rows loaded at or after ``cutoff`` touch, from all rows of those dates.

    The touched dates, one per calendar day at most, are looked up first, so
    the scans of both feeds skip files and row groups without them.
    """
    in_batch = F.col("loaded_at") >= as_timestamp(cutoff)
    flash, actuals = feeds.daily_flash, feeds.daily_actuals
    dates = flash.where(in_batch).select("date").unionByName(actuals.where(in_batch).select("date")).distinct()
    touched = F.col("date").isin([row["date"] for row in dates.collect()])
    return daily_variance(flash.where(touched), actuals.where(touched), feeds.locations)


def merge_batch(spark: SparkSession, raw_root: str, store_root: str, cutoff, table: str = "daily_variance") -> None:
    """Merge the rows loaded at or after ``cutoff`` into the stored variance table."""
    redo = batch_variance(Feeds(spark, raw_root), cutoff)
    TableStore(spark, store_root).replace_partitions(redo.select(*VARIANCE_COLUMNS), table)
