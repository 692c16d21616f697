"""Month-end closing: a month's figures are stored once and stay as they were."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.operators import history
from tallyspark.sources.feeds import Feeds
from tallyspark.sources.store import TableStore, new_run_id

CLOSED_MONTHS = "closed_months"
CLOSED_MONTHS_SCHEMA = "month date, close_at string, rows string, written_at timestamp"
CLOSED_ROWS_SCHEMA = "date date, location_id bigint, projected_revenue decimal(10,2), actual_revenue decimal(10,2)"


def _closed_folder(store: TableStore, month: str) -> str | None:
    """Where the month's closed rows are stored; the first closing of a month counts."""
    if not store.exists(CLOSED_MONTHS):
        return None
    log = store.read(CLOSED_MONTHS, T.StructType.fromDDL(CLOSED_MONTHS_SCHEMA)).where(F.col("month") == F.lit(month).cast("date"))
    first = log.orderBy("written_at", "rows").first()
    return first["rows"] if first else None


def close_month(spark: SparkSession, root: str, store_root: str, month: str, close_at: str) -> DataFrame:
    """Store the month's figures as known at ``close_at`` and report them with what came later.

    The closed rows are written to a folder of this run and then entered in the log of closed months. A run that stops
    in between has closed nothing. Closing a month again, at whatever time, reads the rows of the first closing.
    """
    fd, store = Feeds(spark, root), TableStore(spark, store_root)
    ours = history.in_month(month)
    reconciled = history.first_reconciled(fd.daily_flash.where(ours), fd.daily_actuals.where(ours), fd.locations)
    if (folder := _closed_folder(store, month)) is None:
        folder = f"closed_rows/{month}-{new_run_id()}"
        store.create(history.closed_rows(reconciled, close_at), folder)
        entry = spark.createDataFrame([(month, close_at, folder)], "month string, close_at string, rows string")
        store.append(entry.select(F.col("month").cast("date").alias("month"), "close_at", "rows", F.current_timestamp().alias("written_at")), CLOSED_MONTHS)
        folder = _closed_folder(store, month)  # another run may have been first
    closed = store.read(folder, T.StructType.fromDDL(CLOSED_ROWS_SCHEMA))
    return history.month_report(closed, reconciled, fd.locations, month)
