"""Which days and delivery windows have been staged, so that a retry goes on with the same rows.

A job first writes all rows that it is going to append into a folder of its run,
then records the run under the names of its days or window. A later call for the
same name finds that run and finishes it. Reloading the stored tables starts a new
record, because earlier runs describe the replaced tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.sources.schemas import FACT_KEY
from tallyspark.sources.store import TableStore

STAGED_RUNS = "staged_runs"
STAGED_SCHEMA = "name string, run_id string"


def forget(store: TableStore) -> None:
    """Start a new record, published with the tables that are being replaced."""
    store.replace(store.spark.createDataFrame([], STAGED_SCHEMA), STAGED_RUNS, publish=False)


def staged(store: TableStore, names: list[str]) -> dict[str, str]:
    """The run that staged each of ``names``; names that no run has staged are left out."""
    if not store.exists(STAGED_RUNS):
        return {}
    rows = store.read(STAGED_RUNS, T.StructType.fromDDL(STAGED_SCHEMA)).where(F.col("name").isin(names))
    return {r["name"]: r["run_id"] for r in rows.collect()}


def record(store: TableStore, names: list[str], run_id: str) -> None:
    """Record that everything ``run_id`` appends for ``names`` has been written to its folder."""
    store.append(store.spark.createDataFrame([(n, run_id) for n in names], STAGED_SCHEMA).coalesce(1), STAGED_RUNS)


def append_missing(store: TableStore, rows: DataFrame, table: str, resumed: bool) -> None:
    """Append staged fact rows; a resumed run leaves out the keys that it stored before it stopped."""
    if resumed:
        dates = rows.select("date").distinct()
        stored = store.read(table).select(*FACT_KEY).join(dates, "date", "left_semi")
        rows = rows.join(stored, list(FACT_KEY), "left_anti")
    store.append(rows, table)
