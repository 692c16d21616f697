"""The daily job and its backfill.

Business days are run over a :class:`TableStore`, one day or a run of
consecutive days at a time:

1. refuse to run (before any write) when no locations are stored;
2. take the incoming rows of both feeds dated in the run that pass the table
   rules, the first delivery per key, skipping keys already stored (first
   write wins);
3. give every stored club without a projection on a day one rolled forward
   from its newest projection before that day (stored, incoming or rolled
   earlier in the run) and its roll-forward factors;
4. stage the new rows in this run's folder, then append them to the stored
   fact tables (a retry goes on with the staged rows and appends none twice);
5. re-read the stored tables and validate each day;
6. record one summary row per day in ``run_log`` and the anomaly report in
   ``digests``;
7. for a single-day run, raise :class:`DayValidationError` when the day is not
   valid (the appended rows stay stored, as the load has already committed).

A run of days is one pass: the newest projection per club before the run is
read from the snapshot the previous run saved (or, after a reload, computed
once from the stored history), the roll-forward chain of every club is walked
inside one expression, and validation, anomalies and digests cover all days
together. The number of
Spark jobs therefore depends neither on the number of clubs nor on the number
of days in a run, and only one summary row per day reaches the driver.
"""

from __future__ import annotations

import functools
import itertools
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.ordering import as_date
from tallyspark.operators import projection, reports
from tallyspark.operators.quality import DayValidationError, date_frame, date_range, validate_days
from tallyspark.operators.variance import daily_variance, flagged_anomalies
from tallyspark.plans import runs
from tallyspark.plans.loads import FACT_TABLES, LATEST_SNAPSHOT, LATEST_SNAPSHOT_SCHEMA, first_valid_arrivals
from tallyspark.sources.feeds import Feeds
from tallyspark.sources.schemas import FACT_KEY, FACT_MEASURES
from tallyspark.sources.store import TableStore, new_run_id

RUN_LOG = "run_log"
DIGESTS = "digests"
SUMMARY_SCHEMA = ("date date, flash_appended bigint, actuals_appended bigint, rolled_projections bigint, "
                  "status string, anomalies bigint")
SUMMARY_COLUMNS = ["date", "flash_appended", "actuals_appended", "rolled_projections", "status", "anomalies"]

# Days run together by a backfill: each run is one pass and one commit.
BACKFILL_CHUNK_DAYS = 7


def _day(value) -> date:
    return value if isinstance(value, date) else date.fromisoformat(str(value))


def _done(store: TableStore, table: str, days: list[date]) -> set[tuple[date, str]]:
    """The ``(date, run_id)`` pairs of ``days`` that ``table`` holds rows of."""
    if not store.exists(table):
        return set()
    rows = store.read(table, schema=None).where(F.col("date").isin(days)).select("date", "run_id").distinct()
    return {(r["date"], r["run_id"]) for r in rows.collect()}


def run_days(spark: SparkSession, raw_root: str, store_root: str, days: list, drivers: DataFrame | None = None) -> DataFrame:
    """Run consecutive business days in one pass; returns one summary row per day.

    ``drivers`` holds the clubs' roll-forward factors, by default those of the raw feed.

    Days that an earlier call staged are finished from its staged rows, or, if
    it has logged them, answered from the log. Rows delivered after a day was
    staged come in through the delivery-window ingest.
    """
    store = TableStore(spark, store_root)
    days = sorted(_day(d) for d in days)
    staged_by = runs.staged(store, [d.isoformat() for d in days])
    logged = _done(store, RUN_LOG, days)

    def state(day: date) -> tuple[str | None, bool]:
        run_id = staged_by.get(day.isoformat())
        return run_id, (day, run_id) in logged

    parts = []
    for (run_id, finished), group in itertools.groupby(days, state):
        group = list(group)
        if finished:
            parts.append(store.read(RUN_LOG, schema=None).where((F.col("run_id") == run_id) & F.col("date").isin(group))
                         .select(*SUMMARY_COLUMNS))
        else:
            parts.append(_run_group(spark, raw_root, store, group, run_id, drivers))
    return functools.reduce(DataFrame.unionByName, parts)


def _stage(raw: Feeds, store: TableStore, days: list[date], locations: DataFrame, run_id: str,
           drivers: DataFrame | None) -> None:
    """Write the new rows of both fact tables, rolled projections included, to the folder of the run.

    Each club's newest earlier projection is written there first and the incoming rows before the rolled ones,
    so that the stored history and the raw feeds are read only once.
    """
    lo, hi = days[0], days[-1]
    latest = f"runs/{run_id}/{LATEST_SNAPSHOT}"
    store.create(latest_before(store, lo, locations, store.read("daily_flash")), latest)
    in_run = F.col("date").between(as_date(lo), as_date(hi))
    kept_ids = locations.select(F.col("id").alias("location_id")).distinct()
    for table in FACT_TABLES:
        rev, att = FACT_MEASURES[table]
        stored_run = store.read(table).where(in_run)
        incoming = first_valid_arrivals(raw.table(table).where(in_run), table, kept_ids)
        new = (incoming.join(stored_run.select(*FACT_KEY), list(FACT_KEY), "left_anti")
               .select(*FACT_KEY, rev, att, "loaded_at", F.lit(False).alias("rolled")))
        staged = f"runs/{run_id}/{table}"
        store.create(new, staged)
        if table == "daily_flash":
            present = stored_run.select(*FACT_KEY, rev, att).unionByName(
                store.read(staged, schema=None).select(*FACT_KEY, rev, att))
            rolled = (projection.roll_forward_chain(store.read(latest, schema=None), present,
                                                    raw.plan_drivers if drivers is None else drivers, lo, hi)
                      .select(*FACT_KEY, rev, att, F.current_timestamp().alias("loaded_at"),
                              F.lit(True).alias("rolled")))
            store.append(rolled, staged)
    runs.record(store, [d.isoformat() for d in days], run_id)


def _run_group(spark: SparkSession, raw_root: str, store: TableStore, days: list[date], run_id: str | None,
               drivers: DataFrame | None) -> DataFrame:
    """Stage the days, unless ``run_id`` has done so, then append, validate, report and log them."""
    lo, hi = days[0], days[-1]
    in_run = F.col("date").between(as_date(lo), as_date(hi))
    locations = store.read("locations")
    if locations.isEmpty():
        raise ValueError("no locations are stored: load locations before running a day")
    resumed = run_id is not None
    if not resumed:
        run_id = new_run_id()
        _stage(Feeds(spark, raw_root), store, days, locations, run_id, drivers)

    per_day = {d: {"f": 0, "a": 0, "r": 0} for d in days}
    for table, key in (("daily_flash", "f"), ("daily_actuals", "a")):
        staged = store.read(f"runs/{run_id}/{table}", schema=None).where(in_run)
        runs.append_missing(store, staged.drop("rolled"), table, resumed)
        for r in (staged.groupBy("date")
                  .agg(F.count_if(~F.col("rolled")).alias("n"), F.count_if(F.col("rolled")).alias("r"))
                  .collect()):
            per_day[r["date"]][key] = r["n"]
            per_day[r["date"]]["r"] += r["r"]

    flash_run = store.read("daily_flash").where(in_run)
    actuals_run = store.read("daily_actuals").where(in_run)
    save_latest(store, hi, store.read(f"runs/{run_id}/{LATEST_SNAPSHOT}", schema=None), flash_run)
    statuses = {r["date"]: r["status"]
                for r in validate_days(flash_run, actuals_run, locations, date_frame(spark, days)).collect()}
    # The digest and the counts take several passes over the anomalies, so they are written once.
    flagged = f"runs/{run_id}/anomalies-{new_run_id()}"
    store.create(flagged_anomalies(daily_variance(flash_run, actuals_run, locations), ordered=False), flagged)
    anomalies = store.read(flagged, schema=None)
    reported = _done(store, DIGESTS, days)
    unreported = [d for d in days if (d, run_id) not in reported]
    if unreported:
        digest = reports.anomaly_digest_by_date(anomalies.where(F.col("date").isin(unreported)), unreported)
        store.append(digest.select("date", "line_no", "line", F.lit(run_id).alias("run_id")), DIGESTS, by_date=False)
    counts = {r["date"]: r["n"] for r in anomalies.groupBy("date").agg(F.count(F.lit(1)).alias("n")).collect()}

    rows = [(d, per_day[d]["f"], per_day[d]["a"], per_day[d]["r"], statuses[d], counts.get(d, 0)) for d in days]
    summary = spark.createDataFrame(rows, SUMMARY_SCHEMA)
    finished = datetime.now(timezone.utc).replace(tzinfo=None)
    store.append(summary.select("*", F.lit(run_id).alias("run_id"), F.lit(finished).alias("finished_at")).coalesce(1),
                 RUN_LOG, by_date=False)
    return summary


def spark_schema(store: TableStore, ddl: str):
    """A DDL column list as a ``StructType``."""
    return store.spark.createDataFrame([], ddl).schema


def latest_before(store: TableStore, day: date, locations: DataFrame, stored_flash: DataFrame) -> DataFrame:
    """Each stored club's newest projection dated before ``day`` (fallback values if none).

    Read from the snapshot the previous run saved for ``day - 1`` when there
    is one, so the daily job does not rescan the projection history; otherwise
    computed from the stored history (and saved again by this run).
    """
    prev = day - timedelta(days=1)
    if store.exists(LATEST_SNAPSHOT):
        schema = spark_schema(store, LATEST_SNAPSHOT_SCHEMA)
        snap = store.read(LATEST_SNAPSHOT, schema=schema).where(F.col("as_of") == as_date(prev))
        if not snap.isEmpty():
            # a run resumed after a stop may have saved the same snapshot twice
            return (snap.select("location_id", "latest_date", "projected_revenue", "projected_attendance")
                    .dropDuplicates(["location_id"]))
    return projection.latest_flash(stored_flash.where(F.col("date") < as_date(day)), locations, kept=True)


def save_latest(store: TableStore, last_day: date, base: DataFrame, flash_run: DataFrame) -> None:
    """Save each club's newest projection up to ``last_day`` (one row per club) as a snapshot."""
    candidates = (base.select("location_id", F.col("latest_date").alias("date"), "projected_revenue",
                              "projected_attendance")
                  .unionByName(flash_run.join(base.select("location_id"), "location_id", "left_semi")
                               .select("location_id", "date", "projected_revenue", "projected_attendance")))
    newest = Window.partitionBy("location_id").orderBy(F.col("date").desc_nulls_last())
    snap = (candidates.withColumn("_n", F.row_number().over(newest)).where(F.col("_n") == 1)
            .select("location_id", F.col("date").alias("latest_date"), "projected_revenue",
                    "projected_attendance", as_date(last_day).alias("as_of")))
    snap.write.mode("append").partitionBy("as_of").parquet(store.path(LATEST_SNAPSHOT))


def run_day(spark: SparkSession, raw_root: str, store_root: str, run_date, gate: bool = True) -> DataFrame:
    """Run one business day; returns its summary row; raises when the day is not valid and ``gate``."""
    d = _day(run_date)
    summary = run_days(spark, raw_root, store_root, [d])
    status = summary.first()["status"]
    if gate and status != "ok":
        raise DayValidationError(f"validation failed for {d.isoformat()} ({status})", summary.collect())
    return summary


def run_log(store: TableStore) -> DataFrame:
    """Finished runs: the latest summary per date."""
    log = store.read(RUN_LOG, schema=None)
    newest = Window.partitionBy("date").orderBy(F.col("finished_at").desc())
    return (log.withColumn("_n", F.row_number().over(newest)).where(F.col("_n") == 1)
            .select(*SUMMARY_COLUMNS))


def backfill_days(spark: SparkSession, raw_root: str, store_root: str, start_date, end_date,
                  chunk_days: int = BACKFILL_CHUNK_DAYS, dated_drivers: DataFrame | None = None) -> DataFrame:
    """Run the daily job for each date of ``[start_date, end_date]`` in order, without gating.

    Dates are processed in ascending runs of ``chunk_days`` consecutive days,
    each one pass (:func:`run_days`); rolled projections of later days build on
    rows stored or rolled for earlier days. A restart answers finished dates
    from the log and goes on with the staged rows of the run that was stopped,
    so no date is appended, reported or logged twice. With ``dated_drivers`` (rows of
    :func:`tallyspark.operators.planning.dated_plan_drivers`) each month's missing projections
    are rolled forward with that month's factors, and no run spans two months. Returns the
    summaries of the range.
    """
    days = date_range(str(start_date), str(end_date))
    spans = [days] if dated_drivers is None else [list(month) for _, month in itertools.groupby(days, lambda day: (day.year, day.month))]
    for span in spans:
        in_force = None if dated_drivers is None else dated_drivers.where(as_date(span[0]).between(F.col("valid_from"), F.col("valid_to")))
        for at in range(0, len(span), chunk_days):
            run_days(spark, raw_root, store_root, span[at:at + chunk_days], in_force)
    return (run_log(TableStore(spark, store_root))
            .where(F.col("date").between(as_date(days[0]), as_date(days[-1]))).orderBy("date"))
