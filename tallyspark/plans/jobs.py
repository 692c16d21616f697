"""Ready-to-run jobs: each reads the raw feeds under a root folder and returns a DataFrame.

Every function here takes ``(spark, root)`` where ``root`` holds one Parquet
dataset per feed (``locations.parquet``, ``members.parquet``,
``daily_flash.parquet``, ``daily_actuals.parquet``, ``plan_drivers.parquet``,
``scenarios.parquet``), binds the feeds to an operator with the job's
default parameters, and returns the lazy result. Nothing is collected; the
caller decides whether to show, write or count it.

Jobs that write (loads, daily runs, refreshes, streams) live in
:mod:`tallyspark.plans.loads`, :mod:`tallyspark.plans.daily` and
:mod:`tallyspark.streaming`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.ordering import as_timestamp
from tallyspark.operators import analytics, arrivals, history, keys, members, patterns, planning, projection, quality, reports, variance
from tallyspark.operators.quality import DayValidationError
from tallyspark.plans import closing, daily, loads, refresh
from tallyspark.session import shared_work_dir
from tallyspark.sources.feeds import Feeds
from tallyspark.sources.store import TableStore, new_run_id

# Default business dates of the jobs: the data span starts on DATA_START, the
# reporting day is REPORT_DAY and the next run day is NEXT_DAY.
DATA_START = "2026-03-01"
REPORT_DAY = "2026-06-28"
NEXT_DAY = "2026-06-29"
MERGE_CUTOFF = "2026-06-01 00:00:00"


def _variance(spark: SparkSession, root: str) -> DataFrame:
    fd = Feeds(spark, root)
    return variance.daily_variance(fd.daily_flash, fd.daily_actuals, fd.locations)


def _anomalies(spark: SparkSession, root: str, threshold=variance.DEFAULT_THRESHOLD) -> DataFrame:
    return variance.flagged_anomalies(_variance(spark, root), threshold)


# --- reconciliation -------------------------------------------------------

def daily_variance(spark: SparkSession, root: str) -> DataFrame:
    return _variance(spark, root)


def flagged_anomalies(spark: SparkSession, root: str, threshold=variance.DEFAULT_THRESHOLD) -> DataFrame:
    return _anomalies(spark, root, threshold)


def anomalies_for_date(spark: SparkSession, root: str, run_date=REPORT_DAY) -> DataFrame:
    return reports.anomalies_for_date(variance.flagged_anomalies(_variance(spark, root), ordered=False), run_date)


def anomaly_digest(spark: SparkSession, root: str, run_date=REPORT_DAY) -> DataFrame:
    day = reports.anomalies_for_date(variance.flagged_anomalies(_variance(spark, root), ordered=False), run_date)
    return reports.anomaly_digest(day, run_date)


def anomaly_table(spark: SparkSession, root: str) -> DataFrame:
    return reports.anomaly_table(variance.flagged_anomalies(_variance(spark, root), ordered=False))


def location_options(spark: SparkSession, root: str) -> DataFrame:
    return reports.location_options(_variance(spark, root))


def variance_for_location(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    return reports.variance_for_location(_variance(spark, root), location)


def summary_kpis(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    return reports.summary_kpis(_variance(spark, root), location)


def kpi_display_labels(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    return reports.kpi_display_labels(reports.summary_kpis(_variance(spark, root), location))


def kpis_per_location(spark: SparkSession, root: str) -> DataFrame:
    return reports.kpis_per_location(_variance(spark, root))


def revenue_trend(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    return reports.revenue_trend(_variance(spark, root), location)


def avg_variance_by_location(spark: SparkSession, root: str) -> DataFrame:
    return reports.avg_variance_by_location(_variance(spark, root))


# --- analyses ---------------------------------------------------------------

def location_variance_zscore(spark: SparkSession, root: str, z_threshold: float = 3.0) -> DataFrame:
    return analytics.location_variance_zscore(_variance(spark, root), z_threshold)


def rolling_variance_7d(spark: SparkSession, root: str) -> DataFrame:
    return analytics.rolling_variance_7d(_variance(spark, root))


def month_to_date_revenue(spark: SparkSession, root: str) -> DataFrame:
    return analytics.month_to_date_revenue(_variance(spark, root))


def top_locations_by_abs_variance(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return analytics.top_locations_by_abs_variance(_variance(spark, root), k)


def worst_days_per_location(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    return analytics.worst_days_per_location(_variance(spark, root), n)


def threshold_sensitivity(spark: SparkSession, root: str, thresholds=(5, 10, 15, 20, 25)) -> DataFrame:
    return analytics.threshold_sensitivity(_variance(spark, root), thresholds)


def forecast_accuracy(spark: SparkSession, root: str) -> DataFrame:
    return analytics.forecast_accuracy(_variance(spark, root))


def variance_percentiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return analytics.variance_percentiles_approx(_variance(spark, root))


def monthly_variance_by_location(spark: SparkSession, root: str) -> DataFrame:
    return analytics.monthly_variance_by_location(_variance(spark, root))


def city_variance_rollup(spark: SparkSession, root: str) -> DataFrame:
    fd = Feeds(spark, root)
    rows = variance.reconcile(fd.daily_flash, fd.daily_actuals, fd.locations, location_columns=("city",))
    return analytics.city_variance_rollup(rows)


def weekly_variance_by_location(spark: SparkSession, root: str) -> DataFrame:
    return analytics.weekly_variance_by_location(_variance(spark, root))


def weekday_variance_pattern(spark: SparkSession, root: str) -> DataFrame:
    return analytics.weekday_variance_pattern(_variance(spark, root))


def daily_total_trend(spark: SparkSession, root: str) -> DataFrame:
    return analytics.daily_total_trend(_variance(spark, root))


def anomaly_rate_by_location(spark: SparkSession, root: str) -> DataFrame:
    return analytics.anomaly_rate_by_location(_variance(spark, root))


def anomaly_streaks(spark: SparkSession, root: str) -> DataFrame:
    return analytics.anomaly_streaks(variance.flagged_anomalies(_variance(spark, root), ordered=False))


def anomaly_counts_by_date(spark: SparkSession, root: str) -> DataFrame:
    return analytics.anomaly_counts_by_date(_variance(spark, root))


def variance_histogram(spark: SparkSession, root: str) -> DataFrame:
    return analytics.variance_histogram(_variance(spark, root))


def actual_revenue_forecast(spark: SparkSession, root: str, train_before=MERGE_CUTOFF[:10]) -> DataFrame:
    fd = Feeds(spark, root)
    known = fd.locations.select(F.col("id").alias("location_id"))
    later = arrivals.kept_flash(fd.daily_flash).join(known, "location_id", "left_semi")
    fc = analytics.actual_revenue_forecast(_variance(spark, root), later, train_before)
    actual = arrivals.kept_actuals(fd.daily_actuals).select("date", "location_id", "actual_revenue")
    return fc.join(actual, ["date", "location_id"], "left")


# --- members ------------------------------------------------------------------

def members_by_status(spark: SparkSession, root: str) -> DataFrame:
    return members.members_by_status(Feeds(spark, root).members)


def active_members_per_location(spark: SparkSession, root: str, as_of=REPORT_DAY) -> DataFrame:
    fd = Feeds(spark, root)
    return members.active_members_per_location(fd.members, fd.locations, as_of)


def member_join_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return members.member_join_cohorts(Feeds(spark, root).members)


def attendance_per_active_member(spark: SparkSession, root: str) -> DataFrame:
    return members.attendance_per_active_member(_variance(spark, root), Feeds(spark, root).members)


def revenue_per_member(spark: SparkSession, root: str, as_of=REPORT_DAY) -> DataFrame:
    return members.revenue_per_member(_variance(spark, root), Feeds(spark, root).members, as_of)


def member_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return members.member_duplicates(Feeds(spark, root).members)


def location_name_collisions(spark: SparkSession, root: str) -> DataFrame:
    return members.location_name_collisions(Feeds(spark, root).locations)


def status_off_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    return members.status_off_vocabulary(Feeds(spark, root).members)


def members_per_city(spark: SparkSession, root: str) -> DataFrame:
    fd = Feeds(spark, root)
    return members.members_per_city(fd.members, fd.locations)


def distinct_members_approx(spark: SparkSession, root: str) -> DataFrame:
    return members.distinct_members_approx(Feeds(spark, root).members)


# --- feed health and quality ------------------------------------------------

def first_arrival_facts(spark: SparkSession, root: str) -> DataFrame:
    return arrivals.first_arrival_facts(Feeds(spark, root).daily_actuals)


def restated_facts(spark: SparkSession, root: str) -> DataFrame:
    fd = Feeds(spark, root)
    return arrivals.restated_facts(fd.daily_flash, fd.daily_actuals)


def fact_duplication_summary(spark: SparkSession, root: str) -> DataFrame:
    fd = Feeds(spark, root)
    return arrivals.fact_duplication_summary(fd.daily_flash, fd.daily_actuals)


def validate_days(spark: SparkSession, root: str, start=DATA_START, end=NEXT_DAY) -> DataFrame:
    fd = Feeds(spark, root)
    dates = quality.date_frame(spark, start=start, end=end)
    return quality.validate_days(fd.daily_flash, fd.daily_actuals, fd.locations, dates)


def validation_messages(spark: SparkSession, root: str) -> DataFrame:
    return quality.validation_messages(validate_days(spark, root))


def invalid_actuals(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    return quality.invalid_actuals(Feeds(spark, root).daily_actuals, run_date)


def conform_schema(spark: SparkSession, root: str) -> DataFrame:
    fd = Feeds(spark, root)
    return quality.conform_schema({name: fd.table(name) for name in quality.CORE_COLUMNS})


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    fd = Feeds(spark, root)
    return quality.constraint_violations(fd.locations, fd.members, fd.daily_flash, fd.daily_actuals)


def orphan_fact_rows(spark: SparkSession, root: str) -> DataFrame:
    fd = Feeds(spark, root)
    return quality.orphan_fact_rows(fd.locations, fd.members, fd.daily_flash, fd.daily_actuals)


def unmatched_projections(spark: SparkSession, root: str) -> DataFrame:
    fd = Feeds(spark, root)
    return quality.unmatched_projections(fd.daily_flash, fd.daily_actuals)


def unmatched_actuals(spark: SparkSession, root: str) -> DataFrame:
    fd = Feeds(spark, root)
    return quality.unmatched_actuals(fd.daily_flash, fd.daily_actuals)


def reconciliation_coverage(spark: SparkSession, root: str) -> DataFrame:
    fd = Feeds(spark, root)
    return quality.reconciliation_coverage(fd.daily_flash, fd.daily_actuals)


def missing_days(spark: SparkSession, root: str, start=DATA_START, end=REPORT_DAY) -> DataFrame:
    fd = Feeds(spark, root)
    return quality.missing_days(fd.locations, fd.daily_flash, fd.daily_actuals, start, end)


def fact_table_profile(spark: SparkSession, root: str) -> DataFrame:
    fd = Feeds(spark, root)
    return quality.fact_table_profile(fd.daily_flash, fd.daily_actuals)


def data_freshness(spark: SparkSession, root: str, as_of=REPORT_DAY) -> DataFrame:
    fd = Feeds(spark, root)
    return quality.data_freshness(fd.locations, fd.daily_flash, fd.daily_actuals, as_of)


def late_projections(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_projections(Feeds(spark, root).daily_flash)


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_arrivals(Feeds(spark, root).daily_actuals)


# --- projections --------------------------------------------------------------

def latest_flash(spark: SparkSession, root: str, before=None) -> DataFrame:
    fd = Feeds(spark, root)
    return projection.latest_flash(fd.daily_flash, fd.locations, before)


def roll_forward_projection(spark: SparkSession, root: str, run_date=NEXT_DAY) -> DataFrame:
    fd = Feeds(spark, root)
    latest = projection.latest_flash(fd.daily_flash, fd.locations, before=run_date)
    return projection.roll_forward_projection(latest, fd.plan_drivers, run_date)


def roll_forward_horizon(spark: SparkSession, root: str, start_date=NEXT_DAY, days: int = 14) -> DataFrame:
    fd = Feeds(spark, root)
    latest = projection.latest_flash(fd.daily_flash, fd.locations, before=start_date)
    return projection.roll_forward_horizon(latest, fd.plan_drivers, start_date, days)


def trend_projection(spark: SparkSession, root: str, start_date=DATA_START, days: int = 120) -> DataFrame:
    return projection.trend_projection(Feeds(spark, root).plan_drivers, start_date, days)


def apply_deviation(spark: SparkSession, root: str) -> DataFrame:
    fd = Feeds(spark, root)
    return projection.apply_deviation(fd.daily_flash, fd.scenarios)


def scenario_outcomes(spark: SparkSession, root: str) -> DataFrame:
    fd = Feeds(spark, root)
    return projection.scenario_outcomes(fd.daily_flash, fd.scenarios, fd.locations)


# --- keys -----------------------------------------------------------------------

def insert_if_absent(spark: SparkSession, root: str, cutoff=MERGE_CUTOFF) -> DataFrame:
    actuals = Feeds(spark, root).daily_actuals
    before = F.col("loaded_at") < as_timestamp(cutoff)
    return keys.insert_if_absent(actuals.where(before), actuals.where(~before),
                                 "actual_revenue", "actual_attendance")


def assign_ids(spark: SparkSession, root: str, start: int = 1) -> DataFrame:
    kept = arrivals.kept_actuals(Feeds(spark, root).daily_actuals).select("date", "location_id")
    return keys.assign_ids(kept, ["date", "location_id"], start=start)


# --- jobs that write ------------------------------------------------------------
#
# Each run writes into a new folder under the session's shared work folder
# (``spark.checkpoint.dir``) and returns what it stored, read back.

def _fresh_store(spark: SparkSession, job: str) -> str:
    return f"{shared_work_dir(spark)}/tallyspark/{job}-{new_run_id()}"


def history_bulk_load(spark: SparkSession, root: str) -> DataFrame:
    return loads.history_bulk_load(spark, root, _fresh_store(spark, "history_bulk_load"))


def quarantine_bad_rows(spark: SparkSession, root: str) -> DataFrame:
    fd = Feeds(spark, root)
    store = TableStore(spark, _fresh_store(spark, "quarantine"))
    store.create(loads.quarantine_bad_rows(fd.locations, fd.daily_flash, fd.daily_actuals),
                 loads.QUARANTINE_FACTS)
    return store.read(loads.QUARANTINE_FACTS, schema=None)


def _store_before(spark: SparkSession, root: str, job: str, fact_filter) -> str:
    store_root = _fresh_store(spark, job)
    loads.history_bulk_load(spark, root, store_root, fact_filter=fact_filter)
    return store_root


def daily_run(spark: SparkSession, root: str, run_date=REPORT_DAY) -> DataFrame:
    store_root = _store_before(spark, root, "daily_run", F.col("date") < F.lit(run_date).cast("date"))
    try:
        daily.run_day(spark, root, store_root, run_date, gate=True)
    except DayValidationError:
        pass  # the gate raised after the day was stored and logged; report the logged summary
    return daily.run_log(TableStore(spark, store_root)).where(F.col("date") == F.lit(run_date).cast("date"))


def daily_fact_ingest(spark: SparkSession, root: str, window_start="2026-06-01 00:00:00",
                      window_end="2026-07-01 00:00:00") -> DataFrame:
    store_root = _store_before(spark, root, "daily_fact_ingest",
                               F.col("loaded_at") < as_timestamp(window_start))
    return loads.daily_fact_ingest(spark, root, store_root, window_start, window_end)


def backfill_days(spark: SparkSession, root: str, start_date="2026-06-01", end_date=REPORT_DAY) -> DataFrame:
    store_root = _store_before(spark, root, "backfill_days", F.col("date") < F.lit(start_date).cast("date"))
    return daily.backfill_days(spark, root, store_root, start_date, end_date)


def dashboard_refresh(spark: SparkSession, root: str) -> DataFrame:
    return refresh.dashboard_refresh(spark, root, _fresh_store(spark, "dashboard"))


def variance_incremental_merge(spark: SparkSession, root: str, cutoff=MERGE_CUTOFF) -> DataFrame:
    return refresh.variance_incremental_merge(spark, root, _fresh_store(spark, "variance_merge"), cutoff)


def anomaly_alert_latency(spark: SparkSession, root: str) -> DataFrame:
    fd = Feeds(spark, root)
    return history.anomaly_alert_latency(history.first_reconciled(fd.daily_flash, fd.daily_actuals, fd.locations))


def scenario_variance_by_location(spark: SparkSession, root: str) -> DataFrame:
    fd = Feeds(spark, root)
    return projection.scenario_variance_by_location(fd.daily_flash, fd.scenarios, fd.locations)


def revenue_variance_causes(spark: SparkSession, root: str) -> DataFrame:
    return analytics.revenue_variance_causes(_variance(spark, root))


def full_refresh(spark: SparkSession, root: str, start_date=DATA_START, days: int = 90, scenario_id: int = 20) -> DataFrame:
    """Replace the stored tables with a projection series and its what-if actuals under one scenario."""
    fd = Feeds(spark, root)
    kept = loads.location_decisions(fd.locations).where(F.col("reason").isNull()).drop("reason")
    ids = kept.select(F.col("id").alias("location_id")).distinct()
    series = (projection.trend_projection(fd.plan_drivers, start_date, days).join(ids, "location_id", "left_semi")
              .withColumn("loaded_at", F.col("date").cast("timestamp")))
    outcomes = projection.apply_deviation(series, fd.scenarios.where(F.col("scenario_id") == scenario_id))
    tables = {"locations": kept, "daily_flash": series,
              "members": loads.member_decisions(fd.members, ids).where(F.col("reason").isNull()).drop("reason"),
              "daily_actuals": outcomes.drop("scenario_id").withColumn("loaded_at", F.col("date").cast("timestamp"))}
    return loads.full_refresh(spark, tables, _fresh_store(spark, "full_refresh"))


# --- history, patterns and plans ---------------------------------------------------

def reconciliation_history(spark: SparkSession, root: str) -> DataFrame:
    fd = Feeds(spark, root)
    return history.reconciliation_history(fd.daily_flash, fd.daily_actuals, fd.locations)


def restatement_impact(spark: SparkSession, root: str, threshold=variance.DEFAULT_THRESHOLD) -> DataFrame:
    fd = Feeds(spark, root)
    return history.restatement_impact(fd.daily_flash, fd.daily_actuals, fd.locations, threshold)


def month_end_close(spark: SparkSession, root: str, month: str = "2026-05-01", close_at: str = "2026-06-03 00:00:00") -> DataFrame:
    return closing.close_month(spark, root, _fresh_store(spark, "month_end_close"), month, close_at)


def own_variance(spark: SparkSession, root: str, threshold=variance.DEFAULT_THRESHOLD) -> DataFrame:
    return patterns.own_variance(_variance(spark, root), threshold)


def variance_shifts(spark: SparkSession, root: str, min_days: int = 14, penalty=40) -> DataFrame:
    return patterns.variance_shifts(_variance(spark, root), min_days, penalty)


def systematic_misses(spark: SparkSession, root: str, threshold=5, min_days: int = 10) -> DataFrame:
    fd = Feeds(spark, root)
    rows = variance.reconcile(fd.daily_flash, fd.daily_actuals, fd.locations, location_columns=("city",))
    return patterns.systematic_misses(rows, threshold, min_days)


def revenue_plan(spark: SparkSession, root: str, start_date="2026-06-01", days: int = 28) -> DataFrame:
    fd = Feeds(spark, root)
    return planning.revenue_plan(fd.daily_actuals, fd.locations, start_date, days)


def dated_plan_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Store the factors of each month as a table and return it."""
    fd, store = Feeds(spark, root), TableStore(spark, _fresh_store(spark, "dated_plan_drivers"))
    store.create(planning.dated_plan_drivers(fd.daily_flash, fd.locations), "dated_plan_drivers")
    return store.read("dated_plan_drivers")


def member_cleanup(spark: SparkSession, root: str) -> DataFrame:
    """Store usable members and those with an issue as two tables, and return both."""
    fd, store = Feeds(spark, root), TableStore(spark, _fresh_store(spark, "member_cleanup"))
    checked = members.member_cleanup(fd.members, fd.locations).checkpoint()
    store.create(checked.where("issue is null").drop("issue"), "clean_members")
    store.create(checked.where("issue is not null"), "members_with_issues")
    return store.read("clean_members").withColumn("issue", F.lit(None).cast("string")).unionByName(store.read("members_with_issues"))
