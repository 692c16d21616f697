"""Loads, daily runs, refreshes and merges over the smallest test tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from result_compare import as_multiset
from tallyspark.operators import projection
from tallyspark.operators.quality import DayValidationError
from tallyspark.plans import daily, jobs, loads, refresh
from tallyspark.sources.store import TableStore


@pytest.fixture(scope="module")
def raw(data_dir):
    return f"{data_dir}/sf0.001"


def _snapshot(store: TableStore, name: str):
    return as_multiset(store.read(name).collect())


def test_bulk_load_replaces_tables_and_is_repeatable(spark, raw, work_dir):
    summary = {r["table_name"]: (r["rows_read"], r["rows_written"])
               for r in loads.history_bulk_load(spark, raw, work_dir).collect()}
    store = TableStore(spark, work_dir)
    first = {t: _snapshot(store, t) for t in summary}
    assert set(summary) == {"locations", "members", "daily_flash", "daily_actuals"}
    for t, (read, written) in summary.items():
        assert 0 < written <= read
    kept = store.read("daily_flash")
    assert kept.groupBy("date", "location_id").count().where("count > 1").count() == 0
    assert kept.where(F.col("projected_revenue").isNull()).count() == 0
    quarantined = store.read(loads.QUARANTINE_FACTS, schema=None)
    fl = summary["daily_flash"]
    assert quarantined.where(F.col("table_name") == "daily_flash").count() == fl[0] - fl[1]
    loads.history_bulk_load(spark, raw, work_dir)
    reloaded = TableStore(spark, work_dir)
    assert all(reloaded.path(t) != store.path(t) for t in summary)  # a new version, nothing overwritten
    assert {t: _snapshot(reloaded, t) for t in summary} == first


def test_daily_run_gates_logs_and_retries_without_duplicates(spark, raw, work_dir):
    day = dt.date(2026, 6, 28)
    loads.history_bulk_load(spark, raw, work_dir, fact_filter=F.col("date") < F.lit(day))
    store = TableStore(spark, work_dir)
    try:
        summary = daily.run_day(spark, raw, work_dir, day).first()
    except DayValidationError as err:
        summary = None
        assert "2026-06-28" in str(err)
    logged = daily.run_log(store).where(F.col("date") == F.lit(day)).first()
    if summary is not None:
        assert logged["status"] == "ok"
    flash_rows = store.read("daily_flash").where(F.col("date") == F.lit(day)).count()
    assert flash_rows == logged["flash_appended"] + logged["rolled_projections"]
    with pytest.raises(DayValidationError) if logged["status"] != "ok" else _no_error():
        daily.run_day(spark, raw, work_dir, day)
    assert store.read("daily_flash").where(F.col("date") == F.lit(day)).count() == flash_rows
    digest = store.read(daily.DIGESTS, schema=None).where(F.col("date") == F.lit(day))
    assert digest.where(F.col("line_no") == 0).count() == 1  # a retry reports nothing twice
    assert store.read(daily.RUN_LOG, schema=None).count() == 1


class _no_error:
    def __enter__(self):
        return self

    def __exit__(self, *exc):
        return False


def test_daily_run_refuses_without_locations(spark, raw, work_dir):
    store = TableStore(spark, work_dir)
    store.replace(spark.createDataFrame([], "id bigint, name string, city string"), "locations")
    with pytest.raises(ValueError, match="no locations"):
        daily.run_day(spark, raw, work_dir, "2026-06-28")
    assert not store.exists("daily_flash")


def test_backfill_resumes_and_matches_one_pass(spark, raw, work_dir):
    start, end = "2026-06-20", "2026-06-24"
    loads.history_bulk_load(spark, raw, work_dir, fact_filter=F.col("date") < F.lit(start).cast("date"))
    daily.backfill_days(spark, raw, work_dir, start, "2026-06-21")
    out = daily.backfill_days(spark, raw, work_dir, start, end).collect()
    assert [r["date"].isoformat() for r in out] == [f"2026-06-{d}" for d in range(20, 25)]
    log = TableStore(spark, work_dir).read(daily.RUN_LOG, schema=None)
    assert log.groupBy("date").count().where("count > 1").count() == 0
    stored = TableStore(spark, work_dir).read("daily_flash").where(F.col("date") >= F.lit(start).cast("date"))
    assert stored.groupBy("date", "location_id").count().where("count > 1").count() == 0


def test_window_ingest_is_idempotent(spark, raw, work_dir):
    start, end = "2026-06-01 00:00:00", "2026-07-01 00:00:00"
    loads.history_bulk_load(spark, raw, work_dir, fact_filter=F.col("loaded_at") < F.to_timestamp(F.lit(start)))
    appended = loads.daily_fact_ingest(spark, raw, work_dir, start, end).count()
    assert appended > 0
    store = TableStore(spark, work_dir)
    tables = [*loads.FACT_TABLES, loads.QUARANTINE_FACTS]
    before = [store.read(t).count() for t in tables]
    again = loads.daily_fact_ingest(spark, raw, work_dir, start, end).count()
    assert again == appended
    assert [store.read(t).count() for t in tables] == before
    for t in loads.FACT_TABLES:
        assert store.read(t).groupBy("date", "location_id").count().where("count > 1").count() == 0


def test_incremental_merge_equals_full_reconciliation_and_replays(spark, raw, work_dir):
    merged = refresh.variance_incremental_merge(spark, raw, work_dir, "2026-06-01 00:00:00")
    full = jobs.daily_variance(spark, raw)
    first = as_multiset(merged.collect())
    assert first == as_multiset(full.collect())
    refresh.merge_batch(spark, raw, work_dir, "2026-06-01 00:00:00")
    assert as_multiset(TableStore(spark, work_dir).read("daily_variance", schema=None)
                       .select(*full.columns).collect()) == first


def test_dashboard_refresh_publishes_all_datasets(spark, raw, work_dir):
    counts = {r["dataset"]: r["row_count"] for r in refresh.dashboard_refresh(spark, raw, work_dir).collect()}
    assert set(counts) == set(refresh.DASHBOARD_DATASETS)
    assert counts["summary_kpis"] == 1
    assert counts["revenue_trend"] == 2 * counts["daily_variance"]
    assert refresh.current_dashboard(spark, work_dir, "daily_variance").count() == counts["daily_variance"]


def test_stopped_days_resume_with_the_same_summaries(spark, raw, work_dir, monkeypatch):
    days = [dt.date(2026, 6, 10) + dt.timedelta(days=i) for i in range(2)]
    append = TableStore.append

    def run(folder: str, stop_before: str | None):
        loads.history_bulk_load(spark, raw, folder, fact_filter=F.col("date") < F.lit(days[0]))
        if stop_before:
            def stopping(self, df, name, by_date=None):
                if name == stop_before:
                    raise RuntimeError("stopped")
                append(self, df, name, by_date)
            monkeypatch.setattr(TableStore, "append", stopping)
            with pytest.raises(RuntimeError, match="stopped"):
                daily.backfill_days(spark, raw, folder, days[0], days[-1])
            monkeypatch.setattr(TableStore, "append", append)
        summary = daily.backfill_days(spark, raw, folder, days[0], days[-1]).collect()
        store = TableStore(spark, folder)
        assert store.read(daily.RUN_LOG, schema=None).count() == len(days)
        digest = store.read(daily.DIGESTS, schema=None)
        assert digest.where(F.col("line_no") == 0).count() == len(days)
        keys = [as_multiset(store.read(t).select("date", "location_id").collect()) for t in loads.FACT_TABLES]
        return summary, keys

    whole = run(f"{work_dir}/whole", None)
    for table in ("daily_actuals", daily.RUN_LOG):
        assert run(f"{work_dir}/{table}", table) == whole


def test_club_without_drivers_keeps_its_projection(spark):
    # made-up rows: club 1 has factors, club 2 has none
    base = spark.createDataFrame([(1, D("100.00"), 10), (2, D("80.00"), 8)],
                                 "location_id bigint, projected_revenue decimal(10,2), projected_attendance int")
    drivers = spark.createDataFrame([(1, 1.1, 0.95)], "location_id bigint, revenue_factor double, attendance_factor double")
    none = spark.createDataFrame([], "date date, location_id bigint, projected_revenue decimal(10,2), projected_attendance int")
    rolled = projection.roll_forward_chain(base, none, drivers, "2026-06-01", "2026-06-02")
    assert {(r["location_id"], r["date"].day): (r["projected_revenue"], r["projected_attendance"]) for r in rolled.collect()} == {
        (1, 1): (D("110.00"), 9), (1, 2): (D("121.00"), 8), (2, 1): (D("80.00"), 8), (2, 2): (D("80.00"), 8)}
