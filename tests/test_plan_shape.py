"""Plan checks: no Python in any query, filters reach the scans, columns are pruned."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import re
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tallyspark.operators import quality
from tallyspark.plans import daily, jobs, loads, refresh
from tallyspark.sources import schemas
from tallyspark.sources.feeds import Feeds, feed_path
from tallyspark.sources.store import TableStore

READ_ONLY = [
    "daily_variance", "flagged_anomalies", "summary_kpis", "kpis_per_location", "monthly_variance_by_location",
    "rolling_variance_7d", "location_variance_zscore", "anomaly_streaks", "validate_days", "constraint_violations",
    "restated_facts", "members_per_city", "attendance_per_active_member", "roll_forward_horizon",
    "trend_projection", "apply_deviation", "scenario_outcomes", "missing_days", "actual_revenue_forecast",
]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_python_in_plans(spark, data_dir, name):
    text = plan_text(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert marker not in text


def test_date_filter_reaches_both_fact_scans(spark, data_dir):
    v = jobs.daily_variance(spark, f"{data_dir}/sf0.001").where(F.col("date") == F.lit("2026-06-01").cast("date"))
    text = plan_text(v)
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters") and "date" in line]
    assert sum("EqualTo(date" in line for line in pushed) >= 2


def test_scans_read_only_needed_columns(spark, data_dir):
    text = plan_text(jobs.members_by_status(spark, f"{data_dir}/sf0.001"))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("join_date" not in line for line in schemas)


def scans(df, table: str) -> int:
    """How often the final plan reads a feed."""
    df.collect()
    text = plan_text(df)
    tree = text.split("== Final Plan ==")[-1].split("== Initial Plan ==")[0]
    details = dict(re.findall(r"\n\((\d+)\) Scan parquet.*?\nLocation: (.*?)\n", text, re.DOTALL))
    return sum(f"/{table}.parquet" in details.get(number, "") for number in re.findall(r"Scan parquet\s+\((\d+)\)", tree))


def test_constraint_checks_read_each_large_feed_once(spark, data_dir):
    df = jobs.constraint_violations(spark, f"{data_dir}/sf0.001")
    assert [scans(df, table) for table in ("members", "daily_flash", "daily_actuals")] == [1, 1, 1]


def test_digest_reconciles_once(spark, data_dir):
    """What is returned counts stored lines: no feed is read again after the numbering."""
    df = jobs.anomaly_digest(spark, f"{data_dir}/sf0.001")
    assert [scans(df, table) for table in ("daily_flash", "daily_actuals", "locations")] == [0, 0, 0]


def test_alert_latency_reads_each_feed_once(spark, data_dir):
    df = jobs.anomaly_alert_latency(spark, f"{data_dir}/sf0.001")
    assert [scans(df, table) for table in ("daily_flash", "daily_actuals")] == [1, 1]


def test_merge_recomputes_from_touched_dates_alone(spark, data_dir):
    feeds = Feeds(spark, f"{data_dir}/sf0.001")
    last = feeds.daily_actuals.agg(F.max("loaded_at")).first()[0]
    text = plan_text(refresh.batch_variance(feeds, last.strftime("%Y-%m-%d %H:%M:%S")))
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters") and re.search(r"(In|EqualTo)\(date,", line)]
    assert len(pushed) == 2 == len(re.findall(r"^Location: .*daily_(?:flash|actuals)", text, re.M))


def test_members_are_read_once_for_all_decisions(spark, data_dir):
    ids = spark.range(100).withColumnRenamed("id", "location_id")
    text = plan_text(loads.member_decisions(Feeds(spark, f"{data_dir}/sf0.001").members, ids))
    assert len(re.findall(r"^\(\d+\) Scan parquet", text, re.M)) == 1


def test_fact_decisions_do_not_sort_to_find_first_deliveries(spark, data_dir):
    ids = spark.range(100).withColumnRenamed("id", "location_id")
    text = plan_text(quality.quarantine_reasons(Feeds(spark, f"{data_dir}/sf0.1").daily_flash, "daily_flash", ids))
    assert "ShuffledHashJoin" in text and "SortMergeJoin" not in text


def test_daily_job_reads_each_raw_feed_once(spark, work_dir, monkeypatch):
    day, sent = dt.date(2026, 6, 2), dt.datetime(2026, 6, 2, 5)
    before = day - dt.timedelta(days=1)
    raw = {"daily_flash": [(day, 1, D("100.00"), 10, sent)], "daily_actuals": [(day, 1, D("90.00"), 9, sent)],
           "plan_drivers": [(2, D("200.00"), 20, 0.0, 1.5, 1.0)]}
    stored = {"locations": [(1, "North", "Bonn"), (2, "South", "Bonn")], "daily_flash": [(before, 2, D("200.00"), 20, sent)],
              "daily_actuals": [(before, 2, D("200.00"), 20, sent)]}
    for name, rows in raw.items():
        spark.createDataFrame(rows, schemas.FEEDS[name]).write.parquet(feed_path(f"{work_dir}/raw", name))
    store = TableStore(spark, f"{work_dir}/store")
    for name, rows in stored.items():
        store.replace(spark.createDataFrame(rows, schemas.FEEDS[name]), name)

    written = []
    for method in ("create", "append"):
        def write(self, df, name, *args, _write=getattr(TableStore, method), **kwargs):
            written.append(plan_text(df))
            _write(self, df, name, *args, **kwargs)
        monkeypatch.setattr(TableStore, method, write)
    daily.run_days(spark, f"{work_dir}/raw", store.root, [day])

    def scans(path: str) -> int:
        return sum(re.search(rf"^Location: .*{path}", line) is not None for text in written for line in text.splitlines())

    assert scans("/raw/daily_flash.parquet") == scans("/raw/daily_actuals.parquet") == 1
    new = store.read("daily_flash").where(F.col("date") == F.lit(day)).orderBy("location_id").collect()
    assert [(r["location_id"], r["projected_revenue"]) for r in new] == [(1, D("100.00")), (2, D("300.00"))]
