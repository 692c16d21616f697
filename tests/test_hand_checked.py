"""Results worked out by hand for rows made up in the tests."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from pyspark.sql import functions as F

from result_compare import as_multiset
from tallyspark.operators import analytics, arrivals, members, projection, quality, reports, variance
from tallyspark.plans import jobs, views

FLASH = "date date, location_id bigint, projected_revenue decimal(10,2), projected_attendance int, loaded_at timestamp"
ACTUALS = "date date, location_id bigint, actual_revenue decimal(10,2), actual_attendance int, loaded_at timestamp"


def rows(spark, schema, *values):
    text = [tuple(None if v is None else str(v) for v in row) for row in values]
    names = [part.split() for part in schema.split(", ")]
    made = spark.createDataFrame(text, ", ".join(f"{name} string" for name, _ in names))
    return made.select(*(F.col(name).cast(kind).alias(name) for name, kind in names))


def test_many_scenarios_and_large_factors(spark):
    flash = rows(spark, FLASH, ("2026-03-02", 1, "10.00", 4, "2026-03-01 20:00:00"))
    scenarios = spark.range(10_050).select(
        F.col("id").alias("scenario_id"), F.lit("made up").alias("name"),
        F.when(F.col("id") == 7, 149.5).otherwise(0.1).alias("revenue_deviation"), F.lit(-1.5).alias("attendance_deviation"))
    out = projection.apply_deviation(flash, scenarios)
    assert out.count() == 10_050
    assert out.where("scenario_id = 7").first()["actual_revenue"] == Decimal("1505.00")
    assert {r[0] for r in out.where("scenario_id <> 7").select("actual_revenue").distinct().collect()} == {Decimal("11.00")}
    assert out.where("actual_attendance <> 0").count() == 0


def test_forecast_survives_a_tiny_projection(spark):
    days = [("2026-05-04", "0.01", "9000.00"), ("2026-05-11", "1000.00", "1100.00"), ("2026-05-18", "1000.00", "1100.00")]  # Mondays
    flash = rows(spark, FLASH, *((d, 1, p, 10, "2026-05-01 00:00:00") for d, p, _ in days), ("2026-06-01", 1, "100.00", 10, "2026-05-01 00:00:00"),
                 ("2026-06-02", 2, "50.00", 10, "2026-05-01 00:00:00"))
    actuals = rows(spark, ACTUALS, *((d, 1, a, 10, "2026-05-30 00:00:00") for d, _, a in days))
    clubs = spark.createDataFrame([(1, "A", "X"), (2, "B", "X")], "id bigint, name string, city string")
    out = analytics.actual_revenue_forecast(variance.daily_variance(flash, actuals, clubs), flash, "2026-06-01").collect()
    found = {r["location_id"]: (r["basis"], r["forecast_revenue"]) for r in out}
    # 11200.00 taken for 2000.01 projected
    assert found == {1: ("club_weekday", Decimal("560.00")), 2: ("none", Decimal("50.00"))}


def test_revenue_variance_causes(spark):
    flash = rows(spark, FLASH, ("2026-03-02", 1, "1000.00", 100, "2026-03-01 20:00:00"), ("2026-03-03", 1, "10.00", 0, "2026-03-01 20:00:00"))
    actuals = rows(spark, ACTUALS, ("2026-03-02", 1, "1080.00", 90, "2026-03-03 08:00:00"), ("2026-03-03", 1, "11.00", 5, "2026-03-04 08:00:00"))
    clubs = spark.createDataFrame([(1, "A", "X")], "id bigint, name string, city string")
    out = analytics.revenue_variance_causes(variance.daily_variance(flash, actuals, clubs)).collect()
    assert [tuple(r)[2:] for r in out] == [(1, Decimal("80.00"), Decimal("-100.00"), Decimal("180.00"))]


def test_named_views_answer_sql_and_follow_deliveries(spark, data_dir, work_dir):
    root = f"{data_dir}/sf0.001"
    counts = {r["view_name"]: r["row_count"] for r in views.reporting_views(spark, root).collect()}
    assert as_multiset(spark.sql("select * from daily_variance").collect()) == as_multiset(jobs.daily_variance(spark, root).collect())
    assert as_multiset(spark.sql("select * from flagged_anomalies").collect()) == as_multiset(jobs.flagged_anomalies(spark, root).collect())
    assert counts["flagged_anomalies"] > 0
    spark.createDataFrame([(1, "A", "X")], "id bigint, name string, city string").write.parquet(f"{work_dir}/locations.parquet")
    rows(spark, FLASH, ("2026-03-02", 1, "100.00", 10, "2026-03-01 20:00:00")).write.parquet(f"{work_dir}/daily_flash.parquet")
    rows(spark, ACTUALS, ("2026-03-05", 1, "120.00", 10, "2026-03-06 08:00:00")).write.parquet(f"{work_dir}/daily_actuals.parquet")
    assert [r["row_count"] for r in views.reporting_views(spark, work_dir).collect()] == [0, 0]
    rows(spark, ACTUALS, ("2026-03-02", 1, "120.00", 10, "2026-03-03 08:00:00")).write.mode("append").parquet(f"{work_dir}/daily_actuals.parquet")
    assert spark.sql("select anomaly_type from flagged_anomalies").first()[0] == "over_projection"


def test_full_refresh_stores_a_series_and_its_outcomes(spark, data_dir):
    counts = {r["table_name"]: r["row_count"] for r in jobs.full_refresh(spark, f"{data_dir}/sf0.001").collect()}
    assert set(counts) == {"locations", "members", "daily_flash", "daily_actuals"}
    assert counts["daily_flash"] == counts["daily_actuals"] > 0 and counts["daily_flash"] % 90 == 0


def test_labels_keep_the_sign_of_small_losses(spark):
    kpis = spark.createDataFrame([(m, a, 1) for m, a in (("-0.04", "-0.40"), ("-0.40", "-1234567.50"), ("0", "0"), ("0.04", "0.40"), (None, "1234567.50"), ("-0.05", "-0.50"), ("-0.15", "0.50"))], "m string, a string, anomaly_days bigint")
    kpis = kpis.select(F.col("m").cast("decimal(22,6)").alias("avg_revenue_variance_pct"), F.col("a").cast("decimal(20,2)").alias("total_actual_revenue"),
                       F.lit(0).cast("decimal(20,2)").alias("total_projected_revenue"), "anomaly_days")
    out = reports.kpi_display_labels(kpis).collect()
    assert [r["avg_variance_label"] for r in out] == ["-0.0%", "-0.4%", "0.0%", "0.0%", "nan%", "-0.0%", "-0.2%"]
    assert [r["total_actual_label"] for r in out] == ["$-0", "$-1,234,568", "$0", "$0", "$1,234,568", "$-0", "$0"]


CLUBS = [(1, "A", "X"), (2, "B", "X")]


@pytest.fixture(scope="module")
def week(spark):
    """Club 1 over the turn of a month: +20 %, +30 %, a day without an actual, -20 %, then a day a week later at +10 %."""
    flash = rows(spark, FLASH, *((d, 1, "100.00", 10, "2026-03-01 00:00:00") for d in ("2026-03-30", "2026-03-31", "2026-04-01", "2026-04-02", "2026-04-08")),
                 ("2026-03-31", 1, "200.00", 10, "2026-04-05 00:00:00"), ("2026-03-31", 1, "100.00", 10, "2026-04-06 00:00:00"))
    actuals = rows(spark, ACTUALS, ("2026-03-30", 1, "120.00", 8, "2026-04-01 00:00:00"), ("2026-03-31", 1, "130.00", 9, "2026-04-01 00:00:00"),
                   ("2026-04-02", 1, "80.00", None, "2026-04-03 00:00:00"), ("2026-04-02", 1, "80.00", None, "2026-04-04 00:00:00"), ("2026-04-08", 1, "110.00", 12, "2026-04-09 00:00:00"))
    clubs = spark.createDataFrame(CLUBS, "id bigint, name string, city string")
    return flash, actuals, clubs, variance.daily_variance(flash, actuals, clubs)


def by_date(frame, *columns):
    return {r["date"].isoformat()[5:]: tuple(r[c] for c in columns) for r in frame.collect()}


def test_rolling_mean_spans_calendar_days(week):
    # (20 + 30) / 2 = 25 and (20 + 30 - 20) / 3 = 10; on April 8 the window starts on April 2: (-20 + 10) / 2 = -5
    assert by_date(analytics.rolling_variance_7d(week[3]), "window_days", "rolling_avg_pct") == {
        "03-30": (1, Decimal("20")), "03-31": (2, Decimal("25")), "04-02": (3, Decimal("10")), "04-08": (2, Decimal("-5"))}


def test_month_to_date_starts_anew(week):
    # March: 250 against 200. April: 80 against 100, then 190 against 200.
    assert by_date(analytics.month_to_date_revenue(week[3]), "mtd_projected_revenue", "mtd_actual_revenue", "mtd_variance_pct") == {
        "03-30": (100, 120, 20), "03-31": (200, 250, 25), "04-02": (100, 80, -20), "04-08": (200, 190, -5)}


def test_a_missing_day_ends_a_streak(week):
    out = analytics.anomaly_streaks(variance.flagged_anomalies(week[3], ordered=False)).collect()
    assert [tuple(r) for r in out] == [(1, date(2026, 3, 30), date(2026, 3, 31), 2, 2)]


def test_restated_values_and_copies(week):
    # The projection of March 31 went to 200 and back: two versions. The actual of April 2 was only sent twice.
    out = arrivals.restated_facts(week[0], week[1]).collect()
    assert [tuple(r) for r in out] == [("daily_flash", date(2026, 3, 31), 1, 2, Decimal("100.00"), Decimal("100.00"), 10, 10)]


def test_missing_days_of_both_clubs(week):
    flash, actuals, clubs, _ = week
    out = {tuple(r) for r in quality.missing_days(clubs, flash, actuals, "2026-03-31", "2026-04-01").collect()}
    assert out == {(1, date(2026, 4, 1), True, False), (2, date(2026, 3, 31), False, False), (2, date(2026, 4, 1), False, False)}


def test_visits_per_member_follow_joins(spark, week):
    joined = rows(spark, "id bigint, location_id bigint, join_date date, status string", (1, 1, "2026-03-31", "active"), (1, 1, "2026-03-31", "active"),
                  (2, 1, "2026-04-08", "active"), (3, 1, "2026-01-01", "frozen"), (4, 2, "2026-01-01", "active"))
    assert by_date(members.attendance_per_active_member(week[3], joined), "active_members", "visits_per_member") == {
        "03-30": (0, None), "03-31": (1, 9.0), "04-02": (1, None), "04-08": (2, 6.0)}
