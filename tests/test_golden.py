"""Hand-checked cases: small tables built here, with boundary and odd rows.

All locations, dates and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tallyspark.operators import keys, projection, quality, reports, variance
from tallyspark.sources import schemas

T0 = dt.datetime(2024, 1, 1, 6, 0, 0)

# (date, location, projected, actual, projected attendance, actual attendance)
GOLDEN = [
    ("2024-01-01", 1, "1000.00", "1150.00", 100, 110),
    ("2024-01-01", 2, "1000.00", "800.00", 32, 31),
    ("2024-01-02", 1, "1000.00", "1167.10", 32, 33),
    ("2024-01-02", 2, "1000.00", "840.50", 100, 0),
    ("2024-01-03", 1, "1000.00", "1095.00", 0, 5),
    ("2024-01-03", 2, "1000.00", "1149.95", 3, 4),
    ("2024-01-04", 1, "1000.00", "1149.94", 100, 150),
    ("2024-01-04", 2, "1000.00", "850.05", 100, 100),
    ("2024-01-05", 1, "0.00", "500.00", 100, 100),
    ("2024-01-05", 2, "50000169.99", "57497695.48", 100, 100),
    ("2024-01-06", 1, "1000.00", "-5.00", 100, 100),
    ("2024-01-06", 2, "-100.00", "50.00", 100, 100),
]

EXPECTED = {  # (date, location): (variance, variance %, attendance %, anomaly)
    ("2024-01-01", 1): ("150.00", "15.00", "10.00", "over_projection"),
    ("2024-01-01", 2): ("-200.00", "-20.00", "-3.13", "under_projection"),
    ("2024-01-02", 1): ("167.10", "16.71", "3.13", "over_projection"),
    ("2024-01-02", 2): ("-159.50", "-15.95", "-100.00", "under_projection"),
    ("2024-01-03", 1): ("95.00", "9.50", None, None),
    ("2024-01-03", 2): ("149.95", "15.00", "33.33", "over_projection"),
    ("2024-01-04", 1): ("149.94", "14.99", "50.00", None),
    ("2024-01-04", 2): ("-149.95", "-15.00", "0.00", "under_projection"),
    ("2024-01-05", 1): ("500.00", None, "0.00", None),
    ("2024-01-05", 2): ("7497525.49", "14.99", "0.00", None),
    ("2024-01-06", 1): ("-1005.00", "-100.50", "0.00", "under_projection"),
    ("2024-01-06", 2): ("150.00", "-150.00", "0.00", "under_projection"),
}


def _date(s):
    return dt.date.fromisoformat(s)


@pytest.fixture(scope="module")
def tables(spark):
    locations = spark.createDataFrame([(1, "North", "Alder"), (2, "South", "Birch"), (3, "East", "Cedar")],
                                      schemas.LOCATIONS)
    flash_rows = [(_date(d), loc, D(p), pa, T0) for d, loc, p, _, pa, _ in GOLDEN]
    actual_rows = [(_date(d), loc, D(a), aa, T0) for d, loc, _, a, _, aa in GOLDEN]
    flash_rows.append((_date("2024-01-07"), 1, D("1200.00"), 120, T0))
    actual_rows.append((_date("2024-01-07"), 2, D("900.00"), 90, T0))
    # a later restatement and an exact re-send: neither may change the kept rows
    flash_rows.append((_date("2024-01-01"), 1, D("1.00"), 1, T0 + dt.timedelta(days=1)))
    actual_rows.append((_date("2024-01-01"), 1, D("1150.00"), 110, T0))
    flash = spark.createDataFrame(flash_rows, schemas.DAILY_FLASH)
    actuals = spark.createDataFrame(actual_rows, schemas.DAILY_ACTUALS)
    return flash, actuals, locations


def test_daily_variance_golden_rows(tables):
    flash, actuals, locations = tables
    rows = variance.daily_variance(flash, actuals, locations).collect()
    assert len(rows) == 12
    for r in rows:
        exp = EXPECTED[(r["date"].isoformat(), r["location_id"])]
        got = (str(r["revenue_variance"]), None if r["revenue_variance_pct"] is None else str(r["revenue_variance_pct"]),
               None if r["attendance_variance_pct"] is None else str(r["attendance_variance_pct"]))
        assert got == exp[:3], (r, exp)


def test_flagged_anomalies_labels_and_order(tables):
    flash, actuals, locations = tables
    out = variance.flagged_anomalies(variance.daily_variance(flash, actuals, locations)).collect()
    assert len(out) == 8
    for r in out:
        assert r["anomaly_type"] == EXPECTED[(r["date"].isoformat(), r["location_id"])][3]
    keys_in_order = [(r["date"], r["location_id"]) for r in out]
    assert keys_in_order == sorted(keys_in_order, key=lambda k: (-k[0].toordinal(), k[1]))


def test_threshold_must_be_inclusive_on_rounded_value(tables):
    flash, actuals, locations = tables
    v = variance.daily_variance(flash, actuals, locations)
    assert variance.flagged_anomalies(v, threshold=16.71).count() == 4  # 16.71, -20, -100.5, -150


@pytest.mark.parametrize("location,expected", [
    (None, ("57506443.02", "50009069.99", "-19.569091", 8)),
    ("North", ("5057.04", "5000.00", "-8.860000", 3)),
    ("South", ("57501385.98", "50004069.99", "-28.493333", 5)),
    ("Nowhere", ("0.00", "0.00", None, 0)),
])
def test_summary_kpis(tables, location, expected):
    flash, actuals, locations = tables
    r = reports.summary_kpis(variance.daily_variance(flash, actuals, locations), location).first()
    got = (str(r[0]), str(r[1]), None if r[2] is None else str(r[2]), r[3])
    assert got == expected


def test_kpi_labels_and_trend(tables):
    flash, actuals, locations = tables
    v = variance.daily_variance(flash, actuals, locations)
    labels = reports.kpi_display_labels(reports.summary_kpis(v)).first()
    assert labels["total_actual_label"] == "$57,506,443"
    assert labels["avg_variance_label"] == "-19.6%"
    assert reports.revenue_trend(v).count() == 24
    empty = reports.kpi_display_labels(reports.summary_kpis(v, "Nowhere")).first()
    assert empty["avg_variance_label"] == "nan%"


def test_names_merge_in_location_reports(spark, tables):
    flash, actuals, _ = tables
    same = spark.createDataFrame([(1, "North", "Alder"), (2, "North", "Birch")], schemas.LOCATIONS)
    v = variance.daily_variance(flash, actuals, same)
    rows = reports.avg_variance_by_location(v).collect()
    assert len(rows) == 1 and str(rows[0][1]) == "-19.569091"


def test_anomaly_digest_lines(tables):
    flash, actuals, locations = tables
    fa = variance.flagged_anomalies(variance.daily_variance(flash, actuals, locations), ordered=False)
    lines = sorted(reports.anomaly_digest(reports.anomalies_for_date(fa, "2024-01-01"), "2024-01-01").collect())
    assert [r["line_no"] for r in lines] == [0, 1, 2]
    assert lines[0]["line"] == "2 anomaly(ies) flagged for 2024-01-01:"
    assert {r["line"] for r in lines[1:]} == {"  - North: 15.00% (over_projection)",
                                               "  - South: -20.00% (under_projection)"}
    none = reports.anomaly_digest(reports.anomalies_for_date(fa, "2024-01-09"), "2024-01-09").collect()
    assert [tuple(r) for r in none] == [(0, "No anomalies flagged for 2024-01-09.")]


def test_latest_flash_and_fallback(tables):
    flash, _, locations = tables
    got = {r["location_id"]: (str(r["projected_revenue"]), r["projected_attendance"])
           for r in projection.latest_flash(flash, locations).collect()}
    assert got == {1: ("1200.00", 120), 2: ("-100.00", 100), 3: ("2500.00", 150)}
    before = {r["location_id"]: (str(r["projected_revenue"]), r["projected_attendance"])
              for r in projection.latest_flash(flash, locations, before="2024-01-03").collect()}
    assert before[1] == ("1000.00", 32) and before[2] == ("1000.00", 100)


def test_roll_forward_trend_and_deviation(spark):
    latest = spark.createDataFrame([(7, None, D("2500.00"), 150)],
                                   "location_id bigint, latest_date date, projected_revenue decimal(10,2), "
                                   "projected_attendance int")
    drivers = spark.createDataFrame([(7, D("2000.00"), 100, 0.10, 1.03, 0.99)], schemas.PLAN_DRIVERS)
    r = projection.roll_forward_projection(latest, drivers, "2024-02-01").first()
    assert (str(r["projected_revenue"]), r["projected_attendance"]) == ("2575.00", 148)
    trend = projection.trend_projection(drivers, "2024-02-01", 4).orderBy("date").collect()
    assert [str(t["projected_revenue"]) for t in trend] == ["2000.00", "2050.00", "2100.00", "2150.00"]
    assert [t["projected_attendance"] for t in trend] == [100, 102, 105, 107]
    horizon = projection.roll_forward_horizon(latest, drivers, "2024-02-01", 3).orderBy("step").collect()
    assert [str(h["projected_revenue"]) for h in horizon] == ["2575.00", "2652.25", "2731.82"]
    assert [h["projected_attendance"] for h in horizon] == [148, 146, 144]
    flash = spark.createDataFrame([(_date("2024-02-01"), 7, D("1000.00"), 100, T0)], schemas.DAILY_FLASH)
    scenarios = spark.createDataFrame([(1, "up", 0.08, 0.08), (2, "storm", -1.5, -1.5), (3, "probe", 0.004999, 0.0)],
                                      schemas.SCENARIOS)
    out = {r["scenario_id"]: (str(r["actual_revenue"]), r["actual_attendance"])
           for r in projection.apply_deviation(flash, scenarios).collect()}
    assert out == {1: ("1080.00", 108), 2: ("-500.00", 0), 3: ("1005.00", 100)}


def test_insert_if_absent_first_write_wins(spark):
    existing = spark.createDataFrame([(_date("2024-01-01"), 1, D("10.00"), 1, T0)], schemas.DAILY_ACTUALS)
    incoming = spark.createDataFrame([
        (_date("2024-01-01"), 1, D("99.00"), 9, T0 + dt.timedelta(hours=1)),   # restates a stored key
        (_date("2024-01-02"), 1, D("20.00"), 2, T0 + dt.timedelta(hours=2)),   # new key, given twice
        (_date("2024-01-02"), 1, D("21.00"), 2, T0 + dt.timedelta(hours=3)),
    ], schemas.DAILY_ACTUALS)
    out = keys.insert_if_absent(existing, incoming, "actual_revenue", "actual_attendance").collect()
    assert [(r["date"].isoformat(), str(r["actual_revenue"])) for r in out] == [("2024-01-02", "20.00")]
    again = keys.insert_if_absent(existing.unionByName(spark.createDataFrame(out, schemas.DAILY_ACTUALS)),
                                  incoming, "actual_revenue", "actual_attendance")
    assert again.count() == 0


def test_validate_days_statuses(spark, tables):
    flash, actuals, _ = tables
    two = spark.createDataFrame([(1, "North", "Alder"), (2, "South", "Birch")], schemas.LOCATIONS)
    dates = quality.date_frame(spark, ["2024-01-01", "2024-01-06", "2024-01-07", "2024-01-08"])
    got = {r["date"].isoformat(): (r["status"], r["flash_count"], r["actuals_count"], r["invalid_count"])
           for r in quality.validate_days(flash, actuals, two, dates).collect()}
    assert got["2024-01-01"][0] == "ok"
    assert got["2024-01-06"] == ("invalid_revenue", 2, 2, 1)
    assert got["2024-01-07"] == ("row_count_mismatch", 1, 1, 0)
    assert got["2024-01-08"] == ("row_count_mismatch", 0, 0, 0)
    with pytest.raises(quality.DayValidationError, match="2024-01-06"):
        quality.require_valid(quality.validate_days(flash, actuals, two, quality.date_frame(spark, ["2024-01-06"])))


def test_conform_schema_and_constraints(spark):
    locations = spark.createDataFrame([(1, "x" * 101, "C"), (1, "Dup", None)], schemas.LOCATIONS)
    members = spark.createDataFrame([(1, 99, _date("2024-01-01"), None)], schemas.MEMBERS)
    flash = spark.createDataFrame([(_date("2024-01-01"), 1, D("1.00"), 1, T0)] * 2, schemas.DAILY_FLASH)
    actuals = spark.createDataFrame([(_date("2024-01-01"), 1, None, 1, T0)], schemas.DAILY_ACTUALS)
    tables = {"locations": locations, "members": members, "daily_flash": flash, "daily_actuals": actuals}
    got = {(r[0], r[1], r[2]): r[3] for r in quality.conform_schema(tables).collect()}
    assert got == {("locations", "name", "too_long"): 1, ("locations", "city", "null"): 1,
                   ("members", "status", "null"): 1, ("daily_actuals", "actual_revenue", "null"): 1}
    no_status = quality.conform_schema({**tables, "members": members.drop("status")}).collect()
    assert ("members", "status", "null") not in {(r[0], r[1], r[2]) for r in no_status}
    cv = {(r[0], r[1]): r[2] for r in quality.constraint_violations(locations, members, flash, actuals).collect()}
    assert len(cv) == 7
    assert cv[("locations", "primary_key")] == 1 and cv[("daily_flash", "unique")] == 1
    assert cv[("members", "foreign_key")] == 1 and cv[("daily_actuals", "unique")] == 0


def test_assign_ids_are_consecutive_in_key_order(spark):
    rows = [(_date("2024-01-01") + dt.timedelta(days=d), loc) for d in range(30) for loc in (5, 3, 9)]
    df = spark.createDataFrame(rows, "date date, location_id bigint").repartition(7)
    out = keys.assign_ids(df, ["date", "location_id"], start=10).orderBy("id").collect()
    assert [r["id"] for r in out] == list(range(10, 10 + len(rows)))
    assert [(r["date"], r["location_id"]) for r in out] == sorted(rows)


def test_conform_table_marks_rows(spark):
    # made-up rows: one too-long name, one revenue beyond decimal(10,2), one NULL status
    locs = spark.createDataFrame([(1, "x" * 101, "C"), (2, "Ok", "D")], "id int, name string, city string")
    marked = {r["id"]: r["violations"] for r in quality.conform_table(locs, "locations").collect()}
    assert marked == {1: ["name:too_long"], 2: []}
    facts = spark.createDataFrame([(_date("2024-01-01"), 1, D("100000000.00"), 5)],
                                  "date date, location_id int, actual_revenue decimal(12,2), actual_attendance int")
    row = quality.conform_table(facts, "daily_actuals").first()
    assert row["violations"] == ["actual_revenue:out_of_range"] and row["actual_revenue"] is None
    members = spark.createDataFrame([(1, 1, _date("2024-01-01"))], "id bigint, location_id bigint, join_date date")
    assert quality.conform_table(members, "members").first()["status"] == "active"


def test_full_refresh_replaces_and_counts(spark, tables, work_dir):
    from tallyspark.plans import loads
    flash, actuals, locations = tables
    kept_f = flash.where(F.col("projected_revenue") != D("1.00")).drop("loaded_at")
    kept_a = actuals.dropDuplicates().drop("loaded_at")
    members = spark.createDataFrame([(1, 1, _date("2024-01-01"), "active")], schemas.MEMBERS)
    out = {r[0]: r[1] for r in loads.full_refresh(
        spark, {"locations": locations, "members": members, "daily_flash": kept_f, "daily_actuals": kept_a},
        work_dir).collect()}
    assert out == {"locations": 3, "members": 1, "daily_flash": 13, "daily_actuals": 13}
    with pytest.raises(ValueError, match="unique"):
        loads.full_refresh(spark, {"locations": locations, "members": members, "daily_flash": flash.drop("loaded_at"),
                                   "daily_actuals": kept_a}, work_dir)
