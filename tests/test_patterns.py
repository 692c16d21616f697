"""Shared days, lasting shifts and plans against plain versions, on rows made up here."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal
from itertools import combinations
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyspark.operators import patterns
from tallyspark.plans import closing, daily, jobs, loads
from tallyspark.sources import schemas
from tallyspark.sources.feeds import Feeds
from tallyspark.sources.store import TableStore

DAY = dt.date(2026, 3, 1)
VARIANCE = "date date, location_id bigint, revenue_variance_pct decimal(18,2)"


def made_up_variance(spark, seed: int, clubs: int = 9, days: int = 20):
    pick = random.Random(seed)
    rows = [(DAY + dt.timedelta(d), c, Decimal(pick.randint(-3000, 3000) + 900 * (d % 5) + 300 * c) / 100) for c in range(clubs) for d in range(days) if pick.random() < 0.6]
    return rows, spark.createDataFrame([*rows, (DAY, 50, None), (DAY, 51, Decimal("7.00"))], VARIANCE)


def test_own_variance_is_the_least_squares_rest(spark):
    rows, table = made_up_variance(spark, 1)
    rows = [*rows, (DAY, 51, Decimal("7.00"))]  # a club with one day explains it alone
    out = {(r["date"], r["location_id"]): r for r in patterns.own_variance(table, threshold=15).collect()}
    clubs, days = sorted({r[1] for r in rows}), sorted({r[0] for r in rows})
    matrix = np.zeros((len(rows), len(clubs) + len(days)))
    for i, (day, club, _) in enumerate(rows):
        matrix[i, clubs.index(club)] = matrix[i, len(clubs) + days.index(day)] = 1
    values = np.array([float(r[2]) for r in rows])
    expected = matrix @ np.linalg.lstsq(matrix, values, rcond=None)[0]
    assert len(out) == len(rows)
    for (day, club, value), want in zip(rows, expected):
        found = out[day, club]
        assert found["expected_pct"] == pytest.approx(want, abs=1e-6) and found["own_pct"] == pytest.approx(float(value) - want, abs=1e-6)
        assert found["own_anomaly_type"] == ("over_projection" if found["own_pct"] >= 15 else "under_projection" if found["own_pct"] <= -15 else None)


def test_own_variance_without_a_link_between_groups_of_clubs(spark):
    """Clubs 1 and 2 share no date with club 3, so their levels can't be compared, but expected values are still unique."""
    rows = [(DAY, 1, 10), (DAY, 2, 20), (DAY + dt.timedelta(1), 1, 14), (DAY + dt.timedelta(5), 3, 90), (DAY + dt.timedelta(6), 3, 94)]
    out = patterns.own_variance(spark.createDataFrame([(d, c, Decimal(x)) for d, c, x in rows], VARIANCE)).collect()
    assert all(abs(r["own_pct"]) < 1e-6 for r in out) and len(out) == 5
    assert patterns.own_variance(spark.createDataFrame([], VARIANCE)).count() == 0


def plain_segments(values, least, penalty):
    """Tries every set of cuts."""
    n, found = len(values), []
    for count in range(n // least):
        for cuts in combinations(range(least, n), count):
            starts = (0, *cuts)
            ends = (*cuts, n)
            if all(b - a >= least for a, b in zip(starts, ends)):
                total = sum(abs(x - median(values[a:b])) for a, b in zip(starts, ends) for x in values[a:b])
                found.append((total + penalty * len(starts), len(starts), starts))
    return list(min(found)[2]) if found else [0]


def test_segments_match_trying_every_cut():
    pick = random.Random(3)
    for _ in range(400):
        values = [pick.choice((0, 0, 4, 9)) * (1 + (i > 6)) + pick.randint(0, 3) for i in range(pick.randint(1, 14))]
        least, penalty = pick.randint(1, 4), pick.randint(0, 12)
        assert patterns.best_segments(values, least, penalty) == plain_segments(values, least, penalty)


def test_shifts_of_two_clubs(spark):
    levels = {1: [Decimal("1.00")] * 20 + [Decimal("9.01"), Decimal("9.02")] * 8, 2: [Decimal("3.00"), Decimal("4.01")]}
    rows = [(DAY + dt.timedelta(i), club, x) for club, values in levels.items() for i, x in enumerate(values)]
    out = patterns.variance_shifts(spark.createDataFrame([*rows, (DAY, 3, None)], VARIANCE)).orderBy("location_id", "segment").collect()
    assert [tuple(r) for r in out] == [
        (1, 1, DAY, DAY + dt.timedelta(19), 20, Decimal("1.000"), None), (1, 2, DAY + dt.timedelta(20), DAY + dt.timedelta(35), 16, Decimal("9.015"), Decimal("8.015")),
        (2, 1, DAY, DAY + dt.timedelta(1), 2, Decimal("3.505"), None)]


def test_plan_adds_up_and_beats_the_mean(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    plan = jobs.revenue_plan(spark, root).checkpoint()
    levels = defaultdict(Decimal)
    for r in plan.groupBy("date", "level", "city").agg(F.sum("planned_revenue").alias("total")).collect():
        levels[r["date"], r["level"], r["city"]] += r["total"]
    for (day, level, city), total in levels.items():
        if level == "city":
            assert levels[day, "club", city] == total
    days = {day for day, *_ in levels}
    assert len(days) == 28 and all(sum(t for (d, level, _), t in levels.items() if d == day and level == "city") == levels[day, "network", None] for day in days)
    actuals = Feeds(spark, root).daily_actuals.where("actual_revenue is not null")
    means = actuals.where("loaded_at < '2026-06-01'").groupBy("location_id").agg(F.avg("actual_revenue").alias("mean"))
    errors = (actuals.groupBy("date", "location_id").agg(F.min_by("actual_revenue", "loaded_at").alias("actual")).join(plan.where("level = 'club'"), ["date", "location_id"]).join(means, "location_id")
              .agg(F.sum(F.abs(F.col("actual") - F.col("planned_revenue"))), F.sum(F.abs(F.col("actual") - F.col("mean")))).first())
    assert float(errors[0]) < 0.95 * float(errors[1])


def test_plan_of_new_and_odd_clubs(spark, work_dir):
    from tallyspark.operators import planning
    clubs = spark.createDataFrame([(1, "A", None), (2, "B", "X"), (3, "C", "X")], "id bigint, name string, city string")
    sent = dt.datetime(2026, 5, 2)
    actuals = spark.createDataFrame([(DAY, 1, Decimal("0.00"), 1, sent), (DAY, 2, None, 1, sent), (DAY, 3, Decimal("800.00"), 1, dt.datetime(2026, 6, 2))],
                                    "date date, location_id bigint, actual_revenue decimal(10,2), actual_attendance int, loaded_at timestamp")
    out = {(r["level"], r["city"], r["location_id"]): r["planned_revenue"] for r in planning.revenue_plan(actuals, clubs, "2026-06-01", 1).collect()}
    new = Decimal("2500.00")
    assert out == {("club", None, 1): 0, ("club", "X", 2): new, ("club", "X", 3): new, ("city", None, None): 0, ("city", "X", None): 2 * new, ("network", None, None): 2 * new}


def test_a_closed_month_stays_closed(spark, data_dir, work_dir):
    root = f"{data_dir}/sf0.001"
    early = closing.close_month(spark, root, work_dir, "2026-05-01", "2026-05-20 00:00:00").collect()
    again = closing.close_month(spark, root, work_dir, "2026-05-01", "2026-07-20 00:00:00").collect()
    other = closing.close_month(spark, root, work_dir, "2026-04-01", "2026-07-20 00:00:00").collect()
    assert sorted(early) == sorted(again) and sum(r["late_days"] for r in early) > 0 == sum(r["late_days"] for r in other)
    assert all(r["closed_days"] + r["late_days"] + r["open_days"] == 31 for r in early)


def test_backfill_rolls_forward_with_the_factors_of_the_month(spark, work_dir):
    """One projection of 100.00 and 100 visits on May 30; May grows by 1 % a day, June shrinks by 1 %."""
    raw, store = f"{work_dir}/raw", f"{work_dir}/store"
    sent = dt.datetime(2026, 5, 29, 20)
    tables = {"locations": ([(1, "A", "X")], schemas.LOCATIONS), "members": ([], schemas.MEMBERS), "daily_actuals": ([], schemas.DAILY_ACTUALS),
              "daily_flash": ([(dt.date(2026, 5, 30), 1, Decimal("100.00"), 100, sent)], schemas.DAILY_FLASH)}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{raw}/{name}.parquet")
    loads.history_bulk_load(spark, raw, store)
    drivers = spark.createDataFrame([(1, dt.date(2026, 5, 1), dt.date(2026, 5, 31), 1.01, 1.01), (1, dt.date(2026, 6, 1), dt.date(2026, 6, 30), 0.99, 0.99)],
                                    "location_id bigint, valid_from date, valid_to date, revenue_factor double, attendance_factor double")
    log = daily.backfill_days(spark, raw, store, "2026-05-31", "2026-06-02", dated_drivers=drivers).collect()
    assert [r["rolled_projections"] for r in log] == [1, 1, 1]
    stored = TableStore(spark, store).read("daily_flash").orderBy("date").collect()
    # 100.00 x 1.01 = 101.00, x 0.99 = 99.99, x 0.99 = 98.9901; visits 100, 101, 99.99 and 98.01, cut to whole ones
    assert [(r["projected_revenue"], r["projected_attendance"]) for r in stored] == [
        (Decimal("100.00"), 100), (Decimal("101.00"), 101), (Decimal("99.99"), 99), (Decimal("98.99"), 98)]
