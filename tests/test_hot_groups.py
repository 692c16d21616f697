"""Results stay exact when one key or one set of copies holds a large share of the rows.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from tallyspark.operators import arrivals, quality
from tallyspark.plans import loads
from tallyspark.sources import schemas

T0 = dt.datetime(2024, 3, 1, 8, 0, 0)
DAY = dt.date(2024, 3, 1)


def _flash(spark, copies: int):
    hot = [(DAY, 1, D("100.00"), 10, T0)] * copies                         # one row re-sent many times
    later = [(DAY, 1, D("90.00"), 9, T0 + dt.timedelta(hours=h)) for h in range(1, 50)]  # restatements
    tie = [(DAY, 1, D("80.00"), 8, T0)]                                      # same instant, smaller revenue
    other = [(DAY, k, D("50.00"), 5, T0) for k in range(2, 40)]
    bad = [(DAY, 999, D("1.00"), 1, T0), (DAY, 2, None, 1, T0)]
    return spark.createDataFrame(hot + later + tie + other + bad, schemas.DAILY_FLASH).repartition(16)


def test_quarantine_with_hot_copies(spark):
    copies = 3000
    flash = _flash(spark, copies)
    ids = spark.createDataFrame([(k,) for k in range(1, 40)], "location_id bigint")
    decided = quality.quarantine_reasons(flash, "daily_flash", ids)
    counts = {r["reason"]: r["n"] for r in decided.groupBy("reason").agg(F.count("*").alias("n")).collect()}
    assert counts == {None: 39, "superseded": copies + 49, "null_value": 1, "unknown_location": 1}
    kept = decided.where(F.col("reason").isNull() & (F.col("location_id") == 1)).first()
    assert kept["revenue"] == D("80.00")
    assert decided.count() == flash.count()


def test_first_arrival_counts_every_copy(spark):
    flash = _flash(spark, 2000).withColumnRenamed("projected_revenue", "actual_revenue") \
        .withColumnRenamed("projected_attendance", "actual_attendance")
    row = arrivals.first_arrival_facts(flash).where(F.col("location_id") == 1).first()
    assert row["deliveries"] == 2000 + 49 + 1 and row["actual_revenue"] == D("80.00")


def test_member_copies_collapse(spark):
    rows = [(7, 1, DAY, "active")] * 2500 + [(8, 1, DAY, None), (9, 5, DAY, "active"), (10, 1, DAY, "x" * 21)]
    members = spark.createDataFrame(rows, schemas.MEMBERS).repartition(12)
    ids = spark.createDataFrame([(1,)], "location_id bigint")
    decided = loads.member_decisions(members, ids)
    counts = {r["reason"]: r["n"] for r in decided.groupBy("reason").agg(F.count("*").alias("n")).collect()}
    assert counts == {None: 1, "duplicate_copy": 2499, "null_value": 1, "unknown_location": 1, "too_long": 1}
