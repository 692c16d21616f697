"""Approximate queries against exact brute-force answers computed here."""

from __future__ import annotations

import bisect

from pyspark.sql import functions as F

from tallyspark.plans import jobs


def test_distinct_members_within_five_percent(spark, data_dir):
    folder = f"{data_dir}/odd"
    approx = {r["location_id"]: (r["rows"], r["approx_members"])
              for r in jobs.distinct_members_approx(spark, folder).collect()}
    members = spark.read.parquet(f"{folder}/members.parquet")
    exact = {r["location_id"]: (r["rows"], r["n"]) for r in
             members.groupBy("location_id").agg(F.count("*").alias("rows"),
                                                F.count_distinct("id").alias("n")).collect()}
    assert set(approx) == set(exact)
    for loc, (rows, n) in exact.items():
        assert approx[loc][0] == rows
        assert abs(approx[loc][1] - n) <= 0.05 * n


def test_percentiles_sit_at_acceptable_positions(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = {r["location_id"]: r for r in jobs.variance_percentiles_approx(spark, folder).collect()}
    values = {}
    for r in jobs.daily_variance(spark, folder).where(F.col("revenue_variance_pct").isNotNull()) \
            .select("location_id", "revenue_variance_pct").collect():
        values.setdefault(r[0], []).append(r[1])
    assert set(got) == set(values)
    for loc, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[loc]["n"] == n
        for q, col in ((0.05, "p05"), (0.5, "p50"), (0.95, "p95")):
            v = got[loc][col]
            first, last = bisect.bisect_left(vals, v) + 1, bisect.bisect_right(vals, v)
            assert first <= last, (loc, col, v)
            target, slack = q * n, 0.01 * n + 1
            assert first - slack <= target <= last + slack, (loc, col, v, first, last, target)
