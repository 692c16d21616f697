"""The weekday-gap forecast must beat the raw projection on held-out days."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallyspark.plans import jobs


def test_forecast_beats_projection_on_held_out_days(spark, data_dir):
    fc = jobs.actual_revenue_forecast(spark, f"{data_dir}/sf0.01", train_before="2026-06-01")
    held_out = fc.where(F.col("actual_revenue").isNotNull() & F.col("forecast_revenue").isNotNull())
    err = held_out.agg(
        F.avg(F.abs(F.col("forecast_revenue") - F.col("actual_revenue"))).alias("model"),
        F.avg(F.abs(F.col("projected_revenue") - F.col("actual_revenue"))).alias("naive"),
        F.count("*").alias("n")).first()
    assert err["n"] > 1000
    assert err["model"] < err["naive"]
    assert fc.where(F.col("date") < F.lit("2026-06-01").cast("date")).count() == 0
