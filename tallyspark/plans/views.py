"""Named views of the reconciliation for SQL users.

The views are SQL text over the feeds' folders. They store no rows and list the files
anew at each read, so later deliveries count without defining them again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators.variance import DEFAULT_THRESHOLD

# The first delivery of each club-day counts; equal times go by the smaller values.
FIRST = """SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY date, location_id
    ORDER BY loaded_at, {revenue} NULLS LAST, {attendance} NULLS LAST) AS place FROM parquet.`{path}`) WHERE place = 1"""

# A percentage in whole hundredths, rounded half away from zero, by integer division.
PERCENT = """CASE WHEN {projected} <> 0 THEN CAST(sign(({actual} - {projected}) * sign({projected})) *
    ((abs(CAST(({actual} - {projected}) * {units} AS BIGINT)) * 20000 + abs(CAST({projected} * {units} AS BIGINT)))
     DIV (2 * abs(CAST({projected} * {units} AS BIGINT)))) / 100 AS DECIMAL(18,2)) END"""

DAILY_VARIANCE = """CREATE OR REPLACE TEMPORARY VIEW daily_variance AS
WITH flash AS ({flash}), actuals AS ({actuals})
SELECT f.date, f.location_id, l.name AS location_name, f.projected_revenue, a.actual_revenue,
    a.actual_revenue - f.projected_revenue AS revenue_variance, {revenue_pct} AS revenue_variance_pct,
    f.projected_attendance, a.actual_attendance,
    a.actual_attendance - f.projected_attendance AS attendance_variance, {attendance_pct} AS attendance_variance_pct
FROM flash f JOIN actuals a ON f.date = a.date AND f.location_id = a.location_id JOIN parquet.`{locations}` l ON f.location_id = l.id"""

FLAGGED_ANOMALIES = """CREATE OR REPLACE TEMPORARY VIEW flagged_anomalies AS
SELECT date, location_id, location_name, projected_revenue, actual_revenue, revenue_variance, revenue_variance_pct,
    CASE WHEN revenue_variance_pct > 0 THEN 'over_projection' ELSE 'under_projection' END AS anomaly_type
FROM daily_variance WHERE abs(revenue_variance_pct) >= {threshold} ORDER BY date DESC, location_id"""


def reporting_views(spark: SparkSession, root: str, threshold=DEFAULT_THRESHOLD) -> DataFrame:
    """Defines ``daily_variance`` and ``flagged_anomalies`` for the session's SQL queries.

    Returns ``view_name, row_count, latest_date``, read through the names.
    """
    spark.sql(DAILY_VARIANCE.format(
        flash=FIRST.format(revenue="projected_revenue", attendance="projected_attendance", path=f"{root}/daily_flash.parquet"),
        actuals=FIRST.format(revenue="actual_revenue", attendance="actual_attendance", path=f"{root}/daily_actuals.parquet"),
        locations=f"{root}/locations.parquet",
        revenue_pct=PERCENT.format(actual="actual_revenue", projected="projected_revenue", units=100),
        attendance_pct=PERCENT.format(actual="actual_attendance", projected="projected_attendance", units=1)))
    spark.sql(FLAGGED_ANOMALIES.format(threshold=threshold))
    first, second = (spark.table(name).agg(F.count(F.lit(1)).alias("row_count"), F.max("date").alias("latest_date"))
                     .select(F.lit(name).alias("view_name"), "row_count", "latest_date") for name in ("daily_variance", "flagged_anomalies"))
    return first.union(second)
