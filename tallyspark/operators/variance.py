"""Reconciliation: match projections to actuals and flag the misses.

``daily_variance`` is the core dataset every report reads. It joins the kept
projection and kept actual of each ``(date, location_id)`` (inner: a key
missing on either side drops out) and then the location dimension (inner:
unknown club codes drop out).

Plan shape: each feed is de-duplicated on its key (one exchange each), the
fact-to-fact join reuses that partitioning, and the location join is left to
the planner: with ``spark.sql.autoBroadcastJoinThreshold`` it broadcasts the
dimension only while its estimated size is under the limit and falls back to
a sort-merge join (with adaptive skew handling) beyond it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.exact import pct_change
from tallyspark.functions.ordering import as_decimal
from tallyspark.operators.arrivals import kept_actuals, kept_flash

DEFAULT_THRESHOLD = 15

VARIANCE_COLUMNS = [
    "date", "location_id", "location_name", "projected_revenue", "actual_revenue",
    "revenue_variance", "revenue_variance_pct", "projected_attendance", "actual_attendance",
    "attendance_variance", "attendance_variance_pct",
]

ANOMALY_COLUMNS = VARIANCE_COLUMNS[:7] + ["anomaly_type"]


def reconcile(flash: DataFrame, actuals: DataFrame, locations: DataFrame,
              location_columns: tuple[str, ...] = ()) -> DataFrame:
    """``daily_variance`` plus any extra ``locations`` columns (such as ``city``)."""
    f = kept_flash(flash).drop("loaded_at")
    a = kept_actuals(actuals).drop("loaded_at")
    loc = locations.select(F.col("id").alias("location_id"), F.col("name").alias("location_name"),
                           *location_columns)
    matched = f.join(a, ["date", "location_id"], "inner").join(loc, "location_id", "inner")
    pr, ar = F.col("projected_revenue"), F.col("actual_revenue")
    pa, aa = F.col("projected_attendance"), F.col("actual_attendance")
    return matched.select(
        "date", "location_id", "location_name", pr, ar,
        (ar - pr).alias("revenue_variance"),
        pct_change(ar, pr, row_level=True).alias("revenue_variance_pct"),
        pa, aa,
        (aa - pa).alias("attendance_variance"),
        pct_change(aa, pa, scale_in=0, row_level=True).alias("attendance_variance_pct"),
        *location_columns,
    )


def daily_variance(flash: DataFrame, actuals: DataFrame, locations: DataFrame) -> DataFrame:
    """Absolute and percentage variance of revenue and attendance per club-day."""
    return reconcile(flash, actuals, locations)


def anomaly_label(pct: Column, threshold=DEFAULT_THRESHOLD) -> Column:
    """'over_projection' / 'under_projection' at or beyond the threshold, else NULL.

    The test is inclusive and runs on the rounded 2-place percentage; a NULL
    percentage is never labelled.
    """
    t = as_decimal(threshold)
    return (F.when(pct >= t, F.lit("over_projection"))
            .when(pct <= -t, F.lit("under_projection")))


def is_flagged(pct: Column, threshold=DEFAULT_THRESHOLD) -> Column:
    """True when the percentage reaches the threshold in either direction (NULL-safe)."""
    return F.coalesce(F.abs(pct) >= as_decimal(threshold), F.lit(False))


def flagged_anomalies(variance: DataFrame, threshold=DEFAULT_THRESHOLD, ordered: bool = True) -> DataFrame:
    """Rows whose revenue variance reaches ``threshold``, labelled, newest first."""
    pct = F.col("revenue_variance_pct")
    out = (variance.where(F.abs(pct) >= as_decimal(threshold))
           .select(*ANOMALY_COLUMNS[:7], anomaly_label(pct, threshold).alias("anomaly_type")))
    if ordered:
        out = out.orderBy(F.col("date").desc(), F.col("location_id").asc())
    return out
