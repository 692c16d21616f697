"""Reporting datasets: the daily check's report and the dashboard's figures.

Every function takes ``daily_variance`` (or ``flagged_anomalies``) rows and
returns a lazy DataFrame; nothing is collected here. Filters by location use
the stored *name*, so clubs that share a name are reported together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.exact import mean_of
from tallyspark.functions.ordering import as_date
from tallyspark.functions.text import money_label, percent_label
from tallyspark.operators.numbering import consecutive_ids
from tallyspark.operators.variance import DEFAULT_THRESHOLD, is_flagged


def anomalies_for_date(anomalies: DataFrame, run_date) -> DataFrame:
    """The flagged rows of one business day: name, percentage and label."""
    return (anomalies.where(F.col("date") == as_date(run_date))
            .select("location_name", "revenue_variance_pct", "anomaly_type"))


def anomaly_digest(day_anomalies: DataFrame, run_date) -> DataFrame:
    """The daily check's text report as ``line_no, line`` rows.

    ``day_anomalies`` are :func:`anomalies_for_date` rows. Line 0 is the count
    line (or the "none" line); lines 1..n describe one anomaly each. Lines are
    numbered with :func:`consecutive_ids`, so no step gathers the day's
    anomalies into one task. The day's lines are computed once, for that numbering,
    and counted where it has stored them.
    """
    day = as_date(run_date).cast("string")
    lines = day_anomalies.select(
        F.concat(F.lit("  - "), F.coalesce(F.col("location_name"), F.lit("None")), F.lit(": "),
                 F.col("revenue_variance_pct").cast("string"), F.lit("% ("),
                 F.col("anomaly_type"), F.lit(")")).alias("line"))
    numbered = consecutive_ids(lines, ["line"], start=1, id_col="line_no")
    header = (numbered.agg(F.count(F.lit(1)).alias("n"))
              .select(F.lit(0).alias("line_no"),
                      F.when(F.col("n") == 0, F.concat(F.lit("No anomalies flagged for "), day, F.lit(".")))
                      .otherwise(F.concat(F.col("n").cast("string"), F.lit(" anomaly(ies) flagged for "),
                                          day, F.lit(":"))).alias("line")))
    return header.unionByName(numbered.select(F.col("line_no").cast("int"), "line"))


def anomaly_table(anomalies: DataFrame) -> DataFrame:
    """The dashboard's anomaly list, newest first."""
    return (anomalies.select("date", "location_name", "projected_revenue", "actual_revenue",
                             "revenue_variance_pct", "anomaly_type")
            .orderBy(F.col("date").desc()))


def location_options(variance: DataFrame) -> DataFrame:
    """Distinct non-NULL names with reconciled rows, in code-point order."""
    return (variance.where(F.col("location_name").isNotNull())
            .select("location_name").distinct().orderBy("location_name"))


def variance_for_location(variance: DataFrame, location: str | None = None) -> DataFrame:
    """All reconciled rows, or those of one exact name, by date then club."""
    rows = variance if location is None else variance.where(F.col("location_name") == F.lit(location))
    return rows.orderBy("date", "location_id")


def _kpi_aggregates(threshold):
    pct = F.col("revenue_variance_pct")
    return [
        F.coalesce(F.sum("actual_revenue"), F.lit(0)).cast("decimal(20,2)").alias("total_actual_revenue"),
        F.coalesce(F.sum("projected_revenue"), F.lit(0)).cast("decimal(20,2)").alias("total_projected_revenue"),
        mean_of(pct).alias("avg_revenue_variance_pct"),
        F.count_if(is_flagged(pct, threshold)).alias("anomaly_days"),
    ]


def summary_kpis(variance: DataFrame, location: str | None = None,
                 threshold=DEFAULT_THRESHOLD) -> DataFrame:
    """One row of headline figures for one name or for all clubs.

    The anomaly count is taken in the same pass as the sums: a row is an
    anomaly day exactly when its percentage reaches the threshold.
    """
    rows = variance if location is None else variance.where(F.col("location_name") == F.lit(location))
    return rows.agg(*_kpi_aggregates(threshold))


def kpis_per_location(variance: DataFrame, threshold=DEFAULT_THRESHOLD) -> DataFrame:
    """:func:`summary_kpis` for every non-NULL name at once, in one grouped pass."""
    return (variance.where(F.col("location_name").isNotNull())
            .groupBy("location_name").agg(*_kpi_aggregates(threshold)))


def kpi_display_labels(kpis: DataFrame) -> DataFrame:
    """The headline figures as display text (money grouped, mean to one place)."""
    return kpis.select(
        money_label(F.col("total_actual_revenue")).alias("total_actual_label"),
        money_label(F.col("total_projected_revenue")).alias("total_projected_label"),
        percent_label(F.col("avg_revenue_variance_pct")).alias("avg_variance_label"),
        F.col("anomaly_days").cast("string").alias("anomaly_days_label"),
    )


def revenue_trend(variance: DataFrame, location: str | None = None) -> DataFrame:
    """Long series ``date, metric, revenue``: two rows per reconciled row."""
    rows = variance if location is None else variance.where(F.col("location_name") == F.lit(location))
    return rows.unpivot("date", ["projected_revenue", "actual_revenue"], "metric", "revenue")


def avg_variance_by_location(variance: DataFrame) -> DataFrame:
    """Mean revenue variance percentage per non-NULL name, sorted by name."""
    return (variance.where(F.col("location_name").isNotNull())
            .groupBy("location_name")
            .agg(mean_of(F.col("revenue_variance_pct")).alias("avg_revenue_variance_pct"))
            .orderBy("location_name"))


def anomaly_digest_by_date(anomalies: DataFrame, dates: list) -> DataFrame:
    """:func:`anomaly_digest` for several business days at once: ``date, line_no, line``.

    ``anomalies`` are flagged rows (with ``date``) of the given dates. Lines
    are numbered 1..n within each date: one global consecutive numbering in
    ``(date, line)`` order, minus each date's first number.
    """
    spark = anomalies.sparkSession
    lines = anomalies.select(
        "date",
        F.concat(F.lit("  - "), F.coalesce(F.col("location_name"), F.lit("None")), F.lit(": "),
                 F.col("revenue_variance_pct").cast("string"), F.lit("% ("),
                 F.col("anomaly_type"), F.lit(")")).alias("line"))
    numbered = consecutive_ids(lines, ["date", "line"], start=0, id_col="_id")
    firsts = numbered.groupBy("date").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("n"))
    body = (numbered.join(F.broadcast(firsts), "date")
            .select("date", (F.col("_id") - F.col("_first") + 1).cast("int").alias("line_no"), "line"))
    days = spark.createDataFrame([(d,) for d in dates], "date date")
    d = F.date_format("date", "yyyy-MM-dd")
    header = (days.join(F.broadcast(firsts), "date", "left")
              .select("date", F.lit(0).alias("line_no"),
                      F.when(F.coalesce(F.col("n"), F.lit(0)) == 0,
                             F.concat(F.lit("No anomalies flagged for "), d, F.lit(".")))
                      .otherwise(F.concat(F.col("n").cast("string"), F.lit(" anomaly(ies) flagged for "), d,
                                          F.lit(":"))).alias("line")))
    return header.unionByName(body)
