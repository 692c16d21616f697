"""How the reconciliation changed over time: past states, restatements, closed months.

A feed is append-only, so what was known at some moment follows from the load
times. Deliveries are grouped by key and load time first: re-sent copies
collapse before they are shuffled, however often a row was sent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.exact import pct_change
from tallyspark.functions.ordering import MICROS_PER_HOUR, as_date, as_timestamp, utc_midnight_micros
from tallyspark.operators.variance import DEFAULT_THRESHOLD, anomaly_label
from tallyspark.sources.schemas import FACT_KEY, FACT_MEASURES

KEY = list(FACT_KEY)
CLOSED_COLUMNS = ["date", "location_id", "projected_revenue", "actual_revenue"]


def _figures(table: str) -> Column:
    """A delivery's figures as a struct that sorts ties on the load time: smaller revenue, then attendance, NULLs last."""
    revenue, attendance = FACT_MEASURES[table]
    return F.struct(F.col(revenue).isNull().alias("no_revenue"), F.col(revenue).alias("revenue"),
                    F.col(attendance).isNull().alias("no_attendance"), F.col(attendance).alias("attendance"))


def _known_clubs(locations: DataFrame) -> DataFrame:
    return locations.select(F.col("id").alias("location_id")).distinct()


def reconciliation_history(flash: DataFrame, actuals: DataFrame, locations: DataFrame) -> DataFrame:
    """Every state of each reconciled club-day: from when to when, with which figures.

    One shuffle on the key serves everything: the deliveries of both feeds are lined up
    by load time and each side's latest figures are carried along. A period starts
    where one of the four figures changes; ``known_to`` is NULL for the current state.
    """
    def deliveries(feed: DataFrame, table: str, side: str, other: str) -> DataFrame:
        return feed.select(*KEY, "loaded_at", _figures(table).alias(side)).withColumn(other, F.lit(None).cast(_FIGURES))

    moments = (deliveries(flash, "daily_flash", "f", "a").unionByName(deliveries(actuals, "daily_actuals", "a", "f"))
               .groupBy(*KEY, "loaded_at").agg(F.min("f").alias("f"), F.min("a").alias("a")))
    by_key = Window.partitionBy(*KEY).orderBy("loaded_at")
    so_far = by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = (moments.select(*KEY, "loaded_at", F.last("f", True).over(so_far).alias("f"), F.last("a", True).over(so_far).alias("a"))
              .where("f is not null and a is not null"))
    # The first period has no state before it, so its NULL struct differs from any state.
    changes = states.withColumn("before", F.lag(F.struct("f", "a")).over(by_key)).where(~F.col("before").eqNullSafe(F.struct("f", "a")))
    periods = changes.withColumn("known_to", F.lead("loaded_at").over(by_key))
    return periods.join(_known_clubs(locations), "location_id", "left_semi").select(
        *KEY, F.col("loaded_at").alias("known_from"), "known_to",
        F.col("f.revenue").alias("projected_revenue"), F.col("a.revenue").alias("actual_revenue"),
        F.col("f.attendance").alias("projected_attendance"), F.col("a.attendance").alias("actual_attendance"),
        pct_change(F.col("a.revenue"), F.col("f.revenue"), row_level=True).alias("revenue_variance_pct"))


_FIGURES = "struct<no_revenue: boolean, revenue: decimal(10,2), no_attendance: boolean, attendance: int>"


def restatement_impact(flash: DataFrame, actuals: DataFrame, locations: DataFrame, threshold=DEFAULT_THRESHOLD) -> DataFrame:
    """Club-days whose anomaly type differs between the first and the last delivered values."""
    def versions(feed: DataFrame, table: str, side: str) -> DataFrame:
        first = F.struct(F.unix_micros("loaded_at").alias("at"), _figures(table).alias("figures"))
        last = F.struct((-F.unix_micros("loaded_at")).alias("at"), _figures(table).alias("figures"))
        found = feed.groupBy(*KEY).agg(F.min(first)["figures"]["revenue"].alias(f"{side}_first"), F.min(last)["figures"]["revenue"].alias(f"{side}_last"))
        return found

    both = versions(flash, "daily_flash", "f").join(versions(actuals, "daily_actuals", "a"), KEY).join(_known_clubs(locations), "location_id", "left_semi")
    compared = both.select(*KEY, *(pct_change(F.col(f"a_{which}"), F.col(f"f_{which}"), row_level=True).alias(f"{which}_variance_pct") for which in ("first", "last")))
    typed = compared.select("*", *(anomaly_label(F.col(f"{which}_variance_pct"), threshold).alias(f"{which}_anomaly_type") for which in ("first", "last")))
    return typed.where(~F.col("first_anomaly_type").eqNullSafe(F.col("last_anomaly_type"))).select(
        *KEY, "first_variance_pct", "last_variance_pct", "first_anomaly_type", "last_anomaly_type")


def in_month(month) -> Column:
    """Whether ``date`` lies in the month that starts on ``month``."""
    return (F.col("date") >= as_date(month)) & (F.col("date") < F.add_months(as_date(month), 1))


def first_reconciled(flash: DataFrame, actuals: DataFrame, locations: DataFrame) -> DataFrame:
    """``date, location_id``, both first-delivered revenues with their load times, and ``complete_at``: when the second side arrived."""
    def first(feed: DataFrame, table: str, side: str) -> DataFrame:
        return feed.groupBy(*KEY).agg(F.min(F.struct("loaded_at", _figures(table).alias("figures"))).alias(side))

    both = first(flash, "daily_flash", "f").join(first(actuals, "daily_actuals", "a"), KEY).join(_known_clubs(locations), "location_id", "left_semi")
    return both.select(*KEY, F.col("f.figures.revenue").alias("projected_revenue"), F.col("a.figures.revenue").alias("actual_revenue"),
                       F.col("f.loaded_at").alias("flash_loaded_at"), F.col("a.loaded_at").alias("actual_loaded_at"),
                       F.greatest("f.loaded_at", "a.loaded_at").alias("complete_at"))


def closed_rows(reconciled: DataFrame, close_at) -> DataFrame:
    """The rows that were complete before ``close_at``. Later deliveries never change them: the first one counts."""
    return reconciled.where(F.col("complete_at") < as_timestamp(close_at)).select(*CLOSED_COLUMNS)


def month_report(closed: DataFrame, reconciled: DataFrame, locations: DataFrame, month) -> DataFrame:
    """Per club: the closed rows of a month, those completed after closing, and the days still open.

    ``closed`` are the rows fixed at closing, ``reconciled`` today's :func:`first_reconciled` rows of the month.
    """
    late = reconciled.select(*CLOSED_COLUMNS).join(closed.select(*KEY), KEY, "left_anti")
    rows = closed.withColumn("late", F.lit(False)).unionByName(late.withColumn("late", F.lit(True)))
    sides = {"closed": ~F.col("late"), "late": F.col("late")}
    totals = rows.groupBy("location_id").agg(*(agg for name, side in sides.items() for agg in (
        F.count_if(side).alias(f"{name}_days"),
        F.sum(F.when(side, F.col("projected_revenue"))).alias(f"{name}_projected_revenue"),
        F.sum(F.when(side, F.col("actual_revenue"))).alias(f"{name}_actual_revenue"))))
    columns = [part for name in sides for part in (
        F.coalesce(f"{name}_days", F.lit(0)).cast("bigint").alias(f"{name}_days"),
        *(F.coalesce(f"{name}_{what}_revenue", F.lit(0)).cast("decimal(20,2)").alias(f"{name}_{what}_revenue") for what in ("projected", "actual")))]
    days = F.day(F.last_day(as_date(month)))
    clubs = locations.select(F.col("id").alias("location_id"))
    return clubs.join(totals, "location_id", "left").select("location_id", *columns).withColumn(
        "open_days", (days - F.col("closed_days") - F.col("late_days")).cast("bigint"))


def anomaly_alert_latency(reconciled: DataFrame, threshold=DEFAULT_THRESHOLD) -> DataFrame:
    """For each flagged club-day, when it could first be flagged and how long after the day began.

    ``reconciled`` are :func:`first_reconciled` rows. A club-day can be flagged once the later of the
    two first deliveries has arrived. ``hours_after_day_start`` counts whole hours from 00:00 UTC of the
    business day to that moment.
    """
    pct = pct_change(F.col("actual_revenue"), F.col("projected_revenue"), row_level=True)
    since = F.unix_micros("complete_at") - utc_midnight_micros(F.col("date"))
    return (reconciled.withColumn("anomaly_type", anomaly_label(pct, threshold)).where("anomaly_type is not null")
            .select(*KEY, "anomaly_type", "flash_loaded_at", "actual_loaded_at", F.col("complete_at").alias("decided_at"),
                    F.floor(since / F.lit(MICROS_PER_HOUR)).cast("bigint").alias("hours_after_day_start")))
