"""Figures for days to come: a revenue plan that adds up, and roll-forward factors dated by month."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.exact import cents, rounded_quotient
from tallyspark.functions.ordering import as_date, utc_midnight_micros
from tallyspark.operators.arrivals import kept_actuals, kept_flash
from tallyspark.operators.projection import FALLBACK_REVENUE

HALF_LIFE_DAYS = 14  # a day's weight in the plan halves with every two weeks
SHARED_WEIGHT = 8  # the network's weekday pattern counts as much as this many recent days of a club
FACTOR_RANGE = (Decimal("0.98"), Decimal("1.03"))


def revenue_plan(actuals: DataFrame, locations: DataFrame, start_date, days: int = 28) -> DataFrame:
    """Daily revenue per club, city and network for ``days`` days from ``start_date`` on.

    Learned from what was loaded before that date. A club's plan is its recent level times a weekday
    factor; the factor comes from the club's own weekdays, drawn towards the network's pattern where
    they are few. Recent days weigh more. Clubs are rounded to cents before they are summed, so all levels add up exactly.
    """
    start = as_date(start_date)
    known = actuals.where(F.unix_micros("loaded_at") < utc_midnight_micros(start))
    weight = F.pow(F.lit(0.5), F.date_diff(start, F.col("date")) / F.lit(float(HALF_LIFE_DAYS)))
    club = Window.partitionBy("location_id")
    # Seven rows per club at most, stored because two steps need them.
    past = (kept_actuals(known).where("actual_revenue is not null")
            .groupBy("location_id", F.weekday("date").alias("weekday"))
            .agg(F.sum(weight).alias("weight"), F.sum(weight * F.col("actual_revenue").cast("double")).alias("taken"))
            .withColumn("mean", F.sum("taken").over(club) / F.sum("weight").over(club)).checkpoint())
    shared = F.try_divide(F.sum("taken"), F.sum(F.col("weight") * F.col("mean")))
    factors = {row["weekday"]: row["factor"] for row in past.groupBy("weekday").agg(shared.alias("factor")).collect()}
    pattern = F.array(*(F.lit(factors.get(i) or 1.0) for i in range(7)))

    level = past.groupBy("location_id").agg(
        F.coalesce(F.try_divide(F.sum("taken"), F.sum(F.col("weight") * pattern[F.col("weekday")])), F.first("mean")).alias("level"),
        F.map_from_entries(F.collect_list(F.struct("weekday", F.struct("weight", "taken")))).alias("own"))
    every_day = F.explode(F.sequence(start, F.date_add(start, days - 1)))
    weekday = F.weekday("date")
    seen, expected = F.col("own")[weekday], F.col("level") * pattern[weekday]
    planned = (F.coalesce(seen["taken"], F.lit(0.0)) + expected * SHARED_WEIGHT) / (F.coalesce(seen["weight"], F.lit(0.0)) + SHARED_WEIGHT)
    money = F.coalesce(F.round(planned.cast("decimal(28,8)"), 2), F.lit(FALLBACK_REVENUE)).cast("decimal(20,2)")
    clubs = (locations.select(F.col("id").alias("location_id"), "city").join(level, "location_id", "left")
             .withColumn("date", every_day).select("date", "city", "location_id", money.alias("planned_revenue")))
    # Sums of decimals are exact: clubs add up to their city and to the network alike.
    levels = F.explode(F.array(F.lit("club"), F.lit("city"), F.lit("network")))
    return clubs.select("*", levels.alias("level")).groupBy(
        "date", "level", F.when(F.col("level") != "network", F.col("city")).alias("city"), F.when(F.col("level") == "club", F.col("location_id")).alias("location_id")).agg(
        F.sum("planned_revenue").cast("decimal(20,2)").alias("planned_revenue"))


def dated_plan_drivers(flash: DataFrame, locations: DataFrame) -> DataFrame:
    """Roll-forward factors per club for each month after one with projections.

    A factor is the total of days that follow a projected day, divided by the total of the days they
    follow, within one month. It stays in FACTOR_RANGE, and is 1 where nothing can be divided.
    """
    clubs = locations.select(F.col("id").alias("location_id"))
    rows = kept_flash(flash).join(clubs, "location_id", "left_semi").withColumn("month", F.trunc("date", "month"))
    following = Window.partitionBy("location_id", "month").orderBy("date")
    measures = {"revenue": F.col("projected_revenue"), "attendance": F.col("projected_attendance")}
    paired = rows.select("location_id", "month", F.date_diff(F.lead("date").over(following), F.col("date")).alias("gap"),
                         *(value.alias(name) for name, value in measures.items()), *(F.lead(value).over(following).alias(f"{name}_after") for name, value in measures.items()))

    def factor(name: str) -> Column:
        pair = (F.col("gap") == 1) & F.col(name).isNotNull() & F.col(f"{name}_after").isNotNull()
        whole = cents if name == "revenue" else (lambda value: value)
        before, after = F.sum(F.when(pair, F.col(name))), F.sum(F.when(pair, F.col(f"{name}_after")))
        ratio = rounded_quotient(whole(after), whole(before), 6, "decimal(38,6)")
        held = F.when(ratio.isNotNull(), F.least(F.greatest(ratio, F.lit(FACTOR_RANGE[0])), F.lit(FACTOR_RANGE[1])))
        return F.when(before > 0, held.cast("double")).otherwise(1.0)

    found = paired.groupBy("location_id", "month").agg(*(factor(name).alias(f"{name}_factor") for name in measures))
    start = F.add_months("month", 1)
    return found.select("location_id", start.alias("valid_from"), F.last_day(start).alias("valid_to"), "revenue_factor", "attendance_factor")
