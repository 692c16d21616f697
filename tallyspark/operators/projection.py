"""Projection arithmetic: latest projection, roll-forward, trend series, what-if outcomes.

Factors and deviations arrive as doubles; each is read as its shortest
decimal form (``1.03`` is exactly 1.03) and all products are exact decimals,
rounded once to cents (revenue) or truncated toward zero (attendance).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.exact import (
    FACTOR, scaled_by_ratio_round, scaled_by_ratio_trunc, shortest_decimal,
    times_factor_round, times_factor_trunc,
)
from tallyspark.functions.ordering import as_date
from tallyspark.operators.arrivals import kept_flash
from tallyspark.operators.variance import DEFAULT_THRESHOLD, is_flagged
from tallyspark.functions.exact import pct_change

# Projection used for a club that has never had one (revenue, attendance).
FALLBACK_REVENUE = Decimal("2500.00")
FALLBACK_ATTENDANCE = 150


def latest_flash(flash: DataFrame, locations: DataFrame, before=None, kept: bool = False) -> DataFrame:
    """Each known club's newest kept projection (strictly before ``before`` if given).

    A club without one gets the fallback values and a NULL ``latest_date``.
    The newest row per club is a ``row_number`` limited to 1, which Spark
    runs as a partial group limit before the shuffle.
    """
    rows = flash if kept else kept_flash(flash)
    if before is not None:
        rows = rows.where(F.col("date") < as_date(before))
    newest = Window.partitionBy("location_id").orderBy(F.col("date").desc())
    last = (rows.withColumn("_n", F.row_number().over(newest)).where(F.col("_n") == 1)
            .select("location_id", F.col("date").alias("latest_date"),
                    "projected_revenue", "projected_attendance"))
    clubs = locations.select(F.col("id").alias("location_id"))
    found = F.col("latest_date").isNotNull()
    return (clubs.join(last, "location_id", "left")
            .select("location_id", "latest_date",
                    F.when(found, F.col("projected_revenue"))
                    .otherwise(F.lit(FALLBACK_REVENUE).cast("decimal(10,2)")).alias("projected_revenue"),
                    F.when(found, F.col("projected_attendance"))
                    .otherwise(F.lit(FALLBACK_ATTENDANCE)).alias("projected_attendance")))


def roll_forward_projection(latest: DataFrame, drivers: DataFrame, run_date) -> DataFrame:
    """Next projection per club: base times its roll-forward factors.

    Revenue is rounded half away from zero to cents, attendance truncated.
    Only clubs with a plan-driver row get one.
    """
    d = drivers.select("location_id", "revenue_factor", "attendance_factor")
    return latest.join(d, "location_id", "inner").select(
        as_date(run_date).alias("date"), "location_id",
        times_factor_round(F.col("projected_revenue"), shortest_decimal(F.col("revenue_factor")))
        .alias("projected_revenue"),
        times_factor_trunc(F.col("projected_attendance"), shortest_decimal(F.col("attendance_factor")))
        .alias("projected_attendance"))


def roll_forward_horizon(latest: DataFrame, drivers: DataFrame, start_date, days: int = 14) -> DataFrame:
    """Chained roll-forward: step ``i`` applies the factors to step ``i - 1``'s rounded values.

    The chain runs inside one JVM expression per club (``aggregate`` over
    ``sequence(1, days)``), so no step needs a job, a join or Python.
    """
    rf = shortest_decimal(F.col("revenue_factor"))
    af = shortest_decimal(F.col("attendance_factor"))
    start = F.struct(F.col("projected_revenue").alias("r"), F.col("projected_attendance").alias("a"),
                     F.array().cast("array<struct<r:decimal(10,2),a:int>>").alias("steps"))

    def step(acc, _i):
        r = times_factor_round(acc["r"], rf)
        a = times_factor_trunc(acc["a"], af)
        nxt = F.struct(r.alias("r"), a.alias("a"))
        return F.struct(r.alias("r"), a.alias("a"), F.concat(acc["steps"], F.array(nxt)).alias("steps"))

    d = drivers.select("location_id", "revenue_factor", "attendance_factor")
    chained = latest.join(d, "location_id", "inner").select(
        "location_id", F.aggregate(F.sequence(F.lit(1), F.lit(days)), start, step)["steps"].alias("steps"))
    return (chained.select("location_id", F.posexplode("steps").alias("i", "s"))
            .select("location_id", (F.col("i") + 1).cast("int").alias("step"),
                    F.date_add(as_date(start_date), F.col("i").cast("int")).alias("date"),
                    F.col("s.r").alias("projected_revenue"), F.col("s.a").alias("projected_attendance")))


def trend_projection(drivers: DataFrame, start_date, days: int = 120) -> DataFrame:
    """Per club and offset ``k`` in ``0 .. days - 1``: base times ``1 + k / days * drift``.

    The factor is kept as the exact fraction ``(days + k * drift) / days``.
    Clubs with a NULL drift produce no rows. A club is few bytes but gives ``days`` rows,
    so the clubs are dealt over all shuffle partitions first.
    """
    tasks = int(drivers.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    scale = 10**18
    drift_units = (shortest_decimal(F.col("drift")) * F.lit(scale)).cast("decimal(38,0)")
    rows = (drivers.where(F.col("drift").isNotNull()).repartition(tasks, "location_id")
            .select("location_id", "base_revenue", "base_attendance", drift_units.alias("_drift"),
                    F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("k")))
    den = F.lit(str(days * scale)).cast("decimal(38,0)")
    num = den + F.col("k").cast("decimal(38,0)") * F.col("_drift")
    return rows.select(
        "location_id", F.date_add(as_date(start_date), F.col("k")).alias("date"),
        scaled_by_ratio_round(F.col("base_revenue"), num, den).alias("projected_revenue"),
        scaled_by_ratio_trunc(F.col("base_attendance"), num, den).alias("projected_attendance"))


def _with_outcomes(kept: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Every projection under every scenario. The planner sends the smaller side to the other."""
    one = F.lit(1).cast(FACTOR)
    cases = scenarios.select("scenario_id", F.col("name").alias("scenario_name"),
                             (one + shortest_decimal(F.col("revenue_deviation"))).alias("_revenue_factor"),
                             (one + shortest_decimal(F.col("attendance_deviation"))).alias("_attendance_factor"))
    rows = kept.select("date", "location_id", "projected_revenue", "projected_attendance").crossJoin(cases)
    att = times_factor_trunc(F.col("projected_attendance"), F.col("_attendance_factor"))
    return rows.select(
        "scenario_id", "scenario_name", "date", "location_id", "projected_revenue", "projected_attendance",
        times_factor_round(F.col("projected_revenue"), F.col("_revenue_factor")).alias("actual_revenue"),
        F.when(att.isNotNull(), F.greatest(att, F.lit(0))).alias("actual_attendance"))


def apply_deviation(flash: DataFrame, scenarios: DataFrame) -> DataFrame:
    """What-if actuals: every kept projection moved by each scenario's deviations.

    Revenue is ``projection * (1 + deviation)`` rounded to cents (may be
    negative); attendance is truncated and then floored at 0.
    """
    return (_with_outcomes(kept_flash(flash), scenarios)
            .select("scenario_id", "date", "location_id", "actual_revenue", "actual_attendance"))


def scenario_outcomes(flash: DataFrame, scenarios: DataFrame, locations: DataFrame,
                      threshold=DEFAULT_THRESHOLD) -> DataFrame:
    """Per scenario: network totals of projected and what-if figures, and flagged days."""
    known = locations.select(F.col("id").alias("location_id"))
    kept = kept_flash(flash).join(known, "location_id", "left_semi")
    outcomes = _with_outcomes(kept, scenarios)
    pct = pct_change(F.col("actual_revenue"), F.col("projected_revenue"), row_level=True)
    totals = outcomes.groupBy("scenario_id").agg(
        F.sum("projected_revenue").alias("p"), F.sum("actual_revenue").alias("r"),
        F.sum("actual_attendance").alias("a"), F.count_if(is_flagged(pct, threshold)).alias("flagged_days"))
    return (scenarios.select("scenario_id", "name").join(totals, "scenario_id", "left")
            .select("scenario_id", "name",
                    F.coalesce("p", F.lit(0)).cast("decimal(20,2)").alias("total_projected_revenue"),
                    F.coalesce("r", F.lit(0)).cast("decimal(20,2)").alias("total_outcome_revenue"),
                    F.coalesce("a", F.lit(0)).cast("bigint").alias("total_outcome_attendance"),
                    F.coalesce("flagged_days", F.lit(0)).alias("flagged_days")))


def roll_forward_chain(base: DataFrame, present: DataFrame, drivers: DataFrame, start_date, end_date) -> DataFrame:
    """Rolled projections for every club-day of ``[start_date, end_date]`` that has none.

    ``base`` holds each club's newest projection before ``start_date``
    (``location_id, projected_revenue, projected_attendance``, as from
    :func:`latest_flash`); ``present`` holds the projections that exist inside
    the range. Walking the days in order, a day with a projection resets the
    chain to it, and a day without one gets the previous day's value times the
    club's factors (revenue rounded to cents, attendance truncated), which
    later days then build on. A club without a plan-driver row keeps its values: its factors are 1.

    Each club's days are gathered into one array (bounded by the range
    length) and walked inside one JVM ``aggregate`` expression.
    """
    factors = drivers.select("location_id", F.lit(True).alias("driven"), "revenue_factor", "attendance_factor")
    clubs = base.join(factors, "location_id", "left")
    rf, af = (F.when(F.col("driven"), shortest_decimal(F.col(c))).otherwise(F.lit(1).cast(FACTOR))
              for c in ("revenue_factor", "attendance_factor"))
    grid = clubs.select("location_id", F.col("projected_revenue").alias("r0"), F.col("projected_attendance").alias("a0"),
                        rf.alias("rf"), af.alias("af"),
                        F.explode(F.sequence(as_date(start_date), as_date(end_date))).alias("date"))
    have = present.select("date", "location_id", F.col("projected_revenue").alias("pr"),
                          F.col("projected_attendance").alias("pa"), F.lit(True).alias("has"))
    cells = grid.join(have, ["date", "location_id"], "left")
    per_club = (cells.groupBy("location_id", "r0", "a0", "rf", "af")
                .agg(F.array_sort(F.collect_list(F.struct(
                    "date", F.coalesce("has", F.lit(False)).alias("has"), "pr", "pa"))).alias("days")))
    out_type = "array<struct<date:date,r:decimal(10,2),a:int>>"
    start = F.struct(F.col("r0").alias("r"), F.col("a0").alias("a"), F.array().cast(out_type).alias("out"))

    def step(acc, x):
        nr = times_factor_round(acc["r"], F.col("rf"))
        na = times_factor_trunc(acc["a"], F.col("af"))
        rolled = F.struct(x["date"].alias("date"), nr.alias("r"), na.alias("a"))
        return F.when(x["has"], F.struct(x["pr"].alias("r"), x["pa"].alias("a"), acc["out"].alias("out"))) \
            .otherwise(F.struct(nr.alias("r"), na.alias("a"), F.concat(acc["out"], F.array(rolled)).alias("out")))

    walked = per_club.select("location_id", F.aggregate("days", start, step)["out"].alias("out"))
    return (walked.select("location_id", F.explode("out").alias("o"))
            .select(F.col("o.date").alias("date"), "location_id",
                    F.col("o.r").alias("projected_revenue"), F.col("o.a").alias("projected_attendance")))


def scenario_variance_by_location(flash: DataFrame, scenarios: DataFrame, locations: DataFrame,
                                  threshold=DEFAULT_THRESHOLD) -> DataFrame:
    """Per scenario and known club: what-if totals against the projections, and the days flagged.

    ``revenue_variance_pct`` is the exact percentage of the totals (outcome
    against projection); ``flagged_days`` counts club-days whose outcome would
    be flagged at ``threshold``. Grouped with map-side partial aggregation.
    """
    known = locations.select(F.col("id").alias("location_id"))
    outcomes = _with_outcomes(kept_flash(flash).join(known, "location_id", "left_semi"), scenarios)
    pct = pct_change(F.col("actual_revenue"), F.col("projected_revenue"), row_level=True)
    g = outcomes.groupBy("scenario_id", "location_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.coalesce(F.sum("projected_revenue"), F.lit(0)).cast("decimal(20,2)").alias("total_projected_revenue"),
        F.coalesce(F.sum("actual_revenue"), F.lit(0)).cast("decimal(20,2)").alias("total_outcome_revenue"),
        F.count_if(is_flagged(pct, threshold)).alias("flagged_days"))
    tp, to = F.col("total_projected_revenue"), F.col("total_outcome_revenue")
    return g.select("scenario_id", "location_id", "days", tp, to,
                    pct_change(to, tp).alias("revenue_variance_pct"), "flagged_days")
