"""Analyses over reconciled rows: rollups, rolling and running figures, rankings.

Per-club windows (rolling means, month-to-date totals, streaks, z-scores,
worst days) partition ``daily_variance`` by ``location_id``. The key
``(date, location_id)`` is unique there, so a club's partition holds at most
one row per calendar day: its size is bounded by the length of the history,
not by the size of the data. Grouped rollups use plain aggregates, which Spark
pre-aggregates map side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.exact import cents, exact_mean, mean_of, pct_change, rounded_quotient, scaled_by_ratio_round
from tallyspark.functions.ordering import as_date, as_decimal
from tallyspark.operators.variance import DEFAULT_THRESHOLD, anomaly_label, is_flagged

PCT = "revenue_variance_pct"


def _scored(variance: DataFrame) -> DataFrame:
    return variance.where(F.col(PCT).isNotNull())


def _sum_or_zero(col, cast: str = "decimal(20,2)"):
    return F.coalesce(F.sum(col), F.lit(0)).cast(cast)


def location_variance_zscore(variance: DataFrame, z_threshold: float = 3.0) -> DataFrame:
    """Each scored club-day against its club's mean and sample standard deviation."""
    club = Window.partitionBy("location_id")
    x = F.col(PCT).cast("double")
    stats = (_scored(variance)
             .select("date", "location_id", PCT,
                     F.avg(x).over(club).alias("_mean"), F.stddev_samp(x).over(club).alias("_sd"),
                     F.count(x).over(club).alias("_n")))
    z = F.when((F.col("_n") >= 2) & (F.col("_sd") != 0), (x - F.col("_mean")) / F.col("_sd"))
    return (stats.withColumn("z_score", z)
            .select("date", "location_id", PCT, "z_score",
                    F.coalesce(F.abs("z_score") >= F.lit(float(z_threshold)), F.lit(False)).alias("z_flagged")))


def rolling_variance_7d(variance: DataFrame, days: int = 7) -> DataFrame:
    """Trailing mean over the club's rows dated ``date - days + 1`` .. ``date`` (calendar days)."""
    w = (Window.partitionBy("location_id").orderBy(F.unix_date("date"))
         .rangeBetween(-(days - 1), 0))
    pct = F.col(PCT)
    total = F.sum(pct.cast("decimal(38,2)")).over(w)
    count = F.count(pct).over(w)
    return variance.select(
        "date", "location_id", count.alias("window_days"),
        exact_mean(total, count).alias("rolling_avg_pct"))


def month_to_date_revenue(variance: DataFrame) -> DataFrame:
    """Running month-to-date revenue per club and day, and the variance of the running totals."""
    both = variance.where(F.col("projected_revenue").isNotNull() & F.col("actual_revenue").isNotNull())
    w = (Window.partitionBy("location_id", F.trunc("date", "month")).orderBy("date")
         .rowsBetween(Window.unboundedPreceding, 0))
    mtd = both.select("date", "location_id",
                      F.sum("projected_revenue").over(w).cast("decimal(20,2)").alias("mtd_projected_revenue"),
                      F.sum("actual_revenue").over(w).cast("decimal(20,2)").alias("mtd_actual_revenue"))
    return mtd.withColumn("mtd_variance_pct",
                          pct_change(F.col("mtd_actual_revenue"), F.col("mtd_projected_revenue")))


def top_locations_by_abs_variance(variance: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` clubs with the largest mean absolute revenue variance percentage.

    The ranking is a top-k (``orderBy`` + ``limit`` plans as a per-partition
    top-k and a merge); only the ``k`` survivors are numbered.
    """
    per_club = (_scored(variance).groupBy("location_id", "location_name")
                .agg(F.count(F.lit(1)).alias("scored_days"),
                     mean_of(F.abs(F.col(PCT))).alias("mean_abs_pct")))
    order = [F.col("mean_abs_pct").desc(), F.col("location_id").asc()]
    top = per_club.orderBy(*order).limit(k)
    return (top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
            .select("rank", "location_id", "location_name", "scored_days", "mean_abs_pct"))


def worst_days_per_location(variance: DataFrame, n: int = 3) -> DataFrame:
    """Per club, the ``n`` rows with the largest absolute percentage (ties: later date first)."""
    w = Window.partitionBy("location_id").orderBy(F.abs(F.col(PCT)).desc(), F.col("date").desc())
    return (_scored(variance).withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("location_id", "rank", "date", PCT))


def threshold_sensitivity(variance: DataFrame, thresholds=(5, 10, 15, 20, 25)) -> DataFrame:
    """Over and under counts at several thresholds, from one scan and one aggregate."""
    pct = F.col(PCT)
    aggs = []
    for i, t in enumerate(thresholds):
        aggs.append(F.count_if(pct >= as_decimal(t)).alias(f"o{i}"))
        aggs.append(F.count_if(pct <= -as_decimal(t)).alias(f"u{i}"))
    wide = variance.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(int(t)).alias("threshold"), F.col(f"o{i}").alias("over_days"),
                 F.col(f"u{i}").alias("under_days"))
        for i, t in enumerate(thresholds)]))
    return (wide.select(rows.alias("r")).select("r.*")
            .withColumn("anomaly_days", F.col("over_days") + F.col("under_days")))


def forecast_accuracy(variance: DataFrame) -> DataFrame:
    """Per club: mean absolute and mean signed percentage error of revenue and attendance."""
    rp, ap = F.col(PCT), F.col("attendance_variance_pct")
    return variance.groupBy("location_id").agg(
        F.count(rp).alias("revenue_days"), mean_of(F.abs(rp)).alias("revenue_mape"),
        mean_of(rp).alias("revenue_bias"),
        F.count(ap).alias("attendance_days"), mean_of(F.abs(ap)).alias("attendance_mape"),
        mean_of(ap).alias("attendance_bias"))


def variance_percentiles_approx(variance: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per club: approximate 5th, 50th and 95th percentiles (Greenwald-Khanna sketch)."""
    q = F.percentile_approx(F.col(PCT), [0.05, 0.5, 0.95], accuracy)
    return (_scored(variance).groupBy("location_id")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("location_id", "n", *[F.col("q")[i].cast("decimal(18,2)").alias(name)
                                          for i, name in enumerate(["p05", "p50", "p95"])]))


def monthly_variance_by_location(variance: DataFrame, threshold=DEFAULT_THRESHOLD) -> DataFrame:
    """Per club and calendar month: days, revenue totals, variance of the totals, anomaly days."""
    both = F.col("projected_revenue").isNotNull() & F.col("actual_revenue").isNotNull()
    g = (variance.groupBy("location_id", F.trunc("date", "month").alias("month"))
         .agg(F.count(F.lit(1)).alias("days"),
              _sum_or_zero(F.when(both, F.col("projected_revenue"))).alias("total_projected_revenue"),
              _sum_or_zero(F.when(both, F.col("actual_revenue"))).alias("total_actual_revenue"),
              F.count_if(is_flagged(F.col(PCT), threshold)).alias("anomaly_days")))
    tp, ta = F.col("total_projected_revenue"), F.col("total_actual_revenue")
    return g.select("location_id", "month", "days", tp, ta,
                    (ta - tp).cast("decimal(21,2)").alias("revenue_variance"),
                    pct_change(ta, tp).alias("revenue_variance_pct"), "anomaly_days")


def city_variance_rollup(variance_with_city: DataFrame, threshold=DEFAULT_THRESHOLD) -> DataFrame:
    """Per city (NULL city is one group): clubs, revenue totals, mean percentage, anomaly days."""
    return variance_with_city.groupBy("city").agg(
        F.count_distinct("location_id").alias("clubs"),
        _sum_or_zero(F.col("projected_revenue")).alias("total_projected_revenue"),
        _sum_or_zero(F.col("actual_revenue")).alias("total_actual_revenue"),
        mean_of(F.col(PCT)).alias("avg_revenue_variance_pct"),
        F.count_if(is_flagged(F.col(PCT), threshold)).alias("anomaly_days"))


def weekly_variance_by_location(variance: DataFrame) -> DataFrame:
    """Per club and Monday-started week: days, revenue totals, mean percentage."""
    return variance.groupBy("location_id", F.trunc("date", "week").alias("week_start")).agg(
        F.count(F.lit(1)).alias("days"),
        _sum_or_zero(F.col("projected_revenue")).alias("total_projected_revenue"),
        _sum_or_zero(F.col("actual_revenue")).alias("total_actual_revenue"),
        mean_of(F.col(PCT)).alias("avg_revenue_variance_pct"))


def weekday_variance_pattern(variance: DataFrame, threshold=DEFAULT_THRESHOLD) -> DataFrame:
    """By day of week (1 = Monday): days, mean revenue and attendance percentage, anomaly days."""
    return variance.groupBy((F.weekday("date") + 1).cast("int").alias("weekday")).agg(
        F.count(F.lit(1)).alias("days"),
        mean_of(F.col(PCT)).alias("avg_revenue_variance_pct"),
        mean_of(F.col("attendance_variance_pct")).alias("avg_attendance_variance_pct"),
        F.count_if(is_flagged(F.col(PCT), threshold)).alias("anomaly_days"))


def daily_total_trend(variance: DataFrame) -> DataFrame:
    """Network totals per date and the variance percentage of the totals."""
    rev_both = F.col("projected_revenue").isNotNull() & F.col("actual_revenue").isNotNull()
    att_both = F.col("projected_attendance").isNotNull() & F.col("actual_attendance").isNotNull()
    g = variance.groupBy("date").agg(
        F.count(F.lit(1)).alias("clubs"),
        _sum_or_zero(F.when(rev_both, F.col("projected_revenue"))).alias("total_projected_revenue"),
        _sum_or_zero(F.when(rev_both, F.col("actual_revenue"))).alias("total_actual_revenue"),
        _sum_or_zero(F.when(att_both, F.col("projected_attendance")), "bigint").alias("total_projected_attendance"),
        _sum_or_zero(F.when(att_both, F.col("actual_attendance")), "bigint").alias("total_actual_attendance"))
    tp, ta = F.col("total_projected_revenue"), F.col("total_actual_revenue")
    return g.select("date", "clubs", tp, ta, pct_change(ta, tp).alias("revenue_variance_pct"),
                    "total_projected_attendance", "total_actual_attendance")


def anomaly_rate_by_location(variance: DataFrame, threshold=DEFAULT_THRESHOLD) -> DataFrame:
    """Per club: scored days, flagged days by direction, and the flagged share."""
    label = anomaly_label(F.col(PCT), threshold)
    g = _scored(variance).groupBy("location_id").agg(
        F.count(F.lit(1)).alias("scored_days"),
        F.count_if(label == "over_projection").alias("over_days"),
        F.count_if(label == "under_projection").alias("under_days"))
    anomalies = F.col("over_days") + F.col("under_days")
    return g.select("location_id", "scored_days", "over_days", "under_days", anomalies.alias("anomaly_days"),
                    (anomalies / F.col("scored_days")).cast("double").alias("anomaly_rate"))


def anomaly_streaks(anomalies: DataFrame, min_days: int = 2) -> DataFrame:
    """Runs of consecutive calendar days on which a club was flagged every day.

    Gaps and islands: within a club, ``day number - row number`` is constant
    along a run of consecutive dates, so it identifies the run.
    """
    w = Window.partitionBy("location_id").orderBy("date")
    runs = anomalies.select("location_id", "date", "anomaly_type",
                            (F.unix_date("date") - F.row_number().over(w)).alias("_run"))
    return (runs.groupBy("location_id", "_run")
            .agg(F.min("date").alias("streak_start"), F.max("date").alias("streak_end"),
                 F.count(F.lit(1)).cast("int").alias("days"),
                 F.count_if(F.col("anomaly_type") == "over_projection").cast("int").alias("over_days"))
            .where(F.col("days") >= min_days)
            .select("location_id", "streak_start", "streak_end", "days", "over_days"))


def anomaly_counts_by_date(variance: DataFrame, threshold=DEFAULT_THRESHOLD) -> DataFrame:
    """Per date with reconciled rows: rows, and rows flagged over and under."""
    label = anomaly_label(F.col(PCT), threshold)
    return variance.groupBy("date").agg(
        F.count(F.lit(1)).alias("reconciled"),
        F.count_if(label == "over_projection").alias("over_count"),
        F.count_if(label == "under_projection").alias("under_count"))


def variance_histogram(variance: DataFrame, width: int = 5) -> DataFrame:
    """Counts of scored rows per ``width``-point bucket; ``bucket_low`` is the bucket's floor."""
    low = (F.floor(F.col(PCT) / F.lit(width)) * F.lit(width)).cast("bigint")
    return _scored(variance).groupBy(low.alias("bucket_low")).agg(F.count(F.lit(1)).alias("rows"))


def actual_revenue_forecast(variance: DataFrame, projections: DataFrame, train_before,
                            min_days: int = 2) -> DataFrame:
    """Forecast actual revenue from a projection and the club's weekday gap.

    Training rows are reconciled rows with both revenues dated before
    ``train_before``. For each club and weekday the gap is the percentage by
    which total actual revenue exceeded total projected revenue, so a day
    with a tiny projection weighs little. With fewer than ``min_days`` days,
    or nothing projected, the club's gap over all weekdays counts, and
    without that, no gap. Each projection dated on or after ``train_before`` gets

        forecast_revenue = projected_revenue * (1 + gap_pct / 100)

    rounded half away from zero to cents. ``projections`` are kept projection
    rows (``date, location_id, projected_revenue``).
    """
    cutoff = as_date(train_before)
    both = F.col("projected_revenue").isNotNull() & F.col("actual_revenue").isNotNull()
    weekday = (F.weekday("date") + 1).cast("int")
    by_day = (variance.where((F.col("date") < cutoff) & both).groupBy("location_id", weekday.alias("weekday"))
              .agg(F.count(F.lit(1)).alias("days"), F.sum("projected_revenue").alias("p"), F.sum("actual_revenue").alias("a")))
    club = Window.partitionBy("location_id")  # seven rows at most

    def gap_of(actual: Column, projected: Column) -> Column:
        return rounded_quotient(cents(actual - projected) * F.lit(100), cents(projected), 6, "decimal(22,6)")

    gaps = by_day.select("location_id", "weekday", F.when(F.col("days") >= min_days, gap_of(F.col("a"), F.col("p"))).alias("wd_gap"),
                         gap_of(F.sum("a").over(club), F.sum("p").over(club)).alias("club_gap"))
    per_club = gaps.groupBy("location_id").agg(
        F.max("club_gap").alias("club_gap"), F.map_from_entries(F.collect_list(F.struct("weekday", "wd_gap"))).alias("wd_gaps"))
    joined = (projections.where(F.col("date") >= cutoff)
              .select("date", "location_id", "projected_revenue", weekday.alias("weekday")).join(per_club, "location_id", "left"))
    wd_gap = F.try_element_at("wd_gaps", F.col("weekday"))
    gap = F.coalesce(wd_gap, F.col("club_gap"), F.lit(0).cast("decimal(22,6)"))
    basis = (F.when(wd_gap.isNotNull(), F.lit("club_weekday"))
             .when(F.col("club_gap").isNotNull(), F.lit("club")).otherwise(F.lit("none")))
    factor = (F.lit(100).cast("decimal(22,6)") + gap).cast("decimal(23,6)")
    forecast = F.round(F.col("projected_revenue") * factor / F.lit(100), 2).cast("decimal(30,2)")
    return joined.select("date", "location_id", "weekday", "projected_revenue",
                         gap.alias("expected_gap_pct"), basis.alias("basis"), forecast.alias("forecast_revenue"))


def revenue_variance_causes(variance: DataFrame) -> DataFrame:
    """Per club and month, the revenue variance split into more or fewer visits and more or less revenue per visit.

    The visits effect of a day is the change in visits at the projected revenue per
    visit, rounded half away from zero to cents; the spend effect is the rest.
    Days that lack a revenue or attendance, or with no projected visits, do not count.
    """
    pa, aa = F.col("projected_attendance"), F.col("actual_attendance")
    rows = variance.where(F.col("revenue_variance").isNotNull() & aa.isNotNull() & (pa != 0))
    visits = scaled_by_ratio_round(F.col("projected_revenue"), aa.cast("bigint") - pa, pa, "decimal(20,2)")
    return (rows.withColumn("_visits", visits).groupBy("location_id", F.trunc("date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("days"), F.sum("revenue_variance").cast("decimal(21,2)").alias("revenue_variance"),
                 F.sum("_visits").cast("decimal(22,2)").alias("visits_effect"),
                 F.sum(F.col("revenue_variance") - F.col("_visits")).cast("decimal(22,2)").alias("spend_effect")))
