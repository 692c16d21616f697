"""What lies behind the variance: days that all clubs share, lasting shifts, systematic misses.

The inputs are ``daily_variance`` rows. A club has at most one row per day there, so
what is gathered per club is bounded by the calendar.
"""

from __future__ import annotations

from bisect import insort
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.exact import pct_change
from tallyspark.functions.ordering import as_decimal
from tallyspark.operators.variance import DEFAULT_THRESHOLD

CLUBS_AT_ONCE = 256


def _normal_equations(panel: DataFrame, days: list) -> tuple[np.ndarray, np.ndarray]:
    """The least-squares equations for one number per date, with the clubs' numbers eliminated.

    ``panel`` has one row per club: ``days`` (positions in ``days``) and ``values``. Each task sums
    the equations of its clubs, and Spark sums the tasks: what arrives here is as large as the calendar squared.
    """
    n = len(days)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrix, right = np.zeros((n, n)), np.zeros(n)
        for batch in batches:
            for at in range(0, batch.num_rows, CLUBS_AT_ONCE):
                some = batch.slice(at, CLUBS_AT_ONCE)
                counts = some.column(0).value_lengths().to_numpy()
                clubs, days_of = np.repeat(np.arange(len(counts)), counts), some.column(0).flatten().to_numpy()
                present, values = np.zeros((len(counts), n)), np.zeros((len(counts), n))
                present[clubs, days_of], values[clubs, days_of] = 1, some.column(1).flatten().to_numpy()
                matrix += np.diag(present.sum(axis=0)) - present.T @ (present / counts[:, None])
                right += (values - present * (values.sum(axis=1) / counts)[:, None]).sum(axis=0)
        i, j = np.nonzero(matrix)
        yield pa.RecordBatch.from_arrays([pa.array(np.r_[i, np.arange(n)]), pa.array(np.r_[j, np.full(n, -1)]), pa.array(np.r_[matrix[i, j], right])], ["i", "j", "value"])

    summed = panel.mapInArrow(run, "i bigint, j bigint, value double").groupBy("i", "j").agg(F.sum("value").alias("value")).toArrow()
    i, j, value = (column.to_numpy() for column in summed.columns)
    matrix, right = np.zeros((n, n)), np.zeros(n)
    right[i[j < 0]] = value[j < 0]
    matrix[i[j >= 0], j[j >= 0]] = value[j >= 0]
    return matrix, right


def own_variance(variance: DataFrame, threshold=DEFAULT_THRESHOLD) -> DataFrame:
    """Each club-day's variance without what all clubs shared on that date.

    One number per club and one per date are fitted to all percentages at once by least
    squares. ``expected_pct`` is their sum, ``own_pct`` the rest; own percentages average zero over
    each club and over each date. Clubs come and go, so plain averages per date would not do: a date with
    many strong clubs would look like a good day.
    """
    spark = variance.sparkSession
    rows = variance.where("revenue_variance_pct is not null").select("date", "location_id", "revenue_variance_pct").checkpoint()
    days = [row[0] for row in rows.select("date").distinct().orderBy("date").collect()]
    if not days:
        return _own(rows.withColumn("of_date", F.lit(0.0)), threshold)
    calendar = spark.createDataFrame(list(zip(days, range(len(days)))), "date date, day int")
    panel = rows.join(F.broadcast(calendar), "date").groupBy("location_id").agg(
        F.collect_list(F.struct("day", F.col("revenue_variance_pct").cast("double").alias("value"))).alias("rows"))
    matrix, right = _normal_equations(panel.select("rows.day", "rows.value"), days)
    # The shortest solution: numbers that could move from all dates to all clubs stay small.
    numbers = np.linalg.lstsq(matrix, right, rcond=1e-10)[0]
    of_dates = spark.createDataFrame([(day, float(x)) for day, x in zip(days, numbers)], "date date, of_date double")
    return _own(rows.join(F.broadcast(of_dates), "date"), threshold)


def _own(rows: DataFrame, threshold) -> DataFrame:
    pct = F.col("revenue_variance_pct").cast("double")
    of_club = F.avg(pct - F.col("of_date")).over(Window.partitionBy("location_id"))
    found = rows.withColumn("expected_pct", F.col("of_date") + of_club).withColumn("own_pct", pct - F.col("expected_pct"))
    kind = F.when(F.col("own_pct") >= float(threshold), "over_projection").when(F.col("own_pct") <= -float(threshold), "under_projection")
    return found.select("date", "location_id", "revenue_variance_pct", "expected_pct", "own_pct", kind.alias("own_anomaly_type"))


def best_segments(values: list[int], min_days: int, penalty: int) -> list[int]:
    """Where to cut ``values`` so that distances to the segments' medians plus ``penalty`` per segment are least.

    Returns the start of each segment. Of equal totals, fewer segments win, then the earlier start at
    the first difference. A start is given up once another one behind it is better for whatever follows.
    """
    n = len(values)
    if n < min_days:
        return [0]
    best: list[tuple | None] = [None] * (n + 1)  # total, number of segments, starts
    best[0] = (0, 0, ())
    for start in range(n - min_days + 1):
        if best[start] is None:
            continue
        total, count, starts = best[start]
        seen: list[int] = []
        distance, last = 0, n
        for end in range(start + 1, n + 1):
            value, half = values[end - 1], len(seen) // 2
            if seen:  # the new value adds its distance to the median, or to the middle two
                low, high = (seen[half], seen[half]) if len(seen) % 2 else (seen[half - 1], seen[half])
                distance += max(low - value, value - high, 0)
            insort(seen, value)
            if end - start < min_days:
                continue
            found = (total + distance + penalty, count + 1, (*starts, start))
            if best[end] is None or found < best[end]:
                best[end] = found
            elif total + distance > best[end][0]:
                last = min(last, end + min_days - 1)
            if end >= last:
                break
    return list(best[n][2])


def variance_shifts(variance: DataFrame, min_days: int = 14, penalty=40) -> DataFrame:
    """Each club's days cut into segments between which its variance moved to a new level.

    ``penalty`` is in percentage points and has two decimals at most. A club's history is one group, one row per day.
    """
    per_segment = int(Decimal(str(penalty)) * 100)
    if per_segment != Decimal(str(penalty)) * 100:
        raise ValueError("penalty has more than two decimals")

    def run(club: pa.Table) -> pa.Table:
        rows = sorted(zip(club["date"].to_pylist(), club["hundredths"].to_pylist()))
        values = [value for _, value in rows]
        starts = best_segments(values, min_days, per_segment)
        found = []
        for segment, (start, end) in enumerate(zip(starts, [*starts[1:], len(rows)]), 1):
            ordered = sorted(values[start:end])
            twice = ordered[(end - start) // 2] + ordered[(end - start - 1) // 2]
            found.append((club["location_id"][0].as_py(), segment, rows[start][0], rows[end - 1][0], end - start, twice))
        return pa.Table.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*found), (pa.int64(), pa.int32(), pa.date32(), pa.date32(), pa.int64(), pa.int64()))],
                                    ["location_id", "segment", "first_date", "last_date", "days", "twice_median"])

    rows = variance.where("revenue_variance_pct is not null").select("location_id", "date", (F.col("revenue_variance_pct") * 100).cast("bigint").alias("hundredths"))
    found = rows.groupBy("location_id").applyInArrow(run, "location_id bigint, segment int, first_date date, last_date date, days bigint, twice_median bigint")
    before = F.lag("twice_median").over(Window.partitionBy("location_id").orderBy("segment"))

    def points(twice: Column, kind: str) -> Column:
        return (twice.cast("decimal(19,0)") * F.lit(Decimal("0.005"))).cast(kind)

    return found.select("location_id", "segment", "first_date", "last_date", "days", points(F.col("twice_median"), "decimal(19,3)").alias("median_pct"),
                        points(F.col("twice_median") - before, "decimal(20,3)").alias("shift_pct"))


GROUP = ["city", "location_id", "weekday"]


def systematic_misses(variance: DataFrame, threshold=5, min_days: int = 10) -> DataFrame:
    """The broadest groups of club-days whose total revenue misses the projections by ``threshold`` percent or more.

    ``variance`` needs the column ``city``. Groups are all rows, or those of a city, a club, a weekday, or a weekday at
    either. Days are summed per club and weekday first; everything after that handles a few rows per club.
    """
    base = (variance.where("projected_revenue is not null and actual_revenue is not null")
            .groupBy("city", "location_id", (F.weekday("date") + 1).alias("weekday"))
            .agg(F.count(F.lit(1)).alias("days"), F.sum("projected_revenue").alias("projected"), F.sum("actual_revenue").alias("actual")))
    # level: 0 all, 1 city, 2 club. NULL cities form no group, but their clubs do.
    levels = F.explode(F.array(*(F.struct(F.lit(level).alias("level"), F.lit(daily).alias("daily")) for level in (0, 1, 2) for daily in (False, True))))
    placed = base.select("*", levels.alias("at")).select("*", "at.*").where("level <> 1 or city is not null").select(
        "level", F.when(F.col("level") > 0, F.col("city")).alias("city"), F.when(F.col("level") == 2, F.col("location_id")).alias("location_id"),
        F.when(F.col("daily"), F.col("weekday")).alias("weekday"), "days", "projected", "actual")
    totals = placed.groupBy("level", *GROUP).agg(
        F.sum("days").alias("days"), F.sum("projected").cast("decimal(20,2)").alias("total_projected_revenue"), F.sum("actual").cast("decimal(20,2)").alias("total_actual_revenue"))
    pct = F.when(F.col("total_projected_revenue") > 0, pct_change(F.col("total_actual_revenue"), F.col("total_projected_revenue")))
    found = totals.withColumn("variance_pct", pct).where((F.abs("variance_pct") >= as_decimal(threshold)) & (F.col("days") >= min_days)).withColumn("over", F.col("variance_pct") > 0)

    # Each group looks for broader ones: levels up to its own, with its weekday or without.
    broader = F.explode(F.array(*(F.struct(F.lit(level).alias("level"), F.lit(daily).alias("daily")) for level in (0, 1, 2) for daily in (False, True))))
    asked = found.select("level", *GROUP, "over", broader.alias("at")).where(
        "at.level <= level and (at.level < level or (weekday is not null and not at.daily)) and (not at.daily or weekday is not null) and (at.level <> 1 or city is not null)")
    asked = asked.select("over", F.struct("level", *GROUP).alias("own"), F.struct(
        F.col("at.level").alias("level"), F.when(F.col("at.level") > 0, F.col("city")).alias("city"), F.when(F.col("at.level") == 2, F.col("location_id")).alias("location_id"),
        F.when(F.col("at.daily"), F.col("weekday")).alias("weekday")).alias("wanted"))
    groups = found.select(F.struct("level", *GROUP).alias("wanted"), "over")
    covered = asked.join(groups, ["wanted", "over"], "left_semi").select("own").distinct()
    return found.withColumn("own", F.struct("level", *GROUP)).join(covered, "own", "left_anti").select(
        "city", "location_id", "weekday", "days", "total_projected_revenue", "total_actual_revenue", "variance_pct")
