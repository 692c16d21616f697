"""Membership reports.

``members`` is the largest table and one club can hold a large share of it,
so every report here aggregates before it joins: distinct members are counted
by grouping on ``(location_id, id)`` (hash-partitioned on the member number,
so a big club is spread over many tasks), and only one row per club or per
club-day ever meets ``locations`` or the fact rows.

Re-sent member rows are exact copies (same ``id``, same values), so a member
number belongs to one club and one join date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.exact import rounded_quotient, cents
from tallyspark.functions.ordering import as_date
from tallyspark.sources.schemas import KNOWN_STATUSES

ACTIVE = "active"


def members_by_status(members: DataFrame) -> DataFrame:
    """Distinct member numbers per home club and status exactly as delivered."""
    return members.groupBy("location_id", "status").agg(F.count_distinct("id").alias("members"))


def _active_by_club(members: DataFrame, as_of) -> DataFrame:
    active = members.where((F.col("status") == ACTIVE) & (F.col("join_date") <= as_date(as_of)))
    return active.groupBy("location_id").agg(F.count_distinct("id").alias("active_members"))


def active_members_per_location(members: DataFrame, locations: DataFrame, as_of) -> DataFrame:
    """Per known club: distinct members with status exactly 'active' joined on or before ``as_of``."""
    clubs = locations.select(F.col("id").alias("location_id"), F.col("name").alias("location_name"))
    return (clubs.join(_active_by_club(members, as_of), "location_id", "left")
            .select("location_id", "location_name",
                    F.coalesce("active_members", F.lit(0)).alias("active_members")))


def member_join_cohorts(members: DataFrame) -> DataFrame:
    """Joins per club and calendar month, with the running total of joins.

    The running total is a window per club over its months; a club has one
    row per month, so the window partition is bounded by the calendar.
    """
    month = F.trunc("join_date", "month")
    per_month = (members.where(F.col("join_date").isNotNull())
                 .groupBy("location_id", month.alias("month"))
                 .agg(F.count_distinct("id").alias("joined")))
    running = Window.partitionBy("location_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return per_month.withColumn("cumulative_joined", F.sum("joined").over(running))


def attendance_per_active_member(variance: DataFrame, members: DataFrame) -> DataFrame:
    """Visits per active member for each reconciled club-day.

    Active members as of each row's date come from an as-of lookup: per club,
    daily counts of new active members are turned into a running total, and
    each reconciled row takes the last total on or before its date. Both go
    through one window per club ordered by date (bounded by the calendar:
    one row per club-day on each side).
    """
    joins = (members.where((F.col("status") == ACTIVE) & F.col("join_date").isNotNull())
             .groupBy("location_id", F.col("join_date").alias("date"))
             .agg(F.count_distinct("id").alias("joined")))
    events = joins.select("location_id", "date", F.lit(0).alias("_side"), "joined",
                          F.lit(None).cast("int").alias("actual_attendance"))
    rows = variance.select("location_id", "date", F.lit(1).alias("_side"),
                           F.lit(None).cast("bigint").alias("joined"), "actual_attendance")
    w = (Window.partitionBy("location_id").orderBy("date", "_side")
         .rowsBetween(Window.unboundedPreceding, 0))
    timeline = events.unionByName(rows).withColumn("active_members",
                                                   F.coalesce(F.sum("joined").over(w), F.lit(0)))
    att = F.col("actual_attendance")
    per_member = F.when(F.col("active_members") > 0, att.cast("double") / F.col("active_members"))
    return (timeline.where(F.col("_side") == 1)
            .select("date", "location_id", "actual_attendance",
                    F.col("active_members").cast("bigint").alias("active_members"),
                    per_member.alias("visits_per_member")))


def revenue_per_member(variance: DataFrame, members: DataFrame, as_of) -> DataFrame:
    """Per club with reconciled rows: total actual revenue over active members, 2 places."""
    totals = variance.groupBy("location_id").agg(
        F.coalesce(F.sum("actual_revenue"), F.lit(0)).cast("decimal(20,2)").alias("total_actual_revenue"))
    active = F.coalesce(F.col("active_members"), F.lit(0))
    return (totals.join(_active_by_club(members, as_of), "location_id", "left")
            .select("location_id", "total_actual_revenue", active.alias("active_members"),
                    rounded_quotient(cents(F.col("total_actual_revenue")), active * F.lit(100), 2,
                                     "decimal(20,2)").alias("revenue_per_member")))


def member_duplicates(members: DataFrame) -> DataFrame:
    """Member numbers delivered in two or more rows, with the row count."""
    return (members.groupBy("id").agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") >= 2))


def location_name_collisions(locations: DataFrame) -> DataFrame:
    """Non-NULL names held by two or more club codes."""
    return (locations.where(F.col("name").isNotNull())
            .groupBy(F.col("name").alias("location_name"))
            .agg(F.count_distinct("id").alias("clubs"), F.min("id").alias("min_id"), F.max("id").alias("max_id"))
            .where(F.col("clubs") >= 2))


def status_off_vocabulary(members: DataFrame) -> DataFrame:
    """Status values outside the known three (and NULL), with row and member counts."""
    off = members.where(F.col("status").isNull() | ~F.col("status").isin(*KNOWN_STATUSES))
    return off.groupBy("status").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("members"))


def members_per_city(members: DataFrame, locations: DataFrame) -> DataFrame:
    """Per city of known clubs: clubs with members, distinct members, distinct active members."""
    per_club = (members.groupBy("location_id", "id")
                .agg(F.bool_or(F.col("status") == ACTIVE).alias("is_active"))
                .groupBy("location_id")
                .agg(F.count(F.lit(1)).alias("members"), F.count_if("is_active").alias("active_members")))
    clubs = locations.select(F.col("id").alias("location_id"), "city")
    return (per_club.join(clubs, "location_id", "inner")
            .groupBy("city")
            .agg(F.count(F.lit(1)).alias("clubs"), F.sum("members").alias("members"),
                 F.sum("active_members").alias("active_members")))


def distinct_members_approx(members: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per home club: exact row count and a HyperLogLog++ estimate of distinct member numbers."""
    return members.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("id", rsd=relative_error).cast("double").alias("approx_members"))


# White space as Unicode defines it, at either end.
_OUTER_SPACE = r"(?U)^\s+|\s+\z"


def member_cleanup(members: DataFrame, locations: DataFrame) -> DataFrame:
    """One row per member with its status repaired, and the first reason why it can't be used.

    Only outer white space and the case of A-Z are repaired; anything else that is no known status becomes
    NULL. Re-sent copies collapse before they are shuffled.
    """
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    plain = F.translate(F.regexp_replace("status", _OUTER_SPACE, ""), upper, upper.lower())
    once = members.groupBy("id").agg(F.min(F.struct("location_id", "join_date", "status")).alias("row")).select("id", "row.*")
    repaired = once.withColumn("delivered", F.col("status")).withColumn("status", F.when(plain.isin(*KNOWN_STATUSES), plain))
    clubs = locations.select(F.col("id").alias("location_id"), F.lit(True).alias("known")).distinct()
    issue = (F.when(F.col("known").isNull(), "unknown_location").when(F.col("join_date").isNull(), "no_join_date")
             .when(F.col("status").isNull(), "unclear_status"))
    return repaired.join(clubs, "location_id", "left").select(
        "id", "location_id", "join_date", "status",
        F.coalesce(F.col("status") != F.col("delivered"), F.lit(False)).alias("repaired"), issue.alias("issue"))
