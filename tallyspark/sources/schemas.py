"""Declared schemas of the raw feeds and of the stored tables.

Every feed is read with one of these schemas, never by inference, so a file
that arrives with a changed type fails loudly instead of shifting results.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)

LOCATIONS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("city", T.StringType()),
])

MEMBERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("location_id", T.LongType()),
    T.StructField("join_date", T.DateType()),
    T.StructField("status", T.StringType()),
])

DAILY_FLASH = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("location_id", T.LongType()),
    T.StructField("projected_revenue", MONEY),
    T.StructField("projected_attendance", T.IntegerType()),
    T.StructField("loaded_at", T.TimestampType()),
])

DAILY_ACTUALS = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("location_id", T.LongType()),
    T.StructField("actual_revenue", MONEY),
    T.StructField("actual_attendance", T.IntegerType()),
    T.StructField("loaded_at", T.TimestampType()),
])

PLAN_DRIVERS = T.StructType([
    T.StructField("location_id", T.LongType()),
    T.StructField("base_revenue", MONEY),
    T.StructField("base_attendance", T.IntegerType()),
    T.StructField("drift", T.DoubleType()),
    T.StructField("revenue_factor", T.DoubleType()),
    T.StructField("attendance_factor", T.DoubleType()),
])

SCENARIOS = T.StructType([
    T.StructField("scenario_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("revenue_deviation", T.DoubleType()),
    T.StructField("attendance_deviation", T.DoubleType()),
])

FEEDS = {
    "locations": LOCATIONS,
    "members": MEMBERS,
    "daily_flash": DAILY_FLASH,
    "daily_actuals": DAILY_ACTUALS,
    "plan_drivers": PLAN_DRIVERS,
    "scenarios": SCENARIOS,
}

# Column roles of the two fact feeds: the same operators serve both.
FACT_MEASURES = {
    "daily_flash": ("projected_revenue", "projected_attendance"),
    "daily_actuals": ("actual_revenue", "actual_attendance"),
}

FACT_KEY = ("date", "location_id")

# Maximum text lengths of the stored tables, in Unicode code points.
MAX_LENGTH = {
    ("locations", "name"): 100,
    ("locations", "city"): 100,
    ("members", "status"): 20,
}

# Member status values the application knows about.
KNOWN_STATUSES = ("active", "cancelled", "frozen")
DEFAULT_STATUS = "active"
