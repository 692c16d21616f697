"""First-arrival semantics of the fact feeds.

Both feeds are delivered as they come: re-sends, restatements and late rows
included. The stored view of a feed keeps, per ``(date, location_id)``, the
first delivered row (earliest ``loaded_at``; ties go to the smaller revenue,
then the smaller attendance, NULLs last). Later deliveries never replace it.

The keep-first step is a ``row_number`` window over the key. Spark plans it as
a partial ``WindowGroupLimit`` before the shuffle (re-sends are dropped map
side), one hash exchange on the key, and a final limit. The output stays
hash-partitioned on ``(date, location_id)``, so a later join of the two feeds
on that key needs no further exchange. A key holds only its own deliveries, so
no partition can grow with the data beyond the number of re-sends of one key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.ordering import arrival_order
from tallyspark.sources.schemas import FACT_KEY, FACT_MEASURES

_RANK = "_arrival_rank"


def keep_first(feed: DataFrame, revenue: str, attendance: str,
               keys: tuple[str, ...] = FACT_KEY, ts: str = "loaded_at") -> DataFrame:
    """One row per key: the first delivery, by :func:`arrival_order`."""
    w = Window.partitionBy(*keys).orderBy(*arrival_order(revenue, attendance, ts))
    return feed.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def kept_flash(flash: DataFrame) -> DataFrame:
    """The stored view of the projection feed."""
    return keep_first(flash, *FACT_MEASURES["daily_flash"])


def kept_actuals(actuals: DataFrame) -> DataFrame:
    """The stored view of the actuals feed."""
    return keep_first(actuals, *FACT_MEASURES["daily_actuals"])


def first_arrival_facts(actuals: DataFrame) -> DataFrame:
    """Kept actuals with the number of deliveries of each key, copies included.

    The delivery count is a grouped count (pre-aggregated map side, so a key
    re-sent many times never lands whole in one task); both sides come out
    hash-partitioned on the key, so the join needs no further exchange.
    """
    rev, att = FACT_MEASURES["daily_actuals"]
    deliveries = actuals.groupBy(*FACT_KEY).agg(F.count(F.lit(1)).alias("deliveries"))
    return (kept_actuals(actuals).join(deliveries, list(FACT_KEY))
            .select("date", "location_id", rev, att, "loaded_at", "deliveries"))


def _fact_rows(feed: DataFrame, table_name: str) -> DataFrame:
    """A feed in the common layout ``date, location_id, revenue, attendance, loaded_at``."""
    rev, att = FACT_MEASURES[table_name]
    return feed.select("date", "location_id", F.col(rev).alias("revenue"),
                       F.col(att).alias("attendance"), "loaded_at")


def unified_facts(flash: DataFrame, actuals: DataFrame) -> DataFrame:
    """Both feeds in one layout, tagged with ``table_name``."""
    return (_fact_rows(flash, "daily_flash").withColumn("table_name", F.lit("daily_flash"))
            .unionByName(_fact_rows(actuals, "daily_actuals")
                         .withColumn("table_name", F.lit("daily_actuals"))))


def restated_facts(flash: DataFrame, actuals: DataFrame) -> DataFrame:
    """Keys delivered with two or more distinct (revenue, attendance) pairs.

    Two grouped aggregations: per version (partially aggregated map side, so
    re-sent copies collapse before the shuffle), then per key over the few
    versions of each key.
    """
    key = ["table_name", *FACT_KEY]
    rows = unified_facts(flash, actuals)
    first = F.struct(F.col("first_at"), F.col("revenue").isNull(), F.col("revenue"),
                     F.col("attendance").isNull(), F.col("attendance"))
    last = F.struct((-F.unix_micros("last_at")).alias("t"), F.col("revenue").isNull(),
                    F.col("revenue"), F.col("attendance").isNull(), F.col("attendance"))
    versions = (rows.groupBy(*key, "revenue", "attendance")
                .agg(F.min("loaded_at").alias("first_at"), F.max("loaded_at").alias("last_at"))
                .select(*key, first.alias("first"), last.alias("last")))
    per_key = (versions.groupBy(*key)
               .agg(F.count(F.lit(1)).alias("versions"),
                    F.min("first").alias("first"), F.min("last").alias("last")))
    return (per_key.where(F.col("versions") >= 2)
            .select("table_name", "date", "location_id", "versions",
                    F.col("first.revenue").alias("first_revenue"),
                    F.col("last.revenue").alias("last_revenue"),
                    F.col("first.attendance").alias("first_attendance"),
                    F.col("last.attendance").alias("last_attendance")))


def fact_duplication_summary(flash: DataFrame, actuals: DataFrame) -> DataFrame:
    """Per feed: rows, distinct keys, exact copies, repeated keys and restated keys.

    Whole-row, version and key groupings each pre-aggregate map side, so a
    key re-sent many times collapses before it is shuffled; the final
    per-feed totals are a two-row aggregate.
    """
    key = ["table_name", *FACT_KEY]
    rows = unified_facts(flash, actuals)
    whole = rows.groupBy(*key, "revenue", "attendance", "loaded_at").agg(F.count(F.lit(1)).alias("n"))
    versions = (whole.groupBy(*key, "revenue", "attendance")
                .agg(F.sum("n").alias("n"), F.sum(F.col("n") - 1).alias("copies")))
    per_key = (versions.groupBy(*key)
               .agg(F.sum("n").alias("n"), F.sum("copies").alias("copies"),
                    F.count(F.lit(1)).alias("versions")))
    return (per_key.groupBy("table_name")
            .agg(F.sum("n").alias("rows"),
                 F.count(F.lit(1)).alias("distinct_keys"),
                 F.sum("copies").alias("exact_copies"),
                 F.count_if(F.col("n") >= 2).alias("repeated_keys"),
                 F.count_if(F.col("versions") >= 2).alias("restated_keys"))
            .select("table_name", "rows", "distinct_keys", "exact_copies",
                    "repeated_keys", "restated_keys"))
