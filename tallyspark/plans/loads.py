"""Loads into the stored tables: full reload and delivery-window ingest.

Table rules (the stored tables' constraints):

* ``locations``: no NULL; ``name`` and ``city`` at most 100 code points.
* ``members``: one row per set of identical rows; no NULL; ``status`` at most
  20 code points (values otherwise untouched); ``location_id`` a kept location.
* fact tables: no NULL in ``date``, ``location_id``, revenue, attendance; a
  kept location; then one row per ``(date, location_id)``, the first delivery.

Every refused row is written to a quarantine folder with the first reason
that applies. Writes are staged: a step's rows are written once, then reused
by later steps and counts, so nothing is computed twice and no step reads a
table it is overwriting.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.ordering import as_timestamp
from tallyspark.operators.arrivals import keep_first
from tallyspark.operators.quality import conform_table, constraint_violations, quarantine_reasons
from tallyspark.plans import runs
from tallyspark.sources.feeds import Feeds
from tallyspark.sources.schemas import FACT_KEY, FACT_MEASURES, MAX_LENGTH
from tallyspark.sources.store import CORE_TABLES, TableStore, new_run_id

FACT_TABLES = ("daily_flash", "daily_actuals")
LATEST_SNAPSHOT = "latest_flash"
LATEST_SNAPSHOT_SCHEMA = ("location_id bigint, latest_date date, projected_revenue decimal(10,2), "
                          "projected_attendance int, as_of date")
QUARANTINE_FACTS = "quarantine/facts"


def _too_long(table: str, column: str) -> Column:
    return F.char_length(F.col(column)) > MAX_LENGTH[(table, column)]


def location_decisions(locations: DataFrame) -> DataFrame:
    """Raw locations with ``reason`` (NULL when kept)."""
    has_null = F.col("id").isNull() | F.col("name").isNull() | F.col("city").isNull()
    reason = (F.when(has_null, F.lit("null_value"))
              .when(_too_long("locations", "name") | _too_long("locations", "city"), F.lit("too_long")))
    return locations.withColumn("reason", reason)


def member_decisions(members: DataFrame, location_ids: DataFrame) -> DataFrame:
    """Raw members with ``reason`` (NULL when kept); identical copies after the first are refused.

    Identical rows are grouped and counted first (partial aggregation drops
    re-sent copies before the shuffle, however many there are); each set meets
    the kept locations once and is given back as often as it was delivered: the
    first row checked against the rules, the others as ``duplicate_copy``.
    """
    cols = ["id", "location_id", "join_date", "status"]
    sets = members.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    known = location_ids.select("location_id", F.lit(True).alias("_known"))
    has_null = F.col("id").isNull() | F.col("location_id").isNull() | F.col("join_date").isNull() \
        | F.col("status").isNull()
    reason = (F.when(F.col("_copy") > 1, F.lit("duplicate_copy"))
              .when(has_null, F.lit("null_value"))
              .when(_too_long("members", "status"), F.lit("too_long"))
              .when(F.col("_known").isNull(), F.lit("unknown_location")))
    return (sets.join(known, "location_id", "left")
            .select(*cols, "_known", F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("_copy"))
            .select(*cols, reason.alias("reason")))


def fact_decisions(feed: DataFrame, table_name: str, location_ids: DataFrame) -> DataFrame:
    """Raw fact rows in the common layout with ``reason`` (NULL when kept)."""
    return quarantine_reasons(feed, table_name, location_ids)


def _to_fact_layout(decided: DataFrame, table_name: str) -> DataFrame:
    rev, att = FACT_MEASURES[table_name]
    return decided.select("date", "location_id", F.col("revenue").alias(rev),
                          F.col("attendance").alias(att), "loaded_at")


def history_bulk_load(spark: SparkSession, raw_root: str, store_root: str,
                      fact_filter: Column | None = None) -> DataFrame:
    """Full reload of the four stored tables from the raw feeds.

    Replaces every stored table (no earlier rows survive), writes refused rows
    to ``quarantine/`` with their reason, and returns ``table_name, rows_read,
    rows_written``. The new versions are published together at the end, so
    readers see either the previous tables or all of the reloaded ones. ``fact_filter`` optionally limits which fact rows count as
    delivered (for example, rows loaded before a cutoff). A rerun writes
    identical tables.
    """
    raw = Feeds(spark, raw_root)
    store = TableStore(spark, store_root)
    run_id = new_run_id()
    counts = []

    def decide(name: str, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Write all decisions on a feed once, and read back the kept and the refused rows."""
        store.create(rows, f"decisions/{run_id}/{name}")
        decided = store.read(f"decisions/{run_id}/{name}", schema=None)
        counts.append(decided.agg(F.count(F.lit(1)).alias("rows_read"), F.count_if(F.col("reason").isNull()).alias("rows_written"))
                      .select(F.lit(name).alias("table_name"), "rows_read", "rows_written"))
        return decided.where(F.col("reason").isNull()), decided.where(F.col("reason").isNotNull())

    kept, refused = decide("locations", location_decisions(raw.locations))
    store.replace(kept.drop("reason"), "locations", publish=False)
    store.replace(refused, "quarantine/locations", publish=False)
    kept_ids = store.read("locations").select(F.col("id").alias("location_id")).distinct()

    kept, refused = decide("members", member_decisions(raw.members, kept_ids))
    store.replace(kept.drop("reason"), "members", publish=False)
    store.replace(refused, "quarantine/members", publish=False)

    refused_facts = []
    for table in FACT_TABLES:
        feed = raw.table(table)
        if fact_filter is not None:
            feed = feed.where(fact_filter)
        kept, refused = decide(table, fact_decisions(feed, table, kept_ids))
        store.replace(_to_fact_layout(kept, table), table, publish=False)
        refused_facts.append(refused)
    store.replace(refused_facts[0].unionByName(refused_facts[1]).withColumn("run_id", F.lit(run_id)),
                  QUARANTINE_FACTS, by_date=False, publish=False)
    # Snapshots and staged rows of earlier runs describe the replaced tables.
    store.replace(spark.createDataFrame([], LATEST_SNAPSHOT_SCHEMA), LATEST_SNAPSHOT, partition_by="as_of",
                  publish=False)
    runs.forget(store)
    # Readers switch to all reloaded tables at once.
    store.publish()
    return functools.reduce(DataFrame.unionByName, counts)


def full_refresh(spark: SparkSession, tables: dict[str, DataFrame], store_root: str) -> DataFrame:
    """Replace the four stored tables with the caller's rows; return ``table_name, row_count``.

    Rows are first conformed to the declared types (:func:`conform_table`)
    and the key rules are checked (:func:`constraint_violations`); any
    violation raises before anything is written. The four new versions are
    published together, so readers switch over at once.
    """
    conformed = {name: conform_table(tables[name], name) for name in CORE_TABLES}
    broken = [f"{name}: {n} rows" for name, df in conformed.items()
              for n in [df.where(F.size("violations") > 0).count()] if n]
    keys = constraint_violations(*(conformed[n].drop("violations") for n in CORE_TABLES))
    broken += [f"{r['table_name']} {r['constraint_name']}: {r['violations']}" for r in
               keys.where(F.col("violations") > 0).collect()]
    if broken:
        raise ValueError("rows break the table rules: " + "; ".join(broken))
    store = TableStore(spark, store_root)
    for name in CORE_TABLES:
        store.replace(conformed[name].drop("violations"), name, publish=False)
    store.replace(spark.createDataFrame([], LATEST_SNAPSHOT_SCHEMA), LATEST_SNAPSHOT, partition_by="as_of",
                  publish=False)
    runs.forget(store)
    store.publish()
    counts = None
    for name in CORE_TABLES:
        part = store.read(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        counts = part if counts is None else counts.unionByName(part)
    return counts


def quarantine_bad_rows(locations: DataFrame, flash: DataFrame, actuals: DataFrame) -> DataFrame:
    """Raw fact rows the bulk load refuses, each with the first reason that applies."""
    kept_ids = (location_decisions(locations).where(F.col("reason").isNull())
                .select(F.col("id").alias("location_id")).distinct())
    parts = [fact_decisions(flash, "daily_flash", kept_ids), fact_decisions(actuals, "daily_actuals", kept_ids)]
    return parts[0].unionByName(parts[1]).where(F.col("reason").isNotNull())


def _stored_keys(store: TableStore, table: str, dates: DataFrame) -> DataFrame:
    """Stored keys of ``table`` on the given dates (date-partition pruned)."""
    return store.read(table).select(*FACT_KEY).join(dates, "date", "left_semi")


def _stage_window(raw: Feeds, store: TableStore, in_window: Column, run_id: str) -> None:
    """Write the window's decisions to the folder of the run: NULL ``reason`` for the rows to append."""
    kept_ids = store.read("locations").select(F.col("id").alias("location_id")).distinct()
    for table in FACT_TABLES:
        decided = fact_decisions(raw.table(table).where(in_window), table, kept_ids)
        dates = raw.table(table).where(in_window).select("date").distinct()
        stored = _stored_keys(store, table, dates).withColumn("_stored", F.lit(True))
        reason = F.when(F.col("reason").isNull() & F.col("_stored"), F.lit("already_stored")).otherwise(F.col("reason"))
        store.create(decided.join(stored, list(FACT_KEY), "left").withColumn("reason", reason).drop("_stored"),
                     f"batches/{run_id}/{table}")


def daily_fact_ingest(spark: SparkSession, raw_root: str, store_root: str, window_start, window_end) -> DataFrame:
    """Land one delivery window of both feeds into the stored fact tables.

    Incoming rows are those loaded in ``[window_start, window_end)``. Rows
    with a NULL key or measure, or an unknown club, are quarantined; per key
    the first delivery is taken, and keys already stored are skipped (also
    quarantined, as ``already_stored``). All decisions are first written to a
    folder of the window's run. A rerun of the window, or a resume after a
    stop, goes on from there: it appends and quarantines nothing twice and
    returns the same rows, those that the window appended, in the common
    layout with ``table_name``.
    """
    store = TableStore(spark, store_root)
    window = f"{window_start} to {window_end}"
    run_id = runs.staged(store, [window]).get(window)
    resumed = run_id is not None
    if not resumed:
        run_id = new_run_id()
        in_window = (F.col("loaded_at") >= as_timestamp(window_start)) & (F.col("loaded_at") < as_timestamp(window_end))
        _stage_window(Feeds(spark, raw_root), store, in_window, run_id)
        runs.record(store, [window], run_id)
    staged = {table: store.read(f"batches/{run_id}/{table}", schema=None) for table in FACT_TABLES}
    for table, rows in staged.items():
        runs.append_missing(store, _to_fact_layout(rows.where(F.col("reason").isNull()), table), table, resumed)
    both = functools.reduce(DataFrame.unionByName, staged.values())
    if not resumed or store.read(QUARANTINE_FACTS, schema=None).where(F.col("run_id") == run_id).isEmpty():
        store.append(both.where(F.col("reason").isNotNull()).withColumn("run_id", F.lit(run_id)), QUARANTINE_FACTS, by_date=False)
    return both.where(F.col("reason").isNull()).select(
        "table_name", "date", "location_id", "revenue", "attendance", "loaded_at")


def kept_fact_rows(decided: DataFrame) -> DataFrame:
    """The accepted rows of :func:`fact_decisions` output."""
    return decided.where(F.col("reason").isNull())


def first_valid_arrivals(feed: DataFrame, table_name: str, location_ids: DataFrame) -> DataFrame:
    """Rows of one feed that pass the table rules, first delivery per key, in the feed's layout."""
    rev, att = FACT_MEASURES[table_name]
    valid = (feed.join(location_ids, "location_id", "left_semi")
             .where(F.col("date").isNotNull() & F.col(rev).isNotNull() & F.col(att).isNotNull()))
    return keep_first(valid, rev, att)
