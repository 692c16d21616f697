"""Data-quality checks: day validation, column rules, keys and feed health.

Checks that compare a fact feed with ``locations`` aggregate the fact side
per ``location_id`` first (map-side partial aggregation), so a club that holds
a large share of the rows never becomes one hot join partition: only one row
per club reaches the join.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.ordering import MICROS_PER_HOUR, as_date, utc_day, utc_midnight_micros
from tallyspark.functions.text import iso_day
from tallyspark.operators.arrivals import keep_first, kept_actuals, kept_flash, unified_facts
from tallyspark.sources.schemas import DEFAULT_STATUS, FACT_KEY, FACT_MEASURES, MAX_LENGTH

VALIDATION_COLUMNS = ["date", "location_count", "flash_count", "actuals_count", "invalid_count", "status"]


class DayValidationError(ValueError):
    """A validated business day is incomplete or holds invalid revenue."""

    def __init__(self, message: str, failed: list):
        super().__init__(message)
        self.failed = failed


def date_frame(spark: SparkSession, dates=None, start=None, end=None) -> DataFrame:
    """A one-column ``date`` frame from a list of dates or an inclusive range."""
    if dates is not None:
        values = [(d if isinstance(d, date) else date.fromisoformat(str(d)),) for d in dates]
        return spark.createDataFrame(values, "date date")
    return spark.range(1).select(F.explode(F.sequence(as_date(start), as_date(end))).alias("date"))


def date_range(start: str, end: str) -> list[date]:
    s, e = date.fromisoformat(start), date.fromisoformat(end)
    return [s + timedelta(days=i) for i in range((e - s).days + 1)]


def invalid_revenue(revenue: Column) -> Column:
    """The revenue check of the daily validation: NULL or negative fails, zero passes."""
    return revenue.isNull() | (revenue < 0)


def invalid_actuals(actuals: DataFrame, run_date=None) -> DataFrame:
    """Kept actual rows (of one date, or all) whose revenue is NULL or negative."""
    kept = kept_actuals(actuals)
    if run_date is not None:
        kept = kept.where(F.col("date") == as_date(run_date))
    return kept.where(invalid_revenue(F.col("actual_revenue")))


def validate_days(flash: DataFrame, actuals: DataFrame, locations: DataFrame,
                  dates: DataFrame) -> DataFrame:
    """Per listed date: location, projection and actual counts, invalid revenues, status.

    Counts compare numbers of clubs, not key sets. The status is
    ``row_count_mismatch`` when either feed's count differs from the number of
    locations, else ``invalid_revenue`` when a kept actual fails the revenue
    check, else ``ok``. Every listed date gets a row, with or without data.
    """
    wanted = dates.select("date").distinct()
    flash_days = (flash.join(wanted, "date", "left_semi").select("date", "location_id").distinct()
                  .groupBy("date").agg(F.count(F.lit(1)).alias("flash_count")))
    kept = kept_actuals(actuals.join(wanted, "date", "left_semi"))
    actual_days = (kept.groupBy("date")
                   .agg(F.count(F.lit(1)).alias("actuals_count"),
                        F.count_if(invalid_revenue(F.col("actual_revenue"))).alias("invalid_count")))
    location_count = locations.select(F.count(F.lit(1))).scalar()
    out = (wanted.join(flash_days, "date", "left").join(actual_days, "date", "left")
           .select("date", location_count.alias("location_count"),
                   F.coalesce("flash_count", F.lit(0)).alias("flash_count"),
                   F.coalesce("actuals_count", F.lit(0)).alias("actuals_count"),
                   F.coalesce("invalid_count", F.lit(0)).alias("invalid_count")))
    status = (F.when((F.col("flash_count") != F.col("location_count"))
                     | (F.col("actuals_count") != F.col("location_count")), F.lit("row_count_mismatch"))
              .when(F.col("invalid_count") > 0, F.lit("invalid_revenue"))
              .otherwise(F.lit("ok")))
    return out.withColumn("status", status).orderBy("date")


def validation_messages(validation: DataFrame) -> DataFrame:
    """The report line the daily job prints for each validated date."""
    d = iso_day(F.col("date"))

    def n(c):
        return F.col(c).cast("string")

    message = (F.when(F.col("status") == "row_count_mismatch",
                      F.concat(F.lit("Row count mismatch for "), d, F.lit(": expected "), n("location_count"),
                               F.lit(" locations, got "), n("flash_count"), F.lit(" flash rows and "),
                               n("actuals_count"), F.lit(" actuals rows.")))
               .when(F.col("status") == "invalid_revenue",
                     F.concat(F.lit("Found "), n("invalid_count"),
                              F.lit(" invalid (null/negative) actual_revenue rows for "), d, F.lit(".")))
               .otherwise(F.concat(F.lit("Validation passed for "), d, F.lit(": "), n("flash_count"),
                                   F.lit(" flash rows, "), n("actuals_count"),
                                   F.lit(" actuals rows, all valid."))))
    return validation.select("date", "status", message.alias("message"))


def require_valid(validation: DataFrame) -> None:
    """Gate: raise :class:`DayValidationError` naming every date whose status is not ok.

    Only failing rows reach the driver, at most one per validated date.
    """
    failed = validation.where(F.col("status") != "ok").orderBy("date").collect()
    if failed:
        names = ", ".join(f"{r['date'].isoformat()} ({r['status']})" for r in failed)
        raise DayValidationError(f"validation failed for {names}", failed)


# Column rules of the four core tables: every column must be non-NULL.
CORE_COLUMNS = {
    "locations": ("id", "name", "city"),
    "members": ("id", "location_id", "join_date", "status"),
    "daily_flash": ("date", "location_id", "projected_revenue", "projected_attendance"),
    "daily_actuals": ("date", "location_id", "actual_revenue", "actual_attendance"),
}


def with_status_default(members: DataFrame) -> DataFrame:
    """Members with ``status`` filled with the default only when the column is absent."""
    if "status" in members.columns:
        return members
    return members.withColumn("status", F.lit(DEFAULT_STATUS))


def conform_schema(tables: dict[str, DataFrame]) -> DataFrame:
    """Counts of NULL and over-long values per table and column (only counts > 0).

    Each table is scanned once by a single global aggregate; the per-column
    counts are then unpivoted into rows.
    """
    parts = []
    for table, columns in CORE_COLUMNS.items():
        df = tables[table]
        if table == "members":
            df = with_status_default(df)
        checks = []
        for c in columns:
            checks.append((c, "null", F.count_if(F.col(c).isNull())))
            limit = MAX_LENGTH.get((table, c))
            if limit is not None:
                checks.append((c, "too_long", F.count_if(F.char_length(F.col(c)) > limit)))
        wide = df.agg(*[agg.alias(f"{c}__{v}") for c, v, agg in checks])
        stacked = wide.select(F.explode(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                     F.lit(v).alias("violation"), F.col(f"{c}__{v}").alias("row_count"))
            for c, v, _ in checks])).alias("r")).select("r.*")
        parts.append(stacked)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("row_count") > 0)


def _orphans_per_code(child: DataFrame, location_ids: DataFrame, date_col: str | None) -> DataFrame:
    """Per unknown club code of ``child``: row count and date range (pre-aggregated)."""
    aggs = [F.count(F.lit(1)).alias("row_count")]
    if date_col:
        aggs += [F.min(date_col).alias("first_date"), F.max(date_col).alias("last_date")]
    per_code = child.where(F.col("location_id").isNotNull()).groupBy("location_id").agg(*aggs)
    return per_code.join(location_ids, "location_id", "left_anti")


def constraint_violations(locations: DataFrame, members: DataFrame,
                          flash: DataFrame, actuals: DataFrame) -> DataFrame:
    """Primary-key, unique-key and foreign-key violation counts: exactly seven rows."""
    ids = locations.select(F.col("id").alias("location_id")).where(F.col("location_id").isNotNull()).distinct()

    def per_key(df: DataFrame, keys: list[str]) -> DataFrame:
        # Both checks of a table start from this grouping, whose shuffle Spark runs once.
        return df.groupBy(*dict.fromkeys([*keys, "location_id"])).agg(F.count(F.lit(1)).alias("row_count"))

    def beyond_first(rows: DataFrame, keys: list[str]) -> DataFrame:
        # rows beyond the first per key value, plus rows with a NULL key
        return rows.agg((F.coalesce(F.sum("row_count"), F.lit(0)) - F.count_distinct(*keys)).alias("violations"))

    def orphans(rows: DataFrame) -> DataFrame:
        # A filter or an anti-join would be moved below the shared grouping, which would then run twice.
        per_code = rows.groupBy("location_id").agg(F.sum("row_count").alias("row_count"))
        marked = per_code.join(ids.withColumn("known", F.lit(True)), "location_id", "left")
        orphan = F.when(F.col("location_id").isNotNull() & F.col("known").isNull(), F.col("row_count"))
        return marked.agg(F.coalesce(F.sum(orphan), F.lit(0)).alias("violations"))

    location_rows = locations.groupBy("id").agg(F.count(F.lit(1)).alias("row_count"))
    parts = [("locations", "primary_key", beyond_first(location_rows, ["id"]))]
    for table, df, keys, constraint in (("members", members, ["id"], "primary_key"), ("daily_flash", flash, list(FACT_KEY), "unique"),
                                        ("daily_actuals", actuals, list(FACT_KEY), "unique")):
        rows = per_key(df, keys)
        parts += [(table, constraint, beyond_first(rows, keys)), (table, "foreign_key", orphans(rows))]
    out = None
    for table, constraint, df in parts:
        row = df.select(F.lit(table).alias("table_name"), F.lit(constraint).alias("constraint_name"),
                        F.col("violations").cast("bigint").alias("violations"))
        out = row if out is None else out.unionByName(row)
    return out


def orphan_fact_rows(locations: DataFrame, members: DataFrame,
                     flash: DataFrame, actuals: DataFrame) -> DataFrame:
    """Per table and unknown club code: rows naming it and their date range."""
    ids = locations.select(F.col("id").alias("location_id")).where(F.col("location_id").isNotNull()).distinct()
    parts = [("members", members, "join_date"), ("daily_flash", flash, "date"), ("daily_actuals", actuals, "date")]
    out = None
    for table, df, date_col in parts:
        part = _orphans_per_code(df, ids, date_col).select(
            F.lit(table).alias("table_name"), "location_id", "row_count", "first_date", "last_date")
        out = part if out is None else out.unionByName(part)
    return out


def unmatched_projections(flash: DataFrame, actuals: DataFrame) -> DataFrame:
    """Kept projections whose key has no actual row at all."""
    return (kept_flash(flash).join(actuals.select(*FACT_KEY), list(FACT_KEY), "left_anti")
            .select("date", "location_id", "projected_revenue", "projected_attendance"))


def unmatched_actuals(flash: DataFrame, actuals: DataFrame) -> DataFrame:
    """Kept actuals whose key has no projection row at all."""
    return (kept_actuals(actuals).join(flash.select(*FACT_KEY), list(FACT_KEY), "left_anti")
            .select("date", "location_id", "actual_revenue", "actual_attendance"))


def _key_presence(flash: DataFrame, actuals: DataFrame) -> DataFrame:
    """One row per distinct key of either feed with ``in_flash`` / ``in_actuals`` flags.

    A union and one grouped aggregate (partially aggregated map side) instead
    of a full outer join.
    """
    tagged = (flash.select(*FACT_KEY, F.lit(True).alias("f"), F.lit(False).alias("a"))
              .unionByName(actuals.select(*FACT_KEY, F.lit(False).alias("f"), F.lit(True).alias("a"))))
    return tagged.groupBy(*FACT_KEY).agg(F.bool_or("f").alias("in_flash"), F.bool_or("a").alias("in_actuals"))


def reconciliation_coverage(flash: DataFrame, actuals: DataFrame) -> DataFrame:
    """Per date: keys with a projection, an actual, both, or only one of them."""
    keys = _key_presence(flash, actuals)
    f, a = F.col("in_flash"), F.col("in_actuals")
    return keys.groupBy("date").agg(
        F.count_if(f).alias("flash_keys"), F.count_if(a).alias("actual_keys"),
        F.count_if(f & a).alias("matched_keys"), F.count_if(f & ~a).alias("flash_only"),
        F.count_if(a & ~f).alias("actual_only"))


def missing_days(locations: DataFrame, flash: DataFrame, actuals: DataFrame, start, end) -> DataFrame:
    """Club-days of known clubs in ``[start, end]`` lacking a projection, an actual, or both.

    The expected grid is generated per club with ``sequence`` (no join), then
    combined with the feeds' keys in one grouped aggregate.
    """
    grid = (locations.where(F.col("id").isNotNull())
            .select(F.col("id").alias("location_id"),
                    F.explode(F.sequence(as_date(start), as_date(end))).alias("date"))
            .select("date", "location_id", F.lit(True).alias("g"), F.lit(False).alias("f"), F.lit(False).alias("a")))
    in_range = (F.col("date") >= as_date(start)) & (F.col("date") <= as_date(end))
    seen = (flash.where(in_range).select(*FACT_KEY, F.lit(False).alias("g"), F.lit(True).alias("f"),
                                         F.lit(False).alias("a"))
            .unionByName(actuals.where(in_range).select(*FACT_KEY, F.lit(False).alias("g"),
                                                        F.lit(False).alias("f"), F.lit(True).alias("a"))))
    cells = (grid.unionByName(seen).groupBy(*FACT_KEY)
             .agg(F.bool_or("g").alias("g"), F.bool_or("f").alias("has_flash"), F.bool_or("a").alias("has_actual")))
    return (cells.where(F.col("g") & ~(F.col("has_flash") & F.col("has_actual")))
            .select("location_id", "date", "has_flash", "has_actual"))


def fact_table_profile(flash: DataFrame, actuals: DataFrame) -> DataFrame:
    """One profile row per feed: rows, NULL/zero/negative counts, date and load ranges."""
    facts = unified_facts(flash, actuals)
    r, a = F.col("revenue"), F.col("attendance")
    return facts.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(r.isNull()).alias("null_revenue"), F.count_if(r < 0).alias("negative_revenue"),
        F.count_if(r == 0).alias("zero_revenue"), F.count_if(a.isNull()).alias("null_attendance"),
        F.count_if(a == 0).alias("zero_attendance"),
        F.min("date").alias("min_date"), F.max("date").alias("max_date"),
        F.min("loaded_at").alias("min_loaded_at"), F.max("loaded_at").alias("max_loaded_at"))


def data_freshness(locations: DataFrame, flash: DataFrame, actuals: DataFrame, as_of) -> DataFrame:
    """Per known club: newest projected and actual day, latest delivery, days behind."""
    facts = unified_facts(flash, actuals)
    is_flash = F.col("table_name") == "daily_flash"
    per_club = facts.groupBy("location_id").agg(
        F.max(F.when(is_flash, F.col("date"))).alias("last_flash_date"),
        F.max(F.when(~is_flash, F.col("date"))).alias("last_actual_date"),
        F.max("loaded_at").alias("last_loaded_at"))
    clubs = locations.select(F.col("id").alias("location_id"))
    return (clubs.join(per_club, "location_id", "left")
            .select("location_id", "last_flash_date", "last_actual_date", "last_loaded_at",
                    F.date_diff(as_date(as_of), F.col("last_actual_date")).alias("actual_days_behind")))


def _first_load_per_key(feed: DataFrame) -> DataFrame:
    return feed.groupBy(*FACT_KEY).agg(F.min("loaded_at").alias("first_loaded_at"))


def late_projections(flash: DataFrame) -> DataFrame:
    """Keys whose first projection arrived at or after 00:00 UTC of the business day."""
    first = _first_load_per_key(flash)
    behind = F.unix_micros("first_loaded_at") - utc_midnight_micros(F.col("date"))
    return (first.where(behind >= 0)
            .select("date", "location_id", "first_loaded_at",
                    F.call_function("div", behind, F.lit(MICROS_PER_HOUR)).alias("hours_late")))


def late_arrivals(actuals: DataFrame, min_lag_days: int = 2) -> DataFrame:
    """Keys whose first actual landed ``min_lag_days`` or more calendar days (UTC) after the day."""
    first = _first_load_per_key(actuals)
    lag = F.date_diff(utc_day(F.col("first_loaded_at")), F.col("date"))
    return (first.select("date", "location_id", "first_loaded_at", lag.alias("lag_days"))
            .where(F.col("lag_days") >= min_lag_days))


# Tasks over which the rows of one club are dealt when clubs are looked up.
CLUB_SHARES = 16


def quarantine_reasons(feed: DataFrame, table_name: str, location_ids: DataFrame) -> DataFrame:
    """Every raw fact row with the load decision: NULL ``reason`` means accepted.

    Reasons, first that applies: ``null_value`` (a NULL in the key or a
    measure), ``unknown_location`` (club code not among ``location_ids``),
    ``superseded`` (another passing row of the key came first, including an
    identical copy listed once already).

    Identical rows are counted first, so copies collapse before the shuffle.
    The first delivery per key (a group limit that also works before the
    shuffle) meets the counted rows on all columns, and clubs are looked up with
    the rows of each club dealt over several tasks, so neither a much-restated
    key nor a large club gathers in one task. Copies are given back at the end.
    """
    rev, att = FACT_MEASURES[table_name]
    cols = [*FACT_KEY, rev, att, "loaded_at"]
    has_null = (F.col("date").isNull() | F.col("location_id").isNull()
                | F.col(rev).isNull() | F.col(att).isNull())
    counted = feed.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    first = keep_first(feed.where(~has_null), rev, att).select(*(F.col(c).alias(f"_{c}") for c in cols))
    known = (location_ids.select("location_id").distinct()
             .select("location_id", F.explode(F.sequence(F.lit(0), F.lit(CLUB_SHARES - 1))).alias("_share"),
                     F.lit(True).alias("_known")))
    same = [F.col(c) == F.col(f"_{c}") for c in cols[:-1]] + [F.col("loaded_at").eqNullSafe(F.col("_loaded_at"))]
    # Each task looks its rows up in a table of first deliveries, one per key, so neither side needs sorting.
    checked = (counted.join(first.hint("shuffle_hash"), same, "left").select(*cols, "_n", F.col("_date").isNotNull().alias("_first"))
               .withColumn("_share", F.pmod(F.xxhash64("date", rev, att, "loaded_at"), F.lit(CLUB_SHARES)).cast("int"))
               .join(known, ["location_id", "_share"], "left")
               .select(*cols, "_first", "_known", F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("_copy")))
    reason = (F.when(has_null, F.lit("null_value"))
              .when(F.col("_known").isNull(), F.lit("unknown_location"))
              .when(~F.col("_first") | (F.col("_copy") > 1), F.lit("superseded")))
    return checked.select(F.lit(table_name).alias("table_name"), "date", "location_id",
                          F.col(rev).alias("revenue"), F.col(att).alias("attendance"), "loaded_at", reason.alias("reason"))


# Declared types of the core tables' columns, used to conform caller data.
CORE_TYPES = {
    "locations": {"id": "bigint", "name": "string", "city": "string"},
    "members": {"id": "bigint", "location_id": "bigint", "join_date": "date", "status": "string"},
    "daily_flash": {"date": "date", "location_id": "bigint", "projected_revenue": "decimal(10,2)",
                    "projected_attendance": "int"},
    "daily_actuals": {"date": "date", "location_id": "bigint", "actual_revenue": "decimal(10,2)",
                      "actual_attendance": "int"},
}


def conform_table(df: DataFrame, table: str) -> DataFrame:
    """Cast a caller's rows to the declared types of ``table`` and mark rule breaks per row.

    Each declared column is cast with ``try_cast`` (a value that does not fit,
    such as revenue of 100000000.00 in ``decimal(10,2)``, becomes NULL and is
    marked ``out_of_range``); ``status`` gets its default only when the column
    is absent. ``violations`` lists ``column:kind`` for every NULL, over-long or
    out-of-range value; an empty list means the row satisfies the table rules.
    Other columns pass through unchanged.
    """
    types = CORE_TYPES[table]
    if table == "members":
        df = with_status_default(df)
    marks, cast_cols = [], []
    for c, t in types.items():
        raw = F.col(c) if c in df.columns else F.lit(None)
        cast = raw.try_cast(t)
        cast_cols.append(cast.alias(c))
        marks.append(F.when(raw.isNotNull() & cast.isNull(), F.lit(f"{c}:out_of_range"))
                     .when(raw.isNull(), F.lit(f"{c}:null")))
        limit = MAX_LENGTH.get((table, c))
        if limit is not None:
            marks.append(F.when(F.char_length(cast) > limit, F.lit(f"{c}:too_long")))
    others = [c for c in df.columns if c not in types]
    return df.select(*cast_cols, *others, F.filter(F.array(*marks), lambda m: m.isNotNull()).alias("violations"))
