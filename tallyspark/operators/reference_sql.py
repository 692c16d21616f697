"""Reference SQL (DuckDB dialect) stating what the operators return.

Each constant is a complete query over the raw feeds registered as views
under their own names (``locations``, ``members``, ``daily_flash``,
``daily_actuals``, ``plan_drivers``, ``scenarios``). The tests run them in
DuckDB and compare the results with the Spark jobs of the same name.

DuckDB divides decimals as doubles, so percentages and means here are
computed from whole numbers with integer division, rounding half away from
zero exactly as the library does.
"""

from __future__ import annotations


def _pct(a: str, p: str) -> str:
    """round((a - p) * 100 / p, 2) half away from zero; a and p are whole-number expressions."""
    return (f"CAST(sign(({a}) - ({p})) * sign({p}) * ((abs(({a}) - ({p})) * 20000 + abs({p})) "
            f"// nullif(2 * abs({p}), 0)) * 0.01 AS DECIMAL(18,2))")


def _mean6(units: str, n: str) -> str:
    """round(units / 100 / n, 6) half away from zero; units are hundredths summed as integers."""
    return (f"CAST(sign({units}) * ((abs({units}) * 20000 + ({n})) // nullif(2 * ({n}), 0)) "
            f"* 0.000001 AS DECIMAL(22,6))")


def _mean_of(col: str) -> str:
    units = f"sum(CAST({col} * 100 AS HUGEINT))"
    return _mean6(units, f"count({col})")


def _kept(table: str, rev: str, att: str) -> str:
    return (f"(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY date, location_id "
            f"ORDER BY loaded_at, {rev} ASC NULLS LAST, {att} ASC NULLS LAST) AS rn FROM {table}) WHERE rn = 1)")


KEPT_FLASH = _kept("daily_flash", "projected_revenue", "projected_attendance")
KEPT_ACTUALS = _kept("daily_actuals", "actual_revenue", "actual_attendance")

VARIANCE_CTE = f"""WITH kf AS {KEPT_FLASH}, ka AS {KEPT_ACTUALS},
dvx AS (
  SELECT f.date, f.location_id, l.name AS location_name, l.city,
         f.projected_revenue, a.actual_revenue,
         a.actual_revenue - f.projected_revenue AS revenue_variance,
         {_pct('CAST(a.actual_revenue * 100 AS BIGINT)', 'CAST(f.projected_revenue * 100 AS BIGINT)')}
           AS revenue_variance_pct,
         f.projected_attendance, a.actual_attendance,
         a.actual_attendance - f.projected_attendance AS attendance_variance,
         {_pct('CAST(a.actual_attendance AS BIGINT)', 'CAST(f.projected_attendance AS BIGINT)')}
           AS attendance_variance_pct
  FROM kf f JOIN ka a USING (date, location_id) JOIN locations l ON l.id = f.location_id),
dv AS (SELECT * EXCLUDE (city) FROM dvx),
fa AS (SELECT date, location_id, location_name, projected_revenue, actual_revenue, revenue_variance,
              revenue_variance_pct,
              CASE WHEN revenue_variance_pct >= 15 THEN 'over_projection'
                   WHEN revenue_variance_pct <= -15 THEN 'under_projection' END AS anomaly_type
       FROM dv WHERE abs(revenue_variance_pct) >= 15)
"""

DAILY_VARIANCE_SQL = VARIANCE_CTE + "SELECT * FROM dv"

FLAGGED_ANOMALIES_SQL = VARIANCE_CTE + "SELECT * FROM fa"

ANOMALIES_FOR_DATE_SQL = VARIANCE_CTE + """
SELECT location_name, revenue_variance_pct, anomaly_type FROM fa WHERE date = DATE '2026-06-28'"""

ANOMALY_TABLE_SQL = VARIANCE_CTE + """
SELECT date, location_name, projected_revenue, actual_revenue, revenue_variance_pct, anomaly_type FROM fa"""

LOCATION_OPTIONS_SQL = VARIANCE_CTE + """
SELECT DISTINCT location_name FROM dv WHERE location_name IS NOT NULL"""

VARIANCE_FOR_LOCATION_SQL = DAILY_VARIANCE_SQL

SUMMARY_KPIS_SQL = VARIANCE_CTE + f"""
SELECT CAST(coalesce(sum(actual_revenue), 0) AS DECIMAL(20,2)) AS total_actual_revenue,
       CAST(coalesce(sum(projected_revenue), 0) AS DECIMAL(20,2)) AS total_projected_revenue,
       {_mean_of('revenue_variance_pct')} AS avg_revenue_variance_pct,
       count(*) FILTER (WHERE abs(revenue_variance_pct) >= 15) AS anomaly_days
FROM dv"""

KPIS_PER_LOCATION_SQL = VARIANCE_CTE + f"""
SELECT location_name,
       CAST(coalesce(sum(actual_revenue), 0) AS DECIMAL(20,2)) AS total_actual_revenue,
       CAST(coalesce(sum(projected_revenue), 0) AS DECIMAL(20,2)) AS total_projected_revenue,
       {_mean_of('revenue_variance_pct')} AS avg_revenue_variance_pct,
       count(*) FILTER (WHERE abs(revenue_variance_pct) >= 15) AS anomaly_days
FROM dv WHERE location_name IS NOT NULL GROUP BY location_name"""

REVENUE_TREND_SQL = VARIANCE_CTE + """
SELECT date, 'projected_revenue' AS metric, projected_revenue AS revenue FROM dv
UNION ALL SELECT date, 'actual_revenue', actual_revenue FROM dv"""

AVG_VARIANCE_BY_LOCATION_SQL = VARIANCE_CTE + f"""
SELECT location_name, {_mean_of('revenue_variance_pct')} AS avg_revenue_variance_pct
FROM dv WHERE location_name IS NOT NULL GROUP BY location_name"""

MONTHLY_VARIANCE_BY_LOCATION_SQL = VARIANCE_CTE + f"""
, m AS (SELECT location_id, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS days,
          CAST(coalesce(sum(projected_revenue) FILTER (WHERE projected_revenue IS NOT NULL AND actual_revenue IS NOT NULL), 0) AS DECIMAL(20,2)) AS tp,
          CAST(coalesce(sum(actual_revenue) FILTER (WHERE projected_revenue IS NOT NULL AND actual_revenue IS NOT NULL), 0) AS DECIMAL(20,2)) AS ta,
          count(*) FILTER (WHERE abs(revenue_variance_pct) >= 15) AS anomaly_days
   FROM dv GROUP BY 1, 2)
SELECT location_id, month, days, tp AS total_projected_revenue, ta AS total_actual_revenue,
       CAST(ta - tp AS DECIMAL(21,2)) AS revenue_variance,
       {_pct('CAST(ta * 100 AS HUGEINT)', 'CAST(tp * 100 AS HUGEINT)')} AS revenue_variance_pct, anomaly_days
FROM m"""

CITY_VARIANCE_ROLLUP_SQL = VARIANCE_CTE + f"""
SELECT city, count(DISTINCT location_id) AS clubs,
       CAST(coalesce(sum(projected_revenue), 0) AS DECIMAL(20,2)) AS total_projected_revenue,
       CAST(coalesce(sum(actual_revenue), 0) AS DECIMAL(20,2)) AS total_actual_revenue,
       {_mean_of('revenue_variance_pct')} AS avg_revenue_variance_pct,
       count(*) FILTER (WHERE abs(revenue_variance_pct) >= 15) AS anomaly_days
FROM dvx GROUP BY city"""

WEEKLY_VARIANCE_BY_LOCATION_SQL = VARIANCE_CTE + f"""
SELECT location_id, CAST(date_trunc('week', date) AS DATE) AS week_start, count(*) AS days,
       CAST(coalesce(sum(projected_revenue), 0) AS DECIMAL(20,2)) AS total_projected_revenue,
       CAST(coalesce(sum(actual_revenue), 0) AS DECIMAL(20,2)) AS total_actual_revenue,
       {_mean_of('revenue_variance_pct')} AS avg_revenue_variance_pct
FROM dv GROUP BY 1, 2"""

WEEKDAY_VARIANCE_PATTERN_SQL = VARIANCE_CTE + f"""
SELECT CAST(isodow(date) AS INTEGER) AS weekday, count(*) AS days,
       {_mean_of('revenue_variance_pct')} AS avg_revenue_variance_pct,
       {_mean_of('attendance_variance_pct')} AS avg_attendance_variance_pct,
       count(*) FILTER (WHERE abs(revenue_variance_pct) >= 15) AS anomaly_days
FROM dv GROUP BY 1"""

DAILY_TOTAL_TREND_SQL = VARIANCE_CTE + f"""
, t AS (SELECT date, count(*) AS clubs,
          CAST(coalesce(sum(projected_revenue) FILTER (WHERE projected_revenue IS NOT NULL AND actual_revenue IS NOT NULL), 0) AS DECIMAL(20,2)) AS tp,
          CAST(coalesce(sum(actual_revenue) FILTER (WHERE projected_revenue IS NOT NULL AND actual_revenue IS NOT NULL), 0) AS DECIMAL(20,2)) AS ta,
          CAST(coalesce(sum(projected_attendance) FILTER (WHERE projected_attendance IS NOT NULL AND actual_attendance IS NOT NULL), 0) AS BIGINT) AS tpa,
          CAST(coalesce(sum(actual_attendance) FILTER (WHERE projected_attendance IS NOT NULL AND actual_attendance IS NOT NULL), 0) AS BIGINT) AS taa
   FROM dv GROUP BY date)
SELECT date, clubs, tp AS total_projected_revenue, ta AS total_actual_revenue,
       {_pct('CAST(ta * 100 AS HUGEINT)', 'CAST(tp * 100 AS HUGEINT)')} AS revenue_variance_pct,
       tpa AS total_projected_attendance, taa AS total_actual_attendance
FROM t"""

ANOMALY_RATE_BY_LOCATION_SQL = VARIANCE_CTE + """
, r AS (SELECT location_id, count(*) AS scored_days,
          count(*) FILTER (WHERE revenue_variance_pct >= 15) AS over_days,
          count(*) FILTER (WHERE revenue_variance_pct <= -15) AS under_days
   FROM dv WHERE revenue_variance_pct IS NOT NULL GROUP BY location_id)
SELECT location_id, scored_days, over_days, under_days, over_days + under_days AS anomaly_days,
       (over_days + under_days) / scored_days AS anomaly_rate
FROM r"""

ANOMALY_COUNTS_BY_DATE_SQL = VARIANCE_CTE + """
SELECT date, count(*) AS reconciled,
       count(*) FILTER (WHERE revenue_variance_pct >= 15) AS over_count,
       count(*) FILTER (WHERE revenue_variance_pct <= -15) AS under_count
FROM dv GROUP BY date"""

VARIANCE_HISTOGRAM_SQL = VARIANCE_CTE + """
SELECT CAST(floor(revenue_variance_pct / 5) * 5 AS BIGINT) AS bucket_low, count(*) AS rows
FROM dv WHERE revenue_variance_pct IS NOT NULL GROUP BY 1"""

THRESHOLD_SENSITIVITY_SQL = VARIANCE_CTE + """
SELECT t AS threshold,
       count(*) FILTER (WHERE revenue_variance_pct >= t) AS over_days,
       count(*) FILTER (WHERE revenue_variance_pct <= -t) AS under_days,
       count(*) FILTER (WHERE abs(revenue_variance_pct) >= t) AS anomaly_days
FROM (SELECT unnest([5, 10, 15, 20, 25]) AS t) ts LEFT JOIN dv ON TRUE GROUP BY t"""

FORECAST_ACCURACY_SQL = VARIANCE_CTE + f"""
SELECT location_id,
       count(revenue_variance_pct) AS revenue_days,
       {_mean_of('abs(revenue_variance_pct)')} AS revenue_mape,
       {_mean_of('revenue_variance_pct')} AS revenue_bias,
       count(attendance_variance_pct) AS attendance_days,
       {_mean_of('abs(attendance_variance_pct)')} AS attendance_mape,
       {_mean_of('attendance_variance_pct')} AS attendance_bias
FROM dv GROUP BY location_id"""

ROLLING_VARIANCE_7D_SQL = VARIANCE_CTE + f"""
, w AS (SELECT date, location_id,
          count(revenue_variance_pct) OVER win AS n,
          sum(CAST(revenue_variance_pct * 100 AS HUGEINT)) OVER win AS s
   FROM dv WINDOW win AS (PARTITION BY location_id ORDER BY date
                          RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW))
SELECT date, location_id, n AS window_days, {_mean6('s', 'n')} AS rolling_avg_pct FROM w"""

MONTH_TO_DATE_REVENUE_SQL = VARIANCE_CTE + f"""
, m AS (SELECT date, location_id,
          CAST(sum(projected_revenue) OVER win AS DECIMAL(20,2)) AS mp,
          CAST(sum(actual_revenue) OVER win AS DECIMAL(20,2)) AS ma
   FROM dv WHERE projected_revenue IS NOT NULL AND actual_revenue IS NOT NULL
   WINDOW win AS (PARTITION BY location_id, date_trunc('month', date) ORDER BY date
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT date, location_id, mp AS mtd_projected_revenue, ma AS mtd_actual_revenue,
       {_pct('CAST(ma * 100 AS HUGEINT)', 'CAST(mp * 100 AS HUGEINT)')} AS mtd_variance_pct
FROM m"""

WORST_DAYS_PER_LOCATION_SQL = VARIANCE_CTE + """
SELECT location_id, rank, date, revenue_variance_pct FROM (
  SELECT location_id, date, revenue_variance_pct,
         CAST(row_number() OVER (PARTITION BY location_id ORDER BY abs(revenue_variance_pct) DESC, date DESC)
              AS INTEGER) AS rank
  FROM dv WHERE revenue_variance_pct IS NOT NULL) WHERE rank <= 3"""

TOP_LOCATIONS_BY_ABS_VARIANCE_SQL = VARIANCE_CTE + f"""
, c AS (SELECT location_id, any_value(location_name) AS location_name, count(*) AS scored_days,
          {_mean_of('abs(revenue_variance_pct)')} AS mean_abs_pct
   FROM dv WHERE revenue_variance_pct IS NOT NULL GROUP BY location_id)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY mean_abs_pct DESC, location_id) AS INTEGER) AS rank,
         location_id, location_name, scored_days, mean_abs_pct FROM c) WHERE rank <= 10"""

ANOMALY_STREAKS_SQL = VARIANCE_CTE + """
, g AS (SELECT location_id, date, anomaly_type,
          date - CAST(row_number() OVER (PARTITION BY location_id ORDER BY date) AS INTEGER) AS grp
   FROM fa)
SELECT location_id, min(date) AS streak_start, max(date) AS streak_end, CAST(count(*) AS INTEGER) AS days,
       CAST(count(*) FILTER (WHERE anomaly_type = 'over_projection') AS INTEGER) AS over_days
FROM g GROUP BY location_id, grp HAVING count(*) >= 2"""

LOCATION_VARIANCE_ZSCORE_SQL = VARIANCE_CTE + """
, s AS (SELECT date, location_id, revenue_variance_pct,
          avg(CAST(revenue_variance_pct AS DOUBLE)) OVER (PARTITION BY location_id) AS m,
          stddev_samp(CAST(revenue_variance_pct AS DOUBLE)) OVER (PARTITION BY location_id) AS sd,
          count(*) OVER (PARTITION BY location_id) AS n
   FROM dv WHERE revenue_variance_pct IS NOT NULL)
SELECT date, location_id, revenue_variance_pct,
       CASE WHEN n >= 2 AND sd <> 0 THEN (CAST(revenue_variance_pct AS DOUBLE) - m) / sd END AS z_score,
       coalesce(abs(CASE WHEN n >= 2 AND sd <> 0 THEN (CAST(revenue_variance_pct AS DOUBLE) - m) / sd END) >= 3,
                false) AS z_flagged
FROM s"""

# --- members -------------------------------------------------------------------

MEMBERS_BY_STATUS_SQL = """
SELECT location_id, status, count(DISTINCT id) AS members FROM members GROUP BY location_id, status"""

ACTIVE_MEMBERS_PER_LOCATION_SQL = """
SELECT l.id AS location_id, l.name AS location_name,
       count(DISTINCT m.id) AS active_members
FROM locations l LEFT JOIN members m
  ON m.location_id = l.id AND m.status = 'active' AND m.join_date <= DATE '2026-06-28'
GROUP BY l.id, l.name"""

MEMBER_JOIN_COHORTS_SQL = """
WITH c AS (SELECT location_id, CAST(date_trunc('month', join_date) AS DATE) AS month, count(DISTINCT id) AS joined
   FROM members WHERE join_date IS NOT NULL GROUP BY 1, 2)
SELECT location_id, month, joined,
       sum(joined) OVER (PARTITION BY location_id ORDER BY month) AS cumulative_joined FROM c"""

MEMBER_DUPLICATES_SQL = """SELECT id, count(*) AS rows FROM members GROUP BY id HAVING count(*) >= 2"""

LOCATION_NAME_COLLISIONS_SQL = """
SELECT name AS location_name, count(DISTINCT id) AS clubs, min(id) AS min_id, max(id) AS max_id
FROM locations WHERE name IS NOT NULL GROUP BY name HAVING count(DISTINCT id) >= 2"""

STATUS_OFF_VOCABULARY_SQL = """
SELECT status, count(*) AS rows, count(DISTINCT id) AS members FROM members
WHERE status IS NULL OR status NOT IN ('active', 'cancelled', 'frozen') GROUP BY status"""

MEMBERS_PER_CITY_SQL = """
SELECT l.city, count(DISTINCT m.location_id) AS clubs, count(DISTINCT m.id) AS members,
       count(DISTINCT m.id) FILTER (WHERE m.status = 'active') AS active_members
FROM members m JOIN locations l ON l.id = m.location_id GROUP BY l.city"""

REVENUE_PER_MEMBER_SQL = VARIANCE_CTE + """
, t AS (SELECT location_id, CAST(coalesce(sum(actual_revenue), 0) AS DECIMAL(20,2)) AS total FROM dv GROUP BY 1),
a AS (SELECT location_id, count(DISTINCT id) AS n FROM members
      WHERE status = 'active' AND join_date <= DATE '2026-06-28' GROUP BY 1)
SELECT t.location_id, t.total AS total_actual_revenue, coalesce(a.n, 0) AS active_members,
       CAST(CASE WHEN coalesce(a.n, 0) > 0 THEN
         sign(t.total) * ((abs(CAST(t.total * 100 AS HUGEINT)) * 2 + a.n) // (2 * a.n)) * 0.01 END
         AS DECIMAL(20,2)) AS revenue_per_member
FROM t LEFT JOIN a USING (location_id)"""

# --- feeds and quality -------------------------------------------------------------

FIRST_ARRIVAL_FACTS_SQL = f"""
SELECT k.date, k.location_id, k.actual_revenue, k.actual_attendance, k.loaded_at, d.deliveries
FROM {KEPT_ACTUALS} k JOIN (SELECT date, location_id, count(*) AS deliveries FROM daily_actuals GROUP BY 1, 2) d
USING (date, location_id)"""

INVALID_ACTUALS_SQL = f"""
SELECT date, location_id, actual_revenue, actual_attendance, loaded_at FROM {KEPT_ACTUALS}
WHERE actual_revenue IS NULL OR actual_revenue < 0"""

UNMATCHED_PROJECTIONS_SQL = f"""
SELECT date, location_id, projected_revenue, projected_attendance FROM {KEPT_FLASH} f
WHERE NOT EXISTS (SELECT 1 FROM daily_actuals a WHERE a.date = f.date AND a.location_id = f.location_id)"""

UNMATCHED_ACTUALS_SQL = f"""
SELECT date, location_id, actual_revenue, actual_attendance FROM {KEPT_ACTUALS} a
WHERE NOT EXISTS (SELECT 1 FROM daily_flash f WHERE a.date = f.date AND a.location_id = f.location_id)"""

RECONCILIATION_COVERAGE_SQL = """
WITH f AS (SELECT DISTINCT date, location_id FROM daily_flash),
     a AS (SELECT DISTINCT date, location_id FROM daily_actuals),
     k AS (SELECT coalesce(f.date, a.date) AS date, f.location_id IS NOT NULL AS inf, a.location_id IS NOT NULL AS ina
           FROM f FULL OUTER JOIN a ON f.date = a.date AND f.location_id = a.location_id)
SELECT date, count(*) FILTER (WHERE inf) AS flash_keys, count(*) FILTER (WHERE ina) AS actual_keys,
       count(*) FILTER (WHERE inf AND ina) AS matched_keys, count(*) FILTER (WHERE inf AND NOT ina) AS flash_only,
       count(*) FILTER (WHERE ina AND NOT inf) AS actual_only
FROM k GROUP BY date"""

FACT_TABLE_PROFILE_SQL = """
SELECT 'daily_flash' AS table_name, count(*) AS rows,
       count(*) FILTER (WHERE projected_revenue IS NULL) AS null_revenue,
       count(*) FILTER (WHERE projected_revenue < 0) AS negative_revenue,
       count(*) FILTER (WHERE projected_revenue = 0) AS zero_revenue,
       count(*) FILTER (WHERE projected_attendance IS NULL) AS null_attendance,
       count(*) FILTER (WHERE projected_attendance = 0) AS zero_attendance,
       min(date) AS min_date, max(date) AS max_date, min(loaded_at) AS min_loaded_at, max(loaded_at) AS max_loaded_at
FROM daily_flash
UNION ALL
SELECT 'daily_actuals', count(*), count(*) FILTER (WHERE actual_revenue IS NULL),
       count(*) FILTER (WHERE actual_revenue < 0), count(*) FILTER (WHERE actual_revenue = 0),
       count(*) FILTER (WHERE actual_attendance IS NULL), count(*) FILTER (WHERE actual_attendance = 0),
       min(date), max(date), min(loaded_at), max(loaded_at)
FROM daily_actuals"""

CONSTRAINT_VIOLATIONS_SQL = """
SELECT 'locations' AS table_name, 'primary_key' AS constraint_name, count(*) - count(DISTINCT id) AS violations FROM locations
UNION ALL SELECT 'members', 'primary_key', count(*) - count(DISTINCT id) FROM members
UNION ALL SELECT 'members', 'foreign_key', count(*) FROM members
  WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT id FROM locations WHERE id IS NOT NULL)
UNION ALL SELECT 'daily_flash', 'unique', count(*) - count(DISTINCT (date, location_id)) FROM daily_flash
UNION ALL SELECT 'daily_flash', 'foreign_key', count(*) FROM daily_flash
  WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT id FROM locations WHERE id IS NOT NULL)
UNION ALL SELECT 'daily_actuals', 'unique', count(*) - count(DISTINCT (date, location_id)) FROM daily_actuals
UNION ALL SELECT 'daily_actuals', 'foreign_key', count(*) FROM daily_actuals
  WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT id FROM locations WHERE id IS NOT NULL)"""

ORPHAN_FACT_ROWS_SQL = """
SELECT 'members' AS table_name, location_id, count(*) AS row_count, min(join_date) AS first_date,
       max(join_date) AS last_date
FROM members WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT id FROM locations WHERE id IS NOT NULL)
GROUP BY location_id
UNION ALL
SELECT 'daily_flash', location_id, count(*), min(date), max(date) FROM daily_flash
WHERE location_id NOT IN (SELECT id FROM locations WHERE id IS NOT NULL) GROUP BY location_id
UNION ALL
SELECT 'daily_actuals', location_id, count(*), min(date), max(date) FROM daily_actuals
WHERE location_id NOT IN (SELECT id FROM locations WHERE id IS NOT NULL) GROUP BY location_id"""

LATE_ARRIVALS_SQL = """
SELECT date, location_id, first_loaded_at,
       CAST(CAST(timezone('UTC', first_loaded_at) AS DATE) - date AS INTEGER) AS lag_days
FROM (SELECT date, location_id, min(loaded_at) AS first_loaded_at FROM daily_actuals GROUP BY 1, 2)
WHERE CAST(timezone('UTC', first_loaded_at) AS DATE) - date >= 2"""

LATE_PROJECTIONS_SQL = """
SELECT date, location_id, first_loaded_at,
       CAST((epoch_us(first_loaded_at) - CAST(epoch(CAST(date AS TIMESTAMP)) AS BIGINT) * 1000000)
            // 3600000000 AS BIGINT) AS hours_late
FROM (SELECT date, location_id, min(loaded_at) AS first_loaded_at FROM daily_flash GROUP BY 1, 2)
WHERE epoch_us(first_loaded_at) >= CAST(epoch(CAST(date AS TIMESTAMP)) AS BIGINT) * 1000000"""

VALIDATE_DAYS_SQL = f"""
WITH d AS (SELECT CAST(unnest(generate_series(DATE '2026-03-01', DATE '2026-06-29', INTERVAL 1 DAY)) AS DATE) AS date),
f AS (SELECT date, count(DISTINCT location_id) AS n FROM daily_flash GROUP BY 1),
a AS (SELECT date, count(*) AS n, count(*) FILTER (WHERE actual_revenue IS NULL OR actual_revenue < 0) AS bad
      FROM {KEPT_ACTUALS} GROUP BY 1),
l AS (SELECT count(*) AS n FROM locations),
v AS (SELECT d.date, l.n AS location_count, coalesce(f.n, 0) AS flash_count, coalesce(a.n, 0) AS actuals_count,
             coalesce(a.bad, 0) AS invalid_count
      FROM d CROSS JOIN l LEFT JOIN f USING (date) LEFT JOIN a USING (date))
SELECT *, CASE WHEN flash_count <> location_count OR actuals_count <> location_count THEN 'row_count_mismatch'
               WHEN invalid_count > 0 THEN 'invalid_revenue' ELSE 'ok' END AS status
FROM v"""

MISSING_DAYS_SQL = """
WITH g AS (SELECT l.id AS location_id, CAST(unnest(generate_series(DATE '2026-03-01', DATE '2026-06-28',
                                                              INTERVAL 1 DAY)) AS DATE) AS date
           FROM locations l WHERE l.id IS NOT NULL),
f AS (SELECT DISTINCT date, location_id FROM daily_flash),
a AS (SELECT DISTINCT date, location_id FROM daily_actuals)
SELECT g.location_id, g.date, f.location_id IS NOT NULL AS has_flash, a.location_id IS NOT NULL AS has_actual
FROM g LEFT JOIN f ON f.date = g.date AND f.location_id = g.location_id
       LEFT JOIN a ON a.date = g.date AND a.location_id = g.location_id
WHERE f.location_id IS NULL OR a.location_id IS NULL"""

DATA_FRESHNESS_SQL = """
WITH f AS (SELECT location_id, max(date) AS d, max(loaded_at) AS t FROM daily_flash GROUP BY 1),
a AS (SELECT location_id, max(date) AS d, max(loaded_at) AS t FROM daily_actuals GROUP BY 1)
SELECT l.id AS location_id, f.d AS last_flash_date, a.d AS last_actual_date,
       CASE WHEN f.t IS NULL THEN a.t WHEN a.t IS NULL THEN f.t ELSE greatest(f.t, a.t) END AS last_loaded_at,
       CAST(DATE '2026-06-28' - a.d AS INTEGER) AS actual_days_behind
FROM locations l LEFT JOIN f ON f.location_id = l.id LEFT JOIN a ON a.location_id = l.id"""

LATEST_FLASH_SQL = f"""
WITH k AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY date DESC) AS n
                          FROM {KEPT_FLASH}) WHERE n = 1)
SELECT l.id AS location_id, k.date AS latest_date,
       CASE WHEN k.date IS NULL THEN CAST(2500.00 AS DECIMAL(10,2)) ELSE k.projected_revenue END AS projected_revenue,
       CASE WHEN k.date IS NULL THEN 150 ELSE k.projected_attendance END AS projected_attendance
FROM locations l LEFT JOIN k ON k.location_id = l.id"""

INSERT_IF_ABSENT_SQL = """
WITH e AS (SELECT DISTINCT date, location_id FROM daily_actuals WHERE loaded_at < TIMESTAMPTZ '2026-06-01 00:00:00+00'),
i AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY date, location_id
        ORDER BY loaded_at, actual_revenue ASC NULLS LAST, actual_attendance ASC NULLS LAST) AS rn
      FROM daily_actuals WHERE loaded_at >= TIMESTAMPTZ '2026-06-01 00:00:00+00') WHERE rn = 1)
SELECT i.* FROM i WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.date = i.date AND e.location_id = i.location_id)"""

ASSIGN_IDS_SQL = f"""
SELECT row_number() OVER (ORDER BY date, location_id) AS id, date, location_id FROM {KEPT_ACTUALS}"""

RESTATED_FACTS_SQL = """
WITH u AS (SELECT 'daily_flash' AS table_name, date, location_id, projected_revenue AS revenue,
                  projected_attendance AS attendance, loaded_at FROM daily_flash
           UNION ALL SELECT 'daily_actuals', date, location_id, actual_revenue, actual_attendance, loaded_at
           FROM daily_actuals),
r AS (SELECT *, row_number() OVER (PARTITION BY table_name, date, location_id
                  ORDER BY loaded_at, revenue ASC NULLS LAST, attendance ASC NULLS LAST) AS fi,
                row_number() OVER (PARTITION BY table_name, date, location_id
                  ORDER BY loaded_at DESC, revenue ASC NULLS LAST, attendance ASC NULLS LAST) AS la
      FROM u),
v AS (SELECT table_name, date, location_id, count(*) AS versions
      FROM (SELECT DISTINCT table_name, date, location_id, revenue, attendance FROM u) GROUP BY 1, 2, 3)
SELECT v.table_name, v.date, v.location_id, v.versions, f.revenue AS first_revenue, l.revenue AS last_revenue,
       f.attendance AS first_attendance, l.attendance AS last_attendance
FROM v JOIN r f ON f.table_name = v.table_name AND f.date = v.date AND f.location_id = v.location_id AND f.fi = 1
       JOIN r l ON l.table_name = v.table_name AND l.date = v.date AND l.location_id = v.location_id AND l.la = 1
WHERE v.versions >= 2"""

FACT_DUPLICATION_SUMMARY_SQL = """
WITH u AS (SELECT 'daily_flash' AS table_name, date, location_id, projected_revenue AS revenue,
                  projected_attendance AS attendance, loaded_at FROM daily_flash
           UNION ALL SELECT 'daily_actuals', date, location_id, actual_revenue, actual_attendance, loaded_at
           FROM daily_actuals),
k AS (SELECT table_name, date, location_id, count(*) AS n,
             count(DISTINCT (revenue, attendance)) AS versions FROM u GROUP BY 1, 2, 3),
w AS (SELECT table_name, count(*) AS whole FROM (SELECT DISTINCT * FROM u) GROUP BY 1)
SELECT k.table_name, sum(n) AS rows, count(*) AS distinct_keys, sum(n) - any_value(w.whole) AS exact_copies,
       count(*) FILTER (WHERE n >= 2) AS repeated_keys, count(*) FILTER (WHERE versions >= 2) AS restated_keys
FROM k JOIN w USING (table_name) GROUP BY k.table_name"""

CONFORM_SCHEMA_SQL = """
WITH c AS (
  SELECT 'locations' AS table_name, 'id' AS column_name, 'null' AS violation, count(*) FILTER (WHERE id IS NULL) AS row_count FROM locations
  UNION ALL SELECT 'locations', 'name', 'null', count(*) FILTER (WHERE name IS NULL) FROM locations
  UNION ALL SELECT 'locations', 'name', 'too_long', count(*) FILTER (WHERE length(name) > 100) FROM locations
  UNION ALL SELECT 'locations', 'city', 'null', count(*) FILTER (WHERE city IS NULL) FROM locations
  UNION ALL SELECT 'locations', 'city', 'too_long', count(*) FILTER (WHERE length(city) > 100) FROM locations
  UNION ALL SELECT 'members', 'id', 'null', count(*) FILTER (WHERE id IS NULL) FROM members
  UNION ALL SELECT 'members', 'location_id', 'null', count(*) FILTER (WHERE location_id IS NULL) FROM members
  UNION ALL SELECT 'members', 'join_date', 'null', count(*) FILTER (WHERE join_date IS NULL) FROM members
  UNION ALL SELECT 'members', 'status', 'null', count(*) FILTER (WHERE status IS NULL) FROM members
  UNION ALL SELECT 'members', 'status', 'too_long', count(*) FILTER (WHERE length(status) > 20) FROM members
  UNION ALL SELECT 'daily_flash', 'date', 'null', count(*) FILTER (WHERE date IS NULL) FROM daily_flash
  UNION ALL SELECT 'daily_flash', 'location_id', 'null', count(*) FILTER (WHERE location_id IS NULL) FROM daily_flash
  UNION ALL SELECT 'daily_flash', 'projected_revenue', 'null', count(*) FILTER (WHERE projected_revenue IS NULL) FROM daily_flash
  UNION ALL SELECT 'daily_flash', 'projected_attendance', 'null', count(*) FILTER (WHERE projected_attendance IS NULL) FROM daily_flash
  UNION ALL SELECT 'daily_actuals', 'date', 'null', count(*) FILTER (WHERE date IS NULL) FROM daily_actuals
  UNION ALL SELECT 'daily_actuals', 'location_id', 'null', count(*) FILTER (WHERE location_id IS NULL) FROM daily_actuals
  UNION ALL SELECT 'daily_actuals', 'actual_revenue', 'null', count(*) FILTER (WHERE actual_revenue IS NULL) FROM daily_actuals
  UNION ALL SELECT 'daily_actuals', 'actual_attendance', 'null', count(*) FILTER (WHERE actual_attendance IS NULL) FROM daily_actuals)
SELECT * FROM c WHERE row_count > 0"""

APPLY_DEVIATION_SQL = f"""
SELECT s.scenario_id, f.date, f.location_id,
       CAST(round(f.projected_revenue * (1 + CAST(CAST(s.revenue_deviation AS VARCHAR) AS DECIMAL(20,18))), 2)
            AS DECIMAL(10,2)) AS actual_revenue,
       CASE WHEN f.projected_attendance IS NOT NULL THEN greatest(0, CAST(trunc(
         CAST(f.projected_attendance AS DECIMAL(12,0))
         * (1 + CAST(CAST(s.attendance_deviation AS VARCHAR) AS DECIMAL(20,18)))) AS INTEGER)) END
         AS actual_attendance
FROM {KEPT_FLASH} f, scenarios s"""

# --- reports as text ---------------------------------------------------------------

ANOMALY_DIGEST_SQL = VARIANCE_CTE + """
, d AS (SELECT location_name, revenue_variance_pct, anomaly_type FROM fa WHERE date = DATE '2026-06-28'),
n AS (SELECT count(*) AS n FROM d)
SELECT 0 AS line_no, CASE WHEN n = 0 THEN 'No anomalies flagged for 2026-06-28.'
                          ELSE CAST(n AS VARCHAR) || ' anomaly(ies) flagged for 2026-06-28:' END AS line FROM n
UNION ALL
SELECT CAST(row_number() OVER (ORDER BY line) AS INTEGER), line FROM (
  SELECT '  - ' || coalesce(location_name, 'None') || ': ' || CAST(revenue_variance_pct AS VARCHAR) || '% ('
         || anomaly_type || ')' AS line FROM d)"""

KPI_DISPLAY_LABELS_SQL = VARIANCE_CTE + f"""
, k AS (SELECT CAST(coalesce(sum(actual_revenue), 0) AS DECIMAL(20,2)) AS ta,
               CAST(coalesce(sum(projected_revenue), 0) AS DECIMAL(20,2)) AS tp,
               {_mean_of('revenue_variance_pct')} AS m,
               count(*) FILTER (WHERE abs(revenue_variance_pct) >= 15) AS n
        FROM dv)
SELECT '$' || CASE WHEN ta < 0 THEN '-' ELSE '' END || format('{{:,}}', abs(CAST(round_even(ta, 0) AS HUGEINT))) AS total_actual_label,
       '$' || CASE WHEN tp < 0 THEN '-' ELSE '' END || format('{{:,}}', abs(CAST(round_even(tp, 0) AS HUGEINT))) AS total_projected_label,
       coalesce(CASE WHEN m < 0 THEN '-' ELSE '' END || CAST(abs(CAST(round_even(m, 1) AS DECIMAL(22,1))) AS VARCHAR), 'nan') || '%' AS avg_variance_label,
       CAST(n AS VARCHAR) AS anomaly_days_label
FROM k"""

VALIDATION_MESSAGES_SQL = f"""
WITH vd AS ({VALIDATE_DAYS_SQL})
SELECT date, status,
       CASE status
         WHEN 'row_count_mismatch' THEN 'Row count mismatch for ' || strftime(date, '%Y-%m-%d') || ': expected '
              || location_count || ' locations, got ' || flash_count || ' flash rows and ' || actuals_count
              || ' actuals rows.'
         WHEN 'invalid_revenue' THEN 'Found ' || invalid_count || ' invalid (null/negative) actual_revenue rows for '
              || strftime(date, '%Y-%m-%d') || '.'
         ELSE 'Validation passed for ' || strftime(date, '%Y-%m-%d') || ': ' || flash_count || ' flash rows, '
              || actuals_count || ' actuals rows, all valid.' END AS message
FROM vd"""

# --- projections ---------------------------------------------------------------------

_FACTOR = "CAST(CAST({} AS VARCHAR) AS DECIMAL(20,18))"


def _latest_before(day: str) -> str:
    return f"""
lf AS (SELECT l.id AS location_id,
              CASE WHEN k.date IS NULL THEN CAST(2500.00 AS DECIMAL(10,2)) ELSE k.projected_revenue END AS r,
              CASE WHEN k.date IS NULL THEN 150 ELSE k.projected_attendance END AS a
       FROM locations l LEFT JOIN (
         SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY date DESC) AS n
                        FROM {KEPT_FLASH} WHERE date < DATE '{day}') WHERE n = 1) k ON k.location_id = l.id)"""


ROLL_FORWARD_PROJECTION_SQL = f"""
WITH {_latest_before('2026-06-29')}
SELECT DATE '2026-06-29' AS date, lf.location_id,
       CAST(round(lf.r * {_FACTOR.format('d.revenue_factor')}, 2) AS DECIMAL(10,2)) AS projected_revenue,
       CAST(trunc(CAST(lf.a AS DECIMAL(12,0)) * {_FACTOR.format('d.attendance_factor')}) AS INTEGER)
         AS projected_attendance
FROM lf JOIN plan_drivers d ON d.location_id = lf.location_id"""

ROLL_FORWARD_HORIZON_SQL = f"""
WITH RECURSIVE {_latest_before('2026-06-29')},
b AS (SELECT lf.location_id, lf.r, lf.a, {_FACTOR.format('d.revenue_factor')} AS rf,
             {_FACTOR.format('d.attendance_factor')} AS af
      FROM lf JOIN plan_drivers d ON d.location_id = lf.location_id),
h(location_id, step, r, a, rf, af) AS (
  SELECT location_id, 0, r, a, rf, af FROM b
  UNION ALL
  SELECT location_id, step + 1, CAST(round(r * rf, 2) AS DECIMAL(10,2)),
         CAST(trunc(CAST(a AS DECIMAL(12,0)) * af) AS INTEGER), rf, af
  FROM h WHERE step < 14)
SELECT location_id, CAST(step AS INTEGER) AS step, CAST(DATE '2026-06-29' + (step - 1) AS DATE) AS date,
       r AS projected_revenue, a AS projected_attendance
FROM h WHERE step >= 1"""

TREND_PROJECTION_SQL = """
WITH p AS (SELECT location_id, base_revenue, base_attendance,
                  CAST(CAST(CAST(drift AS VARCHAR) AS DECIMAL(38,18)) * 1000000000000000000 AS HUGEINT) AS de18
           FROM plan_drivers WHERE drift IS NOT NULL),
k AS (SELECT p.*, CAST(unnest(range(0, 120)) AS HUGEINT) AS k FROM p),
q AS (SELECT location_id, k, CAST(base_revenue * 100 AS HUGEINT) * (120 * CAST(1000000000000000000 AS HUGEINT) + k * de18)
             AS num, base_attendance, 120 * CAST(1000000000000000000 AS HUGEINT) AS den, de18 FROM k)
SELECT location_id, CAST(DATE '2026-03-01' + CAST(k AS INTEGER) AS DATE) AS date,
       CAST(sign(num) * ((abs(num) * 2 + den) // (2 * den)) * 0.01 AS DECIMAL(10,2)) AS projected_revenue,
       CAST(CAST(base_attendance AS HUGEINT) * (den + k * de18) // den AS INTEGER) AS projected_attendance
FROM q"""

SCENARIO_OUTCOMES_SQL = f"""
WITH o AS (
  SELECT s.scenario_id, f.projected_revenue,
         CAST(round(f.projected_revenue * (1 + {_FACTOR.format('s.revenue_deviation')}), 2) AS DECIMAL(10,2)) AS r,
         CASE WHEN f.projected_attendance IS NOT NULL THEN greatest(0, CAST(trunc(
           CAST(f.projected_attendance AS DECIMAL(12,0)) * (1 + {_FACTOR.format('s.attendance_deviation')}))
           AS INTEGER)) END AS a
  FROM {KEPT_FLASH} f JOIN locations l ON l.id = f.location_id, scenarios s),
p AS (SELECT *, {_pct('CAST(r * 100 AS BIGINT)', 'CAST(projected_revenue * 100 AS BIGINT)')} AS pct FROM o)
SELECT s.scenario_id, s.name,
       CAST(coalesce(sum(p.projected_revenue), 0) AS DECIMAL(20,2)) AS total_projected_revenue,
       CAST(coalesce(sum(p.r), 0) AS DECIMAL(20,2)) AS total_outcome_revenue,
       CAST(coalesce(sum(p.a), 0) AS BIGINT) AS total_outcome_attendance,
       count(p.pct) FILTER (WHERE abs(p.pct) >= 15) AS flagged_days
FROM scenarios s LEFT JOIN p ON p.scenario_id = s.scenario_id GROUP BY s.scenario_id, s.name"""

ATTENDANCE_PER_ACTIVE_MEMBER_SQL = VARIANCE_CTE + """
, m AS (SELECT DISTINCT id, location_id, join_date FROM members WHERE status = 'active' AND join_date IS NOT NULL),
c AS (SELECT dv.date, dv.location_id, dv.actual_attendance, count(DISTINCT m.id) AS active_members
      FROM dv LEFT JOIN m ON m.location_id = dv.location_id AND m.join_date <= dv.date
      GROUP BY dv.date, dv.location_id, dv.actual_attendance)
SELECT date, location_id, actual_attendance, active_members,
       CASE WHEN active_members > 0 THEN CAST(actual_attendance AS DOUBLE) / active_members END AS visits_per_member
FROM c"""

# --- loads -------------------------------------------------------------------------------

KEPT_LOCATIONS = """(SELECT * FROM locations WHERE id IS NOT NULL AND name IS NOT NULL AND city IS NOT NULL
                     AND length(name) <= 100 AND length(city) <= 100)"""


def _decided(table: str, rev: str, att: str, where: str = "TRUE") -> str:
    return f"""(SELECT '{table}' AS table_name, date, location_id, {rev} AS revenue, {att} AS attendance, loaded_at,
         CASE WHEN date IS NULL OR location_id IS NULL OR {rev} IS NULL OR {att} IS NULL THEN 'null_value'
              WHEN location_id NOT IN (SELECT id FROM {KEPT_LOCATIONS}) THEN 'unknown_location'
              WHEN row_number() OVER (PARTITION BY date, location_id,
                     (date IS NULL OR location_id IS NULL OR {rev} IS NULL OR {att} IS NULL
                      OR location_id NOT IN (SELECT id FROM {KEPT_LOCATIONS}))
                   ORDER BY loaded_at, {rev}, {att}) > 1 THEN 'superseded' END AS reason
       FROM {table} WHERE {where})"""


QUARANTINE_BAD_ROWS_SQL = f"""
SELECT * FROM {_decided('daily_flash', 'projected_revenue', 'projected_attendance')} WHERE reason IS NOT NULL
UNION ALL
SELECT * FROM {_decided('daily_actuals', 'actual_revenue', 'actual_attendance')} WHERE reason IS NOT NULL"""

HISTORY_BULK_LOAD_SQL = f"""
WITH kl AS {KEPT_LOCATIONS},
km AS (SELECT DISTINCT * FROM members WHERE id IS NOT NULL AND location_id IS NOT NULL AND join_date IS NOT NULL
       AND status IS NOT NULL AND length(status) <= 20 AND location_id IN (SELECT id FROM kl))
SELECT 'locations' AS table_name, (SELECT count(*) FROM locations) AS rows_read, (SELECT count(*) FROM kl) AS rows_written
UNION ALL SELECT 'members', (SELECT count(*) FROM members), (SELECT count(*) FROM km)
UNION ALL SELECT 'daily_flash', (SELECT count(*) FROM daily_flash),
  (SELECT count(*) FROM {_decided('daily_flash', 'projected_revenue', 'projected_attendance')} WHERE reason IS NULL)
UNION ALL SELECT 'daily_actuals', (SELECT count(*) FROM daily_actuals),
  (SELECT count(*) FROM {_decided('daily_actuals', 'actual_revenue', 'actual_attendance')} WHERE reason IS NULL)"""

_WINDOW_START = "TIMESTAMPTZ '2026-06-01 00:00:00+00'"
_WINDOW_END = "TIMESTAMPTZ '2026-07-01 00:00:00+00'"


def _window_ingest(table: str, rev: str, att: str) -> str:
    stored = _decided(table, rev, att, f"loaded_at < {_WINDOW_START}")
    incoming = _decided(table, rev, att, f"loaded_at >= {_WINDOW_START} AND loaded_at < {_WINDOW_END}")
    return f"""SELECT i.table_name, i.date, i.location_id, i.revenue, i.attendance, i.loaded_at
FROM {incoming} i WHERE i.reason IS NULL AND NOT EXISTS (
  SELECT 1 FROM {stored} s WHERE s.reason IS NULL AND s.date = i.date AND s.location_id = i.location_id)"""


DAILY_FACT_INGEST_SQL = (_window_ingest("daily_flash", "projected_revenue", "projected_attendance")
                         + "\nUNION ALL\n" + _window_ingest("daily_actuals", "actual_revenue", "actual_attendance"))

DASHBOARD_REFRESH_SQL = VARIANCE_CTE + """
SELECT 'daily_variance' AS dataset, (SELECT count(*) FROM dv) AS row_count
UNION ALL SELECT 'anomaly_table', (SELECT count(*) FROM fa)
UNION ALL SELECT 'location_options', (SELECT count(DISTINCT location_name) FROM dv)
UNION ALL SELECT 'summary_kpis', 1
UNION ALL SELECT 'revenue_trend', (SELECT 2 * count(*) FROM dv)
UNION ALL SELECT 'avg_variance_by_location', (SELECT count(DISTINCT location_name) FROM dv)"""

VARIANCE_INCREMENTAL_MERGE_SQL = DAILY_VARIANCE_SQL

# --- streams (final state once every row has arrived) ---------------------------------------

STREAMING_FACT_INGEST_SQL = f"""
SELECT 'daily_flash' AS table_name, date, location_id, projected_revenue AS revenue,
       projected_attendance AS attendance, loaded_at FROM {KEPT_FLASH}
UNION ALL
SELECT 'daily_actuals', date, location_id, actual_revenue, actual_attendance, loaded_at FROM {KEPT_ACTUALS}"""

STREAMING_ANOMALY_ALERTS_SQL = VARIANCE_CTE + """
SELECT date, location_id, location_name, revenue_variance_pct, anomaly_type FROM fa"""

STREAMING_DAILY_VALIDATION_SQL = f"""
WITH vd AS ({VALIDATE_DAYS_SQL.replace(
    "CAST(unnest(generate_series(DATE '2026-03-01', DATE '2026-06-29', INTERVAL 1 DAY)) AS DATE) AS date",
    "DISTINCT date FROM (SELECT date FROM daily_flash UNION SELECT date FROM daily_actuals)")})
SELECT * FROM vd"""

# A club without a plan-driver row has no factors of its own: both are 1.
_OWN_FACTOR = f"(CASE WHEN d.location_id IS NULL THEN CAST(1 AS DECIMAL(20,18)) ELSE {_FACTOR} END)"

DAILY_RUN_SQL = f"""
WITH kl AS {KEPT_LOCATIONS},
sf AS (SELECT * FROM {_decided('daily_flash', 'projected_revenue', 'projected_attendance')} WHERE reason IS NULL),
sa AS (SELECT * FROM {_decided('daily_actuals', 'actual_revenue', 'actual_attendance')} WHERE reason IS NULL),
inf AS (SELECT location_id, revenue, attendance FROM sf WHERE date = DATE '2026-06-28'),
ina AS (SELECT location_id, revenue, attendance FROM sa WHERE date = DATE '2026-06-28'),
lf AS (SELECT kl.id AS location_id,
              CASE WHEN k.date IS NULL THEN CAST(2500.00 AS DECIMAL(10,2)) ELSE k.revenue END AS r,
              CASE WHEN k.date IS NULL THEN 150 ELSE k.attendance END AS a
       FROM kl LEFT JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY date DESC) AS n
                                         FROM sf WHERE date < DATE '2026-06-28') WHERE n = 1) k ON k.location_id = kl.id),
rolled AS (SELECT lf.location_id,
                  CAST(round(lf.r * {_OWN_FACTOR.format('d.revenue_factor')}, 2) AS DECIMAL(10,2)) AS revenue,
                  CAST(trunc(CAST(lf.a AS DECIMAL(12,0)) * {_OWN_FACTOR.format('d.attendance_factor')}) AS INTEGER) AS attendance
           FROM lf LEFT JOIN plan_drivers d ON d.location_id = lf.location_id
           WHERE lf.location_id NOT IN (SELECT location_id FROM inf)),
dayf AS (SELECT * FROM inf UNION ALL SELECT * FROM rolled),
pairs AS (SELECT {_pct('CAST(a.revenue * 100 AS BIGINT)', 'CAST(f.revenue * 100 AS BIGINT)')} AS pct
          FROM dayf f JOIN ina a USING (location_id) JOIN kl ON kl.id = f.location_id),
c AS (SELECT (SELECT count(*) FROM kl) AS lc, (SELECT count(DISTINCT location_id) FROM dayf) AS fc,
             (SELECT count(DISTINCT location_id) FROM ina) AS ac,
             (SELECT count(*) FROM ina WHERE revenue < 0) AS bad)
SELECT DATE '2026-06-28' AS date, (SELECT count(*) FROM inf) AS flash_appended,
       (SELECT count(*) FROM ina) AS actuals_appended, (SELECT count(*) FROM rolled) AS rolled_projections,
       CASE WHEN fc <> lc OR ac <> lc THEN 'row_count_mismatch' WHEN bad > 0 THEN 'invalid_revenue' ELSE 'ok' END
         AS status,
       (SELECT count(*) FROM pairs WHERE abs(pct) >= 15) AS anomalies
FROM c"""

BACKFILL_DAYS_SQL = f"""
WITH RECURSIVE kl AS {KEPT_LOCATIONS},
sf AS (SELECT * FROM {_decided('daily_flash', 'projected_revenue', 'projected_attendance')} WHERE reason IS NULL),
sa AS (SELECT * FROM {_decided('daily_actuals', 'actual_revenue', 'actual_attendance')} WHERE reason IS NULL),
days AS (SELECT CAST(unnest(generate_series(DATE '2026-06-01', DATE '2026-06-28', INTERVAL 1 DAY)) AS DATE) AS date),
inf AS (SELECT date, location_id, revenue, attendance FROM sf WHERE date BETWEEN DATE '2026-06-01' AND DATE '2026-06-28'),
ina AS (SELECT date, location_id, revenue, attendance FROM sa WHERE date BETWEEN DATE '2026-06-01' AND DATE '2026-06-28'),
lf AS (SELECT kl.id AS location_id,
              CASE WHEN k.date IS NULL THEN CAST(2500.00 AS DECIMAL(10,2)) ELSE k.revenue END AS r,
              CASE WHEN k.date IS NULL THEN 150 ELSE k.attendance END AS a
       FROM kl LEFT JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY date DESC) AS n
                                         FROM sf WHERE date < DATE '2026-06-01') WHERE n = 1) k ON k.location_id = kl.id),
clubs AS (SELECT lf.location_id, lf.r, lf.a, {_OWN_FACTOR.format('d.revenue_factor')} AS rf,
                 {_OWN_FACTOR.format('d.attendance_factor')} AS af
          FROM lf LEFT JOIN plan_drivers d ON d.location_id = lf.location_id),
chain(location_id, date, r, a, rf, af, rolled) AS (
  SELECT location_id, DATE '2026-05-31', r, a, rf, af, false FROM clubs
  UNION ALL
  SELECT c.location_id, CAST(c.date + 1 AS DATE),
         CASE WHEN i.location_id IS NOT NULL THEN i.revenue ELSE CAST(round(c.r * c.rf, 2) AS DECIMAL(10,2)) END,
         CASE WHEN i.location_id IS NOT NULL THEN i.attendance
              ELSE CAST(trunc(CAST(c.a AS DECIMAL(12,0)) * c.af) AS INTEGER) END,
         c.rf, c.af, i.location_id IS NULL
  FROM chain c LEFT JOIN inf i ON i.location_id = c.location_id AND i.date = c.date + 1
  WHERE c.date < DATE '2026-06-28'),
rolled AS (SELECT date, location_id, r AS revenue, a AS attendance FROM chain WHERE rolled),
dayf AS (SELECT * FROM inf UNION ALL SELECT * FROM rolled),
pairs AS (SELECT f.date, {_pct('CAST(a.revenue * 100 AS BIGINT)', 'CAST(f.revenue * 100 AS BIGINT)')} AS pct
          FROM dayf f JOIN ina a USING (date, location_id) JOIN kl ON kl.id = f.location_id)
SELECT days.date,
       (SELECT count(*) FROM inf WHERE inf.date = days.date) AS flash_appended,
       (SELECT count(*) FROM ina WHERE ina.date = days.date) AS actuals_appended,
       (SELECT count(*) FROM rolled WHERE rolled.date = days.date) AS rolled_projections,
       CASE WHEN (SELECT count(DISTINCT location_id) FROM dayf WHERE dayf.date = days.date) <> (SELECT count(*) FROM kl)
              OR (SELECT count(DISTINCT location_id) FROM ina WHERE ina.date = days.date) <> (SELECT count(*) FROM kl)
            THEN 'row_count_mismatch'
            WHEN (SELECT count(*) FROM ina WHERE ina.date = days.date AND revenue < 0) > 0 THEN 'invalid_revenue'
            ELSE 'ok' END AS status,
       (SELECT count(*) FROM pairs WHERE pairs.date = days.date AND abs(pct) >= 15) AS anomalies
FROM days"""

ANOMALY_ALERT_LATENCY_SQL = VARIANCE_CTE + """
, ff AS (SELECT date, location_id, min(loaded_at) AS t FROM daily_flash GROUP BY 1, 2),
fa1 AS (SELECT date, location_id, min(loaded_at) AS t FROM daily_actuals GROUP BY 1, 2)
SELECT fa.date, fa.location_id, fa.anomaly_type, ff.t AS flash_loaded_at, fa1.t AS actual_loaded_at,
       greatest(ff.t, fa1.t) AS decided_at,
       CAST(floor((epoch_us(greatest(ff.t, fa1.t)) - CAST(epoch(CAST(fa.date AS TIMESTAMP)) AS BIGINT) * 1000000)
                  / 3600000000) AS BIGINT) AS hours_after_day_start
FROM fa JOIN ff USING (date, location_id) JOIN fa1 USING (date, location_id)"""

SCENARIO_VARIANCE_BY_LOCATION_SQL = f"""
WITH o AS (
  SELECT s.scenario_id, f.location_id, f.projected_revenue,
         CAST(round(f.projected_revenue * (1 + {_FACTOR.format('s.revenue_deviation')}), 2) AS DECIMAL(10,2)) AS r
  FROM {KEPT_FLASH} f JOIN locations l ON l.id = f.location_id, scenarios s),
p AS (SELECT *, {_pct('CAST(r * 100 AS BIGINT)', 'CAST(projected_revenue * 100 AS BIGINT)')} AS pct FROM o),
g AS (SELECT scenario_id, location_id, count(*) AS days,
             CAST(coalesce(sum(projected_revenue), 0) AS DECIMAL(20,2)) AS tp,
             CAST(coalesce(sum(r), 0) AS DECIMAL(20,2)) AS tr,
             count(pct) FILTER (WHERE abs(pct) >= 15) AS flagged_days
      FROM p GROUP BY scenario_id, location_id)
SELECT scenario_id, location_id, days, tp AS total_projected_revenue, tr AS total_outcome_revenue,
       {_pct('CAST(tr * 100 AS HUGEINT)', 'CAST(tp * 100 AS HUGEINT)')} AS revenue_variance_pct, flagged_days
FROM g"""

RECONCILIATION_HISTORY_SQL = f"""
WITH f AS (SELECT * FROM daily_flash QUALIFY row_number() OVER (PARTITION BY date, location_id, loaded_at
             ORDER BY projected_revenue NULLS LAST, projected_attendance NULLS LAST) = 1),
a AS (SELECT * FROM daily_actuals QUALIFY row_number() OVER (PARTITION BY date, location_id, loaded_at
             ORDER BY actual_revenue NULLS LAST, actual_attendance NULLS LAST) = 1),
moments AS (SELECT date, location_id, loaded_at AS moment FROM f UNION SELECT date, location_id, loaded_at FROM a),
states AS (SELECT m.*, f.projected_revenue AS pr, f.projected_attendance AS pa, a.actual_revenue AS ar, a.actual_attendance AS aa
  FROM moments m ASOF JOIN f ON m.date = f.date AND m.location_id = f.location_id AND m.moment >= f.loaded_at
  ASOF JOIN a ON m.date = a.date AND m.location_id = a.location_id AND m.moment >= a.loaded_at),
marked AS (SELECT *, row_number() OVER w = 1 OR pr IS DISTINCT FROM lag(pr) OVER w OR pa IS DISTINCT FROM lag(pa) OVER w
             OR ar IS DISTINCT FROM lag(ar) OVER w OR aa IS DISTINCT FROM lag(aa) OVER w AS starts
  FROM states WHERE location_id IN (SELECT id FROM locations) WINDOW w AS (PARTITION BY date, location_id ORDER BY moment))
SELECT date, location_id, moment AS known_from, lead(moment) OVER (PARTITION BY date, location_id ORDER BY moment) AS known_to,
       pr AS projected_revenue, ar AS actual_revenue, pa AS projected_attendance, aa AS actual_attendance,
       {_pct('CAST(ar * 100 AS BIGINT)', 'CAST(pr * 100 AS BIGINT)')} AS revenue_variance_pct
FROM marked WHERE starts"""


def _typed(pct: str) -> str:
    return f"CASE WHEN {pct} >= 15 THEN 'over_projection' WHEN {pct} <= -15 THEN 'under_projection' END"


def _last(table: str, rev: str, att: str) -> str:
    return (f"(SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY date, location_id "
            f"ORDER BY loaded_at DESC, {rev} ASC NULLS LAST, {att} ASC NULLS LAST) = 1)")


RESTATEMENT_IMPACT_SQL = VARIANCE_CTE + f"""
, latest AS (SELECT f.date, f.location_id, {_pct('CAST(a.actual_revenue * 100 AS BIGINT)', 'CAST(f.projected_revenue * 100 AS BIGINT)')} AS pct
   FROM {_last('daily_flash', 'projected_revenue', 'projected_attendance')} f
   JOIN {_last('daily_actuals', 'actual_revenue', 'actual_attendance')} a USING (date, location_id))
SELECT * FROM (SELECT date, location_id, revenue_variance_pct AS first_variance_pct, pct AS last_variance_pct,
                      {_typed('revenue_variance_pct')} AS first_anomaly_type, {_typed('pct')} AS last_anomaly_type
               FROM dv JOIN latest USING (date, location_id))
WHERE first_anomaly_type IS DISTINCT FROM last_anomaly_type"""

MONTH_END_CLOSE_SQL = f"""
WITH may_flash AS (SELECT * FROM daily_flash WHERE date BETWEEN '2026-05-01' AND '2026-05-31'),
may_actuals AS (SELECT * FROM daily_actuals WHERE date BETWEEN '2026-05-01' AND '2026-05-31'),
in_time_flash AS (SELECT * FROM may_flash WHERE loaded_at < TIMESTAMPTZ '2026-06-03 00:00:00+00'),
in_time_actuals AS (SELECT * FROM may_actuals WHERE loaded_at < TIMESTAMPTZ '2026-06-03 00:00:00+00'),
closed AS (SELECT date, location_id, projected_revenue AS p, actual_revenue AS a
  FROM {_kept('in_time_flash', 'projected_revenue', 'projected_attendance')} JOIN {_kept('in_time_actuals', 'actual_revenue', 'actual_attendance')} USING (date, location_id)),
late AS (SELECT date, location_id, projected_revenue AS p, actual_revenue AS a
  FROM {_kept('may_flash', 'projected_revenue', 'projected_attendance')} JOIN {_kept('may_actuals', 'actual_revenue', 'actual_attendance')} USING (date, location_id)
  WHERE (date, location_id) NOT IN (SELECT (date, location_id) FROM closed)),
c AS (SELECT location_id, count(*) AS n, sum(p) AS p, sum(a) AS a FROM closed GROUP BY 1),
l AS (SELECT location_id, count(*) AS n, sum(p) AS p, sum(a) AS a FROM late GROUP BY 1)
SELECT id AS location_id, coalesce(c.n, 0) AS closed_days, coalesce(c.p, 0) AS closed_projected_revenue, coalesce(c.a, 0) AS closed_actual_revenue,
       coalesce(l.n, 0) AS late_days, coalesce(l.p, 0) AS late_projected_revenue, coalesce(l.a, 0) AS late_actual_revenue,
       31 - coalesce(c.n, 0) - coalesce(l.n, 0) AS open_days
FROM locations LEFT JOIN c ON c.location_id = id LEFT JOIN l ON l.location_id = id"""

SYSTEMATIC_MISSES_SQL = VARIANCE_CTE + f"""
, r AS (SELECT city, location_id, isodow(date) AS weekday, projected_revenue AS p, actual_revenue AS a FROM dvx WHERE p IS NOT NULL AND a IS NOT NULL),
g AS (SELECT 0 AS level, NULL AS city, NULL AS location_id, NULL AS weekday, count(*) AS days, sum(p) AS p, sum(a) AS a FROM r
  UNION ALL SELECT 0, NULL, NULL, weekday, count(*), sum(p), sum(a) FROM r GROUP BY weekday
  UNION ALL SELECT 1, city, NULL, NULL, count(*), sum(p), sum(a) FROM r WHERE city IS NOT NULL GROUP BY city
  UNION ALL SELECT 1, city, NULL, weekday, count(*), sum(p), sum(a) FROM r WHERE city IS NOT NULL GROUP BY city, weekday
  UNION ALL SELECT 2, any_value(city), location_id, NULL, count(*), sum(p), sum(a) FROM r GROUP BY location_id
  UNION ALL SELECT 2, any_value(city), location_id, weekday, count(*), sum(p), sum(a) FROM r GROUP BY location_id, weekday),
q AS (SELECT *, {_pct('CAST(a * 100 AS HUGEINT)', 'CAST(p * 100 AS HUGEINT)')} AS pct FROM g WHERE days >= 10 AND p > 0 AND abs(pct) >= 5)
SELECT city, location_id, weekday, days, p AS total_projected_revenue, a AS total_actual_revenue, pct AS variance_pct FROM q
WHERE NOT EXISTS (SELECT 1 FROM q AS b WHERE sign(b.pct) = sign(q.pct)
  AND (b.level < q.level OR (b.level = q.level AND b.weekday IS NULL AND q.weekday IS NOT NULL))
  AND (b.city IS NULL OR b.city = q.city) AND (b.location_id IS NULL OR b.location_id = q.location_id) AND (b.weekday IS NULL OR b.weekday = q.weekday))"""


def _monthly_factor(measure: str) -> str:
    pairs = f"FILTER (WHERE next_date = date + 1 AND {measure} IS NOT NULL AND next_{measure} IS NOT NULL)"
    later, earlier = f"sum(CAST(next_{measure} * 100 AS HUGEINT)) {pairs}", f"sum(CAST({measure} * 100 AS HUGEINT)) {pairs}"
    millionths = f"(sign({later}) * ((abs({later}) * 2000000 + {earlier}) // nullif(2 * {earlier}, 0)))"
    return f"CASE WHEN {earlier} > 0 THEN greatest(980000, least(1030000, {millionths})) / 1000000.0 ELSE 1 END"


DATED_PLAN_DRIVERS_SQL = f"""
WITH kf AS {KEPT_FLASH},
r AS (SELECT location_id, date, date_trunc('month', date) AS month, projected_revenue AS revenue, projected_attendance AS attendance,
        lead(date) OVER w AS next_date, lead(projected_revenue) OVER w AS next_revenue, lead(projected_attendance) OVER w AS next_attendance
  FROM kf WHERE location_id IN (SELECT id FROM locations) WINDOW w AS (PARTITION BY location_id, date_trunc('month', date) ORDER BY date))
SELECT location_id, CAST(month + INTERVAL 1 MONTH AS DATE) AS valid_from, CAST(month + INTERVAL 2 MONTH - INTERVAL 1 DAY AS DATE) AS valid_to,
       CAST({_monthly_factor('revenue')} AS DOUBLE) AS revenue_factor, CAST({_monthly_factor('attendance')} AS DOUBLE) AS attendance_factor
FROM r GROUP BY location_id, month"""

MEMBER_CLEANUP_SQL = """
WITH m AS (SELECT DISTINCT ON (id) id, location_id, join_date, status AS delivered,
  translate(regexp_replace(status, '^[\\s\\p{Z}\\x{0085}\\x{000B}]+|[\\s\\p{Z}\\x{0085}\\x{000B}]+$', '', 'g'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS plain FROM members),
s AS (SELECT *, CASE WHEN plain IN ('active', 'cancelled', 'frozen') THEN plain END AS status FROM m)
SELECT id, location_id, join_date, status, coalesce(status <> delivered, false) AS repaired,
       CASE WHEN location_id NOT IN (SELECT id FROM locations) THEN 'unknown_location' WHEN join_date IS NULL THEN 'no_join_date'
            WHEN status IS NULL THEN 'unclear_status' END AS issue
FROM s"""

SILENT_FEED_ALERTS_SQL = """
WITH r AS (SELECT date, location_id, loaded_at, 'daily_flash' AS feed FROM daily_flash UNION ALL SELECT date, location_id, loaded_at, 'daily_actuals' FROM daily_actuals),
k AS (SELECT date, location_id, min(loaded_at) AS first_loaded_at, min(loaded_at) + INTERVAL 48 HOUR AS deadline FROM r
      WHERE location_id IN (SELECT id FROM locations) GROUP BY 1, 2)
SELECT date, location_id, CASE WHEN min(feed) = 'daily_flash' THEN 'daily_actuals' ELSE 'daily_flash' END AS silent_feed, first_loaded_at, deadline
FROM k JOIN r USING (date, location_id) WHERE r.loaded_at <= deadline AND deadline < (SELECT max(loaded_at) FROM r)
GROUP BY ALL HAVING count(DISTINCT feed) = 1"""
