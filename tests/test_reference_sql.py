"""Each job against its reference SQL, run in DuckDB over the same Parquet files."""

from __future__ import annotations

import duckdb
import pytest

from result_compare import as_multiset
from tallyspark.operators import reference_sql as ref
from tallyspark.plans import jobs

TABLES = ("locations", "members", "daily_flash", "daily_actuals", "plan_drivers", "scenarios")

CASES = {
    "daily_variance": ref.DAILY_VARIANCE_SQL,
    "flagged_anomalies": ref.FLAGGED_ANOMALIES_SQL,
    "anomalies_for_date": ref.ANOMALIES_FOR_DATE_SQL,
    "anomaly_table": ref.ANOMALY_TABLE_SQL,
    "location_options": ref.LOCATION_OPTIONS_SQL,
    "variance_for_location": ref.VARIANCE_FOR_LOCATION_SQL,
    "summary_kpis": ref.SUMMARY_KPIS_SQL,
    "kpis_per_location": ref.KPIS_PER_LOCATION_SQL,
    "revenue_trend": ref.REVENUE_TREND_SQL,
    "avg_variance_by_location": ref.AVG_VARIANCE_BY_LOCATION_SQL,
    "monthly_variance_by_location": ref.MONTHLY_VARIANCE_BY_LOCATION_SQL,
    "city_variance_rollup": ref.CITY_VARIANCE_ROLLUP_SQL,
    "weekly_variance_by_location": ref.WEEKLY_VARIANCE_BY_LOCATION_SQL,
    "weekday_variance_pattern": ref.WEEKDAY_VARIANCE_PATTERN_SQL,
    "daily_total_trend": ref.DAILY_TOTAL_TREND_SQL,
    "anomaly_rate_by_location": ref.ANOMALY_RATE_BY_LOCATION_SQL,
    "anomaly_counts_by_date": ref.ANOMALY_COUNTS_BY_DATE_SQL,
    "variance_histogram": ref.VARIANCE_HISTOGRAM_SQL,
    "threshold_sensitivity": ref.THRESHOLD_SENSITIVITY_SQL,
    "forecast_accuracy": ref.FORECAST_ACCURACY_SQL,
    "rolling_variance_7d": ref.ROLLING_VARIANCE_7D_SQL,
    "month_to_date_revenue": ref.MONTH_TO_DATE_REVENUE_SQL,
    "worst_days_per_location": ref.WORST_DAYS_PER_LOCATION_SQL,
    "top_locations_by_abs_variance": ref.TOP_LOCATIONS_BY_ABS_VARIANCE_SQL,
    "anomaly_streaks": ref.ANOMALY_STREAKS_SQL,
    "location_variance_zscore": ref.LOCATION_VARIANCE_ZSCORE_SQL,
    "members_by_status": ref.MEMBERS_BY_STATUS_SQL,
    "active_members_per_location": ref.ACTIVE_MEMBERS_PER_LOCATION_SQL,
    "member_join_cohorts": ref.MEMBER_JOIN_COHORTS_SQL,
    "member_duplicates": ref.MEMBER_DUPLICATES_SQL,
    "location_name_collisions": ref.LOCATION_NAME_COLLISIONS_SQL,
    "status_off_vocabulary": ref.STATUS_OFF_VOCABULARY_SQL,
    "members_per_city": ref.MEMBERS_PER_CITY_SQL,
    "revenue_per_member": ref.REVENUE_PER_MEMBER_SQL,
    "first_arrival_facts": ref.FIRST_ARRIVAL_FACTS_SQL,
    "invalid_actuals": ref.INVALID_ACTUALS_SQL,
    "unmatched_projections": ref.UNMATCHED_PROJECTIONS_SQL,
    "unmatched_actuals": ref.UNMATCHED_ACTUALS_SQL,
    "reconciliation_coverage": ref.RECONCILIATION_COVERAGE_SQL,
    "fact_table_profile": ref.FACT_TABLE_PROFILE_SQL,
    "constraint_violations": ref.CONSTRAINT_VIOLATIONS_SQL,
    "orphan_fact_rows": ref.ORPHAN_FACT_ROWS_SQL,
    "late_arrivals": ref.LATE_ARRIVALS_SQL,
    "late_projections": ref.LATE_PROJECTIONS_SQL,
    "validate_days": ref.VALIDATE_DAYS_SQL,
    "missing_days": ref.MISSING_DAYS_SQL,
    "data_freshness": ref.DATA_FRESHNESS_SQL,
    "latest_flash": ref.LATEST_FLASH_SQL,
    "insert_if_absent": ref.INSERT_IF_ABSENT_SQL,
    "assign_ids": ref.ASSIGN_IDS_SQL,
    "restated_facts": ref.RESTATED_FACTS_SQL,
    "fact_duplication_summary": ref.FACT_DUPLICATION_SUMMARY_SQL,
    "conform_schema": ref.CONFORM_SCHEMA_SQL,
    "apply_deviation": ref.APPLY_DEVIATION_SQL,
    "anomaly_digest": ref.ANOMALY_DIGEST_SQL,
    "kpi_display_labels": ref.KPI_DISPLAY_LABELS_SQL,
    "validation_messages": ref.VALIDATION_MESSAGES_SQL,
    "roll_forward_projection": ref.ROLL_FORWARD_PROJECTION_SQL,
    "roll_forward_horizon": ref.ROLL_FORWARD_HORIZON_SQL,
    "trend_projection": ref.TREND_PROJECTION_SQL,
    "scenario_outcomes": ref.SCENARIO_OUTCOMES_SQL,
    "attendance_per_active_member": ref.ATTENDANCE_PER_ACTIVE_MEMBER_SQL,
    "quarantine_bad_rows": ref.QUARANTINE_BAD_ROWS_SQL,
    "history_bulk_load": ref.HISTORY_BULK_LOAD_SQL,
    "daily_fact_ingest": ref.DAILY_FACT_INGEST_SQL,
    "dashboard_refresh": ref.DASHBOARD_REFRESH_SQL,
    "variance_incremental_merge": ref.VARIANCE_INCREMENTAL_MERGE_SQL,
    "daily_run": ref.DAILY_RUN_SQL,
    "backfill_days": ref.BACKFILL_DAYS_SQL,
    "anomaly_alert_latency": ref.ANOMALY_ALERT_LATENCY_SQL,
    "scenario_variance_by_location": ref.SCENARIO_VARIANCE_BY_LOCATION_SQL,
    "reconciliation_history": ref.RECONCILIATION_HISTORY_SQL,
    "restatement_impact": ref.RESTATEMENT_IMPACT_SQL,
    "month_end_close": ref.MONTH_END_CLOSE_SQL,
    "systematic_misses": ref.SYSTEMATIC_MISSES_SQL,
    "dated_plan_drivers": ref.DATED_PLAN_DRIVERS_SQL,
    "member_cleanup": ref.MEMBER_CLEANUP_SQL,
}


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, folder, name):
    got = getattr(jobs, name)(spark, folder)
    expected = duck(folder).execute(CASES[name]).fetchall()
    rows = got.collect()
    assert len(got.columns) == len(duck(folder).execute(CASES[name]).description)
    assert as_multiset(rows) == as_multiset(expected)
