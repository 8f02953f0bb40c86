"""Every job with reference SQL returns exactly what the SQL states, on clean and odd tables."""

from __future__ import annotations

import pytest

from loansentry import jobs
from loansentry.operators import changefeed_sql, checks_sql, history_sql, portfolio_sql, profile_sql, storage_sql
from tests.conftest import assert_same_rows, duck, tables_dir

CASES = {
    "check_nulls": (jobs.check_nulls, checks_sql.CHECK_NULLS_SQL),
    "check_negative": (jobs.check_negative, checks_sql.CHECK_NEGATIVE_SQL),
    "check_range": (jobs.check_range, checks_sql.CHECK_RANGE_SQL),
    "check_duplicates": (jobs.check_duplicates, checks_sql.CHECK_DUPLICATES_SQL),
    "check_referential": (jobs.check_referential, checks_sql.CHECK_REFERENTIAL_SQL),
    "check_date_logic": (jobs.check_date_logic, checks_sql.CHECK_DATE_LOGIC_SQL),
    "check_cross_field": (jobs.check_cross_field, checks_sql.CHECK_CROSS_FIELD_SQL),
    "check_currency": (jobs.check_currency, checks_sql.CHECK_CURRENCY_SQL),
    "run_check_suite": (jobs.run_check_suite, checks_sql.RUN_CHECK_SUITE_SQL),
    "check_results_table": (jobs.check_results_table, checks_sql.CHECK_RESULTS_TABLE_SQL),
    "suite_by_region": (jobs.suite_by_region, checks_sql.SUITE_BY_REGION_SQL),
    "suite_by_load_day": (jobs.suite_by_load_day, checks_sql.SUITE_BY_LOAD_DAY_SQL),
    "run_configured_suite": (jobs.run_configured_suite_job, storage_sql.RUN_CONFIGURED_SUITE_SQL),
    "risk_tier_summary": (jobs.risk_tier_summary, portfolio_sql.RISK_TIER_SUMMARY_SQL),
    "sector_exposure": (jobs.sector_exposure, portfolio_sql.SECTOR_EXPOSURE_SQL),
    "daily_portfolio": (jobs.daily_portfolio, portfolio_sql.DAILY_PORTFOLIO_SQL),
    "recent_daily_portfolio": (jobs.recent_daily_portfolio, portfolio_sql.RECENT_DAILY_PORTFOLIO_SQL),
    "customer_concentration": (jobs.customer_concentration, portfolio_sql.CUSTOMER_CONCENTRATION_SQL),
    "expected_loss_by_sector_rating": (
        jobs.expected_loss_by_sector_rating,
        portfolio_sql.EXPECTED_LOSS_BY_SECTOR_RATING_SQL,
    ),
    "default_rate_vs_pd": (jobs.default_rate_vs_pd, portfolio_sql.DEFAULT_RATE_VS_PD_SQL),
    "maturity_profile": (jobs.maturity_profile, portfolio_sql.MATURITY_PROFILE_SQL),
    "vintage_status_mix": (jobs.vintage_status_mix, portfolio_sql.VINTAGE_STATUS_MIX_SQL),
    "exposure_by_currency": (jobs.exposure_by_currency, portfolio_sql.EXPOSURE_BY_CURRENCY_SQL),
    "dq_health_latest": (jobs.dq_health_latest, history_sql.DQ_HEALTH_LATEST_SQL),
    "dq_health_max_run_id": (jobs.dq_health_max_run_id, history_sql.DQ_HEALTH_MAX_RUN_ID_SQL),
    "status_counts": (jobs.status_counts, history_sql.STATUS_COUNTS_SQL),
    "dq_issues": (jobs.dq_issues, history_sql.DQ_ISSUES_SQL),
    "dq_scorecard": (jobs.dq_scorecard, history_sql.DQ_SCORECARD_SQL),
    "dq_summary_export": (jobs.dq_summary_export, history_sql.DQ_SUMMARY_EXPORT_SQL),
    "dq_trend": (jobs.dq_trend, history_sql.DQ_TREND_SQL),
    "scorecard_history": (jobs.scorecard_history, history_sql.SCORECARD_HISTORY_SQL),
    "check_trend": (jobs.check_trend, history_sql.CHECK_TREND_SQL),
    "newly_failing_checks": (jobs.newly_failing_checks, history_sql.NEWLY_FAILING_CHECKS_SQL),
    "monthly_quality_summary": (jobs.monthly_quality_summary, history_sql.MONTHLY_QUALITY_SUMMARY_SQL),
    "run_over_run_delta": (jobs.run_over_run_delta, history_sql.RUN_OVER_RUN_DELTA_SQL),
    "regrade_history": (jobs.regrade_history, history_sql.REGRADE_HISTORY_SQL),
    "dedupe_history": (jobs.dedupe_history, history_sql.DEDUPE_HISTORY_SQL),
    "column_profile": (jobs.column_profile, profile_sql.COLUMN_PROFILE_SQL),
    "code_offenders": (jobs.code_offenders, profile_sql.CODE_OFFENDERS_SQL),
    "duplicate_loan_report": (jobs.duplicate_loan_report, profile_sql.DUPLICATE_LOAN_REPORT_SQL),
    "latest_loan_version": (jobs.latest_loan_version, changefeed_sql.LATEST_LOAN_VERSION_SQL),
    "dedupe_loan_updates": (jobs.dedupe_loan_updates, changefeed_sql.DEDUPE_LOAN_UPDATES_SQL),
    "latest_update_per_loan": (jobs.latest_update_per_loan, changefeed_sql.LATEST_UPDATE_PER_LOAN_SQL),
    "merge_loan_updates": (jobs.merge_loan_updates, changefeed_sql.MERGE_LOAN_UPDATES_SQL),
    "deleted_loans": (jobs.deleted_loans, changefeed_sql.DELETED_LOANS_SQL),
    "orphan_updates": (jobs.orphan_updates, changefeed_sql.ORPHAN_UPDATES_SQL),
    "update_latency_by_day": (jobs.update_latency_by_day, changefeed_sql.UPDATE_LATENCY_BY_DAY_SQL),
    "rating_migration_matrix": (jobs.rating_migration_matrix, changefeed_sql.RATING_MIGRATION_MATRIX_SQL),
    "check_merged_loans": (jobs.check_merged_loans, changefeed_sql.CHECK_MERGED_LOANS_SQL),
    "scan_loans": (jobs.scan_loans_job, storage_sql.SCAN_LOANS_SQL),
    "reload_table": (jobs.reload_table, storage_sql.ROWS_LOADED_SQL),
    "load_loan_snapshot": (jobs.load_loan_snapshot, storage_sql.ROWS_LOADED_SQL),
    "append_results": (jobs.append_results, storage_sql.APPEND_RESULTS_SQL),
    "log_check_run": (jobs.log_check_run, storage_sql.LOG_CHECK_RUN_SQL),
    "register_views": (jobs.register_views, storage_sql.REGISTER_VIEWS_SQL),
    "load_views": (jobs.load_views, storage_sql.LOAD_VIEWS_SQL),
    "export_dashboard_bundle": (jobs.export_dashboard_bundle, storage_sql.EXPORT_DASHBOARD_BUNDLE_SQL),
    "clean_loan_snapshot": (jobs.clean_loan_snapshot, storage_sql.CLEAN_LOAN_SNAPSHOT_SQL),
    "run_quality_end_to_end": (jobs.run_quality_end_to_end, checks_sql.RUN_CHECK_SUITE_SQL),
    "stream_check_suite": (jobs.stream_check_suite, checks_sql.RUN_CHECK_SUITE_SQL),
    "stream_daily_portfolio": (jobs.stream_daily_portfolio, portfolio_sql.DAILY_PORTFOLIO_SQL),
    "stream_merge_loan_updates": (jobs.stream_merge_loan_updates, changefeed_sql.MERGE_LOAN_UPDATES_SQL),
    "stream_update_counts_by_hour": (jobs.stream_update_counts_by_hour, changefeed_sql.UPDATE_COUNTS_BY_HOUR_SQL),
    "stream_load_quality_by_hour": (jobs.stream_load_quality_by_hour, storage_sql.LOAD_QUALITY_BY_HOUR_SQL),
    "pd_band_distribution": (jobs.pd_band_distribution, portfolio_sql.PD_BAND_DISTRIBUTION_SQL),
    "exposure_movement": (jobs.exposure_movement, changefeed_sql.EXPOSURE_MOVEMENT_SQL),
    "customer_rating_dispersion": (jobs.customer_rating_dispersion, portfolio_sql.CUSTOMER_RATING_DISPERSION_SQL),
    "status_migration_matrix": (jobs.status_migration_matrix, changefeed_sql.STATUS_MIGRATION_MATRIX_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, folder):
    job, sql = CASES[name]
    where = tables_dir(folder)
    expected = duck(where).execute(sql).df()
    assert_same_rows(job(spark, where), expected)
