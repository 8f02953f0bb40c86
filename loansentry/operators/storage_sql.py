"""Reference SQL for the storage, view, export and row-level jobs, for DuckDB tests."""

from __future__ import annotations

from loansentry import schemas
from loansentry.operators import history_sql, portfolio_sql
from loansentry.operators.checks_sql import RUN_CHECK_SUITE_SQL
from loansentry.operators.sql_text import RUN_ID, iso_date, scanned_loans_cte, sql_list

SCAN_LOANS_SQL = f"WITH {scanned_loans_cte()} SELECT * FROM loans"

ROWS_LOADED_SQL = "SELECT COUNT(*) AS rows_loaded FROM raw_loans"

_RESULT_COLUMNS = ", ".join(schemas.RESULT_COLUMNS)

APPEND_RESULTS_SQL = f"""SELECT {_RESULT_COLUMNS} FROM dq_results
UNION ALL
SELECT '{RUN_ID}' AS run_id, check_name, table_name, column_name, status, records_checked, records_failed,
       failure_rate, details, checked_at
FROM (SELECT DISTINCT * FROM dq_results WHERE run_id = (SELECT MAX(run_id) FROM dq_results))"""

LOG_CHECK_RUN_SQL = f"SELECT {_RESULT_COLUMNS} FROM dq_results UNION ALL SELECT * FROM ({RUN_CHECK_SUITE_SQL})"

_VIEWS = [
    ("v_risk_tier_summary", portfolio_sql.RISK_TIER_SUMMARY_SQL),
    ("v_sector_exposure", portfolio_sql.SECTOR_EXPOSURE_SQL),
    ("v_daily_portfolio", portfolio_sql.DAILY_PORTFOLIO_SQL),
    ("v_dq_health", history_sql.DQ_HEALTH_LATEST_SQL),
]

REGISTER_VIEWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS view_name, (SELECT COUNT(*) FROM ({sql})) AS row_count" for name, sql in _VIEWS
)

LOAD_VIEWS_SQL = f"""SELECT view_name, TRUE AS available, row_count, row_count > 0 AS has_rows
FROM ({REGISTER_VIEWS_SQL})"""

_EXPORTS = [
    ("dq_summary", history_sql.DQ_SUMMARY_EXPORT_SQL),
    ("risk_tier_summary", portfolio_sql.RISK_TIER_SUMMARY_SQL),
    ("sector_exposure", portfolio_sql.SECTOR_EXPOSURE_SQL),
    ("daily_portfolio", portfolio_sql.DAILY_PORTFOLIO_SQL),
    ("dq_trend", history_sql.DQ_TREND_SQL),
]

EXPORT_DASHBOARD_BUNDLE_SQL = "SELECT * FROM (" + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS export_name, (SELECT COUNT(*) FROM ({sql})) AS rows_written" for name, sql in _EXPORTS
) + ") WHERE rows_written > 0"

# A row fails a row-level check when any of these holds (on NaN-as-null values).
_ROW_FAILURE = " OR ".join(
    [
        *[f"{c} IS NULL" for c in schemas.CRITICAL_COLUMNS],
        "loan_amount < 0",
        "exposure_at_default < 0",
        "pd_score < 0 OR pd_score > 1",
        "lgd_score < 0 OR lgd_score > 1",
        f"(risk_rating IS NOT NULL AND risk_rating NOT IN ({sql_list(schemas.RISK_RATINGS)}))",
        f"(currency IS NOT NULL AND currency NOT IN ({sql_list(schemas.APPROVED_CURRENCIES)}))",
        f"{iso_date('maturity_date')} <= {iso_date('origination_date')}",
        "(status = 'DEFAULTED' AND pd_score < 0.05)",
    ]
)
ROW_FAILS = f"COALESCE({_ROW_FAILURE}, FALSE)"
_NULL_CRITICAL = " OR ".join(f"{c} IS NULL" for c in schemas.CRITICAL_COLUMNS)

# Clean rows carry no NaN (every double column is critical), so the scanned values are the raw ones.
CLEAN_LOAN_SNAPSHOT_SQL = f"""WITH {scanned_loans_cte()}
SELECT {", ".join(schemas.LOAN_COLUMNS)} FROM (
  SELECT *, {ROW_FAILS} AS fails, COUNT(*) OVER (PARTITION BY loan_id) AS n FROM loans
) WHERE NOT fails AND n = 1"""

LOAD_QUALITY_BY_HOUR_SQL = f"""WITH {scanned_loans_cte()}
SELECT date_trunc('hour', CASE WHEN regexp_matches(loaded_at, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$')
                               THEN TRY_STRPTIME(loaded_at, '%Y-%m-%d %H:%M:%S') END) AS load_hour,
       COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE {ROW_FAILS}) AS failing_rows,
       COUNT(*) FILTER (WHERE {_NULL_CRITICAL}) AS null_critical
FROM loans GROUP BY 1"""

RUN_CONFIGURED_SUITE_SQL = f"""SELECT r.rule_id, s.run_id, s.check_name, s.column_name, s.status, s.records_checked,
       s.records_failed, s.failure_rate, s.checked_at
FROM ({RUN_CHECK_SUITE_SQL}) s
JOIN dq_rules r ON r.check_name = s.check_name AND r.column_name = s.column_name AND r.enabled"""
