"""Reference SQL for the reports over the result history, for DuckDB tests."""

from __future__ import annotations

from loansentry.operators.sql_text import grade, pct, rate, rounded_mean, rounded_ratio

_DEDUPED = "h AS (SELECT DISTINCT * FROM dq_results)"
_RUNS = "runs AS (SELECT run_id, MIN(checked_at) AS run_time FROM h GROUP BY run_id)"
_LATEST = f"{_DEDUPED}, {_RUNS}, latest AS (SELECT run_id FROM runs ORDER BY run_time DESC, run_id DESC LIMIT 1)"
_HEALTH_COLUMNS = (
    "check_name, table_name, column_name, status, records_checked, records_failed, "
    f"{pct('failure_rate', 2)} AS failure_pct, details, checked_at"
)
_SUITE_ORDER = """CASE check_name
  WHEN 'NULL_COMPLETENESS' THEN list_position(['loan_id','customer_id','loan_amount','risk_rating','pd_score','lgd_score',
                                               'exposure_at_default','origination_date','status'], column_name)
  WHEN 'NEGATIVE_VALUE' THEN 9 + list_position(['loan_amount','exposure_at_default'], column_name)
  WHEN 'RANGE_VALIDATION' THEN 11 + list_position(['pd_score','lgd_score'], column_name)
  WHEN 'DUPLICATE_ID' THEN 14 WHEN 'REFERENTIAL_INTEGRITY' THEN 15 WHEN 'DATE_LOGIC' THEN 16
  WHEN 'CROSS_FIELD_DEFAULT_PD' THEN 17 WHEN 'CURRENCY_WHITELIST' THEN 18 END"""

DQ_HEALTH_LATEST_SQL = f"WITH {_LATEST} SELECT {_HEALTH_COLUMNS} FROM h WHERE run_id IN (SELECT run_id FROM latest)"

DQ_HEALTH_MAX_RUN_ID_SQL = f"WITH {_DEDUPED} SELECT {_HEALTH_COLUMNS} FROM h WHERE run_id = (SELECT MAX(run_id) FROM h)"

STATUS_COUNTS_SQL = f"""WITH {_LATEST}
SELECT status, COUNT(*) AS count FROM h WHERE run_id IN (SELECT run_id FROM latest) GROUP BY status ORDER BY status"""

DQ_ISSUES_SQL = f"""WITH {_LATEST}
SELECT status, check_name, column_name, details FROM h
WHERE run_id IN (SELECT run_id FROM latest) AND status IN ('WARN', 'FAIL')
ORDER BY {_SUITE_ORDER}"""

_OVERALL = "CASE WHEN fail_count > 0 THEN 'FAIL' WHEN warn_count > 0 THEN 'WARN' ELSE 'PASS' END"
_COUNTS = """COUNT(*) FILTER (WHERE status = 'PASS') AS pass_count,
       COUNT(*) FILTER (WHERE status = 'WARN') AS warn_count,
       COUNT(*) FILTER (WHERE status = 'FAIL') AS fail_count,
       COUNT(*) AS total_checks"""

DQ_SCORECARD_SQL = f"""WITH {_LATEST},
c AS (SELECT {_COUNTS} FROM h WHERE run_id IN (SELECT run_id FROM latest))
SELECT pass_count, warn_count, fail_count, total_checks, {_OVERALL} AS overall_status FROM c"""

DQ_SUMMARY_EXPORT_SQL = f"""WITH {_LATEST}
SELECT check_name, column_name, status, records_checked, records_failed, {pct('failure_rate', 2)} AS failure_pct,
       details, checked_at,
       CAST(CASE status WHEN 'FAIL' THEN 3 WHEN 'WARN' THEN 2 WHEN 'PASS' THEN 1 END AS INTEGER) AS severity
FROM h WHERE run_id IN (SELECT run_id FROM latest)
ORDER BY failure_pct DESC NULLS LAST, check_name, column_name"""

DQ_TREND_SQL = f"""WITH {_DEDUPED}
SELECT run_id, MIN(checked_at) AS checked_at, {_COUNTS},
       {rounded_mean('failure_rate * 100', 4, 6)} AS avg_failure_pct
FROM h GROUP BY run_id, CAST(checked_at AS DATE)
ORDER BY checked_at, run_id"""

_PER_RUN = f"""per_run AS (
  SELECT run_id, MIN(checked_at) AS run_time, {_COUNTS}
  FROM h GROUP BY run_id
),
worst AS (
  SELECT run_id, check_name AS worst_check FROM (
    SELECT run_id, check_name, ROW_NUMBER() OVER (PARTITION BY run_id ORDER BY failure_rate DESC, check_name, column_name) AS k
    FROM h) WHERE k = 1
)"""

SCORECARD_HISTORY_SQL = f"""WITH {_DEDUPED}, {_PER_RUN}
SELECT p.run_id, run_time, pass_count, warn_count, fail_count, total_checks, {_OVERALL} AS overall_status, worst_check
FROM per_run p JOIN worst w ON p.run_id = w.run_id"""

CHECK_TREND_SQL = f"""WITH {_DEDUPED}
SELECT check_name, column_name, COUNT(*) AS runs,
       COUNT(*) FILTER (WHERE status = 'WARN') AS warn_runs,
       COUNT(*) FILTER (WHERE status = 'FAIL') AS fail_runs,
       {rounded_mean('failure_rate', 6, 6)} AS mean_rate,
       MAX(failure_rate) AS max_rate,
       MAX(checked_at) FILTER (WHERE status = 'FAIL') AS last_fail_at
FROM h GROUP BY check_name, column_name"""

NEWLY_FAILING_CHECKS_SQL = f"""WITH {_DEDUPED}, {_RUNS},
ranked AS (SELECT run_id, ROW_NUMBER() OVER (ORDER BY run_time DESC, run_id DESC) AS k FROM runs),
latest AS (SELECT h.* FROM h JOIN ranked r ON h.run_id = r.run_id AND r.k = 1),
previous AS (SELECT h.* FROM h JOIN ranked r ON h.run_id = r.run_id AND r.k = 2)
SELECT l.check_name, l.column_name, p.status AS previous_status, l.status AS latest_status,
       p.failure_rate AS previous_rate, l.failure_rate AS latest_rate
FROM latest l LEFT JOIN previous p ON l.check_name = p.check_name AND l.column_name = p.column_name
WHERE (p.status IS NULL AND l.status IN ('WARN', 'FAIL'))
   OR (p.status IS NOT NULL AND
       CASE l.status WHEN 'PASS' THEN 1 WHEN 'WARN' THEN 2 WHEN 'FAIL' THEN 3 END >
       CASE p.status WHEN 'PASS' THEN 1 WHEN 'WARN' THEN 2 WHEN 'FAIL' THEN 3 END)"""

MONTHLY_QUALITY_SUMMARY_SQL = f"""WITH {_DEDUPED},
per_run AS (
  SELECT run_id, CAST(date_trunc('month', MIN(checked_at)) AS DATE) AS month,
         CASE WHEN COUNT(*) FILTER (WHERE status = 'FAIL') > 0 THEN 'FAIL'
              WHEN COUNT(*) FILTER (WHERE status = 'WARN') > 0 THEN 'WARN' ELSE 'PASS' END AS overall
  FROM h GROUP BY run_id
),
per_month AS (
  SELECT month, COUNT(*) AS runs, COUNT(*) FILTER (WHERE overall = 'PASS') AS pass_runs,
         COUNT(*) FILTER (WHERE overall = 'WARN') AS warn_runs, COUNT(*) FILTER (WHERE overall = 'FAIL') AS fail_runs
  FROM per_run GROUP BY month
),
per_check AS (
  SELECT month, check_name, COUNT(*) AS check_results, {rounded_mean('failure_rate', 6, 6)} AS mean_rate
  FROM h JOIN per_run USING (run_id) GROUP BY month, check_name
)
SELECT c.month, check_name, runs, pass_runs, warn_runs, fail_runs, check_results, mean_rate
FROM per_check c JOIN per_month m ON c.month = m.month"""

RUN_OVER_RUN_DELTA_SQL = f"""WITH {_DEDUPED},
per_run AS (
  SELECT run_id, MIN(checked_at) AS run_time, {_COUNTS}, MAX(records_checked) AS max_records_checked
  FROM h GROUP BY run_id
)
SELECT run_id, run_time, pass_count, warn_count, fail_count,
       warn_count - LAG(warn_count) OVER w AS warn_delta,
       fail_count - LAG(fail_count) OVER w AS fail_delta,
       max_records_checked - LAG(max_records_checked) OVER w AS records_checked_delta
FROM per_run WINDOW w AS (ORDER BY run_time, run_id)
ORDER BY run_time, run_id"""

REGRADE_HISTORY_SQL = f"""WITH {_DEDUPED}
SELECT run_id, check_name, column_name, status AS stored_status,
       {grade(rate('records_failed', 'records_checked'))} AS expected_status,
       CAST({rounded_ratio('records_failed', 'records_checked')} AS DOUBLE) AS expected_rate,
       COALESCE(status = {grade(rate('records_failed', 'records_checked'))}
                AND failure_rate = {rounded_ratio('records_failed', 'records_checked')}, FALSE) AS consistent
FROM h"""

DEDUPE_HISTORY_SQL = "SELECT DISTINCT * FROM dq_results"
