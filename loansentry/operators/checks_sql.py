"""Reference SQL for the check suite, per family and grouped, for DuckDB tests.

Each statement returns the rows of the result history for run id
`sql_text.RUN_ID` and check time `sql_text.CHECKED_AT`, as the default jobs
stamp them.
"""

from __future__ import annotations

from loansentry import schemas
from loansentry.operators.sql_text import (
    CHECKED_AT,
    RUN_ID,
    grade,
    iso_date,
    rate,
    rounded_ratio,
    scanned_loans_cte,
    sql_list,
)

# (position, check, column, checked expression, failed expression, fail text, pass text)
_ROW_RULES = [
    *[
        (i + 1, "NULL_COMPLETENESS", c, "COUNT(*)", f"COUNT(*) FILTER (WHERE {c} IS NULL)", " null values found", "No nulls detected")
        for i, c in enumerate(schemas.CRITICAL_COLUMNS)
    ],
    (10, "NEGATIVE_VALUE", "loan_amount", "COUNT(*)", "COUNT(*) FILTER (WHERE loan_amount < 0)", " negative amounts detected", "All values positive"),
    (11, "NEGATIVE_VALUE", "exposure_at_default", "COUNT(*)", "COUNT(*) FILTER (WHERE exposure_at_default < 0)", " negative amounts detected", "All values positive"),
    (12, "RANGE_VALIDATION", "pd_score", "COUNT(*)", "COUNT(*) FILTER (WHERE pd_score < 0 OR pd_score > 1)", " out-of-range scores [0,1]", "All scores in range"),
    (13, "RANGE_VALIDATION", "lgd_score", "COUNT(*)", "COUNT(*) FILTER (WHERE lgd_score < 0 OR lgd_score > 1)", " out-of-range scores [0,1]", "All scores in range"),
    (
        16,
        "DATE_LOGIC",
        "maturity_date",
        "COUNT(*)",
        f"COUNT(*) FILTER (WHERE {iso_date('maturity_date')} <= {iso_date('origination_date')})",
        " records where maturity <= origination",
        "All date pairs valid",
    ),
    (
        17,
        "CROSS_FIELD_DEFAULT_PD",
        "pd_score",
        "COUNT(*) FILTER (WHERE status = 'DEFAULTED')",
        "COUNT(*) FILTER (WHERE status = 'DEFAULTED' AND pd_score < 0.05)",
        " defaulted loans with PD < 0.05 (possible stale scores)",
        "Default/PD cross-field logic passes",
    ),
]

_CODE_RULES = [
    (15, "REFERENTIAL_INTEGRITY", "risk_rating", schemas.RISK_RATINGS, " unknown risk ratings: ", "All risk ratings valid"),
    (18, "CURRENCY_WHITELIST", "currency", schemas.APPROVED_CURRENCIES, " unapproved currencies: ", "All currencies approved"),
]


def suite_sql(
    group: str | None = None, group_name: str | None = None, source: str = "raw_loans", keep_position: bool = False
) -> str:
    """The whole suite over `source`, optionally per value of the SQL expression `group`."""
    g_sel = f"{group} AS g" if group else "NULL AS g"
    g_by = "GROUP BY g" if group else ""
    g_out = "g" if group else "NULL AS g"
    parts = []
    for pos, check, col, checked, failed, fail_text, pass_text in _ROW_RULES:
        parts.append(
            f"SELECT {g_out}, {pos} AS position, '{check}' AS check_name, '{col}' AS column_name, "
            f"{checked} AS checked, {failed} AS failed, "
            f"CASE WHEN {failed} > 0 THEN CAST({failed} AS VARCHAR) || '{fail_text}' ELSE '{pass_text}' END AS details "
            f"FROM (SELECT *, {g_sel} FROM loans) {g_by}"
        )
    parts.append(
        f"SELECT {g_out}, 14 AS position, 'DUPLICATE_ID' AS check_name, 'loan_id' AS column_name, "
        "COALESCE(SUM(n), 0) AS checked, COALESCE(SUM(n - 1), 0) AS failed, "
        "CASE WHEN SUM(n - 1) > 0 THEN CAST(SUM(n - 1) AS VARCHAR) || ' duplicate loan_ids' ELSE 'All IDs unique' END AS details "
        f"FROM (SELECT g, loan_id, COUNT(*) AS n FROM (SELECT *, {g_sel} FROM loans) GROUP BY g, loan_id) {g_by}"
    )
    for pos, check, col, allowed, fail_text, pass_text in _CODE_RULES:
        bad = f"{col} IS NOT NULL AND {col} NOT IN ({sql_list(allowed)})"
        offenders = (
            f"(SELECT g, string_agg('''' || v || '''', ', ' ORDER BY v) FILTER (WHERE k <= 20) AS shown, MAX(k) AS k FROM ("
            f"SELECT g, v, ROW_NUMBER() OVER (PARTITION BY g ORDER BY v) AS k FROM ("
            f"SELECT DISTINCT {g_sel}, {col} AS v FROM loans WHERE {bad})) WHERE k <= 21 GROUP BY g)"
        )
        counts = f"(SELECT {g_out}, COUNT(*) AS checked, COUNT(*) FILTER (WHERE {bad}) AS failed FROM (SELECT *, {g_sel} FROM loans) {g_by})"
        listed = "o.shown || CASE WHEN o.k > 20 THEN ', ...' ELSE '' END"
        parts.append(
            f"SELECT c.g AS g, {pos} AS position, '{check}' AS check_name, '{col}' AS column_name, c.checked, c.failed, "
            f"CASE WHEN c.failed > 0 THEN CAST(c.failed AS VARCHAR) || '{fail_text}[' || COALESCE({listed}, '') || ']' "
            f"ELSE '{pass_text}' END AS details "
            f"FROM {counts} c LEFT JOIN {offenders} o ON c.g IS NOT DISTINCT FROM o.g"
        )
    union = "\nUNION ALL\n".join(parts)
    key = f"g AS {group_name}, " if group else ""
    r = rate("failed", "checked")
    return f"""WITH {scanned_loans_cte(source)},
counted AS (
{union}
)
SELECT {key}{"position, " if keep_position else ""}'{RUN_ID}' AS run_id, check_name, 'raw_loans' AS table_name, column_name,
       {grade(r)} AS status, CAST(checked AS BIGINT) AS records_checked, CAST(failed AS BIGINT) AS records_failed,
       CAST({rounded_ratio('failed', 'checked')} AS DOUBLE) AS failure_rate, details,
       TIMESTAMP '{CHECKED_AT}' AS checked_at
FROM counted
WHERE NOT (check_name = 'CROSS_FIELD_DEFAULT_PD' AND checked = 0)
ORDER BY {"g, " if group else ""}position"""


RUN_CHECK_SUITE_SQL = suite_sql()


def family_sql(check_name: str) -> str:
    return f"SELECT * FROM ({RUN_CHECK_SUITE_SQL}) WHERE check_name = '{check_name}'"


CHECK_NULLS_SQL = family_sql("NULL_COMPLETENESS")
CHECK_NEGATIVE_SQL = family_sql("NEGATIVE_VALUE")
CHECK_RANGE_SQL = family_sql("RANGE_VALIDATION")
CHECK_DUPLICATES_SQL = family_sql("DUPLICATE_ID")
CHECK_REFERENTIAL_SQL = family_sql("REFERENTIAL_INTEGRITY")
CHECK_DATE_LOGIC_SQL = family_sql("DATE_LOGIC")
CHECK_CROSS_FIELD_SQL = family_sql("CROSS_FIELD_DEFAULT_PD")
CHECK_CURRENCY_SQL = family_sql("CURRENCY_WHITELIST")

_GROUPED_COLUMNS = "check_name, column_name, status, records_checked, records_failed, failure_rate"
SUITE_BY_REGION_SQL = f"SELECT region, {_GROUPED_COLUMNS} FROM ({suite_sql('region', 'region')})"
SUITE_BY_LOAD_DAY_SQL = f"SELECT load_date, {_GROUPED_COLUMNS} FROM ({suite_sql(iso_date('loaded_at'), 'load_date')})"

CHECK_RESULTS_TABLE_SQL = f"""SELECT CAST(ROW_NUMBER() OVER (ORDER BY position) AS INTEGER) AS rule_pos, check_name,
       column_name, status, records_checked, records_failed, failure_rate, details
FROM ({suite_sql(keep_position=True)})
ORDER BY rule_pos"""
