"""Reference SQL for the profiling reports, for DuckDB tests."""

from __future__ import annotations

from loansentry import schemas
from loansentry.operators.sql_text import sql_list


def _profile_part(name: str, numeric: bool) -> str:
    if numeric:
        v = f"CASE WHEN isnan({name}) THEN NULL ELSE {name} END"
        return (
            f"SELECT '{name}' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT({v}) AS nulls, 0 AS empty, "
            f"COUNT(DISTINCT {v}) AS distinct_values, MIN({v}) AS min_num, MAX({v}) AS max_num, "
            f"CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text, CAST(NULL AS INTEGER) AS max_length "
            f"FROM raw_loans"
        )
    return (
        f"SELECT '{name}' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT({name}) AS nulls, "
        f"COUNT(*) FILTER (WHERE rtrim({name}, ' ') = '') AS empty, COUNT(DISTINCT {name}) AS distinct_values, "
        f"CAST(NULL AS DOUBLE) AS min_num, CAST(NULL AS DOUBLE) AS max_num, MIN({name}) AS min_text, "
        f"MAX({name}) AS max_text, CAST(MAX(length({name})) AS INTEGER) AS max_length FROM raw_loans"
    )


COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    _profile_part(f.name, f.dataType.simpleString() == "double") for f in schemas.RAW_LOANS.fields
)

CODE_OFFENDERS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS column_name, {name} AS value, COUNT(*) AS row_count FROM raw_loans "
    f"WHERE {name} IS NOT NULL AND {name} NOT IN ({sql_list(codes)}) GROUP BY {name}"
    for name, codes in schemas.CODE_LISTS.items()
)

DUPLICATE_LOAN_REPORT_SQL = """SELECT loan_id, COUNT(*) AS row_count, COUNT(DISTINCT r) AS distinct_rows,
       COUNT(*) - COUNT(DISTINCT r) AS exact_repeats, COUNT(DISTINCT customer_id) AS customers,
       MIN(loaded_at) AS first_loaded_at, MAX(loaded_at) AS last_loaded_at
FROM (SELECT *, raw_loans AS r FROM raw_loans)
GROUP BY loan_id HAVING COUNT(*) > 1"""
