"""Building blocks for the reference SQL that the tests run on DuckDB.

The reference queries state what each job returns in plain SQL over the same
tables (registered as views under their table names). Rounding is done in
integer arithmetic so that "half-up at d decimals" is exact, matching the
decimal arithmetic of the Spark jobs.
"""

from __future__ import annotations

from loansentry import schemas

RUN_ID = "A0000001"
CHECKED_AT = "2027-01-01 00:00:00"


def scanned_loans_cte(source: str = "raw_loans") -> str:
    """A CTE `loans`: the loan rows with NaN in the double columns turned into NULL."""
    cols = ", ".join(
        f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" if c in schemas.SCORE_COLUMNS else c
        for c in schemas.LOAN_COLUMNS
    )
    return f"loans AS (SELECT {cols} FROM {source})"


def iso_date(c: str) -> str:
    head = f"substr({c}, 1, 10)"
    return f"(CASE WHEN regexp_matches({head}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN TRY_CAST({head} AS DATE) END)"


def scaled_int(x: str, scale: int) -> str:
    """x as an exact integer count of 10^-scale units (via its shortest decimal text)."""
    return f"CAST(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,{scale})) * {10**scale} AS HUGEINT)"


def _round_units(total: str, units: str, digits: int, scale: int) -> str:
    """Half-up rounding of total / units (both integers of 10^-scale) to `digits` decimals."""
    d = 10 ** (scale - digits)
    return f"(SIGN({total}) * ((2 * ABS({total}) + {units} * {d}) // (2 * {units} * {d})) / 1e{digits})"


def rounded_sum(x: str, digits: int = 2, scale: int = 6) -> str:
    total = f"SUM({scaled_int(x, scale)})"
    return f"(CASE WHEN COUNT({x}) = 0 THEN NULL ELSE {_round_units(total, '1', digits, scale)} END)"


def rounded_mean(x: str, digits: int, scale: int = 18) -> str:
    total = f"SUM({scaled_int(x, scale)})"
    return f"(CASE WHEN COUNT({x}) = 0 THEN NULL ELSE {_round_units(total, f'COUNT({x})', digits, scale)} END)"


def rounded_ratio(a: str, b: str, digits: int = 6) -> str:
    """Half-up a / b for non-negative integers, 0 when b is 0."""
    p = 10**digits
    return f"(CASE WHEN {b} = 0 THEN 0.0 ELSE ((2 * CAST({a} AS HUGEINT) * {p} + {b}) // (2 * CAST({b} AS HUGEINT))) / 1e{digits} END)"


def grade(rate: str, warn: float = 0.01, fail: float = 0.05) -> str:
    return f"(CASE WHEN {rate} < {warn} THEN 'PASS' WHEN {rate} < {fail} THEN 'WARN' ELSE 'FAIL' END)"


def rate(failed: str, checked: str) -> str:
    return f"(CASE WHEN {checked} > 0 THEN CAST({failed} AS DOUBLE) / {checked} ELSE 0.0 END)"


def pct(rate_col: str, digits: int) -> str:
    return f"CAST(ROUND(CAST({rate_col} AS DECIMAL(20,6)) * 100, {digits}) AS DOUBLE)"


def sql_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)
