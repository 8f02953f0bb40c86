"""Reference SQL for loan versions and the change feed, for DuckDB tests."""

from __future__ import annotations

from loansentry import schemas
from loansentry.operators.checks_sql import suite_sql
from loansentry.operators.sql_text import rounded_sum

_OTHERS = [c for c in schemas.LOAN_COLUMNS if c not in ("loan_id", "loaded_at")]
_VERSION_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in ["loaded_at", *_OTHERS])
_COLS = ", ".join(schemas.LOAN_COLUMNS)
_VALUES = ["status", "risk_rating", "pd_score", "exposure_at_default"]

LATEST_LOAN_VERSION_SQL = f"""SELECT {_COLS} FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY loan_id ORDER BY {_VERSION_ORDER}) AS k
  FROM raw_loans WHERE loan_id IS NOT NULL
) WHERE k = 1"""

DEDUPE_LOAN_UPDATES_SQL = "SELECT DISTINCT * FROM loan_updates"

LATEST_UPDATE_PER_LOAN_SQL = """SELECT loan_id, update_id, op, status, risk_rating, pd_score, exposure_at_default,
       event_time, ingested_at, events
FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY loan_id ORDER BY event_time DESC, ingested_at DESC, update_id DESC) AS k,
         COUNT(*) OVER (PARTITION BY loan_id) AS events
  FROM (SELECT DISTINCT * FROM loan_updates WHERE loan_id IS NOT NULL)
) WHERE k = 1"""

_EVENTS = """ev AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY loan_id ORDER BY event_time, ingested_at, update_id) AS seq
  FROM (SELECT DISTINCT * FROM loan_updates WHERE loan_id IS NOT NULL)
)"""

_STATE = "st AS (SELECT loan_id, MAX(seq) AS last_seq, MAX(seq) FILTER (WHERE op = 'DELETE') AS last_del, " + ", ".join(
    f"MAX(seq) FILTER (WHERE op = 'UPSERT' AND {c} IS NOT NULL) AS {c}_seq, "
    f"arg_max({c}, seq) FILTER (WHERE op = 'UPSERT' AND {c} IS NOT NULL) AS {c}_val"
    for c in _VALUES
) + ", arg_max(event_time, seq) AS last_event_time FROM ev GROUP BY loan_id)"


def _merged_column(c: str) -> str:
    if c == "loan_id":
        return "COALESCE(b.loan_id, s.loan_id) AS loan_id"
    if c in _VALUES:
        return (
            f"CASE WHEN s.{c}_seq IS NOT NULL AND (s.last_del IS NULL OR s.{c}_seq > s.last_del) THEN s.{c}_val "
            f"WHEN s.last_del IS NULL THEN b.{c} END AS {c}"
        )
    return f"CASE WHEN s.last_del IS NULL THEN b.{c} END AS {c}"


MERGE_LOAN_UPDATES_SQL = f"""WITH base AS ({LATEST_LOAN_VERSION_SQL}), {_EVENTS}, {_STATE}
SELECT {", ".join(_merged_column(c) for c in schemas.LOAN_COLUMNS)}, s.last_event_time
FROM base b FULL OUTER JOIN st s ON b.loan_id = s.loan_id
WHERE NOT COALESCE(s.last_seq = s.last_del, FALSE)"""

DELETED_LOANS_SQL = f"""WITH base AS ({LATEST_LOAN_VERSION_SQL}), {_EVENTS},
st AS (SELECT loan_id, MAX(seq) AS last_seq, MAX(seq) FILTER (WHERE op = 'DELETE') AS last_del FROM ev GROUP BY loan_id),
removed AS (SELECT st.* FROM st JOIN base USING (loan_id) WHERE last_seq = last_del),
prior AS (
  SELECT r.loan_id, r.last_del,
         MAX(e.seq) FILTER (WHERE e.op = 'DELETE' AND e.seq < r.last_del) AS prev_del
  FROM removed r JOIN ev e USING (loan_id) GROUP BY r.loan_id, r.last_del
),
setters AS (
  SELECT p.loan_id,
         arg_max(e.status, e.seq) FILTER (WHERE e.op = 'UPSERT' AND e.status IS NOT NULL AND e.seq < p.last_del
                                          AND (p.prev_del IS NULL OR e.seq > p.prev_del)) AS status_val,
         arg_max(e.exposure_at_default, e.seq) FILTER (WHERE e.op = 'UPSERT' AND e.exposure_at_default IS NOT NULL
                                          AND e.seq < p.last_del AND (p.prev_del IS NULL OR e.seq > p.prev_del)) AS ead_val,
         COUNT(*) FILTER (WHERE e.op = 'UPSERT' AND e.status IS NOT NULL AND e.seq < p.last_del
                          AND (p.prev_del IS NULL OR e.seq > p.prev_del)) AS status_n,
         COUNT(*) FILTER (WHERE e.op = 'UPSERT' AND e.exposure_at_default IS NOT NULL AND e.seq < p.last_del
                          AND (p.prev_del IS NULL OR e.seq > p.prev_del)) AS ead_n,
         MAX(e.event_time) FILTER (WHERE e.seq = p.last_del) AS deleted_at
  FROM prior p JOIN ev e USING (loan_id) GROUP BY p.loan_id
)
SELECT s.loan_id, s.deleted_at,
       CASE WHEN s.status_n > 0 THEN s.status_val WHEN p.prev_del IS NULL THEN b.status END AS last_status,
       CASE WHEN s.ead_n > 0 THEN s.ead_val WHEN p.prev_del IS NULL THEN b.exposure_at_default END AS last_exposure
FROM setters s JOIN prior p USING (loan_id) JOIN base b USING (loan_id)"""

ORPHAN_UPDATES_SQL = """SELECT DISTINCT update_id, loan_id, op, event_time FROM loan_updates u
WHERE u.loan_id IS NULL OR NOT EXISTS (SELECT 1 FROM raw_loans r WHERE r.loan_id = u.loan_id)"""

UPDATE_LATENCY_BY_DAY_SQL = """WITH e AS (
  SELECT update_id, event_time, date_diff('microsecond', event_time, ingested_at) AS lag_us, copies
  FROM (SELECT update_id, ANY_VALUE(event_time) AS event_time, ANY_VALUE(ingested_at) AS ingested_at, COUNT(*) AS copies
        FROM loan_updates GROUP BY update_id)
)
SELECT CAST(event_time AS DATE) AS event_date, COUNT(*) AS events,
       COUNT(*) FILTER (WHERE lag_us > 3600000000) AS late_events,
       MAX(lag_us) / 1e6 AS max_lag_s,
       SIGN(SUM(lag_us)) * ((2 * ABS(CAST(SUM(lag_us) AS HUGEINT)) + COUNT(*) * 1000) // (2 * COUNT(*) * 1000)) / 1e3
         AS mean_lag_s,
       CAST(SUM(copies) - COUNT(*) AS BIGINT) AS redelivered
FROM e GROUP BY 1"""

RATING_MIGRATION_MATRIX_SQL = f"""WITH before AS ({LATEST_LOAN_VERSION_SQL}), after AS ({MERGE_LOAN_UPDATES_SQL})
SELECT b.risk_rating AS from_rating, a.risk_rating AS to_rating, COUNT(*) AS loans,
       {rounded_sum('a.exposure_at_default')} AS exposure
FROM before b JOIN after a ON b.loan_id = a.loan_id
GROUP BY 1, 2"""

CHECK_MERGED_LOANS_SQL = suite_sql(source=f"(SELECT {_COLS} FROM ({MERGE_LOAN_UPDATES_SQL}))")

UPDATE_COUNTS_BY_HOUR_SQL = """SELECT date_trunc('hour', event_time) AS window_start, op, status,
       COUNT(DISTINCT update_id) AS events, COUNT(DISTINCT loan_id) AS loans
FROM loan_updates GROUP BY 1, 2, 3"""

EXPOSURE_MOVEMENT_SQL = f"""WITH before AS ({LATEST_LOAN_VERSION_SQL}), after AS ({MERGE_LOAN_UPDATES_SQL}),
j AS (
  SELECT CASE WHEN a.loan_id IS NULL THEN 'deleted' WHEN b.loan_id IS NULL THEN 'created'
              WHEN (CASE WHEN isnan(b.exposure_at_default) THEN NULL ELSE b.exposure_at_default END)
                   IS NOT DISTINCT FROM (CASE WHEN isnan(a.exposure_at_default) THEN NULL ELSE a.exposure_at_default END)
              THEN 'unchanged' ELSE 'changed' END AS movement,
         CASE WHEN isnan(b.exposure_at_default) THEN NULL ELSE b.exposure_at_default END AS ead_b,
         CASE WHEN isnan(a.exposure_at_default) THEN NULL ELSE a.exposure_at_default END AS ead_a
  FROM before b FULL OUTER JOIN after a ON b.loan_id = a.loan_id
)
SELECT movement, COUNT(*) AS loans, {rounded_sum('ead_b')} AS ead_before, {rounded_sum('ead_a')} AS ead_after
FROM j GROUP BY movement"""

STATUS_MIGRATION_MATRIX_SQL = f"""WITH before AS ({LATEST_LOAN_VERSION_SQL}), after AS ({MERGE_LOAN_UPDATES_SQL})
SELECT b.status AS from_status, a.status AS to_status, COUNT(*) AS loans,
       {rounded_sum('a.exposure_at_default')} AS exposure
FROM before b JOIN after a ON b.loan_id = a.loan_id
GROUP BY 1, 2"""
