"""Reference SQL for the business views, for DuckDB tests (views over the loan table)."""

from __future__ import annotations

from loansentry import schemas
from loansentry.operators.sql_text import iso_date, rounded_mean, rounded_ratio, rounded_sum, scanned_loans_cte, sql_list

_LOANS = scanned_loans_cte()
_EL = "(pd_score * lgd_score * exposure_at_default)"

RISK_TIER_SUMMARY_SQL = f"""WITH {_LOANS}
SELECT risk_rating, COUNT(*) AS loan_count,
       {rounded_sum('loan_amount')} AS total_exposure,
       {rounded_mean('pd_score', 4)} AS avg_pd,
       {rounded_mean('lgd_score', 4)} AS avg_lgd,
       {rounded_mean(_EL, 2, 12)} AS avg_expected_loss
FROM loans WHERE status = 'ACTIVE'
GROUP BY risk_rating
ORDER BY avg_pd DESC NULLS LAST, risk_rating NULLS FIRST"""

SECTOR_EXPOSURE_SQL = f"""WITH {_LOANS}
SELECT sector, region, COUNT(*) AS loan_count,
       {rounded_sum('loan_amount')} AS total_exposure,
       {rounded_mean('pd_score', 4)} AS avg_pd,
       CASE WHEN SUM(CAST(CAST(loan_amount AS VARCHAR) AS DECIMAL(38,6))) > 5000000 THEN 'HIGH'
            WHEN SUM(CAST(CAST(loan_amount AS VARCHAR) AS DECIMAL(38,6))) > 1000000 THEN 'MEDIUM'
            ELSE 'LOW' END AS concentration_tier
FROM loans WHERE status = 'ACTIVE'
GROUP BY sector, region"""

DAILY_PORTFOLIO_SQL = f"""WITH {_LOANS}
SELECT {iso_date('origination_date')} AS snapshot_date, COUNT(*) AS new_loans,
       {rounded_sum('loan_amount')} AS new_volume,
       {rounded_mean('pd_score', 4)} AS avg_pd,
       COUNT(*) FILTER (WHERE status = 'DEFAULTED') AS defaults
FROM loans
GROUP BY 1
ORDER BY 1 NULLS FIRST"""

RECENT_DAILY_PORTFOLIO_SQL = f"SELECT * FROM ({DAILY_PORTFOLIO_SQL}) ORDER BY snapshot_date DESC NULLS LAST LIMIT 10"

CUSTOMER_CONCENTRATION_SQL = f"""WITH {_LOANS},
per AS (
  SELECT customer_id, COUNT(*) AS loan_count,
         SUM(CAST(CAST(loan_amount AS VARCHAR) AS DECIMAL(38,6))) AS exposure
  FROM loans WHERE status = 'ACTIVE' AND customer_id IS NOT NULL GROUP BY customer_id
),
total AS (SELECT SUM(exposure) AS total FROM per)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY exposure DESC, customer_id) AS INTEGER) AS rank, customer_id, loan_count,
       CAST(ROUND(exposure, 2) AS DOUBLE) AS exposure,
       CASE WHEN total = 0 THEN NULL ELSE
         SIGN(exposure) * ((2 * ABS(CAST(exposure * 1000000 AS HUGEINT)) * 1000000 + CAST(total * 1000000 AS HUGEINT))
           // (2 * CAST(total * 1000000 AS HUGEINT))) / 1e6 END AS share
FROM per, total
WHERE exposure IS NOT NULL
ORDER BY exposure DESC, customer_id
LIMIT 20"""

EXPECTED_LOSS_BY_SECTOR_RATING_SQL = f"""WITH {_LOANS}
SELECT sector, risk_rating, COUNT(*) AS loan_count,
       COUNT(*) FILTER (WHERE pd_score IS NOT NULL AND lgd_score IS NOT NULL AND exposure_at_default IS NOT NULL) AS scored_count,
       {rounded_sum(_EL, 2, 12)} AS expected_loss
FROM loans WHERE status = 'ACTIVE'
GROUP BY sector, risk_rating"""

DEFAULT_RATE_VS_PD_SQL = f"""WITH {_LOANS}
SELECT risk_rating, COUNT(*) AS loan_count,
       COUNT(*) FILTER (WHERE status = 'DEFAULTED') AS defaulted,
       {rounded_ratio("COUNT(*) FILTER (WHERE status = 'DEFAULTED')", 'COUNT(*)')} AS default_rate,
       {rounded_mean('pd_score', 6)} AS avg_pd,
       CASE WHEN COUNT(pd_score) = 0 THEN NULL ELSE
         SIGN(g) * ((2 * ABS(g) + n) // (2 * n)) / 1e6 END AS gap
FROM (
  SELECT *,
    -- (default share - mean PD) in 10^-24 units, over the common denominator loan_count * scored
    CAST(COUNT(*) FILTER (WHERE status = 'DEFAULTED') OVER w AS HUGEINT) * COUNT(pd_score) OVER w * 1000000000000000000
      - SUM(CAST(CAST(CAST(pd_score AS VARCHAR) AS DECIMAL(38,18)) * 1000000000000000000 AS HUGEINT)) OVER w * COUNT(*) OVER w AS g,
    CAST(COUNT(*) OVER w AS HUGEINT) * COUNT(pd_score) OVER w * 1000000000000 AS n
  FROM loans WINDOW w AS (PARTITION BY risk_rating)
)
GROUP BY risk_rating, g, n"""

MATURITY_PROFILE_SQL = f"""WITH {_LOANS},
b AS (
  SELECT *, date_diff('day', DATE '2026-12-31', {iso_date('maturity_date')}) AS days FROM loans WHERE status = 'ACTIVE'
)
SELECT CASE WHEN days IS NULL THEN 'unknown' WHEN days <= 0 THEN 'matured' WHEN days <= 365 THEN '0-1y'
            WHEN days <= 1095 THEN '1-3y' WHEN days <= 1825 THEN '3-5y' ELSE '5y+' END AS bucket,
       risk_rating, COUNT(*) AS loan_count, {rounded_sum('loan_amount')} AS exposure
FROM b GROUP BY 1, 2"""

VINTAGE_STATUS_MIX_SQL = f"""WITH {_LOANS},
v AS (
  SELECT date_trunc('month', {iso_date('origination_date')}) AS vintage, status, COUNT(*) AS loan_count,
         {rounded_sum('loan_amount')} AS volume
  FROM loans GROUP BY 1, 2
)
SELECT CAST(vintage AS DATE) AS vintage, status, loan_count, volume,
       {rounded_ratio('loan_count', 'SUM(loan_count) OVER (PARTITION BY vintage)')} AS share
FROM v"""

EXPOSURE_BY_CURRENCY_SQL = f"""WITH {_LOANS}
SELECT currency, COUNT(*) AS loan_count,
       {rounded_sum('loan_amount')} AS total_amount,
       {rounded_sum('exposure_at_default')} AS total_ead,
       COALESCE(currency IN ({sql_list(schemas.APPROVED_CURRENCIES)}), FALSE) AS approved
FROM loans GROUP BY currency"""

PD_BAND_DISTRIBUTION_SQL = f"""WITH {_LOANS}
SELECT risk_rating,
       CASE WHEN pd_score IS NULL THEN 'missing' WHEN pd_score < 0 OR pd_score > 1 THEN 'out_of_range'
            WHEN pd_score < 0.001 THEN '<0.1%' WHEN pd_score < 0.01 THEN '0.1-1%' WHEN pd_score < 0.05 THEN '1-5%'
            WHEN pd_score < 0.2 THEN '5-20%' ELSE '20%+' END AS pd_band,
       COUNT(*) AS loan_count, {rounded_sum('loan_amount')} AS total_exposure, {rounded_mean('pd_score', 4)} AS avg_pd
FROM loans GROUP BY 1, 2"""

CUSTOMER_RATING_DISPERSION_SQL = f"""WITH {_LOANS},
r AS (
  SELECT customer_id, risk_rating,
         list_position([{sql_list(schemas.RISK_RATINGS)}], risk_rating) AS rk
  FROM loans WHERE customer_id IS NOT NULL AND risk_rating IN ({sql_list(schemas.RISK_RATINGS)})
)
SELECT customer_id, COUNT(*) AS loan_count, COUNT(DISTINCT risk_rating) AS ratings,
       [{sql_list(schemas.RISK_RATINGS)}][MIN(rk)] AS best_rating,
       [{sql_list(schemas.RISK_RATINGS)}][MAX(rk)] AS worst_rating,
       CAST(MAX(rk) - MIN(rk) AS INTEGER) AS notches
FROM r GROUP BY customer_id HAVING COUNT(DISTINCT risk_rating) > 1"""
