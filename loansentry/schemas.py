"""Table schemas and the code lists the checks and views rely on.

Every schema is declared, never inferred: dates and load times stay text so
that malformed values survive loading and can be counted by the checks.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Loan snapshot, one row per loan record as delivered (all columns nullable).
RAW_LOANS = T.StructType(
    [
        T.StructField("loan_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("loan_amount", T.DoubleType()),
        T.StructField("loan_type", T.StringType()),
        T.StructField("risk_rating", T.StringType()),
        T.StructField("pd_score", T.DoubleType()),
        T.StructField("lgd_score", T.DoubleType()),
        T.StructField("exposure_at_default", T.DoubleType()),
        T.StructField("region", T.StringType()),
        T.StructField("origination_date", T.StringType()),
        T.StructField("maturity_date", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("loaded_at", T.StringType()),
    ]
)

# Append-only log of graded check results, one row per (run, check, column).
DQ_RESULTS = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("records_checked", T.LongType()),
        T.StructField("records_failed", T.LongType()),
        T.StructField("failure_rate", T.DoubleType()),
        T.StructField("details", T.StringType()),
        T.StructField("checked_at", T.TimestampNTZType()),
    ]
)

# Change feed of the loan book, delivered at least once.
LOAN_UPDATES = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("loan_id", T.StringType()),
        T.StructField("op", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("risk_rating", T.StringType()),
        T.StructField("pd_score", T.DoubleType()),
        T.StructField("exposure_at_default", T.DoubleType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

# Configuration of the check suite.
DQ_RULES = T.StructType(
    [
        T.StructField("rule_id", T.LongType()),
        T.StructField("rule_pos", T.IntegerType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("rule_kind", T.StringType()),
        T.StructField("lower_bound", T.DoubleType()),
        T.StructField("upper_bound", T.DoubleType()),
        T.StructField("allowed_values", T.ArrayType(T.StringType())),
        T.StructField("ref_column", T.StringType()),
        T.StructField("scope_column", T.StringType()),
        T.StructField("scope_value", T.StringType()),
        T.StructField("enabled", T.BooleanType()),
        T.StructField("warn_rate", T.DoubleType()),
        T.StructField("fail_rate", T.DoubleType()),
    ]
)

# Daily exchange rates into the reporting currency.
FX_RATES = T.StructType(
    [
        T.StructField("currency", T.StringType()),
        T.StructField("rate_date", T.DateType()),
        T.StructField("rate_to_reporting", T.DoubleType()),
    ]
)

LOAN_COLUMNS = RAW_LOANS.fieldNames()
RESULT_COLUMNS = DQ_RESULTS.fieldNames()
UPDATE_COLUMNS = LOAN_UPDATES.fieldNames()

# Floating-point loan columns; NaN in these is treated as a missing value.
SCORE_COLUMNS = ["loan_amount", "pd_score", "lgd_score", "exposure_at_default"]

# Columns that must never be null (the completeness check covers them, in this order).
CRITICAL_COLUMNS = [
    "loan_id",
    "customer_id",
    "loan_amount",
    "risk_rating",
    "pd_score",
    "lgd_score",
    "exposure_at_default",
    "origination_date",
    "status",
]

# Known codes of the coded loan columns, compared exactly (case and spaces matter).
RISK_RATINGS = ["AAA", "AA", "A", "BBB", "BB", "B", "CCC", "D"]  # best to worst
APPROVED_CURRENCIES = ["USD", "GBP", "EUR", "SGD", "INR", "AUD", "JPY", "HKD"]
STATUSES = ["ACTIVE", "DEFAULTED", "REPAID", "WATCHLIST"]
REGIONS = ["APAC", "EMEA", "AMERICAS", "SOUTH_ASIA"]
LOAN_TYPES = ["TERM_LOAN", "REVOLVING", "TRADE_FINANCE", "MORTGAGE", "OVERDRAFT"]
SECTORS = [
    "FINANCIAL",
    "ENERGY",
    "TECHNOLOGY",
    "REAL_ESTATE",
    "HEALTHCARE",
    "MANUFACTURING",
    "RETAIL",
    "TELECOM",
]
# Currencies the synthetic generator draws from (a subset of the approved list).
GENERATED_CURRENCIES = ["USD", "GBP", "EUR", "SGD", "INR"]

CODE_LISTS = {
    "risk_rating": RISK_RATINGS,
    "currency": APPROVED_CURRENCIES,
    "status": STATUSES,
    "region": REGIONS,
    "loan_type": LOAN_TYPES,
    "sector": SECTORS,
}

# Grades from best to worst.
WARN_RATE = 0.01
FAIL_RATE = 0.05

TABLE_NAME = "raw_loans"
