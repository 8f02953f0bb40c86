"""The check suite and the views on hand-made boundary rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loansentry import schemas
from loansentry.functions import grade, rounded_ratio
from loansentry.operators import portfolio
from loansentry.operators.rules import DEFAULT_SUITE, rules_for
from loansentry.operators.suite import run_suite
from loansentry.sources.tables import scan_loans

NAN = float("nan")
AT = dt.datetime(2027, 1, 1)

# Made-up loan rows for the test: each one sits on a rule boundary.
BOUNDARY_ROWS = [
    ("L1", "C1", 5000000.00, "AAA", 0.001, 0.5, 1000.0, "APAC", "2024-01-01", "2025-01-01", "ACTIVE", "ENERGY", "USD"),
    ("L1", "C2", 1000000.00, "AAA", 0.003, 0.5, 2000.0, "APAC", "2024-01-01", "2024-01-01", "ACTIVE", "RETAIL", "GBP"),
    (None, "C3", 5000000.01, None, 1.0, 0.0, 0.0, "EMEA", "2024-01-02", "2023-01-02", "ACTIVE", "ENERGY", "usd"),
    (None, None, None, "NR", None, 1.5, -5.0, "EMEA", "unknown", "2025-01-01", "ACTIVE", "TELECOM", None),
    ("L5", "C5", -100.0, "D", 0.05, 0.4, 100.0, "APAC", "2024-01-02", "2026-01-02", "DEFAULTED", "ENERGY", "CHF"),
    ("L6", "C6", 0.0, "D", 0.049, 0.4, 100.0, "APAC", None, "2026-01-02", "DEFAULTED", "ENERGY", "JPY"),
    ("L7", "C7", 200.0, "aaa", NAN, None, None, "APAC", "2024-01-02", None, "DEFAULTED", "ENERGY", "EUR"),
    ("L1", "C8", 300.0, "B", 1.2, -0.1, 300.0, "APAC", "2024-01-03", "2025-01-03", None, "ENERGY", "HKD"),
]

EXPECTED_FAILED = {
    ("NULL_COMPLETENESS", "loan_id"): 2,
    ("NULL_COMPLETENESS", "customer_id"): 1,
    ("NULL_COMPLETENESS", "loan_amount"): 1,
    ("NULL_COMPLETENESS", "risk_rating"): 1,
    ("NULL_COMPLETENESS", "pd_score"): 2,
    ("NULL_COMPLETENESS", "lgd_score"): 1,
    ("NULL_COMPLETENESS", "exposure_at_default"): 1,
    ("NULL_COMPLETENESS", "origination_date"): 1,
    ("NULL_COMPLETENESS", "status"): 1,
    ("NEGATIVE_VALUE", "loan_amount"): 1,
    ("NEGATIVE_VALUE", "exposure_at_default"): 1,
    ("RANGE_VALIDATION", "pd_score"): 1,
    ("RANGE_VALIDATION", "lgd_score"): 2,
    ("DUPLICATE_ID", "loan_id"): 3,
    ("REFERENTIAL_INTEGRITY", "risk_rating"): 2,
    ("DATE_LOGIC", "maturity_date"): 2,
    ("CROSS_FIELD_DEFAULT_PD", "pd_score"): 1,
    ("CURRENCY_WHITELIST", "currency"): 2,
}


def boundary_loans(spark, rows=BOUNDARY_ROWS):
    full = [
        (r[0], r[1], r[2], "TERM_LOAN", r[3], r[4], r[5], r[6], r[7], r[8], r[9], r[10], r[11], r[12], "2024-01-01 00:00:00")
        for r in rows
    ]
    return spark.createDataFrame(full, schemas.RAW_LOANS)


def test_boundary_counts(spark):
    results = run_suite(scan_loans(boundary_loans(spark)), "T0000001", AT).collect()
    got = {(r.check_name, r.column_name): r.records_failed for r in results}
    assert got == EXPECTED_FAILED
    checked = {(r.check_name, r.column_name): r.records_checked for r in results}
    assert checked[("CROSS_FIELD_DEFAULT_PD", "pd_score")] == 3
    assert all(v == 8 for k, v in checked.items() if k[0] != "CROSS_FIELD_DEFAULT_PD")
    details = {r.check_name: r.details for r in results}
    assert details["REFERENTIAL_INTEGRITY"] == "2 unknown risk ratings: ['NR', 'aaa']"
    assert details["CURRENCY_WHITELIST"] == "2 unapproved currencies: ['CHF', 'usd']"
    assert [(r.check_name, r.column_name) for r in results] == [(x.check_name, x.column) for x in DEFAULT_SUITE]


def test_without_defaulted_loans_the_cross_field_result_is_absent(spark):
    results = run_suite(scan_loans(boundary_loans(spark, BOUNDARY_ROWS[:4])), "T0000001", AT).collect()
    assert len(results) == 17
    assert "CROSS_FIELD_DEFAULT_PD" not in {r.check_name for r in results}


def test_empty_table_gives_seventeen_passes(spark):
    results = run_suite(scan_loans(boundary_loans(spark).limit(0)), "T0000001", AT).collect()
    assert len(results) == 17
    assert {r.status for r in results} == {"PASS"}
    assert {r.failure_rate for r in results} == {0.0}


def test_missing_optional_column_is_skipped(spark):
    loans = scan_loans(boundary_loans(spark)).drop("lgd_score")
    assert len(run_suite(loans, "T0000001", AT).collect()) == 16


def test_missing_required_column_is_an_error(spark):
    loans = scan_loans(boundary_loans(spark)).drop("currency")
    with pytest.raises(ValueError, match="currency"):
        run_suite(loans, "T0000001", AT)


def test_suite_equals_its_families_and_ignores_partitioning(spark):
    loans = scan_loans(boundary_loans(spark))
    whole = sorted(run_suite(loans, "T0000001", AT).collect())
    families = []
    for name in dict.fromkeys(r.check_name for r in DEFAULT_SUITE):
        families += run_suite(loans, "T0000001", AT, rules_for(name)).collect()
    assert sorted(families) == whole
    assert sorted(run_suite(loans.repartition(5), "T0000001", AT).collect()) == whole


def test_offender_list_is_capped_and_sorted(spark):
    rows = [(f"L{i}", "C", 1.0, f"X{i:02d}", 0.01, 0.5, 1.0, "APAC", "2024-01-01", "2025-01-01", "ACTIVE", "ENERGY", "USD") for i in range(25)]
    results = run_suite(scan_loans(boundary_loans(spark, rows)), "T0000001", AT, rules_for("REFERENTIAL_INTEGRITY")).collect()
    listed = ", ".join(f"'X{i:02d}'" for i in range(20))
    assert results[0].details == f"25 unknown risk ratings: [{listed}, ...]"


@pytest.mark.parametrize(
    "checked, failed, rate, status",
    [
        (0, 0, 0.0, "PASS"),
        (1000, 9, 0.009, "PASS"),
        (1000, 10, 0.01, "WARN"),
        (1000, 49, 0.049, "WARN"),
        (1000, 50, 0.05, "FAIL"),
        (10000000, 99999, 0.01, "PASS"),
        (128, 1, 0.007813, "PASS"),
        (640, 1, 0.001563, "PASS"),
    ],
)
def test_grading_boundaries(spark, checked, failed, rate, status):
    df = spark.createDataFrame([(checked, failed)], "c bigint, f bigint")
    raw = F.coalesce(F.try_divide(F.col("f").cast("double"), F.col("c")), F.lit(0.0))
    row = df.select(rounded_ratio("f", "c", 6).alias("rate"), grade(raw).alias("status")).first()
    assert (row.rate, row.status) == (rate, status)


def test_views_on_boundary_rows(spark):
    loans = scan_loans(boundary_loans(spark))
    tiers = [tuple(r) for r in portfolio.risk_tier_summary(loans).collect()]
    assert tiers == [
        (None, 1, 5000000.01, 1.0, 0.0, 0.0),
        ("AAA", 2, 6000000.0, 0.002, 0.5, 1.75),
        ("NR", 1, None, None, 1.5, None),
    ]
    sectors = sorted(tuple(r) for r in portfolio.sector_exposure(loans).collect())
    assert sectors == [
        ("ENERGY", "APAC", 1, 5000000.0, 0.001, "MEDIUM"),
        ("ENERGY", "EMEA", 1, 5000000.01, 1.0, "HIGH"),
        ("RETAIL", "APAC", 1, 1000000.0, 0.003, "LOW"),
        ("TELECOM", "EMEA", 1, None, None, "LOW"),
    ]
    days = [tuple(r) for r in portfolio.daily_portfolio(loans).collect()]
    assert days == [
        (None, 2, 0.0, 0.049, 1),
        (dt.date(2024, 1, 1), 2, 6000000.0, 0.002, 0),
        (dt.date(2024, 1, 2), 3, 5000100.01, 0.525, 2),
        (dt.date(2024, 1, 3), 1, 300.0, 1.2, 0),
    ]


def test_dates_need_a_valid_iso_prefix(spark):
    from loansentry.functions import iso_date

    values = ["2024-01-02", "2024-01-02 10:00:00", "2024/01/02", "02-01-2024", "2025-02-30", "2024", "", "unknown", None]
    df = spark.createDataFrame([(v,) for v in values], "d string")
    got = [r.x for r in df.select(iso_date("d").alias("x")).collect()]
    assert got == [dt.date(2024, 1, 2), dt.date(2024, 1, 2)] + [None] * 7


def test_zone_less_times_ignore_the_session_time_zone(spark):
    from loansentry.functions import iso_timestamp
    from loansentry.functions.columns import epoch_micros_to_ntz, ntz_to_epoch_micros

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        values = [dt.datetime(2026, 3, 8, 2, 20, 1, 123456), dt.datetime(2026, 11, 1, 1, 30), dt.datetime(1969, 12, 31, 23, 59)]
        df = spark.createDataFrame([(v, v.strftime("%Y-%m-%d %H:%M:%S")) for v in values], "t timestamp_ntz, s string")
        rows = df.select(
            ntz_to_epoch_micros("t").alias("m"),
            epoch_micros_to_ntz(ntz_to_epoch_micros("t")).alias("back"),
            iso_timestamp("s").alias("parsed"),
        ).collect()
        for v, r in zip(values, rows):
            assert r.m == (v - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
            assert r.back == v and r.parsed == v.replace(microsecond=0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
