"""Synthetic loans, defect injection, samples and estimates: sizes, repeatability, error bounds."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from loansentry import schemas
from loansentry.operators import approx, sampling, synthetic
from loansentry.operators.suite import run_suite
from loansentry.sources.tables import read_loans, scan_loans
from tests.conftest import tables_dir


def _counts(df):
    results = run_suite(scan_loans(df.select(*schemas.LOAN_COLUMNS)), "T0000001", "2027-01-01 00:00:00").collect()
    return {(r.check_name, r.column_name): r.records_failed for r in results}


def test_generated_rows_are_clean_and_repeatable(spark):
    a = synthetic.generate_loans(spark, 5000, seed=7)
    assert a.select("loan_id").distinct().count() == 5000
    assert sorted(a.collect()) == sorted(synthetic.generate_loans(spark, 5000, seed=7).repartition(9).collect())
    assert all(v == 0 for k, v in _counts(a).items() if k[0] != "CROSS_FIELD_DEFAULT_PD")
    assert a.where(~F.col("loan_id").rlike("^[0-9A-F]{8}-[0-9A-F]{3}$")).count() == 0


def test_generated_distributions(spark):
    n = 100_000
    df = synthetic.generate_loans(spark, n, seed=42).toPandas()
    for column, values in [
        ("risk_rating", schemas.RISK_RATINGS),
        ("status", schemas.STATUSES),
        ("sector", schemas.SECTORS),
        ("currency", schemas.GENERATED_CURRENCIES),
    ]:
        shares = df[column].value_counts(normalize=True)
        assert all(abs(shares[v] - 1 / len(values)) < 0.01 for v in values)
    for i, rating in enumerate(schemas.RISK_RATINGS):
        mean = df.loc[df.risk_rating == rating, "pd_score"].mean()
        assert abs(mean / (0.001 * 2**i) - 1) < 0.02
    orig = pd.to_datetime(df.origination_date)
    age = (pd.Timestamp("2026-12-31") - orig).dt.days
    term = (pd.to_datetime(df.maturity_date) - orig).dt.days
    assert age.between(30, 730).all() and term.between(365, 3650).all()


def test_injections_have_exact_sizes(spark):
    n = 2000
    clean = synthetic.generate_loans(spark, n, seed=42)
    nulls = synthetic.inject_nulls(clean, n, seed=42)
    counts = _counts(nulls)
    assert (counts[("NULL_COMPLETENESS", "pd_score")], counts[("NULL_COMPLETENESS", "risk_rating")],
            counts[("NULL_COMPLETENESS", "loan_amount")]) == (40, 40, 40)
    negatives = synthetic.inject_negatives(clean, n, seed=43)
    assert negatives.where("loan_amount < 0").count() == 40
    dupes = synthetic.inject_duplicate_keys(clean, n, seed=44)
    assert _counts(dupes)[("DUPLICATE_ID", "loan_id")] in (29, 30)
    high = synthetic.inject_out_of_range(clean, n, seed=45)
    assert high.where("pd_score > 1.1 AND pd_score <= 2.0").count() == 20
    odd_size = synthetic.inject_nulls(synthetic.generate_loans(spark, 1234, seed=1), 1234, seed=1)
    sizes = [odd_size.where(f"{c} IS NULL").count() for c in ("pd_score", "risk_rating", "loan_amount")]
    assert sizes == [25, 25, 24]  # round(0.06 * 1234) = 74, earlier parts take the remainder


def test_dirty_table_is_repeatable_at_any_partitioning(spark):
    n = 3000
    a = synthetic.generate_dirty_loans(spark, n, seed=3)
    b = synthetic.generate_dirty_loans(spark, n, seed=3).repartition(5)
    assert sorted(map(str, a.collect())) == sorted(map(str, b.collect()))
    counts = _counts(a)
    assert counts[("NULL_COMPLETENESS", "risk_rating")] == 60 and counts[("NULL_COMPLETENESS", "loan_amount")] == 60
    assert counts[("REFERENTIAL_INTEGRITY", "risk_rating")] == 0 and counts[("CURRENCY_WHITELIST", "currency")] == 0
    assert counts[("DATE_LOGIC", "maturity_date")] == 0


def test_review_sample_sizes_and_repeatability(spark):
    loans = read_loans(spark, tables_dir("odd"))
    sample = sampling.review_sample_by_rating(loans, k=50, seed=9)
    sizes = {r.risk_rating: r["count"] for r in sample.groupBy("risk_rating").count().collect()}
    groups = {r.risk_rating: r["count"] for r in loans.groupBy("risk_rating").count().collect()}
    assert sizes == {g: min(50, n) for g, n in groups.items()}
    again = sampling.review_sample_by_rating(loans.repartition(11), k=50, seed=9)
    assert sorted(map(str, sample.collect())) == sorted(map(str, again.collect()))
    cols = [c for c in schemas.LOAN_COLUMNS]
    assert sample.select(*cols).exceptAll(loans.select(*cols)).count() == 0


def test_estimates_within_their_bounds(spark):
    loans = read_loans(spark, tables_dir("sf0.01"))
    est = {(r.sector, r.region): r.customers for r in approx.approx_distinct_customers(loans).collect()}
    exact = {
        (r.sector, r.region): r.n
        for r in loans.groupBy("sector", "region").agg(F.count_distinct("customer_id").alias("n")).collect()
    }
    for key, n in exact.items():
        assert est[key] == n if n < 100 else abs(est[key] - n) <= 0.05 * n
    dup = approx.approx_duplicate_ids(loans).first()
    exact_ids = loans.select("loan_id").distinct().count()
    assert abs(dup.distinct_ids - exact_ids) <= 0.02 * exact_ids
    n = loans.count()
    heavy = {r.customer_id: r.est_rows for r in approx.approx_heavy_customers(loans).collect()}
    truth = {r.customer_id: r["count"] for r in loans.where("customer_id IS NOT NULL").groupBy("customer_id").count().collect()}
    assert {c for c, k in truth.items() if k >= 0.01 * n} <= set(heavy)
    assert all(truth[c] >= 0.005 * n and abs(heavy[c] - truth[c]) <= 0.001 * n for c in heavy)


def test_quantiles_within_rank_bound(spark):
    loans = scan_loans(read_loans(spark, tables_dir("sf0.01")))
    q = {r.risk_rating: r for r in approx.approx_pd_quantiles(loans).collect()}
    pdf = loans.select("risk_rating", "pd_score").toPandas()
    for rating, group in pdf.groupby("risk_rating", dropna=False):
        values = group.pd_score.dropna().sort_values().to_numpy()
        row = q[None if pd.isna(rating) else rating]
        assert row.scored == len(values)
        for p, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(r - p * len(values)) for r in ranks) <= 0.01 * len(values) + 1


def test_default_dirty_book_grades_as_designed(spark):
    n = 2000
    dirty = synthetic.generate_dirty_loans(spark, n, seed=42)
    results = run_suite(scan_loans(dirty.select(*schemas.LOAN_COLUMNS)), "T0000001", "2027-01-01 00:00:00").collect()
    grades = [r.status for r in results]
    assert (grades.count("PASS"), grades.count("WARN"), grades.count("FAIL")) == (11, 6, 1)
    by_check = {(r.check_name, r.column_name): r for r in results}
    assert by_check[("RANGE_VALIDATION", "pd_score")].records_failed >= 20
    assert by_check[("CROSS_FIELD_DEFAULT_PD", "pd_score")].status == "FAIL"
