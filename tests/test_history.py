"""Reports over a hand-made history in which the greatest run id is not the newest run."""

from __future__ import annotations

import datetime as dt

from loansentry import schemas
from loansentry.operators import history

# Made-up runs for the test: (run_id, start time, statuses of three results, failure rates).
RUNS = [
    ("AAAA0009", dt.datetime(2025, 1, 5, 8, 0, 0), ["PASS", "PASS", "WARN"], [0.0, 0.002, 0.02]),
    ("AAAA0001", dt.datetime(2025, 3, 1, 23, 59, 58), ["PASS", "WARN", "FAIL"], [0.001, 0.03, 0.2]),
    ("AAAA0005", dt.datetime(2025, 2, 10, 9, 0, 0), ["FAIL", "PASS", "PASS"], [0.5, 0.0, 0.0]),
]
CHECKS = [("NULL_COMPLETENESS", "loan_id"), ("DUPLICATE_ID", "loan_id"), ("CURRENCY_WHITELIST", "currency")]


def made_up_history(spark, repeat_run: str | None = "AAAA0005"):
    rows = []
    for run_id, start, statuses, rates in RUNS:
        for i, ((check, column), status, rate) in enumerate(zip(CHECKS, statuses, rates)):
            checked = 1000 + i
            rows.append(
                (run_id, check, "raw_loans", column, status, checked, round(rate * checked), rate, "made up",
                 start + dt.timedelta(seconds=2 * i))
            )
    if repeat_run:  # a retried append wrote this run twice
        rows += [r for r in rows if r[0] == repeat_run]
    return spark.createDataFrame(rows, schemas.DQ_RESULTS)


def test_latest_is_by_time_not_by_id(spark):
    results = made_up_history(spark)
    assert history.latest_run(results).first().run_id == "AAAA0001"
    assert history.latest_run(results, by="run_id").first().run_id == "AAAA0009"
    health = history.dq_health(results).collect()
    assert len(health) == 3 and {r.status for r in health} == {"PASS", "WARN", "FAIL"}
    assert sorted(r.failure_pct for r in health) == [0.1, 3.0, 20.0]


def test_scorecard_and_status_counts(spark):
    results = made_up_history(spark)
    card = history.dq_scorecard(results).first()
    assert tuple(card) == (1, 1, 1, 3, "FAIL")
    assert [tuple(r) for r in history.status_counts(results).collect()] == [("FAIL", 1), ("PASS", 1), ("WARN", 1)]
    empty = history.dq_scorecard(results.limit(0)).first()
    assert tuple(empty) == (0, 0, 0, 0, "PASS")


def test_trend_splits_a_run_that_crosses_midnight(spark):
    trend = history.dq_trend(made_up_history(spark)).collect()
    assert [r.run_id for r in trend] == ["AAAA0009", "AAAA0005", "AAAA0001", "AAAA0001"]
    assert [r.total_checks for r in trend] == [3, 3, 1, 2]


def test_repeats_count_once(spark):
    with_repeats = history.scorecard_history(made_up_history(spark)).collect()
    without = history.scorecard_history(made_up_history(spark, None)).collect()
    assert sorted(with_repeats) == sorted(without)
    assert history.dedupe_history(made_up_history(spark)).count() == 9


def test_newly_failing_and_deltas(spark):
    results = made_up_history(spark)
    worse = {(r.check_name, r.previous_status, r.latest_status) for r in history.newly_failing_checks(results).collect()}
    # previous run by time is AAAA0005 (Feb), latest AAAA0001 (Mar)
    assert worse == {("DUPLICATE_ID", "PASS", "WARN"), ("CURRENCY_WHITELIST", "PASS", "FAIL")}
    deltas = history.run_over_run_delta(results).collect()
    assert [r.run_id for r in deltas] == ["AAAA0009", "AAAA0005", "AAAA0001"]
    assert deltas[0].fail_delta is None and deltas[1].fail_delta == 1 and deltas[2].warn_delta == 1


def test_with_previous_crosses_bucket_boundaries(spark):
    from pyspark.sql import functions as F

    rows = [(i, dt.datetime(2025, 1, 1) + dt.timedelta(minutes=37 * i), i * i) for i in range(200)]
    df = spark.createDataFrame(rows, "k int, t timestamp_ntz, v int")
    out = history.with_previous(df, ["t", "k"], ["v"], F.date_trunc("hour", F.col("t"))).collect()
    got = {r.k: r.prev_v for r in out}
    assert got == {i: (None if i == 0 else (i - 1) * (i - 1)) for i in range(200)}


def test_regrade_flags_disagreements(spark):
    rows = [
        ("R1", "NULL_COMPLETENESS", "raw_loans", "loan_id", "WARN", 1000, 10, 0.01, "x", dt.datetime(2025, 1, 1)),
        ("R1", "DUPLICATE_ID", "raw_loans", "loan_id", "PASS", 1000, 10, 0.01, "x", dt.datetime(2025, 1, 1)),
        ("R1", "DATE_LOGIC", "raw_loans", "maturity_date", "PASS", 0, 0, 0.0, "x", dt.datetime(2025, 1, 1)),
    ]
    out = {r.check_name: r.consistent for r in history.regrade_history(spark.createDataFrame(rows, schemas.DQ_RESULTS)).collect()}
    assert out == {"NULL_COMPLETENESS": True, "DUPLICATE_ID": False, "DATE_LOGIC": True}
