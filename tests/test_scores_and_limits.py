"""Score validation, calibration, drift, control limits and hotspots against brute force."""

from __future__ import annotations

import statistics
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from loansentry.functions import iso_date
from loansentry.operators import changefeed, drift, history, hotspots, quarantine, validation
from loansentry.operators.rules import DEFAULT_SUITE
from loansentry.sources.tables import read_loans, read_results
from tests.conftest import tables_dir


@pytest.fixture(scope="module")
def current(spark):
    return changefeed.latest_loan_version(read_loans(spark, tables_dir("odd"))).cache()


@pytest.mark.parametrize("ranges", [2, 200])
def test_auc_equals_all_pairs(current, ranges):
    segments = defaultdict(lambda: ([], []))
    for r in current.collect():
        if r.pd_score is not None and r.pd_score == r.pd_score:
            for key in [("all", None), *[(c, r[c]) for c in validation.SEGMENTS]]:
                segments[key][r.status == "DEFAULTED"].append(r.pd_score)
    found = {(r.segment_column, r.segment_value): r for r in validation.pd_score_validation(current, ranges).collect()}
    assert set(found) == set(segments)
    for key, (good, bad) in segments.items():
        r = found[key]
        assert (r.loans, r.defaulted) == (len(good) + len(bad), len(bad))
        if good and bad:
            more = np.array(bad)[:, None] - np.array(good)
            auc = ((more > 0).sum() + (more == 0).sum() / 2) / more.size
            assert r.auc == pytest.approx(auc, abs=1e-12) and r.gini == pytest.approx(2 * auc - 1, abs=1e-12)
        else:
            assert r.auc is None and r.gini is None


def test_calibration_equals_pooling_of_violators(current):
    counts = defaultdict(lambda: [0, 0])
    for r in current.collect():
        if r.pd_score is not None and 0 <= r.pd_score <= 1:
            counts[r.pd_score + 0.0][0] += 1
            counts[r.pd_score + 0.0][1] += r.status == "DEFAULTED"
    blocks = []
    for score in sorted(counts):
        blocks.append([score, score, *counts[score]])
        while len(blocks) > 1 and blocks[-2][3] * blocks[-1][2] >= blocks[-1][3] * blocks[-2][2]:
            _, end, n, bad = blocks.pop()
            blocks[-1] = [blocks[-1][0], end, blocks[-1][2] + n, blocks[-1][3] + bad]
    steps, loans = validation.calibration(current)
    assert [tuple(r)[:4] for r in steps.orderBy("score_from").collect()] == [tuple(b) for b in blocks]
    assert steps.where("abs(calibrated_pd - defaulted / loans) > 1e-15").isEmpty()
    assert loans.count() == sum(n for n, _ in counts.values())
    assert validation.calibration(current.limit(0))[0].isEmpty()


def test_stored_calibration_is_the_same_and_shuffles_no_loans(current, tmp_path):
    current.write.parquet(f"{tmp_path}/loans")
    steps, loans = validation.calibration(current.sparkSession.read.parquet(f"{tmp_path}/loans"), f"{tmp_path}/scores")
    assert sorted(steps.collect()) == sorted(validation.calibration(current)[0].collect())
    assert "SortMergeJoin" not in loans._jdf.queryExecution().executedPlan().toString()


def test_drift_is_near_the_exact_distance(spark):
    loans = read_loans(spark, tables_dir("odd"))
    days = defaultdict(list)
    for r in loans.select("pd_score", "lgd_score", iso_date("loaded_at").alias("day")).collect():
        for c in drift.DRIFT_COLUMNS:
            if r.day and r[c] is not None and r[c] == r[c]:
                days[c, r.day].append(r[c])
    found = drift.score_drift(drift.score_summaries(loans)).collect()
    assert len(found) == sum(a[0] == b[0] for a, b in combinations(days, 2))
    for r in found:
        one, other = np.sort(days[r.score_column, r.load_date]), np.sort(days[r.score_column, r.later_date])
        at = np.concatenate([one, other])
        exact = np.abs(np.searchsorted(one, at, "right") / len(one) - np.searchsorted(other, at, "right") / len(other)).max()
        assert (r.scores, r.later_scores) == (len(one), len(other)) and r.distance == pytest.approx(exact, abs=0.01)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_control_limits(spark, folder):
    results = read_results(spark, tables_dir(folder))
    rows = {(r.run_id, r.check_name, r.column_name): r for r in results.collect()}
    started = defaultdict(list)
    for r in rows.values():
        started[r.run_id].append(r.checked_at)
    by_check = defaultdict(list)
    for key in sorted(rows, key=lambda k: (min(started[k[0]]), k[0])):
        by_check[key[1:]].append((key[0], rows[key].failure_rate))
    found = {(r.run_id, r.check_name, r.column_name): r for r in history.check_control_limits(results).collect()}
    assert set(found) == set(rows)
    for check, rates in by_check.items():
        for k, (run, rate) in enumerate(rates):
            r, base = found[run, *check], [v for _, v in rates[max(0, k - 30) : k]]
            assert (r.failure_rate, r.baseline_results) == (rate, len(base))
            if len(base) < 10:
                assert (r.median_rate, r.spread, r.upper_limit, r.out_of_control) == (None, None, None, False)
            else:
                middle = statistics.median(base)
                spread = statistics.median(abs(v - middle) for v in base)
                assert (r.median_rate, r.spread) == (middle, spread) and r.upper_limit == pytest.approx(middle + 6 * 1.4826 * spread)
                assert r.out_of_control == (rate > r.upper_limit)


def test_hotspots_equal_counting_every_segment(spark):
    loans = read_loans(spark, tables_dir("odd"))
    rows = [r.asDict() for r in quarantine.with_reasons(loans).withColumn("load_date", iso_date("loaded_at").cast("string")).collect()]
    counts = defaultdict(lambda: defaultdict(int))
    for r in rows:
        segments = [(), *[((a, r[a]),) for a in hotspots.ATTRIBUTES], *[((a, r[a]), (b, r[b])) for a, b in combinations(hotspots.ATTRIBUTES, 2)]]
        for s in segments:
            for label in ["rows", *r["reasons"]]:
                counts[s][label] += 1
    expected = set()
    for s, n in counts.items():
        for rule in DEFAULT_SUITE:
            rate = lambda part, label=rule.label: counts[part][label] / counts[part]["rows"]
            wider = [(), *[(p,) for p in s if len(s) == 2]]
            if s and n[rule.label] >= 10 and rule.column not in dict(s) and all(rate(s) > 2 * rate(w) for w in wider):
                flat = [v for part in s for v in part] + [None] * (4 - 2 * len(s))
                expected.add((rule.check_name, rule.column, *flat, n["rows"], n[rule.label]))
    found = hotspots.failure_hotspots(loans).collect()
    assert {tuple(r)[:8] for r in found} == expected and len(found) == len(expected) > 0
    assert all(r.segment_rate == r.failing_rows / r.segment_rows for r in found)
    assert hotspots.failure_hotspots(loans.where(F.lit(False))).isEmpty()
