"""Row-level reasons against a brute-force evaluation in pandas, and the report datasets."""

from __future__ import annotations

import datetime as dt
import math

from loansentry import jobs, schemas
from loansentry.operators import quarantine
from loansentry.sources.tables import read_loans
from tests.conftest import tables_dir


def _date(text):
    if text is None:
        return None
    head = text[:10]
    if len(head) != 10 or head[4] != "-" or head[7] != "-" or not (head[:4] + head[5:7] + head[8:]).isdigit():
        return None
    try:
        return dt.date(int(head[:4]), int(head[5:7]), int(head[8:]))
    except ValueError:
        return None


def _missing(v):
    return v is None or (isinstance(v, float) and math.isnan(v))


def brute_force_reasons(rows: list[dict]) -> list[tuple]:
    counts: dict = {}
    for r in rows:
        counts[r["loan_id"]] = counts.get(r["loan_id"], 0) + 1
    out = []
    for r in rows:
        labels = set()
        for c in schemas.CRITICAL_COLUMNS:
            if _missing(r[c]):
                labels.add(f"NULL_COMPLETENESS:{c}")
        for c in ("loan_amount", "exposure_at_default"):
            if not _missing(r[c]) and r[c] < 0:
                labels.add(f"NEGATIVE_VALUE:{c}")
        for c in ("pd_score", "lgd_score"):
            if not _missing(r[c]) and (r[c] < 0 or r[c] > 1):
                labels.add(f"RANGE_VALIDATION:{c}")
        if counts[r["loan_id"]] > 1:
            labels.add("DUPLICATE_ID:loan_id")
        if r["risk_rating"] is not None and r["risk_rating"] not in schemas.RISK_RATINGS:
            labels.add("REFERENTIAL_INTEGRITY:risk_rating")
        mat, orig = _date(r["maturity_date"]), _date(r["origination_date"])
        if mat is not None and orig is not None and mat <= orig:
            labels.add("DATE_LOGIC:maturity_date")
        if r["status"] == "DEFAULTED" and not _missing(r["pd_score"]) and r["pd_score"] < 0.05:
            labels.add("CROSS_FIELD_DEFAULT_PD:pd_score")
        if r["currency"] is not None and r["currency"] not in schemas.APPROVED_CURRENCIES:
            labels.add("CURRENCY_WHITELIST:currency")
        if labels:
            out.append((*[("nan" if isinstance(r[c], float) and math.isnan(r[c]) else r[c]) for c in schemas.LOAN_COLUMNS], tuple(sorted(labels))))
    return out


def test_reasons_match_brute_force(spark):
    loans = read_loans(spark, tables_dir("odd"))
    rows = [r.asDict() for r in loans.collect()]
    got = [
        (*[("nan" if isinstance(r[c], float) and math.isnan(r[c]) else r[c]) for c in schemas.LOAN_COLUMNS], tuple(r.reasons))
        for r in quarantine.split(loans)[0].collect()
    ]
    assert sorted(got, key=repr) == sorted(brute_force_reasons(rows), key=repr)


def test_quarantine_and_clean_partition_the_input(spark):
    folder = tables_dir("odd")
    bad = jobs.quarantine_bad_loans(spark, folder)
    clean = jobs.clean_loan_snapshot(spark, folder)
    loans = read_loans(spark, folder)
    assert bad.count() + clean.count() == loans.count()
    both = bad.drop("reasons").unionByName(clean)
    assert both.exceptAll(loans).count() == 0 and loans.exceptAll(both).count() == 0


def test_report_datasets_match_their_queries(spark):
    folder = tables_dir("sf0.001")
    rows = {r.dataset: r.rows for r in jobs.build_report_datasets(spark, folder).collect()}
    assert rows == {
        "scorecard": 1,
        "check_results": jobs.check_results_table(spark, folder).count(),
        "risk_tier_summary": jobs.risk_tier_summary(spark, folder).count(),
        "sector_exposure": jobs.sector_exposure(spark, folder).count(),
        "recent_daily_portfolio": jobs.recent_daily_portfolio(spark, folder).count(),
    }
