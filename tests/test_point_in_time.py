"""States, past check runs, converted exposure and the trusted book against the plain jobs they extend."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from loansentry import jobs, schemas
from loansentry.functions import iso_date
from loansentry.operators import backfill, changefeed, currency, standardise, states, trusted
from loansentry.operators.suite import run_suite
from loansentry.sources.tables import LoanStore, read_loans, read_rates, read_results, read_updates, scan_loans
from tests.conftest import assert_same_rows, duck, normalized_rows, tables_dir

GRADED = ["check_name", "table_name", "column_name", "status", "records_checked", "records_failed", "failure_rate", "details"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_backfilled_days_equal_suites_over_the_rows_loaded_so_far(spark, folder):
    loans, history = scan_loans(read_loans(spark, tables_dir(folder))), read_results(spark, tables_dir(folder))
    filled = backfill.backfill_check_history(loans, history).cache()
    days = sorted({r.checked_at for r in filled.select("checked_at").distinct().collect()})
    day = iso_date("loaded_at")
    assert [d.date() for d in days] == sorted(r[0] for r in loans.select(day).distinct().collect() if r[0])
    for at in (days[0], days[len(days) // 2], days[-1]):
        so_far = loans.where(day.isNull() | (day <= F.lit(at.date())))
        expected = run_suite(so_far, "x", at).select(*GRADED).toPandas()
        assert_same_rows(filled.where(F.col("checked_at") == F.lit(at)).select(*GRADED), expected)
    ids = [r.run_id for r in filled.select("run_id", "checked_at").distinct().collect()]
    assert len(ids) == len(set(ids)) == len(days) and all(len(i) == 8 for i in ids)
    assert history.join(filled, "run_id", "left_semi").isEmpty()


def test_backfill_is_kept_once_and_leaves_other_runs_alone(spark, scratch):
    loans, history = scan_loans(read_loans(spark, tables_dir("sf0.001"))), read_results(spark, tables_dir("sf0.001"))
    store = LoanStore(spark, scratch)
    store.import_history(history)
    counts = [store.backfill(backfill.backfill_check_history(loans, history)).count() for _ in range(2)]
    assert counts[0] == counts[1] and store.history().count() == history.count() + counts[0]
    assert backfill.backfill_check_history(loans.limit(0), history).isEmpty()
    # Without a readable load time there is no day to run on
    assert backfill.backfill_check_history(loans.withColumn("loaded_at", F.lit("unknown")), history).isEmpty()


def test_an_emptied_source_leaves_appended_runs_only(spark, scratch):
    results = read_results(spark, tables_dir("sf0.001"))
    store = LoanStore(spark, scratch)
    store.import_history(results)
    store.append_results(results.limit(1).withColumn("run_id", F.lit("NEW")))
    store.import_history(results.limit(0))
    assert [r.run_id for r in store.history().collect()] == ["NEW"]
    store.dedupe_history()
    assert store.history().count() == 1


def replayed(loans: list, updates: list) -> list[tuple]:
    """Periods of every loan, by applying one event after another."""
    now = {r.loan_id: tuple(r[c] for c in changefeed.VALUE_COLUMNS) for r in loans}
    periods = {loan: [[state, None, None]] for loan, state in now.items()}
    by_time = defaultdict(list)
    for e in {e.update_id: e for e in updates if e.loan_id is not None}.values():
        by_time[e.event_time].append(e)
    for at in sorted(by_time):
        touched = set()
        for e in sorted(by_time[at], key=lambda e: (e.ingested_at, e.update_id)):
            touched.add(e.loan_id)
            if e.op == "DELETE":
                now[e.loan_id] = None
            else:
                old = now.get(e.loan_id) or (None,) * 4
                now[e.loan_id] = tuple(o if e[c] is None else e[c] for c, o in zip(changefeed.VALUE_COLUMNS, old, strict=True))
        for loan in touched:
            known = periods.setdefault(loan, [])
            last = known[-1] if known and known[-1][2] is None else None
            if repr(last[0] if last else None) != repr(now[loan]):
                if last:
                    last[2] = at
                if now[loan] is not None:
                    known.append([now[loan], at, None])
    return [(loan, k, *state, start, end) for loan, known in periods.items() for k, (state, start, end) in enumerate(known, 1)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_state_history_equals_a_replay(spark, folder):
    loans, updates = read_loans(spark, tables_dir(folder)), read_updates(spark, tables_dir(folder))
    found = states.loan_state_history(loans, updates)
    expected = replayed(changefeed.latest_loan_version(loans).collect(), updates.collect())
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, expected))
    now = changefeed.merge_loan_updates(loans, updates).select("loan_id", *changefeed.VALUE_COLUMNS).toPandas()
    assert_same_rows(found.where("valid_to is null").select("loan_id", *changefeed.VALUE_COLUMNS), now)


def test_day_end_exposure_equals_a_merge_on_that_day(spark):
    loans, updates, rates = (read(spark, tables_dir("odd")) for read in (read_loans, read_updates, read_rates))
    found = {(r.day, r.risk_rating): r for r in states.day_end_exposure(loans, updates, rates).collect()}
    days = sorted({d for d, _ in found})
    first, last = updates.agg(F.min(F.to_date("event_time")), F.max(F.to_date("event_time"))).first()
    assert (days[0], days[-1], len(days)) == (first, last, (last - first).days + 1)
    for day in (days[0], days[9], days[-1]):
        book = changefeed.merge_loan_updates(loans, updates.where(F.to_date("event_time") <= F.lit(day))).where("status = 'ACTIVE'")
        today, before = (
            {r.currency: r.rate for r in currency.rates_as_of(rates, d).collect()} for d in (day, day - dt.timedelta(days=1))
        )
        groups = defaultdict(lambda: [0, 0, [], []])
        for r in book.collect():
            g, ead = groups[r.risk_rating], r.exposure_at_default
            g[0] += 1
            g[1] += r.currency not in today
            if ead is not None and ead == ead and r.currency in today:
                g[2].append(ead * today[r.currency])
                if r.currency in before:
                    g[3].append(ead * (today[r.currency] - before[r.currency]))
        assert {k[1] for k in found if k[0] == day} == set(groups)
        for rating, (n, unconverted, exposure, effect) in groups.items():
            r = found[day, rating]
            assert (r.loans, r.unconverted) == (n, unconverted)
            for got, parts in ((r.exposure, exposure), (r.rate_effect, effect)):
                assert got == (pytest.approx(sum(parts), abs=0.006) if parts else None)


CONVERTED_EXPOSURE_SQL = """WITH r AS (
  SELECT currency, arg_max(rate_to_reporting, rate_date) AS rate FROM fx_rates WHERE rate_date <= DATE '2026-12-31' GROUP BY currency
), l AS (
  SELECT sector, region, rate, CASE WHEN NOT isnan(loan_amount) THEN loan_amount * rate END AS a,
         CASE WHEN NOT isnan(exposure_at_default) THEN exposure_at_default * rate END AS e
  FROM raw_loans LEFT JOIN r USING (currency) WHERE status = 'ACTIVE')
SELECT sector, region, COUNT(*) AS loan_count, COUNT(*) FILTER (WHERE rate IS NULL) AS unconverted,
       ROUND(SUM(a), 2) AS total_exposure, ROUND(SUM(e), 2) AS total_ead,
       CASE WHEN SUM(a) > 5000000 THEN 'HIGH' WHEN SUM(a) > 1000000 THEN 'MEDIUM' ELSE 'LOW' END AS concentration_tier
FROM l GROUP BY sector, region"""


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_converted_exposure(spark, folder):
    con = duck(tables_dir(folder))
    con.execute(f"CREATE VIEW fx_rates AS SELECT * FROM read_parquet('{tables_dir(folder)}/fx_rates.parquet')")
    found = jobs.exposure_in_reporting_currency(spark, tables_dir(folder)).toPandas()
    expected = con.execute(CONVERTED_EXPOSURE_SQL).df()
    order = lambda df: sorted(normalized_rows(df), key=lambda r: (str(r[0]), str(r[1])))
    for got, want in zip(order(found), order(expected), strict=True):
        assert (*got[:4], got[6]) == (*want[:4], want[6])
        assert got[4:6] == pytest.approx(want[4:6], abs=0.011)


def standard(name: str, value: str | None) -> str | None:
    if value is None:
        return None
    if name in schemas.CODE_LISTS:
        code = "".join(chr(ord(c) - 32) if "a" <= c <= "z" else c for c in value.strip(" "))
        return code if code in schemas.CODE_LISTS[name] else value
    if name in standardise.DATE_COLUMNS:
        for layout in ("%Y-%m-%d", "%Y/%m/%d", "%d-%m-%Y"):
            try:
                day = dt.datetime.strptime(value[:10], layout)
            except ValueError:
                continue
            if day.strftime(layout) == value[:10]:
                return day.strftime("%Y-%m-%d")
        return value
    return value.strip(" ") if name == "customer_id" else value


def test_standardised_loans_follow_the_rules_and_stay_as_they_are(spark):
    # Made up for the test: one writing of each kind that occurs, and some that must stay
    odd = ["2025-02-30", "2025/2/1", "31-12-2025", "31-12-2025 10:00", "2025/12/31", "2025-12-31T00:00", "", "unknown", None]
    template = {c: None for c in schemas.LOAN_COLUMNS}
    extra = [template | {"origination_date": d, "maturity_date": d, "currency": c} for d, c in zip(odd, [" usd ", "ı", "chf", "", " ", "uSd", "\tUSD", "EUR", None], strict=True)]
    made = spark.createDataFrame([tuple(r[c] for c in schemas.LOAN_COLUMNS) for r in extra], schemas.RAW_LOANS)
    loans = read_loans(spark, tables_dir("odd")).unionAll(made)
    found = standardise.standardise_loans(loans).cache()
    expected = []
    for r in loans.collect():
        new = [standard(c, r[c]) if isinstance(r[c], str) else r[c] for c in schemas.LOAN_COLUMNS]
        changed = sorted(c for c, v in zip(schemas.LOAN_COLUMNS, new, strict=True) if repr(v) != repr(r[c]))
        expected.append(repr((*new, changed)))
    assert sorted(repr(tuple(r)) for r in found.collect()) == sorted(expected)
    assert standardise.standardise_loans(found.drop("repairs")).where(F.size("repairs") > 0).isEmpty()


def test_trusted_and_rejected_loans_are_all_merged_loans(spark):
    loans, updates, rates = (read(spark, tables_dir("odd")) for read in (read_loans, read_updates, read_rates))
    judged = trusted.judged_loans(loans, updates, rates, "2027-01-31").cache()
    merged = changefeed.merge_loan_updates(loans, updates).select("loan_id")
    assert sorted(r.loan_id for r in judged.collect()) == sorted(r.loan_id for r in merged.collect())
    good = judged.where(F.size("reasons") == 0)
    assert run_suite(scan_loans(good), "x", "2027-01-31 00:00:00").where("records_failed > 0").isEmpty()
    assert good.where("amount_reporting is null or ead_reporting is null").isEmpty() and not good.isEmpty()
    names = standardise.standardise_loans(loans).groupBy("loan_id").agg(F.count_distinct("customer_id").alias("n")).where("n > 1")
    shared = judged.where(F.array_contains("reasons", trusted.SHARED_ID))
    assert shared.count() == judged.join(names, "loan_id").count() > 0 and shared.join(names, "loan_id", "left_anti").isEmpty()
    assert not judged.where(F.array_contains("reasons", trusted.NO_RATE)).isEmpty()
