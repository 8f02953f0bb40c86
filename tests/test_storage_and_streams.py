"""Tables, appends, exports and views; streams that stop and restart."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from loansentry import schemas
from loansentry.operators import changefeed, portfolio
from loansentry.operators.suite import run_suite
from loansentry.plans import end_to_end
from loansentry.sources.export import export_bundle
from loansentry.sources.tables import LoanStore, read_loans, read_results, read_updates, scan_loans
from loansentry.streaming import changefeed as stream_changefeed
from loansentry.streaming import quality as stream_quality
from loansentry.streaming.sources import file_stream, run_available
from tests.conftest import tables_dir

AT = dt.datetime(2027, 1, 2, 3, 4, 5)


def test_create_tables_keeps_history(spark, scratch):
    store = LoanStore(spark, scratch)
    described = store.create_tables().collect()
    assert len(described) == 25 and {r.table_name for r in described} == {"raw_loans", "dq_results"}
    loans = read_loans(spark, tables_dir("sf0.001"))
    store.append_results(run_suite(scan_loans(loans), "B0000001", AT))
    store.create_tables()
    assert store.history().count() == 18
    assert store.reload(loans) == loans.count()
    assert store.reload(loans.limit(10)) == 10


def test_append_is_refused_for_a_logged_run(spark, scratch):
    store = LoanStore(spark, scratch)
    earlier = read_results(spark, tables_dir("sf0.001"))
    store.import_history(earlier)
    store.import_history(earlier)  # a second import changes nothing
    assert store.history().count() == earlier.count()
    batch = run_suite(scan_loans(read_loans(spark, tables_dir("sf0.001"))), "B0000002", AT)
    assert store.append_results(batch) is True
    assert store.append_results(batch) is False  # a retry after a stop finds the run
    assert store.history().where("run_id = 'B0000002'").count() == 18
    assert store.history().count() == earlier.count() + 18


def test_csv_exports_are_plain_text(spark, scratch):
    rows = [("a \"quoted\" name", 0.0001, 12345678.9, dt.datetime(2025, 1, 2, 3, 4, 5))]
    df = spark.createDataFrame(rows, "name string, small double, big double, at timestamp_ntz")
    empty = df.limit(0)
    os.makedirs(f"{scratch}/out/later.csv")
    with open(f"{scratch}/out/later.csv/part-keep.csv", "w") as f:
        f.write("kept\n")
    written = export_bundle(spark, {"first": df, "later": empty}, f"{scratch}/out").collect()
    assert [(r.export_name, r.rows_written) for r in written] == [("first", 1)]
    text = "".join(open(p).read() for p in sorted(glob.glob(f"{scratch}/out/first.csv/part-*.csv")))
    assert text.splitlines() == ["name,small,big,at", '"a ""quoted"" name",0.0001,12345678.9,2025-01-02 03:04:05']
    assert open(f"{scratch}/out/later.csv/part-keep.csv").read() == "kept\n"


def test_daily_export_keeps_its_order(spark, scratch):
    daily = portfolio.daily_portfolio(scan_loans(read_loans(spark, tables_dir("odd"))))
    export_bundle(spark, {"daily_portfolio": daily}, scratch)
    lines = []
    for p in sorted(glob.glob(f"{scratch}/daily_portfolio.csv/part-*.csv")):
        lines += open(p).read().splitlines()[1:]
    days = [line.split(",")[0] for line in lines]
    assert days[0] == "" and days[1:] == sorted(days[1:])


def test_views_register_and_report_missing(spark):
    loans = read_loans(spark, tables_dir("sf0.001"))
    results = read_results(spark, tables_dir("sf0.001"))
    end_to_end.register_views(spark, loans, results)
    end_to_end.register_views(spark, loans, results)  # repeating is safe
    spark.catalog.dropTempView("v_dq_health")
    rows = {r.view_name: r for r in end_to_end.load_views(spark).collect()}
    assert rows["v_dq_health"].available is False and rows["v_dq_health"].row_count == 0
    assert rows["v_risk_tier_summary"].available and rows["v_risk_tier_summary"].has_rows


def test_whole_run_is_idempotent(spark, scratch):
    folder = tables_dir("sf0.001")
    loans = read_loans(spark, folder)
    earlier = read_results(spark, folder)
    first = end_to_end.run_quality(spark, loans, earlier, scratch, "C0000001", AT).collect()
    again = end_to_end.run_quality(spark, loans, earlier, scratch, "C0000001", AT).collect()
    assert sorted(first) == sorted(again) and len(first) in (17, 18)
    store = LoanStore(spark, f"{scratch}/store")
    assert store.history().count() == earlier.count() + len(first)
    assert store.snapshot().count() == loans.count()
    exported = sorted(os.path.basename(p) for p in glob.glob(f"{scratch}/exports/*.csv"))
    assert exported == ["daily_portfolio.csv", "dq_summary.csv", "dq_trend.csv", "risk_tier_summary.csv", "sector_exposure.csv"]


def _split_files(spark, df, staging, parts, name):
    """Write `df` as `parts` Parquet files named like delivered files; return their paths in order."""
    keyed = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    files = []
    for i in range(parts):
        out = f"{staging}/{name}_{i}"
        keyed.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("overwrite").parquet(out)
        for j, path in enumerate(sorted(glob.glob(f"{out}/part-*.parquet"))):
            files.append((path, f"{name}-{i:03d}-{j}.parquet"))
    return files


def _deliver(files, inbox):
    for path, name in files:
        shutil.copyfile(path, f"{inbox}/{name}")


@pytest.mark.parametrize("stop_after", [1, 2])
def test_stream_suite_restarts_without_double_counting(spark, scratch, stop_after):
    loans = read_loans(spark, tables_dir("odd"))
    inbox = f"{scratch}/inbox"
    os.makedirs(inbox)
    files = _split_files(spark, loans, f"{scratch}/staging", 4, "raw_loans")
    _deliver(files[:stop_after], inbox)  # the rest arrive after the restart
    state = f"{scratch}/state"

    def run_streams():
        stream_quality.update_check_suite(file_stream(spark, inbox, schemas.RAW_LOANS, "raw_loans-*"), state, "S0000001", AT)

    run_streams()
    _deliver(files[stop_after:], inbox)
    run_streams()
    run_streams()  # a restart with nothing new must not change the answer
    streamed = sorted(stream_quality.current_results(spark, state).collect())
    assert streamed == sorted(run_suite(scan_loans(loans), "S0000001", AT).collect())


@pytest.mark.parametrize("behind", [0, 1])
def test_stream_suite_publishes_only_when_its_queries_agree(spark, scratch, monkeypatch, behind):
    loans = read_loans(spark, tables_dir("odd"))
    inbox, state = f"{scratch}/inbox", f"{scratch}/state"
    os.makedirs(inbox)
    files = _split_files(spark, loans, f"{scratch}/staging", 3, "raw_loans")
    _deliver(files[:1], inbox)
    start, late = stream_quality.start_check_suite, files[1:]

    def one_misses_a_file(*args):
        queries = start(*args)
        for query in queries:
            run_available(query)
        if late:  # files arrive that only one of the two queries sees in this pass
            _deliver(late, inbox)
            late.clear()
            again = start(*args)
            again.pop(behind).stop()
            for query in again:
                run_available(query)
        return queries

    monkeypatch.setattr(stream_quality, "start_check_suite", one_misses_a_file)
    stream_quality.update_check_suite(file_stream(spark, inbox, schemas.RAW_LOANS, "raw_loans-*"), state, "S0000001", AT)
    streamed = sorted(stream_quality.current_results(spark, state).collect())
    assert streamed == sorted(run_suite(scan_loans(loans), "S0000001", AT).collect())


def test_stream_daily_portfolio_and_merge_match_batch(spark, scratch):
    loans = read_loans(spark, tables_dir("odd"))
    updates = read_updates(spark, tables_dir("odd"))
    inbox = f"{scratch}/inbox"
    os.makedirs(inbox)
    _deliver(_split_files(spark, loans, f"{scratch}/staging", 3, "raw_loans"), inbox)
    _deliver(_split_files(spark, updates, f"{scratch}/staging", 3, "loan_updates"), inbox)
    run_available(stream_quality.start_daily_portfolio(file_stream(spark, inbox, schemas.RAW_LOANS, "raw_loans-*"), f"{scratch}/daily"))
    daily = stream_quality.current_table(spark, f"{scratch}/daily")
    assert sorted(map(str, daily.collect())) == sorted(map(str, portfolio.daily_portfolio(scan_loans(loans)).collect()))
    upd_stream = file_stream(spark, inbox, schemas.LOAN_UPDATES, "loan_updates-*")
    run_available(stream_changefeed.start_merge(upd_stream, f"{scratch}/merge"))
    merged = stream_changefeed.merged_table(loans, f"{scratch}/merge")
    assert sorted(map(str, merged.collect())) == sorted(map(str, changefeed.merge_loan_updates(loans, updates).collect()))


@pytest.mark.parametrize("lost", ["all", "some"])
def test_merge_survives_a_stop_while_a_batch_is_written(spark, scratch, lost):
    loans, updates = read_loans(spark, tables_dir("odd")), read_updates(spark, tables_dir("odd"))
    inbox, folder = f"{scratch}/inbox", f"{scratch}/merge"
    os.makedirs(inbox)
    files = _split_files(spark, updates, f"{scratch}/staging", 3, "loan_updates")

    def follow():
        run_available(stream_changefeed.start_merge(file_stream(spark, inbox, schemas.LOAN_UPDATES), folder))

    for k, part in enumerate(files):
        _deliver([part], inbox)
        follow()
        sizes = spark.read.parquet(f"{folder}/states").groupBy("batch_id").count().collect()
        # A batch writes the loans that its events name, and no others
        assert {r.batch_id: r["count"] for r in sizes}[k] == spark.read.parquet(part[0]).where("loan_id is not null").select("loan_id").distinct().count()
    # As if the last batch had been stopped: not committed, its files missing in whole or in part
    for path in glob.glob(f"{folder}/checkpoint/commits/*2*") + glob.glob(f"{folder}/checkpoint/commits/.2*"):
        os.remove(path)
    written = sorted(glob.glob(f"{folder}/states/batch_id=2/part-*"))
    for path in written if lost == "all" else written[::2]:
        os.remove(path)
    follow()
    merged = stream_changefeed.merged_table(loans, folder)
    assert sorted(map(str, merged.collect())) == sorted(map(str, changefeed.merge_loan_updates(loans, updates).collect()))


def test_plans_stay_on_the_jvm(spark):
    from loansentry import jobs

    folder = tables_dir("sf0.001")
    for job in (jobs.run_check_suite, jobs.risk_tier_summary, jobs.merge_loan_updates, jobs.quarantine_bad_loans,
                jobs.column_profile, jobs.review_sample_by_rating, jobs.dq_trend):
        plan = job(spark, folder)._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "ArrowEval" not in plan
    suite_plan = jobs.run_check_suite(spark, folder)._jdf.queryExecution().executedPlan().toString()
    # one scan for the fused row rules, one for the key, one for all offender lists
    assert suite_plan.count("FileScan parquet") == 3


def test_loading_files_without_a_declared_column_names_it(spark, scratch):
    from loansentry.sources.tables import read_loan_files, table_path

    loans = read_loans(spark, tables_dir("sf0.001")).drop("currency")
    loans.write.parquet(f"{scratch}/partial")
    with pytest.raises(ValueError, match="currency"):
        read_loan_files(spark, f"{scratch}/partial")
    assert read_loan_files(spark, table_path(tables_dir("sf0.001"), "raw_loans")).columns == schemas.LOAN_COLUMNS
