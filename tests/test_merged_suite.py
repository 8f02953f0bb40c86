"""The suite over changing loans against a suite over the table merged anew for each day."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from loansentry import schemas
from loansentry.operators import changefeed
from loansentry.operators.suite import run_suite
from loansentry.sources.tables import read_loans, read_updates, scan_loans
from loansentry.streaming import merged_suite
from loansentry.streaming.sources import file_stream, run_available
from tests.conftest import assert_same_rows, tables_dir
from tests.test_storage_and_streams import _deliver, _split_files


def test_each_day_equals_a_suite_over_the_merged_loans(spark, scratch):
    loans, updates = read_loans(spark, tables_dir("odd")), read_updates(spark, tables_dir("odd"))
    inbox, folder = f"{scratch}/inbox", f"{scratch}/suite"
    os.makedirs(inbox)
    # Days are spread over the files, so later batches change earlier days
    files = _split_files(spark, updates, f"{scratch}/staging", 3, "loan_updates")
    merged_suite.count_snapshot(loans, folder)
    for part in files:
        _deliver([part], inbox)
        run_available(merged_suite.start_merged_suite(loans, file_stream(spark, inbox, schemas.LOAN_UPDATES), folder))
    # As if the last batch had been stopped before it was committed
    for path in glob.glob(f"{folder}/checkpoint/commits/*2*") + glob.glob(f"{folder}/checkpoint/commits/.2*") + glob.glob(f"{folder}/shares/batch_id=2/part-*"):
        os.remove(path)
    merged_suite.count_snapshot(loans, folder)
    run_available(merged_suite.start_merged_suite(loans, file_stream(spark, inbox, schemas.LOAN_UPDATES), folder))
    found = merged_suite.daily_results(spark, folder).cache()
    arrived = F.to_date("ingested_at")
    days = sorted(r[0] for r in updates.select(arrived).distinct().collect())
    assert sorted({r.feed_day for r in found.collect()}) == days
    for day in (days[0], days[len(days) // 2], days[-1]):
        merged = changefeed.merge_loan_updates(loans, updates.where(arrived <= F.lit(day))).select(*schemas.LOAN_COLUMNS)
        expected = run_suite(scan_loans(merged), "x", "2027-01-01 00:00:00").drop("run_id", "checked_at").toPandas()
        assert_same_rows(found.where(F.col("feed_day") == F.lit(day)).drop("feed_day"), expected)
