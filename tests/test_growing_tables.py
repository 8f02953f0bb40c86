"""Tables stored as folders of part files, and histories and exports that follow their source exactly."""

from __future__ import annotations

import shutil
from pathlib import Path

from pyspark.sql import functions as F

from loansentry import jobs
from loansentry.functions.columns import rounded_mean
from loansentry.sources.export import export_bundle
from loansentry.sources.tables import LoanStore, read_results
from tests.conftest import tables_dir


def _rows(df):
    return sorted(map(str, df.collect()))


def test_streams_read_every_part_of_a_table_and_parts_that_arrive_later(spark, scratch):
    source = tables_dir("sf0.001")
    loans = spark.read.parquet(f"{source}/raw_loans.parquet")
    half = F.pmod(F.xxhash64("customer_id"), F.lit(2)) == 0
    loans.where(half).repartition(3).write.parquet(f"{scratch}/raw_loans.parquet")
    first = jobs.stream_daily_portfolio(spark, scratch).collect()
    assert first == jobs.daily_portfolio(spark, scratch).collect()
    loans.where(~F.coalesce(half, F.lit(False))).write.mode("append").parquet(f"{scratch}/raw_loans.parquet")
    assert jobs.stream_daily_portfolio(spark, scratch).collect() == jobs.daily_portfolio(spark, source).collect()


def test_streaming_merge_over_a_folder_of_parts_equals_the_batch_merge(spark, scratch):
    source = tables_dir("sf0.001")
    shutil.copy(f"{source}/raw_loans.parquet", scratch)
    spark.read.parquet(f"{source}/loan_updates.parquet").repartition(3).write.parquet(f"{scratch}/loan_updates.parquet")
    merged, expected = jobs.stream_merge_loan_updates(spark, scratch), jobs.merge_loan_updates(spark, source)
    assert _rows(merged.select(*expected.columns)) == _rows(expected)


def test_an_import_follows_its_source_and_keeps_appended_runs(spark, scratch):
    rows = read_results(spark, tables_dir("sf0.001")).dropDuplicates(["run_id", "check_name", "column_name"])
    runs = [r.run_id for r in rows.select("run_id").distinct().orderBy("run_id").collect()]
    store = LoanStore(spark, scratch)
    store.import_history(rows.where(F.col("run_id") == runs[0]))
    own = rows.where(F.col("run_id") == runs[1])
    assert store.append_results(own) and not store.append_results(own)
    store.import_history(rows)
    assert _rows(store.history().select(*rows.columns)) == _rows(rows)


def test_exports_keep_spaces_at_both_ends(spark, scratch):
    df = spark.createDataFrame([("AA", 1), (" AA ", 2), ("", 3)], "code string, n int")
    export_bundle(spark, {"codes": df}, scratch)
    with open(next(Path(scratch).glob("codes.csv/part-*.csv"))) as f:
        assert f.read().splitlines() == ["code,n", "AA,1", " AA ,2", ",3"]


def test_a_mean_counts_only_values_that_its_sum_has(spark):
    df = spark.createDataFrame([(0.2,), (0.4,), (float("inf"),), (None,)], "x double")
    assert df.agg(rounded_mean("x", 4)).first()[0] == 0.3
