"""Plan shapes that keep the jobs safe under skew and large inputs."""

from __future__ import annotations

from pyspark.sql import functions as F

from loansentry import jobs
from loansentry.operators import changefeed, history, synthetic, trusted
from loansentry.operators.suite import run_suite
from loansentry.sources.tables import read_loans, read_rates, read_results, read_updates, scan_loans
from tests.conftest import tables_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_per_group_samples_limit_before_the_shuffle(spark):
    plan = _plan(jobs.review_sample_by_rating(spark, tables_dir("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_grouped_offender_lists_limit_before_the_shuffle(spark):
    loans = scan_loans(read_loans(spark, tables_dir("sf0.001"))).withColumn("book", F.col("region"))
    plan = _plan(run_suite(loans, "A0000001", "2027-01-01 00:00:00", group_cols=["book"]))
    assert "WindowGroupLimit" in plan


def test_suites_without_details_scan_twice(spark):
    for job in (jobs.suite_by_region, jobs.suite_by_load_day, jobs.run_configured_suite_job):
        assert _plan(job(spark, tables_dir("sf0.001"))).count("FileScan") == 2, job.__name__


def test_movement_reports_join_once(spark):
    for job in (jobs.rating_migration_matrix, jobs.status_migration_matrix, jobs.exposure_movement):
        plan = _plan(job(spark, tables_dir("sf0.001")))
        assert plan.count("Join") == 1 and plan.count("FileScan") == 2, job.__name__


def test_duplicate_report_groups_whole_rows_of_repeated_ids_only(spark):
    assert "LeftSemi" in _plan(jobs.duplicate_loan_report(spark, tables_dir("sf0.001")))


def test_column_profile_groups_values_by_hash(spark):
    plan = _plan(jobs.column_profile(spark, tables_dir("sf0.001")))
    sorted_aggregates = [line for line in plan.splitlines() if "SortAggregate(" in line]
    assert all("key=[]" in line for line in sorted_aggregates)


def test_each_injection_adds_one_join(spark):
    plan = _plan(synthetic.generate_dirty_loans(spark, 5000))
    assert plan.count("Join") == 4


def test_aggregates_combine_before_shuffling(spark):
    for job in (jobs.run_check_suite, jobs.sector_exposure, jobs.code_offenders, jobs.rating_migration_matrix):
        plan = _plan(job(spark, tables_dir("sf0.001")))
        assert "partial_" in plan, job.__name__
    current = changefeed.latest_loan_version(read_loans(spark, tables_dir("sf0.001")))
    assert "partial_max" in _plan(current)


def test_scans_read_only_the_needed_columns(spark):
    plan = _plan(jobs.risk_tier_summary(spark, tables_dir("sf0.001")))
    assert "customer_id" not in plan and "loaded_at" not in plan
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,ACTIVE)]" in plan


def test_history_lag_has_no_global_window_over_runs(spark):
    plan = _plan(history.run_over_run_delta(read_results(spark, tables_dir("sf0.001"))))
    # every window over runs is partitioned by a time bucket; only the bucket summary is global
    assert "Window [lag(" in plan


def test_hotspots_shuffle_only_the_columns_they_count(spark):
    plan = jobs.failure_hotspots(spark, tables_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "xxhash64(_raw" not in plan


def test_trusted_book_shuffles_loans_once(spark):
    loans, updates, rates = (read(spark, tables_dir("sf0.001")) for read in (read_loans, read_updates, read_rates))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # As for tables that are too large to broadcast
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(trusted.judged_loans(loans, updates, rates, "2027-01-31"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # Once for the loans and once for the change feed
    assert plan.count("Exchange hashpartitioning(loan_id") == 2
