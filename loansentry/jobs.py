"""Ready-to-run jobs: each takes a SparkSession and a folder of Parquet tables.

A job reads the tables it needs (`raw_loans`, `loan_updates`, `dq_results`,
`dq_rules`) from the folder, runs one operator with its default parameters and
returns the result as a DataFrame. Jobs that maintain tables write them under
the shared work folder (see `loansentry.sources.workspace`) and return what
they wrote, read back.

Runs are stamped with a run id and a check time. Both are parameters: set
`loansentry.run_id` and `loansentry.checked_at` in the session to choose them;
otherwise the fixed defaults below keep repeated runs identical.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loansentry import schemas
from loansentry.functions import iso_date
from loansentry.operators import (
    approx,
    backfill,
    changefeed,
    currency,
    drift,
    history,
    hotspots,
    portfolio,
    profile,
    quarantine,
    sampling,
    standardise,
    states,
    synthetic,
    trusted,
    validation,
)
from loansentry.operators.configured import run_configured_suite, validate_rule_config
from loansentry.operators.rules import DEFAULT_SUITE, rules_for
from loansentry.operators.suite import run_suite
from loansentry.plans import end_to_end
from loansentry.sources.export import export_bundle
from loansentry.sources.tables import (
    LoanStore,
    missing_columns,
    read_loan_files,
    read_loans,
    read_rates,
    read_results,
    read_rules,
    read_updates,
    scan_loans,
    table_path,
)
from loansentry.sources.workspace import job_folder
from loansentry.streaming import changefeed as stream_changefeed
from loansentry.streaming import merged_suite
from loansentry.streaming import quality as stream_quality
from loansentry.streaming.sources import run_available, table_stream

DEFAULT_RUN_ID = "A0000001"
DEFAULT_CHECKED_AT = "2027-01-01 00:00:00"
DEFAULT_SEED = 42
DEFAULT_AS_OF = "2026-12-31"
# The day whose exchange rates the trusted loan book takes.
DEFAULT_BOOK_DAY = "2027-01-31"


def run_stamp(spark: SparkSession) -> tuple[str, dt.datetime]:
    """The run id and check time to stamp on results."""
    run_id = spark.conf.get("loansentry.run_id", DEFAULT_RUN_ID)
    checked_at = dt.datetime.fromisoformat(spark.conf.get("loansentry.checked_at", DEFAULT_CHECKED_AT))
    return run_id, checked_at


def _loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_loans(read_loans(spark, tables_dir))


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# -- checks ---------------------------------------------------------------------


def _check_family(spark: SparkSession, tables_dir: str, check_name: str) -> DataFrame:
    run_id, checked_at = run_stamp(spark)
    return run_suite(_loans(spark, tables_dir), run_id, checked_at, rules_for(check_name))


def check_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _check_family(spark, tables_dir, "NULL_COMPLETENESS")


def check_negative(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _check_family(spark, tables_dir, "NEGATIVE_VALUE")


def check_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _check_family(spark, tables_dir, "RANGE_VALIDATION")


def check_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _check_family(spark, tables_dir, "DUPLICATE_ID")


def check_referential(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _check_family(spark, tables_dir, "REFERENTIAL_INTEGRITY")


def check_date_logic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _check_family(spark, tables_dir, "DATE_LOGIC")


def check_cross_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _check_family(spark, tables_dir, "CROSS_FIELD_DEFAULT_PD")


def check_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _check_family(spark, tables_dir, "CURRENCY_WHITELIST")


def run_check_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    run_id, checked_at = run_stamp(spark)
    return run_suite(_loans(spark, tables_dir), run_id, checked_at, DEFAULT_SUITE)


def check_results_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    run_id, checked_at = run_stamp(spark)
    results = run_suite(_loans(spark, tables_dir), run_id, checked_at, DEFAULT_SUITE, keep_position=True)
    return quarantine.results_table(results)


def suite_by_load_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    run_id, checked_at = run_stamp(spark)
    loans = _loans(spark, tables_dir).withColumn("load_date", iso_date("loaded_at"))
    out = run_suite(loans, run_id, checked_at, DEFAULT_SUITE, group_cols=["load_date"], details=False)
    return out.select(
        "load_date", "check_name", "column_name", "status", "records_checked", "records_failed", "failure_rate"
    )


def suite_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    run_id, checked_at = run_stamp(spark)
    loans = _loans(spark, tables_dir).withColumn("_region", F.col("region"))
    out = run_suite(loans, run_id, checked_at, DEFAULT_SUITE, group_cols=["_region"], details=False)
    return out.select(
        F.col("_region").alias("region"),
        "check_name",
        "column_name",
        "status",
        "records_checked",
        "records_failed",
        "failure_rate",
    )


def check_merged_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    run_id, checked_at = run_stamp(spark)
    merged = changefeed.merge_loan_updates(read_loans(spark, tables_dir), read_updates(spark, tables_dir))
    stored = _write_and_read(merged, job_folder(spark, tables_dir, "check_merged_loans"))
    return run_suite(scan_loans(stored.select(*schemas.LOAN_COLUMNS)), run_id, checked_at, DEFAULT_SUITE)


def run_configured_suite_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    run_id, checked_at = run_stamp(spark)
    config = read_rules(spark, tables_dir)
    return run_configured_suite(_loans(spark, tables_dir), config, run_id, checked_at)


def validate_rule_config_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate_rule_config(read_rules(spark, tables_dir))


# -- row-level quality ------------------------------------------------------------


def quarantine_bad_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = job_folder(spark, tables_dir, "quarantine_bad_loans")
    bad, _ = quarantine.write_split(read_loans(spark, tables_dir), folder)
    return bad


def clean_loan_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = job_folder(spark, tables_dir, "clean_loan_snapshot")
    _, clean = quarantine.write_split(read_loans(spark, tables_dir), folder)
    return clean


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.column_profile(read_loans(spark, tables_dir))


def code_offenders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.code_offenders(read_loans(spark, tables_dir))


def duplicate_loan_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.duplicate_loan_report(read_loans(spark, tables_dir))


# -- approximate and sampled -------------------------------------------------------


def approx_distinct_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_customers(read_loans(spark, tables_dir))


def approx_pd_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_pd_quantiles(_loans(spark, tables_dir))


def approx_duplicate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_duplicate_ids(read_loans(spark, tables_dir))


def approx_heavy_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_heavy_customers(read_loans(spark, tables_dir))


def review_sample_by_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sampling.review_sample_by_rating(read_loans(spark, tables_dir), k=50, seed=DEFAULT_SEED)


# -- loan versions and the change feed -----------------------------------------------


def latest_loan_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    current = changefeed.latest_loan_version(read_loans(spark, tables_dir))
    return _write_and_read(current, job_folder(spark, tables_dir, "latest_loan_version"))


def dedupe_loan_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    deduped = changefeed.dedupe_updates(read_updates(spark, tables_dir))
    return _write_and_read(deduped, job_folder(spark, tables_dir, "dedupe_loan_updates"))


def latest_update_per_loan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changefeed.latest_update_per_loan(read_updates(spark, tables_dir))


def merge_loan_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    merged = changefeed.merge_loan_updates(read_loans(spark, tables_dir), read_updates(spark, tables_dir))
    return _write_and_read(merged, job_folder(spark, tables_dir, "merge_loan_updates"))


def rating_migration_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changefeed.rating_migration_matrix(read_loans(spark, tables_dir), read_updates(spark, tables_dir))


def orphan_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changefeed.orphan_updates(read_loans(spark, tables_dir), read_updates(spark, tables_dir))


def update_latency_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changefeed.update_latency_by_day(read_updates(spark, tables_dir))


def deleted_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changefeed.deleted_loans(read_loans(spark, tables_dir), read_updates(spark, tables_dir))


# -- business views -------------------------------------------------------------------


def risk_tier_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return portfolio.risk_tier_summary(_loans(spark, tables_dir))


def sector_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return portfolio.sector_exposure(_loans(spark, tables_dir))


def daily_portfolio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return portfolio.daily_portfolio(_loans(spark, tables_dir))


def recent_daily_portfolio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return portfolio.recent_daily_portfolio(portfolio.daily_portfolio(_loans(spark, tables_dir)))


def customer_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return portfolio.customer_concentration(_loans(spark, tables_dir))


def expected_loss_by_sector_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    return portfolio.expected_loss_by_sector_rating(_loans(spark, tables_dir))


def default_rate_vs_pd(spark: SparkSession, tables_dir: str) -> DataFrame:
    return portfolio.default_rate_vs_pd(_loans(spark, tables_dir))


def maturity_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return portfolio.maturity_profile(_loans(spark, tables_dir), DEFAULT_AS_OF)


def vintage_status_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return portfolio.vintage_status_mix(_loans(spark, tables_dir))


def exposure_by_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return portfolio.exposure_by_currency(_loans(spark, tables_dir))


# -- result history -------------------------------------------------------------------


def dq_health_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.dq_health(read_results(spark, tables_dir), by="time")


def dq_health_max_run_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.dq_health(read_results(spark, tables_dir), by="run_id")


def status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.status_counts(read_results(spark, tables_dir))


def dq_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.dq_issues(read_results(spark, tables_dir))


def dq_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.dq_scorecard(read_results(spark, tables_dir))


def dq_summary_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.dq_summary_export(read_results(spark, tables_dir))


def dq_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.dq_trend(read_results(spark, tables_dir))


def scorecard_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.scorecard_history(read_results(spark, tables_dir))


def check_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.check_trend(read_results(spark, tables_dir))


def newly_failing_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.newly_failing_checks(read_results(spark, tables_dir))


def monthly_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.monthly_quality_summary(read_results(spark, tables_dir))


def run_over_run_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.run_over_run_delta(read_results(spark, tables_dir))


def regrade_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.regrade_history(read_results(spark, tables_dir))


def dedupe_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = LoanStore(spark, job_folder(spark, tables_dir, "dedupe_history"))
    store.import_history(read_results(spark, tables_dir))
    store.dedupe_history()
    return store.history()


# -- tables, views, exports and the whole run -------------------------------------------


def create_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ensure the snapshot and history tables exist; the delivered tables must carry the declared columns."""
    for name, schema in (("raw_loans", schemas.RAW_LOANS), ("dq_results", schemas.DQ_RESULTS)):
        absent = missing_columns(spark, table_path(tables_dir, name), schema)
        if absent:
            raise ValueError(f"{name} lacks column(s): {', '.join(absent)}")
    return LoanStore(spark, job_folder(spark, tables_dir, "create_tables")).create_tables()


def reload_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = LoanStore(spark, job_folder(spark, tables_dir, "reload_table"))
    store.create_tables()
    rows = store.reload(read_loans(spark, tables_dir))
    return spark.createDataFrame([(rows,)], "rows_loaded bigint")


def load_loan_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = LoanStore(spark, job_folder(spark, tables_dir, "load_loan_snapshot"))
    store.create_tables()
    rows = store.reload(read_loan_files(spark, table_path(tables_dir, "raw_loans")))
    return spark.createDataFrame([(rows,)], "rows_loaded bigint")


def scan_loans_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _loans(spark, tables_dir)


def append_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append a copy of the greatest-run_id run under a new run id to a copy of the history."""
    run_id, _ = run_stamp(spark)
    earlier = read_results(spark, tables_dir)
    store = LoanStore(spark, job_folder(spark, tables_dir, "append_results"))
    store.import_history(earlier)
    batch = earlier.join(history.latest_run(earlier, by="run_id"), "run_id", "left_semi").withColumn(
        "run_id", F.lit(run_id)
    )
    store.append_results(history.dedupe_history(batch))
    return store.history()


def log_check_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    run_id, checked_at = run_stamp(spark)
    store = LoanStore(spark, job_folder(spark, tables_dir, "log_check_run"))
    store.import_history(read_results(spark, tables_dir))
    results = run_suite(_loans(spark, tables_dir), run_id, checked_at, DEFAULT_SUITE)
    store.append_results(results)
    return store.history()


def register_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return end_to_end.register_views(spark, read_loans(spark, tables_dir), read_results(spark, tables_dir))


def load_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    end_to_end.register_views(spark, read_loans(spark, tables_dir), read_results(spark, tables_dir))
    return end_to_end.load_views(spark)


def export_dashboard_bundle(spark: SparkSession, tables_dir: str) -> DataFrame:
    exports = end_to_end.dashboard_exports(read_loans(spark, tables_dir), read_results(spark, tables_dir))
    return export_bundle(spark, exports, job_folder(spark, tables_dir, "exports"))


def build_report_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    run_id, checked_at = run_stamp(spark)
    loans = read_loans(spark, tables_dir)
    folder = job_folder(spark, tables_dir, "report")
    staged = f"{folder}/run_results"
    run_suite(scan_loans(loans), run_id, checked_at, DEFAULT_SUITE, keep_position=True).write.mode(
        "overwrite"
    ).parquet(staged)
    datasets = end_to_end.report_datasets(loans, spark.read.parquet(staged))
    return end_to_end.write_report_datasets(spark, datasets, f"{folder}/datasets")


def run_quality_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    run_id, checked_at = run_stamp(spark)
    return end_to_end.run_quality(
        spark,
        read_loan_files(spark, table_path(tables_dir, "raw_loans")),
        read_results(spark, tables_dir),
        job_folder(spark, tables_dir, "quality_run"),
        run_id,
        checked_at,
    )


def backfill_check_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The runs that past load days lack, added to a copy of the history."""
    logged = read_results(spark, tables_dir)
    store = LoanStore(spark, job_folder(spark, tables_dir, "backfill_check_history"))
    store.import_history(logged)
    return store.backfill(backfill.backfill_check_history(_loans(spark, tables_dir), logged))


def check_control_limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.check_control_limits(read_results(spark, tables_dir))


# -- synthetic loans ------------------------------------------------------------------------


def _book_size(spark: SparkSession, tables_dir: str) -> int:
    """Synthetic tables are as large as the delivered loan table."""
    return read_loans(spark, tables_dir).count()


def generate_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return synthetic.generate_loans(spark, _book_size(spark, tables_dir), DEFAULT_SEED, DEFAULT_AS_OF)


def inject_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    n = _book_size(spark, tables_dir)
    clean = synthetic.generate_loans(spark, n, DEFAULT_SEED, DEFAULT_AS_OF)
    return synthetic.inject_nulls(clean, n, seed=DEFAULT_SEED)


def inject_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    n = _book_size(spark, tables_dir)
    rows = synthetic.inject_nulls(synthetic.generate_loans(spark, n, DEFAULT_SEED, DEFAULT_AS_OF), n, seed=DEFAULT_SEED)
    return synthetic.inject_negatives(rows, n, seed=DEFAULT_SEED + 1)


def inject_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    n = _book_size(spark, tables_dir)
    rows = synthetic.inject_nulls(synthetic.generate_loans(spark, n, DEFAULT_SEED, DEFAULT_AS_OF), n, seed=DEFAULT_SEED)
    rows = synthetic.inject_negatives(rows, n, seed=DEFAULT_SEED + 1)
    return synthetic.inject_duplicate_keys(rows, n, seed=DEFAULT_SEED + 2)


def inject_out_of_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return generate_dirty_loans(spark, tables_dir)


def generate_dirty_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return synthetic.generate_dirty_loans(spark, _book_size(spark, tables_dir), DEFAULT_SEED, DEFAULT_AS_OF)


# -- streaming ------------------------------------------------------------------------------


def _loan_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table_stream(spark, tables_dir, "raw_loans", schemas.RAW_LOANS)


def _update_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table_stream(spark, tables_dir, "loan_updates", schemas.LOAN_UPDATES)


def stream_check_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    run_id, checked_at = run_stamp(spark)
    folder = job_folder(spark, tables_dir, "stream_check_suite")
    stream_quality.update_check_suite(_loan_stream(spark, tables_dir), folder, run_id, checked_at)
    return stream_quality.current_results(spark, folder)


def stream_daily_portfolio(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = job_folder(spark, tables_dir, "stream_daily_portfolio")
    run_available(stream_quality.start_daily_portfolio(_loan_stream(spark, tables_dir), folder))
    return stream_quality.current_table(spark, folder).orderBy(F.asc_nulls_first("snapshot_date"))


def stream_load_quality_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = job_folder(spark, tables_dir, "stream_load_quality_by_hour")
    run_available(stream_quality.start_load_quality(_loan_stream(spark, tables_dir), folder))
    return stream_quality.current_table(spark, folder)


def stream_merge_loan_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = job_folder(spark, tables_dir, "stream_merge_loan_updates")
    run_available(stream_changefeed.start_merge(_update_stream(spark, tables_dir), folder))
    return stream_changefeed.merged_table(read_loans(spark, tables_dir), folder)


def stream_suite_on_merged_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = job_folder(spark, tables_dir, "stream_suite_on_merged_loans")
    loans = read_loans(spark, tables_dir)
    merged_suite.count_snapshot(loans, folder)
    run_available(merged_suite.start_merged_suite(loans, _update_stream(spark, tables_dir), folder))
    return merged_suite.daily_results(spark, folder)


def stream_update_counts_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = job_folder(spark, tables_dir, "stream_update_counts_by_hour")
    for query in stream_changefeed.start_update_counts(_update_stream(spark, tables_dir), folder):
        run_available(query)
    return stream_changefeed.update_counts(spark, folder)


def stream_update_counts_watermarked(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = job_folder(spark, tables_dir, "stream_update_counts_watermarked")
    run_available(stream_changefeed.start_watermarked_counts(_update_stream(spark, tables_dir), folder))
    return stream_changefeed.watermarked_counts(spark, folder)


# -- further reports ---------------------------------------------------------------------------


def pd_band_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return portfolio.pd_band_distribution(_loans(spark, tables_dir))


def exposure_movement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changefeed.exposure_movement(read_loans(spark, tables_dir), read_updates(spark, tables_dir))


def customer_rating_dispersion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return portfolio.customer_rating_dispersion(_loans(spark, tables_dir))


def status_migration_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changefeed.status_migration_matrix(read_loans(spark, tables_dir), read_updates(spark, tables_dir))


# -- standardised, converted and point-in-time loans ---------------------------------------------


def standardise_loan_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    mended = standardise.standardise_loans(read_loans(spark, tables_dir))
    return _write_and_read(mended, job_folder(spark, tables_dir, "standardise_loan_snapshot"))


def exposure_in_reporting_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all loans with their converted amounts, then sums up the active ones."""
    converted = currency.in_reporting_currency(read_loans(spark, tables_dir), read_rates(spark, tables_dir), DEFAULT_AS_OF)
    return currency.converted_exposure(_write_and_read(converted, job_folder(spark, tables_dir, "converted_loans")))


def loan_state_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    periods = states.loan_state_history(read_loans(spark, tables_dir), read_updates(spark, tables_dir))
    return _write_and_read(periods, job_folder(spark, tables_dir, "loan_state_history"))


def day_end_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    daily = states.day_end_exposure(read_loans(spark, tables_dir), read_updates(spark, tables_dir), read_rates(spark, tables_dir))
    return _write_and_read(daily, job_folder(spark, tables_dir, "day_end_exposure"))


def trusted_loan_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all merged loans with what speaks against them; returns those without a reason."""
    judged = trusted.judged_loans(
        read_loans(spark, tables_dir), read_updates(spark, tables_dir), read_rates(spark, tables_dir), DEFAULT_BOOK_DAY
    )
    stored = _write_and_read(judged, job_folder(spark, tables_dir, "trusted_loan_book"))
    return stored.where(F.size("reasons") == 0).drop("reasons")


# -- risk scores -----------------------------------------------------------------------------------


def pd_score_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.pd_score_validation(changefeed.latest_loan_version(read_loans(spark, tables_dir)))


def calibrate_pd_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes every calibrated loan; returns the steps of the calibration."""
    # Several passes read the current loans, which take a shuffle of all rows to find
    current = _write_and_read(changefeed.latest_loan_version(read_loans(spark, tables_dir)), job_folder(spark, tables_dir, "current_loans"))
    steps, calibrated = validation.calibration(current, job_folder(spark, tables_dir, "fitted_scores"))
    calibrated.write.mode("overwrite").parquet(job_folder(spark, tables_dir, "calibrated_loans"))
    return steps


def score_drift_between_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    summaries = drift.score_summaries(read_loans(spark, tables_dir))
    return drift.score_drift(_write_and_read(summaries, job_folder(spark, tables_dir, "score_summaries")))


def failure_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hotspots.failure_hotspots(read_loans(spark, tables_dir))
