"""The whole quality run, and the views and report datasets it publishes.

A run loads the loan snapshot, checks it under one run id, logs the results
once, registers the business views and writes the dashboard exports and the
report datasets. Every step is idempotent, so re-running with the same run id
after a stop at any point leaves the same end state: the snapshot is replaced,
the run's results land in their own history partition (a retried append sees
them and writes nothing), and exports and datasets are overwritten.

The run's results are computed once and stored; the report and the exports
then read the stored rows, so they describe the same run and the loans are
not rescanned for them.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loansentry.operators import history, portfolio
from loansentry.operators.quarantine import results_table
from loansentry.operators.rules import DEFAULT_SUITE
from loansentry.operators.suite import run_suite
from loansentry.sources.export import export_bundle
from loansentry.sources.tables import LoanStore, scan_loans

log = logging.getLogger(__name__)

VIEW_NAMES = ["v_risk_tier_summary", "v_sector_exposure", "v_daily_portfolio", "v_dq_health"]


def business_views(loans: DataFrame, results: DataFrame) -> dict[str, DataFrame]:
    scanned = scan_loans(loans)
    return {
        "v_risk_tier_summary": portfolio.risk_tier_summary(scanned),
        "v_sector_exposure": portfolio.sector_exposure(scanned),
        "v_daily_portfolio": portfolio.daily_portfolio(scanned),
        "v_dq_health": history.dq_health(results),
    }


def register_views(
    spark: SparkSession, loans: DataFrame, results: DataFrame, count_rows: bool = True
) -> DataFrame | None:
    """Register the four business views by name (replacing earlier ones); rows each gives now."""
    counts = []
    for name, view in business_views(loans, results).items():
        view.createOrReplaceTempView(name)
        if count_rows:
            counts.append((name, spark.table(name).count()))
    return spark.createDataFrame(counts, "view_name string, row_count bigint") if count_rows else None


def load_views(spark: SparkSession, names: Sequence[str] = VIEW_NAMES) -> DataFrame:
    """Read each expected view; a missing view gives a warning and counts as unavailable."""
    rows = []
    for name in names:
        try:
            count = spark.table(name).count()
            rows.append((name, True, count, count > 0))
        except AnalysisException as err:
            if "TABLE_OR_VIEW_NOT_FOUND" not in str(err):
                raise
            log.warning("view %s is missing; reporting it as empty", name)
            rows.append((name, False, 0, False))
    return spark.createDataFrame(rows, "view_name string, available boolean, row_count bigint, has_rows boolean")


def dashboard_exports(loans: DataFrame, results: DataFrame) -> dict[str, DataFrame]:
    """The five dashboard datasets, in export order."""
    scanned = scan_loans(loans)
    return {
        "dq_summary": history.dq_summary_export(results),
        "risk_tier_summary": portfolio.risk_tier_summary(scanned),
        "sector_exposure": portfolio.sector_exposure(scanned),
        "daily_portfolio": portfolio.daily_portfolio(scanned),
        "dq_trend": history.dq_trend(results),
    }


def report_datasets(loans: DataFrame, run_results: DataFrame) -> dict[str, DataFrame]:
    """Data behind the report page for one run: scorecard, results, tiers, sectors, recent days.

    `run_results` are one run's suite rows with their `position` kept.
    """
    scanned = scan_loans(loans)
    return {
        "scorecard": history.dq_scorecard(run_results),
        "check_results": results_table(run_results),
        "risk_tier_summary": portfolio.risk_tier_summary(scanned),
        "sector_exposure": portfolio.sector_exposure(scanned),
        "recent_daily_portfolio": portfolio.recent_daily_portfolio(portfolio.daily_portfolio(scanned)),
    }


def write_report_datasets(spark: SparkSession, datasets: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write each report dataset as Parquet under `folder`; one row per dataset with its row count."""
    rows = []
    for name, df in datasets.items():
        path = f"{folder.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(path)
        rows.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "dataset string, rows bigint")


def run_quality(
    spark: SparkSession,
    loans: DataFrame,
    earlier_history: DataFrame | None,
    work_folder: str,
    run_id: str,
    checked_at,
) -> DataFrame:
    """Load, check, log, publish. Returns the rows this run holds in the history.

    Each small result (the run's results and the three loan views) is computed
    once from the stored snapshot and written; the views, the exports and the
    report datasets then read those stored copies, re-sorted at each sink.
    """
    root = work_folder.rstrip("/")
    store = LoanStore(spark, f"{root}/store")
    store.create_tables()
    if earlier_history is not None:
        store.import_history(earlier_history)
    store.reload(loans)
    snapshot = store.snapshot()
    scanned = scan_loans(snapshot)
    # The suite's position column orders the report table; the log stores the rest.
    results = run_suite(scanned, run_id, checked_at, DEFAULT_SUITE, keep_position=True)
    results.write.mode("overwrite").parquet(f"{root}/staged_run")
    run_rows = spark.read.parquet(f"{root}/staged_run")
    store.append_results(run_rows.drop("position"))
    logged = store.history()
    computed = {
        "risk_tier_summary": portfolio.risk_tier_summary(scanned),
        "sector_exposure": portfolio.sector_exposure(scanned),
        "daily_portfolio": portfolio.daily_portfolio(scanned),
    }
    stored = {}
    for name, df in computed.items():
        df.write.mode("overwrite").parquet(f"{root}/report/{name}")
        stored[name] = spark.read.parquet(f"{root}/report/{name}")
    tiers = stored["risk_tier_summary"].orderBy(*portfolio.risk_tier_order())
    daily = stored["daily_portfolio"].orderBy(*portfolio.daily_order())
    views = {
        "v_risk_tier_summary": tiers,
        "v_sector_exposure": stored["sector_exposure"],
        "v_daily_portfolio": daily,
        "v_dq_health": history.dq_health(logged),
    }
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    exports = {
        "dq_summary": history.dq_summary_export(logged),
        "risk_tier_summary": tiers,
        "sector_exposure": stored["sector_exposure"],
        "daily_portfolio": daily,
        "dq_trend": history.dq_trend(logged),
    }
    export_bundle(spark, exports, f"{root}/exports")
    page = {
        "scorecard": history.dq_scorecard(run_rows),
        "check_results": results_table(run_rows),
        "recent_daily_portfolio": portfolio.recent_daily_portfolio(stored["daily_portfolio"]),
    }
    for name, df in page.items():
        df.write.mode("overwrite").parquet(f"{root}/report/{name}")
    return logged.where(F.col("run_id") == run_id)
