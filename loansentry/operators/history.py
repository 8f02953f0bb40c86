"""Reports over the result history: latest run, scorecards, trends and deltas.

The history is append-only and a retried append can leave identical copies of a
run's rows, so every report first keeps one row per (run, check, column).

"Latest run" means the run with the greatest run time (the least `checked_at`
of its rows), ties broken by the greater run id. Run ids are random, so their
order says nothing about time; the literal "greatest run id" meaning is kept as
`by="run_id"` for dashboards that were built on it.

Run-level reports aggregate per run first (18 rows per run collapse to one),
so their cost grows with the number of runs, not with the loans checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loansentry.functions import grade, grade_rank, ratio, round_half_up, rounded_ratio
from loansentry.functions.columns import exact_mean
from loansentry.operators.rules import suite_order

RESULT_KEY = ["run_id", "check_name", "column_name"]


def dedupe_history(results: DataFrame) -> DataFrame:
    """One row per (run, check, column): identical repeated rows reduced to one copy."""
    return results.dropDuplicates(RESULT_KEY)


def _pct(rate: str | Column, digits: int) -> Column:
    """A stored 6 dp rate as a percentage, computed exactly and rounded half-up."""
    rate = F.col(rate) if isinstance(rate, str) else rate
    return round_half_up(rate.cast(T.DecimalType(20, 6)) * 100, digits)


def _overall(fail_count: Column, warn_count: Column) -> Column:
    return F.when(fail_count > 0, F.lit("FAIL")).when(warn_count > 0, F.lit("WARN")).otherwise(F.lit("PASS"))


def runs(results: DataFrame) -> DataFrame:
    """Per run: run_time, grade counts, overall status, worst check, largest records_checked."""
    per = dedupe_history(results).groupBy("run_id").agg(
        F.min("checked_at").alias("run_time"),
        F.count_if(F.col("status") == "PASS").alias("pass_count"),
        F.count_if(F.col("status") == "WARN").alias("warn_count"),
        F.count_if(F.col("status") == "FAIL").alias("fail_count"),
        F.count(F.lit(1)).alias("total_checks"),
        F.min(F.struct(-F.col("failure_rate"), F.col("check_name"), F.col("column_name"))).alias("_worst"),
        F.max("records_checked").alias("max_records_checked"),
    )
    return per.select(
        "run_id",
        "run_time",
        "pass_count",
        "warn_count",
        "fail_count",
        "total_checks",
        _overall(F.col("fail_count"), F.col("warn_count")).alias("overall_status"),
        F.col("_worst.check_name").alias("worst_check"),
        "max_records_checked",
    )


def latest_run(results: DataFrame, by: str = "time") -> DataFrame:
    """A one-row frame holding the run_id of the latest run (no row for an empty history)."""
    if by == "run_id":
        return results.agg(F.max("run_id").alias("run_id")).where(F.col("run_id").isNotNull())
    if by != "time":
        raise ValueError("by must be 'time' or 'run_id'")
    per_run = results.groupBy("run_id").agg(F.min("checked_at").alias("run_time"))
    best = per_run.agg(F.max(F.struct("run_time", "run_id")).alias("_best"))
    return best.select(F.col("_best.run_id").alias("run_id")).where(F.col("run_id").isNotNull())


def latest_results(results: DataFrame, by: str = "time") -> DataFrame:
    """The deduplicated rows of the latest run."""
    # The latest run is a single-row aggregate, so broadcasting it is bounded by construction.
    chosen = F.broadcast(latest_run(results, by))
    return dedupe_history(results).join(chosen, "run_id", "left_semi")


def dq_health(results: DataFrame, by: str = "time") -> DataFrame:
    """The latest run's results with the stored rate as a percentage (2 dp); unordered."""
    return latest_results(results, by).select(
        "check_name",
        "table_name",
        "column_name",
        "status",
        "records_checked",
        "records_failed",
        _pct("failure_rate", 2).alias("failure_pct"),
        "details",
        "checked_at",
    )


def status_counts(results: DataFrame) -> DataFrame:
    """Results per grade in the latest run, sorted by grade name."""
    return latest_results(results).groupBy("status").agg(F.count(F.lit(1)).alias("count")).orderBy("status")


def dq_issues(results: DataFrame) -> DataFrame:
    """WARN and FAIL results of the latest run, in suite order."""
    latest = latest_results(results).where(F.col("status").isin("WARN", "FAIL"))
    return latest.orderBy(suite_order(latest), "check_name", "column_name").select(
        "status", "check_name", "column_name", "details"
    )


def dq_scorecard(results: DataFrame) -> DataFrame:
    """One row: grade counts of the latest run and its overall grade (zeros and PASS if empty)."""
    out = latest_results(results).agg(
        F.count_if(F.col("status") == "PASS").alias("pass_count"),
        F.count_if(F.col("status") == "WARN").alias("warn_count"),
        F.count_if(F.col("status") == "FAIL").alias("fail_count"),
        F.count(F.lit(1)).alias("total_checks"),
    )
    return out.select("*", _overall(F.col("fail_count"), F.col("warn_count")).alias("overall_status"))


def dq_summary_export(results: DataFrame) -> DataFrame:
    """The latest run's health rows without table_name, worst rate first, with a severity."""
    health = dq_health(results).drop("table_name")
    return health.select("*", grade_rank("status").alias("severity")).orderBy(
        F.desc_nulls_last("failure_pct"), "check_name", "column_name"
    )


def dq_trend(results: DataFrame) -> DataFrame:
    """Per run and calendar day: grade counts and mean failure percentage (4 dp), oldest first."""
    out = (
        dedupe_history(results)
        .groupBy("run_id", F.to_date("checked_at").alias("_day"))
        .agg(
            F.min("checked_at").alias("checked_at"),
            F.count_if(F.col("status") == "PASS").alias("pass_count"),
            F.count_if(F.col("status") == "WARN").alias("warn_count"),
            F.count_if(F.col("status") == "FAIL").alias("fail_count"),
            F.count(F.lit(1)).alias("total_checks"),
            exact_mean("failure_rate", 6).alias("_mean_rate"),
        )
    )
    return out.select(
        "run_id",
        "checked_at",
        "pass_count",
        "warn_count",
        "fail_count",
        "total_checks",
        round_half_up(F.col("_mean_rate") * 100, 4).alias("avg_failure_pct"),
    ).orderBy("checked_at", "run_id")


def scorecard_history(results: DataFrame) -> DataFrame:
    """Overall grade of every logged run with its worst check."""
    return runs(results).select(
        "run_id",
        "run_time",
        "pass_count",
        "warn_count",
        "fail_count",
        "total_checks",
        "overall_status",
        "worst_check",
    )


def check_trend(results: DataFrame) -> DataFrame:
    """Per check and column across all runs: how often it warned or failed, and when it last failed."""
    return (
        dedupe_history(results)
        .groupBy("check_name", "column_name")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.count_if(F.col("status") == "WARN").alias("warn_runs"),
            F.count_if(F.col("status") == "FAIL").alias("fail_runs"),
            round_half_up(exact_mean("failure_rate", 6), 6).alias("mean_rate"),
            F.max("failure_rate").alias("max_rate"),
            F.max(F.when(F.col("status") == "FAIL", F.col("checked_at"))).alias("last_fail_at"),
        )
    )


def last_two_runs(results: DataFrame) -> DataFrame:
    """The latest and the previous run by run time (ties by run id), ranked 1 and 2."""
    per_run = results.groupBy("run_id").agg(F.min("checked_at").alias("run_time"))
    top = per_run.orderBy(F.desc("run_time"), F.desc("run_id")).limit(2)
    # Two rows at most: a global window over them is bounded.
    return top.select("run_id", F.row_number().over(Window.orderBy(F.desc("run_time"), F.desc("run_id"))).alias("rank"))


def newly_failing_checks(results: DataFrame) -> DataFrame:
    """(check, column) results whose grade got worse from the previous run to the latest."""
    deduped = dedupe_history(results)
    # At most two rows, so the broadcast is bounded by construction.
    ranked = F.broadcast(last_two_runs(results))
    both = deduped.join(ranked, "run_id")
    latest = both.where(F.col("rank") == 1).select(
        "check_name", "column_name", F.col("status").alias("latest_status"), F.col("failure_rate").alias("latest_rate")
    )
    previous = both.where(F.col("rank") == 2).select(
        "check_name",
        "column_name",
        F.col("status").alias("previous_status"),
        F.col("failure_rate").alias("previous_rate"),
    )
    joined = latest.join(previous, ["check_name", "column_name"], "left")
    worse = F.when(
        F.col("previous_status").isNull(), F.col("latest_status").isin("WARN", "FAIL")
    ).otherwise(F.coalesce(grade_rank("latest_status") > grade_rank("previous_status"), F.lit(False)))
    return joined.where(worse).select(
        "check_name", "column_name", "previous_status", "latest_status", "previous_rate", "latest_rate"
    )


def monthly_quality_summary(results: DataFrame) -> DataFrame:
    """Per month of run time and check: run counts by overall grade and the check's mean rate."""
    per_run = runs(results).select("run_id", F.trunc("run_time", "month").alias("month"), "overall_status")
    per_month = per_run.groupBy("month").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("overall_status") == "PASS").alias("pass_runs"),
        F.count_if(F.col("overall_status") == "WARN").alias("warn_runs"),
        F.count_if(F.col("overall_status") == "FAIL").alias("fail_runs"),
    )
    per_check = (
        dedupe_history(results)
        .join(per_run.select("run_id", "month"), "run_id")
        .groupBy("month", "check_name")
        .agg(
            F.count(F.lit(1)).alias("check_results"),
            round_half_up(exact_mean("failure_rate", 6), 6).alias("mean_rate"),
        )
    )
    return per_check.join(per_month, "month").select(
        "month", "check_name", "runs", "pass_runs", "warn_runs", "fail_runs", "check_results", "mean_rate"
    )


def with_previous(df: DataFrame, order_cols: list[str], value_cols: list[str], bucket: Column) -> DataFrame:
    """Add `prev_<c>` for each value column: its value on the row before, in `order_cols` order.

    A distributed lag: rows are windowed per time bucket (many parallel tasks
    instead of one global sort), and the first row of each bucket takes the last
    row of the nearest earlier bucket from a per-bucket summary, which holds one
    row per bucket.
    """
    keyed = df.withColumn("_bucket", bucket)
    w = Window.partitionBy("_bucket").orderBy(*order_cols)
    lagged = keyed.select(
        "*",
        *[F.lag(c).over(w).alias(f"_lag_{c}") for c in value_cols],
        (F.row_number().over(w) == 1).alias("_first"),
    )
    last = keyed.groupBy("_bucket").agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_cols)).alias("_last")
    )
    # One row per bucket: a global window over the bucket summary stays small.
    carried = last.select(
        "_bucket", F.lag("_last").over(Window.orderBy("_bucket")).alias("_carry")
    )
    joined = lagged.join(carried, "_bucket", "left")
    out = joined.select(
        *df.columns,
        *[
            F.when(F.col("_first"), F.col(f"_carry.{c}")).otherwise(F.col(f"_lag_{c}")).alias(f"prev_{c}")
            for c in value_cols
        ],
    )
    return out


def run_over_run_delta(results: DataFrame) -> DataFrame:
    """Per run: grade counts and the change in warn, fail and records checked from the run before."""
    per_run = runs(results).select(
        "run_id", "run_time", "pass_count", "warn_count", "fail_count", "max_records_checked"
    )
    prev = with_previous(
        per_run,
        ["run_time", "run_id"],
        ["warn_count", "fail_count", "max_records_checked"],
        F.date_trunc("hour", F.col("run_time")),
    )
    return prev.select(
        "run_id",
        "run_time",
        "pass_count",
        "warn_count",
        "fail_count",
        (F.col("warn_count") - F.col("prev_warn_count")).alias("warn_delta"),
        (F.col("fail_count") - F.col("prev_fail_count")).alias("fail_delta"),
        (F.col("max_records_checked") - F.col("prev_max_records_checked")).alias("records_checked_delta"),
    ).orderBy("run_time", "run_id")


def regrade_history(results: DataFrame) -> DataFrame:
    """Recompute each logged result's rate and grade from its counts; flag disagreements."""
    deduped = dedupe_history(results)
    rate = ratio("records_failed", "records_checked")
    expected_rate = rounded_ratio("records_failed", "records_checked", 6)
    expected_status = grade(rate)
    return deduped.select(
        "run_id",
        "check_name",
        "column_name",
        F.col("status").alias("stored_status"),
        expected_status.alias("expected_status"),
        expected_rate.alias("expected_rate"),
        F.coalesce(
            (F.col("status") == expected_status) & (F.col("failure_rate") == expected_rate), F.lit(False)
        ).alias("consistent"),
    )


def _median(values: Column) -> Column:
    """The median of an array without nulls; the mean of the two middle values if their number is even."""
    ordered = F.array_sort(values)
    middle = F.size(values) / F.lit(2.0)
    low, high = F.get(ordered, F.ceil(middle).cast("int") - 1), F.get(ordered, F.floor(middle).cast("int"))
    return (low + high) / 2


def check_control_limits(results: DataFrame, baseline: int = 30, least: int = 10, width: float = 6.0) -> DataFrame:
    """Each logged failure rate against the median and spread of the same check's earlier runs.

    The limit lies `width` robust standard deviations above the median of the `baseline` latest earlier results; with
    fewer than `least` of them there is none. A flagged result stays in later baselines, so a lasting change
    becomes the new normal.
    """
    run = Window.partitionBy("run_id")
    rows = dedupe_history(results).withColumn("_run_time", F.min("checked_at").over(run))
    # One row per run and check: a window holds `baseline` numbers at a time
    earlier = Window.partitionBy("check_name", "column_name").orderBy("_run_time", "run_id").rowsBetween(-baseline, -1)
    rows = rows.withColumn("_rates", F.collect_list("failure_rate").over(earlier))
    enough = F.size("_rates") >= least
    rows = rows.withColumn("_median", F.when(enough, _median(F.col("_rates"))))
    rows = rows.withColumn("_spread", _median(F.transform("_rates", lambda rate: F.abs(rate - F.col("_median")))))
    limit = F.col("_median") + F.lit(width) * F.lit(1.4826) * F.col("_spread")
    return rows.select(
        "run_id",
        "check_name",
        "column_name",
        "failure_rate",
        F.size("_rates").alias("baseline_results"),
        F.col("_median").alias("median_rate"),
        F.when(enough, F.col("_spread")).alias("spread"),
        F.when(enough, limit).alias("upper_limit"),
        F.coalesce(enough & (F.col("failure_rate") > limit), F.lit(False)).alias("out_of_control"),
    )
