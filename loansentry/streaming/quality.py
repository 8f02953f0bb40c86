"""Data quality kept current while loan files stream in.

* `start_check_suite`: the full check suite, exact, including the duplicate
  count and the offender lists. Each micro-batch adds its partial results
  (row-rule counts, distinct offending codes) as its own batch partition, and a
  deduplicating stream counts first-seen loan_ids; the current results fold
  these few rows per batch with the branch functions the batch suite uses, so
  the final answer equals the suite over the whole table.
* `start_daily_portfolio`: the daily origination portfolio as a stateful
  streaming aggregation (one state row per day; late days are never dropped).
* `start_load_quality`: rows, failing rows and rows with missing critical
  values per load hour, as a stateful streaming aggregation.

Progress is kept in each query's checkpoint, so a restart resumes without
counting a file twice or skipping one.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from loansentry import schemas
from loansentry.functions import iso_date, iso_timestamp, round_half_up
from loansentry.functions.columns import MONEY_SCALE, SCORE_SCALE, as_decimal
from loansentry.operators.rules import DEFAULT_SUITE, Rule
from loansentry.operators.suite import (
    fold_branches,
    grade_counts,
    offender_branch_from_values,
    offender_values,
    row_branch,
    shape_results,
)
from loansentry.sources.tables import scan_loans
from loansentry.streaming.sources import found_files, read_batches, run_available, write_batch

_COUNTS = T.StructType(
    [
        T.StructField("position", T.IntegerType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("scoped", T.BooleanType()),
        T.StructField("checked", T.LongType()),
        T.StructField("failed", T.LongType()),
    ]
)
_VALUES = T.StructType([T.StructField("position", T.IntegerType()), T.StructField("_value", T.StringType())])


def _paths(folder: str) -> dict[str, str]:
    root = folder.rstrip("/")
    return {
        "counts": f"{root}/partials/counts",
        "new_keys": f"{root}/partials/new_keys",
        "values": f"{root}/partials/values",
        "results": f"{root}/results",
        "checkpoint": f"{root}/checkpoint",
        "checkpoint_keys": f"{root}/checkpoint_keys",
    }


def _batch_partials(batch: DataFrame, rules: Sequence[Rule]) -> tuple[DataFrame, list[DataFrame]]:
    """Additive counts of one batch, and its distinct offending codes per allowed-values rule.

    A uniqueness rule contributes its rows as both checked and failed; the key
    stream subtracts one failure per first-seen key, so the sum is rows minus
    distinct keys.
    """
    scanned = scan_loans(batch)
    parts = []
    row = row_branch(scanned, rules, [])
    if row is not None:
        parts.append(row.drop("offenders"))
    unique = [r for r in rules if r.kind == "unique"]
    if unique:
        n = F.count(F.lit(1)).cast("bigint")
        rows = scanned.agg(n.alias("n"))
        parts += [
            rows.select(
                F.lit(rule.position).alias("position"),
                F.lit(rule.check_name).alias("check_name"),
                F.lit(rule.column).alias("column_name"),
                F.lit(False).alias("scoped"),
                F.col("n").alias("checked"),
                F.col("n").alias("failed"),
            )
            for rule in unique
        ]
    values = [
        offender_values(scanned, rule, []).select(F.lit(rule.position).alias("position"), F.col("_value").cast("string"))
        for rule in rules
        if rule.kind == "allowed_values"
    ]
    return reduce(DataFrame.unionByName, parts), values


def suite_from_partials(
    spark: SparkSession, folder: str, run_id: str, checked_at, rules: Sequence[Rule] = DEFAULT_SUITE
) -> DataFrame:
    """The suite's results over every batch processed so far (the partials are a few rows per batch)."""
    paths = _paths(folder)
    counts = read_batches(spark, paths["counts"], _COUNTS).drop("batch_id")
    new_keys = read_batches(spark, paths["new_keys"], _COUNTS).drop("batch_id")
    values = read_batches(spark, paths["values"], _VALUES)
    branches = [counts.unionByName(new_keys).withColumn("offenders", F.lit(None).cast("array<string>"))]
    for rule in rules:
        if rule.kind == "allowed_values":
            off = values.where(F.col("position") == rule.position).select("_value")
            branches.append(offender_branch_from_values(off, rule, []))
    graded = grade_counts(fold_branches(branches, []), list(rules))
    return shape_results(graded, run_id, checked_at)


def write_current_results(
    spark: SparkSession, folder: str, run_id: str, checked_at, rules: Sequence[Rule] = DEFAULT_SUITE
) -> None:
    suite_from_partials(spark, folder, run_id, checked_at, rules).write.mode("overwrite").parquet(
        _paths(folder)["results"]
    )


def start_check_suite(loan_stream: DataFrame, folder: str, rules: Sequence[Rule] = DEFAULT_SUITE) -> list[StreamingQuery]:
    """Start the streaming suite: a partials query and, per uniqueness rule, a first-seen-key query.

    Distinct keys are tracked by Spark's streaming deduplication state (one
    entry per key ever seen), so each batch costs work proportional to the
    batch, not to everything seen before. While one query is behind the other
    the duplicate count would be wrong, so nothing is published here:
    `update_check_suite` does so once both have covered the same files.
    """
    paths = _paths(folder)
    rules = list(rules)

    def process(batch: DataFrame, batch_id: int) -> None:
        counts, values = _batch_partials(batch, rules)
        write_batch(counts, paths["counts"], batch_id)
        if values:
            write_batch(reduce(DataFrame.unionByName, values), paths["values"], batch_id)

    queries = [
        loan_stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", paths["checkpoint"])
        .trigger(availableNow=True)
        .start()
    ]
    for rule in (r for r in rules if r.kind == "unique"):

        def first_seen(batch: DataFrame, batch_id: int, rule=rule) -> None:
            found = batch.agg(F.count(F.lit(1)).cast("bigint").alias("n")).select(
                F.lit(rule.position).alias("position"),
                F.lit(rule.check_name).alias("check_name"),
                F.lit(rule.column).alias("column_name"),
                F.lit(False).alias("scoped"),
                F.lit(0).cast("bigint").alias("checked"),
                (-F.col("n")).alias("failed"),
            )
            write_batch(found, paths["new_keys"], batch_id * 1000 + rule.position)

        keys = loan_stream.select(F.col(rule.column).alias("_key")).dropDuplicates(["_key"])
        queries.append(
            keys.writeStream.foreachBatch(first_seen)
            .option("checkpointLocation", f"{paths['checkpoint_keys']}_{rule.position}")
            .trigger(availableNow=True)
            .start()
        )
    return queries


def update_check_suite(
    loan_stream: DataFrame, folder: str, run_id: str, checked_at, rules: Sequence[Rule] = DEFAULT_SUITE
) -> None:
    """Process all loan files that have arrived and publish the suite's results over them.

    Each query lists the files for itself, so one that arrives in between may be known to only some of them.
    A pass in which no query finds anything new proves that all have covered the same files.
    """
    found = True
    while found:
        queries = start_check_suite(loan_stream, folder, rules)
        for query in queries:
            run_available(query)
        found = any(found_files(query) for query in queries)
    write_current_results(loan_stream.sparkSession, folder, run_id, checked_at, rules)


def current_results(spark: SparkSession, folder: str) -> DataFrame:
    """The results table as last written by the streaming suite."""
    return spark.read.schema(schemas.DQ_RESULTS).parquet(_paths(folder)["results"])


def _complete_to_table(aggregated: DataFrame, finish, folder: str) -> StreamingQuery:
    """Run a streaming aggregation in complete mode; after each batch write `finish(result)`."""
    root = folder.rstrip("/")

    def process(batch: DataFrame, batch_id: int) -> None:
        finish(batch).write.mode("overwrite").parquet(f"{root}/current")

    return (
        aggregated.writeStream.outputMode("complete")
        .foreachBatch(process)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def start_daily_portfolio(loan_stream: DataFrame, folder: str) -> StreamingQuery:
    """Keep the daily origination portfolio current; rows for any day may arrive at any time."""
    scanned = scan_loans(loan_stream)
    state = scanned.groupBy(iso_date("origination_date").alias("snapshot_date")).agg(
        F.count(F.lit(1)).alias("new_loans"),
        F.sum(as_decimal("loan_amount", MONEY_SCALE)).alias("_volume"),
        F.sum(as_decimal("pd_score", SCORE_SCALE)).alias("_pd_sum"),
        F.count(as_decimal("pd_score", SCORE_SCALE)).alias("_pd_n"),
        F.count_if(F.col("status") == "DEFAULTED").alias("defaults"),
    )

    def finish(df: DataFrame) -> DataFrame:
        return df.select(
            "snapshot_date",
            "new_loans",
            round_half_up("_volume", 2).alias("new_volume"),
            round_half_up(F.try_divide(F.col("_pd_sum"), F.col("_pd_n")), 4).alias("avg_pd"),
            "defaults",
        )

    return _complete_to_table(state, finish, folder)


def row_failure_flags(scanned: DataFrame, rules: Sequence[Rule] = DEFAULT_SUITE) -> tuple:
    """(fails any row-level rule, has a null critical value) as boolean columns."""
    present = set(scanned.columns)
    failing = [
        F.coalesce(rule.failure(), F.lit(False))
        for rule in rules
        if rule.is_row_rule and all(c in present for c in rule.columns)
    ]
    any_fail = reduce(lambda a, b: a | b, failing, F.lit(False))
    nulls = [F.col(c).isNull() for c in schemas.CRITICAL_COLUMNS if c in present]
    any_null = reduce(lambda a, b: a | b, nulls, F.lit(False))
    return any_fail, any_null


def start_load_quality(loan_stream: DataFrame, folder: str) -> StreamingQuery:
    """Per load hour: rows, rows failing any row-level check, rows with a null critical value."""
    scanned = scan_loans(loan_stream)
    any_fail, any_null = row_failure_flags(scanned)
    hour = F.date_trunc("hour", iso_timestamp("loaded_at")).cast(T.TimestampNTZType())
    state = scanned.groupBy(hour.alias("load_hour")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(any_fail).alias("failing_rows"),
        F.count_if(any_null).alias("null_critical"),
    )
    return _complete_to_table(state, lambda df: df, folder)


def current_table(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/current")
