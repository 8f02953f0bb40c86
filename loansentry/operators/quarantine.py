"""Row-level quality: why each loan row fails, and the quarantine/clean split.

A row fails a rule when it counts toward that rule's `records_failed` in the
suite. For uniqueness that means every row whose loan_id (null counting as one
value) occurs more than once. Reasons are labels 'CHECK_NAME:column_name'.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loansentry import schemas
from loansentry.functions import nan_to_null
from loansentry.operators.rules import DEFAULT_SUITE, Rule, applicable

SPLIT_FLAG = "quarantined"


def repeated_keys(loans: DataFrame, column: str) -> DataFrame:
    """Values of `column` (null included) carried by more than one row, flagged `_repeated`."""
    return (
        loans.groupBy(F.col(column).alias("_key"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select("_key", F.lit(True).alias("_repeated"))
    )


def with_reasons(loans: DataFrame, rules: Sequence[Rule] = DEFAULT_SUITE, kept: Sequence[str] = ()) -> DataFrame:
    """Every input row with its 15 columns unchanged plus `reasons`, the sorted failed labels.

    Predicates see NaN as null, as the suite does; the returned values are the
    raw ones. Row rules are decided before the join, which then carries each row once
    and its reasons. The uniqueness rule joins the repeated keys, one row each. Null keys match
    nothing there and are spread over all tasks; one count tells whether they repeat.
    kept: further columns of `loans` to return.
    """
    rules = applicable(rules, loans)
    scanned = loans.select(
        F.struct(*schemas.LOAN_COLUMNS, *kept).alias("_raw"),
        F.xxhash64(*schemas.LOAN_COLUMNS).alias("_hash"),
        *[
            nan_to_null(c).alias(c) if c in schemas.SCORE_COLUMNS else F.col(c)
            for c in schemas.LOAN_COLUMNS
        ],
    )
    none = F.array(F.lit(None).cast("string"))
    failed = [F.when(rule.failure(), F.lit(rule.label)) for rule in rules if rule.is_row_rule]
    # array_except drops the nulls, and is code-generated.
    tagged = scanned.select("_raw", "_hash", F.array_except(F.array(*failed, F.lit(None).cast("string")), none).alias("_reasons"))
    for rule in rules:
        if rule.kind == "unique":
            value = F.col(f"_raw.{rule.column}")
            keys = repeated_keys(loans.where(F.col(rule.column).isNotNull()), rule.column).withColumn("_spread", F.lit(0).cast("long"))
            spread = F.when(value.isNull(), F.col("_hash")).otherwise(F.lit(0))
            nulls_repeat = loans.where(F.col(rule.column).isNull()).select(F.count(F.lit(1)) > 1).scalar()
            tagged = tagged.join(keys, (value == F.col("_key")) & (spread == F.col("_spread")), "left")
            repeated = F.col("_repeated") | (value.isNull() & nulls_repeat)
            more = F.array_except(F.array(F.when(repeated, F.lit(rule.label))), none)
            tagged = tagged.select("_raw", "_hash", F.concat("_reasons", more).alias("_reasons"))
    reasons = F.array_sort(F.array_distinct("_reasons"))
    return tagged.select(*[F.col(f"_raw.{c}").alias(c) for c in (*schemas.LOAN_COLUMNS, *kept)], reasons.alias("reasons"))


def split(loans: DataFrame, rules: Sequence[Rule] = DEFAULT_SUITE) -> tuple[DataFrame, DataFrame]:
    """(quarantined rows with reasons, clean rows) as lazy frames."""
    tagged = with_reasons(loans, rules)
    bad = tagged.where(F.size("reasons") > 0)
    clean = tagged.where(F.size("reasons") == 0).drop("reasons")
    return bad, clean


def write_split(loans: DataFrame, folder: str, rules: Sequence[Rule] = DEFAULT_SUITE) -> tuple[DataFrame, DataFrame]:
    """Write the quarantine and clean tables in one pass and return both, read back.

    One dataset partitioned by the quarantine flag holds both tables, so the
    rows are tagged once; each table is one partition of it.
    """
    path = f"{folder.rstrip('/')}/split"
    tagged = with_reasons(loans, rules)
    tagged.withColumn(SPLIT_FLAG, F.size("reasons") > 0).write.mode("overwrite").partitionBy(SPLIT_FLAG).parquet(path)
    spark = loans.sparkSession
    schema = tagged.schema.add(SPLIT_FLAG, "boolean")
    stored = spark.read.schema(schema).parquet(path)
    bad = stored.where(F.col(SPLIT_FLAG)).drop(SPLIT_FLAG)
    clean = stored.where(~F.col(SPLIT_FLAG)).drop(SPLIT_FLAG, "reasons")
    return bad, clean


def results_table(results: DataFrame) -> DataFrame:
    """The report's result table: rule_pos numbered from 1 in suite order, no gaps."""
    # One row per rule of a single run, so a global window is bounded.
    w = Window.orderBy("position")
    return results.select(
        F.row_number().over(w).cast("int").alias("rule_pos"),
        "check_name",
        "column_name",
        "status",
        "records_checked",
        "records_failed",
        "failure_rate",
        "details",
    ).orderBy("rule_pos")
