"""Compile a list of rules into one distributed plan and grade the results.

Plan shape, for any number of rules over a loan table:

1. Row rules (every kind but `unique`): one aggregate of `count_if`s over one
   scan, partial per partition, unpivoted to one row per rule with `stack`.
   A global aggregate yields a row even on empty input, so an empty table gives
   a PASS row per rule.
2. Uniqueness: `groupBy(key).count()` over the key column alone; the
   map-side combine absorbs a hot key, and the count is exact.
3. Offender lists of allowed-value rules, all from one scan: distinct offending values, the
   smallest few per group (a per-partition group limit runs before the
   shuffle), collected into a sorted array.

The branches are unioned and folded per (group, rule) by a tiny aggregate and
graded against a per-rule settings table (one row per rule, broadcast). With
`group_cols`, every branch is keyed by the group as well and the suite runs
once per group in the same plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loansentry import schemas
from loansentry.functions import grade, quoted_list, rounded_ratio
from loansentry.functions.columns import sql_string
from loansentry.operators.rules import DEFAULT_SUITE, Rule, applicable

OFFENDER_CAP = 20

_BRANCH_SCHEMA = (
    "position int, check_name string, column_name string, scoped boolean, "
    "checked bigint, failed bigint, offenders array<string>"
)


def row_branch(loans: DataFrame, rules: Sequence[Rule], keys: list[str]) -> DataFrame | None:
    row_rules = [r for r in rules if r.is_row_rule]
    if not row_rules:
        return None
    aggs = []
    for i, rule in enumerate(row_rules):
        scope = rule.scope()
        checked = F.count(F.lit(1)) if scope is None else F.count_if(scope)
        aggs.append(checked.alias(f"c{i}"))
        aggs.append(F.count_if(rule.failure()).alias(f"f{i}"))
    counted = loans.groupBy(*keys).agg(*aggs)
    # Unpivot to one row per rule with a single stack() expression.
    entries = ", ".join(
        f"{rule.position}, {sql_string(rule.check_name)}, {sql_string(rule.column)}, "
        f"{'true' if rule.scope() is not None else 'false'}, CAST(c{i} AS BIGINT), CAST(f{i} AS BIGINT)"
        for i, rule in enumerate(row_rules)
    )
    stacked = F.expr(
        f"stack({len(row_rules)}, {entries}) AS (position, check_name, column_name, scoped, checked, failed)"
    )
    return counted.select(*keys, stacked).withColumn("offenders", F.lit(None).cast("array<string>"))


def unique_counts(loans: DataFrame, rule: Rule, keys: list[str]) -> DataFrame:
    """Rows per distinct value of the rule's column (null is one value), per group."""
    return loans.groupBy(*keys, F.col(rule.column).alias("_value")).agg(F.count(F.lit(1)).alias("_n"))


def unique_branch_from_counts(per_value: DataFrame, rule: Rule, keys: list[str]) -> DataFrame:
    """Fold per-value row counts (possibly several partial counts per value) into the rule's result."""
    merged = per_value.groupBy(*keys, "_value").agg(F.sum("_n").alias("_n"))
    summed = merged.groupBy(*keys).agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("checked"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("failed"),
    )
    return summed.select(
        *keys,
        F.lit(rule.position).alias("position"),
        F.lit(rule.check_name).alias("check_name"),
        F.lit(rule.column).alias("column_name"),
        F.lit(False).alias("scoped"),
        F.col("checked").cast("bigint").alias("checked"),
        F.col("failed").cast("bigint").alias("failed"),
        F.lit(None).cast("array<string>").alias("offenders"),
    )


def offender_values(loans: DataFrame, rule: Rule, keys: list[str]) -> DataFrame:
    """Distinct offending values of an allowed-values rule, per group."""
    return loans.where(rule.failure()).select(*keys, F.col(rule.column).alias("_value")).distinct()


def offender_branch_from_values(values: DataFrame, rule: Rule, keys: list[str], cap: int = OFFENDER_CAP) -> DataFrame:
    """The smallest `cap` + 1 distinct offenders per group, as a sorted array."""
    offenders = values.distinct()
    # One more than the cap, so that the message can say there are more.
    if keys:
        w = Window.partitionBy(*keys).orderBy("_value")
        offenders = offenders.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= cap + 1)
    else:
        offenders = offenders.orderBy("_value").limit(cap + 1)
    listed = offenders.groupBy(*keys).agg(F.sort_array(F.collect_list("_value")).alias("offenders"))
    return listed.select(
        *keys,
        F.lit(rule.position).alias("position"),
        F.lit(rule.check_name).alias("check_name"),
        F.lit(rule.column).alias("column_name"),
        F.lit(False).alias("scoped"),
        F.lit(0).cast("bigint").alias("checked"),
        F.lit(0).cast("bigint").alias("failed"),
        F.col("offenders"),
    )


def offender_branch(loans: DataFrame, rules: Sequence[Rule], keys: list[str], cap: int = OFFENDER_CAP) -> DataFrame | None:
    """The offender lists of all allowed-values rules from one scan: per group and rule, its smallest `cap` + 1 values."""
    listed = [rule for rule in rules if rule.kind == "allowed_values"]
    if not listed:
        return None
    labels = ["position", "check_name", "column_name"]
    entries = [
        F.struct(
            F.lit(rule.position).alias("position"),
            F.lit(rule.check_name).alias("check_name"),
            F.lit(rule.column).alias("column_name"),
            F.when(rule.failure(), F.col(rule.column)).alias("_value"),
        )
        for rule in listed
    ]
    values = loans.select(*keys, F.inline(F.array(*entries))).where("_value is not null").distinct()
    w = Window.partitionBy(*keys, "position").orderBy("_value")
    few = values.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= cap + 1)
    return few.groupBy(*keys, *labels).agg(
        F.lit(False).alias("scoped"),
        F.lit(0).cast("bigint").alias("checked"),
        F.lit(0).cast("bigint").alias("failed"),
        F.sort_array(F.collect_list("_value")).alias("offenders"),
    )


def fold_branches(branches: list[DataFrame], keys: list[str]) -> DataFrame:
    """Combine branch rows per (group, rule); drop scoped rules with nothing in scope."""
    union = branches[0]
    for branch in branches[1:]:
        union = union.unionByName(branch)
    folded = union.groupBy(*keys, "position", "check_name", "column_name").agg(
        F.max("scoped").alias("scoped"),
        F.sum("checked").alias("checked"),
        F.sum("failed").alias("failed"),
        F.first("offenders", ignorenulls=True).alias("offenders"),
    )
    return folded.where(~(F.col("scoped") & (F.col("checked") == 0))).drop("scoped")


def count_rules(
    loans: DataFrame,
    rules: Sequence[Rule] = DEFAULT_SUITE,
    group_cols: Sequence[str] = (),
    offender_cap: int = OFFENDER_CAP,
    details: bool = True,
) -> DataFrame:
    """Per (group, rule): position, check_name, column_name, checked, failed, offenders.

    Scoped rules with nothing in scope are dropped, as they have no result. Without `details`
    offenders stay null, which saves a scan.
    """
    keys = list(group_cols)
    rules = applicable(rules, loans)
    branches = []
    row = row_branch(loans, rules, keys)
    if row is not None:
        branches.append(row)
    for rule in rules:
        if rule.kind == "unique":
            branches.append(unique_branch_from_counts(unique_counts(loans, rule, keys), rule, keys))
    offenders = offender_branch(loans, rules, keys, offender_cap) if details else None
    if offenders is not None:
        branches.append(offenders)
    if not branches:
        return loans.sparkSession.createDataFrame([], _BRANCH_SCHEMA)
    return fold_branches(branches, keys)


def _message_parts(template: str) -> tuple[str, str, bool, str]:
    """Split a '{n} ... [{values}]' template into (before {n}, between, has {values}, after)."""
    before, _, rest = template.partition("{n}")
    mid, found, after = rest.partition("{values}")
    return before, mid, bool(found), after


def rule_settings(spark, rules: Sequence[Rule]) -> DataFrame:
    """One row per rule: its position, grading thresholds and message parts."""
    rows = []
    for rule in rules:
        before, mid, has_values, after = _message_parts(rule.fail_message)
        rows.append(
            (rule.position, float(rule.warn_rate), float(rule.fail_rate), before, mid, has_values, after, rule.pass_message)
        )
    return spark.createDataFrame(
        rows,
        "position int, _warn double, _fail double, _before string, _mid string, _has_values boolean, "
        "_after string, _pass string",
    )


def grade_counts(counts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add rate, status, failure_rate and details to rule counts, per each rule's settings.

    The settings table has one row per rule, so broadcasting it is bounded by
    the size of the suite.
    """
    settings = F.broadcast(rule_settings(counts.sparkSession, rules))
    joined = counts.join(settings, "position")
    rate = F.coalesce(F.try_divide(F.col("failed").cast("double"), F.col("checked")), F.lit(0.0))
    listed = F.when(F.col("_has_values"), F.coalesce(quoted_list("offenders", OFFENDER_CAP), F.lit(""))).otherwise(
        F.lit("")
    )
    failing = F.concat(F.col("_before"), F.col("failed").cast("string"), F.col("_mid"), listed, F.col("_after"))
    return joined.select(
        *counts.columns,
        grade(rate, F.col("_warn"), F.col("_fail")).alias("status"),
        rounded_ratio("failed", "checked", 6).alias("failure_rate"),
        F.when(F.col("failed") > 0, failing).otherwise(F.col("_pass")).alias("details"),
    )


def run_suite(
    loans: DataFrame,
    run_id: str,
    checked_at,
    rules: Sequence[Rule] = DEFAULT_SUITE,
    group_cols: Sequence[str] = (),
    table_name: str = schemas.TABLE_NAME,
    keep_position: bool = False,
    details: bool = True,
) -> DataFrame:
    """Run `rules` over scanned loans and return rows of the result history, in suite order.

    Without `details` that column is left out, and offending values aren't looked up.
    `checked_at` is a datetime or a timestamp string; it and `run_id` are stamped
    on every row as literals, so the rows do not change when the plan is re-run.
    """
    rules = list(rules)
    graded = grade_counts(count_rules(loans, rules, group_cols, details=details), rules)
    results = shape_results(graded, run_id, checked_at, group_cols, table_name, keep_position)
    return results if details else results.drop("details")


def shape_results(
    graded: DataFrame,
    run_id: str,
    checked_at,
    group_cols: Sequence[str] = (),
    table_name: str = schemas.TABLE_NAME,
    keep_position: bool = False,
) -> DataFrame:
    """Graded rule counts as rows of the result history, in suite order."""
    keys = list(group_cols)
    out = graded.select(
        *keys,
        *(["position"] if keep_position else []),
        F.lit(run_id).alias("run_id"),
        "check_name",
        F.lit(table_name).alias("table_name"),
        "column_name",
        "status",
        F.col("checked").alias("records_checked"),
        F.col("failed").alias("records_failed"),
        "failure_rate",
        "details",
        F.lit(checked_at).cast(T.TimestampNTZType()).alias("checked_at"),
        F.col("position").alias("_order"),
    )
    return out.orderBy(*keys, "_order").drop("_order")
