"""The check suite driven by a rule configuration table.

The configuration is small and fixed in size (one row per rule), so it is read
on the driver and turned into `Rule` values; the checks themselves run as the
same single distributed plan as the default suite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loansentry import schemas
from loansentry.operators.rules import KINDS, Rule
from loansentry.operators.suite import count_rules, grade_counts

# Result labels per kind, so configured rules report like the default suite.
_MESSAGES = {
    "not_null": ("{n} null values found", "No nulls detected"),
    "not_negative": ("{n} negative amounts detected", "All values positive"),
    "in_range": ("{n} out-of-range scores [0,1]", "All scores in range"),
    "unique": ("{n} duplicate loan_ids", "All IDs unique"),
    "allowed_values": ("{n} unexpected values: [{values}]", "All values allowed"),
    "after_column": ("{n} records where maturity <= origination", "All date pairs valid"),
    "scoped_min": ("{n} scoped values below the minimum", "Scoped minimum passes"),
}


def validate_rule_config(config: DataFrame) -> DataFrame:
    """One row per rule with at least one problem: rule_id, enabled, sorted problem labels."""
    known = F.array(*[F.lit(c) for c in schemas.LOAN_COLUMNS])
    kind = F.col("rule_kind")

    def unknown(c: str):
        return F.col(c).isNotNull() & ~F.array_contains(known, F.col(c))

    lower, upper = F.col("lower_bound"), F.col("upper_bound")
    warn, fail = F.col("warn_rate"), F.col("fail_rate")
    checks = [
        ("unknown_column", F.col("column_name").isNull() | unknown("column_name") | unknown("ref_column") | unknown("scope_column")),
        (
            "missing_bound",
            (kind.isin("not_negative", "scoped_min") & lower.isNull())
            | ((kind == "in_range") & (lower.isNull() | upper.isNull())),
        ),
        ("bad_bounds", lower > upper),
        (
            "missing_values",
            (kind == "allowed_values") & (F.col("allowed_values").isNull() | (F.size("allowed_values") == 0)),
        ),
        ("missing_ref", (kind == "after_column") & F.col("ref_column").isNull()),
        ("missing_scope", (kind == "scoped_min") & (F.col("scope_column").isNull() | F.col("scope_value").isNull())),
        (
            "bad_thresholds",
            (warn > fail) | (warn < 0) | (warn > 1) | (fail < 0) | (fail > 1) | warn.isNull() | fail.isNull(),
        ),
        ("unknown_kind", kind.isNull() | ~kind.isin(*KINDS)),
    ]
    labels = [F.when(F.coalesce(cond, F.lit(False)), F.lit(label)) for label, cond in checks]
    problems = F.array_sort(F.array_compact(F.array(*labels)))
    return config.select("rule_id", "enabled", problems.alias("problems")).where(F.size("problems") > 0)


def rules_from_config(config: DataFrame) -> list[Rule]:
    """Enabled rules as `Rule` values, in rule position order; refuses a config with problems."""
    problems = validate_rule_config(config).where(F.col("enabled"))
    bad = problems.orderBy("rule_id").collect()
    if bad:
        listed = "; ".join(f"rule {r.rule_id}: {', '.join(r.problems)}" for r in bad)
        raise ValueError(f"rule configuration has problems, suite not run: {listed}")
    rows = config.where(F.col("enabled")).orderBy("rule_pos", "rule_id").collect()
    rules = []
    for i, r in enumerate(rows, start=1):
        fail_msg, pass_msg = _MESSAGES[r.rule_kind]
        rules.append(
            Rule(
                check_name=r.check_name,
                column=r.column_name,
                kind=r.rule_kind,
                fail_message=fail_msg,
                pass_message=pass_msg,
                lower=r.lower_bound,
                upper=r.upper_bound,
                allowed=tuple(r.allowed_values or ()),
                ref_column=r.ref_column,
                scope_column=r.scope_column,
                scope_value=r.scope_value,
                warn_rate=r.warn_rate,
                fail_rate=r.fail_rate,
                required=False,
                rule_id=r.rule_id,
                position=i,
            )
        )
    return rules


def run_configured_suite(loans: DataFrame, config: DataFrame, run_id: str, checked_at) -> DataFrame:
    """Run the enabled, valid rules over scanned loans, graded by each rule's own thresholds."""
    rules = rules_from_config(config)
    graded = grade_counts(count_rules(loans, rules, details=False), rules)
    ids = F.create_map(*[x for rule in rules for x in (F.lit(rule.position), F.lit(rule.rule_id))])
    return graded.select(
        ids[F.col("position")].cast("bigint").alias("rule_id"),
        F.lit(run_id).alias("run_id"),
        "check_name",
        "column_name",
        "status",
        F.col("checked").alias("records_checked"),
        F.col("failed").alias("records_failed"),
        "failure_rate",
        F.lit(checked_at).cast("timestamp_ntz").alias("checked_at"),
        F.col("position").alias("_order"),
    ).orderBy("_order").drop("_order")
