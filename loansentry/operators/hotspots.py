"""Parts of the loan book where a check fails far more often than elsewhere.

All segments of one and of two attributes are counted in a single pass with partial aggregation, for all checks at
once. What is compared afterwards has one row per segment and check, whatever the number of loans.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loansentry.functions import iso_date
from loansentry.functions.columns import sql_string
from loansentry.operators.quarantine import with_reasons
from loansentry.operators.rules import DEFAULT_SUITE, Rule

ATTRIBUTES = ["region", "sector", "loan_type", "currency", "risk_rating", "load_date"]


def _segments(attributes: Sequence[str]) -> Column:
    """Every one and every two attributes of a row with their values, and none at all for the whole table."""
    none = F.lit(None).cast("string")

    def segment(*names: str) -> Column:
        fields = []
        for k in range(2):
            given = k < len(names)
            fields.append((F.lit(names[k]) if given else none).alias(f"attribute_{k + 1}"))
            fields.append((F.col(names[k]).cast("string") if given else none).alias(f"value_{k + 1}"))
        return F.struct(*fields)

    return F.array(segment(), *[segment(a) for a in attributes], *[segment(a, b) for a, b in combinations(attributes, 2)])


def failure_hotspots(loans: DataFrame, rules: Sequence[Rule] = DEFAULT_SUITE, least: int = 10, times: int = 2) -> DataFrame:
    """Segments with at least `least` failing rows and a failure rate over `times` that of the whole table.

    For two attributes the rate must also be over `times` that of either value alone. Segments that use the
    checked column are left out. Rates are compared as exact products of counts.
    """
    tagged = with_reasons(loans, rules).withColumn("load_date", iso_date("loaded_at"))
    keys = ["attribute_1", "value_1", "attribute_2", "value_2"]
    failed = [F.count_if(F.array_contains("reasons", rule.label)).alias(f"f{i}") for i, rule in enumerate(rules)]
    counted = tagged.select("reasons", F.inline(_segments(ATTRIBUTES))).groupBy(*keys).agg(F.count(F.lit(1)).alias("segment_rows"), *failed)
    entries = ", ".join(f"{sql_string(r.check_name)}, {sql_string(r.column)}, f{i}" for i, r in enumerate(rules))
    per_check = counted.select(*keys, "segment_rows", F.expr(f"stack({len(rules)}, {entries}) AS (check_name, column_name, failing_rows)"))
    check = ["check_name", "column_name"]

    def more_often(rows: str, failing: str) -> Column:
        exact = lambda c: F.col(c).cast("decimal(19,0)")
        return exact("failing_rows") * exact(rows) > times * exact(failing) * exact("segment_rows")

    whole = per_check.where("attribute_1 is null").select(*check, F.col("segment_rows").alias("all_rows"), F.col("failing_rows").alias("all_failing"))
    found = per_check.where((F.col("failing_rows") >= least) & F.col("attribute_1").isNotNull())
    found = found.where((F.col("attribute_1") != F.col("column_name")) & ~F.col("attribute_2").eqNullSafe(F.col("column_name")))
    found = found.join(whole, check).where(more_often("all_rows", "all_failing"))
    single = per_check.where("attribute_1 is not null and attribute_2 is null")
    pairs = found.where("attribute_2 is not null")
    for k in (1, 2):
        part = single.select(
            *[F.col(c).alias(f"_{c}") for c in check], F.col("attribute_1").alias("_attribute"), F.col("value_1").alias("_value"),
            F.col("segment_rows").alias("part_rows"), F.col("failing_rows").alias("part_failing"),
        )
        same = [F.col(c) == F.col(f"_{c}") for c in check] + [F.col(f"attribute_{k}") == F.col("_attribute"), F.col(f"value_{k}").eqNullSafe(F.col("_value"))]
        pairs = pairs.join(part, same).where(more_often("part_rows", "part_failing")).select(*found.columns)
    return found.where("attribute_2 is null").unionByName(pairs).select(
        *check,
        *keys,
        "segment_rows",
        "failing_rows",
        (F.col("failing_rows") / F.col("segment_rows")).alias("segment_rate"),
        (F.col("all_failing") / F.col("all_rows")).alias("overall_rate"),
    )
