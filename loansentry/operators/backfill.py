"""The check suite as it would have run on the evening of every past load day.

A day's run covers all rows loaded up to it. Running the suite once a day would read the first loads again and again. Here one
pass counts what each day adds, and running sums over the days give every run:

* row rules: counts per load day;
* uniqueness: rows per load day, and each loan_id on the first day that has it;
* offender lists: each unknown code on its first day; the shown list only ever gains smaller codes.

Rows without a readable load day belong to every day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loansentry import schemas
from loansentry.functions import iso_date
from loansentry.operators.rules import DEFAULT_SUITE, Rule, applicable
from loansentry.operators.suite import OFFENDER_CAP, grade_counts, row_branch

ALWAYS = "0001-01-01"
# Any odd factor maps different days to different 32-bit numbers
DAY_FACTOR = 2654435761


def _offenders(loans: DataFrame, rule: Rule, days: DataFrame, cap: int) -> DataFrame:
    """(position, load_date, offenders): the smallest cap + 1 unknown codes seen up to each day."""
    first_seen = loans.where(rule.failure()).groupBy(F.col(rule.column).alias("value")).agg(F.min("load_date").alias("load_date"))
    rank = F.row_number().over(Window.partitionBy("load_date").orderBy("value"))
    new = first_seen.withColumn("rank", rank).where(F.col("rank") <= cap + 1).groupBy("load_date").agg(F.collect_list("value").alias("new"))
    none = F.array().cast("array<string>")
    listed = days.join(new, "load_date", "full").select(F.struct("load_date", F.coalesce("new", none).alias("new")).alias("day"))
    # At most cap + 1 codes a day come together here; each day keeps the smallest so far
    codes = f"slice(array_sort(concat(s.codes, d.new)), 1, {cap + 1})"
    folded = F.expr(
        "aggregate(array_sort(collect_list(day)), "
        "struct(CAST(array() AS array<string>) AS codes, CAST(array() AS array<struct<load_date: date, offenders: array<string>>>) AS days), "
        f"(s, d) -> struct({codes} AS codes, concat(s.days, array(struct(d.load_date AS load_date, {codes} AS offenders))) AS days), s -> s.days)"
    )
    return listed.agg(folded.alias("days")).select(F.lit(rule.position).alias("position"), F.inline("days"))


def _run_ids(days: DataFrame, history: DataFrame) -> DataFrame:
    """(load_date, run_id): 8 hex digits, different for all days and from every run of `history`.

    They depend on the day and the history alone, so a retry gives the same ones.
    """
    tries = 64
    number = F.pmod((F.datediff("load_date", F.lit(ALWAYS).cast("date")).cast("long") + F.lit(10_000_000) * F.col("attempt")) * DAY_FACTOR, F.lit(1 << 32))
    named = days.select("load_date", F.explode(F.sequence(F.lit(0), F.lit(tries - 1))).alias("attempt")).withColumn("run_id", F.lpad(F.hex(number), 8, "0"))
    taken = {r.attempt for r in named.join(history.select("run_id").distinct(), "run_id", "left_semi").select("attempt").distinct().collect()}
    free = next((k for k in range(tries) if k not in taken), None)
    if free is None:
        raise ValueError("no free run ids for the load days")
    return named.where(F.col("attempt") == free).select("load_date", "run_id")


def backfill_check_history(loans: DataFrame, history: DataFrame, rules: Sequence[Rule] = DEFAULT_SUITE) -> DataFrame:
    """Rows of the result history for every load day of the scanned `loans`, stamped with the end of the day.

    On the last day they equal those of a suite run over all loans. Without a readable load day there are no rows.
    """
    rules = applicable(rules, loans)
    dated = loans.withColumn("load_date", F.coalesce(iso_date("loaded_at"), F.lit(ALWAYS).cast("date")))
    days = dated.select("load_date").distinct().where(F.col("load_date") != F.lit(ALWAYS).cast("date"))
    keys = ["position", "check_name", "column_name", "scoped"]
    parts = [row_branch(dated, rules, ["load_date"]).drop("offenders")]
    for rule in rules:
        if rule.kind == "unique":
            # Every row counts on its day; the first row of a value takes its failure back
            per_value = dated.groupBy(F.col(rule.column).alias("value"), "load_date").agg(F.count(F.lit(1)).alias("n"))
            first = per_value.groupBy("value").agg(F.min("load_date").alias("load_date"))
            counted = per_value.select("load_date", F.col("n").alias("checked"), F.col("n").alias("failed"))
            counted = counted.unionAll(first.select("load_date", F.lit(0).cast("long"), F.lit(-1).cast("long")))
            labels = [F.lit(rule.position).alias("position"), F.lit(rule.check_name).alias("check_name"), F.lit(rule.column).alias("column_name"), F.lit(False).alias("scoped")]
            parts.append(counted.groupBy("load_date").agg(F.sum("checked").alias("checked"), F.sum("failed").alias("failed")).select(*labels, "load_date", "checked", "failed"))
    per_day = parts[0]
    for part in parts[1:]:
        per_day = per_day.unionByName(part)
    # Every rule has a row for every day, so a window holds one row a day
    so_far = Window.partitionBy(*keys).orderBy("load_date").rowsBetween(Window.unboundedPreceding, 0)
    running = per_day.select(*keys, "load_date", *[F.sum(c).over(so_far).alias(c) for c in ("checked", "failed")])
    running = running.where(~(F.col("scoped") & (F.col("checked") == 0))).drop("scoped")
    listed = [_offenders(dated, rule, days, OFFENDER_CAP) for rule in rules if rule.kind == "allowed_values"]
    offenders = listed[0] if listed else running.select("position", "load_date", F.array().cast("array<string>").alias("offenders")).limit(0)
    for more in listed[1:]:
        offenders = offenders.unionAll(more)
    graded = grade_counts(running.join(offenders, ["position", "load_date"], "left"), rules)
    last_second = F.make_timestamp_ntz(F.year("load_date"), F.month("load_date"), F.dayofmonth("load_date"), F.lit(23), F.lit(59), F.lit(59))
    return graded.join(_run_ids(days, history), "load_date").select(
        "run_id",
        "check_name",
        F.lit(schemas.TABLE_NAME).alias("table_name"),
        "column_name",
        "status",
        F.col("checked").cast("long").alias("records_checked"),
        F.col("failed").cast("long").alias("records_failed"),
        "failure_rate",
        "details",
        last_second.alias("checked_at"),
    )
