"""The check suite over a loan table that the change feed keeps changing, as it stood after each day's arrivals.

Counts can be taken back. A version of a loan adds its share to every check's counts on the day it begins and takes it back on
the day the next one replaces it, so a day's result is the sum of all shares up to it. A batch of events only changes the
versions of the loans it names: it writes the shares of their new versions less those of their old ones. All other loans
are left alone, and the order in which events arrive doesn't matter.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from loansentry import schemas
from loansentry.functions import nan_to_null
from loansentry.operators.changefeed import loan_versions_by_day
from loansentry.operators.rules import DEFAULT_SUITE
from loansentry.operators.suite import OFFENDER_CAP, grade_counts, row_branch
from loansentry.streaming.sources import BATCH_COLUMN, read_batches, write_batch

SHARE_SCHEMA = "day date, position int, value string, checked bigint, failed bigint"
# The day of what holds before the first event
START = "0001-01-01"


def _shares(versions: DataFrame, sign: int) -> DataFrame:
    """What versions of loans add to each check's counts from which day on, as rows that can be summed.

    `value` is an unknown code, counted in `failed`, or null for the counts of a check as a whole.
    """
    begins = F.struct(F.coalesce("feed_day", F.lit(START).cast("date")).alias("day"), F.lit(sign).alias("sign"))
    ends = F.struct(F.col("until").alias("day"), F.lit(-sign).alias("sign"))
    columns = [nan_to_null(c).alias(c) if c in schemas.SCORE_COLUMNS else F.col(c) for c in schemas.LOAN_COLUMNS]
    rows = versions.select(*columns, F.inline(F.array(begins, ends))).where("day is not null")
    keys, no_value = ["day", "sign"], F.lit(None).cast("string").alias("value")
    counts = row_branch(rows, DEFAULT_SUITE, keys).select(*keys, "position", no_value, "checked", "failed")
    unique = next(rule for rule in DEFAULT_SUITE if rule.kind == "unique")
    # The table has one row per loan, so no id repeats
    loans = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("checked")).select(*keys, F.lit(unique.position).alias("position"), no_value, "checked", F.lit(0).cast("long").alias("failed"))
    listed = [
        F.struct(F.lit(rule.position).alias("position"), F.when(rule.failure(), F.col(rule.column)).alias("value"))
        for rule in DEFAULT_SUITE
        if rule.kind == "allowed_values"
    ]
    codes = rows.select(*keys, F.inline(F.array(*listed))).where("value is not null").groupBy(*keys, "position", "value")
    codes = codes.agg(F.lit(0).cast("long").alias("checked"), F.count(F.lit(1)).alias("failed"))
    signed = counts.unionByName(loans).unionByName(codes)
    return signed.select("day", "position", "value", (F.col("checked") * F.col("sign")).alias("checked"), (F.col("failed") * F.col("sign")).alias("failed"))


def _summed(shares: DataFrame) -> DataFrame:
    return shares.groupBy("day", "position", "value").agg(F.sum("checked").alias("checked"), F.sum("failed").alias("failed")).where("checked <> 0 or failed <> 0")


def start_merged_suite(loans: DataFrame, update_stream: DataFrame, folder: str) -> StreamingQuery:
    """Follow the change feed of `loans`; read the results with `daily_results`.

    Every batch has partitions of its own, which a replay after a stop replaces.
    """
    root = folder.rstrip("/")
    spark = loans.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.withColumn("feed_day", F.to_date("ingested_at")), f"{root}/events", batch_id)
        events = read_batches(spark, f"{root}/events", T.StructType([*schemas.LOAN_UPDATES.fields, T.StructField("feed_day", T.DateType())]))
        named = events.where((F.col(BATCH_COLUMN) == batch_id) & F.col("loan_id").isNotNull()).select("loan_id").distinct()
        known = events.where(F.col(BATCH_COLUMN) <= batch_id).join(named, "loan_id", "left_semi")
        before = known.where(F.col(BATCH_COLUMN) < batch_id)
        theirs = loans.join(named, "loan_id", "left_semi")
        shares = _shares(loan_versions_by_day(theirs, known), 1).unionAll(_shares(loan_versions_by_day(theirs, before), -1))
        write_batch(_summed(shares), f"{root}/shares", batch_id)

    return (
        update_stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def count_snapshot(loans: DataFrame, folder: str) -> None:
    """Count the loans as they are before the feed, once."""
    path = f"{folder.rstrip('/')}/snapshot"
    try:
        loans.sparkSession.read.parquet(path)
    except AnalysisException:
        none = loans.sparkSession.createDataFrame([], schemas.LOAN_UPDATES).withColumn("feed_day", F.lit(None).cast("date"))
        _summed(_shares(loan_versions_by_day(loans, none), 1)).write.mode("overwrite").parquet(path)


def daily_results(spark: SparkSession, folder: str) -> DataFrame:
    """The suite's graded results after each day on which events arrived."""
    root = folder.rstrip("/")
    share_schema = spark.createDataFrame([], SHARE_SCHEMA).schema
    shares = read_batches(spark, f"{root}/shares", share_schema).drop(BATCH_COLUMN)
    shares = _summed(shares.unionByName(spark.read.schema(share_schema).parquet(f"{root}/snapshot")))
    event_schema = spark.createDataFrame([], "feed_day date").schema
    days = read_batches(spark, f"{root}/events", event_schema).select(F.col("feed_day").alias("day")).distinct()
    # From here on there is one row per check or unknown code and day
    each_day = F.explode(days.agg(F.collect_list("day")).scalar()).alias("day")
    every_day = shares.select("position", "value").distinct().select("position", "value", each_day, F.lit(True).alias("shown"))
    so_far = Window.partitionBy("position", "value").orderBy("day").rangeBetween(Window.unboundedPreceding, 0)
    totals = shares.unionByName(every_day, allowMissingColumns=True).select(
        "position", "value", "day", "shown", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in ("checked", "failed")]
    ).where("shown")
    rank = F.row_number().over(Window.partitionBy("position", "day").orderBy("value"))
    codes = totals.where("value is not null and failed > 0").withColumn("rank", rank).where(F.col("rank") <= OFFENDER_CAP + 1)
    offenders = codes.groupBy("position", "day").agg(F.array_sort(F.collect_list("value")).alias("offenders"))
    rules = spark.createDataFrame([(r.position, r.check_name, r.column, r.scope() is not None) for r in DEFAULT_SUITE], "position int, check_name string, column_name string, scoped boolean")
    counts = totals.where("value is null").join(rules, "position").where("not scoped or checked > 0").join(offenders, ["position", "day"], "left")
    return grade_counts(counts, DEFAULT_SUITE).select(
        F.col("day").alias("feed_day"),
        "check_name",
        F.lit(schemas.TABLE_NAME).alias("table_name"),
        "column_name",
        "status",
        F.col("checked").alias("records_checked"),
        F.col("failed").alias("records_failed"),
        "failure_rate",
        "details",
    )
