"""The loan change feed as a stream.

* `start_merge`: keeps the merged loan table current. The per-loan event state
  (last event, last DELETE, latest setter of each value column) is a stateful
  streaming aggregation; its aggregates ignore arrival order and repeated
  copies, so late and redelivered events land where their event time puts
  them. Each batch writes the states of the loans it touched and no others; the merged table
  is the snapshot with the latest states laid over it, and equals the batch merge over all events seen.
* `start_update_counts`: hourly event-time counts by operation and new status,
  late events included, redelivered copies once (streaming deduplication on
  update_id, then aggregation), and distinct loans per hour from a second
  deduplicated stream.
* `start_watermarked_counts`: the same hourly event counts, but each hour is
  closed once the watermark (latest event time minus the lateness allowance)
  passes it; events arriving later are dropped, so the state stays bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from loansentry import schemas
from loansentry.functions.columns import epoch_micros_to_ntz, ntz_to_epoch_micros
from loansentry.operators.changefeed import loan_event_state, merge_with_state
from loansentry.streaming.sources import BATCH_COLUMN, read_batches, write_batch


def _hour(c: str) -> F.Column:
    return F.date_trunc("hour", F.col(c)).cast(T.TimestampNTZType())


def _state_schema(spark: SparkSession) -> T.StructType:
    return loan_event_state(spark.createDataFrame([], schemas.LOAN_UPDATES)).schema


def start_merge(update_stream: DataFrame, folder: str) -> StreamingQuery:
    """Follow the change feed; `merged_table` then gives the loans as it leaves them.

    The event state of each loan is a stateful aggregation in update mode, so a batch hands over, and writes, only the
    loans that its events touched. It writes them to a partition of its own. What a stopped batch leaves behind is replaced when
    the batch is replayed, and nothing written before is ever changed.
    """
    root = folder.rstrip("/")

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{root}/states", batch_id)

    return (
        loan_event_state(update_stream)
        .writeStream.outputMode("update")
        .foreachBatch(process)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def merged_table(loans: DataFrame, folder: str) -> DataFrame:
    """`loans` with the change feed applied, as far as `start_merge` has followed it."""
    spark = loans.sparkSession
    schema = _state_schema(spark)
    written = read_batches(spark, f"{folder.rstrip('/')}/states", schema)
    # A later batch's state of a loan covers all its events so far
    values = F.struct(*[c for c in schema.fieldNames() if c != "loan_id"])
    latest = written.groupBy("loan_id").agg(F.max_by(values, BATCH_COLUMN).alias("state"))
    return merge_with_state(loans, latest.select("loan_id", "state.*"))


def start_update_counts(update_stream: DataFrame, folder: str) -> list[StreamingQuery]:
    """Start the hourly event and distinct-loan counts; read them with `update_counts`."""
    root = folder.rstrip("/")
    keyed = update_stream.withColumn("window_start", _hour("event_time"))
    events = keyed.dropDuplicates(["update_id"]).groupBy("window_start", "op", "status").agg(
        F.count(F.lit(1)).alias("events")
    )
    loans = (
        keyed.where(F.col("loan_id").isNotNull())
        .dropDuplicates(["window_start", "op", "status", "loan_id"])
        .groupBy("window_start", "op", "status")
        .agg(F.count(F.lit(1)).alias("loans"))
    )
    queries = []
    for name, agg in (("events", events), ("loans", loans)):

        def process(batch: DataFrame, batch_id: int, name=name) -> None:
            batch.write.mode("overwrite").parquet(f"{root}/{name}")

        queries.append(
            agg.writeStream.outputMode("complete")
            .foreachBatch(process)
            .option("checkpointLocation", f"{root}/checkpoint_{name}")
            .trigger(availableNow=True)
            .start()
        )
    return queries


def update_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly counts per (window_start, op, status): events and distinct loans."""
    root = folder.rstrip("/")
    events = spark.read.parquet(f"{root}/events")
    try:
        loans = spark.read.parquet(f"{root}/loans")
    except Exception as err:  # no event named a loan yet
        if "PATH_NOT_FOUND" not in str(err):
            raise
        loans = spark.createDataFrame([], "window_start timestamp_ntz, op string, status string, loans bigint")
    cond = [events[c].eqNullSafe(loans[c]) for c in ("window_start", "op", "status")]
    return events.join(loans, cond, "left").select(
        events["window_start"],
        events["op"],
        events["status"],
        events["events"],
        F.coalesce(loans["loans"], F.lit(0)).cast("bigint").alias("loans"),
    )


def start_watermarked_counts(update_stream: DataFrame, folder: str, lateness: str = "2 hours") -> StreamingQuery:
    """Hourly event counts that close each hour after `lateness`; later events are dropped."""
    root = folder.rstrip("/")
    # Watermarks need instants: read the zone-less event time as UTC and map the
    # window start back the same way, so no session time zone shifts the hours.
    as_instant = F.timestamp_micros(ntz_to_epoch_micros("event_time"))
    timed = update_stream.withColumn("_event_ts", as_instant)
    closed = (
        timed.withWatermark("_event_ts", lateness)
        .dropDuplicatesWithinWatermark(["update_id"])
        .groupBy(F.window("_event_ts", "1 hour").alias("_w"), "op", "status")
        .agg(F.count(F.lit(1)).alias("events"))
        .select(
            epoch_micros_to_ntz(F.unix_micros(F.col("_w.start"))).alias("window_start"),
            "op",
            "status",
            "events",
        )
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{root}/closed", batch_id)

    return (
        closed.writeStream.outputMode("append")
        .foreachBatch(process)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


WATERMARKED_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("op", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("events", T.LongType()),
    ]
)


def watermarked_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every hour closed so far with its event count."""
    return read_batches(spark, f"{folder.rstrip('/')}/closed", WATERMARKED_SCHEMA).drop("batch_id")
