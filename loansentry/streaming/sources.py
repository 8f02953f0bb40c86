"""Streaming inputs and sinks shared by the streaming jobs.

Inputs are folders that receive Parquet files; each file is read once, in
arrival order, with the declared schema. Progress lives in a checkpoint folder
under the shared work folder, so a restarted query resumes where it stopped.

Sinks written from `foreachBatch` are keyed by batch id: a batch that is
replayed after a failure overwrites its own partition instead of adding to it,
which makes the sink exactly-once together with the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

BATCH_COLUMN = "batch_id"


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    pattern: str = "*.parquet",
    files_per_batch: int | None = None,
    bytes_per_batch: str | None = None,
) -> DataFrame:
    """A stream of the Parquet files in `folder` matching `pattern`.

    A batch takes all files that have arrived, unless one of the limits (of which only one may be
    given) makes it smaller.
    """
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if bytes_per_batch is not None:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """A stream of the table `name`, be it one Parquet file or a folder of them, parts that arrive later included."""
    # A stream takes a folder or a pattern, not a single file's path; this pattern matches the one name only.
    return spark.readStream.schema(schema).parquet(f"{tables_dir.rstrip('/')}/{name}.parque[t]")


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows as partition `batch_id` of `path`, replacing an earlier attempt."""
    (
        df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COLUMN)
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All batches written so far by `write_batch` (empty before the first batch)."""
    full = T.StructType(schema.fields + [T.StructField(BATCH_COLUMN, T.LongType())])
    try:
        return spark.read.schema(full).parquet(path)
    except Exception as err:  # the folder appears with the first batch
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], full)


def run_available(query: StreamingQuery) -> None:
    """Wait until a query started with an available-now trigger has processed everything."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def found_files(query: StreamingQuery) -> bool:
    """Whether a query that has ended moved on in any of its sources since it was started."""
    return any(source.startOffset != source.endOffset for progress in query.recentProgress for source in progress.sources)
