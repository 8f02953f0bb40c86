"""Reading the loan tables and keeping the snapshot and result history.

Tables are Parquet datasets addressed by path. The loan snapshot is replaced
on every load; the result history only ever grows, one partition directory per
appended run, so that an append is a single atomic directory commit and a
retried append can be detected instead of duplicated.
"""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loansentry import schemas
from loansentry.functions import nan_to_null

log = logging.getLogger(__name__)

# Partition column of the history layout: "base" for imported history, "backfill" for
# the runs of past load days, the run id for every run appended afterwards.
BATCH_COLUMN = "batch"
BASE_BATCH = "base"
BACKFILL_BATCH = "backfill"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet with a declared schema, never inferring types."""
    return spark.read.schema(schema).parquet(path)


def missing_columns(spark: SparkSession, path: str, schema: T.StructType) -> list[str]:
    """Declared columns that the files at `path` do not carry."""
    present = set(spark.read.parquet(path).schema.fieldNames())
    return [name for name in schema.fieldNames() if name not in present]


def read_loan_files(spark: SparkSession, path: str) -> DataFrame:
    """Read delivered loan files with the 15-column schema; a missing column is an error."""
    absent = missing_columns(spark, path, schemas.RAW_LOANS)
    if absent:
        raise ValueError(f"loan files at {path} lack column(s): {', '.join(absent)}")
    return read_declared(spark, path, schemas.RAW_LOANS)


def read_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_declared(spark, table_path(tables_dir, "raw_loans"), schemas.RAW_LOANS)


def read_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_declared(spark, table_path(tables_dir, "loan_updates"), schemas.LOAN_UPDATES)


def read_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_declared(spark, table_path(tables_dir, "dq_results"), schemas.DQ_RESULTS)


def read_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_declared(spark, table_path(tables_dir, "dq_rules"), schemas.DQ_RULES)


def read_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_declared(spark, table_path(tables_dir, "fx_rates"), schemas.FX_RATES)


def scan_loans(loans: DataFrame) -> DataFrame:
    """The loans as checks and views see them: NaN in the four double columns becomes null.

    Text is neither trimmed nor recased and dates stay text, so that the checks
    count malformed values as delivered.
    """
    return loans.select(
        *[
            nan_to_null(name).alias(name) if name in schemas.SCORE_COLUMNS else F.col(name)
            for name in schemas.LOAN_COLUMNS
        ]
    )


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, cast to the declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _exists(spark: SparkSession, path: str, schema: T.StructType) -> bool:
    try:
        spark.read.schema(schema).parquet(path)
        return True
    except AnalysisException:
        return False


class LoanStore:
    """The loan snapshot and the result history under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.snapshot_path = f"{self.root}/raw_loans"
        self.history_path = f"{self.root}/dq_results"

    # -- tables -----------------------------------------------------------------

    def _history_schema(self) -> T.StructType:
        return T.StructType(schemas.DQ_RESULTS.fields + [T.StructField(BATCH_COLUMN, T.StringType())])

    def create_tables(self) -> DataFrame:
        """Create both tables if absent; an existing table keeps its rows.

        Returns one row per column of both tables with its position and type.
        """
        spark = self.spark
        if not _exists(spark, self.snapshot_path, schemas.RAW_LOANS):
            spark.createDataFrame([], schemas.RAW_LOANS).write.mode("errorifexists").parquet(
                self.snapshot_path
            )
        if not _exists(spark, self.history_path, self._history_schema()):
            spark.createDataFrame([], self._history_schema()).write.mode("errorifexists").partitionBy(
                BATCH_COLUMN
            ).parquet(self.history_path)
        return describe_tables(spark)

    def snapshot(self) -> DataFrame:
        return read_declared(self.spark, self.snapshot_path, schemas.RAW_LOANS)

    def history(self) -> DataFrame:
        return self.history_batches().drop(BATCH_COLUMN)

    # -- writes -----------------------------------------------------------------

    def reload(self, loans: DataFrame) -> int:
        """Replace every row of the snapshot with `loans`; return the stored count."""
        conform(loans, schemas.RAW_LOANS).write.mode("overwrite").parquet(self.snapshot_path)
        return self.snapshot().count()

    def logged_run_ids(self, batch: DataFrame) -> DataFrame:
        """Run ids of `batch` that the history already holds."""
        return batch.select("run_id").distinct().join(
            self.history().select("run_id").distinct(), "run_id", "left_semi"
        )

    def import_history(self, history: DataFrame) -> None:
        """Bring in results logged elsewhere, replacing what an earlier import brought.

        Runs appended here stay. One that `history` has too is taken from here, so no run is held twice.
        """
        self.create_tables()
        rows = conform(history, schemas.DQ_RESULTS)
        appended = self.history_batches().where(F.col(BATCH_COLUMN) != BASE_BATCH).select("run_id").distinct()
        if not rows.join(appended, "run_id", "left_semi").isEmpty():
            # Stage first: a table cannot be overwritten while it is being read.
            staged = f"{self.root}/_staged_import"
            rows.join(appended, "run_id", "left_anti").select(*rows.columns).write.mode("overwrite").parquet(staged)
            rows = read_declared(self.spark, staged, schemas.DQ_RESULTS)
        self._replace_batch(rows, BASE_BATCH)

    def backfill(self, results: DataFrame) -> DataFrame:
        """Keep the runs of past load days in one partition of their own, and return them.

        A retry replaces that partition with the same runs, so none is held twice.
        """
        self.create_tables()
        self._replace_batch(conform(results, schemas.DQ_RESULTS), BACKFILL_BATCH)
        return self.history_batches().where(F.col(BATCH_COLUMN) == BACKFILL_BATCH).drop(BATCH_COLUMN)

    def append_results(self, batch: DataFrame) -> bool:
        """Append a batch of results, repeated rows once; refuse it when one of its run ids is logged already.

        Each run lands in its own partition directory, committed by one rename,
        so a retried append finds the run present and writes nothing again.
        """
        self.create_tables()
        if not self.logged_run_ids(batch).isEmpty():
            log.warning("run already logged in %s; nothing appended", self.history_path)
            return False
        rows = conform(batch, schemas.DQ_RESULTS).dropDuplicates()
        self._write_batches(rows.withColumn(BATCH_COLUMN, F.col("run_id")))
        return True

    def history_batches(self) -> DataFrame:
        """The history with the partition (batch) each row is stored in."""
        stored = read_declared(self.spark, self.history_path, self._history_schema())
        return stored.dropna("all", subset=schemas.RESULT_COLUMNS)

    def dedupe_history(self) -> None:
        """Reduce identical repeated rows to one copy; rows that differ in any column all stay.

        Only imported history can hold repeats, as runs appended here are written without any. So runs that exist
        nowhere else are never rewritten, and a stop part-way costs no more than importing the history again.
        """
        staged = f"{self.root}/_staged_history"
        imported = self.history_batches().where(F.col(BATCH_COLUMN) == BASE_BATCH).drop(BATCH_COLUMN)
        # Stage first: a table cannot be overwritten while it is being read.
        imported.dropDuplicates().write.mode("overwrite").parquet(staged)
        self._replace_batch(read_declared(self.spark, staged, schemas.DQ_RESULTS), BASE_BATCH)

    def _replace_batch(self, rows: DataFrame, batch: str) -> None:
        """Replace one partition, also by no rows at all.

        An overwrite leaves partitions alone for which it has no rows, so a row of nulls, which readers skip, is always written.
        """
        marker = self.spark.createDataFrame([tuple([None] * len(schemas.RESULT_COLUMNS))], schemas.DQ_RESULTS)
        self._write_batches(rows.unionByName(marker).withColumn(BATCH_COLUMN, F.lit(batch)))

    def _write_batches(self, rows: DataFrame) -> None:
        # Rows of a batch go to as many tasks, and files, as their size asks for.
        (
            rows.hint("rebalance", BATCH_COLUMN)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH_COLUMN)
            .parquet(self.history_path)
        )


def describe_tables(spark: SparkSession) -> DataFrame:
    """One row per column of the snapshot and the history: position, name, Spark type."""
    rows = []
    for table, schema in (("raw_loans", schemas.RAW_LOANS), ("dq_results", schemas.DQ_RESULTS)):
        for position, field in enumerate(schema.fields, start=1):
            rows.append((table, position, field.name, field.dataType.simpleString(), True))
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string, nullable boolean"
    )
