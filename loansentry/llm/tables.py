"""Intermediate tables in the shared folder, so that later steps survive lost executors."""

from __future__ import annotations

import uuid
import weakref
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loansentry.sources.workspace import shared_root

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


# Where the tables lie that this process has stored and not discarded.
_folders: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


@contextmanager
def _shuffle_files_freed(spark: SparkSession) -> Iterator[None]:
    """Within it, Spark deletes a query's shuffle files as soon as the query has ended."""
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder path of its own under the shared folder for one run's table or archive."""
    return f"{shared_root(spark)}/loansentry/llm/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as Parquet into the shared folder and return it read back.

    This cuts the lineage: a lost executor costs at most the tasks it was running.
    """
    path = new_folder(df.sparkSession, name)
    with _shuffle_files_freed(df.sparkSession):
        df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(table: DataFrame) -> None:
    """Delete a table that `stored` returned, once all that was derived from it is stored too."""
    spark = table.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def row_digest(*columns: str) -> F.Column:
    """A 64-bit digest that tells apart rows which share a doc_id but not their text."""
    return F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\0null")) for c in columns])
