"""Dashboard exports: CSV files a BI tool can load directly.

Each export is a folder `<name>.csv/` holding one CSV file with a header row,
text exactly as it is (spaces at either end included), doubles written in plain decimal notation (never `1.0E-4`), timestamps as
`yyyy-MM-dd HH:mm:ss` and quotes escaped by doubling. Rows keep the export's
order. An empty export is not written, so a previous file of
that name stays in place; the returned rows say which exports are fresh.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def plain_decimal(c: Column) -> Column:
    """A double as plain decimal text: exact digits, no exponent, at least one decimal."""
    text = c.try_cast(T.DecimalType(38, 18)).cast("string")
    trimmed = F.regexp_replace(text, r"0+$", "")
    return F.when(trimmed.endswith("."), F.concat(trimmed, F.lit("0"))).otherwise(trimmed)


def csv_ready(df: DataFrame) -> DataFrame:
    """Render doubles and timestamps as the export text."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(plain_decimal(c).alias(f.name))
        elif isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(F.date_format(c, "yyyy-MM-dd HH:mm:ss").alias(f.name))
        else:
            cols.append(c)
    return df.select(*cols)


def write_csv(df: DataFrame, path: str) -> None:
    """Write `df` as one CSV file in the folder `path`, in its row order."""
    (
        csv_ready(df)
        .coalesce(1)
        .write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def export_bundle(spark: SparkSession, exports: Mapping[str, DataFrame], folder: str) -> DataFrame:
    """Write each non-empty export as `<folder>/<name>.csv`; one row per export written."""
    written = []
    for name, df in exports.items():
        # Computed once: the count and the file both come from the stored rows.
        staged = f"{folder.rstrip('/')}/_staged/{name}"
        df.coalesce(1).write.mode("overwrite").parquet(staged)
        stored = spark.read.schema(df.schema).parquet(staged)
        rows = stored.count()
        if rows == 0:
            continue
        write_csv(stored, f"{folder.rstrip('/')}/{name}.csv")
        written.append((name, rows))
    return spark.createDataFrame(written, "export_name string, rows_written bigint")
