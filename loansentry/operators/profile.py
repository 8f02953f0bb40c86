"""Profiling the loan table: per-column statistics, unknown codes, repeated ids.

Where values are counted, the columns are melted into (column, value) rows and
grouped, so distinct counts are exact and computed by one partial-aggregating
shuffle instead of one `count(distinct)` pass per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loansentry import schemas
from loansentry.functions import is_blank, nan_to_null


def column_profile(loans: DataFrame) -> DataFrame:
    """Per loan column: rows, nulls (NaN as null), blank texts, exact distinct count, min, max, longest text.

    All but the distinct counts come from one aggregate over the table; only these need the values grouped.
    """
    summaries, values = [], []
    for position, f in enumerate(schemas.RAW_LOANS.fields):
        numeric = isinstance(f.dataType, T.DoubleType)
        n = nan_to_null(f.name) if numeric else F.lit(None).cast("double")
        t = F.lit(None).cast("string") if numeric else F.col(f.name)
        values.append(F.struct(F.lit(f.name).alias("column_name"), t.alias("t"), n.alias("n")))
        summaries.append(
            F.struct(
                F.lit(position).alias("position"),
                F.lit(f.name).alias("column_name"),
                F.count(F.lit(1)).alias("rows"),
                F.count_if(t.isNull() & n.isNull()).alias("nulls"),
                F.count_if(is_blank(t)).alias("empty"),
                F.min(n).alias("min_num"),
                F.max(n).alias("max_num"),
                F.min(t).alias("min_text"),
                F.max(t).alias("max_text"),
                F.max(F.char_length(t)).alias("max_length"),
            )
        )
    stats = loans.agg(F.array(*summaries).alias("columns")).select(F.inline("columns"))
    distinct = loans.select(F.inline(F.array(*values))).where("t is not null or n is not null").distinct()
    counts = distinct.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values"))
    return (
        stats.join(counts, "column_name", "left")
        .orderBy("position")
        .select(
            "column_name",
            "rows",
            "nulls",
            "empty",
            F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
            "min_num",
            "max_num",
            "min_text",
            "max_text",
            "max_length",
        )
    )


def code_offenders(loans: DataFrame) -> DataFrame:
    """Every non-null value outside its column's code list, with its row count; uncapped."""
    entries = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(name).alias("value"),
            (F.col(name).isNotNull() & ~F.col(name).isin(*codes)).alias("bad"),
        )
        for name, codes in schemas.CODE_LISTS.items()
    ]
    melted = loans.select(F.inline(F.array(*entries))).where("bad")
    return melted.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count"))


def duplicate_loan_report(loans: DataFrame) -> DataFrame:
    """Every loan_id (null is one value) on two or more rows, with how its copies differ."""
    others = [c for c in schemas.LOAN_COLUMNS if c != "loan_id"]
    # Whole rows are shuffled for repeated ids only. Rows without an id stay out of the join, where they would share a task.
    repeated = loans.where("loan_id is not null").groupBy("loan_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    copies = loans.join(repeated, "loan_id", "left_semi").unionAll(loans.where("loan_id is null"))
    # Exact repeats collapse in the partial aggregate before the shuffle.
    per_row = copies.groupBy("loan_id", *others).agg(F.count(F.lit(1)).alias("_n"))
    per_id = per_row.groupBy("loan_id").agg(
        F.sum("_n").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("customer_id").alias("customers"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    return per_id.where(F.col("row_count") > 1).select(
        "loan_id",
        F.col("row_count").cast("bigint").alias("row_count"),
        F.col("distinct_rows").cast("bigint").alias("distinct_rows"),
        (F.col("row_count") - F.col("distinct_rows")).cast("bigint").alias("exact_repeats"),
        F.col("customers").cast("bigint").alias("customers"),
        "first_loaded_at",
        "last_loaded_at",
    )
