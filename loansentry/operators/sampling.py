"""Repeatable, exact-size samples.

A row's priority is a 64-bit hash of the seed and its key (or its whole
content), so the chosen rows depend only on the seed and the data, never on
file layout or partitioning. Per-group samples take the k smallest priorities
with `row_number() <= k`; Spark runs that limit per partition before the
shuffle, so a group holding a third of all rows ships at most k rows per
partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loansentry import schemas


def priority(seed: int, *cols: str | Column) -> Column:
    return F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])


def smallest_per_group(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The k first rows of each group in `order_cols` order, numbered 1..k in `rank_col`."""
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def review_sample_by_rating(loans: DataFrame, k: int = 50, seed: int = 42) -> DataFrame:
    """Exactly min(k, group size) rows per risk rating (null its own group), ranked 1..n."""
    cols = schemas.LOAN_COLUMNS
    prio = priority(seed, *cols)
    ranked = smallest_per_group(loans.select(*cols), ["risk_rating"], [prio, *cols], k, "sample_rank")
    others = [c for c in cols if c != "risk_rating"]
    return ranked.select("risk_rating", F.col("sample_rank").cast("int").alias("sample_rank"), *others)
