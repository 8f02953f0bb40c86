"""Cheap estimates over the whole loan book, for early warnings and dashboards.

Distinct counts use mergeable HLL sketches (`hll_sketch_agg`): each partition
builds a fixed-size sketch, sketches merge in the shuffle, and memory per group
does not grow with the data. Below a few thousand values the sketch keeps exact
coupons, so small groups come out exact. Quantiles use `percentile_approx`,
whose rank error is 1/accuracy of the group size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# log2 of the sketch size: 2^14 buckets give ~0.8% relative error per group;
# 2^16 give ~0.4% for the single book-wide estimate.
GROUP_SKETCH_LG_K = 14
BOOK_SKETCH_LG_K = 16
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers(loans: DataFrame, lg_k: int = GROUP_SKETCH_LG_K) -> DataFrame:
    """Per (sector, region): exact row count and estimated distinct non-null customers."""
    return loans.groupBy("sector", "region").agg(
        F.count(F.lit(1)).alias("loans"),
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)).alias("customers"),
    )


def approx_pd_quantiles(loans: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per rating: count of scored loans and approximate 50th, 90th and 99th PD percentiles.

    Expects scanned loans (NaN already null); values are taken as stored.
    """
    q = F.percentile_approx("pd_score", [0.5, 0.9, 0.99], accuracy)
    out = loans.groupBy("risk_rating").agg(F.count("pd_score").alias("scored"), q.alias("_q"))
    return out.select(
        "risk_rating",
        "scored",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def approx_duplicate_ids(loans: DataFrame, lg_k: int = BOOK_SKETCH_LG_K) -> DataFrame:
    """Rows, estimated distinct loan_ids (null counted as one value) and the implied repeats.

    An early warning only: its error can exceed the 1% grading step, so the
    exact duplicate check is the one that grades.
    """
    out = loans.agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("loan_id", lg_k)).alias("_ids"),
        F.max(F.col("loan_id").isNull().cast("int")).alias("_has_null"),
    )
    distinct_ids = F.col("_ids") + F.coalesce(F.col("_has_null"), F.lit(0))
    return out.select(
        "rows",
        distinct_ids.cast("bigint").alias("distinct_ids"),
        F.greatest(F.col("rows") - distinct_ids, F.lit(0)).cast("bigint").alias("duplicate_rows"),
    )


def approx_heavy_customers(loans: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Borrowers holding at least `min_share` of all loan rows, with their row counts.

    The per-customer counts come from a partially aggregated shuffle (one row
    per customer per partition), so they are exact at the cost of a count; the
    total is a scalar subquery over the same scan.
    """
    total = loans.agg(F.count(F.lit(1))).scalar()
    counts = loans.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("est_rows")
    )
    return counts.where(F.col("est_rows") >= F.lit(min_share) * total).select(
        "customer_id", "est_rows", (F.col("est_rows") / total).alias("est_share")
    )
