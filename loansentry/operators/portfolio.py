"""Business views of the loan book: exposure, risk tiers, concentration, vintages.

Every view reads the scanned loans as delivered: nothing is cleaned, so
negative amounts net off, out-of-range PDs move the means, repeated rows count
and a null or oddly cased code is its own group. `total_exposure` sums
`loan_amount` (not EAD) across currencies without conversion.

All views are one grouped aggregate over a low-cardinality key, so the
partial aggregate per partition leaves only a handful of rows per task to
shuffle, whatever the data size or key skew.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loansentry import schemas
from loansentry.functions import (
    iso_date,
    round_half_up,
    rounded_mean,
    rounded_ratio,
    rounded_sum,
)
from loansentry.functions.columns import PRODUCT_SCALE, as_decimal, exact_mean, exact_sum


def _active() -> Column:
    return F.col("status") == "ACTIVE"


def _defaulted() -> Column:
    return F.col("status") == "DEFAULTED"


def _expected_loss() -> Column:
    return F.col("pd_score") * F.col("lgd_score") * F.col("exposure_at_default")


def risk_tier_summary(loans: DataFrame) -> DataFrame:
    """Active loans per risk rating: count, exposure, mean PD, LGD and expected loss.

    Highest mean PD first, nulls last, then rating.
    """
    out = (
        loans.where(_active())
        .groupBy("risk_rating")
        .agg(
            F.count(F.lit(1)).alias("loan_count"),
            rounded_sum("loan_amount", 2).alias("total_exposure"),
            rounded_mean("pd_score", 4).alias("avg_pd"),
            rounded_mean("lgd_score", 4).alias("avg_lgd"),
            round_half_up(exact_mean(_expected_loss(), PRODUCT_SCALE), 2).alias("avg_expected_loss"),
        )
    )
    return out.orderBy(*risk_tier_order())


def risk_tier_order() -> list[Column]:
    """Highest mean PD first, nulls last, then rating."""
    return [F.desc_nulls_last("avg_pd"), F.asc_nulls_first("risk_rating")]


def sector_exposure(loans: DataFrame) -> DataFrame:
    """Active loans per sector and region with a concentration tier from the unrounded sum."""
    out = (
        loans.where(_active())
        .groupBy("sector", "region")
        .agg(
            F.count(F.lit(1)).alias("loan_count"),
            exact_sum("loan_amount").alias("_sum"),
            rounded_mean("pd_score", 4).alias("avg_pd"),
        )
    )
    tier = (
        F.when(F.col("_sum") > 5_000_000, F.lit("HIGH"))
        .when(F.col("_sum") > 1_000_000, F.lit("MEDIUM"))
        .otherwise(F.lit("LOW"))
    )
    return out.select(
        "sector",
        "region",
        "loan_count",
        round_half_up("_sum", 2).alias("total_exposure"),
        "avg_pd",
        tier.alias("concentration_tier"),
    )


def daily_portfolio(loans: DataFrame) -> DataFrame:
    """New loans, volume, mean PD and defaults per origination day, oldest first.

    Unreadable origination dates form one null day, which sorts first.
    """
    out = loans.groupBy(iso_date("origination_date").alias("snapshot_date")).agg(
        F.count(F.lit(1)).alias("new_loans"),
        rounded_sum("loan_amount", 2).alias("new_volume"),
        rounded_mean("pd_score", 4).alias("avg_pd"),
        F.count_if(_defaulted()).alias("defaults"),
    )
    return out.orderBy(*daily_order())


def daily_order() -> list[Column]:
    """Oldest origination day first, the null day before all others."""
    return [F.asc_nulls_first("snapshot_date")]


def recent_daily_portfolio(daily: DataFrame, days: int = 10) -> DataFrame:
    """The `days` latest days present in the daily portfolio, newest first (null day last)."""
    return daily.orderBy(F.desc_nulls_last("snapshot_date")).limit(days)


def customer_concentration(loans: DataFrame, top: int = 20) -> DataFrame:
    """The `top` borrowers by active exposure with their share of all active exposure."""
    per_customer = (
        loans.where(_active() & F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("loan_count"), exact_sum("loan_amount").alias("_exposure"))
    )
    # Total active exposure as a scalar subquery, evaluated once.
    total = per_customer.agg(F.sum("_exposure")).scalar()
    ranked = (
        per_customer.where(F.col("_exposure").isNotNull())
        .orderBy(F.desc("_exposure"), F.asc("customer_id"))
        .limit(top)
    )
    # At most `top` rows remain, so numbering them in one window is bounded.
    w = Window.orderBy(F.desc("_exposure"), F.asc("customer_id"))
    return ranked.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "customer_id",
        "loan_count",
        round_half_up("_exposure", 2).alias("exposure"),
        round_half_up(F.try_divide(F.col("_exposure"), F.nullif(total, F.lit(0))), 6).alias("share"),
    ).orderBy("rank")


def expected_loss_by_sector_rating(loans: DataFrame) -> DataFrame:
    """Total expected loss (PD x LGD x EAD) of active loans per sector and rating."""
    scored = (
        F.col("pd_score").isNotNull() & F.col("lgd_score").isNotNull() & F.col("exposure_at_default").isNotNull()
    )
    return (
        loans.where(_active())
        .groupBy("sector", "risk_rating")
        .agg(
            F.count(F.lit(1)).alias("loan_count"),
            F.count_if(scored).alias("scored_count"),
            round_half_up(F.sum(as_decimal(_expected_loss(), PRODUCT_SCALE)), 2).alias("expected_loss"),
        )
    )


def default_rate_vs_pd(loans: DataFrame) -> DataFrame:
    """Observed default share against mean assigned PD, per rating."""
    out = loans.groupBy("risk_rating").agg(
        F.count(F.lit(1)).alias("loan_count"),
        F.count_if(_defaulted()).alias("defaulted"),
        exact_mean("pd_score").alias("_avg_pd"),
    )
    exact_rate = F.col("defaulted").cast(T.DecimalType(20, 0)) / F.col("loan_count").cast(T.DecimalType(20, 0))
    return out.select(
        "risk_rating",
        "loan_count",
        "defaulted",
        rounded_ratio("defaulted", "loan_count", 6).alias("default_rate"),
        round_half_up("_avg_pd", 6).alias("avg_pd"),
        round_half_up(exact_rate - F.col("_avg_pd"), 6).alias("gap"),
    )


def maturity_profile(loans: DataFrame, as_of: dt.date | str = "2026-12-31") -> DataFrame:
    """Active exposure by remaining-term bucket and rating at `as_of`."""
    days = F.datediff(iso_date("maturity_date"), F.lit(str(as_of)).cast(T.DateType()))
    bucket = (
        F.when(days.isNull(), F.lit("unknown"))
        .when(days <= 0, F.lit("matured"))
        .when(days <= 365, F.lit("0-1y"))
        .when(days <= 1095, F.lit("1-3y"))
        .when(days <= 1825, F.lit("3-5y"))
        .otherwise(F.lit("5y+"))
    )
    return (
        loans.where(_active())
        .groupBy(bucket.alias("bucket"), "risk_rating")
        .agg(F.count(F.lit(1)).alias("loan_count"), rounded_sum("loan_amount", 2).alias("exposure"))
    )


def vintage_status_mix(loans: DataFrame) -> DataFrame:
    """Loan counts and volume by origination month and current status, with the status share."""
    per = loans.groupBy(F.trunc(iso_date("origination_date"), "month").alias("vintage"), "status").agg(
        F.count(F.lit(1)).alias("loan_count"), rounded_sum("loan_amount", 2).alias("volume")
    )
    # Per-vintage totals over the already aggregated rows: a handful of rows per vintage.
    w = Window.partitionBy("vintage")
    return per.select(
        "vintage",
        "status",
        "loan_count",
        "volume",
        rounded_ratio("loan_count", F.sum("loan_count").over(w), 6).alias("share"),
    )


def exposure_by_currency(loans: DataFrame) -> DataFrame:
    """Loan count and unconverted amount and EAD per stored currency code."""
    return loans.groupBy("currency").agg(
        F.count(F.lit(1)).alias("loan_count"),
        rounded_sum("loan_amount", 2).alias("total_amount"),
        rounded_sum("exposure_at_default", 2).alias("total_ead"),
        F.coalesce(F.col("currency").isin(*schemas.APPROVED_CURRENCIES), F.lit(False)).alias("approved"),
    )


PD_BANDS = ["missing", "out_of_range", "<0.1%", "0.1-1%", "1-5%", "5-20%", "20%+"]


def pd_band(pd: Column) -> Column:
    """The PD band of a score: missing, out_of_range, or one of five bands from <0.1% to 20%+."""
    return (
        F.when(pd.isNull(), F.lit("missing"))
        .when((pd < 0) | (pd > 1), F.lit("out_of_range"))
        .when(pd < 0.001, F.lit("<0.1%"))
        .when(pd < 0.01, F.lit("0.1-1%"))
        .when(pd < 0.05, F.lit("1-5%"))
        .when(pd < 0.2, F.lit("5-20%"))
        .otherwise(F.lit("20%+"))
    )


def pd_band_distribution(loans: DataFrame) -> DataFrame:
    """Loans, amount and mean PD per (rating, PD band), all statuses: scores that disagree with their grade."""
    return loans.groupBy("risk_rating", pd_band(F.col("pd_score")).alias("pd_band")).agg(
        F.count(F.lit(1)).alias("loan_count"),
        rounded_sum("loan_amount", 2).alias("total_exposure"),
        rounded_mean("pd_score", 4).alias("avg_pd"),
    )


def customer_rating_dispersion(loans: DataFrame) -> DataFrame:
    """Borrowers whose loans carry more than one known risk rating, best and worst grade.

    A borrower is usually graded once; loans of one customer_id with different
    ratings point at stale or mis-keyed grades. Only non-null customer ids and
    ratings from the known scale count; ranks follow the scale, best first.
    """
    scale = F.array(*[F.lit(r) for r in schemas.RISK_RATINGS])
    rank = F.array_position(scale, F.col("risk_rating")).cast("int")
    known = F.col("customer_id").isNotNull() & F.col("risk_rating").isin(*schemas.RISK_RATINGS)
    per = loans.where(known).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("loan_count"),
        F.count_distinct("risk_rating").alias("ratings"),
        F.min(rank).alias("_best"),
        F.max(rank).alias("_worst"),
    )
    return per.where(F.col("ratings") > 1).select(
        "customer_id",
        "loan_count",
        "ratings",
        F.element_at(scale, F.col("_best")).alias("best_rating"),
        F.element_at(scale, F.col("_worst")).alias("worst_rating"),
        (F.col("_worst") - F.col("_best")).alias("notches"),
    )
