"""Amounts in the reporting currency, at the rates of a day.

Rates are quoted on working days only, and some quotes are missing, so a day takes the latest quote up to it.
Currencies match exactly: a code that is merely written differently has no rate until it has been standardised.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loansentry.functions import nan_to_null, round_half_up
from loansentry.functions.columns import PRODUCT_SCALE, exact_sum


def rates_as_of(rates: DataFrame, as_of: dt.date | str) -> DataFrame:
    """(currency, rate): the latest quote of each currency up to `as_of`; repeated quotes count once."""
    known = rates.where(F.col("rate_date") <= F.lit(str(as_of)).cast("date"))
    return known.groupBy("currency").agg(F.max_by("rate_to_reporting", "rate_date").alias("rate"))


def in_reporting_currency(loans: DataFrame, rates: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Every loan row with `rate`, `amount_reporting` and `ead_reporting`, which are null without a rate."""
    # Few currencies have most loans, so a large side must not be shuffled by currency: the
    # rates are one row a currency, and Spark broadcasts them by their measured size.
    return loans.join(rates_as_of(rates, as_of), "currency", "left").select(
        *loans.columns,
        "rate",
        (F.col("loan_amount") * F.col("rate")).alias("amount_reporting"),
        (F.col("exposure_at_default") * F.col("rate")).alias("ead_reporting"),
    )


def concentration_tier(exposure: Column) -> Column:
    """HIGH above 5 million, MEDIUM above 1 million, else LOW, also for null."""
    return F.when(exposure > 5_000_000, F.lit("HIGH")).when(exposure > 1_000_000, F.lit("MEDIUM")).otherwise(F.lit("LOW"))


def converted_exposure(converted: DataFrame) -> DataFrame:
    """Active exposure per sector and region, of loans with converted amounts, and how many lack a rate."""
    sums = (
        converted.where(F.col("status") == "ACTIVE")
        .groupBy("sector", "region")
        .agg(
            F.count(F.lit(1)).alias("loan_count"),
            F.count_if(F.col("rate").isNull()).alias("unconverted"),
            exact_sum(nan_to_null("amount_reporting"), PRODUCT_SCALE).alias("_amount"),
            exact_sum(nan_to_null("ead_reporting"), PRODUCT_SCALE).alias("_ead"),
        )
    )
    return sums.select(
        "sector",
        "region",
        "loan_count",
        "unconverted",
        round_half_up("_amount", 2).alias("total_exposure"),
        round_half_up("_ead", 2).alias("total_ead"),
        concentration_tier(F.col("_amount")).alias("concentration_tier"),
    )
