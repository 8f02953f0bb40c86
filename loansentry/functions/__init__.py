"""Reusable column expressions."""

from loansentry.functions.columns import (
    as_decimal,
    exact_mean,
    exact_sum,
    grade,
    grade_rank,
    is_blank,
    iso_date,
    iso_timestamp,
    nan_to_null,
    quoted_list,
    ratio,
    round_half_up,
    rounded_mean,
    rounded_ratio,
    rounded_sum,
)

__all__ = [
    "as_decimal",
    "exact_mean",
    "exact_sum",
    "grade",
    "grade_rank",
    "is_blank",
    "iso_date",
    "iso_timestamp",
    "nan_to_null",
    "quoted_list",
    "ratio",
    "round_half_up",
    "rounded_mean",
    "rounded_ratio",
    "rounded_sum",
]
