"""The loan book that risk reports may rely on: standardised, current, free of failing loans, in one currency."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loansentry import schemas
from loansentry.operators.changefeed import merge_loan_updates
from loansentry.operators.currency import in_reporting_currency
from loansentry.operators.quarantine import with_reasons
from loansentry.operators.rules import DEFAULT_SUITE
from loansentry.operators.standardise import standardise_loans

NO_RATE = "NO_RATE:currency"
SHARED_ID = "SHARED_ID:customer_id"


def judged_loans(loans: DataFrame, updates: DataFrame, rates: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Every merged loan once, with amounts in the reporting currency and `reasons`, the sorted labels of what speaks against it.

    Besides the row rules of the suite, a loan is rejected if its currency has no rate, or if rows of its loan_id name
    more than one customer, since the id then stands for several loans.
    """
    standard = standardise_loans(loans).select(*schemas.LOAN_COLUMNS)
    # Told by the aggregate that finds the current versions, so that loans are shuffled once
    merged = merge_loan_updates(standard, updates, _shared=F.min("customer_id") < F.max("customer_id"))
    row_rules = [rule for rule in DEFAULT_SUITE if rule.is_row_rule]
    judged = in_reporting_currency(with_reasons(merged, row_rules, ["_shared"]), rates, as_of)
    more = F.array_compact(F.array(F.when(F.col("rate").isNull(), F.lit(NO_RATE)), F.when(F.col("_shared"), F.lit(SHARED_ID))))
    return judged.select(
        *schemas.LOAN_COLUMNS, "amount_reporting", "ead_reporting", F.array_sort(F.concat("reasons", more)).alias("reasons")
    )
