"""Mend codes and dates that are merely written differently.

Only the writing changes: a code is taken for an allowed one if it differs in case or outer spaces alone, and a date if
its digits stand in another known order. Nothing is guessed, so a second run finds nothing to mend.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loansentry import schemas
from loansentry.functions import iso_date
from loansentry.functions.columns import quoted_name

DATE_COLUMNS = ["origination_date", "maturity_date"]


def upper_ascii(c: Column) -> Column:
    """The text with a-z in upper case and all other letters as they are."""
    return F.translate(c, string.ascii_lowercase, string.ascii_uppercase)


def standard_code(name: str) -> Column:
    """The allowed code that the value equals but for case and outer spaces, else the value."""
    code = upper_ascii(F.trim(F.col(name)))
    return F.when(code.isin(*schemas.CODE_LISTS[name]), code).otherwise(F.col(name))


def standard_date(name: str) -> Column:
    """yyyy-MM-dd for a valid date written yyyy-MM-dd, yyyy/MM/dd or dd-MM-yyyy in the first ten characters, else the value."""
    head = f"substring({quoted_name(name)}, 1, 10)"
    slashed = f"CASE WHEN {head} RLIKE '^[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}$' THEN replace({head}, '/', '-') END"
    turned = f"CASE WHEN {head} RLIKE '^[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}$' THEN concat(substring({head}, 7, 4), substring({head}, 3, 4), substring({head}, 1, 2)) END"
    other = F.expr(f"coalesce({slashed}, {turned})")
    return (
        F.when(iso_date(name).isNotNull(), F.expr(head))
        .when(other.try_cast("date").isNotNull(), other)
        .otherwise(F.col(name))
    )


def standardise_loans(loans: DataFrame) -> DataFrame:
    """Every row in standard writing, with `repairs`, the sorted names of the columns that changed."""
    mended = {name: standard_code(name) for name in schemas.CODE_LISTS}
    mended |= {name: standard_date(name) for name in DATE_COLUMNS} | {"customer_id": F.trim("customer_id")}
    new = {name: f"_{name}" for name in mended}
    both = loans.select(*schemas.LOAN_COLUMNS, *[value.alias(new[name]) for name, value in mended.items()])
    changed = [F.when(~F.col(name).eqNullSafe(F.col(new[name])), F.lit(name)) for name in sorted(mended)]
    return both.select(
        *[F.col(new.get(name, name)).alias(name) for name in schemas.LOAN_COLUMNS],
        F.array_compact(F.array(*changed)).alias("repairs"),
    )
