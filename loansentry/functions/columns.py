"""Column expressions shared by checks, views and reports.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Sums and means go through decimals: a decimal sum is exact,
so the rounded result does not depend on row order or partitioning, which a
double sum cannot promise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
ISO_TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

# Decimal scales used for exact aggregation: money is stored to 2 dp and scores
# to 6 dp, but injected values can carry more digits, so both keep headroom.
MONEY_SCALE = 6
SCORE_SCALE = 18
PRODUCT_SCALE = 12


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null; any other value, null included, is kept."""
    c = col_of(c)
    return F.nanvl(c, F.lit(None).cast(T.DoubleType()))


def quoted_name(name: str) -> str:
    """A column name quoted for a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def sql_string(value: str) -> str:
    """A text value as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def iso_date_sql(name: str) -> str:
    """SQL for `iso_date` of the named column."""
    head = f"substring({quoted_name(name)}, 1, 10)"
    return f"(CASE WHEN {head} RLIKE '{ISO_DATE_PATTERN}' THEN try_cast({head} AS DATE) END)"


def iso_date(name: str) -> Column:
    """A date when the first 10 characters form a valid yyyy-MM-dd date, else null.

    Anything after the 10th character is ignored. Impossible dates such as
    2025-02-30 and other layouts (2025/01/02, 02-01-2025, 'unknown') are null.
    """
    return F.expr(iso_date_sql(name))


def iso_timestamp(c: str | Column) -> Column:
    """A timestamp without zone when the text is exactly yyyy-MM-dd HH:mm:ss, else null.

    Parsed straight into a zone-less timestamp, so no session time zone (or its
    daylight-saving gaps) can shift the wall-clock value.
    """
    c = col_of(c)
    return F.when(c.rlike(ISO_TIMESTAMP_PATTERN), c.try_cast(T.TimestampNTZType()))


_DAY_MICROS = 86_400_000_000


def ntz_to_epoch_micros(c: str | Column) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a zone-less timestamp, by calendar arithmetic.

    No session time zone is consulted, so wall-clock times inside a
    daylight-saving gap keep their value.
    """
    c = col_of(c)
    days = F.datediff(F.to_date(c), F.lit("1970-01-01").cast(T.DateType())).cast("long")
    seconds = F.extract(F.lit("SECOND"), c)  # seconds with their fraction
    time_micros = (F.hour(c) * 3600 + F.minute(c) * 60).cast("long") * 1_000_000 + (seconds * 1_000_000).cast("long")
    return days * _DAY_MICROS + time_micros


def epoch_micros_to_ntz(micros: str | Column) -> Column:
    """The zone-less timestamp that lies `micros` microseconds after 1970-01-01 00:00:00."""
    micros = col_of(micros)
    days = F.floor(micros / _DAY_MICROS).cast("int")
    rest = micros - days.cast("long") * _DAY_MICROS
    day = F.date_add(F.lit("1970-01-01").cast(T.DateType()), days)
    return F.make_timestamp_ntz(
        F.year(day),
        F.month(day),
        F.dayofmonth(day),
        (rest / 3_600_000_000).cast("int"),
        ((rest % 3_600_000_000) / 60_000_000).cast("int"),
        ((rest % 60_000_000) / F.lit(1_000_000)).cast("decimal(16,6)"),
    )


def as_decimal(c: str | Column, scale: int) -> Column:
    """The value as a decimal; NaN, infinities and out-of-range values become null."""
    return col_of(c).try_cast(T.DecimalType(38, scale))


def round_half_up(c: str | Column, scale: int) -> Column:
    """Round half away from zero at `scale` decimals and return a double."""
    return F.round(col_of(c), scale).cast(T.DoubleType())


def exact_sum(c: str | Column, scale: int = MONEY_SCALE) -> Column:
    """Exact decimal sum of a double column; null when every value is null."""
    return F.sum(as_decimal(c, scale))


def rounded_sum(c: str | Column, digits: int = 2, scale: int = MONEY_SCALE) -> Column:
    return round_half_up(exact_sum(c, scale), digits)


def exact_mean(c: str | Column, scale: int = SCORE_SCALE) -> Column:
    """Exact decimal mean of the values that a decimal can hold; null when there are none."""
    return F.try_divide(F.sum(as_decimal(c, scale)), F.count(as_decimal(c, scale)))


def rounded_mean(c: str | Column, digits: int, scale: int = SCORE_SCALE) -> Column:
    return round_half_up(exact_mean(c, scale), digits)


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as a double, 0 when the denominator is 0 or null."""
    return F.coalesce(
        F.try_divide(col_of(numerator).cast(T.DoubleType()), col_of(denominator)), F.lit(0.0)
    )


def rounded_ratio(numerator: str | Column, denominator: str | Column, digits: int = 6) -> Column:
    """Exact numerator / denominator rounded half-up, 0 when the denominator is 0.

    Integer counts are divided as decimal(20, 0), which leaves 18 exact decimals.
    """
    exact = F.try_divide(
        col_of(numerator).cast(T.DecimalType(20, 0)), col_of(denominator).cast(T.DecimalType(20, 0))
    )
    return F.coalesce(round_half_up(exact, digits), F.lit(0.0))


def grade(rate: str | Column, warn_rate: float | Column = 0.01, fail_rate: float | Column = 0.05) -> Column:
    """PASS below the warn rate, WARN below the fail rate, FAIL otherwise.

    Graded on the unrounded rate, so exactly the warn rate is WARN and exactly
    the fail rate is FAIL.
    """
    rate = col_of(rate)
    return (
        F.when(rate < warn_rate, F.lit("PASS"))
        .when(rate < fail_rate, F.lit("WARN"))
        .otherwise(F.lit("FAIL"))
    )


def grade_rank(status: str | Column) -> Column:
    """PASS 1, WARN 2, FAIL 3, null for any other value."""
    status = col_of(status)
    return (
        F.when(status == "PASS", F.lit(1))
        .when(status == "WARN", F.lit(2))
        .when(status == "FAIL", F.lit(3))
    )


def quoted_list(values: str | Column, cap: int = 20) -> Column:
    """Render a sorted array of codes as "'A', 'B'" with at most `cap` entries, then ', ...'."""
    values = col_of(values)
    shown = F.transform(F.slice(values, 1, cap), lambda v: F.concat(F.lit("'"), v, F.lit("'")))
    more = F.when(F.size(values) > cap, F.lit(", ...")).otherwise(F.lit(""))
    return F.concat(F.array_join(shown, ", "), more)


def is_blank(c: str | Column) -> Column:
    """True for empty text or text of spaces only."""
    return F.rtrim(col_of(c)) == ""
