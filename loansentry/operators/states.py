"""What state every loan was in at any moment of the change feed.

Events are replayed in order within each loan. A DELETE starts a new life of the loan: values set before it no longer
count. Only the joint result of all events at one time is a state, and neighbouring equal states are one period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loansentry.functions import round_half_up
from loansentry.functions.columns import PRODUCT_SCALE, exact_sum
from loansentry.operators.changefeed import VALUE_COLUMNS, dedupe_updates, latest_loan_version


def loan_states(loans: DataFrame, updates: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """Every change of a loan's state: loan_id, the four value columns, `exists`, valid_from and valid_to.

    valid_from is null for the state that a loan has from the outset. carried: further loan columns to hand on; they are
    lost with the first DELETE, as no event sets them.
    """
    start = latest_loan_version(loans).select(
        "loan_id",
        F.lit(None).cast("timestamp_ntz").alias("event_time"),
        F.lit(None).cast("timestamp_ntz").alias("ingested_at"),
        F.lit(None).cast("long").alias("update_id"),
        F.lit("START").alias("op"),
        *VALUE_COLUMNS,
        *carried,
    )
    events = dedupe_updates(updates.where("loan_id is not null")).select(*[c for c in start.columns if c not in carried])
    replay = start.unionByName(events, allowMissingColumns=True)
    order = ["event_time", "ingested_at", "update_id"]
    loan = Window.partitionBy("loan_id").orderBy(*order)
    replay = replay.withColumn("_life", F.count_if(F.col("op") == "DELETE").over(loan.rowsBetween(Window.unboundedPreceding, 0)))
    so_far = Window.partitionBy("loan_id", "_life").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    replay = replay.select(
        "loan_id",
        "event_time",
        (F.col("op") != "DELETE").alias("exists"),
        *[F.last(F.when(F.col("op") != "DELETE", F.col(c)), ignorenulls=True).over(so_far).alias(c) for c in [*VALUE_COLUMNS, *carried]],
        F.lead("event_time").over(loan).eqNullSafe(F.col("event_time")).alias("_goes_on"),
        F.lead("loan_id").over(loan).isNotNull().alias("_has_next"),
    )
    # The start has no time, nor has what lies beyond the last event
    settled = replay.where(~(F.col("_goes_on") & F.col("_has_next")))
    by_time = Window.partitionBy("loan_id").orderBy("event_time")
    state = F.struct("exists", *[F.when(F.col("exists"), F.col(c)).alias(c) for c in [*VALUE_COLUMNS, *carried]])
    # Null at first, which counts as not existing
    changed = settled.withColumn("_state", state).withColumn("_before", F.lag("_state").over(by_time))
    changed = changed.where((F.col("exists") | F.col("_before.exists")) & ~F.col("_state").eqNullSafe(F.col("_before")))
    return changed.select(
        "loan_id", *VALUE_COLUMNS, *carried, "exists", F.col("event_time").alias("valid_from"), F.lead("event_time").over(by_time).alias("valid_to")
    )


def loan_state_history(loans: DataFrame, updates: DataFrame) -> DataFrame:
    """One row per longest period in which a loan exists with the same status, rating, PD and exposure."""
    by_time = Window.partitionBy("loan_id").orderBy("valid_from")
    return loan_states(loans, updates).where("exists").select(
        "loan_id", F.row_number().over(by_time).cast("int").alias("version"), *VALUE_COLUMNS, "valid_from", "valid_to"
    )


def day_end_exposure(loans: DataFrame, updates: DataFrame, rates: DataFrame) -> DataFrame:
    """Active exposure per rating at the end of every day of the feed, in the reporting currency.

    A state adds its exposure on the day it begins and takes it back on the day it ends; running sums over days then
    give every day's book, so loans aren't repeated for each day. Amounts stay in their own currency until the
    day's rate is known. rate_effect is what the change of rates since the day before did to the same loans.
    """
    day = lambda c: F.to_date(c)
    span = updates.agg(F.min(day("event_time")).alias("first"), F.max(day("event_time")).alias("last"))
    days = F.explode(F.sequence(span.select("first").scalar(), span.select("last").scalar())).alias("day")
    states = loan_states(loans, updates, ("currency",)).where("exists and status = 'ACTIVE'")
    amount = F.when(~F.isnan("exposure_at_default"), F.col("exposure_at_default"))
    moves = F.array(
        F.struct(F.coalesce(day("valid_from"), F.lit("0001-01-01").cast("date")).alias("day"), F.lit(1).alias("sign")),
        F.struct(day("valid_to").alias("day"), F.lit(-1).alias("sign")),
    )
    keys = ["risk_rating", "currency"]
    moved = states.select(*keys, amount.alias("ead"), F.inline(moves)).where("day is not null").groupBy(*keys, "day").agg(
        F.sum("sign").alias("loans"), F.sum(F.when(F.col("ead").isNotNull(), F.col("sign"))).alias("with_ead"), exact_sum(F.col("ead") * F.col("sign"), 6).alias("ead")
    )
    # Few rows from here on: one per rating, currency and day
    opening = moved.withColumn("day", F.greatest("day", span.select("first").scalar())).groupBy(*keys, "day").agg(*[F.sum(c).alias(c) for c in ("loans", "with_ead", "ead")])
    grid = opening.select(*keys).distinct().select(*keys, days)
    same = [opening[c].eqNullSafe(grid[c]) for c in [*keys, "day"]]
    daily = grid.join(opening, same, "left").select(*[grid[c] for c in [*keys, "day"]], "loans", "with_ead", "ead")
    so_far = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    daily = daily.select(*keys, "day", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in ("loans", "with_ead", "ead")]).where("loans > 0")
    # The latest quote up to each day and up to the day before
    quoted = span.select(days).select("day", F.explode(F.array("day", F.date_sub("day", 1))).alias("as_of"))
    quotes = quoted.join(rates, F.col("rate_date") <= F.col("as_of")).groupBy("day", "as_of", "currency").agg(F.max_by("rate_to_reporting", "rate_date").alias("rate"))
    per_day = quotes.groupBy("day", "currency").agg(
        F.max(F.when(F.col("as_of") == F.col("day"), F.col("rate"))).alias("rate"), F.max(F.when(F.col("as_of") < F.col("day"), F.col("rate"))).alias("rate_before")
    )
    exact = lambda c: F.col(c).try_cast("decimal(16,8)")
    converted = daily.join(per_day, ["day", "currency"], "left")
    ead = F.when(F.col("with_ead") > 0, F.col("ead").try_cast("decimal(22,6)"))
    return converted.groupBy("day", "risk_rating").agg(
        F.sum("loans").alias("loans"),
        F.coalesce(F.sum(F.when(F.col("rate").isNull(), F.col("loans"))), F.lit(0)).cast("long").alias("unconverted"),
        round_half_up(F.sum((ead * exact("rate")).cast(f"decimal(38,{PRODUCT_SCALE})")), 2).alias("exposure"),
        round_half_up(F.sum((ead * (exact("rate") - exact("rate_before"))).cast(f"decimal(38,{PRODUCT_SCALE})")), 2).alias("rate_effect"),
    )
