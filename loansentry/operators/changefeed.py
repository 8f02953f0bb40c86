"""Loan versions and the loan change feed: current rows, merges, deletes, orphans.

The feed is delivered at least once: a redelivered event repeats the whole row,
update_id included. Per-loan state is built from order-insensitive aggregates
(`max` over an event-order struct, `max_by` of a value by that order), which
give the same answer whether a copy is seen once or twice and whatever order
events arrive in. So merging needs no separate deduplication shuffle, every
per-loan step has a partial aggregate per partition (a loan touched by many
events costs one row per partition to shuffle), and all per-loan frames are
hash-partitioned by loan_id, so their joins reuse that partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loansentry import schemas
from loansentry.functions import nan_to_null, round_half_up
from loansentry.functions.columns import exact_sum, ntz_to_epoch_micros

VALUE_COLUMNS = ["status", "risk_rating", "pd_score", "exposure_at_default"]


def _upsert() -> Column:
    return F.col("op") == "UPSERT"


def _delete() -> Column:
    return F.col("op") == "DELETE"


def _event_order() -> Column:
    """Events of one loan apply by event time, then arrival time, then update id."""
    return F.struct("event_time", "ingested_at", "update_id")


def latest_loan_version(loans: DataFrame, **summaries: Column) -> DataFrame:
    """One row per non-null loan_id: the most recently loaded version.

    Greatest loaded_at wins (text order is time order, null lowest); ties go to
    the greatest row comparing the other columns in table order (nulls lowest,
    NaN above all numbers). Identical repeats collapse to one row.
    summaries: further columns, aggregates over all rows of a loan_id.
    """
    others = [c for c in schemas.LOAN_COLUMNS if c not in ("loan_id", "loaded_at")]
    best = (
        loans.where(F.col("loan_id").isNotNull())
        .groupBy("loan_id")
        .agg(F.max(F.struct("loaded_at", *others)).alias("_best"), *[value.alias(name) for name, value in summaries.items()])
    )
    return best.select(
        *[F.col("loan_id") if c == "loan_id" else F.col(f"_best.{c}").alias(c) for c in schemas.LOAN_COLUMNS], *summaries
    )


def dedupe_updates(updates: DataFrame) -> DataFrame:
    """One row per update_id: redelivered copies dropped."""
    return updates.dropDuplicates(["update_id"])


def latest_update_per_loan(updates: DataFrame) -> DataFrame:
    """Per loan, the last event by event time (then arrival, then update id) and its event count."""
    fields = ["event_time", "ingested_at", "update_id", "op", "status", "risk_rating", "pd_score", "exposure_at_default"]
    best = (
        updates.where(F.col("loan_id").isNotNull())
        .groupBy("loan_id")
        .agg(F.max(F.struct(*fields)).alias("_last"), F.count_distinct("update_id").alias("events"))
    )
    return best.select(
        "loan_id",
        *[F.col(f"_last.{c}").alias(c) for c in schemas.UPDATE_COLUMNS if c != "loan_id"],
        "events",
    )


def loan_event_state(updates: DataFrame, keys: tuple[str, ...] = ("loan_id",)) -> DataFrame:
    """Per loan (or finer `keys`): last event, last DELETE, and per value column the latest UPSERT that set it."""
    order = _event_order()
    aggs = [F.max(order).alias("_last"), F.max(F.when(_delete(), order)).alias("_last_delete")]
    for c in VALUE_COLUMNS:
        setter = F.when(_upsert() & F.col(c).isNotNull(), order)
        aggs.append(F.max(setter).alias(f"_{c}_at"))
        aggs.append(F.max_by(F.col(c), setter).alias(f"_{c}_value"))
    return updates.where(F.col("loan_id").isNotNull()).groupBy(*keys).agg(*aggs)


def merge_loan_updates(loans: DataFrame, updates: DataFrame, **summaries: Column) -> DataFrame:
    """Apply the change feed to the current loan versions: upserts and deletes.

    An UPSERT sets its non-null value columns; a DELETE removes the loan, and a
    later UPSERT recreates it with nulls in the columns no later event set. A
    loan unknown to the snapshot is inserted the same way. Adds last_event_time, and `summaries` of the snapshot's rows as `latest_loan_version` does.
    """
    return merge_with_state(loans, loan_event_state(updates), **summaries)


def merge_with_state(loans: DataFrame, state: DataFrame, **summaries: Column) -> DataFrame:
    """Overlay per-loan event state (as built by `loan_event_state`) on the current loan versions."""
    return _overlaid(loans, state, **summaries).where("_present").select(*schemas.LOAN_COLUMNS, "last_event_time", *summaries)


def _overlaid(loans: DataFrame, state: DataFrame, carried: tuple[str, ...] = (), **summaries: Column) -> DataFrame:
    """Every loan of the snapshot or the feed after the feed, beside what it was before.

    `_present` tells whether the feed leaves the loan in the book, `_in_base` whether the snapshot has
    it; `_before_<column>` holds the snapshot's value. So a report on what moved needs no second join.
    carried: further columns of `state` to keep.
    """
    base = latest_loan_version(loans, **summaries).withColumn("_in_base", F.lit(True))
    joined = base.join(state, "loan_id", "full_outer")
    deleted_ever = F.col("_last_delete").isNotNull()
    columns = []
    for c in schemas.LOAN_COLUMNS:
        if c == "loan_id":
            columns.append(F.col("loan_id"))
            continue
        kept = F.when(~deleted_ever, F.col(c))
        if c in VALUE_COLUMNS:
            set_later = F.col(f"_{c}_at").isNotNull() & (
                F.col("_last_delete").isNull() | (F.col(f"_{c}_at") > F.col("_last_delete"))
            )
            columns.append(F.when(set_later, F.col(f"_{c}_value")).otherwise(kept).alias(c))
        else:
            columns.append(kept.alias(c))
    present = (F.col("_in_base").isNotNull() | F.col("_last").isNotNull()) & ~(
        F.coalesce(F.col("_last") == F.col("_last_delete"), F.lit(False))
    )
    return joined.select(
        *columns,
        F.col("_last.event_time").alias("last_event_time"),
        present.alias("_present"),
        F.col("_in_base").isNotNull().alias("_in_base"),
        *[F.col(c).alias(f"_before_{c}") for c in VALUE_COLUMNS],
        *carried,
        *summaries,
    )


def loan_versions_by_day(loans: DataFrame, updates: DataFrame) -> DataFrame:
    """What each loan is from each `feed_day` on that brings events for it, until `until`, its next such day.

    A day's version has all events that arrived up to it applied, in the order in which they happened. A loan that a
    day leaves deleted has no version. The snapshot's version of every loan has a null feed_day.
    """
    per_day = loan_event_state(updates, ("loan_id", "feed_day"))
    so_far = Window.partitionBy("loan_id").orderBy("feed_day").rowsBetween(Window.unboundedPreceding, 0)
    state = [F.max(c).over(so_far).alias(c) for c in ("_last", "_last_delete")]
    for c in VALUE_COLUMNS:
        newest = F.max(F.when(F.col(f"_{c}_at").isNotNull(), F.struct(F.col(f"_{c}_at").alias("at"), F.col(f"_{c}_value").alias("v")))).over(so_far)
        state += [newest["at"].alias(f"_{c}_at"), newest["v"].alias(f"_{c}_value")]
    following = F.lead("feed_day").over(Window.partitionBy("loan_id").orderBy("feed_day")).alias("until")
    changed = _overlaid(loans, per_day.select("loan_id", "feed_day", following, *state), ("feed_day", "until"))
    changed = changed.where("_present and feed_day is not null").select(*schemas.LOAN_COLUMNS, "feed_day", "until")
    first = per_day.groupBy("loan_id").agg(F.min("feed_day").alias("until"))
    start = latest_loan_version(loans).join(first, "loan_id", "left").withColumn("feed_day", F.lit(None).cast("date"))
    return changed.unionByName(start)


def deleted_loans(loans: DataFrame, updates: DataFrame) -> DataFrame:
    """Loans of the snapshot whose last event is a DELETE, with their state just before it."""
    base = latest_loan_version(loans).select("loan_id", "status", "exposure_at_default")
    state = loan_event_state(updates).select("loan_id", "_last", "_last_delete")
    removed = state.where(F.col("_last") == F.col("_last_delete")).join(base.select("loan_id"), "loan_id", "left_semi")
    order = _event_order()
    events = updates.where(F.col("loan_id").isNotNull()).join(removed.select("loan_id", "_last_delete"), "loan_id")
    before = order < F.col("_last_delete")
    aggs = [F.max(F.when(_delete() & before, order)).alias("_prev_delete"), F.max("_last_delete").alias("_last_delete")]
    for c in ("status", "exposure_at_default"):
        aggs.append(F.max_by(F.struct(order.alias("at"), F.col(c).alias("v")), F.when(_upsert() & before & F.col(c).isNotNull(), order)).alias(f"_{c}"))
    prior = events.groupBy("loan_id").agg(*aggs)
    joined = prior.join(base, "loan_id", "left")
    out = []
    for c, name in (("status", "last_status"), ("exposure_at_default", "last_exposure")):
        set_since = F.col(f"_{c}").isNotNull() & (
            F.col("_prev_delete").isNull() | (F.col(f"_{c}.at") > F.col("_prev_delete"))
        )
        fallback = F.when(F.col("_prev_delete").isNull(), F.col(c))
        out.append(F.when(set_since, F.col(f"_{c}.v")).otherwise(fallback).alias(name))
    return joined.select("loan_id", F.col("_last_delete.event_time").alias("deleted_at"), *out)


def orphan_updates(loans: DataFrame, updates: DataFrame) -> DataFrame:
    """Events (once each) whose loan_id is null or names no loan of the snapshot."""
    known = loans.where(F.col("loan_id").isNotNull()).select("loan_id").distinct()
    orphans = updates.join(known, "loan_id", "left_anti")
    return dedupe_updates(orphans).select("update_id", "loan_id", "op", "event_time")


def update_latency_by_day(updates: DataFrame, late_after_s: int = 3600) -> DataFrame:
    """Per event day: distinct events, late ones, max and mean lag, and redelivered copies."""
    per_event = updates.groupBy("update_id").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.first("event_time").alias("event_time"),
        F.first("ingested_at").alias("ingested_at"),
    )
    # Zone-less times compared by calendar arithmetic: no session zone can add or drop an hour.
    lag_us = ntz_to_epoch_micros("ingested_at") - ntz_to_epoch_micros("event_time")
    per_day = per_event.groupBy(F.to_date("event_time").alias("event_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(lag_us > late_after_s * 1_000_000).alias("late_events"),
        F.max(lag_us).alias("_max_us"),
        F.try_divide(F.sum(lag_us).cast("decimal(38,0)"), F.count(lag_us)).alias("_mean_us"),
        F.sum("_copies").alias("_rows"),
    )
    return per_day.select(
        "event_date",
        "events",
        "late_events",
        (F.col("_max_us") / 1e6).alias("max_lag_s"),
        round_half_up(F.col("_mean_us") / 1_000_000, 3).alias("mean_lag_s"),
        (F.col("_rows") - F.col("events")).alias("redelivered"),
    )


def rating_migration_matrix(loans: DataFrame, updates: DataFrame) -> DataFrame:
    """Loans and final exposure by (rating before the feed, rating after), for loans in both."""
    return _migration(loans, updates, "risk_rating", "from_rating", "to_rating")


def _migration(loans: DataFrame, updates: DataFrame, column: str, before: str, after: str) -> DataFrame:
    return (
        _overlaid(loans, loan_event_state(updates))
        .where("_in_base and _present")
        .groupBy(F.col(f"_before_{column}").alias(before), F.col(column).alias(after))
        .agg(F.count(F.lit(1)).alias("loans"), round_half_up(exact_sum("exposure_at_default"), 2).alias("exposure"))
    )


def exposure_movement(loans: DataFrame, updates: DataFrame) -> DataFrame:
    """Reconcile EAD through the change feed: loans and EAD before and after, per kind of movement.

    A loan of the current versions is 'deleted' when the feed removes it,
    'changed' when its EAD differs afterwards and 'unchanged' otherwise; a loan
    only the feed knows is 'created'. NaN EAD counts as missing.
    """
    moved = _overlaid(loans, loan_event_state(updates)).where("_in_base or _present").select(
        "_in_base",
        "_present",
        nan_to_null("_before_exposure_at_default").alias("_before"),
        F.when(F.col("_present"), nan_to_null("exposure_at_default")).alias("_after"),
    )
    movement = (
        F.when(~F.col("_present"), F.lit("deleted"))
        .when(~F.col("_in_base"), F.lit("created"))
        .when(F.col("_before").eqNullSafe(F.col("_after")), F.lit("unchanged"))
        .otherwise(F.lit("changed"))
    )
    return (
        moved.groupBy(movement.alias("movement"))
        .agg(
            F.count(F.lit(1)).alias("loans"),
            round_half_up(exact_sum("_before"), 2).alias("ead_before"),
            round_half_up(exact_sum("_after"), 2).alias("ead_after"),
        )
    )


def status_migration_matrix(loans: DataFrame, updates: DataFrame) -> DataFrame:
    """Loans by (status before the feed, status after), for loans in both, with final exposure."""
    return _migration(loans, updates, "status", "from_status", "to_status")
