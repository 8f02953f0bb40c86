"""Change-feed merge, deletes and versions against a brute-force replay of the events."""

from __future__ import annotations

import datetime as dt
import random

from loansentry import schemas
from loansentry.operators import changefeed

T0 = dt.datetime(2027, 1, 1)
VALUES = ["status", "risk_rating", "pd_score", "exposure_at_default"]


def made_up_book(seed: int):
    """Made-up loans and change events for the test, with the feed's awkward cases."""
    rng = random.Random(seed)
    loans = []
    for i in range(12):
        row = {c: None for c in schemas.LOAN_COLUMNS}
        row.update(
            loan_id=f"L{i:02d}",
            customer_id=f"CUST{i}",
            loan_amount=1000.0 * (i + 1),
            risk_rating=rng.choice(["AAA", "BB", None]),
            pd_score=rng.choice([0.01, None, float("nan")]),
            exposure_at_default=900.0 * (i + 1),
            status=rng.choice(["ACTIVE", "REPAID"]),
            loaded_at="2026-12-0%d 00:00:00" % rng.randint(1, 3),
        )
        loans.append(row)
        if i % 4 == 0:  # a second, older version and an exact repeat
            loans.append({**row, "loaded_at": "2026-11-30 00:00:00", "status": "WATCHLIST"})
            loans.append(dict(row))
    events = []
    uid = 1000
    for _ in range(120):
        uid += 1
        loan = rng.choice([f"L{i:02d}" for i in range(15)] + [None])
        op = rng.choice(["UPSERT", "UPSERT", "UPSERT", "DELETE"])
        event_time = T0 + dt.timedelta(minutes=rng.randint(0, 40))  # many ties on event_time
        ingested = event_time + dt.timedelta(seconds=rng.choice([1, 5, 3600 * 30]))
        if op == "DELETE":
            vals = (None, None, None, None)
        else:
            vals = (
                rng.choice(["ACTIVE", "DEFAULTED", None]),
                rng.choice(["A", "CCC", None]),
                rng.choice([0.02, 1.5, None]),
                rng.choice([10.0, None]),
            )
        row = (uid, loan, op, *vals, event_time, ingested)
        events.append(row)
        if rng.random() < 0.1:  # redelivered copy
            events.append(row)
    rng.shuffle(events)
    return loans, events


def replay(loans, events):
    """Apply events one by one in event order: the definition, without any cleverness."""
    order = {c: i for i, c in enumerate(schemas.LOAN_COLUMNS)}

    def version_key(r):
        def k(v):
            if v is None:
                return (0, 0)
            if isinstance(v, float) and v != v:
                return (2, 0)
            return (1, v)

        return (k(r["loaded_at"]), *[k(r[c]) for c in schemas.LOAN_COLUMNS if c not in ("loan_id", "loaded_at")])

    current = {}
    for r in loans:
        if r["loan_id"] is None:
            continue
        best = current.get(r["loan_id"])
        if best is None or version_key(r) > version_key(best):
            current[r["loan_id"]] = r
    base = {k: dict(v) for k, v in current.items()}
    state = {k: dict(v, last_event_time=None) for k, v in base.items()}
    before_delete = {}
    unique = {e[0]: e for e in events}
    for e in sorted((e for e in unique.values() if e[1] is not None), key=lambda e: (e[7], e[8], e[0])):
        uid, loan, op, status, rating, pd_score, ead, event_time, _ = e
        if op == "DELETE":
            if loan in state:
                before_delete[loan] = (event_time, state[loan]["status"], state[loan]["exposure_at_default"])
                del state[loan]
            else:  # deleting an absent loan: it stays absent, with nothing known before the delete
                before_delete[loan] = (event_time, None, None)
            continue
        before_delete.pop(loan, None)
        row = state.setdefault(loan, dict({c: None for c in schemas.LOAN_COLUMNS}, loan_id=loan))
        for c, v in zip(VALUES, (status, rating, pd_score, ead)):
            if v is not None:
                row[c] = v
        row["last_event_time"] = event_time
    # last_event_time: time of the last event applied to a loan (any op), even before a delete-recreate
    last_time = {}
    for e in unique.values():
        if e[1] is not None:
            key = (e[7], e[8], e[0])
            if e[1] not in last_time or key > last_time[e[1]][0]:
                last_time[e[1]] = (key, e[7])
    for loan, row in state.items():
        row["last_event_time"] = last_time.get(loan, (None, None))[1]
    deleted = {k: v for k, v in before_delete.items() if k in base and k not in state}
    return order, current, state, deleted


def _norm(v):
    if isinstance(v, float) and v != v:
        return "nan"
    return v


def frames(spark, seed):
    loans, events = made_up_book(seed)
    loans_df = spark.createDataFrame([tuple(r[c] for c in schemas.LOAN_COLUMNS) for r in loans], schemas.RAW_LOANS)
    events_df = spark.createDataFrame(events, schemas.LOAN_UPDATES)
    return loans, events, loans_df, events_df


def test_merge_matches_replay(spark):
    for seed in (1, 2, 3):
        loans, events, loans_df, events_df = frames(spark, seed)
        _, _, state, _ = replay(loans, events)
        got = {
            r.loan_id: {k: _norm(v) for k, v in r.asDict().items()}
            for r in changefeed.merge_loan_updates(loans_df, events_df.repartition(4)).collect()
        }
        want = {k: {c: _norm(v[c]) for c in [*schemas.LOAN_COLUMNS, "last_event_time"]} for k, v in state.items()}
        assert got == want


def test_deleted_loans_match_replay(spark):
    for seed in (1, 2, 3):
        loans, events, loans_df, events_df = frames(spark, seed)
        _, _, _, deleted = replay(loans, events)
        got = {
            r.loan_id: (r.deleted_at, r.last_status, _norm(r.last_exposure))
            for r in changefeed.deleted_loans(loans_df, events_df).collect()
        }
        assert got == {k: (v[0], v[1], _norm(v[2])) for k, v in deleted.items()}


def test_latest_version_matches_replay(spark):
    loans, events, loans_df, _ = frames(spark, 4)
    _, current, _, _ = replay(loans, events)
    got = {r.loan_id: tuple(_norm(x) for x in r) for r in changefeed.latest_loan_version(loans_df).collect()}
    assert got == {k: tuple(_norm(v[c]) for c in schemas.LOAN_COLUMNS) for k, v in current.items()}


def test_merge_ignores_arrival_order_and_copies(spark):
    loans, events, loans_df, events_df = frames(spark, 5)
    once = sorted(map(str, changefeed.merge_loan_updates(loans_df, events_df).collect()))
    doubled = events_df.unionByName(events_df).orderBy("ingested_at").repartition(7)
    assert sorted(map(str, changefeed.merge_loan_updates(loans_df, doubled).collect())) == once


def test_orphans_and_latency(spark):
    loans, events, loans_df, events_df = frames(spark, 6)
    known = {r["loan_id"] for r in loans if r["loan_id"] is not None}
    unique = {e[0]: e for e in events}
    want = {u for u, e in unique.items() if e[1] is None or e[1] not in known}
    assert {r.update_id for r in changefeed.orphan_updates(loans_df, events_df).collect()} == want
    per_day = changefeed.update_latency_by_day(events_df).collect()
    assert sum(r.events for r in per_day) == len(unique)
    assert sum(r.redelivered for r in per_day) == len(events) - len(unique)
