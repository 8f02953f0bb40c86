"""Loans under several ids against a comparison of all pairs."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

from pyspark.sql import functions as F

from loansentry import schemas
from loansentry.operators import identity


def groups(nodes, links) -> set[frozenset]:
    root = {n: n for n in nodes}

    def top(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        root[top(a)] = top(b)
    found = defaultdict(set)
    for n in nodes:
        found[top(n)].add(n)
    return {frozenset(g) for g in found.values()}


def value(name, v):
    if v is None or isinstance(v, float):
        return repr(v + 0.0) if v is not None else None
    return "".join(chr(ord(c) - 32) if "a" <= c <= "z" else c for c in v.strip(" "))


def test_loans_equal_those_of_all_pairs(spark, scratch):
    draw = random.Random(7)
    # Made up for the test: few values, so that many rows differ in one or two columns; some missing or written differently
    choices = {
        "customer_id": ["C1", "C2", "c1 ", None], "loan_amount": [1.5, -0.0, 0.0, float("nan"), None, 7.0], "loan_type": ["A", "B"],
        "origination_date": ["2025-01-01", "2025-01-02", None], "maturity_date": ["2026-01-01", "2026-01-02", "2026-01-03"],
        "region": ["X", "Y", "", None], "sector": ["S", "T"], "currency": ["USD", "usd", "EUR"],
    }
    rows = []
    for i in range(160):
        r = {c: None for c in schemas.LOAN_COLUMNS} | {c: draw.choice(v) for c, v in choices.items()}
        rows.append(r | {"loan_id": None if i % 9 == 0 else f"L{i % 50}", "loaded_at": None if i % 11 == 0 else f"2026-12-{i % 28 + 1:02d}"})
    rows += rows[:5]
    loans = spark.createDataFrame([tuple(r.values()) for r in rows], schemas.RAW_LOANS).repartition(3)
    keys = [tuple(value(c, r[c]) for c in identity.IDENTIFYING_COLUMNS) for r in rows]
    links = [(a, b) for a, b in combinations(range(len(rows)), 2) if sum(x == y for x, y in zip(keys[a], keys[b], strict=True)) >= 7]
    expected = []
    for group in groups(range(len(rows)), links):
        times = [rows[i]["loaded_at"] for i in group if rows[i]["loaded_at"]]
        ids = sorted({rows[i]["loan_id"] for i in group if rows[i]["loan_id"]})
        expected.append((ids, len(group), min(times, default=None), max(times, default=None)))
    found = identity.loans_by_identity(identity.identified_loans(loans, scratch)).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected)) and len(found) > 3
    assert identity.identified_loans(loans.limit(0), scratch).isEmpty()


def test_long_chains_and_hubs_are_one_component(spark, scratch):
    draw = random.Random(3)
    order = list(range(3000))
    draw.shuffle(order)
    chain = list(zip(order[:2000], order[1:2000], strict=False))
    hub = [(order[2000], n) for n in order[2001:2990]]
    nodes = set(order[:2990])
    found = identity.connected(spark.createDataFrame(chain + hub, "a long, b long"), scratch)
    assert groups(nodes, [tuple(r) for r in found.collect()]) == groups(nodes, chain + hub)
    assert found.groupBy("a").count().where(F.col("count") > 1).isEmpty()
