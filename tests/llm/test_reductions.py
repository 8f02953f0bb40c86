"""Filters of keys let all known keys pass and few others."""

from __future__ import annotations

import numpy as np

from loansentry.llm.reductions import key_filter, passing


def test_known_keys_pass(spark):
    draw = np.random.default_rng(5)
    known, others = (draw.integers(-(1 << 63), (1 << 63) - 1, 5000) for _ in range(2))
    keys = spark.createDataFrame([(int(k),) for k in known], "key long")
    for most, share in ((27, 0.1), (12, 1.0)):
        bits = key_filter(keys, most)
        assert passing(bits, known).all() and passing(bits, others).mean() <= share
    assert not passing(key_filter(keys.limit(0)), others).any()
