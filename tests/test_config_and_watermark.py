"""Rule configuration checks and the watermarked hourly counts."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from loansentry import schemas
from loansentry.operators.configured import rules_from_config, run_configured_suite, validate_rule_config
from loansentry.sources.tables import read_loans, read_rules, scan_loans
from loansentry.streaming import changefeed as stream_changefeed
from loansentry.streaming.sources import file_stream, run_available
from tests.conftest import tables_dir


def _rule(rule_id, kind, column="loan_id", **kw):
    base = dict(
        rule_id=rule_id, rule_pos=rule_id, check_name="X", column_name=column, rule_kind=kind, lower_bound=None,
        upper_bound=None, allowed_values=None, ref_column=None, scope_column=None, scope_value=None, enabled=True,
        warn_rate=0.01, fail_rate=0.05,
    )
    base.update(kw)
    return tuple(base[f] for f in schemas.DQ_RULES.fieldNames())


def test_shipped_rules_are_valid(spark):
    assert validate_rule_config(read_rules(spark, tables_dir("sf0.001"))).count() == 0


def test_each_problem_is_named(spark):
    rows = [
        _rule(1, "not_null", column="no_such_column"),
        _rule(2, "not_negative"),
        _rule(3, "in_range", lower_bound=2.0, upper_bound=1.0),
        _rule(4, "allowed_values", allowed_values=[]),
        _rule(5, "after_column"),
        _rule(6, "scoped_min", lower_bound=0.05, scope_column="status"),
        _rule(7, "not_null", warn_rate=0.2, fail_rate=0.1),
        _rule(8, "median", enabled=False),
        _rule(9, "after_column", ref_column="nope"),
        _rule(10, "not_null"),
    ]
    config = spark.createDataFrame(rows, schemas.DQ_RULES)
    got = {r.rule_id: (r.enabled, r.problems) for r in validate_rule_config(config).collect()}
    assert got == {
        1: (True, ["unknown_column"]),
        2: (True, ["missing_bound"]),
        3: (True, ["bad_bounds"]),
        4: (True, ["missing_values"]),
        5: (True, ["missing_ref"]),
        6: (True, ["missing_scope"]),
        7: (True, ["bad_thresholds"]),
        8: (False, ["unknown_kind"]),
        9: (True, ["unknown_column"]),
    }
    with pytest.raises(ValueError, match="suite not run"):
        rules_from_config(config)


def test_thresholds_come_from_the_configuration(spark):
    loans = scan_loans(read_loans(spark, tables_dir("sf0.001")))
    config = spark.createDataFrame(
        [
            _rule(1, "not_null", column="lgd_score", warn_rate=0.0, fail_rate=0.9),
            _rule(2, "not_null", column="lgd_score", warn_rate=0.9, fail_rate=0.95),
            _rule(3, "not_null", column="lgd_score", warn_rate=0.0, fail_rate=0.0),
        ],
        schemas.DQ_RULES,
    )
    got = {r.rule_id: r.status for r in run_configured_suite(loans, config, "T0000001", dt.datetime(2027, 1, 1)).collect()}
    assert got == {1: "WARN", 2: "PASS", 3: "FAIL"}


def test_watermark_drops_events_later_than_the_allowance(spark, scratch):
    t0 = dt.datetime(2027, 1, 10, 0, 0, 0)
    early = [(i, f"L{i}", "UPSERT", "ACTIVE", None, None, None, t0 + dt.timedelta(minutes=i), t0 + dt.timedelta(minutes=i, seconds=5)) for i in range(10)]
    later = [(100 + i, f"L{i}", "UPSERT", "ACTIVE", None, None, None, t0 + dt.timedelta(hours=10, minutes=i), t0 + dt.timedelta(hours=10, minutes=i, seconds=5)) for i in range(10)]
    too_late = [(200, "L1", "UPSERT", "ACTIVE", None, None, None, t0 + dt.timedelta(minutes=30), t0 + dt.timedelta(hours=11))]
    inbox = f"{scratch}/inbox"
    os.makedirs(inbox)
    for name, rows in (("a", early), ("b", later), ("c", too_late)):
        spark.createDataFrame(rows, schemas.LOAN_UPDATES).coalesce(1).write.parquet(f"{scratch}/stage_{name}")
    import glob
    import shutil

    state = f"{scratch}/state"
    for name in ("a", "b", "c"):  # each file arrives after the previous batch is done
        for path in glob.glob(f"{scratch}/stage_{name}/part-*.parquet"):
            shutil.copyfile(path, f"{inbox}/loan_updates-{name}.parquet")
        run_available(stream_changefeed.start_watermarked_counts(file_stream(spark, inbox, schemas.LOAN_UPDATES, "loan_updates-*"), state, "2 hours"))
    closed = {(r.window_start, r.op, r.status): r.events for r in stream_changefeed.watermarked_counts(spark, state).collect()}
    assert closed == {(t0, "UPSERT", "ACTIVE"): 10}  # the 00:30 event arriving at 11:00 is dropped
