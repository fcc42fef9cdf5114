"""The fold: time ordering, ties, deletes, snapshots and stored rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from casewatch.operators.fold import fold
from casewatch.schemas import REMINDER_POLICY, REMINDER_STATE

T0 = dt.datetime(2024, 1, 1, 10, 0)
OPS_SCHEMA = ("seq long, employer_pos int, phase int, item_pos int, op string, period_id string, "
              "person_id string, org_id string, state string, changed_at timestamp_ntz, "
              "changed_at_nanos long, payload string")


def U(seq, state, hours, nanos=0, pos=(0, 0, 0), period="p1"):
    return (seq, pos[0], pos[1], pos[2], "upsert", period, "00000000001", "org-1", state,
            T0 + dt.timedelta(hours=hours), nanos, f'{{"s": "{state}"}}')


def X(seq, pos=(0, 0, 0), period="p1"):
    return (seq, pos[0], pos[1], pos[2], "delete", period, None, None, None, None, None, None)


@pytest.fixture(scope="module")
def policy(spark):
    rows = [("AVVENTER_HISTORIKK", "fixed", 1, 1, False), ("AVSLUTTET", "never", None, None, True)]
    return spark.createDataFrame(rows, REMINDER_POLICY)


def run(spark, policy, ops, stored=None):
    df = spark.createDataFrame(ops, OPS_SCHEMA)
    st = None if stored is None else spark.createDataFrame(stored, REMINDER_STATE)
    return {r.period_id: r for r in fold(df, st, policy).collect()}


def stored_row(state, hours, count=0, nanos=0, period="p1"):
    t = T0 + dt.timedelta(hours=hours)
    return (period, "00000000001", "org-1", state, t, nanos, t + dt.timedelta(days=3), count,
            None, False, "{}", None)


CASES = [
    ([U(1, "a", 1), U(2, "b", 2)], "b"),
    ([U(1, "b", 2), U(2, "a", 1)], "b"),
    ([U(1, "a", 1), U(2, "b", 1)], "a"),
    ([U(1, "a", 1), U(2, "b", 1, nanos=1)], "b"),
    ([X(1)], None),
    ([U(1, "a", 2), X(2), U(3, "b", 1)], "b"),
    ([U(5, "a", 1, pos=(0, 0, 0)), X(5, pos=(0, 1, 0))], None),
    ([X(5, pos=(0, 1, 0)), U(5, "a", 1, pos=(1, 0, 0))], "a"),
    ([U(1, "a", 1), U(1, "a", 1), U(2, "b", 3), U(2, "b", 3)], "b"),
]


@pytest.mark.parametrize("ops,expected", CASES)
def test_fold_vectors(spark, policy, ops, expected):
    out = run(spark, policy, ops)
    if expected is None:
        assert "p1" not in out
    else:
        assert out["p1"].state == expected
        assert out["p1"].reminder_count == 0 and out["p1"].last_reminded_at is None


def test_stored_row_wins_ties_and_keeps_its_values(spark, policy):
    out = run(spark, policy, [U(1, "a", 1)], stored=[stored_row("a", 1, count=1)])
    assert out["p1"].reminder_count == 1 and out["p1"].payload == "{}"


def test_newer_change_resets_the_count(spark, policy):
    out = run(spark, policy, [U(1, "b", 2)], stored=[stored_row("a", 1, count=1)])
    assert out["p1"].state == "b" and out["p1"].reminder_count == 0


def test_snapshot_omitting_a_period_leaves_it(spark, policy):
    out = run(spark, policy, [U(3, "x", 1, period="p2")], stored=[stored_row("a", 1)])
    assert out["p1"].state == "a" and out["p2"].state == "x"


def test_delete_removes_stored_row_whatever_its_time(spark, policy):
    out = run(spark, policy, [X(1)], stored=[stored_row("a", 100)])
    assert "p1" not in out


def test_new_winner_is_scheduled_from_its_change_time(spark, policy):
    out = run(spark, policy, [U(1, "AVVENTER_HISTORIKK", 0, nanos=5)])
    assert out["p1"].next_due == T0 + dt.timedelta(hours=1)
    assert out["p1"].changed_at_nanos == 5


def _row_by_row(ops):
    """Apply operations one at a time in order: the specification of the fold."""
    current = None
    for op in sorted(ops, key=lambda o: (o[0], o[1], o[2], o[3])):
        if op[4] == "delete":
            current = None
        elif current is None or (op[9], op[10]) > (current[9], current[10]):
            current = op
    return None if current is None else current[8]


def test_fold_equals_row_by_row_application(spark, policy):
    import random
    rng = random.Random(7)
    ops = []
    expected = {}
    for p in range(200):
        period = f"p{p}"
        log = []
        for seq in range(rng.randint(1, 8)):
            s = p * 100 + seq
            if rng.random() < 0.25:
                log.append(X(s, period=period))
            else:
                log.append(U(s, rng.choice("abc"), rng.randint(0, 4), rng.randint(0, 2),
                             period=period))
        ops += log
        expected[period] = _row_by_row(log)
    got = run(spark, policy, ops)
    for period, state in expected.items():
        assert (got[period].state if period in got else None) == state, period


def test_fold_is_independent_of_partitioning(spark, policy):
    ops = [U(i, "a" if i % 3 else "b", i % 5, period=f"p{i % 17}") for i in range(300)]
    ops += [X(i, period=f"p{i % 17}") for i in range(150, 160)]
    df = spark.createDataFrame(ops, OPS_SCHEMA)
    a = sorted(tuple(r) for r in fold(df, None, policy).collect())
    b = sorted(tuple(r) for r in fold(df.repartition(13), None, policy).collect())
    assert a == b


def test_fold_across_many_seq_buckets(spark, policy, monkeypatch):
    import casewatch.operators.fold as fold_module
    monkeypatch.setattr(fold_module, "SEQ_BUCKET", 3)
    test_fold_equals_row_by_row_application(spark, policy)
    for ops, expected in CASES:
        out = run(spark, policy, ops)
        assert (out["p1"].state if "p1" in out else None) == expected
    out = run(spark, policy, [U(10, "b", 2), X(11), U(12, "c", 0)], stored=[stored_row("a", 5)])
    assert out["p1"].state == "c"
    out = run(spark, policy, [U(10, "b", 2), U(20, "c", 0)], stored=[stored_row("a", 5)])
    assert out["p1"].state == "a" and out["p1"].payload == "{}"


def test_fold_of_touched_periods_equals_full_fold(spark, policy):
    from casewatch.operators.fold import fold_touched
    stored = [stored_row("a", 1, count=2, period=f"p{i}") for i in range(6)]
    ops = [U(10, "b", 2, period="p1"), X(11, period="p2"), U(12, "c", 0, period="p3"),
           U(13, "d", 5, period="p9")]
    df = spark.createDataFrame(ops, OPS_SCHEMA)
    st = spark.createDataFrame(stored, REMINDER_STATE)
    full = sorted(map(tuple, fold(df, st, policy).drop("seq").collect()))
    touched = sorted(map(tuple, fold_touched(df, st, policy).drop("seq").collect()))
    assert full == touched
