"""Property: the fold equals applying the operations one at a time."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from casewatch.operators.fold import fold
from casewatch.schemas import REMINDER_POLICY, REMINDER_STATE
from tests.test_fold import OPS_SCHEMA

T0 = dt.datetime(2024, 1, 1)

op_strategy = st.tuples(
    st.integers(0, 6),            # seq
    st.integers(0, 1),            # employer position
    st.integers(0, 1),            # phase (upserts 0, deletes 1 inside a snapshot)
    st.integers(0, 2),            # item position
    st.sampled_from(["upsert", "upsert", "delete"]),
    st.sampled_from(["p1", "p2", "p3"]),
    st.sampled_from(["a", "b"]),
    st.integers(0, 3),            # hours after T0
    st.integers(0, 2),            # nanoseconds
)


def _rows(ops):
    rows = []
    for seq, emp, phase, item, op, period, state, hours, nanos in ops:
        if op == "delete":
            rows.append((seq, emp, 1, item, op, period, None, None, None, None, None, None))
        else:
            rows.append((seq, emp, 0, item, op, period, "1", "o", state,
                         T0 + dt.timedelta(hours=hours), nanos, state))
    # One row per operation position; a repeated position is a redelivered copy.
    unique = {}
    for r in rows:
        unique.setdefault((r[0], r[1], r[2], r[3], r[5]), r)
    out = list(unique.values())
    return out + out[:2]


def _sequential(rows, stored):
    current = {p: (t, n, s) for p, t, n, s in stored}
    for r in sorted(rows, key=lambda r: (r[0], r[1], r[2], r[3])):
        if r[4] == "delete":
            current.pop(r[5], None)
        elif r[5] not in current or (r[9], r[10]) > current[r[5]][:2]:
            current[r[5]] = (r[9], r[10], r[8])
    return {p: v[2] for p, v in current.items()}


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ops=st.lists(op_strategy, min_size=1, max_size=12),
       stored_hours=st.lists(st.integers(0, 3), min_size=0, max_size=3),
       bucket=st.sampled_from([2, 1 << 20]))
def test_fold_matches_sequential(spark, ops, stored_hours, bucket):
    import casewatch.operators.fold as fold_module
    original = fold_module.SEQ_BUCKET
    fold_module.SEQ_BUCKET = bucket
    try:
        policy = spark.createDataFrame([("a", "fixed", 1, 1, False)], REMINDER_POLICY)
        rows = _rows(ops)
        stored = [(f"p{i + 1}", T0 + dt.timedelta(hours=h), 0, "s") for i, h in
                  enumerate(stored_hours)]
        stored_df = spark.createDataFrame(
            [(p, "1", "o", s, t, n, t, 0, None, False, "{}", None) for p, t, n, s in stored],
            REMINDER_STATE)
        got = {r.period_id: r.state for r in
               fold(spark.createDataFrame(rows, OPS_SCHEMA), stored_df, policy).collect()}
        assert got == _sequential(rows, stored)
    finally:
        fold_module.SEQ_BUCKET = original
