"""state_history against a brute-force sequential application of the changelog."""

from casewatch.operators import changelog as C
from casewatch.operators.history import state_history
from casewatch.sources.tables import read_table
from tests.conftest import data_dir


def _brute_force(ops):
    current, versions = {}, []
    for op in sorted(ops, key=lambda o: (o.seq, o.employer_pos, o.phase, o.item_pos)):
        p = op.period_id
        if op.op == "delete":
            if p in current:
                versions[current.pop(p)][5:] = [op.seq, "delete"]
            continue
        if p in current:
            v = versions[current[p]]
            if (op.changed_at, op.changed_at_nanos) <= (v[3], v[4]):
                continue
            v[5:] = [op.seq, "upsert"]
        current[p] = len(versions)
        versions.append([p, op.seq, op.state, op.changed_at, op.changed_at_nanos, None, None])
    return sorted(tuple(v) for v in versions)


def test_history_matches_sequential_application(spark):
    for scale in ("sf0.01", "odd"):
        messages = read_table(spark, data_dir(scale), "messages")
        ops = C.build_changelog(messages)
        expected = _brute_force(ops.collect())
        actual = sorted(tuple(r) for r in state_history(ops).collect())
        assert actual == expected, scale
