"""Approximate and sampled reports stay within their stated bounds."""

from pyspark.sql import functions as F

from casewatch.operators import analytics as A
from casewatch.operators.policy import open_rows
from casewatch.plans import jobs
from casewatch.sources.tables import read_table
from tests.conftest import data_dir


def test_approx_distinct_within_five_percent(spark):
    tables = data_dir("sf0.01")
    approx = {r.day: r for r in jobs.approx_distinct_daily(spark, tables).collect()}
    changes = jobs.parse_state_changes(spark, tables)
    exact = (changes.groupBy(F.col("changed_at").cast("date").alias("day"))
             .agg(F.count_distinct("person_id").alias("p"), F.count_distinct("period_id").alias("q"),
                  F.count("*").alias("n")).collect())
    for r in exact:
        a = approx[r.day]
        assert abs(a.persons - r.p) <= 0.05 * r.p and abs(a.periods - r.q) <= 0.05 * r.q
        assert a.changes == r.n


def test_dwell_quantiles_rank_error(spark):
    tables = data_dir("sf0.01")
    messages = read_table(spark, tables, "messages")
    dwells = {}
    for r in A.dwells(messages).collect():
        dwells.setdefault(r.state, []).append(r.dwell_hours)
    for r in jobs.approx_dwell_quantiles(spark, tables).collect():
        values = sorted(dwells[r.state])
        assert r.visits == len(values)
        slack = max(1, int(0.01 * len(values)))
        for q, got in ((0.5, r.p50_hours), (0.9, r.p90_hours)):
            target = q * len(values)
            lo = sum(v < got for v in values)
            hi = sum(v <= got for v in values)
            assert lo - slack <= target <= hi + slack


def test_heavy_keys_bounds(spark):
    tables = data_dir("sf0.01")
    messages = read_table(spark, tables, "messages")
    counts = A.key_counts(messages).filter(F.col("msg_key").isNotNull()).collect()
    total = sum(r.messages for r in counts)
    got = {r.msg_key for r in jobs.heavy_message_keys(spark, tables).collect()}
    for r in counts:
        if r.messages >= 0.02 * total:
            assert r.msg_key in got
        if r.messages < 0.005 * total:
            assert r.msg_key not in got


def test_sample_sizes_and_seed(spark):
    tables = data_dir("sf0.01")
    state = read_table(spark, tables, "reminder_state")
    policy = read_table(spark, tables, "reminder_policy")
    sizes = {r.state: r["count"] for r in open_rows(state, policy).groupBy("state").count().collect()}
    one = jobs.sample_periods_for_audit(spark, tables, per_state=3, seed=1).collect()
    again = jobs.sample_periods_for_audit(spark, tables, per_state=3, seed=1).collect()
    other = jobs.sample_periods_for_audit(spark, tables, per_state=3, seed=2).collect()
    assert sorted(one) == sorted(again) and sorted(one) != sorted(other)
    per_state = {}
    for r in one:
        per_state[r.state] = per_state.get(r.state, 0) + 1
    assert per_state == {s: min(3, n) for s, n in sizes.items()}


def test_service_sends_reminders(spark):
    from casewatch.plans.workspace import Workspace
    from casewatch.streaming.service import run_reminder_service
    tables = data_dir("sf0.01")
    ws = Workspace.fresh(spark, "service-test")
    final = run_reminder_service(spark, tables, workspace=ws)
    assert final.count() > 0
    sent = ws.outbound.read()
    assert sent.count() > 0
    # Each batch reminds a period once at most; a later one may remind it again.
    for path in ws.outbound.paths():
        batch = spark.read.json(path)
        assert "period_id" not in batch.columns or batch.select("period_id").distinct().count() == batch.count()
    assert final.filter(F.col("last_reminded_at").isNotNull()).count() > 0
