"""Stateful jobs: brute-force fold, increments, reminders sent and recorded."""

import datetime as dt

from pyspark.sql import functions as F

from casewatch.operators import changelog as C
from casewatch.operators import reminders as REM
from casewatch.plans import jobs
from casewatch.plans.workspace import Workspace
from casewatch.schemas import CURRENT_ROW_COLUMNS
from casewatch.sources.tables import read_table
from tests.conftest import data_dir


def _brute_force_fold(stored, ops):
    current = {r.period_id: ("stored", r.state, r.changed_at, r.changed_at_nanos, r.reminder_count)
               for r in stored}
    for op in sorted(ops, key=lambda o: (o.seq, o.employer_pos, o.phase, o.item_pos)):
        if op.op == "delete":
            current.pop(op.period_id, None)
        else:
            old = current.get(op.period_id)
            if old is None or (op.changed_at, op.changed_at_nanos) > (old[2], old[3]):
                current[op.period_id] = ("log", op.state, op.changed_at, op.changed_at_nanos, 0)
    return sorted((p, v[1], v[2], v[3], v[4]) for p, v in current.items())


def test_maintain_matches_brute_force(spark):
    tables = data_dir("sf0.01")
    stored = read_table(spark, tables, "reminder_state").collect()
    ops = C.build_changelog(read_table(spark, tables, "messages")).collect()
    got = jobs.maintain_reminder_state(spark, tables).select(
        "period_id", "state", "changed_at", "changed_at_nanos", "reminder_count").collect()
    assert sorted(tuple(r) for r in got) == _brute_force_fold(stored, ops)


def _rows(df):
    return sorted(tuple(r) for r in df.select(*CURRENT_ROW_COLUMNS).collect())


def test_increments_compose(spark):
    tables = data_dir("sf0.01")
    w1, w2 = 2000, 5000
    once = Workspace.fresh(spark, "inc-once")
    one_step = jobs.apply_log_increment(spark, tables, high_water_mark=w1, workspace=once)
    twice = Workspace.fresh(spark, "inc-twice")
    messages = read_table(spark, tables, "messages")
    # First increment (w1, w2], then everything after w2, on the same workspace.
    jobs._fold_job(spark, tables, "inc", ("state_change", "discard", "snapshot"), twice, 0,
                   message_filter=(F.col("seq") > w1) & (F.col("seq") <= w2))
    two_steps = _rows(jobs.apply_log_increment(spark, tables, high_water_mark=w2,
                                               workspace=twice))
    assert _rows(one_step) == two_steps
    # Retrying the last increment rewrites its own version and nothing else.
    versions = [c["version"] for c in twice.state.commits()]
    retried = jobs.apply_log_increment(spark, tables, high_water_mark=w2, workspace=twice)
    assert [c["version"] for c in twice.state.commits()] == versions
    assert _rows(retried) == two_steps
    assert twice.state.latest()["high_water_mark"] == messages.agg(F.max("seq")).first()[0]
    again = jobs.apply_log_increment(spark, tables, high_water_mark=w1,
                                     workspace=Workspace.fresh(spark, "inc-again"))
    assert _rows(again) == _rows(one_step)


def test_second_send_at_same_time_publishes_nothing(spark):
    tables = data_dir("sf0.01")
    ws = Workspace.fresh(spark, "send")
    as_of = "2024-02-15 00:00:00"
    first = jobs.send_due_reminders(spark, tables, as_of=as_of, workspace=ws)
    assert first.count() > 0
    policy = read_table(spark, tables, "reminder_policy")
    after = ws.state.read()
    assert REM.send_due_reminders(after, policy, as_of).count() == 0
    sent = after.join(first.select("period_id"), "period_id")
    assert sent.filter(F.col("next_due") <= F.lit(as_of).cast("timestamp_ntz")).count() == 0
    assert sent.filter(F.col("last_reminded_at") != F.lit(as_of).cast("timestamp_ntz")).count() == 0


def test_recording_sends_twice_changes_nothing(spark):
    tables = data_dir("sf0.01")
    state = read_table(spark, tables, "reminder_state")
    sends = read_table(spark, tables, "reminder_sends")
    policy = read_table(spark, tables, "reminder_policy")
    once = REM.record_reminders(state, sends, policy).drop("updated")
    twice = REM.record_reminders(once, sends, policy).drop("updated")
    cols = ["period_id", "reminder_count", "last_reminded_at", "next_due"]
    assert sorted(tuple(r) for r in once.select(*cols).collect()) == \
        sorted(tuple(r) for r in twice.select(*cols).collect())


def test_stored_version_stays_readable(spark):
    tables = data_dir("sf0.01")
    ws = Workspace.fresh(spark, "versions")
    jobs.maintain_reminder_state(spark, tables, workspace=ws)
    versions = [c["version"] for c in ws.state.commits()]
    assert versions == [0, 1]
    assert ws.state.read(0).count() == read_table(spark, tables, "reminder_state").count()
    assert ws.quarantine.read().count() > 0


def test_upcoming_chain_steps_follow_the_rule(spark):
    from casewatch.functions import due_rules as R
    from casewatch.functions.timestamps import micros_of_second
    from casewatch.operators.policy import open_rows
    from pyspark.sql import Window
    tables = data_dir("sf0.01")
    up = jobs.upcoming_reminders(spark, tables)
    state = read_table(spark, tables, "reminder_state")
    policy = read_table(spark, tables, "reminder_policy")
    ruled = open_rows(state, policy).select("period_id", "state", "lo_hours", "hi_hours")
    w = Window.partitionBy("period_id").orderBy("n")
    steps = (up.withColumn("prev", F.lag("due_at").over(w)).filter(F.col("prev").isNotNull())
             .join(ruled, "period_id")
             .withColumn("expect", R.due_time(
                 F.col("rule"), F.col("lo_hours"), F.col("hi_hours"), F.col("prev"),
                 micros_of_second(F.col("prev")) * 1000, 0,
                 [F.col("period_id"), F.col("state"), F.col("n") - 1])))
    assert steps.count() > 0
    assert steps.filter(F.col("expect") != F.col("due_at")).count() == 0
    horizon = dt.datetime(2024, 2, 22)
    assert up.filter(F.col("due_at") > F.lit(horizon.isoformat(sep=" "))
                     .cast("timestamp_ntz")).count() == 0
