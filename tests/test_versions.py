"""Expiry of state versions, and the comparison of two policies over one stretch of the log."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from casewatch.operators.replay import Ticks, reminders_per_life, sent_reminders
from casewatch.plans import jobs
from casewatch.plans.workspace import Workspace
from casewatch.sources.tables import read_table
from tests.conftest import data_dir

TABLES = data_dir("sf0.001")


def folder_of(record):
    return record["path"].removeprefix("file:")


def test_newest_versions_stay_as_they_were(spark):
    whole, ws = Workspace.fresh(spark, "versions"), Workspace.fresh(spark, "versions")
    every = jobs.expire_state_versions(spark, TABLES, keep=99, workspace=whole).orderBy("version").collect()
    kept = jobs.expire_state_versions(spark, TABLES, keep=2, workspace=ws).orderBy("version").collect()
    assert every[0].applied_until is None
    assert kept == every[-2:]
    months = read_table(spark, TABLES, "messages").groupBy(F.date_trunc("month", "published_at")).agg(F.max("published_at"))
    assert [r.applied_until for r in every[1:]] == sorted(r[1] for r in months.collect())
    last = every[-2]
    state = jobs.state_as_of(spark, TABLES, at=last.applied_until.replace(tzinfo=dt.UTC))
    assert sorted(map(tuple, ws.state.read(last.version).select(*state.columns).collect())) == sorted(map(tuple, state.collect()))
    with pytest.raises(KeyError):
        ws.state.read(last.version - 1)
    assert ws.state.expire(2) == []
    gone = [folder_of(c) for c in whole.state.commits()[1:-2]]
    whole.state.expire(2)
    assert not any(map(os.path.exists, gone))


def test_expiry_leaves_what_others_wrote(spark):
    ws = Workspace.fresh(spark, "versions")
    for _ in range(2):
        ws.state.write(read_table(spark, TABLES, "reminder_state"))
    again = Workspace(spark, ws.root)
    left = again.state.expire(1)
    assert len(left) == 1
    assert os.path.exists(left[0].removeprefix("file:"))
    assert [c["version"] for c in again.state.commits()] == [1]
    with pytest.raises(ValueError):
        again.state.expire(0)


def test_backtest_counts_the_reminders_of_both_replays(spark):
    stretch = {"start": dt.datetime(2024, 3, 1, tzinfo=dt.UTC), "end": dt.datetime(2024, 3, 20, tzinfo=dt.UTC),
               "every": dt.timedelta(hours=6)}
    rows = {r.state: r for r in jobs.policy_backtest(spark, TABLES, **stretch).collect()}
    sends = jobs.replay_reminder_service(spark, TABLES, **stretch).groupBy("state").agg(
        F.count("*").alias("n"), F.count_distinct("period_id").alias("periods")).collect()
    assert {s: (r.current_reminders, r.current_periods) for s, r in rows.items() if r.current_reminders} == {
        r.state: (r.n, r.periods) for r in sends}
    check = {r.state: r for r in jobs.policy_candidate_check(spark, TABLES).collect()}
    same = [r for s, r in rows.items() if s not in check or check[s].verdict != "changed"]
    assert same and all(r.current_reminders == r.candidate_reminders for r in same)
    assert any(r.current_reminders != r.candidate_reminders for r in rows.values())


def test_backtest_has_one_row_per_life_not_per_reminder(spark):
    start = dt.datetime(2024, 3, 1, tzinfo=dt.UTC)
    ticks = Ticks(start, start + dt.timedelta(days=30), dt.timedelta(hours=1))
    never = dt.datetime(9999, 1, 1)
    columns = ("period_id string, person_id string, org_id string, state string, changed_at timestamp_ntz, rule string, "
               "lo_hours int, hi_hours int, is_terminal boolean, born int, gone int, reminder_count int, next_due timestamp_ntz")
    lives = spark.createDataFrame(
        [(f"p{k}", "a", "b", rule, dt.datetime(2024, 3, 1), rule, 1, 3, rule == "end", k, gone, k, due)
         for k, (rule, gone, due) in enumerate([
             ("fixed", None, dt.datetime(2024, 3, 1)), ("fixed", 40, dt.datetime(2024, 3, 2)), ("jitter", None, dt.datetime(2024, 3, 1)),
             ("business", 300, dt.datetime(2024, 3, 5)), ("night", None, dt.datetime(2024, 3, 9)), ("never", None, never),
             ("end", None, dt.datetime(2024, 3, 1)), ("fixed", 9, dt.datetime(2024, 3, 20))])], columns)
    counted = reminders_per_life(lives, ticks).collect()
    sent = sent_reminders(lives, ticks).groupBy("period_id", "state").count().collect()
    assert len(counted) == 5
    assert {tuple(r) for r in counted} == {tuple(r) for r in sent}
    assert max(r.reminders for r in counted) > 700


def test_restored_rows_follow_the_logs(spark):
    at, local = dt.datetime(2024, 4, 30, 22, tzinfo=dt.UTC), dt.datetime(2024, 5, 1)
    ws = Workspace.fresh(spark, "restore")
    rows = {r.period_id: r for r in jobs.restore_reminder_state(spark, TABLES, at=at, workspace=ws).collect()}
    then = {r.period_id: r for r in jobs.state_as_of(spark, TABLES, at=at).collect()}
    assert {k: (r.state, r.changed_at) for k, r in rows.items()} == {k: (r.state, r.changed_at) for k, r in then.items()}
    sent, due = {}, {}
    for r in read_table(spark, TABLES, "reminder_sends").filter(F.col("sent_at") <= F.lit(local)).collect():
        sent.setdefault((r.period_id, r.changed_at), []).append(r.reminder_count)
    for r in read_table(spark, TABLES, "due_log").filter("next_due is not null").orderBy("log_id").collect():
        if r.stored_at <= local:
            due[r.period_id, r.changed_at, r.reminder_count] = r.next_due
    for k, r in rows.items():
        newer = [n + 1 for n in sent.get((k, r.changed_at), ()) if n >= then[k].reminder_count]
        assert r.reminder_count == max(newer, default=then[k].reminder_count)
        assert r.logged_due == due.get((k, r.changed_at, r.reminder_count))
        assert r.next_due == (r.logged_due or r.next_due)
    assert sum(r.logged_due is not None for r in rows.values()) > 10
    assert ws.state.read().count() == len(rows)
