"""The public operators compose into the jobs' results."""

from casewatch import api
from casewatch.plans import jobs
from casewatch.sources.tables import read_table
from tests.conftest import data_dir


def test_api_maintain_equals_job(spark):
    tables = data_dir("sf0.01")
    events = api.read_events(spark, tables, file_glob="messages.parquet")
    state = read_table(spark, tables, "reminder_state")
    policy = read_table(spark, tables, "reminder_policy")
    cols = ["period_id", "state", "changed_at", "next_due", "reminder_count"]
    via_api = api.maintain_state(events, state, policy).select(*cols)
    via_job = jobs.maintain_reminder_state(spark, tables).select(*cols)
    assert sorted(map(tuple, via_api.collect())) == sorted(map(tuple, via_job.collect()))


def test_api_delete_and_upsert(spark):
    tables = data_dir("sf0.01")
    events = api.read_events(spark, tables, file_glob="messages.parquet")
    state = read_table(spark, tables, "reminder_state")
    policy = read_table(spark, tables, "reminder_policy")
    assert api.delete_state(state, events).count() == jobs.apply_discards(spark, tables).count()
    assert api.upsert_state(state, events, policy).count() == \
        jobs.apply_state_changes(spark, tables).count()
    assert api.schedule(state, policy).count() == state.count()
