"""Jobs that share a workspace build on each other's versions and lose nothing."""

import datetime as dt

from casewatch.operators import analytics as A
from casewatch.operators.messages import parse_snapshots, parse_state_changes, route_messages
from casewatch.plans import jobs
from casewatch.plans.workspace import Workspace
from casewatch.sources.store import above_mark, raised_mark
from casewatch.sources.tables import read_table
from tests.conftest import data_dir


def test_published_reminders_add_up(spark):
    ws, tables = Workspace.fresh(spark, "publish"), data_dir("sf0.001")
    times = ("2024-02-10 00:00:00", "2024-02-15 00:00:00", "2024-02-15 00:00:00")
    due = {t: jobs.due_reminders(spark, tables, as_of=t).count() for t in times}
    for t in times:  # the last one is a retry
        jobs.publish_reminders(spark, tables, as_of=t, workspace=ws)
    assert ws.outbound.read().count() == sum(due.values())


def test_persons_are_requested_once(spark):
    ws, tables = Workspace.fresh(spark, "requests"), data_dir("sf0.001")
    first = jobs.request_person_reconciliation(spark, tables, workspace=ws).count()
    assert first and ws.requests.read().count() == first
    assert jobs.request_person_reconciliation(spark, tables, workspace=ws).count() == 0
    assert ws.requests.read().count() == first


def test_each_partition_of_a_topic_has_its_own_mark(spark):
    rows = [(s, p) for p in (0, 1) for s in range(4 if p else 9)]
    log = spark.createDataFrame(rows, "seq long, partition int")
    mark = raised_mark(log.filter("partition = 0"), None)
    assert mark == {"0": 8} and above_mark(log, mark).count() == 4
    assert raised_mark(log, mark) == {"0": 8, "1": 3}
    assert above_mark(log, {"0": 8, "1": 1}).count() == 2


def _log(spark, *values):
    now = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(k, "k", v, now) for k, v in enumerate(values)],
                                 "seq long, msg_key string, value string, published_at timestamp")


CHANGE = ('{"@event_name": "vedtaksperiode_endret", "@opprettet": "%s", "fødselsnummer": "1", '
          '"organisasjonsnummer": "2", "vedtaksperiodeId": "3", "gjeldendeTilstand": "A"}')


def test_only_json_objects_are_routed(spark):
    # Messages made up for this test: single quotes, and text after the object.
    good = CHANGE % "2024-01-01T00:00"
    log = _log(spark, good, good + " \n", good + " x", good.replace('"', "'"))
    assert {r.seq for r in route_messages(log).collect()} == {0, 1}


def test_line_ends_are_no_part_of_times_and_ids(spark):
    snapshot = ('{"@event_name": "person_avstemt", "@id": "%s", "@opprettet": "2024-01-01T00:00", '
                '"fødselsnummer": "1", "arbeidsgivere": []}')
    name = "0" * 8 + "-0000-0000-0000-" + "0" * 12
    assert parse_state_changes(_log(spark, CHANGE % "2024-01-01T00:00\\n", CHANGE % "2024-01-01T00:00")).count() == 1
    assert parse_snapshots(_log(spark, snapshot % (name + "\\n"), snapshot % name)).count() == 1


def test_a_rule_for_nights_is_a_rule(spark):
    log = _log(spark, CHANGE % "2024-01-01T00:00", (CHANGE % "2024-01-01T00:00").replace('"A"', '"B"'))
    policy = spark.createDataFrame([("A", "night"), ("B", None)], "state string, rule string")
    assert [r.state for r in A.unknown_states(log, policy).collect()] == ["B"]


def test_reports_shuffle_no_message_texts(spark):
    log, policy = (read_table(spark, data_dir("sf0.001"), n) for n in ("messages", "reminder_policy"))
    for report in (A.message_rate_hourly(log), A.message_rate_sliding(log), A.policy_coverage(log, policy),
                   A.approx_distinct_daily(log), A.period_owner_conflicts(log)):
        plan = report._jdf.queryExecution().optimizedPlan().toString()
        for line in plan.splitlines():
            assert "Aggregate" not in line or "payload" not in line and " value#" not in line
