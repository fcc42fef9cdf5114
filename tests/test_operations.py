import pytest
from pyspark.sql import functions as F

from casewatch.operators import changelog as C
from casewatch.operators import messages as M
from casewatch.operators.fold import fold
from casewatch.plans.workspace import Workspace
from casewatch.schemas import MESSAGES
from casewatch.sources.tables import read_table
from tests.conftest import data_dir


def plain(df):
    return sorted(map(str, df.distinct().collect()))


@pytest.fixture(scope="module")
def messages(spark):
    # Message texts made up for the test, next to real ones.
    odd = ['{"@event_name":"vedtaksperiode_forkastet","vedtaksperiodeId":"p"}{"b":1}',
           '{"@event_name":"vedtaksperiode_forkastet","vedtaksperiodeId":"p"}}',
           '{"@event_name":"vedtaksperiode_forkastet","vedtaksperiodeId":"p"} ',
           '{"@event_name":"vedtaksperiode_forkastet"}']
    made = spark.createDataFrame([(-k, None, text, None) for k, text in enumerate(odd, 1)], MESSAGES)
    return read_table(spark, data_dir("sf0.01"), "messages").unionByName(made)


def test_one_pass_gives_all_operations_and_problems(spark, messages):
    ops = Workspace.fresh(spark, "operations").kept(C.read_operations(messages), "operations")
    log = C.changelog(messages)
    assert plain(ops.filter("op is not null").select(*log.columns)) == plain(log)
    rejected = M.rejected_messages(messages, with_text=True)
    assert plain(C.rejected_operations(ops).select(*rejected.columns)) == plain(rejected)
    assert {r.seq for r in ops.filter("seq < 0").collect()} == {-3, -4}  # joined and overlong objects aren't handled


def test_fold_reads_message_text_once(spark, messages):
    policy = read_table(spark, data_dir("sf0.01"), "reminder_policy")
    ops = Workspace.fresh(spark, "operations").kept(C.read_operations(messages), "operations")
    plan = fold(ops, None, policy)._jdf.queryExecution().optimizedPlan().toString()
    assert "from_json" not in plan
    one_pass = C.read_operations(read_table(spark, data_dir("sf0.01"), "messages"))
    assert one_pass._jdf.queryExecution().optimizedPlan().toString().count("Relation") == 1


def test_snapshot_of_one_kind_only(messages):
    ops = C.read_operations(messages, ("snapshot",))
    assert {r.kind for r in ops.select("kind").distinct().collect()} == {"snapshot"}
    assert ops.filter(F.col("op").isNotNull()).count() == C.changelog(messages, False, ("snapshot",)).count()


def test_periods_given_as_strings_are_rejected(spark):
    # Message texts made up for the test.
    period = '{"id":"p","tilstand":"A","oppdatert":"2024-01-01T10:00"}'
    text = ('{"@event_name":"person_avstemt","@opprettet":"2024-01-01T10:00","fødselsnummer":"1",'
            '"@id":"00000000-0000-0000-0000-000000000000","arbeidsgivere":[{"organisasjonsnummer":"2",'
            '"forkastedeVedtaksperioder":[],"utbetalinger":[],"note":"{","vedtaksperioder":[%s]}]}')
    quoted = '" ' + period.replace('"', '\\"') + '"'
    log = spark.createDataFrame([(1, None, text % period, None), (2, None, text % quoted, None)], MESSAGES)
    assert [r.seq for r in M.parse_snapshots(log).collect()] == [1]
    assert [r.seq for r in M.rejected_messages(log).collect()] == [2]


def test_changelog_shuffles_no_message_text(messages):
    plan = C.build_changelog(messages)._jdf.queryExecution().executedPlan().toString()
    assert all("payload" not in line for line in plan.splitlines() if "Exchange" in line)
