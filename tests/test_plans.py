"""Physical plans: broadcast policy, no Python in the fold, pushed-down filters."""

from casewatch.operators import changelog as C
from casewatch.operators import reminders as REM
from casewatch.operators.fold import fold
from casewatch.sources.tables import read_table
from tests.conftest import data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fold_plan_broadcasts_policy_and_has_no_python(spark):
    tables = data_dir("sf0.01")
    messages = read_table(spark, tables, "messages")
    policy = read_table(spark, tables, "reminder_policy")
    plan = plan_text(fold(C.changelog(messages, distinct=False), None, policy))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEval" not in plan


def test_due_filter_reaches_the_scan(spark):
    tables = data_dir("sf0.01")
    state = read_table(spark, tables, "reminder_state")
    policy = read_table(spark, tables, "reminder_policy")
    due = REM.due_reminders(state, policy, "2024-02-15 00:00:00")
    plan = due._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(next_due), LessThanOrEqual(next_due" in plan


def test_scan_reads_only_needed_columns(spark):
    tables = data_dir("sf0.01")
    state = read_table(spark, tables, "reminder_state")
    plan = plan_text(state.select("period_id", "next_due").filter("next_due is not null"))
    assert "ReadSchema: struct<period_id:string,next_due:timestamp_ntz>" in plan
