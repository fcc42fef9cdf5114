"""Policy checks and change impact on a made-up candidate policy."""

from pyspark.sql import functions as F

from casewatch.operators.policy import policy_change_impact, policy_validation, with_policy
from casewatch.schemas import REMINDER_POLICY
from casewatch.sources.tables import read_table
from tests.conftest import data_dir


def test_validation_reports_each_problem(spark):
    # Made-up candidate policy with one mistake of every kind.
    rows = [("A", "jitter", 5, 1, False), ("B", "fixed", None, None, False),
            ("C", "hourly", None, None, False), ("D", "never", None, None, True),
            ("D", "never", None, None, True), (None, "fixed", 1, 1, False),
            ("E", "jitter", -1, 3, False), ("F", None, None, None, True)]
    got = {tuple(r) for r in policy_validation(spark.createDataFrame(rows, REMINDER_POLICY))
           .collect()}
    assert got == {("A", "bad_range"), ("B", "bad_range"), ("C", "unknown_rule"),
                   ("D", "duplicate_state"), (None, "null_state"), ("E", "bad_range")}


def test_given_policy_is_clean_and_changes_nothing(spark):
    tables = data_dir("sf0.01")
    policy = read_table(spark, tables, "reminder_policy")
    state = read_table(spark, tables, "reminder_state")
    assert policy_validation(policy).count() == 0
    assert policy_change_impact(state, policy, policy).count() == 0


def test_change_impact_counts_changed_rows(spark):
    tables = data_dir("sf0.01")
    policy = read_table(spark, tables, "reminder_policy")
    state = read_table(spark, tables, "reminder_state")
    # Made-up candidate: one fixed state becomes jitter 2..3, one jitter range widens.
    candidate = (policy
                 .withColumn("rule", F.when(F.col("state") == "AVVENTER_HISTORIKK", "jitter")
                             .otherwise(F.col("rule")))
                 .withColumn("lo_hours", F.when(F.col("state") == "AVVENTER_HISTORIKK", 2)
                             .otherwise(F.col("lo_hours")))
                 .withColumn("hi_hours", F.when(F.col("state") == "AVVENTER_HISTORIKK", 3)
                             .when(F.col("state") == "AVVENTER_GODKJENNING", 200)
                             .otherwise(F.col("hi_hours"))))
    open_rows = with_policy(state, policy).filter(~F.col("is_terminal"))
    expected = {r.state: r["count"] for r in open_rows.filter(
        F.col("state").isin("AVVENTER_HISTORIKK", "AVVENTER_GODKJENNING"))
        .groupBy("state").count().collect()}
    got = {r.state: r.rows for r in policy_change_impact(state, policy, candidate).collect()}
    assert got == expected
    assert len(got) > 0
