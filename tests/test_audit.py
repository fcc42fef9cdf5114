"""due_time_audit against enumerating every draw of every rule."""

from pyspark.sql import functions as F

from casewatch.functions import due_rules as R
from casewatch.operators.policy import with_policy
from casewatch.operators.schedule import anchor_columns
from casewatch.plans import jobs
from casewatch.sources.tables import read_table
from tests.conftest import data_dir


def _possible_dues(ruled):
    """Every due time each row's rule allows, one row per draw."""
    hours = F.explode(F.sequence(F.lit(0), F.lit(199))).alias("h")
    minutes = F.explode(F.sequence(F.lit(0), F.lit(59))).alias("m")
    grid = ruled.select("*", hours).select("*", minutes)
    anchor, nanos = F.col("anchor"), F.col("anchor_nanos")
    h, m, rule = F.col("h"), F.col("m"), F.col("rule")
    candidate = (
        F.when((rule == "fixed") & (h == 0) & (m == 0), R.due_fixed(anchor, F.col("lo_hours")))
        .when((rule == "jitter") & (h >= F.col("lo_hours")) & (h <= F.col("hi_hours")),
              R.jitter_at(anchor, h, m))
        .when((rule == "business") & (h <= 1), R.business_at(anchor, nanos, h, m))
        .when((rule == "never") & (h == 0) & (m == 0), R.due_never())
        .when(~rule.isin("fixed", "jitter", "business", "never") & h.isin(*R.NIGHT_HOURS),
              R.night_at(anchor, h, m)))
    return grid.select("period_id", candidate.alias("candidate")).filter(
        F.col("candidate").isNotNull())


def test_audit_matches_enumeration(spark):
    for scale in ("sf0.01", "odd"):
        tables = data_dir(scale)
        state = read_table(spark, tables, "reminder_state")
        policy = read_table(spark, tables, "reminder_policy")
        ruled = with_policy(anchor_columns(state), policy)
        allowed = _possible_dues(ruled).join(
            state.select("period_id", "next_due"), "period_id").filter(
            F.col("candidate") == F.col("next_due")).select("period_id").distinct()
        expected = {r.period_id for r in state.join(allowed, "period_id", "left_anti")
                    .select("period_id").collect()}
        got = {r.period_id for r in jobs.due_time_audit(spark, tables).collect()}
        assert got == expected, scale
        assert len(got) > 0
