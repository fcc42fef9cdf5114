"""Next-due-time calculation over whole tables or streams.

``schedule`` adds ``next_due`` to any DataFrame with a state and an anchor
time.  The policy lookup is one broadcast hash join and the rule itself is a
single ``CASE WHEN`` of built-in expressions, so the whole computation stays
inside whole-stage code generation with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewatch.functions import due_rules as R
from casewatch.operators.policy import with_policy

DEFAULT_SEED = 0


def anchor_columns(df: DataFrame) -> DataFrame:
    """``anchor = coalesce(last_reminded_at, changed_at)`` and its nanosecond."""
    anchor = F.coalesce(F.col("last_reminded_at"), F.col("changed_at"))
    return (df.withColumn("anchor", anchor)
              .withColumn("anchor_nanos", R.anchor_fraction_nanos(
                  F.col("last_reminded_at").isNull(), F.col("changed_at_nanos"), F.col("anchor"))))


def draw_keys(count: Column | None = None) -> list[Column]:
    return [F.col("period_id"), F.col("state"),
            count if count is not None else F.col("reminder_count")]


def due_expression(seed=DEFAULT_SEED, anchor: str = "anchor", nanos: str = "anchor_nanos",
                   count: Column | None = None) -> Column:
    return R.due_time(F.col("rule"), F.col("lo_hours"), F.col("hi_hours"), F.col(anchor),
                      F.col(nanos), seed, draw_keys(count))


def schedule(df: DataFrame, policy: DataFrame, seed=DEFAULT_SEED, lookup: DataFrame | None = None,
             anchor: str = "anchor", nanos: str = "anchor_nanos",
             count: Column | None = None) -> DataFrame:
    """Attach the rule and set ``next_due`` from ``anchor`` (and ``nanos``)."""
    ruled = with_policy(df, policy, lookup=lookup)
    return ruled.withColumn("next_due", due_expression(seed, anchor, nanos, count))


def schedule_due_times(state: DataFrame, policy: DataFrame, seed=DEFAULT_SEED) -> DataFrame:
    """Every stored row's due time recomputed under the policy."""
    base = anchor_columns(state.drop("next_due"))
    return schedule(base, policy, seed).select("period_id", "state", "rule", "anchor", "next_due")


def _rule_rows(state: DataFrame, policy: DataFrame, rule: str, seed) -> DataFrame:
    base = anchor_columns(state.drop("next_due"))
    return schedule(base, policy, seed).filter(F.col("rule") == rule)


def due_fixed(state: DataFrame, policy: DataFrame) -> DataFrame:
    return _rule_rows(state, policy, "fixed", DEFAULT_SEED).select("period_id", "anchor", "next_due")


def due_jittered(state: DataFrame, policy: DataFrame, seed=DEFAULT_SEED) -> DataFrame:
    return _rule_rows(state, policy, "jitter", seed).select("period_id", "anchor", "next_due")


def due_business_hours(state: DataFrame, policy: DataFrame, seed=DEFAULT_SEED) -> DataFrame:
    return _rule_rows(state, policy, "business", seed).select("period_id", "anchor", "next_due")


def due_night_window(state: DataFrame, policy: DataFrame, seed=DEFAULT_SEED) -> DataFrame:
    return _rule_rows(state, policy, "night", seed).select("period_id", "anchor", "next_due")


def due_never(state: DataFrame, policy: DataFrame) -> DataFrame:
    return _rule_rows(state, policy, "never", DEFAULT_SEED).select("period_id", "state", "next_due")


def due_time_audit(state: DataFrame, policy: DataFrame) -> DataFrame:
    """Stored rows whose due time no draw of their rule could have produced."""
    base = with_policy(anchor_columns(state), policy)
    ok = R.consistent_with_rule(F.col("rule"), F.col("lo_hours"), F.col("hi_hours"),
                                F.col("anchor"), F.col("anchor_nanos"), F.col("next_due"))
    return base.filter(~ok).select("period_id", "state", "rule", "anchor", "next_due")
