"""The replaceable reminder policy: rule lookup, end states and checks.

The policy is a table with one row per state: ``rule`` (jitter, fixed,
business, never, or null for no rule), ``lo_hours``/``hi_hours`` and
``is_terminal``.  States absent from it, or with a null rule, get the night
rule.  Matching is exact: case, white space and Unicode form all matter.

The policy is a configuration table whose size is bounded by the number of
states, not by the data, so it is broadcast once its row count has been
checked; a policy over the limit is joined by shuffle instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewatch.functions.due_rules import RULE_KINDS

# Largest policy broadcast to every task; larger tables are shuffle-joined.
MAX_BROADCAST_POLICY_ROWS = 100_000

_VALID_RULES = ("jitter", "fixed", "business", "never", "night")


def policy_lookup(policy: DataFrame, max_rows: int = MAX_BROADCAST_POLICY_ROWS) -> DataFrame:
    """One row per state with a normalised rule, ready to join.

    Duplicate states (reported by :func:`policy_validation`) resolve to the
    smallest ``(rule, lo_hours, hi_hours, is_terminal)`` so the lookup never
    multiplies rows.
    """
    cached = getattr(policy, "_checked_lookup", None)
    if cached is not None and cached[0] == max_rows:
        return cached[1]
    picked = (policy.filter(F.col("state").isNotNull())
              .groupBy("state")
              .agg(F.min(F.struct("rule", "lo_hours", "hi_hours", "is_terminal")).alias("p"))
              .select(F.col("state").alias("policy_state"),
                      F.col("p.rule").alias("policy_rule"),
                      F.col("p.lo_hours").alias("policy_lo"),
                      F.col("p.hi_hours").alias("policy_hi"),
                      F.col("p.is_terminal").alias("policy_terminal")))
    lookup = F.broadcast(picked) if picked.count() <= max_rows else picked
    # One size check per policy DataFrame: later lookups of the same policy
    # in a job reuse the checked plan.
    policy._checked_lookup = (max_rows, lookup)
    return lookup


def with_policy(df: DataFrame, policy: DataFrame, state_col: str = "state",
                lookup: DataFrame | None = None) -> DataFrame:
    """Attach ``rule``, ``lo_hours``, ``hi_hours`` and ``is_terminal``."""
    lookup = lookup if lookup is not None else policy_lookup(policy)
    joined = df.join(lookup, F.col(state_col) == F.col("policy_state"), "left")
    has_rule = F.col("policy_rule").isNotNull()
    return (joined
            .withColumn("rule", F.coalesce(F.col("policy_rule"), F.lit("night")))
            .withColumn("lo_hours", F.when(has_rule, F.col("policy_lo")))
            .withColumn("hi_hours", F.when(has_rule, F.col("policy_hi")))
            .withColumn("is_terminal", F.coalesce(F.col("policy_terminal"), F.lit(False)))
            .drop("policy_state", "policy_rule", "policy_lo", "policy_hi", "policy_terminal"))


def assign_policy(state: DataFrame, policy: DataFrame) -> DataFrame:
    return with_policy(state, policy).select("period_id", "state", "rule", "lo_hours", "hi_hours")


def flag_terminal(state: DataFrame, policy: DataFrame) -> DataFrame:
    return with_policy(state, policy).select("period_id", "state", "is_terminal")


def open_rows(state: DataFrame, policy: DataFrame) -> DataFrame:
    """Stored rows whose state is not an end state, with their rule."""
    return with_policy(state, policy).filter(~F.col("is_terminal"))


def policy_validation(policy: DataFrame) -> DataFrame:
    """One row per (state, problem) found in a candidate policy."""
    rule, lo, hi = F.col("rule"), F.col("lo_hours"), F.col("hi_hours")
    dup = (policy.filter(F.col("state").isNotNull()).groupBy("state").count()
           .filter(F.col("count") > 1).select("state", F.lit("duplicate_state").alias("problem")))
    bad_range = (((rule == "jitter") & (lo.isNull() | hi.isNull() | (lo < 0) | (lo > hi)))
                 | ((rule == "fixed") & (lo.isNull() | (lo < 0))))
    per_row = policy.select(
        "state",
        F.array_compact(F.array(
            F.when(rule.isNotNull() & ~rule.isin(*_VALID_RULES), F.lit("unknown_rule")),
            F.when(F.coalesce(bad_range, F.lit(False)), F.lit("bad_range")),
            F.when(F.col("state").isNull(), F.lit("null_state")),
        )).alias("problems"))
    row_problems = per_row.select("state", F.explode("problems").alias("problem"))
    return row_problems.unionByName(dup).distinct()


def policy_change_impact(state: DataFrame, current: DataFrame, candidate: DataFrame) -> DataFrame:
    """Per state, live stored rows whose (rule, lo, hi) differs between policies."""
    live = open_rows(state.select("period_id", "state"), current).select(
        "period_id", "state", F.col("rule").alias("old_rule"),
        F.col("lo_hours").alias("old_lo"), F.col("hi_hours").alias("old_hi"))
    both = with_policy(live, candidate).select(
        "state", "old_rule", F.col("rule").alias("new_rule"), "old_lo", "old_hi",
        F.col("lo_hours").alias("new_lo"), F.col("hi_hours").alias("new_hi"))
    differs = ~(F.col("old_rule").eqNullSafe(F.col("new_rule"))
                & F.col("old_lo").eqNullSafe(F.col("new_lo"))
                & F.col("old_hi").eqNullSafe(F.col("new_hi")))
    return (both.filter(differs)
            .groupBy("state", "old_rule", "new_rule", "old_lo", "old_hi", "new_lo", "new_hi")
            .agg(F.count("*").alias("rows")))


def compare_candidate(state: DataFrame, current: DataFrame, candidate: DataFrame) -> DataFrame:
    """Both policies state by state: problems, both rules, and the open stored rows concerned."""
    problems = policy_validation(candidate).groupBy("state").agg(F.sort_array(F.collect_set("problem")).alias("problems"))
    names = current.select("state").union(candidate.select("state")).filter("state is not null").distinct()
    sides = ["rule", "lo_hours", "hi_hours", "is_terminal"]
    old = with_policy(names, current).select("state", F.struct(*sides).alias("old"))
    both = with_policy(old, candidate).select("state", "old", F.struct(*sides).alias("new"))
    verdict = (F.when(F.size("problems") > 0, "invalid").when(F.col("old") != F.col("new"), "changed").otherwise("same"))
    stored = state.groupBy("state").agg(F.count("*").alias("rows"))
    rows = (both.join(problems, "state", "left").join(stored, "state", "left")
            .withColumn("problems", F.coalesce("problems", F.array().cast("array<string>")))
            .withColumn("verdict", verdict)
            .withColumn("new", F.when(F.col("verdict") != "invalid", F.col("new"))))
    return rows.select(
        "state", "verdict", "problems", F.col("old.rule").alias("old_rule"), F.col("new.rule").alias("new_rule"),
        F.col("old.lo_hours").alias("old_lo"), F.col("new.lo_hours").alias("new_lo"),
        F.col("old.hi_hours").alias("old_hi"), F.col("new.hi_hours").alias("new_hi"),
        F.col("old.is_terminal").alias("old_terminal"), F.col("new.is_terminal").alias("new_terminal"),
        F.when(F.col("old.is_terminal"), 0).otherwise(F.coalesce("rows", F.lit(0))).cast("bigint").alias("open_rows"))


__all__ = ["compare_candidate",
           "RULE_KINDS", "policy_lookup", "with_policy", "assign_policy", "flag_terminal",
           "open_rows", "policy_validation", "policy_change_impact"]
