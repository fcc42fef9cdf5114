"""Select, send, record and reschedule reminders on the stored rows.

A stored row is due at ``as_of`` when its state is not an end state and
``next_due <= as_of``.  Sending a reminder raises the row's count, sets
``last_reminded_at`` and schedules the next one from the send time, so the
same row is not due again at the same ``as_of``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewatch.functions import due_rules as R
from casewatch.functions.timestamps import iso_text
from casewatch.operators.fold import fold
from casewatch.operators.policy import with_policy
from casewatch.operators.schedule import DEFAULT_SEED, anchor_columns, due_expression
from casewatch.schemas import CURRENT_ROW_COLUMNS


def _ts(value) -> F.Column:
    if isinstance(value, F.Column):
        return value
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(value)).cast("timestamp_ntz")


def due_rows(state: DataFrame, policy: DataFrame, as_of) -> DataFrame:
    """Non-terminal stored rows whose due time has come (equality is due).

    The due-time predicate is applied before the policy join so it reaches
    the Parquet scan of a state version sorted by ``next_due``.
    """
    candidates = state.filter(F.col("next_due") <= _ts(as_of))
    return with_policy(candidates, policy).filter(~F.col("is_terminal"))


def due_reminders(state: DataFrame, policy: DataFrame, as_of, limit: int | None = None) -> DataFrame:
    out = due_rows(state, policy, as_of).select(
        "period_id", "person_id", "org_id", "state", "next_due", "reminder_count")
    out = out.orderBy("next_due", "period_id")
    return out.limit(limit) if limit is not None else out


def reminder_messages(due: DataFrame) -> DataFrame:
    """Keyed JSON reminder messages; each carries period id, change time and
    count so a consumer can drop at-least-once duplicates."""
    value = F.to_json(F.struct(
        F.col("period_id"), F.col("person_id"), F.col("org_id"), F.col("state"),
        iso_text(F.col("changed_at")).alias("changed_at"),
        F.col("reminder_count"), iso_text(F.col("next_due")).alias("due_at")))
    return due.select("period_id", F.col("person_id").alias("msg_key"), value.alias("value"))


def publish_reminders(state: DataFrame, policy: DataFrame, as_of) -> DataFrame:
    return reminder_messages(due_rows(state, policy, as_of))


def reminded_state(state: DataFrame, policy: DataFrame, as_of, seed=DEFAULT_SEED) -> DataFrame:
    """The stored rows after sending every due reminder at ``as_of``."""
    as_of_col = _ts(as_of)
    ruled = with_policy(state, policy)
    is_due = (F.col("next_due") <= as_of_col) & ~F.col("is_terminal")
    new_count = F.col("reminder_count") + 1
    next_due = R.due_time(F.col("rule"), F.col("lo_hours"), F.col("hi_hours"), as_of_col,
                          R.anchor_fraction_nanos(F.lit(False), F.lit(0), as_of_col), seed,
                          [F.col("period_id"), F.col("state"), new_count])
    due = F.col("_due")
    out = (ruled.withColumn("_due", is_due)
           .withColumn("next_due", F.when(due, next_due).otherwise(F.col("next_due")))
           .withColumn("last_reminded_at", F.when(due, as_of_col)
                       .otherwise(F.col("last_reminded_at")))
           .withColumn("reminder_count", F.when(due, new_count)
                       .otherwise(F.col("reminder_count"))))
    return out.select(*state.columns)


def send_due_reminders(state: DataFrame, policy: DataFrame, as_of) -> DataFrame:
    """The reminders sent at ``as_of``, one per due period."""
    return due_rows(state, policy, as_of).select(
        "period_id", "person_id", "org_id", "state", "changed_at",
        F.col("next_due").alias("due_at"), "reminder_count")


def _unique_sends(sends: DataFrame) -> DataFrame:
    """Published reminders with repeated message ids counted once."""
    return sends.dropDuplicates(["message_id"])


def record_reminders(state: DataFrame, sends: DataFrame, policy: DataFrame,
                     seed=DEFAULT_SEED) -> DataFrame:
    """Fold published reminders into the stored rows.

    A send applies when it is about the stored change (same period and change
    time) and its count is at least the stored count.  The result has the new
    count, last reminder time and due time, plus ``updated``.
    """
    # Pre-aggregate per (period, change, count) so a period with many copies
    # or resends reaches the join as a handful of rows.
    per_count = (_unique_sends(sends)
                 .groupBy("period_id", "changed_at", "reminder_count")
                 .agg(F.max("sent_at").alias("sent_at"))
                 .withColumnRenamed("changed_at", "send_changed_at")
                 .withColumnRenamed("reminder_count", "send_count"))
    stored = state.select("period_id", "changed_at", "reminder_count")
    applicable = (per_count.join(stored, "period_id")
                  .filter((F.col("send_changed_at") == F.col("changed_at"))
                          & (F.col("send_count") >= F.col("reminder_count")))
                  .groupBy("period_id")
                  .agg(F.max("send_count").alias("max_count"), F.max("sent_at").alias("last_sent")))
    joined = with_policy(state.join(applicable, "period_id", "left"), policy)
    updated = F.col("max_count").isNotNull()
    new_count = F.col("max_count") + 1
    anchor = F.col("last_sent")
    next_due = R.due_time(F.col("rule"), F.col("lo_hours"), F.col("hi_hours"), anchor,
                          R.anchor_fraction_nanos(F.lit(False), F.lit(0), anchor), seed,
                          [F.col("period_id"), F.col("state"), new_count])
    return joined.select(
        *[c for c in state.columns if c not in ("reminder_count", "last_reminded_at", "next_due")],
        F.when(updated, new_count).otherwise(F.col("reminder_count")).cast("int").alias("reminder_count"),
        F.when(updated, anchor).otherwise(F.col("last_reminded_at")).alias("last_reminded_at"),
        F.when(updated, next_due).otherwise(F.col("next_due")).alias("next_due"),
        updated.alias("updated"))


def with_logged_due(state: DataFrame, due_log: DataFrame, as_of) -> DataFrame:
    """Add ``logged_due``, the due time that a log of past writes gives for the row as it is, and use it.

    Of the entries stored by ``as_of`` about the row's change and count, the newest counts.
    """
    key = ["period_id", "changed_at", "reminder_count"]
    newest = (due_log.filter((F.col("stored_at") <= _ts(as_of)) & F.col("next_due").isNotNull())
              .groupBy(*key).agg(F.max_by("next_due", "log_id").alias("logged_due")))
    return state.join(newest, key, "left").withColumn("next_due", F.coalesce("logged_due", "next_due"))


def recompute_flagged(state: DataFrame, policy: DataFrame, seed=DEFAULT_SEED) -> DataFrame:
    """Every stored row, flagged rows rescheduled with their flag cleared;
    ``old_due`` keeps the previous due time and ``was_flagged`` marks them."""
    ruled = with_policy(anchor_columns(state), policy)
    flagged = F.coalesce(F.col("recompute"), F.lit(False))
    return ruled.select(
        *[c for c in state.columns if c not in ("next_due", "recompute")],
        F.col("next_due").alias("old_due"),
        F.when(flagged, due_expression(seed)).otherwise(F.col("next_due")).alias("next_due"),
        F.lit(False).alias("recompute"),
        flagged.alias("was_flagged"))


def apply_replies(state: DataFrame, replies: DataFrame, policy: DataFrame,
                  seed=DEFAULT_SEED) -> DataFrame:
    """Apply replies (actual state and time of a period) as upserts.

    A reply applies only to a stored row with the same period, person and
    employer.  Returns the folded rows of the stored periods that had an
    applicable reply; ``is_stored`` false means a reply won.
    """
    keys = ["period_id", "person_id", "org_id"]
    applicable = replies.join(state.select(*keys), keys, "left_semi")
    touched = state.join(applicable.select("period_id").distinct(), "period_id", "left_semi")
    ops = applicable.select(
        "seq", F.lit(0).alias("employer_pos"), F.lit(0).alias("phase"), F.lit(0).alias("item_pos"),
        F.lit("upsert").alias("op"), "period_id", "person_id", "org_id", "state",
        "changed_at", "changed_at_nanos", "payload")
    return fold(ops, touched, policy, seed)


def merge_rows(state: DataFrame, changed: DataFrame) -> DataFrame:
    """Replace stored rows by period id with ``changed`` rows."""
    cols = CURRENT_ROW_COLUMNS + ["created_at"]
    changed = changed.select(*[c for c in cols if c in changed.columns])
    kept = state.join(changed.select("period_id"), "period_id", "left_anti")
    return kept.select(*cols).unionByName(changed, allowMissingColumns=True)
