"""The public operators under one roof, one function per operation.

Sources and sinks, parsing, changelog, scheduling, keyed state and reminders,
each a DataFrame-to-DataFrame function (sinks write).  The same functions run
on batch DataFrames and inside streaming micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from casewatch.operators import analytics as _analytics
from casewatch.operators import changelog as _changelog
from casewatch.operators import fold as _fold
from casewatch.operators import messages as _messages
from casewatch.operators import payments as _payments
from casewatch.operators import persons as _persons
from casewatch.operators import policy as _policy
from casewatch.operators import reminders as _reminders
from casewatch.operators import schedule as _schedule
from casewatch.sources.jdbc import export_state_jdbc, read_state_jdbc
from casewatch.sources.log import read_events, read_events_kafka
from casewatch.sources.store import BatchSink, VersionedTable, publish_to_kafka

# --- sources and sinks ------------------------------------------------------------


def read_state(table: VersionedTable, version: int | None = None) -> DataFrame:
    """A version of the keyed state (the latest by default)."""
    return table.read(version)


def write_state(df: DataFrame, table: VersionedTable, version: int | None = None,
                high_water_mark: int | None = None) -> int:
    """Write ``df`` as a new state version and commit it."""
    return table.write(df, version=version, high_water_mark=high_water_mark)


# --- filters, projections and JSON ---------------------------------------------------

route_events = _messages.route_messages
parse_state_changes = _messages.parse_state_changes
parse_discards = _messages.parse_discards
parse_snapshots = _messages.parse_snapshots
parse_replies = _messages.reply_rows
rejected_events = _messages.rejected_messages
flag_terminal = _policy.flag_terminal

# --- arrays and set operations ----------------------------------------------------------


def snapshot_upserts(events: DataFrame) -> DataFrame:
    return _changelog.snapshot_upserts(_messages.snapshot_rows(events))


def snapshot_deletes(events: DataFrame) -> DataFrame:
    return _changelog.snapshot_deletes(_messages.snapshot_rows(events))


build_changelog = _changelog.build_changelog

# --- due times --------------------------------------------------------------------------

assign_policy = _policy.assign_policy
due_fixed = _schedule.due_fixed
due_jittered = _schedule.due_jittered
due_business_hours = _schedule.due_business_hours
due_night_window = _schedule.due_night_window
due_never = _schedule.due_never
schedule_due_times = _schedule.schedule_due_times
unknown_states = _analytics.unknown_states
policy_validation = _policy.policy_validation


def schedule(df: DataFrame, policy: DataFrame, seed=_schedule.DEFAULT_SEED) -> DataFrame:
    """Add ``rule`` and ``next_due`` to rows with a state and an anchor time
    (``coalesce(last_reminded_at, changed_at)``)."""
    return _schedule.schedule(_schedule.anchor_columns(df), policy, seed)


# --- keyed state --------------------------------------------------------------------------


def upsert_state(state: DataFrame, events: DataFrame, policy: DataFrame,
                 seed=_schedule.DEFAULT_SEED) -> DataFrame:
    """Apply valid state changes: one row per period, newer change wins."""
    return _fold.fold(_changelog.changelog(events, distinct=False, kinds=("state_change",)),
                      state, policy, seed)


def delete_state(state: DataFrame, events: DataFrame) -> DataFrame:
    """Remove the periods named by valid discards."""
    discarded = _messages.parse_discards(events).select("period_id").distinct()
    return state.join(discarded, "period_id", "left_anti")


def reconcile(state: DataFrame, events: DataFrame, policy: DataFrame,
              seed=_schedule.DEFAULT_SEED) -> DataFrame:
    """Patch the state from valid person snapshots."""
    return _fold.fold(_changelog.changelog(events, distinct=False, kinds=("snapshot",)),
                      state, policy, seed)


def maintain_state(events: DataFrame, state: DataFrame | None, policy: DataFrame,
                   seed=_schedule.DEFAULT_SEED) -> DataFrame:
    """Apply the whole mixed log in order; one current row per period."""
    return _fold.fold(_changelog.changelog(events, distinct=False), state, policy, seed)


# --- reminders, persons, payments -------------------------------------------------------------

due_reminders = _reminders.due_reminders
record_reminders = _reminders.record_reminders
recompute_flagged = _reminders.recompute_flagged
publish_reminders = _reminders.publish_reminders
reminded_state = _reminders.reminded_state
person_activity = _persons.person_activity
due_persons = _persons.due_persons
payment_status = _payments.payment_status


def apply_not_reminded(state: DataFrame, events: DataFrame, policy: DataFrame,
                       seed=_schedule.DEFAULT_SEED) -> DataFrame:
    """Apply "reminder did not fit" replies as upserts onto matching stored rows."""
    return _reminders.apply_replies(state, _messages.reply_rows(events, distinct=False),
                                    policy, seed)


__all__ = [
    "read_events", "read_events_kafka", "read_state", "write_state", "read_state_jdbc",
    "export_state_jdbc", "publish_to_kafka", "BatchSink", "VersionedTable",
    "route_events", "parse_state_changes", "parse_discards", "parse_snapshots", "parse_replies",
    "rejected_events", "flag_terminal", "snapshot_upserts", "snapshot_deletes", "build_changelog",
    "assign_policy", "due_fixed", "due_jittered", "due_business_hours", "due_night_window",
    "due_never", "schedule", "schedule_due_times", "unknown_states", "policy_validation",
    "upsert_state", "delete_state", "reconcile", "maintain_state", "due_reminders",
    "record_reminders", "recompute_flagged", "publish_reminders", "reminded_state",
    "person_activity", "due_persons", "payment_status", "apply_not_reminded",
]
