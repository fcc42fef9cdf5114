"""The runnable jobs: each reads the tables from a folder and returns a DataFrame.

Every job has the signature ``job(spark, tables_dir, **parameters)`` with
documented defaults, reads only the tables it needs through explicit schemas,
and composes operators from :mod:`casewatch.operators`.  Jobs that maintain
state write a new version into a :class:`~casewatch.plans.workspace.Workspace`
on the shared file system (quarantined messages, published messages and state
versions included) and return the rows they wrote, read back from storage so
the caller's lineage starts at the written table.

Default times: stored tables were exported on 2024-02-15, so jobs over the
stored rows default to ``as_of = 2024-02-15 00:00``; jobs over the log alone
default to ``2024-04-01 00:00``.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewatch.operators import analytics as A
from casewatch.operators import changelog as C
from casewatch.operators import messages as M
from casewatch.operators import payments as PAY
from casewatch.operators import persons as PER
from casewatch.operators import policy as POL
from casewatch.operators import reminders as REM
from casewatch.operators import replay as REP
from casewatch.operators import schedule as SCH
from casewatch.operators.fold import fold
from casewatch.operators.latency import send_latency
from casewatch.operators.missed import missed_reminders as find_missed
from casewatch.operators.outcomes import period_outcomes as find_outcomes
from casewatch.plans.workspace import Workspace
from casewatch.schemas import CURRENT_ROW_COLUMNS
from casewatch.sources.landing import land, utc_date
from casewatch.sources.store import VersionedTable, above_mark, raised_mark
from casewatch.sources.tables import read_table, table_path

STORED_AS_OF = "2024-02-15 00:00:00"
LOG_AS_OF = "2024-04-01 00:00:00"
DEFAULT_IDLE = dt.timedelta(days=30)
DEFAULT_SNAPSHOT_WINDOW = dt.timedelta(days=30)
DEFAULT_HORIZON = "2024-02-22 00:00:00"
DEFAULT_FORECAST_HOURS = 48
DEFAULT_SEED = SCH.DEFAULT_SEED

STATE_COLUMNS = CURRENT_ROW_COLUMNS


def _read(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


def _workspace(spark: SparkSession, purpose: str, workspace: Workspace | None) -> Workspace:
    return workspace if workspace is not None else Workspace.fresh(spark, purpose)


def _operations(messages: DataFrame, kinds=C.OPERATION_KINDS) -> DataFrame:
    """The log's operations, read from its text once."""
    return Workspace.fresh(messages.sparkSession, "log").kept(C.read_operations(messages, kinds), "operations")


def _base_version(ws: Workspace, tables_dir: str) -> dict:
    """Version 0 of a workspace is the stored table, adopted in place."""
    last = ws.state.latest()
    if last is None:
        ws.state.adopt(table_path(tables_dir, "reminder_state"), version=0)
        last = ws.state.latest()
    return last


# --- landing ---------------------------------------------------------------------

def land_messages(spark, tables_dir, path: str | None = None):
    """Add the messages to the landed table at ``path`` and return all of it.

    The table is partitioned by arrival date and kept in ``seq`` order; messages that are
    there already aren't added again.  Without a path, a new table is written.
    """
    (messages,) = _read(spark, tables_dir, "messages")
    return land(messages, path or f"{Workspace.fresh(spark, 'landing').root}/messages")


# --- log parsing ----------------------------------------------------------------

def route_messages(spark, tables_dir):
    (messages,) = _read(spark, tables_dir, "messages")
    return M.route_messages(messages)


def parse_state_changes(spark, tables_dir):
    (messages,) = _read(spark, tables_dir, "messages")
    return M.parse_state_changes(messages)


def parse_discards(spark, tables_dir):
    (messages,) = _read(spark, tables_dir, "messages")
    return M.parse_discards(messages)


def parse_snapshots(spark, tables_dir):
    (messages,) = _read(spark, tables_dir, "messages")
    return M.parse_snapshots(messages)


def rejected_messages(spark, tables_dir, workspace: Workspace | None = None):
    """Rejected messages, also written with their text to the quarantine."""
    (messages,) = _read(spark, tables_dir, "messages")
    ws = _workspace(spark, "rejected", workspace)
    ws.quarantine.write(M.rejected_messages(messages, with_text=True), batch_id=0)
    return ws.quarantine.read().select("seq", "kind", "problems")


def rejected_summary(spark, tables_dir):
    (messages,) = _read(spark, tables_dir, "messages")
    return M.rejected_summary(messages)


def duplicate_messages(spark, tables_dir):
    (messages,) = _read(spark, tables_dir, "messages")
    return A.duplicate_messages(messages)


def snapshot_upserts(spark, tables_dir):
    (messages,) = _read(spark, tables_dir, "messages")
    return C.snapshot_upserts(M.snapshot_rows(messages)).select(
        "seq", "employer_pos", "item_pos", "person_id", "org_id", "period_id", "state",
        "changed_at", "changed_at_nanos", "payload")


def snapshot_deletes(spark, tables_dir):
    (messages,) = _read(spark, tables_dir, "messages")
    return C.snapshot_deletes(M.snapshot_rows(messages)).select(
        "seq", "employer_pos", "item_pos", "period_id")


def build_changelog(spark, tables_dir):
    (messages,) = _read(spark, tables_dir, "messages")
    return C.build_changelog(messages)


# --- policy and due times --------------------------------------------------------------

def flag_terminal(spark, tables_dir):
    state, policy = _read(spark, tables_dir, "reminder_state", "reminder_policy")
    return POL.flag_terminal(state, policy)


def assign_policy(spark, tables_dir):
    state, policy = _read(spark, tables_dir, "reminder_state", "reminder_policy")
    return POL.assign_policy(state, policy)


def due_fixed(spark, tables_dir):
    state, policy = _read(spark, tables_dir, "reminder_state", "reminder_policy")
    return SCH.due_fixed(state, policy)


def due_jittered(spark, tables_dir, seed=DEFAULT_SEED):
    state, policy = _read(spark, tables_dir, "reminder_state", "reminder_policy")
    return SCH.due_jittered(state, policy, seed)


def due_business_hours(spark, tables_dir, seed=DEFAULT_SEED):
    state, policy = _read(spark, tables_dir, "reminder_state", "reminder_policy")
    return SCH.due_business_hours(state, policy, seed)


def due_night_window(spark, tables_dir, seed=DEFAULT_SEED):
    state, policy = _read(spark, tables_dir, "reminder_state", "reminder_policy")
    return SCH.due_night_window(state, policy, seed)


def due_never(spark, tables_dir):
    state, policy = _read(spark, tables_dir, "reminder_state", "reminder_policy")
    return SCH.due_never(state, policy)


def schedule_due_times(spark, tables_dir, seed=DEFAULT_SEED):
    state, policy = _read(spark, tables_dir, "reminder_state", "reminder_policy")
    return SCH.schedule_due_times(state, policy, seed)


def due_time_audit(spark, tables_dir):
    state, policy = _read(spark, tables_dir, "reminder_state", "reminder_policy")
    return SCH.due_time_audit(state, policy)


def unknown_states(spark, tables_dir):
    messages, policy = _read(spark, tables_dir, "messages", "reminder_policy")
    return A.unknown_states(messages, policy)


def policy_validation(spark, tables_dir, candidate: DataFrame | None = None):
    (policy,) = _read(spark, tables_dir, "reminder_policy")
    return POL.policy_validation(candidate if candidate is not None else policy)


def policy_coverage(spark, tables_dir):
    messages, policy = _read(spark, tables_dir, "messages", "reminder_policy")
    return A.policy_coverage(messages, policy)


def policy_change_impact(spark, tables_dir, candidate: DataFrame | None = None):
    """Rows whose rule would change under ``candidate`` (default: the current
    policy, which changes nothing)."""
    state, policy = _read(spark, tables_dir, "reminder_state", "reminder_policy")
    return POL.policy_change_impact(state, policy, candidate if candidate is not None else policy)


# --- keeping the reminder rows ------------------------------------------------------------

def _fold_job(spark, tables_dir, purpose: str, kinds, workspace, seed, message_filter=None,
              whole_log: bool = True):
    """Fold the chosen kinds of the log into the newest version and write the next
    one, with the rejected messages quarantined.

    Only messages above the newest version's mark count, so none is applied twice;
    without any, no version is written.  A job that applies some kinds only
    (``whole_log=False``) leaves the mark where it was.
    """
    messages, policy = _read(spark, tables_dir, "messages", "reminder_policy")
    if message_filter is not None:
        messages = messages.filter(message_filter)
    ws = _workspace(spark, purpose, workspace)
    base = _base_version(ws, tables_dir)
    messages = above_mark(messages, base["high_water_mark"])
    mark = raised_mark(messages, base["high_water_mark"])
    if mark == base["high_water_mark"]:
        return ws.state.read(base["version"])
    ops = ws.kept(C.read_operations(messages, kinds), "operations")
    ws.quarantine.write(C.rejected_operations(ops), batch_id=base["version"] + 1)
    current = fold(ops, ws.state.read(base["version"]), policy, seed)
    version = ws.state.write(current, version=base["version"] + 1,
                             high_water_mark=mark if whole_log else base["high_water_mark"])
    return ws.state.read(version)


def maintain_reminder_state(spark, tables_dir, workspace: Workspace | None = None,
                            seed=DEFAULT_SEED):
    """Apply the whole log to the stored rows; writes a new state version and
    quarantines rejected messages.  The previous version stays readable."""
    return _fold_job(spark, tables_dir, "maintain", ("state_change", "discard", "snapshot"),
                     workspace, seed).select(*STATE_COLUMNS)


def apply_state_changes(spark, tables_dir, workspace: Workspace | None = None, seed=DEFAULT_SEED):
    return _fold_job(spark, tables_dir, "state-changes", ("state_change",), workspace,
                     seed, whole_log=False).select(*STATE_COLUMNS)


def apply_discards(spark, tables_dir, workspace: Workspace | None = None):
    """Remove the rows of periods that discards above the newest version's mark name."""
    (messages,) = _read(spark, tables_dir, "messages")
    ws = _workspace(spark, "discards", workspace)
    base = _base_version(ws, tables_dir)
    messages = above_mark(messages, base["high_water_mark"])
    ws.quarantine.write(M.rejected_messages(messages, with_text=True)
                        .filter(F.col("kind") == "discard"), batch_id=base["version"] + 1)
    discarded = M.parse_discards(messages).select("period_id").distinct()
    kept = ws.state.read(base["version"]).join(discarded, "period_id", "left_anti")
    version = ws.state.write(kept, version=base["version"] + 1)
    return ws.state.read(version).select(
        "period_id", "person_id", "org_id", "state", "changed_at", "next_due", "reminder_count")


def reconcile_persons(spark, tables_dir, workspace: Workspace | None = None, seed=DEFAULT_SEED):
    return _fold_job(spark, tables_dir, "reconcile", ("snapshot",), workspace, seed,
                     whole_log=False).select(
        "period_id", "person_id", "org_id", "state", "changed_at", "changed_at_nanos",
        "next_due", "reminder_count")


DEFAULT_HIGH_WATER_MARK = 0


def apply_log_increment(spark, tables_dir, high_water_mark: int = DEFAULT_HIGH_WATER_MARK,
                        workspace: Workspace | None = None, seed=DEFAULT_SEED):
    """Apply the messages with ``seq > high_water_mark`` that the newest version
    doesn't have yet; the new version records the new mark.  A repeated increment
    finds nothing left to apply."""
    return _fold_job(spark, tables_dir, "increment", ("state_change", "discard", "snapshot"),
                     workspace, seed,
                     message_filter=F.col("seq") > F.lit(high_water_mark)).select(*STATE_COLUMNS)


DEFAULT_STATE_AS_OF = dt.datetime(2024, 3, 1, 0, 0, tzinfo=dt.timezone.utc)


def state_as_of(spark, tables_dir, at: dt.datetime = DEFAULT_STATE_AS_OF, seed=DEFAULT_SEED):
    """The current rows as they stood when the log had reached arrival time ``at``."""
    messages, stored, policy = _read(spark, tables_dir, "messages", "reminder_state",
                                     "reminder_policy")
    upto = messages.filter(F.col("published_at") <= F.lit(at))
    current = fold(_operations(upto), stored, policy, seed)
    return current.select("period_id", "person_id", "org_id", "state", "changed_at",
                          "changed_at_nanos", "reminder_count")


def due_from_log(spark, tables_dir, as_of: str = LOG_AS_OF, seed=DEFAULT_SEED):
    """Fold the log from no stored rows and select the rows due at ``as_of``."""
    messages, policy = _read(spark, tables_dir, "messages", "reminder_policy")
    current = fold(_operations(messages), None, policy, seed)
    return REM.due_rows(current, policy, as_of).select(
        "period_id", "person_id", "org_id", "state", "changed_at", "next_due")


def recreated_periods(spark, tables_dir, seed=DEFAULT_SEED):
    messages, policy = _read(spark, tables_dir, "messages", "reminder_policy")
    ops = _operations(messages)
    current = fold(ops, None, policy, seed)
    deletes = (ops.filter(F.col("op") == "delete")
               .select("seq", "employer_pos", "phase", "item_pos", "period_id").distinct()
               .groupBy("period_id")
               .agg(F.count("*").alias("deletes"), F.max("seq").alias("last_delete_seq")))
    return current.join(deletes, "period_id").select("period_id", "state", "deletes",
                                                     "last_delete_seq")


def state_history(spark, tables_dir):
    from casewatch.operators.history import state_history as history
    (messages,) = _read(spark, tables_dir, "messages")
    return history(C.build_changelog(messages))


# --- reminders -------------------------------------------------------------------------------

def due_reminders(spark, tables_dir, as_of: str = STORED_AS_OF, limit: int | None = None):
    state, policy = _read(spark, tables_dir, "reminder_state", "reminder_policy")
    return REM.due_reminders(state, policy, as_of, limit)


def send_due_reminders(spark, tables_dir, as_of: str = STORED_AS_OF,
                       workspace: Workspace | None = None, seed=DEFAULT_SEED):
    """Publish one reminder per due row and write the rescheduled state."""
    (policy,) = _read(spark, tables_dir, "reminder_policy")
    ws = _workspace(spark, "send", workspace)
    base = _base_version(ws, tables_dir)
    previous = ws.state.read(base["version"])
    sent = REM.send_due_reminders(previous, policy, as_of)
    batch = base["version"] + 1
    ws.outbound.write(REM.publish_reminders(previous, policy, as_of), batch_id=batch)
    ws.state.write(REM.reminded_state(previous, policy, as_of, seed), version=batch)
    # ``sent`` reads the version the reminders were selected from, which stays readable.
    return sent


REPLAY_FROM = dt.datetime(2024, 2, 14, 23, 0, tzinfo=dt.UTC)  # midnight in Oslo
REPLAY_UNTIL = dt.datetime(2024, 6, 30, 22, 0, tzinfo=dt.UTC)


def replay_reminder_service(spark, tables_dir, start: dt.datetime = REPLAY_FROM, end: dt.datetime = REPLAY_UNTIL,
                            every: dt.timedelta = dt.timedelta(hours=1), workspace: Workspace | None = None,
                            seed=DEFAULT_SEED):
    """Every reminder that the service would have sent from ``start`` to ``end``.

    At each tick the service applies what arrived since the one before and sends what is
    due, whether or not messages arrived.  Writes the reminders, the rejected messages and
    the rows after the last tick.  A run that starts at the last tick of an earlier one, in
    the same workspace, goes on from its rows.
    """
    messages, policy = _read(spark, tables_dir, "messages", "reminder_policy")
    ticks = REP.Ticks(start, end, every)
    ws = _workspace(spark, "replay", workspace)
    base = _base_version(ws, tables_dir)
    version = base["version"] + 1
    messages = REP.arrived(messages, ticks)
    ops = ws.kept(C.read_operations(messages), "operations")
    ws.quarantine.write(C.rejected_operations(ops), batch_id=version)
    lives = ws.kept(REP.row_lives(ops, ws.state.read(base["version"]), ticks), "lives")
    lives = REP.scheduled(lives, policy, seed)
    sends = ws.kept(REP.sent_reminders(lives, ticks, seed), "sends")
    ws.outbound.write(REM.reminder_messages(sends.withColumnRenamed("due_at", "next_due")), batch_id=version)
    ws.state.write(REP.rows_left(lives, sends, ticks), version=version,
                   high_water_mark=raised_mark(messages, base["high_water_mark"]))
    return sends.select("period_id", "sent_at", "person_id", "org_id", "state", "changed_at", "due_at",
                        "reminder_count")


RESTORE_AT = dt.datetime(2024, 4, 30, 22, 0, tzinfo=dt.UTC)  # midnight in Oslo


def restore_reminder_state(spark, tables_dir, at: dt.datetime = RESTORE_AT, zone: str = "Europe/Oslo",
                           workspace: Workspace | None = None, seed=DEFAULT_SEED):
    """The rows as they stood at ``at``, from an old export, the logs and the reminders sent since.

    Due times come from the log of past writes where it has them, else from the policy.
    """
    messages, sends, due_log, policy = _read(spark, tables_dir, "messages", "reminder_sends", "due_log", "reminder_policy")
    ws = _workspace(spark, "restore", workspace)
    base = _base_version(ws, tables_dir)
    local = at.astimezone(ZoneInfo(zone)).replace(tzinfo=None)
    ops = ws.kept(C.read_operations(messages.filter(F.col("published_at") <= F.lit(at))), "operations")
    rows = fold(ops, ws.state.read(base["version"]), policy, seed)
    sent = sends.filter(F.col("sent_at") <= F.lit(local.isoformat(" ")).cast("timestamp_ntz"))
    restored = ws.kept(REM.with_logged_due(REM.record_reminders(rows, sent, policy, seed), due_log, local), "restored")
    ws.state.write(restored, version=base["version"] + 1)
    return restored.select(*STATE_COLUMNS, "logged_due")


def policy_backtest(spark, tables_dir, start: dt.datetime = REPLAY_FROM, end: dt.datetime = REPLAY_UNTIL,
                    every: dt.timedelta = dt.timedelta(hours=1), candidate: DataFrame | None = None,
                    seed=DEFAULT_SEED):
    """How many reminders each state would have had under the current and the candidate policy."""
    messages, stored, policy = _read(spark, tables_dir, "messages", "reminder_state", "reminder_policy")
    if candidate is None:
        (candidate,) = _read(spark, tables_dir, "reminder_policy_candidate")
    ticks = REP.Ticks(start, end, every)
    ws = Workspace.fresh(spark, "backtest")
    no_text = F.lit(None).cast("string")  # nothing here reads the messages' texts
    ops = ws.kept(C.read_operations(REP.arrived(messages, ticks)).withColumn("payload", no_text), "operations")
    lives = ws.kept(REP.row_lives(ops, stored.withColumn("payload", no_text), ticks), "lives")
    return REP.compare_policies(lives, policy, candidate, ticks, seed)


def policy_candidate_check(spark, tables_dir, candidate: DataFrame | None = None):
    """What is wrong in a candidate policy, what it changes, and how many open rows that touches."""
    state, policy = _read(spark, tables_dir, "reminder_state", "reminder_policy")
    if candidate is None:
        (candidate,) = _read(spark, tables_dir, "reminder_policy_candidate")
    return POL.compare_candidate(state, policy, candidate)


def period_outcomes(spark, tables_dir):
    """How each period ended, how long it took and how many reminders it needed."""
    messages, sends, policy = _read(spark, tables_dir, "messages", "reminder_sends", "reminder_policy")
    return find_outcomes(_operations(messages, ("state_change", "discard")), sends, policy)


def reminder_send_latency(spark, tables_dir):
    """Per state, the minutes from each reminder's due time to its sending."""
    sends, due_log = _read(spark, tables_dir, "reminder_sends", "due_log")
    return send_latency(sends, due_log)


def expire_state_versions(spark, tables_dir, keep: int = 3, workspace: Workspace | None = None, seed=DEFAULT_SEED):
    """Write one state version per month of arrivals (UTC), then drop all but the newest ``keep``.

    Each version applies its month's messages to the one before.  Returns the versions left.
    """
    messages, policy = _read(spark, tables_dir, "messages", "reminder_policy")
    ws = _workspace(spark, "expire", workspace)
    _base_version(ws, tables_dir)
    ops = ws.kept(C.read_operations(messages), "operations")
    month = F.trunc(utc_date("published_at"), "month")
    ends = [r[0] for r in messages.groupBy(month).agg(F.max(F.unix_micros("published_at")).alias("last"))
            .select("last").orderBy("last").collect()]
    arrived = F.unix_micros("published_at")
    for after, last in zip([None, *ends], ends, strict=False):
        in_month = (arrived <= last) & (F.lit(True) if after is None else arrived > after)
        new, base = messages.filter(in_month), ws.state.latest()
        ws.state.write(fold(ops.filter(in_month), ws.state.read(base["version"]), policy, seed),
                       high_water_mark=raised_mark(new, base["high_water_mark"]), applied_until=last)
    ws.state.expire(keep)
    rows = [(c["version"], ws.state.read(c["version"]).count(), c.get("applied_until")) for c in ws.state.commits()]
    return (spark.createDataFrame(rows, "version int, rows bigint, last bigint")
            .select("version", "rows", F.timestamp_micros("last").alias("applied_until")))


def _time_id(as_of: str) -> int:
    """A batch id for runs that are told apart by their time: its microseconds since 1970."""
    since = dt.datetime.fromisoformat(str(as_of)) - dt.datetime(1970, 1, 1)
    return since // dt.timedelta(microseconds=1)


def publish_reminders(spark, tables_dir, as_of: str = STORED_AS_OF,
                      workspace: Workspace | None = None):
    state, policy = _read(spark, tables_dir, "reminder_state", "reminder_policy")
    ws = _workspace(spark, "publish", workspace)
    # A run of the same time is a retry and replaces its messages; others add theirs.
    ws.outbound.write(REM.publish_reminders(state, policy, as_of), batch_id=_time_id(as_of))
    return ws.outbound.read().select("period_id", "msg_key", "value")


def record_reminders(spark, tables_dir, workspace: Workspace | None = None, seed=DEFAULT_SEED):
    sends, policy = _read(spark, tables_dir, "reminder_sends", "reminder_policy")
    ws = _workspace(spark, "record", workspace)
    base = _base_version(ws, tables_dir)
    recorded = REM.record_reminders(ws.state.read(base["version"]), sends, policy, seed)
    ws.state.write(recorded.drop("updated"), version=base["version"] + 1)
    return recorded.select("period_id", "reminder_count", "last_reminded_at", "next_due",
                           "updated")


def recompute_flagged(spark, tables_dir, workspace: Workspace | None = None, seed=DEFAULT_SEED):
    (policy,) = _read(spark, tables_dir, "reminder_policy")
    ws = _workspace(spark, "recompute", workspace)
    base = _base_version(ws, tables_dir)
    result = REM.recompute_flagged(ws.state.read(base["version"]), policy, seed)
    ws.state.write(result.drop("old_due", "was_flagged"), version=base["version"] + 1)
    return result.filter(F.col("was_flagged")).select(
        "period_id", "state", "old_due", "next_due", "reminder_count")


def apply_not_reminded_replies(spark, tables_dir, workspace: Workspace | None = None,
                               seed=DEFAULT_SEED):
    messages, policy = _read(spark, tables_dir, "messages", "reminder_policy")
    ws = _workspace(spark, "replies", workspace)
    base = _base_version(ws, tables_dir)
    previous = ws.state.read(base["version"])
    replied = REM.apply_replies(previous, M.reply_rows(messages, distinct=False), policy, seed)
    ws.state.write(REM.merge_rows(previous, replied), version=base["version"] + 1)
    return replied.select("period_id", "state", "changed_at",
                          (~F.col("is_stored")).alias("replaced"), "reminder_count")


# --- persons -------------------------------------------------------------------------------

def person_activity(spark, tables_dir):
    (messages,) = _read(spark, tables_dir, "messages")
    return PER.person_activity(messages)


def _newest(table: VersionedTable, exported: DataFrame) -> DataFrame:
    """The newest version of a table, or the exported rows before there is one."""
    return exported if table.latest() is None else table.read()


def person_activity_merge(spark, tables_dir, workspace: Workspace | None = None):
    persons, messages = _read(spark, tables_dir, "person_rows", "messages")
    ws = _workspace(spark, "persons", workspace)
    persons = _newest(ws.persons, persons)
    merged = PER.person_activity_merge(persons, messages)
    version = ws.persons.write(merged)
    return (ws.persons.read(version).join(merged.select("person_id", "stored"), "person_id")
            .select("person_id", "last_activity", "next_due", "stored"))


def due_persons(spark, tables_dir, as_of: str = STORED_AS_OF, idle: dt.timedelta = DEFAULT_IDLE):
    (persons,) = _read(spark, tables_dir, "person_rows")
    return PER.due_persons(persons, as_of, idle)


def request_person_reconciliation(spark, tables_dir, as_of: str = LOG_AS_OF,
                                  idle: dt.timedelta = DEFAULT_IDLE,
                                  workspace: Workspace | None = None):
    persons, messages = _read(spark, tables_dir, "person_rows", "messages")
    ws = _workspace(spark, "reconciliation", workspace)
    last = ws.persons.latest()
    version = 0 if last is None else last["version"] + 1
    merged = PER.person_activity_merge(_newest(ws.persons, persons), messages)
    requests, updated = PER.request_person_reconciliation(merged, as_of, idle)
    # The requests belong to the version that remembers them, so a retry sends them once.
    ws.requests.write(PER.reconciliation_messages(requests), batch_id=version)
    ws.persons.write(updated, version=version)
    return requests


def unreconciled_persons(spark, tables_dir, as_of: str = STORED_AS_OF,
                         window: dt.timedelta = DEFAULT_SNAPSHOT_WINDOW):
    messages, state, policy = _read(spark, tables_dir, "messages", "reminder_state",
                                    "reminder_policy")
    return A.unreconciled_persons(messages, state, policy, as_of, window)


def latest_person_snapshot(spark, tables_dir):
    (messages,) = _read(spark, tables_dir, "messages")
    return A.latest_person_snapshot(messages)


def snapshot_drift(spark, tables_dir):
    messages, state = _read(spark, tables_dir, "messages", "reminder_state")
    return A.snapshot_drift(messages, state)


# --- payments ------------------------------------------------------------------------------

def payment_status(spark, tables_dir):
    (messages,) = _read(spark, tables_dir, "messages")
    return PAY.payment_status(messages)


def payment_state_merge(spark, tables_dir, workspace: Workspace | None = None):
    payments, messages = _read(spark, tables_dir, "payment_rows", "messages")
    ws = _workspace(spark, "payments", workspace)
    merged = PAY.payment_state_merge(_newest(ws.payments, payments), messages)
    version = ws.payments.write(merged)
    return (ws.payments.read(version).join(merged.select("payment_id", "source"), "payment_id")
            .select("payment_id", "type", "status", "changed_at", "reminder_count", "next_due",
                    "source"))


def due_payments(spark, tables_dir, as_of: str = STORED_AS_OF):
    (payments,) = _read(spark, tables_dir, "payment_rows")
    return PAY.due_payments(payments, as_of)


def payment_summary(spark, tables_dir):
    (payments,) = _read(spark, tables_dir, "payment_rows")
    return PAY.payment_summary(payments)


# --- reports over the stored rows ---------------------------------------------------------------

def reminder_backlog(spark, tables_dir, as_of: str = STORED_AS_OF):
    state, policy = _read(spark, tables_dir, "reminder_state", "reminder_policy")
    return A.reminder_backlog(state, policy, as_of)


def overdue_age_buckets(spark, tables_dir, as_of: str = STORED_AS_OF):
    state, policy = _read(spark, tables_dir, "reminder_state", "reminder_policy")
    return A.overdue_age_buckets(state, policy, as_of)


def due_forecast_hourly(spark, tables_dir, as_of: str = STORED_AS_OF,
                        horizon_hours: int = DEFAULT_FORECAST_HOURS):
    state, policy = _read(spark, tables_dir, "reminder_state", "reminder_policy")
    return A.due_forecast_hourly(state, policy, as_of, horizon_hours)


def employer_backlog_top(spark, tables_dir, as_of: str = STORED_AS_OF, k: int = 10):
    state, policy = _read(spark, tables_dir, "reminder_state", "reminder_policy")
    return A.employer_backlog_top(state, policy, as_of, k)


def person_case_load(spark, tables_dir, as_of: str = STORED_AS_OF):
    state, policy = _read(spark, tables_dir, "reminder_state", "reminder_policy")
    return A.person_case_load(state, policy, as_of)


def stuck_periods(spark, tables_dir, as_of: str = STORED_AS_OF, min_count: int = 10,
                  max_days: int = 30):
    state, policy = _read(spark, tables_dir, "reminder_state", "reminder_policy")
    return A.stuck_periods(state, policy, as_of, min_count, max_days)


def reminder_count_distribution(spark, tables_dir):
    state, policy = _read(spark, tables_dir, "reminder_state", "reminder_policy")
    return A.reminder_count_distribution(state, policy)


def sample_periods_for_audit(spark, tables_dir, per_state: int = 20, seed: int = DEFAULT_SEED):
    state, policy = _read(spark, tables_dir, "reminder_state", "reminder_policy")
    return A.sample_periods_for_audit(state, policy, per_state, seed)


def upcoming_reminders(spark, tables_dir, horizon: str = DEFAULT_HORIZON, seed=DEFAULT_SEED):
    from casewatch.operators.forecast import upcoming_reminders as chains
    state, policy = _read(spark, tables_dir, "reminder_state", "reminder_policy")
    return chains(state, policy, horizon, seed)


def reminder_load_forecast(spark, tables_dir, horizon: str = DEFAULT_HORIZON, seed=DEFAULT_SEED):
    from casewatch.operators.forecast import reminder_load_forecast as forecast
    state, policy = _read(spark, tables_dir, "reminder_state", "reminder_policy")
    return forecast(state, policy, horizon, seed)


# --- published reminders --------------------------------------------------------------------

def send_dedup(spark, tables_dir):
    (sends,) = _read(spark, tables_dir, "reminder_sends")
    return A.send_dedup(sends)


def stale_sends(spark, tables_dir):
    sends, state = _read(spark, tables_dir, "reminder_sends", "reminder_state")
    return A.stale_sends(sends, state)


def reminder_response(spark, tables_dir):
    sends, messages = _read(spark, tables_dir, "reminder_sends", "messages")
    return A.reminder_response(sends, messages)


# --- the log ----------------------------------------------------------------------------------

def state_transitions(spark, tables_dir):
    (messages,) = _read(spark, tables_dir, "messages")
    return A.state_transitions(messages)


def state_dwell_stats(spark, tables_dir):
    (messages,) = _read(spark, tables_dir, "messages")
    return A.state_dwell_stats(messages)


def approx_dwell_quantiles(spark, tables_dir):
    (messages,) = _read(spark, tables_dir, "messages")
    return A.approx_dwell_quantiles(messages)


def late_changes(spark, tables_dir):
    (messages,) = _read(spark, tables_dir, "messages")
    return A.late_changes(messages)


def key_mismatch_report(spark, tables_dir):
    (messages,) = _read(spark, tables_dir, "messages")
    return A.key_mismatch_report(messages)


def period_owner_conflicts(spark, tables_dir):
    (messages,) = _read(spark, tables_dir, "messages")
    return A.period_owner_conflicts(messages)


def message_rate_hourly(spark, tables_dir):
    (messages,) = _read(spark, tables_dir, "messages")
    return A.message_rate_hourly(messages)


def message_rate_sliding(spark, tables_dir):
    (messages,) = _read(spark, tables_dir, "messages")
    return A.message_rate_sliding(messages)


def person_sessions(spark, tables_dir):
    (messages,) = _read(spark, tables_dir, "messages")
    return A.person_sessions(messages)


def approx_distinct_daily(spark, tables_dir):
    (messages,) = _read(spark, tables_dir, "messages")
    return A.approx_distinct_daily(messages)


def heavy_message_keys(spark, tables_dir):
    (messages,) = _read(spark, tables_dir, "messages")
    return A.heavy_message_keys(messages)


def message_key_skew(spark, tables_dir):
    (messages,) = _read(spark, tables_dir, "messages")
    return A.message_key_skew(messages)


# --- import and export ---------------------------------------------------------------------------

def load_stored_state(spark, tables_dir, workspace: Workspace | None = None):
    """Import the exported reminder table as the first state version; rows
    breaking the column limits or without a JSON payload are quarantined."""
    from casewatch.operators.state_import import split_valid_state
    (stored,) = _read(spark, tables_dir, "reminder_state")
    ws = _workspace(spark, "import", workspace)
    accepted, rejected = split_valid_state(stored)
    ws.state_quarantine.write(rejected, batch_id=0)
    version = ws.state.write(accepted, version=0)
    return ws.state.read(version).select(
        "period_id", "person_id", "org_id", "state", "changed_at", "changed_at_nanos",
        "next_due", "reminder_count", "last_reminded_at", "recompute")


def missed_reminders(spark, tables_dir, as_of=LOG_AS_OF):
    """Reminders that came due by ``as_of`` while their due time held, but were never sent."""
    return find_missed(*_read(spark, tables_dir, "due_log", "reminder_sends", "reminder_policy"), as_of)


def export_state_jdbc(spark, tables_dir, url: str | None = None, target: str = "paminnelse",
                      properties: dict[str, str] | None = None):
    """The current reminder rows in the relational layout; written to ``url``
    (replacing rows by period id) when a JDBC URL is given."""
    from casewatch.sources.jdbc import export_state_jdbc as export, relational_rows
    (state,) = _read(spark, tables_dir, "reminder_state")
    if url:
        export(state, url, target, properties)
    return relational_rows(state)
