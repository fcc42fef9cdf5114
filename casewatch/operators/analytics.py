"""Monitoring and audit reports over the log and the stored tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casewatch.functions.timestamps import (
    MICROS_PER_HOUR, days_between, epoch_micros, hour_floor, hours_between,
)
from casewatch.operators.changelog import snapshot_deletes, snapshot_upserts
from casewatch.operators.messages import (
    parse_snapshots, snapshot_rows, state_change_rows,
)
from casewatch.operators.ordered import with_max_before, with_next
from casewatch.operators.policy import open_rows, with_policy
from casewatch.operators.reminders import _ts, due_rows


# --- the log ----------------------------------------------------------------

def unique_messages(messages: DataFrame) -> DataFrame:
    """One row per seq (rows sharing seq are exact copies)."""
    return messages.distinct()


def duplicate_messages(messages: DataFrame) -> DataFrame:
    """Message texts carried by more than one row."""
    texts = messages.filter(F.col("value").isNotNull() & (F.col("value") != ""))
    # Group on a SHA-256 digest of the exact bytes, so large bodies are not
    # carried through the shuffle as group keys.
    digest = F.sha2(F.col("value"), 256)
    per_text = (texts.groupBy(digest.alias("digest"))
                .agg(F.min("seq").alias("first_seq"), F.count_distinct("seq").alias("seqs"),
                     F.count("*").alias("rows")))
    return per_text.filter(F.col("rows") > 1).select("first_seq", "seqs", "rows")


def json_event_name(value: Column) -> Column:
    """``@event_name`` when the value is a JSON object and the name a JSON string."""
    parsed = F.try_parse_json(value)
    name = F.variant_get(parsed, "$['@event_name']", "variant")
    return F.when(F.schema_of_variant(name) == "STRING",
                  F.variant_get(parsed, "$['@event_name']", "string"))


def message_rate_hourly(messages: DataFrame) -> DataFrame:
    """Messages per UTC hour of arrival and event name."""
    named = messages.select("seq", F.window("published_at", "1 hour").getField("start").alias("window_start"),
                            json_event_name(F.col("value")).alias("event_name")).distinct()
    return named.groupBy("window_start", "event_name").agg(F.count("*").alias("messages"))


def message_rate_sliding(messages: DataFrame) -> DataFrame:
    """Valid state changes per sliding hour advanced every 15 minutes."""
    changes = state_change_rows(messages, payload=False).select("published_at", "period_id")
    w = F.window("published_at", "1 hour", "15 minutes")
    return (changes.groupBy(w.alias("w"))
            .agg(F.count("*").alias("changes"), F.count_distinct("period_id").alias("periods"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "changes", "periods"))


SESSION_GAP = dt.timedelta(minutes=30)


def person_sessions(messages: DataFrame, gap: dt.timedelta = SESSION_GAP) -> DataFrame:
    """Bursts of messages per record key.

    Uses Spark's session windows, which merge sessions inside each map task
    before the shuffle, so a key with a large share of the log reaches the
    final merge as its local sessions rather than as every message.  Session
    windows merge windows that touch, while a gap of exactly ``gap`` must start
    a new session, so the window is one microsecond shorter than the gap.
    """
    micros = int(gap.total_seconds() * 1_000_000) - 1
    keyed = unique_messages(messages.select("seq", "msg_key", "published_at")).filter(
        F.col("msg_key").isNotNull())
    sessions = keyed.groupBy("msg_key", F.session_window("published_at", f"{micros} microseconds")
                             .alias("s")).agg(F.count("*").alias("messages"))
    return sessions.select("msg_key", F.col("s.start").alias("session_start"),
                           (F.col("s.end") + F.expr("INTERVAL 1 MICROSECOND")).alias("session_end"),
                           "messages")


def key_counts(messages: DataFrame) -> DataFrame:
    return unique_messages(messages.select("seq", "msg_key")).groupBy("msg_key").agg(
        F.count("*").alias("messages"))


def message_key_skew(messages: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` record keys by message count, exactly, with their share."""
    counts = key_counts(messages)
    # The total is a scalar subquery: computed once and inlined as a constant.
    total = counts.agg(F.sum("messages")).scalar()
    ranked = counts.orderBy(F.col("messages").desc(), F.col("msg_key").asc_nulls_first()).limit(top)
    w = Window.orderBy(F.col("messages").desc(), F.col("msg_key").asc_nulls_first())
    return ranked.select(F.row_number().over(w).alias("rank"), "msg_key", "messages",
                         (F.col("messages") / total).alias("share"))


HEAVY_KEY_SHARE = 0.01


def heavy_message_keys(messages: DataFrame, min_share: float = HEAVY_KEY_SHARE) -> DataFrame:
    """Record keys carrying at least ``min_share`` of the keyed messages.

    Counting per key is a hash aggregate with map-side combine, so the hot
    keys it looks for are counted in every map task and never gathered; the
    counts are exact, which is within any approximation bound.
    """
    counts = key_counts(messages).filter(F.col("msg_key").isNotNull())
    total = counts.agg(F.sum("messages")).scalar()
    return (counts.withColumn("share", F.col("messages") / total)
            .filter(F.col("share") >= min_share)
            .select("msg_key", "messages", "share"))


# --- state changes --------------------------------------------------------------

def ordered_changes(messages: DataFrame) -> DataFrame:
    """Valid state changes with republished copies removed, with the next
    change of the same period (``next_state``, ``next_changed_at``).

    The neighbour is found with :func:`casewatch.operators.ordered.with_next`,
    which keeps a period with a very long history spread over many tasks.
    """
    changes = (state_change_rows(messages, payload=False)
               .select("seq", "period_id", "state", "changed_at", "changed_at_nanos")
               .groupBy("period_id", "state", "changed_at", "changed_at_nanos")
               .agg(F.min("seq").alias("seq")))
    return with_next(changes, "period_id", ["changed_at", "changed_at_nanos", "seq"],
                     ["state", "changed_at"])


def state_transitions(messages: DataFrame) -> DataFrame:
    return (ordered_changes(messages).filter(F.col("next_state").isNotNull())
            .groupBy(F.col("state").alias("from_state"), F.col("next_state").alias("to_state"))
            .agg(F.count("*").alias("transitions")))


def dwells(messages: DataFrame) -> DataFrame:
    return (ordered_changes(messages).filter(F.col("next_changed_at").isNotNull())
            .select("state", hours_between(F.col("next_changed_at"), F.col("changed_at"))
                    .alias("dwell_hours")))


def state_dwell_stats(messages: DataFrame) -> DataFrame:
    return dwells(messages).groupBy("state").agg(
        F.count("*").alias("visits"), F.avg("dwell_hours").alias("mean_hours"),
        F.min("dwell_hours").alias("min_hours"), F.max("dwell_hours").alias("max_hours"))


def approx_dwell_quantiles(messages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of dwell hours per state; the
    rank error is at most ``1/accuracy`` of the visits."""
    q = F.percentile_approx("dwell_hours", [0.5, 0.9], accuracy)
    return (dwells(messages).groupBy("state")
            .agg(F.count("*").alias("visits"), q.alias("q"))
            .select("state", "visits", F.col("q")[0].alias("p50_hours"),
                    F.col("q")[1].alias("p90_hours")))


def late_changes(messages: DataFrame) -> DataFrame:
    """Changes that arrived after a strictly newer change of their period."""
    changes = state_change_rows(messages, payload=False).select(
        "seq", "period_id", "changed_at", "changed_at_nanos", "published_at")
    flagged = with_max_before(changes, "period_id", ["seq"],
                              F.struct("changed_at", "changed_at_nanos"), "newest")
    late = flagged.filter(F.col("newest").isNotNull() & (
        F.col("newest") > F.struct("changed_at", "changed_at_nanos")))
    return late.select(
        "seq", "period_id", "changed_at", F.col("newest.changed_at").alias("newest_before"),
        hours_between(F.col("newest.changed_at"), F.col("changed_at")).alias("lag_hours"),
        F.col("published_at").alias("arrived_at"))


def period_owner_conflicts(messages: DataFrame) -> DataFrame:
    changes = state_change_rows(messages, payload=False)
    return (changes.groupBy("period_id")
            .agg(F.count_distinct("person_id").alias("persons"),
                 F.count_distinct("org_id").alias("orgs"), F.count("*").alias("changes"))
            .filter((F.col("persons") > 1) | (F.col("orgs") > 1)))


def key_mismatch_report(messages: DataFrame) -> DataFrame:
    changes = state_change_rows(messages, payload=False).select(
        "seq", F.lit("state_change").alias("kind"), "msg_key", "person_id")
    snaps = snapshot_rows(messages).select("seq", F.lit("snapshot").alias("kind"), "msg_key",
                                           "person_id")
    both = changes.unionByName(snaps)
    return both.filter(F.col("msg_key").isNull() | (F.col("msg_key") != F.col("person_id")))


def approx_distinct_daily(messages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct persons and periods per change date (HyperLogLog++)."""
    return (state_change_rows(messages, payload=False)
            .groupBy(F.col("changed_at").cast("date").alias("day"))
            .agg(F.approx_count_distinct("person_id", rsd).alias("persons"),
                 F.approx_count_distinct("period_id", rsd).alias("periods"),
                 F.count("*").alias("changes")))


def seen_states(messages: DataFrame) -> DataFrame:
    """(state, period_id) of every valid state change and snapshot upsert."""
    changes = state_change_rows(messages, payload=False).select("state", "period_id")
    upserts = snapshot_upserts(snapshot_rows(messages)).select("state", "period_id")
    return changes.unionByName(upserts)


def unknown_states(messages: DataFrame, policy: DataFrame) -> DataFrame:
    """States of incoming changes without a rule of their own in the policy."""
    ruled = policy.filter(F.col("rule").isNotNull()).select("state").distinct()
    unknown = seen_states(messages).join(ruled, "state", "left_anti")
    return unknown.groupBy("state").agg(F.count("*").alias("changes"),
                                        F.count_distinct("period_id").alias("periods"))


def policy_coverage(messages: DataFrame, policy: DataFrame) -> DataFrame:
    seen = seen_states(messages).groupBy("state").agg(F.count("*").alias("changes"))
    in_policy = policy.filter(F.col("state").isNotNull()).select(
        "state", F.lit(True).alias("in_policy"), F.col("rule").alias("policy_rule")).distinct()
    both = seen.join(in_policy, "state", "full")
    return both.select(
        "state", F.coalesce(F.col("in_policy"), F.lit(False)).alias("in_policy"),
        F.coalesce(F.col("policy_rule"), F.lit("night")).alias("rule"),
        F.coalesce(F.col("changes"), F.lit(0)).cast("bigint").alias("changes"))


# --- stored reminder rows -----------------------------------------------------

def reminder_backlog(state: DataFrame, policy: DataFrame, as_of) -> DataFrame:
    ruled = with_policy(state, policy)
    is_due = (F.col("next_due") <= _ts(as_of)) & ~F.col("is_terminal")
    parked = F.col("next_due") == F.lit("9999-01-01 00:00:00").cast("timestamp_ntz")
    return ruled.groupBy("state", "rule", "is_terminal").agg(
        F.count("*").alias("rows"),
        F.count(F.when(is_due, 1)).alias("due_rows"),
        F.count(F.when(parked, 1)).alias("parked_rows"))


AGE_BANDS = (("under_1h", 0, 1), ("under_1d", 1, 24), ("under_1w", 24, 168), ("older", 168, None))


def overdue_age_buckets(state: DataFrame, policy: DataFrame, as_of) -> DataFrame:
    due = due_rows(state, policy, as_of)
    age_micros = epoch_micros(_ts(as_of)) - epoch_micros(F.col("next_due"))
    band = None
    for name, lo, hi in AGE_BANDS:
        cond = age_micros >= lo * MICROS_PER_HOUR
        if hi is not None:
            cond = cond & (age_micros < hi * MICROS_PER_HOUR)
        band = F.when(cond, F.lit(name)) if band is None else band.when(cond, F.lit(name))
    return (due.select(band.alias("band"), "next_due")
            .groupBy("band").agg(F.count("*").alias("rows"), F.min("next_due").alias("oldest_due")))


def due_forecast_hourly(state: DataFrame, policy: DataFrame, as_of, horizon_hours: int) -> DataFrame:
    start = _ts(as_of)
    end = start + F.make_dt_interval(F.lit(0), F.lit(horizon_hours), F.lit(0), F.lit(0))
    window = state.filter((F.col("next_due") > start) & (F.col("next_due") <= end))
    ruled = open_rows(window, policy)
    counts = [F.count(F.when(F.col("rule") == kind, 1)).alias(f"{kind}_rows")
              for kind in ("jitter", "fixed", "business", "night")]
    return ruled.groupBy(hour_floor(F.col("next_due")).alias("hour")).agg(
        F.count("*").alias("rows"), *counts)


def employer_backlog_top(state: DataFrame, policy: DataFrame, as_of, k: int = 10) -> DataFrame:
    ruled = open_rows(state, policy)
    is_due = F.col("next_due") <= _ts(as_of)
    per_org = (ruled.groupBy("org_id")
               .agg(F.count(F.when(is_due, 1)).alias("due_rows"), F.count("*").alias("open_rows"))
               .filter(F.col("due_rows") > 0))
    top = per_org.orderBy(F.col("due_rows").desc(), F.col("org_id").asc()).limit(k)
    w = Window.orderBy(F.col("due_rows").desc(), F.col("org_id").asc())
    return top.select(F.row_number().over(w).alias("rank"), "org_id", "due_rows", "open_rows")


def person_case_load(state: DataFrame, policy: DataFrame, as_of) -> DataFrame:
    ruled = with_policy(state, policy)
    is_open = ~F.col("is_terminal")
    is_due = is_open & (F.col("next_due") <= _ts(as_of))
    return ruled.groupBy("person_id").agg(
        F.count("*").alias("periods"), F.count(F.when(is_open, 1)).alias("open_periods"),
        F.count(F.when(is_due, 1)).alias("due_periods"),
        F.count_distinct("org_id").alias("employers"))


def stuck_periods(state: DataFrame, policy: DataFrame, as_of, min_count: int = 10,
                  max_days: int = 30) -> DataFrame:
    as_of_col = _ts(as_of)
    limit = as_of_col - F.make_dt_interval(F.lit(max_days), F.lit(0), F.lit(0), F.lit(0))
    by_count = F.col("reminder_count") >= min_count
    by_age = F.col("changed_at") <= limit
    return (open_rows(state, policy)
            .filter(by_count | by_age)
            .select("period_id", "person_id", "state", "reminder_count",
                    days_between(as_of_col, F.col("changed_at")).alias("days_in_state"),
                    by_count.alias("by_count"), by_age.alias("by_age")))


def reminder_count_distribution(state: DataFrame, policy: DataFrame) -> DataFrame:
    return open_rows(state, policy).groupBy("rule", "reminder_count").agg(F.count("*").alias("rows"))


def sample_periods_for_audit(state: DataFrame, policy: DataFrame, per_state: int = 20,
                             seed: int = 0) -> DataFrame:
    """A stratified uniform sample of open rows per state.

    Rows are ranked by a seeded hash within their state and the first
    ``per_state`` kept; Spark applies the limit per state in every map task
    before the shuffle, so a large state never moves whole.
    """
    ranked = open_rows(state, policy).withColumn(
        "r", F.xxhash64(F.lit(seed), F.col("period_id")))
    w = Window.partitionBy("state").orderBy("r", "period_id")
    return (ranked.withColumn("rn", F.row_number().over(w)).filter(F.col("rn") <= per_state)
            .select("period_id", "state", "person_id", "next_due", "reminder_count"))


# --- published reminders ------------------------------------------------------------

def send_dedup(sends: DataFrame) -> DataFrame:
    first = F.min(F.struct("sent_at", "message_id"))
    return (sends.groupBy("period_id", "changed_at", "reminder_count")
            .agg(first.alias("f"), F.count("*").alias("copies"),
                 F.count_distinct("message_id").alias("ids"))
            .select("period_id", "changed_at", "reminder_count",
                    F.col("f.message_id").alias("message_id"), F.col("f.sent_at").alias("sent_at"),
                    "copies", "ids"))


def stale_sends(sends: DataFrame, state: DataFrame) -> DataFrame:
    unique = sends.select("message_id", "period_id", "changed_at").distinct()
    stored = state.select("period_id", F.col("changed_at").alias("stored_changed_at"))
    joined = unique.join(stored, "period_id", "left")
    reason = (F.when(F.col("stored_changed_at").isNull(), F.lit("unknown_period"))
              .when(F.col("changed_at") < F.col("stored_changed_at"), F.lit("superseded"))
              .when(F.col("changed_at") > F.col("stored_changed_at"), F.lit("ahead_of_store")))
    return joined.select("message_id", "period_id", reason.alias("reason")).filter(
        F.col("reason").isNotNull())


def reminder_response(sends: DataFrame, messages: DataFrame) -> DataFrame:
    """Per state, the share of reminders answered by a state change within a day.

    Sends and changes of a period form one timeline; the first change strictly
    after each send comes from a running value over the reversed timeline
    (:func:`casewatch.operators.ordered.with_max_before`), so no send is paired
    with every change of its period.
    """
    unique = sends.select("message_id", "period_id", "state", "sent_at").distinct()
    changes = state_change_rows(messages, payload=False).select("period_id", "changed_at").distinct()
    timeline = unique.select("period_id", "message_id", "state", F.col("sent_at").alias("t"),
                             F.lit(1).alias("kind")).unionByName(
        changes.select("period_id", F.lit(None).cast("string").alias("message_id"),
                       F.lit(None).cast("string").alias("state"), F.col("changed_at").alias("t"),
                       F.lit(0).alias("kind")))
    micros = epoch_micros(F.col("t"))
    # Reversed order: later times first; at equal times the send precedes the
    # change, so a change at the send's own time does not count as after it.
    timeline = timeline.withColumn("_rt", -micros).withColumn("_rk", -F.col("kind"))
    nearest = with_max_before(timeline, "period_id", ["_rt", "_rk"],
                              F.when(F.col("kind") == 0, -micros), "_neg_next_change")
    day = 24 * MICROS_PER_HOUR
    answered = (F.col("_neg_next_change").isNotNull()
                & (-F.col("_neg_next_change") <= micros + F.lit(day)))
    return (nearest.filter(F.col("kind") == 1)
            .groupBy("state")
            .agg(F.count("*").alias("sends"), F.count(F.when(answered, 1)).alias("answered"))
            .withColumn("rate", F.col("answered") / F.col("sends")))


# --- snapshots ----------------------------------------------------------------------

def latest_person_snapshot(messages: DataFrame) -> DataFrame:
    snaps = parse_snapshots(messages)
    best = snaps.groupBy("person_id").agg(F.max_by(
        F.struct("seq", "snapshot_id", "created_at", "active_periods", "discarded_periods"),
        F.struct("created_at", "seq")).alias("b"))
    return best.select("person_id", "b.*")


def snapshot_drift(messages: DataFrame, state: DataFrame) -> DataFrame:
    """Disagreements between each person's newest snapshot and the store."""
    snaps = snapshot_rows(messages)
    newest = (snaps.groupBy("person_id")
              .agg(F.max_by("seq", F.struct("created_at", "seq")).alias("seq")))
    chosen = snaps.join(newest, ["person_id", "seq"], "left_semi")
    upserts = snapshot_upserts(chosen).select(
        "person_id", "period_id", "employer_pos", "item_pos", F.lit(0).alias("phase"),
        F.lit("upsert").alias("op"), "state")
    deletes = snapshot_deletes(chosen).select(
        "person_id", "period_id", "employer_pos", "item_pos", F.lit(1).alias("phase"),
        F.lit("delete").alias("op"), F.lit(None).cast("string").alias("state"))
    # The snapshot's verdict per period is its last operation on it.
    verdict = (upserts.unionByName(deletes)
               .groupBy("person_id", "period_id")
               .agg(F.max_by(F.struct("op", "state"),
                             F.struct("employer_pos", "phase", "item_pos")).alias("v"))
               .select("person_id", "period_id", F.col("v.op").alias("op"),
                       F.col("v.state").alias("snapshot_state")))
    stored = (state.join(newest.select("person_id"), "person_id", "left_semi")
              .select("person_id", "period_id", F.col("state").alias("stored_state")))
    both = verdict.join(stored, ["person_id", "period_id"], "full")
    active = F.col("op") == "upsert"
    kind = (F.when(active & F.col("stored_state").isNull(), F.lit("missing_in_store"))
            .when((F.col("op") == "delete") & F.col("stored_state").isNotNull(),
                  F.lit("discarded_but_stored"))
            .when(active & (F.col("snapshot_state") != F.col("stored_state")), F.lit("state_differs"))
            .when(F.col("op").isNull(), F.lit("not_in_snapshot")))
    return both.select(
        "person_id", "period_id", kind.alias("kind"),
        F.when(active, F.col("snapshot_state")).alias("snapshot_state"), "stored_state"
    ).filter(F.col("kind").isNotNull())


def unreconciled_persons(messages: DataFrame, state: DataFrame, policy: DataFrame, as_of,
                         window) -> DataFrame:
    as_of_col = _ts(as_of)
    snaps = snapshot_rows(messages, distinct=False).select("person_id", "created_at")
    recent = snaps.filter((F.col("created_at") >= as_of_col - F.lit(window))
                          & (F.col("created_at") <= as_of_col)).select("person_id").distinct()
    last = (snaps.filter(F.col("created_at") <= as_of_col).groupBy("person_id")
            .agg(F.max("created_at").alias("last_snapshot_at")))
    open_per_person = open_rows(state, policy).groupBy("person_id").agg(
        F.count("*").alias("open_periods"))
    return (open_per_person.join(recent, "person_id", "left_anti")
            .join(last, "person_id", "left")
            .select("person_id", "open_periods", "last_snapshot_at"))


