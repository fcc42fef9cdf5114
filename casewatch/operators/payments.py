"""Payment statuses reported in person snapshots, merged into stored payments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewatch.functions.timestamps import parse_local_datetime
from casewatch.operators.messages import snapshot_rows
from casewatch.operators.reminders import _ts


def snapshot_payments(messages: DataFrame) -> DataFrame:
    """Every payment element of every valid snapshot, with its position."""
    employers = snapshot_rows(messages, distinct=False).select(
        "seq", "person_id", F.posexplode("employers").alias("employer_pos", "e"))
    items = employers.select("seq", "person_id", "employer_pos",
                             F.col("e.org_id").alias("org_id"),
                             F.posexplode("e.payments").alias("item_pos", "u"))
    ts, nanos = parse_local_datetime(F.col("u.oppdatert"))
    return items.select(
        "seq", "employer_pos", "item_pos", F.col("u.id").alias("payment_id"), "person_id",
        "org_id", F.col("u.type").alias("type"), F.col("u.status").alias("status"),
        ts.alias("changed_at"), nanos.alias("changed_at_nanos"))


def payment_status(messages: DataFrame) -> DataFrame:
    """Latest reported status per payment id.

    The newest ``oppdatert`` wins, ties to the greatest seq and then the last
    position; a ``max_by`` with map-side partial aggregation, so a payment
    repeated in many snapshots is reduced before the shuffle.
    """
    items = snapshot_payments(messages)
    key = F.struct("changed_at", "changed_at_nanos", "seq", "employer_pos", "item_pos")
    best = items.groupBy("payment_id").agg(F.max_by(
        F.struct("person_id", "org_id", "type", "status", "changed_at", "changed_at_nanos"),
        key).alias("b"))
    return best.select("payment_id", "b.*", F.lit(None).cast("timestamp_ntz").alias("next_due"))


def payment_state_merge(payments: DataFrame, messages: DataFrame) -> DataFrame:
    """Stored payments upserted with the latest snapshot statuses."""
    stored = payments.select(
        "payment_id", "person_id", "org_id", "type", "status", "changed_at",
        F.col("changed_at_nanos").cast("bigint").alias("changed_at_nanos"), "next_due",
        "reminder_count", "payload", "created_at")
    reported = payment_status(messages)
    s = stored.alias("s")
    r = reported.alias("r")
    joined = s.join(r, F.col("s.payment_id") == F.col("r.payment_id"), "full")
    stored_key = F.struct(F.col("s.changed_at"), F.col("s.changed_at_nanos"))
    reported_key = F.struct(F.col("r.changed_at"), F.col("r.changed_at_nanos"))
    snapshot_wins = F.col("r.payment_id").isNotNull() & (
        F.col("s.payment_id").isNull() | (reported_key > stored_key))

    def pick(name: str) -> F.Column:
        return F.when(snapshot_wins, F.col(f"r.{name}")).otherwise(F.col(f"s.{name}")).alias(name)

    return joined.select(
        F.coalesce(F.col("s.payment_id"), F.col("r.payment_id")).alias("payment_id"),
        pick("person_id"), pick("org_id"), pick("type"), pick("status"), pick("changed_at"),
        pick("changed_at_nanos"),
        F.when(snapshot_wins, F.lit(0)).otherwise(F.col("s.reminder_count")).alias("reminder_count"),
        F.when(snapshot_wins, F.lit(None).cast("timestamp_ntz"))
        .otherwise(F.col("s.next_due")).alias("next_due"),
        F.when(snapshot_wins, F.lit(None).cast("string")).otherwise(F.col("s.payload")).alias("payload"),
        F.col("s.created_at").alias("created_at"),
        F.when(snapshot_wins, F.lit("snapshot")).otherwise(F.lit("stored")).alias("source"))


def due_payments(payments: DataFrame, as_of) -> DataFrame:
    return payments.filter(F.col("next_due").isNotNull() & (F.col("next_due") <= _ts(as_of))).select(
        "payment_id", "person_id", "type", "status", "next_due", "reminder_count")


def payment_summary(payments: DataFrame) -> DataFrame:
    return payments.groupBy("type", "status").agg(
        F.count("*").alias("payments"), F.count("next_due").alias("with_due"),
        F.coalesce(F.sum("reminder_count"), F.lit(0)).cast("bigint").alias("reminders"))
