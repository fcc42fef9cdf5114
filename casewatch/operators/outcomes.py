"""The course of every case period: how it ended, how long it took, how often it was reminded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewatch.functions.timestamps import hours_between
from casewatch.operators.policy import with_policy


def period_outcomes(operations: DataFrame, sends: DataFrame, policy: DataFrame) -> DataFrame:
    """One row per period with a valid state change.

    ``operations`` are the log's state changes (upserts) and discards (deletes).  Equal changes
    sent again count once, by their first message.  A discard ends a period only if no change
    of it came later, republished ones included.
    """
    change = ["period_id", "state", "changed_at", "changed_at_nanos"]
    unique = (operations.filter("op = 'upsert'").groupBy(*change)
              .agg(F.min(F.struct("seq", "person_id", "org_id")).alias("first"), F.max("seq").alias("last_seq")))
    in_order = F.struct("changed_at", "changed_at_nanos", "first.seq")
    courses = unique.groupBy("period_id").agg(
        F.max_by(F.struct("first.person_id", "first.org_id", "state"), in_order).alias("last"),
        F.min("changed_at").alias("started_at"), F.max("changed_at").alias("last_changed_at"),
        F.count("*").alias("changes"), F.max("last_seq").alias("last_seq"))
    discards = operations.filter("op = 'delete'").groupBy("period_id").agg(F.max("seq").alias("discard_seq"))
    reminders = sends.select("period_id", "message_id").distinct().groupBy("period_id").agg(F.count("*").alias("reminders"))
    rows = (with_policy(courses.withColumn("last_state", F.col("last.state")), policy, state_col="last_state")
            .join(discards, "period_id", "left").join(reminders, "period_id", "left"))
    outcome = (F.when(F.col("discard_seq") > F.col("last_seq"), "discarded").when(F.col("is_terminal"), "closed")
               .otherwise("open"))
    return rows.withColumn("outcome", outcome).select(
        "period_id", "last.person_id", "last.org_id", "started_at", "last_changed_at", "last_state", "changes",
        F.coalesce("reminders", F.lit(0)).cast("bigint").alias("reminders"), "outcome",
        F.when(F.col("outcome") == "closed", hours_between(F.col("last_changed_at"), F.col("started_at")))
        .alias("lead_hours"))
