"""Reminders that came due but were never sent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewatch.functions.timestamps import epoch_micros, hours_between
from casewatch.operators.ordered import with_max_before, with_next
from casewatch.operators.policy import open_rows
from casewatch.operators.reminders import _ts


def missed_reminders(due_log: DataFrame, sends: DataFrame, policy: DataFrame, as_of) -> DataFrame:
    """Due times that passed while they still held, without a reminder until ``as_of``.

    A due time holds until the period's next write.  ``waited_hours`` runs from the
    due time to that write, or to ``as_of`` if there is none.
    """
    writes = due_log.filter(F.col("stored_at") <= _ts(as_of)).dropDuplicates(["log_id"])
    writes = with_next(writes, "period_id", ["log_id"], ["stored_at"])
    # Going backwards, the greatest negated time is the earliest of all later writes.
    writes = with_max_before(writes.withColumn("_back", -F.col("log_id")), "period_id", ["_back"],
                             -epoch_micros(F.col("stored_at")), "_later")
    held = writes.filter((F.col("next_due") <= _ts(as_of))
                         & (F.col("_later").isNull() | (-F.col("_later") > epoch_micros(F.col("next_due")))))
    sent = sends.filter(F.col("sent_at") <= _ts(as_of))
    return (open_rows(held, policy).join(sent, ["period_id", "changed_at", "reminder_count"], "left_anti")
            .select("log_id", "period_id", "state", "changed_at", "reminder_count", "next_due",
                    F.col("next_stored_at").alias("replaced_at"),
                    hours_between(F.coalesce("next_stored_at", _ts(as_of)), F.col("next_due"))
                    .alias("waited_hours")))
