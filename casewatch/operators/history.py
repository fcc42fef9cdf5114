"""Every version a period's current row passed through while the log was applied.

Applying the changelog in order from no stored rows, an upsert installs a new
row when the period has none or when its ``(changed_at, changed_at_nanos)`` is
strictly greater than the current row's; a delete removes the row.  Between two
deletes (a *segment*) the current row is therefore the running maximum, so a
version starts exactly where an upsert beats every earlier upsert of its
segment, and it ends at the next such upsert or at the delete closing the
segment.  The running values come from :mod:`casewatch.operators.ordered`, so a
period with a very long log is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewatch.operators.fold import order_key
from casewatch.operators.ordered import with_max_before, with_next, with_sum_before


def state_history(changelog: DataFrame) -> DataFrame:
    ops = changelog.withColumn("ord", order_key(F.col("seq"), F.col("employer_pos"),
                                                F.col("phase"), F.col("item_pos")))
    is_delete = F.when(F.col("op") == "delete", 1).otherwise(0)
    ops = with_sum_before(ops, "period_id", ["ord"], is_delete, "segment")
    ops = ops.withColumn("segment", F.coalesce(F.col("segment"), F.lit(0)))

    key = F.struct("changed_at", "changed_at_nanos")
    upserts = with_max_before(ops.filter(F.col("op") == "upsert"), ["period_id", "segment"],
                              ["ord"], key, "best_before")
    installs = upserts.filter(F.col("best_before").isNull() | (key > F.col("best_before")))
    installs = with_next(installs, ["period_id", "segment"], ["ord"], ["seq"])

    # The delete that closes segment s is the one with s deletes before it.
    closing = (ops.filter(F.col("op") == "delete")
               .select("period_id", "segment", F.col("seq").alias("delete_seq")))
    joined = installs.join(closing, ["period_id", "segment"], "left")
    to_seq = F.coalesce(F.col("next_seq"), F.col("delete_seq"))
    ended_by = (F.when(F.col("next_seq").isNotNull(), F.lit("upsert"))
                .when(F.col("delete_seq").isNotNull(), F.lit("delete")))
    return joined.select("period_id", F.col("seq").alias("from_seq"), "state", "changed_at",
                         "changed_at_nanos", to_seq.alias("to_seq"), ended_by.alias("ended_by"))
