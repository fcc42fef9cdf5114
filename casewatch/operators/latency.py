"""How long after its due time each reminder was sent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewatch.functions.timestamps import epoch_micros, never_due
from casewatch.operators.ordered import with_max_before, with_sum_before

_MINUTE = 60_000_000


def send_delays(sends: DataFrame, due_log: DataFrame) -> DataFrame:
    """``message_id, state, delay``: microseconds from the due time that held to the send.

    The due time is that of the newest log entry, about the same change and count, that
    was stored by the time of the send.  ``delay`` is null if there is none.  Sends and
    entries are put in one order and the newest entry is carried along, so a change with
    many of both costs no more than their number.
    """
    key = ["period_id", "changed_at", "reminder_count"]
    entry = F.struct("log_id", epoch_micros(F.col("next_due")).alias("due"))
    entries = due_log.filter(F.col("next_due") < never_due()).select(
        *key, F.col("stored_at").alias("at"), F.lit(0).alias("is_send"), entry.alias("entry"))
    asked = sends.dropDuplicates(["message_id"]).select(
        *key, F.col("sent_at").alias("at"), F.lit(1).alias("is_send"), "message_id", "state")
    course = with_max_before(entries.unionByName(asked, allowMissingColumns=True), key, ["at", "is_send"],
                             F.col("entry"), "held")
    return course.filter("is_send = 1").select(
        "message_id", "state", (epoch_micros(F.col("at")) - F.col("held.due")).alias("delay"))


def exact_medians(values: DataFrame, key: str, value: str) -> DataFrame:
    """``key, median``: the middle value of each key, or the mean of the two middle ones.

    Equal values are counted first and ranked by running counts over the whole cluster,
    so a key with most of the rows isn't gathered in one task.
    """
    counts = values.filter(F.col(value).isNotNull()).groupBy(key, value).agg(F.count("*").alias("n"))
    ranked = with_sum_before(counts, key, [value], F.col("n"), "before").withColumn("before", F.coalesce("before", F.lit(0)))
    total = counts.groupBy(key).agg(F.sum("n").alias("total"))
    holds = lambda rank: (F.col("before") <= rank) & (rank < F.col("before") + F.col("n"))
    low, high = F.expr("(total - 1) div 2"), F.expr("total div 2")
    middle = F.max(F.when(holds(low), F.col(value))) + F.max(F.when(holds(high), F.col(value)))
    return ranked.join(total, key).filter(holds(low) | holds(high)).groupBy(key).agg((middle / 2).alias("median"))


def send_latency(sends: DataFrame, due_log: DataFrame) -> DataFrame:
    """Per state: sends, how many had a due time or came early, and their delay in minutes."""
    delays = send_delays(sends, due_log).checkpoint()  # read by the totals and by the medians
    minutes = F.col("delay") / F.lit(float(_MINUTE))
    totals = delays.groupBy("state").agg(
        F.count("*").alias("sends"), F.count("delay").alias("timed"), F.count_if(F.col("delay") < 0).alias("early"),
        F.avg(minutes).alias("mean_minutes"), F.max(minutes).alias("max_minutes"))
    return totals.join(exact_medians(delays, "state", "delay"), "state", "left").select(
        "state", "sends", "timed", "early", "mean_minutes", (F.col("median") / _MINUTE).alias("median_minutes"),
        "max_minutes")
