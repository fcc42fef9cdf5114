"""Fold a changelog into one current reminder row per period.

Rules, per period:

* Stored rows count as upserts before every message.
* Operations up to the period's last delete are dropped (a delete carries no
  time, so it removes whatever came before it; a later upsert re-creates).
* Among the remaining upserts the greatest ``(changed_at, changed_at_nanos)``
  wins, ties going to the earliest operation, so late or re-sent changes
  never replace a newer row and ties keep the stored row.
* A stored winner keeps all its values.  A new winner gets count 0, no last
  reminder, a cleared flag and ``next_due`` scheduled from its change time.

The fold is written as aggregations over ``(period_id, seq bucket)`` groups,
not as a window over each period (see :func:`pick_winners`), so a period
holding a large share of the log is spread over many tasks.  Exact
redelivered copies are harmless (they tie with themselves), so callers need
not de-duplicate first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casewatch.operators.schedule import DEFAULT_SEED, due_expression
from casewatch.operators.policy import with_policy
from casewatch.schemas import CURRENT_ROW_COLUMNS

_TWO_POW_63 = str(2 ** 63)
# Larger than the negated order of any message, so stored rows win ties.
_STORED_NEG_ORD = str(9 * 10 ** 37)


def _dec(text: str) -> Column:
    return F.lit(text).cast("decimal(38,0)")

_VALUE_COLUMNS = ["person_id", "org_id", "state", "changed_at", "changed_at_nanos", "payload",
                  "next_due", "reminder_count", "last_reminded_at", "recompute", "created_at",
                  "is_stored", "seq"]


def order_key(seq: Column, employer_pos: Column, phase: Column, item_pos: Column) -> Column:
    """``(seq, employer_pos, phase, item_pos)`` as one exact decimal.

    Positions are non-negative ints, so ``employer_pos·2³² + phase·2³¹ +
    item_pos`` fits below 2⁶³ and the decimal compares like the tuple; a single
    fixed-width key keeps the last-delete aggregate hash based.
    """
    pos = (F.shiftleft(employer_pos.cast("bigint"), 32) + F.shiftleft(phase.cast("bigint"), 31)
           + item_pos.cast("bigint"))
    return seq.cast("decimal(38,0)") * _dec(_TWO_POW_63) + pos.cast("decimal(38,0)")


def _stored_as_upserts(stored: DataFrame) -> DataFrame:
    cols = [c for c in CURRENT_ROW_COLUMNS if c != "period_id"]
    return stored.select(
        "period_id", *cols,
        (F.col("created_at") if "created_at" in stored.columns
         else F.lit(None).cast("timestamp")).alias("created_at"),
        F.lit("upsert").alias("op"), F.lit(True).alias("is_stored"),
        F.lit(None).cast("bigint").alias("seq"),
        F.lit(None).cast("decimal(38,0)").alias("ord"))


def _ops_as_upserts(ops: DataFrame) -> DataFrame:
    return ops.select(
        "period_id", "person_id", "org_id", "state", "changed_at", "changed_at_nanos",
        F.lit(None).cast("timestamp_ntz").alias("next_due"),
        F.lit(0).alias("reminder_count"),
        F.lit(None).cast("timestamp_ntz").alias("last_reminded_at"),
        F.lit(False).alias("recompute"), "payload",
        F.lit(None).cast("timestamp").alias("created_at"),
        "op", F.lit(False).alias("is_stored"), "seq",
        order_key(F.col("seq"), F.col("employer_pos"), F.col("phase"), F.col("item_pos")).alias("ord"))


# Width of a seq range within which one period's operations are folded
# together before ranges are combined.  It bounds the rows any one join or
# aggregate group can hold, however large a single period's history is.
SEQ_BUCKET = 1 << 20


def _bucket(rows: DataFrame) -> DataFrame:
    """Stored rows sit in bucket -1, before every message."""
    return rows.withColumn("bucket", F.when(F.col("is_stored"), F.lit(-1).cast("bigint"))
                           .otherwise(F.floor(F.col("seq") / F.lit(SEQ_BUCKET)).cast("bigint")))


def _best(upserts: DataFrame, keys: list[str]) -> DataFrame:
    """The winning upsert per group (greatest time, ties to the earliest)."""
    neg_ord = F.when(F.col("is_stored"), _dec(_STORED_NEG_ORD)).otherwise(-F.col("ord"))
    key = F.struct(F.col("changed_at"), F.col("changed_at_nanos"), neg_ord)
    return upserts.groupBy(*keys).agg(
        F.max_by(F.struct(*_VALUE_COLUMNS, "ord"), key).alias("w"))


def pick_winners(ops: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """The winning upsert per period after its last delete.

    Level 1 folds each ``(period_id, seq bucket)`` group: its last delete, and
    its best upsert after that delete.  A period's winner then comes from its
    buckets at or after its last bucket holding a delete.  Every group is
    bounded by the bucket width, so one period with a huge history is spread
    over many tasks; only per-bucket summaries meet per period.
    """
    rows = _ops_as_upserts(ops)
    if stored is not None:
        rows = _stored_as_upserts(stored).unionByName(rows)
    rows = _bucket(rows)
    group = ["period_id", "bucket"]
    local_delete = (rows.filter(F.col("op") == "delete").groupBy(*group)
                    .agg(F.max("ord").alias("local_delete")))
    upserts = rows.filter(F.col("op") == "upsert").join(local_delete, group, "left")
    alive = upserts.filter(F.col("local_delete").isNull()
                           | (~F.col("is_stored") & (F.col("ord") > F.col("local_delete"))))
    local_best = _best(alive.drop("local_delete"), group)
    # Both consumers read the same delete summary, so its shuffle runs once.
    # A period's summaries are at most one row per bucket, so the window over
    # them stays small even for a period with a huge history.
    summaries = local_best.withColumn("local_delete", F.lit(None).cast("decimal(38,0)")) \
        .unionByName(local_delete.withColumn("w", F.lit(None).cast(local_best.schema["w"].dataType)))
    delete_bucket = F.max(F.when(F.col("local_delete").isNotNull(), F.col("bucket"))).over(
        Window.partitionBy("period_id"))
    surviving = (summaries.withColumn("delete_bucket", delete_bucket)
                 .filter(F.col("w").isNotNull()
                         & (F.col("delete_bucket").isNull()
                            | (F.col("bucket") >= F.col("delete_bucket"))))
                 .select("period_id", "w.*"))
    return _best(surviving, ["period_id"]).select("period_id", "w.*").drop("ord")


def finish_winners(winners: DataFrame, policy: DataFrame, seed=DEFAULT_SEED,
                   lookup: DataFrame | None = None) -> DataFrame:
    """Schedule new winners from their change time; stored winners stay as stored."""
    ruled = with_policy(winners, policy, lookup=lookup)
    fresh_due = due_expression(seed, anchor="changed_at", nanos="changed_at_nanos",
                               count=F.lit(0))
    out = ruled.withColumn("next_due", F.when(F.col("is_stored"), F.col("next_due"))
                           .otherwise(fresh_due))
    return out.select(*CURRENT_ROW_COLUMNS, "created_at", "seq", "is_stored")


def fold(ops: DataFrame, stored: DataFrame | None, policy: DataFrame, seed=DEFAULT_SEED,
         lookup: DataFrame | None = None) -> DataFrame:
    """Apply changelog ``ops`` to ``stored`` rows; one current row per period.

    The result carries ``created_at`` (null for new rows, stamped by the
    state store), ``seq`` of the winning message and ``is_stored``.
    """
    return finish_winners(pick_winners(ops, stored), policy, seed, lookup)


def fold_touched(ops: DataFrame, stored: DataFrame, policy: DataFrame, seed=DEFAULT_SEED,
                 lookup: DataFrame | None = None) -> DataFrame:
    """:func:`fold` for a small batch of operations over a large stored state.

    Only the stored rows of periods the batch touches go through the fold;
    the others pass through unchanged.  The touched ids are one row per period
    of the batch, so adaptive execution broadcasts them when small and the
    stored rows are filtered where they are read, without a shuffle.
    """
    touched = ops.select("period_id").distinct()
    affected = stored.join(touched, "period_id", "left_semi")
    untouched = stored.join(touched, "period_id", "left_anti").select(
        *CURRENT_ROW_COLUMNS,
        (F.col("created_at") if "created_at" in stored.columns
         else F.lit(None).cast("timestamp")).alias("created_at"),
        F.lit(None).cast("bigint").alias("seq"), F.lit(True).alias("is_stored"))
    return fold(ops, affected, policy, seed, lookup).unionByName(untouched)
