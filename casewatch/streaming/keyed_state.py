"""Keep the reminder rows in Structured Streaming's keyed state store.

The versioned-file stream rewrites the whole state every batch, which is fine
for small states.  For large ones the current row of each period lives in the
state store instead (``transformWithStateInPandas``, one value per period, with
RocksDB behind it), and each batch writes only the periods it changed:

1. the log is turned into changelog operations with the batch operators;
2. operations are grouped by period; the processor sorts a period's
   operations of the batch by ``(seq, employer_pos, phase, item_pos)`` and
   applies them to the stored value: a delete clears it, an upsert replaces it
   when its ``(changed_at, changed_at_nanos)`` is strictly greater;
3. a period's value also remembers the highest ``seq`` applied to it, so a
   redelivered message (same or lower ``seq`` in a later batch) acts once;
4. each changed period is emitted once per batch; ``foreachBatch`` schedules
   new winners under the policy and appends the batch as a delta.

The current rows are the newest delta row of each period over the starting
table and all deltas (a ``max_by`` per period, deletes dropped).  The state
store and the stream's progress are in the stream checkpoint, so a restart
resumes where it stopped, and a replayed batch rewrites only its own delta.
Deleted periods keep a small value (their highest ``seq``) so late
redeliveries stay ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from casewatch.functions.timestamps import epoch_micros
from casewatch.operators import changelog as C
from casewatch.operators.forecast import ntz_from_micros
from casewatch.operators.schedule import DEFAULT_SEED, due_expression
from casewatch.operators.policy import with_policy
from casewatch.plans.workspace import Workspace
from casewatch.schemas import CURRENT_ROW_COLUMNS
from casewatch.sources.store import BatchSink

_VALUE = T.StructType([
    T.StructField("has_row", T.BooleanType()), T.StructField("is_stored", T.BooleanType()),
    T.StructField("person_id", T.StringType()), T.StructField("org_id", T.StringType()),
    T.StructField("state", T.StringType()), T.StructField("changed_us", T.LongType()),
    T.StructField("changed_at_nanos", T.LongType()), T.StructField("payload", T.StringType()),
    T.StructField("last_seq", T.LongType()),
])

_OUT = T.StructType([
    T.StructField("period_id", T.StringType()), T.StructField("op", T.StringType()),
    T.StructField("person_id", T.StringType()), T.StructField("org_id", T.StringType()),
    T.StructField("state", T.StringType()), T.StructField("changed_us", T.LongType()),
    T.StructField("changed_at_nanos", T.LongType()), T.StructField("payload", T.StringType()),
])

_FIELDS = ["person_id", "org_id", "state", "changed_us", "changed_at_nanos", "payload"]


class PeriodFold(StatefulProcessor):
    """Applies one period's operations of a batch to its stored current row."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.value = handle.getValueState("current", _VALUE)

    def handleInitialState(self, key, initialState: pd.DataFrame, timerValues) -> None:
        row = initialState.iloc[0]
        self.value.update((True, True, row["person_id"], row["org_id"], row["state"],
                           int(row["changed_us"]), int(row["changed_at_nanos"]),
                           row["payload"], None))

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues
                        ) -> Iterator[pd.DataFrame]:
        ops = pd.concat(list(rows), ignore_index=True)
        held = self.value.get() if self.value.exists() else None
        last_seq = held[8] if held is not None else None
        if last_seq is not None:
            ops = ops[ops["seq"] > last_seq]
        if ops.empty:
            return
        ops = ops.sort_values(["seq", "employer_pos", "phase", "item_pos"], kind="stable")
        current = dict(zip(_FIELDS, held[2:8])) if held is not None and held[0] else None
        changed = False
        for op in ops.itertuples(index=False):
            if op.op == "delete":
                if current is not None:
                    current, changed = None, True
            elif current is None or (op.changed_us, op.changed_at_nanos) > (
                    current["changed_us"], current["changed_at_nanos"]):
                current = {f: getattr(op, f) for f in _FIELDS}
                changed = True
        top = int(ops["seq"].max())
        new_last = top if last_seq is None else max(top, int(last_seq))
        if current is None:
            self.value.update((False, False, None, None, None, None, None, None, new_last))
        else:
            stored = bool(held is not None and held[1] and not changed)
            self.value.update((True, stored, current["person_id"], current["org_id"],
                               current["state"], int(current["changed_us"]),
                               int(current["changed_at_nanos"]), current["payload"], new_last))
        if changed:
            out = {"period_id": [key[0]], "op": ["delete" if current is None else "upsert"]}
            for f in _FIELDS:
                out[f] = [None if current is None else current[f]]
            yield pd.DataFrame(out)

    def close(self) -> None:
        pass


def _ops(stream: DataFrame) -> DataFrame:
    ops = C.changelog(stream, distinct=False)
    return ops.select("period_id", "seq", "employer_pos", "phase", "item_pos", "op",
                      "person_id", "org_id", "state",
                      epoch_micros(F.col("changed_at")).alias("changed_us"),
                      "changed_at_nanos", "payload")


def _deltas(ws: Workspace) -> BatchSink:
    return BatchSink(ws.spark, f"{ws.root}/state_deltas")


def current_rows(ws: Workspace, base: DataFrame) -> DataFrame:
    """The newest row per period over the starting table and all deltas."""
    start = base.select(*CURRENT_ROW_COLUMNS).withColumn("op", F.lit("upsert")) \
        .withColumn("batch_id", F.lit(-1).cast("long"))
    deltas = _deltas(ws)
    rows = start
    if deltas.exists():
        rows = start.unionByName(deltas.read().select(*CURRENT_ROW_COLUMNS, "op", "batch_id"))
    newest = rows.groupBy("period_id").agg(F.max_by(
        F.struct(*[c for c in CURRENT_ROW_COLUMNS if c != "period_id"], "op"),
        F.col("batch_id")).alias("r"))
    return newest.select("period_id", "r.*").filter(F.col("op") == "upsert").drop("op")


def maintain_keyed_state_stream(stream: DataFrame, stored: DataFrame | None, policy: DataFrame,
                                ws: Workspace, seed=DEFAULT_SEED,
                                available_now: bool = True):
    """Run the keyed-state fold over ``stream``; returns the streaming query."""
    spark = stream.sparkSession
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    initial = None
    if stored is not None:
        initial = stored.select(
            "period_id", "person_id", "org_id", "state",
            epoch_micros(F.col("changed_at")).alias("changed_us"), "changed_at_nanos",
            "payload").groupBy("period_id")
    changed = (_ops(stream).groupBy("period_id")
               .transformWithStateInPandas(PeriodFold(), _OUT, "Update", "None",
                                           initialState=initial))
    sink = _deltas(ws)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            "period_id", "op", "person_id", "org_id", "state",
            ntz_from_micros(F.col("changed_us")).alias("changed_at"), "changed_at_nanos",
            F.lit(0).alias("reminder_count"), F.lit(None).cast("timestamp_ntz").alias("last_reminded_at"),
            F.lit(False).alias("recompute"), "payload")
        scheduled = with_policy(rows, policy).withColumn(
            "next_due", F.when(F.col("op") == "upsert", due_expression(
                seed, anchor="changed_at", nanos="changed_at_nanos", count=F.lit(0))))
        sink.write(scheduled.select(*CURRENT_ROW_COLUMNS, "op",
                                    F.lit(batch_id).cast("long").alias("batch_id")), batch_id)

    writer = (changed.writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", f"{ws.root}/_keyed_checkpoint")
              .outputMode("update"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
