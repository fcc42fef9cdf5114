"""Replay the reminder service over a stretch of time, without a job per timer tick.

The service applies the messages that arrived since its last tick and then sends what is
due.  A period's course doesn't depend on other periods, so the ticks needn't be worked
off one after the other:

1. The operations of each period and tick are reduced to what they leave behind: whether
   the old row was deleted, and the newest change after that.
2. Window functions over these find the *lives* of each period's row: from the tick at
   which a change won to the tick before the next change or delete.
3. Within a life, reminders form a chain: each is sent at the first tick at or after its due
   time and sets the next due time.  All chains of a batch advance together with numpy.

A period has at most one reduced row per tick, however many messages it got.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casewatch.functions.timestamps import NEVER_DUE, epoch_micros
from casewatch.operators.fold import order_key
from casewatch.operators.forecast import next_due_micros, ntz_from_micros
from casewatch.operators.policy import policy_validation, with_policy
from casewatch.operators.schedule import DEFAULT_SEED, due_expression
from casewatch.schemas import CURRENT_ROW_COLUMNS

_BATCH_ROWS = 50_000
_HELD_REMINDERS = 1_000_000  # five numbers each
_HOUR_US = 3_600_000_000
_NEVER_US = int(np.datetime64(NEVER_DUE, "us").astype(np.int64))
_ROW = ["person_id", "org_id", "state", "changed_at", "changed_at_nanos", "payload"]
_KEPT = ["next_due", "reminder_count", "last_reminded_at", "recompute", "created_at"]


@dataclass(frozen=True)
class Ticks:
    """The instants ``start``, ``start + every``, ... up to ``end``; ``zone`` gives the wall clock."""

    start: dt.datetime
    end: dt.datetime
    every: dt.timedelta
    zone: str = "Europe/Oslo"

    def __post_init__(self):
        if self.start.tzinfo is None or self.end.tzinfo is None:
            raise ValueError("start and end are instants and need a time zone")
        if self.every <= dt.timedelta(0):
            raise ValueError("the time between ticks must be positive")

    def __len__(self) -> int:
        return max(0, (self.end - self.start) // self.every + 1)

    def last(self) -> dt.datetime:
        return self.start + (len(self) - 1) * self.every

    def local_micros(self) -> np.ndarray:
        """Each tick on the wall clock, in microseconds since 1970."""
        instants = pd.date_range(self.start, periods=len(self), freq=self.every).tz_convert(self.zone)
        return instants.tz_localize(None).to_numpy().astype("datetime64[us]").astype(np.int64)

    def number(self) -> F.Column:
        """The tick that applies a message: the first at or after ``published_at``."""
        start, every = self._steps()
        return F.expr(f"(unix_micros(published_at) - {start}L + {every - 1}L) div {every}L").cast("int")

    def instant(self, number: F.Column) -> F.Column:
        start, every = self._steps()
        return F.timestamp_micros(F.lit(start) + number.cast("long") * F.lit(every))

    def _steps(self) -> tuple[int, int]:
        return _micros(self.start - dt.datetime.fromtimestamp(0, dt.UTC)), _micros(self.every)


def _micros(span: dt.timedelta) -> int:
    return span // dt.timedelta(microseconds=1)


def arrived(messages: DataFrame, ticks: Ticks) -> DataFrame:
    """The messages that the ticks apply: those after the first tick, up to the last one."""
    return messages.filter((F.col("published_at") > F.lit(ticks.start)) & (F.col("published_at") <= F.lit(ticks.last())))


def row_lives(ops: DataFrame, stored: DataFrame, ticks: Ticks) -> DataFrame:
    """Every row a period had: its values and the ticks it was there, ``born`` to ``gone - 1``.

    ``gone`` is null for rows that are left at the end.  ``ops`` is the changelog of the
    messages that :func:`arrived` gives; stored rows are there from the first tick on.
    """
    group = ["period_id", "tick"]
    ops = ops.withColumn("tick", ticks.number()).withColumn(
        "ord", order_key(F.col("seq"), F.col("employer_pos"), F.col("phase"), F.col("item_pos")))
    deletes = ops.filter("op = 'delete'").groupBy(*group).agg(F.max("ord").alias("deleted"))
    after = (ops.filter("op = 'upsert'").join(deletes, group, "left")
             .filter(F.col("deleted").isNull() | (F.col("ord") > F.col("deleted"))))
    newest = after.groupBy(*group).agg(F.max_by(F.struct(*_ROW), F.struct(
        "changed_at", "changed_at_nanos", -F.col("ord"))).alias("row"))
    left = deletes.select(*group, F.lit(True).alias("ends")).join(newest, group, "full")
    start = stored.select("period_id", F.lit(0).alias("tick"), F.struct(*_ROW).alias("row"),
                          F.struct(*_KEPT).alias("kept"))
    course = left.unionByName(start, allowMissingColumns=True).withColumn("ends", F.coalesce("ends", F.lit(False)))

    in_order = Window.partitionBy("period_id").orderBy("tick")
    since_delete = Window.partitionBy("period_id", "deletes").orderBy("tick").rowsBetween(Window.unboundedPreceding, -1)
    changed = F.when(F.col("row").isNotNull(), F.struct("row.changed_at", "row.changed_at_nanos"))
    course = (course.withColumn("deletes", F.count_if("ends").over(in_order))
              .withColumn("changed", changed)
              .withColumn("before", F.max("changed").over(since_delete))
              .withColumn("wins", F.col("row").isNotNull() & (F.col("before").isNull() | (F.col("changed") > F.col("before"))))
              .filter("wins or ends")
              .withColumn("gone", F.lead("tick").over(in_order)).filter("wins"))
    return course.select("period_id", "row.*", "kept.*", F.col("kept").isNotNull().alias("is_stored"),
                         F.col("tick").alias("born"), "gone")


def scheduled(lives: DataFrame, policy: DataFrame, seed=DEFAULT_SEED) -> DataFrame:
    """Lives with their rule and first due time; stored rows keep the due time they have."""
    due = due_expression(seed, anchor="changed_at", nanos="changed_at_nanos", count=F.lit(0))
    return (with_policy(lives, policy)
            .withColumn("next_due", F.when(F.col("is_stored"), F.col("next_due")).otherwise(due))
            .withColumn("reminder_count", F.coalesce("reminder_count", F.lit(0)))
            .withColumn("recompute", F.coalesce("recompute", F.lit(False))))


def _waiting(lives: DataFrame, ticks: Ticks, *columns: str) -> DataFrame:
    """The lives that can have reminders, spread evenly, with what a walk along the ticks needs."""
    parts = int(lives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (lives.filter(~F.col("is_terminal") & (F.col("next_due") < F.lit(NEVER_DUE).cast("timestamp_ntz")))
            .select("period_id", "state", *columns, "rule", "lo_hours", "hi_hours",
                    "born", F.coalesce("gone", F.lit(len(ticks))).alias("gone"), "reminder_count",
                    epoch_micros(F.col("next_due")).alias("due_us"))
            .repartition(parts))


def sent_reminders(lives: DataFrame, ticks: Ticks, seed=DEFAULT_SEED) -> DataFrame:
    """Every reminder of every life, with the due time that it set (``then_due``)."""
    rows = _waiting(lives, ticks, "person_id", "org_id", "changed_at")
    sends = rows.mapInArrow(_sender(ticks, seed), "period_id string, person_id string, org_id string, state string, "
                            "changed_at timestamp_ntz, born int, tick int, reminder_count int, due_us long, then_us long")
    return sends.select("period_id", ticks.instant(F.col("tick")).alias("sent_at"), "person_id", "org_id", "state",
                        "changed_at", ntz_from_micros(F.col("due_us")).alias("due_at"), "reminder_count", "born", "tick",
                        ntz_from_micros(F.col("then_us")).alias("then_due"))


def reminders_per_life(lives: DataFrame, ticks: Ticks, seed=DEFAULT_SEED) -> DataFrame:
    """How many reminders :func:`sent_reminders` has for each life that has any, without a row for each."""
    return _waiting(lives, ticks).mapInArrow(_counter(ticks, seed), "period_id string, state string, reminders long")


def rows_left(lives: DataFrame, sends: DataFrame, ticks: Ticks) -> DataFrame:
    """The reminder rows after the last tick."""
    last = sends.groupBy("period_id", "born").agg(F.max_by(
        F.struct("sent_at", "reminder_count", "then_due"), "tick").alias("last"))
    utc_wall = ntz_from_micros(F.unix_micros("last.sent_at"))
    local = F.convert_timezone(F.lit("UTC"), F.lit(ticks.zone), utc_wall)
    return (lives.filter(F.col("gone").isNull()).join(last, ["period_id", "born"], "left")
            .withColumn("next_due", F.coalesce("last.then_due", "next_due"))
            .withColumn("last_reminded_at", F.coalesce(local, "last_reminded_at"))
            .withColumn("reminder_count", F.coalesce(F.col("last.reminder_count") + 1, "reminder_count"))
            .select(*CURRENT_ROW_COLUMNS, "created_at"))


def _walker(ticks: Ticks, seed):
    clock = ticks.local_micros()
    latest = np.maximum.accumulate(clock)  # the clock goes back once a year

    def first_tick(due: np.ndarray, earliest: np.ndarray) -> np.ndarray:
        """The first tick from ``earliest`` on whose wall-clock time has reached ``due``."""
        found = np.maximum(np.searchsorted(latest, due), earliest)
        while (early := (found < len(clock)) & (clock[np.minimum(found, len(clock) - 1)] < due)).any():
            found[early] += 1
        return found

    def walk(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
        """The reminders of a batch of lives, one per life at a time: life, tick, count, due and next due time."""
        period, state, rule = (batch[name].to_numpy(zero_copy_only=False) for name in ("period_id", "state", "rule"))
        low, high = (batch[name].fill_null(0).to_numpy().astype(np.int64) for name in ("lo_hours", "hi_hours"))
        born, gone, due, count = (batch[name].to_numpy().astype(np.int64)
                                  for name in ("born", "gone", "due_us", "reminder_count"))
        tick = first_tick(due, born)
        for kind in set(rule):
            row = np.flatnonzero(rule == kind)
            while len(row := row[tick[row] < gone[row]]):
                now = clock[tick[row]]
                if kind == "fixed":
                    then = now + low[row] * _HOUR_US
                elif kind == "never":
                    then = np.full(len(row), _NEVER_US)
                else:
                    then = next_due_micros(rule[row], low[row], high[row], now, seed, period[row], state[row], count[row] + 1)
                yield row, tick[row], count[row], due[row], then
                count[row] += 1
                due[row] = then
                tick[row] = first_tick(then, tick[row] + 1)

    return walk


def _sender(ticks: Ticks, seed):
    walk = _walker(ticks, seed)
    names = ["period_id", "person_id", "org_id", "state", "changed_at", "born"]

    def together(batch: pa.RecordBatch, steps: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        """The reminders of each life next to each other: so they take a fraction of the space once compressed."""
        row, *new = (np.concatenate(x) for x in zip(*steps, strict=True))
        order = np.argsort(row, kind="stable")
        for start in range(0, len(order), _BATCH_ROWS):
            part = order[start:start + _BATCH_ROWS]
            tick, count, due, then = (x[part] for x in new)
            sent = batch.select(names).take(pa.array(row[part]))
            added = {"tick": tick.astype(np.int32), "reminder_count": count.astype(np.int32), "due_us": due, "then_us": then}
            yield pa.RecordBatch.from_arrays([*sent.columns, *map(pa.array, added.values())], [*names, *added])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps, held = [], 0
            for step in walk(batch):
                steps.append(step)
                held += len(step[0])
                if held >= _HELD_REMINDERS:
                    yield from together(batch, steps)
                    steps, held = [], 0
            if steps:
                yield from together(batch, steps)

    return run


def _counter(ticks: Ticks, seed):
    walk = _walker(ticks, seed)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reminders = np.zeros(batch.num_rows, dtype=np.int64)
            for row, *_ in walk(batch):
                reminders[row] += 1
            lives = batch.select(["period_id", "state"])
            counted = pa.RecordBatch.from_arrays([*lives.columns, pa.array(reminders)], ["period_id", "state", "reminders"])
            yield counted.filter(pa.array(reminders > 0))

    return run


def compare_policies(lives: DataFrame, current: DataFrame, candidate: DataFrame, ticks: Ticks,
                     seed=DEFAULT_SEED) -> DataFrame:
    """Reminders and reminded periods per state, had each policy been in force.

    Both runs share the rows' lives and the random draws, so only the policies differ.
    Candidate states with a problem keep their current rule.
    """
    unusable = policy_validation(candidate).select("state").distinct()
    usable = (candidate.join(unusable, "state", "left_anti")
              .unionByName(current.join(unusable, "state", "left_semi")))
    counts = None
    for name, policy in (("current", current), ("candidate", usable)):
        own = (reminders_per_life(scheduled(lives, policy, seed), ticks, seed).groupBy("state")
               .agg(F.sum("reminders").alias(f"{name}_reminders"), F.count_distinct("period_id").alias(f"{name}_periods")))
        counts = own if counts is None else counts.join(own, "state", "full")
    return counts.na.fill(0).select("state", "current_reminders", "candidate_reminders", "current_periods",
                                    "candidate_periods")
