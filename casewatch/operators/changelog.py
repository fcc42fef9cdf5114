"""Flatten snapshots and merge every write path into one ordered changelog.

The log's operations are applied in the order
``ord = (seq, employer_pos, phase, item_pos)``: a state change or a discard is
one operation at positions zero; a person snapshot contributes, per employer in
array order, upserts of its active periods (phase 0) and then deletes of its
discarded periods (phase 1).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewatch.functions.timestamps import parse_local_datetime
from casewatch.operators.messages import discard_rows, handled, identity, message_problems, snapshot_rows, state_change_rows
from casewatch.schemas import PERIOD_ELEMENT


def _employers(snapshots: DataFrame) -> DataFrame:
    return snapshots.select("seq", "published_at", "person_id",
                            F.posexplode("employers").alias("employer_pos", "e"))


def snapshot_upserts(snapshots: DataFrame) -> DataFrame:
    """One upsert per active period element of each valid snapshot."""
    items = _employers(snapshots).select(
        "seq", "published_at", "employer_pos", "person_id",
        F.col("e.org_id").alias("org_id"),
        F.posexplode("e.active").alias("item_pos", "a"))
    ts, nanos = parse_local_datetime(F.col("a.p.oppdatert"))
    return items.select(
        "seq", "published_at", "employer_pos", "item_pos", "person_id", "org_id",
        F.col("a.p.id").alias("period_id"), F.col("a.p.tilstand").alias("state"),
        ts.alias("changed_at"), nanos.alias("changed_at_nanos"),
        F.col("a.raw").alias("payload"))


def snapshot_deletes(snapshots: DataFrame) -> DataFrame:
    """One delete per discarded period element of each valid snapshot."""
    items = _employers(snapshots).select(
        "seq", "published_at", "employer_pos", "person_id",
        F.posexplode("e.discarded").alias("item_pos", "d"))
    return items.select("seq", "published_at", "employer_pos", "item_pos", "person_id",
                        F.col("d.id").alias("period_id"))


def changelog_from(changes: DataFrame | None, discards: DataFrame | None,
                   snapshots: DataFrame | None) -> DataFrame:
    """Union the chosen write paths into changelog rows (with ``published_at``)."""
    zero = F.lit(0)
    parts = []
    if changes is not None:
        parts.append(changes.select(
            "seq", "published_at", zero.alias("employer_pos"), zero.alias("phase"),
            zero.alias("item_pos"), F.lit("upsert").alias("op"), "period_id", "person_id",
            "org_id", "state", "changed_at", "changed_at_nanos", "payload"))
    if discards is not None:
        parts.append(discards.select(
            "seq", "published_at", zero.alias("employer_pos"), zero.alias("phase"),
            zero.alias("item_pos"), F.lit("delete").alias("op"), "period_id"))
    if snapshots is not None:
        parts.append(snapshot_upserts(snapshots).select(
            "seq", "published_at", "employer_pos", zero.alias("phase"), "item_pos",
            F.lit("upsert").alias("op"), "period_id", "person_id", "org_id", "state",
            "changed_at", "changed_at_nanos", "payload"))
        parts.append(snapshot_deletes(snapshots).select(
            "seq", "published_at", "employer_pos", F.lit(1).alias("phase"), "item_pos",
            F.lit("delete").alias("op"), "period_id"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out


def changelog(messages: DataFrame, distinct: bool = True, kinds=("state_change", "discard",
                                                                   "snapshot")) -> DataFrame:
    """All operations of the log.  ``distinct=False`` keeps redelivered copies,
    which the fold ignores, and saves the de-duplication shuffles."""
    changes = state_change_rows(messages, distinct) if "state_change" in kinds else None
    discards = discard_rows(messages, distinct) if "discard" in kinds else None
    snaps = snapshot_rows(messages, distinct) if "snapshot" in kinds else None
    return changelog_from(changes, discards, snaps)


def build_changelog(messages: DataFrame) -> DataFrame:
    """All operations of the log, each once.  Message texts are dropped before copies are removed."""
    columns = ["seq", "employer_pos", "phase", "item_pos", "op", "period_id", "person_id", "org_id", "state",
               "changed_at", "changed_at_nanos"]
    rest = [c for c in identity(messages) if c not in columns]
    return (read_operations(messages).filter("op is not null").select(*rest, *columns).distinct().select(*columns))


OPERATION_KINDS = ("state_change", "discard", "snapshot")


def read_operations(messages: DataFrame, kinds=OPERATION_KINDS) -> DataFrame:
    """All operations and all rejected messages of the log, from one pass over its text.

    Rows have the columns of :func:`changelog` and ``kind, msg_key, problems``.  A rejected
    message is a row with ``op`` null, its problems and its text as payload.  Replies are no
    operations; of them, only rejected ones are given.  Redelivered copies stay.  The rows are meant to be written and read from there: a fold reads them
    twice, and the text is many times their size.
    """
    body = F.col("body")
    # Like the parsed body, the problems sit in a generator, so that nothing recomputes them.
    key = identity(messages)
    checked = handled(messages, tuple(kinds)).select(
        *key, "published_at", "msg_key", "kind", "value", "body", F.explode(F.array(message_problems())).alias("problems"))

    def operation(op, period_id, at=(0, 0, 0), person_id=None, org_id=None, state=None, time=None, payload=None):
        changed_at, nanos = parse_local_datetime(time) if time is not None else (F.lit(None), F.lit(None))
        text = lambda x: (F.lit(None) if x is None else x).cast("string")
        number = lambda x: (x if isinstance(x, F.Column) else F.lit(x)).cast("int")
        return F.struct(
            *[number(x).alias(name) for name, x in zip(("employer_pos", "phase", "item_pos"), at, strict=True)],
            F.lit(op).cast("string").alias("op"), text(period_id).alias("period_id"), text(person_id).alias("person_id"),
            text(org_id).alias("org_id"), text(state).alias("state"), changed_at.cast("timestamp_ntz").alias("changed_at"),
            nanos.cast("bigint").alias("changed_at_nanos"), text(payload).alias("payload"))

    def of_employer(employer, pos):
        def listed(raw, item):
            period = F.from_json(raw, PERIOD_ELEMENT)
            return operation("upsert", period["id"], (pos, 0, item), body["fødselsnummer"], employer["organisasjonsnummer"],
                             period["tilstand"], period["oppdatert"], raw)
        return F.concat(F.transform(employer["vedtaksperioder"], listed),
                        F.transform(employer["forkastedeVedtaksperioder"],
                                    lambda period, item: operation("delete", period["id"], (pos, 1, item))))

    change = operation("upsert", body["vedtaksperiodeId"], (0, 0, 0), body["fødselsnummer"], body["organisasjonsnummer"],
                       body["gjeldendeTilstand"], body["@opprettet"], F.col("value"))
    operations = (F.when(F.size("problems") > 0, F.array(operation(None, None, payload=F.col("value"))))
                  .when(F.col("kind") == "state_change", F.array(change))
                  .when(F.col("kind") == "discard", F.array(operation("delete", body["vedtaksperiodeId"])))
                  .when(F.col("kind") == "reply", F.slice(F.array(change), 1, 0))
                  .otherwise(F.flatten(F.transform(body["arbeidsgivere"], of_employer))))
    return checked.select(*key, "published_at", "msg_key", "kind", "problems", F.explode(operations).alias("o")).select(
        *key, "published_at", "msg_key", "kind", "o.*", F.when(F.col("o.op").isNull(), F.col("problems")).alias("problems"))


def rejected_operations(operations: DataFrame) -> DataFrame:
    """The rejected messages with their text, each once, as written to the quarantine."""
    key = identity(operations)
    return operations.filter("op is null").select(
        *key, "kind", "problems", "msg_key", F.col("payload").alias("value"), "published_at").dropDuplicates(key)
