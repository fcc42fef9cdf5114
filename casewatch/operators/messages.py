"""Routing, validation and projection of the mixed JSON message log.

Every value is parsed once with :data:`casewatch.schemas.MESSAGE_BODY`.  A
message is *handled* when its value is a JSON object whose ``@event_name`` is
exactly one of the four names below; everything else (other names, no name,
null, empty, truncated or non-object text) is ignored, not rejected.  Handled
messages are then validated per kind: valid ones are projected, invalid ones
go to the quarantine with a list of readable problems.

Rows sharing ``seq`` are redeliveries of one message and are exact copies, so
de-duplication is a plain ``distinct`` over the projected columns: a hash
aggregate with map-side combine, after the projection has shrunk the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewatch.functions.timestamps import parse_local_datetime
from casewatch.schemas import MESSAGE_BODY, PERIOD_ELEMENT

# Exact event names of the handled message kinds, and the kind each maps to.
EVENT_KINDS = {
    "vedtaksperiode_endret": "state_change",
    "vedtaksperiode_forkastet": "discard",
    "person_avstemt": "snapshot",
    "vedtaksperiode_ikke_påminnet": "reply",
}

# Column length limits of the stored reminder table.
MAX_PERIOD_ID = 64
MAX_PERSON_ID = 32
MAX_ORG_ID = 32
MAX_STATE = 64

UUID_PATTERN = r"^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}\z"

_JSON_OPTIONS = {"columnNameOfCorruptRecord": "_corrupt_record", "allowSingleQuotes": "false"}


def _parsed(value: Column) -> Column:
    """The JSON object in ``value``; null for text that goes on after an object, which the parser ignores."""
    alone = F.json_array_length(F.concat(F.lit("["), value, F.lit("]"))) == 1
    return F.from_json(F.when(alone, value), MESSAGE_BODY, _JSON_OPTIONS)


def event_name(value: Column) -> Column:
    """The ``@event_name`` string of a JSON object value, else null."""
    return _parsed(value).getField("@event_name")


def parse_bodies(messages: DataFrame) -> DataFrame:
    """Add ``body`` (the parsed JSON) and ``kind`` (null when not handled).

    The parse sits in a one-element ``explode``: the optimizer pushes filters
    through projections by copying the projected expression into the filter,
    which would parse each value again for every field a filter reads.  A
    generator output cannot be inlined, so every value is parsed exactly once.
    """
    kind = F.lit(None).cast("string")
    body = _parsed(F.col("value"))
    parsed = messages.select(*messages.columns, F.explode(F.array(body)).alias("body"))
    name = F.col("body").getField("@event_name")
    for event, label in EVENT_KINDS.items():
        kind = F.when(name == event, F.lit(label)).otherwise(kind)
    return parsed.withColumn("kind", kind)


def handled(messages: DataFrame, kinds: tuple[str, ...] | None = None) -> DataFrame:
    """Handled messages (optionally of some kinds) with ``body`` and ``kind``.

    The kind filter runs on the raw text first so large bodies of unwanted
    kinds are never parsed.  The names contain no character that JSON escapes
    other than with ``\\u``, so a value whose name matches either contains
    the name's leading ASCII part verbatim or contains a ``\\u`` escape.
    """
    wanted = [e for e, k in EVENT_KINDS.items() if kinds is None or k in kinds]
    prefilter = F.col("value").contains("\\u")
    for event in wanted:
        stem = event.split("å")[0]
        prefilter = prefilter | F.col("value").contains(stem)
    parsed = parse_bodies(messages.filter(prefilter))
    keep = F.col("kind").isNotNull()
    if kinds is not None:
        keep = keep & F.col("kind").isin(*kinds)
    return parsed.filter(keep)


def identity(messages: DataFrame) -> list[str]:
    """The columns that tell messages apart: offsets count within one partition of a topic."""
    return ["partition", "seq"] if "partition" in messages.columns else ["seq"]


def route_messages(messages: DataFrame) -> DataFrame:
    """One row per handled seq with its kind."""
    return handled(messages).select(*identity(messages), "kind").distinct().select("seq", "kind")


# --- state changes ---------------------------------------------------------

def _problems(*checks: tuple[Column, str]) -> Column:
    """A list of the messages whose check failed (a check is true when OK)."""
    return F.array_compact(F.array(*[F.when(~F.coalesce(ok, F.lit(False)), F.lit(text))
                                     for ok, text in checks]))


def _state_change_checks(body: Column, time_field: str = "@opprettet",
                         state_field: str = "gjeldendeTilstand",
                         with_lengths: bool = True) -> list[tuple[Column, str]]:
    ts, _ = parse_local_datetime(body.getField(time_field))
    checks = [
        (body.getField("fødselsnummer").isNotNull(), "fødselsnummer missing or null"),
        (body.getField("organisasjonsnummer").isNotNull(), "organisasjonsnummer missing or null"),
        (body.getField("vedtaksperiodeId").isNotNull(), "vedtaksperiodeId missing or null"),
        (body.getField(state_field).isNotNull(), f"{state_field} missing or null"),
        (ts.isNotNull(), f"{time_field} is not a local date-time"),
    ]
    if with_lengths:
        checks += [
            (F.length(body.getField("vedtaksperiodeId")) <= MAX_PERIOD_ID,
             f"vedtaksperiodeId longer than {MAX_PERIOD_ID}"),
            (F.length(body.getField("fødselsnummer")) <= MAX_PERSON_ID,
             f"fødselsnummer longer than {MAX_PERSON_ID}"),
            (F.length(body.getField("organisasjonsnummer")) <= MAX_ORG_ID,
             f"organisasjonsnummer longer than {MAX_ORG_ID}"),
            (F.length(body.getField(state_field)) <= MAX_STATE,
             f"{state_field} longer than {MAX_STATE}"),
        ]
    return checks


def state_change_rows(messages: DataFrame, distinct: bool = True, payload: bool = True) -> DataFrame:
    """Valid state changes with ``published_at`` and ``msg_key`` kept.

    Without ``payload`` the message text is dropped before duplicates are removed,
    so it isn't shuffled.

    With ``distinct=False`` redelivered copies stay; consumers whose result is
    unchanged by exact copies (the fold) skip the de-duplication shuffle.
    """
    parsed = handled(messages, ("state_change",))
    body = F.col("body")
    ts, nanos = parse_local_datetime(body.getField("@opprettet"))
    valid = F.size(_problems(*_state_change_checks(body))) == 0
    out = parsed.filter(valid).select(
        *identity(messages), "msg_key", "published_at",
        body.getField("fødselsnummer").alias("person_id"),
        body.getField("organisasjonsnummer").alias("org_id"),
        body.getField("vedtaksperiodeId").alias("period_id"),
        body.getField("gjeldendeTilstand").alias("state"),
        ts.alias("changed_at"), nanos.alias("changed_at_nanos"),
        F.col("value").alias("payload"),
    )
    if not payload:
        out = out.drop("payload")
    return out.distinct() if distinct else out


def parse_state_changes(messages: DataFrame) -> DataFrame:
    return state_change_rows(messages).select(
        "seq", "person_id", "org_id", "period_id", "state", "changed_at",
        "changed_at_nanos", "payload")


# --- discards --------------------------------------------------------------

def _discard_checks(body: Column) -> list[tuple[Column, str]]:
    period = body.getField("vedtaksperiodeId")
    return [(period.isNotNull(), "vedtaksperiodeId missing or null"),
            (F.length(period) <= MAX_PERIOD_ID, f"vedtaksperiodeId longer than {MAX_PERIOD_ID}")]


def discard_rows(messages: DataFrame, distinct: bool = True) -> DataFrame:
    parsed = handled(messages, ("discard",))
    body = F.col("body")
    valid = F.size(_problems(*_discard_checks(body))) == 0
    out = parsed.filter(valid).select(
        *identity(messages), "published_at", body.getField("vedtaksperiodeId").alias("period_id"))
    return out.distinct() if distinct else out


def parse_discards(messages: DataFrame) -> DataFrame:
    return discard_rows(messages).select("seq", "period_id")


# --- replies ---------------------------------------------------------------

def reply_rows(messages: DataFrame, distinct: bool = True) -> DataFrame:
    """Valid replies saying a reminder did not fit, with the period's actual
    state (``tilstand``) and time (``@opprettet``)."""
    parsed = handled(messages, ("reply",))
    body = F.col("body")
    ts, nanos = parse_local_datetime(body.getField("@opprettet"))
    checks = _state_change_checks(body, state_field="tilstand", with_lengths=False)
    out = parsed.filter(F.size(_problems(*checks)) == 0).select(
        *identity(messages), "published_at",
        body.getField("fødselsnummer").alias("person_id"),
        body.getField("organisasjonsnummer").alias("org_id"),
        body.getField("vedtaksperiodeId").alias("period_id"),
        body.getField("tilstand").alias("state"),
        ts.alias("changed_at"), nanos.alias("changed_at_nanos"),
        F.col("value").alias("payload"),
    )
    return out.distinct() if distinct else out


# --- person snapshots ------------------------------------------------------

def _valid_time(text: Column) -> Column:
    ts, _ = parse_local_datetime(text)
    return ts.isNotNull()


def _period_element_ok(p: Column) -> Column:
    return p.isNotNull() & p.getField("id").isNotNull() & p.getField("tilstand").isNotNull() & \
        _valid_time(p.getField("oppdatert"))


def _payment_ok(u: Column) -> Column:
    return (u.isNotNull() & u.getField("id").isNotNull() & u.getField("type").isNotNull()
            & u.getField("status").isNotNull() & _valid_time(u.getField("oppdatert")))


def _all(arr: Column, pred) -> Column:
    return F.coalesce(F.forall(arr, pred), F.lit(False))


def _employer_ok(e: Column) -> Column:
    return (e.isNotNull() & e.getField("organisasjonsnummer").isNotNull()
            & e.getField("vedtaksperioder").isNotNull()
            & e.getField("forkastedeVedtaksperioder").isNotNull()
            & e.getField("utbetalinger").isNotNull()
            & _all(e.getField("vedtaksperioder"),
                   lambda p: _period_element_ok(F.from_json(p, PERIOD_ELEMENT)) & p.isNotNull())
            & _all(e.getField("forkastedeVedtaksperioder"), _period_element_ok)
            & _all(e.getField("utbetalinger"), _payment_ok))


_PERIOD_OBJECTS = "arbeidsgivere array<struct<vedtaksperioder: array<struct<id: string>>>>"


def _periods_are_objects(value: Column) -> Column:
    """Whether no active period is a JSON string that holds an object, which its raw text doesn't show.

    Only texts with a quote before a brace are parsed again.
    """
    employers = F.from_json(value, _PERIOD_OBJECTS).getField("arbeidsgivere")
    objects = _all(employers, lambda e: _all(e.getField("vedtaksperioder"), lambda p: p.isNotNull()))
    return F.when(value.rlike(r'"\s*(\{|\\)'), objects).otherwise(True)


def _snapshot_checks(body: Column) -> list[tuple[Column, str]]:
    employers = body.getField("arbeidsgivere")
    return [
        (body.getField("fødselsnummer").isNotNull(), "fødselsnummer missing or null"),
        (_valid_time(body.getField("@opprettet")), "@opprettet is not a local date-time"),
        (body.getField("@id").rlike(UUID_PATTERN), "@id is not a UUID"),
        (employers.isNotNull(), "arbeidsgivere missing, null or not an array"),
        (_all(employers, _employer_ok) & _periods_are_objects(F.col("value")),
         "an employer, period or payment element is invalid"),
    ]


def snapshot_rows(messages: DataFrame, distinct: bool = True) -> DataFrame:
    """Valid person snapshots with their parsed employer tree.

    ``employers`` keeps each active period element both as raw JSON text
    (``raw``, the payload) and parsed (``p``), so flattening parses nothing
    twice.
    """
    parsed = handled(messages, ("snapshot",))
    body = F.col("body")
    ts, nanos = parse_local_datetime(body.getField("@opprettet"))
    valid = F.size(_problems(*_snapshot_checks(body))) == 0
    employers = F.transform(body.getField("arbeidsgivere"), lambda e: F.struct(
        e.getField("organisasjonsnummer").alias("org_id"),
        F.transform(e.getField("vedtaksperioder"),
                    lambda p: F.struct(p.alias("raw"), F.from_json(p, PERIOD_ELEMENT).alias("p"))
                    ).alias("active"),
        e.getField("forkastedeVedtaksperioder").alias("discarded"),
        e.getField("utbetalinger").alias("payments"),
    ))
    out = parsed.filter(valid).select(
        *identity(messages), "msg_key", "published_at",
        body.getField("fødselsnummer").alias("person_id"),
        body.getField("@id").alias("snapshot_id"),
        ts.alias("created_at"), nanos.alias("created_at_nanos"),
        employers.alias("employers"),
    )
    return out.dropDuplicates(identity(messages)) if distinct else out


def parse_snapshots(messages: DataFrame) -> DataFrame:
    def total(field: str) -> Column:
        return F.aggregate(F.col("employers"), F.lit(0),
                           lambda acc, e: acc + F.size(e.getField(field)))
    return snapshot_rows(messages).select(
        "seq", "person_id", "snapshot_id", "created_at",
        F.size("employers").alias("employers"),
        total("active").alias("active_periods"),
        total("discarded").alias("discarded_periods"),
        total("payments").alias("payments"),
    )


# --- quarantine ------------------------------------------------------------

def message_problems() -> Column:
    """What is wrong with a handled message (columns ``kind`` and ``body``); empty if it is valid."""
    body = F.col("body")
    return (F.when(F.col("kind") == "state_change", _problems(*_state_change_checks(body)))
            .when(F.col("kind") == "discard", _problems(*_discard_checks(body)))
            .when(F.col("kind") == "snapshot", _problems(*_snapshot_checks(body)))
            .otherwise(_problems(*_state_change_checks(body, state_field="tilstand", with_lengths=False))))


def rejected_messages(messages: DataFrame, with_text: bool = False) -> DataFrame:
    """Handled messages that fail validation, with their problems.

    ``with_text`` keeps the message text and arrival columns, as written to the
    quarantine table.
    """
    parsed = handled(messages)
    cols = [*identity(messages), "kind", "problems"] + (["msg_key", "value", "published_at"] if with_text else [])
    out = parsed.withColumn("problems", message_problems()).filter(F.size("problems") > 0).select(*cols)
    return out.dropDuplicates(identity(messages)) if with_text else out.distinct()


def rejected_summary(messages: DataFrame) -> DataFrame:
    """Handled and rejected messages per kind, each seq counted once."""
    routed = route_messages(messages)
    rejected = rejected_messages(messages).select("seq", F.lit(1).alias("bad"))
    return (routed.join(rejected, "seq", "left")
            .groupBy("kind")
            .agg(F.count("*").alias("messages"), F.count("bad").alias("rejected"))
            .withColumn("valid", F.col("messages") - F.col("rejected")))
