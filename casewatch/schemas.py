"""Explicit schemas for the log, the stored tables and the parsed messages.

Nothing is inferred: every read goes through one of these StructTypes, so a
changed export layout is caught by name-based projection instead of silently
changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
B = T.BooleanType()
TS = T.TimestampType()
NTZ = T.TimestampNTZType()


def _struct(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# The landed topic: one row per delivery; rows sharing seq are copies.
MESSAGES = _struct(("seq", L), ("msg_key", S), ("value", S), ("published_at", TS))

# Stored reminder rows, one per period.
REMINDER_STATE = _struct(
    ("period_id", S), ("person_id", S), ("org_id", S), ("state", S),
    ("changed_at", NTZ), ("changed_at_nanos", L), ("next_due", NTZ),
    ("reminder_count", I), ("last_reminded_at", NTZ), ("recompute", B),
    ("payload", S), ("created_at", TS),
)

# Stored persons; the person id is numeric in the export.
PERSON_ROWS = _struct(("person_id", L), ("last_activity", NTZ), ("next_due", NTZ))

PAYMENT_ROWS = _struct(
    ("payment_id", S), ("person_id", S), ("org_id", S), ("type", S), ("status", S),
    ("changed_at", NTZ), ("changed_at_nanos", I), ("next_due", NTZ),
    ("reminder_count", I), ("payload", S), ("created_at", NTZ),
)

REMINDER_SENDS = _struct(
    ("message_id", S), ("period_id", S), ("person_id", S), ("org_id", S),
    ("state", S), ("changed_at", NTZ), ("reminder_count", I), ("sent_at", NTZ),
)

REMINDER_POLICY = _struct(
    ("state", S), ("rule", S), ("lo_hours", I), ("hi_hours", I), ("is_terminal", B),
)

# Every due time written to a stored row, in order of the writes.
DUE_LOG = _struct(
    ("log_id", L), ("period_id", S), ("state", S), ("changed_at", NTZ),
    ("reminder_count", I), ("next_due", NTZ), ("stored_at", NTZ),
)

TABLE_SCHEMAS = {
    "messages": MESSAGES,
    "reminder_state": REMINDER_STATE,
    "person_rows": PERSON_ROWS,
    "payment_rows": PAYMENT_ROWS,
    "reminder_sends": REMINDER_SENDS,
    "reminder_policy": REMINDER_POLICY,
    "due_log": DUE_LOG,
    "reminder_policy_candidate": REMINDER_POLICY,
}

# Columns of the current reminder row produced by the fold.
CURRENT_ROW_COLUMNS = [
    "period_id", "person_id", "org_id", "state", "changed_at", "changed_at_nanos",
    "next_due", "reminder_count", "last_reminded_at", "recompute", "payload",
]

# One JSON schema covers every handled message kind, so each value is parsed
# once.  Scalars are read as text (JSON numbers keep their digits); period
# elements of a snapshot stay raw JSON text so each can be kept as a payload.
_PERIOD = _struct(("id", S), ("tilstand", S), ("oppdatert", S))
_PAYMENT = _struct(("id", S), ("type", S), ("status", S), ("oppdatert", S))
_EMPLOYER = _struct(
    ("organisasjonsnummer", S),
    ("vedtaksperioder", T.ArrayType(S)),
    ("forkastedeVedtaksperioder", T.ArrayType(_PERIOD)),
    ("utbetalinger", T.ArrayType(_PAYMENT)),
)
MESSAGE_BODY = _struct(
    ("@event_name", S), ("@id", S), ("@opprettet", S), ("fødselsnummer", S),
    ("organisasjonsnummer", S), ("vedtaksperiodeId", S), ("gjeldendeTilstand", S),
    ("tilstand", S), ("arbeidsgivere", T.ArrayType(_EMPLOYER)),
    ("_corrupt_record", S),
)
PERIOD_ELEMENT = _PERIOD

# Changelog operations in application order.
CHANGELOG_COLUMNS = [
    "seq", "employer_pos", "phase", "item_pos", "op", "period_id", "person_id",
    "org_id", "state", "changed_at", "changed_at_nanos", "payload",
]
