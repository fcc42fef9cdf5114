"""Routing and validation of handled messages."""

import json

import pytest

from casewatch.operators import messages as M
from casewatch.schemas import MESSAGES

# Made-up messages for the test: ids, persons and employers are invented.
CHANGE = {"@event_name": "vedtaksperiode_endret", "@opprettet": "2024-01-01T10:00:00.123456789",
          "fødselsnummer": "00000000001", "organisasjonsnummer": "org-1",
          "vedtaksperiodeId": "p1", "gjeldendeTilstand": "AVVENTER_HISTORIKK"}
SNAPSHOT = {"@event_name": "person_avstemt", "@id": "00000000-0000-4000-8000-000000000001",
            "@opprettet": "2024-01-10T12:00:00", "fødselsnummer": "00000000001",
            "arbeidsgivere": [{"organisasjonsnummer": "org-1",
                               "vedtaksperioder": [{"id": "p2", "tilstand": "TIL_UTBETALING",
                                                    "oppdatert": "2024-01-05T20:30:00"}],
                               "forkastedeVedtaksperioder": [{"id": "p1", "tilstand": "AVSLUTTET",
                                                              "oppdatert": "2024-01-04T09:00:00"}],
                               "utbetalinger": [{"id": "u1", "type": "UTBETALING",
                                                 "status": "SENT",
                                                 "oppdatert": "2024-01-05T20:30:00"}]}]}


def change(**overrides):
    body = dict(CHANGE)
    for k, v in overrides.items():
        if v is ...:
            body.pop(k)
        else:
            body[k] = v
    return json.dumps(body, ensure_ascii=False)


def snapshot(mutate):
    body = json.loads(json.dumps(SNAPSHOT))
    mutate(body)
    return json.dumps(body)


def messages(spark, values):
    import datetime as dt
    rows = [(i + 1, None, v, dt.datetime(2024, 1, 1)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGES)


def test_unhandled_messages_are_ignored(spark):
    values = [None, "", '{"@event_name": "vedtaksperiode_endret", "x":', "[1, 2]", '"text"',
              '{"@event_name": "ping"}', '{"x": 1}', '{"@event_name": 5}']
    df = messages(spark, values)
    assert M.route_messages(df).count() == 0
    assert M.rejected_messages(df).count() == 0


def test_escaped_names_route_like_raw_names(spark):
    raw = '{"@event_name": "vedtaksperiode_ikke_påminnet"}'
    escaped = '{"@event_name": "vedtaksperiode_ikke_p\\u00e5minnet"}'
    kinds = {r.seq: r.kind for r in M.route_messages(messages(spark, [raw, escaped])).collect()}
    assert kinds == {1: "reply", 2: "reply"}


@pytest.mark.parametrize("value,valid", [
    (change(), True),
    (change(extra=[1, 2]), True),
    (change(gjeldendeTilstand="NO_SUCH_STATE"), True),
    (change(organisasjonsnummer=...), False),
    (change(vedtaksperiodeId=None), False),
    (change(**{"@opprettet": "2024-01-01"}), False),
    (change(**{"@opprettet": "2024-02-30T10:00:00"}), False),
    (change(**{"@opprettet": "2024-01-01T10:00:00+02:00"}), False),
    (change(**{"@opprettet": "2024-01-01T10:00:00Z"}), False),
    (change(**{"@opprettet": "2024-01-01 10:00:00"}), False),
    (change(**{"@opprettet": "2024-01-01T10:00"}), True),
    (change(vedtaksperiodeId="x" * 65), False),
    (change(vedtaksperiodeId="x" * 64), True),
])
def test_state_change_validation(spark, value, valid):
    df = messages(spark, [value])
    assert M.parse_state_changes(df).count() == (1 if valid else 0)
    assert M.rejected_messages(df).count() == (0 if valid else 1)


def test_state_change_projection_keeps_text_and_nanos(spark):
    value = change(fødselsnummer=12345678901)
    row = M.parse_state_changes(messages(spark, [value])).first()
    assert row.person_id == "12345678901"
    assert row.changed_at_nanos == 123456789
    assert row.changed_at.microsecond == 123456
    assert row.payload == value


@pytest.mark.parametrize("mutate,valid", [
    (lambda b: None, True),
    (lambda b: b.update({"@id": "not-a-uuid"}), False),
    (lambda b: b.update({"arbeidsgivere": []}), True),
    (lambda b: b["arbeidsgivere"][0].pop("utbetalinger"), False),
    (lambda b: b["arbeidsgivere"][0]["utbetalinger"][0].pop("status"), False),
    (lambda b: b["arbeidsgivere"][0]["vedtaksperioder"][0].update({"oppdatert": "bad"}), False),
    (lambda b: b["arbeidsgivere"][0]["forkastedeVedtaksperioder"].append(None), False),
    (lambda b: b.update({"arbeidsgivere": "oops"}), False),
])
def test_snapshot_validation(spark, mutate, valid):
    df = messages(spark, [snapshot(mutate)])
    assert M.parse_snapshots(df).count() == (1 if valid else 0)
    assert M.rejected_messages(df).count() == (0 if valid else 1)


def test_redelivered_rows_count_once(spark):
    df = messages(spark, [change()]).unionByName(messages(spark, [change()]))
    assert M.parse_state_changes(df).count() == 1
    assert M.rejected_summary(df).first().messages == 1
