"""Reference SQL (DuckDB dialect) for the jobs whose result plain SQL can state.

Each constant is one SELECT over tables registered as views under their own
names (``messages``, ``reminder_state``, ...).  The tests run these in DuckDB
and compare them with the Spark jobs row by row.  Draws use the same rule as
:mod:`casewatch.functions.draws` (first eight hex digits of an md5), so even
the jittered due times are comparable exactly, with the default seed 0.
"""

from __future__ import annotations

_DT = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2}:[0-9]{2})(?::([0-9]{2})(?:\.([0-9]{1,9}))?)?$"


def _ts(e: str) -> str:
    """Local date-time text to TIMESTAMP (microseconds), null when invalid."""
    return (f"(CASE WHEN regexp_full_match({e}, '{_DT}') THEN try_cast("
            f"regexp_extract({e}, '{_DT}', 1) || ' ' || regexp_extract({e}, '{_DT}', 2) || ':' || "
            f"coalesce(nullif(regexp_extract({e}, '{_DT}', 3), ''), '00') || '.' || "
            f"rpad(substr(regexp_extract({e}, '{_DT}', 4), 1, 6), 6, '0') AS TIMESTAMP) END)")


def _nanos(e: str) -> str:
    return f"(CASE WHEN {_ts(e)} IS NOT NULL THEN CAST(rpad(regexp_extract({e}, '{_DT}', 4), 9, '0') AS BIGINT) END)"


def _s(field: str, src: str = "value") -> str:
    return f"json_extract_string({src}, '$.\"{field}\"')"


def _draw(keys: str, tag: str, n: str) -> str:
    return (f"(CAST(('0x' || substr(md5(concat_ws(':', '0', {keys}, '{tag}')), 1, 8)) AS BIGINT)"
            f" % ({n}))")


def _set_minute(t: str, m: str) -> str:
    return f"({t} + to_minutes(CAST(({m}) - minute({t}) AS BIGINT)))"


def _due(rule: str, lo: str, hi: str, t: str, frac_nanos: str, keys: str) -> str:
    """The due-time rules of :mod:`casewatch.functions.due_rules`."""
    sec = f"(hour({t}) * 3600 + minute({t}) * 60 + second({t}))"
    wd = f"(isodow({t}) - 1)"
    is_open = f"({wd} < 5 AND {sec} >= 21600 AND ({sec} < 75599 OR ({sec} = 75599 AND {frac_nanos} = 0)))"
    day = (f"(CASE WHEN {wd} < 5 AND {sec} < 21600 THEN CAST({t} AS DATE) ELSE CAST({t} AS DATE) + "
           f"CAST(CASE WHEN {wd} = 4 THEN 3 WHEN {wd} = 5 THEN 2 ELSE 1 END AS INTEGER) END)")
    opening = (f"(CAST({day} AS TIMESTAMP) + to_hours(CAST(6 + {_draw(keys, 'hour', '2')} AS BIGINT))"
               f" + to_minutes(CAST({_draw(keys, 'minute', '60')} AS BIGINT)))")
    base = f"({t} + to_hours(12))"
    idx = _draw(keys, 'hour', '12')
    r = f"(CASE WHEN {idx} < 6 THEN {idx} ELSE {idx} + 12 END)"
    diff = f"abs(hour({base}) - {r})"
    off = f"(CASE WHEN {r} >= 18 THEN {diff} ELSE 24 - {diff} END)"
    night = _set_minute(f"({base} + to_hours(CAST({off} AS BIGINT)))", _draw(keys, 'minute', '60'))
    jitter = _set_minute(
        f"({t} + to_hours(CAST({lo} + {_draw(keys, 'hour', f'{hi} - {lo} + 1')} AS BIGINT)))",
        _draw(keys, 'minute', '60'))
    return (f"(CASE WHEN {rule} = 'fixed' THEN {t} + to_hours(CAST({lo} AS BIGINT)) "
            f"WHEN {rule} = 'jitter' THEN {jitter} "
            f"WHEN {rule} = 'business' THEN (CASE WHEN {is_open} THEN {t} + to_hours(1) ELSE {opening} END) "
            f"WHEN {rule} = 'never' THEN TIMESTAMP '9999-01-01 00:00:00' ELSE {night} END)")


_KINDS = ("CASE json_extract_string(value, '$.\"@event_name\"') "
          "WHEN 'vedtaksperiode_endret' THEN 'state_change' "
          "WHEN 'vedtaksperiode_forkastet' THEN 'discard' "
          "WHEN 'person_avstemt' THEN 'snapshot' "
          "WHEN 'vedtaksperiode_ikke_påminnet' THEN 'reply' END")

_PERIOD_OK = (f"(json_type(p) = 'OBJECT' AND {_s('id', 'p')} IS NOT NULL AND "
              f"{_s('tilstand', 'p')} IS NOT NULL AND {_ts(_s('oppdatert', 'p'))} IS NOT NULL)")
_PAYMENT_OK = (f"(json_type(u) = 'OBJECT' AND {_s('id', 'u')} IS NOT NULL AND "
               f"{_s('type', 'u')} IS NOT NULL AND {_s('status', 'u')} IS NOT NULL AND "
               f"{_ts(_s('oppdatert', 'u'))} IS NOT NULL)")


def _list_ok(e: str, field: str, var: str, ok: str) -> str:
    arr = f"json_extract({e}, '$.\"{field}\"')"
    return (f"(coalesce(json_type({arr}) = 'ARRAY', false) AND coalesce(list_bool_and(list_transform("
            f"CAST({arr} AS JSON[]), lambda {var}: coalesce({ok}, false))), true))")


_EMPLOYER_OK = (f"(json_type(e) = 'OBJECT' AND {_s('organisasjonsnummer', 'e')} IS NOT NULL AND "
                f"{_list_ok('e', 'vedtaksperioder', 'p', _PERIOD_OK)} AND "
                f"{_list_ok('e', 'forkastedeVedtaksperioder', 'p', _PERIOD_OK)} AND "
                f"{_list_ok('e', 'utbetalinger', 'u', _PAYMENT_OK)})")

# Shared CTEs: unique messages, their kind, and the validity of each kind.
_MESSAGES = f"""
msg AS (SELECT DISTINCT seq, msg_key, value, published_at FROM messages),
obj AS (
  SELECT * FROM msg
  WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
),
routed AS (
  SELECT *, {_KINDS} AS kind FROM obj
  WHERE json_type(value, '$."@event_name"') = 'VARCHAR'
),
handled AS (SELECT * FROM routed WHERE kind IS NOT NULL),
changes AS (
  SELECT seq, msg_key, published_at,
         {_s('fødselsnummer')} AS person_id, {_s('organisasjonsnummer')} AS org_id,
         {_s('vedtaksperiodeId')} AS period_id, {_s('gjeldendeTilstand')} AS state,
         {_ts(_s('@opprettet'))} AS changed_at, {_nanos(_s('@opprettet'))} AS changed_at_nanos,
         value AS payload
  FROM handled WHERE kind = 'state_change'
),
valid_changes AS (
  SELECT * FROM changes
  WHERE person_id IS NOT NULL AND org_id IS NOT NULL AND period_id IS NOT NULL
    AND state IS NOT NULL AND changed_at IS NOT NULL AND length(period_id) <= 64
    AND length(person_id) <= 32 AND length(org_id) <= 32 AND length(state) <= 64
),
discards AS (
  SELECT seq, published_at, {_s('vedtaksperiodeId')} AS period_id FROM handled WHERE kind = 'discard'
),
valid_discards AS (SELECT * FROM discards WHERE period_id IS NOT NULL AND length(period_id) <= 64),
replies AS (
  SELECT seq, {_s('fødselsnummer')} AS person_id, {_s('organisasjonsnummer')} AS org_id,
         {_s('vedtaksperiodeId')} AS period_id, {_s('tilstand')} AS state,
         {_ts(_s('@opprettet'))} AS changed_at
  FROM handled WHERE kind = 'reply'
),
snaps AS (
  SELECT seq, msg_key, published_at, {_s('fødselsnummer')} AS person_id, {_s('@id')} AS snapshot_id,
         {_ts(_s('@opprettet'))} AS created_at,
         json_extract(value, '$.arbeidsgivere') AS emps_json
  FROM handled WHERE kind = 'snapshot'
),
snaps_checked AS (
  SELECT *, person_id IS NOT NULL AND created_at IS NOT NULL
            AND coalesce(regexp_full_match(snapshot_id,
                '^[0-9A-Fa-f]{{8}}-[0-9A-Fa-f]{{4}}-[0-9A-Fa-f]{{4}}-[0-9A-Fa-f]{{4}}-[0-9A-Fa-f]{{12}}$'), false)
            AND coalesce(json_type(emps_json) = 'ARRAY', false)
            AND coalesce(list_bool_and(list_transform(CAST(emps_json AS JSON[]), lambda e: coalesce({_EMPLOYER_OK}, false))), true)
            AS ok
  FROM snaps
),
valid_snaps AS (SELECT * EXCLUDE (ok), CAST(emps_json AS JSON[]) AS emps FROM snaps_checked WHERE ok),
employers AS (
  SELECT seq, published_at, person_id, i - 1 AS employer_pos, emps[i] AS e
  FROM (SELECT *, unnest(generate_series(1, len(emps))) AS i FROM valid_snaps)
),
snap_upserts AS (
  SELECT seq, employer_pos, j - 1 AS item_pos, person_id, org_id, {_s('id', 'p')} AS period_id,
         {_s('tilstand', 'p')} AS state, {_ts(_s('oppdatert', 'p'))} AS changed_at,
         {_nanos(_s('oppdatert', 'p'))} AS changed_at_nanos
  FROM (SELECT *, vp[j] AS p FROM (
          SELECT *, {_s('organisasjonsnummer', 'e')} AS org_id,
                 CAST(json_extract(e, '$.vedtaksperioder') AS JSON[]) AS vp,
                 unnest(generate_series(1, len(CAST(json_extract(e, '$.vedtaksperioder') AS JSON[])))) AS j
          FROM employers))
),
snap_deletes AS (
  SELECT seq, employer_pos, j - 1 AS item_pos, person_id, {_s('id', 'p')} AS period_id
  FROM (SELECT *, fv[j] AS p FROM (
          SELECT *, CAST(json_extract(e, '$.forkastedeVedtaksperioder') AS JSON[]) AS fv,
                 unnest(generate_series(1, len(CAST(json_extract(e, '$.forkastedeVedtaksperioder') AS JSON[])))) AS j
          FROM employers))
),
ops AS (
  SELECT seq, 0 AS employer_pos, 0 AS phase, 0 AS item_pos, 'upsert' AS op, period_id, person_id,
         org_id, state, changed_at, changed_at_nanos FROM valid_changes
  UNION ALL
  SELECT seq, 0, 0, 0, 'delete', period_id, NULL, NULL, NULL, NULL, NULL FROM valid_discards
  UNION ALL
  SELECT seq, employer_pos, 0, item_pos, 'upsert', period_id, person_id, org_id, state, changed_at,
         changed_at_nanos FROM snap_upserts
  UNION ALL
  SELECT seq, employer_pos, 1, item_pos, 'delete', period_id, NULL, NULL, NULL, NULL, NULL
  FROM snap_deletes
)"""

ROUTE_MESSAGES = f"WITH {_MESSAGES} SELECT seq, kind FROM handled"

PARSE_STATE_CHANGES = (f"WITH {_MESSAGES} SELECT seq, person_id, org_id, period_id, state, changed_at, "
                       "changed_at_nanos, payload FROM valid_changes")

PARSE_DISCARDS = f"WITH {_MESSAGES} SELECT seq, period_id FROM valid_discards"

PARSE_SNAPSHOTS = f"""WITH {_MESSAGES}
SELECT seq, person_id, snapshot_id, created_at, CAST(len(emps) AS INTEGER) AS employers,
  CAST(coalesce(list_sum(list_transform(emps, lambda e: len(CAST(json_extract(e, '$.vedtaksperioder') AS JSON[])))), 0) AS INTEGER) AS active_periods,
  CAST(coalesce(list_sum(list_transform(emps, lambda e: len(CAST(json_extract(e, '$.forkastedeVedtaksperioder') AS JSON[])))), 0) AS INTEGER) AS discarded_periods,
  CAST(coalesce(list_sum(list_transform(emps, lambda e: len(CAST(json_extract(e, '$.utbetalinger') AS JSON[])))), 0) AS INTEGER) AS payments
FROM valid_snaps"""

REJECTED_SUMMARY = f"""WITH {_MESSAGES},
valid AS (
  SELECT seq FROM valid_changes UNION SELECT seq FROM valid_discards UNION SELECT seq FROM valid_snaps
  UNION SELECT seq FROM replies WHERE person_id IS NOT NULL AND org_id IS NOT NULL
    AND period_id IS NOT NULL AND state IS NOT NULL AND changed_at IS NOT NULL
)
SELECT kind, count(*) AS messages, count(*) FILTER (WHERE seq NOT IN (SELECT seq FROM valid)) AS rejected,
       count(*) FILTER (WHERE seq IN (SELECT seq FROM valid)) AS valid
FROM handled GROUP BY kind"""

SNAPSHOT_DELETES = f"WITH {_MESSAGES} SELECT seq, employer_pos, item_pos, period_id FROM snap_deletes"

BUILD_CHANGELOG = f"""WITH {_MESSAGES}
SELECT seq, employer_pos, phase, item_pos, op, period_id, person_id, org_id, state, changed_at,
       changed_at_nanos FROM ops"""

_FOLD = f"""{_MESSAGES},
last_delete AS (
  SELECT period_id, max((seq, employer_pos, phase, item_pos)) AS ld FROM ops WHERE op = 'delete'
  GROUP BY period_id
),
alive AS (
  SELECT o.* FROM ops o LEFT JOIN last_delete d USING (period_id)
  WHERE o.op = 'upsert' AND (d.ld IS NULL OR (o.seq, o.employer_pos, o.phase, o.item_pos) > d.ld)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY period_id ORDER BY changed_at DESC,
           changed_at_nanos DESC, seq, employer_pos, phase, item_pos) AS rn
  FROM alive
),
policy AS (SELECT state AS p_state, rule AS p_rule, lo_hours, hi_hours, is_terminal FROM reminder_policy),
current AS (
  SELECT r.period_id, r.person_id, r.org_id, r.state, r.changed_at, r.changed_at_nanos,
         coalesce(p.p_rule, 'night') AS rule, p.lo_hours, p.hi_hours,
         coalesce(p.is_terminal, false) AS is_terminal
  FROM ranked r LEFT JOIN policy p ON r.state = p.p_state WHERE r.rn = 1
),
scheduled AS (
  SELECT *, {_due('rule', 'lo_hours', 'hi_hours', 'changed_at', 'changed_at_nanos',
                  "period_id, state, '0'")} AS next_due
  FROM current
)"""

DUE_FROM_LOG = f"""WITH {_FOLD}
SELECT period_id, person_id, org_id, state, changed_at, next_due FROM scheduled
WHERE NOT is_terminal AND next_due <= TIMESTAMP '2024-04-01 00:00:00'"""

RECREATED_PERIODS = f"""WITH {_FOLD},
dels AS (SELECT period_id, count(*) AS deletes, max(seq) AS last_delete_seq FROM ops
         WHERE op = 'delete' GROUP BY period_id)
SELECT s.period_id, s.state, d.deletes, d.last_delete_seq FROM scheduled s JOIN dels d USING (period_id)"""

_RULED_STATE = """ruled AS (
  SELECT s.*, coalesce(p.rule, 'night') AS p_rule,
         CASE WHEN p.rule IS NOT NULL THEN p.lo_hours END AS p_lo,
         CASE WHEN p.rule IS NOT NULL THEN p.hi_hours END AS p_hi,
         coalesce(p.is_terminal, false) AS terminal,
         coalesce(s.last_reminded_at, s.changed_at) AS anchor,
         CASE WHEN s.last_reminded_at IS NULL THEN s.changed_at_nanos
              ELSE (epoch_us(s.last_reminded_at) % 1000000) * 1000 END AS anchor_nanos
  FROM reminder_state s LEFT JOIN reminder_policy p ON s.state = p.state
)"""

SCHEDULE_DUE_TIMES = f"""WITH {_RULED_STATE}
SELECT period_id, state, p_rule AS rule, anchor,
       {_due('p_rule', 'p_lo', 'p_hi', 'anchor', 'anchor_nanos', 'period_id, state, CAST(reminder_count AS VARCHAR)')} AS next_due
FROM ruled"""

FLAG_TERMINAL = f"WITH {_RULED_STATE} SELECT period_id, state, terminal AS is_terminal FROM ruled"

ASSIGN_POLICY = (f"WITH {_RULED_STATE} SELECT period_id, state, p_rule AS rule, p_lo AS lo_hours, "
                 "p_hi AS hi_hours FROM ruled")

DUE_REMINDERS = f"""WITH {_RULED_STATE}
SELECT period_id, person_id, org_id, state, next_due, reminder_count FROM ruled
WHERE NOT terminal AND next_due <= TIMESTAMP '2024-02-15 00:00:00'
ORDER BY next_due, period_id"""

REMINDER_BACKLOG = f"""WITH {_RULED_STATE}
SELECT state, p_rule AS rule, terminal AS is_terminal, count(*) AS rows,
       count(*) FILTER (WHERE NOT terminal AND next_due <= TIMESTAMP '2024-02-15 00:00:00') AS due_rows,
       count(*) FILTER (WHERE next_due = TIMESTAMP '9999-01-01 00:00:00') AS parked_rows
FROM ruled GROUP BY ALL"""

PERSON_CASE_LOAD = f"""WITH {_RULED_STATE}
SELECT person_id, count(*) AS periods, count(*) FILTER (WHERE NOT terminal) AS open_periods,
       count(*) FILTER (WHERE NOT terminal AND next_due <= TIMESTAMP '2024-02-15 00:00:00') AS due_periods,
       count(DISTINCT org_id) AS employers
FROM ruled GROUP BY person_id"""

REMINDER_COUNT_DISTRIBUTION = f"""WITH {_RULED_STATE}
SELECT p_rule AS rule, reminder_count, count(*) AS rows FROM ruled WHERE NOT terminal GROUP BY ALL"""

EMPLOYER_BACKLOG_TOP = f"""WITH {_RULED_STATE},
per_org AS (
  SELECT org_id, count(*) FILTER (WHERE next_due <= TIMESTAMP '2024-02-15 00:00:00') AS due_rows,
         count(*) AS open_rows
  FROM ruled WHERE NOT terminal GROUP BY org_id
)
SELECT CAST(row_number() OVER (ORDER BY due_rows DESC, org_id) AS INTEGER) AS rank, org_id, due_rows, open_rows
FROM per_org WHERE due_rows > 0 ORDER BY due_rows DESC, org_id LIMIT 10"""

DUE_PAYMENTS = """SELECT payment_id, person_id, type, status, next_due, reminder_count FROM payment_rows
WHERE next_due IS NOT NULL AND next_due <= TIMESTAMP '2024-02-15 00:00:00'"""

PAYMENT_SUMMARY = """SELECT type, status, count(*) AS payments, count(next_due) AS with_due,
       CAST(coalesce(sum(reminder_count), 0) AS BIGINT) AS reminders FROM payment_rows GROUP BY ALL"""

DUE_PERSONS = """SELECT lpad(CAST(person_id AS VARCHAR), 11, '0') AS person_id, last_activity,
       coalesce(next_due, last_activity + INTERVAL 30 DAY) AS due_at
FROM person_rows WHERE coalesce(next_due, last_activity + INTERVAL 30 DAY) <= TIMESTAMP '2024-02-15 00:00:00'"""

SEND_DEDUP = """SELECT period_id, changed_at, reminder_count,
       arg_min(message_id, (sent_at, message_id)) AS message_id, min(sent_at) AS sent_at,
       count(*) AS copies, count(DISTINCT message_id) AS ids
FROM reminder_sends GROUP BY period_id, changed_at, reminder_count"""

STALE_SENDS = """WITH u AS (SELECT DISTINCT message_id, period_id, changed_at FROM reminder_sends)
SELECT u.message_id, u.period_id,
       CASE WHEN s.period_id IS NULL THEN 'unknown_period'
            WHEN u.changed_at < s.changed_at THEN 'superseded' ELSE 'ahead_of_store' END AS reason
FROM u LEFT JOIN reminder_state s USING (period_id)
WHERE s.period_id IS NULL OR u.changed_at <> s.changed_at"""

DUPLICATE_MESSAGES = """SELECT min(seq) AS first_seq, count(DISTINCT seq) AS seqs, count(*) AS rows
FROM messages WHERE value IS NOT NULL AND value <> '' GROUP BY value HAVING count(*) > 1"""

MESSAGE_KEY_SKEW = """WITH u AS (SELECT DISTINCT seq, msg_key FROM messages),
c AS (SELECT msg_key, count(*) AS messages FROM u GROUP BY msg_key)
SELECT CAST(row_number() OVER (ORDER BY messages DESC, msg_key ASC NULLS FIRST) AS INTEGER) AS rank,
       msg_key, messages, messages / (SELECT sum(messages) FROM c) AS share
FROM c ORDER BY messages DESC, msg_key ASC NULLS FIRST LIMIT 10"""

POLICY_VALIDATION = """SELECT state, 'duplicate_state' AS problem FROM reminder_policy WHERE state IS NOT NULL
GROUP BY state HAVING count(*) > 1
UNION SELECT state, 'unknown_rule' FROM reminder_policy
WHERE rule IS NOT NULL AND rule NOT IN ('jitter', 'fixed', 'business', 'never', 'night')
UNION SELECT state, 'bad_range' FROM reminder_policy
WHERE (rule = 'jitter' AND (lo_hours IS NULL OR hi_hours IS NULL OR lo_hours < 0 OR lo_hours > hi_hours))
   OR (rule = 'fixed' AND (lo_hours IS NULL OR lo_hours < 0))
UNION SELECT NULL, 'null_state' FROM reminder_policy WHERE state IS NULL"""

STATE_TRANSITIONS = f"""WITH {_MESSAGES},
d AS (SELECT period_id, state, changed_at, changed_at_nanos, min(seq) AS seq FROM valid_changes GROUP BY ALL),
o AS (SELECT *, lead(state) OVER (PARTITION BY period_id ORDER BY changed_at, changed_at_nanos, seq) AS nxt FROM d)
SELECT state AS from_state, nxt AS to_state, count(*) AS transitions FROM o WHERE nxt IS NOT NULL GROUP BY ALL"""

LATE_CHANGES = f"""WITH {_MESSAGES},
c AS (SELECT DISTINCT seq, period_id, changed_at, changed_at_nanos, published_at FROM valid_changes),
w AS (SELECT *, max((changed_at, changed_at_nanos)) OVER (PARTITION BY period_id ORDER BY seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest FROM c)
SELECT seq, period_id, changed_at, newest[1] AS newest_before,
       (epoch_us(newest[1]) - epoch_us(changed_at)) / 3600000000.0 AS lag_hours, published_at AS arrived_at
FROM w WHERE newest IS NOT NULL AND newest > (changed_at, changed_at_nanos)"""

PERIOD_OWNER_CONFLICTS = f"""WITH {_MESSAGES}
SELECT period_id, count(DISTINCT person_id) AS persons, count(DISTINCT org_id) AS orgs, count(*) AS changes
FROM valid_changes GROUP BY period_id HAVING count(DISTINCT person_id) > 1 OR count(DISTINCT org_id) > 1"""

KEY_MISMATCH_REPORT = f"""WITH {_MESSAGES}
SELECT seq, 'state_change' AS kind, msg_key, person_id FROM valid_changes
WHERE msg_key IS NULL OR msg_key <> person_id
UNION ALL
SELECT seq, 'snapshot', msg_key, person_id FROM valid_snaps WHERE msg_key IS NULL OR msg_key <> person_id"""

PERSON_ACTIVITY = f"""WITH {_MESSAGES},
a AS (SELECT seq, person_id, changed_at AS t FROM valid_changes
      UNION ALL SELECT seq, person_id, created_at FROM valid_snaps)
SELECT person_id, max(t) AS last_activity, count(DISTINCT seq) AS messages FROM a GROUP BY person_id"""

UNKNOWN_STATES = f"""WITH {_MESSAGES},
seen AS (SELECT state, period_id FROM valid_changes UNION ALL SELECT state, period_id FROM snap_upserts)
SELECT s.state, count(*) AS changes, count(DISTINCT s.period_id) AS periods
FROM seen s LEFT JOIN reminder_policy p ON s.state = p.state
WHERE p.rule IS NULL GROUP BY s.state"""

POLICY_COVERAGE = f"""WITH {_MESSAGES},
seen AS (SELECT state FROM valid_changes UNION ALL SELECT state FROM snap_upserts),
counts AS (SELECT state, count(*) AS changes FROM seen GROUP BY state)
SELECT coalesce(c.state, p.state) AS state, p.state IS NOT NULL AS in_policy,
       coalesce(p.rule, 'night') AS rule, coalesce(c.changes, 0) AS changes
FROM counts c FULL JOIN (SELECT DISTINCT state, rule FROM reminder_policy WHERE state IS NOT NULL) p
  ON c.state = p.state"""

LATEST_PERSON_SNAPSHOT = f"""WITH {_MESSAGES},
s AS (SELECT seq, person_id, snapshot_id, created_at,
        CAST(coalesce(list_sum(list_transform(emps, lambda e: len(CAST(json_extract(e, '$.vedtaksperioder') AS JSON[])))), 0) AS INTEGER) AS active_periods,
        CAST(coalesce(list_sum(list_transform(emps, lambda e: len(CAST(json_extract(e, '$.forkastedeVedtaksperioder') AS JSON[])))), 0) AS INTEGER) AS discarded_periods,
        row_number() OVER (PARTITION BY person_id ORDER BY created_at DESC, seq DESC) AS rn
      FROM valid_snaps)
SELECT person_id, seq, snapshot_id, created_at, active_periods, discarded_periods FROM s WHERE rn = 1"""

PERSON_SESSIONS = """WITH u AS (SELECT DISTINCT seq, msg_key, published_at FROM messages WHERE msg_key IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(published_at) OVER w IS NULL
                       OR published_at - lag(published_at) OVER w >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS brk
      FROM u WINDOW w AS (PARTITION BY msg_key ORDER BY published_at)),
s AS (SELECT *, sum(brk) OVER (PARTITION BY msg_key ORDER BY published_at ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT msg_key, min(published_at) AS session_start, max(published_at) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS messages FROM s GROUP BY msg_key, sid"""

MESSAGE_RATE_HOURLY = """WITH u AS (SELECT DISTINCT seq, published_at, value FROM messages)
SELECT time_bucket(INTERVAL 1 HOUR, published_at) AS window_start,
       CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT'
             AND json_type(value, '$."@event_name"') = 'VARCHAR'
            THEN json_extract_string(value, '$."@event_name"') END AS event_name,
       count(*) AS messages
FROM u GROUP BY ALL"""

MESSAGE_RATE_SLIDING = f"""WITH {_MESSAGES},
c AS (SELECT DISTINCT seq, period_id, published_at FROM valid_changes),
w AS (SELECT c.*, time_bucket(INTERVAL 15 MINUTE, published_at) - INTERVAL 15 MINUTE * k AS window_start
      FROM c, range(4) t(k))
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS changes,
       count(DISTINCT period_id) AS periods FROM w GROUP BY window_start"""

REMINDER_RESPONSE = f"""WITH {_MESSAGES},
s AS (SELECT DISTINCT message_id, period_id, state, sent_at FROM reminder_sends),
a AS (SELECT s.message_id, bool_or(c.changed_at > s.sent_at AND c.changed_at <= s.sent_at + INTERVAL 24 HOUR) AS answered
      FROM s LEFT JOIN valid_changes c USING (period_id) GROUP BY s.message_id)
SELECT s.state, count(*) AS sends, count(*) FILTER (WHERE a.answered) AS answered,
       count(*) FILTER (WHERE a.answered) / count(*) AS rate
FROM s JOIN a USING (message_id) GROUP BY s.state"""

OVERDUE_AGE_BUCKETS = f"""WITH {_RULED_STATE},
d AS (SELECT next_due, epoch_us(TIMESTAMP '2024-02-15 00:00:00') - epoch_us(next_due) AS age FROM ruled
      WHERE NOT terminal AND next_due <= TIMESTAMP '2024-02-15 00:00:00')
SELECT CASE WHEN age < 3600000000 THEN 'under_1h' WHEN age < 86400000000 THEN 'under_1d'
            WHEN age < 604800000000 THEN 'under_1w' ELSE 'older' END AS band,
       count(*) AS rows, min(next_due) AS oldest_due FROM d GROUP BY band"""

DUE_FORECAST_HOURLY = f"""WITH {_RULED_STATE}
SELECT date_trunc('hour', next_due) AS hour, count(*) AS rows,
       count(*) FILTER (WHERE p_rule = 'jitter') AS jitter_rows,
       count(*) FILTER (WHERE p_rule = 'fixed') AS fixed_rows,
       count(*) FILTER (WHERE p_rule = 'business') AS business_rows,
       count(*) FILTER (WHERE p_rule = 'night') AS night_rows
FROM ruled WHERE NOT terminal AND next_due > TIMESTAMP '2024-02-15 00:00:00'
  AND next_due <= TIMESTAMP '2024-02-17 00:00:00' GROUP BY ALL"""

STUCK_PERIODS = f"""WITH {_RULED_STATE}
SELECT period_id, person_id, state, reminder_count,
       (epoch_us(TIMESTAMP '2024-02-15 00:00:00') - epoch_us(changed_at)) / 86400000000.0 AS days_in_state,
       reminder_count >= 10 AS by_count,
       changed_at <= TIMESTAMP '2024-02-15 00:00:00' - INTERVAL 30 DAY AS by_age
FROM ruled WHERE NOT terminal
  AND (reminder_count >= 10 OR changed_at <= TIMESTAMP '2024-02-15 00:00:00' - INTERVAL 30 DAY)"""

def _stored_fold(op_filter: str, msg_filter: str = "TRUE") -> str:
    """CTEs folding the filtered log into the stored rows (``folded``)."""
    return f"""{_MESSAGES},
log_ops AS (SELECT o.* FROM ops o JOIN msg m USING (seq) WHERE ({op_filter}) AND ({msg_filter})),
all_ops AS (
  SELECT seq, employer_pos, phase, item_pos, op, period_id, person_id, org_id, state, changed_at,
         changed_at_nanos, false AS is_stored FROM log_ops
  UNION ALL
  SELECT NULL, 0, 0, 0, 'upsert', period_id, person_id, org_id, state, changed_at,
         changed_at_nanos, true FROM reminder_state
),
last_delete AS (
  SELECT period_id, max((seq, employer_pos, phase, item_pos)) AS ld FROM all_ops WHERE op = 'delete'
  GROUP BY period_id
),
alive AS (
  SELECT o.* FROM all_ops o LEFT JOIN last_delete d USING (period_id)
  WHERE o.op = 'upsert' AND (d.ld IS NULL OR (NOT o.is_stored AND
        (o.seq, o.employer_pos, o.phase, o.item_pos) > d.ld))
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY period_id ORDER BY changed_at DESC,
           changed_at_nanos DESC, is_stored DESC, seq, employer_pos, phase, item_pos) AS rn
  FROM alive
),
folded AS (
  SELECT r.period_id, r.person_id, r.org_id, r.state, r.changed_at, r.changed_at_nanos, r.is_stored, r.seq,
         CASE WHEN r.is_stored THEN s.next_due ELSE
           {_due("coalesce(p.rule, 'night')", "CASE WHEN p.rule IS NOT NULL THEN p.lo_hours END",
                 "CASE WHEN p.rule IS NOT NULL THEN p.hi_hours END", 'r.changed_at',
                 'r.changed_at_nanos', "r.period_id, r.state, '0'")} END AS next_due,
         CASE WHEN r.is_stored THEN s.reminder_count ELSE 0 END AS reminder_count
  FROM ranked r LEFT JOIN reminder_state s ON r.is_stored AND s.period_id = r.period_id
  LEFT JOIN reminder_policy p ON r.state = p.state
  WHERE r.rn = 1
)"""


APPLY_DISCARDS = f"""WITH {_MESSAGES}
SELECT period_id, person_id, org_id, state, changed_at, next_due, reminder_count FROM reminder_state
WHERE period_id NOT IN (SELECT period_id FROM valid_discards)"""

RECONCILE_PERSONS = f"""WITH {_stored_fold("employer_pos >= 0 AND seq IN (SELECT seq FROM valid_snaps)")}
SELECT period_id, person_id, org_id, state, changed_at, changed_at_nanos, next_due, reminder_count
FROM folded"""

STATE_AS_OF = f"""WITH {_stored_fold("TRUE", "m.published_at <= TIMESTAMPTZ '2024-03-01 00:00:00+00'")}
SELECT period_id, person_id, org_id, state, changed_at, changed_at_nanos, reminder_count FROM folded"""

PERSON_ACTIVITY_MERGE = f"""WITH {_MESSAGES},
a AS (SELECT seq, person_id, changed_at AS t FROM valid_changes
      UNION ALL SELECT seq, person_id, created_at FROM valid_snaps),
logged AS (SELECT person_id, max(t) AS log_activity FROM a
           WHERE regexp_full_match(person_id, '[0-9]{{11}}') GROUP BY person_id),
stored AS (SELECT lpad(CAST(person_id AS VARCHAR), 11, '0') AS person_id, last_activity, next_due
           FROM person_rows)
SELECT coalesce(s.person_id, l.person_id) AS person_id,
       CASE WHEN s.last_activity IS NULL THEN l.log_activity WHEN l.log_activity IS NULL
            THEN s.last_activity ELSE greatest(s.last_activity, l.log_activity) END AS last_activity,
       s.next_due, s.person_id IS NOT NULL AS stored
FROM stored s FULL JOIN logged l ON s.person_id = l.person_id"""

PAYMENT_STATUS = f"""WITH {_MESSAGES},
pays AS (
  SELECT seq, employer_pos, j - 1 AS item_pos, person_id, org_id, {_s('id', 'u')} AS payment_id,
         {_s('type', 'u')} AS type, {_s('status', 'u')} AS status,
         {_ts(_s('oppdatert', 'u'))} AS changed_at, {_nanos(_s('oppdatert', 'u'))} AS changed_at_nanos
  FROM (SELECT *, ut[j] AS u FROM (
          SELECT *, {_s('organisasjonsnummer', 'e')} AS org_id,
                 CAST(json_extract(e, '$.utbetalinger') AS JSON[]) AS ut,
                 unnest(generate_series(1, len(CAST(json_extract(e, '$.utbetalinger') AS JSON[])))) AS j
          FROM employers))
),
r AS (SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY changed_at DESC,
        changed_at_nanos DESC, seq DESC, employer_pos DESC, item_pos DESC) AS rn FROM pays)
SELECT payment_id, person_id, org_id, type, status, changed_at, changed_at_nanos,
       CAST(NULL AS TIMESTAMP) AS next_due FROM r WHERE rn = 1"""

APPLY_STATE_CHANGES = f"""WITH {_stored_fold("seq IN (SELECT seq FROM valid_changes) AND employer_pos = 0 AND op = 'upsert'")}
SELECT f.period_id, f.person_id, f.org_id, f.state, f.changed_at, f.changed_at_nanos, f.next_due,
       f.reminder_count,
       CASE WHEN f.is_stored THEN s.last_reminded_at END AS last_reminded_at,
       CASE WHEN f.is_stored THEN s.recompute ELSE false END AS recompute,
       CASE WHEN f.is_stored THEN s.payload ELSE c.payload END AS payload
FROM folded f LEFT JOIN reminder_state s ON f.is_stored AND s.period_id = f.period_id
LEFT JOIN (SELECT DISTINCT seq, period_id, changed_at, changed_at_nanos, payload FROM valid_changes) c
  ON NOT f.is_stored AND c.period_id = f.period_id AND c.changed_at = f.changed_at
     AND c.changed_at_nanos = f.changed_at_nanos AND c.seq = f.seq"""

# Query name -> reference SQL.
MISSED_REMINDERS = """WITH writes AS (
  SELECT DISTINCT * FROM due_log WHERE stored_at <= TIMESTAMP '2024-04-01'),
later AS (
  SELECT *, lead(stored_at) OVER (PARTITION BY period_id ORDER BY log_id) AS replaced_at,
         min(stored_at) OVER (PARTITION BY period_id ORDER BY log_id
                              ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS earliest
  FROM writes)
SELECT log_id, period_id, state, changed_at, reminder_count, next_due, replaced_at,
       (epoch_us(coalesce(replaced_at, TIMESTAMP '2024-04-01')) - epoch_us(next_due)) / 3.6e9 AS waited_hours
FROM later l
WHERE next_due <= TIMESTAMP '2024-04-01' AND (earliest IS NULL OR earliest > next_due)
  AND NOT EXISTS (SELECT 1 FROM reminder_policy p WHERE p.state = l.state AND p.is_terminal)
  AND NOT EXISTS (SELECT 1 FROM reminder_sends s WHERE s.period_id = l.period_id
                  AND s.changed_at = l.changed_at AND s.reminder_count = l.reminder_count
                  AND s.sent_at <= TIMESTAMP '2024-04-01')"""

REMINDER_SEND_LATENCY = """WITH timed AS (
  SELECT s.message_id, any_value(s.state) AS state, any_value(s.sent_at) AS sent_at, arg_max(d.next_due, d.log_id) AS due
  FROM reminder_sends s LEFT JOIN (SELECT * FROM due_log WHERE next_due < TIMESTAMP '9999-01-01') d
    ON d.period_id = s.period_id AND d.changed_at = s.changed_at AND d.reminder_count = s.reminder_count
       AND d.stored_at <= s.sent_at
  GROUP BY s.message_id),
delays AS (SELECT *, (epoch_us(sent_at) - epoch_us(due)) / 6e7 AS minutes FROM timed)
SELECT state, count(*) AS sends, count(due) AS timed, count(*) FILTER (minutes < 0) AS early,
       avg(minutes) AS mean_minutes, median(minutes) AS median_minutes, max(minutes) AS max_minutes
FROM delays GROUP BY state"""

POLICY_CANDIDATE_CHECK = """WITH problem AS (
  SELECT state, 'duplicate_state' AS problem FROM reminder_policy_candidate GROUP BY state HAVING count(*) > 1
  UNION SELECT state, 'unknown_rule' FROM reminder_policy_candidate
  WHERE rule NOT IN ('jitter', 'fixed', 'business', 'never', 'night')
  UNION SELECT state, 'bad_range' FROM reminder_policy_candidate
  WHERE (rule = 'jitter' AND (lo_hours IS NULL OR hi_hours IS NULL OR lo_hours < 0 OR lo_hours > hi_hours))
     OR (rule = 'fixed' AND (lo_hours IS NULL OR lo_hours < 0))),
problems AS (SELECT state, list_sort(list(problem)) AS problems FROM problem GROUP BY state),
one AS (SELECT * FROM reminder_policy_candidate WHERE state NOT IN (SELECT state FROM problem)),
both_sides AS (
  SELECT state, coalesce(p.problems, []) AS problems, p.problems IS NOT NULL AS invalid,
         coalesce(o.rule, 'night') AS o_rule, CASE WHEN o.rule IS NOT NULL THEN o.lo_hours END AS o_lo,
         CASE WHEN o.rule IS NOT NULL THEN o.hi_hours END AS o_hi, coalesce(o.is_terminal, false) AS o_end,
         coalesce(n.rule, 'night') AS n_rule, CASE WHEN n.rule IS NOT NULL THEN n.lo_hours END AS n_lo,
         CASE WHEN n.rule IS NOT NULL THEN n.hi_hours END AS n_hi, coalesce(n.is_terminal, false) AS n_end
  FROM (SELECT state FROM reminder_policy UNION SELECT state FROM reminder_policy_candidate)
  LEFT JOIN problems p USING (state) LEFT JOIN reminder_policy o USING (state) LEFT JOIN one n USING (state))
SELECT state, CASE WHEN invalid THEN 'invalid' WHEN o_rule IS DISTINCT FROM n_rule OR o_lo IS DISTINCT FROM n_lo
         OR o_hi IS DISTINCT FROM n_hi OR o_end <> n_end THEN 'changed' ELSE 'same' END AS verdict, problems,
       o_rule AS old_rule, CASE WHEN NOT invalid THEN n_rule END AS new_rule,
       o_lo AS old_lo, CASE WHEN NOT invalid THEN n_lo END AS new_lo,
       o_hi AS old_hi, CASE WHEN NOT invalid THEN n_hi END AS new_hi,
       o_end AS old_terminal, CASE WHEN NOT invalid THEN n_end END AS new_terminal,
       CASE WHEN o_end THEN 0 ELSE (SELECT count(*) FROM reminder_state r WHERE r.state = both_sides.state) END AS open_rows
FROM both_sides"""

PERIOD_OUTCOMES = f"""WITH {_MESSAGES},
numbered AS (SELECT *, row_number() OVER (PARTITION BY period_id, state, changed_at, changed_at_nanos ORDER BY seq) AS copy,
                    max(seq) OVER (PARTITION BY period_id) AS last_seq FROM valid_changes),
courses AS (SELECT *, first_value(changed_at) OVER w AS started_at, count(*) OVER (PARTITION BY period_id) AS changes,
                   row_number() OVER (PARTITION BY period_id ORDER BY changed_at DESC, changed_at_nanos DESC, seq DESC) AS back
            FROM numbered WHERE copy = 1 WINDOW w AS (PARTITION BY period_id ORDER BY changed_at)),
ended AS (SELECT c.*, CASE WHEN (SELECT max(seq) FROM valid_discards d WHERE d.period_id = c.period_id) > last_seq
                           THEN 'discarded' WHEN p.is_terminal THEN 'closed' ELSE 'open' END AS outcome
          FROM courses c LEFT JOIN reminder_policy p USING (state) WHERE back = 1)
SELECT period_id, person_id, org_id, started_at, changed_at AS last_changed_at, state AS last_state, changes,
       (SELECT count(DISTINCT message_id) FROM reminder_sends s WHERE s.period_id = ended.period_id) AS reminders, outcome,
       CASE WHEN outcome = 'closed' THEN (epoch_us(changed_at) - epoch_us(started_at)) / 3.6e9 END AS lead_hours
FROM ended"""

LAND_MESSAGES = """WITH msg AS (SELECT DISTINCT seq, msg_key, value, published_at FROM messages)
SELECT *, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$."@event_name"') = 'VARCHAR'
               THEN json_extract_string(value, '$."@event_name"') END AS event_name,
       CAST(published_at AT TIME ZONE 'UTC' AS DATE) AS arrived_on
FROM msg"""

REFERENCE_SQL = {
    "land_messages": LAND_MESSAGES,
    "period_outcomes": PERIOD_OUTCOMES,
    "policy_candidate_check": POLICY_CANDIDATE_CHECK,
    "reminder_send_latency": REMINDER_SEND_LATENCY,
    "missed_reminders": MISSED_REMINDERS,
    "route_messages": ROUTE_MESSAGES,
    "parse_state_changes": PARSE_STATE_CHANGES,
    "parse_discards": PARSE_DISCARDS,
    "parse_snapshots": PARSE_SNAPSHOTS,
    "rejected_summary": REJECTED_SUMMARY,
    "snapshot_deletes": SNAPSHOT_DELETES,
    "build_changelog": BUILD_CHANGELOG,
    "due_from_log": DUE_FROM_LOG,
    "recreated_periods": RECREATED_PERIODS,
    "schedule_due_times": SCHEDULE_DUE_TIMES,
    "flag_terminal": FLAG_TERMINAL,
    "assign_policy": ASSIGN_POLICY,
    "due_reminders": DUE_REMINDERS,
    "reminder_backlog": REMINDER_BACKLOG,
    "person_case_load": PERSON_CASE_LOAD,
    "reminder_count_distribution": REMINDER_COUNT_DISTRIBUTION,
    "employer_backlog_top": EMPLOYER_BACKLOG_TOP,
    "due_payments": DUE_PAYMENTS,
    "payment_summary": PAYMENT_SUMMARY,
    "due_persons": DUE_PERSONS,
    "send_dedup": SEND_DEDUP,
    "stale_sends": STALE_SENDS,
    "duplicate_messages": DUPLICATE_MESSAGES,
    "message_key_skew": MESSAGE_KEY_SKEW,
    "policy_validation": POLICY_VALIDATION,
    "state_transitions": STATE_TRANSITIONS,
    "late_changes": LATE_CHANGES,
    "period_owner_conflicts": PERIOD_OWNER_CONFLICTS,
    "key_mismatch_report": KEY_MISMATCH_REPORT,
    "person_activity": PERSON_ACTIVITY,
    "unknown_states": UNKNOWN_STATES,
    "policy_coverage": POLICY_COVERAGE,
    "latest_person_snapshot": LATEST_PERSON_SNAPSHOT,
    "person_sessions": PERSON_SESSIONS,
    "message_rate_hourly": MESSAGE_RATE_HOURLY,
    "message_rate_sliding": MESSAGE_RATE_SLIDING,
    "reminder_response": REMINDER_RESPONSE,
    "overdue_age_buckets": OVERDUE_AGE_BUCKETS,
    "due_forecast_hourly": DUE_FORECAST_HOURLY,
    "stuck_periods": STUCK_PERIODS,
    "apply_discards": APPLY_DISCARDS,
    "reconcile_persons": RECONCILE_PERSONS,
    "state_as_of": STATE_AS_OF,
    "person_activity_merge": PERSON_ACTIVITY_MERGE,
    "payment_status": PAYMENT_STATUS,
    "apply_state_changes": APPLY_STATE_CHANGES,
}
