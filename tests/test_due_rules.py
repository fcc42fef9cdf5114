"""Due-time rules with injected draws, under two session time zones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from casewatch.functions import due_rules as R

T = dt.datetime

# (rule, anchor, hour draw, minute draw, expected); 2024-01-01 is a Monday.
# The hour draw is an offset for jitter and business, a night hour for night.
VECTORS = [
    ("fixed", T(2024, 1, 1, 23, 30), None, None, T(2024, 1, 2, 0, 30)),
    ("fixed", T(2024, 3, 31, 1, 30), None, None, T(2024, 3, 31, 2, 30)),
    ("jitter", T(2024, 1, 1, 10, 45, 30, 500000), 48, 0, T(2024, 1, 3, 10, 0, 30, 500000)),
    ("jitter", T(2024, 1, 1, 10, 45, 30, 500000), 71, 59, T(2024, 1, 4, 9, 59, 30, 500000)),
    ("jitter", T(2024, 1, 1, 10, 0), 120, 15, T(2024, 1, 6, 10, 15)),
    ("jitter", T(2024, 1, 1, 10, 0), 37, 5, T(2024, 1, 2, 23, 5)),
    ("business", T(2024, 1, 1, 5, 59, 59), 0, 10, T(2024, 1, 1, 6, 10)),
    ("business", T(2024, 1, 1, 6, 0), 0, 0, T(2024, 1, 1, 7, 0)),
    ("business", T(2024, 1, 1, 20, 59, 59), 0, 0, T(2024, 1, 1, 21, 59, 59)),
    ("business", T(2024, 1, 1, 20, 59, 59, 500000), 1, 59, T(2024, 1, 2, 7, 59)),
    ("business", T(2024, 1, 5, 5, 0), 0, 0, T(2024, 1, 5, 6, 0)),
    ("business", T(2024, 1, 5, 20, 30), 0, 0, T(2024, 1, 5, 21, 30)),
    ("business", T(2024, 1, 5, 21, 0), 0, 0, T(2024, 1, 8, 6, 0)),
    ("business", T(2024, 1, 6, 3, 0), 1, 0, T(2024, 1, 8, 7, 0)),
    ("business", T(2024, 1, 7, 12, 0), 0, 30, T(2024, 1, 8, 6, 30)),
    ("night", T(2024, 1, 1, 23, 59), 1, 0, T(2024, 1, 3, 1, 0)),
    ("night", T(2024, 1, 1, 0, 0), 18, 30, T(2024, 1, 1, 18, 30)),
    ("night", T(2024, 1, 1, 11, 0), 18, 0, T(2024, 1, 2, 4, 0)),
    ("night", T(2024, 1, 1, 12, 0), 5, 0, T(2024, 1, 2, 19, 0)),
    ("night", T(2024, 1, 1, 6, 59), 18, 0, T(2024, 1, 1, 18, 0)),
    ("night", T(2024, 1, 1, 12, 0), 0, 0, T(2024, 1, 3, 0, 0)),
    ("never", T(2024, 1, 1, 10, 0), None, None, T(9999, 1, 1, 0, 0)),
]


def ntz(value: dt.datetime):
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def _rule_value(rule, anchor, hours, minute):
    nanos = (anchor.microsecond * 1000)
    a = ntz(anchor)
    if rule == "fixed":
        return R.due_fixed(a, F.lit(1))
    if rule == "jitter":
        return R.jitter_at(a, F.lit(hours), F.lit(minute))
    if rule == "business":
        return R.business_at(a, F.lit(nanos), F.lit(hours), F.lit(minute))
    if rule == "night":
        return R.night_at(a, F.lit(hours), F.lit(minute))
    return R.due_never()


@pytest.mark.parametrize("tz", ["UTC", "Europe/Oslo"])
def test_vectors(spark, tz, zone):
    spark.conf.set("spark.sql.session.timeZone", tz)
    cols = [_rule_value(r, a, h, m).alias(f"c{i}") for i, (r, a, h, m, _) in enumerate(VECTORS)]
    row = spark.range(1).select(*cols).first()
    for i, (rule, anchor, _, _, expected) in enumerate(VECTORS):
        assert row[i] == expected, (rule, anchor, row[i], expected)


def test_night_rule_lands_in_night_window_for_every_hour_and_draw(spark):
    anchors = [ntz(dt.datetime(2024, 1, 1, h, 17)) for h in range(24)]
    cols = [F.hour(R.night_at(a, F.lit(r), F.lit(0))).alias(f"h{i}_{r}")
            for i, a in enumerate(anchors) for r in R.NIGHT_HOURS]
    row = spark.range(1).select(*cols).first()
    assert all(h >= 18 or h <= 5 for h in row)
    misses = sum(1 for i in range(24) for j, r in enumerate(R.NIGHT_HOURS)
                 if row[i * 12 + j] != r)
    assert misses == 30


def test_business_boundary_uses_nanoseconds(spark):
    a = ntz(dt.datetime(2024, 1, 1, 20, 59, 59))
    row = spark.range(1).select(R.business_is_open(a, F.lit(0)).alias("exact"),
                                R.business_is_open(a, F.lit(1)).alias("one_nano")).first()
    assert row.exact is True and row.one_nano is False


def test_count_never_widens_the_range(spark):
    from casewatch.functions.draws import draw_between
    cols = [draw_between(0, [F.lit("p"), F.lit("s"), F.lit(c)], "hour", 35, 37).alias(f"d{c}")
            for c in range(200)]
    values = list(spark.range(1).select(*cols).first())
    assert min(values) >= 35 and max(values) <= 37 and len(set(values)) == 3


def test_consistency_check_accepts_every_draw_of_a_rule(spark):
    anchor = ntz(dt.datetime(2024, 1, 5, 20, 30, 12, 345678))
    nanos = F.lit(345678000)
    checks = []
    for h in range(48, 72):
        for m in (0, 31, 59):
            checks.append(R.consistent_with_rule(F.lit("jitter"), F.lit(48), F.lit(71), anchor,
                                                 nanos, R.jitter_at(anchor, F.lit(h), F.lit(m))))
    for r in R.NIGHT_HOURS:
        checks.append(R.consistent_with_rule(F.lit("night"), F.lit(None), F.lit(None), anchor,
                                             nanos, R.night_at(anchor, F.lit(r), F.lit(7))))
    closed = ntz(dt.datetime(2024, 1, 6, 3, 0))
    for h in (0, 1):
        checks.append(R.consistent_with_rule(F.lit("business"), F.lit(None), F.lit(None), closed,
                                             F.lit(0), R.business_at(closed, F.lit(0), F.lit(h),
                                                                     F.lit(44))))
    row = spark.range(1).select(*[c.alias(f"c{i}") for i, c in enumerate(checks)]).first()
    assert all(row)
    wrong = spark.range(1).select(R.consistent_with_rule(
        F.lit("jitter"), F.lit(48), F.lit(71), anchor, nanos,
        R.jitter_at(anchor, F.lit(72), F.lit(0)))).first()[0]
    assert wrong is False
