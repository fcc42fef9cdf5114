"""The five reminder rule kinds as column expressions.

Each rule maps an anchor time to the next due time on the wall clock:

* ``fixed``: anchor plus ``lo_hours`` hours.
* ``jitter``: anchor plus a whole number of hours drawn from ``lo..hi``, then
  the minute replaced by a drawn minute (seconds and fractions kept), so the
  delay can fall up to 59 minutes outside the hour range.
* ``business``: the payment office is open Monday to Friday from 06:00:00 to
  20:59:59 inclusive (20:59:59.5 is closed).  While open the reminder is due an
  hour later, even past closing.  Otherwise it is due on the next opening day
  (the same day before 06:00 on a weekday; else +3 days from Friday, +2 from
  Saturday, +1 otherwise; holidays are not known) at 06:00 plus 0 or 1 hours
  with a drawn minute and zero seconds.
* ``night``: ``b = anchor + 12 hours``; a night hour ``r`` is drawn from 0..5
  and 18..23; with ``d = |hour(b) - r|`` the result is ``b + d`` hours for an
  evening draw and ``b + 24 - d`` hours otherwise, then the minute replaced.
  Every result lies between 18:00 and 05:59.
* ``never``: 9999-01-01 00:00, a parked row.

Draws come from :mod:`casewatch.functions.draws`, keyed by the period, state
and reminder count, so the count selects a fresh draw but never widens a range.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from casewatch.functions.draws import draw_between, draw_index
from casewatch.functions.timestamps import (
    MICROS_PER_HOUR, epoch_micros, micros_of_second, never_due, plus_hours, with_minute,
)

RULE_KINDS = ("jitter", "fixed", "business", "night", "never")

# Business opening hours as seconds of the day: 06:00:00 to 20:59:59.
OPEN_FROM_SECOND = 6 * 3600
OPEN_UNTIL_SECOND = 20 * 3600 + 59 * 60 + 59
OPENING_HOUR = 6

# The night hours a night-rule reminder may land in.
NIGHT_HOURS = (0, 1, 2, 3, 4, 5, 18, 19, 20, 21, 22, 23)
EVENING_FROM_HOUR = 18


def due_fixed(anchor: Column, hours: Column) -> Column:
    return plus_hours(anchor, hours)


def jitter_at(anchor: Column, hours: Column, minute: Column) -> Column:
    """Jitter with given draws: ``hours`` whole hours later, minute replaced."""
    return with_minute(plus_hours(anchor, hours), minute)


def due_jittered(anchor: Column, lo: Column, hi: Column, seed, keys: list[Column]) -> Column:
    hours = draw_between(seed, keys, "hour", lo, hi)
    minute = draw_index(seed, keys, "minute", 60)
    return jitter_at(anchor, hours, minute)


def _second_of_day(ts: Column) -> Column:
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def business_is_open(anchor: Column, fraction_nanos: Column) -> Column:
    """Whether the office is open at ``anchor``; ``fraction_nanos`` is the
    nanosecond of the second, so 20:59:59 plus any fraction is closed."""
    sec = _second_of_day(anchor)
    weekday = F.weekday(anchor)
    return ((weekday < 5) & (sec >= OPEN_FROM_SECOND)
            & ((sec < OPEN_UNTIL_SECOND) | ((sec == OPEN_UNTIL_SECOND) & (fraction_nanos == 0))))


def next_opening_day(anchor: Column) -> Column:
    weekday = F.weekday(anchor)
    day = anchor.cast("date")
    before_opening = (weekday < 5) & (_second_of_day(anchor) < OPEN_FROM_SECOND)
    step = F.when(weekday == 4, 3).when(weekday == 5, 2).otherwise(1)
    return F.when(before_opening, day).otherwise(F.date_add(day, step))


def business_at(anchor: Column, fraction_nanos: Column, hours: Column, minute: Column) -> Column:
    """Business hours with given draws (``hours`` 0 or 1 after opening)."""
    opening = next_opening_day(anchor).cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.lit(OPENING_HOUR) + hours, minute, F.lit(0))
    return F.when(business_is_open(anchor, fraction_nanos), plus_hours(anchor, 1)).otherwise(opening)


def due_business_hours(anchor: Column, fraction_nanos: Column, seed, keys: list[Column]) -> Column:
    hours = draw_index(seed, keys, "hour", 2)
    minute = draw_index(seed, keys, "minute", 60)
    return business_at(anchor, fraction_nanos, hours, minute)


def night_hour_from_index(index: Column) -> Column:
    return F.when(index < 6, index).otherwise(index + 12)


def night_offset_hours(base_hour: Column, night_hour: Column) -> Column:
    diff = F.abs(base_hour - night_hour)
    return F.when(night_hour >= EVENING_FROM_HOUR, diff).otherwise(24 - diff)


def night_at(anchor: Column, night_hour: Column, minute: Column) -> Column:
    """Night window with given draws (``night_hour`` in 0..5 or 18..23)."""
    base = plus_hours(anchor, 12)
    return with_minute(plus_hours(base, night_offset_hours(F.hour(base), night_hour)), minute)


def due_night_window(anchor: Column, seed, keys: list[Column]) -> Column:
    night_hour = night_hour_from_index(draw_index(seed, keys, "hour", len(NIGHT_HOURS)))
    minute = draw_index(seed, keys, "minute", 60)
    return night_at(anchor, night_hour, minute)


def due_never() -> Column:
    return never_due()


def anchor_fraction_nanos(anchor_is_change: Column, changed_at_nanos: Column, anchor: Column) -> Column:
    """Nanosecond of the second of the anchor: the stored nanos when the anchor
    is the change time, else the microsecond fraction of the anchor."""
    return F.when(anchor_is_change, changed_at_nanos).otherwise(micros_of_second(anchor) * 1000)


def due_time(rule: Column, lo: Column, hi: Column, anchor: Column, fraction_nanos: Column,
             seed, keys: list[Column]) -> Column:
    """Next due time for any rule kind; unknown or null rules use the night rule."""
    return (F.when(rule == "fixed", due_fixed(anchor, lo))
            .when(rule == "jitter", due_jittered(anchor, lo, hi, seed, keys))
            .when(rule == "business", due_business_hours(anchor, fraction_nanos, seed, keys))
            .when(rule == "never", due_never())
            .otherwise(due_night_window(anchor, seed, keys)))


def consistent_with_rule(rule: Column, lo: Column, hi: Column, anchor: Column,
                         fraction_nanos: Column, next_due: Column) -> Column:
    """Whether ``next_due`` equals the rule's result for some allowed draw.

    Checked in closed form, without enumerating draws, so it is a plain
    predicate in the generated code.
    """
    same_sub_minute = (F.second(next_due) == F.second(anchor)) & (
        micros_of_second(next_due) == micros_of_second(anchor))
    # Undo the minute replacement; what is left must be whole hours after the base.
    realigned = with_minute(next_due, F.minute(anchor))
    whole_hours_micros = epoch_micros(realigned) - epoch_micros(anchor)
    whole = (F.pmod(whole_hours_micros, F.lit(MICROS_PER_HOUR)) == 0)
    hours = (whole_hours_micros / F.lit(MICROS_PER_HOUR)).cast("bigint")

    fixed_ok = next_due == due_fixed(anchor, lo)
    jitter_ok = same_sub_minute & whole & (hours >= lo) & (hours <= hi)

    opening_day_start = next_opening_day(anchor).cast("timestamp_ntz")
    closed_ok = ((next_due.cast("date") == next_opening_day(anchor))
                 & (F.hour(next_due).isin(OPENING_HOUR, OPENING_HOUR + 1))
                 & (F.second(next_due) == 0) & (micros_of_second(next_due) == 0)
                 & (next_due >= opening_day_start))
    business_ok = F.when(business_is_open(anchor, fraction_nanos),
                         next_due == plus_hours(anchor, 1)).otherwise(closed_ok)

    base_hour = F.hour(plus_hours(anchor, 12))
    allowed_offsets = F.array(*[night_offset_hours(base_hour, F.lit(h)) for h in NIGHT_HOURS])
    night_ok = same_sub_minute & whole & F.array_contains(allowed_offsets, hours - 12)

    never_ok = next_due == due_never()
    return F.coalesce(
        F.when(rule == "fixed", fixed_ok)
        .when(rule == "jitter", jitter_ok)
        .when(rule == "business", business_ok)
        .when(rule == "never", never_ok)
        .otherwise(night_ok),
        F.lit(False))
