"""Wall-clock date-time helpers that never consult the session time zone.

Message times are local date-times written as ISO text.  Spark keeps only
microseconds, so the nanosecond of the second is carried in its own column.
All arithmetic here works on ``timestamp_ntz`` values and day-time intervals,
which Spark evaluates on the wall clock; functions such as ``timestampdiff``
or ``date_trunc`` that go through a zone are avoided.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO local date-time: date, hours and minutes, optional seconds with an
# optional fraction of 1 to 9 digits, and no offset or Z.
LOCAL_DATETIME_PATTERN = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2}:[0-9]{2})(?::([0-9]{2})(?:\.([0-9]{1,9}))?)?\z"
)

# The far-future value that parks a row: it is never due.
NEVER_DUE = "9999-01-01 00:00:00"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def never_due() -> Column:
    return F.lit(NEVER_DUE).cast("timestamp_ntz")


def parse_local_datetime(text: Column) -> tuple[Column, Column]:
    """Parse ISO local date-time text.

    Returns ``(ts, nanos)``: ``ts`` is the value truncated to microseconds, or
    null when the text is not a real calendar date-time in the accepted form;
    ``nanos`` is the nanosecond of the second (fraction right-padded to nine
    digits), null when ``ts`` is null.
    """
    matches = text.rlike(LOCAL_DATETIME_PATTERN)
    date_part = F.regexp_extract(text, LOCAL_DATETIME_PATTERN, 1)
    hour_minute = F.regexp_extract(text, LOCAL_DATETIME_PATTERN, 2)
    seconds = F.regexp_extract(text, LOCAL_DATETIME_PATTERN, 3)
    fraction = F.regexp_extract(text, LOCAL_DATETIME_PATTERN, 4)
    seconds = F.when(seconds == "", F.lit("00")).otherwise(seconds)
    micros_text = F.rpad(F.substring(fraction, 1, 6), 6, "0")
    canonical = F.concat(date_part, F.lit("T"), hour_minute, F.lit(":"), seconds,
                         F.lit("."), micros_text)
    ts = F.when(matches, canonical.try_cast("timestamp_ntz"))
    nanos = F.when(ts.isNotNull(), F.rpad(fraction, 9, "0").cast("bigint"))
    return ts, nanos


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 on the wall clock (no zone)."""
    days = F.unix_date(ts.cast("date")).cast("bigint")
    second_with_fraction = F.date_part(F.lit("SECOND"), ts)
    micros_of_day = (F.hour(ts).cast("bigint") * MICROS_PER_HOUR
                     + F.minute(ts).cast("bigint") * 60 * MICROS_PER_SECOND
                     + (second_with_fraction * MICROS_PER_SECOND).cast("bigint"))
    return days * MICROS_PER_DAY + micros_of_day


def micros_of_second(ts: Column) -> Column:
    """The sub-second part of a timestamp in microseconds."""
    return ((F.date_part(F.lit("SECOND"), ts) - F.second(ts)) * MICROS_PER_SECOND).cast("bigint")


def hours_between(later: Column, earlier: Column) -> Column:
    """Wall-clock hours from ``earlier`` to ``later`` as a double."""
    return (epoch_micros(later) - epoch_micros(earlier)) / F.lit(float(MICROS_PER_HOUR))


def days_between(later: Column, earlier: Column) -> Column:
    return (epoch_micros(later) - epoch_micros(earlier)) / F.lit(float(MICROS_PER_DAY))


def plus_hours(ts: Column, hours: Column | int) -> Column:
    hours = hours if isinstance(hours, Column) else F.lit(hours)
    return ts + F.make_dt_interval(F.lit(0), hours.cast("int"), F.lit(0), F.lit(0))


def plus_minutes(ts: Column, minutes: Column | int) -> Column:
    minutes = minutes if isinstance(minutes, Column) else F.lit(minutes)
    return ts + F.make_dt_interval(F.lit(0), F.lit(0), minutes.cast("int"), F.lit(0))


def with_minute(ts: Column, minute: Column) -> Column:
    """Replace the minute of the hour, keeping seconds and fractions."""
    return plus_minutes(ts, minute - F.minute(ts))


def start_of_day(ts: Column) -> Column:
    return ts.cast("date").cast("timestamp_ntz")


def hour_floor(ts: Column) -> Column:
    """The wall-clock hour a timestamp falls in (minutes and below zeroed)."""
    return start_of_day(ts) + F.make_dt_interval(F.lit(0), F.hour(ts), F.lit(0), F.lit(0))


def iso_text(ts: Column) -> Column:
    """ISO local date-time text with microseconds."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
