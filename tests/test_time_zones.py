"""Results do not depend on the session time zone."""

import pytest

from casewatch.plans import jobs
from tests.conftest import data_dir

JOBS = ["due_from_log", "schedule_due_times", "due_time_audit", "state_dwell_stats",
        "upcoming_reminders", "overdue_age_buckets"]


@pytest.mark.parametrize("name", JOBS)
def test_same_rows_in_utc_and_oslo(spark, name, zone):
    tables = data_dir("sf0.01")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    utc = sorted(map(tuple, getattr(jobs, name)(spark, tables).collect()))
    spark.conf.set("spark.sql.session.timeZone", "Europe/Oslo")
    oslo = sorted(map(tuple, getattr(jobs, name)(spark, tables).collect()))
    assert utc == oslo


@pytest.mark.parametrize("tz", ["UTC", "Europe/Oslo", "America/New_York"])
def test_service_clock_is_oslo_wall_clock(spark, tz, zone):
    from casewatch.streaming.service import batch_clock
    spark.conf.set("spark.sql.session.timeZone", tz)
    winter = spark.sql("SELECT timestamp_micros(unix_micros(TIMESTAMP'2024-01-01 10:00:00Z')) "
                       "AS published_at")
    summer = spark.sql("SELECT timestamp_micros(unix_micros(TIMESTAMP'2024-07-01 10:00:00Z')) "
                       "AS published_at")
    assert batch_clock(winter) == "2024-01-01 11:00:00.000000"
    assert batch_clock(summer) == "2024-07-01 12:00:00.000000"
