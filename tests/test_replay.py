import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from casewatch.operators import changelog as C
from casewatch.operators import reminders as REM
from casewatch.operators.fold import fold
from casewatch.operators.replay import Ticks
from casewatch.plans import jobs
from casewatch.plans.workspace import Workspace
from casewatch.schemas import CURRENT_ROW_COLUMNS
from casewatch.sources.tables import read_table
from tests.conftest import data_dir

# Across the night in which the clock goes forward.
START = dt.datetime(2024, 3, 29, 5, 30, tzinfo=dt.UTC)
EVERY = dt.timedelta(hours=14)
TICKS = 6


def by_period(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def replayed(spark):
    ws = Workspace.fresh(spark, "replay-test")
    end = START + EVERY * (TICKS - 1) + dt.timedelta(hours=5)
    sends = jobs.replay_reminder_service(spark, data_dir("sf0.001"), START, end, EVERY, workspace=ws)
    return sends.cache(), ws


def test_equals_one_job_per_tick(spark, replayed):
    messages, state, policy = (read_table(spark, data_dir("sf0.001"), name)
                               for name in ("messages", "reminder_state", "reminder_policy"))
    sent = []
    for k in range(TICKS):
        tick = START + k * EVERY
        local = F.convert_timezone(F.lit("UTC"), F.lit("Europe/Oslo"), F.lit(tick.replace(tzinfo=None)))
        as_of = spark.range(1).select(F.date_format(local, "yyyy-MM-dd HH:mm:ss")).first()[0]
        if k:
            new = messages.filter((F.col("published_at") > F.lit(tick - EVERY)) & (F.col("published_at") <= F.lit(tick)))
            state = fold(C.changelog(new, distinct=False), state, policy).checkpoint()
        sent += [(r[0], tick.replace(tzinfo=None), *r[1:]) for r in REM.send_due_reminders(state, policy, as_of).collect()]
        state = REM.reminded_state(state, policy, as_of).checkpoint()
    sends, ws = replayed
    assert len(sent) > 50
    assert by_period(sends) == sorted(sent)
    columns = [c for c in CURRENT_ROW_COLUMNS if c != "last_reminded_at"]
    assert by_period(ws.state.read().select(*columns)) == by_period(state.select(*columns))
    reminded = F.coalesce("last_reminded_at", F.lit("1970-01-01").cast("timestamp_ntz"))
    assert by_period(ws.state.read().select("period_id", reminded)) == by_period(state.select("period_id", reminded))


def test_stopping_on_the_way_changes_nothing(spark, replayed):
    sends, whole = replayed
    ws, stop = Workspace.fresh(spark, "replay-test"), START + 3 * EVERY
    first = jobs.replay_reminder_service(spark, data_dir("sf0.001"), START, stop, EVERY, workspace=ws)
    rest = jobs.replay_reminder_service(spark, data_dir("sf0.001"), stop, START + (TICKS - 1) * EVERY, EVERY, workspace=ws)
    assert by_period(first.union(rest)) == by_period(sends)
    columns = ["period_id", "next_due", "reminder_count", "state"]
    assert by_period(ws.state.read().select(*columns)) == by_period(whole.state.read().select(*columns))
    assert ws.outbound.read().count() == sends.count()


def test_ticks_need_instants_and_a_positive_step():
    with pytest.raises(ValueError):
        Ticks(dt.datetime(2024, 1, 1), START, EVERY)
    with pytest.raises(ValueError):
        Ticks(START, START, dt.timedelta(0))


def test_wall_clock_goes_back_in_october():
    night = Ticks(dt.datetime(2024, 10, 26, 23, 0, tzinfo=dt.UTC), dt.datetime(2024, 10, 27, 3, 0, tzinfo=dt.UTC),
                  dt.timedelta(minutes=30))
    hours = night.local_micros() // 60_000_000 % 1440 / 60
    assert hours.tolist() == [1, 1.5, 2, 2.5, 2, 2.5, 3, 3.5, 4]


def test_published_reminders_take_little_space(replayed):
    sends, ws = replayed
    text = ws.outbound.read().agg(F.sum(F.length("value"))).first()[0]
    files = [f for path in ws.outbound.paths() for f in Path(path.removeprefix("file:")).glob("part-*")]
    assert text > 100 * sends.count()
    assert sum(f.stat().st_size for f in files) < text / 3
