import datetime as dt
import os

import pytest

from casewatch.plans import jobs
from casewatch.plans.workspace import Workspace
from tests.conftest import data_dir


def rows(df):
    return sorted(df.collect(), key=lambda r: r.seq)


@pytest.fixture
def folder(spark):
    return f"{Workspace.fresh(spark, 'landing-test').root}/messages"


def test_discards_keep_periods_recreated_since(spark):
    ws = Workspace.fresh(spark, "used")
    kept = jobs.maintain_reminder_state(spark, data_dir("sf0.01"), workspace=ws).count()
    assert jobs.apply_discards(spark, data_dir("sf0.01"), workspace=ws).count() == kept
