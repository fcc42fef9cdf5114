"""Each job with reference SQL returns the same rows as DuckDB on the same tables."""

import os

import pytest

from casewatch.plans import jobs
from casewatch.plans.reference_sql import REFERENCE_SQL
from tests.compare import diff, duck, rows_of_df, rows_of_sql
from tests.conftest import data_dir

SCALES = ["sf0.01"] + (["odd"] if os.path.isdir(data_dir("odd")) else [])


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference(spark, name, scale):
    tables = data_dir(scale)
    expected = rows_of_sql(duck(tables), REFERENCE_SQL[name])
    actual = rows_of_df(getattr(jobs, name)(spark, tables))
    assert diff(expected, actual) == ""
