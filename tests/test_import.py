"""Importing the exported reminder table is by column name and checks limits."""

import tempfile

from pyspark.sql import functions as F

from casewatch.plans import jobs
from casewatch.sources.tables import read_table
from tests.conftest import data_dir


def test_import_ignores_column_order_and_extra_columns(spark):
    tables = data_dir("sf0.01")
    exported = read_table(spark, tables, "reminder_state")
    folder = tempfile.mkdtemp(prefix="export-")
    reordered = exported.select(*reversed(exported.columns)).withColumn("extra", F.lit(1))
    reordered.write.parquet(f"{folder}/reminder_state.parquet")
    original = sorted(map(tuple, jobs.load_stored_state(spark, tables).collect()))
    again = sorted(map(tuple, jobs.load_stored_state(spark, folder).collect()))
    assert original == again


def test_import_quarantines_rows_over_the_limits(spark):
    tables = data_dir("sf0.01")
    exported = read_table(spark, tables, "reminder_state")
    folder = tempfile.mkdtemp(prefix="export-")
    # Made-up broken rows for the test: an over-long id and a payload that is not JSON.
    first = exported.limit(2).collect()
    bad = spark.createDataFrame([
        first[0].asDict() | {"period_id": "x" * 65},
        first[1].asDict() | {"period_id": "broken-payload", "payload": "{not json"},
    ], exported.schema)
    exported.unionByName(bad).write.parquet(f"{folder}/reminder_state.parquet")
    accepted = jobs.load_stored_state(spark, folder)
    ids = {r.period_id for r in accepted.collect()}
    assert "x" * 65 not in ids and "broken-payload" not in ids
    assert len(ids) == exported.count()
