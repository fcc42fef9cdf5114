"""Streams equal the batch jobs, across batch splits and restarts."""

import os
import tempfile

from pyspark.sql import functions as F

from casewatch.plans import jobs
from casewatch.plans.workspace import Workspace
from casewatch.schemas import CURRENT_ROW_COLUMNS
from casewatch.sources.tables import read_table
from tests.conftest import data_dir


def _land_in_parts(spark, tables: str, parts: int) -> str:
    """Copy the log into a folder as ``parts`` files in seq order, with every
    redelivered row copied once more into a later file (made-up redelivery)."""
    landing = tempfile.mkdtemp(prefix="landing-")
    messages = read_table(spark, tables, "messages")
    bounds = messages.agg(F.min("seq"), F.max("seq")).first()
    step = (bounds[1] - bounds[0]) // parts + 1
    for i in range(parts):
        lo, hi = bounds[0] + i * step, bounds[0] + (i + 1) * step
        part = messages.filter((F.col("seq") >= lo) & (F.col("seq") < hi))
        if i > 0:
            earlier = messages.filter(F.col("seq") < lo).orderBy(F.col("seq").desc()).limit(5)
            part = part.unionByName(earlier)
        part.coalesce(1).write.parquet(os.path.join(landing, f"part{i:03d}"))
    return landing


def _state(df):
    return sorted(tuple(r) for r in df.select(*CURRENT_ROW_COLUMNS).collect())


def test_keyed_state_stream_equals_batch_across_restart(spark):
    from casewatch.streaming.keyed_state import current_rows, maintain_keyed_state_stream
    tables = data_dir("sf0.01")
    landing = _land_in_parts(spark, tables, 3)
    stored = read_table(spark, tables, "reminder_state")
    policy = read_table(spark, tables, "reminder_policy")
    ws = Workspace.fresh(spark, "keyed-test")
    folders = sorted(os.listdir(landing))
    source = tempfile.mkdtemp(prefix="source-")
    schema = read_table(spark, tables, "messages").schema
    for names in (folders[:1], folders[1:]):
        for name in names:
            os.symlink(os.path.join(landing, name), os.path.join(source, name))
        stream = (spark.readStream.schema(schema).option("recursiveFileLookup", "true")
                  .option("maxFilesPerTrigger", 1).parquet(source))
        maintain_keyed_state_stream(stream, stored, policy, ws)
    batch = jobs.maintain_reminder_state(spark, tables)
    assert _state(current_rows(ws, stored)) == _state(batch)
