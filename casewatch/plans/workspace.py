"""Where a job keeps its state versions, quarantine and outbound messages.

A workspace is a folder on the shared file system named by
``spark.checkpoint.dir`` (never a machine-local folder on a cluster).  Local
sessions without that setting get a fresh temporary folder, which is what
tests and single-machine runs use.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from casewatch import schemas
from casewatch.sources.store import BatchSink, VersionedTable

# Columns stored per reminder row (the current row plus its insert time).
STATE_STORE_SCHEMA = schemas.REMINDER_STATE

PERSON_STORE_SCHEMA = schemas._struct(
    ("person_id", schemas.S), ("last_activity", schemas.NTZ), ("next_due", schemas.NTZ))

PAYMENT_STORE_SCHEMA = schemas._struct(
    ("payment_id", schemas.S), ("person_id", schemas.S), ("org_id", schemas.S),
    ("type", schemas.S), ("status", schemas.S), ("changed_at", schemas.NTZ),
    ("changed_at_nanos", schemas.L), ("next_due", schemas.NTZ), ("reminder_count", schemas.I),
    ("payload", schemas.S), ("created_at", schemas.NTZ))

ACTIVITY_STORE_SCHEMA = schemas._struct(
    ("person_id", schemas.S), ("last_activity", schemas.NTZ), ("messages", schemas.L))


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
        root = tempfile.mkdtemp(prefix="casewatch-")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


class Workspace:
    """The tables one job run reads and writes."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.state = VersionedTable(spark, f"{self.root}/reminder_state", STATE_STORE_SCHEMA)
        self.persons = VersionedTable(spark, f"{self.root}/persons", PERSON_STORE_SCHEMA)
        self.payments = VersionedTable(spark, f"{self.root}/payments", PAYMENT_STORE_SCHEMA)
        self.activity = VersionedTable(spark, f"{self.root}/person_activity",
                                       ACTIVITY_STORE_SCHEMA, sort_column="person_id")
        self.quarantine = BatchSink(spark, f"{self.root}/quarantine")
        self.state_quarantine = BatchSink(spark, f"{self.root}/state_quarantine")
        self.outbound = BatchSink(spark, f"{self.root}/outbound", fmt="json")
        self.requests = BatchSink(spark, f"{self.root}/reconciliation_requests", fmt="json")
        self.stream_checkpoint = f"{self.root}/_stream_checkpoint"

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str) -> "Workspace":
        return cls(spark, f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}")

    def kept(self, rows: DataFrame, name: str) -> DataFrame:
        """Write an intermediate table once and read it from there, so that later steps share it."""
        path = f"{self.root}/steps/{name}-{uuid.uuid4().hex}"
        rows.write.option("compression", "zstd").parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)
