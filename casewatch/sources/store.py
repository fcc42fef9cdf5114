"""Versioned tables and batch sinks on any Hadoop file system, write-once.

Reminder rows, persons and payments are kept as numbered versions::

    <root>/data/v=0000000003/attempt=<id>/part-*.parquet   rows of one attempt at version 3
    <root>/_commits/v=0000000003/commit-<id>.json          commit record of that attempt

Nothing is overwritten, and only :meth:`VersionedTable.expire` deletes.  Each write goes to a fresh attempt
folder and becomes visible when its commit record is created; a version's
newest commit record names the attempt that counts.  A retried batch therefore
replaces only its own version's output, a failed write leaves the previous
commit in force, readers of an earlier attempt keep working, and earlier
versions stay readable.  A starting version can also be adopted in place: its
commit record points at existing files (an exported table), so importing
costs no copy.  Data files are sorted by ``next_due`` within each file so the
Parquet row-group statistics let due-time range filters skip most of the table.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# How far a log was applied: the last seq, or that of each partition of the topic.
Mark = int | dict[str, int] | None


def above_mark(messages: DataFrame, mark: Mark) -> DataFrame:
    """The messages that arrived after ``mark``.

    Offsets count within one partition of a topic, so messages with a ``partition``
    column are compared with the mark of their own partition.
    """
    if mark is None:
        return messages
    if not isinstance(mark, dict):
        return messages.filter(F.col("seq") > F.lit(mark))
    if not mark:
        return messages
    marks = F.create_map(*[F.lit(x) for pair in mark.items() for x in pair])
    return messages.filter(F.col("seq") > F.coalesce(marks[F.col("partition").cast("string")], F.lit(-1)))


def raised_mark(messages: DataFrame, mark: Mark) -> Mark:
    """``mark`` after ``messages`` were applied as well."""
    if "partition" in messages.columns:
        marks = dict(mark) if isinstance(mark, dict) else {}
        for name, top in messages.groupBy(F.col("partition").cast("string")).agg(F.max("seq")).collect():
            marks[name] = max(top, marks.get(name, top))
        return marks
    top = messages.agg(F.max("seq")).first()[0]
    return max((m for m in (mark, top) if m is not None), default=None)


class _CommitLog:
    """Small JSON commit records under ``<root>/_commits/<slot>/``, read and
    written through the Hadoop file system client (no Spark job)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = f"{root}/_commits"

    def _fs(self, path):
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def add(self, slot: str, record: dict) -> None:
        jvm = self.spark._jvm
        record = dict(record, committed_at=time.time_ns())
        name = f"commit-{record['attempt']}.json"
        path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{slot}/{name}")
        temp = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{slot}/.{name}.tmp")
        fs = self._fs(path)
        out = fs.create(temp, False)
        try:
            out.write(bytearray(json.dumps(record).encode("utf-8")))
        finally:
            out.close()
        if not fs.rename(temp, path):
            raise RuntimeError(f"could not commit {path}")

    def latest(self) -> dict[str, dict]:
        """The newest record of every slot."""
        jvm = self.spark._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.root)
        fs = self._fs(root)
        if not fs.exists(root):
            return {}
        newest: dict[str, dict] = {}
        for folder in fs.listStatus(root):
            if not folder.isDirectory():
                continue
            slot = folder.getPath().getName()
            for entry in fs.listStatus(folder.getPath()):
                name = entry.getPath().getName()
                if not (name.startswith("commit-") and name.endswith(".json")):
                    continue
                stream = fs.open(entry.getPath())
                try:
                    text = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
                finally:
                    stream.close()
                record = json.loads(text)
                best = newest.get(slot)
                if best is None or (record["committed_at"], record["attempt"]) > (
                        best["committed_at"], best["attempt"]):
                    newest[slot] = record
        return newest


class VersionedTable:
    """Numbered versions of one table under ``root``."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType,
                 sort_column: str | None = "next_due"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.sort_column = sort_column
        self._log = _CommitLog(spark, self.root)
        self._made: set[str] = set()  # data folders that this object wrote

    def commits(self) -> list[dict]:
        """The record in force for every committed version, oldest first."""
        return sorted((r for r in self._log.latest().values() if not r.get("expired")), key=lambda r: r["version"])

    def latest(self) -> dict | None:
        commits = self.commits()
        return commits[-1] if commits else None

    def read(self, version: int | None = None) -> DataFrame:
        commits = self.commits()
        if version is None:
            if not commits:
                return self.spark.createDataFrame([], self.schema)
            version = commits[-1]["version"]
        record = next((c for c in commits if c["version"] == version), None)
        if record is None:
            raise KeyError(f"version {version} of {self.root} is not committed")
        return self.spark.read.schema(self.schema).parquet(record["path"])

    def _commit(self, version: int, path: str, attempt: str, high_water_mark, batch_id,
                writer: str | None = None, base: int | None = None, applied_until: int | None = None) -> None:
        self._log.add(f"v={version:010d}", {
            "version": version, "high_water_mark": high_water_mark, "batch_id": batch_id,
            "writer": writer, "base": base, "path": path, "attempt": attempt, "applied_until": applied_until})

    def written_by(self, writer: str, batch_id: int) -> dict | None:
        """The commit that a batch of a stream made earlier, if it did."""
        return next((c for c in self.commits()
                     if c.get("writer") == writer and c["batch_id"] == batch_id), None)

    def adopt(self, path: str, version: int = 0, high_water_mark: int | None = None) -> int:
        """Commit existing Parquet files at ``path`` as ``version`` without
        copying them; later versions are written under this table's root."""
        self._commit(version, path, uuid.uuid4().hex, high_water_mark, None)
        return version

    def write(self, rows: DataFrame, version: int | None = None,
              high_water_mark: Mark = None, batch_id: int | None = None,
              writer: str | None = None, applied_until: int | None = None) -> int:
        """Write ``rows`` as ``version`` (next number by default) and commit it.

        ``applied_until`` notes the arrival time (microseconds since 1970) that the log was applied to.

        Without a ``high_water_mark`` of its own the version keeps that of the one
        before it.  Rows without an insert time get the current time.
        """
        before = [c for c in self.commits() if version is None or c["version"] < version]
        base = before[-1] if before else None
        if version is None:
            version = 0 if base is None else base["version"] + 1
        if high_water_mark is None and base is not None:
            high_water_mark = base["high_water_mark"]
        attempt = uuid.uuid4().hex
        path = f"{self.root}/data/v={version:010d}/attempt={attempt}"
        out = rows.select(*[_stored(f) for f in self.schema.fields])
        if self.sort_column:
            out = out.sortWithinPartitions(self.sort_column)
        out.write.mode("errorifexists").parquet(path)
        self._made.add(path)
        self._commit(version, path, attempt, high_water_mark, batch_id, writer,
                     None if base is None else base["version"], applied_until)
        return version


    def expire(self, keep: int) -> list[str]:
        """Drop all but the newest ``keep`` versions; returns the data folders that are left behind.

        A dropped version can't be read any more.  Its data is deleted if this object wrote it.
        Adopted tables and folders of earlier runs are never deleted here; they are returned, for
        whoever owns them to remove once no reader needs them.
        """
        if keep < 1:
            raise ValueError("at least one version must stay")
        left = []
        for record in self.commits()[:-keep]:
            # Out of the list first, so that no reader finds a version whose data is going.
            self._log.add(f"v={record['version']:010d}", dict(record, expired=True, attempt=uuid.uuid4().hex))
            if record["path"] in self._made:
                path = self.spark._jvm.org.apache.hadoop.fs.Path(record["path"])
                path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
                self._made.remove(record["path"])
            else:
                left.append(record["path"])
        return left


def _stored(field: T.StructField) -> F.Column:
    column = F.col(field.name)
    if field.name == "created_at":
        column = F.coalesce(column, F.current_timestamp())
    return column.cast(field.dataType).alias(field.name)


class BatchSink:
    """Append-only output per batch id.  A retried batch writes a new attempt
    and its commit replaces the earlier attempt's, so replays neither
    duplicate nor drop rows.  JSON is compressed: messages repeat their field names."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self._log = _CommitLog(spark, self.root)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex
        path = f"{self.root}/batch={batch_id:010d}/attempt={attempt}"
        writer = rows.write.mode("errorifexists").format(self.fmt)
        if self.fmt == "json":
            writer = writer.option("compression", "gzip")
        writer.save(path)
        self._log.add(f"batch={batch_id:010d}", {"batch_id": batch_id, "path": path,
                                                 "attempt": attempt})

    def paths(self) -> list[str]:
        return [r["path"] for _, r in sorted(self._log.latest().items())]

    def exists(self) -> bool:
        return bool(self.paths())

    def read(self, schema: T.StructType | None = None) -> DataFrame:
        paths = self.paths()
        if not paths:
            raise FileNotFoundError(f"no committed batch under {self.root}")
        reader = self.spark.read.format(self.fmt)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(paths)


def publish_to_kafka(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Write keyed JSON messages (``msg_key``, ``value``) to a Kafka topic.

    Needs the Spark Kafka connector on the classpath; untested here because the
    connector is not installed.
    """
    (messages.select(F.col("msg_key").alias("key"), F.col("value"))
     .write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic)
     .save())
