"""Exact de-duplication of texts by Grace hash partitioning.

Every task first folds its own copies, so a text that a third of the rows share
is shuffled once per task and not once per row.  The folded records are dealt by
hash; each partition then splits them into spill files, again and again with
other hash bits, until a bucket fits into an open-addressing table that compares
complete contents.
"""

import os
import tempfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEMORY_BYTES = 64 << 20
FAN_OUT_BITS = 4
HASH_BITS = 64

Record = tuple[int, bytes, int | None, int]  # hash, content, least id, copies


def normalise_space(text: Column) -> Column:
    """Null as empty; each run of ASCII white space as one space."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+", " ")


class OpenTable:
    """Distinct contents with their least id and count, by linear probing."""

    def __init__(self):
        self.slots: list[int] = [-1] * 1024
        self.records: list[list] = []
        self.bytes = 0

    def add(self, hashed: int, content: bytes, least: int | None, copies: int) -> None:
        mask = len(self.slots) - 1
        slot = hashed & mask
        while (at := self.slots[slot]) >= 0:
            held = self.records[at]
            if held[0] == hashed and held[1] == content:
                if held[2] is None or least is not None and least < held[2]:
                    held[2] = least
                held[3] += copies
                return
            slot = (slot + 1) & mask
        self.slots[slot] = len(self.records)
        self.records.append([hashed, content, least, copies])
        self.bytes += len(content) + 200
        if 2 * len(self.records) > len(self.slots):
            self._grow()

    def _grow(self) -> None:
        self.slots = [-1] * (2 * len(self.slots))
        mask = len(self.slots) - 1
        for at, (hashed, *_) in enumerate(self.records):
            slot = hashed & mask
            while self.slots[slot] >= 0:
                slot = (slot + 1) & mask
            self.slots[slot] = at


def _read(path: str) -> Iterator[Record]:
    with pa.ipc.open_stream(path) as stream:
        for batch in stream:
            yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


class _Spill:
    """Records waiting for one bucket, in a file once they are many."""

    SCHEMA = pa.schema([("hash", pa.int64()), ("content", pa.binary()), ("least", pa.int64()),
                        ("copies", pa.int64())])

    def __init__(self, path: str):
        self.path, self.rows, self.size, self.file = path, [], 0, None

    def add(self, record: Record) -> None:
        self.rows.append(record)
        self.size += len(record[1]) + 200
        if self.size > 1 << 20:
            self.flush()

    def flush(self) -> None:
        if self.file is None:
            self.file = pa.ipc.new_stream(self.path, self.SCHEMA)
        if self.rows:
            self.file.write_batch(pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*self.rows, strict=True), self.SCHEMA, strict=True)],
                schema=self.SCHEMA))
        self.rows, self.size = [], 0


def grace_groups(records: Iterable[Record], memory: int = MEMORY_BYTES, level: int = 0) -> Iterator[list]:
    """Each distinct content once, as ``[hash, content, least id, copies]``.

    Contents beyond ``memory`` bytes go to spill files, one for each value of
    the next hash bits, which are then handled one after the other in the same
    way.  Copies of a content already in the table need no memory, and contents
    whose hashes agree in all bits stay in one table, which tells them apart.
    """
    table, records = OpenTable(), iter(records)
    for record in records:
        table.add(*record)
        if table.bytes > memory and (level + 1) * FAN_OUT_BITS <= HASH_BITS:
            break
    else:
        yield from table.records
        return
    with tempfile.TemporaryDirectory(prefix="dedup-") as folder:
        spills = [_Spill(os.path.join(folder, str(k))) for k in range(1 << FAN_OUT_BITS)]
        shift = HASH_BITS - (level + 1) * FAN_OUT_BITS
        for source in (table.records, records):
            for record in source:
                spills[(record[0] >> shift) & (len(spills) - 1)].add(tuple(record))
            table = None
        for spill in spills:
            spill.flush()
            spill.file.close()
        for spill in spills:
            yield from grace_groups(_read(spill.path), memory, level + 1)
            os.remove(spill.path)


def _fold(memory: int, merge: bool):
    """Fold equal contents of a task: first pass by emptying full tables, last pass by Grace buckets."""

    def records(batches):
        for batch in batches:
            yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)

    def emptied(rows):
        table = OpenTable()
        for row in rows:
            table.add(*row)
            if table.bytes > memory:
                yield from table.records
                table = OpenTable()
        yield from table.records

    def run(batches):
        held, size = [], 0
        for group in (grace_groups if merge else lambda rows, _: emptied(rows))(records(batches), memory):
            held.append(group)
            size += len(group[1])
            if size > 8 << 20:
                yield _batch(held)
                held, size = [], 0
        if held:
            yield _batch(held)

    return run


def _batch(rows) -> pa.RecordBatch:
    columns = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, f.type) for c, f in zip(columns, _Spill.SCHEMA, strict=True)], schema=_Spill.SCHEMA)


def text_groups(docs: DataFrame, content: Column, doc_id: str = "doc_id",
                memory: int = MEMORY_BYTES) -> DataFrame:
    """One row per distinct content: ``content, keep_id, group_size``.

    ``keep_id`` is the least id of the rows with that content; null ids lose to
    any other.  Repeated rows count each time.
    """
    layout = "hash long, content binary, least long, copies long"
    rows = docs.select(F.xxhash64(content).alias("hash"), content.cast("binary").alias("content"),
                       F.col(doc_id).cast("long").alias("least"), F.lit(1).cast("long").alias("copies"))
    return (rows.mapInArrow(_fold(memory // 4, merge=False), layout)
            .repartition("hash").mapInArrow(_fold(memory, merge=True), layout)
            .select("content", F.col("least").alias("keep_id"), F.col("copies").alias("group_size")))


def exact_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                     memory: int = MEMORY_BYTES) -> DataFrame:
    """Per row of ``docs``: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal if they agree after white space is normalised; null counts
    as empty.  The row with the least id stays.  Rows repeated with the same id
    are all marked as kept.
    """
    content = normalise_space(F.col(text))
    groups = text_groups(docs, content, doc_id, memory).select(
        F.sha2("content", 256).alias("text_sha256"), "keep_id", "group_size")
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.sha2(content.cast("binary"), 256).alias("text_sha256"))
    return rows.join(groups, "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256")


def drop_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                memory: int = MEMORY_BYTES) -> DataFrame:
    """The rows of ``docs`` without copies: of equal texts the row with the least id stays.

    Of rows that repeat both id and text one stays, and so it does where all ids
    of a text are null.  Other columns pass unchanged.
    """
    content = normalise_space(F.col(text))
    name = F.concat_ws(" ", F.sha2(F.col("content"), 256), F.col("id").cast("string"))
    keepers = text_groups(docs, content, doc_id, memory).withColumnRenamed("keep_id", "id").select(name.alias("name"))
    rows = (docs.select(F.struct("*").alias("row"), content.cast("binary").alias("content"), F.col(doc_id).alias("id"))
            .select("row", name.alias("name")))
    return rows.join(keepers, "name", "left_semi").dropDuplicates(["name"]).select("row.*")
