"""Remove lines and passages that other documents have already said, by hashing them.

Digests of all normalised lines are grouped over the whole corpus.  The earliest occurrence
stays, ranked by document id and place in the text.  Where neighbouring lines that were
said before are long enough together, they are cut out, and their offsets in the original
text are reported.  Short ones on their own, such as a heading or a lone word, are part of
how texts are written and stay.

Copied text seldom keeps its line ends, so passages of many words are compared as well,
wherever they stand in their lines.  Each passage has a landmark: the few words in it with
the least hash.  Equal passages have equal landmarks, so only neighbourhoods of landmarks
that other documents have too are looked at, first as a whole, then passage by passage.
"""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewatch.llm.scratch import written
from casewatch.llm.textbytes import (LOWER_ASCII, NOT_WHITE_SPACE, Words, range_hashes, sequence_hashes, slices,
                                     text_bytes)

_UNIT = "array<struct<digest: binary, start: int, stop: int, line: int>>"
LEAST_RUN = 100  # characters
LEAST_WORDS = 50
_SPAN = "array<struct<start: int, stop: int>>"
_PASSAGES = "array<struct<seed: long, whole: long, start: int, stop: int, word: int, n: int>>"


def line_units(text: Column, separator: str = "\n", least_chars: int = 1) -> Column:
    """Digest and character range of each line that isn't blank; case and spacing don't count.

    Lines of fewer than ``least_chars`` characters, white space aside, are passed over.
    """

    @F.arrow_udf(_UNIT)
    def units(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts:
            own, start = [], 0
            for line in (value.as_py() or "").split(separator):
                words = line.lower().split()
                if words and sum(map(len, words)) >= least_chars:
                    digest = hashlib.blake2b(" ".join(words).encode("utf-8", "replace"), digest_size=16).digest()
                    own.append({"digest": digest, "start": start, "stop": start + len(line),
                                "line": len(own)})
                start += len(line) + len(separator)
            rows.append(own)
        return pa.array(rows, pa.list_(pa.struct(
            [("digest", pa.binary()), ("start", pa.int32()), ("stop", pa.int32()), ("line", pa.int32())])))

    return units(text)


def least_places(values: np.ndarray, width: int) -> np.ndarray:
    """Where the least of each ``width`` neighbouring values stands, the first one if several are equal."""
    place, held = np.arange(len(values)), 1
    while held < width:
        step = min(held, width - held)
        left, right = place[:-step], place[step:]
        place = np.where(values[right] < values[left], right, left)
        held += step
    return place


class _Passages:
    """The passages of ``size`` words in some documents; Chinese and Japanese characters are words each."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, size: int):
        single = np.flatnonzero((data >= 0xE3) & (data <= 0xE9))
        self.words = Words(LOWER_ASCII[data], offsets, NOT_WHITE_SPACE, np.concatenate((single, single + 3)))
        self.size = size
        self.prefix = sequence_hashes(self.words.hashes)
        self.characters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
        self.origin = self.characters[offsets[:-1]]

    def groups(self) -> tuple[np.ndarray, ...]:
        """Neighbouring passages with the same landmark: its hash, the first passage's word, their number, document."""
        words, few = self.words, max(1, self.size // 4)
        if len(words.starts) < self.size:
            return (np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3)
        begin = np.arange(len(words.starts) - few + 1)
        hashes = range_hashes(self.prefix, begin, begin + few)
        mark = least_places(hashes, self.size - few + 1)
        owner = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
        at = np.flatnonzero(owner[:len(mark)] == owner[self.size - 1:])
        first = np.flatnonzero(np.diff(mark[at], prepend=-1))
        return hashes[mark[at[first]]], at[first], np.diff(np.append(first, len(at))), owner[at[first]]

    def lists(self, seed: np.ndarray, at: np.ndarray, n: np.ndarray, owner: np.ndarray) -> pa.Array:
        """One list per document of groups of ``n`` passages, with the hash and character range of their text."""
        end = at + n - 1 + self.size
        columns = {"seed": seed.view(np.int64), "whole": range_hashes(self.prefix, at, end).view(np.int64),
                   "start": self.characters[self.words.starts[at]] - self.origin[owner],
                   "stop": self.characters[self.words.ends[end - 1]] - self.origin[owner],
                   "word": at - self.words.bounds[owner], "n": n}
        arrays = [pa.array(c if k in ("seed", "whole") else c.astype(np.int32)) for k, c in columns.items()]
        edges = np.searchsorted(owner, np.arange(len(self.words.bounds))).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(edges), pa.StructArray.from_arrays(arrays, names=list(columns)))


def passage_groups(text: Column, size: int) -> Column:
    """All passages of ``size`` words, neighbours with the same landmark together."""

    @F.arrow_udf(_PASSAGES)
    def groups(texts: pa.Array) -> pa.Array:
        data, offsets = text_bytes(texts)
        found = []
        for a, b in slices(offsets):
            own = _Passages(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], size)
            found.append(own.lists(*own.groups()))
        return pa.concat_arrays(found)

    return groups(text)


def single_passages(text: Column, groups: Column, size: int) -> Column:
    """Each passage of some of the text's groups on its own."""

    @F.arrow_udf(_PASSAGES)
    def singles(texts: pa.Array, chosen: pa.Array) -> pa.Array:
        data, offsets = text_bytes(texts)
        found = []
        for a, b in slices(offsets):
            own = _Passages(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], size)
            part = chosen.slice(a, b - a)
            seed, word, n = (part.flatten().field(k).to_numpy() for k in ("seed", "word", "n"))
            owner = np.repeat(np.arange(b - a), part.value_lengths().to_numpy())
            step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            at, owner = np.repeat(own.words.bounds[owner] + word, n) + step, np.repeat(owner, n)
            inside = at + size <= own.words.bounds[owner + 1]  # another row of the same id may be shorter
            at, owner = at[inside], owner[inside]
            found.append(own.lists(np.repeat(seed, n)[inside].view(np.uint64), at, np.ones(len(at), np.int64), owner))
        return pa.concat_arrays(found)

    return singles(text, groups)


def repeated_passages(docs: DataFrame, size: int) -> DataFrame:
    """Character ranges ``doc_id, start, stop`` of passages of ``size`` words that an earlier document has too.

    ``docs`` has ``doc_id, text``.  The ranges may overlap.
    """
    groups = written(docs.select("doc_id", F.explode(passage_groups(F.col("text"), size)).alias("unit"))
                     .select("doc_id", "unit.*"), "passages")
    # Most landmarks occur in one document only, and go no further.  What is joined to all rows is
    # written first: Spark splits a very common key between tasks only if no side is grouped in the same stage.
    shared = written(
        groups.groupBy("seed").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"),
                                   (F.min("whole") != F.max("whole")).alias("differ"))
        .filter("least <> most").select("seed", "differ"), "shared-landmarks")
    near = written(groups.join(shared, "seed"), "shared-passages")
    first = written(near.groupBy("seed", "whole").agg(F.min("doc_id").alias("first_id")), "first-groups")
    ranked = near.join(first, ["seed", "whole"])
    # Of equal groups the first stands for all when their single passages are compared with those of others.
    edges = (ranked.filter("differ AND doc_id = first_id").groupBy("doc_id")
             .agg(F.collect_list(F.struct("seed", "word", "n")).alias("groups")))
    singles = written(
        docs.join(edges, "doc_id")
        .select("doc_id", F.explode(single_passages(F.col("text"), F.col("groups"), size)).alias("unit"))
        .select("doc_id", "unit.seed", "unit.whole", "unit.start", "unit.stop"), "single-passages")
    first = written(
        singles.groupBy("seed", "whole").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
        .filter("first_id <> last_id").select("seed", "whole", "first_id"), "first-passages")
    span = ["doc_id", "start", "stop"]
    return (ranked.filter("doc_id <> first_id").select(span)
            .union(singles.join(first, ["seed", "whole"]).filter("doc_id <> first_id").select(span)))


def long_runs(spans: Column, least_run: int) -> Column:
    """Of sorted spans with their ``line``, those that follow each other for ``least_run`` characters in all.

    Spans without line are no lines, and all stay.
    """

    @F.arrow_udf(_SPAN)
    def runs(column: pa.Array) -> pa.Array:
        rows = []
        for value in column:
            spans = value.as_py() or []
            kept, run = [{"start": s["start"], "stop": s["stop"]} for s in spans if s["line"] is None], []
            for span in [*(s for s in spans if s["line"] is not None), None]:
                if run and (span is None or span["line"] != run[-1]["line"] + 1):
                    if sum(s["stop"] - s["start"] for s in run) >= least_run:
                        kept += [{"start": s["start"], "stop": s["stop"]} for s in run]
                    run = []
                run.append(span)
            rows.append(kept)
        return pa.array(rows, pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())])))

    return runs(spans)


def cut_spans(text: Column, spans: Column, separator: str = "\n") -> Column:
    """``text`` without some character ranges, and the ranges cut: joined if they meet, without line ends."""

    @F.arrow_udf(f"text string, removed {_SPAN}")
    def cut(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        kept, removed = [], []
        for value, own in zip(texts, ranges, strict=True):
            whole, joined, gone = value.as_py() or "", [], []
            for span in sorted(own.as_py() or (), key=lambda s: s["start"]):
                if joined and span["start"] <= joined[-1][1]:
                    joined[-1][1] = max(joined[-1][1], span["stop"])
                else:
                    joined.append([span["start"], span["stop"]])
            for at, stop in joined:
                for line in whole[at:stop].split(separator):
                    if line.strip():
                        gone.append({"start": at, "stop": at + len(line)})
                    at += len(line) + len(separator)
            parts, at = [], 0
            for span in gone:
                parts.append(whole[at:span["start"]])
                at = span["stop"]
            kept.append("".join([*parts, whole[at:]]) if parts else whole)
            removed.append(gone)
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.string()),
             pa.array(removed, pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())])))],
            names=["text", "removed"])

    return cut(text, spans)


def drop_repeated_lines(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                        separator: str = "\n", least_chars: int = 1, least_run: int = LEAST_RUN,
                        least_words: int = LEAST_WORDS) -> DataFrame:
    """Per row of ``docs``: ``doc_id, text, n_removed, removed``.

    ``text`` is what is left, ``removed`` the character ranges cut from the
    original text (line ends stay).  Repeated lines go if they and their neighbours, blank
    lines aside, come to ``least_run`` characters; with 1 every repeated line goes.  Every line
    counts that isn't blank, however short, unless ``least_chars`` is raised.  A line repeated inside one document
    also goes.  So does every passage of ``least_words`` words that a document with a smaller id
    has too, wherever its lines end; case (A-Z) and spacing don't count.  Null texts become empty.
    Rows that share an id are one document, and rows without id lose nothing.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    known = rows.filter("doc_id IS NOT NULL")
    lines = written(
        known.select("doc_id", F.explode(line_units(F.col("text"), separator, least_chars)).alias("unit"))
        .select("doc_id", "unit.*"), "lines")
    first = written(
        lines.groupBy("digest").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("n"))
        .filter("n > 1").select("digest", F.col("first.doc_id").alias("first_id"),
                                F.col("first.start").alias("first_start")), "first-lines")
    passages = repeated_passages(known, least_words).withColumn("line", F.lit(None).cast("int"))
    repeated = (lines.join(first, "digest").filter("doc_id <> first_id OR start <> first_start")
                .select("doc_id", "start", "stop", "line").union(passages)
                .groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct("start", "stop", "line"))).alias("spans"))
                .select("doc_id", long_runs(F.col("spans"), least_run).alias("spans")))
    return (rows.join(repeated, "doc_id", "left")
            .select("doc_id", cut_spans(F.col("text"), F.col("spans"), separator).alias("cut"))
            .select("doc_id", "cut.text", F.size("cut.removed").cast("long").alias("n_removed"), "cut.removed"))
