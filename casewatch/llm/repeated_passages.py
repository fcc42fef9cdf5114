"""Cut out every passage that occurs more than once, byte by byte, with suffix sorting.

A passage of ``length`` bytes holds a landmark: the place in it whose next bytes
have the least hash.  Equal passages have equal landmarks, so only texts around
landmarks that occur elsewhere can repeat.  Where the whole surroundings occur
again, all their passages do.  What is left lies at the edges of copied text; there
the suffixes that start at each byte are merge-sorted and compared with their
neighbours.  A comparison finds the common extension of two suffixes by binary
search over prefix hashes, and extensions of full length are verified byte by byte.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewatch.llm.scratch import written
from casewatch.llm.textbytes import SLICE_BYTES, U, mix, prefix_hashes, range_hashes, text_bytes

LENGTH = 200
# Text that one task sorts at a time; a landmark's surroundings stay together.
SORTED_BYTES = 4 << 20

_PLACE_BITS = 24


def landmarks(data: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of passages with the same landmark: its hash, that of all bytes of the run, start, count, offset.

    ``offset`` is the distance from the run's first passage to the landmark.
    """
    seed = length // 2
    for begin in range(0, len(data) - length + 1, SLICE_BYTES):
        own = data[begin:begin + SLICE_BYTES + length - 1]
        prefix = prefix_hashes(own)
        places = np.arange(len(own) - seed + 1)
        hashes = range_hashes(prefix, places, places + seed)
        least = (hashes & ~U((1 << _PLACE_BITS) - 1)) | places.astype(U)
        width, wanted = 1, length - seed + 1
        while width < wanted:  # least of 2, 4, ... places, then of all that a passage has
            step = min(width, wanted - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        mark = (least & U((1 << _PLACE_BITS) - 1)).astype(np.int64)
        first = np.flatnonzero(np.concatenate(([True], mark[1:] != mark[:-1])))
        count = np.diff(np.append(first, len(mark)))
        mark = mark[first]
        whole = range_hashes(prefix, first, first + count - 1 + length)
        yield hashes[mark], mix(whole + count.astype(U)), begin + first, count, mark - first


_RUN = "seeds array<long>, wholes array<long>, ids array<long>, starts array<long>, counts array<int>, offsets array<int>"


def _landmark_blocks(length: int, parts: int):
    """One row per batch and part of the landmarks.

    Surroundings that occur twice within the batch are settled here: all but two
    of them go on as settled spans only, however many there are.
    """

    def run(batches):
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            ids, found, owner = batch.column(0).to_numpy(), [], []
            for k in range(len(ids)):
                for columns in landmarks(data[offsets[k]:offsets[k + 1]], length):
                    found.append(columns)
                    owner.append(np.full(len(columns[0]), ids[k]))
            if not found:
                continue
            seed, whole, start, count, offset = (np.concatenate(x) for x in zip(*found, strict=True))
            owner = np.concatenate(owner)
            order = np.lexsort((whole, seed))
            same = np.concatenate(([False], (whole[order][1:] == whole[order][:-1]) & (seed[order][1:] == seed[order][:-1])))
            settled = order[np.flatnonzero(same & np.concatenate(([False], same[:-1])))]
            part = ((mix(seed) >> U(32)) * U(parts)) >> U(32)  # landmarks have small hashes: mixed, they spread evenly
            seed = seed.view(np.int64)
            seed[settled] = 0  # a landmark no longer, only a span
            part[settled] = np.arange(len(settled)) % parts
            order = np.lexsort((seed, part))
            edges = pa.array(np.searchsorted(part[order], np.arange(parts + 1, dtype=U)).astype(np.int32))
            columns = (seed, whole.view(np.int64), owner, start, count.astype(np.int32), offset.astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(parts, dtype=np.int32)),
                 *(pa.ListArray.from_arrays(edges, pa.array(c[order])) for c in columns)],
                names=["part", "seeds", "wholes", "ids", "starts", "counts", "offsets"])

    return run


def _settle(length: int):
    """Split one part of the landmarks into spans that surely repeat and runs that must be sorted."""

    def run(batches):
        held = [[] for _ in range(6)]
        for batch in batches:
            for k, column in enumerate(batch.columns[1:]):
                held[k].append(column.flatten().to_numpy())
        if not held[0]:
            return
        seed, whole, ids, start, count, offset = (np.concatenate(x) for x in held)
        order = np.lexsort((whole, seed))
        seed, whole, ids, start, count, offset = (x[order] for x in (seed, whole, ids, start, count, offset))
        new_seed = np.concatenate(([True], seed[1:] != seed[:-1]))
        new_whole = new_seed | np.concatenate(([True], whole[1:] != whole[:-1]))
        copies = np.diff(np.append(np.flatnonzero(new_whole), len(seed)))[np.cumsum(new_whole) - 1]
        variants = np.add.reduceat(new_whole, np.flatnonzero(new_seed))[np.cumsum(new_seed) - 1]
        repeats = (copies > 1) | (seed == 0)
        # One of each variant takes part in sorting, if its landmark has others.
        sort = new_whole & (variants > 1) & (seed != 0)
        for chosen, settled in ((repeats, True), (sort, False)):
            at = np.flatnonzero(chosen)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[at]), pa.array(start[at]), pa.array(start[at] + count[at] - 1 + length),
                 pa.nulls(len(at), pa.int64()) if settled else pa.array(seed[at]),
                 pa.array(offset[at])], names=["doc_id", "start", "stop", "seed", "offset"])

    return run


def common_extension(prefix: np.ndarray, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
    """How many bytes the suffixes at ``a`` and ``b`` share, up to ``length``, by hash."""
    low, high = np.zeros(len(a), np.int64), np.full(len(a), length)
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = range_hashes(prefix, a, a + middle) == range_hashes(prefix, b, b + middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def sort_suffixes(data: np.ndarray, prefix: np.ndarray, suffix: np.ndarray, group: np.ndarray,
                  length: int) -> np.ndarray:
    """Order of the suffixes within each group, by their first ``length`` bytes.

    ``group`` is ascending.  A bottom-up merge sort: every suffix finds its place in
    the neighbouring run by binary search, all runs of all groups at once.
    """
    first = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
    begin = np.repeat(first, np.diff(np.append(first, len(group))))
    end = np.repeat(np.append(first[1:], len(group)), np.diff(np.append(first, len(group))))
    place = np.arange(len(suffix)) - begin
    order = np.arange(len(suffix))
    width, largest = 1, int((end - begin).max(initial=0))
    while width < largest:
        run = place // width
        low = np.minimum(begin + (run ^ 1) * width, end)
        other = low.copy()
        high = np.minimum(low + width, end)
        while len(going := np.flatnonzero(low < high)):
            middle = (low[going] + high[going]) // 2
            mine, theirs = suffix[order[going]], suffix[order[middle]]
            shared = common_extension(prefix, mine, theirs, length)
            differ = shared < length
            at = np.where(differ, shared, 0)
            # Equal suffixes keep the order of their runs.
            after = np.where(differ, data[theirs + at] < data[mine + at], run[going] % 2 == 1)
            low[going[after]] = middle[after] + 1
            high[going[~after]] = middle[~after]
        moved = begin + run // 2 * 2 * width + place % width + low - other
        merged = np.empty_like(order)
        merged[moved] = order
        order = merged
        width *= 2
    return order


def repeated_starts(texts: list[bytes], seeds: np.ndarray, offsets: np.ndarray, length: int) -> list[np.ndarray]:
    """For each text, where passages start that occur in another text with the same landmark."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts])
    counts = sizes - length + 1
    owner = np.repeat(np.arange(len(texts)), counts)
    step = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    suffix = (np.cumsum(sizes) - sizes)[owner] + step
    # Equal passages have their landmark at the same distance.
    name = mix(seeds.view(U)[owner]) + (offsets[owner] - step).astype(np.int64).view(U)
    by_name = np.argsort(name, kind="stable")
    name = name[by_name]
    alone = np.concatenate(([True], name[1:] != name[:-1])) & np.concatenate((name[1:] != name[:-1], [True]))
    suffix, owner, step, name = suffix[by_name][~alone], owner[by_name][~alone], step[by_name][~alone], name[~alone]
    repeated = np.zeros(len(suffix), bool)
    if len(suffix):
        prefix = prefix_hashes(data)
        order = sort_suffixes(data, prefix, suffix, name, length)
        a, b = order[:-1], order[1:]
        near = np.flatnonzero(name[a] == name[b])
        a, b = a[near], b[near]
        full = common_extension(prefix, suffix[a], suffix[b], length) == length
        a, b = a[full], b[full]
        for part in range(0, len(a), 1 << 15):  # a hash may err, bytes don't
            x, y = a[part:part + (1 << 15)], b[part:part + (1 << 15)]
            span = np.arange(length)
            same = (data[suffix[x][:, None] + span] == data[suffix[y][:, None] + span]).all(axis=1)
            repeated[x[same]] = repeated[y[same]] = True
    hits = np.lexsort((step[repeated], owner[repeated]))
    bounds = np.searchsorted(owner[repeated][hits], np.arange(len(texts) + 1))
    return np.split(step[repeated][hits], bounds[1:-1])


def _sorted_spans(length: int):
    """Rows sorted by landmark: the repeated spans among the surroundings of each one."""

    def spans(rows):
        starts = repeated_starts([r[3] for r in rows], np.array([r[0] for r in rows], np.int64),
                                 np.array([r[4] for r in rows], np.int64), length)
        out = []
        for row, own in zip(rows, starts, strict=True):
            for run in np.split(own, np.flatnonzero(np.diff(own) > 1) + 1) if len(own) else ():
                out.append((row[1], row[2] + int(run[0]), row[2] + int(run[-1]) + length))
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in out], pa.int64()) for k in range(3)],
                                          names=["doc_id", "start", "stop"])

    def run(batches):
        held, size = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if size > SORTED_BYTES and row[0] != held[-1][0]:
                    yield spans(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[3])
        if held:
            yield spans(held)

    return run


def repeated_spans(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", length: int = LENGTH) -> DataFrame:
    """Byte ranges ``doc_id, start, stop`` covered by passages that also start elsewhere; they may overlap."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
            .filter("doc_id IS NOT NULL"))
    found = written(
        rows.filter(F.octet_length("text") >= length)
        .mapInArrow(_landmark_blocks(length, parts), f"part int, {_RUN}")
        .repartitionById(parts, F.col("part"))
        .mapInArrow(_settle(length), "doc_id long, start long, stop long, seed long, offset int"), "landmarks")

    @F.arrow_udf("array<binary>")
    def surroundings(texts: pa.Array, runs: pa.Array) -> pa.Array:
        data, offsets = text_bytes(texts)
        return pa.array([[data[begin + r["start"]:begin + r["stop"]].tobytes() for r in own.as_py()]
                         for begin, own in zip(offsets[:-1].tolist(), runs, strict=True)], pa.list_(pa.binary()))

    unsettled = (found.filter("seed IS NOT NULL").groupBy("doc_id")
                 .agg(F.collect_list(F.struct("seed", "start", "stop", "offset")).alias("runs")))
    sorted_out = (
        rows.join(unsettled, "doc_id")
        .select("doc_id", F.explode(F.arrays_zip("runs", surroundings("text", "runs").alias("bytes"))).alias("run"))
        .select("run.runs.seed", "doc_id", "run.runs.start", "run.bytes", "run.runs.offset")
        .repartition("seed").sortWithinPartitions("seed")
        .mapInArrow(_sorted_spans(length), "doc_id long, start long, stop long"))
    return found.filter("seed IS NULL").select("doc_id", "start", "stop").union(sorted_out)


def cut_repeated(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", length: int = LENGTH) -> DataFrame:
    """Per row of ``docs``: ``doc_id, n_bytes, kept, removed``.

    Every byte goes that lies in a passage of ``length`` bytes which also starts at
    another place, in the same text or another one, as the texts were given.
    ``removed`` has the cut byte ranges, and ``kept`` the other bytes, which may
    split characters.  Null texts are empty.  Rows that share an id must share
    their text; rows without id stay whole and are no copies of others.
    """

    @F.arrow_udf("kept binary, removed array<struct<start: long, stop: long>>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        data, offsets = text_bytes(texts)
        kept, removed = [], []
        for k, own in enumerate(spans):
            whole, runs = data[offsets[k]:offsets[k + 1]], []
            if len(own.values or ()):
                cover = np.zeros(len(whole) + 1, np.int64)
                np.add.at(cover, own.values.field("start").to_numpy(), 1)
                np.add.at(cover, own.values.field("stop").to_numpy(), -1)
                gone = np.cumsum(cover[:-1]) > 0
                edges = np.flatnonzero(np.diff(np.concatenate(([False], gone, [False]))))
                runs = [{"start": a, "stop": b} for a, b in edges.reshape(-1, 2).tolist()]
                whole = whole[~gone]
            kept.append(whole.tobytes())
            removed.append(runs)
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.binary()),
             pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))],
            names=["kept", "removed"])

    spans = (repeated_spans(docs, text, doc_id, length).groupBy("doc_id")
             .agg(F.collect_list(F.struct("start", "stop")).alias("spans")))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return (rows.join(spans, "doc_id", "left")
            .select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                    cut("text", "spans").alias("cut"))
            .select("doc_id", "n_bytes", "cut.kept", "cut.removed"))


def removed_bytes(removed: Column) -> Column:
    """Number of bytes in the removed ranges."""
    return F.aggregate(removed, F.lit(0).cast("long"), lambda total, r: total + r["stop"] - r["start"])
