"""Find stretches of text that repeat themselves, such as looping boilerplate or stuck generators.

A run is a stretch of consecutive words with smallest period ``p`` (words ``p``
apart are equal) that no neighbouring word extends.  Every run that holds its
period twice contains a Lyndon word of that length which is the longest one at
its start, under the usual order of words or the reversed one.  So the longest
Lyndon words under both orders, two per position, give all candidates, and each
is extended to both sides by longest common extensions.

The Lyndon words come from the grouping phase of Baier's suffix sorting: it
handles groups of suffixes from the greatest to the least and appends the text
of each group to the suffixes before it, which ends with every suffix grouped
by its longest Lyndon prefix.  Extensions compare exact names of blocks of
1, 2, 4, ... words, so no two different texts count as equal.

Each text is handled on its own, without a shuffle.  Memory grows with the words
that lie in repeated passages of one text, at about a kilobyte for each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewatch.llm.textbytes import combine, slices, text_bytes

LEAST_WORDS = 12
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
_RESULT = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"


def repeated_stretches(text: Column, least_words: int = LEAST_WORDS) -> Column:
    """``runs`` of at least ``least_words`` words (and two periods), and the text ``collapsed``.

    Words are what stands between ASCII white space, numbered from 0.  Runs come by
    start, then period.  The collapsed text has each run's first period only, and one
    space between words.  Null, empty and blank texts have no runs and collapse to
    an empty text.
    """
    if least_words < 2:
        raise ValueError("a run has at least two words")

    @F.arrow_udf(_RESULT)
    def found(texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.large_string()).fill_null("")
        _, offsets = text_bytes(texts)
        parts = [_stretches(texts[a:b], least_words) for a, b in slices(offsets)]
        runs = pa.concat_arrays([p[0] for p in parts]) if parts else pa.array([], _RUNS)
        collapsed = pa.concat_arrays([p[1] for p in parts]) if parts else pa.array([], pa.string())
        return pa.StructArray.from_arrays([runs, collapsed], ["runs", "collapsed"])

    return found(text)


def repetition_report(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """One row per document ``doc_id, text``: its runs in short, and digests to compare results by.

    ``start, length, period, exponent_milli`` describe the longest run (the first of
    several, then the one of shortest period) and are null without runs.  The digests
    cover all runs as lines ``start,length,period`` and the collapsed text.  Rows with
    a null or repeated id are kept as they are.
    """
    first = F.array_min(F.transform("found.runs", lambda r: F.struct(
        (-r["length"]).alias("shorter"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("found.runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return (docs.select("doc_id", repeated_stretches(F.col("text"), least_words).alias("found"))
            .select("doc_id", F.size("found.runs").cast("long").alias("n_runs"), first.alias("first"),
                    F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), "").cast("binary"), 256)
                    .alias("runs_sha256"),
                    F.sha2(F.col("found.collapsed").cast("binary"), 256).alias("collapsed_sha256"))
            .select("doc_id", "n_runs", "first.start", (-F.col("first.shorter")).alias("length"), "first.period",
                    F.expr("-1000 * first.shorter div first.period").alias("exponent_milli"),
                    "runs_sha256", "collapsed_sha256"))


def _stretches(texts: pa.Array, least_words: int) -> tuple[pa.Array, pa.Array]:
    words, bounds = split_words(texts)
    codes = words.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    starts, lengths, periods = find_runs(codes, bounds, least_words)
    first = np.searchsorted(starts, bounds)  # words of one text follow each other, and so do its runs
    text = np.searchsorted(bounds, starts, "right") - 1
    runs = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.StructArray.from_arrays(
        [pa.array(starts - bounds[text]), pa.array(lengths), pa.array(periods)], ["start", "length", "period"]))
    change = np.zeros(len(codes) + 1, np.int64)
    np.add.at(change, starts + periods, 1)
    np.add.at(change, starts + lengths, -1)
    kept = np.cumsum(change[:-1]) == 0
    ends = np.concatenate(([0], np.cumsum(kept)))[bounds]
    lists = pa.LargeListArray.from_arrays(pa.array(ends, pa.int64()), words.filter(pa.array(kept)))
    return runs, pc.binary_join(lists, pa.scalar(" ", pa.large_string())).cast(pa.string())


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in one array, and where each text's words begin and end."""
    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten()
    inside = np.asarray(pc.greater(pc.binary_length(words), 0).to_numpy(zero_copy_only=False), bool)
    edges = np.concatenate(([0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))))
    return words.filter(pa.array(inside)), np.concatenate(([0], np.cumsum(inside)))[edges]


def find_runs(codes: np.ndarray, bounds: np.ndarray, least_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of all runs in texts whose equal words have equal codes."""
    at, stretch = _repetitive(codes, np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)), least_words)
    if not len(at):
        return (np.zeros(0, np.int64),) * 3
    # A code of its own behind each stretch keeps runs from crossing it.
    place = np.arange(len(at)) + stretch
    text = np.full(place[-1] + 2, -1)
    text[place] = np.unique(codes[at], return_inverse=True)[1]
    gaps = np.flatnonzero(text < 0)
    text[gaps] = text.max() + 1 + np.arange(len(gaps))
    names = block_names(text, int(np.bincount(stretch).max()))
    found = []
    for ranks in (text, text.max() - text):
        period = np.array(lyndon_lengths(ranks.tolist()))
        root = np.arange(len(text))
        before = common_extension(names, root - 1, root + period - 1, -1)
        after = common_extension(names, root, root + period, 1)
        length = before + period + after
        long = length >= np.maximum(least_words, 2 * period)
        found.append(np.stack([(root - before)[long], period[long], length[long]], axis=1))
    runs = np.unique(np.concatenate(found), axis=0)
    back = np.zeros(len(text), np.int64)
    back[place] = at
    return back[runs[:, 0]], runs[:, 2], runs[:, 1]


def _repetitive(codes: np.ndarray, stretch: np.ndarray, least_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions that can lie in a run, and the number of the unbroken stretch each is in.

    A run of ``n`` words is covered by pieces of half ``n`` words that it holds twice,
    so words outside such repeated pieces are in no run.  Leaving them out splits the
    stretches, after which fewer pieces repeat; equal hashes can only keep too much.
    """
    size = (least_words + 1) // 2
    at = np.arange(len(codes))
    while len(at) >= least_words:
        n = len(at) - size + 1
        whole = np.flatnonzero(stretch[:n] == stretch[size - 1:])
        piece = combine([stretch[whole].astype(np.uint64)] + [codes[at[whole + k]].astype(np.uint64)
                                                              for k in range(size)])
        order = np.argsort(piece, kind="stable")
        same = np.concatenate(([False], piece[order][1:] == piece[order][:-1], [False]))
        repeated = whole[order[same[1:] | same[:-1]]]
        change = np.zeros(len(at) + 1, np.int64)
        np.add.at(change, repeated, 1)
        np.add.at(change, repeated + size, -1)
        kept = np.cumsum(change[:-1]) > 0
        new = np.concatenate(([True], ~kept[:-1] | (stretch[1:] != stretch[:-1])))
        settled = kept.all()
        at, stretch = at[kept], (np.cumsum(new) - 1)[kept]
        if settled:
            return at, np.unique(stretch, return_inverse=True)[1]
    return np.zeros(0, np.int64), np.zeros(0, np.int64)


def lyndon_lengths(ranks: list[int]) -> list[int]:
    """Length of the longest Lyndon word that starts at each position.

    ``ranks`` order the words.  Groups are linked from the greatest to the least.  The
    members of a group are settled together; the nearest unsettled position before them
    takes up their Lyndon words, one for each member that leads to it, and moves to a
    new group just above its old one, the further up the more it took.
    """
    n = len(ranks)
    distinct = sorted(set(ranks))
    number = {rank: k for k, rank in enumerate(distinct)}
    group = [number[rank] for rank in ranks]
    members: list[list[int]] = [[] for _ in distinct]
    for i, g in enumerate(group):
        members[g].append(i)
    lower = list(range(-1, len(distinct) - 1))
    upper = list(range(1, len(distinct) + 1))
    length = [1] * n
    left = list(range(-1, n - 1))  # a position before which all that lies between is settled
    settled = bytearray(n)
    now = len(distinct) - 1
    upper[now:] = [-1] * (len(upper) - now)
    while now >= 0:
        own = [i for i in members[now] if group[i] == now]
        members[now] = []
        for i in own:
            settled[i] = 1
        taken: dict[int, int] = {}
        for i in own:
            j = left[i]
            while j >= 0 and settled[j]:
                left[i] = j = left[j]
            if j >= 0:
                taken[j] = taken.get(j, 0) + 1
        if taken:
            size = length[own[0]]
            moved: dict[tuple[int, int], list[int]] = {}
            for j, times in taken.items():
                length[j] += times * size
                moved.setdefault((times, group[j]), []).append(j)
            for (_, old), those in sorted(moved.items(), reverse=True) if len(moved) > 1 else moved.items():
                new, above = len(members), upper[old]
                members.append(those)
                lower.append(old)
                upper.append(above)
                upper[old] = new
                lower[above] = new
                for j in those:
                    group[j] = new
        now = lower[now]
    return length


def block_names(text: np.ndarray, longest: int) -> list[np.ndarray]:
    """For 1, 2, 4, ... up to ``longest`` words: one number for each text of a block, by its start."""
    names = [text]
    while (size := 1 << len(names)) <= longest:
        before, half = names[-1], size // 2
        n = len(text) - size + 1
        pairs = before[:n] * (before.max() + 1) + before[half:half + n]
        own = np.unique(pairs, return_inverse=True)[1]
        names.append(np.concatenate((own, n + np.arange(len(text) - n))))  # blocks over the end equal no other
    return names


def common_extension(names: list[np.ndarray], a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
    """How many words are equal from ``a`` and ``b`` on, forwards (``step`` 1) or backwards (-1)."""
    n, total = len(names[0]), np.zeros(len(a), np.int64)
    for level in range(len(names) - 1, -1, -1):
        size = 1 << level
        for _ in range(2 if level == len(names) - 1 else 1):
            x, y = (a + total, b + total) if step > 0 else (a - total - size + 1, b - total - size + 1)
            inside = (x >= 0) & (y + size <= n)
            equal = names[level][np.where(inside, x, 0)] == names[level][np.where(inside, y, 0)]
            total += size * (inside & equal)
    return total
