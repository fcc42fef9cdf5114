"""Find benchmark passages in documents by a prefix-filtered set join.

A benchmark item is cut into windows of consecutive words.  The shingles of a
window are ordered by rarity; as a window must be contained whole, its rarest
shingle is a necessary prefix, so only documents with that shingle can hold the
window.  The place of the shingle and the room left in the document bound where
the window could lie, and there it is compared word by word.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewatch.llm.textbytes import (LETTERS_AND_DIGITS, LOWER_ASCII, U, Words, combine, slices,
                                     text_bytes)

WINDOW_WORDS = 13
SHINGLE_WORDS = 4
# Benchmark text for one index; a larger benchmark is split into several, used one after the other.
INDEX_BYTES = 64 << 20


@dataclass
class WindowIndex:
    """The distinct windows of some items, sorted by the shingle that must occur."""

    keys: np.ndarray     # rarest shingle of each window, ascending
    place: np.ndarray    # words before that shingle in the window
    size: np.ndarray     # words in the window
    words: np.ndarray    # where the window's word hashes start in ``hashes``
    hashes: np.ndarray   # word hashes of all items
    item: np.ndarray     # row of ``items`` that has the window
    items: list[str]


def build_index(items: list[tuple[str, str]], window: int = WINDOW_WORDS) -> WindowIndex:
    """Index ``(item id, text)`` pairs; items without words have no window."""
    data, offsets = text_bytes(pa.array([t for _, t in items], pa.large_string()))
    words = Words(LOWER_ASCII[data], offsets, LETTERS_AND_DIGITS)
    starts, sizes, owners = [], [], []
    for row, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:], strict=True)):
        if b > a:
            own = np.arange(a, max(a + 1, b - window + 1))
            starts.append(own)
            sizes.append(np.full(len(own), min(window, b - a)))
            owners.append(np.full(len(own), row))
    none = np.zeros(0, np.int64)
    starts, sizes, owners = (np.concatenate([none, *x]) for x in (starts, sizes, owners))
    keys, place = np.zeros(len(starts), U), np.zeros(len(starts), np.int64)
    for size in np.unique(sizes):
        own = np.flatnonzero(sizes == size)
        width = min(SHINGLE_WORDS, int(size))
        # A shingle for each place in the window: rows are windows.
        shingles = np.stack([combine([words.hashes[starts[own] + k + j] for j in range(width)])
                             for k in range(int(size) - width + 1)], axis=1)
        values, where, counts = np.unique(shingles, return_inverse=True, return_counts=True)
        rarity = counts[where.reshape(shingles.shape)]
        # Of equally rare ones the smallest hash, so that neighbouring windows share their key.
        rarest = np.where(rarity == rarity.min(axis=1, keepdims=True), shingles,
                          U(0xFFFFFFFFFFFFFFFF)).argmin(axis=1)
        keys[own], place[own] = shingles[np.arange(len(own)), rarest], rarest
    order = np.argsort(keys, kind="stable")
    return WindowIndex(keys[order], place[order], sizes[order], starts[order], words.hashes,
                       owners[order], [i for i, _ in items])


def find_windows(index: WindowIndex, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, end and item row of each occurrence of an indexed window."""
    stop = np.repeat(words.bounds[1:], np.diff(words.bounds))
    first = np.repeat(words.bounds[:-1], np.diff(words.bounds))
    found = []
    for width in range(1, SHINGLE_WORDS + 1):
        # Windows shorter than a shingle are keyed by all of their words.
        own = np.flatnonzero(np.minimum(index.size, SHINGLE_WORDS) == width)
        if not len(own):
            continue
        keys = index.keys[own]
        at, shingles = words.shingles(width)
        low = np.searchsorted(keys, shingles)
        hit = np.flatnonzero(keys[np.minimum(low, len(keys) - 1)] == shingles)
        low = low[hit]
        many = np.searchsorted(keys, shingles[hit], "right") - low
        position = np.repeat(at[hit], many)
        entry = own[np.repeat(low, many) + np.arange(len(position)) - np.repeat(np.cumsum(many) - many, many)]
        begin = position - index.place[entry]
        room = (begin >= first[position]) & (begin + index.size[entry] <= stop[position])
        begin, entry = begin[room], entry[room]
        same = np.ones(len(begin), bool)
        for k in range(int(index.size.max())):
            check = np.flatnonzero(same & (index.size[entry] > k))
            same[check] = words.hashes[begin[check] + k] == index.hashes[index.words[entry[check]] + k]
        found.append((begin[same], begin[same] + index.size[entry[same]], index.item[entry[same]]))
    if not found:
        return (np.zeros(0, np.int64),) * 3
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _item_blocks(items: DataFrame, text: str, item_id: str, limit: int) -> list[WindowIndex]:
    """Indexes over at most about ``limit`` bytes of items each."""
    blocks, held, size = [], [], 0
    rows = items.select(F.col(item_id).cast("string"), F.col(text)).dropna()
    for row in rows.toLocalIterator():  # one partition at a time
        if held and size + len(row[1]) > limit:
            blocks.append(build_index(held))
            held, size = [], 0
        held.append((row[0], row[1]))
        size += len(row[1])
    return [*blocks, build_index(held)]


def contamination(text: Column, items: DataFrame, item_text: str = "text", item_id: str = "item_id",
                  index_bytes: int = INDEX_BYTES) -> Column:
    """A struct ``(n_words, n_hit, items)`` for each whole text.

    ``n_hit`` counts the words inside any occurrence of an item's window, and
    ``items`` lists the ids of items with such windows, sorted.  Null texts have
    no words.  Items with null id or text, or without words, match nothing.

    The index of one broadcast covers at most ``index_bytes`` of benchmark text;
    beyond that, several are read one after the other for each batch of texts.
    """
    from pyspark.sql import SparkSession

    context = SparkSession.active().sparkContext
    blocks = [context.broadcast(b) for b in _item_blocks(items, item_text, item_id, index_bytes)]

    @F.arrow_udf("n_words long, n_hit long, items array<string>")
    def scan(texts: pa.Array) -> pa.Array:
        data, offsets = text_bytes(texts)
        n_words, n_hit = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
        items: list[list[str]] = [[] for _ in range(len(texts))]
        for a, b in slices(offsets):
            own = offsets[a:b + 1] - offsets[a]
            words = Words(LOWER_ASCII[data[offsets[a]:offsets[b]]], own, LETTERS_AND_DIGITS)
            n_words[a:b] = np.diff(words.bounds)
            cover = np.zeros(len(words.starts) + 1, np.int64)
            for block in blocks:
                begin, end, item = find_windows(block.value, words)
                np.add.at(cover, begin, 1)
                np.add.at(cover, end, -1)
                doc = np.searchsorted(words.bounds, begin, "right") - 1
                for d, i in np.unique(np.stack([doc, item]), axis=1).T.tolist():
                    items[a + d].append(block.value.items[i])
                if len(blocks) > 1:
                    block.__dict__.pop("_value", None)  # read again from its file when needed
            hits = np.concatenate(([0], np.cumsum(np.cumsum(cover[:-1]) > 0)))
            n_hit[a:b] = hits[words.bounds[1:]] - hits[words.bounds[:-1]]
        return pa.StructArray.from_arrays(
            [pa.array(n_words), pa.array(n_hit),
             pa.array([sorted(set(x)) for x in items], pa.list_(pa.string()))],
            names=["n_words", "n_hit", "items"])

    return scan(text)


def is_contaminated(found: Column, one_in: int = 20) -> Column:
    """True where at least one word, and one in ``one_in`` words, lies in a benchmark window."""
    return (found["n_hit"] > 0) & (one_in * found["n_hit"] >= found["n_words"])
