"""Byte-level numpy helpers over Arrow text columns.

Whole columns are handled as one UTF-8 buffer with document offsets, so no
Python string is built per document.  Hashes are polynomials modulo 2**64 over
prefix sums: the hash of any byte range costs one subtraction and one multiply.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa

U = np.uint64
# Bytes handled at once inside a task: bounds the working arrays (about ten times this).
SLICE_BYTES = 1 << 21

# Long words with equal polynomial hashes can be written down, whatever the base is.
LONG_WORD = 32

_BASE = 0xD1342543DE82EF95  # odd and 5 modulo 8: its powers repeat as late as possible
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = (np.ones(1, U), np.ones(1, U))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every output bit depends on all input bits."""
    x = x ^ (x >> U(32))
    x = x * U(0xD6E8FEB86659FD93)
    x = x ^ (x >> U(32))
    x = x * U(0xD6E8FEB86659FD93)
    return x ^ (x >> U(32))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=U))
LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[ord("A"):ord("Z") + 1] += 32


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``n`` powers of the hash base, and of its inverse."""
    global _powers
    if len(_powers[0]) < n:
        made = []
        for base in (_BASE, _INVERSE):
            values = np.full(max(n, SLICE_BYTES + 1), base, U)
            values[0] = 1
            made.append(np.cumprod(values, dtype=U))
        _powers = (made[0], made[1])
    return _powers


def sequence_hashes(values: np.ndarray) -> np.ndarray:
    """Hashes of the first 0, 1, ... ``len(values)`` values, which are 64-bit hashes themselves."""
    out = np.zeros(len(values) + 1, U)
    np.cumsum(values * powers(len(values) + 1)[0][:len(values)], out=out[1:])
    return out


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Hashes of the first 0, 1, ... ``len(data)`` bytes."""
    return sequence_hashes(_BYTE_VALUES[data])


def range_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each range of bytes or values; equal ones give equal hashes wherever they lie."""
    return mix((prefix[ends] - prefix[starts]) * powers(len(prefix))[1][starts])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and its ``len + 1`` document offsets; null counts as empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of documents of at most ``limit`` bytes together, or one longer document."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


class Words:
    """The words of some documents: byte ranges, hashes, and each document's word range.

    Words also end at the byte offsets in ``breaks``.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray,
                 breaks: np.ndarray | tuple = ()):
        inside = word_bytes[data]
        edges = np.zeros(len(data) + 1, bool)
        edges[offsets] = True  # a document's end also ends its last word
        edges[np.asarray(breaks, np.int64)] = True
        begins = inside & np.concatenate(([True], ~inside[:-1])) if len(data) else inside
        begins = begins | (inside & edges[:-1])
        stops = inside & np.concatenate((~inside[1:], [True])) if len(data) else inside
        stops = stops | (inside & edges[1:])
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(stops) + 1
        self.bounds = np.searchsorted(self.starts, offsets)
        self.hashes = range_hashes(prefix_hashes(data), self.starts, self.ends)
        for k in np.flatnonzero(self.ends - self.starts > LONG_WORD):
            word = data[self.starts[k]:self.ends[k]].tobytes()
            self.hashes[k] = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Word position and hash of each run of ``size`` words that lies in one document."""
        n = len(self.starts) - size + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, U)
        stop = np.repeat(self.bounds[1:], np.diff(self.bounds))
        at = np.flatnonzero(stop[:n] >= np.arange(size, n + size))
        return at, combine([self.hashes[at + k] for k in range(size)])


def combine(parts: list[np.ndarray]) -> np.ndarray:
    """One hash for each sequence of hashes; order and length matter."""
    total = np.full(len(parts[0]), U(len(parts)))
    for part in parts:
        total = total * U(_BASE) + part
    return mix(total)


def byte_class(excluded: str) -> np.ndarray:
    """Table of the bytes that belong to words: all but the ``excluded`` ASCII characters."""
    table = np.ones(256, bool)
    table[[ord(c) for c in excluded]] = False
    return table


WHITE_SPACE = " \t\n\v\f\r"
NOT_WHITE_SPACE = byte_class(WHITE_SPACE)
# Lower-case letters, digits and everything beyond ASCII.
LETTERS_AND_DIGITS = byte_class("".join(map(chr, [*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])))
