"""Score texts with an n-gram model kept in Elias-Fano form.

The model has every run of up to ``order`` words of the training text.  Each length
is smoothed by the next shorter one, down to single words.  Runs are named by
hashes and dealt by them, so no machine ever holds the whole model or all runs
that begin with one word.

Texts are scored in blocks.  A block asks for each of its runs once, with how often
it has it itself; the task that has a range of hashes adds these up and answers
with the totals.  How often a context occurs is the count of a run one word shorter.
"""

import os
import tempfile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewatch.llm.scratch import written
from casewatch.llm.textbytes import LOWER_ASCII, NOT_WHITE_SPACE, U, Words, combine, slices, text_bytes

ORDER = 3
STRENGTH = 30.0  # occurrences of a context at which its own counts weigh as much as the shorter context
END = np.int64(0)  # closes every text
START = U(1)  # stands before its first word

_KEY_BITS = 56
# Blocks of text for each range of hashes.
BLOCKS_PER_RANGE = 8

# For each byte: how many ones it has, and the place of each of them from the left.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)
_ONES = _BITS.sum(axis=1, dtype=np.int64)
_PLACE_OF_ONE = np.argsort(1 - _BITS.astype(np.int64), axis=1, kind="stable")


class MonotoneSequence:
    """An ascending sequence in Elias-Fano form, in two memory-mapped files.

    Low bits are stored as whole bytes; high parts as a bitmap with a one for each
    value, after as many zeros as the high part has grown.
    """

    def __init__(self, values: np.ndarray, path: str):
        self.size = len(values)
        top = int(values[-1]) if self.size else 0
        self.low_bytes = min(7, -(-max(0, (top // max(1, self.size)).bit_length()) // 8))
        shift = U(8 * self.low_bytes)
        low = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :self.low_bytes]
        ones = (values.astype(U) >> shift).astype(np.int64) + np.arange(self.size)
        bits = np.zeros(int(ones[-1]) + 1 if self.size else 1, np.uint8)
        bits[ones] = 1
        bitmap = np.packbits(bits)
        self.high = _mapped(bitmap, f"{path}.high")
        self.low = _mapped(low, f"{path}.low")
        self.before = np.cumsum(_ONES[bitmap]) - _ONES[bitmap]

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        byte = np.searchsorted(self.before, at, "right") - 1
        place = _PLACE_OF_ONE[self.high[byte], at - self.before[byte]]
        low = np.zeros((len(at), 8), np.uint8)
        low[:, :self.low_bytes] = self.low[at]
        return ((byte * 8 + place - at) << (8 * self.low_bytes)) | low.view("<i8").ravel()

    def find(self, first: np.ndarray, last: np.ndarray, value: np.ndarray) -> np.ndarray:
        """Place of each value between ``first`` and ``last`` (exclusive); -1 where it is missing."""
        low, high = first.copy(), last.copy()
        while len(going := np.flatnonzero(low < high)):
            middle = (low[going] + high[going]) // 2
            less = self[middle] < value[going]
            low[going[less]] = middle[less] + 1
            high[going[~less]] = middle[~less]
        found = np.full(len(value), -1)
        inside = np.flatnonzero(low < last)
        same = self[low[inside]] == value[inside]
        found[inside[same]] = low[inside[same]]
        return found


def _mapped(array: np.ndarray, path: str) -> np.ndarray:
    if not array.size:
        return array
    array.tofile(path)
    return np.memmap(path, array.dtype, "r", shape=array.shape)


class Level:
    """The runs of one length in one range of hashes, with their counts."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, path: str):
        self.least, self.most = (int(keys[0]), int(keys[-1])) if len(keys) else (0, -1)
        keys = keys - self.least
        self.shift = max(0, (self.most - self.least).bit_length() - max(1, len(keys)).bit_length())
        edges = np.arange(((self.most - self.least) >> self.shift) + 2)
        self.begin = np.searchsorted(keys >> self.shift, edges)
        self.keys = MonotoneSequence(keys, f"{path}-keys")
        self.counts = _mapped(counts.astype(np.min_scalar_type(int(counts.max(initial=0)))), f"{path}-counts")

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        """Count of each run; 0 where it is missing."""
        out = np.zeros(len(keys), np.int64)
        inside = np.flatnonzero((keys >= self.least) & (keys <= self.most))
        wanted = keys[inside] - self.least
        near = wanted >> self.shift
        at = self.keys.find(self.begin[near], self.begin[near + 1], wanted)
        out[inside[at >= 0]] = self.counts[at[at >= 0]]
        return out


def _token_rows(column: pa.Array):
    """Token hashes of a slice of texts, each text closed by ``END``, with the texts' bounds."""
    data, offsets = text_bytes(column)
    for a, b in slices(offsets):
        words = Words(LOWER_ASCII[data[offsets[a]:offsets[b]]], offsets[a:b + 1] - offsets[a], NOT_WHITE_SPACE)
        hashes = words.hashes.view(np.int64)
        yield a, b, np.insert(hashes, words.bounds[1:], END), words.bounds + np.arange(b - a + 1)


def _runs(tokens: np.ndarray, bounds: np.ndarray, order: int):
    """For each length, the places where runs of it end, and their keys; ``START`` counts as a word in front."""
    offset = np.arange(len(tokens)) - np.repeat(bounds[:-1], np.diff(bounds))
    hashes = combine([tokens.view(U)])
    yield np.arange(len(tokens)), (hashes >> U(64 - _KEY_BITS)).view(np.int64)
    for size in range(2, order + 1):
        before = np.concatenate(([START], hashes[:-1]))
        before[offset == 0] = START
        hashes = combine([before, tokens.view(U)])
        at = np.flatnonzero(offset >= size - 2)
        yield at, (hashes[at] >> U(64 - _KEY_BITS)).view(np.int64)


def _planes(numbers: np.ndarray) -> bytes:
    """Numbers from 0 on in as few bytes as the largest needs, all last bytes first, compressed.

    The first bytes are mostly zero and small counts take a bit or two, which Spark's
    own faster compression of shuffled rows doesn't find.
    """
    width = max(1, -(-int(numbers.max(initial=0)).bit_length() // 8))
    planes = numbers.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()
    return bytes([width]) + len(numbers).to_bytes(4) + pa.compress(planes, "zstd", asbytes=True)


def _numbers(packed: bytes) -> np.ndarray:
    width, size = packed[0], int.from_bytes(packed[1:5])
    planes = pa.decompress(packed[5:], width * size, "zstd", asbytes=True)
    numbers = np.zeros((size, 8), np.uint8)
    numbers[:, :width] = np.frombuffer(planes, np.uint8).reshape(width, size).T
    return numbers.view("<i8").ravel()


def _packed(keys: np.ndarray) -> bytes:
    """Ascending keys as the first one and the differences."""
    return keys[:1].tobytes() + _planes(np.diff(keys))


def _unpacked(packed: bytes) -> np.ndarray:
    return np.cumsum(np.concatenate((np.frombuffer(packed, np.int64, 1), _numbers(packed[8:]))))


def _closed(texts: pa.Array) -> bytes:
    """Texts as one compressed piece: they are written and shuffled, and plain rows take more space."""
    batch, out = pa.record_batch([texts], names=["text"]), pa.BufferOutputStream()
    with pa.ipc.new_stream(out, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_batch(batch)
    return out.getvalue().to_pybytes()


def _opened(closed: pa.Scalar) -> pa.Array:
    return pa.ipc.open_stream(closed.as_buffer()).read_next_batch().column(0)


def _text_blocks(batches):
    """Texts that are scored together, in one row."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(2))
        for a, b in slices(offsets):
            ends = pa.array([0, b - a], pa.int32())
            ids, learn = (pa.ListArray.from_arrays(ends, pa.concat_arrays([c[a:b]])) for c in batch.columns[:2])
            yield pa.RecordBatch.from_arrays([ids, learn, pa.array([_closed(batch.column(2)[a:b])], pa.binary())],
                                             names=["ids", "learn", "texts"])


def _questions(order: int, parts: int):
    """The distinct runs of each block by range of hashes, and how often its training texts have them."""

    def run(batches):
        for batch in batches:
            for k in range(len(batch)):
                learn = batch.column(1)[k].values.to_numpy(zero_copy_only=False).astype(bool)
                for _, _, tokens, bounds in _token_rows(_opened(batch.column(2)[k])):
                    learned = np.repeat(learn, np.diff(bounds))
                    for size, (at, keys) in enumerate(_runs(tokens, bounds, order), 1):
                        by_key = np.argsort(keys)
                        keys = keys[by_key]
                        first = np.flatnonzero(np.diff(keys, prepend=-1))
                        if not len(first):
                            continue
                        counts = np.add.reduceat(learned[at][by_key].astype(np.int32), first)
                        keys = keys[first]
                        part = ((keys >> (_KEY_BITS - 32)) * parts) >> 32
                        own, edges = np.unique(part, return_index=True)
                        cuts = list(zip(edges, np.append(edges[1:], len(keys)), strict=True))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(own.astype(np.int32)), pa.array(np.full(len(own), batch.column(0)[k].as_py())),
                             pa.array(np.full(len(own), size, np.int32)),
                             pa.array([_packed(keys[a:b]) for a, b in cuts], pa.binary()),
                             pa.array([_planes(counts[a:b]) for a, b in cuts], pa.binary())],
                            names=["part", "block", "size", "keys", "counts"])

    return run


def _answers(batches):
    """Add up the counts of one range of hashes and tell each block those of its runs.

    A row without block has the number of all words there, and of distinct ones.
    """
    asked = {}
    for batch in batches:
        for part, block, size, keys, counts in zip(*batch.columns, strict=True):
            asked.setdefault(size.as_py(), []).append(
                (part.as_py(), block.as_py(), keys.as_py(), counts.as_py()))
    for size in sorted(asked):
        # A folder for each length, so that only one is on disk at a time.
        with tempfile.TemporaryDirectory(prefix="ngrams-") as folder:
            rows = asked.pop(size)
            counts = np.concatenate([_numbers(r[3]) for r in rows])
            keys = np.concatenate([_unpacked(r[2]) for r in rows])[counts > 0]
            order = np.argsort(keys)
            keys, counts = keys[order], counts[counts > 0][order].astype(np.int64)
            first = np.flatnonzero(np.diff(keys, prepend=-1))
            totals = np.add.reduceat(counts, first) if len(first) else counts
            level = Level(keys[first], totals, os.path.join(folder, str(size)))
            del keys, counts, order
            if size == 1:
                rows.append((None, None, None, _planes(np.array([totals.sum(), len(totals)]))))
            told = [_planes(level[_unpacked(r[2])]) if r[2] else r[3] for r in rows]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.int64()),
                 pa.array([size] * len(rows), pa.int32()), pa.array(told, pa.binary())],
                names=["part", "block", "size", "counts"])
            del level, rows, told


def probabilities(counts: list[np.ndarray], bounds: np.ndarray, total: int, kinds: int, strength: float):
    """For each length of context, the probability of every token.

    ``counts`` has for each length how often the run that ends at a token occurs.
    """
    offset = np.arange(len(counts[0])) - np.repeat(bounds[:-1], np.diff(bounds))
    own = (counts[0] + 1) / (total + kinds + 1)
    yield own
    for size in range(2, len(counts) + 1):
        context = np.concatenate(([0], counts[size - 2][:-1]))
        if size == 2:  # as many texts begin as end
            context[bounds[:-1]] = counts[0][bounds[1:] - 1]
        own = np.where(offset >= size - 2, (counts[size - 1] + strength * own) / (context + strength), own)
        yield own


def _scores(order: int, total: int, kinds: int, strength: float):
    def run(batches):
        for batch in batches:
            for k in range(len(batch)):
                answers = _by_size(batch.column(2)[k].values, order)
                for _, _, tokens, bounds in _token_rows(_opened(batch.column(1)[k])):
                    counts = []
                    for (at, keys), told in zip(_runs(tokens, bounds, order), answers, strict=True):
                        counts.append(np.zeros(len(tokens), np.int64))
                        counts[-1][at] = told[np.unique(keys, return_inverse=True)[1]]
                    shares = list(probabilities(counts, bounds, total, kinds, strength))
                    sums = [np.add.reduceat(x, bounds[:-1]) for x in (
                        (counts[0] > 0).astype(np.int64), np.log10(shares[0]), np.log10(shares[-1]))]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0)[k].values, pa.array(np.diff(bounds)), *map(pa.array, sums)],
                        names=["doc_id", "n_tokens", "n_known", "base_score", "score"])

    return run


def _by_size(answers: pa.StructArray, order: int) -> list[np.ndarray]:
    """The counts of a block's runs in order of their keys, for each length."""
    size, part = (answers.field(c).to_numpy() for c in ("size", "part"))
    counts = answers.field("counts")
    return [np.concatenate([np.zeros(0, np.int64), *(
        _numbers(counts[int(k)].as_py()) for k in np.lexsort((part, size)) if size[k] == wanted)])
        for wanted in range(1, order + 1)]


def score_texts(docs: DataFrame, learn: Column, text: str = "text", doc_id: str = "doc_id",
                order: int = ORDER, strength: float = STRENGTH) -> DataFrame:
    """Per row of ``docs``: ``doc_id, n_tokens, n_known, train_tokens, base_score, score``.

    The model learns from the rows where ``learn`` is true.  Tokens are runs without
    ASCII white space, A-Z in lower case, and one end per text; null is an empty
    text.  ``base_score`` sums the decimal logarithms of the single-word
    probabilities, one added to each count; ``score`` is that of the whole model,
    which looks at up to ``order - 1`` words before each.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(learn, F.lit(False)).alias("learn"),
                       F.col(text).alias("text"))
    blocks = written(rows.mapInArrow(_text_blocks, "ids array<long>, learn array<boolean>, texts binary")
                     .select(F.monotonically_increasing_id().alias("block"), "*"), "text-blocks")
    # What one task adds up stays the same as the text grows.
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), blocks.count() // BLOCKS_PER_RANGE)
    answers = written(
        blocks.select("block", "learn", "texts")
        .mapInArrow(_questions(order, parts), "part int, block long, size int, keys binary, counts binary")
        .repartitionById(parts, F.col("part"))
        .mapInArrow(_answers, "part int, block long, size int, counts binary"), "run-counts")
    words = [_numbers(bytes(r.counts)) for r in answers.filter("block IS NULL").collect()]
    total, kinds = np.sum(words, axis=0).tolist() if words else (0, 0)
    told = (answers.filter("block IS NOT NULL").groupBy("block")
            .agg(F.collect_list(F.struct("size", "part", "counts")).alias("answers")))
    return (blocks.join(told, "block").select("ids", "texts", "answers")
            .mapInArrow(_scores(order, total, kinds, strength),
                        "doc_id long, n_tokens long, n_known long, base_score double, score double")
            .select("doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
                    "base_score", "score"))
