"""Byte-pair encoding with reuse of content-defined chunks.

Texts are cut where a rolling hash of the last bytes says so, hence passages
that documents share fall into the same chunks, and each worker encodes such a
chunk once.  A cut may split a word, so a chunk keeps the ragged text at both
ends: joining two chunks encodes the text around the cut anew, from the last
place before it to the first place after it where tokens are sure to break.
The ids agree with encoding the whole text at once.
"""

import re
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from casewatch.llm.textbytes import U, mix, powers, prefix_hashes, text_bytes

WINDOW_BYTES = 24
CHUNK_BYTES = 512
CACHED_CHUNKS = 20_000
CACHED_PIECES = 300_000
WAITING_CHARS = 1 << 20
JOINED_PIECES = 200

# Unicode white space.  Byte-level tokenizers split words there, so tokens never
# reach from another character into the white space after it.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_SPACES = frozenset(re.findall(f"[{_SPACE}]", "".join(map(chr, range(0x3001)))))
_PIECE = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
_FIRST_BREAK = re.compile(f"[^{_SPACE}](?=[{_SPACE}])")
_LAST_BREAK = re.compile(f"(?s:.*)[^{_SPACE}](?=[{_SPACE}])")


class _Stretch:
    """Text that starts and ends where tokens break, then its ids as 32-bit numbers."""

    __slots__ = ("ids", "text")

    def __init__(self, text: str):
        self.text, self.ids = text, b""


class ChunkEncoder:
    """Encodes texts with one tokenizer, remembering chunks and the pieces between white space.

    New stretches wait until there is enough text to encode all their new pieces at once.
    With ``sizes``, the bytes of each token, many pieces are encoded as one text.
    """

    def __init__(self, encode_batch: Callable[[list[str]], list[list[int]]], sizes: np.ndarray | None = None):
        self._encode_batch = encode_batch
        self._sizes = sizes
        self._chunks: dict[bytes, tuple[str, _Stretch | None, str]] = {}
        self._pieces: dict[str, bytes] = {}
        self._waiting: list[_Stretch] = []
        self._waiting_chars = 0

    def _stretch(self, text: str) -> _Stretch:
        self._waiting.append(found := _Stretch(text))
        self._waiting_chars += len(text)
        if self._waiting_chars > WAITING_CHARS:
            self._encode_waiting()
        return found

    def _encode_waiting(self) -> None:
        pieces = [_PIECE.findall(s.text) for s in self._waiting]
        known = self._pieces
        if missing := set().union(*pieces).difference(known):
            if len(known) + len(missing) > CACHED_PIECES:
                known.clear()
                missing = set().union(*pieces)
            joined = self._encode_joined(missing) if self._sizes is not None else {}
            known.update(joined)
            alone = list(missing.difference(joined))
            known.update((p, np.array(ids, np.int32).tobytes())
                         for p, ids in zip(alone, self._encode_batch(alone), strict=True))
        for stretch, own in zip(self._waiting, pieces, strict=True):
            stretch.text, stretch.ids = "", b"".join(map(known.__getitem__, own))
        self._waiting, self._waiting_chars = [], 0

    def _encode_joined(self, pieces: set[str]) -> dict[str, bytes]:
        """Ids of the pieces that can be encoded together, which saves most of the cost of a call.

        Tokens break between a piece that ends with a visible character and one that
        starts with white space.  The tokens' sizes tell which ids belong to which
        piece.  Where they don't add up, as with a tokenizer that changes texts first,
        there are none.
        """
        joined = [p for p in pieces if p[0] in _SPACES and p[-1] not in _SPACES]
        found = self._encode_batch(["".join(joined[k:k + JOINED_PIECES]) for k in range(0, len(joined), JOINED_PIECES)])
        ids = np.concatenate([np.zeros(0, np.int32), *(np.array(own, np.int32) for own in found)])
        stops = np.concatenate(([0], np.cumsum(self._sizes[ids])))
        wanted = np.cumsum([0, *(len(p.encode()) for p in joined)])
        ends = np.searchsorted(stops, wanted)
        if stops[-1] != wanted[-1] or (stops[ends] != wanted).any():
            return {}
        raw, ends = ids.tobytes(), (ends * ids.itemsize).tolist()
        return {p: raw[a:b] for p, a, b in zip(joined, ends[:-1], ends[1:], strict=True)}

    def _chunk(self, raw: bytes) -> tuple[str, _Stretch | None, str]:
        """Text up to the first safe break, the stretch from there to the last one, text after it.

        A chunk without a safe break is all ragged: it has no stretch.
        """
        found = self._chunks.get(raw)
        if found is None:
            text = raw.decode()
            found = text, None, ""
            if first := _FIRST_BREAK.search(text):
                start, stop = first.end(), _LAST_BREAK.match(text).end()
                found = text[:start], self._stretch(text[start:stop]), text[stop:]
            if len(self._chunks) >= CACHED_CHUNKS:
                self._chunks.clear()
            self._chunks[raw] = found
        return found

    def _stretches(self, raw: bytes, cuts: list[int]) -> list[_Stretch]:
        found, seam, start = [], [], 0
        for cut in [*cuts, len(raw)]:
            head, inner, tail = self._chunk(raw[start:cut])
            start = cut
            seam.append(head)
            if inner is not None:
                found += self._stretch("".join(seam)), inner
                seam = [tail]
        found.append(self._stretch("".join(seam)))
        return found

    def encode_all(self, texts: Iterable[tuple[bytes, list[int]]]) -> list[np.ndarray]:
        """Ids of each whole text, given with byte positions between characters to cut it at."""
        found = [self._stretches(raw, cuts) for raw, cuts in texts]
        self._encode_waiting()
        return [np.frombuffer(b"".join([s.ids for s in own]), np.int32) for own in found]

    def encode(self, raw: bytes, cuts: list[int]) -> np.ndarray:
        """Ids of one whole text."""
        return self.encode_all([(raw, cuts)])[0]


def chunk_cuts(data: np.ndarray, chunk: int = CHUNK_BYTES, window: int = WINDOW_BYTES) -> np.ndarray:
    """Positions where the hash of the last ``window`` bytes is small, never inside a character."""
    if len(data) <= window:
        return np.zeros(0, np.int64)
    prefix = prefix_hashes(data)
    rolling = mix((prefix[window:-1] - prefix[:-window - 1]) * powers(len(prefix))[1][:len(data) - window])
    cuts = np.flatnonzero(rolling < U((1 << 64) // chunk)) + window
    return cuts[(data[cuts] & 0xC0) != 0x80]


_workers: dict[str, tuple] = {}


def _worker(model: str) -> tuple:
    """The encoder and the table of token bytes, made once per Python worker and tokenizer."""
    if model not in _workers:
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker for each core
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(model)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        table = TokenTable(token_bytes(tokenizer))

        def encode_batch(texts: list[str]) -> list[list[int]]:
            return [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

        _workers[model] = ChunkEncoder(encode_batch, table.sizes), table
    return _workers[model]


def token_bytes(tokenizer) -> list[bytes]:
    """The bytes that each id stands for.

    Byte-level vocabularies write every byte as a printable character: printable
    Latin-1 bytes as themselves, the others in order from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(other)}
    special = {k: t.content.encode() for k, t in tokenizer.get_added_tokens_decoder().items()}
    vocabulary = {k: t for t, k in tokenizer.get_vocab().items()}
    return [special.get(k) or bytes(byte_of[c] for c in vocabulary.get(k, ""))
            for k in range(max(vocabulary, default=-1) + 1)]


class TokenTable:
    """The bytes of all tokens in one array, to decode many ids at once."""

    def __init__(self, tokens: list[bytes]):
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self._starts = np.cumsum(self.sizes) - self.sizes
        self._data = np.frombuffer(b"".join(tokens), np.uint8)

    def text(self, ids: np.ndarray) -> str:
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        places = np.repeat(self._starts[ids] - ends + sizes, sizes) + np.arange(sizes.sum())
        return self._data[places].tobytes().decode("utf-8", "replace")

    def texts(self, ids: np.ndarray, ends: np.ndarray) -> list[str]:
        """The text of each list of ids; ``ends`` are the lists' bounds in ``ids``."""
        return [self.text(ids[a:b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]


def _model(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_text(text: Column, tokenizer_file: str) -> Column:
    """Token ids (``array<int>``) of each whole text; null and empty texts have none.

    ``tokenizer_file`` is a byte-level BPE model of the ``tokenizers`` library on
    the driver's machine.  Strings of special tokens in a text become those tokens,
    none are added.
    """
    from pyspark.sql import SparkSession

    model = SparkSession.active().sparkContext.broadcast(_model(tokenizer_file))

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return _ids(texts, model.value)

    return encode(text)


def round_trip(text: Column, tokenizer_file: str) -> Column:
    """``ids`` as :func:`encode_text` gives them and the ``text`` decoded from them, encoding once."""
    from pyspark.sql import SparkSession

    model = SparkSession.active().sparkContext.broadcast(_model(tokenizer_file))

    @F.arrow_udf("struct<ids: array<int>, text: string>")
    def both(texts: pa.Array) -> pa.Array:
        ids = _ids(texts, model.value)
        decoded = _worker(model.value)[1].texts(ids.values.to_numpy(), ids.offsets.to_numpy())
        return pa.StructArray.from_arrays([ids, pa.array(decoded, pa.string())], ["ids", "text"])

    return both(text)


def _ids(texts: pa.Array, model: str) -> pa.ListArray:
    encoder = _worker(model)[0]
    data, offsets = text_bytes(texts)
    own = (data[start:end] for start, end in zip(offsets[:-1], offsets[1:], strict=True))
    ids = encoder.encode_all((text.tobytes(), chunk_cuts(text).tolist()) for text in own)
    ends = np.cumsum([0, *map(len, ids)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(
        np.concatenate(ids) if ids else np.zeros(0, np.int32), pa.int32()))


def decode_ids(ids: Column, tokenizer_file: str) -> Column:
    """The text of each ``array<int>`` of ids, special tokens included; null as no ids.

    Bytes that aren't UTF-8 become U+FFFD, as they can where ids were cut or made up.
    """
    from pyspark.sql import SparkSession

    model = SparkSession.active().sparkContext.broadcast(_model(tokenizer_file))

    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        lengths = np.array([len(row) if row.is_valid else 0 for row in column], np.int64)
        own = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        return pa.array(_worker(model.value)[1].texts(own, np.concatenate(([0], np.cumsum(lengths)))), pa.string())

    return decode(ids)
