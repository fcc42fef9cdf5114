"""Language identification by rank-order profiles of character n-grams.

A profile lists the most frequent n-grams (one to three characters) of a
language, most frequent first.  A text gets the language whose profile is
nearest by out-of-place distance: the sum, over the text's own most frequent
n-grams, of how far each one's rank lies from its rank in the profile.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROFILE_SIZE = 300
MAX_LANGUAGES = 10_000
UNKNOWN = "und"

_GAP = 1  # stands for any run of characters that aren't letters
_letters: np.ndarray | None = None


def _letter_table() -> np.ndarray:
    """Lower-case code point of each letter, ``_GAP`` for every other character."""
    global _letters
    if _letters is None:
        table = np.full(0x110000, _GAP, np.uint32)
        for code in range(0x110000):
            char = chr(code)
            if char.isalpha():
                table[code] = ord(char.lower()[0])
        _letters = table
    return _letters


def ngrams(text: str) -> np.ndarray:
    """Codes of all n-grams of the text's words, each word framed by gaps; empty without letters."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    chars = np.concatenate(([_GAP], _letter_table()[codes], [_GAP])).astype(np.uint64)
    keep = np.ones(len(chars), bool)
    keep[1:] = (chars[1:] != _GAP) | (chars[:-1] != _GAP)
    chars = chars[keep]
    if len(chars) < 3:
        return np.zeros(0, np.uint64)
    letter = chars != _GAP
    pairs = (chars[:-1] << np.uint64(21)) | chars[1:]
    triples = ((pairs[:-1] << np.uint64(21)) | chars[2:])[letter[1:-1]]
    return np.concatenate((chars[letter], pairs, triples))


def _ranked(codes: np.ndarray, size: int) -> np.ndarray:
    """The most frequent codes, most frequent first; ties by code."""
    values, counts = np.unique(codes, return_counts=True)
    if len(values) > size:  # all that tie with the last place still take part
        least = np.partition(counts, len(counts) - size)[len(counts) - size]
        values, counts = values[counts >= least], counts[counts >= least]
    return values[np.lexsort((values, -counts))][:size]


def fit_profiles(docs: DataFrame, text: str = "text", language: str = "lang",
                 size: int = PROFILE_SIZE) -> dict[str, np.ndarray]:
    """Learn one profile per language from every row with a language.

    n-grams are counted inside the tasks and summed by Spark; only the ``size``
    first n-grams of each language reach the driver.  Rows with null text or
    language teach nothing.
    """

    def count(batches):
        totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            held: dict[str, list[np.ndarray]] = {}
            for label, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                held.setdefault(label, []).append(ngrams(value.as_py()))
                if sum(map(len, held[label])) > 1 << 20:
                    _add(totals, label, held.pop(label))
            for label, parts in held.items():
                _add(totals, label, parts)
        for label, (codes, counts) in totals.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([label] * len(codes), pa.string()), pa.array(codes.astype(np.int64)),
                 pa.array(counts)], names=["lang", "code", "n"])

    labelled = docs.select(F.col(language).cast("string").alias("lang"),
                           F.col(text).alias("text")).dropna()
    counts = (labelled.mapInArrow(count, "lang string, code long, n long")
              .groupBy("lang", "code").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "code")
    top = (counts.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= size)
           .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("rank", "code"))).alias("top")))
    rows = top.limit(MAX_LANGUAGES + 1).collect()
    if len(rows) > MAX_LANGUAGES:
        raise ValueError(f"over {MAX_LANGUAGES} languages: is {language} a language column?")
    return {r.lang: np.array([x.code for x in r.top], np.uint64)
            for r in sorted(rows, key=lambda r: r.lang)}


def _add(totals, label, parts):
    codes, counts = np.unique(np.concatenate(parts), return_counts=True)
    if label in totals:
        old, n = totals[label]
        codes, where = np.unique(np.concatenate((old, codes)), return_inverse=True)
        counts = np.bincount(where, np.concatenate((n, counts)), len(codes)).astype(np.int64)
    totals[label] = codes, counts


def predict_language(text: Column, profiles: dict[str, np.ndarray],
                     size: int = PROFILE_SIZE) -> Column:
    """A struct ``(language, score)`` for each text, from the whole text.

    The score is 1 for a text ranked just like the profile and 0 for one that
    shares no n-gram with it.  Texts that are null or have no letter get ``und``
    and 0; if no language was learned, all others get null and 0.  Ties go to the
    language that sorts first.
    """
    names = sorted(profiles)
    known = np.unique(np.concatenate([np.zeros(0, np.uint64), *profiles.values()]))
    ranks = np.full((len(names), len(known) + 1), -1, np.int64)
    for row, name in enumerate(names):
        ranks[row, np.searchsorted(known, profiles[name])] = np.arange(len(profiles[name]))

    @F.arrow_udf("language string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        languages, scores = [], []
        for value in texts:
            codes = _ranked(ngrams(value.as_py() or ""), size)
            if not len(codes) or not names:
                languages.append(None if len(codes) else UNKNOWN)
                scores.append(0.0)
                continue
            at = np.searchsorted(known, codes)
            at[at < len(known)] = np.where(known[at[at < len(known)]] == codes[at < len(known)],
                                           at[at < len(known)], len(known))
            found = ranks[:, at]
            far = np.where(found < 0, size, np.abs(found - np.arange(len(codes)))).sum(axis=1)
            best = int(far.argmin())
            languages.append(names[best])
            scores.append(1 - float(far[best]) / (size * len(codes)))
        return pa.StructArray.from_arrays([pa.array(languages, pa.string()),
                                           pa.array(scores, pa.float64())], names=["language", "score"])

    return predict(text)
