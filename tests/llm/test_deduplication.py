"""De-duplication operators against brute force over all pairs, lines and byte windows."""

import re
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from casewatch.llm import exact_dedup, jaccard_join, line_dedup, repeated_passages
from tests.llm.conftest import TEXTS


def _plain(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_exact_copies(docs):
    groups = {}
    for i, t in TEXTS:
        groups.setdefault(_plain(t), []).append(i)
    expected = {(i, min(groups[_plain(t)]), len(groups[_plain(t)]), i == min(groups[_plain(t)])) for i, t in TEXTS}
    assert {tuple(r)[:4] for r in exact_dedup.exact_duplicates(docs).collect()} == expected
    kept = exact_dedup.drop_copies(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(min(g) for g in groups.values())


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.binary(max_size=3), st.none() | st.integers(0, 9)), max_size=60))
def test_spilled_buckets_find_the_same_groups(rows):
    # Few hash values, so different contents collide; no memory, so every bucket spills.
    records = [((h - 2) << 62, c, i, 1) for h, c, i in rows]
    found = {(h, c): (i, n) for h, c, i, n in exact_dedup.grace_groups(records, memory=0)}
    expected = {}
    for h, c, i, _ in records:
        least, n = expected.get((h, c), (None, 0))
        expected[h, c] = min((x for x in (least, i) if x is not None), default=None), n + 1
    assert found == expected


def _shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


def _components(sets, percent):
    found = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both, either = len(sets[a] & sets[b]), len(sets[a] | sets[b])
                if either and 100 * both >= percent * either:
                    found[a] = found[b] = min(found[a], found[b])
    return found


@pytest.mark.parametrize("size, percent", [(4, 85), (5, 80)])
def test_similar_groups(docs, size, percent):
    sets = {i: _shingles(t, size) for i, t in TEXTS}
    component = _components(sets, percent)
    found = jaccard_join.similar_groups(docs, size=size, percent=percent).collect()
    assert {tuple(r) for r in found} == {(i, len(sets[i]), component[i]) for i in sets}


@settings(max_examples=200, deadline=None)
@given(st.integers(1, 400), st.integers(50, 95), st.randoms(use_true_random=False))
def test_similar_sets_share_a_signature(n, percent, random):
    """Sets at the very edge of similarity always meet."""
    values = np.array([random.getrandbits(64) for _ in range(2 * n)], np.uint64)
    both = next(b for b in range(n + 1) if 100 * b >= percent * (2 * n - b))
    a, b = values[:n], np.concatenate((values[:both], values[n:2 * n - both]))
    shared = np.intersect1d(jaccard_join.signatures(a, percent), jaccard_join.signatures(b, percent))
    assert len(shared)


@pytest.mark.parametrize("least", [None, 5])
def test_repeated_lines(docs, least):
    seen, passages, expected = set(), {}, {}
    for i, t in sorted(TEXTS):
        t = t or ""
        words, gone = list(re.finditer(r"[\u3000-\u9fff]|[^ \t-\r\u3000-\u9fff]+", t)), np.zeros(len(t), bool)
        for k in range(len(words) - 49):
            if passages.setdefault(_plain(" ".join(w[0].lower() for w in words[k:k + 50])), i) != i:
                gone[words[k].start():words[k + 49].end()] = True
        lines, start = [], 0
        for line in t.split("\n"):
            key = " ".join(line.lower().split())
            long = len(key.replace(" ", "")) >= (least or 1)
            own = gone[start:start + len(line)] | (long and key in seen)
            pieces = ((cut, "".join(c for _, c in piece)) for cut, piece in groupby(zip(own, line), lambda c: c[0]))
            lines.append("".join(piece for cut, piece in pieces if not (cut and piece.strip())))
            seen |= {key} if long else set()
            start += len(line) + 1
        expected[i] = "\n".join(lines)
    rows = line_dedup.drop_repeated_lines(docs, least_run=1, **({"least_chars": least} if least else {})).collect()
    assert {r.doc_id: r.text for r in rows} == expected
    original = dict(TEXTS)
    for r in rows:
        assert all(original[r.doc_id][s.start:s.stop].strip() for s in r.removed)


def test_short_lines_and_lines_without_spaces_repeat(spark):
    lines = "Read more\n保留所有权利未经许可不得转载\n}"
    rows = line_dedup.drop_repeated_lines(spark.createDataFrame([(1, lines), (2, lines + "\nnew")], "doc_id long, text string"),
                                          least_run=1)
    assert {r.doc_id: (r.text, r.n_removed) for r in rows.collect()} == {1: (lines, 0), 2: ("\n\n\nnew", 3)}


def test_only_long_runs_of_repeated_lines_go(spark):
    parts = ["A heading", "", "word " * 12 + "one", "word " * 12 + "two"]  # made up for the test: 126 characters of text
    texts = [(1, "\n".join(parts)), (2, "own text\n" + "\n".join(parts)), (3, "A heading\nmore text\n" + parts[2])]
    rows = line_dedup.drop_repeated_lines(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.text, r.n_removed) for r in rows} == {
        1: (texts[0][1], 0), 2: ("own text\n\n\n\n", 3), 3: (texts[2][1], 0)}


def test_copied_passages_go_wherever_their_lines_end(spark):
    # Texts made up for the test: a passage of 60 words inside longer lines, wrapped anew, and 49 words of it.
    passage = [f"Wört{k}" for k in range(60)]
    chinese = "".join(chr(0x4E00 + 7 * k) for k in range(60))
    texts = {1: "One begins " + " ".join(passage) + " and ends.", 2: "Two: " + " ".join(passage[:30]) + "\n"
             + "  ".join(passage[30:]).replace("W", "w") + " is over.", 3: "Three " + " ".join(passage[:49]) + " own",
             4: "前言" + chinese + "。", 5: "另外" + chinese + "完"}
    rows = line_dedup.drop_repeated_lines(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert {r.doc_id: (r.text, r.n_removed) for r in rows.collect()} == {
        1: (texts[1], 0), 2: ("Two: \n is over.", 2), 3: (texts[3], 0), 4: (texts[4], 0), 5: ("另外完", 1)}


@pytest.mark.parametrize("size", [5, 12])
def test_passages_of_earlier_documents(spark, size):
    """Against all passages of all texts, which are made up of few words so that many repeat."""
    draw = np.random.default_rng(size)
    pool = [" ".join(draw.choice(["a", "B", "cé", "d,"], 30)) for _ in range(4)]
    texts = [(i, " ".join(p[draw.integers(9):draw.integers(20, 60)] for p in draw.choice(pool, 3))) for i in range(40)]
    first, expected = {}, set()
    for i, t in texts:
        words = list(re.finditer(r"\S+", t))
        for k in range(len(words) - size + 1):
            key = tuple(w[0].lower() for w in words[k:k + size])
            if first.setdefault(key, i) != i:
                expected |= {(i, c) for c in range(words[k].start(), words[k + size - 1].end())}
    found = line_dedup.repeated_passages(spark.createDataFrame(texts, "doc_id long, text string"), size).collect()
    assert {(r.doc_id, c) for r in found for c in range(r.start, r.stop)} == expected


@pytest.mark.parametrize("length", [20, 200])
def test_repeated_passages(docs, length):
    raw = {i: (t or "").encode() for i, t in TEXTS}
    seen = Counter(b[k:k + length] for b in raw.values() for k in range(len(b) - length + 1))
    for r in repeated_passages.cut_repeated(docs, length=length).collect():
        own = raw[r.doc_id]
        gone = np.zeros(len(own), bool)
        for k in range(len(own) - length + 1):
            if seen[own[k:k + length]] > 1:
                gone[k:k + length] = True
        assert bytes(r.kept) == bytes(b for b, g in zip(own, gone, strict=True) if not g)
        assert sum(s.stop - s.start for s in r.removed) == gone.sum()


def test_landmarks_spread_evenly():
    """Every part has its share, so none outgrows the memory of its task."""
    letters = np.random.default_rng(1).integers(97, 123, (20, 5000), np.uint8)  # texts made up for the test
    docs = pa.RecordBatch.from_pydict({"doc_id": range(20), "text": [bytes(x).decode() for x in letters]})
    blocks, = repeated_passages._landmark_blocks(200, 8)(iter([docs]))
    sizes = np.array([len(x) for x in blocks.column("seeds")])
    assert len(sizes) == 8 and sizes.min() > 0.7 * sizes.mean() and sizes.max() < 1.3 * sizes.mean()


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text("ab", min_size=4, max_size=30), min_size=1, max_size=8))
def test_suffixes_are_sorted(texts):
    data = np.frombuffer("".join(texts).encode() + b"~~~~", np.uint8)
    suffix = np.arange(len(data) - 4)
    group = suffix * 3 // len(data)
    order = repeated_passages.sort_suffixes(data, repeated_passages.prefix_hashes(data), suffix, group, 4)
    keys = [(group[k], bytes(data[suffix[k]:suffix[k] + 4])) for k in order]
    assert keys == sorted(keys) and sorted(order) == list(suffix)


def test_empty_tables(docs):
    none = docs.limit(0)
    assert exact_dedup.exact_duplicates(none).count() == 0
    assert jaccard_join.similar_groups(none).count() == 0
    assert line_dedup.drop_repeated_lines(none).count() == 0
    assert repeated_passages.cut_repeated(none).count() == 0
