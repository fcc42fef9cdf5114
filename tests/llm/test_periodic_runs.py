import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from casewatch.llm.periodic_runs import find_runs, lyndon_lengths, repeated_stretches, repetition_report


def plain_runs(words, least):
    """All runs by comparing each word with the one a period later."""
    found = set()
    for period in range(1, len(words) // 2 + 1):
        same = [a == b for a, b in zip(words, words[period:], strict=False)] + [False]
        start = 0
        for i, equal in enumerate(same):
            if not equal:
                length = i + period - start
                shorter = any(words[start:start + length - p] == words[start + p:start + length]
                              for p in range(1, period))
                if length >= max(least, 2 * period) and not shorter:
                    found.add((start, length, period))
                start = i + 1
    return found


def test_longest_lyndon_words():
    draw = random.Random(3)
    for _ in range(300):
        ranks = [draw.randint(0, draw.randint(0, 3)) for _ in range(draw.randint(1, 30))]
        for i, length in enumerate(lyndon_lengths(ranks)):
            later = next((j for j in range(i + 1, len(ranks)) if ranks[j:] < ranks[i:]), len(ranks))
            assert length == later - i


def test_runs_equal_plain_search_in_every_text():
    draw = random.Random(5)
    for _ in range(300):
        texts = []
        for _ in range(draw.randint(1, 4)):
            words = [draw.randint(0, draw.randint(1, 5)) for _ in range(draw.randint(0, 50))]
            period, start = draw.randint(1, 20), draw.randint(0, 20)
            texts.append([words[i if i < start else start + (i - start) % period] for i in range(len(words))])
        bounds = np.concatenate(([0], np.cumsum([len(t) for t in texts])))
        least = draw.choice([2, 3, 5, 12])
        starts, lengths, periods = find_runs(np.array(sum(texts, []), np.int64), bounds, least)
        assert set(zip(starts.tolist(), lengths.tolist(), periods.tolist(), strict=True)) == {
            (start + bounds[k], length, period) for k, text in enumerate(texts)
            for start, length, period in plain_runs(text, least)}


def test_collapsed_text_keeps_one_period(spark):
    # Texts made up for the test.
    rows = [(1, "start " + "a b c " * 5 + "end"), (1, "start " + "a b c " * 5 + "end"), (2, None), (None, " \n\t "),
            (3, "\u00a0x\u2003 " * 14), (4, "no run here"), (5, "la " * 100_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("found", F.lit(1))
    found = docs.select("doc_id", repeated_stretches(F.col("text")).alias("found")).collect()
    assert sorted((r.doc_id or 0, [tuple(x) for x in r.found.runs], r.found.collapsed) for r in found) == [
        (0, [], ""), (1, [(1, 15, 3)], "start a b c end"), (1, [(1, 15, 3)], "start a b c end"), (2, [], ""),
        (3, [(0, 14, 1)], "\u00a0x\u2003"), (4, [], "no run here"), (5, [(0, 100_000, 1)], "la")]


def test_report_names_longest_run_and_digests_all(spark):
    text = "x x x x x x x x x x x x y " + "a b " * 7  # made up for the test
    row = repetition_report(spark.createDataFrame([(7, text)], "doc_id long, text string")).first()
    assert row[:6] == (7, 2, 13, 14, 2, 7000)
    assert row.runs_sha256 == hashlib.sha256(b"0,12,1\n13,14,2\n").hexdigest()
    assert row.collapsed_sha256 == hashlib.sha256(b"x y a b").hexdigest()
    empty = repetition_report(spark.createDataFrame([], "doc_id long, text string"))
    assert empty.count() == 0
    assert repetition_report(spark.createDataFrame([(8, None)], "doc_id long, text string")).first()[1:6] == (
        0, None, None, None, None)
