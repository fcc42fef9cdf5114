"""Different words and columns stay apart where their hashes or names are equal."""

import numpy as np
from pyspark.sql import functions as F

from casewatch.llm import decontamination, jaccard_join, ngram_model
from casewatch.llm.textbytes import prefix_hashes, range_hashes

# The Thue-Morse sequence and its inverse, whose polynomials are equal modulo 2**64 for any odd base.
ONE = "".join("ab"[k.bit_count() % 2] for k in range(2048))
OTHER = ONE.translate(str.maketrans("ab", "ba"))


def test_words_collide_by_polynomial_only():
    data = np.frombuffer((ONE + OTHER).encode(), np.uint8)
    hashes = range_hashes(prefix_hashes(data), np.array([0, 2048]), np.array([2048, 4096]))
    assert hashes[0] == hashes[1]


def test_operators_tell_colliding_words_apart(spark):
    docs = spark.createDataFrame([(1, ONE), (2, OTHER)], "doc_id long, text string")
    groups = jaccard_join.similar_groups(docs, size=4, percent=85).collect()
    assert len({r.component_id for r in groups}) == 2
    items = spark.createDataFrame([("x", ONE)], "item_id string, text string")
    found = docs.select("doc_id", decontamination.contamination(F.col("text"), items).alias("found"))
    assert {r.doc_id: r.found.n_hit for r in found.collect()} == {1: 1, 2: 0}
    scores = ngram_model.score_texts(docs, F.col("doc_id") == 1).collect()
    assert {r.doc_id: r.n_known for r in scores} == {1: 2, 2: 1}


def test_dropping_copies_allows_any_column_name(spark):
    rows = [(1, "one two three four five six", 2), (2, "one two three four five six", 1)]
    kept = jaccard_join.drop_similar(spark.createDataFrame(rows, "doc_id long, text string, gone_id long"))
    assert [tuple(r) for r in kept.collect()] == [rows[0]]
