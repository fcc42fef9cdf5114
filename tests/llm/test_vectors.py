import numpy as np
import pytest
from pyspark.sql import functions as F

from casewatch.llm import impact_search, whitening
from casewatch.llm.impact_search import top_matches
from casewatch.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<double>, row int, part int, score int, n int"


def table(spark, rows):
    """Vectors with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, v, 1, 2, 3, 4) for i, v in rows], SCHEMA)


def plain_matches(rows, asks, k, scale):
    rows = [(i, np.floor(np.array(v) * scale).astype(int)) for i, v in rows
            if i is not None and v is not None and None not in v and np.isfinite(v).all()]
    width = max(len(v) for _, v in rows)
    rows = [(i, np.pad(v, (0, width - len(v)))) for i, v in rows]
    return sorted((i, rank, other, score) for i, v in rows if asks(i) for rank, (score, other) in enumerate(
        sorted((-int(v @ w), j) for j, w in rows if j != i)[:k], 1))


@pytest.mark.parametrize("small_tiles", [False, True])
def test_matches_equal_plain_search(spark, monkeypatch, small_tiles):
    if small_tiles:  # several tiles, blocks and groups of queries, even for few rows
        monkeypatch.setattr(impact_search, "TILE_VALUES", 300)
        monkeypatch.setattr(impact_search, "LEAST_TILE", 10)
        monkeypatch.setattr(impact_search, "_BLOCK", 16)
    draw = np.random.default_rng(4)
    rows = [(i, (draw.normal(size=8) * draw.choice([0.01, 1, 30])).tolist()) for i in range(300)]
    rows += [(400, None), (401, [None] * 8), (402, [float("nan")] * 8), (403, [float("inf")] + [1.0] * 7), (None, [9.0] * 8),
             (405, []), (410, [5.0, 5.0]), rows[7], rows[7], rows[8]]  # odd, short and repeated ones
    found = top_matches(table(spark, rows), F.col("vec_id") % 5 == 0, k=7, scale=16).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id, -r.score) for r in found) == plain_matches(
        rows, lambda i: i % 5 == 0, 7, 16)


def test_few_vectors_and_ties(spark):
    rows = [(i, [1.0, 2.0]) for i in (3, 1, 2)]
    found = top_matches(table(spark, rows), F.col("vec_id") == 1, k=5, scale=1)
    assert [tuple(r) for r in found.orderBy("rank").collect()] == [(1, 1, 2, 5), (1, 2, 3, 5)]
    assert top_matches(table(spark, []), F.lit(True)).count() == 0
    assert top_matches(table(spark, rows), F.lit(False)).count() == 0


def test_index_stops_early_without_losing_matches():
    # A few large values decide; most postings hold small ones and needn't be read.
    draw = np.random.default_rng(2)
    values = draw.integers(-2, 3, (500, 40))
    values[np.arange(500), draw.integers(0, 40, 500)] = draw.integers(300, 900, 500)
    queries = values[:20]
    query, vector, score = impact_search.ImpactIndex(values).best(
        queries, 3, np.full(20, -np.inf), (np.zeros(0, int), np.zeros(0, int)))
    assert len(query) < 500 * 20 / 4
    exact = queries @ values.T
    assert (exact[query, vector] == score).all()
    for k in range(20):
        assert sorted(score[query == k])[-3:] == sorted(exact[k])[-3:]


@pytest.mark.parametrize("block_rows", [1024, 16])
def test_whitened_rows_equal_plain_algebra(spark, monkeypatch, block_rows):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(whitening, "GROUP_BLOCKS", 2)
    draw = np.random.default_rng(1)
    x = np.floor(draw.normal(size=(210, 5)) @ np.diag([50, 40, 30, 20, 10])).astype(int) + 10**9
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [None, 1, 1, 1, 1])]
    vectors = spark.createDataFrame([(i, v, 1, 2) for i, v in rows],
                                    "vec_id long, embedding array<long>, block int, matrix int").repartition(3)
    found = whiten(vectors, components=4).toPandas().pivot(index="vec_id", columns="component")
    centred = x - x.sum(0) / 210
    variance, directions = np.linalg.eigh(centred.T @ centred / 210)
    variance, directions = variance[::-1][:4], directions[:, ::-1][:, :4]
    assert len(found) == 210
    assert np.allclose(np.abs(found["whitened"]), np.abs(centred @ directions / np.sqrt(variance)), atol=1e-6)
    assert np.allclose(found["explained"], variance / (centred ** 2).sum() * 210)
    assert found["identity_error"].to_numpy().max() < 1e-9
    deviation = ((210 * x.astype(object) - x.astype(object).sum(0)) ** 2).sum(1)
    assert (found["deviation"][1].to_numpy() == deviation).all()


def test_vectors_without_variance(spark):
    schema = "vec_id long, embedding array<long>"
    rows = whiten(spark.createDataFrame([(1, [5, 1]), (1, [5, 2]), (None, [5, 3])], schema)).collect()
    assert len(rows) == 6
    assert all((r.whitened is None) == (r.component == 2) for r in rows)
    assert {round(abs(r.whitened), 9) for r in rows if r.component == 1} == {0.0, round(1.5 ** 0.5, 9)}
    same = whiten(spark.createDataFrame([(1, [4]), (2, [4])], schema)).first()
    assert (same.n, same.deviation, same.whitened, same.explained, same.identity_error) == (2, 0, None, None, 0.0)
    assert whiten(spark.createDataFrame([], schema)).count() == 0
    far = whiten(spark.createDataFrame([(1, [0]), (2, [1 << 40])], schema)).first()
    assert far.deviation is None  # beyond a long
    assert abs(far.whitened) == pytest.approx(1)
