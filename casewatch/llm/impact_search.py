"""Exact nearest vectors by inner product, from an index ordered by impact.

Components are quantised to whole numbers.  The index of a block of vectors holds one
posting segment per component and value: the vectors that have this value there.
Segments are handled from the greatest absolute value to the least, each adding its
share to the scores of all queries at once.  What is still missing from a score is at
most the length of the query times that of the vector's unread part.  Once these bounds
prove which vectors can be among the best, and scoring those few costs less than the
segments that are left, reading stops and only they are scored exactly.

Queries and vectors meet in tiles of bounded size, so a task needs the same memory at
any size of the table.  The number of comparisons is that of queries times vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casewatch.llm.scratch import written

TILE_VALUES = 1 << 23  # components of the vectors, and of the queries, that one task holds
LEAST_TILE = 4096  # vectors; smaller tiles would repeat the queries too often
MOST_TILES = 256  # as long as tiles stay below TILE_VALUES
_BLOCK = 4096  # vectors indexed together
_SCORES = 1 << 21  # scores kept at a time


def finite_vector(vector: Column) -> Column:
    """The vector as doubles; null if it is null or holds a null, infinite or undefined component."""
    doubles = vector.cast("array<double>")
    odd = F.exists(doubles, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~odd, doubles)


def top_matches(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best vectors for every row where ``is_query`` holds.

    ``vectors`` has ``vec_id, embedding``.  A component ``x`` counts as ``floor(scale * x)``
    and the score is the inner product of these whole numbers, which must stay below
    ``2**62``.  Equal scores rank by smaller id.  Rows with the id of a query never match
    it; other repeated rows count one by one, and a repeated query has a list for each of
    its rows.  Rows without id, and vectors that aren't finite throughout, take no part.
    Of vectors of different lengths, the shorter one is continued by zeros.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    whole = F.transform(finite_vector(F.col("embedding")), lambda x: F.floor(x * scale))
    rows = written(vectors.select("vec_id", whole.alias("v"), F.coalesce(is_query, F.lit(False)).alias("asks"))
                   .filter("vec_id is not null and v is not null")
                   .withColumn("row", F.monotonically_increasing_id()), "vectors")
    n, asking, width = rows.agg(F.count("*"), F.count_if("asks"), F.max(F.size("v"))).first()
    most = max(1, TILE_VALUES // max(width or 1, 1))
    parts = -(-n // min(max(LEAST_TILE, -(-n // MOST_TILES)), most)) or 1
    query_parts = -(-asking // most) or 1
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    dealt = lambda count: F.pmod(F.xxhash64("row"), F.lit(count)).cast("int")
    there = rows.select(dealt(parts).alias("part"), every(query_parts).alias("query_part"), "vec_id", "v")
    # With names of its own: Spark may drop columns that both sides share when only rows are counted.
    asked = rows.filter("asks").select(every(parts).alias("part"), dealt(query_parts).alias("query_part"),
                                       "row", F.col("vec_id").alias("query_id"), F.col("v").alias("wanted"))

    def tile(found: pa.Table, queries: pa.Table) -> pa.Table:
        return _best_in_tile(found, queries, k)

    best = (there.groupBy("part", "query_part").cogroup(asked.groupBy("part", "query_part"))
            .applyInArrow(tile, "row long, query_id long, vec_id long, score long"))
    order = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _best_in_tile(found: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    if not found.num_rows or not queries.num_rows:  # a group that one side lacks comes without columns
        return pa.table({name: pa.array([], pa.int64()) for name in ("row", "query_id", "vec_id", "score")})
    ids, asked = found["vec_id"].to_numpy(), queries["query_id"].to_numpy()
    values, wanted = _matrix(found["v"]), _matrix(queries["wanted"])
    width = max(values.shape[1], wanted.shape[1])
    values, wanted = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (values, wanted))
    best = [(np.zeros(0, np.int64),) * 3]
    least = np.full(len(asked), -np.inf)  # what a score must reach, as far as known
    for at in range(0, len(ids), _BLOCK):
        block = ImpactIndex(values[at:at + _BLOCK])
        step = max(1, _SCORES // len(block.values))
        for q in range(0, len(asked), step):
            own = ids[at:at + _BLOCK], asked[q:q + step]
            who, which, score = block.best(wanted[q:q + step], k, least[q:q + step], _equal_pairs(*own))
            best.append((who + q, own[0][which], score))
    query, vec_id, score = (np.concatenate(part) for part in zip(*best, strict=True))
    order = np.lexsort((vec_id, -score, query))
    query, vec_id, score = query[order], vec_id[order], score[order]
    top = np.arange(len(query)) - np.searchsorted(query, query) < k
    return pa.table({"row": queries["row"].to_numpy()[query[top]], "query_id": asked[query[top]],
                     "vec_id": vec_id[top], "score": score[top]})


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors as rows, the shorter ones continued by zeros."""
    lists = column.combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lengths), int(lengths.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return out


def _equal_pairs(ids: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all equal pairs of two id lists."""
    order = np.argsort(ids, kind="stable")
    first, last = (np.searchsorted(ids[order], asked, side) for side in ("left", "right"))
    count = last - first
    who = np.repeat(np.arange(len(asked)), count)
    return order[first[who] + np.arange(len(who)) - np.repeat(np.cumsum(count) - count, count)], who


class ImpactIndex:
    """Posting segments of a block of vectors, from the greatest absolute value to the least."""

    def __init__(self, values: np.ndarray):
        self.values = values
        vector, part = np.nonzero(values)
        value = values[vector, part]
        order = np.lexsort((part, value, -np.abs(value)))
        self.vector, part, value = vector[order], part[order], value[order]
        new = np.concatenate(([True], (part[1:] != part[:-1]) | (value[1:] != value[:-1]))) if len(part) else []
        start = np.flatnonzero(new)
        self.segments = list(zip(start.tolist(), [*start[1:].tolist(), len(part)], part[start].tolist(),
                                 value[start].tolist(), strict=True)) if len(part) else []

    def best(self, queries: np.ndarray, k: int, least: np.ndarray,
             excluded: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query, vector and exact score of all pairs that can be among a query's ``k`` best.

        ``least`` is raised to a score that ``k`` vectors are known to reach.
        """
        n, postings = len(self.values), len(self.vector)
        most = int(np.abs(self.values).max(initial=0)) * int(np.abs(queries).sum(1).max(initial=0))
        kind = np.int32 if most < 1 << 30 else np.int64
        scores, columns = np.zeros((n, len(queries)), kind), np.ascontiguousarray(queries.T.astype(kind))
        unread = (self.values.astype(float) ** 2).sum(1)
        length = np.sqrt((queries.astype(float) ** 2).sum(1))
        look = postings * 3 // 4  # test the proof when a quarter of the postings is left, an eighth, ...
        possible = None
        for start, stop, part, value in self.segments:
            if start >= look and start:
                possible = self._possible(scores, unread, length, k, least, excluded)
                if np.count_nonzero(possible) * queries.shape[1] < (postings - start) * len(queries):
                    break
                possible, look = None, start + max((postings - start) // 2, postings // 64, 1)
            own = self.vector[start:stop]
            scores[own] += kind(value) * columns[part]
            unread[own] -= float(value) ** 2
        if possible is None:
            possible = self._possible(scores, np.zeros(n), length, k, least, excluded)
        vector, query = np.nonzero(possible)
        exact = np.zeros(len(vector), np.int64)
        for at in range(0, len(vector), _BLOCK):
            own = slice(at, at + _BLOCK)
            exact[own] = (self.values[vector[own]] * queries[query[own]]).sum(1)
        return query, vector, exact

    @staticmethod
    def _possible(scores: np.ndarray, unread: np.ndarray, length: np.ndarray, k: int, least: np.ndarray,
                  excluded: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        room = np.sqrt(np.maximum(unread, 0))[:, None] * length * (1 + 1e-9)
        sure = scores - room
        sure[excluded] = -np.inf
        if len(sure) >= k:
            np.maximum(least, np.partition(sure, len(sure) - k, axis=0)[len(sure) - k], out=least)
        possible = scores + room >= least
        possible[excluded] = False
        return possible
