"""Whiten vectors: centre them and scale their principal components to unit variance.

The centred rows are stored in the blocks of a distributed ``BlockMatrix``.  Its transpose
times itself gives the scatter, whose eigenvectors are found locally (its size is that of one
vector squared), and the blocks times the whitening matrix give the projected rows.

A matrix with few columns makes a product of few blocks, and Spark deals products out by
block.  So blocks are laid out in two dimensions: the scatter is the sum of many partial
products that fill a square, and the rows are projected as a square of blocks, each
with its own copy of the whitening matrix.  No task holds more than its share of the rows.

Vectors hold whole numbers; scale and round others first.  Rows are centred at the whole
number next to the mean, which keeps their products exact, and the rest of the mean is taken
off the sums.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewatch.llm.scratch import written

BLOCK_ROWS = 1024
GROUP_BLOCKS = 16  # blocks whose products are added up by one task
_LONG = 1 << 63
_ROUNDING = 1e-12  # variance below this share of the total is taken for rounding errors
_RESULT = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
           "identity_error double")


def whiten(vectors: DataFrame, components: int = 32) -> DataFrame:
    """One row for each vector and component: ``vec_id, component, n, deviation, whitened, ...``.

    ``vectors`` has ``vec_id`` and ``embedding``, an array of whole numbers.  Null vectors and
    those that hold a null are left out; shorter ones are continued by zeros; repeated rows count
    one by one.  Components are numbered from 1 by falling variance, up to ``components`` or the
    length of the vectors.  ``n`` counts the vectors.  ``deviation`` is the squared distance from
    the mean times ``n * n``, exactly, or null if that exceeds a long.  ``explained`` is the
    component's share of the variance, and null if there is none.  ``whitened`` is null for
    components without variance.  ``identity_error`` is the largest difference between the
    covariance of the whitened rows and the identity, over the components with variance.
    """
    spark = vectors.sparkSession
    rows = written(vectors.select("vec_id", F.col("embedding").cast("array<bigint>").alias("v"))
                   .filter(~F.exists("v", F.isnull)), "vectors")
    n = rows.count()
    sums = np.array([r.total for r in rows.select(F.posexplode("v").alias("part", "x")).groupBy("part")
                     .agg(F.sum("x").alias("total")).orderBy("part").collect()], object)
    if not len(sums):
        return spark.createDataFrame([], _RESULT)
    centre = np.array([round(int(s) / n) for s in sums], np.int64)
    rest = sums - n * centre.astype(object)
    packed = written(rows.mapInArrow(_packer(n, centre, rest), "ids array<long>, deviations array<long>, "
                                     "matrix binary"), "blocks")
    numbered = packed.rdd.zipWithIndex().map(lambda row: (row[1], *row[0]))
    blocks = written(spark.createDataFrame(
        numbered, "block long, ids array<long>, deviations array<long>, matrix binary"), "blocks")
    count, width = blocks.count(), len(centre)
    placed = blocks.select("block", "matrix").rdd.map(lambda row: (row.block, _unpacked(row.matrix, width)))

    shift = (rest / n).astype(float)
    covariance = scatter(placed, count, width) / n - np.outer(shift, shift)
    variance, directions = np.linalg.eigh(covariance)
    variance, directions = variance[::-1][:components], directions[:, ::-1][:, :components]
    total = float(np.trace(covariance))
    real = variance > _ROUNDING * total
    matrix = np.where(real, directions / np.sqrt(np.where(real, variance, 1)), 0)

    offset = shift @ matrix
    product = project(placed, count, matrix).map(lambda row: (row[0], (row[1] - offset).tobytes()))
    whitened = written(spark.createDataFrame(product, "block long, matrix binary")
                       .join(blocks.select("block", "ids", "deviations"), "block"), "whitened")
    error = identity_error(whitened, n, real)
    explained = [float(e) / total if total > 0 else None for e in variance]
    return whitened.mapInArrow(_unpacker(n, real, explained, error), _RESULT)


def scatter(blocks: RDD, count: int, width: int) -> np.ndarray:
    """The sum of the products of all rows with themselves, from ``(number, block)`` pairs."""
    side = math.isqrt(max(0, -(-count // GROUP_BLOCKS) - 1)) + 1
    size = BLOCK_ROWS, width, count * BLOCK_ROWS, side * width
    left = BlockMatrix(blocks.map(lambda b: ((b[0], b[0] // GROUP_BLOCKS // side), _dense(b[1]))), *size)
    right = BlockMatrix(blocks.map(lambda b: ((b[0], b[0] // GROUP_BLOCKS % side), _dense(b[1]))), *size)
    return left.transpose().multiply(right).blocks.map(lambda b: b[1].toArray()).treeReduce(np.add)


def project(blocks: RDD, count: int, matrix: np.ndarray) -> RDD:
    """All blocks times ``matrix``, as ``(number, block)`` pairs."""
    side, (width, parts) = math.isqrt(max(0, count - 1)) + 1, matrix.shape
    rows = BlockMatrix(blocks.map(lambda b: (divmod(b[0], side), _dense(b[1]))),
                       BLOCK_ROWS, width, side * BLOCK_ROWS, side * width)
    copies = blocks.context.parallelize(range(side)).map(lambda i: ((i, i), _dense(matrix)))
    product = rows.multiply(BlockMatrix(copies, width, parts, side * width, side * parts))
    return product.blocks.map(lambda b: (b[0][0] * side + b[0][1], b[1].toArray()))


def identity_error(whitened: DataFrame, n: int, real: np.ndarray) -> float:
    """Largest entry of the whitened rows' covariance minus the identity."""

    def moments(row) -> np.ndarray:
        own = _unpacked(row.matrix, len(real))[:len(row.ids)]
        own = np.concatenate((own, np.ones((len(own), 1))), axis=1)  # its products are the sums
        return own.T @ own

    found = whitened.rdd.map(moments).treeReduce(np.add) / n
    covariance = found[:-1, :-1] - np.outer(found[-1, :-1], found[-1, :-1])
    return float(np.abs(covariance - np.eye(len(real)))[real][:, real].max(initial=0))


def _dense(block: np.ndarray) -> DenseMatrix:
    return DenseMatrix(*block.shape, block.T.ravel())


def _unpacked(data: bytes, width: int) -> np.ndarray:
    return np.frombuffer(data, np.float64).reshape(-1, width)


def _packer(n: int, centre: np.ndarray, rest: np.ndarray):
    """Blocks of centred rows with their ids and exact distances from the mean."""
    width = len(centre)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [], 0
        for batch in batches:
            while batch.num_rows:
                part = batch[:BLOCK_ROWS - held]
                waiting, held, batch = [*waiting, part], held + part.num_rows, batch[part.num_rows:]
                if held == BLOCK_ROWS:
                    yield block(pa.Table.from_batches(waiting))
                    waiting, held = [], 0
        if held:
            yield block(pa.Table.from_batches(waiting))

    def block(rows: pa.Table) -> pa.RecordBatch:
        lists = rows["v"].combine_chunks()
        inside = np.arange(width) < np.diff(lists.offsets.to_numpy())[:, None]
        matrix = np.zeros((len(lists), width), np.int64)
        matrix[inside] = lists.flatten().to_numpy()
        matrix -= centre
        # Whole numbers of any size where a sum of squares could exceed a long.
        wide = max(int(np.abs(matrix).max(initial=0)), 1) ** 2 * width * max(n, 1) >= _LONG
        exact = matrix.astype(object) if wide else matrix
        squares, mixed = (exact ** 2).sum(1), exact @ (rest if wide else rest.astype(np.int64))
        own = sum(r * r for r in rest.tolist())
        deviations = [n * n * int(s) - 2 * n * int(m) + own for s, m in zip(squares, mixed, strict=True)]
        full = np.zeros((BLOCK_ROWS, width))  # rows of zeros fill up a short block
        full[:len(matrix)] = matrix
        return pa.record_batch({
            "ids": pa.array([rows["vec_id"].to_pylist()], pa.list_(pa.int64())),
            "deviations": pa.array([[d if d < _LONG else None for d in deviations]], pa.list_(pa.int64())),
            "matrix": pa.array([full.tobytes()], pa.binary())})

    return packed


def _unpacker(n: int, real: np.ndarray, explained: list[float | None], error: float):
    """Rows of vectors and components from whitened blocks."""
    parts = len(real)

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                ids, deviations = batch["ids"][k].values, batch["deviations"][k].values
                rows, size = np.repeat(np.arange(len(ids)), parts), len(ids) * parts
                values = _unpacked(batch["matrix"][k].as_py(), parts)[:len(ids)].ravel()
                yield pa.record_batch({
                    "vec_id": ids.take(pa.array(rows)),
                    "component": pa.array(np.tile(np.arange(1, parts + 1, dtype=np.int32), len(ids))),
                    "n": pa.array(np.full(size, n)), "deviation": deviations.take(pa.array(rows)),
                    "whitened": pa.array(values, mask=np.tile(~real, len(ids))),
                    "explained": pa.array(explained * len(ids), pa.float64()),
                    "identity_error": pa.array(np.full(size, error))})

    return unpacked
