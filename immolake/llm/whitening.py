"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The centred vectors are the rows of a matrix X that stays spread over the
executors, in blocks.  Each step multiplies X by a direction v and its
transpose by the resulting u, and keeps only what is as wide as one vector.
The singular values and right singular vectors of the small bidiagonal matrix
then give the principal components and deviations of the whole table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immolake.llm.texts import stored
from immolake.session import ship_package

#: Vectors in one stored block.
BLOCK = 1024
#: A direction shorter than this, against the longest one met, counts as nothing.
NOTHING = 1e-12

_BLOCKS = "ids array<bigint>, deviations array<bigint>, centred binary"


@dataclass
class Components:
    """Principal components of a table of vectors: ``directions`` (one row each) and ``variances``, largest first."""

    rows: int
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def scaled(self) -> np.ndarray:
        """Directions over the deviation along them, as columns."""
        return (self.directions / np.sqrt(self.variances)[:, None]).T


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    return np.asarray(lists.flatten(), np.int64).reshape(-1, width)


def _deviations(x: np.ndarray) -> list[int | None]:
    """Exact sum of squares of every row of integers; None beyond 64 bits."""
    if len(x) and float(np.abs(x).max()) ** 2 * x.shape[1] >= 2.0**62:
        exact = [sum(int(v) ** 2 for v in row) for row in x]
        return [v if v < 2**63 else None for v in exact]
    return (x * x).sum(axis=1).tolist()


def centred_blocks(vectors: DataFrame, row_id: str, vector: str) -> tuple[DataFrame, int, int]:
    """Blocks of vectors minus their mean, the number of vectors, and their width.

    ``vector`` holds whole numbers, so sums are exact and each entry is
    centred before it is rounded.  Vectors that are NULL, empty or hold NULL take no
    part, nor do those of another width than most (of equally common widths, the largest).
    """
    entries = F.col("vector")
    given = vectors.select(F.col(f"`{row_id}`").cast("bigint").alias("id"), F.col(f"`{vector}`").alias("vector"))
    whole = given.where((F.size(entries) > 0) & ~F.exists(entries, lambda x: x.isNull()))
    widths = whole.groupBy(F.size(entries).alias("width")).count()
    most = widths.orderBy(F.desc("count"), F.desc("width")).first()
    width, rows = (most["width"], most["count"]) if most else (1, 0)
    whole = whole.where(F.size(entries) == width)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width, np.int64)
        for batch in batches:
            total += _matrix(batch.column("vector"), width).sum(axis=0)
        yield pa.record_batch({"at": pa.array(np.arange(width, dtype=np.int32)), "value": pa.array(total)})

    found = whole.select("vector").mapInArrow(partial, "at int, value bigint").groupBy("at").agg(F.sum("value").alias("value"))
    sums = np.zeros(width, np.int64)
    for row in found.collect():
        sums[row["at"]] = row["value"]

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                away = rows * _matrix(part.column("vector"), width) - sums
                yield pa.record_batch(
                    {
                        "ids": pa.array([part.column("id").to_pylist()], pa.list_(pa.int64())),
                        "deviations": pa.array([_deviations(away)], pa.list_(pa.int64())),
                        "centred": pa.array([(away / rows).tobytes()], pa.binary()),
                    }
                )

    return stored(whole.mapInArrow(blocks, _BLOCKS), "centred-vectors"), rows, width


def _summed(blocks: DataFrame, width: int, of_block, size: int) -> np.ndarray:
    """Sum over all blocks of what ``of_block`` makes of one: an array of ``size`` numbers."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            for block in batch.column("centred"):
                total += of_block(np.frombuffer(block.as_buffer(), np.float64).reshape(-1, width))
        yield pa.record_batch({"at": pa.array(np.arange(size, dtype=np.int32)), "value": pa.array(total)})

    found = blocks.select("centred").mapInArrow(partial, "at int, value double").groupBy("at").agg(F.sum("value").alias("value"))
    out = np.zeros(size)
    for row in found.collect():
        out[row["at"]] = row["value"]
    return out


class _Left:
    """The left vectors u met so far.

    Each has one entry per row of X, so it is never gathered: it is kept as
    the combination w with u = Xw, beside Xᵀu, which is all that products
    with other left vectors need.
    """

    def __init__(self, blocks: DataFrame, width: int):
        self._blocks, self._width = blocks, width
        self.w, self.xtu = np.zeros((0, width)), np.zeros((0, width))

    def add(self, v: np.ndarray) -> tuple[float, np.ndarray]:
        """Take up Xv, orthogonal to all vectors before it; returns its length then, and Xᵀu of the unit vector."""
        w, xtu = v, _summed(self._blocks, self._width, lambda x, v=v: x.T @ (x @ v), self._width)
        full = v @ xtu
        for _ in range(2):
            along = self.w @ xtu
            w, xtu = w - along @ self.w, xtu - along @ self.xtu
        length = np.sqrt(max(0.0, w @ xtu))
        if length <= NOTHING * np.sqrt(max(full, 0.0)) or length == 0:
            length, w, xtu = 0.0, np.zeros(self._width), np.zeros(self._width)
        else:
            w, xtu = w / length, xtu / length
        self.w, self.xtu = np.vstack([self.w, w]), np.vstack([self.xtu, xtu])
        return length, xtu


def components(blocks: DataFrame, rows: int, width: int, most: int, seed: int = 0) -> Components:
    """The ``most`` largest principal components with a variance above 0.

    Every step costs one pass over the blocks.  Steps end when the wanted
    components no longer change in double precision, at the latest after as many as
    the vectors are wide.  Equal variances are found one by one: where a
    direction leads nowhere new, the search goes on from a random one.
    """
    random = np.random.default_rng(seed)

    def unit(v: np.ndarray, seen: np.ndarray) -> tuple[float, np.ndarray]:
        for _ in range(2):
            v = v - (seen @ v) @ seen
        length = float(np.linalg.norm(v))
        return length, v / length if length else v

    left, right = _Left(blocks, width), np.zeros((0, width))
    _, v = unit(random.standard_normal(width), right)
    diagonal, above = [], []
    total = _summed(blocks, width, lambda x: np.array([(x * x).sum()]), 1)[0] if rows else 0.0
    while total and len(right) < width:
        right = np.vstack([right, v])
        length, xtu = left.add(v)
        diagonal.append(length)
        if len(right) == width:
            break
        next_length, v = unit(xtu, right)
        if next_length <= NOTHING * np.sqrt(total):
            next_length, (_, v) = 0.0, unit(random.standard_normal(width), right)
        above.append(next_length)
        if len(right) >= 2 * most + 8:
            p, sizes, _ = np.linalg.svd(np.diag(diagonal) + np.diag(above[:-1], 1))
            if next_length and np.all(next_length * np.abs(p[-1, :most]) <= 1e-15 * sizes[0]):
                break
    if not diagonal:
        return Components(rows, np.zeros((0, width)), np.zeros(0), 0.0)
    _, sizes, turned = np.linalg.svd(np.diag(diagonal) + np.diag(above[: len(diagonal) - 1], 1))
    kept = np.flatnonzero(sizes[:most] > np.sqrt(NOTHING) * sizes[0])
    return Components(rows, turned[kept] @ right, sizes[kept] ** 2 / rows, total / rows)


def identity_error(blocks: DataFrame, found: Components, width: int) -> float:
    """Largest entry by which the covariance of the whitened vectors differs from the identity."""
    k, scaled = len(found.variances), found.scaled

    def moments(x: np.ndarray) -> np.ndarray:
        y = x @ scaled
        return np.concatenate([y.sum(axis=0), (y.T @ y).ravel()])

    sums = _summed(blocks, width, moments, k + k * k) / found.rows
    covariance = sums[k:].reshape(k, k) - np.outer(sums[:k], sums[:k])
    return float(np.abs(covariance - np.eye(k)).max())


def whiten(vectors: DataFrame, row_id: str, vector: str, most: int = 32) -> DataFrame:
    """Whitened coordinates of every vector of whole numbers, one row per component.

    Returns ``row_id``, ``component`` (from 1, by falling variance), ``n``
    (vectors that take part), ``deviation`` (sum of squares of n times the
    vector minus the column sums, exact; NULL beyond 64 bits), ``whitened``,
    ``explained`` (share of the whole variance) and ``identity_error``.

    See :func:`centred_blocks` for vectors that take no part.  Repeated ids
    stay rows of their own.  Components without variance have no coordinates,
    so equal vectors, a single one or an empty table give no rows.
    """
    ship_package(vectors.sparkSession)
    blocks, rows, width = centred_blocks(vectors, row_id, vector)
    found = components(blocks, rows, width, most)
    k = len(found.variances)
    error = identity_error(blocks, found, width) if k else 0.0
    scaled = found.scaled
    shares = found.variances / found.total_variance if k else found.variances

    def coordinates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, deviations, block in zip(batch.column("ids"), batch.column("deviations"), batch.column("centred")):
                y = np.frombuffer(block.as_buffer(), np.float64).reshape(-1, width) @ scaled
                order = pa.array(np.repeat(np.arange(len(y)), k))
                yield pa.record_batch(
                    {
                        "id": ids.values.take(order),
                        "component": pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(y))),
                        "deviation": deviations.values.take(order),
                        "whitened": pa.array(y.ravel()),
                        "explained": pa.array(np.tile(shares, len(y))),
                    }
                )

    rows_out = blocks.mapInArrow(coordinates, "id bigint, component int, deviation bigint, whitened double, explained double")
    return rows_out.select(
        F.col("id").alias(row_id),
        "component",
        F.lit(rows).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        "explained",
        F.lit(error).alias("identity_error"),
    )
