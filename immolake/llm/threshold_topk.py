"""Exact nearest vectors by inner product with Fagin's threshold algorithm.

Candidates are dealt to blocks.  A block keeps, per dimension, its vectors
sorted by component.  The lists are read in parallel from their ends for many
queries at once, and every vector met is scored in full.  The values where
the lists stand bound the score of anything not met yet; the search for a query stops
once that bound is below the k-th score found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from immolake.session import ship_package

CANDIDATES = 8192
QUERIES = 1024
# Blocks of candidates are spread over at most so many partitions, and a partition of queries holds so many blocks.
CANDIDATE_PARTITIONS = 512
QUERY_BLOCKS = 32


def whole_components(vector: str, scale: int = 256) -> Column:
    """``floor(scale * x)`` of each component, as 64 bits; NULL for a vector that is NULL or holds NULL, NaN or infinity."""
    x = F.col(vector)
    usable = F.forall(x, lambda v: v.isNotNull() & (F.abs(v.cast("double")) < float("inf")))
    return F.when(usable, F.transform(x, lambda v: F.floor(v.cast("double") * scale)))


def search_block(queries: np.ndarray, vectors: np.ndarray, lists: np.ndarray, k: int, keys: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best rows of ``vectors`` for each query, ties to smaller ``keys``: query numbers, rows and scores.

    ``keys`` ascend, and ``lists`` holds row numbers per dimension, by falling
    component.  All queries read the lists together, from both ends, as a
    negative weight favours small components.  Rows whose key is the query's
    own (``own``) take no part.
    """
    n, width = vectors.shape
    least = -np.inf if vectors.dtype == np.float64 else np.iinfo(vectors.dtype).min
    rows = np.zeros((len(queries), k), np.int64)
    best = np.full((len(queries), k), least, vectors.dtype)
    searching = np.arange(len(queries))
    met = np.zeros(n, bool)
    depth = 16
    while len(searching) and not met.all():
        depth = min(depth, n)
        fresh = np.full(n, depth == n)
        fresh[lists[:, :depth]] = fresh[lists[:, n - depth :]] = True
        new = np.flatnonzero(fresh & ~met)
        met |= fresh
        asked = queries[searching]
        scores = asked @ vectors[new].T
        scores[own[searching, None] == keys[new]] = least
        found, values = [rows[searching]], [best[searching]]
        line = np.arange(len(searching))
        for _ in range(min(k, len(new))):
            # Of equal scores the first is taken, which has the smallest key.
            top = scores.argmax(axis=1)
            found.append(new[top][:, None])
            values.append(scores[line, top][:, None])
            scores[line, top] = least
        found, values = np.hstack(found), np.hstack(values)
        order = np.lexsort((~keys[found], values), axis=1)[:, : -k - 1 : -1]
        rows[searching] = np.take_along_axis(found, order, axis=1)
        best[searching] = np.take_along_axis(values, order, axis=1)
        ends = (vectors[lists[:, end], np.arange(width)] for end in (depth - 1, n - depth))
        bound = sum(part @ end for part, end in zip((np.maximum(asked, 0), np.minimum(asked, 0)), ends))
        searching = searching[bound >= best[searching, -1]]
        depth *= 4
    query, place = np.nonzero(best > least)
    return query, rows[query, place], best[query, place].astype(np.int64)


def nearest(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest inner products of every query with all vectors but those of its own id.

    Both inputs hold ``vec_id`` and ``vector`` (arrays of whole numbers); rows with a
    NULL in either are ignored, and shorter vectors count as filled up with
    zeros.  Returns ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``;
    ties go to the smaller ``vec_id``.  Repeated rows of one id are separate
    candidates.  Fewer candidates give fewer ranks.  Scores are exact while
    they fit 64 bits.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    vectors, queries = (df.select("vec_id", "vector").dropna() for df in (vectors, queries))
    rows, width = vectors.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    width = max(width, queries.agg(F.coalesce(F.max(F.size("vector")), F.lit(0))).first()[0])
    blocks = -(-rows // CANDIDATES) or 1
    query_blocks = -(-queries.count() // QUERIES) or 1

    def matrix(column: pa.Array) -> np.ndarray:
        """Vectors as rows of equal width."""
        sizes = pa.compute.list_value_length(column).to_numpy(zero_copy_only=False).astype(np.int64)
        out = np.zeros((len(sizes), width), np.int64)
        out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
        return out

    def ordered(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Ids and components of a block by ascending id."""
        ids = table.column("vec_id").to_numpy().astype(np.int64)
        order = np.argsort(ids, kind="stable")
        return ids[order], matrix(table.column("vector").combine_chunks())[order]

    def index(table: pa.Table) -> pa.Table:
        """One row per block: ids, components, and the sorted list of each dimension."""
        ids, data = ordered(table)
        lists = np.argsort(-data, axis=0, kind="stable").T.astype(np.int32)
        return pa.table({name: pa.array([x.tobytes()], pa.binary()) for name, x in (("ids", ids), ("data", data), ("lists", lists))})

    def bundle(table: pa.Table) -> pa.Table:
        ids, data = ordered(table)
        return pa.table({name: pa.array([x.tobytes()], pa.binary()) for name, x in (("query_ids", ids), ("query_data", data))})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, data, lists, own, asked = (
                    np.frombuffer(batch.column(c)[row].as_py(), t)
                    for c, t in (("ids", "i8"), ("data", "i8"), ("lists", "i4"), ("query_ids", "i8"), ("query_data", "i8"))
                )
                # Floating-point products are faster, and exact as long as every sum fits 53 bits.
                largest = float(np.abs(data).max(initial=0)) * float(np.abs(asked).max(initial=0))
                kind = np.float64 if largest * width < 2**53 else np.int64
                data, asked = (x.reshape(-1, width).astype(kind) for x in (data, asked))
                query, best, scores = search_block(asked, data, lists.reshape(width, -1), k, ids, own)
                yield pa.record_batch({"query_id": pa.array(own[query]), "vec_id": pa.array(ids[best]), "score": pa.array(scores)})

    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int").alias("block")
    indexed = (
        vectors.select(block(blocks), "vec_id", "vector")
        .groupBy("block")
        .applyInArrow(index, "ids binary, data binary, lists binary")
        .repartition(min(blocks, CANDIDATE_PARTITIONS))
    )
    asked = (
        queries.select(block(query_blocks), "vec_id", "vector")
        .groupBy("block")
        .applyInArrow(bundle, "query_ids binary, query_data binary")
        .repartition(-(-query_blocks // QUERY_BLOCKS))
    )
    # Every block of queries meets every block of candidates.  Neither side is copied per block of the
    # other before they meet, so what is stored or broadcast is no larger than the vectors themselves.
    found = indexed.crossJoin(asked).mapInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
