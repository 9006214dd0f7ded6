"""Near-duplicate documents by a chosen-path set similarity join.

In each of several independent trees, documents branch by minwise tokens of
their shingle sets: similar sets choose the same path.  Small nodes are
compared pair by pair.  Large ones branch again, and their members are also
compared with one pivot, which settles groups of near copies without laying
out their pairs.  What stays apart in large nodes is compared part by part.
Links are confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from immolake.llm.components import components
from immolake.llm.nodes import crowds, missed_links, node_pairs
from immolake.llm.shingles import minwise, one_bit_sketches, set_digests, shingles
from immolake.llm.texts import chosen, id_and_text, steps, stored
from immolake.session import ship_package

#: With paths of 3 tokens, 24 trees miss a pair of similarity 0.8 once in 30 million; with 4, once in 300,000.
TREES = 24
FIRST_TOKENS = 3
MOST_TOKENS = 5


def _sketches(docs: DataFrame, size: int) -> DataFrame:
    """Per document: set size, set digest, one-bit sketch and the tokens of all paths."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            sets, counts = shingles(batch.column("text"), size)
            tokens = minwise(sets, counts, TREES * MOST_TOKENS)
            first, second = set_digests(sets, counts)
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "n": pa.array(counts.astype(np.int64)),
                    "set1": pa.array(first),
                    "set2": pa.array(second),
                    "bits": pa.array(one_bit_sketches(tokens)),
                    "tokens": pa.array([row.tobytes() for row in tokens], pa.binary()),
                }
            )

    schema = "doc_id bigint, n bigint, set1 bigint, set2 bigint, bits bigint, tokens binary"
    return stored(id_and_text(docs).mapInArrow(sketch, schema), "sketches")


def _node(length: int) -> Column:
    """Key of the node that a document reaches with ``length`` tokens in a tree."""
    return F.xxhash64("tree", F.substring("path", 1, 4 * length))


def _candidates(sets: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Pairs to confirm, and the members of nodes that are still large at full path length."""
    # Each row takes along only the tokens of its own tree.
    path = F.substring("tokens", F.col("tree") * (4 * MOST_TOKENS) + 1, F.lit(4 * MOST_TOKENS))
    members = sets.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1)))).withColumn("path", path)
    found = []
    for length in range(FIRST_TOKENS, MOST_TOKENS + 1):
        members = members.select("id", "n", "bits", "copies", "tree", "path", _node(length).alias("node"))
        pairs, members = node_pairs(members, percent)
        found.append(pairs)
        if members.isEmpty():
            break
    return stored(reduce(DataFrame.union, found).distinct(), "pairs"), members


def _confirmed(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs whose full shingle sets are similar enough."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(steps(batches, "text_a"), "text_b"):
            left, right = (shingles(batch.column(c), size) for c in ("text_a", "text_b"))
            ends = [np.cumsum(n) for _, n in (left, right)]
            keep = []
            for i in range(batch.num_rows):
                x = left[0][ends[0][i] - left[1][i] : ends[0][i]]
                y = right[0][ends[1][i] - right[1][i] : ends[1][i]]
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(common > 0 and 100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    # The texts of a pivot go to all its pairs: the narrow side is joined first, and Spark splits a pivot with many pairs.
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = stored(chosen(id_and_text(docs), ids, "doc_id"), "texts")
    both = (
        pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
        .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
        .select("a", "b", "text_a", "text_b")
    )
    return stored(both.mapInArrow(confirm, "a bigint, b bigint"), "confirmed")


def _sets(docs: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """Shingle sets of the documents named by ``ids``, as ``id`` and packed ``shingles``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            sets, counts = shingles(batch.column("text"), size)
            packed = [x.tobytes() for x in np.split(sets, np.cumsum(counts)[:-1])]
            yield pa.record_batch({"id": batch.column("doc_id"), "shingles": pa.array(packed, pa.binary())})

    return chosen(id_and_text(docs), ids, "doc_id").mapInArrow(pack, "id bigint, shingles binary")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    Shingles have ``size`` words; a shorter text is one shingle, and an empty or NULL one has none and is
    linked with nothing.  Returns ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id reachable over links) and ``kept``
    (whether that is the document itself).  Rows that share an id are one
    document with several texts.  Rows without an id are never linked: they
    are kept, with a NULL component.
    """
    ship_package(docs.sparkSession)
    sketches = _sketches(docs, size)
    # Documents with equal sets are one class, which its smallest id stands for.
    filled = sketches.where("n > 0 and doc_id is not null")
    classes = stored(
        filled.groupBy("set1", "set2").agg(
            F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.first("bits").alias("bits"), F.first("tokens").alias("tokens"), F.count(F.lit(1)).alias("copies")
        ),
        "classes",
    )
    pairs, crowded = _candidates(classes.withColumnRenamed("doc_id", "id"), percent)
    links = _confirmed(pairs, docs, size, percent)
    groups = components(links)

    open_crowds = crowds(crowded, groups)
    if not open_crowds.isEmpty():
        missed = missed_links(open_crowds, _sets(docs, open_crowds.select(F.col("id").alias("doc_id")), size), percent)
        groups = components(links.union(missed))

    of_class = classes.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "set1", "set2", F.coalesce("component", "doc_id").alias("component")
    )
    keys = [F.when(F.col("n") > 0, F.col(c)).alias(c) for c in ("set1", "set2")]
    return (
        sketches.select("doc_id", "n", *keys)
        .join(of_class, ["set1", "set2"], "left")
        .select(
            "doc_id",
            F.col("n").alias("n_shingles"),
            F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
