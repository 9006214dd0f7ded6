"""Compare the members of nodes that similar sets meet in, without laying out the pairs of large nodes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from immolake.llm.components import components
from immolake.llm.texts import ragged, stored

#: Up to this size a node is compared pair by pair.
SMALL = 12
#: Of 64 one-bit tokens, sets of similarity 0.8 differ in about 6 and unrelated ones in 32.
MOST_BITS = 24
#: Members of a crowd that one task compares with as many others.
PART = 256


def _may_match(percent: int) -> Column:
    """Whether two members of a node can be similar, by set sizes and sketches."""
    sizes = F.least("a.n", "b.n") * 100 >= F.greatest("a.n", "b.n") * percent
    return sizes & (F.bit_count(F.col("a.bits").bitwiseXOR(F.col("b.bits"))) <= MOST_BITS)


def node_pairs(members: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Pairs ``a`` < ``b`` to confirm, and the members of large nodes with their pivot.

    ``members`` holds ``node``, ``id``, ``n`` (set size), ``bits`` (sketch)
    and ``copies`` (how many equal sets the member stands for).  Large nodes
    are compared with one pivot only: the member with most copies, as near
    copies are more alike to their common source than to each other.
    """
    # Windows let every member move once only, and spill nodes that don't fit memory.
    node = Window.partitionBy("node")
    pivot = F.min_by(F.struct("id", "n", "bits"), F.struct(-F.col("copies"), "id")).over(node)
    met = members.withColumn("size", F.count(F.lit(1)).over(node)).where("size > 1")
    sized = stored(met.withColumn("pivot", pivot), "nodes")
    small = sized.where(F.col("size") <= SMALL).select("node", "id", "n", "bits")
    pairs = small.alias("a").join(small.alias("b"), "node").where(F.col("a.id") < F.col("b.id")).where(_may_match(percent))
    large = sized.where(F.col("size") > SMALL).drop("size")
    star = large.select(F.struct("id", "n", "bits").alias("b"), F.col("pivot").alias("a")).where("a.id != b.id")
    ids = [F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b")]
    return pairs.select(*ids).union(star.where(_may_match(percent)).select(*ids)), large


def crowds(large: DataFrame, groups: DataFrame) -> DataFrame:
    """Members of large nodes that a link could still tie to another group.

    Nodes with common members form one crowd, so two sets meet only once.
    ``groups`` (``node``, ``component``) is what links have tied together so far.  Returns ``id``,
    ``crowd``, ``own`` (its group), ``apart`` (whether that is not the
    crowd's largest group), and the crowd's ``size`` and ``aparts``.
    """
    members = stored(large.select("id", F.col("pivot.id").alias("pivot")).distinct(), "crowd-members")
    together = components(members.select(F.col("id").alias("a"), F.col("pivot").alias("b")))
    placed = (
        members.select("id").distinct()
        .join(together.select(F.col("node").alias("id"), F.col("component").alias("crowd")), "id", "left")
        .join(groups.select(F.col("node").alias("id"), F.col("component").alias("own")), "id", "left")
        .select("id", F.coalesce("crowd", "id").alias("crowd"), F.coalesce("own", "id").alias("own"))
    )
    of_group = placed.groupBy("crowd", "own").agg(F.count(F.lit(1)).alias("n"))
    of_crowd = of_group.groupBy("crowd").agg(F.sum("n").alias("size"), F.max(F.struct("n", "own")).alias("main"))
    found = placed.join(of_crowd.where("size > main.n"), "crowd")
    return stored(
        found.select("id", "crowd", "own", (F.col("own") != F.col("main.own")).alias("apart"), "size", (F.col("size") - F.col("main.n")).alias("aparts")),
        "crowds",
    )


def missed_links(crowd: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between different groups of a crowd, which comparing with pivots has missed.

    Every member apart from the largest group is compared exactly with all
    members of other groups.  Both sides are dealt into parts, and a task
    counts the common shingles of one part with another from their sorted
    sets.  So no row per pair arises, and no part grows with its crowd.  ``sets`` holds ``id``
    and ``shingles`` (sorted 64-bit hashes) of the members.
    """
    rows = crowd.join(sets, "id")
    parts = lambda n: F.ceil(F.col(n) / PART).cast("int")
    dealt = lambda n: F.pmod(F.xxhash64("id"), parts(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), parts(n) - 1))
    members = rows.withColumn("i", dealt("size")).withColumn("j", every("aparts")).withColumn("asks", F.lit(False))
    aparts = rows.where("apart").withColumn("j", dealt("aparts")).withColumn("i", every("size")).withColumn("asks", F.lit(True))
    met = members.unionByName(aparts).select("crowd", "i", "j", "id", "own", "shingles", "asks")

    def compare(part: pa.Table) -> pa.Table:
        return _common(part.filter(pc.invert(part["asks"])), part.filter(part["asks"]), percent)

    return stored(met.groupBy("crowd", "i", "j").applyInArrow(compare, "a bigint, b bigint"), "missed-links")


def _common(members: pa.Table, aparts: pa.Table, percent: int) -> pa.Table:
    """Links of each apart set with the members of other groups, one per group."""
    found: tuple[list, list] = ([], [])
    if members.num_rows and aparts.num_rows:
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in members["shingles"]]
        sizes = np.array([len(x) for x in sets])
        order = np.argsort(hashes := np.concatenate(sets), kind="stable")
        hashes, holder = hashes[order], np.repeat(np.arange(len(sets)), sizes)[order]
        ids, own = members["id"].to_numpy(), members["own"].to_numpy()
        for one, group, packed in zip(aparts["id"].to_pylist(), aparts["own"].to_pylist(), aparts["shingles"]):
            wanted = np.frombuffer(packed.as_buffer(), np.uint64)
            starts = np.searchsorted(hashes, wanted, "left")
            common = np.bincount(holder[ragged(starts, np.searchsorted(hashes, wanted, "right") - starts)], minlength=len(sets))
            near = (100 * common >= percent * (len(wanted) + sizes - common)) & (common > 0) & (own != group)
            at = np.flatnonzero(near)
            at = at[np.unique(own[at], return_index=True)[1]]
            found[0].extend([one] * len(at))
            found[1].extend(ids[at].tolist())
    return pa.table({"a": pa.array(found[0], pa.int64()), "b": pa.array(found[1], pa.int64())})
