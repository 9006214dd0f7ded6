"""Merkle manifest of a dataset: one root digest that proves every row.

Rows are leaves of a tree per group, and the trees' digests are the leaves of
one more tree above them.  The built levels are stored as node rows linked to
their parents.  A recursive query then climbs from each leaf to the root: it
gathers the siblings met on the way and folds the leaf into them, which tells
whether the row is still the one that the manifest was built from.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from immolake.llm.texts import stored
from immolake.operators.keys import number_rows

#: Children of a node.
RUN = 8
#: A node above so many levels has one copy for each block of ``RUN ** BLOCK_LEVELS`` leaves, so no key serves more.
BLOCK_LEVELS = 4

CLIMB = """
WITH RECURSIVE climb AS (
  SELECT leaf_no, parent, slot, unhex(tampered) AS folded, CAST(NULL AS BINARY) AS siblings, 0 AS level FROM {leaves}
  UNION ALL
  SELECT c.leaf_no, n.parent, n.slot,
         unhex(sha2(concat(left(n.children, 64 * c.slot), lower(hex(c.folded)), substr(n.children, 64 * c.slot + 65)), 256)),
         unhex(concat(left(n.children, 64 * c.slot), substr(n.children, 64 * c.slot + 65))),
         c.level + 1
  FROM climb c JOIN {nodes} n ON c.parent = n.node
)
SELECT leaf_no, IF(parent IS NULL, folded, NULL) AS folded, siblings, level FROM climb LIMIT ALL
"""


def digest_of(*values: Column) -> Column:
    """SHA-256 of a row's values as lowercase hex.

    Each value is preceded by its length in UTF-8 bytes and a colon, so
    neighbouring values can't be confused; NULL counts as ``-``.
    """
    texts = [value.cast("string") for value in values]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*fields), 256)


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """Levels above ``tree``, ``at`` (from 0), ``leaves`` (of the whole tree) and ``digest``; each is stored once.

    A tree rises until one node remains, so one with a single leaf has no level.
    """
    built: list[DataFrame] = []
    most = nodes.agg(F.max("leaves")).first()[0] or 0
    while RUN ** len(built) < most:
        runs = (
            nodes.where(F.col("leaves") > RUN ** len(built))
            .groupBy("tree", "leaves", F.expr(f"at div {RUN}").alias("at"))
            .agg(F.array_join(F.array_sort(F.collect_list(F.struct("at", "digest")))["digest"], "").alias("children"))
        )
        nodes = stored(runs.withColumn("digest", F.sha2("children", 256)), "manifest-level")
        built.append(nodes)
    return built


def _tops(nodes: DataFrame, built: list[DataFrame]) -> DataFrame:
    """``tree`` and the ``digest`` of its last remaining node."""
    tops = [nodes.where("leaves = 1")] + [
        level.where(F.col("leaves").between(RUN**i + 1, RUN ** (i + 1))) for i, level in enumerate(built)
    ]
    return reduce(DataFrame.unionByName, [t.select("tree", "digest") for t in tops])


def _block(level: Column) -> Column:
    """Leaves that share one copy of a node row of this level."""
    return F.element_at(F.array(*[F.lit(RUN**i) for i in range(1, BLOCK_LEVELS + 1)]), F.least(level, F.lit(BLOCK_LEVELS)))


def _key(leaf: Column, level: Column) -> Column:
    """Key of the node row of ``level`` through which the ``leaf``-th leaf of a tree climbs; the tree starts at ``first``."""
    return (F.col("first") + leaf - leaf % _block(level)) * 64 + level


def _node_rows(trees: DataFrame, built: list[DataFrame], upper: list[DataFrame]) -> DataFrame:
    """All node rows: ``node``, ``parent`` (NULL at the root), ``slot`` in the parent, and the ``children`` digests."""
    top = F.col("depth") + len(upper)
    rows = []
    for i, level in enumerate(built, 1):
        rows.append(
            level.join(trees.drop("leaves"), "tree").select(
                "first", top.alias("top"), F.lit(i).alias("level"), "children",
                (F.col("at") * RUN**i).alias("from_leaf"),
                F.least((F.col("at") + 1) * RUN**i, F.col("leaves")).alias("to_leaf"),
                (F.when(F.col("depth") == i, F.col("tree")).otherwise(F.col("at")) % RUN).alias("slot"),
            )
        )
    for i, level in enumerate(upper, 1):
        under = trees.withColumn("at", F.expr(f"tree div {RUN**i}"))
        rows.append(
            level.select("at", "children").join(under, "at").select(
                "first", top.alias("top"), (F.col("depth") + i).alias("level"), "children",
                F.lit(0).cast("bigint").alias("from_leaf"), F.col("leaves").alias("to_leaf"), (F.col("at") % RUN).alias("slot"),
            )
        )
    level = F.col("level")
    copies = reduce(DataFrame.unionByName, rows).withColumn(
        "leaf", F.explode(F.sequence("from_leaf", F.col("to_leaf") - 1, _block(level).cast("bigint")))
    )
    return copies.select(
        _key(F.col("leaf"), level).alias("node"),
        F.when(level < F.col("top"), _key(F.col("leaf"), level + 1)).alias("parent"),
        F.col("slot").cast("int").alias("slot"),
        "children",
    )


def prove(rows: DataFrame, tree: str, order: str) -> DataFrame:
    """Build the manifest over ``rows`` and check every row against it.

    ``rows`` has the columns named by ``tree`` and ``order``, ``leaf`` (the
    digest that the manifest is built from) and ``tampered`` (the digest of
    the row as it is found now); other columns are ignored.  Leaves ascend by
    ``order`` in their tree, ties by digest, and trees by their name's bytes;
    NULL comes first.  Trees are meant to be few, such as languages.

    Returns per row: ``order``, ``leaf``, ``subroot`` (of its tree), ``root``,
    ``proof_sha256`` (digest of all siblings from the leaf up, left to right),
    ``folded_root`` and ``verified``.  Repeated rows are leaves of their own.
    An empty table gives no rows.
    """
    taken = rows.select(F.col(f"`{tree}`").alias("name"), F.col(f"`{order}`").alias("place"), "leaf", "tampered")
    numbered = stored(number_rows(taken, ["name", "place", "leaf"], -1, "leaf_no"), "manifest-leaves")
    trees = numbered.groupBy("name").agg(F.min("leaf_no").alias("first"), F.count(F.lit(1)).alias("leaves"))
    trees = stored(number_rows(trees, ["first"], -1, "tree"), "manifest-trees")
    leaves = numbered.join(trees, numbered["name"].eqNullSafe(trees["name"])).drop("name")
    leaves = leaves.withColumn("at", F.col("leaf_no") - F.col("first"))

    nodes = leaves.select("tree", "at", "leaves", F.col("leaf").alias("digest"))
    built = _levels(nodes)
    subroots = stored(_tops(nodes, built), "manifest-subroots")
    above = subroots.select(F.lit(0).alias("tree"), F.col("tree").alias("at"), F.lit(trees.count()).alias("leaves"), "digest")
    upper = _levels(above)
    top = _tops(above, upper).first()
    root = F.lit(top.digest if top else None).cast("string")

    depth = reduce(lambda found, i: found + (F.col("leaves") > RUN**i).cast("int"), range(len(built)), F.lit(0))
    trees = trees.withColumn("depth", depth).drop("name")
    climbing = leaves.withColumn("depth", depth).select(
        "leaf_no",
        F.when(F.col("depth") + len(upper) > 0, _key(F.col("at"), F.lit(1))).alias("parent"),
        (F.when(F.col("depth") == 0, F.col("tree")).otherwise(F.col("at")) % RUN).cast("int").alias("slot"),
        "tampered",
    )
    if not built and not upper:
        linked = climbing.sparkSession.createDataFrame([], "node bigint, parent bigint, slot int, children string")
    else:
        linked = stored(_node_rows(trees, built, upper), "manifest-nodes")
    steps = climbing.sparkSession.sql(CLIMB, leaves=climbing, nodes=linked)
    siblings = F.transform(F.array_sort(F.collect_list(F.struct("level", "siblings"))), lambda s: F.lower(F.hex(s["siblings"])))
    proofs = steps.groupBy("leaf_no").agg(
        F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"), F.lower(F.hex(F.max("folded"))).alias("folded_root")
    )
    return (
        leaves.select("leaf_no", "tree", F.col("place").alias(order), "leaf")
        .join(subroots.withColumnRenamed("digest", "subroot"), "tree")
        .join(proofs, "leaf_no")
        .select(order, "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root", F.col("folded_root").eqNullSafe(root).alias("verified"))
    )
