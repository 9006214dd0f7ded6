"""Manifest proofs against a plain recomputation of the tree."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from immolake.llm import merkle_manifest


def digest(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def climb(leaves: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """Root of a tree, and for each leaf the siblings before and after it on every level."""
    paths: list[list] = [[] for _ in leaves]
    nodes, under = leaves, [[i] for i in range(len(leaves))]
    while len(nodes) > 1:
        runs = [range(a, min(a + 8, len(nodes))) for a in range(0, len(nodes), 8)]
        for run in runs:
            for i in run:
                for leaf in under[i]:
                    paths[leaf].append(([nodes[j] for j in run if j < i], [nodes[j] for j in run if j > i]))
        nodes, under = [digest(*[nodes[i] for i in run]) for run in runs], [[x for i in run for x in under[i]] for run in runs]
    return nodes[0], paths


def expected(rows: list[tuple]) -> list[tuple]:
    trees: dict = {}
    for name, place, leaf, tampered in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0, r[2])):
        trees.setdefault(name, []).append((place, leaf, tampered))
    built = [climb([leaf for _, leaf, _ in tree]) for tree in trees.values()]
    root, above = climb([top for top, _ in built])
    out = []
    for tree, (top, paths), higher in zip(trees.values(), built, above):
        for (place, leaf, folded), path in zip(tree, paths):
            path = path + higher
            for before, after in path:
                folded = digest(*before, folded, *after)
            proof = digest(*[x for before, after in path for x in before + after])
            out.append((place, leaf, top, root, proof, folded, folded == root))
    return out


def made_up(sizes: dict) -> list[tuple]:
    """Leaves of made-up rows; every fifth was tampered with."""
    rows = []
    for name, size in sizes.items():
        for i in range(size):
            leaf = digest(str(name), str(i))
            rows.append((name, i * 3, leaf, digest("changed", leaf) if i % 5 == 0 else leaf))
    return rows


@pytest.mark.parametrize(
    "sizes",
    [
        {"en": 1},
        {"en": 8, "fr": 9},
        {None: 3, "é": 1, "z": 65, "": 2},
        {f"t{i:02}": i % 3 + 1 for i in range(70)},
        {"en": 4700, "fr": 2},
    ],
    ids=["one leaf", "full and broken run", "odd names", "many trees", "blocks"],
)
def test_proofs_equal_a_plain_tree(spark, sizes):
    rows = made_up(sizes)
    df = spark.createDataFrame(rows, "lang string, doc_id bigint, leaf string, tampered string").withColumn("slot", F.lit("other"))
    found = merkle_manifest.prove(df, "lang", "doc_id")
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted(map(tuple, found.collect())) == sorted(expected(rows))


def test_repeated_rows_are_leaves_of_their_own_and_null_places_come_first(spark):
    leaf = digest("x")
    rows = [("en", 7, leaf, leaf)] * 3 + [("en", None, digest("y"), leaf)]
    found = merkle_manifest.prove(spark.createDataFrame(rows, "lang string, doc_id bigint, leaf string, tampered string"), "lang", "doc_id")
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected(rows)))
    assert found.where("verified").count() == 3


def test_no_rows_no_proofs(spark):
    empty = spark.createDataFrame([], "lang string, doc_id bigint, leaf string, tampered string")
    assert merkle_manifest.prove(empty, "lang", "doc_id").count() == 0


def test_digest_keeps_fields_apart(spark):
    rows = spark.createDataFrame([("ab", "c"), ("a", "bc"), (None, "é"), ("-", "é")], "a string, b string")
    found = [r[0] for r in rows.select(merkle_manifest.digest_of(F.col("a"), F.col("b"))).collect()]
    assert found == [digest("2:ab1:c"), digest("1:a2:bc"), digest("-2:é"), digest("1:-2:é")]
