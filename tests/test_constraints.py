"""Discovered constraints against trying every column set and reference on small tables."""

import random
from itertools import combinations

from immolake.operators import constraints


def keys_by_trying(rows, names, share, width):
    found = {}
    for size in range(1, width + 1):
        for s in combinations(range(len(names)), size):
            broken = len(rows) - len({tuple(r[i] for i in s) for r in rows})
            if broken <= share * len(rows) and not any(set(f) <= set(s) for f in found):
                found[s] = broken
    return {",".join(names[i] for i in s): n for s, n in found.items()}


def test_finds_what_trying_finds(spark):
    rng = random.Random(2)
    rows = [(i % 97, rng.choice([None, 1, 2, 3, 8]), rng.choice("abcd"), i // 97, float(i)) for i in range(200)]
    rows += rows[:1]
    names = ["a", "b", "c", "d", "x"]
    facts = spark.createDataFrame(rows, "a int, b bigint, c string, d int, x double")
    dim = spark.createDataFrame([(i, t) for i, t in zip((1, 2, 3), "abc")], "id int, name string")
    empty = spark.createDataFrame([], "id int")
    for share in (0.01, 0.5):
        found = constraints.discover_constraints({"facts": facts, "dim": dim, "empty": empty}, share, 3).collect()
        keys = {r["columns"]: r["broken"] for r in found if r["kind"] == "unique" and r["table_name"] == "facts"}
        assert keys == keys_by_trying(rows, names, share, 3)
        held = {(r["table_name"], r["columns"], r["target"]): r["broken"] for r in found if r["kind"] == "reference"}
        expected = {}
        for i, column, target, values in ((0, "a", "id", {1, 2, 3}), (1, "b", "id", {1, 2, 3}), (2, "c", "name", set("abc")), (3, "d", "id", {1, 2, 3})):
            broken = sum(r[i] is not None and r[i] not in values for r in rows)
            if broken <= share * len(rows):
                expected["facts", column, f"dim.{target}"] = broken
        assert held == expected
    bounds = {(r["table_name"], r["columns"]): (r["low"], r["high"], r["broken"]) for r in found if r["kind"] == "range"}
    assert bounds == {("facts", "a"): (0, 96, 0), ("facts", "b"): (1, 8, 0), ("facts", "d"): (0, 2, 0), ("facts", "x"): (0, 199, 0), ("dim", "id"): (1, 3, 0)}
    assert constraints.discover_constraints({"empty": empty}).collect() == []


def test_estimates_fill_sketches_without_sorting_rows(spark, monkeypatch):
    passes = []
    digests = constraints._digests
    monkeypatch.setattr(constraints, "_digests", lambda df, sets: passes.append(len(sets)) or digests(df, sets))
    names = [f"c{i}" for i in range(21)]
    df = spark.range(50).selectExpr(*[f"id % {i + 1} AS {c}" for i, c in enumerate(names)])
    sets = list(combinations(names, 2))
    found = constraints._estimated(df, sets)
    assert set(found) == set(sets) and sum(passes) == len(sets)
    assert max(passes) < int(spark.conf.get("spark.sql.objectHashAggregate.sortBased.fallbackThreshold"))
