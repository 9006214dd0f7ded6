"""Matching attribute keys against a plain comparison of all values; the listings are made up for the test."""

import math
import random
import re
from collections import Counter

from immolake.operators import matching

RAW = "attributes array<struct<key: string, value: string>>"


def number(value):
    found = re.match("([   ]*[0-9])+", value)
    return int(re.sub("[^0-9]", "", found[0])) if found else None


def similarity(a, b):
    """Of two lists of values; None if only one of them is numeric."""
    xs, ys = ([n for n in map(number, v) if n is not None] for v in (a, b))
    numeric = [2 * len(n) > len(v) for n, v in ((xs, a), (ys, b))]
    if numeric[0] != numeric[1]:
        return None
    if numeric[0]:
        return 1 - max(abs(sum(x <= p for x in xs) / len(xs) - sum(y <= p for y in ys) / len(ys)) for p in xs + ys)
    ca, cb = (Counter(v.lower() for v in side) for side in (a, b))
    return sum(min(ca[v] / len(a), cb[v] / len(b)) for v in ca)


def test_equals_a_plain_comparison(spark):
    rng = random.Random(5)
    makers = {
        "area": lambda: f" {rng.randint(1, 40)}0 m²",
        "fee": lambda: rng.choice(["1 200 DH", "1 300", "007", "none", "9" * 30]),
        "age": lambda: rng.choice(["new", "NEW", "old"]),
        "view": lambda: rng.choice(["sea", "", "old"]),
    }
    sides = [[[(k, make()) for k, make in makers.items() if rng.random() < 0.8] for _ in range(60)] for _ in "ab"]
    frames = [spark.createDataFrame([(row,) for row in side] + [(None,), ([(None, "x"), ("area", None)],)], RAW) for side in sides]
    found = {(r["key_a"], r["key_b"]): r for r in matching.match_attribute_keys(*frames).collect()}
    values = [{k: [v for row in side for key, v in row if key == k] for k in makers} for side in sides]
    expected = {(a, b): similarity(values[0][a], values[1][b]) for a in makers for b in makers}
    assert set(found) == {k for k, v in expected.items() if v is not None}
    assert all(math.isclose(r["similarity"], expected[k], abs_tol=1e-12) for k, r in found.items())
    assert {k for k, r in found.items() if r["matched"]} == {(k, k) for k in makers if expected[k, k] >= 0.8}
    swapped = matching.match_attribute_keys(*frames[::-1]).collect()
    assert all(math.isclose(r["similarity"], found[r["key_b"], r["key_a"]]["similarity"], abs_tol=1e-12) for r in swapped)
