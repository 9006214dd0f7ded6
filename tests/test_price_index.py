"""The like-for-like index against a regression with one column per listing and month."""

import math
import random

import numpy as np

from immolake.operators import price_index

RAW = "url string, city string, batch_file string, price string, attributes array<struct<key: string, value: string>>"
PRICES = "source string, url string, city string, month string, price int"


def index_of(spark, rows):
    found = price_index.like_for_like_index(spark.createDataFrame(rows, PRICES)).collect()
    return {(r["city"], r["month"]): (r["listings"], r["index"]) for r in found}


def regression(rows):
    """Effects of all months of one city by least squares on indicator columns."""
    months, listings = sorted({r[3] for r in rows}), sorted({r[1] for r in rows})
    design = np.zeros((len(rows), len(months) + len(listings)))
    for i, (_, url, _, month, _) in enumerate(rows):
        design[i, months.index(month)] = design[i, len(months) + listings.index(url)] = 1
    fit = np.linalg.lstsq(design, np.log([r[4] for r in rows]), rcond=None)[0]
    return {m: 100 * math.exp(fit[i] - fit[0]) for i, m in enumerate(months)}


def test_equals_a_regression(spark):
    rng = random.Random(8)
    rows = {c: [("a", f"u{i}", c, f"2025-0{m}", rng.randint(10, 99)) for i in range(15) for m in range(1, 8) if rng.random() < 0.5] for c in "xy"}
    found = index_of(spark, rows["x"] + rows["y"])
    for city in "xy":
        for month, index in regression(rows[city]).items():
            listings, got = found[city, month]
            assert listings == sum(r[3] == month for r in rows[city]) and math.isclose(got, index, rel_tol=1e-9)
    dearer = [r[:4] + (r[4] * 7,) if r[1] == "u3" else r for r in rows["x"]]
    again = index_of(spark, dearer)
    assert all(math.isclose(v[1], found[k][1], rel_tol=1e-9) for k, v in again.items())


def test_months_without_a_link_to_the_first(spark):
    rows = [("a", "u", "x", "01", 10), ("a", "u", "x", "03", 20), ("a", "v", "x", "02", 5), ("a", "w", "x", "02", 5), ("a", "w", "x", "04", 6)]
    found = index_of(spark, rows)
    assert found["x", "01"] == (1, 100.0) and math.isclose(found["x", "03"][1], 200)
    assert found["x", "02"] == (2, None) and found["x", "04"] == (1, None)
    assert index_of(spark, []) == {}


def test_prices_per_listing_and_month(spark):
    raw = [("u", "Fès", "2025-01-01T", "90 DH", []), ("u", " fes", "2025-01-09T", "80 DH", []), ("u", "", "2025-01", "5 DH", []), ("u", "Fès", "2025-02", "0 DH", [])]
    a, b = spark.createDataFrame(raw, RAW), spark.createDataFrame(raw[:1] * 2 + [("v", None, "2025-01", "7 DH", None)], RAW)
    got = sorted(tuple(r) for r in price_index.monthly_prices(a, b).collect())
    assert got == [("avito", "u", "fes", "2025-01", 80), ("yakeey", "u", "fes", "2025-01", 90)]
