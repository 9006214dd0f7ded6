"""Profiles without a SQL statement, checked against brute force."""

from immolake.operators import profiling, withdrawn
from immolake.sources.tables import read_table


def test_widen_attributes_matches_brute_force(spark, odd_dir):
    raw = read_table(spark, odd_dir, "listings_a_raw")
    wide = profiling.widen_attributes(raw, "avito")
    keys = sorted({p["key"] for r in raw.select("attributes").collect() if r[0] for p in r[0] if p["key"] is not None})
    names = profiling.column_names(keys)
    assert wide.columns == ["source", "batch_file", "url"] + names
    expected = []
    for r in raw.select("batch_file", "url", "attributes").collect():
        last = {}
        for p in r["attributes"] or []:
            last[p["key"]] = p["value"]
        expected.append(("avito", r["batch_file"], r["url"]) + tuple(last.get(k) for k in keys))
    got = [tuple(r) for r in wide.collect()]
    def key(t):
        return tuple(str(x) for x in t)

    assert sorted(got, key=key) == sorted(expected, key=key)


def test_column_names_keep_case_variants_apart():
    assert profiling.column_names(["Secteur", "secteur", "SECTEUR", "Étage"]) == [
        "Secteur", "secteur (2)", "SECTEUR (3)", "Étage"
    ]


def test_withdrawn_listings(spark):
    # Made-up listings over four batches.
    a = [("b1", "u1", "Fes", "10 DH"), ("b2", "u1", "Fes", "9 DH"), ("b2", "u1", "Agadir", None), ("b2", "u2", None, "x"), ("b3", "u3", "", ""), ("b4", "u2", "", "")]
    b = [("b1", "https://x/flat-r1", None, "r1"), ("b2", "https://x/flat-r2", "5 DH", ""), ("b3", "https://x/new-r1", None, "r1"), ("b4", "v", None, None)]
    raw_a = spark.createDataFrame(a, "batch_file string, url string, city string, price string")
    raw_b = spark.createDataFrame([(f, u, "Rabat", p, r) for f, u, p, r in b], "batch_file string, url string, city string, price string, reference string")
    got = {tuple(r) for r in withdrawn.withdrawn_listings(raw_a, raw_b, n=2).collect()}
    assert got == {("avito", "u1", "b1", "b2", 2, "Agadir", 9), ("yakeey", "r2", "b2", "b2", 2, "Rabat", 5)}
    assert withdrawn.withdrawn_listings(raw_a, raw_b, n=4).count() == 0
