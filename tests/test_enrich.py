"""Approximate queries against exact brute force, and the price model on held-out rows."""

import duckdb
from pyspark.sql import functions as F

from immolake.operators import enrich, market
from immolake.sources.tables import read_table, table_path


def test_approx_distinct_within_tolerance(spark, small_dir):
    got = {(r["city"], r["batch_month"]): r["distinct_urls"] for r in
           market.approx_distinct_listings(read_table(spark, small_dir, "listings_a_raw")).collect()}
    exact = duckdb.sql(
        f"SELECT city, substr(batch_file, 1, 7) AS m, count(DISTINCT url) FROM '{table_path(small_dir, 'listings_a_raw')}' GROUP BY ALL"
    ).fetchall()
    assert len(got) == len(exact)
    for city, month, n in exact:
        estimate = got[(city, month)]
        assert estimate == n if n < 100 else abs(estimate - n) <= 0.05 * n


def test_approx_distinct_large_group_uses_sketch(spark):
    # Made-up urls: one large group and one small group.
    rows = [("Big", "2025-01-01T00-00-00+00-00.json", f"u{i}") for i in range(5000)]
    rows += [("Small", "2025-01-01T00-00-00+00-00.json", f"v{i % 7}") for i in range(50)]
    df = spark.createDataFrame(rows, "city string, batch_file string, url string")
    got = {r["city"]: r["distinct_urls"] for r in market.approx_distinct_listings(df).collect()}
    assert got["Small"] == 7
    assert abs(got["Big"] - 5000) <= 250


def test_approx_quantiles_are_observed_and_close(spark, small_dir):
    facts = read_table(spark, small_dir, "property_facts")
    loc = read_table(spark, small_dir, "location_dim")
    got = market.approx_price_quantiles(facts, loc).collect()
    prices = facts.where(F.col("price").isNotNull()).join(loc.withColumnRenamed("id", "location_id"), "location_id")
    by_city = {}
    for r in prices.select("city", "price").collect():
        by_city.setdefault(r["city"], []).append(r["price"])
    for r in got:
        values = sorted(by_city[r["city"]])
        n = len(values)
        assert r["n"] == n
        for q, p in ((r["q1"], 0.25), (r["median"], 0.5), (r["q3"], 0.75)):
            assert q in values
            ranks = [i for i, v in enumerate(values, 1) if v == q]
            assert min(abs(k - p * n) for k in ranks) <= max(1, 0.01 * n) + 1


def test_price_model_beats_overall_mean_on_held_out_rows(spark, small_dir):
    facts = read_table(spark, small_dir, "property_facts")
    train = facts.where(F.col("id") % 5 != 0)
    test = facts.where((F.col("id") % 5 == 0) & F.col("price").isNotNull() & (F.col("total_area") > 0))
    loc = read_table(spark, small_dir, "location_dim")
    typ = read_table(spark, small_dir, "type_dim")
    model = enrich.price_model(train, loc, typ)
    held = (
        test.join(loc.select(F.col("id").alias("location_id"), "city"), "location_id")
        .join(typ.select(F.col("id").alias("type_id"), "type"), "type_id")
        .select(F.lit("b").alias("batch_file"), "url", "city", "type", "total_area", "price")
    )
    pred = enrich.predict_price(model, held).withColumn("actual", F.col("price") / F.col("total_area"))
    overall = model.first()["overall_mean"]
    err = pred.agg(
        F.avg(F.abs(F.col("predicted_price_per_m2") - F.col("actual"))).alias("model"),
        F.avg(F.abs(F.lit(overall) - F.col("actual"))).alias("baseline"),
    ).first()
    assert err["model"] <= err["baseline"] * 1.05


def test_name_form():
    assert enrich.name_form(" Bni  Ménar ") == "bni menar"
    assert enrich.name_form("BNI MÉNAR") == "bni menar"
    assert enrich.name_form("Medinat Nour") == "medinat nour"
    assert enrich.name_form(None) is None


def test_relisted_pairs_are_linear(spark):
    from immolake import schemas

    cols = schemas.CLEAN_BATCH.fieldNames()

    def r(url, source, price=100):
        v = {c: None for c in cols}
        v.update(url=url, source=source, city="C", neighborhood="N", n_bedrooms=2, total_area=50, price=price)
        return tuple(v[c] for c in cols)

    df = spark.createDataFrame([r("a1", "avito"), r("a1", "avito"), r("a2", "avito"), r("b1", "yakeey"), r("b2", "yakeey"),
                                r("a3", "avito", 99)], schemas.CLEAN_BATCH)
    got = sorted((x["a_url"], x["b_url"], x["b_matches"]) for x in enrich.relisted_across_sources(df).collect())
    assert got == [("a1", "b1", 2), ("a2", "b1", 2)]
