"""Grouping of ads into flats, against comparing every pair."""

import random

import pytest

from immolake import schemas
from immolake.operators import flats, runs
from immolake.operators.enrich import name_form


def brute_force(ads):
    """Flats found by comparing all pairs of ads, as {ad_id: (flat_id, ads, both_sites)}."""
    def key(a):
        form = name_form(a["city"]), name_form(a["neighborhood"]), a["n_bedrooms"], a["total_area"]
        return form if None not in form and form[0] and form[1] and (a["price"] or 0) > 0 else None

    group = {a["ad_id"]: a["ad_id"] for a in ads}
    for _ in ads:
        changed = False
        for a in ads:
            for b in ads:
                near = key(a) is not None and key(a) == key(b) and 100 * max(a["price"], b["price"]) <= 105 * min(a["price"], b["price"])
                if near and group[a["ad_id"]] < group[b["ad_id"]]:
                    group[b["ad_id"]], changed = group[a["ad_id"]], True
        if not changed:
            break
    out = {}
    for a in ads:
        own = [b for b in ads if group[b["ad_id"]] == group[a["ad_id"]]]
        out[a["ad_id"]] = (group[a["ad_id"]], len(own), {"avito", "yakeey"} <= {b["source"] for b in own})
    return out


def made_up_ads(seed, n):
    """Made-up ads: few places under several spellings, prices close together, and odd values."""
    rng = random.Random(seed)
    return [
        dict(
            ad_id=i, source=rng.choice(["avito", "yakeey"]), city=rng.choice(["Fès", "FES ", "fes", "Rabat", "", None]),
            neighborhood=rng.choice(["Agdal", " agdal", "Hay  Riad", None]), n_bedrooms=rng.choice([2, 3, None]), total_area=rng.choice([80, 80, None]),
            price=rng.choice([None, 0, -5, *(100_000 + 1_250 * rng.randrange(60) for _ in range(9))]),
        )
        for i in rng.sample(range(10 * n), n)
    ]


def frame(spark, ads):
    return spark.createDataFrame([tuple(a.get(c) for c in schemas.MARKET_ADS.fieldNames()) for a in ads], schemas.MARKET_ADS)


@pytest.mark.parametrize("block", [3, 4096])
def test_equals_comparing_all_pairs(spark, monkeypatch, block):
    """With blocks of three rows, chains of prices run across many blocks."""
    monkeypatch.setattr(runs, "BLOCK_ROWS", block)
    ads = made_up_ads(block, 150)
    found = {r["ad_id"]: tuple(r)[1:] for r in flats.group_ads_into_flats(frame(spark, ads)).collect()}
    assert found == brute_force(ads)


def test_five_percent_is_near_and_a_chain_goes_on(spark):
    def ad(i, price):
        return dict(ad_id=i, source="avito", city="Rabat", neighborhood="Agdal", n_bedrooms=2, total_area=80, price=price)

    ads = [ad(5, 2_000_000_000), ad(4, 2_100_000_000), ad(3, 100), ad(2, 105), ad(1, 110), ad(6, 116)]
    found = {r["ad_id"]: r["flat_id"] for r in flats.group_ads_into_flats(frame(spark, ads)).collect()}
    assert found == {5: 4, 4: 4, 3: 1, 2: 1, 1: 1, 6: 6}


def test_one_place_with_most_ads_is_spread_over_tasks(spark):
    """A single place fills the table; its sorted prices still lie in several partitions."""
    prices = spark.range(40_000).selectExpr("'x' as place", "cast(id * 7 as int) as price")
    found = runs.number_runs(prices, ["place"], "price", lambda before, price: price % 7000 == 0)
    assert found.groupBy("run").count().where("count = 1000").count() == 40
    sizes = [r["count"] for r in found.selectExpr("spark_partition_id() as p").groupBy("p").count().collect()]
    assert len(sizes) > 1 and max(sizes) < 40_000


def test_no_ads(spark):
    assert flats.group_ads_into_flats(frame(spark, [])).count() == 0
