"""Comparable flats, against ranking every other flat."""

import pytest

from immolake.operators import comparables
from tests.test_flats import frame, made_up_ads


def brute_force(flats, k):
    out = set()
    for a in flats:
        def order(b):
            same = a["neighborhood_form"] is not None and a["neighborhood_form"] == b["neighborhood_form"]
            return not same, abs(a["total_area"] - b["total_area"]), b["flat_id"]

        others = [b for b in flats if b != a and (a["city_form"], a["n_bedrooms"]) == (b["city_form"], b["n_bedrooms"])]
        for rank, b in enumerate(sorted(others, key=order)[:k], 1):
            out.add((a["flat_id"], rank, b["flat_id"], not order(b)[0], b["total_area"] - a["total_area"], b["price_per_m2"]))
    return out


@pytest.mark.parametrize("k", [1, 3, 7])
def test_equals_ranking_all_others(spark, k):
    """Made-up ads with few areas and neighborhoods, so that ties and small neighborhoods are common."""
    ads = made_up_ads(k, 300)
    for i, ad in enumerate(ads):
        ad["total_area"] = ad["total_area"] and 60 + i * i % 23
        ad["neighborhood"] = ad["neighborhood"] if i % 3 else f"n{i % 40}"
        ad |= dict(posted_at=None, url=str(i), type="Studio")
    table = frame(spark, ads)
    flats = [r.asDict() for r in comparables.described_flats(table).collect()]
    found = comparables.comparable_flats(table, k).collect()
    assert len(flats) > 40 and len(found) == len(set(found))
    assert {tuple(r) for r in found} == brute_force(flats, k)


def test_no_ads(spark):
    assert comparables.comparable_flats(frame(spark, [])).count() == 0
