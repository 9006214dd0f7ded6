"""The flats most like each flat on offer, as evidence for a fair price."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from immolake.operators.flats import GROUP_ADS_INTO_FLATS_SQL, PLACE_FORM_SQL, group_ads_into_flats, with_place_forms
from immolake.session import checkpoint_root


def described_flats(ads: DataFrame) -> DataFrame:
    """One row per flat whose latest ad tells its city, rooms, area and price; without a neighborhood, its form is NULL."""
    latest = F.max(F.struct("posted_at", "ad_id", "city", "neighborhood", "n_bedrooms", "total_area", "price")).alias("ad")
    flats = ads.join(group_ads_into_flats(ads).select("ad_id", "flat_id"), "ad_id").groupBy("flat_id").agg(latest)
    told = with_place_forms(flats.select("flat_id", "ad.*")).where("city_form <> '' and n_bedrooms is not null and total_area > 0 and price > 0")
    return told.select(
        "flat_id",
        "city_form",
        F.expr("nullif(neighborhood_form, '')").alias("neighborhood_form"),
        "n_bedrooms",
        "total_area",
        (F.col("price") / F.col("total_area")).alias("price_per_m2"),
    )


def _nearest(flats: DataFrame, group: list[str], n: int, name: str) -> DataFrame:
    """For every area within a group, the ``n`` flats of the group nearest to it, then with the smallest ids.

    At most ``n`` flats of each area can be among them, and none from further
    than ``n`` other areas away.  So each area keeps a short list, and a
    sliding window over a group's distinct areas sees all that matters.
    """
    first = Window.partitionBy(*group, "total_area").orderBy("flat_id")
    short = flats.withColumn("_no", F.row_number().over(first)).where(F.col("_no") <= n)
    areas = short.groupBy(*group, "total_area").agg(
        F.collect_list(F.struct("flat_id", "total_area", "neighborhood_form", "price_per_m2")).alias("_flats")
    )
    around = Window.partitionBy(*group).orderBy("total_area").rowsBetween(-n, n)

    def with_gap(flat):
        return F.struct(F.abs(flat["total_area"] - F.col("total_area")).alias("gap"), *[flat[c].alias(c) for c in ("flat_id", "total_area", "neighborhood_form", "price_per_m2")])

    near = areas.withColumn("_near", F.flatten(F.collect_list("_flats").over(around)))
    return near.select(*group, "total_area", F.slice(F.array_sort(F.transform("_near", with_gap)), 1, n).alias(name))


def comparable_flats(ads: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` flats most like each flat: of its city and number of rooms, its neighborhood first, then the nearest area.

    No pair of flats is compared: flats of equal place, rooms and area share
    one list of neighbours, from which each leaves out itself.  A
    neighborhood with fewer than ``k`` other flats is made up for from the whole
    city, whose ``2 k`` nearest flats hold ``k`` from elsewhere.
    """
    checkpoint_root(ads.sparkSession)
    flats = described_flats(ads).checkpoint(eager=True)
    city = ["city_form", "n_bedrooms"]
    close = _nearest(flats.where("neighborhood_form is not null"), [*city, "neighborhood_form"], k + 1, "_close")
    wide = _nearest(flats, city, 2 * k, "_wide")
    rows = flats.join(close, [*city, "neighborhood_form", "total_area"], "left").join(wide, [*city, "total_area"])

    def another(flat):
        return flat["flat_id"] != F.col("flat_id")

    def elsewhere(flat):
        return another(flat) & ~F.coalesce(flat["neighborhood_form"] == F.col("neighborhood_form"), F.lit(False))

    close_by = F.coalesce(F.filter("_close", another), F.filter("_wide", lambda _: F.lit(False)))
    found = F.slice(F.concat(close_by, F.filter("_wide", elsewhere)), 1, k)
    return rows.select("flat_id", "neighborhood_form", "total_area", F.posexplode(found).alias("_at", "_other")).select(
        "flat_id",
        (F.col("_at") + 1).alias("rank"),
        F.col("_other.flat_id").alias("comparable_id"),
        F.coalesce(F.col("_other.neighborhood_form") == F.col("neighborhood_form"), F.lit(False)).alias("same_neighborhood"),
        (F.col("_other.total_area") - F.col("total_area")).alias("area_difference"),
        F.col("_other.price_per_m2").alias("price_per_m2"),
    )


COMPARABLE_FLATS_SQL = f"""
WITH grouped AS ({GROUP_ADS_INTO_FLATS_SQL}), latest AS (
  SELECT flat_id, {PLACE_FORM_SQL.format("city")} AS c, nullif({PLACE_FORM_SQL.format("neighborhood")}, '') AS n, n_bedrooms, total_area, price
  FROM market_ads JOIN grouped USING (ad_id)
  QUALIFY row_number() OVER (PARTITION BY flat_id ORDER BY posted_at DESC, ad_id DESC) = 1
), told AS (
  SELECT * FROM latest WHERE c <> '' AND n_bedrooms IS NOT NULL AND total_area > 0 AND price > 0
), pairs AS (
  SELECT a.flat_id, b.flat_id AS comparable_id, coalesce(a.n = b.n, false) AS same_neighborhood,
    b.total_area - a.total_area AS area_difference, b.price / b.total_area AS price_per_m2
  FROM told a JOIN told b ON a.c = b.c AND a.n_bedrooms = b.n_bedrooms AND a.flat_id <> b.flat_id
)
SELECT flat_id, CAST(row_number() OVER w AS INTEGER) AS rank, comparable_id, same_neighborhood, area_difference, price_per_m2
FROM pairs WINDOW w AS (PARTITION BY flat_id ORDER BY same_neighborhood DESC, abs(area_difference), comparable_id)
QUALIFY rank <= 5
"""
