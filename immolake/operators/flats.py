"""From ads to the flats they offer, across sites and reposts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immolake.operators.enrich import name_form_udf
from immolake.operators.keys import broadcast_if_small
from immolake.operators.runs import number_runs
from immolake.session import ship_package

# What two ads of one flat have in common.
FLAT_KEY = ("city_form", "neighborhood_form", "n_bedrooms", "total_area")
# A price may be this many percent above another one of the same flat.
PRICE_PERCENT = 5


def with_place_forms(df: DataFrame, columns: tuple[str, ...] = ("city", "neighborhood")) -> DataFrame:
    """Adds ``<column>_form`` for each place column: its form for comparison, NULL for NULL.

    Python sees each distinct spelling once, however many rows carry it.
    """
    ship_package(df.sparkSession)
    names = df.select(F.explode(F.array(*columns)).alias("spelling")).where("spelling is not null").distinct()
    forms = broadcast_if_small(names.withColumn("form", name_form_udf("spelling")))
    for c in columns:
        df = df.join(forms.select(F.col("spelling").alias(c), F.col("form").alias(f"{c}_form")), c, "left")
    return df


def group_ads_into_flats(ads: DataFrame) -> DataFrame:
    """Each ad with its flat: ``ad_id``, ``flat_id`` (smallest ad of the flat), ``ads`` and ``both_sites``.

    Ads with the same place, rooms and area belong together if their prices
    are within 5 %, directly or by way of other ads.  Sorted by price, such a
    chain breaks exactly where a price is more than 5 % above the one before
    it, so no pair of ads has to be compared.  Ads are first reduced to one
    row per price.  An ad that lacks one of these values is a flat of its own.
    """
    key = [*FLAT_KEY, "price"]
    ads = with_place_forms(ads.select("ad_id", "source", "city", "neighborhood", "n_bedrooms", "total_area", "price"))
    told = ads.dropna(subset=key).where("price > 0 and city_form <> '' and neighborhood_form <> ''")
    prices = told.groupBy(*key).agg(
        F.min("ad_id").alias("flat_id"),
        F.count(F.lit(1)).alias("ads"),
        F.max(F.col("source") == "avito").alias("in_a"),
        F.max(F.col("source") == "yakeey").alias("in_b"),
    )

    def too_far(before, price):
        return price.cast("bigint") * 100 > before.cast("bigint") * (100 + PRICE_PERCENT)

    runs = number_runs(prices, list(FLAT_KEY), "price", too_far)
    flats = runs.groupBy("run").agg(
        F.min("flat_id").alias("flat_id"), F.sum("ads").alias("ads"), (F.max("in_a") & F.max("in_b")).alias("both_sites")
    )
    found = runs.select("run", *key).join(flats, "run").drop("run")
    return ads.join(found, key, "left").select(
        "ad_id",
        F.coalesce("flat_id", "ad_id").alias("flat_id"),
        F.coalesce("ads", F.lit(1)).cast("bigint").alias("ads"),
        F.coalesce("both_sites", F.lit(False)).alias("both_sites"),
    )


# Form of a place name for comparison; takes the column.
PLACE_FORM_SQL = "trim(regexp_replace(lower(strip_accents({0})), '[\\s  ]+', ' ', 'g'))"
GROUP_ADS_INTO_FLATS_SQL = f"""
WITH forms AS (
  SELECT ad_id, source, {PLACE_FORM_SQL.format("city")} AS c, {PLACE_FORM_SQL.format("neighborhood")} AS n, n_bedrooms, total_area, price FROM market_ads
), told AS (
  SELECT *, lag(price) OVER (PARTITION BY c, n, n_bedrooms, total_area ORDER BY price, ad_id) AS before FROM forms
  WHERE c <> '' AND n <> '' AND n_bedrooms IS NOT NULL AND total_area IS NOT NULL AND price > 0
), runs AS (
  SELECT *, sum(CASE WHEN before IS NULL OR 100 * CAST(price AS BIGINT) > 105 * CAST(before AS BIGINT) THEN 1 ELSE 0 END)
    OVER (PARTITION BY c, n, n_bedrooms, total_area ORDER BY price, ad_id) AS run FROM told
), flats AS (
  SELECT ad_id, min(ad_id) OVER w AS flat_id, count(*) OVER w AS ads,
    bool_or(source = 'avito') OVER w AND bool_or(source = 'yakeey') OVER w AS both_sites
  FROM runs WINDOW w AS (PARTITION BY c, n, n_bedrooms, total_area, run)
)
SELECT ad_id, coalesce(flat_id, ad_id) AS flat_id, coalesce(ads, 1) AS ads, coalesce(both_sites, false) AS both_sites
FROM market_ads LEFT JOIN flats USING (ad_id)
"""
