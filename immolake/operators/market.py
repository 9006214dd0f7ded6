"""Market analytics over the loaded star schema.

Every query is one or two aggregations.  Dimensions are joined by broadcast
after a row-count check, and every aggregate combines map-side, so a hot city
or location id (a large share of all facts) is pre-aggregated before any
shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from immolake import schemas
from immolake.functions import listings as L
from immolake.operators.keys import broadcast_if_small
from immolake.operators.quantiles import exact_percentiles, join_null_safe


def price_per_m2() -> F.Column:
    """price / total_area when both are known and the area is positive, else NULL."""
    return F.when(
        F.col("price").isNotNull() & (F.col("total_area") > 0),
        F.col("price").cast("double") / F.col("total_area"),
    )


def _locations(location_dim: DataFrame) -> DataFrame:
    return broadcast_if_small(location_dim.select(F.col("id").alias("location_id"), "city", "neighborhood"))


def market_price_per_m2(facts: DataFrame, location_dim: DataFrame, type_dim: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Listing count and mean price per m² by city, type and year."""
    types = broadcast_if_small(type_dim.select(F.col("id").alias("type_id"), "type"))
    dates = broadcast_if_small(date_dim.select(F.col("id").alias("date_id"), "year"))
    rows = (
        facts.select("location_id", "type_id", "date_id", "price", "total_area")
        .join(_locations(location_dim), "location_id")
        .join(types, "type_id")
        .join(dates, "date_id")
    )
    return rows.groupBy("city", "type", "year").agg(
        F.count(F.lit(1)).alias("listings"), F.avg(price_per_m2()).alias("avg_price_per_m2")
    )


MARKET_PRICE_PER_M2_SQL = """
SELECT l.city, t.type, d.year, count(*) AS listings,
       avg(CASE WHEN f.price IS NOT NULL AND f.total_area > 0
                THEN f.price::DOUBLE / f.total_area END) AS avg_price_per_m2
FROM property_facts f
JOIN location_dim l ON f.location_id = l.id
JOIN type_dim t ON f.type_id = t.id
JOIN date_dim d ON f.date_id = d.id
GROUP BY l.city, t.type, d.year
"""


def price_trend_by_month(facts: DataFrame, location_dim: DataFrame, type_dim: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Mean and median price per m² by city and month.

    The median is an exact sort-based percentile (``quantiles``), so a city
    holding a large share of a month's facts is spread over many tasks.
    """
    types = broadcast_if_small(type_dim.select(F.col("id").alias("type_id")))
    dates = broadcast_if_small(date_dim.select(F.col("id").alias("date_id"), "year", "month"))
    rows = (
        facts.select("location_id", "type_id", "date_id", price_per_m2().alias("v"))
        .where(F.col("v").isNotNull())
        .join(_locations(location_dim), "location_id")
        .join(types, "type_id")
        .join(dates, "date_id")
    )
    keys = ["city", "year", "month"]
    means = rows.groupBy(*keys).agg(F.count("v").alias("observations"), F.avg("v").alias("mean_price_per_m2"))
    medians = exact_percentiles(rows, keys, "v", [0.5], ["median_price_per_m2"])
    out = join_null_safe(means, medians, keys)
    return out.select(*keys, "observations", "mean_price_per_m2", "median_price_per_m2")


PRICE_TREND_BY_MONTH_SQL = """
SELECT l.city, d.year, d.month, count(*) AS observations,
       avg(f.price::DOUBLE / f.total_area) AS mean_price_per_m2,
       quantile_cont(f.price::DOUBLE / f.total_area, 0.5) AS median_price_per_m2
FROM property_facts f
JOIN location_dim l ON f.location_id = l.id
JOIN type_dim t ON f.type_id = t.id
JOIN date_dim d ON f.date_id = d.id
WHERE f.price IS NOT NULL AND f.total_area > 0
GROUP BY l.city, d.year, d.month
"""


def price_changes_per_listing(facts: DataFrame) -> DataFrame:
    """First and last observed price of listings seen in at least two months.

    One aggregation per listing: the smallest (date_id, price) struct gives
    the first month and its lowest price; the largest (date_id, -price)
    struct gives the last month and its lowest price.
    """
    priced = facts.where(F.col("price").isNotNull()).select(
        "source_id", "url", "date_id", F.col("price").cast("long").alias("p")
    )
    per_listing = priced.groupBy("source_id", "url").agg(
        F.min(F.struct("date_id", "p")).alias("first"),
        F.max(F.struct(F.col("date_id"), (-F.col("p")).alias("np"))).alias("last"),
    )
    out = per_listing.where(F.col("first.date_id") != F.col("last.date_id")).select(
        "source_id",
        "url",
        F.col("first.date_id").alias("first_date_id"),
        F.col("last.date_id").alias("last_date_id"),
        F.col("first.p").cast("int").alias("first_price"),
        (-F.col("last.np")).cast("int").alias("last_price"),
    )
    change = F.try_divide(
        F.lit(100.0) * (F.col("last_price") - F.col("first_price")), F.col("first_price").cast("double")
    )
    return out.withColumn("change_pct", F.when(F.col("first_price") != 0, change))


PRICE_CHANGES_PER_LISTING_SQL = """
WITH m AS (
  SELECT source_id, url, date_id, min(price) AS p
  FROM property_facts WHERE price IS NOT NULL GROUP BY ALL
), l AS (
  SELECT source_id, url, min(date_id) AS first_date_id, max(date_id) AS last_date_id
  FROM m GROUP BY ALL HAVING count(*) >= 2
)
SELECT l.source_id, l.url, l.first_date_id, l.last_date_id,
       a.p AS first_price, b.p AS last_price,
       100.0 * (b.p - a.p) / NULLIF(a.p, 0)::DOUBLE AS change_pct
FROM l
JOIN m a ON a.source_id = l.source_id AND a.url = l.url AND a.date_id = l.first_date_id
JOIN m b ON b.source_id = l.source_id AND b.url = l.url AND b.date_id = l.last_date_id
"""


def duplicate_observations(facts: DataFrame) -> DataFrame:
    """Natural keys (source_id, url, date_id) stored more than once, for cleanup."""
    values = F.struct(*[F.col(c) for c in schemas.MEASURE_COLUMNS + schemas.FACT_FLAG_COLUMNS])
    return (
        facts.groupBy("source_id", "url", "date_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("id").alias("keep_id"),
            F.min(values).alias("_lo"),
            F.max(values).alias("_hi"),
        )
        .where(F.col("copies") > 1)
        .select("source_id", "url", "date_id", "copies", "keep_id", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"))
    )


def _value_signature(cols) -> str:
    return "concat_ws('|', " + ", ".join(f"coalesce(CAST({c} AS VARCHAR), '<null>')" for c in cols) + ")"


DUPLICATE_OBSERVATIONS_SQL = f"""
SELECT source_id, url, date_id, count(*) AS copies, min(id) AS keep_id,
       count(DISTINCT {_value_signature(schemas.MEASURE_COLUMNS + schemas.FACT_FLAG_COLUMNS)}) = 1 AS identical
FROM property_facts
GROUP BY source_id, url, date_id
HAVING count(*) > 1
"""


def amenity_price_premium(facts: DataFrame, location_dim: DataFrame) -> DataFrame:
    """Mean price per m² with and without each amenity, by city.

    The ten flags are unpivoted into (amenity, has_amenity) pairs; the
    10-fold expansion collapses in the map-side partial aggregation.
    """
    flags = list(schemas.FLAG_COLUMNS)
    rows = (
        facts.select("location_id", price_per_m2().alias("v"), *flags)
        .where(F.col("v").isNotNull())
        .join(_locations(location_dim), "location_id")
    )
    long = rows.unpivot(["city", "v"], flags, "amenity", "has_amenity").where(F.col("has_amenity").isin(0, 1))
    return long.groupBy("city", "amenity", "has_amenity").agg(
        F.count(F.lit(1)).alias("listings"), F.avg("v").alias("avg_price_per_m2")
    )


AMENITY_PRICE_PREMIUM_SQL = (
    "WITH v AS (SELECT l.city, f.price::DOUBLE / f.total_area AS v, "
    + ", ".join(f"f.{c}" for c in schemas.FLAG_COLUMNS)
    + " FROM property_facts f JOIN location_dim l ON f.location_id = l.id"
    " WHERE f.price IS NOT NULL AND f.total_area > 0)\n"
    + "\nUNION ALL\n".join(
        f"SELECT city, '{c}' AS amenity, {c} AS has_amenity, count(*) AS listings, avg(v) AS avg_price_per_m2 "
        f"FROM v WHERE {c} IN (0, 1) GROUP BY city, {c}"
        for c in schemas.FLAG_COLUMNS
    )
)


def new_listings_per_month(facts: DataFrame, location_dim: DataFrame, source_dim: DataFrame) -> DataFrame:
    """Listings first seen in each month, per source and city."""
    sources = broadcast_if_small(source_dim.select(F.col("id").alias("source_id"), "source"))
    loc = _locations(location_dim).select("location_id", "city")
    known = facts.select("source_id", "url", "date_id", "location_id").join(loc, "location_id").join(sources, "source_id")
    first = known.groupBy("source_id", "url").agg(F.min(F.struct("date_id", "location_id")).alias("f"))
    firsts = first.select(F.col("source_id"), F.col("f.date_id").alias("date_id"), F.col("f.location_id").alias("location_id"))
    return (
        firsts.join(loc, "location_id")
        .join(sources, "source_id")
        .groupBy("source", "city", "date_id")
        .agg(F.count(F.lit(1)).alias("new_listings"))
    )


NEW_LISTINGS_PER_MONTH_SQL = """
WITH k AS (
  SELECT f.source_id, f.url, f.date_id, f.location_id
  FROM property_facts f
  JOIN location_dim l ON f.location_id = l.id
  JOIN source_dim s ON f.source_id = s.id
), first AS (
  SELECT source_id, url, min(date_id) AS date_id FROM k GROUP BY ALL
), firstloc AS (
  SELECT k.source_id, k.url, k.date_id, min(k.location_id) AS location_id
  FROM k JOIN first USING (source_id, url, date_id) GROUP BY ALL
)
SELECT s.source, l.city, fl.date_id, count(*) AS new_listings
FROM firstloc fl JOIN location_dim l ON fl.location_id = l.id JOIN source_dim s ON fl.source_id = s.id
GROUP BY ALL
"""


def top_neighborhoods(facts: DataFrame, location_dim: DataFrame, top: int = 10) -> DataFrame:
    """Per city, the ``top`` neighborhoods by distinct listings (source_id, url)."""
    loc = _locations(location_dim).where(F.col("neighborhood").isNotNull())
    pairs = facts.select("location_id", "source_id", "url").join(loc, "location_id")
    counts = (
        pairs.select("city", "neighborhood", "source_id", "url")
        .distinct()
        .groupBy("city", "neighborhood")
        .agg(F.count(F.lit(1)).alias("listings"))
    )
    w = Window.partitionBy("city").orderBy(F.col("listings").desc(), F.col("neighborhood").asc())
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)


TOP_NEIGHBORHOODS_SQL = """
WITH c AS (
  SELECT l.city, l.neighborhood, count(DISTINCT (f.source_id, f.url)) AS listings
  FROM property_facts f JOIN location_dim l ON f.location_id = l.id
  WHERE l.neighborhood IS NOT NULL
  GROUP BY ALL
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY city ORDER BY listings DESC, neighborhood) AS INTEGER) AS rank FROM c
)
SELECT * FROM r WHERE rank <= 10
"""


def seller_share(raw_a: DataFrame) -> DataFrame:
    """Share of each city's distinct listings held by each seller (source A)."""
    kept = raw_a.where(
        F.col("user").isNotNull() & (F.col("user") != "") & F.col("city").isNotNull() & (F.col("city") != "")
    )
    per_seller = kept.select("city", "user", "url").distinct().groupBy("city", "user").agg(
        F.count(F.lit(1)).alias("listings")
    )
    per_city = kept.select("city", "url").distinct().groupBy("city").agg(F.count(F.lit(1)).alias("_city"))
    return per_seller.join(per_city, "city").select(
        "city", "user", "listings", (F.col("listings") / F.col("_city")).alias("share")
    )


SELLER_SHARE_SQL = """
WITH k AS (SELECT * FROM listings_a_raw WHERE "user" IS NOT NULL AND "user" <> '' AND city IS NOT NULL AND city <> ''),
s AS (SELECT city, "user", count(DISTINCT url) AS listings FROM k GROUP BY ALL),
c AS (SELECT city, count(DISTINCT url) AS n FROM k GROUP BY ALL)
SELECT s.city, s."user", s.listings, s.listings::DOUBLE / c.n AS share FROM s JOIN c USING (city)
"""


def approx_distinct_listings(raw_a: DataFrame, rsd: float = 0.01, exact_below: int = 200) -> DataFrame:
    """Distinct urls per city and batch month, estimated with HyperLogLog++.

    Groups whose estimate is under ``exact_below`` are recounted exactly; only
    the rows of those small groups take part in that pass, so large groups
    keep the sketch's fixed memory.
    """
    rows = raw_a.select("city", F.substring("batch_file", 1, 7).alias("batch_month"), "url").where(
        F.col("url").isNotNull()
    )
    approx = rows.groupBy("city", "batch_month").agg(F.approx_count_distinct("url", rsd).alias("estimate"))
    # One row per small group: an aggregate that AQE broadcasts from its measured size.
    small = approx.where(F.col("estimate") < exact_below).select("city", "batch_month")
    cond = rows["city"].eqNullSafe(small["city"]) & (rows["batch_month"] == small["batch_month"])
    exact = (
        rows.join(small, cond, "left_semi")
        .distinct()
        .groupBy("city", "batch_month")
        .agg(F.count(F.lit(1)).alias("exact"))
    )
    joined = approx.join(
        exact, approx["city"].eqNullSafe(exact["city"]) & (approx["batch_month"] == exact["batch_month"]), "left"
    )
    return joined.select(
        approx["city"], approx["batch_month"], F.coalesce(exact["exact"], approx["estimate"]).alias("distinct_urls")
    )


def approx_price_quantiles(facts: DataFrame, location_dim: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate price quartiles per city; each is an observed price.

    ``percentile_approx`` keeps a mergeable quantile summary per group, with
    rank error at most n / ``accuracy``.
    """
    rows = facts.select("location_id", "price").where(F.col("price").isNotNull()).join(_locations(location_dim), "location_id")
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy)
    agg = rows.groupBy("city").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select(
        "city", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3")
    )


def months_between_ids(first: str, last: str) -> F.Column:
    """Whole months between two ``YYYYMM`` date ids."""
    def months(c):
        return (F.col(c) / 100).cast("int") * 12 + F.col(c) % 100

    return months(last) - months(first)


def listing_lifetime(facts: DataFrame, location_dim: DataFrame, source_dim: DataFrame) -> DataFrame:
    """Time on market: months between a listing's first and last observation, per source and city.

    A listing is (source_id, url); its city is the one of its first observation
    (smallest location id in that month).  One aggregation per listing, then
    one per (source, city).
    """
    sources = broadcast_if_small(source_dim.select(F.col("id").alias("source_id"), "source"))
    loc = _locations(location_dim).select("location_id", "city")
    known = facts.select("source_id", "url", "date_id", "location_id").join(loc, "location_id").join(sources, "source_id")
    per_listing = known.groupBy("source_id", "url").agg(
        F.min(F.struct("date_id", "location_id")).alias("first"), F.max("date_id").alias("last_date_id")
    )
    spans = per_listing.select(
        "source_id",
        F.col("first.location_id").alias("location_id"),
        months_between_ids("first.date_id", "last_date_id").alias("months"),
    )
    return (
        spans.join(loc, "location_id")
        .join(sources, "source_id")
        .groupBy("source", "city")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.avg("months").alias("avg_months_on_market"),
            F.max("months").alias("max_months_on_market"),
            F.count_if(F.col("months") > 0).alias("relisted_later"),
        )
    )


LISTING_LIFETIME_SQL = """
WITH k AS (
  SELECT f.source_id, s.source, f.url, f.date_id, f.location_id
  FROM property_facts f JOIN location_dim l ON f.location_id = l.id JOIN source_dim s ON f.source_id = s.id
), p AS (
  SELECT source_id, source, url, min(date_id) AS first_id, max(date_id) AS last_id FROM k GROUP BY ALL
), fl AS (
  SELECT p.source, p.url, (p.last_id // 100) * 12 + p.last_id % 100 - ((p.first_id // 100) * 12 + p.first_id % 100) AS months,
         min(k.location_id) AS location_id
  FROM p JOIN k ON k.source_id = p.source_id AND k.url = p.url AND k.date_id = p.first_id GROUP BY ALL
)
SELECT fl.source, l.city, count(*) AS listings, avg(months) AS avg_months_on_market,
       CAST(max(months) AS INTEGER) AS max_months_on_market, count(*) FILTER (WHERE months > 0) AS relisted_later
FROM fl JOIN location_dim l ON fl.location_id = l.id
GROUP BY ALL
"""

# Floor bands for pricing: ground floor, low, middle and high floors.
FLOOR_BANDS = ((0, 0, "ground"), (1, 2, "1-2"), (3, 5, "3-5"), (6, None, "6+"))


def floor_band(floor: str = "floor") -> F.Column:
    band = F.lit(None).cast("string")
    for lo, hi, name in reversed(FLOOR_BANDS):
        cond = F.col(floor) >= lo if hi is None else F.col(floor).between(lo, hi)
        band = F.when(cond, F.lit(name)).otherwise(band)
    return band


def price_per_m2_by_floor(facts: DataFrame, location_dim: DataFrame) -> DataFrame:
    """Mean price per m² by city and floor band (facts with a known, non-negative floor)."""
    rows = (
        facts.select("location_id", floor_band().alias("floor_band"), price_per_m2().alias("v"))
        .where(F.col("v").isNotNull() & F.col("floor_band").isNotNull())
        .join(_locations(location_dim), "location_id")
    )
    return rows.groupBy("city", "floor_band").agg(
        F.count(F.lit(1)).alias("observations"), F.avg("v").alias("avg_price_per_m2")
    )


PRICE_PER_M2_BY_FLOOR_SQL = """
WITH v AS (
  SELECT l.city, CASE WHEN f.floor = 0 THEN 'ground' WHEN f.floor BETWEEN 1 AND 2 THEN '1-2'
                      WHEN f.floor BETWEEN 3 AND 5 THEN '3-5' WHEN f.floor >= 6 THEN '6+' END AS floor_band,
         f.price::DOUBLE / f.total_area AS v
  FROM property_facts f JOIN location_dim l ON f.location_id = l.id
  WHERE f.price IS NOT NULL AND f.total_area > 0
)
SELECT city, floor_band, count(*) AS observations, avg(v) AS avg_price_per_m2 FROM v WHERE floor_band IS NOT NULL GROUP BY ALL
"""


def seller_price_gap(raw_a: DataFrame) -> DataFrame:
    """Each source-A seller's median price per m² against the median of their city.

    Values are parsed price / parsed total area of raw rows with a seller and
    a city (NULL or empty ones left out) and a positive area.  Medians are
    exact sort-based percentiles, so a dominant agency or city stays spread
    over many tasks.
    """
    values = raw_a.select(
        "city",
        "user",
        F.when(L.total_area_a() > 0, L.price_a().cast("double") / L.total_area_a()).alias("v"),
    ).where(
        F.col("v").isNotNull()
        & F.col("user").isNotNull()
        & (F.col("user") != "")
        & F.col("city").isNotNull()
        & (F.col("city") != "")
    )
    per_seller = values.groupBy("city", "user").agg(F.count(F.lit(1)).alias("observations"))
    seller_median = exact_percentiles(values, ["city", "user"], "v", [0.5], ["seller_median_price_per_m2"])
    city_median = exact_percentiles(values, ["city"], "v", [0.5], ["city_median_price_per_m2"])
    out = per_seller.join(seller_median, ["city", "user"]).join(city_median, "city")
    gap = F.lit(100.0) * (F.col("seller_median_price_per_m2") - F.col("city_median_price_per_m2")) / F.col(
        "city_median_price_per_m2"
    )
    return out.select(
        "city",
        "user",
        "observations",
        "seller_median_price_per_m2",
        "city_median_price_per_m2",
        F.when(F.col("city_median_price_per_m2") != 0, gap).alias("gap_pct"),
    )
