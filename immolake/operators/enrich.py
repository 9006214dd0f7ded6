"""Enrichment over listings: outliers, missing cities, place names, price model, relistings.

Statistics learned from one table (bounds, the most common city, model
coefficients) are aggregates of a few values; they are computed by Spark
and then applied to every row as literals or through size-checked
broadcast joins.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from immolake.functions import listings as L
from immolake.operators.keys import broadcast_if_small
from immolake.operators.market import price_per_m2
from immolake.operators.quantiles import exact_percentiles
from immolake.session import ship_package

OUTLIER_FIELDS = ("n_bedrooms", "total_area", "price")


def _parsed_a(raw_a: DataFrame) -> DataFrame:
    return raw_a.select(
        "url", "batch_file", L.bedrooms_a().alias("n_bedrooms"), L.total_area_a().alias("total_area"), L.price_a().alias("price")
    )


def _parsed_b(raw_b: DataFrame) -> DataFrame:
    return raw_b.select(L.bedrooms_b().alias("n_bedrooms"), L.total_area_b().alias("total_area"), L.price_b().alias("price"))


def learned_bounds(raw_b: DataFrame, lo: float = 1, hi: float = 99) -> dict[str, tuple[float | None, float | None]]:
    """Per field, source B's ``lo``-th and ``hi``-th percentiles (linear interpolation)."""
    b = _parsed_b(raw_b)
    cols = list(OUTLIER_FIELDS)
    long = b.select(*[F.col(c).cast("double") for c in cols]).unpivot([], cols, "field", "v")
    bounds = exact_percentiles(long, ["field"], "v", [lo / 100.0, hi / 100.0], ["low", "high"]).collect()
    found = {r["field"]: (r["low"], r["high"]) for r in bounds}
    return {f: found.get(f, (None, None)) for f in OUTLIER_FIELDS}


def outlier_bounds(raw_a: DataFrame, raw_b: DataFrame, lo: float = 1, hi: float = 99) -> DataFrame:
    """Source-A rows with the first field outside the bounds learned from source B, else NULL."""
    bounds = learned_bounds(raw_b, lo, hi)
    a = _parsed_a(raw_a)
    checks = []
    for f in OUTLIER_FIELDS:
        low, high = bounds[f]
        if low is None:
            continue
        out = (F.col(f) < F.lit(low)) | (F.col(f) > F.lit(high))
        checks.append(F.when(F.col(f).isNotNull() & out, F.lit(f)))
    reason = F.coalesce(*checks, F.lit(None).cast("string")) if checks else F.lit(None).cast("string")
    return a.select("url", "batch_file", reason.alias("reason"))


def fill_missing_city(raw_b: DataFrame) -> DataFrame:
    """A missing city filled with the source's most common city (ties: smallest name)."""
    mode = raw_b.agg(F.mode("city", deterministic=True).alias("m")).first()["m"]
    return raw_b.select(
        "url",
        "batch_file",
        F.coalesce(F.col("city"), F.lit(mode)).alias("city"),
        F.col("city").isNull().alias("filled"),
    )


def name_form(name: str | None) -> str | None:
    """Comparison form of a place name: NFKD, no combining marks, lower case, single spaces, trimmed."""
    if name is None:
        return None
    decomposed = unicodedata.normalize("NFKD", name)
    stripped = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return " ".join(stripped.lower().split())


@pandas_udf(T.StringType())
def name_form_udf(names: pd.Series) -> pd.Series:
    return names.map(name_form)


def reconcile_place_names(raw_a: DataFrame, raw_b: DataFrame, location_dim: DataFrame) -> DataFrame:
    """Every distinct city spelling with its comparison form and a canonical spelling per form.

    Rows are counted per spelling first, so the Python form function runs
    only over the (small) vocabulary of distinct spellings.
    """
    def counts(df: DataFrame, flag: str) -> DataFrame:
        return (
            df.where(F.col("city").isNotNull() & (F.col("city") != ""))
            .groupBy(F.col("city").alias("spelling"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .withColumn(flag, F.lit(True))
        )

    ship_package(raw_a.sparkSession)
    parts = counts(raw_a, "in_a").unionByName(counts(raw_b, "in_b"), allowMissingColumns=True).unionByName(
        counts(location_dim, "in_dim"), allowMissingColumns=True
    )
    spellings = parts.groupBy("spelling").agg(
        F.sum("rows").alias("rows"),
        F.coalesce(F.max("in_a"), F.lit(False)).alias("in_a"),
        F.coalesce(F.max("in_b"), F.lit(False)).alias("in_b"),
        F.coalesce(F.max("in_dim"), F.lit(False)).alias("in_dim"),
    )
    spellings = spellings.withColumn("form", name_form_udf("spelling"))
    canon = spellings.groupBy("form").agg(
        F.min(F.struct((-F.col("rows")).alias("neg_rows"), F.col("spelling"))).alias("c")
    )
    canon = canon.select("form", F.col("c.spelling").alias("canonical"))
    return spellings.join(canon, "form").select(
        "spelling", "form", "canonical", "in_a", "in_b", "in_dim"
    )


def price_model(facts: DataFrame, location_dim: DataFrame, type_dim: DataFrame, prior_weight: float = 5.0) -> DataFrame:
    """Price-per-m² estimates per (city, type), shrunk toward the city and overall means.

    estimate(city, type) = (n * mean + w * city_estimate) / (n + w), and
    city_estimate = (n_city * city_mean + w * overall_mean) / (n_city + w),
    with ``w = prior_weight``: groups with few facts lean on broader means.
    """
    loc = broadcast_if_small(location_dim.select(F.col("id").alias("location_id"), "city"))
    typ = broadcast_if_small(type_dim.select(F.col("id").alias("type_id"), "type"))
    values = (
        facts.select("location_id", "type_id", price_per_m2().alias("v"))
        .where(F.col("v").isNotNull())
        .join(loc, "location_id")
        .join(typ, "type_id")
    )
    per_group = values.groupBy("city", "type").agg(F.count("v").alias("n"), F.sum("v").alias("s"))
    per_city = per_group.groupBy("city").agg(F.sum("n").alias("n_city"), F.sum("s").alias("s_city"))
    overall = per_group.agg(F.sum("s").alias("s"), F.sum("n").alias("n")).first()
    overall_mean = (overall["s"] / overall["n"]) if overall["n"] else None
    w = F.lit(prior_weight)
    city_est = (F.col("s_city") + w * F.lit(overall_mean)) / (F.col("n_city") + w)
    model = per_group.join(per_city, "city").withColumn("city_estimate", city_est)
    model = model.withColumn("estimate", (F.col("s") + w * F.col("city_estimate")) / (F.col("n") + w))
    return model.select("city", "type", "n", "estimate", "city_estimate").withColumn("overall_mean", F.lit(overall_mean))


def predict_price(model: DataFrame, clean: DataFrame) -> DataFrame:
    """Predicted price per m² (and price, when the area is known) for clean listings.

    Uses the (city, type) estimate, else the city estimate, else the overall mean.
    """
    overall = model.select("overall_mean").limit(1)
    # The model has one row per (city, type): AQE broadcasts it from its measured size.
    by_group = model.select("city", "type", F.col("estimate").alias("_g"))
    by_city = model.select("city", F.col("city_estimate").alias("_c")).distinct()
    overall_mean = overall.first()
    overall_value = overall_mean["overall_mean"] if overall_mean else None
    rows = clean.join(by_group, ["city", "type"], "left").join(by_city, "city", "left")
    est = F.coalesce(F.col("_g"), F.col("_c"), F.lit(overall_value).cast("double"))
    basis = F.when(F.col("_g").isNotNull(), F.lit("city_type")).when(F.col("_c").isNotNull(), F.lit("city")).otherwise(
        F.lit("overall")
    )
    return rows.select(
        "batch_file",
        "url",
        "city",
        "type",
        "total_area",
        "price",
        est.alias("predicted_price_per_m2"),
        (est * F.col("total_area")).alias("predicted_price"),
        basis.alias("basis"),
    )


MATCH_KEY = ("city", "neighborhood", "n_bedrooms", "total_area", "price")


def relisted_across_sources(clean: DataFrame) -> DataFrame:
    """Source-A listings whose city, neighborhood, rooms, area and price equal a source-B listing.

    B listings are first reduced to one row per match key (smallest url and
    the number of distinct B urls), so the join is linear: no key emits all
    pairs of its listings.
    """
    keyed = clean.dropna(subset=list(MATCH_KEY))
    a = keyed.where(F.col("source") == "avito").select("url", *MATCH_KEY).distinct()
    b = (
        keyed.where(F.col("source") == "yakeey")
        .groupBy(*MATCH_KEY)
        .agg(F.min("url").alias("b_url"), F.count_distinct("url").alias("b_matches"))
    )
    return a.join(b, list(MATCH_KEY)).select(F.col("url").alias("a_url"), "b_url", "b_matches", *MATCH_KEY)

