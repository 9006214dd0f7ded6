"""Asking-price index that compares each listing only with itself."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from immolake.functions import listings as L
from immolake.operators.flats import with_place_forms
from immolake.profiles import SOURCE_A, SOURCE_B
from immolake.session import ship_package

LISTING = ("source", "url", "city")


def monthly_prices(raw_a: DataFrame, raw_b: DataFrame) -> DataFrame:
    """Smallest price of each listing (source, url and city form) in each month; rows without city or price are left out."""
    sides = [
        raw.select(F.lit(profile.name).alias("source"), "url", "city", F.substring("batch_file", 1, 7).alias("month"), price.alias("price"))
        for raw, profile, price in ((raw_a, SOURCE_A, L.price_a()), (raw_b, SOURCE_B, L.price_b()))
    ]
    rows = sides[0].unionByName(sides[1]).where("price > 0").groupBy(*LISTING, "month").agg(F.min("price").alias("price"))
    formed = with_place_forms(rows, ("city",)).where("city_form <> ''").withColumn("city", F.col("city_form"))
    return formed.groupBy(*LISTING, "month").agg(F.min("price").alias("price"))


def month_effects(months: pd.DataFrame) -> pd.DataFrame:
    """Solve one city's month effects from ``month``, ``other``, ``weight`` and ``excess``.

    ``weight`` links two months by their common listings, and ``excess`` (on
    rows without ``other``) sums how far a month's prices lie above their
    listings' means.  Effects are relative to the first month; months that no
    chain of listings links to it get none.
    """
    own = months[months["other"].isna()].sort_values("month").reset_index(drop=True)
    place = {m: i for i, m in enumerate(own["month"])}
    links = months[months["other"].notna()]
    system = np.zeros((len(own), len(own)))
    system[links["month"].map(place).to_numpy(int), links["other"].map(place).to_numpy(int)] = -links["weight"].to_numpy(float)
    np.fill_diagonal(system, -system.sum(axis=1))
    linked, fresh = np.zeros(len(own), bool), np.zeros(len(own), bool)
    fresh[:1] = True
    while fresh.any():
        linked |= fresh
        fresh = (system[fresh] != 0).any(axis=0) & ~linked
    effects = np.where(linked, 0.0, np.nan)
    rest = np.flatnonzero(linked)[1:]
    if len(rest):
        effects[rest] = np.linalg.solve(system[np.ix_(rest, rest)], own["excess"].to_numpy(float)[rest])
    return pd.DataFrame({"city": own["city"], "month": own["month"], "listings": own["listings"], "index": 100 * np.exp(effects)})


def like_for_like_index(prices: DataFrame) -> DataFrame:
    """``listings`` and ``index`` (first month 100) per ``city`` and ``month``.

    The logarithm of a price is a listing effect plus a month effect, fitted
    by least squares.  With the listing effects taken out, a city's equations
    have one unknown per month, and Spark sums their terms over all listings;
    what reaches one task grows with the months of a city, not its listings.
    A month not linked to the first by listings priced in several months has
    a NULL index.
    """
    ship_package(prices.sparkSession)
    whole = Window.partitionBy(*LISTING)
    # A listing has one row per month at most.
    logs = prices.withColumn("log", F.ln("price")).select(
        "city", "month", (F.col("log") - F.avg("log").over(whole)).alias("excess"), F.collect_list("month").over(whole).alias("months")
    )
    own = logs.groupBy("city", "month").agg(
        F.count(F.lit(1)).alias("listings"), F.sum(F.when(F.size("months") > 1, F.col("excess")).otherwise(0.0)).alias("excess")
    )
    links = (
        logs.where(F.size("months") > 1)
        .select("city", "month", F.explode("months").alias("other"), (1 / F.size("months")).alias("weight"))
        .where("month <> other")
        .groupBy("city", "month", "other")
        .agg(F.sum("weight").alias("weight"))
    )
    terms = own.unionByName(links, allowMissingColumns=True)
    found = terms.groupBy("city").applyInPandas(month_effects, "city string, month string, listings bigint, index double")
    return found.withColumn("index", F.when(~F.isnan("index"), F.col("index")))
