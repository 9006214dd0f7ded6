"""Listings that have left the market: seen before, but absent from the latest batches of their source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from immolake.functions import listings as L


def _withdrawn(raw: DataFrame, source: str, listing: Column, price: Column, n: int) -> DataFrame:
    rows = raw.select("batch_file", listing.alias("listing"), "city", price.alias("price"))
    # One row per batch: how many batches of the source follow it.
    order = Window.orderBy(F.desc("batch_file"))
    after = rows.select("batch_file").distinct().select(
        F.col("batch_file").alias("last_batch"), (F.row_number().over(order) - 1).cast("long").alias("batches_since")
    )
    per_batch = rows.groupBy("listing", "batch_file").agg(F.min("city").alias("city"), F.min("price").alias("price"))
    seen = per_batch.groupBy("listing").agg(
        F.min("batch_file").alias("first_batch"),
        F.max(F.struct("batch_file", "city", "price")).alias("last"),
    )
    seen = seen.select("listing", "first_batch", F.col("last.batch_file").alias("last_batch"), "last.city", F.col("last.price").alias("last_price"))
    gone = seen.join(after.where(F.col("batches_since") >= n), "last_batch")
    return gone.select(F.lit(source).alias("source"), "listing", "first_batch", "last_batch", "batches_since", "city", "last_price")


def withdrawn_listings(raw_a: DataFrame, raw_b: DataFrame, n: int = 30) -> DataFrame:
    """Listings found in none of their source's latest ``n`` batches, with their last city and price.

    Source A names a listing by its url, source B by its reference, so a flat
    put up again under a new url counts as still there.
    """
    reference = F.when(F.coalesce("reference", F.lit("")) != "", F.col("reference"))
    of_b = F.coalesce(reference, F.substring_index("url", "-", -1))
    return _withdrawn(raw_a, "avito", F.col("url"), L.price_a(), n).unionByName(
        _withdrawn(raw_b, "yakeey", of_b, L.price_b(), n)
    )
