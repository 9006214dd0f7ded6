"""Price history of listings as dated versions, kept in a table that late batches can still correct."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from immolake.functions import listings as L
from immolake.operators import rules_sql as R
from immolake.session import checkpoint_root
from immolake.sources import files

LISTING = ("source", "url")
# Parts that a stored history is cut into by listing; the same for its whole life.
PARTS = 32

OBSERVATIONS = "source string, url string, batch_file string, price int, part int"
VERSIONS = "source string, url string, version int, price int, valid_from string, valid_to string, observations bigint, part int"


def observed_prices(raw_a: DataFrame, raw_b: DataFrame) -> DataFrame:
    """The smallest price of each listing in each batch: ``source``, ``url``, ``batch_file``, ``price``."""
    a = raw_a.select(F.lit("avito").alias("source"), "url", "batch_file", L.price_a().alias("price"))
    b = raw_b.select(F.lit("yakeey").alias("source"), "url", "batch_file", L.price_b().alias("price"))
    return _smallest(a.unionByName(b).where("price is not null"))


def _smallest(prices: DataFrame) -> DataFrame:
    return prices.groupBy(*LISTING, "batch_file").agg(F.min("price").alias("price"))


def price_versions(observed: DataFrame) -> DataFrame:
    """Successive batches of a listing with the same price as one version.

    Returns ``source``, ``url``, ``version`` (from 1), ``price``,
    ``valid_from`` (its first batch), ``valid_to`` (first batch of the next version,
    NULL for the latest) and ``observations`` (its batches).  A window holds
    one row per batch of one listing, so it is bounded by the number of batches.
    """
    in_order = Window.partitionBy(*LISTING).orderBy("batch_file")
    changed = F.coalesce(F.col("price") != F.lag("price").over(in_order), F.lit(True))
    numbered = observed.withColumn("changed", changed.cast("int")).withColumn("version", F.sum("changed").over(in_order).cast("int"))
    versions = numbered.groupBy(*LISTING, "version").agg(
        F.min("price").alias("price"), F.min("batch_file").alias("valid_from"), F.count(F.lit(1)).alias("observations")
    )
    later = F.lead("valid_from").over(Window.partitionBy(*LISTING).orderBy("version"))
    return versions.select(*LISTING, "version", "price", "valid_from", later.alias("valid_to"), "observations")


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The stored versions of all listings."""
    return spark.read.schema(VERSIONS).parquet(f"{path}/versions").drop("part")


def update_history(observed: DataFrame, path: str) -> None:
    """Take observed prices into the history stored at ``path``, which is created if absent.

    Batches may arrive in any order and more than once: the result is the
    history of all batches taken up so far.  Only the parts that hold a
    listing of ``observed`` are read and written again.
    """
    spark = observed.sparkSession
    checkpoint_root(spark)
    part = F.pmod(F.xxhash64(*LISTING), F.lit(PARTS)).cast("int")
    new = observed.withColumn("part", part).checkpoint(eager=True)
    touched = [r["part"] for r in new.select("part").distinct().collect()]
    if not touched:
        return
    known = files.read_if_present(spark, f"{path}/observations", OBSERVATIONS).where(F.col("part").isin(touched))
    # Kept apart from the stored parts before these are replaced.
    merged = _smallest(new.unionByName(known)).checkpoint(eager=True)
    for rows, table in ((merged, "observations"), (price_versions(merged), "versions")):
        files.replace_partitions(rows.withColumn("part", part), f"{path}/{table}", "part")


LISTING_HISTORY_SQL = f"""
WITH raw AS (
  SELECT 'avito' AS source, url, batch_file, {R.PRICE_A} AS price FROM listings_a_raw
  UNION ALL SELECT 'yakeey', url, batch_file, {R.PRICE_B} FROM listings_b_raw
), seen AS (
  SELECT source, url, batch_file, min(price) AS price FROM raw WHERE price IS NOT NULL GROUP BY ALL
), marked AS (
  SELECT *, price IS DISTINCT FROM lag(price) OVER (PARTITION BY source, url ORDER BY batch_file) AS changed FROM seen
), numbered AS (
  SELECT *, CAST(sum(changed::INT) OVER (PARTITION BY source, url ORDER BY batch_file) AS INTEGER) AS version FROM marked
), versions AS (
  SELECT source, url, version, min(price) AS price, min(batch_file) AS valid_from, count(*) AS observations FROM numbered GROUP BY ALL
)
SELECT source, url, version, price, valid_from,
  lead(valid_from) OVER (PARTITION BY source, url ORDER BY version) AS valid_to, observations
FROM versions
"""
