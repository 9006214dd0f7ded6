"""Listings from what a crawl left behind: its own files, and archived detail pages."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from immolake.functions import crawler_json
from immolake.functions.text import to_int
from immolake.operators import conform, extract
from immolake.profiles import PROFILES, SOURCE_A, SOURCE_B, SourceProfile
from immolake.session import ship_package


def read_listings(files: DataFrame) -> DataFrame:
    """Listings of crawler files (``source``, ``path``, ``body``), and one row with a ``problem`` per file set aside.

    A file is set aside whole if its source is unknown or its body isn't one
    complete JSON array of objects.
    """
    ship_package(files.sparkSession)
    known = F.coalesce(F.col("source").isin(*PROFILES), F.lit(False))
    arrow_schema = to_arrow_schema(crawler_json.LISTINGS)
    found = files.where(known).select("source", "path", "body").mapInArrow(
        lambda batches: crawler_json.read_pass(batches, arrow_schema), crawler_json.LISTINGS
    )
    unknown = files.where(~known).select("source", "path", F.lit("unknown source").alias("problem"))
    return found.unionByName(unknown, allowMissingColumns=True).withColumn("batch_file", F.substring_index("path", "/", -1))


def clean_crawled(listings: DataFrame) -> DataFrame:
    """Clean rows of the crawled listings of both sites; site A's year and month are those the crawler noted."""
    found = listings.where("problem is null")
    a = found.where(F.col("source") == SOURCE_A.name)
    clean_a = conform.clean_source_a(a, posted=(to_int("year"), to_int("month")))
    return conform.union_sources(clean_a, conform.clean_source_b(found.where(F.col("source") == SOURCE_B.name)))


# ---- corrections from archived detail pages ---------------------------------------------------

# Per site, the raw columns that a detail page gives, and where the page pass has them.
PAGE_VALUES = {
    SOURCE_A.name: {c: c for c in ("title", "price", "city", "time")} | {"user": "seller", "attributes": "pairs", "equipments": "equipments"},
    SOURCE_B.name: {"title": "title", "reference": "reference", "attributes": "pairs", "equipments": "equipments"},
}


def _given(value: Column, kind: str) -> Column:
    """A page's value, or NULL where it is empty."""
    return F.when(F.size(value) > 0, value) if kind.startswith("array") else F.when(value != "", value)


def corrected_listings(raw: DataFrame, details: DataFrame, profile: SourceProfile) -> DataFrame:
    """Raw rows with the values of their archived page (see ``extract.latest_details``), and whether one ``changed``.

    A page belongs to the rows with its batch and url.  Its values replace
    the stored ones unless they are NULL or empty; rows without a page stay.
    """
    kinds = dict(raw.dtypes)
    values = PAGE_VALUES[profile.name]
    page = details.withColumn("reference", extract.reference_of(F.col("url"))).select(
        "batch_file", "url", *[_given(F.col(at), kinds[c]).alias(f"_{c}") for c, at in values.items()]
    )
    rows = raw.join(page, ["batch_file", "url"], "left")
    differs = reduce(lambda a, b: a | b, [F.col(f"_{c}").isNotNull() & ~F.col(f"_{c}").eqNullSafe(F.col(c)) for c in values])
    return rows.withColumn("changed", differs).select(
        *[F.coalesce(f"_{c}", c).alias(c) if c in values else F.col(c) for c in raw.columns], "changed"
    )


def with_changes(corrected: DataFrame) -> DataFrame:
    """All rows of the batches in which a row changed."""
    batches = corrected.where("changed").select("batch_file").distinct()
    return corrected.join(batches, "batch_file", "left_semi").drop("changed")
