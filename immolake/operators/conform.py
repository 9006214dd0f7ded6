"""Conform raw listings of each source to the 24-column clean schema.

Cleaning is row-local: each source becomes a single projection (plus one
filter for source B), so it runs as one narrow stage with no shuffle and
no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from immolake import schemas
from immolake.functions import listings as L
from immolake.profiles import SOURCE_A, SOURCE_B


class SchemaMismatch(ValueError):
    """A conformed table does not have exactly the canonical columns and types."""


def resolved_time_a(raw: DataFrame) -> DataFrame:
    """Adds ``date_time``, ``year`` and ``month`` from source A's relative age text."""
    dt = L.relative_time("time", "fetched_at")
    return raw.withColumn("date_time", dt).withColumns(
        {"year": F.year("date_time"), "month": F.month("date_time")}
    )


def clean_source_a(raw: DataFrame, posted: tuple[Column, Column] | None = None) -> DataFrame:
    """Clean source-A listings: every input row kept, repeats included.

    The year and month of posting follow from the relative age, unless they
    are known already and given as ``posted``.
    """
    date_time = L.relative_time("time", "fetched_at")
    year, month = posted or (F.year(date_time), F.month(date_time))
    out = raw.select(
        "batch_file",
        "url",
        L.bedrooms_a("n_bedrooms").alias("n_bedrooms"),
        L.bathrooms_a("n_bathrooms").alias("n_bathrooms"),
        L.total_area_a("total_area").alias("total_area"),
        L.living_area_a().alias("living_area"),
        L.floor_a().alias("floor"),
        L.price_a("price").alias("price"),
        L.monthly_fee_a().alias("monthly_syndicate_price"),
        F.col("city"),
        L.neighborhood_a().alias("neighborhood"),
        L.type_a().alias("type"),
        year.alias("year"),
        month.alias("month"),
        F.lit(SOURCE_A.name).alias("source"),
        *L.amenity_flags(SOURCE_A),
    )
    return conform_columns(out, batch_first=True)


def clean_source_b(raw: DataFrame) -> DataFrame:
    """Clean source-B listings; rows lacking city, neighborhood or price are dropped."""
    year, month = L.batch_year_month("batch_file")
    out = raw.na.drop(subset=["city", "neighborhood", "price"]).select(
        "batch_file",
        "url",
        L.bedrooms_b().alias("n_bedrooms"),
        L.bathrooms_b().alias("n_bathrooms"),
        L.total_area_b().alias("total_area"),
        L.living_area_b().alias("living_area"),
        L.floor_b().alias("floor"),
        L.price_b("price").alias("price"),
        L.monthly_fee_b().alias("monthly_syndicate_price"),
        F.col("city"),
        F.col("neighborhood"),
        L.type_b("type").alias("type"),
        year.alias("year"),
        month.alias("month"),
        F.lit(SOURCE_B.name).alias("source"),
        *L.amenity_flags(SOURCE_B),
    )
    return conform_columns(out, batch_first=True)


def conform_columns(df: DataFrame, batch_first: bool = False) -> DataFrame:
    """Check the canonical 24 columns and their types, then order them.

    ``batch_file`` is the one extra column allowed; it is kept last, or first
    when ``batch_first``.  Raises :class:`SchemaMismatch` naming the missing,
    extra and mistyped columns.
    """
    expected = dict(schemas.CLEAN_FIELDS)
    actual = {f.name: f.dataType for f in df.schema.fields}
    missing = [c for c in expected if c not in actual]
    extra = [c for c in actual if c not in expected and c != "batch_file"]
    mistyped = [c for c in expected if c in actual and actual[c] != expected[c]]
    if missing or extra or mistyped:
        raise SchemaMismatch(
            f"clean schema mismatch: missing={missing} extra={extra} "
            f"mistyped={[(c, actual[c].simpleString()) for c in mistyped]}"
        )
    cols = list(schemas.CLEAN_COLUMNS)
    if "batch_file" in actual:
        cols = ["batch_file"] + cols if batch_first else cols + ["batch_file"]
    return df.select(*cols)


def union_sources(clean_a: DataFrame, clean_b: DataFrame) -> DataFrame:
    """Bag union of both sources' clean rows by column name, source A first."""
    return clean_a.unionByName(clean_b)
