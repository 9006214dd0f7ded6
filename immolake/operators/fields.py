"""Single-field views of the cleaning rules over both raw sources.

Each function returns one row per raw row of both sources, tagged with the
source, so one rule can be inspected or tested alone.  They reuse the exact
expressions of the clean jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from immolake.functions import listings as L
from immolake.profiles import SOURCE_A, SOURCE_B, SourceProfile


def _both(raw_a: DataFrame, raw_b: DataFrame, cols_a: list[Column], cols_b: list[Column]) -> DataFrame:
    a = raw_a.select(F.lit(SOURCE_A.name).alias("source"), "url", *cols_a)
    b = raw_b.select(F.lit(SOURCE_B.name).alias("source"), "url", *cols_b)
    return a.unionByName(b)


def parse_prices(raw_a: DataFrame, raw_b: DataFrame) -> DataFrame:
    return _both(
        raw_a,
        raw_b,
        [F.col("price").alias("price_text"), L.price_a("price").alias("price")],
        [F.col("price").alias("price_text"), L.price_b("price").alias("price")],
    )


def numeric_columns(profile: SourceProfile) -> dict[str, Column]:
    """The numeric fields of a site's raw listings by name."""
    if profile is SOURCE_A:
        return {
            "price": L.price_a(),
            "n_bedrooms": L.bedrooms_a(),
            "n_bathrooms": L.bathrooms_a(),
            "total_area": L.total_area_a(),
            "living_area": L.living_area_a(),
            "floor": L.floor_a(),
        }
    return {
        "price": L.price_b(),
        "n_bedrooms": L.bedrooms_b(),
        "n_bathrooms": L.bathrooms_b(),
        "total_area": L.total_area_b(),
        "living_area": L.living_area_b(),
        "floor": L.floor_b(),
    }


def parse_rooms_areas_floor(raw_a: DataFrame, raw_b: DataFrame) -> DataFrame:
    a, b = ([c.alias(f) for f, c in numeric_columns(p).items() if f != "price"] for p in (SOURCE_A, SOURCE_B))
    return _both(raw_a, raw_b, a, b)


def monthly_fee(raw_a: DataFrame, raw_b: DataFrame) -> DataFrame:
    return _both(
        raw_a,
        raw_b,
        [L.monthly_fee_a().alias("monthly_syndicate_price")],
        [L.monthly_fee_b().alias("monthly_syndicate_price")],
    )


def classify_type(raw_a: DataFrame, raw_b: DataFrame) -> DataFrame:
    return _both(raw_a, raw_b, [L.type_a().alias("type")], [L.type_b().alias("type")])


def amenity_flags(raw_a: DataFrame, raw_b: DataFrame) -> DataFrame:
    return _both(raw_a, raw_b, L.amenity_flags(SOURCE_A), L.amenity_flags(SOURCE_B))


def batch_year_month(raw_b: DataFrame) -> DataFrame:
    """Scrape year and month of each distinct source-B batch file."""
    year, month = L.batch_year_month("batch_file")
    return raw_b.select("batch_file").distinct().select("batch_file", year.alias("year"), month.alias("month"))


def resolve_relative_time(raw_a: DataFrame) -> DataFrame:
    """Posting time, year and month of each source-A row from its age text."""
    dt = L.relative_time("time", "fetched_at")
    return raw_a.select("url", "batch_file", "fetched_at", dt.alias("date_time")).withColumns(
        {"year": F.year("date_time"), "month": F.month("date_time")}
    )
