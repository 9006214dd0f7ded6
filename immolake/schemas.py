"""Declared schemas for every stage: raw listings, clean listings, star schema."""

from __future__ import annotations

from pyspark.sql import types as T

# Amenity flag names in the canonical clean-table order.
FLAG_NAMES = (
    "elevator",
    "balcony",
    "heating",
    "air_conditioning",
    "concierge",
    "equipped_kitchen",
    "furniture",
    "parking",
    "security",
    "terrace",
)
FLAG_COLUMNS = tuple(f"bool_{name}" for name in FLAG_NAMES)
# The fact table stores the security flag first, then the others in canonical order.
FACT_FLAG_COLUMNS = ("bool_security",) + tuple(c for c in FLAG_COLUMNS if c != "bool_security")

ATTRIBUTE_PAIRS = T.ArrayType(
    T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])
)
LABELS = T.ArrayType(T.StringType())


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_A = _struct(
    [
        ("batch_file", T.StringType()),
        ("url", T.StringType()),
        ("n_bedrooms", T.StringType()),
        ("n_bathrooms", T.StringType()),
        ("total_area", T.StringType()),
        ("title", T.StringType()),
        ("price", T.StringType()),
        ("city", T.StringType()),
        ("time", T.StringType()),
        ("user", T.StringType()),
        ("attributes", ATTRIBUTE_PAIRS),
        ("equipments", LABELS),
        ("fetched_at", T.TimestampNTZType()),
    ]
)

RAW_B = _struct(
    [
        ("batch_file", T.StringType()),
        ("url", T.StringType()),
        ("type", T.StringType()),
        ("price", T.StringType()),
        ("neighborhood", T.StringType()),
        ("city", T.StringType()),
        ("title", T.StringType()),
        ("reference", T.StringType()),
        ("attributes", ATTRIBUTE_PAIRS),
        ("equipments", LABELS),
        ("fetched_at", T.TimestampNTZType()),
    ]
)

# The 24 conformed columns shared by both sources, in canonical order.
CLEAN_FIELDS: list[tuple[str, T.DataType]] = [
    ("url", T.StringType()),
    ("n_bedrooms", T.IntegerType()),
    ("n_bathrooms", T.IntegerType()),
    ("total_area", T.IntegerType()),
    ("living_area", T.IntegerType()),
    ("floor", T.IntegerType()),
    ("price", T.IntegerType()),
    ("monthly_syndicate_price", T.DoubleType()),
    ("city", T.StringType()),
    ("neighborhood", T.StringType()),
    ("type", T.StringType()),
    ("year", T.IntegerType()),
    ("month", T.IntegerType()),
    ("source", T.StringType()),
] + [(c, T.IntegerType()) for c in FLAG_COLUMNS]
CLEAN_COLUMNS = tuple(name for name, _ in CLEAN_FIELDS)
CLEAN = _struct(CLEAN_FIELDS)
# Stored clean batches carry the batch file they came from, first.
CLEAN_BATCH = _struct([("batch_file", T.StringType())] + CLEAN_FIELDS)

MEASURE_COLUMNS = (
    "n_bedrooms",
    "n_bathrooms",
    "total_area",
    "living_area",
    "floor",
    "price",
    "monthly_syndicate_price",
)

DATE_DIM = _struct([("id", T.IntegerType()), ("year", T.IntegerType()), ("month", T.IntegerType())])
SOURCE_DIM = _struct([("id", T.LongType()), ("source", T.StringType())])
TYPE_DIM = _struct([("id", T.LongType()), ("type", T.StringType())])
LOCATION_DIM = _struct(
    [("id", T.LongType()), ("city", T.StringType()), ("neighborhood", T.StringType())]
)
FACT_FIELDS: list[tuple[str, T.DataType]] = (
    [("id", T.LongType()), ("url", T.StringType())]
    + [(c, dict(CLEAN_FIELDS)[c]) for c in MEASURE_COLUMNS]
    + [(c, T.IntegerType()) for c in FACT_FLAG_COLUMNS]
    + [
        ("location_id", T.LongType()),
        ("type_id", T.LongType()),
        ("date_id", T.IntegerType()),
        ("source_id", T.LongType()),
    ]
)
FACTS = _struct(FACT_FIELDS)
FACT_COLUMNS = tuple(name for name, _ in FACT_FIELDS)

PAGES = _struct(
    [
        ("page_id", T.LongType()),
        ("source", T.StringType()),
        ("page_kind", T.StringType()),
        ("url", T.StringType()),
        ("batch_file", T.StringType()),
        ("fetched_at", T.TimestampNTZType()),
        ("html", T.StringType()),
    ]
)

LISTING_PAGES = T.StructType([f for f in PAGES.fields if f.name != "page_kind"])
CRAWLER_FILES = _struct(
    [("file_id", T.LongType()), ("source", T.StringType()), ("path", T.StringType()), ("body", T.StringType())]
)
MARKET_ADS = _struct(
    [
        ("ad_id", T.LongType()),
        ("source", T.StringType()),
        ("url", T.StringType()),
        ("city", T.StringType()),
        ("neighborhood", T.StringType()),
        ("type", T.StringType()),
        ("n_bedrooms", T.IntegerType()),
        ("total_area", T.IntegerType()),
        ("price", T.IntegerType()),
        ("posted_at", T.TimestampNTZType()),
    ]
)

# Declared schema of every table the jobs read by name.
TABLES: dict[str, T.StructType] = {
    "listings_a_raw": RAW_A,
    "listings_b_raw": RAW_B,
    "clean_listings": CLEAN_BATCH,
    "date_dim": DATE_DIM,
    "source_dim": SOURCE_DIM,
    "type_dim": TYPE_DIM,
    "location_dim": LOCATION_DIM,
    "property_facts": FACTS,
    "fetched_pages": PAGES,
    "listing_pages": LISTING_PAGES,
    "crawler_files": CRAWLER_FILES,
    "market_ads": MARKET_ADS,
}
