"""Jobs over a folder of stored tables.

Each function takes ``(spark, tables_dir, **options)`` and returns a
DataFrame.  Jobs that write (cleaning, loading, exports) write under a fresh
folder of the shared checkpoint root (``spark.checkpoint.dir``) unless a
target folder is passed, and return what they wrote, read back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immolake import schemas
from immolake.operators import (
    archive,
    audit,
    comparables,
    conform,
    constraints,
    correction,
    enrich,
    extract,
    fields,
    flats,
    history,
    incremental,
    market,
    matching,
    price_index,
    profiling,
    quality,
    repair,
    star,
    summaries,
    withdrawn,
)
from immolake.operators.keys import max_id, number_rows
from immolake.profiles import PROFILES
from immolake.session import checkpoint_root, scratch_path
from immolake.sources import files
from immolake.sources import warehouse as W
from immolake.sources.tables import read_table


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _dims(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {t: _t(spark, tables_dir, t) for t in W.DIMENSIONS}


# ---- market analytics ---------------------------------------------------------

def market_price_per_m2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing count and mean price per m² by city, type and year."""
    return market.market_price_per_m2(
        _t(spark, tables_dir, "property_facts"),
        _t(spark, tables_dir, "location_dim"),
        _t(spark, tables_dir, "type_dim"),
        _t(spark, tables_dir, "date_dim"),
    )


def price_trend_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly mean and median price per m² by city."""
    return market.price_trend_by_month(
        _t(spark, tables_dir, "property_facts"),
        _t(spark, tables_dir, "location_dim"),
        _t(spark, tables_dir, "type_dim"),
        _t(spark, tables_dir, "date_dim"),
    )


def price_changes_per_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last price of listings observed in several months."""
    return market.price_changes_per_listing(_t(spark, tables_dir, "property_facts"))


def duplicate_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored facts repeating a (source, url, month) key."""
    return market.duplicate_observations(_t(spark, tables_dir, "property_facts"))


def amenity_price_premium(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean price per m² with and without each amenity, by city."""
    return market.amenity_price_premium(_t(spark, tables_dir, "property_facts"), _t(spark, tables_dir, "location_dim"))


def new_listings_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings first seen per month, source and city."""
    return market.new_listings_per_month(
        _t(spark, tables_dir, "property_facts"), _t(spark, tables_dir, "location_dim"), _t(spark, tables_dir, "source_dim")
    )


def top_neighborhoods(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """Per city, the neighborhoods with the most distinct listings."""
    return market.top_neighborhoods(_t(spark, tables_dir, "property_facts"), _t(spark, tables_dir, "location_dim"), top)


def seller_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each seller's share of a city's source-A listings."""
    return market.seller_share(_t(spark, tables_dir, "listings_a_raw"))


def withdrawn_listings(spark: SparkSession, tables_dir: str, n: int = 30) -> DataFrame:
    """Listings absent from the latest ``n`` batches of their source, to estimate sales and withdrawals."""
    return withdrawn.withdrawn_listings(_t(spark, tables_dir, "listings_a_raw"), _t(spark, tables_dir, "listings_b_raw"), n)


def approx_distinct_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct source-A listings per city and batch month."""
    return market.approx_distinct_listings(_t(spark, tables_dir, "listings_a_raw"))


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate price quartiles per city."""
    return market.approx_price_quantiles(_t(spark, tables_dir, "property_facts"), _t(spark, tables_dir, "location_dim"))


# ---- cleaning -------------------------------------------------------------------

def clean_a(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored source-A raw listings conformed to the clean schema (not written)."""
    return conform.clean_source_a(_t(spark, tables_dir, "listings_a_raw"))


def clean_b(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored source-B raw listings conformed to the clean schema (not written)."""
    return conform.clean_source_b(_t(spark, tables_dir, "listings_b_raw"))


def union_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both sources' clean rows in one table, source A first."""
    both = conform.union_sources(clean_a(spark, tables_dir), clean_b(spark, tables_dir))
    return both.select("batch_file", "url", "price", "city", "neighborhood", "type", "year", "month", "source")


def conform_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored clean listings checked against the canonical schema, columns reordered."""
    return conform.conform_columns(_t(spark, tables_dir, "clean_listings"))


# ---- star schema --------------------------------------------------------------------

def new_type_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Property types of the stored clean listings missing from the type dimension, with new ids."""
    return star.new_type_members(_t(spark, tables_dir, "clean_listings"), _t(spark, tables_dir, "type_dim"))


def new_source_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sources of the stored clean listings missing from the source dimension, with new ids."""
    return star.new_source_members(_t(spark, tables_dir, "clean_listings"), _t(spark, tables_dir, "source_dim"))


def new_date_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid (year, month) pairs of the stored clean listings missing from the date dimension."""
    return star.new_date_members(_t(spark, tables_dir, "clean_listings"), _t(spark, tables_dir, "date_dim"))


def new_location_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of the stored clean listings missing from the location dimension, with new ids."""
    return star.new_location_members(_t(spark, tables_dir, "clean_listings"), _t(spark, tables_dir, "location_dim"))


def _dims_with_new(spark: SparkSession, tables_dir: str, clean: DataFrame) -> dict[str, DataFrame]:
    dims = _dims(spark, tables_dir)
    added = star.new_members(clean, dims)
    return {t: dims[t].unionByName(added[t].select(*dims[t].columns)) for t in dims}


def resolve_fact_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored clean listings as numbered fact rows, against stored plus new members."""
    clean = _t(spark, tables_dir, "clean_listings")
    return star.resolve_fact_keys(clean, _dims_with_new(spark, tables_dir, clean), _t(spark, tables_dir, "property_facts"))


def surrogate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-free ids for every clean listing, after the largest stored fact id."""
    clean = _t(spark, tables_dir, "clean_listings")
    base = max_id(_t(spark, tables_dir, "property_facts"))
    order = ["url", "batch_file", "source", "year", "month", "price"]
    return number_rows(clean, order, base).select("id", "url", "batch_file")


def _warehouse(spark: SparkSession, tables_dir: str, warehouse: str | None) -> str:
    if warehouse is None:
        warehouse = W.bootstrap(spark, tables_dir, scratch_path(spark, "warehouse"))
    return warehouse


def load_star(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Load the stored clean listings into a warehouse seeded from the stored star schema."""
    wh = _warehouse(spark, tables_dir, warehouse)
    return star.load_star(spark, _t(spark, tables_dir, "clean_listings"), wh)


# ---- cleaning rules, field by field ---------------------------------------------

def _raw(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return _t(spark, tables_dir, "listings_a_raw"), _t(spark, tables_dir, "listings_b_raw")


def parse_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integer price from the price text of both sources."""
    return fields.parse_prices(*_raw(spark, tables_dir))


def parse_rooms_areas_floor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integer rooms, areas and floor of both sources."""
    return fields.parse_rooms_areas_floor(*_raw(spark, tables_dir))


def monthly_fee(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly building fee of both sources."""
    return fields.monthly_fee(*_raw(spark, tables_dir))


def classify_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical property type of both sources."""
    return fields.classify_type(*_raw(spark, tables_dir))


def amenity_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten amenity flags of both sources."""
    return fields.amenity_flags(*_raw(spark, tables_dir))


def batch_year_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scrape year and month of each source-B batch file."""
    return fields.batch_year_month(_t(spark, tables_dir, "listings_b_raw"))


def resolve_relative_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Absolute posting time of source-A listings."""
    return fields.resolve_relative_time(_t(spark, tables_dir, "listings_a_raw"))


def clean_source_a(spark: SparkSession, tables_dir: str, clean_root: str | None = None) -> DataFrame:
    """Clean every source-A listing and write one clean folder per raw batch."""
    root = clean_root or scratch_path(spark, "clean")
    path = files.write_clean_batches(clean_a(spark, tables_dir), root, "avito")
    return files.read_clean_batches(spark, path)


def clean_source_b(spark: SparkSession, tables_dir: str, clean_root: str | None = None) -> DataFrame:
    """Clean source-B listings and write one clean folder per raw batch."""
    root = clean_root or scratch_path(spark, "clean")
    path = files.write_clean_batches(clean_b(spark, tables_dir), root, "yakeey")
    return files.read_clean_batches(spark, path)


def export_clean_csv(spark: SparkSession, tables_dir: str, batch_file: str | None = None, export_root: str | None = None) -> DataFrame:
    """Export stored clean batches (one, or all) as headed CSV; returns the rows read back."""
    clean = _t(spark, tables_dir, "clean_listings")
    if batch_file is not None:
        clean = clean.where(F.col("batch_file") == batch_file)
    root = export_root or scratch_path(spark, "export")
    files.export_clean_csv(clean, root)
    back = files.read_clean_csv(spark, root)
    return back.select("url", "price", "monthly_syndicate_price", "city", "neighborhood", "type", "year", "month", "source")


# ---- validation, constraints, incremental collection ------------------------------

def require_fields(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Split raw listings of both sources into accepted and rejected (with a reason).

    Accepted rows go to ``<out>/accepted/<source>``, rejected ones with their
    reason to ``<out>/rejected/<source>``; returns every row with its reason.
    """
    root = out_root or scratch_path(spark, "validated")
    cols = ["source", "batch_file", "url", "reason"]
    parts = []
    for profile in PROFILES.values():
        checked = quality.require_fields(_t(spark, tables_dir, profile.raw_table), profile)
        checked = checked.withColumn("source", F.lit(profile.name))
        accepted = checked.where(F.col("reason").isNull()).drop("reason")
        rejected = checked.where(F.col("reason").isNotNull())
        accepted_path = files.write_batches(accepted, f"{root}/accepted/{profile.name}")
        rejected_path = files.write_batches(rejected, f"{root}/rejected/{profile.name}")
        back = spark.read.schema(accepted.schema).parquet(accepted_path)
        parts.append(back.withColumn("reason", F.lit(None).cast("string")).select(*cols))
        parts.append(spark.read.schema(rejected.schema).parquet(rejected_path).select(*cols))
    return reduce(DataFrame.unionByName, parts)


def _star_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {t: _t(spark, tables_dir, t) for t in W.STAR_TABLES}


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts of the warehouse columns that must be filled."""
    return quality.check_not_null(_star_tables(spark, tables_dir))


def check_primary_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse ids stored more than once."""
    return quality.check_primary_key(_star_tables(spark, tables_dir))


def check_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amenity flags outside 0..1 and months outside 1..12."""
    return quality.check_ranges(_t(spark, tables_dir, "property_facts"), _t(spark, tables_dir, "date_dim"))


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact keys with no row in their dimension."""
    return quality.check_foreign_keys(_t(spark, tables_dir, "property_facts"), _dims(spark, tables_dir))


def batch_high_water_mark(spark: SparkSession, tables_dir: str, before: str | None = None) -> DataFrame:
    """Latest source-A batch time before ``before`` (all batches if None)."""
    return incremental.batch_high_water_mark(_t(spark, tables_dir, "listings_a_raw"), before)


def seen_references(spark: SparkSession, tables_dir: str, before: str | None = None) -> DataFrame:
    """Source-B references of batches before ``before`` (all batches if None)."""
    return incremental.seen_references(_t(spark, tables_dir, "listings_b_raw"), before)


def delta_by_time(spark: SparkSession, tables_dir: str, batch: str | None = None) -> DataFrame:
    """Source-A rows at or after their batch's high-water mark (one batch, or every batch)."""
    out = incremental.delta_by_time(_t(spark, tables_dir, "listings_a_raw"), batch)
    return out.select("batch_file", "url", "price", "city", "fetched_at", "date_time")


def delta_by_reference(spark: SparkSession, tables_dir: str, batch: str | None = None) -> DataFrame:
    """Source-B rows whose reference is new (one batch, or every batch against its history)."""
    out = incremental.delta_by_reference(_t(spark, tables_dir, "listings_b_raw"), batch)
    return out.select("batch_file", "url", "reference", "price", "city", "fetched_at")


def ingest_listings(spark: SparkSession, tables_dir: str, batch_file: str | None = None, out_root: str | None = None) -> DataFrame:
    """Validate, date and delta-filter raw listings of both sources.

    Accepted rows are written as raw batches under ``<out>/raw/<source>``
    (JSON Lines, one folder per batch), rejected rows with their reason under
    ``<out>/rejected/<source>``.  An empty run writes nothing.
    """
    checkpoint_root(spark)
    root = out_root or scratch_path(spark, "ingest")
    results = []
    for profile in PROFILES.values():
        raw = _t(spark, tables_dir, profile.raw_table)
        # Evaluated once: both writes and the returned rows read the checkpoint.
        checked = incremental.ingest(raw, profile.name, batch_file).checkpoint(eager=True)
        accepted = checked.where("accepted").select(*profile.raw_schema.fieldNames())
        rejected = checked.where(~F.col("accepted"))
        # An empty run writes nothing (the checks read the checkpoint, not the input).
        if not accepted.isEmpty():
            files.write_raw_batches(accepted, f"{root}/raw", profile.name)
        if not rejected.isEmpty():
            files.write_batches(rejected, f"{root}/rejected/{profile.name}")
        results.append(checked.select("batch_file", "url", "accepted", "reason", "date_time"))
    return results[0].unionByName(results[1])


# ---- profiling ---------------------------------------------------------------------------

def value_counts(spark: SparkSession, tables_dir: str, table: str = "listings_a_raw", columns: list[str] | None = None) -> DataFrame:
    """Frequency and rank of each value of chosen columns of a raw table."""
    cols = columns or list(profiling.DEFAULT_VALUE_COLUMNS[table])
    return profiling.value_counts(_t(spark, tables_dir, table), cols)


def numeric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary statistics of the unit-stripped numeric fields of both sources."""
    return profiling.numeric_summary(profiling.numeric_fields(*_raw(spark, tables_dir)))


def null_counts(spark: SparkSession, tables_dir: str, table: str = "listings_a_raw") -> DataFrame:
    """Missing values per column of one table."""
    return profiling.null_counts(_t(spark, tables_dir, table))


def attribute_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attribute keys of both sources with how many listings carry them."""
    a, b = _raw(spark, tables_dir)
    return profiling.attribute_keys(a, "avito").unionByName(profiling.attribute_keys(b, "yakeey"))


def widen_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw listing with one column per discovered attribute key."""
    a, b = _raw(spark, tables_dir)
    return profiling.union_all([profiling.widen_attributes(a, "avito"), profiling.widen_attributes(b, "yakeey")])


def equipment_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct equipment labels per source with counts and the flag each sets."""
    a, b = _raw(spark, tables_dir)
    return profiling.equipment_vocabulary(a, PROFILES["avito"]).unionByName(
        profiling.equipment_vocabulary(b, PROFILES["yakeey"])
    )


def preview(spark: SparkSession, tables_dir: str, order: tuple[str, ...] = ("url", "batch_file")) -> DataFrame:
    """First five stored clean listings in a chosen order."""
    rows = profiling.preview(_t(spark, tables_dir, "clean_listings"), order)
    return rows.select("batch_file", "url", "price", "city", "type", "year", "month", "source")


def filter_by_value(spark: SparkSession, tables_dir: str, column: str = "city", value="Medinat Nour", mode: str = "eq") -> DataFrame:
    """Stored clean listings selected by one profiling predicate."""
    rows = profiling.filter_by_value(_t(spark, tables_dir, "clean_listings"), column, value, mode)
    return rows.select("batch_file", "url", "price", "city", "neighborhood", "type", "source")


# ---- extraction from stored pages ----------------------------------------------------

def _parsed(spark: SparkSession, tables_dir: str, source: str | None = None, kind: str | None = None) -> DataFrame:
    pages = _t(spark, tables_dir, "fetched_pages")
    if source is not None:
        pages = pages.where(F.col("source") == source)
    if kind is not None:
        pages = pages.where(F.col("page_kind") == kind)
    return extract.parse_pages(pages)


def extract_cards_a(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid listing cards of source-A result pages."""
    return extract.cards_a(_parsed(spark, tables_dir, "avito", "result"))


def extract_cards_b(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resale listing cards of source-B result pages."""
    return extract.cards_b(_parsed(spark, tables_dir, "yakeey", "result"))


def next_page_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-page url of every stored result page."""
    return extract.next_page_links(_parsed(spark, tables_dir, kind="result"))


def detail_header_a(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title, price, city, age and seller of each source-A detail page."""
    return extract.header_a(_parsed(spark, tables_dir, "avito", "detail"))


def detail_header_b(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title and site reference of each source-B detail page."""
    return extract.header_b(_parsed(spark, tables_dir, "yakeey", "detail"))


def detail_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attribute pairs of every detail page, the last repeat of a key winning."""
    return extract.detail_attributes(_parsed(spark, tables_dir, kind="detail"))


def detail_equipment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equipment labels of every detail page, in page order."""
    return extract.detail_equipment(_parsed(spark, tables_dir, kind="detail"))


def page_parse_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored pages whose markup does not fit the expected shape, with reasons."""
    return extract.page_errors(_parsed(spark, tables_dir))


def _extract_listings(spark: SparkSession, tables_dir: str, source: str, out_root: str | None) -> DataFrame:
    checkpoint_root(spark)
    root = out_root or scratch_path(spark, "extracted")
    # Parsed once; the reliable checkpoint keeps both uses of it from re-parsing.
    parsed = _parsed(spark, tables_dir, source).checkpoint(eager=True)
    files.write_batches(extract.page_errors(parsed), f"{root}/page_errors/{source}")
    build = extract.listings_a if source == "avito" else extract.listings_b
    files.write_raw_batches(build(parsed), f"{root}/raw", source)
    return files.read_raw_batches(spark, f"{root}/raw/{source}", PROFILES[source].raw_schema)


def extract_listings_a(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Source-A raw listings from stored pages, written as raw batches and read back."""
    return _extract_listings(spark, tables_dir, "avito", out_root)


def extract_listings_b(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Source-B raw listings from stored pages, written as raw batches and read back."""
    return _extract_listings(spark, tables_dir, "yakeey", out_root)


def append_dimensions(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Append new members of the stored clean listings to the dimension tables.

    Returns every member of the four dimensions after the append.
    """
    wh = _warehouse(spark, tables_dir, warehouse)
    accepted, _ = star.load_rejects(_t(spark, tables_dir, "clean_listings"))
    return star.dimension_members(star.append_dimensions(spark, accepted, wh))


def append_facts(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Append facts of the stored clean listings not stored yet; returns the appended facts.

    New dimension members are appended first so every fact key resolves.
    """
    wh = _warehouse(spark, tables_dir, warehouse)
    accepted, _ = star.load_rejects(_t(spark, tables_dir, "clean_listings"))
    dims = star.append_dimensions(spark, accepted, wh)
    return star.append_facts(spark, accepted, dims, wh)


def select_daily_batches(spark: SparkSession, tables_dir: str, day: str | None = None) -> DataFrame:
    """Raw batch files of a run date (all dates if None) with their raw and clean paths."""
    frames = []
    for profile in PROFILES.values():
        batches = _t(spark, tables_dir, profile.raw_table).select("batch_file").distinct()
        frames.append(batches.withColumn("source", F.lit(profile.name)))
    return incremental.daily_batches(frames[0].unionByName(frames[1]), day)


def latest_day(spark: SparkSession, tables_dir: str) -> str:
    """The most recent run date among the raw batches of both sources."""
    days = [
        _t(spark, tables_dir, p.raw_table).select(F.substring("batch_file", 1, 10).alias("d")) for p in PROFILES.values()
    ]
    return days[0].unionByName(days[1]).agg(F.max("d")).first()[0]


def daily_refresh(
    spark: SparkSession, tables_dir: str, day: str | None = None, warehouse: str | None = None, clean_root: str | None = None
) -> DataFrame:
    """Clean one day's raw batches of both sources and load them; returns the appended facts.

    ``day`` defaults to the latest run date present.  Other days' batches are
    untouched; running the same day again appends nothing.
    """
    day = day or latest_day(spark, tables_dir)
    wh = _warehouse(spark, tables_dir, warehouse)
    root = clean_root or scratch_path(spark, "clean")
    cleaned = []
    for profile, clean in ((PROFILES["avito"], conform.clean_source_a), (PROFILES["yakeey"], conform.clean_source_b)):
        raw = incremental.of_day(_t(spark, tables_dir, profile.raw_table), day)
        path = files.write_clean_batches(clean(raw), root, profile.name)
        cleaned.append(files.read_clean_batches(spark, path).where(F.col("batch_file").startswith(day)))
    return star.load_star(spark, conform.union_sources(*cleaned), wh)


# ---- enrichment ------------------------------------------------------------------------------

def outlier_bounds(spark: SparkSession, tables_dir: str, lo: float = 1, hi: float = 99) -> DataFrame:
    """Source-A listings outside the bounds learned from source B."""
    return enrich.outlier_bounds(*_raw(spark, tables_dir), lo, hi)


def fill_missing_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source-B listings with a missing city filled by the most common one."""
    return enrich.fill_missing_city(_t(spark, tables_dir, "listings_b_raw"))


def reconcile_place_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City spellings of both sources and the location dimension, grouped by comparison form."""
    a, b = _raw(spark, tables_dir)
    return enrich.reconcile_place_names(a, b, _t(spark, tables_dir, "location_dim"))


def price_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price per m² learned from warehouse facts, predicted for the stored clean listings."""
    model = enrich.price_model(
        _t(spark, tables_dir, "property_facts"), _t(spark, tables_dir, "location_dim"), _t(spark, tables_dir, "type_dim")
    )
    return enrich.predict_price(model, _t(spark, tables_dir, "clean_listings"))


def relisted_across_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source-A listings matching a source-B listing on place, rooms, area and price."""
    return enrich.relisted_across_sources(_t(spark, tables_dir, "clean_listings"))


def listing_lifetime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months on market per source and city, from first and last observation."""
    return market.listing_lifetime(
        _t(spark, tables_dir, "property_facts"), _t(spark, tables_dir, "location_dim"), _t(spark, tables_dir, "source_dim")
    )


def price_per_m2_by_floor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean price per m² by city and floor band."""
    return market.price_per_m2_by_floor(_t(spark, tables_dir, "property_facts"), _t(spark, tables_dir, "location_dim"))


def seller_price_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each source-A seller's median price per m² against their city's median."""
    return market.seller_price_gap(_t(spark, tables_dir, "listings_a_raw"))


# ---- listings over time and across sites ---------------------------------------------------

def group_ads_into_flats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ad of both sites with the flat it offers, reposts included."""
    return flats.group_ads_into_flats(_t(spark, tables_dir, "market_ads"))


def comparable_flats(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """For every flat on offer, the flats most like it with their prices per m²."""
    return comparables.comparable_flats(_t(spark, tables_dir, "market_ads"), k)


def listing_history(spark: SparkSession, tables_dir: str, history_dir: str | None = None) -> DataFrame:
    """Take the stored raw batches into a price history (a new one by default); returns all its versions."""
    path = history_dir or scratch_path(spark, "history")
    history.update_history(history.observed_prices(*_raw(spark, tables_dir)), path)
    return history.read_history(spark, path)


# ---- archives, audits and repairs -----------------------------------------------------------

def import_crawler_files(spark: SparkSession, tables_dir: str, clean_root: str | None = None) -> DataFrame:
    """Clean listings from the crawler's own files, written as one clean folder per file and read back.

    Files that can't be read whole are listed with path and reason under
    ``<clean_root>/set_aside``.
    """
    return import_files(_t(spark, tables_dir, "crawler_files"), clean_root or scratch_path(spark, "clean"))


def import_files(crawled: DataFrame, clean_root: str) -> DataFrame:
    """As ``import_crawler_files``, for files as ``sources.files.read_crawler_files`` finds them."""
    spark = crawled.sparkSession
    checkpoint_root(spark)
    # Read once for the clean rows of both sites and the files set aside.
    listings = archive.read_listings(crawled).checkpoint(eager=True)
    aside = listings.where("problem is not null").select("source", "path", "batch_file", F.col("problem").alias("reason"))
    files.write_batches(aside, f"{clean_root}/set_aside")
    clean = archive.clean_crawled(listings)
    written = []
    for profile in PROFILES.values():
        path = files.write_clean_batches(clean.where(F.col("source") == profile.name), clean_root, profile.name)
        written.append(files.read_clean_batches(spark, path))
    return reduce(DataFrame.unionByName, written)


def reextract_listings(spark: SparkSession, tables_dir: str, raw_root: str | None = None) -> DataFrame:
    """Raw listings of both sites corrected from their archived detail pages, each with whether it changed.

    Only batches that hold a changed row are written again, as raw batches
    under ``raw_root`` (a fresh folder by default).
    """
    checkpoint_root(spark)
    root = raw_root or scratch_path(spark, "corrected")
    pages = _t(spark, tables_dir, "listing_pages").withColumn("page_kind", F.lit("detail"))
    parsed = extract.parse_pages(pages).checkpoint(eager=True)
    both = []
    for profile in PROFILES.values():
        raw = _t(spark, tables_dir, profile.raw_table)
        rows = archive.corrected_listings(raw, extract.latest_details(parsed, profile.name), profile)
        changed = archive.with_changes(rows).checkpoint(eager=True)
        if not changed.isEmpty():
            files.write_raw_batches(changed, root, profile.name)
        both.append(rows.withColumn("source", F.lit(profile.name)))
    columns = ["source", "batch_file", "url", "title", "price", "city", "time", "user", "reference", "attributes", "equipments", "changed"]
    return both[0].unionByName(both[1], allowMissingColumns=True).select(*columns)


def correct_warehouse(spark: SparkSession, tables_dir: str, warehouse: str, name: str = "archived-pages") -> DataFrame:
    """Correct all raw listings from their archived pages, and the facts of a warehouse loaded from them.

    Returns the corrected fact table, with its keys replaced by their members' values.
    """
    checkpoint_root(spark)
    pages = _t(spark, tables_dir, "listing_pages").withColumn("page_kind", F.lit("detail"))
    parsed = extract.parse_pages(pages).checkpoint(eager=True)
    fixed = [
        archive.corrected_listings(_t(spark, tables_dir, p.raw_table), extract.latest_details(parsed, p.name), p).drop("changed")
        for p in (PROFILES["avito"], PROFILES["yakeey"])
    ]
    # Dimensions and facts both read the clean rows, so these are computed once.
    clean = conform.union_sources(conform.clean_source_a(fixed[0]), conform.clean_source_b(fixed[1])).checkpoint()
    facts = correction.correct_facts(spark, clean, warehouse, name)
    dims = {t: W.read(spark, warehouse, t) for t in W.DIMENSIONS}
    named = star.with_member_names(facts, dims).withColumns(
        {"year": F.expr("date_id div 100").cast("int"), "month": (F.col("date_id") % 100).cast("int")}
    )
    return named.select("id", *schemas.CLEAN_COLUMNS)


def load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw batch, what a load of all raw listings onto the stored facts would do with each row."""
    return audit.load_audit(*_raw(spark, tables_dir), _t(spark, tables_dir, "source_dim"), _t(spark, tables_dir, "property_facts"))


def repair_warehouse(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write a repaired copy of the stored star schema to a new folder; returns each fact with the reason to set it aside."""
    facts = _t(spark, tables_dir, "property_facts")
    repaired = repair.write_repaired(facts, _dims(spark, tables_dir), target or scratch_path(spark, "repaired"))
    return repaired.select("id", "url", "location_id", "type_id", "date_id", "source_id", "reason")


def stored_profiles(
    spark: SparkSession, tables_dir: str, first_day: str | None = None, last_day: str | None = None, summaries_dir: str | None = None
) -> DataFrame:
    """Profile the numeric fields of both sites over a range of days from summaries stored per batch."""
    path = summaries_dir or scratch_path(spark, "summaries")
    summaries.store_summaries(summaries.numeric_values(*_raw(spark, tables_dir)), path)
    return summaries.read_profile(spark, path, first_day, last_day)


def like_for_like_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly asking-price index per city over listings priced in several months."""
    return price_index.like_for_like_index(price_index.monthly_prices(*_raw(spark, tables_dir)))


def match_attribute_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of attribute keys of both sites with how alike their values are."""
    return matching.match_attribute_keys(*_raw(spark, tables_dir))


def discover_constraints(spark: SparkSession, tables_dir: str, share: float = 0.01, width: int = 3) -> DataFrame:
    """Keys, references and value ranges that the stored star schema keeps or nearly keeps."""
    tables = {W.FACTS: _t(spark, tables_dir, W.FACTS)} | _dims(spark, tables_dir)
    return constraints.discover_constraints(tables, share, width)
