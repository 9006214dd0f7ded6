"""Extraction of raw listings from stored result and detail pages.

``parse_pages`` runs the page pass once per page (Arrow batches, in
parallel tasks).  Everything else is column expressions over its output:
card validity, field splitting, pager links, last-key-wins attributes, and
the join of cards with the detail page of the same url and batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from immolake.functions import html as H
from immolake.functions.text import last_per_key
from immolake.profiles import SOURCE_A, SOURCE_B
from immolake.session import ship_package

# Network location of a link: after a scheme (or a bare //) up to the path.
NETLOC = r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//([^/?#]*)"


def parse_pages(pages: DataFrame) -> DataFrame:
    """One row per page with its texts, links, attribute pairs and parse errors."""
    ship_package(pages.sparkSession)
    cols = pages.select(*H.KEEP, "html")
    out_schema = H.parsed_schema(cols.schema)
    arrow_schema = to_arrow_schema(out_schema, timestamp_utc=False)
    return cols.mapInArrow(lambda it: H.page_pass(it, arrow_schema), out_schema)


def _kind(parsed: DataFrame, source: str, kind: str) -> DataFrame:
    return parsed.where((F.col("source") == source) & (F.col("page_kind") == kind))


def netloc(url: Column) -> Column:
    return F.regexp_extract(url, NETLOC, 1)


def cards_a(parsed: DataFrame, host: str | None = SOURCE_A.allowed_host) -> DataFrame:
    """Valid source-A cards: link, bedrooms, bathrooms and area texts, by page position."""
    cards = _kind(parsed, SOURCE_A.name, "result").select(
        "page_id", "batch_file", F.posexplode("cards").alias("pos", "card")
    )
    spans = F.col("card.spans")
    n = F.size(spans)
    second = F.try_element_at(spans, F.lit(2))
    bathrooms = F.when(n == 2, F.when(~second.contains("m²"), second)).when(n == 3, second)
    area = F.when(n == 2, F.when(second.contains("m²"), second)).when(n == 3, F.try_element_at(spans, F.lit(3)))
    out = cards.select(
        "page_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        "batch_file",
        F.col("card.href").alias("url"),
        F.coalesce(F.try_element_at(spans, F.lit(1)), F.lit("")).alias("n_bedrooms"),
        bathrooms.alias("n_bathrooms"),
        area.alias("total_area"),
    )
    return out.where(netloc(F.col("url")) == host)


# Badge texts of source B cards that are not resale listings.
NOT_RESALE_BADGES = ("Neuf", "Bientôt disponible")


def cards_b(parsed: DataFrame, origin: str | None = SOURCE_B.origin) -> DataFrame:
    """Resale source-B cards: type, price and place split at its last `` - ``."""
    cards = _kind(parsed, SOURCE_B.name, "result").select(
        "page_id", "batch_file", F.posexplode("cards").alias("pos", "card")
    )
    paras = F.col("card.paragraphs")
    place = F.try_element_at(F.try_element_at(paras, F.lit(3)), F.lit(1))
    split = F.regexp_extract(place, r"(?s)^(.*) - (.*)$", 0) != ""
    out = cards.where(~F.coalesce(F.col("card.badge").isin(*NOT_RESALE_BADGES), F.lit(False))).select(
        "page_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        "batch_file",
        F.concat(F.lit(origin), F.col("card.href")).alias("url"),
        F.try_element_at(F.try_element_at(paras, F.lit(1)), F.lit(1)).alias("type"),
        F.try_element_at(F.try_element_at(paras, F.lit(2)), F.lit(2)).alias("price"),
        F.when(split, F.regexp_extract(place, r"(?s)^(.*) - (.*)$", 1)).otherwise(F.when(place.isNotNull(), F.lit(""))).alias("neighborhood"),
        F.when(split, F.regexp_extract(place, r"(?s)^(.*) - (.*)$", 2)).otherwise(place).alias("city"),
    )
    return out


def next_page_links(parsed: DataFrame) -> DataFrame:
    """Next result page of each stored result page, NULL on the last one."""
    results = parsed.where(F.col("page_kind") == "result")
    last = F.try_element_at(F.col("pager"), F.lit(-1))
    a_next = F.when(~F.coalesce(last["class"], F.lit("")).contains("activePage"), last["href"])
    b_next = F.when(
        F.coalesce(last["aria_disabled"], F.lit("false")) == "false", F.concat(F.lit(SOURCE_B.origin), last["href"])
    )
    nxt = F.when(F.col("source") == SOURCE_A.name, a_next).when(F.col("source") == SOURCE_B.name, b_next)
    return results.select(
        "page_id",
        "url",
        F.when(last.isNotNull(), nxt).alias("next_url"),
        F.when(last.isNull(), F.lit("no pager")).alias("error"),
    )


def header_a(parsed: DataFrame) -> DataFrame:
    return _kind(parsed, SOURCE_A.name, "detail").select("page_id", "url", "title", "price", "city", "time", "seller")


def reference_of(url: Column) -> Column:
    """A source-B site reference: the url after its last ``-``."""
    return F.substring_index(url, "-", -1)


def header_b(parsed: DataFrame) -> DataFrame:
    return _kind(parsed, SOURCE_B.name, "detail").select("page_id", "url", "title", reference_of(F.col("url")).alias("reference"))


def detail_attributes(parsed: DataFrame) -> DataFrame:
    """(page, key, value) of every detail page; a repeated key keeps its last value."""
    details = parsed.where(F.col("page_kind") == "detail")
    pairs = details.select("page_id", F.explode(last_per_key("pairs")).alias("p"))
    return pairs.select("page_id", F.col("p.key").alias("key"), F.col("p.value").alias("value"))


def detail_equipment(parsed: DataFrame) -> DataFrame:
    details = parsed.where(F.col("page_kind") == "detail")
    return details.select("page_id", F.coalesce("equipments", F.array().cast("array<string>")).alias("equipments"))


def page_errors(parsed: DataFrame) -> DataFrame:
    """Pages whose markup did not fit the expected shape, with every reason found."""
    return parsed.where(F.size("errors") > 0).select(
        "page_id", "source", "page_kind", "url", "batch_file", F.array_join("errors", "; ").alias("error")
    )


def latest_details(parsed: DataFrame, source: str) -> DataFrame:
    """Per (batch_file, url), the detail page fetched last (ties by page id)."""
    details = _kind(parsed, source, "detail").select(
        "batch_file", "url", F.struct("fetched_at", "page_id", "title", "price", "city", "time", "seller", "pairs", "equipments").alias("d")
    )
    latest = details.groupBy("batch_file", "url").agg(F.max("d").alias("d"))
    return latest.select("batch_file", "url", "d.*")


def first_cards(cards: DataFrame) -> DataFrame:
    """One card per (batch_file, url): the first by page and position."""
    fields = [c for c in cards.columns if c not in ("batch_file", "url")]
    first = cards.groupBy("batch_file", "url").agg(F.min(F.struct(*fields)).alias("c"))
    return first.select("batch_file", "url", "c.*")


def listings_a(parsed: DataFrame) -> DataFrame:
    """Raw source-A listings: card fields joined with the detail page of the same batch."""
    cards = first_cards(cards_a(parsed))
    details = latest_details(parsed, SOURCE_A.name)
    joined = cards.join(details, ["batch_file", "url"])
    return joined.select(
        "batch_file",
        "url",
        "n_bedrooms",
        "n_bathrooms",
        "total_area",
        "title",
        "price",
        "city",
        "time",
        F.col("seller").alias("user"),
        last_per_key("pairs").alias("attributes"),
        F.coalesce("equipments", F.array().cast("array<string>")).alias("equipments"),
        "fetched_at",
    )


def listings_b(parsed: DataFrame) -> DataFrame:
    """Raw source-B listings: card fields joined with the detail page of the same batch."""
    cards = first_cards(cards_b(parsed))
    details = latest_details(parsed, SOURCE_B.name).select(
        "batch_file", "url", F.col("title").alias("d_title"), "pairs", "equipments", "fetched_at"
    )
    joined = cards.join(details, ["batch_file", "url"])
    return joined.select(
        "batch_file",
        "url",
        "type",
        "price",
        "neighborhood",
        "city",
        F.col("d_title").alias("title"),
        reference_of(F.col("url")).alias("reference"),
        last_per_key("pairs").alias("attributes"),
        F.coalesce("equipments", F.array().cast("array<string>")).alias("equipments"),
        "fetched_at",
    )
