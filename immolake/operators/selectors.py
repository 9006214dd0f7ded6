"""Learning where each field stands in a site's detail pages, from pages of listings that are known already.

Sites rename the generated classes of their pages now and then.  The values
of known listings don't change with them, so the places that hold these
values in most pages are the new selectors.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from immolake.functions.page_places import agreement, placed_texts, texts_by_place
from immolake.profiles import SOURCE_A, SOURCE_B
from immolake.session import ship_package

SINGLE = ("title", "price", "city", "time", "user")
# Fields that the detail pages of each site show; an attribute is a key and a value beside it.
SHOWN = {SOURCE_A.name: (*SINGLE, "keys", "values", "equipments"), SOURCE_B.name: ("title", "keys", "values", "equipments")}
# A place counts as found if it fits at least this share of the known values.
FOUND = 0.5

LISTING = ["source", "batch_file", "url"]
FIELDS = (
    "title string, price string, city string, time string, user string, "
    "attributes array<struct<key: string, value: string>>, equipments array<string>"
)


def known_values(raw: DataFrame, source: str) -> DataFrame:
    """One row per listing and batch with its values as lists of texts; of repeated rows, the greatest counts."""
    single = [F.array_compact(F.array(c)).alias(c) if c in raw.columns else F.array().cast("array<string>").alias(c) for c in SINGLE]
    rows = raw.select(
        F.lit(source).alias("source"),
        "batch_file",
        "url",
        F.struct(
            *single,
            F.col("attributes.key").alias("keys"),
            F.col("attributes.value").alias("values"),
            F.col("equipments").alias("equipments"),
        ).alias("known"),
    )
    return rows.groupBy(*LISTING).agg(F.max("known").alias("known"))


def _fits(source: str, html: str | None, known: Row) -> list[tuple[str, str | None, float]]:
    """Per field, how well each place of a page fits; the place NULL says whether there is a known value."""
    places = texts_by_place(placed_texts(html))
    fits = []
    for field in SHOWN.get(source, ()):
        values = [v for v in known[field] or [] if v]
        fits.append((field, None, float(bool(values))))
        gains = ((place, agreement(texts, values, field in SINGLE)) for place, texts in places.items())
        fits += [(field, place, gain) for place, gain in gains if gain]
    return fits


def learn_selectors(pages: DataFrame, known: DataFrame) -> DataFrame:
    """``selector`` of each ``source`` and ``field`` with its ``share`` of fitting pages; NULL where none was found.

    ``pages`` are detail pages and ``known`` the output of ``known_values``.
    Known values may be wrong here and there.  Of places that fit equally
    well, the one with the fewest positions and headings wins.
    """
    ship_package(pages.sparkSession)
    lessons = pages.select(*LISTING, "html").join(known, LISTING)
    # Pages are large, so they are passed in small groups, not in Arrow batches of thousands.
    page_fits = F.udf(_fits, "array<struct<field: string, selector: string, fit: double>>", useArrow=False)
    fits = lessons.select("source", F.inline(page_fits("source", "html", "known")))
    total = fits.groupBy("source", "field", "selector").agg(F.round(F.sum("fit"), 6).alias("fit"))
    path = F.regexp_replace("selector", r"^\.[^ ]*", "")
    # A heading says more than a position, which changes when a section is missing.
    cost = 2 * F.regexp_count(path, F.lit(r"\[")) + F.regexp_count(path, F.lit(' under "'))
    simple = F.struct(F.col("fit"), -cost, -F.length(path), path, F.col("selector"))
    best = total.groupBy("source", "field").agg(
        F.max(F.when(F.col("selector").isNull(), F.col("fit"))).alias("pages"),
        F.max(F.when(F.col("selector").isNotNull(), simple)).alias("best"),
    )
    share = F.try_divide(F.col("best.fit"), F.col("pages"))
    return best.select("source", "field", F.when(share >= FOUND, F.col("best.selector")).alias("selector"), share.alias("share"))


def _read(html: str, places: dict[str, str]) -> dict:
    """Fields of one page by the place of each."""
    texts = placed_texts(html)
    found = defaultdict(list)
    items: dict[int, dict[str, str]] = {}
    for text, parent, names in texts:
        for field, place in places.items():
            if place in names:
                found[field].append(text)
                if field in ("keys", "values"):
                    items.setdefault(parent, {}).setdefault(field, text)
    pairs = [{"key": i["keys"], "value": i["values"]} for i in items.values() if len(i) == 2]
    return {c: found[c][0] if found[c] else None for c in SINGLE} | {"attributes": pairs, "equipments": found["equipments"]}


def read_pages(pages: DataFrame, selectors: DataFrame) -> DataFrame:
    """Every detail page's fields by learned selectors; a field without one is NULL, or empty if it is a list."""
    ship_package(pages.sparkSession)
    # A few rows per site.
    places: dict[str, dict[str, str]] = defaultdict(dict)
    for r in selectors.where("selector is not null").collect():
        places[r["source"]][r["field"]] = r["selector"]
    places = dict(places)

    # In small groups, as above.  Called nondeterministic, so that a filter on its fields doesn't have pages read twice.
    read = F.udf(lambda source, html: _read(html, places.get(source, {})), FIELDS, useArrow=False).asNondeterministic()
    return pages.select("page_id", "source", "url", read("source", "html").alias("page")).select("page_id", "source", "url", "page.*")


def relearn(lessons: DataFrame, raw_a: DataFrame, raw_b: DataFrame, pages: DataFrame, path: str) -> DataFrame:
    """Learn selectors from ``lessons`` and known listings, write them to ``path`` and read ``pages`` by them."""
    known = known_values(raw_a, SOURCE_A.name).unionByName(known_values(raw_b, SOURCE_B.name))
    learn_selectors(lessons, known).coalesce(1).write.parquet(path)
    return read_pages(pages, pages.sparkSession.read.parquet(path))
