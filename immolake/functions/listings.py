"""Field rules that turn raw listing text into typed values, per source.

Each function maps raw columns to one clean column and is a pure built-in
Spark expression, so a whole conforming step compiles to one projection.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from immolake.functions.text import attribute, col_of, contains_any, strip_spaces, to_int
from immolake.profiles import SourceProfile

# Literal texts the sites use in place of numbers.
GROUND_FLOOR_A = "Rez de chaussée"
GROUND_FLOOR_B = "Rez-de-chaussée"

# Attribute keys of source A's detail pages.
A_FLOOR = "Étage"
A_LIVING_AREA = "Surface habitable"
A_MONTHLY_FEE = "Frais de syndic / mois"
A_NEIGHBORHOOD = "Secteur"

# Attribute keys of source B's detail pages.
B_BEDROOMS = "Nb. de chambres"
B_BATHROOMS = "Nb. de salles de bains"
B_TOTAL_AREA = "Surface totale"
B_LIVING_AREA = "Surface habitable"
B_FLOOR = "Étage du bien"
B_YEARLY_FEE = "Frais de syndic (DH/an)"

# Source B type rewrites, applied in this order as case-sensitive substring replacements.
B_TYPE_REWRITES = (
    ("Triplex", "duplex/triplex"),
    ("Duplex", "duplex/triplex"),
    ("Appartement", "apartment"),
    ("Studio", "studio"),
)

# Relative age text: "il y a N unit", anchored at the start; text may follow.
RELATIVE_AGE = r"^il y a ([0-9]+) (minutes?|heures?|jours?|mois|ans?)"
# Seconds per unit; a month counts 31 days and a year 365 days.
UNIT_SECONDS = {
    "minute": 60,
    "minutes": 60,
    "heure": 3600,
    "heures": 3600,
    "jour": 86400,
    "jours": 86400,
    "mois": 31 * 86400,
    "an": 365 * 86400,
    "ans": 365 * 86400,
}


# ---- source A ---------------------------------------------------------------

def bedrooms_a(c: Column | str = "n_bedrooms") -> Column:
    return to_int(c)


def bathrooms_a(c: Column | str = "n_bathrooms") -> Column:
    c = col_of(c)
    return F.when(c == "7+", F.lit(7)).otherwise(to_int(c))


def total_area_a(c: Column | str = "total_area") -> Column:
    """A unit without a number gives NULL, like any other text."""
    return to_int(F.replace(col_of(c), F.lit(" m²"), F.lit("")))


def price_a(c: Column | str = "price") -> Column:
    """The site's text for a price that isn't given holds no number, so it gives NULL."""
    return to_int(strip_spaces(c), unit="DH")


def floor_a(attributes: Column | str = "attributes") -> Column:
    v = attribute(attributes, A_FLOOR)
    return F.when(v == GROUND_FLOOR_A, F.lit(0)).otherwise(to_int(v))


def living_area_a(attributes: Column | str = "attributes") -> Column:
    return to_int(attribute(attributes, A_LIVING_AREA))


def monthly_fee_a(attributes: Column | str = "attributes") -> Column:
    return to_int(attribute(attributes, A_MONTHLY_FEE)).cast("double")


def neighborhood_a(attributes: Column | str = "attributes") -> Column:
    return attribute(attributes, A_NEIGHBORHOOD)


def type_a(title: Column | str = "title", equipments: Column | str = "equipments") -> Column:
    """First rule wins: a ``Duplex`` label, then ``studio`` in the title, else apartment."""
    return (
        F.when(F.array_contains(col_of(equipments), "Duplex"), F.lit("duplex/triplex"))
        .when(F.lower(col_of(title)).contains("studio"), F.lit("studio"))
        .otherwise(F.lit("apartment"))
    )


def relative_time(time: Column | str = "time", anchor: Column | str = "fetched_at") -> Column:
    """Absolute posting time from a relative age, anchored at the fetch time.

    Returns ``fetched_at`` minus the age, truncated to the minute, as
    TIMESTAMP_NTZ; NULL when the text does not start with a known age.  The
    result does not depend on the session time zone.
    """
    time, anchor = col_of(time), col_of(anchor)
    n = F.regexp_extract(time, RELATIVE_AGE, 1).try_cast("long")
    per_unit = F.create_map(*[F.lit(x) for pair in UNIT_SECONDS.items() for x in pair])
    age_seconds = F.try_multiply(n, F.try_element_at(per_unit, F.regexp_extract(time, RELATIVE_AGE, 2)))
    # Ages are whole minutes, so the anchor's seconds can go first; no session time zone is involved.
    minute = F.try_subtract(anchor, F.make_dt_interval(secs=F.extract(F.lit("SECOND"), anchor)))
    posted = F.try_subtract(minute, F.make_dt_interval(secs=age_seconds.try_cast("decimal(18,6)")))
    # An age reaching before year 1 has no calendar date: NULL, like an unparsed age.
    return F.when(F.year(posted) >= 1, posted)


# ---- source B ---------------------------------------------------------------

def _strip_unit(c: Column, unit: str) -> Column:
    return strip_spaces(F.replace(c, F.lit(unit), F.lit("")))


def price_b(c: Column | str = "price") -> Column:
    return to_int(_strip_unit(col_of(c), "DH"))


def bedrooms_b(attributes: Column | str = "attributes") -> Column:
    return to_int(attribute(attributes, B_BEDROOMS))


def bathrooms_b(attributes: Column | str = "attributes") -> Column:
    return to_int(attribute(attributes, B_BATHROOMS))


def total_area_b(attributes: Column | str = "attributes") -> Column:
    return to_int(_strip_unit(attribute(attributes, B_TOTAL_AREA), "m²"))


def living_area_b(attributes: Column | str = "attributes") -> Column:
    return to_int(_strip_unit(attribute(attributes, B_LIVING_AREA), "m²"))


def floor_b(attributes: Column | str = "attributes") -> Column:
    v = attribute(attributes, B_FLOOR)
    return F.when(v == GROUND_FLOOR_B, F.lit(0)).otherwise(to_int(v))


def monthly_fee_b(attributes: Column | str = "attributes") -> Column:
    """Yearly fee without ``DH`` and spaces, divided by 12, unrounded."""
    return to_int(_strip_unit(attribute(attributes, B_YEARLY_FEE), "DH")) / F.lit(12.0)


def type_b(c: Column | str = "type") -> Column:
    out = col_of(c)
    for old, new in B_TYPE_REWRITES:
        out = F.replace(out, F.lit(old), F.lit(new))
    return out


def batch_year_month(batch_file: Column | str = "batch_file") -> tuple[Column, Column]:
    """Year and month: the first two ``-`` separated tokens of the batch file name."""
    parts = F.split(col_of(batch_file), "-")
    return (
        F.try_element_at(parts, F.lit(1)).try_cast("int"),
        F.try_element_at(parts, F.lit(2)).try_cast("int"),
    )


# ---- both -------------------------------------------------------------------

def amenity_flags(profile: SourceProfile, equipments: Column | str = "equipments") -> list[Column]:
    """The ten 0/1 flags; a flag is 1 when any of its labels is in the list."""
    equipments = col_of(equipments)
    if profile.flag_when_no_list is not None:
        equipments = F.coalesce(equipments, F.array().cast("array<string>"))
    return [contains_any(equipments, labels).cast("int").alias(f"bool_{name}") for name, labels in profile.flag_labels.items()]
