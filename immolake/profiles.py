"""Per-site settings: required fields, amenity labels and page markup.

A source profile holds everything that differs between the two listing sites,
so the general operators stay site-independent and a third site needs only a
new profile.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

from immolake import schemas


@dataclass(frozen=True)
class SourceProfile:
    name: str
    raw_schema: T.StructType
    raw_table: str
    # Fields checked in this order; the first empty one is the reject reason.
    required: tuple[str, ...]
    # Flag name -> equipment labels that set it (exact, case-sensitive).
    flag_labels: dict[str, tuple[str, ...]]
    # Flag value for a listing whose equipment list is NULL: 0, or None for NULL.
    flag_when_no_list: int | None
    # Markup class names of the site's pages.
    markup: dict[str, str] = field(default_factory=dict)
    # Host that valid card links point to, and origin prepended to relative links.
    allowed_host: str | None = None
    origin: str | None = None


# Source A equipment labels, one per flag, in canonical flag order.
SOURCE_A_LABELS = {
    "elevator": ("Ascenseur",),
    "balcony": ("Balcon",),
    "heating": ("Chauffage",),
    "air_conditioning": ("Climatisation",),
    "concierge": ("Concierge",),
    "equipped_kitchen": ("Cuisine équipée",),
    "furniture": ("Meublé",),
    "parking": ("Parking",),
    "security": ("Sécurité",),
    "terrace": ("Terrasse",),
}

# Source B equipment labels; several synonyms may set one flag.
SOURCE_B_LABELS = {
    "elevator": ("Ascenseur",),
    "balcony": ("Balcon",),
    "heating": ("Chauffage centralisé", "Chauffage électrique"),
    "air_conditioning": ("Climatisation centralisée", "Climatisation split"),
    "concierge": ("Concierge",),
    "equipped_kitchen": ("Cuisine équipée",),
    "furniture": ("Meublé",),
    "parking": ("Place de parking en extérieur", "Place de parking en sous-sol"),
    "security": ("Agent de sécurité",),
    "terrace": ("Terrasse",),
}

SOURCE_A = SourceProfile(
    name="avito",
    raw_schema=schemas.RAW_A,
    raw_table="listings_a_raw",
    required=("title", "city", "time", "user", "price", "n_bedrooms", "attributes"),
    flag_labels=SOURCE_A_LABELS,
    flag_when_no_list=0,
    # Class names of source A's generated markup.
    markup={
        "cards": "sc-1nre5ec-1",
        "card_span": "sc-1s278lr-0",
        "pager": "sc-2y0ggl-0",
        "header": "sc-1g3sn3w-8",
        "seller": "sc-1g3sn3w-2",
        "attributes": "sc-1g3sn3w-3",
        "equipment": "sc-1g3sn3w-15",
    },
    allowed_host="www.annonces-a.example",
)

SOURCE_B = SourceProfile(
    name="yakeey",
    raw_schema=schemas.RAW_B,
    raw_table="listings_b_raw",
    required=("type", "price", "neighborhood", "city", "title", "reference", "attributes"),
    flag_labels=SOURCE_B_LABELS,
    flag_when_no_list=None,
    # Class names of source B's generated markup.
    markup={
        "cards": "mui-4oo2hv",
        "pager": "mui-0",
        "detail": "mui-6k8xca",
        "attribute_grid": "mui-1ov46kg",
    },
    origin="https://immo-b.example",
)

PROFILES = {p.name: p for p in (SOURCE_A, SOURCE_B)}
