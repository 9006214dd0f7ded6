"""The cleaning rules restated in DuckDB SQL over the raw tables.

These statements are an independent second implementation of the rules in
``functions.listings``; tests compare the Spark jobs with them.
"""

from __future__ import annotations

from immolake.profiles import SOURCE_A_LABELS, SOURCE_B_LABELS

# ASCII space, no-break space U+00A0, narrow no-break space U+202F.
_SP = "[ \u00a0\u202f]"


def trim_sql(x: str) -> str:
    return f"regexp_replace({x}, '^{_SP}+|{_SP}+$', '', 'g')"


def to_int_sql(x: str) -> str:
    t = trim_sql(x)
    return (
        f"(CASE WHEN regexp_matches({t}, '^[+-]?[0-9]+([.][0-9]*)?$') "
        f"THEN TRY_CAST(regexp_extract({t}, '^([+-]?[0-9]+)', 1) AS INTEGER) END)"
    )


def attr_sql(key: str) -> str:
    k = key.replace("'", "''")
    return f"(list_filter(attributes, lambda p: p.key = '{k}')[-1]).value"


def strip_sql(x: str, unit: str) -> str:
    return f"regexp_replace(replace({x}, '{unit}', ''), '{_SP}', '', 'g')"


_PRICE_A_DIGITS = f"regexp_replace(regexp_replace(price, '{_SP}', '', 'g'), 'DH$', '')"
PRICE_A = f"(CASE WHEN price = 'Prix non spécifié' THEN NULL ELSE {to_int_sql(_PRICE_A_DIGITS)} END)"
PRICE_B = to_int_sql(strip_sql("price", "DH"))
BEDROOMS_A = to_int_sql("n_bedrooms")
BATHROOMS_A = f"(CASE WHEN n_bathrooms = '7+' THEN 7 ELSE {to_int_sql('n_bathrooms')} END)"
TOTAL_AREA_A = f"(CASE WHEN total_area = 'm²' THEN NULL ELSE {to_int_sql("replace(total_area, ' m²', '')")} END)"
LIVING_AREA_A = to_int_sql(attr_sql("Surface habitable"))
FLOOR_A = (
    f"(CASE WHEN {attr_sql('Étage')} = 'Rez de chaussée' THEN 0 WHEN {attr_sql('Étage')} = '+7' THEN 7 "
    f"ELSE {to_int_sql(attr_sql('Étage'))} END)"
)
FEE_A = f"CAST({to_int_sql(attr_sql('Frais de syndic / mois'))} AS DOUBLE)"
NEIGHBORHOOD_A = attr_sql("Secteur")
TYPE_A = (
    "(CASE WHEN list_contains(equipments, 'Duplex') THEN 'duplex/triplex' "
    "WHEN contains(lower(title), 'studio') THEN 'studio' ELSE 'apartment' END)"
)
AGE = "'^il y a ([0-9]+) (minutes?|heures?|jours?|mois|ans?)'"
DATE_TIME_A = (
    f"(CASE WHEN regexp_matches(time, {AGE}) THEN date_trunc('minute', fetched_at - to_seconds("
    f"CAST(regexp_extract(time, {AGE}, 1) AS BIGINT) * CASE "
    f"WHEN starts_with(regexp_extract(time, {AGE}, 2), 'minute') THEN 60 "
    f"WHEN starts_with(regexp_extract(time, {AGE}, 2), 'heure') THEN 3600 "
    f"WHEN starts_with(regexp_extract(time, {AGE}, 2), 'jour') THEN 86400 "
    f"WHEN starts_with(regexp_extract(time, {AGE}, 2), 'mois') THEN 31 * 86400 "
    f"ELSE 365 * 86400 END)) END)"
)

BEDROOMS_B = to_int_sql(attr_sql("Nb. de chambres"))
BATHROOMS_B = to_int_sql(attr_sql("Nb. de salles de bains"))
TOTAL_AREA_B = to_int_sql(strip_sql(attr_sql("Surface totale"), "m²"))
LIVING_AREA_B = to_int_sql(strip_sql(attr_sql("Surface habitable"), "m²"))
FLOOR_B = f"(CASE WHEN {attr_sql('Étage du bien')} = 'Rez-de-chaussée' THEN 0 ELSE {to_int_sql(attr_sql('Étage du bien'))} END)"
FEE_B = f"({to_int_sql(strip_sql(attr_sql('Frais de syndic (DH/an)'), 'DH'))} / 12.0)"
TYPE_B = (
    "replace(replace(replace(replace(type, 'Triplex', 'duplex/triplex'), 'Duplex', 'duplex/triplex'), "
    "'Appartement', 'apartment'), 'Studio', 'studio')"
)
YEAR_B = "TRY_CAST(split_part(batch_file, '-', 1) AS INTEGER)"
MONTH_B = "TRY_CAST(split_part(batch_file, '-', 2) AS INTEGER)"


def flags_sql(labels: dict[str, tuple[str, ...]], null_list_zero: bool) -> list[str]:
    out = []
    for name, wanted in labels.items():
        lits = ", ".join("'" + w.replace("'", "''") + "'" for w in wanted)
        hit = f"CASE WHEN equipments IS NULL THEN NULL WHEN list_has_any(equipments, [{lits}]) THEN 1 ELSE 0 END"
        if null_list_zero:
            hit = f"coalesce({hit}, 0)"
        out.append(f"CAST({hit} AS INTEGER) AS bool_{name}")
    return out


FLAGS_A = flags_sql(SOURCE_A_LABELS, True)
FLAGS_B = flags_sql(SOURCE_B_LABELS, False)

CLEAN_SOURCE_A_SQL = f"""
SELECT batch_file, url, {BEDROOMS_A} AS n_bedrooms, {BATHROOMS_A} AS n_bathrooms,
  {TOTAL_AREA_A} AS total_area, {LIVING_AREA_A} AS living_area, {FLOOR_A} AS floor,
  {PRICE_A} AS price, {FEE_A} AS monthly_syndicate_price, city, {NEIGHBORHOOD_A} AS neighborhood,
  {TYPE_A} AS type, CAST(year({DATE_TIME_A}) AS INTEGER) AS year, CAST(month({DATE_TIME_A}) AS INTEGER) AS month,
  'avito' AS source, {", ".join(FLAGS_A)}
FROM listings_a_raw
"""

CLEAN_SOURCE_B_SQL = f"""
SELECT batch_file, url, {BEDROOMS_B} AS n_bedrooms, {BATHROOMS_B} AS n_bathrooms,
  {TOTAL_AREA_B} AS total_area, {LIVING_AREA_B} AS living_area, {FLOOR_B} AS floor,
  {PRICE_B} AS price, {FEE_B} AS monthly_syndicate_price, city, neighborhood,
  {TYPE_B} AS type, {YEAR_B} AS year, {MONTH_B} AS month,
  'yakeey' AS source, {", ".join(FLAGS_B)}
FROM listings_b_raw
WHERE city IS NOT NULL AND neighborhood IS NOT NULL AND price IS NOT NULL
"""

UNION_SOURCES_SQL = f"""
SELECT batch_file, url, price, city, neighborhood, type, year, month, source FROM ({CLEAN_SOURCE_A_SQL})
UNION ALL
SELECT batch_file, url, price, city, neighborhood, type, year, month, source FROM ({CLEAN_SOURCE_B_SQL})
"""

PARSE_PRICES_SQL = f"""
SELECT 'avito' AS source, url, price AS price_text, {PRICE_A} AS price FROM listings_a_raw
UNION ALL
SELECT 'yakeey', url, price, {PRICE_B} FROM listings_b_raw
"""

PARSE_ROOMS_AREAS_FLOOR_SQL = f"""
SELECT 'avito' AS source, url, {BEDROOMS_A} AS n_bedrooms, {BATHROOMS_A} AS n_bathrooms,
  {TOTAL_AREA_A} AS total_area, {LIVING_AREA_A} AS living_area, {FLOOR_A} AS floor FROM listings_a_raw
UNION ALL
SELECT 'yakeey', url, {BEDROOMS_B}, {BATHROOMS_B}, {TOTAL_AREA_B}, {LIVING_AREA_B}, {FLOOR_B} FROM listings_b_raw
"""

MONTHLY_FEE_SQL = f"""
SELECT 'avito' AS source, url, {FEE_A} AS monthly_syndicate_price FROM listings_a_raw
UNION ALL
SELECT 'yakeey', url, {FEE_B} FROM listings_b_raw
"""

CLASSIFY_TYPE_SQL = f"""
SELECT 'avito' AS source, url, {TYPE_A} AS type FROM listings_a_raw
UNION ALL
SELECT 'yakeey', url, {TYPE_B} FROM listings_b_raw
"""

AMENITY_FLAGS_SQL = f"""
SELECT 'avito' AS source, url, {", ".join(FLAGS_A)} FROM listings_a_raw
UNION ALL
SELECT 'yakeey' AS source, url, {", ".join(FLAGS_B)} FROM listings_b_raw
"""

BATCH_YEAR_MONTH_SQL = f"SELECT DISTINCT batch_file, {YEAR_B} AS year, {MONTH_B} AS month FROM listings_b_raw"

RESOLVE_RELATIVE_TIME_SQL = f"""
SELECT url, batch_file, fetched_at, {DATE_TIME_A} AS date_time,
  CAST(year({DATE_TIME_A}) AS INTEGER) AS year, CAST(month({DATE_TIME_A}) AS INTEGER) AS month
FROM listings_a_raw
"""


def _empty(c: str, is_list: bool = False) -> str:
    return f"({c} IS NULL OR len({c}) = 0)" if is_list else f"({c} IS NULL OR {c} = '')"


def reason_sql(required: tuple[str, ...]) -> str:
    whens = " ".join(f"WHEN {_empty(c, c == 'attributes')} THEN '{c}'" for c in required)
    return f"CASE {whens} END"


REASON_A = reason_sql(("title", "city", "time", '"user"', "price", "n_bedrooms", "attributes")).replace("'\"user\"'", "'user'")
REASON_B = reason_sql(("type", "price", "neighborhood", "city", "title", "reference", "attributes"))
BATCH_TIME = "strptime(replace(batch_file, '+00-00.json', ''), '%Y-%m-%dT%H-%M-%S')"

REQUIRE_FIELDS_SQL = f"""
SELECT 'avito' AS source, batch_file, url, {REASON_A} AS reason FROM listings_a_raw
UNION ALL
SELECT 'yakeey', batch_file, url, {REASON_B} FROM listings_b_raw
"""

BATCH_HIGH_WATER_MARK_SQL = f"""
SELECT coalesce(max({BATCH_TIME}), TIMESTAMP '2024-01-01 00:00:00') AS high_water_mark FROM listings_a_raw
"""

SEEN_REFERENCES_SQL = "SELECT DISTINCT reference FROM listings_b_raw WHERE reference IS NOT NULL"

_MARKS = f"""
b AS (SELECT DISTINCT batch_file, {BATCH_TIME} AS t FROM listings_a_raw),
m AS (SELECT b1.batch_file, coalesce((SELECT max(b2.t) FROM b b2 WHERE b2.t < b1.t), TIMESTAMP '2024-01-01 00:00:00') AS mark FROM b b1)
"""

DELTA_BY_TIME_SQL = f"""
WITH {_MARKS}, r AS (SELECT *, {DATE_TIME_A} AS date_time FROM listings_a_raw)
SELECT r.batch_file, r.url, r.price, r.city, r.fetched_at, r.date_time
FROM r JOIN m USING (batch_file) WHERE r.date_time >= m.mark
"""

_FIRSTS = f"f AS (SELECT reference, min({BATCH_TIME}) AS first_t FROM listings_b_raw WHERE reference IS NOT NULL GROUP BY reference)"

DELTA_BY_REFERENCE_SQL = f"""
WITH {_FIRSTS}
SELECT r.batch_file, r.url, r.reference, r.price, r.city, r.fetched_at
FROM listings_b_raw r LEFT JOIN f USING (reference)
WHERE f.first_t IS NULL OR {BATCH_TIME.replace('batch_file', 'r.batch_file')} <= f.first_t
"""

INGEST_LISTINGS_SQL = f"""
WITH {_MARKS}, {_FIRSTS},
a AS (SELECT r.batch_file, r.url, {DATE_TIME_A} AS date_time, {REASON_A} AS missing, m.mark
      FROM listings_a_raw r JOIN m USING (batch_file)),
ra AS (SELECT batch_file, url, coalesce(missing, CASE WHEN date_time IS NULL THEN 'time' WHEN date_time < mark THEN 'old' END) AS reason, date_time FROM a),
rb AS (SELECT r.batch_file, r.url,
        coalesce({REASON_B}, CASE WHEN f.first_t IS NOT NULL AND {BATCH_TIME.replace('batch_file', 'r.batch_file')} > f.first_t THEN 'old' END) AS reason,
        CAST(NULL AS TIMESTAMP) AS date_time
      FROM listings_b_raw r LEFT JOIN f USING (reference))
SELECT batch_file, url, reason IS NULL AS accepted, reason, date_time FROM ra
UNION ALL
SELECT batch_file, url, reason IS NULL, reason, date_time FROM rb
"""

# Stored clean listings in canonical column order, batch file last.
CONFORM_COLUMNS_SQL = (
    "SELECT url, n_bedrooms, n_bathrooms, total_area, living_area, floor, price, monthly_syndicate_price, city, "
    "neighborhood, type, year, month, source, bool_elevator, bool_balcony, bool_heating, bool_air_conditioning, "
    "bool_concierge, bool_equipped_kitchen, bool_furniture, bool_parking, bool_security, bool_terrace, batch_file "
    "FROM clean_listings"
)

# What a CSV export of every stored clean batch reads back as.
EXPORT_CLEAN_CSV_SQL = (
    "SELECT url, price, monthly_syndicate_price, city, neighborhood, type, year, month, source FROM clean_listings"
)
