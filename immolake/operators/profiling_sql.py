"""DuckDB statements of what the default profiles return, for testing them."""

from __future__ import annotations

from immolake import schemas
from immolake.operators import rules_sql as R
from immolake.operators.profiling import DEFAULT_VALUE_COLUMNS, label_flags
from immolake.profiles import SOURCE_A, SOURCE_B


def _q(c: str) -> str:
    return f'"{c}"'


_VC = DEFAULT_VALUE_COLUMNS["listings_a_raw"]
VALUE_COUNTS_SQL = f"""
WITH p AS (
  UNPIVOT (SELECT {", ".join(_q(c) for c in _VC)} FROM listings_a_raw)
  ON {", ".join(_q(c) for c in _VC)} INTO NAME column_name VALUE value
)
SELECT column_name, value, count(*) AS count,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) AS INTEGER) AS rank
FROM p GROUP BY column_name, value
"""

_NUMERIC = [
    ("avito", "price", R.PRICE_A, "listings_a_raw"),
    ("avito", "n_bedrooms", R.BEDROOMS_A, "listings_a_raw"),
    ("avito", "total_area", R.TOTAL_AREA_A, "listings_a_raw"),
    ("avito", "living_area", R.LIVING_AREA_A, "listings_a_raw"),
    ("yakeey", "price", R.PRICE_B, "listings_b_raw"),
    ("yakeey", "total_area", R.TOTAL_AREA_B, "listings_b_raw"),
]
NUMERIC_SUMMARY_SQL = (
    "WITH v AS ("
    + "\nUNION ALL\n".join(f"SELECT '{s}' AS source, '{f}' AS field, CAST({e} AS DOUBLE) AS v FROM {t}" for s, f, e, t in _NUMERIC)
    + """)
SELECT source, field, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min,
       quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3, max(v) AS max
FROM v GROUP BY source, field
"""
)

NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {_q(c)} IS NULL) AS null_count, count(*) AS row_count FROM listings_a_raw"
    for c in schemas.RAW_A.fieldNames()
)

ATTRIBUTE_KEYS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{src}' AS source, key, count(DISTINCT rid) AS rows_with_key, count(*) AS occurrences
FROM (SELECT rid, unnest(attributes, recursive := true) FROM (SELECT row_number() OVER () AS rid, attributes FROM {t} WHERE attributes IS NOT NULL))
WHERE key IS NOT NULL GROUP BY key"""
    for src, t in (("avito", "listings_a_raw"), ("yakeey", "listings_b_raw"))
)

_MAPPING = ", ".join(f"('{s}', '{lbl}', '{flag}')" for p in (SOURCE_A, SOURCE_B) for s, lbl, flag in label_flags(p))
EQUIPMENT_VOCABULARY_SQL = (
    f"WITH m(source, label, mapped_flag) AS (VALUES {_MAPPING}), v AS ("
    + "\nUNION ALL\n".join(
        f"""SELECT '{src}' AS source, label, count(DISTINCT rid) AS listings
FROM (SELECT rid, unnest(equipments) AS label FROM (SELECT row_number() OVER () AS rid, equipments FROM {t} WHERE equipments IS NOT NULL))
WHERE label IS NOT NULL GROUP BY label"""
        for src, t in (("avito", "listings_a_raw"), ("yakeey", "listings_b_raw"))
    )
    + ")\nSELECT v.source, v.label, v.listings, m.mapped_flag FROM v LEFT JOIN m USING (source, label)"
)

_ORDER = ["url", "batch_file"] + [c for c in schemas.CLEAN_BATCH.fieldNames() if c not in ("url", "batch_file")]
PREVIEW_SQL = f"""
SELECT batch_file, url, price, city, type, year, month, source FROM clean_listings
ORDER BY {", ".join(f"{c} NULLS FIRST" for c in _ORDER)} LIMIT 5
"""

FILTER_BY_VALUE_SQL = """
SELECT batch_file, url, price, city, neighborhood, type, source FROM clean_listings WHERE city = 'Medinat Nour'
"""
