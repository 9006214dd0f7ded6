"""DuckDB statements of what the star-schema jobs return, for testing them.

``load_sql`` restates one load over any input of clean rows against the
stored tables: rejects, new members numbered after the stored maximum in
natural-key order, key resolution (smallest location id per place), stored
keys skipped, the earliest batch kept per key, ids in key order.
"""

from __future__ import annotations

from immolake import schemas
from immolake.operators import rules_sql as R

_MEASURES = list(schemas.MEASURE_COLUMNS)
_FLAGS = list(schemas.FACT_FLAG_COLUMNS)
_PAYLOAD_ORDER = ", ".join(f"{c} NULLS FIRST" for c in ["batch_file"] + _MEASURES + _FLAGS + ["location_id", "type_id"])


def members_sql(input_sql: str) -> str:
    return f"""
acc AS (SELECT * FROM ({input_sql}) WHERE url IS NOT NULL AND city IS NOT NULL AND type IS NOT NULL
        AND year IS NOT NULL AND source IS NOT NULL AND month BETWEEN 1 AND 12),
new_source AS (SELECT (SELECT coalesce(max(id), 0) FROM source_dim) + row_number() OVER (ORDER BY source) AS id, source
  FROM (SELECT DISTINCT source FROM acc) WHERE source NOT IN (SELECT source FROM source_dim)),
new_type AS (SELECT (SELECT coalesce(max(id), 0) FROM type_dim) + row_number() OVER (ORDER BY type) AS id, type
  FROM (SELECT DISTINCT type FROM acc) WHERE type NOT IN (SELECT type FROM type_dim)),
new_location AS (SELECT (SELECT coalesce(max(id), 0) FROM location_dim)
    + row_number() OVER (ORDER BY city NULLS FIRST, neighborhood NULLS FIRST) AS id, city, neighborhood
  FROM (SELECT DISTINCT city, neighborhood FROM acc) c
  WHERE NOT EXISTS (SELECT 1 FROM location_dim l WHERE l.city = c.city AND l.neighborhood IS NOT DISTINCT FROM c.neighborhood)),
new_date AS (SELECT DISTINCT CAST(year * 100 + month AS INTEGER) AS id, year, month FROM acc
  WHERE year * 100 + month NOT IN (SELECT id FROM date_dim)),
src AS (SELECT id, source FROM source_dim UNION ALL SELECT id, source FROM new_source),
typ AS (SELECT id, type FROM type_dim UNION ALL SELECT id, type FROM new_type),
loc AS (SELECT city, neighborhood, min(id) AS id FROM
  (SELECT id, city, neighborhood FROM location_dim UNION ALL SELECT id, city, neighborhood FROM new_location) GROUP BY ALL),
dat AS (SELECT id FROM date_dim UNION ALL SELECT id FROM new_date)"""


def keyed_sql(input_sql: str) -> str:
    return f"""WITH {members_sql(input_sql)},
keyed AS (SELECT acc.*, src.id AS source_id, typ.id AS type_id, loc.id AS location_id,
    CAST(acc.year * 100 + acc.month AS INTEGER) AS date_id
  FROM acc JOIN src USING (source) JOIN typ USING (type)
  JOIN loc ON loc.city = acc.city AND loc.neighborhood IS NOT DISTINCT FROM acc.neighborhood
  WHERE acc.year * 100 + acc.month IN (SELECT id FROM dat))"""


_FACT_SELECT = ", ".join(["url"] + _MEASURES + _FLAGS + ["location_id", "type_id", "date_id", "source_id"])


def load_sql(input_sql: str, more: str = "") -> str:
    """The facts one load appends for the clean rows of ``input_sql``, with ``more`` of their columns."""
    return f"""{keyed_sql(input_sql)},
fresh AS (SELECT * FROM keyed k WHERE NOT EXISTS (SELECT 1 FROM property_facts f
  WHERE f.source_id = k.source_id AND f.url = k.url AND f.date_id = k.date_id)),
firsts AS (SELECT *, row_number() OVER (PARTITION BY source_id, url, date_id ORDER BY {_PAYLOAD_ORDER}) AS rn FROM fresh)
SELECT (SELECT coalesce(max(id), 0) FROM property_facts) + row_number() OVER (ORDER BY source_id, url, date_id) AS id,
  {_FACT_SELECT}{more}
FROM firsts WHERE rn = 1
"""


_STORED_CLEAN = "SELECT * FROM clean_listings"

LOAD_STAR_SQL = load_sql(_STORED_CLEAN)
APPEND_FACTS_SQL = LOAD_STAR_SQL

_ALL_ORDER = ", ".join(
    f"{c} NULLS FIRST" for c in ["source_id", "url", "date_id", "batch_file"] + _MEASURES + _FLAGS + ["location_id", "type_id"]
)
RESOLVE_FACT_KEYS_SQL = f"""{keyed_sql(_STORED_CLEAN)}
SELECT (SELECT coalesce(max(id), 0) FROM property_facts) + row_number() OVER (ORDER BY {_ALL_ORDER}) AS id, {_FACT_SELECT}
FROM keyed
"""

NEW_TYPE_MEMBERS_SQL = """
SELECT (SELECT coalesce(max(id), 0) FROM type_dim) + row_number() OVER (ORDER BY type) AS id, type
FROM (SELECT DISTINCT type FROM clean_listings WHERE type IS NOT NULL) WHERE type NOT IN (SELECT type FROM type_dim)
"""
NEW_SOURCE_MEMBERS_SQL = """
SELECT (SELECT coalesce(max(id), 0) FROM source_dim) + row_number() OVER (ORDER BY source) AS id, source
FROM (SELECT DISTINCT source FROM clean_listings WHERE source IS NOT NULL) WHERE source NOT IN (SELECT source FROM source_dim)
"""
NEW_DATE_MEMBERS_SQL = """
SELECT DISTINCT CAST(year * 100 + month AS INTEGER) AS id, year, month FROM clean_listings
WHERE year IS NOT NULL AND month BETWEEN 1 AND 12 AND year * 100 + month NOT IN (SELECT id FROM date_dim)
"""
NEW_LOCATION_MEMBERS_SQL = """
SELECT (SELECT coalesce(max(id), 0) FROM location_dim)
    + row_number() OVER (ORDER BY city NULLS FIRST, neighborhood NULLS FIRST) AS id, city, neighborhood
FROM (SELECT DISTINCT city, neighborhood FROM clean_listings WHERE city IS NOT NULL) c
WHERE NOT EXISTS (SELECT 1 FROM location_dim l WHERE l.city = c.city AND l.neighborhood IS NOT DISTINCT FROM c.neighborhood)
"""

SURROGATE_IDS_SQL = """
SELECT (SELECT coalesce(max(id), 0) FROM property_facts) + row_number() OVER (
  ORDER BY url NULLS FIRST, batch_file NULLS FIRST, source NULLS FIRST, year NULLS FIRST, month NULLS FIRST, price NULLS FIRST) AS id,
  url, batch_file
FROM clean_listings
"""

APPEND_DIMENSIONS_SQL = f"""WITH {members_sql(_STORED_CLEAN)}
SELECT 'date' AS dimension, CAST(id AS BIGINT) AS id, printf('%04d-%02d', year, month) AS natural_key
FROM (SELECT * FROM date_dim UNION ALL SELECT * FROM new_date)
UNION ALL SELECT 'source', id, source FROM src
UNION ALL SELECT 'type', id, type FROM typ
UNION ALL SELECT 'location', id, city || '|' || coalesce(neighborhood, '')
FROM (SELECT id, city, neighborhood FROM location_dim UNION ALL SELECT * FROM new_location)
"""

SELECT_DAILY_BATCHES_SQL = """
SELECT DISTINCT source, batch_file, 'raw/' || source || '/' || batch_file AS raw_path,
  'clean/' || source || '/' || regexp_replace(batch_file, '\\.json$', '') AS clean_path
FROM (SELECT 'avito' AS source, batch_file FROM listings_a_raw UNION ALL SELECT 'yakeey', batch_file FROM listings_b_raw)
"""

_LATEST_DAY = """(SELECT max(substr(batch_file, 1, 10)) FROM
  (SELECT batch_file FROM listings_a_raw UNION ALL SELECT batch_file FROM listings_b_raw))"""
DAILY_REFRESH_SQL = load_sql(
    f"SELECT * FROM ({R.CLEAN_SOURCE_A_SQL}) WHERE starts_with(batch_file, {_LATEST_DAY}) "
    f"UNION ALL SELECT * FROM ({R.CLEAN_SOURCE_B_SQL}) WHERE starts_with(batch_file, {_LATEST_DAY})"
)

_ALL_RAW_CLEAN = f"SELECT * FROM ({R.CLEAN_SOURCE_A_SQL}) UNION ALL SELECT * FROM ({R.CLEAN_SOURCE_B_SQL})"
# The facts one load of every cleaned raw row appends, without their ids.
_NAMES = ", source, city, neighborhood, type"
LOAD_ALL_RAW_WITHOUT_ID_SQL = f"SELECT * EXCLUDE (id) FROM ({load_sql(_ALL_RAW_CLEAN, _NAMES)})"
