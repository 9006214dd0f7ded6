"""DuckDB statements of what the enrichment queries return, for testing them."""

from __future__ import annotations

from immolake.operators import rules_sql as R

OUTLIER_BOUNDS_SQL = f"""
WITH b AS (SELECT {R.BEDROOMS_B} AS n_bedrooms, {R.TOTAL_AREA_B} AS total_area, {R.PRICE_B} AS price FROM listings_b_raw),
q AS (SELECT quantile_cont(n_bedrooms, 0.01) AS bl, quantile_cont(n_bedrooms, 0.99) AS bh,
             quantile_cont(total_area, 0.01) AS al, quantile_cont(total_area, 0.99) AS ah,
             quantile_cont(price, 0.01) AS pl, quantile_cont(price, 0.99) AS ph FROM b),
a AS (SELECT url, batch_file, {R.BEDROOMS_A} AS n_bedrooms, {R.TOTAL_AREA_A} AS total_area, {R.PRICE_A} AS price FROM listings_a_raw)
SELECT url, batch_file, CASE
  WHEN n_bedrooms < bl OR n_bedrooms > bh THEN 'n_bedrooms'
  WHEN total_area < al OR total_area > ah THEN 'total_area'
  WHEN price < pl OR price > ph THEN 'price' END AS reason
FROM a, q
"""

FILL_MISSING_CITY_SQL = """
WITH m AS (SELECT city FROM listings_b_raw WHERE city IS NOT NULL GROUP BY city ORDER BY count(*) DESC, city LIMIT 1)
SELECT url, batch_file, coalesce(r.city, m.city) AS city, r.city IS NULL AS filled FROM listings_b_raw r, m
"""

_FORM = "trim(regexp_replace(lower(strip_accents(spelling)), '[\\s  ]+', ' ', 'g'))"
RECONCILE_PLACE_NAMES_SQL = f"""
WITH c AS (
  SELECT city AS spelling, count(*) AS rows, 'a' AS t FROM listings_a_raw WHERE city IS NOT NULL AND city <> '' GROUP BY city
  UNION ALL SELECT city, count(*), 'b' FROM listings_b_raw WHERE city IS NOT NULL AND city <> '' GROUP BY city
  UNION ALL SELECT city, count(*), 'd' FROM location_dim WHERE city IS NOT NULL AND city <> '' GROUP BY city
), s AS (
  SELECT spelling, sum(rows) AS rows, bool_or(t = 'a') AS in_a, bool_or(t = 'b') AS in_b, bool_or(t = 'd') AS in_dim,
         {_FORM} AS form
  FROM c GROUP BY spelling
), k AS (
  SELECT form, arg_min(spelling, (-rows, spelling)) AS canonical FROM s GROUP BY form
)
SELECT s.spelling, s.form, k.canonical, s.in_a, s.in_b, s.in_dim FROM s JOIN k USING (form)
"""

_KEY = "city, neighborhood, n_bedrooms, total_area, price"
RELISTED_ACROSS_SOURCES_SQL = f"""
WITH k AS (SELECT * FROM clean_listings WHERE city IS NOT NULL AND neighborhood IS NOT NULL AND n_bedrooms IS NOT NULL
           AND total_area IS NOT NULL AND price IS NOT NULL),
a AS (SELECT DISTINCT url, {_KEY} FROM k WHERE source = 'avito'),
b AS (SELECT {_KEY}, min(url) AS b_url, count(DISTINCT url) AS b_matches FROM k WHERE source = 'yakeey' GROUP BY ALL)
SELECT a.url AS a_url, b.b_url, b.b_matches, a.city, a.neighborhood, a.n_bedrooms, a.total_area, a.price
FROM a JOIN b USING ({_KEY})
"""

SELLER_PRICE_GAP_SQL = f"""
WITH v AS (
  SELECT city, "user", CASE WHEN {R.TOTAL_AREA_A} > 0 THEN CAST({R.PRICE_A} AS DOUBLE) / {R.TOTAL_AREA_A} END AS v
  FROM listings_a_raw WHERE "user" IS NOT NULL AND "user" <> '' AND city IS NOT NULL AND city <> ''
), s AS (
  SELECT city, "user", count(*) AS observations, quantile_cont(v, 0.5) AS seller_median_price_per_m2
  FROM v WHERE v IS NOT NULL GROUP BY ALL
), c AS (
  SELECT city, quantile_cont(v, 0.5) AS city_median_price_per_m2 FROM v WHERE v IS NOT NULL GROUP BY ALL
)
SELECT s.city, s."user", s.observations, s.seller_median_price_per_m2, c.city_median_price_per_m2,
  CASE WHEN c.city_median_price_per_m2 <> 0 THEN 100.0 * (s.seller_median_price_per_m2 - c.city_median_price_per_m2)
       / c.city_median_price_per_m2 END AS gap_pct
FROM s JOIN c USING (city)
"""
