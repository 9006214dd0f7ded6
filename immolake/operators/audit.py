"""Account of every raw row on its way into the warehouse."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from immolake.operators import conform
from immolake.operators import rules_sql as R
from immolake.operators.star import load_rejects

OUTCOMES = ("dropped", "rejected", "stored", "repeat", "appended")


def load_audit(raw_a: DataFrame, raw_b: DataFrame, source_dim: DataFrame, facts: DataFrame) -> DataFrame:
    """Per source and batch, the raw rows and what a load of all of them would do with each, without loading.

    A row is ``dropped`` in cleaning, ``rejected`` by the load, ``stored``
    already, a ``repeat`` of a row that is appended instead, or ``appended``.
    Rows are counted per listing, month and batch first, so only these counts are
    compared with the stored facts and with each other.
    """
    batch = ["source", "batch_file"]
    clean_b = conform.clean_source_b(raw_b)
    accepted, rejected = load_rejects(conform.union_sources(conform.clean_source_a(raw_a), clean_b))
    dropped = raw_b.where("city is null or neighborhood is null or price is null").select(F.lit("yakeey").alias("source"), "batch_file")

    listing = ["source", "url", "date_id"]
    rows = accepted.groupBy("source", "url", (F.col("year") * 100 + F.col("month")).alias("date_id"), "batch_file").agg(
        F.count(F.lit(1)).alias("n")
    )
    known = facts.join(source_dim.select(F.col("id").alias("source_id"), "source"), "source_id").select(*listing).distinct()
    rows = rows.join(known.withColumn("_stored", F.lit(True)), listing, "left")
    # A window holds one row per batch of one listing and month.
    first = F.row_number().over(Window.partitionBy(*listing).orderBy("batch_file")) == 1
    is_stored = F.col("_stored").isNotNull()
    appended = (first & ~is_stored).cast("bigint")
    rows = rows.withColumn("appended", appended).select(
        *batch,
        F.when(is_stored, F.col("n")).alias("stored"),
        F.when(~is_stored, F.col("n") - F.col("appended")).alias("repeat"),
        "appended",
    )
    parts = [dropped.withColumn("dropped", F.lit(1)), rejected.select(*batch).withColumn("rejected", F.lit(1)), rows]
    counted = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).groupBy(*batch).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in OUTCOMES]
    )
    return counted.select(*batch, reduce(lambda a, b: a + b, map(F.col, OUTCOMES)).alias("raw_rows"), *OUTCOMES)


_COLUMNS = "batch_file, url, city, type, year, month, source"
LOAD_AUDIT_SQL = f"""
WITH clean AS (
  SELECT {_COLUMNS} FROM ({R.CLEAN_SOURCE_A_SQL}) UNION ALL SELECT {_COLUMNS} FROM ({R.CLEAN_SOURCE_B_SQL})
), judged AS (
  SELECT *, year * 100 + month AS date_id,
    CASE WHEN url IS NULL OR city IS NULL OR type IS NULL OR year IS NULL OR coalesce(month NOT BETWEEN 1 AND 12, true) THEN 'rejected'
         WHEN EXISTS (SELECT 1 FROM property_facts f JOIN source_dim s ON f.source_id = s.id
                      WHERE s.source = c.source AND f.url = c.url AND f.date_id = c.year * 100 + c.month) THEN 'stored' END AS outcome
  FROM clean c
), ranked AS (
  SELECT source, batch_file, coalesce(outcome, CASE WHEN row_number() OVER
    (PARTITION BY source, url, date_id, outcome ORDER BY batch_file) = 1 THEN 'appended' ELSE 'repeat' END) AS outcome FROM judged
  UNION ALL
  SELECT 'yakeey', batch_file, 'dropped' FROM listings_b_raw WHERE city IS NULL OR neighborhood IS NULL OR price IS NULL
)
SELECT source, batch_file, count(*) AS raw_rows, {", ".join(f"count(*) FILTER (outcome = '{o}') AS {o}" for o in OUTCOMES)}
FROM ranked GROUP BY source, batch_file
"""
