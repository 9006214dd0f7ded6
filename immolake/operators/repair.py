"""Repair of a star schema that was filled by unchecked appends."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from immolake import schemas
from immolake.operators.keys import broadcast_if_small
from immolake.operators.quality import FOREIGN_KEYS
from immolake.sources import warehouse as W

OBSERVATION = ("source_id", "url", "date_id")
SET_ASIDE = "set_aside_facts"


def merged_members(dim: DataFrame) -> DataFrame:
    """Members with ``kept``, the smallest id among those equal in all other columns; members without an id are left out."""
    same = Window.partitionBy(*[c for c in dim.columns if c != "id"])
    return dim.where("id is not null").withColumn("kept", F.min("id").over(same))


def repair_facts(facts: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Every fact with its keys after merging members, and the ``reason`` to set it aside (NULL if it stays).

    Reasons, the first that applies: ``key`` (a key without member, which
    then stays as stored), ``month`` (outside 1..12), ``flag`` (outside 0..1) and
    ``repeat`` (a sound fact of the same source, url and month has a smaller id).
    """
    rows, found, month = facts, F.lit(True), F.col("_month")
    for key, table in FOREIGN_KEYS.items():
        members = merged_members(dims[table])
        extra = [F.min("month").alias("_month")] if table == "date_dim" else []
        kept = members.groupBy(F.col("id").alias(key)).agg(F.min("kept").alias(f"_{key}"), *extra)
        rows = rows.join(broadcast_if_small(kept), key, "left")
        found = found & F.col(f"_{key}").isNotNull()
    flags = reduce(lambda a, b: a | b, [~F.coalesce(F.col(c).between(0, 1), F.lit(True)) for c in schemas.FACT_FLAG_COLUMNS])
    reason = F.when(~found, "key").when(~F.coalesce(month.between(1, 12), F.lit(False)), "month").when(flags, "flag")
    keys = {key: F.coalesce(f"_{key}", key) for key in FOREIGN_KEYS}
    rows = rows.withColumn("reason", reason).withColumns(keys).select(*schemas.FACT_COLUMNS, "reason")

    # The first fact of each observation is looked up by its own id, so a key with very many facts is no hot key here.
    sound = rows.where("reason is null").groupBy(*[F.col(c).alias(f"_{c}") for c in OBSERVATION])
    first = sound.agg(F.min("id").alias("_id"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ("id", *OBSERVATION)]
    marked = rows.join(first, reduce(lambda a, b: a & b, same), "left")
    repeat = F.when(F.col("reason").isNull() & F.col("_source_id").isNull(), "repeat")
    return marked.withColumn("reason", F.coalesce("reason", repeat)).select(*rows.columns)


def write_repaired(facts: DataFrame, dims: dict[str, DataFrame], target: str) -> DataFrame:
    """Write the repaired star schema as a new warehouse at ``target``; returns all facts with their reason.

    The tables it is made from are only read, so a repair that is cut off
    leaves them as they were; it is run again into another folder.  Merged
    members, and dates that no sound fact can have, are left out of the
    dimensions.  Facts set aside are written with their reason.
    """
    spark = facts.sparkSession
    for table, dim in dims.items():
        members = merged_members(dim).where("id = kept").drop("kept").distinct()
        if table == "date_dim":
            members = members.where("month between 1 and 12")
        members.write.parquet(W.path(target, table))
    repaired = repair_facts(facts, dims)
    aside = W.path(target, SET_ASIDE)
    repaired.where("reason is not null").write.parquet(aside)
    sound = repaired.where("reason is null").drop("reason")
    sound.hint("rebalance", "date_id").write.partitionBy("date_id").parquet(W.path(target, W.FACTS))
    kept = W.read(spark, target, W.FACTS).withColumn("reason", F.lit(None).cast("string"))
    return kept.unionByName(spark.read.schema(repaired.schema).parquet(aside))


def _merge_sql(key: str, table: str, columns: str) -> str:
    return f"{key}_m AS (SELECT id, min(id) OVER (PARTITION BY {columns}) AS kept FROM {table})"


_FLAGS_OUT = " OR ".join(f"{c} NOT BETWEEN 0 AND 1" for c in schemas.FACT_FLAG_COLUMNS)
REPAIR_WAREHOUSE_SQL = f"""
WITH {_merge_sql("location", "location_dim", "city, neighborhood")}, {_merge_sql("type", "type_dim", "type")},
{_merge_sql("date", "date_dim", "year, month")}, {_merge_sql("source", "source_dim", "source")},
keyed AS (
  SELECT f.id, url, coalesce(l.kept, location_id) AS location_id, coalesce(t.kept, type_id) AS type_id,
    coalesce(d.kept, date_id) AS date_id, coalesce(s.kept, source_id) AS source_id,
    CASE WHEN l.id IS NULL OR t.id IS NULL OR d.id IS NULL OR s.id IS NULL THEN 'key'
         WHEN (SELECT month FROM date_dim WHERE id = date_id) NOT BETWEEN 1 AND 12 THEN 'month'
         WHEN {_FLAGS_OUT} THEN 'flag' END AS reason
  FROM property_facts f LEFT JOIN location_m l ON l.id = location_id LEFT JOIN type_m t ON t.id = type_id
  LEFT JOIN date_m d ON d.id = date_id LEFT JOIN source_m s ON s.id = source_id
)
SELECT * EXCLUDE (reason), CASE WHEN reason IS NOT NULL THEN reason
  WHEN id > min(id) FILTER (reason IS NULL) OVER (PARTITION BY source_id, url, date_id) THEN 'repeat' END AS reason
FROM keyed
"""
