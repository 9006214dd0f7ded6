"""Corrections carried into a loaded warehouse, whose facts ordinary loads never change."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immolake import schemas
from immolake.operators import star
from immolake.operators.keys import broadcast_if_small, max_id, number_rows
from immolake.session import checkpoint_root
from immolake.sources import warehouse as W

CORRECTIONS = "corrections"
_VALUES = [c for c in schemas.FACT_COLUMNS if c not in ("id", *star.FACT_KEY)]


def _note(spark: SparkSession, path: str, value: str) -> None:
    spark.createDataFrame([(value,)], "value string").coalesce(1).write.mode("append").text(path)


def _noted(spark: SparkSession, path: str) -> str | None:
    try:
        row = spark.read.text(path).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return row and row["value"]


def changed_months(clean: DataFrame, dims: dict[str, DataFrame], stored: DataFrame) -> DataFrame:
    """All facts that the months with a difference should hold; an emptied month is one row with a NULL ``id``.

    ``clean`` holds all accepted rows, and ``dims`` their members.  Facts keep
    the id stored for their source, url and month (the smallest of several);
    others are numbered after the largest stored one, by source, url and month.
    """
    checkpoint_root(clean.sparkSession)
    key = list(star.FACT_KEY)
    wanted = star.first_observations(star.with_fact_keys(clean, dims)).select(*key, F.struct(*_VALUES).alias("_new"))
    held = stored.groupBy(*key).agg(F.min(F.struct("id", F.struct(*_VALUES).alias("values"))).alias("_old"), F.count(F.lit(1)).alias("_n"))
    both = wanted.join(held, key, "full_outer").checkpoint(eager=True)

    differs = ~F.col("_new").eqNullSafe(F.col("_old.values")) | (F.col("_n") > 1)
    months = broadcast_if_small(both.where(differs).select("date_id").distinct())
    rows = both.join(months, "date_id", "left_semi")
    left = rows.where("_new is not null")
    kept = left.where("_old is not null").withColumn("id", F.col("_old.id"))
    names = broadcast_if_small(dims["source_dim"].select(F.col("id").alias("source_id"), "source"))
    new = number_rows(left.where("_old is null").join(names, "source_id"), ["source", "url", "date_id"], max_id(stored))
    facts = kept.select("id", *key, "_new.*").unionByName(new.select("id", *key, "_new.*"))
    emptied = months.join(left.select("date_id").distinct(), "date_id", "left_anti")
    return facts.unionByName(emptied, allowMissingColumns=True).select(*schemas.FACT_COLUMNS)


def correct_facts(spark: SparkSession, clean: DataFrame, warehouse: str, name: str) -> DataFrame:
    """Bring the stored facts in line with ``clean``, all clean rows after a correction; returns the fact table.

    Facts that no row supports any more go.  Only months with a changed fact
    are written.  What they will hold is first written aside under the
    correction's ``name``, so a run that was cut off, and is repeated before the
    next load, ends with the same tables.  A finished correction isn't applied twice.
    Facts linked from another folder can't be corrected.
    """
    if W.base_fact_paths(spark, warehouse):
        raise ValueError(f"{warehouse} links facts of another folder, which are only read")
    aside = f"{W.path(warehouse, CORRECTIONS)}/{name}"
    if not _noted(spark, f"{aside}/done"):
        months = _noted(spark, f"{aside}/ready")
        if not months:
            accepted, _ = star.load_rejects(clean)
            dims = star.append_dimensions(spark, accepted, warehouse)
            months = f"{aside}/months-{uuid.uuid4().hex[:12]}"
            changed_months(accepted, dims, W.read(spark, warehouse, W.FACTS)).write.parquet(months)
            _note(spark, f"{aside}/ready", months)
        W.replace_months(spark.read.schema(schemas.FACTS).parquet(months), warehouse)
        _note(spark, f"{aside}/done", months)
    return W.read(spark, warehouse, W.FACTS)
