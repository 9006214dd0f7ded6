"""Incremental star-schema loading.

New dimension members are found with anti joins against the stored members
and numbered after the largest stored id.  Facts swap their natural keys for
dimension ids through broadcast (size-checked) joins, skip observations that
are already stored, and are numbered in parallel (see ``keys.number_rows``).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from immolake import schemas
from immolake.operators.keys import broadcast_if_small, max_id, number_rows, number_small
from immolake.sources import files
from immolake.sources import warehouse as W
from immolake.session import checkpoint_root, scratch_path

FACT_KEY = ("source_id", "url", "date_id")


def _eq_null_safe(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


def new_type_members(clean: DataFrame, type_dim: DataFrame) -> DataFrame:
    """Distinct non-NULL types absent from the dimension, with ids after the stored ones."""
    incoming = clean.where(F.col("type").isNotNull()).select("type").distinct()
    new = incoming.join(type_dim.select("type"), "type", "left_anti")
    return number_small(new, ["type"], max_id(type_dim)).select("id", "type")


def new_source_members(clean: DataFrame, source_dim: DataFrame) -> DataFrame:
    incoming = clean.where(F.col("source").isNotNull()).select("source").distinct()
    new = incoming.join(source_dim.select("source"), "source", "left_anti")
    return number_small(new, ["source"], max_id(source_dim)).select("id", "source")


def new_date_members(clean: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Distinct valid (year, month) pairs whose ``YYYYMM`` id is not stored."""
    incoming = (
        clean.where(F.col("year").isNotNull() & F.col("month").between(1, 12))
        .select("year", "month")
        .distinct()
        .withColumn("id", (F.col("year") * 100 + F.col("month")).cast("int"))
    )
    return incoming.join(date_dim.select("id"), "id", "left_anti").select("id", "year", "month")


def new_location_members(clean: DataFrame, location_dim: DataFrame) -> DataFrame:
    """Distinct (city, neighborhood) pairs absent from the dimension, matched null-safely."""
    incoming = clean.where(F.col("city").isNotNull()).select("city", "neighborhood").distinct()
    stored = location_dim.select("city", "neighborhood").distinct()
    new = incoming.join(stored, _eq_null_safe(incoming, stored, ["city", "neighborhood"]), "left_anti")
    return number_small(new, ["city", "neighborhood"], max_id(location_dim)).select(
        "id", "city", "neighborhood"
    )


NATURAL_KEYS = ("source", "type", "city", "neighborhood", "year", "month")


def new_members(clean: DataFrame, dims: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """New members of all four dimensions, keyed by table name.

    The incoming rows are read once: their distinct natural-key combinations
    (a small set, bounded by sources x types x places x months) are
    materialized, and the four dimensions are derived from that set.
    """
    checkpoint_root(clean.sparkSession)
    keys = clean.select(*NATURAL_KEYS).distinct().checkpoint(eager=True)
    return {
        "date_dim": new_date_members(keys, dims["date_dim"]),
        "source_dim": new_source_members(keys, dims["source_dim"]),
        "type_dim": new_type_members(keys, dims["type_dim"]),
        "location_dim": new_location_members(keys, dims["location_dim"]),
    }


def with_fact_keys(clean: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Clean rows with their four dimension ids; rows with any key unresolved drop out.

    When one (city, neighborhood) has several ids the smallest is used.  Each
    dimension is broadcast only after its row count is checked, so a hot key
    (one city holding a large share of rows) never concentrates in one task.
    """
    source = broadcast_if_small(dims["source_dim"].select(F.col("id").alias("source_id"), "source"))
    typ = broadcast_if_small(dims["type_dim"].select(F.col("id").alias("type_id"), "type"))
    dates = broadcast_if_small(dims["date_dim"].select(F.col("id").alias("date_id")))
    loc = broadcast_if_small(
        dims["location_dim"].groupBy("city", "neighborhood").agg(F.min("id").alias("location_id"))
    )
    rows = clean.withColumn("date_id", (F.col("year") * 100 + F.col("month")).cast("int"))
    rows = rows.join(source, "source").join(typ, "type").join(dates, "date_id")
    rows = rows.join(loc, (rows["city"] == loc["city"]) & rows["neighborhood"].eqNullSafe(loc["neighborhood"]))
    return rows.drop(loc["city"]).drop(loc["neighborhood"])


def fact_rows(keyed: DataFrame) -> DataFrame:
    """Columns of the fact table without ``id``."""
    return keyed.select(*[c for c in schemas.FACT_COLUMNS if c != "id"])


def resolve_fact_keys(clean: DataFrame, dims: dict[str, DataFrame], stored_facts: DataFrame) -> DataFrame:
    """Facts for every resolvable clean row (repeats kept), numbered after the stored facts.

    ``dims`` must already hold the new members.  Ids follow (source_id, url,
    date_id, batch_file) and then the measures.
    """
    keyed = with_fact_keys(clean, dims)
    order = (
        list(FACT_KEY)
        + ["batch_file"]
        + list(schemas.MEASURE_COLUMNS)
        + list(schemas.FACT_FLAG_COLUMNS)
        + ["location_id", "type_id"]
    )
    numbered = number_rows(keyed, order, max_id(stored_facts))
    return numbered.select(*schemas.FACT_COLUMNS)


def load_rejects(clean: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split clean rows into loadable and rejected; the reason names the first failed rule."""
    reason = F.coalesce(
        *[F.when(F.col(c).isNull(), F.lit(c)) for c in ("url", "city", "type", "year", "source")],
        F.when(~F.coalesce(F.col("month").between(1, 12), F.lit(False)), F.lit("month")),
        *[F.when(~F.col(c).between(0, 1), F.lit(c)) for c in schemas.FACT_FLAG_COLUMNS],
    )
    tagged = clean.withColumn("reason", reason)
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def first_observations(keyed: DataFrame) -> DataFrame:
    """One row per natural key (source_id, url, date_id): that of the earliest batch file.

    The choice is an aggregation (min of a struct led by ``batch_file``), which
    combines map-side, so a key holding a large share of rows does not skew a task.
    """
    payload = ["batch_file"] + list(schemas.MEASURE_COLUMNS) + list(schemas.FACT_FLAG_COLUMNS) + [
        "location_id",
        "type_id",
    ]
    first = keyed.groupBy(*FACT_KEY).agg(F.min(F.struct(*payload)).alias("_first"))
    return first.select(*FACT_KEY, *[F.col(f"_first.{c}").alias(c) for c in payload])


def new_facts(accepted: DataFrame, dims: dict[str, DataFrame], stored_facts: DataFrame) -> DataFrame:
    """Fact rows whose natural key (source_id, url, date_id) is not yet stored.

    Among new rows sharing a key the earliest batch file wins (see ``first_observations``).
    """
    keyed = with_fact_keys(accepted, dims)
    stored_keys = stored_facts.select(*FACT_KEY)
    months = loaded_months(keyed)
    if months is not None:
        # Facts are partitioned by month: only the loaded months are read.
        stored_keys = stored_keys.where(F.col("date_id").isin(months))
    # Blind appends may repeat one key many times; the distinct (combined
    # map-side) keeps such a key from landing whole on one task of the join.
    fresh = keyed.join(stored_keys.distinct(), list(FACT_KEY), "left_anti")
    return first_observations(fresh)


def append_dimensions(spark: SparkSession, accepted: DataFrame, warehouse: str) -> dict[str, DataFrame]:
    """Append the new members of all four dimensions; returns the dimensions re-read.

    Stored rows are never rewritten, so stored ids never change.
    """
    dims = {t: W.read(spark, warehouse, t) for t in W.DIMENSIONS}
    members = new_members(accepted, dims)

    def append_one(table: str) -> None:
        W.append(members[table].select(*schemas.TABLES[table].fieldNames()), warehouse, table)

    # The four appends are independent small jobs; submitting them together
    # lets them share the executors instead of running one after another.
    with ThreadPoolExecutor(max_workers=len(members)) as pool:
        list(pool.map(append_one, members))
    return {t: W.read(spark, warehouse, t) for t in W.DIMENSIONS}


def append_facts(spark: SparkSession, accepted: DataFrame, dims: dict[str, DataFrame], warehouse: str) -> DataFrame:
    """Append facts whose natural key is not stored yet; returns the appended rows.

    ids continue from the stored maximum in (source_id, url, date_id) order.
    """
    stored = W.read(spark, warehouse, W.FACTS)
    base = max_id(stored)
    facts = new_facts(accepted, dims, stored)
    numbered = number_rows(facts, list(FACT_KEY), base).select(*schemas.FACT_COLUMNS)
    W.append(numbered, warehouse, W.FACTS)
    return W.read(spark, warehouse, W.FACTS).where(F.col("id") > base)


# Largest number of distinct months pruned by an explicit list.
MAX_PRUNED_MONTHS = 5000


def loaded_months(keyed: DataFrame) -> list[int] | None:
    """The distinct months of rows being loaded, or None when there are too many to list.

    Months are bounded by the calendar (a few hundred at most), so the list
    is a small driver-side value used for partition pruning.
    """
    months = keyed.select("date_id").distinct().limit(MAX_PRUNED_MONTHS + 1).collect()
    if len(months) > MAX_PRUNED_MONTHS:
        return None
    return sorted(r["date_id"] for r in months)


def keep_rejects(rejected: DataFrame, path: str) -> None:
    """Add rejected rows that are not stored yet, so parts of a batch add up and a rerun repeats nothing."""
    try:
        stored = rejected.sparkSession.read.schema(rejected.schema).parquet(path)
        rejected = rejected.exceptAll(stored.select(*rejected.columns))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    files.clustered(rejected, "batch_file").write.mode("append").partitionBy("batch_file").parquet(path)


def load_star(spark: SparkSession, clean: DataFrame, warehouse: str) -> DataFrame:
    """Append clean listings to the warehouse; returns the appended facts.

    Steps: reject rows breaking the constraints (written with a reason),
    append new dimension members, re-read the dimensions, resolve fact keys,
    skip stored observations and append the rest last.  Each append is guarded
    by an anti join, so a rerun, or a rerun after a crash, adds nothing twice.
    """
    # Every step below reads the clean rows, and most only a few columns of them, so they are computed once.
    staged = scratch_path(spark, "clean-rows")
    clean.write.parquet(staged)
    accepted, rejected = load_rejects(spark.read.schema(clean.schema).parquet(staged))
    keep_rejects(rejected, W.path(warehouse, W.REJECTED))
    dims = append_dimensions(spark, accepted, warehouse)
    return append_facts(spark, accepted, dims, warehouse)


def with_member_names(facts: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Facts with the ``source``, ``city``, ``neighborhood`` and ``type`` that their keys stand for; NULL without a member."""
    names = {"source": ("source",), "location": ("city", "neighborhood"), "type": ("type",)}
    columns = facts.columns
    for name, of_member in names.items():
        members = dims[f"{name}_dim"].select(F.col("id").alias(f"{name}_id"), *of_member)
        facts = facts.join(broadcast_if_small(members), f"{name}_id", "left")
    return facts.select(*columns, *[c for of_member in names.values() for c in of_member])


def dimension_members(dims: dict[str, DataFrame]) -> DataFrame:
    """Every member of the four dimensions as (dimension, id, natural key text)."""
    date = dims["date_dim"].select(
        F.lit("date").alias("dimension"),
        F.col("id").cast("long").alias("id"),
        F.format_string("%04d-%02d", "year", "month").alias("natural_key"),
    )
    source = dims["source_dim"].select(F.lit("source").alias("dimension"), "id", F.col("source").alias("natural_key"))
    typ = dims["type_dim"].select(F.lit("type").alias("dimension"), "id", F.col("type").alias("natural_key"))
    loc = dims["location_dim"].select(
        F.lit("location").alias("dimension"),
        "id",
        F.concat_ws("|", F.col("city"), F.coalesce(F.col("neighborhood"), F.lit(""))).alias("natural_key"),
    )
    return date.unionByName(source).unionByName(typ).unionByName(loc)
