"""Profiling of raw and clean listings: frequencies, summaries, vocabularies.

Each profile is one scan and one aggregation; wide inputs are unpivoted to
(column, value) pairs so every column is profiled in the same pass.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immolake.functions import listings as L
from immolake.functions.text import attribute
from immolake.operators.keys import rank_within
from immolake.operators.quantiles import exact_percentiles, join_null_safe
from immolake.profiles import SOURCE_A, SOURCE_B, SourceProfile

# Columns profiled by default for each raw table.
DEFAULT_VALUE_COLUMNS = {
    "listings_a_raw": ("n_bedrooms", "n_bathrooms", "city", "user"),
    "listings_b_raw": ("type", "city", "neighborhood"),
}

def value_counts(df: DataFrame, columns: list[str] | tuple[str, ...]) -> DataFrame:
    """Count per non-NULL value of each column; rank 1 is the most frequent (ties by value)."""
    pairs = df.select(*[F.col(c).cast("string").alias(c) for c in columns]).unpivot([], list(columns), "column_name", "value")
    counts = pairs.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    ranked = rank_within(counts, "column_name", [F.col("count").desc(), F.col("value").asc()])
    return ranked.select("column_name", "value", "count", "rank")


def numeric_fields(raw_a: DataFrame, raw_b: DataFrame) -> DataFrame:
    """Unit-stripped numeric fields as (source, field, value) rows."""
    a = raw_a.select(
        L.price_a("price").alias("price"),
        L.bedrooms_a().alias("n_bedrooms"),
        L.total_area_a().alias("total_area"),
        L.living_area_a().alias("living_area"),
    )
    b = raw_b.select(L.price_b("price").alias("price"), L.total_area_b().alias("total_area"))

    def long(df: DataFrame, source: str) -> DataFrame:
        cols = df.columns
        return df.select(*[F.col(c).cast("double") for c in cols]).unpivot([], cols, "field", "v").withColumn(
            "source", F.lit(source)
        )

    return long(a, SOURCE_A.name).unionByName(long(b, SOURCE_B.name))


def numeric_summary(values: DataFrame) -> DataFrame:
    """count, mean, sample deviation, min, interpolated quartiles and max per (source, field)."""
    keys = ["source", "field"]
    agg = values.groupBy(*keys).agg(
        F.count("v").alias("n"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("stddev"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )
    quartiles = exact_percentiles(values, keys, "v", [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    out = join_null_safe(agg, quartiles, keys)
    return out.select("source", "field", "n", "mean", "stddev", "min", "q1", "median", "q3", "max")


def null_counts(df: DataFrame) -> DataFrame:
    """NULLs per column and the row count, in one pass; empty text and lists are not NULL."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in cols])
    return agg.unpivot(["__rows"], cols, "column_name", "null_count").select(
        "column_name", "null_count", F.col("__rows").alias("row_count")
    )


def attribute_keys(raw: DataFrame, source: str) -> DataFrame:
    """Keys of non-NULL attribute lists: rows holding each, and all its occurrences."""
    keys = raw.where(F.col("attributes").isNotNull()).select(
        F.explode(F.array_distinct(F.transform("attributes", lambda p: p["key"]))).alias("key"), "attributes"
    )
    per_row = keys.where(F.col("key").isNotNull()).select(
        "key", F.size(F.filter("attributes", lambda p: p["key"] == F.col("key"))).alias("occ")
    )
    return per_row.groupBy("key").agg(
        F.count(F.lit(1)).alias("rows_with_key"), F.sum("occ").cast("long").alias("occurrences")
    ).select(F.lit(source).alias("source"), "key", "rows_with_key", "occurrences")


def widen_attributes(raw: DataFrame, source: str, keys: list[str] | None = None) -> DataFrame:
    """One column per discovered attribute key (the last value of that key), NULL where absent.

    ``keys`` chooses the columns; without it every key of the site's
    vocabulary becomes one.
    """
    if keys is None:
        keys = [r["key"] for r in attribute_keys(raw, source).select("key").orderBy("key").collect()]
    return raw.select(
        F.lit(source).alias("source"),
        "batch_file",
        "url",
        *[attribute("attributes", k).alias(name) for k, name in zip(keys, column_names(keys))],
    )


def column_names(keys: list[str]) -> list[str]:
    """Column names for keys; keys equal but for case get a `` (2)``, `` (3)`` .. suffix.

    Spark resolves column names case-insensitively, while attribute keys are
    case-sensitive, so ``Secteur`` and ``secteur`` need distinct names.  So
    do keys named like the columns that identify a listing.
    """
    seen = {"source": 1, "batch_file": 1, "url": 1}
    names = []
    for k in keys:
        n = seen.get(k.lower(), 0) + 1
        seen[k.lower()] = n
        names.append(k if n == 1 else f"{k} ({n})")
    return names


def label_flags(profile: SourceProfile) -> list[tuple[str, str, str]]:
    """(source, label, flag column) for every label a profile maps."""
    return [(profile.name, label, f"bool_{flag}") for flag, labels in profile.flag_labels.items() for label in labels]


def equipment_vocabulary(raw: DataFrame, profile: SourceProfile) -> DataFrame:
    """Distinct equipment labels of one source, listings holding each, and the flag it sets."""
    spark = raw.sparkSession
    labels = (
        raw.where(F.col("equipments").isNotNull())
        .select(F.explode(F.array_distinct("equipments")).alias("label"))
        .where(F.col("label").isNotNull())
        .groupBy("label")
        .agg(F.count(F.lit(1)).alias("listings"))
    )
    mapping = spark.createDataFrame(label_flags(profile), "source string, label string, mapped_flag string")
    # The label mapping is the profile's fixed list of a few labels.
    out = labels.join(F.broadcast(mapping.drop("source")), "label", "left")
    return out.select(F.lit(profile.name).alias("source"), "label", "listings", "mapped_flag")


def preview(df: DataFrame, order: list[str] | tuple[str, ...] = ("url", "batch_file"), n: int = 5) -> DataFrame:
    """The first ``n`` rows in ascending ``order`` then all remaining columns, NULLs first.

    ``orderBy`` + ``limit`` plans a per-partition top-n and one small merge.
    """
    rest = [c for c in df.columns if c not in order]
    keys = [F.col(c).asc_nulls_first() for c in list(order) + rest if _sortable(df, c)]
    return df.orderBy(*keys).limit(n)


def _sortable(df: DataFrame, column: str) -> bool:
    return df.schema[column].dataType.typeName() not in ("map",)


def filter_by_value(df: DataFrame, column: str, value=None, mode: str = "eq") -> DataFrame:
    """Rows where ``column`` equals ``value`` (eq), is not NULL (not_null) or differs from it (not_equal).

    ``not_equal`` keeps NULL rows, like a placeholder filter in pandas.
    """
    c = F.col(column)
    if mode == "eq":
        return df.where(c == F.lit(value))
    if mode == "not_null":
        return df.where(c.isNotNull())
    if mode == "not_equal":
        return df.where(~c.eqNullSafe(F.lit(value)))
    raise ValueError(f"unknown mode {mode!r}; use eq, not_null or not_equal")


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
