"""Attribute keys of two sites that mean the same, judged by how their values are distributed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from immolake.functions.text import SPACE_CLASS, strip_spaces
from immolake.operators.flats import with_place_forms

MATCHED = 0.8


def leading_number(value: Column | str) -> Column:
    """Leading digits of a text as a value that sorts by size, however long; NULL if there are none.

    Spaces before and between the digits are skipped.
    """
    c = F.col(value) if isinstance(value, str) else value
    digits = strip_spaces(F.regexp_extract(c, f"^({SPACE_CLASS}*[0-9])+", 0))
    plain = F.regexp_replace(digits, "^0+(?=[0-9])", "")
    return F.when(digits != "", F.struct(F.length(plain).alias("size"), plain.alias("digits")))


def value_counts_per_key(raw: DataFrame) -> DataFrame:
    """``key``, ``value`` and ``n`` of all attribute pairs with both."""
    pairs = raw.select(F.explode("attributes").alias("pair")).select("pair.key", "pair.value")
    return pairs.dropna().groupBy("key", "value").agg(F.count(F.lit(1)).alias("n"))


def _keys(counts: DataFrame, name: str) -> DataFrame:
    """Each key with its values, its numbers and whether it is numeric."""
    numbers = F.coalesce(F.sum(F.when(F.col("number").isNotNull(), F.col("n"))), F.lit(0))
    keys = counts.groupBy(F.col("key").alias(name)).agg(F.sum("n").alias(f"{name}_values"), numbers.alias(f"{name}_numbers"))
    return keys.withColumn("numeric", F.col(f"{name}_numbers") * 2 > F.col(f"{name}_values"))


def _numeric(pairs: DataFrame, a: DataFrame, b: DataFrame) -> DataFrame:
    """One minus the largest distance between the cumulative shares of both keys' numbers."""
    sides = []
    for key, side in (("key_a", a), ("key_b", b)):
        numbers = side.where("number is not null").groupBy(F.col("key").alias(key), "number").agg(F.sum("n").alias("n"))
        counts = [F.when(F.lit(k == key), F.col("n")).otherwise(0).alias(f"{k}_n") for k in ("key_a", "key_b")]
        sides.append(pairs.join(numbers, key).select(*pairs.columns, "number", *counts))
    points = sides[0].unionByName(sides[1]).groupBy(*pairs.columns, "number").agg(
        F.sum("key_a_n").alias("key_a_n"), F.sum("key_b_n").alias("key_b_n")
    )
    up_to = Window.partitionBy("key_a", "key_b").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)

    def share(key: str) -> Column:
        return F.sum(f"{key}_n").over(up_to) / F.col(f"{key}_numbers")

    apart = F.abs(share("key_a") - share("key_b"))
    return points.withColumn("apart", apart).groupBy("key_a", "key_b").agg((1 - F.max("apart")).alias("similarity"))


def _texts(pairs: DataFrame, a: DataFrame, b: DataFrame) -> DataFrame:
    """Sum of the smaller share of every value form that both keys have."""
    forms = [
        with_place_forms(side, ("value",)).groupBy(F.col("key").alias(key), "value_form").agg(F.sum("n").alias(f"{key}_n"))
        for key, side in (("key_a", a), ("key_b", b))
    ]
    smaller = F.least(F.col("key_a_n") / F.col("key_a_values"), F.col("key_b_n") / F.col("key_b_values"))
    common = forms[0].join(forms[1], "value_form").join(pairs, ["key_a", "key_b"])
    shared = common.groupBy("key_a", "key_b").agg(F.sum(smaller).alias("similarity"))
    return pairs.select("key_a", "key_b").join(shared, ["key_a", "key_b"], "left").fillna(0.0, "similarity")


def match_attribute_keys(raw_a: DataFrame, raw_b: DataFrame, least: float = MATCHED) -> DataFrame:
    """``similarity`` of each key of one site with each of the other, if both or neither hold numbers, and whether they are ``matched``.

    Two keys match if they are at least ``least`` alike and neither is more
    alike to another key.  Values are counted before keys meet, so the work
    grows with distinct values, and pairs only with the sites' vocabularies.
    """
    a, b = (value_counts_per_key(raw).withColumn("number", leading_number("value")) for raw in (raw_a, raw_b))
    pairs = _keys(a, "key_a").join(_keys(b, "key_b"), "numeric")
    found = _numeric(pairs.where("numeric"), a, b).unionByName(_texts(pairs.where("not numeric"), a, b))
    # Sums of shares may differ in their last digits by the order of adding.
    alike = F.round("similarity", 12)
    best = F.greatest(*[F.max(alike).over(Window.partitionBy(k)) for k in ("key_a", "key_b")])
    return found.withColumn("matched", (alike >= least) & (alike == best)).select("key_a", "key_b", "similarity", "matched")
