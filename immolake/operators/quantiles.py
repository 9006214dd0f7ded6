"""Exact percentiles by sorting, for groups of any size.

``percentile`` holds a group's distinct values in one task's memory.  Here
values are instead numbered in (group, value) order with the parallel,
range-partitioned ``number_rows`` (a hot group spreads over many tasks and
the sort spills to disk).  Each group's first number and count locate the
order statistics around ``p * (n - 1)``; only those few rows are fetched
and interpolated linearly, as ``percentile`` does.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immolake.operators.keys import number_rows


def exact_percentiles(
    df: DataFrame, group_cols: list[str], value_col: str, probs: list[float], names: list[str]
) -> DataFrame:
    """One row per group holding a non-NULL value, with a column per probability in ``names``."""
    vals = df.where(F.col(value_col).isNotNull()).select(*group_cols, F.col(value_col).cast("double").alias("_v"))
    numbered = number_rows(vals, [*group_cols, "_v"], 0, id_col="_rid")
    stats = numbered.groupBy(*group_cols).agg(F.min("_rid").alias("_start"), F.count(F.lit(1)).alias("_n"))
    wanted = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(float(p)).alias("p")) for i, p in enumerate(probs)])
    pos = F.col("t.p") * (F.col("_n") - 1)
    targets = stats.select(*group_cols, "_start", "_n", F.explode(wanted).alias("t")).select(
        *group_cols,
        F.col("t.i").alias("_i"),
        (F.col("_start") + F.floor(pos)).cast("long").alias("_lo"),
        (F.col("_start") + F.ceil(pos)).cast("long").alias("_hi"),
        (pos - F.floor(pos)).alias("_frac"),
    )
    ids = targets.select(F.explode(F.array("_lo", "_hi")).alias("_rid")).distinct()
    # Two ids per group and probability, from an aggregate: AQE broadcasts them when small.
    picked = numbered.select("_rid", "_v").join(ids, "_rid")
    lo = picked.select(F.col("_rid").alias("_lo"), F.col("_v").alias("_vlo"))
    hi = picked.select(F.col("_rid").alias("_hi"), F.col("_v").alias("_vhi"))
    q = F.col("_vlo") + F.col("_frac") * (F.col("_vhi") - F.col("_vlo"))
    valued = targets.join(lo, "_lo").join(hi, "_hi").withColumn("_q", q)
    return valued.groupBy(*group_cols).agg(
        *[F.max(F.when(F.col("_i") == i, F.col("_q"))).alias(name) for i, name in enumerate(names)]
    )


def join_null_safe(left: DataFrame, right: DataFrame, cols: list[str], how: str = "left") -> DataFrame:
    """Join on ``cols`` treating NULL as equal, keeping the left copies of the key columns."""
    cond = reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])
    out = left.join(right, cond, how)
    for c in cols:
        out = out.drop(right[c])
    return out
