"""Gap-free surrogate ids and size-checked broadcasts.

``number_small`` numbers a small set (new dimension members) with one global
window.  ``number_rows`` numbers any number of rows without funnelling them
through one task: rows are range-partitioned on the sort key, materialized
with a reliable checkpoint, counted per partition, and each partition adds
the running count of the partitions before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from immolake.session import checkpoint_root

# Largest row count broadcast to every executor for a join.
BROADCAST_MAX_ROWS = 200_000
# Largest member set numbered in one task.
SMALL_SET_MAX_ROWS = 5_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Marks ``df`` for broadcast only after counting that it is within ``max_rows``.

    Beyond the bound the frame is returned as is and the planner uses a
    shuffle join (with AQE skew handling).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def scalar(df: DataFrame, expr: Column, default=0):
    """One aggregate value of a DataFrame (a single-row action)."""
    value = df.agg(expr.alias("v")).first()["v"]
    return default if value is None else value


def max_id(df: DataFrame, column: str = "id") -> int:
    return int(scalar(df, F.max(column), 0))


def _order(cols: list[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in cols]


def number_small(df: DataFrame, order: list[str | Column], base: int, id_col: str = "id") -> DataFrame:
    """ids ``base + 1 ..`` in ``order`` for a set expected to be small, such as new dimension members.

    Up to ``SMALL_SET_MAX_ROWS`` rows are numbered by one window; a larger
    set is numbered in parallel with ``number_rows`` instead.
    """
    if df.limit(SMALL_SET_MAX_ROWS + 1).count() > SMALL_SET_MAX_ROWS:
        return number_rows(df, order, base, id_col)
    w = Window.orderBy(*_order(order))
    return df.withColumn(id_col, (F.lit(base) + F.row_number().over(w)).cast("long"))


def number_rows(
    df: DataFrame,
    order: list[str | Column],
    base: int,
    id_col: str = "id",
    partitions: int | None = None,
) -> DataFrame:
    """ids ``base + 1 .. base + n`` in ``order``, computed in parallel.

    Rows equal in every order key get consecutive ids in an arbitrary but
    fixed order; a random tie-breaker spreads large groups of equal keys over
    several partitions so no single task holds them all.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = _order(order) + [F.col("_tie")]
    staged = (
        df.withColumn("_tie", F.rand(seed=7))
        .repartitionByRange(n_parts, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    checkpoint_root(spark)
    staged = staged.checkpoint(eager=True)
    counts = staged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    numbered = staged.join(F.broadcast(offsets.select("_part", "_first", "_offset")), "_part")
    ids = F.lit(base) + F.col("_offset") + (F.col("_pos") - F.col("_first")) + F.lit(1)
    return numbered.withColumn(id_col, ids.cast("long")).drop("_tie", "_part", "_pos", "_first", "_offset")


def rank_within(df: DataFrame, group: str, order: list[str | Column], rank_col: str = "rank") -> DataFrame:
    """1-based row number inside each ``group`` value, in ``order``, without one task per group.

    Rows are numbered globally in (group, order) with ``number_rows``; each
    group's first number (one row per group, broadcast) turns that into a
    rank inside the group.  A group holding most rows is still spread over
    many range partitions.
    """
    numbered = number_rows(df, [group] + list(order), 0, id_col="_global")
    firsts = numbered.groupBy(group).agg(F.min("_global").alias("_start"))
    # One row per group, from an aggregate: AQE broadcasts it from its measured size.
    out = numbered.join(firsts, group)
    return out.withColumn(rank_col, (F.col("_global") - F.col("_start") + 1).cast("int")).drop("_global", "_start")
