"""Runs of neighbouring rows in a sorted order, found without one task per group."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from immolake.operators.keys import number_rows

# Sorted rows that one window looks at.
BLOCK_ROWS = 4096


def number_runs(
    df: DataFrame, group: list[str], value: str, opens: Callable[[Column, Column], Column], run_col: str = "run"
) -> DataFrame:
    """Adds the number of the run that each row belongs to.

    Rows are sorted by ``group`` and ``value``.  A run opens with a group's
    first row and wherever ``opens(value before, value)`` is true.  Rows are
    cut into blocks of equal size, and each block takes over the last row and the
    open run of the block before it, so a group may span any number of tasks.
    """
    rows = number_rows(df, group + [value], -1, "_no").withColumn("_block", F.expr(f"_no div {BLOCK_ROWS}"))
    in_block = Window.partitionBy("_block").orderBy("_no")
    row = F.struct(*group, value)
    last = rows.groupBy("_block").agg(F.max_by(row, "_no").alias("_last")).withColumn("_block", F.col("_block") + 1)
    before = F.coalesce(F.lag(row).over(in_block), F.col("_last"))
    rows = rows.join(last, "_block", "left").withColumn("_before", before)
    same_group = F.lit(True)
    for c in group:
        same_group = same_group & F.col(c).eqNullSafe(F.col("_before")[c])
    goes_on = F.col("_before").isNotNull() & same_group & ~opens(F.col("_before")[value], F.col(value))
    rows = rows.withColumn("_opened", F.when(~F.coalesce(goes_on, F.lit(False)), F.col("_no")))

    # One row per block: the run still open where it starts.
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    open_runs = rows.groupBy("_block").agg(F.max("_opened").alias("_run")).withColumn("_open", F.max("_run").over(earlier))
    run = F.coalesce(F.max("_opened").over(in_block), F.col("_open"))
    return rows.join(open_runs.drop("_run"), "_block").withColumn(run_col, run).drop(
        "_no", "_block", "_last", "_before", "_opened", "_open"
    )
