"""Constraints that tables keep, or nearly keep, found in their rows."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CONSTRAINTS = "table_name string, kind string, columns string, target string, low double, high double, broken bigint"
# Column sets counted in one pass over a table.
AT_ONCE = 200
# Column sets estimated in one pass.  From 128 groups on, Spark by default sorts all
# rows to fill sketches (spark.sql.objectHashAggregate.sortBased.fallbackThreshold).
ESTIMATED_AT_ONCE = 100
# Sketches of 2 to this power registers estimate distinct counts with a standard error of 0.8 %.
SKETCH_SIZE = 14
# A set is ruled out only if its estimate is more than ten such errors too low.
MARGIN = 0.1


def _digests(df: DataFrame, sets: list[tuple[str, ...]]) -> DataFrame:
    """Each row once per column set: the set's number ``i`` and two digests of the values; NULL differs from every value."""
    columns = sorted({c for s in sets for c in s})
    hashed = df.select(*[F.xxhash64(F.lit(n), F.col(f"`{c}`").isNull(), f"`{c}`").alias(f"{n}{c}") for c in columns for n in (1, 2)])
    rows = [F.struct(F.lit(i).alias("i"), *[F.xxhash64(*[f"`{n}{c}`" for c in s]).alias(f"h{n}") for n in (1, 2)]) for i, s in enumerate(sets)]
    return hashed.select(F.inline(F.array(*rows)))


def _distinct(df: DataFrame, sets: list[tuple[str, ...]]) -> dict[tuple[str, ...], int]:
    """Distinct rows of each column set, all in one shuffle; values count as equal if both 64-bit digests are."""
    return {sets[r["i"]]: r["count"] for r in _digests(df, sets).distinct().groupBy("i").count().collect()}


def _estimated(df: DataFrame, sets: list[tuple[str, ...]]) -> dict[tuple[str, ...], int]:
    found: dict[tuple[str, ...], int] = {}
    for at in range(0, len(sets), ESTIMATED_AT_ONCE):
        part = sets[at : at + ESTIMATED_AT_ONCE]
        counts = _digests(df, part).groupBy("i").agg(F.hll_sketch_estimate(F.hll_sketch_agg("h1", SKETCH_SIZE)).alias("n"))
        found |= {part[r["i"]]: r["n"] for r in counts.collect()}
    return found


def unique_sets(df: DataFrame, rows: int, share: float, width: int) -> dict[tuple[str, ...], int]:
    """Smallest column sets that tell all rows apart but for ``share`` of them, and how many rows break each.

    Sets grow column by column.  A set can't have more distinct rows than
    the product of its parts, which rules out most; estimates, in one pass for
    many sets, rule out others before the rest is counted exactly.
    """
    found: dict[tuple[str, ...], int] = {}
    distinct: dict[tuple[str, ...], float] = {}
    enough = (1 - share) * rows
    for size in range(1, width + 1):
        most = {
            s: min(distinct[s[:i] + s[i + 1 :]] * distinct[(c,)] for i, c in enumerate(s)) if size > 1 else float(rows)
            for s in combinations(df.columns, size)
            if not any(set(f) <= set(s) for f in found)
        }
        sets = [s for s, n in most.items() if n >= enough]
        near = _estimated(df, sets)
        distinct |= {s: near[s] * (1 + MARGIN) if s in near else n for s, n in most.items()}
        close = [s for s in sets if distinct[s] >= enough]
        for at in range(0, len(close), AT_ONCE):
            exact = _distinct(df, close[at : at + AT_ONCE])
            found |= {s: rows - n for s, n in exact.items() if rows - n <= share * rows}
    return found


def _values(df: DataFrame, table: str, kind: type) -> DataFrame | None:
    """Rows per non-NULL value of each column of a kind, as text."""
    columns = [f.name for f in df.schema if isinstance(f.dataType, kind)]
    if not columns:
        return None
    texts = df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in columns])
    pairs = texts.unpivot([], columns, "column", "value").where("value is not null")
    return pairs.groupBy(F.lit(table).alias("table"), "column", "value").agg(F.count(F.lit(1)).alias("n"))


def references(tables: dict[str, DataFrame], rows: dict[str, int], share: float) -> list[tuple]:
    """Columns whose values occur in a column of another table that has no NULL or repeated value.

    Each column is reduced to its distinct values before it meets the others,
    so a frequent value costs no more than a rare one.
    """
    found = []
    for kind in (T.IntegralType, T.StringType):
        parts = [v for v in (_values(df, t, kind) for t, df in tables.items()) if v is not None]
        if not parts:
            continue
        values = reduce(DataFrame.unionByName, parts)
        sizes = values.groupBy("table", "column").agg(F.sum("n").alias("n"), F.max("n").alias("most")).collect()
        filled = {(r["table"], r["column"]): r["n"] for r in sizes}
        targets = [(r["table"], r["column"]) for r in sizes if r["most"] == 1 and r["n"] == rows[r["table"]]]
        if not targets:
            continue
        wanted = F.struct("table", "column").isin([F.struct(F.lit(t), F.lit(c)) for t, c in targets])
        held = values.where(wanted).select("value", F.col("table").alias("to_table"), F.col("column").alias("to_column"))
        met = values.join(held, "value").where("table <> to_table").groupBy("table", "column", "to_table", "to_column").agg(F.sum("n").alias("n"))
        matched = {tuple(r)[:4]: r["n"] for r in met.collect()}
        for (table, column), n in filled.items():
            for target in targets:
                broken = n - matched.get((table, column, *target), 0)
                if target[0] != table and broken <= share * rows[table]:
                    found.append((table, "reference", column, ".".join(target), None, None, broken))
    return found


def ranges(df: DataFrame, table: str) -> list[tuple]:
    """Smallest and largest value of each numeric column that has one."""
    columns = [f.name for f in df.schema if isinstance(f.dataType, T.NumericType)]
    if not columns:
        return []
    row = df.agg(*[f(F.col(f"`{c}`")).cast("double") for c in columns for f in (F.min, F.max)]).first()
    return [(table, "range", c, None, row[2 * i], row[2 * i + 1], 0) for i, c in enumerate(columns) if row[2 * i] is not None]


def discover_constraints(tables: dict[str, DataFrame], share: float = 0.01, width: int = 3) -> DataFrame:
    """One row per constraint that at most ``share`` of a table's rows break: ``unique``, ``reference`` or ``range``.

    ``broken`` is the fewest rows whose removal makes it hold.  Only sets of up
    to ``width`` columns are tried as keys, and none that contains a smaller
    key.  What reaches the Spark driver are counts per column set, never values.
    Empty tables have no constraints.
    """
    spark = next(iter(tables.values())).sparkSession
    rows = {t: df.count() for t, df in tables.items()}
    tables = {t: df for t, df in tables.items() if rows[t]}
    found = references(tables, rows, share)
    for table, df in tables.items():
        keys = unique_sets(df, rows[table], share, width)
        found += [(table, "unique", ",".join(s), None, None, None, n) for s, n in keys.items()]
        found += ranges(df, table)
    return spark.createDataFrame(found, CONSTRAINTS)
