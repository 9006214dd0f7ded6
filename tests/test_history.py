"""Price history: late batches lead to the same table as one run over everything."""

import glob
import os
import random

from immolake.operators import history
from tests.helpers import rows_of

COLUMNS = "source string, url string, batch_file string, price int"


def observed(spark, rows):
    return spark.createDataFrame(rows, COLUMNS)


def test_versions_of_one_listing(spark):
    rows = [("avito", "u", b, p) for b, p in [("b1", 10), ("b2", 10), ("b4", 12), ("b5", 10)]] + [("yakeey", "u", "b1", 7)]
    found = history.price_versions(observed(spark, rows))
    assert rows_of(found) == rows_of(
        spark.createDataFrame(
            [
                ("avito", "u", 1, 10, "b1", "b4", 2),
                ("avito", "u", 2, 12, "b4", "b5", 1),
                ("avito", "u", 3, 10, "b5", None, 1),
                ("yakeey", "u", 1, 7, "b1", None, 1),
            ],
            found.schema,
        )
    )


def test_batches_in_any_order_and_twice(spark, tmp):
    rng = random.Random(4)
    batches = {b: [("avito", f"u{i}", b, rng.choice([100, 110])) for i in rng.sample(range(12), 7)] for b in ("b1", "b2", "b3", "b4")}
    for b in ("b3", "b1", "b4", "b1", "b2"):
        history.update_history(observed(spark, batches[b]), f"{tmp}/history")
    everything = history.price_versions(observed(spark, sum(batches.values(), [])))
    assert rows_of(history.read_history(spark, f"{tmp}/history")) == rows_of(everything)


def test_a_smaller_price_of_a_known_batch_counts(spark, tmp):
    for price in (9, 7, 8):
        history.update_history(observed(spark, [("avito", "u", "b1", price)]), f"{tmp}/h")
    assert [tuple(r) for r in history.read_history(spark, f"{tmp}/h").collect()] == [("avito", "u", 1, 7, "b1", None, 1)]


def test_only_touched_parts_are_written_again(spark, tmp):
    history.update_history(observed(spark, [("avito", f"u{i}", "b1", 5) for i in range(40)]), f"{tmp}/h")

    def parts():
        return {f: os.path.getmtime(f) for f in glob.glob(f"{tmp}/h/versions/part=*/*.parquet")}

    before = parts()
    history.update_history(observed(spark, [("avito", "u3", "b2", 6)]), f"{tmp}/h")
    after = parts()
    gone = {os.path.dirname(f) for f in before if f not in after}
    assert len(gone) == 1 and len(before) - len(set(before) & set(after)) == 1
    history.update_history(observed(spark, []), f"{tmp}/h")
    assert parts() == after
