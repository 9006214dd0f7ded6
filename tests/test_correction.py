"""Corrections carried into stored facts: equal to loading the corrected rows anew, with stored ids kept."""

import glob

import pytest
from pyspark.sql import functions as F

from immolake import schemas
from immolake.operators import correction, star
from immolake.sources import warehouse as W
from immolake.sources.tables import read_table
from tests.helpers import rows_of

NAMED = [c for c in schemas.FACT_COLUMNS if c not in ("id", "location_id", "type_id", "source_id")] + ["source", "city", "neighborhood", "type"]


def loaded(spark, clean, path):
    W.create(spark, path)
    star.load_star(spark, clean, path)
    return path


def named(spark, path):
    return star.with_member_names(W.read(spark, path, W.FACTS), {t: W.read(spark, path, t) for t in W.DIMENSIONS})


def corrected(clean):
    """Made-up corrections: July loses all rows, August's prices and some urls and cities change, June stays."""
    august, some = F.col("month") == 8, F.crc32("url") % 5 == 0
    return clean.where("month <> 7").withColumns(
        {
            "price": F.when(august, F.col("price") + 1).otherwise(F.col("price")),
            "url": F.when(august & some, F.concat("url", F.lit("-new"))).otherwise(F.col("url")),
            "city": F.when(august & some, F.lit("Newtown")).otherwise(F.col("city")),
        }
    )


def files_of(path):
    return {m: sorted(glob.glob(f"{path}/property_facts/date_id={m}/*.parquet")) for m in (202406, 202407, 202408)}


def test_equals_a_new_load_and_keeps_ids(spark, small_dir, tmp, monkeypatch):
    clean = read_table(spark, small_dir, "clean_listings")
    path = loaded(spark, clean, f"{tmp}/stored")
    key = ["source", "url", "date_id"]
    before, files = {tuple(r)[1:]: r["id"] for r in named(spark, path).select("id", *key).collect()}, files_of(path)
    assert all(files.values())

    def cut_off(*_):
        raise RuntimeError("lost")

    with monkeypatch.context() as patched:
        patched.setattr(W, "replace_months", cut_off)
        with pytest.raises(RuntimeError):
            correction.correct_facts(spark, corrected(clean), path, "fix")
    assert files_of(path) == files
    correction.correct_facts(spark, corrected(clean), path, "fix")

    spark.catalog.clearCache()
    assert rows_of(named(spark, path).select(*NAMED)) == rows_of(named(spark, loaded(spark, corrected(clean), f"{tmp}/new")).select(*NAMED))
    after = {tuple(r)[1:]: r["id"] for r in named(spark, path).select("id", *key).collect()}
    new = sorted(k for k in after if k not in before)
    assert new and all(after[k] == before[k] for k in after if k in before)
    assert [after[k] for k in new] == list(range(max(before.values()) + 1, max(before.values()) + 1 + len(new)))
    assert files_of(path)[202406] == files[202406]

    # Once more, under the same name or another one, changes no file.
    files = files_of(path)
    correction.correct_facts(spark, clean, path, "fix")
    correction.correct_facts(spark, corrected(clean), path, "again")
    assert files_of(path)[202406] == files[202406] and files_of(path)[202408] == files[202408]


def test_linked_facts_are_refused(spark, small_dir, tmp):
    path = W.bootstrap(spark, small_dir, f"{tmp}/linked")
    with pytest.raises(ValueError):
        correction.correct_facts(spark, read_table(spark, small_dir, "clean_listings"), path, "fix")
