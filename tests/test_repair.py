"""Repair of a star schema, and the account of a load, against the constraints and the load itself."""

import glob
import os

import pytest

from immolake import schemas
from immolake.operators import repair
from immolake.plans import jobs
from immolake.sources import warehouse as W


def fact(**values):
    base = dict(id=1, url="u", location_id=1, type_id=1, date_id=202405, source_id=1)
    return tuple((base | values).get(c) for c in schemas.FACT_COLUMNS)


@pytest.fixture(scope="module")
def star_tables(spark):
    """A made-up star schema with repeated members and faulty facts."""
    dims = {
        "date_dim": [(202405, 2024, 5), (202413, 2024, 13), (9, 2024, 5)],
        "source_dim": [(1, "avito"), (2, "yakeey"), (3, "avito")],
        "type_dim": [(1, "studio")],
        "location_dim": [(1, "Rabat", None), (2, "Rabat", None), (3, "Rabat", "")],
    }
    facts = [
        fact(id=10, date_id=9),
        fact(id=11, source_id=3, location_id=2),
        fact(id=5, bool_parking=7),
        fact(id=12, location_id=99),
        fact(id=13, type_id=None, bool_parking=3),
        fact(id=14, date_id=202413, bool_parking=3),
        fact(id=15, source_id=2, location_id=3, bool_parking=1),
    ]
    tables = {t: spark.createDataFrame(rows, schemas.TABLES[t]) for t, rows in dims.items()}
    return tables, spark.createDataFrame(facts, schemas.FACTS)


def test_reasons_and_merged_keys(star_tables):
    dims, facts = star_tables
    found = {r["id"]: (r["reason"], r["location_id"], r["date_id"], r["source_id"]) for r in repair.repair_facts(facts, dims).collect()}
    assert found == {
        10: (None, 1, 9, 1),
        11: ("repeat", 1, 9, 1),
        5: ("flag", 1, 9, 1),
        12: ("key", 99, 9, 1),
        13: ("key", 1, 9, 1),
        14: ("month", 1, 202413, 1),
        15: (None, 3, 9, 2),
    }


def test_a_repair_only_reads_its_source_and_never_writes_over_a_folder(spark, star_tables, tmp):
    dims, facts = star_tables
    for t, df in {**dims, W.FACTS: facts}.items():
        df.write.parquet(f"{tmp}/old/{t}.parquet")
    before = {f: os.path.getmtime(f) for f in glob.glob(f"{tmp}/old/**", recursive=True)}
    jobs.repair_warehouse(spark, f"{tmp}/old", f"{tmp}/target")
    with pytest.raises(Exception, match="ALREADY_EXISTS"):
        jobs.repair_warehouse(spark, f"{tmp}/old", f"{tmp}/target")
    assert {f: os.path.getmtime(f) for f in glob.glob(f"{tmp}/old/**", recursive=True)} == before


def test_audit_adds_up_to_what_a_load_appends(spark, odd_dir, tmp):
    found = jobs.load_audit(spark, odd_dir).collect()
    assert all(r["raw_rows"] == r["dropped"] + r["rejected"] + r["stored"] + r["repeat"] + r["appended"] for r in found)
    raw = sum(jobs._t(spark, odd_dir, t).count() for t in ("listings_a_raw", "listings_b_raw"))
    assert sum(r["raw_rows"] for r in found) == raw
    from immolake.operators import conform, star

    warehouse = W.bootstrap(spark, odd_dir, f"{tmp}/wh")
    clean = conform.union_sources(jobs.clean_a(spark, odd_dir), jobs.clean_b(spark, odd_dir))
    assert star.load_star(spark, clean, warehouse).count() == sum(r["appended"] for r in found)
