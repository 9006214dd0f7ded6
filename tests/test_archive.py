"""Crawler files read strictly, and listings corrected from archived pages."""

import glob
import json
import os

import pytest

from immolake import schemas
from immolake.functions.crawler_json import objects, problem_of
from immolake.plans import jobs
from immolake.sources import files
from tests.helpers import rows_of


@pytest.mark.parametrize(
    "body",
    ["", None, "[", '[{"a": 1}', '[{"a": 1},]', '[{"a": 1}] x', '{"a": 1}', "[1]", "[null]", '[{"a": NaN}]', "[{'a': 1}]", '[{"a": "x\ny"}]', '[{"a"', "[,]", '[{} {}]', "﻿[]", "[" * 100_000],
)
def test_bodies_set_aside(body):
    assert problem_of(body)


def test_bodies_taken():
    assert list(objects(' [ ] \n')) == []
    assert list(objects('[{"a": 1, "a": "é\\u00e9"} ,\t{"b": [1.50]}]\r\n')) == [{"a": "éé"}, {"b": ["1.50"]}]


def crawled(spark, rows):
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], schemas.CRAWLER_FILES)


def listing(**fields):
    """A made-up listing object."""
    return {"url": "https://a.example/1", "price": "700 000 DH", "city": "Rabat", "year": 2024, "month": 3} | fields


def test_a_faulty_file_gives_no_rows_and_leaves_others_alone(spark, tmp):
    good = json.dumps([listing(attributes={"Étage": "+7", "Secteur": "Agdal"}), listing(year="", month=0)])
    rows = [
        ("avito", "raw/avito/b1.json", good),
        ("avito", "raw/avito/b2.json", good[:-9]),
        ("other", "raw/other/b3.json", good),
        ("yakeey", "b4.json", json.dumps([listing(neighborhood="x", title="\ud800"), listing()])),
    ]
    found = jobs.import_files(crawled(spark, rows), tmp)
    assert sorted((r.batch_file, r.year, r.month, r.floor, r.neighborhood) for r in found.where("source = 'avito'").collect() if r.year) == [("b1.json", 2024, 3, 7, "Agdal")]
    assert found.where("source = 'avito'").count() == 2 and found.where("source = 'yakeey'").count() == 1
    aside = spark.read.parquet(f"{tmp}/set_aside").collect()
    assert sorted((r.path, r.reason) for r in aside)[1] == ("raw/other/b3.json", "unknown source") and len(aside) == 2
    assert sorted(os.listdir(f"{tmp}/avito"))[-1] == "batch_file=b1.json"


def test_escapes_spaces_and_repeated_names_do_not_matter(spark, tmp):
    objects_ = [listing(title="Studio é", attributes={"Surface habitable": "70"}, equipments=["Ascenseur"])]
    plain = json.dumps(objects_, ensure_ascii=False, separators=(",", ":"))
    odd = json.dumps(objects_, ensure_ascii=True, indent=3).replace('"city":', '"city": "gone", "city":')
    one, two = (jobs.import_files(crawled(spark, [("avito", "b.json", body)]), f"{tmp}/{i}") for i, body in enumerate((plain, odd)))
    assert rows_of(one) == rows_of(two) and one.count() == 1


def test_stored_listings_written_as_crawler_files_clean_alike(spark, small_dir, tmp):
    """Source-B rows as objects in files, read by their names, clean to what the stored rows do."""
    raw = [r.asDict(recursive=True) for r in jobs._t(spark, small_dir, "listings_b_raw").collect()]
    os.makedirs(f"{tmp}/raw/yakeey")
    for batch in {r["batch_file"] for r in raw}:
        rows = [
            {c: v for c, v in r.items() if c not in ("batch_file", "fetched_at", "attributes") and v is not None}
            | ({"attributes": {p["key"]: p["value"] for p in r["attributes"]}} if r["attributes"] is not None else {})
            for r in raw
            if r["batch_file"] == batch
        ]
        with open(f"{tmp}/raw/yakeey/{batch}", "w", encoding="utf-8") as out:
            json.dump(rows, out, ensure_ascii=False, indent=4)
    found = files.read_crawler_files(spark, f"{tmp}/raw")
    assert found.select("source").distinct().collect()[0][0] == "yakeey"
    assert rows_of(jobs.import_files(found, f"{tmp}/clean")) == rows_of(jobs.clean_b(spark, small_dir))


def test_page_values_replace_stored_ones_once(spark, odd_dir, tmp):
    found = jobs.reextract_listings(spark, odd_dir, f"{tmp}/fixed")
    raw = {t: jobs._t(spark, odd_dir, t) for t in ("listings_a_raw", "listings_b_raw")}
    assert found.count() == sum(df.count() for df in raw.values())
    changed = {r["batch_file"] for r in found.where("changed and source = 'avito'").collect()}
    written = {os.path.basename(p).removeprefix("batch_file=").replace("%3A", ":") for p in glob.glob(f"{tmp}/fixed/avito/batch_file=*")}
    assert changed and written == changed

    # A second run over the corrected batches changes nothing.
    second = f"{tmp}/second"
    for source, table in (("avito", "listings_a_raw"), ("yakeey", "listings_b_raw")):
        fixed = files.read_raw_batches(spark, f"{tmp}/fixed/{source}", schemas.TABLES[table])
        batches = fixed.select("batch_file").distinct()
        rest = raw[table].join(batches, "batch_file", "left_anti").select(*fixed.columns)
        fixed.unionByName(rest).write.parquet(f"{second}/{table}.parquet")
        assert fixed.count() == raw[table].join(batches, "batch_file", "left_semi").count()
    jobs._t(spark, odd_dir, "listing_pages").write.parquet(f"{second}/listing_pages.parquet")
    assert jobs.reextract_listings(spark, second, f"{tmp}/none").where("changed").count() == 0
    assert not os.path.exists(f"{tmp}/none")
