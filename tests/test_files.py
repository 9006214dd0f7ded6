"""File formats: raw JSON batches in both layouts, clean Parquet batches, CSV export round trip."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from immolake import schemas
from immolake.operators import conform
from immolake.sources import files
from immolake.sources.tables import read_table
from tests.helpers import rows_of


def test_raw_json_array_layout(spark, tmp):
    # A crawler export made up for the test: one JSON array per batch file.
    folder = os.path.join(tmp, "raw", "yakeey", "batch_file=2024-11-30T19-39-41+00-00.json")
    os.makedirs(folder)
    items = [
        {"url": "https://immo-b.example/a-BK1", "type": "Appartement", "price": "1 000 DH", "neighborhood": "N",
         "city": "C", "title": "t", "reference": "BK1", "attributes": [{"key": "Nb. de chambres", "value": "2"}],
         "equipments": [], "fetched_at": "2024-11-30T19:40:00"},
        {"url": "https://immo-b.example/a-BK2", "type": None, "price": None, "neighborhood": None, "city": None,
         "title": "", "reference": "BK2", "attributes": None, "equipments": None, "fetched_at": "2024-11-30T19:41:00"},
    ]
    with open(os.path.join(folder, "part.json"), "w", encoding="utf-8") as fh:
        json.dump(items, fh, ensure_ascii=False, indent=2)
    df = files.read_raw_batches(spark, os.path.join(tmp, "raw", "yakeey"), schemas.RAW_B, layout="array")
    rows = sorted(df.collect(), key=lambda r: r["url"])
    assert [r["reference"] for r in rows] == ["BK1", "BK2"]
    assert rows[0]["batch_file"] == "2024-11-30T19-39-41+00-00.json"
    assert rows[0]["fetched_at"] == dt.datetime(2024, 11, 30, 19, 40)
    assert rows[0]["attributes"][0]["value"] == "2"


def test_raw_json_lines_round_trip(spark, odd_dir, tmp):
    for table, source, schema in (("listings_a_raw", "avito", schemas.RAW_A), ("listings_b_raw", "yakeey", schemas.RAW_B)):
        raw = read_table(spark, odd_dir, table)
        files.write_raw_batches(raw, os.path.join(tmp, "raw"), source)
        back = files.read_raw_batches(spark, os.path.join(tmp, "raw", source), schema)
        assert rows_of(back) == rows_of(raw)


def test_clean_batches_overwrite_only_their_batches(spark, small_dir, tmp):
    clean = conform.clean_source_b(read_table(spark, small_dir, "listings_b_raw"))
    root = os.path.join(tmp, "clean")
    path = files.write_clean_batches(clean, root, "yakeey")
    first = sorted(r[0] for r in clean.select("batch_file").distinct().collect())[0]
    files.write_clean_batches(clean.where(F.col("batch_file") == first), root, "yakeey")
    assert rows_of(files.read_clean_batches(spark, path)) == rows_of(clean)


def test_csv_export_round_trip(spark, odd_dir, tmp):
    clean = read_table(spark, odd_dir, "clean_listings")
    root = os.path.join(tmp, "export")
    files.export_clean_csv(clean, root)
    back = files.read_clean_csv(spark, root)
    assert rows_of(back) == rows_of(clean.select(*schemas.CLEAN_COLUMNS))
    header = open(sorted(__import__("glob").glob(f"{root}/_source=*/_batch=*/*.csv"))[0], encoding="utf-8").readline()
    assert header.strip().split(",") == list(schemas.CLEAN_COLUMNS)


def test_csv_export_of_nothing_reads_back_empty(spark, small_dir, tmp):
    from immolake.plans import jobs

    out = jobs.export_clean_csv(spark, small_dir, batch_file="no-such-batch.json", export_root=os.path.join(tmp, "e"))
    assert out.count() == 0


def test_crawler_attributes_as_object(spark, tmp):
    # A crawler export made up for the test: attributes are one JSON object.
    folder = os.path.join(tmp, "raw", "avito", "batch_file=2024-05-01T10-00-00+00-00.json")
    os.makedirs(folder)
    item = {"url": "https://www.annonces-a.example/1", "title": "a\nb", "attributes": {"Secteur": "Hay Riad", "Étage": "3"}}
    with open(os.path.join(folder, "part.json"), "w", encoding="utf-8") as fh:
        json.dump([item, {"url": "u2"}], fh, indent=2)
    df = files.read_raw_batches(spark, os.path.join(tmp, "raw", "avito"), schemas.RAW_A, layout="array")
    clean = {r["url"]: r for r in conform.clean_source_a(df).collect()}
    assert (clean[item["url"]]["neighborhood"], clean[item["url"]]["floor"]) == ("Hay Riad", 3)
    assert clean["u2"]["neighborhood"] is None


def test_csv_keeps_line_breaks_quotes_and_backslashes(spark, odd_dir, tmp):
    values = ["a\nb", "a\rb", "a\r\nb", 'say "x"', "back\\slash\\", 'both \\" ', ""]
    some = read_table(spark, odd_dir, "clean_listings").limit(1).drop("city")
    clean = some.crossJoin(spark.createDataFrame([(v,) for v in values], "city string"))
    files.export_clean_csv(clean, os.path.join(tmp, "breaks"))
    back = files.read_clean_csv(spark, os.path.join(tmp, "breaks"))
    assert sorted(r["city"] for r in back.collect()) == sorted(values)
