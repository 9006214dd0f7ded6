"""Schema conformance and required-field validation."""

import pytest
from pyspark.sql import functions as F

from immolake import schemas
from immolake.operators import conform
from immolake.plans import jobs
from immolake.sources.tables import read_table


def test_conform_columns_orders_and_checks(spark, small_dir):
    clean = read_table(spark, small_dir, "clean_listings")
    out = conform.conform_columns(clean)
    assert out.columns == list(schemas.CLEAN_COLUMNS) + ["batch_file"]
    with pytest.raises(conform.SchemaMismatch, match="missing=\\['price'\\]"):
        conform.conform_columns(clean.drop("price"))
    with pytest.raises(conform.SchemaMismatch, match="extra=\\['title'\\]"):
        conform.conform_columns(clean.withColumn("title", F.lit("x")))
    with pytest.raises(conform.SchemaMismatch, match="monthly_syndicate_price"):
        conform.conform_columns(clean.withColumn("monthly_syndicate_price", F.col("monthly_syndicate_price").cast("int")))


def test_require_fields_writes_accepted_and_rejected_apart(spark, small_dir, tmp):
    out = jobs.require_fields(spark, small_dir, out_root=tmp)
    total = read_table(spark, small_dir, "listings_a_raw").count() + read_table(spark, small_dir, "listings_b_raw").count()
    assert out.count() == total
    schema = "url string, reason string, batch_file string"
    accepted = sum(spark.read.schema(schema).parquet(f"{tmp}/accepted/{s}").count() for s in ("avito", "yakeey"))
    rejected = [spark.read.schema(schema).parquet(f"{tmp}/rejected/{s}") for s in ("avito", "yakeey")]
    assert accepted + sum(r.count() for r in rejected) == total
    assert all(r.where(F.col("reason").isNull()).count() == 0 for r in rejected)


def test_rewriting_one_batch_keeps_the_others(spark, small_dir, tmp):
    jobs.require_fields(spark, small_dir, out_root=tmp)
    def stored():
        return sum(spark.read.schema("url string, batch_file string").parquet(f"{tmp}/{part}/avito").count()
                   for part in ("accepted", "rejected"))

    before = stored()
    jobs.require_fields(spark, small_dir, out_root=tmp)
    after = stored()
    assert before == after == read_table(spark, small_dir, "listings_a_raw").count()


def test_ingest_of_an_empty_run_writes_nothing(spark, small_dir, tmp):
    import os

    out = jobs.ingest_listings(spark, small_dir, batch_file="2000-01-01T00-00-00+00-00.json", out_root=f"{tmp}/ingest")
    assert out.count() == 0
    assert not os.path.exists(f"{tmp}/ingest")


def test_ingest_writes_accepted_and_rejected(spark, small_dir, tmp):
    out = jobs.ingest_listings(spark, small_dir, out_root=f"{tmp}/ingest")
    rejected = out.where(~F.col("accepted")).count()
    stored = spark.read.schema("url string, reason string, batch_file string").parquet(f"{tmp}/ingest/rejected/avito").count()
    stored += spark.read.schema("url string, reason string, batch_file string").parquet(f"{tmp}/ingest/rejected/yakeey").count()
    assert rejected == stored
