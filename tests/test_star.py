"""Star-schema loading: stable ids, idempotent reruns, rejects, gap-free numbering."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from immolake import schemas
from immolake.operators import star
from immolake.operators.keys import number_rows, rank_within
from immolake.sources import warehouse as W


def clean_rows(spark, rows):
    """Clean listings built for the test; missing columns are NULL."""
    full = []
    for r in rows:
        base = {c: None for c in schemas.CLEAN_BATCH.fieldNames()}
        base.update(r)
        full.append(tuple(base[c] for c in schemas.CLEAN_BATCH.fieldNames()))
    return spark.createDataFrame(full, schemas.CLEAN_BATCH)


def row(url, batch, city="Rabat", nb="Agdal", typ="apartment", year=2024, month=5, source="avito", price=100):
    return dict(url=url, batch_file=batch, city=city, neighborhood=nb, type=typ, year=year, month=month, source=source,
                price=price, total_area=50)


@pytest.fixture()
def warehouse(spark, tmp):
    wh = f"{tmp}/wh"
    W.create(spark, wh)
    return wh


def test_first_load_then_rerun_adds_nothing(spark, warehouse):
    batch = clean_rows(spark, [
        row("u1", "2024-05-01T00-00-00+00-00.json"),
        row("u1", "2024-05-02T00-00-00+00-00.json", price=90),
        row("u2", "2024-05-01T00-00-00+00-00.json", nb=None),
        row("u3", "2024-05-01T00-00-00+00-00.json", city="Fès", typ="studio", source="yakeey", month=6),
    ])
    first = star.load_star(spark, batch, warehouse).collect()
    assert sorted(r["id"] for r in first) == [1, 2, 3]
    u1 = [r for r in first if r["url"] == "u1"][0]
    assert u1["price"] == 100  # the earliest batch wins
    dims_before = {t: sorted(map(tuple, W.read(spark, warehouse, t).collect())) for t in W.DIMENSIONS}
    again = star.load_star(spark, batch, warehouse)
    assert again.count() == 0
    dims_after = {t: sorted(map(tuple, W.read(spark, warehouse, t).collect())) for t in W.DIMENSIONS}
    assert dims_before == dims_after
    assert W.read(spark, warehouse, W.FACTS).count() == 3


def test_clean_rows_are_computed_once(spark, warehouse):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(url):
        computed.add(1)
        return url

    batch = clean_rows(spark, [row(f"u{i}", "2024-05-01T00-00-00+00-00.json") for i in range(6)])
    assert star.load_star(spark, batch.withColumn("url", counted("url")), warehouse).count() == 6
    assert computed.value == 6


def test_null_neighborhood_matches_stored_null(spark, warehouse):
    rows = [row("u1", "2024-05-01T00-00-00+00-00.json", nb=None)]
    star.load_star(spark, clean_rows(spark, rows), warehouse)
    star.load_star(spark, clean_rows(spark, [row("u2", "2024-05-01T00-00-00+00-00.json", nb=None)]), warehouse)
    locs = W.read(spark, warehouse, "location_dim").collect()
    assert len(locs) == 1
    assert W.read(spark, warehouse, W.FACTS).count() == 2


def test_rejects_are_written_with_reason(spark, warehouse):
    rows = [
        row("u1", "b1", city=None),
        row("u2", "b1", month=0),
        row(None, "b1"),
        row("u4", "b1", typ=None),
        row("u5", "b1"),
    ]
    star.load_star(spark, clean_rows(spark, rows), warehouse)
    star.load_star(spark, clean_rows(spark, rows), warehouse)
    stored = spark.read.parquet(W.path(warehouse, W.REJECTED)).collect()
    assert sorted((r["url"] or "", r["reason"]) for r in stored) == [("", "url"), ("u1", "city"), ("u2", "month"), ("u4", "type")]
    assert W.read(spark, warehouse, W.FACTS).count() == 1


@settings(max_examples=8, deadline=None)
@given(values=st.lists(st.integers(min_value=0, max_value=20), min_size=0, max_size=60), parts=st.integers(1, 7))
def test_number_rows_is_a_gap_free_ranking(spark, values, parts):
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "v int, i int").repartition(parts)
    out = number_rows(df, ["v"], 100, partitions=parts).collect()
    ids = sorted(r["id"] for r in out)
    assert ids == list(range(101, 101 + len(values)))
    by_id = sorted(out, key=lambda r: r["id"])
    assert [r["v"] for r in by_id] == sorted(values)


def test_rank_within_groups(spark):
    df = spark.createDataFrame([("a", 3), ("a", 1), ("b", 5), ("a", 2), ("b", 4)], "g string, v int")
    got = sorted((r["g"], r["v"], r["rank"]) for r in rank_within(df, "g", [F.col("v").desc()]).collect())
    assert got == [("a", 1, 3), ("a", 2, 2), ("a", 3, 1), ("b", 4, 2), ("b", 5, 1)]


def test_new_members_against_partial_dimension(spark):
    clean = clean_rows(spark, [row("u", "b", typ=t) for t in ["studio", "apartment", "duplex/triplex", "studio"]])
    stored = spark.createDataFrame([(1, "apartment"), (7, "Villa")], schemas.TYPE_DIM)
    got = sorted(tuple(r) for r in star.new_type_members(clean, stored).collect())
    assert got == [(8, "duplex/triplex"), (9, "studio")]
    dates = clean_rows(spark, [row("u", "b", year=y, month=m) for y, m in [(2023, 12), (2024, 1), (2024, 1), (2024, 12), (2024, 13)]])
    empty = spark.createDataFrame([], schemas.DATE_DIM)
    assert sorted(r["id"] for r in star.new_date_members(dates, empty).collect()) == [202312, 202401, 202412]


def test_number_rows_spreads_a_hot_key(spark):
    # One value holds a third of the rows.
    rows = [(7, i) for i in range(3000)] + [(i % 500, i) for i in range(6000)]
    df = spark.createDataFrame(rows, "v int, i int")
    numbered = number_rows(df, ["v"], 0, partitions=6)
    ids = [r["id"] for r in numbered.select("id").collect()]
    assert sorted(ids) == list(range(1, 9001))
    sizes = [r["count"] for r in numbered.groupBy(F.spark_partition_id().alias("p")).count().collect()]
    assert len(sizes) == 6 and max(sizes) <= 2 * (9000 / 6)


def test_warehouse_as_catalog_tables(spark, small_dir, tmp):
    wh = W.bootstrap(spark, small_dir, f"{tmp}/wh")
    clean = clean_rows(spark, [row("u-new", "2024-05-01T00-00-00+00-00.json", city="Nouvelle Ville")])
    star.load_star(spark, clean, wh)
    names = W.register_catalog(spark, wh, "listings_dw_test")
    assert "listings_dw_test.property_facts" in names
    via_sql = spark.sql("SELECT count(*) FROM listings_dw_test.property_facts").first()[0]
    assert via_sql == W.read(spark, wh, W.FACTS).count()
    cities = spark.sql(
        "SELECT l.city FROM listings_dw_test.property_facts f JOIN listings_dw_test.location_dim l ON f.location_id = l.id "
        "WHERE f.url = 'u-new'"
    ).collect()
    assert [r[0] for r in cities] == ["Nouvelle Ville"]


def test_daily_refresh_rerun_adds_nothing(spark, small_dir, tmp):
    from immolake.plans import jobs

    wh = W.bootstrap(spark, small_dir, f"{tmp}/wh")
    day = jobs.latest_day(spark, small_dir)
    first = jobs.daily_refresh(spark, small_dir, day=day, warehouse=wh, clean_root=f"{tmp}/clean").count()
    stored = W.read(spark, wh, W.FACTS).count()
    again = jobs.daily_refresh(spark, small_dir, day=day, warehouse=wh, clean_root=f"{tmp}/clean").count()
    assert first > 0 and again == 0
    assert W.read(spark, wh, W.FACTS).count() == stored


def test_rerun_after_a_crash_between_dimensions_and_facts(spark, warehouse):
    batch = clean_rows(spark, [row("u1", "b1"), row("u2", "b1", city="Oujda"), row("u3", "b2", typ="studio")])
    accepted, _ = star.load_rejects(batch)
    star.append_dimensions(spark, accepted, warehouse)  # the facts append never ran
    assert W.read(spark, warehouse, W.FACTS).count() == 0
    loaded = star.load_star(spark, batch, warehouse)
    assert sorted(r["id"] for r in loaded.collect()) == [1, 2, 3]
    assert star.load_star(spark, batch, warehouse).count() == 0
    assert W.read(spark, warehouse, "location_dim").count() == 2
