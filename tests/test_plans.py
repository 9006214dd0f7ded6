"""Physical-plan checks: cleaning stays narrow, dimension joins broadcast, scans are pruned."""

from immolake.operators import conform, market
from immolake.plans import jobs
from immolake.sources.tables import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_is_one_narrow_stage_without_python(spark, small_dir):
    for df in (
        conform.clean_source_a(read_table(spark, small_dir, "listings_a_raw")),
        conform.clean_source_b(read_table(spark, small_dir, "listings_b_raw")),
    ):
        p = plan(df)
        assert "Exchange" not in p
        assert "Python" not in p and "ArrowEval" not in p
        assert "WholeStageCodegen" in p or "*(" in p


def test_fact_analytics_broadcast_dimensions(spark, small_dir):
    p = plan(jobs.market_price_per_m2(spark, small_dir))
    assert "BroadcastHashJoin" in p
    assert "SortMergeJoin" not in p


def test_scan_reads_only_needed_columns(spark, small_dir):
    df = market.seller_share(read_table(spark, small_dir, "listings_a_raw"))
    p = df._jdf.queryExecution().executedPlan().toString()
    assert "attributes" not in p.split("ReadSchema")[1].split("\n")[0]


def test_parallel_numbering_has_no_global_row_number(spark):
    from immolake.operators.keys import number_rows

    df = spark.range(1000).selectExpr("id % 7 AS k", "id")
    p = plan(number_rows(df, ["k"], 0, partitions=4))
    assert "row_number" not in p.lower()


def test_page_filters_reach_the_scan_below_the_python_pass(spark, small_dir):
    p = plan(jobs.extract_cards_a(spark, small_dir))
    assert "MapInArrow" in p or "PythonMapInArrow" in p
    scan = [line for line in p.split("\n") if "FileScan parquet" in line][0]
    assert "EqualTo(source,avito)" in scan and "EqualTo(page_kind,result)" in scan
