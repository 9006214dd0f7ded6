"""Results do not depend on the number of shuffle partitions."""

import pytest

from immolake.plans import jobs
from tests.helpers import rows_of


@pytest.mark.parametrize(
    "job",
    [jobs.value_counts, jobs.resolve_fact_keys, jobs.price_trend_by_month, jobs.numeric_summary, jobs.top_neighborhoods],
    ids=lambda j: j.__name__,
)
def test_same_result_for_any_partition_count(spark, small_dir, job):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "5", "16"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(rows_of(job(spark, small_dir)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert results[0] == results[1] == results[2]
