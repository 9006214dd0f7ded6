"""The command-line entry runs a job and writes its result."""

import pytest

from immolake.__main__ import available_jobs, main, parse_options


def test_jobs_are_listed():
    names = available_jobs()
    assert "market_price_per_m2" in names and "daily_refresh" in names
    assert "latest_day" not in names


def test_options_parse():
    assert parse_options(["day=2025-01-01", "top=10", "lo=1.5"]) == {"day": "2025-01-01", "top": 10, "lo": 1.5}
    with pytest.raises(SystemExit):
        parse_options(["day"])


def test_runs_a_job_to_parquet(spark, small_dir, tmp):
    out = f"{tmp}/out"
    main(["market_price_per_m2", small_dir, "--out", out])
    assert spark.read.parquet(out).count() > 0
