"""Run one job from the command line.

    spark-submit --py-files immolake.zip immolake/__main__.py daily_refresh /data/tables \\
        --option day=2025-09-17 --option warehouse=/lake/dw --out /lake/reports/refresh

or, with PySpark installed locally, ``python -m immolake JOB TABLES_DIR``.
The session comes from the environment (``spark-submit`` settings or
``spark-defaults.conf``).  With ``--out`` the result is written as Parquet;
otherwise its first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame, SparkSession

from immolake.plans import jobs


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__
        and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]
        and inspect.signature(fn).return_annotation in ("DataFrame", DataFrame)
    }


def option_value(text: str):
    """Numbers become int or float; everything else stays text."""
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def parse_options(pairs: list[str]) -> dict:
    options = {}
    for pair in pairs:
        key, sep, value = pair.partition("=")
        if not sep:
            raise SystemExit(f"--option needs key=value, got {pair!r}")
        options[key] = option_value(value)
    return options


def main(argv: list[str] | None = None) -> None:
    table = available_jobs()
    parser = argparse.ArgumentParser(prog="immolake", description="Run one listings job over a folder of tables.")
    parser.add_argument("job", choices=sorted(table))
    parser.add_argument("tables_dir")
    parser.add_argument("--out", help="write the result here as Parquet (overwrites that folder)")
    parser.add_argument("--option", action="append", default=[], help="job option as key=value")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"immolake-{args.job}").getOrCreate()
    result = table[args.job](spark, args.tables_dir, **parse_options(args.option))
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
