"""Read the stored tables of a folder by name, each with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from immolake import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored table as a DataFrame.

    Tables with a declared schema are read with it, so a file that drifts
    from the expected types fails at the scan instead of deep in a job.
    """
    reader = spark.read
    schema = schemas.TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))
