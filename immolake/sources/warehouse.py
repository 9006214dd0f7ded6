"""The stored star schema: four dimension tables and one fact table as Parquet folders.

Facts are partitioned by ``date_id`` so month-bounded reads and the
duplicate check of a load touch only the months being loaded.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from immolake import schemas
from immolake.sources.tables import read_table, table_path

DIMENSIONS = ("date_dim", "source_dim", "type_dim", "location_dim")
FACTS = "property_facts"
REJECTED = "rejected_listings"
STAR_TABLES = DIMENSIONS + (FACTS,)


def path(warehouse: str, table: str) -> str:
    return f"{warehouse.rstrip('/')}/{table}"


BASE_FACTS = "_base_facts"


def base_fact_paths(spark: SparkSession, warehouse: str) -> list[str]:
    """Read-only fact tables linked into this warehouse as its base layer (usually none or one)."""
    try:
        return [r["value"] for r in spark.read.text(path(warehouse, BASE_FACTS)).collect()]
    except AnalysisException:
        return []


def read(spark: SparkSession, warehouse: str, table: str) -> DataFrame:
    """A stored warehouse table, columns in declared order.

    Facts are the warehouse's own appended facts plus any linked base layer.
    """
    schema = schemas.TABLES[table]
    own = spark.read.schema(schema).parquet(path(warehouse, table)).select(*schema.fieldNames())
    if table != FACTS:
        return own
    for base in base_fact_paths(spark, warehouse):
        own = own.unionByName(spark.read.schema(schema).parquet(base).select(*schema.fieldNames()))
    return own


def append(df: DataFrame, warehouse: str, table: str) -> None:
    """Append rows to a warehouse table; facts are partitioned by month."""
    if table == FACTS:
        writer = df.hint("rebalance", "date_id").write.mode("append").partitionBy("date_id")
    else:
        writer = df.write.mode("append")
    writer.parquet(path(warehouse, table))


def replace_months(facts: DataFrame, warehouse: str) -> None:
    """Replace the stored facts of every month in ``facts``; a month whose only row has no ``id`` becomes empty."""
    kept = facts.where("id is not null")
    kept.hint("rebalance", "date_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "date_id"
    ).parquet(path(warehouse, FACTS))
    # Such a write leaves months without rows as they are, so these are emptied one by one; the calendar bounds them.
    for month in facts.where("id is null").select("date_id").distinct().collect():
        kept.drop("date_id").limit(0).write.mode("overwrite").parquet(f"{path(warehouse, FACTS)}/date_id={month['date_id']}")


def create(spark: SparkSession, warehouse: str) -> None:
    """Create the five star tables empty, dimensions first; existing tables are kept."""
    for table in STAR_TABLES:
        append(spark.createDataFrame([], schemas.TABLES[table]), warehouse, table)


def bootstrap(spark: SparkSession, snapshot_dir: str, warehouse: str) -> str:
    """Seed a new warehouse folder from a snapshot folder of the five tables.

    The four dimensions (small) are copied.  The snapshot's fact table is not
    copied: it is linked as a read-only base layer, and new facts are
    appended to the warehouse's own month-partitioned folder, so seeding
    costs the same whatever the size of the stored facts.
    """
    for table in DIMENSIONS:
        append(read_table(spark, snapshot_dir, table), warehouse, table)
    append(spark.createDataFrame([], schemas.FACTS), warehouse, FACTS)
    link = spark.createDataFrame([(table_path(snapshot_dir, FACTS),)], "value string")
    link.coalesce(1).write.mode("errorifexists").text(path(warehouse, BASE_FACTS))
    return warehouse


def register_catalog(spark: SparkSession, warehouse: str, database: str) -> list[str]:
    """Expose a warehouse folder as tables of a catalog database, for SQL users.

    The dimensions become external Parquet tables over their folders, the
    appended facts an external table partitioned by ``date_id``
    (``property_facts_appended``), and ``property_facts`` a view over those
    facts plus any linked base layer.  Only metadata is written; the data
    stays where it is.  Returns the names created.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{path(warehouse, '_catalog')}'")
    names = []
    for table in DIMENSIONS:
        ddl = schemas.TABLES[table].toDDL()
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{database}`.`{table}` ({ddl}) USING parquet LOCATION '{path(warehouse, table)}'"
        )
        names.append(f"{database}.{table}")
    appended = f"`{database}`.`{FACTS}_appended`"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {appended} ({schemas.FACTS.toDDL()}) USING parquet "
        f"PARTITIONED BY (date_id) LOCATION '{path(warehouse, FACTS)}'"
    )
    spark.sql(f"ALTER TABLE {appended} RECOVER PARTITIONS")
    columns = ", ".join(f"`{c}`" for c in schemas.FACT_COLUMNS)
    parts = [f"SELECT {columns} FROM {appended}"] + [
        f"SELECT {columns} FROM parquet.`{base}`" for base in base_fact_paths(spark, warehouse)
    ]
    spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{FACTS}` AS " + " UNION ALL ".join(parts))
    names += [f"{database}.{FACTS}_appended", f"{database}.{FACTS}"]
    return names
