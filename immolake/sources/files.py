"""Batch files: raw listings as JSON, clean batches as Parquet, exports as CSV.

Every writer is partitioned by batch, so one run writes many batches in
parallel and overwrites only the batch folders it produces (dynamic
partition overwrite); other batches in the same folder are kept.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from immolake import schemas


def clustered(df: DataFrame, *cols: str) -> DataFrame:
    """Group rows of a partitioned write by its partition columns.

    The ``rebalance`` hint lets adaptive execution coalesce small partitions
    and split a skewed one (a batch holding a large share of rows) over
    several tasks, so each batch folder gets few, well-sized files.
    """
    return df.hint("rebalance", *cols)


def source_root(root: str, source: str) -> str:
    return f"{root.rstrip('/')}/{source}"


def batch_name(batch_file):
    """The batch folder name: the batch file name without ``.json``."""
    return F.regexp_replace(batch_file, r"\.json$", "")


def write_clean_batches(clean: DataFrame, root: str, source: str) -> str:
    """Write clean rows as one Parquet folder per raw batch, replacing those batches."""
    path = source_root(root, source)
    (
        clustered(clean, "batch_file")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_file")
        .parquet(path)
    )
    return path


def write_batches(df: DataFrame, path: str) -> str:
    """Write rows as Parquet partitioned by ``batch_file``, replacing only the batches written."""
    (
        clustered(df, "batch_file")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_file")
        .parquet(path)
    )
    return path


def replace_partitions(df: DataFrame, path: str, column: str) -> str:
    """Write rows as Parquet partitioned by ``column``, replacing only the partitions written."""
    writer = clustered(df, column).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(column).parquet(path)
    return path


def read_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Stored Parquet rows, or none where nothing has been written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_clean_batches(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.CLEAN_BATCH).parquet(path).select(*schemas.CLEAN_BATCH.fieldNames())


def write_raw_batches(raw: DataFrame, root: str, source: str) -> str:
    """Write raw listings as UTF-8 JSON Lines, one folder per source and batch.

    Batches are overwritten as a whole; an empty input writes nothing.
    """
    path = source_root(root, source)
    (
        clustered(raw, "batch_file")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("encoding", "UTF-8")
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss")
        .partitionBy("batch_file")
        .json(path)
    )
    return path


def read_raw_batches(spark: SparkSession, path: str, schema, layout: str = "lines") -> DataFrame:
    """Raw JSON batches with a declared schema.

    ``layout="lines"`` reads JSON Lines (what ``write_raw_batches`` writes,
    splittable); ``layout="array"`` reads one JSON array per file, the
    crawler's export format, where each file is read whole by one task.
    """
    if layout not in ("lines", "array"):
        raise ValueError("layout must be 'lines' or 'array'")
    fields = [StructField(f.name, StringType()) if f.name == "attributes" else f for f in schema.fields]
    raw = (
        spark.read.schema(StructType(fields))
        .option("multiLine", layout == "array")
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss")
        .json(path)
    )
    return raw.withColumn("attributes", attribute_pairs("attributes")).select(*schema.fieldNames())


def read_crawler_files(spark: SparkSession, path: str) -> DataFrame:
    """Files as a crawler wrote them, whole: ``source`` (the folder a file lies in), ``path`` and ``body``."""
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    name = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    return files.select(F.try_element_at(F.split(name, "/"), F.lit(-2)).alias("source"), name.alias("path"), F.col("value").alias("body"))


def attribute_pairs(text: str) -> Column:
    """Key/value pairs of attributes stored as JSON: a list of pairs, or an object as crawlers write it."""
    pairs = F.from_json(text, "array<struct<key: string, value: string>>")
    fields = F.map_entries(F.from_json(text, "map<string, string>"))
    return F.when(F.ltrim(F.col(text)).startswith("{"), fields).otherwise(pairs)


def export_clean_csv(clean: DataFrame, root: str) -> str:
    """Export clean rows as headed UTF-8 CSV under ``<root>/<source>/<batch>/``.

    Columns are the 24 canonical ones in order; NULL is an empty field and
    an empty string is ``""``; spaces around values are kept.  Each
    exported batch folder is replaced; the write is parallel per batch.
    """
    out = clean.select(
        *schemas.CLEAN_COLUMNS,
        F.col("source").alias("_source"),
        batch_name(F.col("batch_file")).alias("_batch"),
    )
    (
        clustered(out, "_source", "_batch")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .partitionBy("_source", "_batch")
        .csv(root)
    )
    return root


def read_clean_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headed clean CSV with the 24-column schema; the header must match it."""
    return (
        spark.read.schema(schemas.CLEAN)
        .option("header", True)
        .option("enforceSchema", False)
        # Values may hold line breaks; with the separator named, carriage returns in them stay as they are.
        .option("multiLine", True)
        .option("lineSep", "\n")
        .option("encoding", "UTF-8")
        # An empty field is NULL and "" an empty text, so NULL needs a mark that no text equals.
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
        .select(*schemas.CLEAN_COLUMNS)
    )
