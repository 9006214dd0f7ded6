"""Token ids of a corpus as ORC files: run-length encoded integers, row indexes, Bloom filters on document ids.

ORC keeps integer columns run-length encoded in stripes.  Readers take
stripes in parallel, and skip those whose statistics, row index or Bloom
filter rule out the document ids asked for.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from immolake.llm.encoding import encoder
from immolake.llm.texts import id_and_text, steps
from immolake.session import ship_package

_FILE_COLUMNS = "part int, part_start bigint, doc_id bigint, tokens array<int>"


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, stripe_bytes: int = 64 << 20) -> None:
    """Encode every whole text, append ``end_id``, and write the ids in ascending ``doc_id`` order.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  NULL
    texts count as empty and hold only the end id.  Rows that share a
    ``doc_id`` stay separate, in the order of their texts; rows without one come first.  An
    empty table gives files without rows.  Each file holds one range of ids,
    and ``part`` numbers the ranges in order.
    """
    ship_package(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        for batch in steps(batches):
            ids, counts = encoder(tokenizer).encode(batch.column("text"))
            ends = np.cumsum(counts)
            ids = np.insert(ids, ends, end_id).astype(np.int32)
            bounds = np.concatenate([[0], ends + np.arange(1, len(ends) + 1)])
            yield pa.record_batch(
                {
                    "part": pa.array(np.full(len(counts), part, np.int32)),
                    "part_start": pa.array(start + bounds[:-1]),
                    "doc_id": batch.column("doc_id"),
                    "tokens": pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids)),
                }
            )
            start += int(bounds[-1])

    (
        id_and_text(docs)
        .repartitionByRange("doc_id", F.xxhash64("text"))
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(encode, _FILE_COLUMNS)
        .write.option("compression", "zstd")
        .option("orc.bloom.filter.columns", "doc_id")
        .option("orc.bloom.filter.fpp", "0.01")
        .option("orc.stripe.size", str(stripe_bytes))
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The stored rows: ``doc_id``, ``tokens``, and the range and position that each was written at.

    Filters on ``doc_id`` reach the files, which skip stripes and row groups by their metadata.
    """
    return spark.read.schema(_FILE_COLUMNS).orc(path)


def token_positions(spark: SparkSession, path: str) -> DataFrame:
    """Per document, from the files: ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32``.

    The checksum covers the ids as little-endian unsigned 32-bit integers.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("tokens")
            ids = lists.flatten().to_numpy().astype("<u4", copy=False)
            counts = np.diff(lists.offsets.to_numpy()).astype(np.int64)
            ends = np.cumsum(counts)
            sums = [zlib.crc32(ids[e - n : e]) for e, n in zip(ends, counts)]
            yield pa.record_batch(
                {
                    "part": batch.column("part"),
                    "part_start": batch.column("part_start"),
                    "doc_id": batch.column("doc_id"),
                    "n_tokens": pa.array(counts),
                    "ids_crc32": pa.array(sums, pa.int64()),
                }
            )

    rows = read_token_files(spark, path).mapInArrow(
        measure, "part int, part_start bigint, doc_id bigint, n_tokens bigint, ids_crc32 bigint"
    )
    # One row per file: what its range holds, and so where the next one starts.
    sizes = (
        spark.read.schema(_FILE_COLUMNS).orc(path)
        .groupBy("part")
        .agg(F.sum(F.size("tokens").cast("long")).alias("part_tokens"))
        .withColumn("before", F.sum("part_tokens").over(Window.orderBy("part")) - F.col("part_tokens"))
    )
    return rows.join(sizes, "part").select(
        "doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "ids_crc32"
    )
