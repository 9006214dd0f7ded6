"""Helpers shared by the corpus operators: document columns, shared storage, bounded text batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immolake.session import scratch_path

#: Text that one vectorised step takes at once; several arrays of 8 bytes per text byte must fit beside it.
STEP_BYTES = 2 << 20
#: Bits of the filter in ``split_by``: 2 MB, however many rows there are.
FILTER_BITS = 1 << 24


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored documents: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def id_and_text(docs: DataFrame) -> DataFrame:
    """Only ``doc_id`` and ``text``, with an empty text for NULL."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Later stages then start from files that every executor can reach, so a
    lost executor costs no recomputation of what came before.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def split_by(rows: DataFrame, wanted: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """Rows whose ``column`` may be among those of ``wanted``, and rows for which it surely isn't.

    A bitmap of hashed values goes to every task, so rows are told apart
    where they are read.  A join then only has to move the first part.
    """
    bit = F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))
    block, place = F.shiftright(bit, 15), bit.bitwiseAND(F.lit((1 << 15) - 1))
    bits = wanted.select(block.alias("_block"), place.alias("_place")).repartition("_block")
    known = bits.groupBy("_block").agg(F.bitmap_construct_agg("_place").alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", (F.shiftright(place, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.getbit(byte, place.bitwiseAND(F.lit(7)).cast("int")) == 1, F.lit(False))
    marked = rows.join(F.broadcast(known), block == F.col("_block"), "left").withColumn("_found", found).drop("_block", "_bits")
    return marked.where("_found").drop("_found"), marked.where("not _found").drop("_found")


def chosen(rows: DataFrame, wanted: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is among those of ``wanted``."""
    return split_by(rows, wanted, column)[0].join(wanted, column, "left_semi")


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text starts (one more entry than texts)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    flat = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return flat[offsets[0] : offsets[-1]], offsets - offsets[0]


def steps(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds at most ``size`` bytes of text, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, starts = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            end = int(np.searchsorted(starts, starts[at] + size, "right")) - 1
            end = min(max(end, at + 1), batch.num_rows)
            yield batch.slice(at, end - at)
            at = end


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices ``start, start + 1, ...`` of every run, one run after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)


def mixed(x: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit hash of unsigned 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
