"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame.  All
but the last return the columns of ``documents``; each is written as Parquet
and read again before the next one starts.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immolake.llm import curve_packing, repeated_strings, similarity_join, toxicity_grammar
from immolake.llm.digest_index import DigestIndex
from immolake.llm.texts import documents, split_by, stored

#: Documents that score at least this much are rejected.
TOXIC = 0.5
#: Bytes of a string that may not repeat: more than 50 words of prose take at least as many, a license line far fewer.
REPEATED_BYTES = 200


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the grammar, fitted to the stored labels, doesn't find toxic."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    model = toxicity_grammar.fit_to_labels(docs, labels)
    return toxicity_grammar.score(docs, model).where(F.col("toxicity") < TOXIC).drop("toxicity")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document per text, of those that a new digest index doesn't hold yet."""
    index = DigestIndex(spark, f"corpus_digests_{uuid.uuid4().hex}")
    new = stored(index.take_new(docs), "new-texts")
    index.add(new)
    return new


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document per group of near copies."""
    groups = similarity_join.near_duplicates(docs)
    dropped = groups.where(~F.col("kept")).select("doc_id").distinct()
    doubtful, kept = split_by(docs, dropped, "doc_id")
    return doubtful.join(dropped, "doc_id", "left_anti").select(*docs.columns).union(kept.select(*docs.columns))


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the long strings that several of them share."""
    cut = repeated_strings.remove_repeats(docs, length=REPEATED_BYTES)
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each document lies in training sequences of 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return curve_packing.pack(docs, tokenizer, end_id=2)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near-duplicate removal", drop_near_copies),
    ("repeated string removal", cut_repeated_strings),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
