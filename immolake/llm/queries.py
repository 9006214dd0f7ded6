"""Corpus jobs over stored tables: each takes a session and the folder that holds them."""

from __future__ import annotations

import os
import uuid
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immolake.llm import (
    curve_packing,
    language_id,
    merkle_manifest,
    paragraph_dedup,
    piece_sampling,
    repeated_strings,
    similarity_join,
    threshold_topk,
    token_files,
    toxicity_grammar,
    url_templates,
    whitening,
)
from immolake.llm.digest_index import DigestIndex
from immolake.llm.texts import documents
from immolake.session import scratch_path

#: Rules of the url filter, as host and start of path.
BLOCKED = ["net/", "example.com/de/"]
ALLOWED = ["example.net/en/", "org/fr/"]


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's host, path, fitting rule and verdict.

    A page's path ends in the id of the document taken from it, so the
    quality labels of documents tell good pages from bad ones.
    """
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").groupBy("doc_id").agg((1 - F.max("quality")).alias("bad"))
    number = F.expr("try_cast(regexp_extract(url, '/([0-9]+)[^/?#0-9]*/?([?#].*)?$', 1) as bigint)")
    labelled = pages.withColumn("doc_id", number).join(labels, "doc_id", "left")
    return url_templates.judge_urls(labelled, BLOCKED, ALLOWED)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in training sequences of 4096 tokens, similar documents side by side."""
    return curve_packing.pack(documents(spark, tables_dir), _tokenizer("word_bpe_49k.json"), end_id=2)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labels outside the held-out quarter."""
    docs = documents(spark, tables_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    model = toxicity_grammar.fit_to_labels(docs, labels)
    return toxicity_grammar.score(docs.select("doc_id", "text"), model).select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.3).cast("int").alias("predicted"),
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth embedding."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select(
        "vec_id", threshold_topk.whole_components("embedding").alias("vector")
    )
    return threshold_topk.nearest(vectors, vectors.where("vec_id % 50 = 0"), k=5).select(
        "query_id", "rank", "vec_id", "score"
    )


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the copy that stays, from a new digest index of all texts."""
    docs = documents(spark, tables_dir)
    index = DigestIndex(spark, f"text_digests_{uuid.uuid4().hex}")
    index.add(docs)
    return index.annotate(docs)


def token_file_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents to ORC files, and list from them where each document lies."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(documents(spark, tables_dir), path, _tokenizer("byte_bpe_50k.json"))
    return token_files.token_positions(spark, path)


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their word pairs."""
    return similarity_join.near_duplicates(documents(spark, tables_dir), size=2, percent=80)


def repeated_strings_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document keeps once strings of 400 bytes that occur elsewhere are cut."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    return repeated_strings.remove_repeats(docs, length=400).drop("text", "spans")


def repeated_paragraphs_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the paragraphs and passages that an earlier one holds already."""
    return paragraph_dedup.remove_repeated_paragraphs(documents(spark, tables_dir))


def sampled_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A sampled segmentation of every document, and the text decoded from it."""
    model = _tokenizer("piece_bpe_32k.model")
    return piece_sampling.decode(piece_sampling.encode_sampled(documents(spark, tables_dir), model), model)


def manifest_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest of all documents, checked after the texts of a third of them were lower-cased, as an audit of tampering would."""
    docs = documents(spark, tables_dir)
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    lowered = F.translate("text", ascii_uppercase, ascii_lowercase)
    changed = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, F.lit(False))
    leaf = merkle_manifest.digest_of(*fields, F.col("text"))
    tampered = F.when(changed, merkle_manifest.digest_of(*fields, lowered)).otherwise(F.col("leaf"))
    rows = docs.withColumn("leaf", leaf).withColumn("tampered", tampered)
    return merkle_manifest.prove(rows, tree="lang", order="doc_id")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along its 32 largest principal components, each scaled to unit variance."""
    entry = F.transform("embedding", lambda c: c.cast("double"))
    finite = ~F.exists(entry, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").where(finite)
    whole = F.transform(entry, lambda c: F.floor(64 * c) + 1_000_000)
    return whitening.whiten(vectors.select("vec_id", whole.alias("vector")), "vec_id", "vector")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the stored languages outside the held-out quarter."""
    docs = documents(spark, tables_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = language_id.fit(docs.where(~held_out))
    return language_id.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
