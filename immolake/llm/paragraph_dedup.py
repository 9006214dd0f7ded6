"""Remove paragraphs that near-copies of earlier ones repeat, found by MinHash banding.

Paragraphs are lines, and also passages of fixed length that start at anchors
chosen by their own words.  A passage copied into the middle of other text
thus shares whole paragraphs with its source.  Lines collide in any of
several bands of minwise tokens and are confirmed by exact Jaccard
similarity; passages must be equal.  Of each connected component the first
paragraph stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from immolake.llm.components import components
from immolake.llm.nodes import crowds, missed_links, node_pairs
from immolake.llm.shingles import minwise, one_bit_sketches, set_digests, shingles, words
from immolake.llm.texts import chosen, mixed, split_by, steps, stored, text_bytes
from immolake.session import ship_package

SHINGLE = 5
#: 16 bands of 3 tokens find a pair of similarity 0.8 with probability 0.99999.
BANDS, TOKENS = 16, 3
#: Shorter lines (headings, list items, license lines, set phrases) may repeat.
LEAST_WORDS = 32
#: Every run of 50 words holds an anchored passage of 32 words.
PASSAGE, WINDOW = 32, 19

_UNITS = "doc_id bigint, text_key bigint, start bigint, end bigint, id bigint"


def _lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All lines, the text each belongs to, and its first byte in that text."""
    lists = pc.split_pattern(texts, "\n")
    counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    lines = lists.flatten()
    _, bounds = text_bytes(lines)
    _, text_bounds = text_bytes(texts)
    text = np.repeat(np.arange(len(texts)), counts)
    # Each line but the last of a text is followed by one byte that belongs to no line.
    return lines, text, bounds[:-1] + np.arange(len(lines)) - text - text_bounds[:-1][text]


def _passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Digest, text, first byte and end byte of the passages at anchors."""
    hashes, text, starts, ends = words(texts)
    size = len(hashes) - PASSAGE + 1
    if size <= 0:
        return (np.zeros(0, np.int64),) * 4
    whole = text[:size] == text[PASSAGE - 1 :]
    marks = hashes[:size] >> np.uint64(1)
    lowest = np.lib.stride_tricks.sliding_window_view(np.append(marks, np.full(WINDOW - 1, 2**63, np.uint64)), WINDOW).min(axis=1)
    before = np.lib.stride_tricks.sliding_window_view(np.append(np.zeros(WINDOW - 1, np.uint64), lowest), WINDOW).max(axis=1)
    at = np.flatnonzero((marks == before) & whole)
    digest = np.zeros(len(at), np.uint64)
    for i in range(PASSAGE):
        digest = mixed(digest * np.uint64(0x9E3779B97F4A7C15) + hashes[at + i])
    _, bounds = text_bytes(texts)
    base = bounds[:-1][text[at]]
    return digest.astype(np.int64), text[at], starts[at] - base, ends[at + PASSAGE - 1] - base


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Where each paragraph lies and the digest of its content."""
    for batch in steps(batches):
        texts = batch.column("text")
        lines, text, start = _lines(texts)
        sets, counts = shingles(lines, SHINGLE)
        long = np.flatnonzero(counts > LEAST_WORDS - SHINGLE)
        size = np.diff(text_bytes(lines)[1])
        digest, p_text, p_start, p_end = _passages(texts)
        source = pa.array(np.concatenate([text[long], p_text]))
        yield pa.record_batch(
            {
                "doc_id": batch.column("doc_id").take(source),
                "text_key": batch.column("text_key").take(source),
                "start": pa.array(np.concatenate([start[long], p_start])),
                "end": pa.array(np.concatenate([(start + size)[long], p_end])),
                "id": pa.array(np.concatenate([set_digests(sets, counts)[0][long], digest])),
            }
        )


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per different line and band: its node, digest, set size, sketch and number of copies."""
    for batch in steps(batches):
        lines = _lines(batch.column("text"))[0]
        sets, counts = shingles(lines, SHINGLE)
        tokens = minwise(sets, counts, max(64, BANDS * TOKENS))
        long = np.flatnonzero(counts > LEAST_WORDS - SHINGLE)
        ids, first, copies = np.unique(set_digests(sets, counts)[0][long], return_index=True, return_counts=True)
        long = long[first]
        bits = one_bit_sketches(tokens)[long]
        nodes = []
        for band in range(BANDS):
            node = np.full(len(long), band, np.uint64)
            for i in range(TOKENS):
                node = mixed(node + tokens[long, band * TOKENS + i])
            nodes.append(node.astype(np.int64))
        repeat = lambda values: pa.array(np.tile(values, BANDS))
        yield pa.record_batch(
            {
                "node": pa.array(np.concatenate(nodes)),
                "id": repeat(ids),
                "n": repeat(counts[long].astype(np.int64)),
                "bits": repeat(bits),
                "copies": repeat(copies.astype(np.int64)),
            }
        )


def _line_sets(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Shingle sets of the lines named by ``ids``, as ``id`` and packed ``shingles``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            lines = _lines(batch.column("text"))[0]
            sets, counts = shingles(lines, SHINGLE)
            long = np.flatnonzero(counts > LEAST_WORDS - SHINGLE)
            ends = np.cumsum(counts)
            packed = [sets[ends[i] - counts[i] : ends[i]].tobytes() for i in long]
            yield pa.record_batch({"id": pa.array(set_digests(sets, counts)[0][long]), "shingles": pa.array(packed, pa.binary())})

    sets = chosen(docs.mapInArrow(pack, "id bigint, shingles binary"), ids, "id")
    return stored(sets.groupBy("id").agg(F.first("shingles").alias("shingles")), "line-sets")


def _confirmed(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Pairs of lines whose exact Jaccard similarity is high enough."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("sets_a").to_pylist(), batch.column("sets_b").to_pylist()):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    sets = _line_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    side = lambda c: sets.select(F.col("id").alias(c), F.col("shingles").alias(f"sets_{c}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "sets_a", "sets_b")
    return stored(both.mapInArrow(confirm, "a bigint, b bigint"), "line-links")


def remove_repeated_paragraphs(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Cut paragraphs that repeat an earlier one, exactly or with a Jaccard similarity of ``percent`` / 100.

    ``docs`` needs ``doc_id`` and ``text``.  Returns one row per document:
    ``doc_id``, ``text`` without the repeated paragraphs, ``n_repeated``
    (paragraphs cut) and ``repeats`` (their first and end bytes in the old text,
    overlapping ones as they are).  "Earlier" means a smaller ``doc_id``
    (NULL first), then a smaller position.  NULL texts count as empty;
    identical rows keep or lose the same paragraphs.  Lines and passages of
    fewer than ``LEAST_WORDS`` words stay, however often they repeat.
    """
    ship_package(docs.sparkSession)
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.xxhash64("text"))
    units = keyed.mapInArrow(_units, _UNITS)

    # Equal lines meet in every node; one of them is enough there.  Dealt by node, lines need not move again.
    lines = keyed.select("text").mapInArrow(_bands, "node bigint, id bigint, n bigint, bits bigint, copies bigint").repartition("node")
    pairs, crowded = node_pairs(lines.groupBy("node", "id", "n", "bits").agg(F.sum("copies").alias("copies")), percent)
    links = _confirmed(stored(pairs.distinct(), "line-pairs"), keyed, percent)
    groups = components(links)
    open_crowds = crowds(crowded, groups)
    if not open_crowds.isEmpty():
        groups = components(links.union(missed_links(open_crowds, _line_sets(keyed, open_crowds.select("id")), percent)))

    near = groups.select(F.col("node").alias("id"), "component").union(groups.select("component", "component")).distinct()
    # Most paragraphs have neither copies nor near copies; they are dropped where equal ones meet.
    equal = F.count(F.lit(1)).over(Window.partitionBy("id"))
    places = stored(
        units.join(near, "id", "left").withColumn("equal", equal).where("equal > 1 or component is not null")
        .select("doc_id", "text_key", "start", "end", F.coalesce("component", "id").alias("component")),
        "places",
    )
    place = F.struct("doc_id", "text_key", "start")
    repeated = places.groupBy("component").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("size")).where("size > 1")
    cuts = stored(
        places.join(repeated, "component")
        .where(~place.eqNullSafe(F.col("first")))
        .groupBy("doc_id", "text_key")
        .agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("repeats")),
        "cuts",
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for i, spans in enumerate(batch.column("repeats").to_pylist()):
                if spans:
                    data, kept, at = texts[i].encode(), [], 0
                    for span in spans:
                        kept.append(data[at : max(at, span["start"])])
                        at = max(at, span["end"])
                    texts[i] = b"".join([*kept, data[at:]]).decode()
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "text": pa.array(texts, pa.string()), "repeats": batch.column("repeats")})

    spans = "array<struct<start: bigint, end: bigint>>"
    none = F.array().cast(spans)
    doubtful, whole = split_by(keyed, cuts, "text_key")
    found = doubtful.join(cuts, doubtful.doc_id.eqNullSafe(cuts.doc_id) & (doubtful.text_key == cuts.text_key), "left")
    return (
        found.select(doubtful.doc_id, "text", F.coalesce("repeats", none).alias("repeats"))
        .union(whole.select("doc_id", "text", none.alias("repeats")))
        .mapInArrow(cut, f"doc_id bigint, text string, repeats {spans}")
        .select("doc_id", "text", F.size("repeats").cast("long").alias("n_repeated"), "repeats")
    )
