"""Remove every string of some length that occurs more than once in a corpus.

Documents are dealt to shards, and a string is named by its bytes' digest
wherever shards have to agree on it:

1. Every string holds an anchor, chosen by its own bytes alone, so equal
   strings have equal anchors.  Shards compare the short strings at their
   anchors, and the stretches around them.  Most text has no partner at all, or only whole
   equal stretches, and is settled here.
2. What is left goes into one suffix array per shard.  Common prefixes show
   which strings are equal inside the shard, and each distinct string is compared with those of the
   other shards by binary search in their sorted digests.
3. Each shard marks and cuts its repeated strings.

Between the steps only digests travel, once per shard: a passage found in a
third of all documents weighs no more than one entry for each shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from immolake.llm.suffix_arrays import common_prefixes, suffix_array, words_at
from immolake.llm.texts import mixed, ragged, steps, stored, text_bytes
from immolake.session import ship_package

SHARD_BYTES = 16 << 20
#: Text that anchors and suffix arrays cover at once: they take up to 200 bytes beside each byte of it.
STEP_BYTES = 1 << 19
_ODD = np.uint64(0x9E3779B97F4A7C15)
_EXCHANGED = "shard int, kind int, digests binary"


def _digests(words: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two independent digests of strings of at least eight bytes, given by start and length."""
    one = mixed(lengths.astype(np.uint64))
    two = one * _ODD
    last, least = starts + lengths - 8, int(lengths.min()) if len(lengths) else 8
    for at in range(0, int(lengths.max(initial=8)), 8):
        # Strings that have ended already must not depend on the longer ones beside them.
        open_ = slice(None) if at < least else np.flatnonzero(at < lengths)
        word = words[np.minimum(starts[open_] + at, last[open_])]
        one[open_] = mixed(one[open_] + word)
        next_ = (two[open_] ^ word) * _ODD
        two[open_] = next_ ^ (next_ >> np.uint64(29))
    return one, mixed(two)


def _string_digests(words: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Two independent digests of the string of ``length`` bytes from every position.

    Digests of strings twice as long follow from those of both halves; two
    overlapping strings make up the full length.
    """
    found = []
    for salt in (_ODD, np.uint64(0xD6E8FEB86659FD93)):
        digest, known = mixed(words ^ salt), 8
        while known < length:
            step = min(known, length - known)
            joined = digest * salt
            joined[:-step] += digest[step:]
            digest, known = mixed(joined), known + step
        found.append(digest)
    return found[0], found[1]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of ``width`` values from each position on."""
    blocks = np.full((-(-len(values) // width) + 1) * width, np.iinfo(values.dtype).max, values.dtype)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    rest = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(rest[: len(values)], ahead[width - 1 : width - 1 + len(values)])


class _Anchors:
    """Anchors of some texts, with the strings of ``length`` bytes that each one answers for."""

    def __init__(self, texts: pa.Array, length: int):
        self.flat, self.bounds = text_bytes(texts)
        self.words = words_at(self.flat)
        self.length = length
        width = length * 5 // 8
        size = len(self.flat)
        # The smallest hash in the first part of a string marks its anchor; the leftmost of equal ones counts.
        marks = (self.words * _ODD) & np.uint64(0xFFFFFFFF00000000) | np.arange(size, dtype=np.uint64)
        owner = (_sliding_minimum(marks, width) & np.uint64(0xFFFFFFFF)).astype(np.int64) if size else np.zeros(0, np.int64)
        sizes = np.diff(self.bounds)
        starts = ragged(self.bounds[:-1], np.maximum(sizes - length + 1, 0))
        owner = owner[starts]
        first = np.ones(len(starts), bool)
        first[1:] = (owner[1:] != owner[:-1]) | (starts[1:] != starts[:-1] + 1)
        at = np.flatnonzero(first)
        self.low = starts[at]
        self.high = starts[np.append(at[1:], len(starts)) - 1] if len(at) else at
        anchor = owner[at]
        core = np.full(len(at), length - width + 1)
        self.core, self.core_bucket = _digests(self.words, anchor, core)
        stretch = self.high - self.low + length
        one, two = _digests(self.words, self.low, stretch)
        # Stretches are equal only if their anchors stand at the same place.
        place = (anchor - self.low).astype(np.uint64) * _ODD
        self.stretch, self.stretch_bucket = mixed(one + place), mixed(two + place)

    def strings(self, chosen: np.ndarray) -> np.ndarray:
        """Starts of all strings that the chosen anchors answer for."""
        return ragged(self.low[chosen], self.high[chosen] - self.low[chosen] + 1)


def _packed(bucket: np.ndarray, columns: list[np.ndarray], buckets: int) -> Iterator[tuple[int, bytes]]:
    """Rows of 64-bit columns as bytes, one string of bytes per bucket."""
    part = (bucket % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    rows = np.stack([c[order] for c in columns], axis=1) if len(order) else np.zeros((0, len(columns)), np.uint64)
    ends = np.cumsum(np.bincount(part, minlength=buckets))
    for i, (a, b) in enumerate(zip(np.append(0, ends[:-1]), ends)):
        if b > a:
            yield i, rows[a:b].tobytes()


def _unpacked(column: pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """All rows of a column of packed bytes, and the row of the table that each came from."""
    values = column.to_pylist()
    rows = np.frombuffer(b"".join(values), np.uint64).reshape(-1, width)
    return rows, np.repeat(np.arange(len(values)), [len(v) // (8 * width) for v in values])


def _answers(shards: np.ndarray, digests: np.ndarray, kind: int) -> Iterator[dict]:
    """Digests for each shard, as rows to send back."""
    order = np.lexsort((digests, shards))
    shards, digests = shards[order], digests[order]
    cuts = np.flatnonzero(np.diff(shards, prepend=-1))
    for a, b in zip(cuts, np.append(cuts[1:], len(shards))):
        yield {"shard": int(shards[a]), "kind": kind, "digests": np.unique(digests[a:b]).tobytes()}


_ANSWERS = pa.schema([("shard", pa.int32()), ("kind", pa.int32()), ("digests", pa.binary())])
_SENT = pa.schema([("bucket", pa.int32()), ("kind", pa.int32()), ("shard", pa.int32()), ("rows", pa.binary())])
#: What shards send: cores of anchors (with smallest and largest stretch), stretches, and single strings.
CORE, STRETCH, STRING = 0, 1, 2


def _repeated(digests: np.ndarray, often: np.ndarray) -> np.ndarray:
    """Which digests occur more than once over all shards; ``often`` marks those repeated inside their own shard."""
    ranked = np.sort(digests)
    found = np.searchsorted(ranked, digests, "right") - np.searchsorted(ranked, digests, "left")
    several = np.unique(digests[often])
    return (found > 1) | np.isin(digests, several)


def _merge(table: pa.Table) -> pa.Table:
    """Find what several shards hold, and tell each of them."""
    kind = table.column("kind")[0].as_py()
    shard_of = table.column("shard").to_numpy()
    rows, source = _unpacked(table.column("rows"), 4 if kind == CORE else 2)
    shards, digests = shard_of[source], rows[:, 0]
    repeated = _repeated(digests, rows[:, 1] > 1)
    if kind == CORE:
        # A core in several different stretches has to be looked at string by string.
        names, at = np.unique(digests, return_inverse=True)
        low, high = np.full(len(names), np.iinfo(np.uint64).max), np.zeros(len(names), np.uint64)
        np.minimum.at(low, at, rows[:, 2])
        np.maximum.at(high, at, rows[:, 3])
        repeated &= (low != high)[at]
    out = list(_answers(shards[repeated], digests[repeated], kind))
    if kind == STRETCH:
        # One shard stands for all that hold an equal stretch.
        _, first = np.unique(digests, return_index=True)
        first = first[repeated[first]]
        out += _answers(shards[first], digests[first], kind + 10)
    return pa.Table.from_pylist(out, _ANSWERS)


def _counted(digests: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct digests, how often each occurs, and the first entry of each."""
    names, first, counts = np.unique(digests, return_index=True, return_counts=True)
    return names, counts.astype(np.uint64), first


def _known(table: pa.Table, kind: int) -> np.ndarray:
    """Sorted digests of one kind that a shard was told."""
    values = [d for k, d in zip(table.column("kind").to_pylist(), table.column("digests").to_pylist()) if k == kind]
    return np.sort(np.frombuffer(b"".join(values), np.uint64))


def _among(digests: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Binary search of digests in sorted ones."""
    if not len(known):
        return np.zeros(len(digests), bool)
    return known[np.minimum(np.searchsorted(known, digests), len(known) - 1)] == digests


def _open_strings(anchors: _Anchors, told: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Anchors whose strings are all repeated, and those whose strings must be compared one by one."""
    settled = _among(anchors.stretch, _known(told, STRETCH))
    speaks = _among(anchors.stretch, _known(told, STRETCH + 10))
    mixed_core = _among(anchors.core, _known(told, CORE))
    # Of equal stretches in these texts, one speaks for all.
    once = np.zeros(len(settled), bool)
    once[np.unique(anchors.stretch, return_index=True)[1]] = True
    return settled, mixed_core & (~settled | speaks & once)


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Cut every byte covered by a string of ``length`` bytes that also starts anywhere else in the corpus.

    ``docs`` needs ``text``; strings never cross documents, may overlap, and are judged
    on the input.  NULL texts count as empty.  Returns all columns of
    ``docs``, with ``text`` cut at whole characters (a character that is only partly
    covered stays), and adds ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed runs), ``kept_sha256`` (of the remaining bytes, cut exactly) and
    ``spans`` (start and end bytes of the runs).  Columns of those names in
    ``docs`` are replaced.  Rows may repeat; each counts as a document, so both copies are cut.
    """
    spark = docs.sparkSession
    ship_package(spark)
    added = ["n_bytes", "n_removed", "n_spans", "kept_sha256", "spans"]
    docs = docs.drop(*added).withColumn("text", F.coalesce("text", F.lit("")))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = total // SHARD_BYTES + 1
    buckets = shards // 4 + 1
    # The text itself deals documents out: no other column is sure to tell rows apart.
    dealt = docs.withColumn("_shard", F.pmod(F.xxhash64(*[c for c in ("doc_id",) if c in docs.columns], "text"), F.lit(shards)).cast("int"))

    def send(kind: int, shard: int, bucket: np.ndarray, columns: list[np.ndarray]) -> list[dict]:
        return [{"bucket": b, "kind": kind, "shard": shard, "rows": rows} for b, rows in _packed(bucket, columns, buckets)]

    def find_anchors(texts: pa.Table) -> pa.Table:
        found = []
        for batch in steps(texts.to_batches(), size=STEP_BYTES):
            anchors = _Anchors(batch.column("text"), length)
            found.append((anchors.core, anchors.core_bucket, anchors.stretch, anchors.stretch_bucket))
        core, core_bucket, stretch, stretch_bucket = map(np.concatenate, zip(*found))
        if not len(core):
            return pa.Table.from_pylist([], _SENT)
        number = texts.column("_shard")[0].as_py()
        by_core = np.lexsort((stretch, core))
        heads = np.flatnonzero(np.diff(core[by_core], prepend=core[by_core[0]] ^ _ODD) != 0)
        ends = np.append(heads[1:], len(core)) - 1
        first, last = by_core[heads], by_core[ends]
        columns = [core[first], (ends - heads + 1).astype(np.uint64), stretch[first], stretch[last]]
        out = send(CORE, number, core_bucket[first], columns)
        names, counts, first = _counted(stretch)
        out += send(STRETCH, number, stretch_bucket[first], [names, counts])
        return pa.Table.from_pylist(out, _SENT)

    def find_strings(left: pa.Table, told: pa.Table) -> pa.Table:
        found = []
        for batch in steps(left.to_batches(), size=STEP_BYTES):
            anchors = _Anchors(batch.column("text"), length)
            _, chosen = _open_strings(anchors, told)
            low, high = anchors.low[chosen], anchors.high[chosen]
            if not len(low):
                continue
            # All open stretches, end to end, with overlapping ones as one; only the strings
            # that an anchor answers for count as places.
            first = np.append(True, low[1:] >= high[:-1] + length)
            begin, end = low[first], high[np.append(first[1:], True)] + length
            sizes = end - begin
            words = words_at(anchors.flat[ragged(begin, sizes)])
            moved = (np.cumsum(sizes) - sizes - begin)[np.cumsum(first) - 1]
            starts = ragged(low + moved, high - low + 1)
            order = suffix_array(words, length)
            group = np.empty(len(order), np.int64)
            group[order] = np.cumsum(common_prefixes(words, order, sizes) < length)
            _, first, counts = np.unique(group[starts], return_index=True, return_counts=True)
            one, two = (digest[starts[first]] for digest in _string_digests(words, length))
            found.append((one, two, counts))
        if not found:
            return pa.Table.from_pylist([], _SENT)
        one, two, counts = map(np.concatenate, zip(*found))
        names, first, at = np.unique(one, return_index=True, return_inverse=True)
        counts = np.bincount(at, weights=counts).astype(np.uint64)
        return pa.Table.from_pylist(send(STRING, left.column("_shard")[0].as_py(), two[first], [names, counts]), _SENT)

    def cut(left: pa.Table, told: pa.Table) -> pa.Table:
        parts = []
        for batch in steps(left.drop_columns(["_shard"]).to_batches(), size=STEP_BYTES):
            anchors = _Anchors(batch.column("text"), length)
            settled, chosen = _open_strings(anchors, told)
            starts = anchors.strings(chosen & ~settled)
            if len(starts):
                starts = starts[_among(_string_digests(anchors.words, length)[0][starts], _known(told, STRING))]
            low = np.concatenate([anchors.low[settled], starts])
            high = np.concatenate([anchors.high[settled], starts]) + length
            change = np.bincount(low, minlength=len(anchors.flat) + 1) - np.bincount(high, minlength=len(anchors.flat) + 1)
            parts.append(_cut_texts(batch, anchors, np.cumsum(change)[:-1] > 0))
        return pa.concat_tables(parts) if parts else output.empty_table()

    exchange = "bucket int, kind int, shard int, rows binary"
    merge = lambda sent: sent.groupBy("bucket", "kind").applyInArrow(_merge, _EXCHANGED)
    by_shard = lambda df, key: df.groupBy(key)
    told = stored(merge(by_shard(dealt.select("text", "_shard"), "_shard").applyInArrow(find_anchors, exchange)), "anchors")
    open_ = by_shard(dealt.select("text", "_shard"), "_shard").cogroup(by_shard(told, "shard")).applyInArrow(find_strings, exchange)
    answers = stored(told.union(merge(open_)), "strings")
    schema = StructType(
        [
            *docs.schema.fields,
            *[StructField(c, LongType()) for c in added[:3]],
            StructField("kept_sha256", StringType()),
            StructField("spans", ArrayType(LongType())),
        ]
    )
    output = to_arrow_schema(schema)
    return by_shard(dealt, "_shard").cogroup(by_shard(answers, "shard")).applyInArrow(cut, schema)


def _cut_texts(batch: pa.RecordBatch, anchors: _Anchors, covered: np.ndarray) -> pa.Table:
    """The batch with covered bytes cut from its texts, and what was cut."""
    bounds, flat = anchors.bounds, anchors.flat
    starts = np.flatnonzero(np.diff(covered.astype(np.int8), prepend=0) == 1)
    edges = np.diff(covered.astype(np.int8), append=0) == -1
    ends = np.flatnonzero(edges) + 1
    texts, rows = batch.column("text").to_pylist(), []
    # Runs that touch across two documents are split at the border.
    inner = bounds[1:-1][(bounds[1:-1] < len(flat)) & (bounds[1:-1] > 0)]
    inner = np.unique(inner[covered[inner] & covered[inner - 1]]) if len(inner) else inner
    starts, ends = np.sort(np.append(starts, inner)), np.sort(np.append(ends, inner))
    first, last = np.searchsorted(starts, bounds[:-1]), np.searchsorted(starts, bounds[1:])
    for i, text in enumerate(texts):
        a, b = bounds[i], bounds[i + 1]
        spans = np.stack([starts[first[i] : last[i]], ends[first[i] : last[i]]], axis=1) - a
        data = flat[a:b]
        kept = data[~covered[a:b]].tobytes() if len(spans) else data.tobytes()
        if len(spans):
            keep = ~covered[a:b]
            letter = np.cumsum((data & 0xC0) != 0x80) - 1
            text = data[np.bincount(letter, weights=keep)[letter] > 0].tobytes().decode()
        rows.append((text, b - a, int((spans[:, 1] - spans[:, 0]).sum()), len(spans), hashlib.sha256(kept).hexdigest(), spans.ravel()))
    text, size, removed, count, digest, spans = zip(*rows)
    table = pa.Table.from_batches([batch])
    table = table.set_column(table.column_names.index("text"), "text", pa.array(text, pa.string()))
    for name, values, kind in (
        ("n_bytes", size, pa.int64()),
        ("n_removed", removed, pa.int64()),
        ("n_spans", count, pa.int64()),
        ("kept_sha256", digest, pa.string()),
        ("spans", spans, pa.list_(pa.int64())),
    ):
        table = table.append_column(name, pa.array(values, kind))
    return table
