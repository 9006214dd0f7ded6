"""Pack documents into training sequences along a space-filling curve.

Each text becomes a vector of hashed byte trigrams, projected to a few
dimensions.  Its position on a Hilbert curve through that space is the sort
key, so neighbours on the curve, and so in a sequence, are alike.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from immolake.llm.encoding import encoder
from immolake.llm.texts import id_and_text, steps, text_bytes
from immolake.session import ship_package

DIMENSIONS = 4
BITS = 10
#: Projections of trigram frequencies lie well within this distance of 0; the few beyond it go to the border cells.
_REACH = 0.4


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Positions on the Hilbert curve of grid cells (one row per dimension, ``bits`` bits each)."""
    x = [row.astype(np.int64) for row in cells]
    n = len(x)
    for shift in range(bits - 1, 0, -1):
        bit, low = 1 << shift, (1 << shift) - 1
        for i in range(n):
            high = (x[i] & bit) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swap)
            if i:
                x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for shift in range(bits - 1, 0, -1):
        flip ^= np.where(x[n - 1] & (1 << shift), (1 << shift) - 1, 0)
    key = np.zeros_like(x[0])
    for shift in range(bits - 1, -1, -1):
        for i in range(n):
            key = (key << 1) | (((x[i] ^ flip) >> shift) & 1)
    return key


def text_cells(texts: pa.Array) -> np.ndarray:
    """Grid cells of texts: hashed trigram frequencies, projected on random signs."""
    signs = (np.random.default_rng(7).integers(0, 2, (DIMENSIONS, 1 << 16)) * 2 - 1).astype(np.float32)
    flat, bounds = text_bytes(texts)
    lengths = np.diff(bounds)
    cells = np.full((DIMENSIONS, len(lengths)), 1 << (BITS - 1), np.int64)
    full = np.flatnonzero(lengths)
    if not len(full):
        return cells
    wide = np.concatenate([flat, np.zeros(2, np.uint8)]).astype(np.uint32)
    buckets = (((wide[:-2] | wide[1:-1] << 8 | wide[2:] << 16) * np.uint32(2654435769)) >> np.uint32(16)).astype(np.intp)
    for d in range(0, DIMENSIONS, 2):
        # Positive signs of two dimensions are counted at once, in the halves of one number.
        pair = (signs[d] > 0) + ((signs[d + 1] > 0).astype(np.int64) << 32)
        both = np.add.reduceat(pair[buckets], bounds[:-1][full])
        for i, positive in enumerate((both & 0xFFFFFFFF, both >> 32)):
            mean = (2 * positive - lengths[full]) / lengths[full]
            cells[d + i, full] = np.clip((mean + _REACH) / (2 * _REACH) * (1 << BITS), 0, (1 << BITS) - 1).astype(np.int64)
    return cells


@F.arrow_udf(LongType())
def _curve_position(texts: pa.Array) -> pa.Array:
    keys = [hilbert_keys(text_cells(part.column("text"))) for part in steps(iter([pa.record_batch({"text": texts})]))]
    return pa.array(np.concatenate([np.zeros(0, np.int64), *keys]))


def _powers_of_two(n: int) -> list[int]:
    """Falling powers of two that add up to ``n``."""
    return [1 << b for b in range(n.bit_length() - 1, -1, -1) if n >> b & 1]


class _Packer:
    """Cuts a stream of documents into full sequences, and its end into sequences whose lengths are powers of two."""

    def __init__(self, first_sequence: int, length: int):
        self._sequence, self._length = first_sequence, length
        self._open: list[tuple[object, int, np.ndarray, int]] = []  # document, start, ids, tokens of the document
        self._held = 0

    def _close(self, sizes: list[int]) -> Iterator[tuple]:
        """Pieces of the open documents, laid out over sequences of the given sizes."""
        sizes, offset = iter(sizes), 0
        size = next(sizes, 0)
        for doc, start, ids, tokens in self._open:
            at = 0
            while at < len(ids):
                n = min(len(ids) - at, size - offset)
                yield doc, start + at, n, zlib.crc32(ids[at : at + n]), tokens, self._sequence, offset
                at, offset = at + n, offset + n
                if offset == size:
                    self._sequence += 1
                    size, offset = next(sizes, 0), 0
        self._open, self._held = [], 0

    def add(self, doc: object, ids: np.ndarray) -> Iterator[tuple]:
        at = 0
        while at < len(ids):
            part = ids[at : at + self._length - self._held]
            self._open.append((doc, at, part, len(ids)))
            self._held, at = self._held + len(part), at + len(part)
            if self._held == self._length:
                yield from self._close([self._length])

    def end(self) -> Iterator[tuple]:
        yield from self._close(_powers_of_two(self._held))


PIECES = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"
)


def pack(docs: DataFrame, tokenizer: str, end_id: int, length: int = 4096) -> DataFrame:
    """Where every token of every document lies in the training sequences.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Texts
    are encoded whole, each followed by ``end_id``; NULL counts as empty.
    Neighbours on the curve are laid end to end and cut every ``length``
    tokens.  What is left at the end of a partition becomes a few sequences
    whose lengths are powers of two, so nothing is padded.

    Returns one row per piece: ``doc_id``, ``start`` (ids of the document
    before the piece), ``length``, ``ids_crc32`` (of its ids as little-endian
    unsigned 32-bit integers), ``doc_tokens``, ``sequence_id`` and ``offset``
    in the sequence.  Rows that share an id, or have none, are packed as
    separate documents.  An empty table gives no rows.
    """
    ship_package(docs.sparkSession)

    def lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _Packer(TaskContext.get().partitionId() << 32, length)

        def table(rows: list[tuple]) -> pa.RecordBatch:
            names = [c.split()[0] for c in PIECES.split(", ")]
            columns = list(zip(*rows)) or [()] * len(names)
            return pa.record_batch({n: pa.array(c, pa.int64()) for n, c in zip(names, columns)})

        for batch in steps(batches):
            ids, counts = encoder(tokenizer).encode(batch.column("text"))
            ends = np.cumsum(counts)
            ids = np.insert(ids, ends, end_id).astype("<u4")
            bounds = np.concatenate([[0], ends + np.arange(1, len(ends) + 1)])
            yield table(
                [
                    piece
                    for doc, a, b in zip(batch.column("doc_id").to_pylist(), bounds[:-1], bounds[1:])
                    for piece in packer.add(doc, ids[a:b])
                ]
            )
        yield table(list(packer.end()))

    # The sort key needs only a cheap pass over the bytes, so texts are encoded once, after the shuffle.
    # Equal texts share a key; the document id spreads them over several ranges.
    return (
        id_and_text(docs)
        .withColumn("position", _curve_position("text"))
        .repartitionByRange("position", "doc_id")
        .sortWithinPartitions("position", "doc_id")
        .select("doc_id", "text")
        .mapInArrow(lay_out, PIECES)
    )
