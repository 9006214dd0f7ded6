"""Sampled SentencePiece segmentations, reproducible by row key, and lossless decoding.

All segmentations of a text form a lattice of pieces.  A forward pass sums
the weights of every way to reach a position; a backward pass then draws pieces from
the end in proportion to those sums, so each segmentation comes up as often
as its weight demands.  No piece reaches from one word into the next space, so the lattice of a
text is a chain of word lattices, and each distinct word is filtered once.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from immolake.llm.texts import mixed, ragged, steps
from immolake.session import ship_package

#: Distinct words, and ways through their lattices, that a worker remembers; when either is full, it starts anew.
REMEMBERED, WAYS = 200_000, 5_000_000
#: Text that one step takes at once; the lattices of its new words take a hundred times as much.
STEP_BYTES = 1 << 20
#: Pieces joined to texts at once.
JOINED = 1_000_000
#: Words up to this many characters are filtered together, so many at once.
SHORT, TOGETHER = 32, 2_000
_TINY, _HUGE = 1e-150, 1e150
# A trie step's key is the node it leaves times this number, plus a character.
_NODE = 1 << 21


class PieceLattices:
    """Filtered lattices of words over the pieces of one model."""

    def __init__(self, model: str, sharpness: float):
        pieces = SentencePieceProcessor(model_file=model)
        self._byte_ids, self._weights = [0] * 256, {}
        self.texts: list[bytes] = []
        for i in range(pieces.get_piece_size()):
            piece = pieces.id_to_piece(i)
            if pieces.is_byte(i):
                self._byte_ids[int(piece[1:-1], 16)] = i
                self.texts.append(bytes([int(piece[1:-1], 16)]))
            elif pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_unused(i):
                self.texts.append(b"")
            else:
                text = piece.replace("▁", " ")
                self.texts.append(text.encode())
                # A merge's score is its rank, and the frequency of pieces falls with rank.
                self._weights[text] = (i, (2.0 - pieces.get_score(i)) ** -sharpness)
        self._longest = max(map(len, self._weights), default=1)
        self._starts = {text[:n] for text in self._weights for n in range(1, len(text) + 1)}
        self._build_trie()
        self._forget()

    def _build_trie(self) -> None:
        """Steps of the trie of all pieces in sorted order; each leads to the node of its number plus one."""
        prefixes = sorted(self._starts, key=len)
        node, keys = {"": 0}, np.zeros(len(prefixes), np.int64)
        for i, text in enumerate(prefixes):
            node[text] = i + 1
            keys[i] = node[text[:-1]] * _NODE + ord(text[-1])
        order = np.argsort(keys)
        self._steps, self._step_nodes = keys[order], order + 1
        # Where ASCII characters lead from every node, 0 if nowhere; looking up the others takes longer.
        ascii = keys % _NODE < 127
        self._ascii_steps = np.zeros(len(node) * 128, np.int32)
        self._ascii_steps[(keys // _NODE * 128 + keys % _NODE)[ascii]] = np.flatnonzero(ascii) + 1
        self._node_pieces, self._node_weights = np.full(len(node), -1), np.zeros(len(node))
        for text, (piece, weight) in self._weights.items():
            if text:
                self._node_pieces[node[text]], self._node_weights[node[text]] = piece, weight

    def _forget(self) -> None:
        self._words: dict[str, int] = {}
        self._next_node = 0
        # Per way into a node: node number plus cumulative share, the node it comes from, and its piece.
        self._shares, self._sources, self._pieces = np.zeros(0), np.zeros(0, np.int32), np.zeros(0, np.int32)
        # Whether that node is the start of a word; and per node, its first way in.
        self._opens, self._firsts = np.zeros(0, bool), np.zeros(0, np.int32)

    def _filter(self, word: str, node: int, shares: array, sources: array, pieces: array) -> None:
        """Forward pass over a word whose start is ``node`` (which has no way in)."""
        size = len(word)
        sums = [1.0] + [0.0] * size
        into: list[list] = [[] for _ in range(size + 1)]
        weights, prefixes = self._weights, self._starts
        for start in range(size):
            here = sums[start]
            if here < _TINY:
                for i in range(start, min(start + self._longest, size) + 1):
                    sums[i] *= _HUGE
                    into[i] = [(w * _HUGE, s, p) for w, s, p in into[i]]
                here = sums[start]
            for end in range(start + 1, size + 1):
                text = word[start:end]
                if text not in prefixes:
                    break
                found = weights.get(text)
                if found:
                    weight = here * found[1]
                    sums[end] += weight
                    into[end].append((weight, start, found[0]))
            if word[start] not in weights:
                # A character without a piece is spelled in bytes; the piece number says which.
                sums[start + 1] += here * 1e-9
                into[start + 1].append((here * 1e-9, start, -1 - ord(word[start])))
        for end in range(1, size + 1):
            total, reached = sums[end], 0.0
            for weight, start, piece in into[end]:
                reached += weight
                shares.append(node + end + min(reached / total, 1.0))
                sources.append(node + start)
                pieces.append(piece)
            shares[-1] = np.inf

    def _filter_short(self, words: list[str], node: int) -> tuple[np.ndarray, ...]:
        """Forward pass over many short words at once, whose nodes follow one another from ``node``.

        Gives the shares, sources and pieces of ``_filter``, and for each word whether its sums stayed large enough.
        """
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        longest = min(self._longest, int(sizes.max(initial=1)))
        firsts = np.cumsum(sizes + 1) - sizes - 1
        letters = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        # Per node and length of the last piece, longest first: the piece and its weight.
        weights = np.zeros((len(letters), longest))
        pieces = np.zeros((len(letters), longest), np.int64)
        starts = np.delete(np.arange(len(letters)), firsts + sizes)
        left = np.repeat(sizes, sizes) - ragged(np.zeros(len(sizes), np.int64), sizes)
        at, nodes = starts, np.zeros(len(starts), np.int64)
        for length in range(1, longest + 1):
            letter = letters[at + length - 1]
            after = self._ascii_steps[nodes * 128 + np.minimum(letter, 127)].astype(np.int64)
            others = np.flatnonzero(letter >= 127)
            keys = nodes[others] * _NODE + letter[others]
            found = np.minimum(np.searchsorted(self._steps, keys), len(self._steps) - 1)
            after[others] = np.where(self._steps[found] == keys, self._step_nodes[found], 0)
            live = (after > 0) & (left >= length)
            at, left, nodes = at[live], left[live], after[live]
            whole = self._node_pieces[nodes] >= 0
            weights[at[whole] + length, -length] = self._node_weights[nodes[whole]]
            pieces[at[whole] + length, -length] = self._node_pieces[nodes[whole]]
            if length == 1:
                # A character without a piece is spelled in bytes; the piece number says which.
                spelled = starts[weights[starts + 1, -1] == 0]
                weights[spelled + 1, -1], pieces[spelled + 1, -1] = 1e-9, -1 - letters[spelled]
        # Sums of the nodes, after as many zeros as a piece is long.
        sums = np.zeros(longest + len(letters))
        sums[longest + firsts] = 1.0
        before = np.arange(longest)
        reached = np.zeros_like(weights)
        for end in range(1, int(sizes.max(initial=0)) + 1):
            here = firsts[sizes >= end] + end
            reached[here] = np.cumsum(sums[here[:, None] + before] * weights[here], axis=1)
            sums[longest + here] = reached[here, -1]
        sums = sums[longest :]
        end, way = np.nonzero(weights)
        shares = node + end + np.minimum(reached[end, way] / sums[end], 1.0)
        last = np.append(end[1:] != end[:-1], True)[: len(end)]
        shares[last] = np.inf
        large = np.minimum.reduceat(sums, firsts) >= _TINY if len(words) else np.zeros(0, bool)
        return shares, node + end - longest + way, pieces[end, way], large

    def _remember(self, words: list[str], shares: np.ndarray, sources: np.ndarray, pieces: np.ndarray) -> None:
        """Take up lattices whose nodes follow those known already."""
        before = self._next_node
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        self._words.update(zip(words, (before + ends - 1).tolist()))
        self._next_node += int(ends[-1])
        opens = np.zeros(self._next_node - before, bool)
        opens[np.append(0, ends[:-1])] = True
        self._opens = np.concatenate([self._opens, opens[sources - before]])
        # The last way into a node has no upper bound, and the next one leads into the next node.
        ways = np.zeros(len(opens), np.int64)
        ways[~opens] = len(self._shares) + np.append(0, np.flatnonzero(np.isinf(shares)) + 1)[:-1]
        self._firsts = np.concatenate([self._firsts, ways.astype(np.int32)])
        self._shares = np.concatenate([self._shares, shares])
        self._sources = np.concatenate([self._sources, sources.astype(np.int32)])
        self._pieces = np.concatenate([self._pieces, pieces.astype(np.int32)])

    def _ends_of(self, words: list[str]) -> np.ndarray:
        """End nodes of the words' lattices."""
        if len(self._words) > REMEMBERED or len(self._shares) > WAYS:
            self._forget()
        # Words of like length go together, as their arrays are as wide as the longest.
        new = sorted((w for w in words if w not in self._words), key=len)
        count = sum(len(w) <= SHORT for w in new)
        node, done, rest, found = self._next_node, [], new[count:], []
        for at in range(0, count, TOGETHER):
            group = new[at : min(at + TOGETHER, count)]
            *lattices, large = self._filter_short(group, node)
            if not large.all():
                rest += [w for w, kept in zip(group, large) if not kept]
                group = [w for w, kept in zip(group, large) if kept]
                *lattices, _ = self._filter_short(group, node)
            found.append(lattices)
            done += group
            node += sum(map(len, group)) + len(group)
        if rest:
            # Typed arrays: lists of numbers would take several times their memory.
            found.append((array("d"), array("q"), array("q")))
            for word in rest:
                self._filter(word, node, *found[-1])
                node += len(word) + 1
        if found:
            self._remember(done + rest, *map(np.concatenate, zip(*found)))
        return np.fromiter(map(self._words.__getitem__, words), np.int64, len(words))

    def sample(self, texts: pa.Array, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of one segmentation per text, drawn by its key, and their number per text."""
        # One space goes before each text, as models of this kind expect.
        lists = pc.split_pattern(texts, " ")
        counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
        coded = pc.binary_join_element_wise(" ", lists.flatten(), "").dictionary_encode()
        at = self._ends_of(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
        size = len(at)
        place = ragged(np.zeros(len(counts), np.int64), counts).astype(np.uint64)
        seeds = mixed(np.repeat(keys.astype(np.uint64), counts) + mixed(place + np.uint64(1)))
        live, drawn, step = np.arange(size), [], 0
        while len(live):
            chance = (mixed(seeds[live] + np.uint64(step)) >> np.uint64(11)) * 2.0**-53
            drawn_share, way = at[live] + chance, self._firsts[at[live]]
            later = np.flatnonzero(self._shares[way] <= drawn_share)
            while len(later):
                way[later] += 1
                later = later[self._shares[way[later]] <= drawn_share[later]]
            drawn.append((live, self._pieces[way]))
            at[live] = self._sources[way]
            live = live[~self._opens[way]]
            step += 1
        lengths = np.zeros(size, np.int64)
        for who, _ in drawn:
            lengths[who] += 1
        ends = np.cumsum(lengths)
        ids = np.zeros(int(ends[-1]) if size else 0, np.int64)
        for back, (who, piece) in enumerate(drawn):
            ids[ends[who] - 1 - back] = piece
        text = np.repeat(np.repeat(np.arange(len(counts)), counts), lengths)
        spelled = np.flatnonzero(ids < 0)
        if len(spelled):
            letters = [[self._byte_ids[b] for b in chr(-1 - i).encode()] for i in ids[spelled]]
            repeat = np.ones(len(ids), np.int64)
            repeat[spelled] = [len(x) for x in letters]
            ids, text, first = np.repeat(ids, repeat), np.repeat(text, repeat), np.cumsum(repeat) - repeat
            ids[ragged(first[spelled], repeat[spelled])] = [i for x in letters for i in x]
        return ids.astype(np.int32), np.bincount(text, minlength=len(counts))

    def decode(self, pieces: pa.ListArray) -> pa.Array:
        """The texts that segmentations came from; NULL stays NULL."""
        known, ends = pa.array(self.texts, pa.binary()), np.cumsum(pc.fill_null(pc.list_value_length(pieces), 0).to_numpy())
        texts, at = [pa.array([], pa.string())], 0
        while at < len(pieces):
            done = ends[at - 1] if at else 0
            end = max(int(np.searchsorted(ends, done + JOINED, "right")), at + 1)
            part = pieces.slice(at, end - at)
            counts = pc.fill_null(pc.list_value_length(part), 0).to_numpy()
            offsets = pa.array(np.append(0, np.cumsum(counts)).astype(np.int32))
            joined = pc.binary_join(pa.ListArray.from_arrays(offsets, known.take(part.flatten())), b"")
            # The space before each text goes.
            spelled = pc.utf8_slice_codeunits(joined.cast(pa.string()), 1)
            texts.append(pc.if_else(part.is_null(), pa.scalar(None, pa.string()), spelled))
            at = end
        return pa.concat_arrays(texts)


@lru_cache(maxsize=2)
def lattices(model: str, sharpness: float) -> PieceLattices:
    """The worker's lattices for a model file."""
    return PieceLattices(model, sharpness)


def encode_sampled(docs: DataFrame, model: str, sharpness: float = 1.0, seed: int = 0) -> DataFrame:
    """One sampled segmentation per document: ``doc_id`` and ``pieces`` (ids of the model).

    ``docs`` needs ``doc_id`` and ``text``.  The draw depends on ``seed``,
    ``doc_id`` and the text alone, so repeated runs, and repeated rows, agree
    whatever the partitioning.  A piece's weight is its rank to the power of
    minus ``sharpness``: high values favour frequent pieces, 0 makes all
    segmentations equally likely.  NULL and empty texts give one space piece.
    """
    ship_package(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, size=STEP_BYTES):
            ids, counts = lattices(model, sharpness).sample(batch.column("text"), batch.column("key").to_numpy())
            offsets = np.append(0, np.cumsum(counts)).astype(np.int32)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "pieces": pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids))})

    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("key", F.xxhash64("doc_id", F.lit(seed)))
    return keyed.mapInArrow(encode, "doc_id bigint, pieces array<int>")


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """``encoded`` with the column ``text`` that its ``pieces`` spell, byte for byte; NULL pieces give NULL."""
    # Plain column functions: a second Python worker per task would take more memory than the texts.
    # A character may be spelled in several byte pieces, so bytes are joined, as hex digits.
    # What is no digit stands for a missing piece and makes the text NULL.
    known = F.split(F.lit(",".join(text.hex() for text in lattices(model, 1.0).texts)), ",")
    spelled = F.array_join(F.transform("pieces", lambda piece: F.element_at(known, piece + 1)), "", "?")
    # The space before each text goes.
    return encoded.withColumn("text", F.substr(F.unhex(spelled).cast("string"), F.lit(2)))
