"""Word shingles of whole texts as 64-bit hashes, and minwise tokens of their sets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from immolake.llm.texts import mixed, text_bytes

_PAIR = np.uint64(0x9E3779B97F4A7C15)


def words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text number, first byte and end byte of every word.

    Words are runs of anything but ASCII white space; A-Z count as lower case.
    Byte positions refer to all texts laid end to end.
    """
    flat, bounds = text_bytes(texts)
    if not len(flat):
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none, none, none
    space = (flat == 32) | ((flat >= 9) & (flat <= 13))
    inside = ~space
    first = inside.copy()
    first[1:] &= space[:-1]
    borders = bounds[:-1][np.diff(bounds) > 0]
    first[borders] = inside[borders]
    starts = np.flatnonzero(first)
    if not len(starts):
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none, none, none
    text = np.searchsorted(bounds, starts, "right") - 1
    lengths = np.add.reduceat(inside, starts, dtype=np.int64)
    lower = flat + (((flat >= 65) & (flat <= 90)) * np.uint8(32))
    place = np.zeros(len(flat), np.int64)
    place[starts[0] :] = np.arange(starts[0], len(flat)) - np.repeat(starts, np.diff(starts, append=len(flat)))
    codes = mixed(place.astype(np.uint64) << np.uint64(8) | lower)
    codes[space] = 0
    return mixed(np.add.reduceat(codes, starts)), text, starts, starts + lengths


def shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of ``size`` words per text: hashes, sorted within each text, and their number per text.

    A text with fewer words has one shingle of all its words, an empty one has none.
    """
    hashes, text, _, _ = words(texts)
    counts = np.bincount(text, minlength=len(texts)) if len(text) else np.zeros(len(texts), np.int64)
    chain = hashes.copy()
    left = np.repeat(np.cumsum(counts), counts) - np.arange(len(hashes))  # words from here to the end of the text
    for i in range(1, size):
        follows = np.flatnonzero(left > i)
        chain[follows] = mixed(chain[follows] * _PAIR + hashes[follows + i])
    whole = np.repeat(counts, counts)
    used = (left >= size) | ((whole < size) & (left == whole))
    chain, text = chain[used], text[used]
    order = np.argsort(chain)
    order = order[np.argsort(text[order].astype(np.uint16 if len(texts) < 1 << 16 else np.int64), kind="stable")]
    chain, text = chain[order], text[order]
    new = np.ones(len(chain), bool)
    new[1:] = (chain[1:] != chain[:-1]) | (text[1:] != text[:-1])
    chain, text = chain[new], text[new]
    return chain, np.bincount(text, minlength=len(texts)) if len(text) else np.zeros(len(texts), np.int64)


def minwise(sets: np.ndarray, counts: np.ndarray, functions: int, seed: int = 1) -> np.ndarray:
    """Smallest hash of each set under every hash function: one row per set, unsigned 32 bits; 0 for empty sets."""
    rng = np.random.default_rng(seed)
    factors = rng.integers(0, 2**63, functions, np.uint64) * np.uint64(2) + np.uint64(1)
    masks = rng.integers(0, 2**63, functions, np.uint64)
    out = np.zeros((len(counts), functions), np.uint32)
    full = np.flatnonzero(counts)
    if len(full):
        starts = (np.cumsum(counts) - counts)[full]
        for i in range(functions):
            out[full, i] = np.minimum.reduceat((((sets ^ masks[i]) * factors[i]) >> np.uint64(32)).astype(np.uint32), starts)
    return out


def one_bit_sketches(tokens: np.ndarray) -> np.ndarray:
    """The lowest bits of each set's last 64 minwise tokens, as one signed integer."""
    return np.packbits((tokens[:, -64:] & 1).astype(np.uint8), axis=1).view(np.int64).ravel()


def set_digests(sets: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit sums that tell equal sets from different ones."""
    full, out = np.flatnonzero(counts), np.zeros((2, len(counts)), np.uint64)
    if len(full):
        starts = (np.cumsum(counts) - counts)[full]
        out[0, full] = np.add.reduceat(mixed(sets), starts)
        out[1, full] = np.add.reduceat(mixed(sets ^ _PAIR), starts)
    return out[0].astype(np.int64), out[1].astype(np.int64)
