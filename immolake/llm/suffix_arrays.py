"""Suffix arrays and common prefixes in numpy, for texts that fit one task."""

from __future__ import annotations

import numpy as np


def words_at(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as one integer, first byte lowest; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,)).copy()


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """Positions in the order of their suffixes, which are told apart by at least their first ``depth`` bytes.

    Larsson and Sadakane's refinement: suffixes that share their first h bytes form a
    group, and the groups found h bytes further on sort them by 2h bytes.
    Only groups of several suffixes are sorted again.
    """
    first = words.byteswap()
    order = np.argsort(first)
    ranked = first[order]
    rank = np.empty(len(order) + 1, np.int64)
    heads = np.ones(len(order), bool)
    heads[1:] = ranked[1:] != ranked[:-1]
    rank[-1] = -1
    rank[order] = np.maximum.accumulate(np.where(heads, np.arange(len(order)), 0))
    known = 8
    while known < depth:
        # A group of one is a head that another head (or the end) follows.
        open_ = np.flatnonzero(~(heads & np.append(heads[1:], True)))
        if not len(open_):
            break
        suffixes = order[open_]
        group = rank[suffixes]
        beyond = rank[np.minimum(suffixes + known, len(order))]
        again = np.argsort(group * (len(order) + 1) + beyond + 1)
        suffixes, group, beyond = suffixes[again], group[again], beyond[again]
        order[open_] = suffixes
        split = np.ones(len(open_), bool)
        split[1:] = (group[1:] != group[:-1]) | (beyond[1:] != beyond[:-1])
        heads[open_] = split
        rank[suffixes] = np.maximum.accumulate(np.where(split, open_, 0))
        known *= 2
    return order


def common_prefixes(words: np.ndarray, order: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Bytes that each suffix shares with the one before it in ``order`` (0 for the first).

    ``sizes`` are those of the texts laid end to end; nothing is shared beyond the end of a text.
    Kasai's observation in text order: where the neighbour of a position is
    the successor of the last position's neighbour, one byte less is shared.
    Only the other positions are compared, eight bytes at a time.
    """
    size = len(order)
    ends = np.cumsum(sizes)
    room = np.repeat(ends, sizes) - np.arange(size)
    before = np.empty(size, np.int64)
    before[order[1:]] = order[:-1]
    before[order[0]] = -1
    begins = np.zeros(size, bool)
    begins[ends - sizes] = True
    fresh = begins | begins[before]
    fresh[1:] |= (before[1:] != before[:-1] + 1) | (before[:-1] < 0)
    active, done = np.flatnonzero(fresh & (before >= 0)), 0
    room = np.minimum(room, room[before])
    shared = np.zeros(size, np.int64)
    while len(active):
        differ = words[active + done] ^ words[before[active] + done]
        equal = differ == 0
        last = np.flatnonzero(~equal)
        low = differ[last] & (~differ[last] + np.uint64(1))
        shared[active[last]] = done + np.log2(low.astype(np.float64)).astype(np.int64) // 8
        done += 8
        shared[active[equal]] = done
        active = active[equal & (room[active] > done)]
    shared = np.minimum(shared, room)
    start = np.maximum.accumulate(np.where(fresh, np.arange(size), 0))
    return np.maximum(shared[start] - (np.arange(size) - start), 0)[order]
