"""Suffix order of a byte text, built one bucket of suffixes at a time with a difference cover.

Of each three positions in a row, two are in the cover: the ranks of their suffixes are worked out first. Any two
suffixes then meet cover positions at one of the next two bytes, where the known ranks decide between them. So a bucket
can be sorted by itself, and long repeats cost no long comparisons.
"""

from __future__ import annotations

import numpy as np


def padded(text: np.ndarray) -> np.ndarray:
    return np.r_[text, np.zeros(64, np.uint8)].astype(np.int64)


def cover_ranks(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Ranks from 1 of the suffixes in the cover by at least their first depth bytes (0 elsewhere), and the cover in that order.

    text: see padded.
    """
    n = len(text) - 64
    order = np.arange(n)
    order = order[order % 3 != 0]
    raw = text.astype(np.uint8)
    key = np.ndarray(len(raw) - 7, ">u8", raw, strides=(1,))[order].astype(np.uint64)
    by_key = np.argsort(key)
    order, key = order[by_key], key[by_key]
    new = np.r_[True, key[1:] != key[:-1]][:len(order)]
    group = np.cumsum(new)
    ranks = np.zeros(n + 64 + depth, np.int32)
    ranks[order] = group
    length = 8
    while length < depth:
        # Only suffixes that share a rank are sorted further, by the ranks that follow them.
        tied = np.flatnonzero(~new | ~np.r_[new[1:], True])
        if not len(tied):
            break
        step, top = min(length // 3 * 3, -(-(depth - length) // 3) * 3), int(group[-1]) + 1
        key = group[tied] * top + ranks[order[tied] + step]
        length += step
        if length < depth and top ** 3 < 1 << 63:
            # Two more ranks fit beside the own one.
            key = key * top + ranks[order[tied] + 2 * step]
            length += step
        by_key = np.argsort(key)
        order[tied], key = order[tied[by_key]], key[by_key]
        new[tied] = np.r_[True, key[1:] != key[:-1]]
        group = np.cumsum(new)
        ranks[order] = group
    return ranks, order


def sort_bucket(text: np.ndarray, ranked: tuple[np.ndarray, np.ndarray], starts: np.ndarray) -> np.ndarray:
    """The given suffixes in order, by at least the depth of the cover's ranks. ranked: see cover_ranks."""
    ranks, cover = ranked
    top = np.int64(len(ranks))
    one = lambda at: text[at] * top + ranks[at + 1]
    two = lambda at: (text[at] << 8 | text[at + 1]) * top + ranks[at + 2]
    wanted = np.zeros(len(text) + 1, bool)
    wanted[starts] = True
    # The suffixes outside the cover, by the known order of what follows their first byte, and then by that byte.
    last = np.arange(len(text) - 65, len(text) - 64)
    rest = np.r_[last[(last >= 0) & (last % 3 == 0)], cover[cover % 3 == 1] - 1]
    rest = rest[wanted[rest]]
    rest = rest[np.argsort(text[rest].astype(np.uint8), kind="stable")]
    cover = cover[wanted[cover]]
    before = np.searchsorted(one(cover[cover % 3 == 1]), one(rest)) + np.searchsorted(two(cover[cover % 3 == 2]), two(rest))
    return np.insert(cover, before, rest)


def same_start(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """For each suffix of an order, whether its first length (at least eight) bytes are those of the suffix before it."""
    raw = text.astype(np.uint8)
    eight = np.ndarray(len(raw) - 7, np.int64, raw, strides=(1,))
    same = np.r_[False, np.ones(max(0, len(order) - 1), bool)][:len(order)]
    for i in [*range(0, length - 8, 8), length - 8]:
        live = np.flatnonzero(same)
        same[live] = eight[order[live] + i] == eight[order[live - 1] + i]
    return same
