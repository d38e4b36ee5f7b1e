"""A full-text index of word numbers that counts and locates phrases by backward search.

The index keeps the Burrows-Wheeler transform of a sequence in a wavelet matrix, which tells how often a symbol occurs
before a position, and the places of a sample of its suffixes. Symbol 0 separates stretches of text: no phrase holds it.
"""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The order of all suffixes, by doubling the compared length until every rank is its own.

    Each separator counts as smaller than the ones after it, so comparisons end at the next separator.
    """
    n = len(text)
    separators = text == 0
    rank = np.where(separators, np.cumsum(separators) - 1, text + np.int64(separators.sum()))
    order = np.argsort(rank, kind="stable")
    length = 0
    while True:
        if length:
            after = np.full(n, -1, np.int64)
            after[:-length] = rank[length:]
            key = rank * np.int64(n + 1) + after + 1
        else:
            key = rank
        # Only suffixes that still share a rank are sorted again; they stay within the places of that rank.
        ranked = key[order]
        if length:
            tied = np.r_[False, rank[order][1:] == rank[order][:-1]]
            tied |= np.r_[tied[1:], False]
            places = np.flatnonzero(tied)
            order[places] = order[places][np.argsort(ranked[places], kind="stable")]
            ranked = key[order]
        new = np.r_[False, ranked[1:] != ranked[:-1]]
        count = np.cumsum(new)
        rank = np.empty(n, np.int64)
        rank[order] = count
        if n == 0 or count[-1] == n - 1:
            return order
        length = 2 * length or 1


class FmIndex:
    def __init__(self, text: np.ndarray, step: int = 16):
        """text: word numbers from 1, and 0 between stretches; it must end with 0. step: every how many places are kept."""
        order = suffix_array(text)
        last = text[order - 1]
        self.before = np.r_[0, np.cumsum(np.bincount(text, minlength=int(text.max(initial=0)) + 1))]
        self.bits = max(1, int(text.max(initial=0)).bit_length())
        self.ones, self.zeros = [], []
        for level in reversed(range(self.bits)):
            bit = last >> level & 1
            self.ones.append(np.r_[0, np.cumsum(bit)].astype(np.int32))
            self.zeros.append(len(bit) - int(self.ones[-1][-1]))
            last = np.concatenate([last[bit == 0], last[bit == 1]])
        # Walks back from a place end at a kept one: also at the start of each stretch, as separators can't be crossed.
        kept = (order % step == 0) | (text[order - 1] == 0)
        self.kept_before = np.r_[0, np.cumsum(kept)]
        self.kept = kept
        self.places = order[kept]

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol stands in the transform before end."""
        start = np.zeros_like(end)
        for level, ones, zeros in zip(reversed(range(self.bits)), self.ones, self.zeros):
            one = (symbol >> level & 1).astype(bool)
            start = np.where(one, zeros + ones[start], start - ones[start])
            end = np.where(one, zeros + ones[end], end - ones[end])
        return end - start

    def back(self, row: np.ndarray) -> np.ndarray:
        """The row of the suffix that begins one word earlier."""
        at, symbol = row, np.zeros_like(row)
        for ones, zeros in zip(self.ones, self.zeros):
            one = ones[at + 1] - ones[at]
            symbol = symbol * 2 + one
            at = np.where(one == 1, zeros + ones[at], at - ones[at])
        return self.before[symbol] + self.rank(symbol, row)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each phrase (a row, filled up with -1 in front), the range of suffixes that begin with it."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.kept), np.int64)
        for column in phrases.T[::-1]:
            live = np.flatnonzero((column > 0) & (low < high))
            symbol = column[live]
            known = symbol < len(self.before) - 1
            low[live[~known]] = high[live[~known]] = 0
            live, symbol = live[known], symbol[known]
            low[live] = self.before[symbol] + self.rank(symbol, low[live])
            high[live] = self.before[symbol] + self.rank(symbol, high[live])
        return low, np.maximum(low, high)

    def locate(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase, place) of every occurrence in the given ranges."""
        counts = high - low
        phrase = np.repeat(np.arange(len(low)), counts)
        row = np.arange(len(phrase)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(low, counts)
        walked, place = np.zeros_like(row), np.zeros_like(row)
        walking = np.arange(len(row))
        while len(walking):
            done = self.kept[row[walking]]
            found = walking[done]
            place[found] = self.places[self.kept_before[row[found]]] + walked[found]
            walking = walking[~done]
            row[walking] = self.back(row[walking])
            walked[walking] += 1
        return phrase, place
