"""A compressed full-text index over sequences of words, searched backwards.

The index keeps the Burrows-Wheeler transform of its text in a wavelet matrix: one
bit vector for each bit of the symbols, with ranks from packed words and counts.
Searches run for many patterns at a time.
"""

from __future__ import annotations

import numpy as np

ONE, SIX, LOW_SIX = np.uint64(1), np.uint64(6), np.uint64(63)


class BitVector:
    """Bits packed 64 to a word, with the number of ones before each word."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, bool)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.append(0, np.cumsum(np.bitwise_count(self.words), dtype=np.int64))
        self.zeros = len(bits) - int(self.before[-1])

    def ones(self, ends: np.ndarray) -> np.ndarray:
        """Ones before each position."""
        word, bit = ends >> 6, (ends & 63).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.words[word] & ((ONE << bit) - ONE))


class WaveletMatrix:
    """Counts any symbol before any position, in one step for each bit of the symbols."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for level in range(bits - 1, -1, -1):
            own = (symbols >> level) & 1 == 1
            self.levels.append((level, BitVector(own)))
            symbols = np.concatenate([symbols[~own], symbols[own]])

    def map_down(self, symbols: np.ndarray, *ends: np.ndarray) -> list[np.ndarray]:
        """Where each end lies, in the order of the last level, among equal symbols."""
        at = list(ends)
        for level, vector in self.levels:
            one = (symbols >> level) & 1 == 1
            for i, end in enumerate(at):
                ones = vector.ones(end)
                at[i] = np.where(one, vector.zeros + ones, end - ones)
        return at


def sort_suffixes(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Suffix array by prefix doubling, and the ranks by the largest power of two up to ``depth``.

    Every separator (symbol 0) counts as a symbol of its own, in order of position.
    """
    ends = np.flatnonzero(text == 0)
    ranks = text + len(ends)
    ranks[ends] = np.arange(len(ends))
    span, by_depth, held = 1, ranks, 1
    while True:
        if span <= depth:
            by_depth, held = ranks, span
        following = np.zeros(len(text), np.int64)
        following[: len(text) - span] = ranks[span:] + 1
        keys = ranks * (int(following.max()) + 1) + following
        order = np.argsort(keys, kind="stable")
        change = np.append(0, np.diff(keys[order]) != 0)
        ranks = np.empty(len(text), np.int64)
        ranks[order] = np.cumsum(change)
        span *= 2
        if span > depth and change[1:].all():
            return order, by_depth, held


class FMIndex:
    """Counts how often word sequences occur in a set of weighted passages.

    passages: the words of all passages, one 64-bit value each; offsets: where each
    passage starts, and the end of the last; weights: how often each passage counts.
    """

    def __init__(self, passages: np.ndarray, offsets: np.ndarray, weights: np.ndarray, length: int):
        self.length = length
        known, symbols = np.unique(passages, return_inverse=True)
        sizes = np.diff(offsets)
        self.starts = offsets[:-1] + np.arange(len(sizes))
        text = np.zeros(len(passages) + len(sizes), np.int64)
        text[np.arange(len(passages)) + np.repeat(np.arange(len(sizes)), sizes)] = symbols + 1
        self.text = text
        order, ranks, held = sort_suffixes(text, length)
        self.matrix = WaveletMatrix(text[order - 1], int(len(known)).bit_length())
        # Where the rows of each symbol begin, in the suffix order and in the matrix's last level.
        self.first = np.append(0, np.cumsum(np.bincount(text, minlength=len(known) + 1)))
        self.base = self.matrix.map_down(np.arange(len(known) + 1), np.zeros(len(known) + 1, np.int64))[0]
        self.weight = np.append(0, np.cumsum(np.repeat(weights, sizes + 1)[order]))
        # Suffixes that share their first ``length`` words form one interval.
        left = np.repeat(self.starts + sizes, sizes + 1) - np.arange(len(text))
        late = np.minimum(order + length - held, len(text) - 1)
        same = (ranks[order[1:]] == ranks[order[:-1]]) & (ranks[late[1:]] == ranks[late[:-1]])
        same &= (left[order[1:]] >= length) & (left[order[:-1]] >= length)
        heads = np.flatnonzero(np.append(True, ~same))
        self.interval = np.cumsum(np.append(0, ~same))
        self.heads = np.append(heads, len(text))

    def extend(self, low: np.ndarray, high: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Put a word in front of each pattern: one backward step."""
        low, high = self.matrix.map_down(symbols, low, high)
        shift = self.first[symbols] - self.base[symbols]
        return low + shift, high + shift

    def statistics(self) -> np.ndarray:
        """Stream every passage backwards; weighted occurrences of each window of ``length`` words.

        A match never needs more than ``length`` words: once it is that long, its
        interval widens to all suffixes that share them, and the next word is put in front.
        """
        sizes = np.diff(np.append(self.starts, len(self.text))) - 1
        windows = sizes - self.length + 1
        ends = np.cumsum(windows)
        out = np.zeros(int(ends[-1]) if len(ends) else 0, np.int64)
        order = np.argsort(-sizes, kind="stable")
        sizes, starts, last = sizes[order], self.starts[order], (ends - windows)[order]
        low, high = np.zeros(len(sizes), np.int64), np.full(len(sizes), len(self.text))
        for step in range(int(sizes[0]) if len(sizes) else 0):
            n = int(np.searchsorted(-sizes, -step, side="left"))
            at = sizes[:n] - 1 - step
            low, high = self.extend(low[:n], high[:n], self.text[starts[:n] + at])
            if step >= self.length - 1:
                interval = self.interval[low]
                low, high = self.heads[interval], self.heads[interval + 1]
                out[last[:n] + at] = self.weight[high] - self.weight[low]
        return out
