"""An FM-index over word numbers, searched for many windows at once."""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """Occurrence counts in a sequence of numbers: one bit vector per binary
    digit, packed, with a running count for every 64 positions."""

    def __init__(self, values: np.ndarray, digits: int) -> None:
        self.levels = []
        for digit in range(digits - 1, -1, -1):
            ones = (values >> digit) & 1 == 1
            packed = np.packbits(np.append(ones, np.zeros(64 - len(ones) % 64, bool)), bitorder="little").view(np.uint64)
            counts = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            self.levels.append((digit, packed, counts, len(ones) - int(ones.sum())))
            values = np.concatenate([values[~ones], values[ones]])

    def rank(self, number: np.ndarray, upto: np.ndarray) -> np.ndarray:
        """How often each ``number`` occurs before position ``upto``."""
        start = np.zeros_like(upto)
        for digit, packed, counts, zeros in self.levels:
            one = (number >> digit) & 1 == 1
            bounds = []
            for at in (start, upto):
                word = at >> 6
                mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
                ones = counts[word] + np.bitwise_count(packed[word] & mask)
                bounds.append(np.where(one, zeros + ones, at - ones))
            start, upto = bounds
        return upto - start


class FMIndex:
    """Index of a text of word numbers from 1 up, where 0 ends each passage, the
    last one too.
    Suffixes are ordered by their first 16 words, which is as far as windows of
    up to 16 words can tell."""

    def __init__(self, text: np.ndarray) -> None:
        self.size = int(text.max(initial=0)) + 1
        order = text.astype(np.int64)
        for k in (1, 2, 4, 8):
            after = np.concatenate([order[k:], np.zeros(min(k, len(order)), np.int64)])
            order = np.unique(order * (order.max(initial=0) + 1) + after, return_inverse=True)[1]
        self.suffixes = np.argsort(order, kind="stable")
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=self.size))])
        self.before = WaveletMatrix(text[self.suffixes - 1].astype(np.int64), max(self.size - 1, 1).bit_length())

    def windows(self, text: np.ndarray, last: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Suffix interval of each window of ``length`` words that ends at a
        position of ``last``. Matching runs backwards from the last word, and
        stops for a window once only one place is left."""
        low, high = self.starts[text[last]], self.starts[text[last] + 1]
        live = np.flatnonzero(high - low > 1)
        for step in range(1, length):
            if not len(live):
                break
            word = text[last[live] - step].astype(np.int64)
            low[live] = self.starts[word] + self.before.rank(word, low[live])
            high[live] = self.starts[word] + self.before.rank(word, high[live])
            live = live[high[live] - low[live] > 1]
        return low, high
