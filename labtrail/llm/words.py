"""Words of many texts at once, as 64-bit hashes.

Words are runs of bytes other than white space (space, tab, line feed, vertical
tab, form feed, carriage return). A word's hash is a polynomial of its bytes,
taken from running sums over all texts, so no word becomes a Python object.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BASE = 0x9E3779B97F4A7C15
BREAK = np.zeros(256, bool)
BREAK[[32, *range(9, 14)]] = True
AS_IS = np.arange(256, dtype=np.uint64)
LOWERED = np.where((AS_IS >= 65) & (AS_IS < 91), AS_IS + 32, AS_IS).astype(np.uint64)


class Words(NamedTuple):
    hash: np.ndarray
    text: np.ndarray  # number of the word's text
    start: np.ndarray  # bytes, in the data of all texts
    end: np.ndarray


def mixed(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """A 64-bit value whose bits all depend on all bits of ``x``."""
    x = x + np.uint64((salt * 0xD1342543DE82EF95 + 0x632BE59BD9B4E019) % 2**64)
    for shift, by in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(by)
    return x ^ (x >> np.uint64(31))


def powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def split(data: np.ndarray, bounds: np.ndarray, letters: np.ndarray = AS_IS) -> Words:
    """Words of the texts ``data[bounds[i]:bounds[i + 1]]``, with bytes mapped by
    ``letters`` before they are hashed."""
    inside = ~BREAK[data]
    before = np.concatenate([[False], inside[:-1]]) if len(data) else inside
    inner = bounds[1:-1]
    before[inner[inner < len(data)]] = False
    start = np.flatnonzero(inside & ~before)
    after = np.concatenate([inside[1:] & before[1:], [False]]) if len(data) else inside
    end = np.flatnonzero(inside & ~after) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((letters[data] + np.uint64(1)) * powers(len(data), BASE), out=sums[1:])
    shift = powers(len(data), pow(BASE, -1, 2**64))[start]
    text = np.searchsorted(bounds, start, "right") - 1
    return Words(mixed((sums[end] - sums[start]) * shift + (end - start).astype(np.uint64)), text, start, end)


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of ``size`` words and the number of its first word. Runs
    do not cross from one text into the next."""
    n = len(words.hash) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(BASE) + words.hash[k:k + n]
    first = np.flatnonzero(words.text[:n] == words.text[size - 1:])
    return mixed(total[first]), first
