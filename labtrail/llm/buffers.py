"""Texts of an Arrow column as one array of bytes, for work on whole batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from labtrail.llm.words import Words

# Bytes and rows that are worked on at once; a longer text is worked on alone.
MAX_BYTES, MAX_ROWS = 2 << 20, 256


def slices(column: pa.Array, max_rows: int = MAX_ROWS) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of rows as ``first, last, data, bounds``: text ``i`` of a run is
    ``data[bounds[i]:bounds[i + 1]]`` in UTF-8. A NULL text counts as empty."""
    whole = pc.fill_null(column, "").cast(pa.large_string())
    bounds = np.frombuffer(whole.buffers()[1], np.int64)[whole.offset:whole.offset + len(whole) + 1]
    data = np.frombuffer(whole.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(whole):
        last = int(np.searchsorted(bounds, bounds[first] + MAX_BYTES, "right")) - 1
        last = min(max(last, first + 1), first + max_rows, len(whole))
        yield first, last, data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
        first = last


def joined(data: np.ndarray, found: Words, kept: np.ndarray, n: int) -> pa.Array:
    """Each of the ``n`` texts of ``data`` with its ``kept`` words only, joined by
    one space."""
    at = np.flatnonzero(kept)
    text, start, end = found.text[at], found.start[at], found.end[at]
    followed = np.append(text[1:] == text[:-1], False)[:len(at)]
    # One byte after each word stays as the space, but for a text's last word.
    stays = np.zeros(len(data) + 1, np.int8)
    stays[start] = 1
    stays[end + followed] -= 1
    spaced = data.copy()
    spaced[end[followed]] = 32
    bytes_left = spaced[np.cumsum(stays[:-1], dtype=np.int8) > 0]
    sizes = np.bincount(text, end - start + followed, n).astype(np.int64)
    bounds = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.Array.from_buffers(pa.string(), n, [None, pa.py_buffer(bounds), pa.py_buffer(bytes_left)])
