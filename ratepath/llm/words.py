"""Words of whole Arrow text columns as NumPy arrays of 64-bit hashes.

A word is a run of characters other than space and the control characters
tab to carriage return; A-Z count as a-z. The text bytes are read straight
from the Arrow buffers, a quarter of a megabyte at a time and cut between words, so
no Python string is built and memory stays small however long a text is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 18

_rng = np.random.default_rng(20240521)
_BYTE_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_CODES[65:91] = _BYTE_CODES[97:123]  # A-Z as a-z
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
_BASE = 0x9E3779B97F4A7C15
# Powers of the base for the first characters of a word; longer words reuse
# them in turn.
_POWERS = np.array([pow(_BASE, k, 2**64) for k in range(4096)], dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each row's bounds in them; a null
    is an empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def _chunk_end(data: np.ndarray, bounds: np.ndarray, start: int) -> int:
    """Where a chunk from ``start`` ends: after a space or at a row's end."""
    end = start + CHUNK_BYTES
    if end >= len(data):
        return len(data)
    row_end = int(bounds[np.searchsorted(bounds, end)])
    while end < row_end:
        spaces = np.flatnonzero(_IS_SPACE[data[end : min(end + 4096, row_end)]])
        if len(spaces):
            return end + int(spaces[0]) + 1
        end += 4096
    return row_end


def hashed_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a text column in order, and the bounds of each
    row's words among them."""
    data, bounds = text_bytes(column)
    hashes, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    at = 0
    while at < len(data):
        end = _chunk_end(data, bounds, at)
        part = data[at:end]
        filled = ~_IS_SPACE[part]
        first = np.empty(len(part), dtype=bool)
        first[0] = True
        np.logical_not(filled[:-1], out=first[1:])
        rows = bounds[np.searchsorted(bounds, at) : np.searchsorted(bounds, end)] - at
        first[rows] = True
        first &= filled
        if first.any():
            word_at = np.flatnonzero(first[filled])
            lengths = np.diff(np.append(word_at, np.count_nonzero(filled)))
            place = np.arange(lengths.sum()) - np.repeat(word_at, lengths)
            codes = _BYTE_CODES[part[filled]] * _POWERS[place & 4095]
            hashes.append(mix(np.add.reduceat(codes, word_at) + lengths.astype(np.uint64)))
            starts.append(np.flatnonzero(first) + at)
        at = end
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), bounds)


def shingle_sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``width``-word shingles of each text as sorted hashes, and
    each row's bounds among them. A text with fewer words has its whole
    sequence as one shingle, a text without words none."""
    words, bounds = hashed_words(column)
    step = np.uint64(0xBF58476D1CE4E5B9)
    runs = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        runs = runs * step + words[k : k + len(runs)]
    runs = mix(runs)
    sets = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if b - a >= width:
            sets.append(np.unique(runs[a : b - width + 1]))
        elif b > a:
            short = np.array([b - a], np.uint64)
            for k in range(a, b):
                short = short * step + words[k]
            sets.append(mix(short))
        else:
            sets.append(np.zeros(0, np.uint64))
    ends = np.cumsum([0, *map(len, sets)])
    return np.concatenate(sets) if sets else np.zeros(0, np.uint64), ends
