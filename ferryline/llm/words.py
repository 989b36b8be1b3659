"""Words of whole Arrow text columns as 64-bit numbers, computed without a loop over words.

A word is a longest run of bytes other than space and the control characters 9 to 13.
Every operator that compares word sequences works on these numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

#: Bytes that belong to words: all but white space, and of those also none of ASCII punctuation.
BETWEEN_SPACES = np.ones(256, dtype=bool)
BETWEEN_SPACES[[9, 10, 11, 12, 13, 32]] = False
LETTERS_AND_DIGITS = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUE = np.random.default_rng(11).integers(1, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)


class Words(NamedTuple):
    """Words of consecutive rows: `bounds[i]:bounds[i + 1]` are those of row `first + i`."""

    first: int
    data: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread differences over all 64 bits; a one-to-one function."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, dtype=np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


_cached = {"powers": _powers(_BASE, SLICE_BYTES), "inverse": _powers(pow(_BASE, -1, 2**64), SLICE_BYTES)}


def _powers_for(count: int) -> tuple[np.ndarray, np.ndarray]:
    if count <= SLICE_BYTES:
        return _cached["powers"][:count], _cached["inverse"][:count]
    return _powers(_BASE, count), _powers(pow(_BASE, -1, 2**64), count)


def text_slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole rows of about `size` bytes (a longer text is a run
    of its own): first row, UTF-8 bytes, and row offsets into them. Null counts as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def words_of(column: pa.Array, lower: bool = False, word_bytes: np.ndarray = BETWEEN_SPACES) -> Iterator[Words]:
    """The words of each slice of a text column; `lower` folds the letters A to Z."""
    for first, data, offsets in text_slices(column):
        if lower:
            data = _LOWER[data]
        inside = word_bytes[data]
        before, after = np.zeros_like(inside), np.zeros_like(inside)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        before[offsets[:-1][offsets[:-1] < len(data)]] = False
        after[offsets[1:][offsets[1:] > 0] - 1] = False
        starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
        powers, inverse = _powers_for(len(data))
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUE[data] * powers, out=sums[1:])
        hashes = mixed((sums[ends] - sums[starts]) * inverse[starts])
        yield Words(first, data, hashes, starts, ends, np.searchsorted(starts, offsets))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """One number for each run of `length` consecutive words, by its first word. Runs across
    two rows are included; the caller knows the row bounds."""
    count = max(0, len(hashes) - length + 1)
    total = np.zeros(count, dtype=np.uint64)
    for k in range(length):
        total = total * _STEP + hashes[k:k + count]
    return mixed(total)
