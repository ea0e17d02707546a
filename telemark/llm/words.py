"""Vectorized word hashing for text columns.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. Words are hashed straight from the UTF-8 bytes of
an Arrow column, so no Python string is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_MASK = np.uint64(0xFFFFFFFFFFFFFFFF)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_CHUNK_BYTES = 1 << 17
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        size = max(n, 2 * _CHUNK_BYTES)
        table = np.full(size, base, np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if size <= 4 * _CHUNK_BYTES:
            _powers[base] = table
    return table[:n]


_SPACES = np.isin(np.arange(256), [32, *range(9, 14)])
#: Every ASCII character but letters and digits, for comparing texts without their punctuation.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def hashed_texts(column: pa.Array, lower: bool = False, breaks: np.ndarray = _SPACES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first_row, hashes, bounds)`` for runs of rows of about 128 KB.

    Row ``first_row + i`` has the word hashes ``hashes[bounds[i]:bounds[i + 1]]``;
    a null text has none. ``lower`` folds the letters A-Z first; ``breaks`` tells which bytes
    part words.
    """
    for row, data, starts, ends, bounds in word_spans(column, lower, breaks):
        yield row, hash_spans(data, starts, ends), bounds


def word_spans(
    column: pa.Array, lower: bool = False, breaks: np.ndarray = _SPACES
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """As :func:`hashed_texts`, with the bytes of the texts and where in them each word starts and ends."""
    column = column.cast(pa.large_string())
    column = column.fill_null("") if column.null_count else column
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + _CHUNK_BYTES, "right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, *_spans(data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row], lower, breaks)
        row = end


def _spans(
    data: np.ndarray, offsets: np.ndarray, lower: bool, breaks: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    if not len(data):
        return data, np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(len(offsets), np.int64)
    if lower:
        data = np.where((data >= 65) & (data <= 90), data + 32, data)
    inside = ~breaks[data]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    first = np.empty(len(data), bool)
    first[0] = inside[0]
    first[1:] = inside[1:] & ~inside[:-1]
    first[cuts] = inside[cuts]
    last = np.empty(len(data), bool)
    last[-1] = inside[-1]
    last[:-1] = inside[:-1] & ~inside[1:]
    last[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return data, starts, ends, np.searchsorted(starts, offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the stretches of ``data`` from each start to its end."""
    if not len(data):
        return np.empty(0, np.uint64)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power_table(_BASE, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table(_INVERSE, len(data))[starts])


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive words; order matters."""
    n = len(words) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(width):
        total *= np.uint64(_INVERSE)
        total += words[i : i + n]
    return mix(total)
