"""Words of whole Arrow batches as numpy arrays: boundaries and 64-bit hashes.

A batch's texts lie in one byte buffer.  Finding and hashing its words are a few passes of
numpy over that buffer, with no Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 19
_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers: dict[str, np.ndarray] = {}

# White space that ends a word: space, tab, line feed, vertical tab, form feed, return.
SPACES = b" \t\n\x0b\x0c\r"


def _byte_values() -> np.ndarray:
    """A random odd 64-bit value per byte; A-Z have those of a-z."""
    values = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2)
    values += np.uint64(1)
    values[65:91] = values[97:123]
    return values


VALUES = _byte_values()


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (an invertible mapping)."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offset of each text; NULL is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("") if column.null_count else column
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if not len(column) or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: int, size: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of up to ``size`` bytes of text, or one row, without copying."""
    for batch in batches:
        lengths = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            done = lengths[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(lengths, done + size, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def find_words(data: np.ndarray, offsets: np.ndarray, separators: bytes = SPACES):
    """Start and end byte of each word, and the index of each text's first word."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    is_word = np.ones(256, bool)
    is_word[list(separators)] = False
    inside = is_word[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.empty_like(inside)
    before[0], before[1:] = False, inside[:-1]
    starts = np.flatnonzero(inside & (edge[:-1] | ~before))
    before[-1], before[:-1] = False, inside[1:]
    ends = np.flatnonzero(inside & (edge[1:] | ~before)) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def _power_table(kind: str, n: int) -> np.ndarray:
    table = _powers.get(kind)
    if table is None or len(table) < n:
        table = np.full(max(n, BLOCK + 4096), _STEP if kind == "up" else _STEP_INVERSE, np.uint64)
        table[0] = 1
        table = np.cumprod(table, dtype=np.uint64)
        if n <= 2 * BLOCK:
            _powers[kind] = table
    return table


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each word, equal for words that differ only in the case of A-Z."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        base = int(starts[i])
        j = max(i + 1, int(np.searchsorted(starts, base + BLOCK)))
        stop = int(ends[j - 1])
        sums = np.zeros(stop - base + 1, np.uint64)
        np.cumsum(VALUES[data[base:stop]] * _power_table("up", stop - base)[:stop - base], out=sums[1:])
        first, last = starts[i:j] - base, ends[i:j] - base
        h = (sums[last] - sums[first]) * _power_table("down", stop - base)[first]
        out[i:j] = mix(h + (last - first).astype(np.uint64))
        i = j
    return out


def hash_text(word: str) -> int:
    """The hash of one word, as ``hash_words`` gives it."""
    data = np.frombuffer(word.encode(), np.uint8)
    return int(hash_words(data, np.array([0]), np.array([len(data)]))[0])
