"""Whole texts of Arrow batches as byte arrays, for numpy work on many documents at once.

Spark hands ``mapInArrow`` functions batches of rows; the texts of a batch lie
end to end in one UTF-8 buffer. The helpers here find words and hash them over
that buffer without a Python step for each word. Batches are cut into blocks
of a few MB first, so memory follows the block (or the longest single text),
not the batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20

#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: A-Z to a-z; every other byte stays.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and each row's offset in them; null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def blocks(batches: Iterable[pa.RecordBatch], text: str = "text",
           block_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with at most ``block_bytes`` of text, or one row."""
    for batch in batches:
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(text)), 0), np.int64)
        ends = np.cumsum(sizes)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + block_bytes, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_STEP = 0x9E3779B97F4A7C15
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd multiplier and of its inverse, modulo 2^64."""
    up, down = (np.full(n, x, np.uint64) for x in (_STEP, pow(_STEP, -1, 1 << 64)))
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every ``values[start:end]``, whatever their lengths and
    overlaps: equal content gives equal hashes."""
    up, down = _powers(1 << max(BLOCK_BYTES, len(values)).bit_length())
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], dtype=np.uint64, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """``range_hashes`` of the bytes of text spans."""
    return range_hashes(_BYTE_VALUES[data], starts, ends)


def spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of True that don't cross a row: their starts, their ends, and for
    each row the index of its first run (with the total at the end)."""
    first = np.zeros(len(inside) + 1, bool)
    first[offsets] = True
    starts = np.flatnonzero(inside & (first[:-1] | ~np.concatenate(([False], inside[:-1]))))
    ends = np.flatnonzero(inside & (first[1:] | ~np.concatenate((inside[1:], [False])))) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a row, and each row's first
    run. A row of fewer words, but not none, has its whole sequence as one."""
    counts = np.diff(first)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    at = np.concatenate(([0], np.cumsum(runs)))
    begin = np.repeat(first[:-1] - at[:-1], runs) + np.arange(at[-1])
    length = np.repeat(np.minimum(counts, size), runs)
    out = length.astype(np.uint64)
    for k in range(size):
        has = k < length
        out[has] = mix(out[has] * np.uint64(_STEP) + words[begin[has] + k])
    return out, at


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of ``values[offsets[i]:offsets[i + 1]]`` for every row i."""
    sums = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return sums[offsets[1:]] - sums[offsets[:-1]]


def rows_of(first: np.ndarray) -> np.ndarray:
    """The row of every element of a flattened list column."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def seen_before(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Whether each value occurs earlier in its own row."""
    keys = mix(hashes ^ mix(rows.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys, kind="stable")
    again = np.zeros(len(keys), bool)
    again[order[1:]] = keys[order[1:]] == keys[order[:-1]]
    return again


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in any of the ranges."""
    steps = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(steps[:size]) > 0


def lists(values: np.ndarray, first: np.ndarray) -> pa.Array:
    """An Arrow column with ``values[first[i]:first[i + 1]]`` as its row i."""
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(values))


def with_columns(block: pa.RecordBatch, columns: dict[str, pa.Array]) -> pa.RecordBatch:
    """The block with columns added, or replaced where the name exists."""
    merged = dict(zip(block.schema.names, block.columns)) | columns
    return pa.RecordBatch.from_arrays(list(merged.values()), names=list(merged))
