"""Removes every byte that lies in a long string seen earlier in the corpus.

A suffix array of the whole corpus would need a row for every byte. Instead,
each window of ``LENGTH`` bytes picks an anchor: the 24 bytes in it with the
smallest hash. Equal windows pick the same anchor, so only the surroundings of
anchors that occur twice have to meet, and one anchor speaks for all windows
that picked it, about 35 on average.

Where they meet, the texts from the anchor on are sorted into a suffix array,
and those before it, read backwards, into a second one. A scan with a stack over
the prefixes that neighbours share gives the nodes of the prefix tree. Each node
is split where its occurrences differ to the left, by the same scan over the
second array. What comes out are maximal repeats, each with all its occurrences.
All but the first occurrence in the corpus go.

Anchors with more than ``HOT`` occurrences don't meet in one task. Their windows
are compared by hash instead, with a combinable minimum.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from . import textblocks as tb
from .tables import schema_with, stored

LENGTH = 100
ANCHOR = 24
HOT = 100_000
#: Surroundings of anchors that one task sorts at once, on average.
TOGETHER = 30_000
#: Bytes whose windows are searched at once; positions in them take 24 bits.
STRIDE = 8 << 20


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """For runs of windows with one anchor: row, anchor hash, anchor position,
    and the starts of the first and the last window, as positions in ``data``."""
    length = np.diff(offsets)
    windows = np.maximum(length - LENGTH + 1, 0)
    starts = np.repeat(offsets[:-1] - (np.cumsum(windows) - windows), windows) + np.arange(windows.sum())
    if not len(starts):
        return tuple(np.zeros(0, t) for t in (np.int64, np.uint64, np.int64, np.int64, np.int64))
    at = np.arange(len(data) - ANCHOR + 1)
    hashes = tb.span_hashes(data, at, at + ANCHOR)
    span = LENGTH - ANCHOR + 1
    picked = np.empty(len(hashes), np.int64)
    for begin in range(0, len(hashes), STRIDE):
        part = hashes[begin:begin + STRIDE + span]
        least = (part >> np.uint64(24) << np.uint64(24)) | np.arange(len(part), dtype=np.uint64)
        width = 1
        while width < span:  # each step covers up to twice as many positions
            step = min(width, span - width)
            least[:-step] = np.minimum(least[:-step], least[step:])
            width += step
        size = min(STRIDE, len(hashes) - begin)
        picked[begin:begin + size] = begin + (least[:size] & np.uint64((1 << 24) - 1)).astype(np.int64)
    anchor = picked[starts]
    rows = np.repeat(np.arange(len(length)), windows)
    new = np.flatnonzero(np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (rows[1:] != rows[:-1]))))
    return rows[new], hashes[anchor[new]], anchor[new], starts[new], starts[np.append(new[1:], len(starts)) - 1]


def _anchor_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in tb.blocks(batches):
        rows, hashes, *_ = anchors(*tb.utf8(block.column("text")))
        yield pa.RecordBatch.from_arrays([block.column("doc_id").take(pa.array(rows)), pa.array(hashes.view(np.int64))],
                                         names=["doc_id", "anchor"])


def _chosen(block: pa.RecordBatch, column: str) -> tuple[np.ndarray, ...]:
    """Data, offsets and the anchors of a block that ``column`` lists for their row."""
    data, offsets = tb.utf8(block.column("text"))
    found = anchors(data, offsets)
    listed = block.column(column)
    salt = tb.mix(np.arange(1, len(block) + 1, dtype=np.uint64))
    keys = np.asarray(listed.flatten(), np.int64).view(np.uint64) ^ np.repeat(salt, np.asarray(listed.value_lengths().fill_null(0), np.int64))
    keep = np.isin(found[1] ^ salt[found[0]], keys)
    return data, offsets, *(x[keep] for x in found)


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in tb.blocks(batches):
        data, offsets, rows, hashes, at, first, last = _chosen(block, "shared")
        size = last + LENGTH - first
        ends = np.concatenate(([0], np.cumsum(size)))
        text = data[np.repeat(first - ends[:-1], size) + np.arange(ends[-1])]
        yield pa.RecordBatch.from_arrays(
            [pa.array(hashes.view(np.int64)), block.column("doc_id").take(pa.array(rows)), pa.array(at - offsets[rows]),
             pa.array((at - first).astype(np.int32)),
             pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(text.tobytes())])],
            names=["anchor", "doc_id", "at", "before", "around"])


def _suffix_array(strings: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the rows of a byte matrix, filled up with zeros beyond their
    ``length``, and the prefix that each row in that order shares with the one
    before."""
    order = np.lexsort([length, *strings.view(">u8").T[::-1]])
    differs = strings[order[1:]] != strings[order[:-1]]
    shared = np.where(differs.any(1), differs.argmax(1), strings.shape[1])
    return order, np.concatenate(([0], np.minimum(shared, np.minimum(length[order[1:]], length[order[:-1]]))))


def prefix_intervals(shared: list[int], least: int) -> Iterator[tuple[int, int, int]]:
    """The nodes of the prefix tree of a suffix array, deeper ones first, as
    ``(depth, begin, end)``: rows ``begin`` to ``end`` share ``depth`` bytes, at
    least ``least``, and no row next to them does. ``shared[i]`` is what row i
    shares with the one before."""
    stack: list[tuple[int, int]] = []
    for i in range(1, len(shared) + 1):
        depth, begin = shared[i] if i < len(shared) else -1, i - 1
        while stack and stack[-1][0] > depth:
            deeper, begin = stack.pop()
            yield deeper, begin, i
        if depth >= least and (not stack or stack[-1][0] < depth):
            stack.append((depth, begin))


class _Least:
    """Least value of any stretch of an array, from those of doubling widths."""

    def __init__(self, values: np.ndarray):
        self.levels = [values.astype(np.uint8)]
        while (width := 1 << len(self.levels)) <= len(values):
            below = self.levels[-1]
            self.levels.append(np.minimum(below[:len(values) - width + 1], below[width // 2:][:len(values) - width + 1]))
        self.flat = np.concatenate(self.levels)
        self.at = np.concatenate(([0], np.cumsum([len(x) for x in self.levels])))

    def between(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Of the values after ``low`` up to ``high``."""
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        base = self.at[level]
        return np.minimum(self.flat[base + low + 1], self.flat[base + high - (1 << level) + 1]).astype(np.int64)


def maximal_repeats(by_right: np.ndarray, right_shared: np.ndarray, by_left: np.ndarray,
                    left_shared: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Groups of occurrences of one string of at least ``LENGTH`` bytes around
    the anchor that can't be longer for all of them, a batch at a time: the
    occurrences, where each group begins among them, and the bytes that each
    group shares before the anchor and from it on.

    An interval of the array of what follows holds all occurrences that go on
    alike. It is split by what comes before: occurrences with different bytes
    there are a repeat only up to that point.
    """
    place = np.empty(len(by_left), np.int64)
    place[by_left] = np.arange(len(by_left))
    least = _Least(left_shared)
    nodes = np.array(list(prefix_intervals(right_shared.tolist(), ANCHOR)), np.int64).reshape(-1, 3)
    two = nodes[:, 2] - nodes[:, 1] == 2
    right, begin, _ = nodes[two].T
    pairs = np.stack((by_right[begin], by_right[begin + 1]), 1)
    left = least.between(place[pairs].min(1), place[pairs].max(1))
    fits = left + right >= LENGTH
    yield pairs[fits].ravel(), np.arange(fits.sum()) * 2, left[fits], right[fits]
    for right, begin, end in nodes[~two].tolist():
        places = np.sort(place[by_right[begin:end]])
        shared = [0, *least.between(places[:-1], places[1:]).tolist()]
        members = by_left[places]
        for left, a, b in prefix_intervals(shared, LENGTH - right):
            yield members[a:b], np.zeros(1, np.int64), np.array([left]), np.array([right])


def repeated_windows(around: list[bytes], before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the surroundings of anchors, in the order of the corpus: how far
    before the anchor the first and the last window begin that occur in earlier
    surroundings with the same anchor; (-1, -1) where none does."""
    size = np.fromiter(map(len, around), np.int64, len(around))
    ends = np.cumsum(size)
    data = np.concatenate((np.frombuffer(b"".join(around), np.uint8), np.zeros(1, np.uint8)))
    middle = ends - size + before
    right, left = np.arange(-(-LENGTH // 8) * 8), np.arange(-(-(LENGTH - ANCHOR) // 8) * 8)
    to = middle[:, None] + right
    forwards = np.where(to < ends[:, None], data[np.minimum(to, len(data) - 1)], 0).astype(np.uint8)
    to = middle[:, None] - 1 - left
    backwards = np.where(to >= (ends - size)[:, None], data[np.maximum(to, 0)], 0).astype(np.uint8)
    high, low = np.full(len(around), -1), np.full(len(around), LENGTH)
    for found, begin, shared_before, shared_after in maximal_repeats(*_suffix_array(forwards, size - before), *_suffix_array(backwards, before)):
        if not len(found):
            continue
        group = np.repeat(np.arange(len(begin)), np.diff(np.append(begin, len(found))))
        later = found != np.minimum.reduceat(found, begin)[group]
        found, group = found[later], group[later]
        np.maximum.at(high, found, shared_before[group])
        np.minimum.at(low, found, LENGTH - shared_after[group])
    return high, np.where(high < 0, -1, low)


def _repeats(table: pa.Table) -> pa.Table:
    table = table.sort_by([("doc_id", "ascending"), ("at", "ascending")]).combine_chunks()
    at, before = np.asarray(table.column("at")), np.asarray(table.column("before"), np.int64)
    ids = table.column("doc_id").combine_chunks().dictionary_encode().indices
    ids = np.asarray(ids, np.int64)
    once = np.flatnonzero(np.concatenate(([True], (ids[1:] != ids[:-1]) | (at[1:] != at[:-1]))))
    table = table.take(pa.array(once))
    high, low = repeated_windows(table.column("around").to_pylist(), before[once])
    found = high >= 0
    return pa.table({"doc_id": table.column("doc_id").filter(pa.array(found)), "begin": at[once][found] - high[found],
                     "end": at[once][found] - low[found] + LENGTH})


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in tb.blocks(batches, block_bytes=tb.BLOCK_BYTES // 4):
        data, offsets, rows, _, _, first, last = _chosen(block, "hot")
        count = last - first + 1
        start = np.repeat(first - (np.cumsum(count) - count), count) + np.arange(count.sum())
        row = np.repeat(rows, count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(tb.span_hashes(data, start, start + LENGTH).view(np.int64)), block.column("doc_id").take(pa.array(row)),
             pa.array(start - offsets[row])], names=["window", "doc_id", "begin"])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in tb.blocks(batches):
        data, offsets = tb.utf8(block.column("text"))
        begin, end = (np.asarray(block.column(c).flatten(), np.int64) for c in ("begins", "ends"))
        base = np.repeat(offsets[:-1], np.asarray(block.column("begins").value_lengths().fill_null(0), np.int64))
        gone = tb.covered(begin + base, end + base, len(data))
        starts, _, first = tb.spans(gone, offsets)
        removed = tb.row_sums(gone, offsets)
        at = np.concatenate(([0], np.cumsum(np.diff(offsets) - removed))).astype(np.int32)
        kept = pa.Array.from_buffers(pa.binary(), len(block), [None, pa.py_buffer(at), pa.py_buffer(data[~gone].tobytes())])
        yield tb.with_columns(block.select(["doc_id"]), {"n_bytes": pa.array(np.diff(offsets)), "n_removed": pa.array(removed),
                                                         "n_spans": pa.array(np.diff(first), pa.int64()), "kept": kept})


def remove_repeated_strings(docs: DataFrame, hot: int = HOT) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)`` for every document.

    A byte goes if a string of 100 bytes around it, within its document, also
    starts earlier: in a document with a smaller id, or earlier in its own.
    ``kept`` has the other bytes (not always whole characters), ``n_spans`` is
    the number of unbroken stretches removed. Null and empty texts have zero
    bytes. Rows without an id are kept whole; rows that share one count as one
    document.
    """
    texts = docs.select("doc_id", "text")
    kind = texts.schema["doc_id"].dataType.simpleString()
    marks = texts.where("doc_id is not null").mapInArrow(_anchor_hashes, f"doc_id {kind}, anchor long")
    shared = stored(marks.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "anchors")
    total, most = shared.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.max("n"), F.lit(0))).first()
    lists = (marks.join(shared, "anchor").groupBy("doc_id")
             .agg(F.collect_set(F.when(F.col("n") <= hot, F.col("anchor"))).alias("shared"),
                  F.collect_set(F.when(F.col("n") > hot, F.col("anchor"))).alias("hot")))
    listed = texts.join(lists, "doc_id", "left").select("doc_id", "text", "shared", "hot")
    group = F.pmod(F.col("anchor"), F.lit(total // TOGETHER + 1)).alias("task")
    repeats = (listed.mapInArrow(_surroundings, f"anchor long, doc_id {kind}, at long, before int, around binary")
               .select(group, "doc_id", "at", "before", "around")
               .groupBy("task").applyInArrow(_repeats, f"doc_id {kind}, begin long, end long"))
    if most > hot:
        windows = listed.where("size(hot) > 0").mapInArrow(_windows, f"window long, doc_id {kind}, begin long")
        first = windows.groupBy("window").agg(F.min(F.struct("doc_id", "begin")).alias("first"))
        again = windows.join(first, "window").where(F.struct("doc_id", "begin") > F.col("first"))
        repeats = repeats.unionByName(again.select("doc_id", "begin", (F.col("begin") + LENGTH).alias("end")))
    spans = repeats.groupBy("doc_id").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
    cut = texts.join(spans, "doc_id", "left").select("doc_id", "text", F.col("spans.begin").alias("begins"), F.col("spans.end").alias("ends"))
    return cut.mapInArrow(_remove, schema_with(texts.select("doc_id"), "n_bytes long, n_removed long, n_spans long, kept binary"))


def repeated_string_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is removed from every document, with a digest of what stays."""
    cleaned = remove_repeated_strings(read_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
