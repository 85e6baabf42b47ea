"""Finds benchmark text in documents with a Wu-Manber search over words.

The patterns are all runs of ten consecutive words of the benchmark items; an
item of fewer words is one pattern of its own length. For patterns of one
length the search looks at the last words of a window only: a shift table says
how far the window can move before those words could lie where some pattern
has them, so most text is skipped. Where the shift is zero, a table keyed by
the last words gives the patterns to compare word by word. Many windows move
at once, one for each stretch of a few hundred words.

The benchmark is a query set held against all documents. It is read in blocks
of bounded size, each broadcast once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from . import textblocks as tb
from .tables import schema_with, stored

WINDOW = 10
SHIFT_BITS = 18
STRETCH = 256
#: Benchmark text that is searched for at once.
QUERY_BYTES = 16 << 20

#: Bytes of words once A-Z are lower case: digits, a-z and all non-ASCII characters.
WORD = np.zeros(256, bool)
WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = tb.utf8(texts)
    data = tb.LOWER[data]
    starts, ends, first = tb.spans(WORD[data], offsets)
    return tb.span_hashes(data, starts, ends), first


class Patterns:
    """Word patterns of one length with their shift table and suffix buckets."""

    def __init__(self, patterns: np.ndarray):
        self.size = patterns.shape[1]
        self.tail = min(2, self.size)
        blocks = self.size - self.tail + 1
        self.shift = np.full(1 << SHIFT_BITS, blocks, np.int64)
        for at in range(blocks):
            np.minimum.at(self.shift, self._slot(self._block(patterns, at)), blocks - 1 - at)
        suffix = self._block(patterns, blocks - 1)
        self.order = np.argsort(suffix, kind="stable")
        self.suffixes, self.patterns = suffix[self.order], patterns[self.order]

    def _block(self, rows: np.ndarray, at: int) -> np.ndarray:
        return tb.mix(rows[:, at]) + rows[:, at + self.tail - 1]

    @staticmethod
    def _slot(block: np.ndarray) -> np.ndarray:
        return (tb.mix(block) >> np.uint64(64 - SHIFT_BITS)).astype(np.int64)

    def search(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and pattern number of every occurrence that lies within a row."""
        windows = np.maximum(np.diff(first) - self.size + 1, 0)
        stretches = -(-windows // STRETCH)
        rows = np.repeat(np.arange(len(windows)), stretches)
        part = np.arange(len(rows)) - np.repeat(np.cumsum(stretches) - stretches, stretches)
        at = first[rows] + part * STRETCH
        stop = np.minimum(at + STRETCH, first[rows] + windows[rows])
        starts, found = [], []
        while len(at):
            last = at + self.size - 1
            block = tb.mix(words[last - self.tail + 1]) + words[last]
            shift = self.shift[self._slot(block)]
            here = np.flatnonzero(shift == 0)
            low = np.searchsorted(self.suffixes, block[here], "left")
            high = np.searchsorted(self.suffixes, block[here], "right")
            while len(here := here[low < high]):
                low, high = low[low < high], high[low < high]
                same = np.ones(len(here), bool)
                for k in range(self.size):
                    same &= words[at[here] + k] == self.patterns[low, k]
                starts.append(at[here[same]])
                found.append(self.order[low[same]])
                low = low + 1
            at = at + np.maximum(shift, 1)
            at, stop = at[at < stop], stop[at < stop]
        empty = [np.zeros(0, np.int64)]
        return np.concatenate(starts or empty), np.concatenate(found or empty)


class Benchmark:
    """The patterns of a block of items and the items that each belongs to."""

    def __init__(self, items: list[tuple[str | None, str]]):
        words, first = _words(pa.array([text for _, text in items], pa.string()))
        counts = np.diff(first)
        self.ids = [item for item, _ in items]
        self.searches: list[tuple[Patterns, np.ndarray, np.ndarray]] = []
        for size in sorted({min(int(n), WINDOW) for n in counts if n}):
            own = np.flatnonzero(counts >= size if size == WINDOW else counts == size)
            runs = counts[own] - size + 1
            begin = np.concatenate([first[i] + np.arange(n) for i, n in zip(own, runs)])
            patterns, which = np.unique(words[begin[:, None] + np.arange(size)], axis=0, return_inverse=True)
            order = np.argsort(which.ravel(), kind="stable")
            bounds = np.searchsorted(which.ravel()[order], np.arange(len(patterns) + 1))
            self.searches.append((Patterns(patterns), bounds, np.repeat(own, runs)[order]))

    def find(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[list[str]]]:
        """Of each text: its number of words, its words inside an occurrence
        (flattened, with offsets) and the ids of the items found."""
        words, first = _words(texts)
        hit = np.zeros(len(words), bool)
        items: list[set[str]] = [set() for _ in range(len(texts))]
        for patterns, bounds, owners in self.searches:
            starts, found = patterns.search(words, first)
            hit |= tb.covered(starts, starts + patterns.size, len(words))
            rows = np.searchsorted(first, starts, "right") - 1
            for row, pattern in set(zip(rows.tolist(), found.tolist())):
                items[row].update(self.ids[i] for i in owners[bounds[pattern]:bounds[pattern + 1]] if self.ids[i] is not None)
        return first, np.flatnonzero(hit), np.searchsorted(np.flatnonzero(hit), first), [sorted(x) for x in items]


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, query_bytes: int = QUERY_BYTES) -> DataFrame:
    """``docs`` with the benchmark text found in each document.

    Words are runs of letters and digits (any non-ASCII character counts as a
    letter) with A-Z lower-cased. Adds ``n_words``, ``n_hit`` (words inside an
    occurrence of a pattern) and ``items`` (sorted ids, as strings, of the
    items with an occurring pattern); columns of these names are replaced.
    Null and empty texts have no words; items without words match nothing. What
    matches an item without an id is hit as well, but adds nothing to ``items``.

    A benchmark beyond ``query_bytes`` is searched for in blocks. Each block's
    result is written before the next one starts, so a worker holds one at a time.
    """
    docs = docs.drop("n_words", "n_hit", "items", "_hits")
    items = benchmark.select(F.col("item_id").cast("string").alias("id"), "text").dropna(subset="text").distinct()
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    n_blocks = max(1, math.ceil(size / query_bytes))
    schema = schema_with(docs, "n_words long, _hits array<int>, items array<string>")
    out = docs
    for k in range(n_blocks):
        block = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(n_blocks)) == k)
        queries = docs.sparkSession.sparkContext.broadcast(Benchmark([tuple(r) for r in block.collect()]))

        def search(batches: Iterator[pa.RecordBatch], queries=queries) -> Iterator[pa.RecordBatch]:
            for block in tb.blocks(batches):
                first, hits, at, found = queries.value.find(block.column("text"))
                hits = (hits - first[tb.rows_of(at)]).astype(np.int32)
                new = {"n_words": pa.array(np.diff(first)), "_hits": tb.lists(hits, at),
                       "items": pa.array(found, pa.list_(pa.string()))}
                if "_hits" in block.schema.names:  # what earlier blocks of the benchmark found
                    new["_hits"] = pa.array([sorted({*a, *b}) for a, b in zip(
                        block.column("_hits").to_pylist(), new["_hits"].to_pylist())], pa.list_(pa.int32()))
                    new["items"] = pa.array([sorted({*a, *b}) for a, b in zip(
                        block.column("items").to_pylist(), found)], pa.list_(pa.string()))
                yield tb.with_columns(block, new)

        out = out.mapInArrow(search, schema)
        if n_blocks > 1:
            out = stored(out, "searched")
            queries.unpersist()
    return out.withColumn("n_hit", F.size("_hits").cast("long")).drop("_hits")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark text in every document, with a digest of the items found."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_benchmark_text(docs, read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
