"""Draws documents so that the sample resembles a target collection.

1. Features of a text are its words and pairs of consecutive words, hashed
   into buckets. Each task adds up one array of bucket counts.
2. A bucket gains what its share in the target exceeds that in the documents
   by, as a scaled logarithm. A document's weight is the mean gain of its
   features. Noise of a fixed form, from a hash of the document's id, is added:
   taking the highest sums is then a draw without replacement in proportion to
   the exponential of the weights, and comes out the same each time.
3. The lowest score that still gets drawn is found without a sort. Every
   partition reports the median of the keys that are left to it. Their median,
   weighted by how many keys each partition has left, has at least a quarter of
   all keys on either side; one of the sides is dropped in every round.
4. Only the drawn documents are sorted, to give them ranks.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ranking import with_position
from ..sources.tables import read_table
from . import textblocks as tb
from .crc import crc_of_joined, crc_of_spans
from .decontamination import WORD
from .tables import stored

BUCKETS = 10_000
SCALE = 1000
SPACE_CRC = crc_of_spans(np.array([0x20], np.uint8), np.array([0]), np.array([1]))


def feature_buckets(texts: pa.Array, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all words and the offsets of each text's; likewise for pairs."""
    data, offsets = tb.utf8(texts)
    data = tb.LOWER[data]
    starts, ends, first = tb.spans(WORD[data], offsets)
    words = crc_of_spans(data, starts, ends)
    follows = np.ones(len(words), bool)
    follows[first[:-1][np.diff(first) > 0]] = False
    second = np.flatnonzero(follows)
    spaced = crc_of_joined(words[second - 1], np.broadcast_to(SPACE_CRC, len(second)), np.ones(len(second), np.int64))
    pairs = crc_of_joined(spaced, words[second], (ends - starts)[second])
    return words % buckets, first, pairs % buckets, np.concatenate(([0], np.cumsum(follows)))[first]


def bucket_counts(docs: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How often each bucket occurs in the texts: every task sends one array."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for block in tb.blocks([batch]):
                words, _, pairs, _ = feature_buckets(block.column("text"), buckets)
                total += np.bincount(words, minlength=buckets) + np.bincount(pairs, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    found = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(buckets, np.int64)
    out[found["bucket"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return out


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Scaled log of each bucket's smoothed share in the target over that in the documents."""
    n, n_target, size = float(documents.sum()), float(target.sum()), len(documents)
    return np.array([math.floor(SCALE * math.log((t + 1) * (n + size) / ((s + 1) * (n_target + size))))
                     for s, t in zip(documents.tolist(), target.tolist())], np.int64)


def noise(doc_id: int | None, seed: int) -> int:
    """Scaled Gumbel noise from a hash of the id; a null id counts as empty text."""
    head = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8]
    return math.floor(-SCALE * math.log(-math.log((int(head, 16) + 0.5) / 2 ** 32)))


def importance_scores(docs: DataFrame, target: DataFrame, seed: int = 7, buckets: int = BUCKETS) -> DataFrame:
    """``(doc_id, n_words, n_features, weight, score)`` for every document.

    A text without words has no features and the weight 0; null is such a text.
    """
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in tb.blocks(batches):
            words, first, pairs, first_pair = feature_buckets(block.column("text"), buckets)
            n_words, n = np.diff(first), np.diff(first) + np.diff(first_pair)
            weight = (tb.row_sums(gains[words], first) + tb.row_sums(gains[pairs], first_pair)) // np.maximum(n, 1)
            drawn = np.array([noise(i, seed) for i in block.column("doc_id").to_pylist()], np.int64)
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), *map(pa.array, (n_words, n, weight, weight + drawn))],
                                             names=["doc_id", "n_words", "n_features", "weight", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score, "doc_id long, n_words long, n_features long, weight long, score long")


class Key(NamedTuple):
    """Place of a row in the order of the draw: keys come from the highest score
    down, then from the smallest id up, and those without an id last."""

    fall: int
    doc_id: int


LAST_ID = (1 << 63) - 1
SIDE = "n long, fall long, id long"


def _middle(fall: np.ndarray, ids: np.ndarray) -> dict:
    """The number of keys and the middle one."""
    if not len(fall):
        return {"n": 0, "fall": None, "id": None}
    at = np.lexsort((ids, fall))[(len(fall) - 1) // 2]
    return {"n": len(fall), "fall": int(fall[at]), "id": int(ids[at])}


def _sides(pivot: Key, low: Key | None, high: Key | None):
    """Counts and medians of a partition's keys before and after the pivot,
    among those that lie between ``low`` and ``high``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        falls, ids = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for batch in batches:
            fall, doc_id = (batch.column(c).to_numpy() for c in ("fall", "id"))
            left = np.ones(len(fall), bool)
            if low:
                left &= (fall > low.fall) | ((fall == low.fall) & (doc_id > low.doc_id))
            if high:
                left &= (fall < high.fall) | ((fall == high.fall) & (doc_id < high.doc_id))
            falls.append(fall[left])
            ids.append(doc_id[left])
        fall, doc_id = np.concatenate(falls), np.concatenate(ids)
        before = (fall < pivot.fall) | ((fall == pivot.fall) & (doc_id < pivot.doc_id))
        after = (fall > pivot.fall) | ((fall == pivot.fall) & (doc_id > pivot.doc_id))
        yield pa.RecordBatch.from_pylist([{"before": _middle(fall[before], doc_id[before]),
                                           "after": _middle(fall[after], doc_id[after]),
                                           "same": int(len(fall) - before.sum() - after.sum())}],
                                         pa.schema([(side, pa.struct([(c, pa.int64()) for c in ("n", "fall", "id")]))
                                                    for side in ("before", "after")] + [("same", pa.int64())]))
    return run


def weighted_median(medians: list[tuple[Key, int]]) -> Key:
    """The key at which half of the weight is reached."""
    total, seen = sum(n for _, n in medians), 0
    for key, n in sorted(medians):
        seen += n
        if 2 * seen >= total:
            return key
    raise ValueError("no keys are left")


def cutoff_key(keys: DataFrame, place: int) -> Key:
    """The key at a 1-based ``place`` of ``(fall, id)`` rows, which are not null.

    Each round is one scan of what the last rounds left; the driver gets one row
    for each partition. A round drops a quarter of the keys at least, and about
    half as a rule."""
    low = high = None
    pivot = Key(-1 << 63, -1)  # before all keys: the first round only gathers medians
    while True:
        rows = keys
        if low:
            rows = rows.where(F.col("fall") >= low.fall)
        if high:
            rows = rows.where(F.col("fall") <= high.fall)
        found = rows.mapInArrow(_sides(pivot, low, high), f"before struct<{_struct(SIDE)}>, after struct<{_struct(SIDE)}>, same long").collect()
        n_before, same = sum(r.before.n for r in found), sum(r.same for r in found)
        if place <= n_before:
            high, side = pivot, "before"
        elif place <= n_before + same:
            return pivot
        else:
            low, side = pivot, "after"
            place -= n_before + same
        pivot = weighted_median([(Key(r[side].fall, r[side].id), r[side].n) for r in found if r[side].n])


def _struct(fields: str) -> str:
    return ", ".join(": ".join(f.split()) for f in fields.split(", "))


def rank_for_target(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7,
                    buckets: int = BUCKETS) -> DataFrame:
    """``(doc_id, n_words, n_features, weight, score, rank)`` for every document.

    Of the documents with at least ``min_words`` words, ``percent`` of a hundred
    are drawn (rounded down); they carry ranks from 1 on, the others null. Ids
    are integers. Repeated rows are documents of their own; where not all of
    some equal rows fit in, any of them are drawn. An empty target or table is
    no special case.
    """
    scores = stored(importance_scores(docs, target, seed, buckets), "scores")
    fits = F.col("n_words") >= min_words
    keys = scores.where(fits).select((-F.col("score")).alias("fall"), F.coalesce("doc_id", F.lit(LAST_ID)).alias("id"))
    n_drawn = keys.count() * percent // 100
    if not n_drawn:
        return scores.withColumn("rank", F.lit(None).cast("long"))
    last = cutoff_key(keys, n_drawn)
    fall, doc_id = -F.col("score"), F.coalesce("doc_id", F.lit(LAST_ID))
    drawn = fits & ((fall < last.fall) | ((fall == last.fall) & (doc_id <= last.doc_id)))
    ranked = with_position(scores.where(drawn), [F.desc("score"), F.asc_nulls_last("doc_id")], "rank")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= n_drawn, F.col("rank")))
    return ranked.unionByName(scores.where(~drawn).withColumn("rank", F.lit(None).cast("long")))


def draw_for_target(docs: DataFrame, target: DataFrame, **options) -> DataFrame:
    """The drawn documents with all their columns; see ``rank_for_target``."""
    drawn = rank_for_target(docs, target, **options).where("rank is not null").select("doc_id")
    return docs.join(drawn, "doc_id", "left_semi").select(*docs.columns)


def documents_like_the_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with their scores against the benchmark's texts, and the ranks of a drawn quarter."""
    return rank_for_target(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
