"""Grades documents with an ordinal regression on hashed text.

Ratings have an order: toxic (0), poor (1), good (2). A cumulative-link model
gives each document one score, a sum of weights of its features, and cuts the
score line with ordered thresholds: the chance of a grade above k is
``sigmoid(score - threshold[k])``. All grades share the weights.

Features are the presence of words, of their first four and six bytes, of the
last two characters of tokens with their punctuation, and of a word repeated on
the spot. They are hashed into a table of fixed size. Only those whose presence
goes with the rating far beyond chance get a weight.

The model is fitted on at most ``SAMPLE`` rated documents, the first by a hash
of their ids; every document is graded.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from . import textblocks as tb
from .decontamination import WORD

SAMPLE = 10_000
SLOT_BITS = 18
#: Least deviation from chance, in standard errors, of a feature with a weight.
MIN_SIGNAL = 5.0
GRADES = 3
KEEP_FROM = 0.5
RATE, PASSES, BATCH = 0.05, 15, 128


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Slots of each text's distinct features, flattened, with offsets."""
    data, offsets = tb.utf8(texts)
    lower = tb.LOWER[data]
    starts, ends, first = tb.spans(~tb.SPACE[data], offsets)
    word_starts, word_ends, first_word = tb.spans(WORD[lower], offsets)
    tokens = tb.span_hashes(data, starts, ends)
    token_row, word_row = tb.rows_of(first), tb.rows_of(first_word)
    same = np.zeros(len(tokens), bool)
    same[1:] = (tokens[1:] == tokens[:-1]) & (token_row[1:] == token_row[:-1])
    hashes = [tb.span_hashes(lower, word_starts, word_ends),
              tb.span_hashes(lower, word_starts, np.minimum(word_ends, word_starts + 4)),
              tb.span_hashes(lower, word_starts, np.minimum(word_ends, word_starts + 6)),
              tb.span_hashes(data, np.maximum(starts, ends - 2), ends),
              np.zeros(same.sum(), np.uint64)]
    rows = np.concatenate((word_row, word_row, word_row, token_row, token_row[same])).astype(np.uint64)
    slots = np.concatenate([tb.mix(h + np.uint64(kind + 1)) >> np.uint64(64 - SLOT_BITS) for kind, h in enumerate(hashes)])
    found = np.unique((rows << np.uint64(SLOT_BITS)) | slots)
    at = np.searchsorted(found, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(SLOT_BITS))
    return (found & np.uint64((1 << SLOT_BITS) - 1)).astype(np.int32), at


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, slots: np.ndarray, at: np.ndarray) -> np.ndarray:
        """For each text, the chance of a grade above 0, above 1, ..."""
        score = np.bincount(tb.rows_of(at), self.weights[slots], len(at) - 1)
        return _sigmoid(score[:, None] - self.thresholds)


def _telling(slots: np.ndarray, at: np.ndarray, grades: np.ndarray) -> np.ndarray:
    """Which slots go with a grade above some k far more or less than by chance."""
    rows, size = tb.rows_of(at), 1 << SLOT_BITS
    n = np.bincount(slots, minlength=size)
    signal = np.zeros(size)
    for k in range(GRADES - 1):
        higher = (grades > k) - (grades > k).mean()
        signal = np.maximum(signal, np.abs(np.bincount(slots, higher[rows], size)) / (higher.std() * np.sqrt(np.maximum(n, 5)) + 1e-9))
    return signal >= MIN_SIGNAL


def fit(slots: np.ndarray, at: np.ndarray, grades: np.ndarray) -> OrdinalModel:
    """Fits weights and ordered thresholds by gradient steps with a rate for
    each parameter (AdaGrad). Without rated texts all grade alike."""
    size = 1 << SLOT_BITS
    weights, thresholds = np.zeros(size), np.arange(GRADES - 1) - 2.0
    if not len(grades):
        return OrdinalModel(weights, thresholds)
    keep = _telling(slots, at, grades)[slots]
    slots, at = slots[keep], np.concatenate(([0], np.cumsum(keep)))[at]
    seen, threshold_seen = np.full(size, 1e-6), np.full(GRADES - 1, 1e-6)
    order = np.random.default_rng(0)
    for _ in range(PASSES):
        mixed = order.permutation(len(grades))
        for own in np.split(mixed, range(BATCH, len(mixed), BATCH)):
            grade, count = grades[own], (at[1:] - at[:-1])[own]
            row = np.repeat(np.arange(len(own)), count)
            used = slots[np.repeat(at[own] - (np.cumsum(count) - count), count) + np.arange(count.sum())]
            score = np.bincount(row, weights[used], len(own))
            below = _sigmoid(np.append(thresholds, np.inf)[grade] - score)  # chance of this grade or a lower one
            under = np.where(grade > 0, _sigmoid(thresholds[grade - 1] - score), 0.0)
            below = np.where(grade < GRADES - 1, below, 1.0)
            chance = np.maximum(below - under, 1e-9)
            up, low = below * (1 - below) / chance, under * (1 - under) / chance
            step = np.bincount(used, (up - low)[row], size) / len(own)
            seen += step * step
            weights -= RATE * step / np.sqrt(seen)
            step = np.array([low[grade == k + 1].sum() - up[grade == k].sum() for k in range(GRADES - 1)]) / len(own)
            threshold_seen += step * step
            thresholds = np.maximum.accumulate(thresholds - RATE * step / np.sqrt(threshold_seen))
    return OrdinalModel(weights, thresholds)


def _featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in tb.blocks(batches):
        yield pa.RecordBatch.from_arrays([block.column("grade"), tb.lists(*features(block.column("text")))], names=["grade", "slots"])


def fit_on_ratings(docs: DataFrame, ratings: DataFrame, sample: int = SAMPLE) -> OrdinalModel:
    """The model for ``ratings`` ``(doc_id, grade)`` of ``docs``, fitted on at
    most ``sample`` of them. Rows with a null are left out."""
    chosen = ratings.dropna().dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rated = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("grade", "text")
    rows = rated.mapInArrow(_featurize, "grade int, slots array<int>").toArrow().combine_chunks()
    slots = rows.column("slots").combine_chunks()
    counts = np.asarray(slots.value_lengths(), np.int64)
    return fit(np.asarray(slots.flatten()), np.concatenate(([0], np.cumsum(counts))), np.asarray(rows.column("grade")))


def grade_documents(docs: DataFrame, ratings: DataFrame, sample: int = SAMPLE, keep_from: float = KEEP_FROM) -> DataFrame:
    """``(doc_id, expected_grade, top_probability, kept)`` for every document.

    ``top_probability`` is the chance of the best grade; documents with at
    least ``keep_from`` are kept. A null or empty text has no features and so
    the grade that the thresholds alone give.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit_on_ratings(docs, ratings, sample))

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in tb.blocks(batches):
            above = model.value.above(*features(block.column("text")))
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(above.sum(1)), pa.array(above[:, -1])],
                                             names=["doc_id", "expected_grade", "top_probability"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    graded = docs.select("doc_id", "text").mapInArrow(grade, f"doc_id {id_type}, expected_grade double, top_probability double")
    return graded.withColumn("kept", F.col("top_probability") >= keep_from)


def ratings_from_labels(labels: DataFrame) -> DataFrame:
    """One grade from two labels: toxic documents come last, whatever their quality."""
    grade = F.when(F.col("toxic") == 1, 0).otherwise(F.col("quality") + 1)
    return labels.select("doc_id", grade.cast("int").alias("grade"))


def document_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's grade, by a model of the labelled ones."""
    return grade_documents(read_table(spark, tables_dir, "documents"), ratings_from_labels(read_table(spark, tables_dir, "labels")))
