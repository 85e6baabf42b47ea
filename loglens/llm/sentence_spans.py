"""Removes passages that documents share, by hashing runs of sentences.

A run starts (or ends) at every sentence and takes in as many whole sentences
as it needs to have two of them and ``MIN_WORDS`` words. A run that occurs in
a document with a smaller id, or earlier in its own document, is repeated, and
all its sentences go. Runs are compared over the whole corpus by their hashes:
documents send each run once, a combinable minimum finds the first document of
each, and only the runs to cut travel back.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from . import textblocks as tb
from .tables import schema_with

MIN_SENTENCES = 2
MIN_WORDS = 20
#: Long sentences are taken as several, each of at least this many words, ...
APART = 4
#: ... and of at most this many.
LONGEST = 25

FULL_STOP = np.zeros(256, bool)
FULL_STOP[list(b".!?")] = True


@dataclass
class Runs:
    """Runs of sentences of a block of texts. ``begin`` and ``end`` are sentence
    numbers, ``again`` says that the run occurs earlier in its own text."""

    data: np.ndarray
    offsets: np.ndarray
    sentence_at: np.ndarray  # byte offset of each sentence
    first_sentence: np.ndarray  # of each row
    begin: np.ndarray
    end: np.ndarray
    row: np.ndarray
    hash: np.ndarray
    again: np.ndarray


def _sentence_starts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Numbers of the words that begin a sentence: after a full stop, on a new
    line, or inside a long sentence where the words themselves say so.

    Such a word has the smallest hash, taken with the word before it, among
    the ``APART`` words on either side. A passage that two texts share is thus
    cut alike in both, even if it begins in mid-sentence. Where words repeat so
    that none is smallest, a sentence ends at its greatest length.
    """
    new = np.zeros(len(starts) + 1, bool)
    new[first] = True
    new = new[:-1]
    lines = np.concatenate(([0], np.cumsum(data == 0x0A)))
    new[1:] |= FULL_STOP[data[ends[:-1] - 1]] | (lines[starts[1:]] > lines[ends[:-1]])
    number = np.arange(len(starts))
    bounds = np.append(np.flatnonzero(new), len(starts))
    sentence = np.cumsum(new) - 1
    pair = np.zeros(len(starts), np.uint64)
    pair[1:] = tb.mix(hashes[1:] + tb.mix(hashes[:-1]))
    inside = np.flatnonzero((number - bounds[sentence] >= APART) & (bounds[sentence + 1] - number > APART))
    for k in range(1, APART + 1):
        inside = inside[(pair[inside] < pair[inside - k]) & (pair[inside] <= pair[inside + k])]
    new[inside] = True
    since = number - np.maximum.accumulate(np.where(new, number, 0))
    return np.flatnonzero(since % LONGEST == 0)


def sentence_runs(texts: pa.Array) -> Runs:
    data, offsets = tb.utf8(texts)
    starts, ends, first = tb.spans(~tb.SPACE[data], offsets)
    words = tb.span_hashes(data, starts, ends)
    word_at = _sentence_starts(data, starts, ends, first, words) if len(starts) else np.zeros(0, np.int64)
    first_sentence = np.searchsorted(word_at, first)
    rows = tb.rows_of(first_sentence)
    bounds = np.append(word_at, len(starts))  # words of sentence i: bounds[i] to bounds[i + 1]
    number = np.arange(len(word_at))
    forward = np.maximum(np.searchsorted(bounds, word_at + MIN_WORDS), number + MIN_SENTENCES)
    back = np.minimum(np.searchsorted(bounds, bounds[1:] - MIN_WORDS, "right") - 1, number + 1 - MIN_SENTENCES)
    fits_forward, fits_back = forward <= first_sentence[rows + 1], back >= first_sentence[rows]
    begin = np.concatenate((number[fits_forward], back[fits_back]))
    end = np.concatenate((forward[fits_forward], number[fits_back] + 1))
    pairs = np.unique(begin * (len(word_at) + 1) + end)
    begin, end = pairs // (len(word_at) + 1), pairs % (len(word_at) + 1)
    hashes = tb.range_hashes(words, bounds[begin], bounds[end])
    return Runs(data, offsets, starts[word_at], first_sentence, begin, end, rows[begin], hashes,
                tb.seen_before(hashes, rows[begin]))


def _hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in tb.blocks(batches):
        runs = sentence_runs(block.column("text"))
        once = ~runs.again
        yield pa.RecordBatch.from_arrays(
            [block.column("doc_id").take(pa.array(runs.row[once])), pa.array(runs.hash[once].view(np.int64))],
            names=["doc_id", "run"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in tb.blocks(batches):
        runs = sentence_runs(block.column("text"))
        repeated = block.column("_runs")
        counts = np.asarray(repeated.value_lengths().fill_null(0), np.int64)
        keys = np.asarray(repeated.flatten(), np.int64).view(np.uint64)
        salt = tb.mix(np.arange(1, len(counts) + 1, dtype=np.uint64))
        gone = runs.again | np.isin(runs.hash ^ salt[runs.row], keys ^ np.repeat(salt, counts))
        cut = tb.covered(runs.begin[gone], runs.end[gone], len(runs.sentence_at))
        sentence_end = np.append(runs.sentence_at[1:], len(runs.data))
        last = runs.first_sentence[1:][np.diff(runs.first_sentence) > 0] - 1
        sentence_end[last] = runs.offsets[1:][np.diff(runs.first_sentence) > 0]
        keep = ~tb.covered(runs.sentence_at[cut], sentence_end[cut], len(runs.data))
        text = pa.LargeStringArray.from_buffers(
            len(block), pa.py_buffer(np.concatenate(([0], np.cumsum(tb.row_sums(keep, runs.offsets))))),
            pa.py_buffer(runs.data[keep].tobytes()))
        yield tb.with_columns(block, {
            "text": pc.if_else(block.column("text").is_valid(), text.cast(pa.string()), None),
            "n_sentences": pa.array(np.diff(runs.first_sentence), pa.int64()),
            "n_cut": pa.array(tb.row_sums(cut, runs.first_sentence))})


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` without the sentences of any repeated run.

    ``text`` keeps what is left, as it stood. Adds ``n_sentences`` and
    ``n_cut``; columns of these names are replaced. The first occurrence of a
    run stays: the one in the smallest ``doc_id``. Null texts stay null; texts
    too short for a run stay whole. Rows that share an id count as one
    document; in rows without an id only repeats within the text go.
    """
    docs = docs.drop("n_sentences", "n_cut", "_runs")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    sent = docs.select("doc_id", "text").where("doc_id is not null").mapInArrow(_hashes, f"doc_id {id_type}, run long")
    first = (sent.groupBy("run").agg(F.min("doc_id").alias("_first"), F.max("doc_id").alias("_last"))
             .where("_first < _last"))
    cuts = (sent.join(first, "run").where("doc_id > _first").groupBy("doc_id")
            .agg(F.collect_list("run").alias("_runs")))
    schema = schema_with(docs, "_runs array<long>, n_sentences long, n_cut long")
    order = [*docs.columns, "_runs"]
    return docs.join(cuts, "doc_id", "left").select(*order).mapInArrow(_cut, schema).drop("_runs")


def passage_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the text that remains of it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).select("doc_id", "n_sentences", "n_cut", "text")
