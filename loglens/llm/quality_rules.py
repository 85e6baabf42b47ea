"""Quality rules for single texts and for whole hosts.

A text fails the base rule when it has fewer than ten words or when more than
a fifth of its words lie in five-word passages that the text repeats. A host
is judged by the share of its documents that fail: small hosts say little, so
each rate is shrunk towards a beta prior fitted to the rates of all hosts, and
documents of hosts above ``max_host_rate`` go too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpointed
from ..sources.tables import read_table
from . import textblocks as tb
from .tables import join_checked, schema_with

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW = 5
#: A host goes when more than this share of its documents is expected to fail.
MAX_HOST_RATE = 0.6
#: Strength of the prior, in documents, where hosts differ too little to fit one.
WEAKEST_PRIOR, STRONGEST_PRIOR = 2.0, 1000.0

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in tb.blocks(batches):
        data, offsets = tb.utf8(block.column("text"))
        in_word = ~tb.SPACE[data]
        starts, ends, first = tb.spans(in_word, offsets)
        windows = np.maximum(np.diff(first) - WINDOW + 1, 0)
        at = np.concatenate(([0], np.cumsum(windows)))
        begin = np.repeat(first[:-1] - at[:-1], windows) + np.arange(at[-1])
        hashes = tb.range_hashes(tb.span_hashes(data, starts, ends), begin, begin + WINDOW)
        rows = tb.rows_of(at)
        repeated = tb.seen_before(hashes, rows) | tb.seen_before(hashes[::-1], rows[::-1])[::-1]
        in_repeat = tb.covered(begin[repeated], begin[repeated] + WINDOW, len(starts))
        line_starts, line_ends, first_line = tb.spans(data != 0x0A, offsets)
        has_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
        dup_line = has_word & tb.seen_before(tb.span_hashes(data, line_starts, line_ends), tb.rows_of(first_line))
        yield tb.with_columns(block, {
            "n_words": pa.array(np.diff(first), pa.int64()),
            "word_chars": pa.array(tb.row_sums(in_word & ((data & 0xC0) != 0x80), offsets)),
            "n_symbols": pa.array(tb.row_sums(SYMBOLS[data], offsets)),
            "n_dup_lines": pa.array(tb.row_sums(dup_line, first_line)),
            "n_repeat_words": pa.array(tb.row_sums(in_repeat, first)),
        })


def measure_texts(docs: DataFrame) -> DataFrame:
    """``docs`` with the counts that rules are stated in.

    Words are runs of anything but ASCII white space. ``word_chars`` are code
    points in words, ``n_symbols`` characters typical of markup, ``n_dup_lines``
    lines with a word that equal an earlier line, ``n_repeat_words`` words in
    five-word passages that occur twice or more in the text. A null or empty
    text has zeros. Columns of these names are replaced.
    """
    docs = docs.drop(*MEASURES)
    return docs.mapInArrow(_measure, schema_with(docs, ", ".join(f"{m} long" for m in MEASURES)))


def host_verdicts(judged: DataFrame, host: str = "source", failed: str = "base_failed",
                  max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """One row per host: documents, failures, the shrunk failure rate and
    whether the host is rejected. Rows without a host are left out.

    The prior's mean is the share of failures over all hosts' documents; its
    strength comes from how far host rates spread beyond what their sizes
    explain (method of moments).
    """
    hosts = checkpointed(judged.where(F.col(host).isNotNull()).groupBy(host)
                         .agg(F.count(F.lit(1)).alias("n_docs"), F.sum(F.col(failed).cast("long")).alias("n_failed")))
    n, f = F.col("n_docs"), F.col("n_failed")
    docs, failures, squares, n_hosts = hosts.agg(F.sum(n), F.sum(f), F.sum(n * n), F.count(F.lit(1))).first()
    mean, strength = 0.0, STRONGEST_PRIOR
    if docs:
        mean = failures / docs
        apart = hosts.agg(F.sum(n * F.pow(f / n - F.lit(mean), 2))).first()[0]
        noise = mean * (1 - mean)
        between = (apart - (n_hosts - 1) * noise) / max(docs - squares / docs, 1.0)
        if between > 0:
            strength = min(max(noise / between - 1, WEAKEST_PRIOR), STRONGEST_PRIOR)
    rate = (f + F.lit(mean * strength)) / (n + F.lit(strength))
    return hosts.withColumn("failure_rate", rate).withColumn("host_rejected", rate > max_rate)


def judge_documents(docs: DataFrame, host: str = "source", max_host_rate: float = MAX_HOST_RATE) -> DataFrame:
    """``docs`` with the measures of ``measure_texts``, ``base_failed`` and ``kept``.

    A document is kept when it passes the base rule and its host is not
    rejected; one without a host is judged by the base rule alone. Texts are
    read twice, for the hosts' rates and for the result, rather than stored.
    """
    n, repeats = F.col("n_words"), F.col("n_repeat_words")
    judged = measure_texts(docs.drop("base_failed", "kept", "host_rejected")).withColumn(
        "base_failed", (n < MIN_WORDS) | (100 * repeats > MAX_REPEAT_PERCENT * n))
    hosts = host_verdicts(judged, host, max_rate=max_host_rate).select(host, "host_rejected")
    return (join_checked(judged, hosts, host)
            .withColumn("kept", ~F.col("base_failed") & ~F.coalesce("host_rejected", F.lit(False)))
            .drop("host_rejected"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return judge_documents(docs).select("doc_id", *MEASURES, "base_failed", "kept")
