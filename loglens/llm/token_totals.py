"""Token totals by source, language and tokenizer, kept current by changes.

Totals are sums, so they follow from signed changes: a new document adds its
tokens, a deleted one takes them away, and a revised one does both. Changes
come in batches. Each commit appends the batch's small sums in one atomic
write; if a batch is committed again, after a lost answer for instance, only
its first commit counts.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_dir
from ..sources.tables import read_table
from . import textblocks as tb
from .tokens import default_vocabulary, encoder

KEY = ["source", "lang", "tokenizer"]
STORED = "batch_id string, attempt string, committed_at timestamp, source string, lang string, tokenizer string, " \
         "n_docs long, n_tokens long"


def count_tokens(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``(source, lang, tokenizer, n_tokens)`` for every document. The file's
    name stands for the tokenizer's version. Null and empty texts have 0."""
    path = vocabulary or default_vocabulary()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in tb.blocks(batches):
            _, at = encoder(path).encode(block.column("text"))
            yield pa.RecordBatch.from_arrays([block.column("source"), block.column("lang"), pa.array(np.diff(at), pa.int64())],
                                             names=["source", "lang", "n_tokens"])

    counted = docs.select("source", "lang", "text").mapInArrow(count, "source string, lang string, n_tokens long")
    return counted.withColumn("tokenizer", F.lit(os.path.basename(path)))


def signed_changes(added: DataFrame | None = None, removed: DataFrame | None = None) -> DataFrame:
    """Sums to add to the totals, from the counts of rows that came and rows
    that went. A revised document is in both, with its old and its new count;
    what didn't change cancels out."""
    parts = [side.select(*KEY, F.lit(sign).alias("sign"), "n_tokens") for side, sign in ((added, 1), (removed, -1)) if side is not None]
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return (rows.groupBy(*KEY).agg(F.sum("sign").alias("n_docs"), F.sum(F.col("sign") * F.col("n_tokens")).alias("n_tokens"))
            .where("n_docs != 0 or n_tokens != 0"))


def commit(changes: DataFrame, store: str, batch_id: str) -> None:
    """Appends a batch of changes to the folder ``store``."""
    (changes.select(F.lit(batch_id).alias("batch_id"), F.lit(uuid.uuid4().hex).alias("attempt"),
                    F.current_timestamp().alias("committed_at"), *KEY, "n_docs", "n_tokens")
     .coalesce(1).write.mode("append").parquet(store))


def totals(spark: SparkSession, store: str) -> DataFrame:
    """Current documents and tokens of every source, language and tokenizer."""
    rows = spark.read.schema(STORED).parquet(store)
    first = rows.groupBy("batch_id").agg(F.min(F.struct("committed_at", "attempt")).alias("first"))
    counted = rows.join(first.select("batch_id", F.col("first.attempt").alias("attempt")), ["batch_id", "attempt"])
    return (counted.groupBy(*KEY).agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
            .where("n_docs != 0 or n_tokens != 0"))


def corpus_token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals after the first load of all documents into a new store."""
    store = new_work_dir(spark, "token-totals")
    commit(signed_changes(added=count_tokens(read_table(spark, tables_dir, "documents"))), store, "first load")
    return totals(spark, store)
