"""From raw documents to packed training sequences, one stage after another.

Every stage takes the documents that the stage before it kept and returns
documents with the same columns; the last one returns packed token sequences.
``run`` writes each stage's result to the shared folder as Parquet and hands
what was written to the next one.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.decontamination import find_benchmark_text
from loglens.llm.near_duplicates import near_duplicate_groups
from loglens.llm.packing import pack_documents
from loglens.llm.quality_rules import judge_documents
from loglens.llm.sentence_spans import remove_repeated_passages
from loglens.llm.tables import join_checked, stored
from loglens.sources.tables import read_table


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

#: Columns that the stages read or write.
DOCUMENT = ["doc_id", "text", "lang", "source", "n_chars"]


def keeping_columns(stage: Stage) -> Stage:
    """``stage`` with all other columns of the documents out of its way: they have
    neutral names while it runs, so they can't clash with columns of its own."""
    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        neutral = {c: c if c in DOCUMENT else f"given_{i}" for i, c in enumerate(docs.columns)}
        kept = stage(spark, docs.withColumnsRenamed(neutral), tables_dir)
        return kept.withColumnsRenamed({new: old for old, new in neutral.items()})
    return run


@keeping_columns
def drop_poor_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules and whose host does too."""
    return judge_documents(docs).where("kept").select(*docs.columns)


@keeping_columns
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    copies = near_duplicate_groups(docs).where("not kept").select("doc_id")
    return join_checked(docs, copies, "doc_id", "left_anti")


@keeping_columns
def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has; those with nothing left go."""
    cut = remove_repeated_passages(docs).where("n_cut = 0 or text != ''")
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


@keeping_columns
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without any text of the benchmark."""
    found = find_benchmark_text(docs, read_table(spark, tables_dir, "benchmark"))
    return found.where("n_hit = 0").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of documents with their token ids and places in sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents under ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
