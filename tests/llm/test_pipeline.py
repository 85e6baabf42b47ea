"""The stages of the corpus pipeline on odd rows and clashing columns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

from .rows import SCHEMA, invented_documents

CLASHING = ["n_words", "n_cut", "host_rejected", "_runs", "n_hit", "kept", "family"]


@pytest.fixture(scope="module")
def tables_dir(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    long = max((r[1] for r in invented_documents() if r[1]), key=len)
    spark.createDataFrame([(1, " ".join(long.split()[:30])), (2, None), (3, "")], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1], ids=[n for n, _ in corpus_pipeline.STAGES[:-1]])
def test_stages_keep_the_columns_of_documents(spark, tables_dir, name, stage):
    rows = [*invented_documents(60), (500, "long " * 20 + "w" * 300_000, "en", "s", 0)]
    docs = spark.createDataFrame(rows, SCHEMA).select("*", *[F.concat(F.lit(c), F.col("doc_id").cast("string")).alias(c) for c in CLASHING])
    kept = stage(spark, docs, tables_dir)
    assert kept.columns == docs.columns
    found = kept.collect()
    assert 0 < len(found) <= len(rows)
    assert all(r[c] == f"{c}{r.doc_id}" for r in found for c in CLASHING)
    assert stage(spark, docs.limit(0), tables_dir).count() == 0


def test_all_stages_run_after_each_other(spark, tables_dir):
    spark.createDataFrame(invented_documents(60), SCHEMA).write.mode("overwrite").parquet(f"{tables_dir}/documents.parquet")
    packed = corpus_pipeline.run(spark, tables_dir).collect()
    assert packed and all(r.length <= 2048 for r in packed)
