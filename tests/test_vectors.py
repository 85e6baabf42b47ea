"""Similar vectors against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from loglens.plans import vectors


def check(rows, got, n, least):
    """At least ``least`` of all rows are as good as the true neighbour of their rank."""
    usable = {i: np.array(v, float) for i, v in rows if v and None not in v and np.isfinite(v).all() and np.any(v)}
    hits = total = 0
    by_id = {}
    for r in got:
        by_id.setdefault(r.vec_id, []).append(r)
    for size in {len(v) for v in usable.values()}:
        ids = np.array([i for i, v in usable.items() if len(v) == size])
        unit = np.stack([usable[i] / np.linalg.norm(usable[i]) for i in ids])
        place = {i: k for k, i in enumerate(ids.tolist())}
        for k, i in enumerate(ids.tolist()):
            alike = unit @ unit[k]
            true = np.sort(np.delete(alike, k))[::-1][:n]
            found = sorted(by_id.pop(i, []), key=lambda r: r.rank)
            assert [r.rank for r in found] == list(range(1, len(true) + 1))
            assert len({r.neighbour for r in found} - {i}) == len(found)
            assert np.allclose([r.similarity for r in found], [alike[place[r.neighbour]] for r in found], atol=1e-6)
            hits += sum(r.similarity >= true[-1] - 1e-6 for r in found)
            total += len(true)
    assert not by_id and hits >= least * total, hits / total


@pytest.mark.parametrize("tables, block", [("sf0.1", vectors.BLOCK), ("sf0.1", 200), ("odd", 100)])
def test_most_neighbours_are_found(spark, data_root, tables, block, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", block)
    table = spark.read.parquet(f"{data_root}/{tables}/embeddings.parquet")
    rows = [(r.vec_id, r.embedding) for r in table.collect()]
    check(rows, vectors.similar_vectors_job(spark, f"{data_root}/{tables}").collect(), 10, 0.9)


def test_gathered_vectors_need_few_lists(spark):
    rng = np.random.default_rng(6)
    groups = rng.normal(size=(20, 8))
    unit = np.repeat(groups, 40, axis=0) + rng.normal(size=(800, 8)) * 0.05
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    classes = spark.createDataFrame([(u.tolist(),) for u in unit], "unit array<double>")
    centres = vectors.fit_centres(unit, 20)
    assert vectors.lists_to_visit(classes, unit[::9], centres, 5, 0.9) <= 3


@pytest.mark.parametrize("block", [vectors.BLOCK, 1000])
def test_equal_short_and_unusable_vectors(spark, block, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", block)
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=3).tolist()) for i in range(60)] + [(100 + i, [1.0, 2.0, 3.0]) for i in range(20)]
    rows += [(200, [1.0, 0.0]), (201, [2.0, 0.0]), (202, [0.5]), (203, None), (204, []), (205, [0.0, 0.0, 0.0]),
             (206, [1.0, None, 2.0]), (207, [float("nan"), 1.0, 1.0]), (208, [float("inf"), 1.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    check(rows, vectors.similar_vectors(table, 5, 1.0).collect(), 5, 1)
