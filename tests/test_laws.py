"""Jobs without a fixed answer, checked against brute force or their laws,
on the regular tables and on the copies with nulls and repeated rows."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from loglens.plans import cdn, follows, keyed, visits, words


@pytest.fixture(params=["sf0.01", "odd"])
def sf01(request, data_root):
    import os
    return os.path.join(data_root, request.param)


def _edges_local(spark, sf01):
    return [tuple(r) for r in follows.follow_graph_edges(
        spark.read.parquet(f"{sf01}/follow_edges.parquet")).collect()]


def test_user_influence_rank_matches_power_iteration(spark, sf01):
    got = {r.node: r.score for r in follows.user_influence_rank_job(spark, sf01).collect()}
    edges = _edges_local(spark, sf01)
    nodes = sorted({x for e in edges for x in e})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    for s, _ in edges:
        out[idx[s]] += 1
    s = np.full(n, 1.0 / n)
    for _ in range(1000):
        contrib = np.zeros(n)
        for a, b in edges:
            contrib[idx[b]] += s[idx[a]] / out[idx[a]]
        dangling = s[out == 0].sum()
        nxt = 0.15 / n + 0.85 * (contrib + dangling / n)
        done = np.abs(nxt - s).sum() < 1e-15
        s = nxt
        if done:
            break
    assert set(got) == set(nodes)
    assert math.isclose(sum(got.values()), 1.0, abs_tol=1e-9)
    assert max(abs(got[v] - s[idx[v]]) for v in nodes) < 1e-10


def test_follower_components_match_union_find(spark, sf01):
    got = {r.node: r.component for r in follows.follower_components_job(spark, sf01).collect()}
    e = follows.valid_edges(spark.read.parquet(f"{sf01}/follow_edges.parquet")).where("follower is not null")
    links = [(r.user, r.follower) for r in e.collect()]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        if a == b:
            continue
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    names = {x for a, b in links if a != b for x in (a, b)}
    want = {}
    for x in names:
        want.setdefault(find(x), []).append(x)
    expected = {x: min(group) for group in want.values() for x in group}
    assert got == expected


def test_approx_top_words_laws(spark, sf01):
    lines = spark.read.parquet(f"{sf01}/word_lines.parquet")
    exact = {r.word: r["count"] for r in words.word_counts(lines, keep_empty=False).collect()}
    n = sum(exact.values())
    got = {r.word: r.est_count for r in words.approx_top_words_job(spark, sf01).collect()}
    for w, c in exact.items():
        if c >= 0.001 * n:
            assert w in got
    for w, est in got.items():
        assert exact[w] >= 0.0005 * n
        assert abs(est - exact[w]) <= 0.0001 * n + 0.5


def test_approx_distinct_clients_within_bound(spark, sf01):
    exact = {r.location: r.clients for r in cdn.distinct_clients_exact_job(spark, sf01).collect()}
    got = {r.location: r.approx_clients for r in cdn.approx_distinct_clients_by_region_job(spark, sf01).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        if v <= 100:
            assert got[k] == v
        else:
            assert abs(got[k] - v) <= 0.05 * v


def test_sample_requests_laws(spark, sf01):
    log = spark.read.parquet(f"{sf01}/cdn_log.parquet")
    a = cdn.sample_requests_job(spark, sf01)
    b = cdn.sample_requests_job(spark, sf01)
    n = log.count()
    k = a.count()
    assert abs(k - 0.01 * n) <= 5 * math.sqrt(0.0099 * n)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert a.exceptAll(log.select("received_at", "line")).count() == 0


def test_sample_does_not_depend_on_file_splits(spark, sf01):
    want = sorted(map(tuple, cdn.sample_requests_job(spark, sf01).collect()))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
        assert sorted(map(tuple, cdn.sample_requests_job(spark, sf01).collect())) == want
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_cluster_requests_by_client_laws(spark, sf01):
    out = cdn.cluster_requests_by_client_job(spark, sf01)
    assert out.rdd.getNumPartitions() == 64
    per = out.groupBy("client").agg(F.countDistinct("partition_id").alias("p"))
    assert per.where("p > 1").count() == 0
    assert out.agg(F.min("partition_id"), F.max("partition_id")).first()[0] >= 0
    valid = cdn.log_clients(spark.read.parquet(f"{sf01}/cdn_log.parquet"), keep=["line"]).where(
        "ip_number is not null").select("client", "line")
    assert out.select("client", "line").exceptAll(valid).count() == 0
    assert valid.exceptAll(out.select("client", "line")).count() == 0


def test_first_n_log_rows_laws(spark, sf01):
    out = cdn.first_n_log_rows_job(spark, sf01)
    log = spark.read.parquet(f"{sf01}/cdn_log.parquet")
    assert out.count() == min(1000, log.count())
    assert out.exceptAll(log).count() == 0


def _partition_matches(df):
    tagged = df.withColumn("_p", F.spark_partition_id())
    return tagged.where(F.col("_p") != F.col("partition_id")).count() == 0


def test_events_partition_per_type_layout(spark, sf01):
    out = keyed.events_partition_per_type_job(spark, sf01)
    k = spark.read.parquet(f"{sf01}/events.parquet").where("event_type is not null").select(
        "event_type").distinct().count()
    assert out.rdd.getNumPartitions() == k + 1
    assert _partition_matches(out)


def test_partition_per_section_layout(spark, sf01):
    out = visits.partition_per_section_job(spark, sf01)
    assert out.rdd.getNumPartitions() == 13
    assert _partition_matches(out)


def test_category_user_sorted_layout(spark, sf01):
    out = follows.category_user_sorted_layout_job(spark, sf01)
    parts = out.rdd.glom().collect()
    seen = {}
    for i, rows in enumerate(parts):
        keys = [(r.category, -r.followers, r.user) for r in rows]
        assert keys == sorted(keys)
        for r in rows:
            assert seen.setdefault(r.category, i) == i


def test_word_counts_report_lines(spark, sf01, tmp_path):
    out = str(tmp_path / "report")
    counts = words.word_counts_job(spark, sf01, out)
    lines = [r.value for r in spark.read.text(out).collect()]
    import glob
    files = sorted(glob.glob(out + "/part-*"))
    ordered = [ln.rstrip("\n") for f in files for ln in open(f, encoding="utf-8")]
    want = [f"({r.word},{r['count']})" for r in counts.collect()]
    assert ordered == want
    assert Counter(lines) == Counter(want)


def test_walk_with_the_links_of_every_source_split(spark, sf01):
    """Dealing links into parts, however small, gives the same scores."""
    from loglens.operators.graph import random_walk_scores
    edges = follows.follow_graph_edges(spark.read.parquet(f"{sf01}/follow_edges.parquet"))
    a = {r.node: r.score for r in random_walk_scores(edges, tol=1e-9).collect()}
    b = {r.node: r.score for r in random_walk_scores(edges, tol=1e-9, part_links=1).collect()}
    assert a.keys() == b.keys() and max(abs(a[k] - b[k]) for k in a) < 1e-12


def test_components_of_a_long_chain(spark):
    """The smallest name sits beside the largest, and every second one apart."""
    from loglens.operators.graph import connected_components
    order = [i // 2 if i % 2 == 0 else 599 - i // 2 for i in range(600)]
    links = [(f"{a:03d}", f"{b:03d}") for a, b in zip(order, order[1:])] + [("x", "y"), ("z", "z"), (None, "x")]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, ["a", "b"])).collect()}
    assert got == {f"{i:03d}": "000" for i in range(600)} | {"x": "x", "y": "x"}


def test_walk_on_small_graphs(spark):
    """A ring with a way in and a way out, a star without relays, and no links at all."""
    from loglens.operators.graph import NotConvergedError, random_walk_scores

    def scores(links, **options):
        return {r.node: r.score for r in random_walk_scores(spark.createDataFrame(links, "src string, dst string"), **options).collect()}

    ring = [("a", "b"), ("b", "c"), ("c", "a"), ("in", "a"), ("b", "out")]
    got = scores(ring)
    names = sorted({v for link in ring for v in link})
    chance = np.zeros((5, 5))
    for a, b in ring:
        chance[names.index(b), names.index(a)] = 1 / sum(a == other for other, _ in ring)
    chance[:, chance.sum(0) == 0] = 1 / 5
    want = np.linalg.solve(np.eye(5) - 0.85 * chance, np.full(5, 0.15 / 5))
    assert got.keys() == set(names) and max(abs(got[v] - x) for v, x in zip(names, want)) < 1e-11
    assert scores([("a", "x"), ("b", "x")]) == pytest.approx({"a": 1 / 4.7, "b": 1 / 4.7, "x": 2.7 / 4.7})
    assert scores([]) == {}
    with pytest.raises(NotConvergedError):
        scores(ring, max_iter=4)
