"""Physical plans: the shapes the jobs rely on to scale."""

import re

from loglens.operators.graph import _walk
from loglens.plans import cdn, follows, profiles, visits, words


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_range_lookup_is_an_equi_join(spark, sf01):
    p = plan(cdn.locate_addresses_job(spark, sf01))
    assert "BroadcastHashJoin" in p
    assert "NestedLoopJoin" not in p and "CartesianProduct" not in p


def test_broadcast_lookup_then_partial_count(spark, sf01):
    p = plan(cdn.hits_by_isp_job(spark, sf01))
    assert "BroadcastHashJoin" in p and "partial_sum" in p
    assert "NestedLoopJoin" not in p
    log_side = p.split("BroadcastHashJoin")[1].split("BroadcastExchange")[0]
    assert "Exchange" not in log_side


def test_lookup_without_broadcast_counts_per_address_first(spark, sf01, monkeypatch):
    from loglens.operators import joins
    monkeypatch.setattr(joins, "DEFAULT_BROADCAST_ROWS", 0)
    p = plan(cdn.hits_by_isp_job(spark, sf01))
    assert "BroadcastHashJoin" not in p and "NestedLoopJoin" not in p
    assert "partial_count" in p


def test_log_scan_reads_only_the_line(spark, sf01):
    p = plan(cdn.hits_by_isp_job(spark, sf01))
    scans = [ln for ln in p.splitlines() if "cdn_log" in ln and "ReadSchema" in ln]
    assert scans and all("ReadSchema: struct<line:string>" in ln for ln in scans)


def test_top_n_is_cut_before_the_shuffle(spark, sf01):
    p = plan(visits.top_items_by_section_job(spark, sf01))
    assert "WindowGroupLimit" in p
    p = plan(follows.top_n_followed_per_category_job(spark, sf01))
    assert "WindowGroupLimit" in p


def test_arg_max_is_a_combinable_aggregate(spark, sf01):
    p = plan(follows.most_followed_per_category_job(spark, sf01))
    assert "Window" not in p
    assert "partial_min" in p


def test_no_python_functions_outside_the_sketch(spark, sf01):
    for df in (cdn.hits_by_region_daily_job(spark, sf01), words.top_words_job(spark, sf01),
               visits.parse_visit_urls_job(spark, sf01), follows.parse_follow_edges_job(spark, sf01),
               profiles.top_k_profiles_job(spark, sf01)):
        p = plan(df)
        assert "PythonUDF" not in p and "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_top_words_has_no_full_sort(spark, sf01):
    p = plan(words.top_words_job(spark, sf01))
    assert "TakeOrderedAndProject" in p


def test_random_walk_collects_no_table(spark):
    """A broadcast table passes through the driver, again in every step."""
    scores = spark.createDataFrame([("a", 1.0, 0.5, 1)], "node string, score double, share double, parts int")
    links = spark.createDataFrame([("a", 0, "b")], "src string, part int, dst string")
    assert "Broadcast" not in plan(_walk(scores, links))
    assert [tuple(r) for r in _walk(scores, links).collect()] == [("b", 0.5)]


def test_keywords_shuffle_texts_rather_than_their_words(spark, tmp_path):
    texts = [(1, "a a b x"), (2, "a b\r\nb y  y"), (3, "a z z z c"), (4, None), (5, " ")]
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    keywords = words.document_keywords(documents, 2)
    assert not re.search(r"hashpartitioning\(doc_id#\d+L?, word#", plan(keywords))
    best = {(1, 1, "x", 1.098612), (1, 2, "b", 0.405465), (2, 1, "y", 2.197225), (2, 2, "b", 0.81093), (3, 1, "z", 3.295837), (3, 2, "c", 1.098612)}
    for common in (0, 1, 2, 99):
        assert {tuple(r) for r in words.document_keywords(documents, 2, common).collect()} == best


def test_keywords_split_texts_once_after_dealing_them_out(spark):
    documents = spark.createDataFrame([(1, "a b"), (2, "a")], "doc_id long, text string")
    assert plan(words.document_keywords(documents)).count("split(") == 1


def test_keywords_of_odd_documents(spark):
    def best(*texts):
        return {tuple(r) for r in words.document_keywords(spark.createDataFrame(list(texts), "doc_id long, text string")).collect()}

    assert best() == best((1, None), (2, " \r\n ")) == set()
    assert best((1, "a"), (2, "")) == {(1, 1, "a", 0.0)}
    # Rows of one id are scored as one document, but each counts as a text.
    assert best((1, "a b"), (2, "a c\r\n\nc"), (2, "c \r\n"), (None, "\r")) == {
        (1, 1, "b", 1.386294), (1, 2, "a", 0.693147), (2, 1, "c", 2.079442), (2, 2, "a", 0.693147), (None, 1, "\r", 1.386294)}
