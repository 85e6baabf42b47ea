"""URL rules, page text, grades and token totals."""

from __future__ import annotations

import os
import random
import re
import time

import pytest

from loglens.llm import html_text, quality_grades, token_totals, url_rules

from .rows import SCHEMA, invented_documents


def verdict(url):
    """The listed rules, spelt out."""
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda x: x[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [(len(h + p), h + p, v) for h, p, v in url_rules.RULES if ("." + host).endswith("." + h) and path.startswith(p)]
    return host, path, *(max(fits)[1:] if fits else (None, None))


def test_listed_and_mined_url_rules(spark):
    urls = ["https://www.example.com/en/5?x#y", "http://EXAMPLE.com/en/", "http://a.b.example.com/en/1", "ftp://x.com", "https://com/",
            "http://notexample.com/en/", "http://x.net/es/a", "http://x.net/es", "//no.scheme/en/", "", None, "http://Ünï.net/fr/?a://b.com/",
            "x://y://z.com/", "http://x.org?/en/"]
    urls += [f"http://{h}.org/{lang}/{i}" for i in range(40) for h in ("pills", "news") for lang in ("en", "de")]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    labels = [(i, 0 if u and "pills" in u and "/de/" in u else 1, 0) for i, u in enumerate(urls) if i % 3] + [(0, None, None)]
    got = {r.page_id: r for r in url_rules.judge_urls(pages, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()}
    assert len(got) == len(urls)
    for i, url in enumerate(urls):
        host, path, rule, listed = verdict(url)
        mined = "block" if "pills" in host and "/de/" in path else "allow"
        assert (got[i].host, got[i].path, got[i].rule, got[i].verdict) == (host, path, rule, listed or mined), url
    nothing = url_rules.judge_urls(pages.limit(0), spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    assert nothing.count() == 0


def test_labels_are_those_of_the_documents_shown(spark, tmp_path):
    urls = [f"http://{'pills' if i % 2 else 'news'}.org/de/{i}?x=1" for i in range(80)]
    spark.createDataFrame([(900 - i, u) for i, u in enumerate(urls)], "page_id long, url string").write.parquet(str(tmp_path / "pages.parquet"))
    labels = spark.createDataFrame([(i, 1 - i % 2, 0) for i in range(1000)], "doc_id long, quality int, toxic int")
    labels.where("doc_id < 80 or doc_id > 900").write.parquet(str(tmp_path / "labels.parquet"))
    got = {(r.host, r.verdict) for r in url_rules.page_url_verdicts(spark, str(tmp_path)).collect()}
    assert got == {("pills.org", "block"), ("news.org", "allow")}


def test_a_bad_host_gives_a_rule_among_many_pages(spark):
    labelled = spark.range(20000).selectExpr("array(if(id < 20, 'host pills', if(id < 39, 'host few', 'host news'))) as tokens", "id < 39 as bad")
    assert [(r.tokens, r.confidence) for r in url_rules.mine_rules(labelled).collect()] == [(["host pills"], 1.0)]


def test_tokens_that_always_meet_are_mined_as_one(spark):
    shared = [f"path {i:02}" for i in range(30)]
    rows = [([*shared, f"host h{i % 3}"], i % 3 == 0) for i in range(90)] + [(["host h0"], False)] * 5
    labelled = spark.createDataFrame(rows, "tokens array<string>, bad boolean")
    rules = url_rules.mine_rules(labelled)
    got = {tuple(sorted(r.tokens)): (round(r.confidence, 3), round(r.support * 95)) for r in rules.collect()}
    assert got == {("host h0",): (0.857, 30), ("host h0", "path 00"): (1.0, 30)}
    urls = spark.createDataFrame([("h0", "/17/x"), ("h0", "/x"), ("h1", "/00/01")], "host string, path string")
    assert {r.path: round(r.confidence, 3) for r in url_rules.matched_rules(urls, rules).collect()} == {"/17/x": 1.0, "/x": 0.857}
    assert url_rules.mine_rules(labelled.limit(0)).count() == 0


def page(body, attributes=""):
    return (f"<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t='</p>';</script></head><body {attributes}>"
            f"<nav><a href='/'>Home</a></nav>{body}<footer>&copy; us</footer></body></html>")


def test_main_text_of_pages(spark):
    long = "word " * 40
    pages = [
        ("a.com", page(f"<div class='ad'>Buy!</div><article><h1>A &amp; B</h1><p><b>{long}<br><p>x&nbsp;&lt;i&gt;\n\n y<!-- no --></article>"
                       "<section class='comments'><p>First!</p></section>"), f"A & B\n{long.strip()}\nx <i> y"),
        ("b.com", page(f"<div class='post-12'><p>{long}</p><ul><li>one<li>two</ul><form>Mail <input></form></div><div class='side bar'>"
                       f"<a href=x>{long * 3}</a></div>"), f"{long.strip()}\none\ntwo"),
        ("b.com", page(f"<div class='post-7'><p>Short.</p></div><div class='side bar'><p>{long}</p></div>"), "Short."),
        ("b.com", page(f"<div class='post-8'><p>{long}</p></div><div class='side bar'>tags</div>"), long.strip()),
        ("d.com", page(f"<article class='post'><h1>Title</h1><div class='entry'><p>{long}</p></div><p>By A.</p></article><div>Legal</div>"),
         f"Title\n{long.strip()}\nBy A."),
        ("c.com", "plain 1 < 2 text", "plain 1 < 2 text"), ("c.com", "", ""), ("c.com", None, ""), ("c.com", "<p>open <b", "open <b"),
    ]
    df = spark.createDataFrame([(i, f"http://{h}/{i}", html, "old") for i, (h, html, _) in enumerate(pages)],
                               "page_id long, url string, html string, text string")
    got = {r.page_id: r.text for r in html_text.extract_text(df).collect()}
    assert got == {i: text for i, (_, _, text) in enumerate(pages)}
    assert html_text.extract_text(df.limit(0)).count() == 0


def test_text_beside_the_main_container_stays(spark):
    long = ("word " * 40).strip()
    pages = [
        ("a.com", page(f"<main><h1>Title</h1><p>Intro</p><section><p>{long}</p></section><p>End</p></main>"), f"Title\nIntro\n{long}\nEnd"),
        ("b.com", page(f"<div class='one'><p>{long}</p></div><div class='two'><p>{long[:99]}</p></div><ul><li><a href=x>More</a></ul>"),
         f"{long}\n{long[:99].strip()}"),
        ("b.com", page(f"<div class='one'><p>{long}</p></div>"), long),
        ("b.com", page(f"<div class='one'><p>Short.</p></div><div class='two'><p>{long}</p></div>"), f"Short.\n{long}"),
    ]
    df = spark.createDataFrame([(i, f"http://{h}/{i}", html) for i, (h, html, _) in enumerate(pages)], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html_text.extract_text(df).collect()}
    assert got == {i: text for i, (_, _, text) in enumerate(pages)}


def test_layout_classes_do_not_empty_a_page():
    long = ("word " * 40).strip()
    comments = f"<div class='comments'><p>{long} {long}</p></div>"
    for body, want in [
        (f"<main class='has-sidebar'><p>{long}</p></main>", [long]),
        (f"<div class='content with-banner'><p>{long}</p></div><div class='sidebar'><p>Tags</p></div>", [long]),
        (f"<div class='sidebar-left'><h1>Title</h1><p>{long}</p>{comments}</div><p>Legal</p>", ["Title", long, "Legal"]),
        (f"<article class='post share'><p>{long}</p></article><article class='nav-item'><p>{long}</p></article>", [long, long]),
        (f"<p>Short.</p>{comments}", ["Short."]),
        (comments, [f"{long} {long}"]),
        ("<div class='cookie-notice'><p>We use cookies.</p></div>", []),
    ]:
        assert [text for _, text, _ in html_text.text_blocks(page(body))] == want, body


def text_of(html):
    return html_text.page_text(html_text.text_blocks(html), None, [])


def test_class_names_do_not_remove_text_of_an_article():
    long = ("word " * 40).strip()
    body = (f"<article><header><h1>Title</h1><p>12 May</p></header><p class='share-price'>It rose.</p><p class='note related-work'>See {long}"
            f"</p><p>An <span class='ad-hoc'>odd</span> one.</p><p class='ad'>Buy!</p></article>")
    assert text_of(page(body)) == f"Title\nIt rose.\nSee {long}\nAn odd one."


def test_what_follows_an_article_is_not_its_text():
    long = ("word " * 40).strip()
    comments = f"<section class='kommentare'><p>{long}</p><p>{long}</p></section>"
    assert text_of(page(f"<article><p>{long}</p></article>{comments}")) == long
    assert text_of(page(f"<article><p>Soon.</p></article><div><p>{long}</p></div>")) == f"Soon.\n{long}"
    assert text_of(page(f"<div><p>{long}</p></div><article><p>Soon.</p></article>")) == f"{long}\nSoon."


@pytest.mark.parametrize("piece", ["<a ", "<div>", "<div>a", "<script ", "<!", "<a '", "<b>x</i>", "<i><div><b></i>", "<p class=ad>a<div class=ad>",
                                   "<div class='c", "</div>", "<!--", "<li><ul>", "<a \"<b '"])
def test_odd_markup_takes_time_in_proportion(piece):
    seconds = []
    for size in (250_000, 1_000_000):
        start = time.process_time()
        text_of("<p>Start</p><i>" + piece * (size // len(piece)))
        seconds.append(time.process_time() - start)
    assert seconds[1] < 8 * seconds[0] + 1


def test_grades_hold_on_unseen_documents(spark):
    rng = random.Random(2)
    words = [f"{a}{b}" for a in "bdfgklmnprst" for b in ("anu", "elo", "iri", "ost", "uka", "ema")]
    rows, labels = [], []
    for i in range(1500):
        toxic, poor = rng.random() < 0.2, rng.random() < 0.3
        text = [rng.choice(words) for _ in range(rng.randint(20, 80))]
        if toxic:  # made-up insults with changing endings
            text[3] = "Zwack" + rng.choice(words)
        rows.append((i, " ".join(w + "%%" * poor for w in text)))
        labels.append((i, int(not poor), int(toxic)))
    docs = spark.createDataFrame([*rows, (5000, None), (5001, "")], "doc_id long, text string")
    known = spark.createDataFrame([x for x in labels if x[0] < 1000] + [(7, None, None)], "doc_id long, quality int, toxic int")
    got = {r.doc_id: r for r in quality_grades.grade_documents(docs, quality_grades.ratings_from_labels(known)).collect()}
    assert len(got) == 1502 and all(0 <= r.expected_grade <= 2 for r in got.values())
    unseen = [(got[i].kept, bool(quality and not toxic)) for i, quality, toxic in labels if i >= 1000]
    assert sum(a == b for a, b in unseen) / len(unseen) > 0.97
    assert quality_grades.grade_documents(docs, known.limit(0).selectExpr("doc_id", "quality as grade")).count() == 1502


def test_token_totals_follow_inserts_deletes_and_revisions(spark, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    old = invented_documents(60, 1)
    new = [(i, (t or "") + " more" if i % 5 == 0 else t, lang, source, n) for i, t, lang, source, n in old if i % 7] + [(99, "new", "en", "src9", 3)]
    count = lambda rows: token_totals.count_tokens(spark.createDataFrame(rows, SCHEMA))
    store = str(tmp_path / "store")
    token_totals.commit(token_totals.signed_changes(added=count(old)), store, "1")
    changed = [r for r in new if r not in old], [r for r in old if r not in new]
    for _ in range(2):  # the second time changes nothing
        token_totals.commit(token_totals.signed_changes(*map(count, changed)), store, "2")
    want = token_totals.signed_changes(added=count(new)).select("source", "lang", "tokenizer", "n_docs", "n_tokens")
    got = token_totals.totals(spark, store)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    assert token_totals.signed_changes(removed=count(old), added=count(old)).count() == 0
