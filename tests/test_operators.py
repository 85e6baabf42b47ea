"""Operators and jobs on small rows built here; the rows are made up for the
tests and include the awkward cases (blank lines, tabs, bad numbers,
addresses outside every range)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loglens.functions.ipv4 import ipv4_number, ipv4_text
from loglens.functions.text import line_tokens
from loglens.functions.urls import url_section_item
from loglens.operators.aggregates import group_count, key_profile, with_max
from loglens.operators.joins import OverlappingRangesError, assert_disjoint, overlap_flags, range_join
from loglens.operators.layout import key_ids
from loglens.operators.ranking import best_for_groups, sort_records, top_n_lists, top_n_per_group
from loglens.plans import cdn, follows, keyed, profiles, visits, words


def lines_df(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def test_token_rule(spark):
    rows = lines_df(spark, ["red fox", "red  hen ", " fox", "", " ", "Red\tfox"])
    got = {r.word: r["count"] for r in words.word_counts(rows).collect()}
    assert got == {"": 3, "fox": 2, "red": 2, "Red\tfox": 1, "hen": 1}
    top = [tuple(r) for r in words.top_words(rows, k=20).collect()]
    assert top == [(1, "fox", 2), (2, "red", 2), (3, "Red\tfox", 1), (4, "hen", 1)]


def test_tokens_of_blank_lines(spark):
    got = [r.t for r in lines_df(spark, ["", "   ", "a  b"]).select(line_tokens("value").alias("t")).collect()]
    assert got == [[""], [], ["a", "", "b"]]


def test_word_counts_report_format(spark, tmp_path):
    rows = lines_df(spark, ["red fox", "red  hen ", " fox", "", " ", "Red\tfox"])
    out = str(tmp_path / "report")
    words.write_word_counts(words.word_counts(rows), out)
    first = sorted((tmp_path / "report").glob("part-*"))[0].read_text(encoding="utf-8").splitlines()[0]
    assert first == "(,3)"
    with pytest.raises(Exception):
        words.write_word_counts(words.word_counts(rows), out)


def test_document_lines_split_at_line_feeds(spark):
    docs = spark.createDataFrame([(1, "a b\r\nb"), (2, None)], "doc_id long, text string")
    got = {r.word: r["count"] for r in words.document_word_counts(docs).collect()}
    assert got == {"a": 1, "b": 2}


def test_url_rule(spark):
    urls = ["http://s.example/math/ann", "http://s.example/math/ann?x=1#f", "http://s.example/math/ann/extra",
            "http://s.example/math/bob", "http://s.example/math/cy", "http://s.example/art/dee/",
            "http://s.example/art/e f", "http://s.example/art/", "s.example/art/dee", None,
            "  HTTPS://h/Cloud/x%20y//  ", "ftp://h?q=/a/b"]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    parsed = [tuple(r) for r in df.select(url_section_item("url").alias("p")).select("p.*").collect()]
    assert parsed[-2] == ("Cloud", "x%20y", True)
    assert parsed[-1] == (None, None, False)
    assert [p[2] for p in parsed[:10]] == [True] * 7 + [False] * 3
    top = [tuple(r) for r in visits.top_items_by_section(df).collect()]
    assert sorted(top) == sorted([("math", 1, "ann", 3), ("math", 2, "bob", 1), ("art", 1, "dee", 1),
                                  ("art", 2, "e f", 1), ("Cloud", 1, "x%20y", 1)])


def test_follow_edges(spark):
    raw = ["体育 u2 f1", "体育 u2 f1", "体育\tu1  f2", "旅行 u9 f3", "旅行 u10 f4", "news u3", "lonely",
           " lead x y", "", "a b c d  \t"]
    df = spark.createDataFrame([(dt.datetime(2026, 12, 1), x) for x in raw], "followed_at timestamp, line string")
    parsed = [(r.category, r.user, r.follower, r.valid) for r in follows.parse_follow_edges(df).collect()]
    assert parsed[6] == (None, None, None, False)
    assert parsed[7] == ("", "lead", "x", True)
    assert parsed[8] == (None, None, None, False)
    assert parsed[9] == ("a", "b", "c", True)
    best = {r.category: (r.user, r.followers) for r in follows.most_followed_per_category(df).collect()}
    assert best["体育"] == ("u2", 2) and best["旅行"] == ("u10", 1) and best["news"] == ("u3", 1)
    listed = [tuple(r) for r in follows.most_followed_in_listed_categories(df, ["news", "none", "体育"]).collect()]
    assert sorted(listed) == [(1, "news", "u3", 1, "news u3 1"), (3, "体育", "u2", 2, "体育 u2 2")]


def test_profile_records(spark):
    raw = ["1,a,30,50", "2,b,20,50", "3,c,40,2147483647", "4,d,20,-2", "5,e,20,50", " 6 ,f, 7 ,8,,",
           "7,g,n/a,1", "8,h,1", "9,i,1,2147483648", "", "10,j,1,2,extra"]
    df = spark.createDataFrame([(i + 1, x) for i, x in enumerate(raw)], "line_no long, line string")
    valid = [r.valid for r in profiles.parse_profile_lines(df).orderBy("line_no").collect()]
    assert valid == [True] * 6 + [False] * 4 + [True]
    ranked = [r.id for r in profiles.rank_profiles(df).orderBy("position").collect()]
    assert ranked == [3, 2, 5, 1, 6, 10, 4]
    assert [r.id for r in profiles.top_k_profiles(df, k=3).orderBy("position").collect()] == [3, 2, 5]


RULES = ["r0,167772160,167772415,甲省", "r1,167772416,167903231,乙市", "r2,3232235777,3232235777,丙自治区",
         "start_ip,lo,hi,province", "bad,1,2", "inv,10,5,x", "pad, 300 , 400 ,丁省,c,isp\r",
         "r2b,3232235777,3232235777,丙自治区"]
ADDRS = ["10.0.0.0", "10.0.0.255", "10.0.1.0", "10.1.255.255", "192.168.1.1", "10.2.0.0", "9.255.255.255",
         "1.2.3", "1.2.3.256", "", "001.002.003.004\tx"]


def rules_df(spark, lines=RULES):
    return spark.createDataFrame([(i + 1, x) for i, x in enumerate(lines)], "line_no long, line string")


def log_df(spark, addrs=ADDRS):
    return spark.createDataFrame([(dt.datetime(2026, 12, 1), f"{a} - - x") for a in addrs],
                                 "received_at timestamp, line string")


def test_ip_numbers(spark):
    df = spark.createDataFrame([(a,) for a in ["198.51.100.7", "1.2.3", "1.2.3.256", "01.2.3.4", "+1.2.3.4",
                                               "1.2.3.4\n", " 1.2.3.4"]], "a string")
    got = [r.n for r in df.select(ipv4_number("a").alias("n")).collect()]
    assert got == [3325256711, None, None, 16909060, None, None, None]
    assert df.select(ipv4_text(F.lit(3405803777)).alias("t")).first().t == "203.0.113.1"


def test_hits_by_region_miss_policies(spark):
    rules, log = rules_df(spark), log_df(spark)
    null = {r.location: r.counts for r in cdn.hits_by_region(log, rules).collect()}
    assert null == {"甲省": 2, "乙市": 2, "丙自治区": 1, None: 2}
    first = {r.location: r.counts for r in cdn.hits_by_region(log, rules, on_miss="first").collect()}
    assert first == {"甲省": 2, "乙市": 2, "丙自治区": 1, "丁省": 2}
    drop = {r.location: r.counts for r in cdn.hits_by_region(log, rules, on_miss="drop").collect()}
    assert None not in drop
    with pytest.raises(Exception):
        cdn.hits_by_region(log, rules, on_miss="error").collect()


def test_rule_check_and_overlap(spark):
    lines = RULES + ["o1,167772300,167772500,戊省"]
    problems = {r.line_no: r.problem for r in cdn.ip_rule_check(rules_df(spark, lines)).collect()}
    assert problems == {4: "malformed", 5: "malformed", 6: "inverted", 8: "repeat", 1: "overlap", 2: "overlap",
                        9: "overlap"}
    with pytest.raises(OverlappingRangesError):
        cdn.rule_table(rules_df(spark, lines))
    parsed = {r.line_no: (r.lo, r.hi, r.province) for r in cdn.parse_ip_rules(rules_df(spark)).collect()}
    assert parsed[7] == (300, 400, "丁省")


def test_range_join_equals_between_join(spark):
    pts = spark.range(0, 5000, 7).select((F.col("id") * 104729).alias("p"))
    rng = spark.createDataFrame([(i * 200000, i * 200000 + 150000, i) for i in range(40)], "lo long, hi long, r long")
    binned = {(r.p, r.r) for r in range_join(pts, rng, "p", "lo", "hi", "left").collect()}
    plain = {(r.p, r.r) for r in pts.join(rng, F.col("p").between(F.col("lo"), F.col("hi")), "left").collect()}
    assert binned == plain
    shuffled = {(r.p, r.r) for r in range_join(pts, rng, "p", "lo", "hi", "left", broadcast_rows=0).collect()}
    assert shuffled == plain


def test_overlap_flags_nested_ranges(spark):
    rng = spark.createDataFrame([(1, 0, 1000000), (2, 5, 6), (3, 2000000, 2000001)], "k long, lo long, hi long")
    flags = {r.k: r.overlaps for r in overlap_flags(rng, "k", "lo", "hi").collect()}
    assert flags == {1: True, 2: True, 3: False}
    with pytest.raises(OverlappingRangesError):
        assert_disjoint(rng, "k", "lo", "hi")


def test_join_with_union(spark):
    left = spark.createDataFrame([(1, "p"), (2, "q"), (3, "r")], "key int, left_value string")
    r1 = spark.createDataFrame([(1, "Mx"), (2, "Ny"), (9, "Z")], "key int, v string").select(
        "key", F.substring("v", 1, 1).alias("right_value"))
    r2 = spark.createDataFrame([(1, "M")], "key int, right_value string")
    got = sorted(tuple(r) for r in keyed.join_with_union(left, [r1, r2]).collect())
    assert got == [(1, "p", "M"), (1, "p", "M"), (2, "q", "N")]


def test_key_profile_counts_null_keys_once(spark):
    rows = spark.createDataFrame([(1,), (1,), (None,), (None,), (2,)], "key int")
    assert tuple(key_profile(rows, "key").first()) == (5, 3)
    assert group_count(rows, "key").first().groups == 3
    assert tuple(key_profile(rows.limit(0), "key").first()) == (0, 0)


def test_ranking_helpers(spark):
    df = spark.createDataFrame([("a", "x", 3), ("a", "y", 3), ("a", "z", 1), ("b", "w", 2)], "g string, i string, c long")
    top = sorted(tuple(r) for r in top_n_per_group(df, "g", [F.desc("c"), F.asc("i")], 2).collect())
    assert top == [("a", "x", 3, 1), ("a", "y", 3, 2), ("b", "w", 2, 1)]
    lists = {r.g: [tuple(e) for e in r.top] for r in
             top_n_lists(df, "g", [F.desc("c"), F.asc("i")], 2, ["i", "c"]).collect()}
    assert lists == {"a": [("x", 3), ("y", 3)], "b": [("w", 2)]}
    best = [tuple(r) for r in best_for_groups(df, "g", ["b", "none", "a"], "c", "i").orderBy("position").collect()]
    assert best == [(1, "b", "w", 2), (3, "a", "x", 3)]
    pos = [tuple(r) for r in sort_records(df.repartition(3), [F.desc("c"), F.asc("i")]).orderBy("position")
           .select("position", "i").collect()]
    assert pos == [(1, "x"), (2, "y"), (3, "w"), (4, "z")]
    mx = with_max(df, "c", "m").select("m").distinct().collect()
    assert [r.m for r in mx] == [3]


def test_generic_record_parsing(spark, tmp_path):
    from loglens.operators.records import keep_groups, parse_delimited, parse_whitespace
    from loglens.sources.delimited import read_delimited
    df = spark.createDataFrame([("1,a, 7 ",), ("x,b,2",), ("3,c",)], "line string")
    spec = [(0, "id", "bigint"), (1, "name", "string"), (2, "n", "int")]
    kept = [tuple(r) for r in parse_delimited(df, "line", spec, on_invalid="drop").collect()]
    assert kept == [(1, "a", 7)]
    flagged = [tuple(r) for r in parse_delimited(df, "line", spec, on_invalid="null").collect()]
    assert flagged == [(1, "a", 7, True), (None, None, None, False), (None, None, None, False)]
    with pytest.raises(Exception):
        parse_delimited(df, "line", spec).collect()
    ws = spark.createDataFrame([("a  b\tc d",), ("solo",)], "line string")
    got = [tuple(r) for r in parse_whitespace(ws, "line", ["x", "y", "z"], min_fields=2, on_invalid="null").collect()]
    assert got == [("a", "b", "c", True), (None, None, None, False)]
    assert keep_groups(spark.createDataFrame([("a",), ("A",)], "g string"), "g", ["a"]).count() == 1
    path = tmp_path / "rules.txt"
    path.write_text("r,1,2,x\nr,3,4,y\nbad\n", encoding="utf-8")
    rules = read_delimited(spark, str(path), [(1, "lo", "bigint"), (2, "hi", "bigint"), (3, "p", "string")],
                           on_invalid="drop")
    assert sorted(tuple(r) for r in rules.collect()) == [(1, 2, "x"), (3, 4, "y")]


def test_corpus_files_keep_line_order(spark, tmp_path):
    import glob
    import os
    rows = [("p/a.txt", i, f"line {i}") for i in range(1, 300)] + [("b", 1, ""), ("b", 2, " \tx ")]
    df = spark.createDataFrame(rows, "path string, line_no long, value string").repartition(7)
    out = str(tmp_path / "corpus")
    words.write_corpus(df, out)
    folder = [d for d in glob.glob(out + "/path=*") if "a.txt" in d][0]
    lines = [ln.rstrip("\n") for f in sorted(glob.glob(os.path.join(folder, "part-*")))
             for ln in open(f, encoding="utf-8")]
    assert lines == [f"line {i}" for i in range(1, 300)]
    back = sorted(r.value for r in words.text_lines_round_trip(df, str(tmp_path / "again")).collect())
    assert back == sorted(r[2] for r in rows)


def test_approx_distinct_is_exact_for_small_provinces(spark):
    # Made-up rules and requests: one province with 150 addresses, one with 3000.
    rules = rules_df(spark, ["a,0,999999,甲省", "b,1000000,1999999,乙省"])
    addrs = [f"0.{i // 256}.{i % 256}.1" for i in range(150)] + \
            [f"0.{16 + i // 256}.{i % 256}.7" for i in range(3000)] + ["9.9.9.9", "9.9.9.9"]
    got = {r.location: r.approx_clients for r in cdn.approx_distinct_clients_by_region(log_df(spark, addrs), rules)
           .collect()}
    assert got["甲省"] == 150
    assert got[None] == 1
    assert abs(got["乙省"] - 3000) <= 150


def test_visit_hours_ignore_session_time_zone(spark):
    rows = spark.createDataFrame([(dt.datetime(2026, 12, 1, 7, 59, 59), "http://h/a/b"),
                                  (dt.datetime(2026, 12, 1, 8, 0, 0), "http://h/a/b")],
                                 "visited_at timestamp, url string")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        got = sorted((r.h, r.visits) for r in visits.visits_per_section_hour(rows)
                     .select(F.unix_seconds("hour").alias("h"), "visits").collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    base = int(dt.datetime(2026, 12, 1, 7, tzinfo=dt.timezone.utc).timestamp())
    assert got == [(base, 1), (base + 3600, 1)]


def test_profile_quarantine_holds_invalid_lines(spark, tmp_path):
    raw = ["1,a,30,50", "x,b,1,1", "", "2,c,20,2147483648", "3,d,1,2"]
    df = spark.createDataFrame([(i + 1, x) for i, x in enumerate(raw)], "line_no long, line string")
    path = str(tmp_path / "quarantine")
    profiles.quarantine_profiles(df, path)
    got = sorted(tuple(r) for r in spark.read.parquet(path).collect())
    assert got == [(2, "x,b,1,1"), (3, ""), (4, "2,c,20,2147483648")]


def test_empty_inputs(spark):
    lines = spark.createDataFrame([], "path string, line_no long, value string")
    assert words.word_counts(lines).count() == 0
    assert words.top_words(lines).count() == 0
    assert [tuple(r) for r in words.distinct_word_count(lines).collect()] == [(0, 0)]
    assert words.approx_top_words(lines).count() == 0
    edges = spark.createDataFrame([], "followed_at timestamp, line string")
    assert follows.most_followed_per_category(edges).count() == 0
    assert follows.user_influence_rank(edges).count() == 0
    assert follows.follower_components(edges).count() == 0
    log = spark.createDataFrame([], "received_at timestamp, line string")
    assert cdn.hits_by_region(log, rules_df(spark)).count() == 0
    assert cdn.approx_distinct_clients_by_region(log, rules_df(spark)).count() == 0
    no_rules = spark.createDataFrame([], "line_no long, line string")
    assert [tuple(r) for r in cdn.hits_by_region(log_df(spark), no_rules).collect()] == [(None, 7)]
    assert profiles.rank_profiles(spark.createDataFrame([], "line_no long, line string")).count() == 0


def test_many_keys_get_their_own_ids(spark):
    rows = spark.range(12_345).selectExpr("id * 3 as key")
    ids = {r._key: r.partition_id for r in key_ids(rows, "key").collect()}
    assert ids == {i * 3: i + 1 for i in range(12_345)}


def test_lookups_see_replaced_rules(spark, tmp_path):
    path = str(tmp_path / "rules")
    log = spark.createDataFrame([("1.2.3.4 - -",)], "line string").selectExpr("timestamp'2026-12-01' as received_at", "line")
    for province in ("Old", "New"):
        # overwritten in place, as another process would
        spark.createDataFrame([(1, f"x,0,4294967295,{province}")], "line_no long, line string").coalesce(1).write.mode("overwrite").parquet(path)
        spark.catalog.refreshByPath(path)
        assert cdn.hits_by_region(log, spark.read.parquet(path)).first().location == province
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == 0


def test_text_lines_end_at_line_feeds_only(spark, tmp_path):
    rows = [("f", 1, "a\rb"), ("f", 2, "c\r"), ("f", 3, "")]
    back = words.text_lines_round_trip(spark.createDataFrame(rows, "path string, line_no long, value string"), str(tmp_path / "t"))
    assert sorted(r.value for r in back.collect()) == ["", "a\rb", "c\r"]
