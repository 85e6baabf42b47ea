"""Properties on generated inputs: the binned range join equals a plain
BETWEEN join, and rankings do not depend on how the input is partitioned."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loglens.operators.joins import overlap_flags, range_join
from loglens.operators.ranking import best_per_group, top_n_per_group

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

ranges_st = st.lists(st.tuples(st.integers(0, 2 ** 20), st.integers(0, 300000)), min_size=0, max_size=12)
points_st = st.lists(st.integers(0, 2 ** 20 + 300000), min_size=0, max_size=40)


@SETTINGS
@given(ranges=ranges_st, points=points_st, bits=st.sampled_from([4, 8, 16]))
def test_binned_join_equals_between(spark, ranges, points, bits):
    rng = spark.createDataFrame([(i, lo, lo + w) for i, (lo, w) in enumerate(ranges)],
                                "rid long, lo long, hi long")
    pts = spark.createDataFrame([(i, p) for i, p in enumerate(points)], "pid long, p long")
    got = sorted((r.pid, r.rid) for r in range_join(pts, rng, "p", "lo", "hi", "left", bin_bits=bits).collect())
    want = sorted((pid, rid if rid is not None else None)
                  for pid, p in enumerate(points)
                  for rid in ([i for i, (lo, w) in enumerate(ranges) if lo <= p <= lo + w] or [None]))
    assert got == want


@SETTINGS
@given(ranges=ranges_st)
def test_overlap_flags_match_pairwise_check(spark, ranges):
    rng = spark.createDataFrame([(i, lo, lo + w) for i, (lo, w) in enumerate(ranges)],
                                "rid long, lo long, hi long")
    got = {r.rid: r.overlaps for r in overlap_flags(rng, "rid", "lo", "hi", bin_bits=12).collect()}
    spans = [(lo, lo + w) for lo, w in ranges]
    want = {i: any(j != i and a[0] <= b[1] and b[0] <= a[1] for j, b in enumerate(spans))
            for i, a in enumerate(spans)}
    assert got == want


counts_st = st.lists(st.tuples(st.sampled_from(["a", "b", "Tech", "tech", ""]),
                               st.sampled_from(["u1", "u10", "u2", "é", "é"]),
                               st.integers(1, 4)), min_size=1, max_size=30)


@SETTINGS
@given(rows=counts_st, parts=st.integers(1, 5))
def test_best_is_top_one_for_any_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "g string, item string, n long").groupBy("g", "item").agg(
        F.sum("n").alias("n")).repartition(parts)
    best = sorted(tuple(r) for r in best_per_group(df, "g", "n", "item").collect())
    top1 = sorted((r.g, r.item, r.n) for r in
                  top_n_per_group(df, "g", [F.desc("n"), F.asc("item")], 1).collect())
    assert best == top1
    local = {}
    for g, item, n in rows:
        local.setdefault(g, {}).setdefault(item, 0)
        local[g][item] += n
    want = sorted((g, min(items, key=lambda k: (-items[k], k.encode("utf-8"))), max(items.values()))
                  for g, items in local.items())
    assert best == want


@SETTINGS
@given(rows=counts_st, parts=st.integers(1, 5), n=st.integers(1, 3))
def test_top_lists_flatten_to_top_rows(spark, rows, parts, n):
    from loglens.operators.ranking import top_n_lists
    df = spark.createDataFrame(rows, "g string, item string, n long").groupBy("g", "item").agg(
        F.sum("n").alias("n")).repartition(parts)
    order = [F.desc("n"), F.asc("item")]
    flat = sorted((r.g, r.rank, r.item, r.n) for r in top_n_per_group(df, "g", order, n).collect())
    lists = top_n_lists(df, "g", order, n, ["item", "n"]).collect()
    from_lists = sorted((r.g, i + 1, e.item, e.n) for r in lists for i, e in enumerate(r.top))
    assert flat == from_lists


# Plain-Python statements of the text rules, used as the expected answers.
def _tokens(line):
    if line == "":
        return [""]
    body = line.rstrip(" ")
    return [] if body == "" else body.split(" ")


def _fields(line):
    import re
    body = re.sub(r"[ \t\n\x0b\f\r]+$", "", line)
    return re.split(r"[ \t\n\x0b\f\r]+", body)


def _section_item(url):
    if url is None:
        return (None, None, False)
    u = url.strip("".join(chr(c) for c in range(0x21)))
    low = u.lower()
    scheme = next((s for s in ("http://", "https://", "ftp://", "file://") if low.startswith(s)), None)
    if scheme is None:
        return (None, None, False)
    rest = u[len(scheme):]
    cut = min([i for i in (rest.find("/"), rest.find("?"), rest.find("#")) if i >= 0] or [len(rest)])
    path = rest[cut:]
    end = min([i for i in (path.find("?"), path.find("#")) if i >= 0] or [len(path)])
    path = path[:end].rstrip("/")
    seg = path.split("/")
    if len(seg) >= 3 and seg[1] and seg[2]:
        return (seg[1], seg[2], True)
    return (None, None, False)


def _ipv4(text):
    parts = text.split(".")
    if len(parts) != 4 or not all(p.isascii() and p.isdigit() for p in parts):
        return None
    nums = [int(p) for p in parts]
    if any(n > 255 for n in nums):
        return None
    return nums[0] * 16777216 + nums[1] * 65536 + nums[2] * 256 + nums[3]


_PIECES = list(" \t\r\n\x0b\fab.é/?#:0129") + ["http://", "HTTPS://", "ftp://", "25", "256", "\x01"]
text_st = st.lists(st.lists(st.sampled_from(_PIECES), max_size=14).map("".join), min_size=1, max_size=25)


@SETTINGS
@given(lines=text_st)
def test_text_rules_match_plain_python(spark, lines):
    from loglens.functions.ipv4 import ipv4_number
    from loglens.functions.records import whitespace_fields
    from loglens.functions.text import line_tokens
    from loglens.functions.urls import with_section_item
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, v string")
    rows = df.select("i", line_tokens("v").alias("t"), whitespace_fields("v").alias("f"),
                     ipv4_number("v").alias("n")).orderBy("i").collect()
    for r, line in zip(rows, lines):
        assert r.t == _tokens(line)
        assert r.f == _fields(line)
        assert r.n == _ipv4(line)
    parsed = with_section_item(df, "v").orderBy("i").collect()
    for r, line in zip(parsed, lines):
        assert (r.section, r.item, r.valid) == _section_item(line)


def _int_in(text, lo, hi, strip):
    import re
    t = text.strip(strip)
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if lo <= v <= hi else None


def _profile(line):
    parts = line.split(",")
    while parts and parts[-1] == "":
        parts.pop()
    if len(parts) < 4:
        return (None, None, None, None, False)
    pid = _int_in(parts[0], -2 ** 63, 2 ** 63 - 1, " ")
    age = _int_in(parts[2], -2 ** 31, 2 ** 31 - 1, " ")
    score = _int_in(parts[3], -2 ** 31, 2 ** 31 - 1, " ")
    if None in (pid, age, score):
        return (None, None, None, None, False)
    return (pid, parts[1], age, score, True)


def _rule(line):
    parts = line.split(",")
    if len(parts) < 4:
        return (None, None, None, False)
    lo = _int_in(parts[1], 0, 4294967295, " \t")
    hi = _int_in(parts[2], 0, 4294967295, " \t")
    if lo is None or hi is None or lo > hi:
        return (None, None, None, False)
    return (lo, hi, parts[3], True)


_RECORD_PIECES = [",", " ", "\t", "-", "+", "0", "7", "42", "4294967295", "4294967296", "2147483648", "x", "é", "\r"]
record_st = st.lists(st.lists(st.sampled_from(_RECORD_PIECES), max_size=12).map("".join), min_size=1, max_size=25)


@SETTINGS
@given(lines=record_st)
def test_record_rules_match_plain_python(spark, lines):
    from loglens.plans import cdn, profiles
    df = spark.createDataFrame([(i + 1, x) for i, x in enumerate(lines)], "line_no long, line string")
    got = [tuple(r)[1:] for r in profiles.parse_profile_lines(df).orderBy("line_no").collect()]
    assert got == [_profile(x) for x in lines]
    rules = [tuple(r)[1:] for r in cdn.parse_ip_rules(df).orderBy("line_no").collect()]
    assert rules == [_rule(x) for x in lines]
