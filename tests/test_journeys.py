"""Purchases, funnels, follow suggestions and stored summaries."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter, defaultdict

import pytest

from loglens.plans import journeys, suggestions, summaries

from .compare import assert_same, duck_rows

CASES = [
    (journeys.last_event_before_purchase_job, journeys.LAST_EVENT_BEFORE_PURCHASE_SQL),
    (journeys.event_funnels_job, journeys.EVENT_FUNNELS_SQL),
    (suggestions.users_followed_together_job, suggestions.USERS_FOLLOWED_TOGETHER_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, tables, job, sql):
    assert_same(job(spark, f"{data_root}/{tables}"), f"{data_root}/{tables}", sql)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_cube_has_all_subtotals(spark, data_root, tables):
    _, rows = duck_rows(f"{data_root}/{tables}", summaries.TRAFFIC_CUBE_SQL)
    want = {r[:3]: r[3:] for r in rows}
    got = {tuple(r)[:3]: tuple(r)[3:] for r in summaries.traffic_cube_job(spark, f"{data_root}/{tables}").collect()}
    assert got.keys() == want.keys()
    for place, (requests, clients) in want.items():
        assert got[place][0] == requests
        assert abs(got[place][1] - clients) <= (0.05 * clients if clients > 100 else 0), place


def test_summaries_are_replaced_and_read_by_day(spark, sf01, tmp_path):
    day = summaries.daily_summaries(spark.read.parquet(f"{sf01}/cdn_log.parquet"), spark.read.parquet(f"{sf01}/ip_rules.parquet"))
    path = str(tmp_path / "days")
    summaries.store_summaries(day, path)
    before = summaries.read_summaries(spark, path).count()
    summaries.store_summaries(day.where("day = date'2026-12-03'"), path)
    assert summaries.read_summaries(spark, path).count() == before
    one = summaries.read_summaries(spark, path, dt.date(2026, 12, 3), dt.date(2026, 12, 3))
    assert {r.day for r in one.select("day").distinct().collect()} == {dt.date(2026, 12, 3)}


@pytest.mark.parametrize("busy", [0, 3, 1000])
def test_busy_followers_count_like_others(spark, busy):
    rng = random.Random(4)
    links = {(f"u{min(int(rng.expovariate(0.1)), 60)}", f"f{rng.randrange(25)}") for _ in range(400)}
    edges = spark.createDataFrame([(f"c {user} {follower}", dt.datetime(2026, 1, 1)) for user, follower in links], "line string, followed_at timestamp")
    followers = defaultdict(set)
    for user, follower in links:
        followers[user].add(follower)
    want = Counter()
    for user, own in followers.items():
        others = sorted((-len(own & x), other) for other, x in followers.items() if other != user and own & x)
        want.update((user, rank, other, -n) for rank, (n, other) in enumerate(others[:5], 1))
    assert Counter(tuple(r) for r in suggestions.users_followed_together(edges, busy=busy).collect()) == want


def test_no_events(spark, sf01):
    none = spark.read.parquet(f"{sf01}/events.parquet").limit(0)
    assert journeys.last_event_before(none).count() == journeys.event_funnels(none).count() == 0


def test_pairs_of_followed_users_are_shuffled_once(spark, capsys):
    """Only each user's best pairs are merged with those of busy followers."""
    lines = ["c a x", "c b x", "c b x", "d a y", "c b y", "c c y", "c x x", "c a", "", None]
    edges = spark.createDataFrame([(line, dt.datetime(2026, 1, 1)) for line in lines], "line string, followed_at timestamp")
    found = suggestions.users_followed_together(edges)
    found.explain()
    assert len(re.findall(r"Exchange hashpartitioning\(user#\d+, other#\d+", capsys.readouterr().out)) == 1
    assert {tuple(r) for r in found.collect()} == {("a", 1, "b", 2), ("a", 2, "c", 1), ("b", 1, "a", 2), ("b", 2, "c", 1), ("c", 1, "a", 1), ("c", 2, "b", 1)}
