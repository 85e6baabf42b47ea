"""Edges of the traffic reports, on small logs made up for the tests."""

import datetime as dt

import pytest

from loglens.operators.joins import OverlappingRangesError
from loglens.plans import cdn

RULES = ["start,lo,hi,province", "x,0,99,甲省", "x,100,199,甲省", "x,200,299,乙市", "x,400,499,甲省", "x,100,199,甲省", "broken"]


def log_of(spark, requests):
    """Rows ``(client's last number, local time, size)``, all received at once."""
    lines = [f'0.0.0.{ip} - - [{at}+08:00] "GET /a HTTP/1.1" 200 {size} "-" "made up"' for ip, at, size in requests]
    return spark.createDataFrame([(dt.datetime(2026, 12, 9), x) for x in lines], "received_at timestamp, line string")


def rules_of(spark, lines=RULES):
    return spark.createDataFrame(list(enumerate(lines, 1)), "line_no long, line string")


def test_compact_rules(spark, tmp_path):
    loaded = cdn.compact_rule_file(rules_of(spark), str(tmp_path / "rules"))
    assert [tuple(r) for r in loaded.orderBy("lo").collect()] == [(0, 199, "甲省"), (200, 299, "乙市"), (400, 499, "甲省")]
    text = [line for part in sorted((tmp_path / "rules").glob("part-*")) for line in part.read_text().splitlines()]
    assert text == ["0.0.0.0,0,199,甲省", "0.0.0.200,200,299,乙市", "0.0.1.144,400,499,甲省"]
    with pytest.raises(OverlappingRangesError):
        cdn.compact_rules(rules_of(spark, [*RULES, "x,250,260,甲省"]))
