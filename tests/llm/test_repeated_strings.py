"""Removal of repeated strings against a table of all strings."""

from __future__ import annotations

import pytest

from loglens.llm import repeated_strings as rs

from .rows import SCHEMA, invented_documents


def brute_force(rows):
    seen, out = {}, {}
    for doc_id, text, *_ in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - rs.LENGTH + 1):
            if seen.setdefault(data[i:i + rs.LENGTH], (doc_id, i)) != (doc_id, i):
                gone[i:i + rs.LENGTH] = b"\x01" * rs.LENGTH
        out[doc_id] = (len(data), sum(gone), len([x for x in bytes(gone).split(b"\x00") if x]),
                       bytes(b for b, g in zip(data, gone) if not g))
    return out


@pytest.mark.parametrize("hot", [rs.HOT, 8])
def test_every_repeated_string_goes_but_for_its_first_occurrence(spark, hot, monkeypatch):
    monkeypatch.setattr(rs, "TOGETHER", 300)
    rows = invented_documents(150, 9)
    rows += [(900, "x" * 350, "en", "s", 0), (901, "ab\x00" * 60 + "x" * 120, "en", "s", 0), (902, "\x00" * 130, "en", "s", 0)]
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
           for r in rs.remove_repeated_strings(spark.createDataFrame(rows, SCHEMA).repartition(5), hot).collect()}
    want = brute_force(rows)
    assert got == want
    assert sum(n > 0 for _, n, *_ in want.values()) > 20


def test_odd_tables(spark):
    text = "A sentence of this length. " * 3 + "And something that follows it to make the text long enough for a match."
    rows = [(None, text), (1, text), (1, text), (2, text)]
    got = sorted((r.doc_id or 0, r.n_removed) for r in rs.remove_repeated_strings(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == [(0, 0), (1, 0), (1, 0), (2, len(text))]
    assert rs.remove_repeated_strings(spark.createDataFrame([], SCHEMA)).count() == 0
