"""Document operators against plain statements of what they return."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loglens.llm import decontamination, near_duplicates, packing, quality_rules, sentence_spans

from .rows import SCHEMA, invented_documents

SPACE_WORDS = re.compile(r"[^\x20\x09-\x0D]+")
BENCHMARK_WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower_ascii(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows():
    return invented_documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def measures(text: str | None) -> tuple:
    text = text or ""
    words = SPACE_WORDS.findall(text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if SPACE_WORDS.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_quality_measures_and_base_rule(docs, rows):
    got = {r.doc_id: r for r in quality_rules.judge_documents(docs).collect()}
    assert len(got) == len(rows)
    for doc_id, text, *_ in rows:
        want = measures(text)
        assert tuple(got[doc_id][m] for m in quality_rules.MEASURES) == want, text
        assert got[doc_id].base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert not (got[doc_id].base_failed and got[doc_id].kept)


def test_a_failing_host_takes_its_documents_along(spark):
    good = " ".join(f"w{i}" for i in range(30))
    rows = [(i, "bad" if i % 20 else good + str(i), "en", "bad.example", 0) for i in range(400)]
    rows += [(1000 + i, good + str(i), "en", f"host{i % 9}", 0) for i in range(300)]
    rows += [(2000, "short", "en", "small.example", 0), (2001, good, "en", "small.example", 0), (2002, good, "en", None, 0)]
    kept = {r.doc_id for r in quality_rules.judge_documents(spark.createDataFrame(rows, SCHEMA)).where("kept").collect()}
    assert kept == {1000 + i for i in range(300)} | {2001, 2002}


def benchmark_rows(rows):
    long = [t for _, t, *_ in rows if t and len(BENCHMARK_WORDS.findall(lower_ascii(t))) > 25]
    cut = [" ".join(t.split()[3:20]) for t in long[:6]]
    return [(i, t) for i, t in enumerate(cut)] + [(90, long[0].upper()), (91, "One"), (92, "two, WORDS"), (93, None), (94, ""),
                                                  (None, "one"), (None, long[6]), (95, "never seen " * 12), (91, "One"), (96, "One")]


@pytest.mark.parametrize("query_bytes", [1 << 20, 200])
def test_benchmark_text_is_found_wherever_it_occurs(spark, docs, rows, query_bytes):
    items = benchmark_rows(rows)
    found = decontamination.find_benchmark_text(docs, spark.createDataFrame(items, "item_id long, text string"), query_bytes)
    got = {r.doc_id: r for r in found.collect()}
    windows = defaultdict(set)
    for item, text in items:
        words = BENCHMARK_WORDS.findall(lower_ascii(text))
        for i in range(max(len(words) - 9, 1) if words else 0):
            windows[tuple(words[i:i + 10])] |= {str(item)} - {"None"}
    for doc_id, text, *_ in rows:
        words = BENCHMARK_WORDS.findall(lower_ascii(text))
        hit, ids = set(), set()
        for i in range(len(words)):
            for n in range(1, 11):
                if (own := windows.get(tuple(words[i:i + n]))) is not None and i + n <= len(words):
                    hit.update(range(i, i + n))
                    ids |= own
        assert (got[doc_id].n_words, got[doc_id].n_hit, got[doc_id]["items"]) == (len(words), len(hit), sorted(ids)), text


def shingles(text: str | None, size: int) -> frozenset:
    words = SPACE_WORDS.findall(lower_ascii(text))
    return frozenset(tuple(words[i:i + size]) for i in range(max(len(words) - size + 1, min(len(words), 1))))


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_equal_all_pairs(docs, rows, size, monkeypatch):
    sets = {d: shingles(t, size) for d, t, *_ in rows}
    group = {d: d for d in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = sorted((group[a], group[b]))[::-1]
                group = {d: new if g == old else g for d, g in group.items()}
    if size == 2:
        monkeypatch.setattr(near_duplicates, "FAMILY_BYTES", 2000)  # families of several blocks
    got = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(docs, size).collect()}
    assert {d: r.n_shingles for d, r in got.items()} == {d: len(s) for d, s in sets.items()}
    assert {d: r.component_id for d, r in got.items()} == group
    assert all(r.kept == (d == r.component_id) for d, r in got.items())
    assert len(set(group.values())) < len(group)


def test_near_duplicates_are_found_beside_pages_that_quote_them(spark):
    """Two made-up texts of equal registers in many bands, and for each band a
    page with the words that fill it there, which becomes the band's centre."""
    words = [f"w{i}" for i in range(6000)]
    hashes = [near_duplicates.distinct_shingles(pa.array([w]), 1)[0][0] for w in words]
    band = {w: int(h >> np.uint64(56)) // near_duplicates.BAND for w, h in zip(words, hashes)}
    shared, rest = words[:1800], words[2200:]
    texts = [shared + words[1800:2000], shared + words[2000:2200]]
    for k in range(near_duplicates.BANDS):
        texts.append([w for w in shared if band[w] == k] + [w for w in rest[k::near_duplicates.BANDS] if band[w] != k])
    ids = [r.id for r in spark.range(len(texts)).orderBy(F.xxhash64("id").desc()).collect()]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in zip(ids, texts)], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(docs, 1).collect()}
    assert got == {i: min(ids[:2]) if i in ids[:2] else i for i in ids}


def test_sketches_estimate_overlap():
    rng = np.random.default_rng(3)
    for shared, own in ((800, 100), (100, 100), (0, 500)):
        a, b, c = (rng.integers(0, 1 << 63, n).astype(np.uint64) * np.uint64(2) for n in (shared, own, own))
        sets = [np.unique(np.concatenate((a, x))) for x in (b, c)]
        got = near_duplicates.registers(np.concatenate(sets), np.cumsum([0, *map(len, sets)]))
        assert abs(near_duplicates.estimate(got[:1], got[1:])[0] - shared / (shared + 2 * own)) < 0.12


def test_repeated_passages_go_and_the_first_stays(spark):
    def words(tag, n):
        return " ".join(f"{tag}{i}" for i in range(n))

    passage = f"{words('p', 17)}. {words('q', 22)}. {words('r', 15)}."
    alone = [f"{words(t, 9)}. {words(t + 'x', 12)}." for t in "abcdef"]
    rows = [(3, f"{alone[0]} {passage} {alone[1]}"), (1, f"{alone[2]}\n{passage}\n{alone[3]}"), (2, passage),
            (4, f"{passage}\n{alone[4]}\n{passage}"), (5, f"{alone[5]}\n{words('z', 60)}\n{words('z', 60)}"),
            (6, "Same. Short. Text."), (7, "Same. Short. Text."), (8, None), (9, ""), (None, passage)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, n_cut string")
    got = {r.doc_id: r.text for r in sentence_spans.remove_repeated_passages(docs).collect()}
    assert got == {1: rows[1][1], 2: "", 3: f"{alone[0]} {alone[1]}", 4: f"{alone[4]}\n", 5: f"{alone[5]}\n{words('z', 60)}\n",
                   6: rows[5][1], 7: rows[6][1], 8: None, 9: "", None: passage}


def test_passages_in_mid_sentence_are_found(spark):
    """Made-up texts: 55 words without a full stop, in the middle of other sentences."""
    rng = random.Random(3)

    def words(n):
        return [f"w{rng.randrange(10 ** 9)}" for _ in range(n)]

    rows, passages = [], {}
    for i in range(0, 80, 2):
        shared = words(55)
        for k in (i, i + 1):
            before, after = words(rng.randrange(60)), words(rng.randrange(60))
            rows.append((k, " ".join(before + shared + after)))
            passages[k] = set(shared)
    got = {r.doc_id: r.text for r in sentence_spans.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for k, text in rows:
        gone = set(text.split()) - set(got[k].split())
        assert gone <= passages[k] and (len(gone) >= 20 if k % 2 else not gone)


def test_passages_keep_clean_documents_and_whole_sentences(docs, rows):
    got = {r.doc_id: r for r in sentence_spans.remove_repeated_passages(docs).collect()}
    assert len(got) == len(rows)
    for doc_id, text, *_ in rows:
        assert (got[doc_id].n_cut > 0) == (got[doc_id].text != text), text


@pytest.fixture(scope="module")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_packed_pieces_hold_every_id_once(docs, rows, vocabulary):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(vocabulary)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, vocabulary, capacity=64).collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length > 0
        pieces[r.doc_id].append((r.start, ids, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc_id, text, *_ in rows:
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        parts = sorted(pieces[doc_id])
        assert [i for _, ids, _ in parts for i in ids] == want, text
        assert {n for *_, n in parts} == {len(want)}
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64
    assert sum(n for p in sequences.values() for _, n in p) > 0.9 * 64 * (len(sequences) - 8)


def test_first_fit_decreasing_matches_a_scan():
    sizes = np.random.default_rng(1).integers(1, 101, 500)
    bins, offsets = packing.first_fit_decreasing(sizes, 100)
    room = []
    for i in np.argsort(-sizes, kind="stable"):
        where = next((b for b, left in enumerate(room) if left >= sizes[i]), len(room))
        if where == len(room):
            room.append(100)
        assert (bins[i], offsets[i]) == (where, 100 - room[where])
        room[where] -= sizes[i]


def test_no_documents(no_docs, spark, vocabulary):
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert quality_rules.judge_documents(no_docs).count() == 0
    assert decontamination.find_benchmark_text(no_docs, nothing).count() == 0
    assert near_duplicates.near_duplicate_groups(no_docs).count() == 0
    assert sentence_spans.remove_repeated_passages(no_docs).count() == 0
    assert packing.pack_documents(no_docs, vocabulary).count() == 0


def test_digests(spark, data_root, vocabulary):
    folder = os.path.join(data_root, "sf0.001")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(vocabulary)
    for r in packing.packed_sequences(spark, folder).limit(50).collect():
        ids = [*tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids, 1][r.start:r.start + r.length]
        assert r.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
    clean = hashlib.sha256(b"").hexdigest()
    assert all((r.items_sha256 == clean) == (r.n_items == 0) for r in decontamination.benchmark_overlap(spark, folder).collect())
