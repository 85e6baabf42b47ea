"""Collocations, overlap groups and target-weighted draws against brute force."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from loglens.llm import collocations, set_join, target_sampling

from .rows import SCHEMA, invented_documents


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows():
    return [*invented_documents(), (3, "Repeated id, and a line\nof its own.", "en", None, 0), (None, "no id " * 9, None, None, 0)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def strongest_phrases(rows, max_words, min_count, most):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\n-\r]", lower_ascii(text)):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in range(1, max_words + 1) for i in range(len(words) - k + 1))
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= min_count}
        found = []
        for phrase, a in frequent.items():
            longer = [b for q, b in frequent.items() if any(q[i:i + len(phrase)] == phrase for i in range(len(q) - len(phrase) + 1)) and q != phrase]
            if any(100 * b >= 50 * a for b in longer):
                continue
            score, _, l, r = min((1000000 * a * a // (count[phrase[:k]] * count[phrase[k:]]), k, count[phrase[:k]], count[phrase[k:]])
                                 for k in range(1, len(phrase)))
            found.append((-score, -a, " ".join(phrase).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:most], 1):
            yield lang, rank, phrase.decode(), -a, l, r, totals[lang], -score


@pytest.mark.parametrize("max_words, dense", [(3, collocations.DENSE), (4, 1)])
def test_collocations_equal_counts_of_all_phrases(docs, rows, max_words, dense, monkeypatch):
    monkeypatch.setattr(collocations, "DENSE", dense)
    got = {tuple(r) for r in collocations.mine_collocations(docs, max_words, min_count=4, most=40).collect()}
    want = set(strongest_phrases(rows, max_words, 4, 40))
    assert got == want and len({x[0] for x in want}) == 2


def test_tiles_count_like_lists():
    rng = np.random.default_rng(1)
    left, right = (np.minimum(rng.zipf(1.3, 50_000) - 1, collocations.RANKED - 1) for _ in "ab")
    want = Counter(zip(left.tolist(), right.tolist()))
    for dense in (1, 5000, 1 << 30):
        a, b, n = collocations.count_ranked(left, right, dense)
        assert dict(zip(zip(a.tolist(), b.tolist()), n.tolist())) == want


def test_no_documents_give_no_phrases(no_docs):
    assert collocations.mine_collocations(no_docs).count() == 0


def overlap_groups(rows, size=5, percent=80):
    sets = []
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\t-\r ]+", lower_ascii(text))
        sets.append((doc_id, {tuple(words[i:i + size]) for i in range(max(len(words) - size + 1, min(len(words), 1)))}))
    group = {d: d for d, _ in sets if d is not None}
    for i, (a, x) in enumerate(sets):
        for b, y in sets[:i]:
            if None not in (a, b) and x and y and 100 * len(x & y) >= percent * len(x | y) and group[a] != group[b]:
                new, old = sorted((group[a], group[b]))
                group = {d: new if g == old else g for d, g in group.items()}
    return Counter((d, len(s), group.get(d)) for d, s in sets)


def template_documents(n=150):
    """Made-up texts that share half or more of their words with a template, some
    near copies of each other among them."""
    rng = random.Random(3)
    template = [f"t{i}" for i in range(60)]
    texts = []
    for i in range(n):
        own = [f"w{rng.randrange(10 ** 6)}" for _ in range(rng.choice([60, 30, 14]))]
        texts.append(template + own if i % 4 else texts[rng.randrange(len(texts))][:-1] + ["end"] if texts else own)
    return [(i, " ".join(t), "en", None, 0) for i, t in enumerate(texts)]


@pytest.mark.parametrize("apart", [set_join.APART, 1])
def test_overlap_groups_equal_all_pairs(spark, docs, rows, apart, monkeypatch):
    monkeypatch.setattr(set_join, "APART", apart)  # at 1, most keys are costly
    assert Counter(tuple(r) for r in set_join.overlap_components(docs).collect()) == overlap_groups(rows)
    shared = template_documents()
    found = set_join.overlap_components(spark.createDataFrame(shared, SCHEMA))
    assert Counter(tuple(r) for r in found.collect()) == overlap_groups(shared)


def test_a_family_takes_few_links_however_many_keys_it_shares(spark):
    members = [(key, doc, key % 7) for key in range(40) for doc in range(50) if doc >= key % 7] + [(99, doc, 60) for doc in (60, 61, 62)]
    links = {tuple(r) for r in set_join.family_links(spark.createDataFrame(members, "key long, doc_id long, first long")).collect()}
    assert links == {(doc, 0) for doc in range(50)} | {(doc, 60) for doc in (60, 61, 62)}


def test_no_documents_give_no_overlap_groups(no_docs):
    assert set_join.overlap_components(no_docs).count() == 0


@pytest.mark.parametrize("costly_share", [0, 0.2])
def test_similar_sets_always_share_a_key(costly_share):
    rng = np.random.default_rng(8)
    bands = set_join.Bands(80)
    for _ in range(400):
        n = int(rng.integers(4, 120))
        a = np.unique(rng.integers(0, 1 << 63, n).astype(np.uint64))
        removed = int(rng.integers(0, len(a) // 5 + 1))
        added = int(max(0, np.floor((len(a) - removed) / 0.8 - len(a))))
        b = np.unique(np.concatenate((a[removed:], rng.integers(0, 1 << 63, added).astype(np.uint64))))
        if np.array_equal(a, b):
            continue
        band = bands.of(np.array([min(len(a), len(b))]))
        none = np.zeros(0, np.uint64)
        keys = [set_join.part_keys(x, np.array([0, len(x)]), band, bands.parts[band], none)[0] for x in (a, b)]
        shared = np.intersect1d(*keys)
        assert len(shared)
        costly = np.sort(rng.choice(shared, int(len(shared) * costly_share), replace=False))
        keys = [set_join.part_keys(x, np.array([0, len(x)]), band, bands.parts[band], costly)[0] for x in (a, b)]
        assert len(np.setdiff1d(np.intersect1d(*keys), costly))


def draw(rows, target, percent=25, min_words=20, seed=7):
    def features(text):
        words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", lower_ascii(text))
        return len(words), [zlib.crc32(x.encode()) % 10000 for x in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]

    found = [(d, *features(text)) for d, text, *_ in rows]
    ours, theirs = Counter(f for *_, x in found for f in x), Counter(f for t in target for f in features(t)[1])
    s, t = ours.total() + 10000, theirs.total() + 10000
    gain = {f: math.floor(1000 * math.log((theirs[f] + 1) * s / ((n + 1) * t))) for f, n in ours.items()}
    scored = []
    for d, n_words, x in found:
        weight = sum(gain[f] for f in x) // len(x) if x else 0
        h = int(hashlib.sha256(f"{seed}:{'' if d is None else d}".encode()).hexdigest()[:8], 16)
        scored.append((d, n_words, len(x), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))))
    order = sorted((r for r in scored if r[1] >= min_words), key=lambda r: (-r[4], r[0] is None, r[0]))
    n = len(order) * percent // 100
    return Counter([(*r, i) for i, r in enumerate(order[:n], 1)] + [(*r, None) for r in order[n:]] + [(*r, None) for r in scored if r[1] < min_words])


@pytest.mark.parametrize("percent", [0, 25, 100])
def test_the_draw_equals_a_full_sort(spark, docs, rows, percent):
    target = [t for _, t, *_ in rows[:9]] + [None, "long " * 3 + "w" * 300]
    got = target_sampling.rank_for_target(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent)
    assert Counter(tuple(r) for r in got.collect()) == draw(rows, target, percent)


def test_drawing_from_or_for_nothing(docs, no_docs):
    assert target_sampling.rank_for_target(no_docs, docs).count() == 0
    clash = docs.selectExpr("*", "1 AS rank", "2 AS score")
    drawn = target_sampling.draw_for_target(clash, no_docs)
    assert drawn.columns == clash.columns and 0 < drawn.count() < docs.count()
