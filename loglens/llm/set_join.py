"""Links documents whose sets of word runs overlap, without missing a pair.

Sets that overlap by 80% differ in few elements, at most a ninth of their sizes
together. A hash deals the universe of elements into parts, one more than two
similar sets of a size band can differ in. Some part then has the same elements in
both sets (the pigeonhole principle), so equal parts lead to all candidates.

Parts have different costs. An empty part says nothing, and one that many unlike
documents share leads to too many candidates. A document skips such parts. To
make up for them, it also indexes other parts with each one of their elements
left out, which finds parts that differ in one element: of any h parts that
differ, one differs in a single element if no more than h equal parts were
skipped. Both documents of a pair take the parts in the same order, from the
first one on, until h usable ones are covered. A document with too few usable
parts is dealt once more by another hash; so is any partner that it could miss.

Documents with a common key are linked to one of them, never to each other at
once. Bitmaps that tell how much two sets differ at least rule out most wrong links,
and exact overlaps decide about the rest. If a key's documents still lie in several
groups, and many outside the largest, the key counts as costly, and its documents
come again in a second round, where they skip it. Those that are costly even then
mostly consist of text that many share; what hangs together by their keys is a
family. At last, the documents outside the largest group of a key that isn't costly,
or of a family, are compared with the others there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from ..sources.tables import read_table
from . import textblocks as tb
from .keybits import KeyBits
from .near_duplicates import distinct_shingles
from .tables import join_checked, stored

#: Documents outside a key's largest group up to which all are compared with them.
APART = 50
#: Bitmaps that are compared at once.
COMPARED_BYTES = 8 << 20
#: Hashes that a document tries before it takes costly parts as well.
DEALS = 3
#: Costly keys that tasks know, the costliest first.
MOST_COSTLY = 1_000_000

#: Bits of a set's bitmap, at least and at most.
FEWEST_BITS, MOST_BITS = 64, 1 << 15


class Bands:
    """Size bands of sets and their numbers of parts, for one threshold.

    A set's partners lie in its own band or in one beside it."""

    def __init__(self, percent: int):
        bounds, parts = [1], []
        while bounds[-1] < 1 << 40:
            bounds.append(bounds[-1] * 100 // percent + 1)
            largest = bounds[-1] - 1
            differ = (largest + largest * 100 // percent) * (100 - percent) // (100 + percent)
            parts.append(differ + 1)
        self.bounds, self.parts = np.array(bounds), np.array(parts)

    def of(self, sizes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, sizes, "right") - 1


def _is_in(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Membership in a sorted array."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _take_rows(values: np.ndarray, at: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.diff(at)[rows]
    new = np.concatenate(([0], np.cumsum(sizes)))
    return values[np.repeat(at[rows] - new[:-1], sizes) + np.arange(new[-1])], new


def part_keys(sets: np.ndarray, at: np.ndarray, band: np.ndarray, parts: np.ndarray,
              costly: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of every set and their rows. Sets have at least one element each;
    ``band`` and ``parts`` hold one value for each of them; ``costly`` is a sorted
    array of keys to skip."""
    rows_out, keys_out = [], []
    rows, deal = np.arange(len(at) - 1), 0
    while len(rows):
        skipped_keys = costly if deal < DEALS else costly[:0]
        first = np.concatenate(([0], np.cumsum(parts)))
        row = tb.rows_of(at)
        mixed = tb.mix(sets + np.uint64(deal + 1))
        part = first[row] + ((mixed >> np.uint64(32)) * parts[row].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        owner = tb.rows_of(first)
        name = tb.mix((np.arange(first[-1]) - first[owner]).astype(np.uint64) + (band[owner].astype(np.uint64) << np.uint64(40)) + np.uint64(deal << 56))
        total = name.copy()
        np.add.at(total, part, mixed)
        count = np.bincount(part, minlength=first[-1])

        def key(x: np.ndarray) -> np.ndarray:
            return tb.mix(x)

        keys = key(total)
        skipped = (count == 0) | _is_in(keys, skipped_keys)
        lacking = tb.row_sums(skipped, first)
        usable = (count > 1) & ~skipped
        if len(skipped_keys):
            among = lacking[row] > 0
            usable[part[among][_is_in(key(total[part[among]] - mixed[among]), skipped_keys)]] = False
        before = np.cumsum(usable) - usable
        covered = (before - before[first[:-1]][owner] < lacking[owner]) & (count > 1)
        keys_out.append(keys[~skipped])
        rows_out.append(rows[owner[~skipped]])
        less = covered[part]
        shorter = key(total[part[less]] - mixed[less])
        new = ~_is_in(shorter, skipped_keys)
        keys_out.append(shorter[new])
        rows_out.append(rows[row[less][new]])

        again = np.flatnonzero(tb.row_sums(usable, first) < lacking)
        sets, at = _take_rows(sets, at, again)
        rows, band, parts, deal = rows[again], band[again], parts[again], deal + 1
    return np.concatenate([*keys_out, np.zeros(0, np.uint64)]), np.concatenate([*rows_out, np.zeros(0, np.int64)])


def _keys(shingle: int, percent: int, costly, wanted=None):
    """Keys of each document in its own band and in the one below, where it may be
    the larger partner; only those in the ``wanted`` bits, if given."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands = Bands(percent)
        for block in tb.blocks(batches):
            sets, at = distinct_shingles(block.column("text"), shingle)
            own = bands.of(np.diff(at))
            for band in (own, own - 1):
                # A single part would hold the whole set, and equal sets are one already.
                rows = np.flatnonzero((band >= 0) & (bands.parts[band] > 1))
                keys, row = part_keys(*_take_rows(sets, at, rows), band[rows], bands.parts[band[rows]], costly.value)
                if wanted:
                    some = wanted.value.has(keys)
                    keys, row = keys[some], row[some]
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), block.column("doc_id").take(pa.array(rows[row]))],
                                                 names=["key", "doc_id"])
    return run


def parity_bits(sets: np.ndarray, at: np.ndarray) -> pa.Array:
    """A bitmap for each set, with about as many bits as it has elements. A bit
    tells whether an odd number of elements fall on it, so two bitmaps differ in no
    more bits than their sets do in elements."""
    sizes = 1 << np.minimum(np.ceil(np.log2(np.maximum(np.diff(at), FEWEST_BITS))).astype(np.int64), MOST_BITS.bit_length() - 1)
    first = np.concatenate(([0], np.cumsum(sizes)))
    row = tb.rows_of(at)
    spot = first[row] + (tb.mix(sets).astype(np.int64) & (sizes[row] - 1))
    bits = np.packbits((np.bincount(spot, minlength=first[-1]) & 1).astype(bool), bitorder="little")
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer((first // 8).astype(np.int32)), pa.py_buffer(bits.tobytes())])


def _bytes_at(column: pa.Array, size: int, rows: np.ndarray) -> np.ndarray:
    """The values of a binary column at ``rows``, all ``size`` bytes long."""
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int32)[column.offset:][rows].astype(np.int64)
    return np.frombuffer(data, np.uint8)[at[:, None] + np.arange(size)].view(np.uint64)


def least_differences(a: pa.Array, b: pa.Array, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """In how many elements the sets of ``a[i]`` and ``b[j]`` differ at least, by their
    bitmaps. Longer bitmaps are folded to the length of the others."""
    size_a, size_b = (pc.binary_length(x).to_numpy(zero_copy_only=False).astype(np.int64)[at] for x, at in ((a, i), (b, j)))
    out = np.zeros(len(i), np.int64)
    for code in np.unique(size_a << 32 | size_b).tolist():
        sizes = code >> 32, code & 0xFFFFFFFF
        rows = np.flatnonzero((size_a == sizes[0]) & (size_b == sizes[1]))
        step = max(1, COMPARED_BYTES // max(sizes))
        for k in range(0, len(rows), step):
            some = rows[k:k + step]
            x, y = _bytes_at(a, sizes[0], i[some]), _bytes_at(b, sizes[1], j[some])
            while x.shape[1] > y.shape[1]:
                x = x[:, :x.shape[1] // 2] ^ x[:, x.shape[1] // 2:]
            while y.shape[1] > x.shape[1]:
                y = y[:, :y.shape[1] // 2] ^ y[:, y.shape[1] // 2:]
            out[some] = np.bitwise_count(x ^ y).sum(1)
    return out


def _measure(shingle: int):
    """The size and the bitmap of each set, and two sums that tell different sets apart."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in tb.blocks(batches):
            sets, at = distinct_shingles(block.column("text"), shingle)
            sums = []
            for salt in (1, 2):
                total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(tb.mix(sets ^ np.uint64(salt)), dtype=np.uint64)))
                sums.append(pa.array((total[at[1:]] - total[at[:-1]]).view(np.int64)))
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(np.diff(at)), *sums, parity_bits(sets, at)],
                                             names=["doc_id", "n_shingles", "set_a", "set_b", "bits"])
    return run


def _may_link(percent: int):
    """``(a, b)`` pairs of each row's document with the ``others`` beside it, without
    those whose groups are the same or whose sizes or bitmaps rule a link out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            others = batch.column("others")
            row = np.repeat(np.arange(len(batch)), others.value_lengths().to_numpy(zero_copy_only=False))
            doc, group, size, bits = others.flatten().flatten()
            n, m = batch.column("n").to_numpy()[row], size.to_numpy()
            apart = pc.not_equal(batch.column("component").take(pa.array(row)), group).to_numpy(zero_copy_only=False)
            j = np.flatnonzero(apart & (100 * np.minimum(n, m) >= percent * np.maximum(n, m)))
            differ = least_differences(batch.column("bits"), bits, row[j], j)
            j = j[(100 + percent) * differ <= (100 - percent) * (n + m)[j]]
            a, b = batch.column("doc_id").take(pa.array(row[j])), doc.take(pa.array(j))
            yield pa.RecordBatch.from_arrays([pc.max_element_wise(a, b), pc.min_element_wise(a, b)], names=["a", "b"])
    return run


def shared_sizes(a: np.ndarray, a_at: np.ndarray, b: np.ndarray, b_at: np.ndarray) -> np.ndarray:
    """For every row, how many elements its two sets share."""
    rows = np.concatenate((tb.rows_of(a_at), tb.rows_of(b_at)))
    keys = tb.mix(np.concatenate((a, b)) + tb.mix(rows.astype(np.uint64)))
    order = np.argsort(keys)
    keys = keys[order]
    return np.bincount(rows[order[1:][keys[1:] == keys[:-1]]], minlength=len(a_at) - 1)


def _confirm(shingle: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in tb.blocks([batch]):
                a, a_at = distinct_shingles(block.column("text"), shingle)
                b, b_at = distinct_shingles(block.column("other_text"), shingle)
                shared = shared_sizes(a, a_at, b, b_at)
                linked = 100 * shared >= percent * (np.diff(a_at) + np.diff(b_at) - shared)
                yield block.select(["a", "b"]).filter(pa.array(linked))
    return run


class Documents:
    """The documents to link, with the sizes and bitmaps of their sets."""

    def __init__(self, texts: DataFrame, sets: DataFrame, shingle: int, percent: int):
        self.texts, self.shingle, self.percent = texts, shingle, percent
        self.sets = sets.select("doc_id", F.col("n_shingles").alias("n"), "bits")
        id_type = texts.schema["doc_id"].dataType.simpleString()
        self.key_fields, self.ends = f"key long, doc_id {id_type}", f"a {id_type}, b {id_type}"

    def links(self, met: DataFrame) -> DataFrame:
        """Pairs that hold, of rows ``(doc_id, component, n, bits, others)`` as ``_may_link`` takes them."""
        pairs = met.select("doc_id", "component", "n", "bits", "others").mapInArrow(_may_link(self.percent), self.ends)
        pairs = stored(pairs.distinct(), "pairs")
        texts = join_checked(self.texts, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "doc_id", "left_semi")
        both = (pairs.join(texts.select(F.col("doc_id").alias("a"), "text"), "a")
                .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("other_text")), "b"))
        return stored(both.select("a", "b", "text", "other_text").mapInArrow(_confirm(self.shingle, self.percent), self.ends), "links")

    def links_to_first(self, stars: DataFrame) -> DataFrame:
        """Links between the ends of ``(doc_id, first)`` pairs."""
        first = self.sets.select(F.col("doc_id").alias("first"), F.array(F.struct("doc_id", F.col("doc_id").alias("component"), "n", "bits")).alias("others"))
        return self.links(stars.join(self.sets, "doc_id").join(first, "first").withColumn("component", F.col("doc_id")))

    def links_across(self, members: DataFrame, keys: DataFrame) -> DataFrame:
        """Links between the documents outside a key's largest group and those of its other
        groups. The former meet each member as lists of about ``APART``, not one by one."""
        there = members.join(keys, "key").join(self.sets, "doc_id")
        part = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("apart") / APART)).alias("part")
        outside = (there.where("component != largest").groupBy("key", part)
                   .agg(F.collect_list(F.struct("doc_id", "component", "n", "bits")).alias("others")))
        return self.links(there.join(outside, "key"))


def _open_keys(members: DataFrame, groups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The members with their groups, and the keys that have several groups. For each of
    those, the largest group and the number of documents outside it."""
    grouped = join_checked(members, groups.select(F.col("node").alias("doc_id"), "component"), "doc_id")
    grouped = stored(grouped.withColumn("component", F.coalesce("component", "doc_id")), "grouped")
    counts = grouped.groupBy("key", "component").agg(F.count(F.lit(1)).alias("n"))
    keys = counts.groupBy("key").agg(F.sum("n").alias("n"), F.max(F.struct("n", "component")).alias("most"))
    return grouped, stored(keys.where("n > most.n").select("key", (F.col("n") - F.col("most.n")).alias("apart"), F.col("most.component").alias("largest")), "open-keys")


def family_links(members: DataFrame) -> DataFrame:
    """``(a, b)`` links that connect the documents which common keys connect. A document
    hangs on the smallest of its keys' first documents, and so do the other first ones.
    Near copies agree in these, so there are few links however many keys they share."""
    least = F.min("first").over(Window.partitionBy("doc_id"))
    known = members.select("doc_id", "first", least.alias("least"))
    return known.select(F.explode(F.array("doc_id", "first")).alias("a"), F.col("least").alias("b")).distinct()


def linked_groups(docs: Documents) -> DataFrame:
    """``(node, component)`` of documents with different sets that links connect."""
    broadcast = docs.texts.sparkSession.sparkContext.broadcast
    texts, links, unsettled, costly = docs.texts, None, None, None
    for first_round in (True, False):
        skip = broadcast(np.zeros(0, np.uint64) if first_round else _known(costly))
        keys = texts.mapInArrow(_keys(docs.shingle, docs.percent, skip), docs.key_fields)
        shared = stored(keys.groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count(F.lit(1)).alias("n"))
                        .where("n > 1"), "shared-keys")
        # Both documents of a key with two are known; only the others' members are asked for again.
        crowded = shared.where("n > 2").select("key", "first")
        keys = texts.mapInArrow(_keys(docs.shingle, docs.percent, skip, broadcast(KeyBits(crowded, "key"))), docs.key_fields)
        members = stored(keys.join(crowded, "key").distinct(), "members")
        stars = shared.where("n = 2").select(F.col("last").alias("doc_id"), "first").union(members.select("doc_id", "first"))
        found = docs.links_to_first(stars.where("doc_id != first").distinct())
        links = found if links is None else links.union(found)
        # The smallest partner tells most groups apart, without the rounds that whole groups take.
        grouped, keys = _open_keys(members, links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")))
        costly = keys.where(F.col("apart") > APART)
        cheap = grouped.join(keys.where(F.col("apart") <= APART), "key", "left_semi").select("key", "doc_id")
        unsettled = cheap if unsettled is None else unsettled.union(cheap)
        if costly.isEmpty():
            break
        members = grouped.join(costly, "key", "left_semi")
        if first_round:
            texts = join_checked(docs.texts, members.select("doc_id").distinct(), "doc_id", "left_semi")
    else:
        # What still shares costly keys is compared family by family, so that no pair meets once for each key.
        families = connected_components(family_links(members))
        unsettled = unsettled.union(families.select(F.xxhash64("component").alias("key"), F.col("node").alias("doc_id")))
    groups = connected_components(links)
    across = docs.links_across(*_open_keys(unsettled.distinct(), groups))
    return connected_components(across.union(groups.select("node", "component")))


def _known(costly: DataFrame) -> np.ndarray:
    """The costliest keys in order, ``MOST_COSTLY`` at most."""
    keys = costly.orderBy(F.desc("apart"), "key").limit(MOST_COSTLY).select("key").toPandas()["key"]
    return np.sort(keys.to_numpy(np.int64).view(np.uint64))


def overlap_components(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every document.

    Two documents are linked when the sets of their distinct runs of
    ``shingle`` words (A-Z lower-cased, split at ASCII white space) share at
    least ``percent`` of their union. ``component_id`` is the smallest id that
    links lead to. A text of fewer words is one run; one without words, or null,
    is linked with nothing. Rows without an id have a null component. Where rows
    share an id, the links of one count for all. An empty table gives no rows.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text")
    sets = stored(texts.mapInArrow(_measure(shingle), f"doc_id {id_type}, n_shingles long, set_a long, set_b long, "
                                                    "bits binary"), "sets")
    key = ["n_shingles", "set_a", "set_b"]
    classes = stored(sets.where("n_shingles > 0 and doc_id is not null").groupBy(*key).agg(F.min("doc_id").alias("one")), "classes")
    copies = sets.select("doc_id").distinct().join(classes.select(F.col("one").alias("doc_id")), "doc_id", "left_anti")
    distinct = join_checked(texts.where("doc_id is not null"), copies, "doc_id", "left_anti")
    groups = linked_groups(Documents(distinct, sets, shingle, percent))
    found = classes.join(groups, classes.one == groups.node, "left").select(*key, F.coalesce("component", "one").alias("component_id"))
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return sets.join(found, key, "left").select("doc_id", "n_shingles", own.alias("component_id"))


def document_overlap_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of all documents that share most of their runs of five words."""
    return overlap_components(read_table(spark, tables_dir, "documents"))
