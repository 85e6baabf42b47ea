"""Groups documents whose word shingles overlap, with HyperMinHash sketches.

1. Each document gets 256 registers. A shingle's hash chooses a register by
   its first bits; the register stores the leading zeros of the smallest rest
   and the eleven bits after them, 16 bits in all. An empty register borrows
   from a filled one, by an order that is the same in every document.
2. Documents with the same set of shingles form a class; one goes on.
3. Runs of six registers are band keys. Documents that share a key are
   candidates: each is linked to one centre of its band, so a group of any
   size sends one row for each member, never its pairs.
4. The share of equal registers, corrected for chance collisions, estimates
   the overlap; links far below the threshold go.
5. A centre can be unlike two members that are alike, such as a long page that
   quotes both. Members that aren't close to their centre are therefore
   compared with each other too. What hangs together is a family.
6. Within families, overlaps are counted on the full sets. A member is compared
   with the others only while it lies outside the family's largest group, as
   that is all it takes to find the connected groups. Large families are cut
   into blocks, and every two blocks meet in a task of bounded memory.

A pair at the threshold of 0.8 misses all 42 bands with a chance of 3 in a
million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from ..sources.tables import read_table
from . import textblocks as tb
from .tables import join_checked, stored

REGISTERS = 256
MANTISSA_BITS = 11
MOST_ZEROS = 30
BAND = 6
BANDS = REGISTERS // BAND
SIMILAR_PERCENT = 80
#: Candidates with a lower estimated overlap don't count as one family.
LOOSE = 0.4
#: Estimates of pairs at the threshold lie above this one, by six deviations.
NEAR = 0.65
#: What is this close to a centre has its near documents linked to the centre
#: as well: shares of different registers add up at most, so that theirs is at
#: least CLOSE + NEAR - 1, which is LOOSE.
CLOSE = 0.75
#: Shingle hashes or registers that one block holds at most, on average.
FAMILY_BYTES = 24 << 20

#: For every register, the order in which it looks for a filled one.
BORROW = np.argsort(tb.mix(np.arange(REGISTERS * REGISTERS, dtype=np.uint64)).reshape(REGISTERS, -1), axis=1).astype(np.uint8)


def distinct_shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of each text's distinct shingles, flattened, with offsets."""
    data, offsets = tb.utf8(texts)
    data = tb.LOWER[data]
    starts, ends, first = tb.spans(~tb.SPACE[data], offsets)
    hashes, at = tb.shingle_hashes(tb.span_hashes(data, starts, ends), first, size)
    for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
        hashes[a:b].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[at[:-1][np.diff(at) > 0]] = True
    return hashes[new], np.concatenate(([0], np.cumsum(new)))[at]


def registers(hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of sorted sets, a row for each; zeros for an empty set."""
    rows, bucket = tb.rows_of(at), (hashes >> np.uint64(56)).astype(np.int64)
    slot = rows * REGISTERS + bucket
    least = np.ones(len(slot), bool)
    least[1:] = slot[1:] != slot[:-1]
    rest = hashes[least] << np.uint64(8)
    zeros = 53 - np.frexp((rest >> np.uint64(11)).astype(np.float64))[1]
    mantissa = (rest << (zeros + 1).astype(np.uint64)) >> np.uint64(64 - MANTISSA_BITS)
    out = np.zeros((len(at) - 1) * REGISTERS, np.uint16)
    out[slot[least]] = ((np.minimum(zeros, MOST_ZEROS) + 1) << MANTISSA_BITS) | mantissa.astype(np.int64)
    out = out.reshape(-1, REGISTERS)
    filled = out > 0
    for row in np.flatnonzero(filled.any(1) & ~filled.all(1)):
        have, lack = np.flatnonzero(filled[row]), np.flatnonzero(~filled[row])
        out[row, lack] = out[row, have[BORROW[lack][:, have].argmin(1)]]
    return out


def estimate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Overlap of sets from their registers: the share of equal ones, less the
    share of different minima that agree in what a register stores."""
    by_chance = 2.0 ** -(MANTISSA_BITS + 1)
    return np.maximum(((a == b).mean(1) - by_chance) / (1 - by_chance), 0)


def _binary(rows: np.ndarray) -> pa.Array:
    width = rows.shape[1] * rows.itemsize
    ends = np.arange(len(rows) + 1, dtype=np.int32) * width
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(rows.tobytes())])


def _registers(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, REGISTERS)


def _sketch(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in tb.blocks(batches):
            hashes, at = distinct_shingles(block.column("text"), size)
            sums = [np.concatenate(([0], np.cumsum(tb.mix(hashes ^ np.uint64(salt)), dtype=np.uint64))).astype(np.uint64)
                    for salt in (1, 2)]
            a, b = ((s[at[1:]] - s[at[:-1]]).view(np.int64) for s in sums)
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(np.diff(at)), pa.array(a), pa.array(b), _binary(registers(hashes, at))],
                names=["doc_id", "n_shingles", "set_a", "set_b", "registers"])
    return run


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(0, len(batch), 4096):
            part = batch.slice(k, 4096)
            values = _registers(part.column("registers"))[:, :BANDS * BAND].reshape(-1, BANDS, BAND).astype(np.uint64)
            keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), values.shape[:2])
            for i in range(BAND):
                keys = tb.mix((keys << np.uint64(16)) + values[:, :, i] + tb.mix(keys))
            docs = part.column("doc_id").take(pa.array(np.repeat(np.arange(len(part)), BANDS)))
            yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64)), docs], names=["band", "doc_id"])


def _estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        overlap = estimate(_registers(batch.column("ra")), _registers(batch.column("rb"))) if len(batch) else []
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(overlap, pa.float64())],
                                         names=["a", "b", "overlap"])


def near_groups(rows: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """A group number for each row of registers, equal where estimates of at
    least ``NEAR`` connect them; ``linked`` rows are connected already."""
    group, compared = np.arange(len(rows)), np.zeros(len(rows), bool)
    group[linked] = linked.argmax()
    while True:
        outside = np.flatnonzero(~compared & (group != np.bincount(group).argmax()))
        if not len(outside):
            return group
        one = outside[0]
        near = estimate(rows[one:one + 1], rows) >= NEAR
        group[np.isin(group, group[near])] = group[one]
        compared[one] = True


def _links(ids: pa.ChunkedArray, group: np.ndarray) -> pa.Table:
    """Every id beside the first one of its group."""
    _, first, which = np.unique(group, return_index=True, return_inverse=True)
    ids = ids.combine_chunks()
    return pa.table({"a": ids, "b": ids.take(pa.array(first[which]))})


def _compare_members(table: pa.Table) -> pa.Table:
    return _links(table.column("doc_id"), near_groups(_registers(table.column("registers")), table.column("linked").to_numpy()))


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in tb.blocks(batches):
            hashes, at = distinct_shingles(block.column("text"), size)
            sets = pa.Array.from_buffers(pa.large_binary(), len(block), [None, pa.py_buffer(at * 8), pa.py_buffer(hashes.tobytes())])
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), block.column("family"), block.column("n_blocks"),
                                              sets.cast(pa.binary())], names=["doc_id", "family", "n_blocks", "shingles"])
    return run


def similar_groups(sets: list[np.ndarray], percent: int = SIMILAR_PERCENT) -> np.ndarray:
    """A group number for each set, equal where links of at least ``percent``
    overlap connect them."""
    sizes = np.array([len(s) for s in sets])
    first = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    marked = np.zeros(len(values), np.int64)
    group, compared = np.arange(len(sets)), np.zeros(len(sets), bool)
    while True:
        outside = np.flatnonzero(~compared & (group != np.bincount(group).argmax()))
        if not len(outside):
            return group
        one = outside[0]
        own = codes[first[one]:first[one] + sizes[one]]
        marked[own] = 1
        shared = np.add.reduceat(marked[codes], first)
        marked[own] = 0
        linked = 100 * shared >= percent * (sizes + sizes[one] - shared)
        group[np.isin(group, group[linked])] = group[one]
        compared[one] = True


def _confirm(percent: int):
    def run(table: pa.Table) -> pa.Table:
        sets = [np.frombuffer(x, np.uint64) for x in table.column("shingles").to_pylist()]
        return _links(table.column("doc_id"), similar_groups(sets, percent))
    return run


def _meetings(rows: DataFrame) -> DataFrame:
    """``rows`` dealt into ``n_blocks`` by document, once for each other block
    that theirs meets; ``i`` and ``j`` name the two."""
    block = F.pmod(F.xxhash64("doc_id"), F.col("n_blocks")).cast("int")
    other = F.explode(F.when(F.col("n_blocks") == 1, F.array(F.lit(0)))
                      .otherwise(F.array_remove(F.sequence(F.lit(0), F.col("n_blocks") - 1), F.col("block"))))
    return (rows.withColumn("block", block).withColumn("other", other)
            .withColumn("i", F.least("block", "other")).withColumn("j", F.greatest("block", "other")))


def _links_beside_centres(members: DataFrame, overlaps: DataFrame, ones: DataFrame, id_type: str) -> DataFrame:
    """Links between members of a band that aren't close to its centre, where
    one of them at least isn't linked to it."""
    apart = (members.join(overlaps.where(F.col("overlap") < CLOSE), ["a", "b"])
             .select("band", F.col("a").alias("doc_id"), (F.col("overlap") >= LOOSE).alias("linked")))
    n_blocks = F.ceil(F.count(F.lit(1)) * 2 * REGISTERS / FAMILY_BYTES).cast("int")
    open_bands = (apart.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.min("linked").alias("done"), n_blocks.alias("n_blocks"))
                  .where("n > 1 and not done").select("band", "n_blocks"))
    rows = apart.join(open_bands, "band").join(ones.select("doc_id", "registers"), "doc_id")
    return (_meetings(rows).select("band", "i", "j", "doc_id", "linked", "registers").groupBy("band", "i", "j")
            .applyInArrow(_compare_members, f"a {id_type}, b {id_type}").where("a != b"))


def near_duplicate_groups(docs: DataFrame, shingle: int = 5, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every document.

    Two documents are linked when the sets of their distinct runs of
    ``shingle`` words (A-Z lower-cased, split at ASCII white space) share at
    least ``percent`` of their union. ``component_id`` is the smallest id that
    links lead to; ``kept`` marks the documents that carry it. A text of fewer
    words is one shingle; a text without words is linked with nothing. Rows
    without an id are kept, with a null component.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text")
    sketches = stored(texts.mapInArrow(_sketch(shingle), f"doc_id {id_type}, n_shingles long, set_a long, set_b long, "
                                                         "registers binary"), "sketches")
    key = ["n_shingles", "set_a", "set_b"]
    usable = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = stored(usable.groupBy(*key).agg(F.min("doc_id").alias("one")), "classes")
    ones = stored(usable.join(classes.select(F.col("one").alias("doc_id")), "doc_id", "left_semi")
                  .select("doc_id", "n_shingles", "registers"), "ones")

    bands = ones.select("doc_id", "registers").mapInArrow(_bands, f"band long, doc_id {id_type}")
    centres = (bands.groupBy("band").agg(F.min_by("doc_id", F.xxhash64("doc_id")).alias("b"), F.count(F.lit(1)).alias("n"))
               .where("n > 1").drop("n"))
    members = stored(bands.join(centres, "band").where("doc_id != b").select("band", F.col("doc_id").alias("a"), "b"), "members")
    overlaps = members.select("a", "b").distinct()
    overlaps = (overlaps.join(ones.select(F.col("doc_id").alias("a"), F.col("registers").alias("ra")), "a")
                .join(ones.select(F.col("doc_id").alias("b"), F.col("registers").alias("rb")), "b")
                .select("a", "b", "ra", "rb").mapInArrow(_estimate, f"a {id_type}, b {id_type}, overlap double"))
    overlaps = stored(overlaps, "overlaps")
    links = (overlaps.where(F.col("overlap") >= LOOSE).select("a", "b")
             .union(_links_beside_centres(members, overlaps, ones, id_type)))
    families = connected_components(links).select(F.col("node").alias("doc_id"), F.col("component").alias("family"))
    families = families.join(ones.select("doc_id", "n_shingles"), "doc_id")
    sizes = families.groupBy("family").agg(F.ceil(F.sum("n_shingles") * 8 / FAMILY_BYTES).cast("int").alias("n_blocks"))
    members = families.join(sizes, "family").select("doc_id", "family", "n_blocks")

    sets = join_checked(texts, members, "doc_id", "inner").mapInArrow(
        _sets(shingle), f"doc_id {id_type}, family {id_type}, n_blocks int, shingles binary")
    confirmed = stored(_meetings(sets).select("family", "i", "j", "doc_id", "shingles").groupBy("family", "i", "j")
                       .applyInArrow(_confirm(percent), f"a {id_type}, b {id_type}"), "links")
    groups = connected_components(confirmed)
    found = (classes.join(groups, classes.one == groups.node, "left")
             .select(*key, F.coalesce("component", "one").alias("component_id")))
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return (sketches.select("doc_id", *key).join(found, key, "left").withColumn("component_id", own)
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))


def near_duplicate_pairs_of_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, on pairs of consecutive words."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"), shingle=2)
