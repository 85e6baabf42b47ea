"""Phrases whose words stand together more often than chance would have it.

Phrases grow from shorter ones. A unit is a word at first; two units that
follow each other within a piece of text make a longer phrase, which is a unit
of the next round. There, units overlap in all but their outer words. Every
round counts pairs of units:

1. The most frequent units have their rank as id. Pairs of ranks fall into
   square tiles. A tile that many pairs of a task hit is counted directly, one
   array cell for each pair; the others as sorted lists of cells.
2. Pairs with a rarer unit are counted as sorted lists of 64-bit ids.
3. Spark adds up what the tasks counted. Pairs that are frequent enough are
   ranked anew and become the units of the next round.

A phrase can't be more frequent than its parts. Tasks therefore leave out pairs
with a unit that isn't in a table of bits of fixed size, where all frequent
units are. Rare ones that share a bit with them cost time, but change nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from . import textblocks as tb
from .keybits import KeyBits
from .tables import stored

RANKED = 4096
TILE = 1024
#: Pairs in a tile from which it is counted cell by cell.
DENSE = TILE * TILE // 8
#: Text that is cut into words at once.
BLOCK_BYTES = 1 << 20
#: Pairs that a task gathers before it counts them.
GATHERED = 1 << 20
#: Slots of the table that leads from an id to its rank.
SLOTS = 1 << 18

#: What ends a piece of text: . , ; : ! ? and line breaks.
BREAK = np.zeros(256, bool)
BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
#: What parts the words of a piece: space and tab.
BLANK = np.zeros(256, bool)
BLANK[[0x20, 0x09]] = True


def joined_id(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The id of two things in this order, such as the units of a phrase."""
    return tb.mix(tb.mix(left) + right)


def _words(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, tuple]:
    """An id for every word of the block, whether each word follows the one
    before it within a piece, and where the words lie. Equal words of different
    languages have different ids."""
    data, offsets = tb.utf8(block.column("text"))
    data = tb.LOWER[data]
    ends_piece = BREAK[data]
    starts, ends, first = tb.spans(~(ends_piece | BLANK[data]), offsets)
    lang_bytes, lang_at = tb.utf8(block.column("lang"))
    lang = tb.span_hashes(lang_bytes, lang_at[:-1], lang_at[1:]) if len(lang_bytes) else np.zeros(len(block), np.uint64)
    ids = joined_id(lang[tb.rows_of(first)], tb.span_hashes(data, starts, ends))
    piece = np.concatenate(([0], np.cumsum(ends_piece)))[starts]
    follows = np.zeros(len(ids), bool)
    follows[1:] = piece[1:] == piece[:-1]
    follows[first[:-1][np.diff(first) > 0]] = False
    return ids, follows, (data, starts, ends, first)


def _texts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """A string column of byte spans."""
    at = np.concatenate(([0], np.cumsum(ends - starts)))
    taken = data[np.repeat(starts - at[:-1], ends - starts) + np.arange(at[-1])]
    return pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(at), pa.py_buffer(taken.tobytes())]).cast(pa.string())


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words with their counts; those of several blocks are put together."""
    def together() -> pa.RecordBatch:
        rows = pa.Table.from_batches(counted).combine_chunks()
        _, one, which = np.unique(rows.column("id").to_numpy(), return_index=True, return_inverse=True)
        n = np.bincount(which, rows.column("n").to_numpy()).astype(np.int64)
        return rows.take(pa.array(one)).set_column(3, "n", pa.array(n)).combine_chunks().to_batches()[0]

    counted, gathered = [], 0
    for block in tb.blocks(batches, block_bytes=BLOCK_BYTES):
        ids, _, (data, starts, ends, first) = _words(block)
        found, one, n = np.unique(ids, return_index=True, return_counts=True)
        counted.append(pa.RecordBatch.from_arrays(
            [block.column("lang").take(pa.array(tb.rows_of(first)[one])), _texts(data, starts[one], ends[one]),
             pa.array(found.view(np.int64)), pa.array(n)], names=["lang", "word", "id", "n"]))
        gathered += len(found)
        if gathered >= GATHERED // 2:
            yield together()
            counted, gathered = [], 0
    if gathered:
        yield together()


class FrequentUnits:
    """The ranks of the most frequent units, and the bits of all frequent ones."""

    def __init__(self, units: DataFrame):
        """``units`` are ``(id, n)``. At most ``RANKED`` of them come to the driver."""
        self.bits = KeyBits(units, "id")
        self.ids = units.orderBy(F.desc("n"), "id").limit(RANKED).select("id").toPandas()["id"].to_numpy(np.int64).view(np.uint64)
        self.at = np.zeros(SLOTS, np.int64)
        self.at[self.ids % np.uint64(SLOTS)] = np.arange(len(self.ids))

    def ranks(self, ids: np.ndarray) -> np.ndarray:
        """Ranks from 0; -1 for units without one, and for the few whose slot
        another one took."""
        if not len(self.ids):
            return np.full(len(ids), -1)
        at = self.at[ids % np.uint64(SLOTS)]
        return np.where(self.ids[at] == ids, at, -1)


def count_ranked(left: np.ndarray, right: np.ndarray, dense: int = DENSE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of ranks with their counts, tile by tile."""
    side = RANKED // TILE
    tile = left // TILE * side + right // TILE
    cell = left % TILE * TILE + right % TILE
    hits = np.bincount(tile, minlength=side * side)
    cells, counts = [], []
    for t in np.flatnonzero(hits >= dense).tolist():
        n = np.bincount(cell[tile == t], minlength=TILE * TILE)
        used = np.flatnonzero(n)
        cells.append(t * TILE * TILE + used)
        counts.append(n[used])
    rest = hits[tile] < dense
    found, n = np.unique(tile[rest] * TILE * TILE + cell[rest], return_counts=True)
    code, n = np.concatenate([*cells, found]), np.concatenate([*counts, n])
    tile, cell = np.divmod(code, TILE * TILE)
    return tile // side * TILE + cell // TILE, tile % side * TILE + cell % TILE, n


def count_listed(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of ids with their counts, by sorting."""
    _, one, n = np.unique(joined_id(left, right), return_index=True, return_counts=True)
    return left[one], right[one], n


def _count_pairs(units, length: int):
    """Counts pairs of consecutive units of ``length`` words; ``units`` holds one
    broadcast ``FrequentUnits`` for each length up to there."""
    def count(left: np.ndarray, right: np.ndarray) -> Iterator[pa.RecordBatch]:
        frequent = units[-1].value
        a, b = frequent.ranks(left), frequent.ranks(right)
        ranked = (a >= 0) & (b >= 0)
        x, y, n = count_ranked(a[ranked], b[ranked])
        for found in ((frequent.ids[x], frequent.ids[y], n), count_listed(left[~ranked], right[~ranked])):
            yield pa.RecordBatch.from_arrays([pa.array(found[0].view(np.int64)), pa.array(found[1].view(np.int64)), pa.array(found[2])],
                                             names=["left", "right", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lefts, rights, gathered = [], [], 0
        for block in tb.blocks(batches, block_bytes=BLOCK_BYTES):
            ids, follows, _ = _words(block)
            for k in range(length):
                good = units[k].value.bits.has(ids)
                both = np.flatnonzero(follows[1:] & good[:-1] & good[1:])
                if k < length - 1:
                    # Unit i and the one after it make the longer unit i.
                    longer = np.zeros(len(ids), bool)
                    longer[both] = True
                    ids = np.append(joined_id(ids[:-1], ids[1:]), np.uint64(0))
                    follows = np.append(False, longer[:-1] & longer[1:])
            lefts.append(ids[both])
            rights.append(ids[both + 1])
            gathered += len(both)
            if gathered >= GATHERED:
                yield from count(np.concatenate(lefts), np.concatenate(rights))
                lefts, rights, gathered = [], [], 0
        if gathered:
            yield from count(np.concatenate(lefts), np.concatenate(rights))
    return run


def _with_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        left, right = (batch.column(c).to_numpy().view(np.uint64) for c in ("left", "right"))
        yield batch.append_column("id", pa.array(joined_id(left, right).view(np.int64)))


def frequent_phrases(docs: DataFrame, max_words: int = 3, min_count: int = 10) -> tuple[DataFrame, list[DataFrame]]:
    """The number of words in each language, and a table for each length.

    A table holds ``(lang, phrase, last, id, n, heads, tails)`` for phrases with
    at least ``min_count`` occurrences: ``heads`` are the counts of its first 1,
    2, ... words, ``tails`` those of what is left after them; ``last`` is its last
    word. Longer phrases also name the two units they are made of."""
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words = stored(texts.mapInArrow(_count_words, "lang string, word string, id long, n long")
                   .groupBy("lang", "word", "id").agg(F.sum("n").alias("n")), "words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    none = F.array().cast("array<long>")
    levels = [words.where(F.col("n") >= min_count).select("lang", F.col("word").alias("phrase"), F.col("word").alias("last"), "id", "n",
                                                          none.alias("heads"), none.alias("tails"))]
    units = []
    for length in range(1, max_words):
        shorter = levels[-1]
        units.append(spark.sparkContext.broadcast(FrequentUnits(shorter.select("id", "n"))))
        counted = (texts.mapInArrow(_count_pairs(list(units), length), "left long, right long, n long")
                   .groupBy("left", "right").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
                   .mapInArrow(_with_ids, "left long, right long, n long, id long"))
        a = shorter.select("lang", F.col("phrase").alias("start"), F.col("id").alias("left"), F.col("n").alias("n_left"), "heads")
        b = shorter.select("last", F.col("id").alias("right"), F.col("n").alias("n_right"), "tails")
        levels.append(stored(counted.join(a, "left").join(b, "right").select(
            "lang", F.concat_ws(" ", "start", "last").alias("phrase"), "last", "id", "n",
            F.concat("heads", F.array("n_left")).alias("heads"), F.concat(F.array("n_right"), "tails").alias("tails"),
            "left", "right"), "phrases"))
    return totals, levels


#: The weakest cut of a phrase: the one with the lowest score, then the earliest.
WEAKEST_CUT = """array_min(transform(arrays_zip(heads, tails), (cut, k) -> struct(
    (1000000 * cast(n as decimal(16, 0)) * cast(n as decimal(16, 0))) div (cast(cut.heads as decimal(19, 0)) * cast(cut.tails as decimal(19, 0))) as score,
    k as k, cut.heads as l, cut.tails as r)))"""


def mine_collocations(docs: DataFrame, max_words: int = 3, min_count: int = 10, covered_percent: int = 50,
                      most: int = 2000) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: each language's strongest phrases.

    ``a`` is how often the phrase occurs, ``l`` and ``r`` how often its two parts
    do at the weakest cut, ``n`` how many words the language has. The score is a
    million times ``a * a / (l * r)``, rounded down. A phrase is left out if some
    longer frequent one holds it in at least ``covered_percent`` of its
    occurrences. Documents without a language count as ``und``; null, empty and
    blank texts have no phrases, and a table without any gives no rows. Ids of
    words and phrases are 64-bit hashes."""
    totals, levels = frequent_phrases(docs, max_words, min_count)
    found = []
    for shorter, longer in zip(levels[1:], [*levels[2:], None]):
        if longer is not None:
            inside = (longer.select(F.explode(F.array("left", "right")).alias("id"), F.col("n").alias("longer"))
                      .groupBy("id").agg(F.max("longer").alias("longer")))
            shorter = shorter.join(inside, "id", "left").where(
                f"longer is null or 100 * longer < {covered_percent} * n")
        found.append(shorter.select("lang", "phrase", F.col("n").alias("a"), F.expr(WEAKEST_CUT).alias("cut")))
    phrases = found[0]
    for more in found[1:]:
        phrases = phrases.union(more)
    phrases = phrases.select("lang", "phrase", "a", "cut.l", "cut.r", F.col("cut.score").alias("score"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = phrases.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r",
                                            F.col("total").alias("n"), "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of two or three words in all documents, by language."""
    return mine_collocations(read_table(spark, tables_dir, "documents"))
