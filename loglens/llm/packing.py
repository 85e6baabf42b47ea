"""Packs documents into training sequences of a fixed number of tokens.

Documents are dealt at random into groups, and each group is packed by
first-fit decreasing on its own: pieces go, longest first, into the first
sequence with room. A tournament tree over the sequences' free room finds it
in logarithmic time. Documents longer than a sequence are cut into full
sequences and a rest. Groups have a few thousand sequences, so what the last
ones leave empty is a small part of a thousandth or so, and memory is bounded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from . import textblocks as tb
from .tokens import default_vocabulary, encoder

SEQUENCE = 2048
END_OF_DOCUMENT = 1
#: A group is packed once it has this many tokens.
GROUP_TOKENS = 4 << 20


def first_fit_decreasing(sizes: np.ndarray, capacity: int = SEQUENCE) -> tuple[np.ndarray, np.ndarray]:
    """A bin and an offset in it for every size; bins are numbered from 0."""
    leaves = 1 << max(len(sizes) - 1, 0).bit_length()
    room = [capacity] * (2 * leaves)  # of a leaf, or the most below a node
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    for i in np.argsort(-sizes, kind="stable").tolist():
        size, node = int(sizes[i]), 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        bins[i], offsets[i] = node - leaves, capacity - room[node]
        room[node] -= size
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins, offsets


def _pack(vocabulary: str, capacity: int):
    def pieces(block: pa.RecordBatch) -> tuple[list, np.ndarray]:
        """Rows, starts and lengths of the block's pieces, and the ids of all."""
        ids, at = encoder(vocabulary).encode(block.column("text"))
        tokens = np.diff(at) + 1
        ids = np.insert(ids.astype(np.uint32), at[1:], END_OF_DOCUMENT)
        parts = -(-tokens // capacity)
        row = np.repeat(np.arange(len(block)), parts)
        start = (np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts)) * capacity
        length = np.minimum(tokens[row] - start, capacity)
        return [block.column("doc_id").take(pa.array(row)), start, length, tokens[row]], ids

    def packed(group: list, number: int) -> Iterator[pa.RecordBatch]:
        length = np.concatenate([columns[2] for columns, _ in group])
        bins, offsets = first_fit_decreasing(length, capacity)
        done = 0
        for (docs, start, size, tokens), ids in group:
            ends = np.concatenate(([0], np.cumsum(size)))
            here = slice(done, done + len(size))
            done += len(size)
            raw = pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer((ends * 4).astype(np.int32)),
                                                                 pa.py_buffer(ids.astype("<u4").tobytes())])
            yield pa.RecordBatch.from_arrays(
                [docs, pa.array(start), pa.array(size), raw, pa.array(tokens), pa.array(bins[here] + number),
                 pa.array(offsets[here])],
                names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 40
        group, held = [], 0
        for block in tb.blocks(batches):
            group.append(pieces(block))
            held += len(group[-1][1])
            if held >= GROUP_TOKENS:
                yield from packed(group, number)
                number += sum(len(columns[1]) for columns, _ in group)
                group, held = [], 0
        if group:
            yield from packed(group, number)
    return run


def pack_documents(docs: DataFrame, vocabulary: str | None = None, capacity: int = SEQUENCE) -> DataFrame:
    """One row per piece of a document, with its token ids and its place.

    ``ids`` are little-endian unsigned 32-bit token ids; a document's ids end
    with id 1, so a null or empty text has that one. ``start`` is the number of
    the document's ids before the piece. ``sequence_id`` and ``offset`` say
    where the piece lies; the pieces of a sequence leave no gaps. ``vocabulary``
    is the path of a byte-level BPE file that every executor can read, by
    default the one in ``TOKENIZER_DIR``.

    Documents are shuffled once, by a hash of the whole row, so that equal
    ids or texts do not gather in one task, and sorted by it: a task that is done
    again packs the same sequences, in whatever order its rows arrive.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    place = F.xxhash64("doc_id", "text")
    texts = docs.select("doc_id", "text").repartition(place).sortWithinPartitions(place, "doc_id")
    return texts.mapInArrow(
        _pack(vocabulary or default_vocabulary(), capacity),
        f"doc_id {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its ids."""
    packed = pack_documents(read_table(spark, tables_dir, "documents"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
