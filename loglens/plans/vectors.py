"""The most similar other vectors of every vector, with an inverted-file index.

1. Equal vectors make a class; only one of each class is compared.
2. Centres are fitted on a bounded sample. Every class belongs to the list of its
   nearest centre and looks for neighbours in the nearest lists.
3. How many lists that takes depends on the vectors: few if they gather in groups, all
   if they lie anywhere. A few vectors are therefore compared with all others first. The
   number of lists is the smallest that finds the promised share of their neighbours.
4. A long list is cut into blocks, and whoever visits it visits each block, so a
   task holds a bounded number of vectors. All similarities in a block are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.ranking import top_n_per_group
from ..session import RoundTables
from ..sources.tables import read_table

#: Vectors that the centres are fitted on, at most.
SAMPLE = 20_000
MOST_LISTS = 4096
#: Vectors whose true neighbours tell how many lists to visit.
TRIALS = 300
RECALL = 0.95
#: Vectors of a list that one task compares, on average.
BLOCK = 4096
ROUNDS = 8


def vector_classes(vectors: DataFrame, n: int) -> DataFrame:
    """``(one, size, unit, ids)``: distinct usable vectors at length 1 with their first
    ``n + 1`` ids. Null, empty and zero vectors and those with a null, NaN or infinite
    element are left out."""
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    usable = vectors.select("vec_id", "embedding", norm.alias("norm")).where("norm > 0 and norm < double('infinity')")
    first = top_n_per_group(usable, "embedding", [F.asc("vec_id")], n + 1)
    return first.groupBy("embedding").agg(F.min("vec_id").alias("one"), F.first("norm").alias("norm"), F.sort_array(F.collect_list("vec_id")).alias("ids")).select(
        "one", F.size("embedding").alias("size"), F.transform("embedding", lambda x: x.cast("double") / F.col("norm")).alias("unit"), "ids")


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, size)


def fit_centres(sample: np.ndarray, n_lists: int, seed: int = 1) -> np.ndarray:
    """Directions that vectors gather around, by repeated means."""
    centres = sample[np.random.default_rng(seed).permutation(len(sample))[:n_lists]]
    for _ in range(ROUNDS):
        nearest = (sample @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.maximum(norms, 1e-300), centres)
    return centres


def _true_neighbours(trials: np.ndarray, centres: np.ndarray, n: int):
    """For each trial, the batch's most similar vectors with the lists that hold them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            unit = _matrix(batch.column("unit"), trials.shape[1])
            alike = trials @ unit.T
            best = np.argpartition(-alike, min(n, len(unit)) - 1, axis=1)[:, :n]
            trial = np.repeat(np.arange(len(trials)), best.shape[1])
            yield pa.RecordBatch.from_arrays([pa.array(trial), pa.array((unit @ centres.T).argmax(1)[best.ravel()]),
                                              pa.array(np.take_along_axis(alike, best, 1).ravel())], names=["trial", "list", "similarity"])
    return run


def lists_to_visit(classes: DataFrame, trials: np.ndarray, centres: np.ndarray, n: int, recall: float) -> int:
    """How many of its nearest lists a vector must visit to find ``recall`` of its neighbours."""
    if len(centres) == 1:
        return 1
    found = classes.select("unit").mapInArrow(_true_neighbours(trials, centres, n + 1), "trial long, list long, similarity double")
    best = top_n_per_group(found, "trial", [F.desc("similarity"), F.asc("list")], n + 1).toPandas()
    place = np.argsort(np.argsort(-trials @ centres.T, axis=1), axis=1)
    needed = np.sort(place[best["trial"].to_numpy(), best["list"].to_numpy()][best["rank"].to_numpy() > 1])
    return int(needed[min(len(needed) - 1, int(recall * len(needed)))]) + 1


def _visits(indexes: dict[int, tuple[np.ndarray, int]]):
    """The lists that each vector visits, its own one first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes).tolist():
                part = batch.filter(pa.array(sizes == size))
                centres, probes = indexes[size]
                lists = np.argsort(-_matrix(part.column("unit"), size) @ centres.T, axis=1)[:, :probes]
                rows = pa.array(np.repeat(np.arange(len(part)), lists.shape[1]))
                own = np.zeros(lists.shape, bool)
                own[:, 0] = True
                unit = part.column("unit").cast(pa.list_(pa.float32()))
                yield pa.RecordBatch.from_arrays([part.column("one").take(rows), part.column("size").take(rows), pa.array(lists.ravel()),
                                                  pa.array(own.ravel()), unit.take(rows)], names=["one", "size", "list", "own", "unit"])
    return run


def _nearest(n: int):
    """The best ``n`` of a block for each of its visitors."""
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        size = table.column("size")[0].as_py()
        unit, ids = _matrix(table.column("unit").chunk(0), size), table.column("one").to_numpy()
        members = np.flatnonzero(table.column("member").to_numpy())
        rows = np.flatnonzero(table.column("visitor").to_numpy())
        found = []
        for k in range(0, len(rows), 1024):
            some = rows[k:k + 1024]
            alike = unit[some] @ unit[members].T
            alike[ids[some][:, None] == ids[members]] = -2
            best = np.argpartition(-alike, min(n, len(members)) - 1, axis=1)[:, :n] if len(members) else np.zeros((len(some), 0), int)
            value = np.take_along_axis(alike, best, 1)
            good = value > -2
            found.append((np.repeat(ids[some], good.sum(1)), ids[members][best[good]], value[good].astype(float)))
        one, near, alike = (np.concatenate(x) for x in zip(*found)) if found else (ids[:0], ids[:0], np.zeros(0))
        return pa.table({"one": one, "near": near, "similarity": alike})
    return run


def similar_vectors(vectors: DataFrame, n: int = 10, recall: float = RECALL) -> DataFrame:
    """``(vec_id, rank, neighbour, similarity)``: the ``n`` most similar vectors of the same
    length for every usable vector, by cosine. Similarities are exact. Neighbours may
    be missed; about ``recall`` of them are found, and all where one list is enough."""
    tables = RoundTables(vectors.sparkSession, "vectors")
    classes = tables.save(vector_classes(vectors, n))
    indexes = {}
    for row in classes.groupBy("size").count().collect():  # one row for each length
        same = classes.where(F.col("size") == row["size"])
        sample = np.stack(same.orderBy(F.xxhash64("one")).limit(SAMPLE).select("unit").toPandas()["unit"].to_numpy())
        centres = fit_centres(sample, min(-(-row["count"] // BLOCK), MOST_LISTS))
        indexes[row["size"]] = centres, lists_to_visit(same, sample[:TRIALS], centres, n, recall)
    visits = classes.select("one", "size", "unit").mapInArrow(_visits(indexes), "one long, size int, list long, own boolean, unit array<float>")
    blocks = visits.where("own").groupBy("size", "list").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("n_blocks"))
    home = F.pmod(F.xxhash64("one"), F.col("n_blocks")).cast("int")
    dealt = (visits.join(blocks, ["size", "list"]).withColumn("home", home)
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
             .withColumn("member", F.col("own") & (F.col("home") == F.col("block"))).withColumn("visitor", F.lit(True)))
    found = (dealt.select("size", "list", "block", "one", "member", "visitor", "unit").groupBy("size", "list", "block")
             .applyInArrow(_nearest(n), "one long, near long, similarity double"))
    near = top_n_per_group(found, "one", [F.desc("similarity"), F.asc("near")], n).drop("rank")

    # Back to single vectors: those of the class itself come first.
    ids = classes.select("one", "ids")
    beside = near.join(ids.withColumnRenamed("one", "near"), "near").select("one", F.explode("ids").alias("neighbour"), "similarity")
    same = ids.select("one", F.explode("ids").alias("neighbour"), F.lit(1.0).alias("similarity"))
    best = top_n_per_group(same.union(beside), "one", [F.desc("similarity"), F.asc("neighbour")], n + 1).drop("rank")
    named = vectors.join(vectors.groupBy("embedding").agg(F.min("vec_id").alias("one")), "embedding").select("vec_id", "one")
    pairs = named.join(best, "one").where("vec_id != neighbour")
    ranked = top_n_per_group(pairs, "vec_id", [F.desc("similarity"), F.asc("neighbour")], n)
    return ranked.select("vec_id", F.col("rank").cast("int").alias("rank"), "neighbour", "similarity")


def similar_vectors_job(spark, tables_dir):
    return similar_vectors(read_table(spark, tables_dir, "embeddings"))
