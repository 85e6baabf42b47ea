"""Iterative graph jobs over edge tables.

Each round is one DataFrame plan whose result is written to the shared folder
(``RoundTables``), so neither the plan nor its size estimates grow with the
number of rounds, and a lost executor's work is redone from the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import RoundTables

#: Steps of the random walk that are planned together.
STEPS = 4
#: Links of one source that lie together.
PART_LINKS = 100_000


class NotConvergedError(RuntimeError):
    """An iterative job used up its rounds before its result was stable."""


def _walk(scores: DataFrame, links: DataFrame) -> DataFrame:
    """What each source hands to the vertices it points at, as ``(node, score)``.
    A source's row is repeated for each part of its links."""
    parts = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    sent = scores.select(F.col("node").alias("src"), parts, (F.col("score") * F.col("share")).alias("score"))
    return links.join(sent.hint("merge"), ["src", "part"]).select(F.col("dst").alias("node"), "score")


def random_walk_scores(edges: DataFrame, src: str = "src", dst: str = "dst", damping: float = 0.85,
                       tol: float = 1e-12, max_iter: int = 200, part_links: int = PART_LINKS) -> DataFrame:
    """Stationary random-walk score (PageRank) of every vertex on an edge.

    ``edges`` should be distinct and free of self-loops. With N vertices,
    ``s(v) = (1-d)/N + d * (sum over u->v of s(u)/outdeg(u) + D/N)`` where D is
    the total score of vertices without out-edges; scores sum to 1.

    All vertices get the same from jumps and from D, so ``s`` is proportional
    to the solution of ``y(v) = 1 + d * sum over u->v of y(u)/outdeg(u)``,
    which needs no totals on the way. Only relays, vertices with both in- and
    out-edges, depend on each other: rounds run over the links between them,
    and all others follow in one step before and one after. ``STEPS`` steps
    make one round with one written table. Scores only grow towards the
    solution, so the growth of their sum is the L1 change; rounds end when it is
    below ``tol`` of the whole, and with ``NotConvergedError`` if ``max_iter``
    steps do not get there.

    The links of a source are dealt into parts of about ``part_links``, so one
    that has most of them does not end up in one task.

    Returns ``(node, score)``.
    """
    spark = edges.sparkSession
    edges = RoundTables(spark, "walk-edges").save(edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")))
    out = edges.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("outdeg"))
    reached = edges.select(F.col("dst").alias("node")).distinct().withColumn("reached", F.lit(True))
    nodes = RoundTables(spark, "walk-nodes").save(out.join(reached, "node", "full").select(
        "node", (F.lit(damping) / F.col("outdeg")).alias("share"), F.ceil(F.col("outdeg") / part_links).cast("int").alias("parts"),
        (F.col("outdeg").isNotNull() & F.col("reached").isNotNull()).alias("relay")))
    links = RoundTables(spark, "walk-links").save(
        edges.join(nodes.withColumnRenamed("node", "src").hint("merge"), "src")
        .select("src", F.pmod(F.xxhash64("dst"), F.col("parts")).cast("int").alias("part"), "dst", "share", "relay"))

    given = links.where("not relay").groupBy(F.col("dst").alias("node")).agg(F.sum("share").alias("given"))
    start = RoundTables(spark, "walk-start").save(
        nodes.join(given.hint("merge"), "node", "left").select("node", (F.coalesce("given", F.lit(0.0)) + 1).alias("score"), "share", "parts", "relay"))
    relays = start.where("relay").drop("relay")
    from_relays = links.where("relay").select("src", "part", "dst")
    between = RoundTables(spark, "walk-relays").save(from_relays.join(relays.select(F.col("node").alias("dst")).hint("merge"), "dst", "left_semi"))

    tables, scores = RoundTables(spark, "walk"), relays
    n, total = start.agg(F.count(F.lit(1)), F.sum(F.when(F.col("relay"), F.col("score")))).first()
    grown, steps = total or 0.0, 0
    while grown > tol * n:
        if steps >= max_iter:
            raise NotConvergedError(f"scores still grew by {grown / n} after {steps} steps")
        for _ in range(STEPS):
            came = _walk(scores, between).select("node", "score", F.lit(None).alias("share"), F.lit(None).alias("parts"))
            scores = (relays.unionByName(came).groupBy("node")
                      .agg(F.sum("score").alias("score"), F.max("share").alias("share"), F.max("parts").alias("parts")))
        scores = tables.save(scores)
        before, total = total, scores.agg(F.sum("score")).first()[0]
        grown, steps = total - before, steps + STEPS
    whole = RoundTables(spark, "walk-scores").save(
        start.select("node", "score").union(_walk(scores, from_relays)).groupBy("node").agg(F.sum("score").alias("score")))
    return whole.select("node", (F.col("score") / F.lit(whole.agg(F.sum("score")).first()[0])).alias("score"))


def _hang_larger_neighbours(links: DataFrame) -> DataFrame:
    """Every vertex hands its larger neighbours to the smallest of its
    neighbourhood. ``links`` are ``(hi, lo)`` pairs with ``hi > lo``."""
    both = links.select(F.col("hi").alias("at"), F.col("lo").alias("to")).union(links.select("lo", "hi"))
    least = both.groupBy("at").agg(F.min("to").alias("least"))
    least = least.select("at", F.least("at", "least").alias("least"))
    return (links.select(F.col("lo").alias("at"), "hi").join(least, "at")
            .select("hi", F.col("least").alias("lo")).distinct())


def _hang_smaller_neighbours(links: DataFrame) -> DataFrame:
    """Every vertex joins itself and its smaller neighbours to the smallest of them."""
    least = links.groupBy("hi").agg(F.min("lo").alias("least"))
    met = links.join(least, "hi")
    return (met.select(F.col("lo").alias("hi"), F.col("least").alias("lo")).where("hi > lo")
            .union(least.select("hi", F.col("least").alias("lo"))).distinct())


def _are_stars(links: DataFrame) -> bool:
    """Whether every vertex either hangs on a single one or has others hang on it."""
    ends = links.select(F.col("hi").alias("node"), F.lit(1).alias("hangs")).union(links.select("lo", F.lit(0)))
    nodes = ends.groupBy("node").agg(F.sum("hangs").alias("on"), F.min("hangs").alias("least"))
    return nodes.where("on > 1 or (on = 1 and least = 0)").agg(F.count(F.lit(1))).first()[0] == 0


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Smallest vertex name of each vertex's connected component.

    ``links`` are undirected; null ends and self-links are ignored. Two steps
    alternate until only stars are left: hanging larger, then smaller neighbours
    on the smallest vertex in reach. Links are only ever replaced, never
    added, and every component shrinks to a star around its smallest vertex in
    a number of rounds that grows with the logarithm of its size, so a long
    chain needs no more than a few. Minimum is a combinable aggregate, and the
    joins are plain equi-joins, whose skewed partitions adaptive execution
    splits.

    Returns ``(node, component)`` for every vertex on a link to another one.
    """
    ends = links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"),
                        (F.col(a) != F.col(b)).alias("apart"))
    tables = RoundTables(links.sparkSession, "components")
    current = tables.save(ends.where("apart").select("hi", "lo").distinct())
    while not _are_stars(current):
        current = tables.save(_hang_smaller_neighbours(_hang_larger_neighbours(current)))
    return (current.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
            .union(current.select("lo", "lo").distinct()))
