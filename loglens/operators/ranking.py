"""Per-group and global ranking.

Ties are broken by the order expressions given, so every result is
deterministic. ``row_number`` under a ``<= n`` filter lets Spark insert a
partial ``WindowGroupLimit`` before the shuffle: each task forwards at most n
rows per group, so a group holding a third of the table is cut down map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import shared_dir


def _cols(xs) -> list:
    return [xs] if isinstance(xs, (str, Column)) else list(xs)


def top_n_per_group(df: DataFrame, group, order: list[Column], n: int,
                    rank: str = "rank") -> DataFrame:
    """At most ``n`` rows per group, numbered 1..n in ``order``."""
    w = Window.partitionBy(*_cols(group)).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n)


def top_n_lists(df: DataFrame, group, order: list[Column], n: int, fields: list[str],
                name: str = "top") -> DataFrame:
    """One row per group with an ordered array of its best ``n`` rows, each a
    struct of ``fields``. Ranks first, so a group's list never exceeds n."""
    ranked = top_n_per_group(df, group, order, n, rank="_rank")
    entries = F.sort_array(F.collect_list(F.struct(F.col("_rank"), *[F.col(f) for f in fields])))
    return (ranked.groupBy(*_cols(group))
            .agg(entries.alias("_entries"))
            .select(*_cols(group),
                    F.transform("_entries", lambda e: F.struct(*[e[f].alias(f) for f in fields])).alias(name)))


def best_per_group(df: DataFrame, group, measure: str, item: str) -> DataFrame:
    """The row with the largest ``measure`` in each group, ties to the
    smallest ``item``; other columns are dropped.

    Written as ``min(struct(-measure, item))``, a combinable aggregate: each
    task keeps one candidate per group, so group size and skew do not matter.
    """
    best = F.min(F.struct((-F.col(measure)).alias("neg"), F.col(item).alias("item")))
    return (df.groupBy(*_cols(group)).agg(best.alias("_best"))
            .select(*_cols(group), F.col("_best.item").alias(item), (-F.col("_best.neg")).alias(measure)))


def best_for_groups(df: DataFrame, group: str, values: list, measure: str, item: str,
                    position: str = "position") -> DataFrame:
    """``best_per_group`` for the listed groups only, numbered by their
    1-based place in ``values``; a listed group without rows gives no row."""
    listed = F.array(*[F.lit(v) for v in values])
    kept = df.where(F.col(group).isin(values))
    best = best_per_group(kept, group, measure, item)
    return best.select(F.array_position(listed, F.col(group)).cast("int").alias(position), "*")


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Adds the 1-based place of each row in ``order``, without a
    single-partition window.

    The table is range-partitioned and sorted, tagged with
    ``monotonically_increasing_id`` (partition index in the high bits, row
    index within the partition in the low 33 bits) and checkpointed to the
    shared folder. Row counts per partition give each partition's offset; that
    table has one row per partition, so broadcasting it is bounded.
    """
    shared_dir(df.sparkSession)
    tagged = (df.orderBy(*order)
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint())
    part = F.shiftright(F.col("_mid"), 33)
    sizes = tagged.groupBy(part.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid"), 33)
    return (tagged.withColumn("_pid", part)
            .join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_off") + local + 1).cast("bigint"))
            .drop("_pid", "_mid", "_off"))


def sort_records(df: DataFrame, order: list[Column], position: str | None = "position") -> DataFrame:
    """Total order of a table; with ``position``, the 1-based place of each
    row as a column (see ``with_position``)."""
    if position is None:
        return df.orderBy(*order)
    return with_position(df, order, position)


def secondary_sort(df: DataFrame, group: str, order: list[Column], partitions: int | None = None) -> DataFrame:
    """Each group's rows in one partition, each partition sorted by group and
    then ``order``: a layout for consumers that stream through groups."""
    parted = df.repartition(partitions, group) if partitions else df.repartition(group)
    return parted.sortWithinPartitions(F.col(group), *order)


def top_k(df: DataFrame, order: list[Column], k: int, rank: str | None = None) -> DataFrame:
    """The best ``k`` rows of a table (``TakeOrderedAndProject``: each task
    keeps k rows, no full sort)."""
    best = df.orderBy(*order).limit(k)
    if rank is None:
        return best
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))
