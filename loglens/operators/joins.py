"""Range join: each point to the range with ``lo <= point <= hi``.

Spark plans a bare ``BETWEEN`` join as a nested loop. Here every range is
exploded over the fixed-width bins it touches (``bin = value >> bin_bits``),
so the join becomes an equi-join on the bin followed by the ``BETWEEN`` test.
For disjoint ranges over a 2^32 domain and 16-bit bins, R ranges expand to at
most R + 65,536 rows. The exploded side is counted before it is broadcast; if
it is above ``broadcast_rows`` the join shuffles on the bin instead.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BIN_BITS = 16
DEFAULT_BROADCAST_ROWS = 2_000_000


class OverlappingRangesError(ValueError):
    """Two distinct ranges share a point, so a point would match twice."""


def explode_bins(ranges: DataFrame, lo: str, hi: str, bin_bits: int = DEFAULT_BIN_BITS,
                 name: str = "_bin") -> DataFrame:
    """One row per range and bin it touches."""
    bins = F.sequence(F.shiftright(F.col(lo), bin_bits), F.shiftright(F.col(hi), bin_bits))
    return ranges.withColumn(name, F.explode(bins))


def _overlaps_in_bins(exploded: DataFrame, key: str, lo: str, hi: str, bin_col: str) -> DataFrame:
    order = Window.partitionBy(bin_col).orderBy(lo, hi, key)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    flagged = exploded.select(
        key,
        (F.coalesce(F.max(hi).over(before) >= F.col(lo), F.lit(False))
         | F.coalesce(F.lead(lo).over(order) <= F.col(hi), F.lit(False))).alias("_hit"))
    return flagged.groupBy(key).agg(F.max("_hit").alias("overlaps"))


def overlap_flags(ranges: DataFrame, key: str, lo: str, hi: str,
                  bin_bits: int = DEFAULT_BIN_BITS) -> DataFrame:
    """``(key, overlaps)`` for every range: whether it shares a point with
    another range of the table.

    Two ranges overlap exactly when they overlap inside some bin both touch.
    Within a bin, sorted by ``lo``, a range overlaps another exactly when an
    earlier one reaches its ``lo`` or the next one starts by its ``hi``, so
    the check is a window partitioned by bin: no pairs are built.
    """
    b = explode_bins(ranges.select(key, lo, hi), lo, hi, bin_bits)
    return _overlaps_in_bins(b, key, lo, hi, "_bin")


def _raise_if_overlapping(flags: DataFrame, key: str) -> None:
    bad = flags.where("overlaps").select(key).limit(5).collect()
    if bad:
        raise OverlappingRangesError(f"overlapping ranges: {[r[0] for r in bad]}")


def assert_disjoint(ranges: DataFrame, key: str, lo: str, hi: str,
                    bin_bits: int = DEFAULT_BIN_BITS) -> None:
    """Raises ``OverlappingRangesError`` naming a few offending keys."""
    _raise_if_overlapping(overlap_flags(ranges, key, lo, hi, bin_bits), key)


@dataclass
class RangeTable:
    """Ranges exploded over their bins, and whether they may be broadcast."""

    df: DataFrame
    lo: str
    hi: str
    bin_bits: int
    broadcast: bool


def prepare_ranges(ranges: DataFrame, lo: str, hi: str, bin_bits: int = DEFAULT_BIN_BITS,
                   broadcast_rows: int | None = None, disjoint_key: str | None = None) -> RangeTable:
    """Explodes ``ranges`` over their bins, to be broadcast if they have at
    most ``broadcast_rows`` rows then (by default ``DEFAULT_BROADCAST_ROWS``).
    Their number follows from the bounds, so one small sum finds it.

    Nothing is kept in storage: the next call sees the ranges as they are
    then. ``disjoint_key`` names the range id for an overlap check.
    """
    limit = DEFAULT_BROADCAST_ROWS if broadcast_rows is None else broadcast_rows
    exploded = explode_bins(ranges, lo, hi, bin_bits, name="_rbin")
    if disjoint_key is not None:
        _raise_if_overlapping(_overlaps_in_bins(exploded, disjoint_key, lo, hi, "_rbin"), disjoint_key)
    bins = F.shiftright(F.col(hi), bin_bits) - F.shiftright(F.col(lo), bin_bits) + 1
    size = ranges.agg(F.coalesce(F.sum(bins), F.lit(0))).first()[0]
    return RangeTable(exploded, lo, hi, bin_bits, size <= limit)


def range_join(points: DataFrame, ranges: DataFrame | RangeTable, point: str, lo: str = "lo", hi: str = "hi",
               how: str = "left", bin_bits: int = DEFAULT_BIN_BITS,
               broadcast_rows: int | None = None) -> DataFrame:
    """Joins each point to the ranges containing it, both ends inclusive.

    ``how`` is ``"left"`` (unmatched points keep null range columns) or
    ``"inner"``. ``ranges`` is a DataFrame or a ``RangeTable`` from
    ``prepare_ranges``. Ranges are expected to be disjoint (see
    ``assert_disjoint``); otherwise a point yields one row per containing
    range. ``ranges`` must not share column names with ``points``.
    """
    table = ranges if isinstance(ranges, RangeTable) else prepare_ranges(ranges, lo, hi, bin_bits, broadcast_rows)
    # Above the bound the planner must not broadcast on an estimate either.
    right = F.broadcast(table.df) if table.broadcast else table.df.hint("shuffle_hash")
    left = points.withColumn("_pbin", F.shiftright(F.col(point), table.bin_bits))
    cond = (F.col("_pbin") == F.col("_rbin")) & F.col(point).between(F.col(table.lo), F.col(table.hi))
    return left.join(right, cond, how).drop("_pbin", "_rbin")


def range_lookup(points: DataFrame, ranges: RangeTable, point: str, how: str = "left") -> DataFrame:
    """Row-wise ``range_join`` that stays cheap when the ranges are too big to
    broadcast: the distinct points are joined to the ranges first, and rows
    then pick up their range by an equi-join on the point (where adaptive
    execution splits a hot point's partition)."""
    if ranges.broadcast:
        return range_join(points, ranges, point, how=how)
    keys = points.select(point).where(F.col(point).isNotNull()).distinct()
    found = range_join(keys, ranges, point, how="inner")
    return points.join(found, point, how)
