"""Bounded-memory summaries."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_items(items: DataFrame, col: str, report_at: float, error: float) -> DataFrame:
    """Items whose estimated count is at least ``report_at * N``.

    Spark's frequent-items sketch keeps a fixed number of counters, sized so
    that an estimate is within ``error * N`` of the exact count, and sketches
    of different tasks merge. Choose ``report_at`` between ``floor + error``
    and ``support - error`` to report every item with count at least
    ``support * N`` and none below ``floor * N``. Returns ``(col, est_count)``;
    ``N`` counts non-null items.
    """
    counters, most = math.ceil(4 / error), math.ceil(1 / report_at) + 1
    top = items.where(F.col(col).isNotNull()).agg(
        F.expr(f"approx_top_k(`{col}`, {most}, {max(counters, most)})").alias("top"), F.count(F.lit(1)).alias("n"))
    return (top.select("n", F.explode("top").alias("item")).where(F.col("item.count") >= F.lit(report_at) * F.col("n"))
            .select(F.col("item.item").alias(col), F.col("item.count").alias("est_count")))
