"""Counting and grouping. All aggregates here combine map-side before the
shuffle, so a hot key costs one partial row per task, not one row per record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_by(df: DataFrame, *keys: str, name: str = "count") -> DataFrame:
    """Rows per key (or composite key) as a ``BIGINT`` column ``name``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def distinct_keys(df: DataFrame, *keys: str) -> DataFrame:
    """The key values (or combinations) that occur, null included."""
    return df.select(*keys).distinct()


def collect_by(df: DataFrame, key: str | list[str], value: str, name: str | None = None) -> DataFrame:
    """All values of each key as a sorted array, duplicates kept.

    The array holds a whole group in one row; use it where groups are known to
    be bounded, and rank or filter first otherwise.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.sort_array(F.collect_list(value)).alias(name or f"{value}s"))


def row_count(df: DataFrame, name: str = "rows") -> DataFrame:
    """One row with the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(name))


def group_count(df: DataFrame, *keys: str, name: str = "groups") -> DataFrame:
    """One row with the exact number of distinct keys; a null key counts as a
    group (``count_distinct`` would skip it)."""
    return row_count(distinct_keys(df, *keys), name)


def key_profile(df: DataFrame, key: str) -> DataFrame:
    """Row count and exact group count of a keyed table, in one row."""
    per_key = count_by(df, key, name="n")
    return per_key.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"), F.count(F.lit(1)).alias("groups"))


def with_max(df: DataFrame, col: str, name: str) -> DataFrame:
    """Adds the table-wide maximum of ``col`` to every row.

    The maximum is an uncorrelated scalar subquery: Spark computes it once as
    its own small job and inlines the value, so there is no join and no
    single-partition window.
    """
    mx: Column = df.select(F.max(col)).scalar()
    return df.withColumn(name, mx)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name; duplicates are kept."""
    out = dfs[0]
    for other in dfs[1:]:
        out = out.unionByName(other)
    return out
