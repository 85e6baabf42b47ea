"""Keyed tables: joins over unions, and key-per-partition layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.aggregates import key_profile, union_all
from ..operators.layout import partition_per_key
from ..sources.tables import read_table


def join_with_union(left: DataFrame, rights: list[DataFrame], on: str = "key") -> DataFrame:
    """Inner-joins ``left (key, left_value)`` to the bag union of ``rights``
    ``(key, right_value)``; duplicate keys multiply."""
    return left.join(union_all(*rights), on, "inner")


def nation_join_with_union(nation: DataFrame, customer: DataFrame, supplier: DataFrame) -> DataFrame:
    """Nations joined to customers' initials and suppliers' names by nation."""
    left = nation.select(F.col("n_nationkey").alias("key"), F.col("n_name").alias("left_value"))
    initials = customer.select(F.col("c_nationkey").alias("key"), F.substring("c_name", 1, 1).alias("right_value"))
    names = supplier.select(F.col("s_nationkey").alias("key"), F.col("s_name").alias("right_value"))
    return join_with_union(left, [initials, names]).select("key", "left_value", "right_value")


def events_partition_per_type(events: DataFrame) -> DataFrame:
    """Each distinct event type in its own partition (1..K, ascending), null
    types in partition 0."""
    return partition_per_key(events.select("event_id", "event_type"), "event_type").select(
        "event_id", "event_type", "partition_id")


def join_with_union_job(spark, tables_dir):
    return nation_join_with_union(read_table(spark, tables_dir, "nation"),
                                  read_table(spark, tables_dir, "customer"),
                                  read_table(spark, tables_dir, "supplier"))


def events_partition_per_type_job(spark, tables_dir):
    return events_partition_per_type(read_table(spark, tables_dir, "events"))


JOIN_WITH_UNION_SQL = """
SELECT n_nationkey AS key, n_name AS left_value, r.right_value
FROM nation JOIN (
  SELECT c_nationkey AS key, substr(c_name, 1, 1) AS right_value FROM customer
  UNION ALL SELECT s_nationkey, s_name FROM supplier) r ON r.key = n_nationkey
"""

EVENTS_PARTITION_PER_TYPE_SQL = """
SELECT event_id, event_type,
       CAST(CASE WHEN event_type IS NULL THEN 0
                 ELSE dense_rank() OVER (ORDER BY event_type) END AS INTEGER) AS partition_id
FROM events
"""


def events_key_profile(events: DataFrame) -> DataFrame:
    """Rows and exact number of users (a null user counting as one group)
    of the events table, in one row."""
    return key_profile(events.select("user_id"), "user_id")


def events_key_profile_job(spark, tables_dir):
    return events_key_profile(read_table(spark, tables_dir, "events"))


EVENTS_KEY_PROFILE_SQL = """
SELECT count(*) AS rows,
       count(DISTINCT user_id) + CASE WHEN count(*) FILTER (WHERE user_id IS NULL) > 0 THEN 1 ELSE 0 END AS groups
FROM events
"""


KEYED_TABLES = (("lineitem", "l_orderkey"), ("orders", "o_custkey"), ("events", "user_id"), ("customer", "c_nationkey"),
                ("location_info", "location"), ("location_info", "cdn_date"))


def key_profile_by_table(spark, tables_dir, tables=KEYED_TABLES):
    """Rows and exact number of groups of any tables, one row for each given
    table and key column; all null keys are one group."""
    return union_all(*[
        key_profile(read_table(spark, tables_dir, table), key).select(
            F.lit(table).alias("table_name"), F.lit(key).alias("key_column"), F.col("rows").alias("row_count"),
            F.col("groups").alias("group_count"))
        for table, key in tables])


KEY_PROFILE_BY_TABLE_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{key}' AS key_column, count(*) AS row_count, "
    f"count(DISTINCT {key}) + CASE WHEN count(*) > count({key}) THEN 1 ELSE 0 END AS group_count FROM {table}"
    for table, key in KEYED_TABLES)
