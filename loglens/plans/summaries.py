"""Daily traffic summaries that add up, and reports over any span of days.

A summary row holds the requests of a day, province, city and network operator,
and a sketch of the clients that made them. Sketches merge, so distinct clients
of several days or places follow from the summaries, without the log.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ipv4 import valid_clients
from ..operators.joins import range_join
from ..session import new_work_dir
from ..sources.tables import read_table
from .cdn import _CDN, rule_ranges

PLACE = ["province", "city", "isp"]
#: Sketch size as a power of two: a standard error of 0.8%, and exact small counts.
SKETCH_BITS = 14
DAY = "day date, province string, city string, isp string, requests long, clients binary"


def daily_summaries(log: DataFrame, rules: DataFrame) -> DataFrame:
    """One row for each day of arrival (+08:00) and place. Raises
    ``OverlappingRangesError`` if two distinct valid rules overlap; lines without a
    valid client or a rule are left out, and a missing city or operator is empty."""
    day = F.date_from_unix_date(F.floor((F.unix_seconds("received_at") + 8 * 3600) / 86400).cast("int"))
    rows = valid_clients(log, keep=[day.alias("day")]).drop("client")
    located = range_join(rows, rule_ranges(rules, PLACE), "ip_number", how="inner")
    place = [F.coalesce(c, F.lit("")).alias(c) for c in PLACE]
    return located.groupBy("day", *place).agg(F.count(F.lit(1)).alias("requests"),
                                              F.hll_sketch_agg("ip_number", SKETCH_BITS).alias("clients"))


def store_summaries(summaries: DataFrame, path: str) -> None:
    """Writes one folder for each day; days that are there already are replaced."""
    (summaries.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(path))


def read_summaries(spark: SparkSession, path: str, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """The stored summaries of a span of days; other days aren't read."""
    days = spark.read.schema(DAY).parquet(path)
    if first:
        days = days.where(F.col("day") >= F.lit(first))
    if last:
        days = days.where(F.col("day") <= F.lit(last))
    return days


def traffic_cube(summaries: DataFrame) -> DataFrame:
    """``(province, city, isp, requests, clients)`` with all subtotals; null stands for
    all values. ``clients`` is the estimated number of distinct ones."""
    clients = F.hll_sketch_estimate(F.hll_union_agg("clients"))
    return summaries.cube(*PLACE).agg(F.sum("requests").alias("requests"), clients.alias("clients"))


def traffic_cube_job(spark, tables_dir):
    path = new_work_dir(spark, "daily-summaries")
    store_summaries(daily_summaries(read_table(spark, tables_dir, "cdn_log"), read_table(spark, tables_dir, "ip_rules")), path)
    return traffic_cube(read_summaries(spark, path))


# Expected-result SQL (DuckDB) with exact numbers of clients.
TRAFFIC_CUBE_SQL = _CDN + """
SELECT province, city, isp, count(*) AS requests, count(DISTINCT ip_number) AS clients
FROM (SELECT province, coalesce(city, '') AS city, coalesce(isp, '') AS isp, ip_number FROM located WHERE rule_line_no IS NOT NULL)
GROUP BY CUBE (province, city, isp)
"""
