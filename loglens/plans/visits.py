"""Site visit logs: which sections and items are visited most.

A visit's section and item are path segments 1 and 2 of its URL (see
``loglens.functions.urls``). A repeated row is a separate visit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.urls import with_section_item
from ..operators.aggregates import count_by, distinct_keys
from ..operators.layout import partition_per_key
from ..operators.ranking import top_k, top_n_lists, top_n_per_group
from ..session import checkpointed
from ..sources.tables import read_table

# Sections with a partition of their own, in partition order 1..12.
KNOWN_SECTIONS = ["cloud", "datasys", "design", "embedded", "finance", "frontend",
                  "gamedev", "media", "ml", "mobile", "netops", "security"]


def parse_visit_urls(visits: DataFrame, url: str = "url") -> DataFrame:
    """Every row with ``section``, ``item`` and ``valid`` added."""
    return with_section_item(visits, url)


def valid_visits(visits: DataFrame, url: str = "url", keep: list[str] | None = None) -> DataFrame:
    keep = keep or []
    return with_section_item(visits, url, keep).where("valid").select(*keep, "section", "item")


def section_item_counts(visits: DataFrame, url: str = "url") -> DataFrame:
    return count_by(valid_visits(visits, url), "section", "item", name="visits")


def top_items_by_section(visits: DataFrame, n: int = 2, url: str = "url") -> DataFrame:
    """The ``n`` most visited items of each section, ties by item."""
    ranked = top_n_per_group(section_item_counts(visits, url), "section",
                             [F.desc("visits"), F.asc("item")], n)
    return ranked.select("section", F.col("rank").cast("int"), "item", "visits")


def top_item_lists_by_section(visits: DataFrame, n: int = 2, url: str = "url") -> DataFrame:
    return top_n_lists(section_item_counts(visits, url), "section",
                       [F.desc("visits"), F.asc("item")], n, ["item", "visits"], name="top")


def distinct_sections(visits: DataFrame, url: str = "url") -> DataFrame:
    return distinct_keys(valid_visits(visits, url), "section")


def top_sections(visits: DataFrame, k: int = 5, url: str = "url") -> DataFrame:
    counts = count_by(valid_visits(visits, url), "section", name="visits")
    best = top_k(counts, [F.desc("visits"), F.asc("section")], k, rank="rank")
    return best.select("rank", "section", "visits")


def visits_per_section_hour(visits: DataFrame) -> DataFrame:
    """Visits per section and UTC hour; the hour is computed from epoch
    seconds, so the session time zone does not matter."""
    v = valid_visits(visits, keep=["visited_at"])
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("visited_at") / 3600) * 3600)
    return count_by(v.withColumn("hour", hour), "section", "hour", name="visits")


def rising_items_daily(visits: DataFrame, n: int = 3, utc_offset_hours: int = 8) -> DataFrame:
    """``(section, day, rank, item, visits, rise)``: the ``n`` items of each
    section and local day whose visits rose most against the day before, ties by
    item. The first day of the log has nothing to compare with and no rows."""
    v = valid_visits(visits, keep=["visited_at"])
    day = F.floor((F.unix_seconds("visited_at") + utc_offset_hours * 3600) / 86400).cast("int")
    counts = checkpointed(count_by(v.withColumn("day", F.date_from_unix_date(day)), "section", "item", "day", name="visits"))
    by_day = Window.partitionBy("section", "item").orderBy("day")
    before = F.when(F.lag("day").over(by_day) == F.date_sub("day", 1), F.lag("visits").over(by_day))
    rises = counts.withColumn("rise", F.col("visits") - F.coalesce(before, F.lit(0)))
    first_day = counts.select(F.min("day")).scalar()
    ranked = top_n_per_group(rises.where((F.col("day") > first_day) & (F.col("rise") > 0)), ["section", "day"],
                             [F.desc("rise"), F.asc("item")], n)
    return ranked.select("section", "day", F.col("rank").cast("int"), "item", "visits", "rise")


def partition_per_section(visits: DataFrame, sections: list[str] = KNOWN_SECTIONS) -> DataFrame:
    """Valid visits laid out with each known section in its own partition
    (1..K) and every other section in partition 0."""
    return partition_per_key(valid_visits(visits), "section", sections).select(
        "section", "item", "partition_id")


def _visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "visit_log")


def parse_visit_urls_job(spark, tables_dir):
    return parse_visit_urls(_visits(spark, tables_dir))


def section_item_counts_job(spark, tables_dir):
    return section_item_counts(_visits(spark, tables_dir))


def top_items_by_section_job(spark, tables_dir):
    return top_items_by_section(_visits(spark, tables_dir))


def top_item_lists_by_section_job(spark, tables_dir):
    return top_item_lists_by_section(_visits(spark, tables_dir))


def distinct_sections_job(spark, tables_dir):
    return distinct_sections(_visits(spark, tables_dir))


def top_sections_job(spark, tables_dir):
    return top_sections(_visits(spark, tables_dir))


def visits_per_section_hour_job(spark, tables_dir):
    return visits_per_section_hour(_visits(spark, tables_dir))


def rising_items_daily_job(spark, tables_dir):
    return rising_items_daily(_visits(spark, tables_dir))


def partition_per_section_job(spark, tables_dir):
    return partition_per_section(_visits(spark, tables_dir))


def page_section_top_items_job(spark, tables_dir):
    """Top two items per section over the URLs of the ``pages`` table."""
    return top_items_by_section(read_table(spark, tables_dir, "pages"))


# Expected-result SQL (DuckDB) for the visit jobs. ``{table}`` is the visit view.
_URL_SQL = r"""
trimmed AS (
  SELECT *, regexp_replace(url, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS u FROM {table}),
pathed AS (
  SELECT *, regexp_replace(regexp_extract(u, '(?i)^(?:https?|ftp|file)://[^/?#]*([^?#]*)', 1), '/+$', '') AS p
  FROM trimmed),
segs AS (
  SELECT *, string_split(p, '/') AS s FROM pathed),
parsed AS (
  SELECT *, coalesce(len(s) >= 3 AND s[2] <> '' AND s[3] <> '', false) AS valid FROM segs),
v AS (
  SELECT *, s[2] AS section, s[3] AS item FROM parsed WHERE valid)
"""


def _url_sql(table: str) -> str:
    return "WITH" + _URL_SQL.replace("{table}", table)


PARSE_VISIT_URLS_SQL = _url_sql("visit_log") + """
SELECT visited_at, url, CASE WHEN valid THEN s[2] END AS section, CASE WHEN valid THEN s[3] END AS item, valid
FROM parsed
"""

SECTION_ITEM_COUNTS_SQL = _url_sql("visit_log") + """
SELECT section, item, count(*) AS visits FROM v GROUP BY ALL
"""

_TOP_ITEMS_TAIL = """
SELECT section, CAST(rn AS INTEGER) AS rank, item, visits FROM (
  SELECT *, row_number() OVER (PARTITION BY section ORDER BY visits DESC, item) AS rn
  FROM (SELECT section, item, count(*) AS visits FROM v GROUP BY ALL))
WHERE rn <= 2
"""

TOP_ITEMS_BY_SECTION_SQL = _url_sql("visit_log") + _TOP_ITEMS_TAIL

PAGE_SECTION_TOP_ITEMS_SQL = _url_sql("pages") + _TOP_ITEMS_TAIL

TOP_ITEM_LISTS_BY_SECTION_SQL = _url_sql("visit_log") + """
SELECT section, list({'item': item, 'visits': visits} ORDER BY rn) AS top FROM (
  SELECT *, row_number() OVER (PARTITION BY section ORDER BY visits DESC, item) AS rn
  FROM (SELECT section, item, count(*) AS visits FROM v GROUP BY ALL))
WHERE rn <= 2 GROUP BY section
"""

DISTINCT_SECTIONS_SQL = _url_sql("visit_log") + """
SELECT DISTINCT section FROM v
"""

TOP_SECTIONS_SQL = _url_sql("visit_log") + """
SELECT CAST(rn AS INTEGER) AS rank, section, visits FROM (
  SELECT *, row_number() OVER (ORDER BY visits DESC, section) AS rn
  FROM (SELECT section, count(*) AS visits FROM v GROUP BY ALL))
WHERE rn <= 5
"""

VISITS_PER_SECTION_HOUR_SQL = _url_sql("visit_log") + """
SELECT section, date_trunc('hour', visited_at) AS hour, count(*) AS visits FROM v GROUP BY ALL
"""

RISING_ITEMS_DAILY_SQL = _url_sql("visit_log") + """,
c AS (SELECT section, item, CAST(visited_at::TIMESTAMP + INTERVAL 8 HOUR AS DATE) AS day, count(*) AS visits FROM v GROUP BY ALL),
r AS (SELECT c.*, c.visits - coalesce(p.visits, 0) AS rise
      FROM c LEFT JOIN c p ON p.section = c.section AND p.item = c.item AND p.day = c.day - 1)
SELECT section, day, CAST(rank AS INTEGER) AS rank, item, visits, rise FROM (
  SELECT *, row_number() OVER (PARTITION BY section, day ORDER BY rise DESC, item) AS rank
  FROM r WHERE rise > 0 AND day > (SELECT min(day) FROM c))
WHERE rank <= 3
"""

PARTITION_PER_SECTION_SQL = _url_sql("visit_log") + """
SELECT section, item,
       CAST(coalesce(list_position(['cloud', 'datasys', 'design', 'embedded', 'finance', 'frontend',
                                    'gamedev', 'media', 'ml', 'mobile', 'netops', 'security'], section), 0)
            AS INTEGER) AS partition_id
FROM v
"""
