"""Follower events: who follows whom, per category.

Each ``follow_edges`` line is ``<category> <user> <follower>``. Trailing
whitespace (space, tab, CR, LF, VT, FF) is removed and the rest is split at
whitespace runs; a leading blank makes the category empty. A line needs at
least two fields; later fields beyond the third are ignored. A follower "row"
is a line, so a repeated line counts each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.aggregates import collect_by, count_by
from ..operators.graph import connected_components, random_walk_scores
from ..operators.records import keep_groups, parse_whitespace
from ..operators.ranking import best_for_groups, best_per_group, secondary_sort, top_n_per_group
from ..sources.tables import read_table

# Categories of the listed-category report, in report order.
LISTED_CATEGORIES = ["科技", "美食", "天文", "news", "手工"]


def parse_follow_edges(edges: DataFrame) -> DataFrame:
    """Every input row with its category, user and follower, and ``valid``."""
    return parse_whitespace(edges, "line", ["category", "user", "follower"], min_fields=2,
                            keep=["followed_at", "line"], on_invalid="null")


def valid_edges(edges: DataFrame) -> DataFrame:
    """``(category, user, follower)`` of the valid lines, repeats kept."""
    return parse_follow_edges(edges).where("valid").select("category", "user", "follower")


def follower_counts(edges: DataFrame) -> DataFrame:
    """``(category, user, followers)``: valid rows per category and user."""
    return count_by(valid_edges(edges), "category", "user", name="followers")


def most_followed_per_category(edges: DataFrame) -> DataFrame:
    return best_per_group(follower_counts(edges), "category", "followers", "user")


def keep_listed_categories(edges: DataFrame, categories: list[str] = LISTED_CATEGORIES) -> DataFrame:
    return keep_groups(valid_edges(edges), "category", categories)


def most_followed_in_listed_categories(edges: DataFrame,
                                       categories: list[str] = LISTED_CATEGORIES) -> DataFrame:
    """Best user of each listed category in list order, with a report line."""
    counts = count_by(keep_listed_categories(edges, categories), "category", "user", name="followers")
    best = best_for_groups(counts, "category", categories, "followers", "user")
    return best.select("position", "category", "user", "followers",
                       F.concat_ws(" ", "category", "user", F.col("followers").cast("string")).alias("report"))


def follower_lists(edges: DataFrame) -> DataFrame:
    with_follower = valid_edges(edges).where(F.col("follower").isNotNull())
    return collect_by(with_follower, ["category", "user"], "follower", "followers")


def distinct_followers_per_user(edges: DataFrame) -> DataFrame:
    return (valid_edges(edges).groupBy("category", "user")
            .agg(F.count(F.lit(1)).alias("follower_rows"),
                 F.count_distinct("follower").alias("distinct_followers")))


def top_n_followed_per_category(edges: DataFrame, n: int = 3) -> DataFrame:
    ranked = top_n_per_group(follower_counts(edges), "category",
                             [F.desc("followers"), F.asc("user")], n)
    return ranked.select("category", F.col("rank").cast("int"), "user", "followers")


def category_user_sorted_layout(edges: DataFrame, partitions: int | None = None) -> DataFrame:
    """Counts laid out with each category in one partition, each partition
    sorted by category, followers descending, user."""
    return secondary_sort(follower_counts(edges), "category",
                          [F.desc("followers"), F.asc("user")], partitions)


def follow_graph_edges(edges: DataFrame) -> DataFrame:
    """Distinct directed edges follower -> user of valid lines with a
    follower, any category, without self-loops."""
    e = valid_edges(edges).where(F.col("follower").isNotNull())
    return (e.select(F.col("follower").alias("src"), F.col("user").alias("dst"))
            .where(F.col("src") != F.col("dst")).distinct())


def user_influence_rank(edges: DataFrame, tol: float = 1e-12, max_iter: int = 200) -> DataFrame:
    return random_walk_scores(follow_graph_edges(edges), tol=tol, max_iter=max_iter)


def follower_components(edges: DataFrame) -> DataFrame:
    e = valid_edges(edges).where(F.col("follower").isNotNull())
    return connected_components(e.select(F.col("user").alias("a"), F.col("follower").alias("b")))


def event_type_top_users(events: DataFrame) -> DataFrame:
    """Busiest user (as decimal text) of each event type."""
    e = (events.where(F.col("event_type").isNotNull() & F.col("user_id").isNotNull())
         .select("event_type", F.col("user_id").cast("string").alias("user_id")))
    return best_per_group(count_by(e, "event_type", "user_id", name="events"),
                          "event_type", "events", "user_id")


def _edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "follow_edges")


def parse_follow_edges_job(spark, tables_dir):
    return parse_follow_edges(_edges(spark, tables_dir))


def most_followed_per_category_job(spark, tables_dir):
    return most_followed_per_category(_edges(spark, tables_dir))


def most_followed_in_listed_categories_job(spark, tables_dir):
    return most_followed_in_listed_categories(_edges(spark, tables_dir))


def keep_listed_categories_job(spark, tables_dir):
    return keep_listed_categories(_edges(spark, tables_dir))


def follower_lists_job(spark, tables_dir):
    return follower_lists(_edges(spark, tables_dir))


def distinct_followers_per_user_job(spark, tables_dir):
    return distinct_followers_per_user(_edges(spark, tables_dir))


def top_n_followed_per_category_job(spark, tables_dir):
    return top_n_followed_per_category(_edges(spark, tables_dir))


def category_user_sorted_layout_job(spark, tables_dir):
    return category_user_sorted_layout(_edges(spark, tables_dir))


def user_influence_rank_job(spark, tables_dir):
    return user_influence_rank(_edges(spark, tables_dir))


def follower_components_job(spark, tables_dir):
    return follower_components(_edges(spark, tables_dir))


def event_type_top_users_job(spark, tables_dir):
    return event_type_top_users(read_table(spark, tables_dir, "events"))


# Expected-result SQL (DuckDB) for the follower jobs, over a view ``follow_edges``.
_EDGE_FIELDS_SQL = r"""
parsed AS (
  SELECT followed_at, line,
         string_split_regex(regexp_replace(line, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]+') AS f
  FROM follow_edges),
edges AS (
  SELECT f[1] AS category, f[2] AS "user", CASE WHEN len(f) >= 3 THEN f[3] END AS follower
  FROM parsed WHERE len(f) >= 2),
counts AS (
  SELECT category, "user", count(*) AS followers FROM edges GROUP BY ALL)
"""

PARSE_FOLLOW_EDGES_SQL = "WITH" + _EDGE_FIELDS_SQL + r"""
SELECT followed_at, line,
       CASE WHEN len(f) >= 2 THEN f[1] END AS category,
       CASE WHEN len(f) >= 2 THEN f[2] END AS "user",
       CASE WHEN len(f) >= 3 THEN f[3] END AS follower,
       len(f) >= 2 AS valid
FROM parsed
"""

MOST_FOLLOWED_PER_CATEGORY_SQL = "WITH" + _EDGE_FIELDS_SQL + """
SELECT category, "user", followers FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY followers DESC, "user") AS rn FROM counts)
WHERE rn = 1
"""

MOST_FOLLOWED_IN_LISTED_CATEGORIES_SQL = "WITH" + _EDGE_FIELDS_SQL + """,
listed AS (SELECT * FROM (VALUES (1, '科技'), (2, '美食'), (3, '天文'), (4, 'news'), (5, '手工')) t(position, category))
SELECT CAST(position AS INTEGER) AS position, category, "user", followers,
       category || ' ' || "user" || ' ' || CAST(followers AS VARCHAR) AS report
FROM (SELECT c.*, l.position,
             row_number() OVER (PARTITION BY c.category ORDER BY followers DESC, "user") AS rn
      FROM counts c JOIN listed l USING (category))
WHERE rn = 1
"""

KEEP_LISTED_CATEGORIES_SQL = "WITH" + _EDGE_FIELDS_SQL + """
SELECT category, "user", follower FROM edges
WHERE category IN ('科技', '美食', '天文', 'news', '手工')
"""

FOLLOWER_LISTS_SQL = "WITH" + _EDGE_FIELDS_SQL + """
SELECT category, "user", list_sort(list(follower)) AS followers
FROM edges WHERE follower IS NOT NULL GROUP BY ALL
"""

DISTINCT_FOLLOWERS_PER_USER_SQL = "WITH" + _EDGE_FIELDS_SQL + """
SELECT category, "user", count(*) AS follower_rows, count(DISTINCT follower) AS distinct_followers
FROM edges GROUP BY ALL
"""

TOP_N_FOLLOWED_PER_CATEGORY_SQL = "WITH" + _EDGE_FIELDS_SQL + """
SELECT category, CAST(rn AS INTEGER) AS rank, "user", followers FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY followers DESC, "user") AS rn FROM counts)
WHERE rn <= 3
"""

CATEGORY_USER_SORTED_LAYOUT_SQL = "WITH" + _EDGE_FIELDS_SQL + """
SELECT category, "user", followers FROM counts
"""

EVENT_TYPE_TOP_USERS_SQL = """
WITH c AS (
  SELECT event_type, CAST(user_id AS VARCHAR) AS user_id, count(*) AS events
  FROM events WHERE event_type IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL)
SELECT event_type, user_id, events FROM (
  SELECT *, row_number() OVER (PARTITION BY event_type ORDER BY events DESC, user_id) AS rn FROM c)
WHERE rn = 1
"""
