"""Whom else to follow: users who share most of their followers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.ranking import top_n_per_group
from ..session import RoundTables
from ..sources.tables import read_table
from .follows import _EDGE_FIELDS_SQL, follow_graph_edges

#: Followers of more users than this don't form pairs of users.
BUSY = 500


def _best(pairs: DataFrame, n: int, user: str = "user") -> DataFrame:
    return top_n_per_group(pairs, user, [F.desc("shared"), F.asc("other")], n)


def users_followed_together(edges: DataFrame, n: int = 5, busy: int = BUSY) -> DataFrame:
    """``(user, rank, other, shared)``: for each user, the ``n`` others who share the
    most followers, by number and then by name.

    The followers of few users give pairs of users, which are added up. One who
    follows ``busy`` users would give too many. Such followers are few, so a user
    has a short list of them, and equal lists make a class:

    * users who share a quiet follower get the overlap of their lists added;
    * all others share busy followers only, as many as their classes do. The
      first ``n + 1`` names of the best classes are enough, since further names of a
      class share no more and come later.

    The best ``n`` of the first and the few of the second are merged. An other left
    out of the first has ``n`` better ones there, so the second can't bring it back.
    """
    tables = RoundTables(edges.sparkSession, "followed-together")
    links = follow_graph_edges(edges).select(F.col("src").alias("follower"), F.col("dst").alias("user"))
    degree = links.groupBy("follower").agg((F.count(F.lit(1)) > busy).alias("busy"))
    links = tables.save(links.join(degree, "follower"))
    quiet = links.where("not busy").select("follower", "user")
    counts = (quiet.join(quiet.withColumnRenamed("user", "other"), "follower").where("user < other")
              .groupBy("user", "other").agg(F.count(F.lit(1)).alias("shared")))

    lists = links.where("busy").groupBy("user").agg(F.array_sort(F.collect_list("follower")).alias("list"))
    none = F.array().cast("array<string>")
    both = (counts.join(lists.withColumnRenamed("list", "a"), "user", "left")
            .join(lists.select(F.col("user").alias("other"), F.col("list").alias("b")), "other", "left")
            .withColumn("shared", F.col("shared") + F.size(F.array_intersect(F.coalesce("a", none), F.coalesce("b", none)))))
    pairs = both.selectExpr("stack(2, user, other, shared, other, user, shared) AS (user, other, shared)")

    names = top_n_per_group(lists, "list", [F.asc("user")], n + 1).select("list", F.col("user").alias("other"))
    member = lists.select("list").distinct().select("list", F.explode("list").alias("follower"))
    alike = (member.join(member.withColumnRenamed("list", "near"), "follower").groupBy("list", "near").agg(F.count(F.lit(1)).alias("shared")))
    near = _best(alike.join(names.withColumnRenamed("list", "near"), "near").select("list", "other", "shared"), n + 1, "list")
    by_class = lists.join(near.select("list", "other", "shared"), "list").where("user != other").select("user", "other", "shared")
    few = _best(pairs, n).select("user", "other", "shared").union(by_class)
    # Dealt out by user, they need no second shuffle to be ranked.
    merged = few.repartition("user").groupBy("user", "other").agg(F.max("shared").alias("shared"))
    return _best(merged, n).select("user", F.col("rank").cast("int").alias("rank"), "other", "shared")


def users_followed_together_job(spark, tables_dir):
    return users_followed_together(read_table(spark, tables_dir, "follow_edges"))


USERS_FOLLOWED_TOGETHER_SQL = "WITH" + _EDGE_FIELDS_SQL + """,
links AS (SELECT DISTINCT "user", follower FROM edges WHERE follower IS NOT NULL AND follower <> "user"),
pairs AS (SELECT a."user", b."user" AS other, count(*) AS shared FROM links a JOIN links b
          ON a.follower = b.follower AND a."user" <> b."user" GROUP BY ALL)
SELECT "user", CAST(rank AS INTEGER) AS rank, other, shared FROM (
  SELECT *, row_number() OVER (PARTITION BY "user" ORDER BY shared DESC, other) AS rank FROM pairs)
WHERE rank <= 5
"""
