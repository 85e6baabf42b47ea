"""What users did before they bought: the step that led to a purchase, and funnels.

Rows without a time, user or type are left out. All work is cut by user and by
slices of time, so a very busy user is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table

FUNNEL = ["signup", "view", "click", "purchase"]
FUNNEL_HOURS = 24


def user_events(events: DataFrame) -> DataFrame:
    """Distinct ``(event_id, ts, user_id, event_type)`` of complete rows."""
    return events.select("event_id", "ts", "user_id", "event_type").dropna(subset=["ts", "user_id", "event_type"]).distinct()


def last_event_before(events: DataFrame, event_type: str = "purchase") -> DataFrame:
    """Each event of ``event_type`` with the latest event of another type that the
    same user had before it; an event at the same time isn't before it.

    Ties go to the largest id, then to the first type. Within a day, rows in order
    of time give the answer; for a user's first hours of a day it comes from the
    days before, of which only the last event of each is looked at.
    """
    rows = user_events(events).withColumn("day", F.to_date("ts"))
    chosen = F.col("event_type") == event_type
    best = F.min(F.struct((-F.col("event_id")).alias("turned"), "event_type"))
    others = rows.where(~chosen).groupBy("user_id", "day", "ts").agg(best.alias("best")).select(
        "user_id", "day", "ts", F.lit(None).cast("long").alias("event_id"),
        F.struct(F.col("ts").alias("at"), (-F.col("best.turned")).alias("id"), F.col("best.event_type").alias("type")).alias("last"))
    wanted = rows.where(chosen).select("user_id", "day", "ts", "event_id").withColumn("wanted", F.lit(True))
    # At equal times the wanted events come first, so that the others aren't before them.
    in_day = Window.partitionBy("user_id", "day").orderBy("ts", F.col("wanted").desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    same_day = (wanted.unionByName(others, allowMissingColumns=True).withColumn("before", F.last("last", ignorenulls=True).over(in_day))
                .where("wanted").select("user_id", "day", "ts", "event_id", "before"))
    days = others.groupBy("user_id", "day").agg(F.max("last").alias("last"))
    all_days = days.join(wanted.select("user_id", "day").distinct(), ["user_id", "day"], "full")
    earlier = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = all_days.select("user_id", "day", F.last("last", ignorenulls=True).over(earlier).alias("carried"))
    last = F.coalesce("before", "carried")
    return same_day.join(carried, ["user_id", "day"], "left").withColumn("last", last).select(
        "event_id", "user_id", F.col("ts").alias("purchased_at"), F.col("last.id").alias("last_event_id"),
        F.col("last.type").alias("last_type"), F.col("last.at").alias("last_at"))


def _microseconds(ts: str) -> Column:
    """Time since 1970 of a time without zone, whatever the session's zone is."""
    second = F.datediff(F.to_date(ts), F.lit("1970-01-01")) * F.lit(86400).cast("long") + F.hour(ts) * 3600 + F.minute(ts) * 60
    return second * 1_000_000 + (F.expr(f"extract(second from {ts})") * 1_000_000).cast("long")


def event_funnels(events: DataFrame, steps: list[str] = FUNNEL, hours: int = FUNNEL_HOURS) -> DataFrame:
    """``(user_id, reached, reached_at)`` for every user who did the first step.

    ``reached`` is how many of ``steps`` the user did in order, each later than the
    one before and all within ``hours``; ``reached_at`` is when that many were first
    done. Of all unfinished runs that a step could continue, the one that began
    last leaves most time, so one running maximum for each step is all the state
    there is. A slice of time is as long as a run may last and holds the slice
    before it as well, so runs need no others.
    """
    width = hours * 3600 * 1_000_000
    slot = F.floor(F.col("at") / width)
    rows = (events.select("user_id", "ts", "event_type").dropna().where(F.col("event_type").isin(steps)).distinct()
            .withColumn("at", _microseconds("ts")).withColumn("own", slot)
            .withColumn("slot", F.explode(F.array(slot, slot + 1))))
    before = Window.partitionBy("user_id", "slot").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    began = F.when(F.col("event_type") == steps[0], F.col("at"))
    rows = rows.withColumn("began1", began)
    for k, step in enumerate(steps[1:], 2):
        rows = rows.withColumn("open", F.max(f"began{k - 1}").over(before)).withColumn(
            f"began{k}", F.when((F.col("event_type") == step) & (F.col("at") - F.col("open") <= width), F.col("open")))
    ends = [F.min(F.when(F.col(f"began{k}").isNotNull(), F.col("ts"))).alias(f"end{k}") for k in range(1, len(steps) + 1)]
    users = rows.where("own = slot").groupBy("user_id").agg(*ends).where("end1 is not null")
    far = range(len(steps), 0, -1)
    return users.select("user_id", F.coalesce(*[F.when(F.col(f"end{k}").isNotNull(), F.lit(k)) for k in far]).alias("reached"),
                        F.coalesce(*[F.col(f"end{k}") for k in far]).alias("reached_at"))


def last_event_before_purchase_job(spark, tables_dir):
    return last_event_before(read_table(spark, tables_dir, "events"))


def event_funnels_job(spark, tables_dir):
    return event_funnels(read_table(spark, tables_dir, "events"))


# Expected-result SQL (DuckDB) over a view ``events``.
LAST_EVENT_BEFORE_PURCHASE_SQL = """
WITH e AS (SELECT DISTINCT event_id, ts, user_id, event_type FROM events
           WHERE ts IS NOT NULL AND user_id IS NOT NULL AND event_type IS NOT NULL)
SELECT p.event_id, p.user_id, p.ts AS purchased_at, o.event_id AS last_event_id, o.event_type AS last_type, o.ts AS last_at
FROM (SELECT * FROM e WHERE event_type = 'purchase') p
LEFT JOIN (SELECT * FROM e WHERE event_type <> 'purchase') o ON o.user_id = p.user_id AND o.ts < p.ts
QUALIFY row_number() OVER (PARTITION BY p.event_id, p.user_id, p.ts ORDER BY o.ts DESC, o.event_id DESC, o.event_type) = 1
"""


def _funnel_sql(steps: list[str], hours: int) -> str:
    parts = [f"r1 AS (SELECT DISTINCT user_id, ts AS began, ts AS ended FROM events WHERE event_type = '{steps[0]}' AND ts IS NOT NULL AND user_id IS NOT NULL)"]
    for k, step in enumerate(steps[1:], 2):
        parts.append(f"r{k} AS (SELECT r.user_id, max(began) AS began, e.ts AS ended FROM r{k - 1} r JOIN events e ON e.user_id = r.user_id "
                     f"AND e.event_type = '{step}' AND e.ts > r.ended AND e.ts <= r.began + INTERVAL {hours} HOUR GROUP BY r.user_id, e.ts)")
    runs = " UNION ALL ".join(f"SELECT user_id, {k} AS reached, ended FROM r{k}" for k in range(1, len(steps) + 1))
    return (f"WITH {', '.join(parts)}, runs AS ({runs}) SELECT user_id, CAST(max(reached) AS INTEGER) AS reached, "
            "arg_min(ended, (-reached, ended)) AS reached_at FROM runs GROUP BY user_id")


EVENT_FUNNELS_SQL = _funnel_sql(FUNNEL, FUNNEL_HOURS)
