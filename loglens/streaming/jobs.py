"""Streaming jobs over the stored tables read as streams."""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.accesslog import event_local_date, event_time, is_access_line, with_access_fields
from ..functions.ipv4 import client_field, ipv4_number
from ..operators.joins import prepare_ranges, range_join
from ..operators.ranking import best_per_group, top_n_per_group
from ..plans import cdn, follows, visits, words
from ..sources.tables import is_folder, table_path
from .runner import batch_writer, latest_totals, run_available, running_totals, table_stream

LATE_AFTER = "2 hours"


def _stream(spark: SparkSession, tables_dir: str, name: str, max_files: int | None) -> DataFrame:
    """A stored table as a stream: every file of its folder, or its single file."""
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    if is_folder(spark, path):
        return table_stream(spark, path, "*", schema, max_files)
    return table_stream(spark, tables_dir, f"{name}.parquet", schema, max_files)


def word_counts_stream(lines: DataFrame, work_dir: str) -> DataFrame:
    """Running token counts; returns the totals after the stream is drained."""
    counts = words.tokens(lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    running_totals(counts, f"{work_dir}/totals", f"{work_dir}/checkpoint")
    return latest_totals(lines.sparkSession, f"{work_dir}/totals", ["word"], "count")


def most_followed_stream(edges: DataFrame, work_dir: str) -> DataFrame:
    """Running follower counts; returns each category's best user."""
    counts = follows.valid_edges(edges).groupBy("category", "user").agg(F.count(F.lit(1)).alias("followers"))
    running_totals(counts, f"{work_dir}/totals", f"{work_dir}/checkpoint")
    totals = latest_totals(edges.sparkSession, f"{work_dir}/totals", ["category", "user"], "followers")
    return best_per_group(totals, "category", "followers", "user")


def top_items_by_section_stream(visit_rows: DataFrame, work_dir: str, n: int = 2) -> DataFrame:
    counts = visits.valid_visits(visit_rows).groupBy("section", "item").agg(F.count(F.lit(1)).alias("visits"))
    running_totals(counts, f"{work_dir}/totals", f"{work_dir}/checkpoint")
    totals = latest_totals(visit_rows.sparkSession, f"{work_dir}/totals", ["section", "item"], "visits")
    ranked = top_n_per_group(totals, "section", [F.desc("visits"), F.asc("item")], n)
    return ranked.select("section", F.col("rank").cast("int"), "item", "visits")


def _each_batch(stream: DataFrame, checkpoint: str, write: Callable[[DataFrame, int], None]) -> None:
    """Runs ``write`` on every batch, which is read once for all its outputs."""
    def run(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write(batch, batch_id)
        finally:
            batch.unpersist()

    run_available(stream.writeStream.foreachBatch(run), checkpoint)


def hits_by_region_stream(log: DataFrame, rules: DataFrame, work_dir: str) -> DataFrame:
    """Hourly requests per province by event time.

    A line is late when it arrived more than two hours after its event time;
    late lines go unchanged to ``work_dir/late``. The rest are located and
    counted per UTC hour. Every batch writes its late lines and its few counts
    to folders of its own, which a replay overwrites, and the result is their
    sum, so lines may arrive in any order and one wrong clock drops nothing.
    """
    table = prepare_ranges(cdn.rule_table(rules).select("lo", "hi", "province"), "lo", "hi")
    rows = log.select("received_at", "line", event_time("line").alias("event_time"),
                      ipv4_number(client_field("line")).alias("ip_number"))
    late = F.col("received_at") > F.col("event_time") + F.expr(f"INTERVAL {LATE_AFTER}")
    counts = "window_start timestamp, location string, hits long, batch_id long"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch_writer(f"{work_dir}/late")(batch.where(late).select("received_at", "line"), batch_id)
        on_time = batch.where(F.col("ip_number").isNotNull() & F.col("event_time").isNotNull() & ~late)
        hour = F.window("event_time", "1 hour").start.alias("window_start")
        batch_writer(f"{work_dir}/counts")(
            range_join(on_time, table, "ip_number").groupBy(hour, F.col("province").alias("location"))
            .agg(F.count(F.lit(1)).alias("hits")), batch_id)

    _each_batch(rows, f"{work_dir}/checkpoint", write)
    return (log.sparkSession.read.schema(counts).parquet(f"{work_dir}/counts")
            .groupBy("window_start", "location").agg(F.sum("hits").alias("hits")))


INGEST_SCHEMA = ("received_at timestamp, client string, ip_number long, event_time timestamp, method string, path string, "
                 "status int, size long, referer string, agent string")
INGEST_COLUMNS = [field.split()[0] for field in INGEST_SCHEMA.split(", ")]


STORED_SCHEMA = f"{INGEST_SCHEMA}, line_digest string, batch_id long, event_date date"


def stored_rows(batch: DataFrame, table: str, batch_id: int) -> DataFrame:
    """What earlier batches stored for the event dates of this one; the folders of
    other dates aren't read."""
    dates = [r.event_date for r in batch.select("event_date").distinct().collect()]
    rows = batch.sparkSession.read.schema(STORED_SCHEMA).parquet(table).where(F.col("batch_id") < batch_id)
    return rows.where(F.col("event_date").isin([d for d in dates if d]) | (F.col("event_date").isNull() if None in dates else F.lit(False)))


def typed_rows(lines: DataFrame) -> DataFrame:
    """Well-shaped lines as they are stored, one row for all exact repeats.

    Repeats go first, so only the lines are shuffled and each is parsed once.
    """
    return (with_access_fields(lines.select("received_at", "line").distinct())
            .select("received_at", "p.client", ipv4_number("p.client").alias("ip_number"), "p.event_time", "p.method",
                    "p.path", "p.status", "p.size", "p.referer", "p.agent", F.sha2("line", 256).alias("line_digest"),
                    event_local_date("line").alias("event_date")))


def cdn_log_ingest(log: DataFrame, work_dir: str) -> DataFrame:
    """Typed access-log table partitioned by the event's local date.

    Each batch is read once. Lines that parse go to ``work_dir/table``, one
    row for all exact repeats of ``received_at`` and ``line``: repeats within
    the batch, and rows that earlier batches stored for the same dates, are
    left out however long ago they came. The other lines go unchanged to
    ``work_dir/quarantine``. A batch has its own folder in both, so a replayed
    batch replaces itself.
    """
    spark = log.sparkSession
    table = f"{work_dir}/table"

    def write(batch: DataFrame, batch_id: int) -> None:
        good = typed_rows(batch.where("parsed"))
        if batch_id > 0:
            dates = batch.where("parsed").select(event_local_date("line").alias("event_date"))
            known = stored_rows(dates, table, batch_id).select("event_date", "received_at", "line_digest")
            same = [good[c].eqNullSafe(known[c]) for c in known.columns]
            good = good.join(known, same, "left_anti")
        batch_writer(table, ["event_date"])(good, batch_id)
        batch_writer(f"{work_dir}/quarantine")(batch.where("not parsed").select("received_at", "line"), batch_id)

    _each_batch(log.select("received_at", "line", is_access_line("line").alias("parsed")), f"{work_dir}/checkpoint", write)
    return spark.read.schema(STORED_SCHEMA).parquet(table).select(*INGEST_COLUMNS)


def word_counts_stream_job(spark, tables_dir, work_dir, max_files=None):
    return word_counts_stream(_stream(spark, tables_dir, "word_lines", max_files), work_dir)


def most_followed_stream_job(spark, tables_dir, work_dir, max_files=None):
    return most_followed_stream(_stream(spark, tables_dir, "follow_edges", max_files), work_dir)


def top_items_by_section_stream_job(spark, tables_dir, work_dir, max_files=None):
    return top_items_by_section_stream(_stream(spark, tables_dir, "visit_log", max_files), work_dir)


def hits_by_region_stream_job(spark, tables_dir, work_dir, max_files=None):
    rules = spark.read.parquet(table_path(tables_dir, "ip_rules"))
    return hits_by_region_stream(_stream(spark, tables_dir, "cdn_log", max_files), rules, work_dir)


def cdn_log_ingest_job(spark, tables_dir, work_dir, max_files=None):
    return cdn_log_ingest(_stream(spark, tables_dir, "cdn_log", max_files), work_dir)


def _work(spark, work_dir, name):
    from ..session import new_work_dir
    return work_dir or new_work_dir(spark, name)


def word_counts_stream_run(spark, tables_dir, work_dir=None):
    """Drains ``word_lines`` as a stream; state and output under ``work_dir``
    (a new folder under the shared folder by default)."""
    return word_counts_stream_job(spark, tables_dir, _work(spark, work_dir, "word-stream"))


def most_followed_stream_run(spark, tables_dir, work_dir=None):
    return most_followed_stream_job(spark, tables_dir, _work(spark, work_dir, "follow-stream"))


def top_items_by_section_stream_run(spark, tables_dir, work_dir=None):
    return top_items_by_section_stream_job(spark, tables_dir, _work(spark, work_dir, "visit-stream"))


def hits_by_region_stream_run(spark, tables_dir, work_dir=None):
    return hits_by_region_stream_job(spark, tables_dir, _work(spark, work_dir, "cdn-hourly-stream"))


def cdn_log_ingest_run(spark, tables_dir, work_dir=None):
    return cdn_log_ingest_job(spark, tables_dir, _work(spark, work_dir, "cdn-ingest"))


# Expected-result SQL (DuckDB) for the typed ingest: distinct rows whose line has
# the access-log shape with a valid client address.
def _ingest_sql() -> str:
    from ..functions.accesslog import ACCESS_LINE_PATTERN
    pattern = ACCESS_LINE_PATTERN.replace("'", "''")
    names = "['client', 't', 'method', 'path', 'version', 'status', 'size', 'referer', 'agent']"
    return f"""
WITH d AS (SELECT DISTINCT received_at, line FROM cdn_log),
g AS (SELECT received_at, regexp_extract(line, '{pattern}', {names}) AS s FROM d
      WHERE regexp_matches(line, '{pattern}'))
SELECT received_at, s.client,
       CAST(split_part(s.client, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(s.client, '.', 2) AS BIGINT) * 65536
         + CAST(split_part(s.client, '.', 3) AS BIGINT) * 256 + CAST(split_part(s.client, '.', 4) AS BIGINT) AS ip_number,
       strptime(s.t, '%Y-%m-%dT%H:%M:%S%z') AS event_time, s.method, s.path, TRY_CAST(s.status AS INTEGER) AS status,
       CASE WHEN s.size <> '-' THEN TRY_CAST(s.size AS BIGINT) END AS size,
       CASE WHEN s.referer <> '-' THEN s.referer END AS referer, s.agent
FROM g
"""


CDN_LOG_INGEST_SQL = _ingest_sql()


# Expected-result SQL (DuckDB) for the hourly stream's side output: every
# line that arrived more than two hours after its bracketed event time.
HITS_BY_REGION_LATE_LINES_SQL = r"""
SELECT received_at, line FROM cdn_log
WHERE regexp_matches(line, '\[\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}\]')
  AND received_at > strptime(regexp_extract(line, '\[(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2})\]', 1),
                             '%Y-%m-%dT%H:%M:%S%z') + INTERVAL 2 HOUR
"""
