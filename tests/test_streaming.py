"""Streaming jobs: drained results equal the batch jobs, also when the run is
stopped part-way and restarted on the same checkpoint."""

import os
import uuid

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from loglens.plans import cdn, follows, visits, words
from loglens.streaming import jobs
from loglens.streaming.runner import table_stream

from .compare import assert_same, spark_rows


def _landing(spark, tmp_path, df, order, parts):
    """Writes ``df`` as ``parts`` ordered files, returned in order."""
    out = str(tmp_path / f"split-{uuid.uuid4().hex[:8]}")
    (df.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order)))
       .repartition(parts, "_part").sortWithinPartitions(*order)
       .write.partitionBy("_part").parquet(out))
    files = []
    for p in range(1, parts + 1):
        d = os.path.join(out, f"_part={p}")
        files += sorted(os.path.join(d, f) for f in os.listdir(d) if f.endswith(".parquet"))
    return files


def _feed(files, landing):
    os.makedirs(landing, exist_ok=True)
    for i, f in enumerate(files):
        os.link(f, os.path.join(landing, f"{i:05d}.parquet"))


def _restarted(spark, tmp_path, order, run, schema_df):
    files = _landing(spark, tmp_path, schema_df, order, 4)
    landing = str(tmp_path / f"landing-{uuid.uuid4().hex[:8]}")
    work = str(tmp_path / f"work-{uuid.uuid4().hex[:8]}")
    half = len(files) // 2
    _feed(files[:half], landing)
    schema = schema_df.schema
    run(table_stream(spark, landing, "*.parquet", schema, 1), work)
    for i, f in enumerate(files[half:], start=half):
        os.link(f, os.path.join(landing, f"{i:05d}.parquet"))
    return run(table_stream(spark, landing, "*.parquet", schema, 1), work)


def test_word_counts_stream_restart(spark, sf01, tmp_path):
    lines = spark.read.parquet(f"{sf01}/word_lines.parquet")
    got = _restarted(spark, tmp_path, ["path", "line_no"], jobs.word_counts_stream, lines)
    assert sorted(spark_rows(got)) == sorted(spark_rows(words.word_counts(lines)))


def test_most_followed_stream_restart(spark, sf01, tmp_path):
    edges = spark.read.parquet(f"{sf01}/follow_edges.parquet")
    got = _restarted(spark, tmp_path, ["followed_at", "line"], jobs.most_followed_stream, edges)
    assert_same(got, sf01, follows.MOST_FOLLOWED_PER_CATEGORY_SQL)


def test_top_items_stream_restart(spark, sf01, tmp_path):
    v = spark.read.parquet(f"{sf01}/visit_log.parquet")
    got = _restarted(spark, tmp_path, ["visited_at", "url"], jobs.top_items_by_section_stream, v)
    assert_same(got, sf01, visits.TOP_ITEMS_BY_SECTION_SQL)


def test_hits_by_region_stream_restart(spark, sf01, tmp_path):
    log = spark.read.parquet(f"{sf01}/cdn_log.parquet")
    rules = spark.read.parquet(f"{sf01}/ip_rules.parquet")
    got = _restarted(spark, tmp_path, ["received_at", "line"],
                     lambda s, w: jobs.hits_by_region_stream(s, rules, w), log)
    assert_same(got, sf01, cdn.HITS_BY_REGION_STREAM_SQL)


def test_hits_by_region_stream_sets_late_rows_aside(spark, sf01, tmp_path):
    work = str(tmp_path / "w")
    got = jobs.hits_by_region_stream_job(spark, sf01, work)
    late = spark.read.parquet(f"{work}/late")
    assert late.count() > 0
    assert set(late.columns) == {"received_at", "line", "batch_id"}
    assert_same(late.select("received_at", "line"), sf01, jobs.HITS_BY_REGION_LATE_LINES_SQL)
    assert_same(got, sf01, cdn.HITS_BY_REGION_STREAM_SQL)


@pytest.mark.parametrize("name", ["word_lines", "follow_edges"])
def test_table_stream_reads_whole_table(spark, sf01, tmp_path, name):
    df = spark.read.parquet(f"{sf01}/{name}.parquet")
    s = table_stream(spark, sf01, f"{name}.parquet", df.schema)
    out = str(tmp_path / "out")
    q = s.writeStream.format("parquet").option("path", out).option(
        "checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start()
    q.awaitTermination()
    assert spark.read.parquet(out).count() == df.count()


def test_streams_run_on_rocksdb_state(spark, tmp_path, sf01):
    """The stateful jobs also run with the RocksDB state store."""
    active = spark
    key = "spark.sql.streaming.stateStore.providerClass"
    before = active.conf.get(key, None)
    active.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        got = jobs.most_followed_stream_job(active, sf01, str(tmp_path / "w"))
        assert_same(got, sf01, follows.MOST_FOLLOWED_PER_CATEGORY_SQL)
    finally:
        if before is None:
            active.conf.unset(key)
        else:
            active.conf.set(key, before)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cdn_log_ingest_matches_sql(spark, data_root, tmp_path, folder):
    tables = os.path.join(data_root, folder)
    got = jobs.cdn_log_ingest_job(spark, tables, str(tmp_path / "w"))
    assert_same(got, tables, jobs.CDN_LOG_INGEST_SQL)


def test_ingest_accounts_for_every_row_in_any_order(spark, tmp_path):
    """Old lines after new ones, repeats across batches, control characters
    and foreign offsets. The lines are made up for the test."""
    shape = '{} - - [2026-12-0{}T10:00:00{}] "GET {} HTTP/1.1" 200 17 "-" "agent"'
    lines = [("2026-12-05 10:00:00", shape.format("1.2.3.4", 5, "+08:00", "/new")), ("2026-12-01 10:00:00", shape.format("1.2.3.4", 1, "+08:00", "/old")),
             ("2026-12-05 10:00:00", shape.format("1.2.3.4", 5, "+08:00", "/new")), ("2026-12-05 10:00:00", shape.format("1.2.3.4", 5, "+00:00", "/offset")),
             ("2026-12-02 10:00:00", shape.format("1.2.3.4", 2, "+08:00", "/a\x01b"))]
    landing = tmp_path / "in"
    for i, row in enumerate(lines):
        df = spark.createDataFrame([row], "at string, line string").selectExpr("timestamp(at) as received_at", "line").coalesce(1)
        df.write.mode("append").parquet(str(landing))
        stream = table_stream(spark, str(landing), "*.parquet", df.schema, 1)
        got = jobs.cdn_log_ingest(stream, str(tmp_path / "w"))
    assert sorted((r.path, r.status, r.size) for r in got.collect()) == [("/a\x01b", 200, 17), ("/new", 200, 17), ("/old", 200, 17)]
    assert [r.line for r in spark.read.parquet(str(tmp_path / "w/quarantine")).collect()] == [lines[3][1]]


def test_ingest_reads_only_the_dates_of_a_batch(spark, tmp_path, capsys):
    """Agents with any character but a line feed parse. The lines are made up for the test."""
    shape = '1.2.3.4 - - [2026-12-0{}T10:00:00+08:00] "GET /a HTTP/1.1" 200 17 "-" "{}"'
    for i, agent in enumerate(["a\rb", "a\u2028b", 'say "hi"'], 1):
        df = spark.createDataFrame([(shape.format(i, agent),)], "line string").selectExpr("timestamp'2026-12-05' as received_at", "line").coalesce(1)
        df.write.mode("append").parquet(str(tmp_path / "in"))
        got = jobs.cdn_log_ingest(table_stream(spark, str(tmp_path / "in"), "*.parquet", df.schema, 1), str(tmp_path / "w"))
    assert {r.agent for r in got.collect()} == {"a\rb", "a\u2028b", 'say "hi"'}
    batch = spark.sql("SELECT date'2026-12-02' AS event_date")
    known = jobs.stored_rows(batch, str(tmp_path / "w/table"), 9)
    assert [r.agent for r in known.collect()] == ["a\u2028b"]
    known.explain("formatted")
    filters = [line for line in capsys.readouterr().out.splitlines() if "PartitionFilters" in line]
    assert filters and "event_date" in filters[0] and "2026-12-02" in filters[0]


def test_ingest_of_a_log_without_a_parsing_line(spark, tmp_path):
    df = spark.createDataFrame([("junk",)], "line string").selectExpr("timestamp'2026-12-01' as received_at", "line")
    df.write.parquet(str(tmp_path / "in"))
    got = jobs.cdn_log_ingest(table_stream(spark, str(tmp_path / "in"), "*.parquet", df.schema, 1), str(tmp_path / "w"))
    assert got.columns == jobs.INGEST_COLUMNS and got.count() == 0


def test_ingest_drops_repeats_before_it_parses(spark, capsys):
    """Only the lines are shuffled, not their fields. The lines are made up for the test."""
    line = '1.2.3.4 - - [2026-12-01T10:00:00+08:00] "GET /a HTTP/{}" 200 17 "-" "agent"'
    df = spark.createDataFrame([(line.format(v),) for v in ("1.1", "1.1", "2")], "line string").selectExpr("timestamp'2026-12-05' as received_at", "line")
    rows = jobs.typed_rows(df)
    rows.explain()
    parsing, shuffle, before = capsys.readouterr().out.partition("Exchange hashpartitioning(")
    assert shuffle and "_groups" in parsing and "_groups" not in before and "SortAggregate" not in parsing + before
    assert [r.path for r in rows.collect()] == ["/a", "/a"]


def _stored_folder(spark, tmp_path, name, rows, columns):
    """Stores text ``rows`` as a table in a folder of two files; ``columns`` convert them."""
    df = spark.createDataFrame(rows, [f"c{i}" for i in range(len(rows[0]))]).selectExpr(*columns)
    df.repartition(2).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


# Made up for the tests.
ACCESS_LINES = [("2026-12-05 02:00:0" + str(i), f'1.2.3.{i} - - [2026-12-05T10:00:00+08:00] "GET /{i} HTTP/1.1" 200 17 "-" "agent"') for i in range(8)]


def test_cdn_log_ingest_reads_a_folder(spark, tmp_path):
    tables = _stored_folder(spark, tmp_path, "cdn_log", ACCESS_LINES, ["timestamp(c0) received_at", "c1 line"])
    got = jobs.cdn_log_ingest_job(spark, tables, str(tmp_path / "w"))
    assert sorted(r.path for r in got.collect()) == [f"/{i}" for i in range(8)]


def test_hits_by_region_stream_reads_a_folder(spark, tmp_path):
    tables = _stored_folder(spark, tmp_path, "cdn_log", ACCESS_LINES, ["timestamp(c0) received_at", "c1 line"])
    _stored_folder(spark, tmp_path, "ip_rules", [("1", "x,16909056,16909311,here,")], ["int(c0) line_no", "c1 line"])
    got = jobs.hits_by_region_stream_job(spark, tables, str(tmp_path / "w"))
    assert [(r.location, r.hits) for r in got.collect()] == [("here", 8)]


def test_most_followed_stream_reads_a_folder(spark, tmp_path):
    tables = _stored_folder(spark, tmp_path, "follow_edges", [(f"news ann f{i}",) for i in range(6)] + [("news bob f1",)] * 3,
                            ["timestamp'2026-12-01' followed_at", "c0 line"])
    got = jobs.most_followed_stream_job(spark, tables, str(tmp_path / "w"))
    assert [tuple(r) for r in got.collect()] == [("news", "ann", 6)]


def test_top_items_by_section_stream_reads_a_folder(spark, tmp_path):
    urls = [("http://site.example/a/x",)] * 5 + [("http://site.example/a/y",)] * 3
    tables = _stored_folder(spark, tmp_path, "visit_log", urls, ["timestamp'2026-12-01' visited_at", "c0 url"])
    got = jobs.top_items_by_section_stream_job(spark, tables, str(tmp_path / "w"))
    assert sorted(tuple(r) for r in got.collect()) == [("a", 1, "x", 5), ("a", 2, "y", 3)]


def test_word_counts_stream_reads_a_folder(spark, tmp_path):
    tables = _stored_folder(spark, tmp_path, "word_lines", [("1", "one two"), ("2", "two"), ("3", "two  three")], ["'a' path", "int(c0) line_no", "c1 value"])
    got = jobs.word_counts_stream_job(spark, tables, str(tmp_path / "w"))
    assert sorted(tuple(r) for r in got.collect()) == [("", 1), ("one", 1), ("three", 1), ("two", 3)]
