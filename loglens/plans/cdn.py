"""CDN access logs located by IPv4 range rules.

Rules (``ip_rules.line``) are comma-separated: an unread first field, then
``lo``, ``hi`` (inclusive bounds), province, city and ISP. A rule line is
valid with at least four fields, ``lo`` and ``hi`` integers once blanks are
trimmed, and ``0 <= lo <= hi <= 2^32 - 1``. Lines equal in
``(lo, hi, province)`` are one rule, whose line number, city and ISP come
from its first line. Valid distinct rules must not overlap.

Each log line's client address is the text before its first space (see
``loglens.functions.ipv4``). Lookups first count requests per address with a
map-side partial aggregate, so the busiest client costs one row per task,
then range-join the addresses to the rules (``loglens.operators.joins``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.accesslog import event_local_date, response_size
from ..functions.ipv4 import client_field, ipv4_number, ipv4_text, valid_clients
from ..functions.records import delimited_fields, parse_integer
from ..operators.joins import RangeTable, assert_disjoint, overlap_flags, prepare_ranges, range_join, range_lookup
from ..operators.layout import cluster_by, with_partition_id
from ..operators.ranking import top_n_per_group
from ..session import checkpointed, new_work_dir, shared_dir
from ..sources.delimited import read_delimited
from ..sources.jdbc import append_jdbc
from ..sources.tables import read_table
from ..sources.text import write_lines

MAX_IPV4 = 4294967295
# Date stamped on the daily regional counts when the caller gives none.
LOAD_DATE = dt.date(2026, 12, 8)
# Day of the report straight from the log when the caller names none.
REPORT_DAY = dt.date(2026, 12, 3)


# ---------------------------------------------------------------- rules

def parse_ip_rules(rules: DataFrame, keep_extra: bool = False) -> DataFrame:
    """``(line_no, lo, hi, province, valid)`` for every rule line; with
    ``keep_extra`` also ``city``, ``isp`` and ``problem``."""
    f = rules.select("line_no", delimited_fields("line", ",").alias("_f"))
    f = f.select("line_no", "_f",
                 parse_integer(F.get("_f", 1), "bigint", strip=" \t").alias("_lo"),
                 parse_integer(F.get("_f", 2), "bigint", strip=" \t").alias("_hi"))
    in_range = (F.col("_lo").between(0, MAX_IPV4) & F.col("_hi").between(0, MAX_IPV4))
    malformed = ~F.coalesce((F.size("_f") >= 4) & in_range, F.lit(False))
    inverted = ~malformed & (F.col("_lo") > F.col("_hi"))
    valid = ~malformed & ~inverted
    cols = [
        "line_no",
        F.when(valid, F.col("_lo")).alias("lo"),
        F.when(valid, F.col("_hi")).alias("hi"),
        F.when(valid, F.get("_f", 3)).alias("province"),
        valid.alias("valid"),
    ]
    if keep_extra:
        cols += [F.when(valid, F.get("_f", 4)).alias("city"),
                 F.when(valid, F.get("_f", 5)).alias("isp"),
                 F.when(malformed, F.lit("malformed")).when(inverted, F.lit("inverted")).alias("problem")]
    return f.select(*cols)


def rule_table(rules: DataFrame, check: bool = True) -> DataFrame:
    """Distinct valid rules ``(rule_line_no, lo, hi, province, city, isp)``.

    With ``check``, raises ``OverlappingRangesError`` if two of them overlap.
    """
    parsed = parse_ip_rules(rules, keep_extra=True).where("valid")
    first = F.min(F.struct("line_no", "city", "isp"))
    table = (parsed.groupBy("lo", "hi", "province").agg(first.alias("_first"))
             .select(F.col("_first.line_no").alias("rule_line_no"), "lo", "hi", "province",
                     F.col("_first.city").alias("city"), F.col("_first.isp").alias("isp")))
    if check:
        assert_disjoint(table, "rule_line_no", "lo", "hi")
    return table


def ip_rule_check(rules: DataFrame) -> DataFrame:
    """``(line_no, problem)`` for each malformed, inverted, repeated or
    overlapping rule line; clean lines give no row."""
    parsed = parse_ip_rules(rules, keep_extra=True)
    first_seen = Window.partitionBy("lo", "hi", "province").orderBy("line_no")
    valid = parsed.where("valid").withColumn("_n", F.row_number().over(first_seen))
    repeats = valid.where(F.col("_n") > 1).select("line_no", F.lit("repeat").alias("problem"))
    firsts = valid.where(F.col("_n") == 1)
    overlaps = (overlap_flags(firsts, "line_no", "lo", "hi").where("overlaps")
                .select("line_no", F.lit("overlap").alias("problem")))
    bad = parsed.where(F.col("problem").isNotNull()).select("line_no", "problem")
    return bad.unionByName(repeats).unionByName(overlaps)


def rule_coverage_by_province(rules: DataFrame) -> DataFrame:
    """``(province, addresses)``: how many different addresses the valid rules
    of a province cover. In order of their first address, each rule adds what
    reaches beyond all rules before it."""
    spans = parse_ip_rules(rules).where("valid").select("province", "lo", "hi").distinct()
    before = Window.partitionBy("province").orderBy("lo", "hi").rowsBetween(Window.unboundedPreceding, -1)
    start = F.greatest(F.col("lo"), F.coalesce(F.max("hi").over(before) + 1, F.col("lo")))
    added = spans.select("province", F.greatest(F.col("hi") - start + 1, F.lit(0)).alias("added"))
    return added.groupBy("province").agg(F.sum("added").alias("addresses"))


def rules_from_text_file(spark: SparkSession, path: str) -> DataFrame:
    """``(lo, hi, province)`` of the well-formed lines of a rule file."""
    fields = [(1, "lo", "bigint"), (2, "hi", "bigint"), (3, "province", "string")]
    return read_delimited(spark, path, fields, min_fields=4, on_invalid="drop")


def compact_rules(rules: DataFrame) -> DataFrame:
    """The fewest ``(lo, hi, province)`` rules that say the same: valid rules of
    a province that repeat or adjoin become one. Raises
    ``OverlappingRangesError`` if two distinct rules overlap."""
    table = rule_table(rules).select("lo", "hi", "province")
    upwards = Window.partitionBy("province").orderBy("lo")
    gap = F.coalesce(F.col("lo") - F.lag("hi").over(upwards) > 1, F.lit(False)).cast("int")
    runs = table.withColumn("gap", gap).withColumn("run", F.sum("gap").over(upwards))
    return runs.groupBy("province", "run").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).select("lo", "hi", "province")


def compact_rule_file(rules: DataFrame, path: str) -> DataFrame:
    """Writes ``compact_rules`` by ``lo`` to a new text file, with the dotted
    start address first, and returns the rules as loaded from there."""
    line = F.concat_ws(",", ipv4_text("lo"), "lo", "hi", "province")
    write_lines(compact_rules(rules), path, line, sort=[F.asc("lo")])
    return rules_from_text_file(rules.sparkSession, path)


# ---------------------------------------------------------------- log lines

def log_clients(log: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Log rows with ``client`` and ``ip_number`` (null when invalid)."""
    keep = keep if keep is not None else list(log.columns)
    c = log.select(*keep, client_field("line").alias("client"))
    return c.withColumn("ip_number", ipv4_number("client"))


def access_log_client_ips(log: DataFrame) -> DataFrame:
    return log.select("received_at", client_field("line").alias("client"))


def ip_to_number(log: DataFrame) -> DataFrame:
    return log_clients(log, keep=[]).select("client", "ip_number")


def invalid_log_lines(log: DataFrame) -> DataFrame:
    """Quarantine: rows whose client is not a valid IPv4 address."""
    return log_clients(log).where(F.col("ip_number").isNull()).select("received_at", "line", "client")


def hits_per_address(log: DataFrame, extra: list | None = None) -> DataFrame:
    """``(ip_number, *extra, hits)`` over lines with a valid client."""
    c = valid_clients(log, keep=list(extra or [])).drop("client")
    return c.groupBy(*c.columns).agg(F.count(F.lit(1)).alias("hits"))


def rule_ranges(rules: DataFrame, cols: list[str]) -> RangeTable:
    """The validated rule table with columns ``cols``, exploded over its
    bins and measured for broadcasting."""
    table = rule_table(rules, check=False)
    keep = ["rule_line_no", "lo", "hi"] + [c for c in cols if c not in ("rule_line_no", "lo", "hi")]
    return prepare_ranges(table.select(*keep), "lo", "hi", disjoint_key="rule_line_no")


def locate(points: DataFrame, rules: DataFrame, cols: list[str], how: str = "left") -> DataFrame:
    """Adds rule columns ``cols`` to rows keyed by ``ip_number``."""
    return range_lookup(points, rule_ranges(rules, cols), "ip_number", how)


def located_hits(log: DataFrame, rules: DataFrame, cols: list[str], how: str = "left",
                 extra: list | None = None) -> DataFrame:
    """Log lines with a valid client, located, as ``(ip_number, *extra,
    hits, *cols)`` rows whose ``hits`` sum to the number of lines.

    When the rules can be broadcast every line is looked up on its own: the
    join is pipelined into the scan and the caller's aggregate shuffles only
    a few partial rows per task. Otherwise lines are first counted per
    address (a map-side partial aggregate), so the shuffled join sees each
    address once however busy it is.
    """
    ranges = rule_ranges(rules, cols)
    rows = valid_clients(log, keep=list(extra or [])).drop("client")
    if ranges.broadcast:
        points = rows.withColumn("hits", F.lit(1).cast("bigint"))
    else:
        points = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("hits"))
    return range_join(points, ranges, "ip_number", how=how)


def locate_addresses(log: DataFrame, rules: DataFrame) -> DataFrame:
    """Every log row with its client, number and the matching province."""
    located = locate(log_clients(log, keep=["received_at"]), rules, ["province"])
    return located.select("received_at", "client", "ip_number", "province")


def lookup_rules_for_addresses(log: DataFrame, rules: DataFrame) -> DataFrame:
    """The whole matching rule for each distinct valid client text."""
    clients = (log.select(client_field("line").alias("client")).distinct()
               .withColumn("ip_number", ipv4_number("client")).where(F.col("ip_number").isNotNull()))
    located = range_join(clients, rule_ranges(rules, ["rule_line_no", "province", "city", "isp"]), "ip_number")
    return located.select("client", "ip_number", "rule_line_no", "lo", "hi", "province", "city", "isp")


def hits_by_region(log: DataFrame, rules: DataFrame, on_miss: str = "null") -> DataFrame:
    """``(location, counts)``: lines per province of the matching rule.

    ``on_miss`` says what happens to valid addresses in no rule: ``"null"``
    counts them under a null location, ``"drop"`` leaves them out,
    ``"first"`` credits them to the rule with the smallest ``lo`` and
    ``"error"`` fails the job.
    """
    located = located_hits(log, rules, ["province", "rule_line_no"])
    if on_miss == "drop":
        located = located.where(F.col("rule_line_no").isNotNull())
    elif on_miss == "first":
        lowest = rule_table(rules, check=False).select(F.min_by("province", "lo")).scalar()
        located = located.withColumn(
            "province", F.when(F.col("rule_line_no").isNull(), lowest).otherwise(F.col("province")))
    elif on_miss == "error":
        located = located.withColumn("province", F.when(
            F.col("rule_line_no").isNull(),
            F.raise_error(F.concat(F.lit("address in no rule: "), ipv4_text("ip_number")))
        ).otherwise(F.col("province")))
    elif on_miss != "null":
        raise ValueError(f"unknown on_miss {on_miss!r}")
    return located.groupBy(F.col("province").alias("location")).agg(F.sum("hits").cast("bigint").alias("counts"))


def dated(counts: DataFrame, load_date: dt.date) -> DataFrame:
    return counts.select("location", "counts", F.lit(load_date).alias("cdn_date"))


def hits_by_region_load(log: DataFrame, rules: DataFrame, load_date: dt.date, url: str,
                        table: str = "location_info", properties: dict | None = None,
                        quarantine_path: str | None = None, column_types: str | None = None) -> DataFrame:
    """The daily job: counts per province, dated ``load_date``, appended to
    the database table; invalid lines go to ``quarantine_path``.
    ``column_types`` sets column types if the table is created here.

    The small result is checkpointed before the append, so the returned rows
    are exactly those written and the log is not scanned twice for them.
    """
    shared_dir(log.sparkSession)
    result = dated(hits_by_region(log, rules), load_date).checkpoint()
    if quarantine_path:
        invalid_log_lines(log).write.mode("append").parquet(quarantine_path)
    append_jdbc(result, url, table, properties, column_types=column_types)
    return result


def replace_daily_counts(counts: DataFrame, store_path: str, load_date: dt.date) -> None:
    """Makes ``(location, counts)`` all there is for ``load_date`` in a store
    partitioned by ``cdn_date``, even if there are no rows; other dates are
    untouched."""
    (counts.select("location", F.col("counts").cast("bigint")).coalesce(1)
     .write.mode("overwrite").parquet(f"{store_path}/cdn_date={load_date.isoformat()}"))


STORE_SCHEMA = "location STRING, counts BIGINT, cdn_date DATE"


def read_store(spark: SparkSession, store_path: str) -> DataFrame:
    return spark.read.schema(STORE_SCHEMA).parquet(store_path)


def hits_by_region_upsert(log: DataFrame, rules: DataFrame, store_path: str, load_date: dt.date,
                          quarantine_path: str | None = None) -> DataFrame:
    """Idempotent daily load into the partitioned store; returns the store.
    Invalid lines replace those that an earlier run for the date set aside."""
    shared_dir(log.sparkSession)
    result = dated(hits_by_region(log, rules), load_date).checkpoint()
    if quarantine_path:
        invalid_log_lines(log).write.mode("overwrite").parquet(f"{quarantine_path}/cdn_date={load_date.isoformat()}")
    replace_daily_counts(result, store_path, load_date)
    return read_store(log.sparkSession, store_path)


def hits_by_region_daily(log: DataFrame, rules: DataFrame) -> DataFrame:
    """``(event_date, location, hits)`` by the local date in each line."""
    located = located_hits(log, rules, ["province"], extra=[event_local_date("line").alias("event_date")])
    return located.groupBy("event_date", F.col("province").alias("location")).agg(
        F.sum("hits").cast("bigint").alias("hits"))


def hits_by_province_city(log: DataFrame, rules: DataFrame) -> DataFrame:
    located = located_hits(log, rules, ["province", "city"], how="inner")
    return located.groupBy("province", "city").agg(F.sum("hits").cast("bigint").alias("hits"))


def hits_by_isp(log: DataFrame, rules: DataFrame) -> DataFrame:
    located = located_hits(log, rules, ["isp"], how="inner")
    return located.groupBy("isp").agg(F.sum("hits").cast("bigint").alias("hits"))


def top_clients_per_region(log: DataFrame, rules: DataFrame, n: int = 3) -> DataFrame:
    located = range_join(hits_per_address(log), rule_ranges(rules, ["province"]), "ip_number", how="inner")
    ranked = top_n_per_group(located, "province", [F.desc("hits"), F.asc("ip_number")], n)
    return ranked.select("province", F.col("rank").cast("int"), ipv4_text("ip_number").alias("client"),
                         "ip_number", "hits")


def unmatched_address_counts(log: DataFrame, rules: DataFrame) -> DataFrame:
    located = range_join(hits_per_address(log), rule_ranges(rules, ["rule_line_no"]), "ip_number")
    return located.where(F.col("rule_line_no").isNull()).select(
        "ip_number", ipv4_text("ip_number").alias("client"), "hits")


def distinct_clients_exact(log: DataFrame, rules: DataFrame) -> DataFrame:
    located = range_join(hits_per_address(log), rule_ranges(rules, ["province"]), "ip_number")
    return located.groupBy(F.col("province").alias("location")).agg(F.count(F.lit(1)).alias("clients"))


def approx_distinct_clients_by_region(log: DataFrame, rules: DataFrame, rsd: float = 0.01,
                                      exact_below: int = 200) -> DataFrame:
    """Distinct client addresses per province in bounded memory.

    Every row is located by a broadcast join with no shuffle and only
    HyperLogLog++ sketches (relative error ``rsd``) move. Sketches can merge
    two addresses in one register, so a small province could be undercounted
    by one; provinces whose estimate is at most ``exact_below`` are therefore
    counted exactly in a second pass restricted to them. That list holds at
    most one row per province, so it is broadcast, and the exact pass moves
    at most ``exact_below`` distinct addresses per listed province.
    """
    shared_dir(log.sparkSession)
    located = locate(log_clients(log, keep=[]).where(F.col("ip_number").isNotNull()), rules, ["province"])
    located = located.select(F.col("province").alias("location"), "ip_number")
    approx = (located.groupBy("location")
              .agg(F.approx_count_distinct("ip_number", rsd).alias("approx_clients"))
              .checkpoint())
    small = approx.where(F.col("approx_clients") <= exact_below).select(F.col("location").alias("_small"))
    exact = (located.join(F.broadcast(small), F.col("location").eqNullSafe(F.col("_small")), "left_semi")
             .groupBy("location").agg(F.count_distinct("ip_number").alias("_exact")))
    joined = approx.join(exact, approx.location.eqNullSafe(exact.location), "left")
    return joined.select(approx.location, F.coalesce("_exact", "approx_clients").alias("approx_clients"))


def approx_bytes_quantiles_by_region(log: DataFrame, rules: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 95th percentile of response size per province
    (Greenwald-Khanna summaries merged across tasks). Each answer is a size
    present in the data whose rank is within ``n / accuracy`` of the exact
    rank; the default keeps that ten times inside a 1% rank error."""
    rows = log_clients(log, keep=["line"]).select("ip_number", response_size("line").alias("size"))
    rows = rows.where(F.col("ip_number").isNotNull() & F.col("size").isNotNull())
    located = locate(rows, rules, ["province"], how="inner")
    q = F.percentile_approx("size", [0.5, 0.95], accuracy)
    return located.groupBy("province").agg(q.alias("_q")).select(
        "province", F.col("_q")[0].cast("bigint").alias("p50"), F.col("_q")[1].cast("bigint").alias("p95"))


def sample_requests(log: DataFrame, fraction: float = 0.01, seed: int = 20261208) -> DataFrame:
    """Bernoulli sample of stored rows: each is kept with chance ``fraction``,
    decided by the seed, its file and its place there. However Spark splits
    the files, the same rows are kept, and equal rows are drawn one by one."""
    place = F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index")
    return log.where(F.pmod(place, F.lit(1 << 40)) < F.lit(fraction * (1 << 40))).select("received_at", "line")


def cluster_requests_by_client(log: DataFrame, n: int = 64) -> DataFrame:
    """Valid rows hash-partitioned into ``n`` partitions by client."""
    valid = log_clients(log, keep=["line"]).where(F.col("ip_number").isNotNull()).select("client", "line")
    return with_partition_id(cluster_by(valid, "client", n))


def first_n_log_rows(log: DataFrame, n: int = 1000) -> DataFrame:
    return log.select("received_at", "line").limit(n)


def customer_range_hits(customer: DataFrame, nation: DataFrame, events: DataFrame) -> DataFrame:
    """Regional hits on ranges derived from customers and addresses derived
    from events (``(event_id * 2654435761) mod (M * 262144)``, M customers)."""
    span = 262144
    m = customer.select(F.count(F.lit(1))).scalar()
    ranges = (customer.join(nation, customer.c_nationkey == nation.n_nationkey)
              .select((F.col("c_custkey") * span).alias("lo"),
                      (F.col("c_custkey") * span + 199999).alias("hi"),
                      F.col("n_name").alias("province"),
                      F.col("c_custkey").alias("rule_id")))
    modulus = (m * F.lit(span)).cast("decimal(38,0)")
    addr = F.pmod(F.col("event_id").cast("decimal(38,0)") * F.lit(2654435761).cast("decimal(38,0)"), modulus)
    table = prepare_ranges(ranges, "lo", "hi")
    points = events.select(addr.cast("bigint").alias("ip_number"))
    if table.broadcast:
        points = points.withColumn("hits", F.lit(1).cast("bigint"))
    else:
        points = points.groupBy("ip_number").agg(F.count(F.lit(1)).alias("hits"))
    located = range_join(points, table, "ip_number")
    return located.groupBy(F.col("province").alias("location")).agg(F.sum("hits").cast("bigint").alias("hits"))


# ---------------------------------------------------------------- table jobs

def _log(spark, tables_dir):
    return read_table(spark, tables_dir, "cdn_log")


def _rules(spark, tables_dir):
    return read_table(spark, tables_dir, "ip_rules")


def parse_ip_rules_job(spark, tables_dir):
    return parse_ip_rules(_rules(spark, tables_dir))


def ip_rule_check_job(spark, tables_dir):
    return ip_rule_check(_rules(spark, tables_dir))


def access_log_client_ips_job(spark, tables_dir):
    return access_log_client_ips(_log(spark, tables_dir))


def ip_to_number_job(spark, tables_dir):
    return ip_to_number(_log(spark, tables_dir))


def invalid_log_lines_job(spark, tables_dir):
    return invalid_log_lines(_log(spark, tables_dir))


def locate_addresses_job(spark, tables_dir):
    return locate_addresses(_log(spark, tables_dir), _rules(spark, tables_dir))


def lookup_rules_for_addresses_job(spark, tables_dir):
    return lookup_rules_for_addresses(_log(spark, tables_dir), _rules(spark, tables_dir))


def hits_by_region_load_job(spark, tables_dir, url: str | None = None, table: str = "location_info",
                            properties: dict | None = None, load_date: dt.date = LOAD_DATE):
    """The daily load; by default into a new embedded database and with the
    quarantine under the shared folder."""
    from .regions import embedded_database_url
    work = new_work_dir(spark, "daily-load")
    return hits_by_region_load(_log(spark, tables_dir), _rules(spark, tables_dir), load_date,
                               url or embedded_database_url(spark, "daily-load-db"), table, properties,
                               quarantine_path=f"{work}/quarantine")


def hits_by_region_first_rule_misses_job(spark, tables_dir, load_date: dt.date = LOAD_DATE):
    return dated(hits_by_region(_log(spark, tables_dir), _rules(spark, tables_dir), on_miss="first"), load_date)


def hits_by_region_daily_job(spark, tables_dir):
    return hits_by_region_daily(_log(spark, tables_dir), _rules(spark, tables_dir))


def hits_by_province_city_job(spark, tables_dir):
    return hits_by_province_city(_log(spark, tables_dir), _rules(spark, tables_dir))


def hits_by_isp_job(spark, tables_dir):
    return hits_by_isp(_log(spark, tables_dir), _rules(spark, tables_dir))


def top_clients_per_region_job(spark, tables_dir):
    return top_clients_per_region(_log(spark, tables_dir), _rules(spark, tables_dir))


def unmatched_address_counts_job(spark, tables_dir):
    return unmatched_address_counts(_log(spark, tables_dir), _rules(spark, tables_dir))


def distinct_clients_exact_job(spark, tables_dir):
    return distinct_clients_exact(_log(spark, tables_dir), _rules(spark, tables_dir))


def approx_distinct_clients_by_region_job(spark, tables_dir):
    return approx_distinct_clients_by_region(_log(spark, tables_dir), _rules(spark, tables_dir))


def approx_bytes_quantiles_by_region_job(spark, tables_dir):
    return approx_bytes_quantiles_by_region(_log(spark, tables_dir), _rules(spark, tables_dir))


def sample_requests_job(spark, tables_dir):
    return sample_requests(_log(spark, tables_dir))


def cluster_requests_by_client_job(spark, tables_dir):
    return cluster_requests_by_client(_log(spark, tables_dir))


def first_n_log_rows_job(spark, tables_dir):
    return first_n_log_rows(_log(spark, tables_dir))


def daily_region_report(log: DataFrame, rules: DataFrame, day: dt.date = REPORT_DAY) -> DataFrame:
    """Map-ready report of the requests of one local day: short region name,
    requests and the day's largest count, from the log and rules directly."""
    from .regions import region_report
    requests = log.where(event_local_date("line") == F.lit(day))
    return region_report(checkpointed(hits_by_region(requests, rules)))


def daily_region_report_job(spark, tables_dir):
    return daily_region_report(_log(spark, tables_dir), _rules(spark, tables_dir))


def rule_coverage_by_province_job(spark, tables_dir):
    return rule_coverage_by_province(_rules(spark, tables_dir))


def rules_from_text_file_job(spark, tables_dir, path: str | None = None):
    """Writes the rule lines to a text file, as they are delivered, and loads it."""
    path = path or new_work_dir(spark, "rule-file") + "/rules"
    write_lines(_rules(spark, tables_dir), path, F.col("line"))
    return rules_from_text_file(spark, path)


def compact_rule_file_job(spark, tables_dir, path: str | None = None):
    return compact_rule_file(_rules(spark, tables_dir), path or new_work_dir(spark, "compact-rules") + "/rules")


def customer_range_hits_job(spark, tables_dir):
    return customer_range_hits(read_table(spark, tables_dir, "customer"), read_table(spark, tables_dir, "nation"),
                               read_table(spark, tables_dir, "events"))


# ---------------------------------------------------------------- expected-result SQL (DuckDB)

_OCT = "0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_TRIMMED = "regexp_replace(f[{i}], '^[ \\t]+|[ \\t]+$', '', 'g')"
_INT = ("CASE WHEN regexp_matches(" + _TRIMMED + ", '^[+-]?[0-9]+$') THEN TRY_CAST(" + _TRIMMED
        + " AS BIGINT) END")

_RULES_SQL = f"""
rf AS (SELECT line_no, string_split(line, ',') AS f FROM ip_rules),
rp AS (SELECT line_no, f, {_INT.format(i=2)} AS lo, {_INT.format(i=3)} AS hi FROM rf),
rc AS (
  SELECT *, CASE WHEN NOT coalesce(len(f) >= 4 AND lo BETWEEN 0 AND {MAX_IPV4} AND hi BETWEEN 0 AND {MAX_IPV4}, false)
                 THEN 'malformed' WHEN lo > hi THEN 'inverted' END AS problem
  FROM rp),
rv AS (SELECT line_no, lo, hi, f[4] AS province, f[5] AS city, f[6] AS isp FROM rc WHERE problem IS NULL),
rules AS (
  SELECT line_no AS rule_line_no, lo, hi, province, city, isp FROM (
    SELECT *, row_number() OVER (PARTITION BY lo, hi, province ORDER BY line_no) AS rn FROM rv) WHERE rn = 1)
"""

_LOG_SQL = f"""
lg AS (SELECT received_at, line, split_part(line, ' ', 1) AS client FROM cdn_log),
ln AS (
  SELECT *, CASE WHEN regexp_matches(client, '^{_OCT}\\.{_OCT}\\.{_OCT}\\.{_OCT}$') THEN
              CAST(split_part(client, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(client, '.', 2) AS BIGINT) * 65536
              + CAST(split_part(client, '.', 3) AS BIGINT) * 256 + CAST(split_part(client, '.', 4) AS BIGINT) END AS ip_number
  FROM lg),
located AS (SELECT ln.*, r.* FROM ln LEFT JOIN rules r ON ln.ip_number BETWEEN r.lo AND r.hi WHERE ln.ip_number IS NOT NULL)
"""

_CDN = "WITH" + _RULES_SQL + "," + _LOG_SQL

PARSE_IP_RULES_SQL = "WITH" + _RULES_SQL + """
SELECT line_no, CASE WHEN problem IS NULL THEN lo END AS lo, CASE WHEN problem IS NULL THEN hi END AS hi,
       CASE WHEN problem IS NULL THEN f[4] END AS province, problem IS NULL AS valid
FROM rc
"""

IP_RULE_CHECK_SQL = "WITH" + _RULES_SQL + """,
firsts AS (SELECT *, row_number() OVER (PARTITION BY lo, hi, province ORDER BY line_no) AS rn FROM rv)
SELECT line_no, problem FROM rc WHERE problem IS NOT NULL
UNION ALL SELECT line_no, 'repeat' FROM firsts WHERE rn > 1
UNION ALL SELECT a.line_no, 'overlap' FROM firsts a WHERE a.rn = 1 AND EXISTS (
  SELECT 1 FROM firsts b WHERE b.rn = 1 AND b.line_no <> a.line_no AND b.lo <= a.hi AND a.lo <= b.hi)
"""

ACCESS_LOG_CLIENT_IPS_SQL = "SELECT received_at, split_part(line, ' ', 1) AS client FROM cdn_log"

IP_TO_NUMBER_SQL = _CDN + "SELECT client, ip_number FROM ln"

INVALID_LOG_LINES_SQL = _CDN + "SELECT received_at, line, client FROM ln WHERE ip_number IS NULL"

LOCATE_ADDRESSES_SQL = _CDN + """
SELECT ln.received_at, ln.client, ln.ip_number, r.province
FROM ln LEFT JOIN rules r ON ln.ip_number BETWEEN r.lo AND r.hi
"""

LOOKUP_RULES_FOR_ADDRESSES_SQL = _CDN + """
SELECT c.client, c.ip_number, r.rule_line_no, r.lo, r.hi, r.province, r.city, r.isp
FROM (SELECT DISTINCT client, ip_number FROM ln WHERE ip_number IS NOT NULL) c
LEFT JOIN rules r ON c.ip_number BETWEEN r.lo AND r.hi
"""

HITS_BY_REGION_LOAD_SQL = _CDN + """
SELECT province AS location, count(*) AS counts, DATE '2026-12-08' AS cdn_date FROM located GROUP BY province
"""

HITS_BY_REGION_FIRST_RULE_MISSES_SQL = _CDN + """
SELECT coalesce(province, (SELECT arg_min(province, lo) FROM rules)) AS location, count(*) AS counts,
       DATE '2026-12-08' AS cdn_date
FROM located GROUP BY 1
"""

HITS_BY_REGION_UPSERT_SQL = _CDN + """
SELECT location, CAST(counts AS BIGINT) AS counts, cdn_date FROM location_info
WHERE cdn_date IS NULL OR cdn_date <> DATE '2026-12-08'
UNION ALL
SELECT province, count(*), DATE '2026-12-08' FROM located GROUP BY province
"""

HITS_BY_REGION_DAILY_SQL = _CDN + r"""
SELECT TRY_CAST(nullif(regexp_extract(line, '\[(\d{4}-\d{2}-\d{2})T\d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}\]', 1), '') AS DATE)
         AS event_date, province AS location, count(*) AS hits
FROM located GROUP BY ALL
"""

HITS_BY_PROVINCE_CITY_SQL = _CDN + """
SELECT province, city, count(*) AS hits FROM located WHERE rule_line_no IS NOT NULL GROUP BY ALL
"""

HITS_BY_ISP_SQL = _CDN + """
SELECT isp, count(*) AS hits FROM located WHERE rule_line_no IS NOT NULL GROUP BY ALL
"""

TOP_CLIENTS_PER_REGION_SQL = _CDN + """
SELECT province, CAST(rn AS INTEGER) AS rank,
       concat_ws('.', ip_number // 16777216, (ip_number // 65536) % 256, (ip_number // 256) % 256, ip_number % 256)
         AS client, ip_number, hits
FROM (SELECT *, row_number() OVER (PARTITION BY province ORDER BY hits DESC, ip_number) AS rn
      FROM (SELECT province, ip_number, count(*) AS hits FROM located WHERE rule_line_no IS NOT NULL GROUP BY ALL))
WHERE rn <= 3
"""

UNMATCHED_ADDRESS_COUNTS_SQL = _CDN + """
SELECT ip_number,
       concat_ws('.', ip_number // 16777216, (ip_number // 65536) % 256, (ip_number // 256) % 256, ip_number % 256)
         AS client, count(*) AS hits
FROM located WHERE rule_line_no IS NULL GROUP BY ip_number
"""

DISTINCT_CLIENTS_EXACT_SQL = _CDN + """
SELECT province AS location, count(DISTINCT ip_number) AS clients FROM located GROUP BY province
"""

HITS_BY_REGION_STREAM_SQL = _CDN + r""",
timed AS (
  SELECT *, strptime(regexp_extract(line, '\[(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2})\]', 1),
                     '%Y-%m-%dT%H:%M:%S%z') AS event_time
  FROM located WHERE regexp_matches(line, '\[\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}\]'))
SELECT date_trunc('hour', event_time) AS window_start, province AS location, count(*) AS hits
FROM timed WHERE received_at <= event_time + INTERVAL 2 HOUR GROUP BY ALL
"""

DAILY_REGION_REPORT_SQL = _CDN + """
SELECT replace(replace(province, '省', ''), '市', '') AS region, count(*) AS counts,
       max(count(*)) OVER () AS max_counts
FROM located WHERE regexp_extract(line, '\\[(\\d{4}-\\d{2}-\\d{2})T\\d{2}:\\d{2}:\\d{2}[+-]\\d{2}:\\d{2}\\]', 1) = '2026-12-03'
GROUP BY province
"""

RULE_COVERAGE_BY_PROVINCE_SQL = f"""
WITH {_RULES_SQL},
steps AS (SELECT province, lo, hi, max(hi) OVER (PARTITION BY province ORDER BY lo, hi
                                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM rules)
SELECT province, CAST(sum(greatest(hi - greatest(lo, coalesce(before + 1, lo)) + 1, 0)) AS BIGINT) AS addresses
FROM steps GROUP BY province
"""

COMPACT_RULE_FILE_SQL = f"""
WITH {_RULES_SQL},
steps AS (SELECT *, coalesce(lo - lag(hi) OVER (PARTITION BY province ORDER BY lo) > 1, false)::INT AS gap FROM rules),
runs AS (SELECT *, sum(gap) OVER (PARTITION BY province ORDER BY lo) AS run FROM steps)
SELECT min(lo) AS lo, max(hi) AS hi, province FROM runs GROUP BY province, run
"""

CUSTOMER_RANGE_HITS_SQL = """
WITH m AS (SELECT count(*) AS m FROM customer),
r AS (SELECT c_custkey * 262144 AS lo, c_custkey * 262144 + 199999 AS hi, n_name AS province
      FROM customer JOIN nation ON c_nationkey = n_nationkey),
a AS (SELECT CAST((CAST(event_id AS HUGEINT) * 2654435761) % (m.m * 262144) AS BIGINT) AS ip FROM events, m)
SELECT r.province AS location, count(*) AS hits FROM a LEFT JOIN r ON a.ip BETWEEN r.lo AND r.hi GROUP BY 1
"""
