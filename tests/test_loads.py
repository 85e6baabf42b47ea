"""The daily loads: appending twice doubles the stored rows; the merge is
idempotent and keeps every other date."""

import datetime as dt

from pyspark.sql import functions as F

from loglens.plans import cdn

from .compare import assert_same


def test_upsert_is_idempotent(spark, sf01, tmp_path):
    log = spark.read.parquet(f"{sf01}/cdn_log.parquet")
    rules = spark.read.parquet(f"{sf01}/ip_rules.parquet")
    store = str(tmp_path / "store")
    seed = spark.read.parquet(f"{sf01}/location_info.parquet").select(
        "location", F.col("counts").cast("bigint"), "cdn_date")
    extra = spark.createDataFrame([("旧省", 5, dt.date(2026, 12, 8))], "location string, counts bigint, cdn_date date")
    seed.unionByName(extra).write.partitionBy("cdn_date").parquet(store)
    once = sorted(map(tuple, cdn.hits_by_region_upsert(log, rules, store, cdn.LOAD_DATE).collect()), key=repr)
    twice = sorted(map(tuple, cdn.hits_by_region_upsert(log, rules, store, cdn.LOAD_DATE).collect()), key=repr)
    assert once == twice
    assert_same(cdn.read_store(spark, store), sf01, cdn.HITS_BY_REGION_UPSERT_SQL)


def test_upsert_without_valid_lines_clears_the_date(spark, sf01, tmp_path):
    log = spark.read.parquet(f"{sf01}/cdn_log.parquet").limit(500)
    rules = spark.read.parquet(f"{sf01}/ip_rules.parquet")
    store, aside = str(tmp_path / "store"), str(tmp_path / "aside")
    assert cdn.hits_by_region_upsert(log, rules, store, cdn.LOAD_DATE, aside).count() > 0
    bad = log.withColumn("line", F.lit("no client"))
    for _ in range(2):
        assert cdn.hits_by_region_upsert(bad, rules, store, cdn.LOAD_DATE, aside).count() == 0
    assert spark.read.parquet(aside).count() == 500
