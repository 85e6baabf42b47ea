"""How a table is spread over partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A key table with more rows than this is not broadcast.
BROADCAST_KEYS = 100_000


def cluster_by(df: DataFrame, key: str, n: int) -> DataFrame:
    """Hashes rows into exactly ``n`` partitions so that equal keys meet."""
    return df.repartition(n, key)


def with_partition_id(df: DataFrame, name: str = "partition_id") -> DataFrame:
    """Tags each row with the index of the partition holding it."""
    return df.withColumn(name, F.spark_partition_id())


def key_ids(df: DataFrame, key: str, keys: list | None = None, name: str = "partition_id") -> DataFrame:
    """``(_key, name)`` giving the i-th key the id i, from 1: of ``keys``, or of
    the distinct non-null keys of ``df`` in ascending order."""
    if keys is not None:
        key_type = df.schema[key].dataType.simpleString()
        return df.sparkSession.createDataFrame([(k, i + 1) for i, k in enumerate(keys)], f"_key {key_type}, {name} int")
    found = df.where(F.col(key).isNotNull()).select(F.col(key).alias("_key")).distinct()
    return found.select("_key", F.row_number().over(Window.orderBy("_key")).cast("int").alias(name))


def partition_per_key(df: DataFrame, key: str, keys: list | None = None, name: str = "partition_id") -> DataFrame:
    """Gives each of K keys its own partition, 1..K, and puts every other key
    (null included) in partition 0; the result has K + 1 partitions and
    ``name`` holds each row's partition index. See ``key_ids`` for K."""
    ids = key_ids(df, key, keys, name)
    k = ids.count()
    tagged = (df.join(F.broadcast(ids) if k <= BROADCAST_KEYS else ids, F.col(key) == F.col("_key"), "left")
              .drop("_key")
              .withColumn(name, F.coalesce(F.col(name), F.lit(0)).cast("int")))
    return tagged.repartitionById(k + 1, name)
