"""Plain text files: one row per line in, one line per row out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str, min_partitions: int | None = None) -> DataFrame:
    """One row per line of the text files at ``path`` (a file, folder or glob).

    The column is ``value``. Lines end at a line feed and nothing else, so a
    carriage return stays part of its line. Files
    are split by ``spark.sql.files.maxPartitionBytes``; ``min_partitions``
    only raises the parallelism when asked for.
    """
    df = spark.read.text(path, lineSep="\n")
    if min_partitions and df.rdd.getNumPartitions() < min_partitions:
        df = df.repartition(min_partitions)
    return df


def write_lines(df: DataFrame, path: str, line: Column, sort: list[Column] | None = None) -> None:
    """Writes one text line per row to a new folder ``path``.

    The write fails if ``path`` exists. With ``sort`` the rows are range
    partitioned and sorted, so part files read in name order give the lines in
    order without funnelling the table through one task.
    """
    rows = df.orderBy(*sort) if sort else df
    rows.select(line.alias("value")).write.mode("errorifexists").text(path, lineSep="\n")


def write_files_by_key(df: DataFrame, path: str, key: str, order: str, value: str) -> None:
    """Writes ``value`` lines into one folder per ``key``, in ``order`` order.

    Rows are range-partitioned on ``(key, order)``, so a very large key is
    spread over several tasks; its part files, taken in name order, hold its
    lines in order. Fails if ``path`` exists.
    """
    (df.repartitionByRange(key, order)
       .sortWithinPartitions(key, order)
       .select(key, value)
       .write.mode("errorifexists").partitionBy(key).text(path, lineSep="\n"))
