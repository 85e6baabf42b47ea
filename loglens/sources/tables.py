"""Stored Parquet tables, one file or folder per table under a common folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Reads table ``name`` from ``tables_dir``; column pruning and filters
    reach the Parquet scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a table is a folder of files, on any storage that Spark reads."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(target).isDirectory()
