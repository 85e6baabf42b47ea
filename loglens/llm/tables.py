"""Joins to tables whose size is checked before they are broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..session import checkpointed, new_work_dir

BROADCAST_ROWS = 500_000


def join_checked(left: DataFrame, right: DataFrame, on: str, how: str = "left",
                 broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``left`` joined to a narrow table, which is broadcast only if it has at
    most ``broadcast_rows`` rows. A larger one takes the ordinary join, whose
    skewed partitions adaptive execution splits."""
    right = checkpointed(right)
    return left.join(F.broadcast(right) if right.count() <= broadcast_rows else right, on, how)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back, for a table that is
    read several times: readers get their columns only, and nothing is redone."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def schema_with(df: DataFrame, fields: str) -> StructType:
    """The schema of ``df`` with more fields, given as ``name type, ...``."""
    return StructType([*df.schema.fields, *StructType.fromDDL(fields).fields])
