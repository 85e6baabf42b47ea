"""Sources, sinks and the run loop shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def table_stream(spark: SparkSession, folder: str, file_glob: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files of ``folder`` matching ``file_glob`` as a stream, oldest
    file first."""
    reader = (spark.readStream.schema(schema)
              .option("pathGlobFilter", file_glob)
              .option("latestFirst", "false"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def run_available(writer, checkpoint: str, name: str | None = None) -> None:
    """Processes everything available now, then stops."""
    w = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        w = w.queryName(name)
    q = w.start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def batch_writer(output: str, partition_by: list[str] | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch to
    ``output/batch_id=<n>``; a replayed batch overwrites its own folder, so
    retries never duplicate rows."""
    def write(batch: DataFrame, batch_id: int) -> None:
        w = batch.write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(f"{output}/batch_id={batch_id}")
    return write


def running_totals(updates: DataFrame, output: str, checkpoint: str, name: str | None = None) -> None:
    """Runs an update-mode aggregation into ``output`` (see ``batch_writer``)."""
    writer = updates.writeStream.outputMode("update").foreachBatch(batch_writer(output))
    run_available(writer, checkpoint, name)


def latest_totals(spark: SparkSession, output: str, keys: list[str], value: str) -> DataFrame:
    """Each key's value from the latest batch that changed it."""
    rows = spark.read.parquet(output)
    return rows.groupBy(*keys).agg(F.max_by(value, "batch_id").alias(value))
