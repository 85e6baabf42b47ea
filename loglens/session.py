"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "loglens",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution on, the UI off and the RocksDB
    state store for streams (state lives off the JVM heap, so large stream
    state does not pressure executors' garbage collection).

    On a cluster leave ``master`` unset so the launcher decides.
    """
    builder = (SparkSession.builder.appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs put checkpoints, stream state and written tables under it, so it must
    be on storage that every executor and the driver can reach. When nothing
    is set and the session runs in local mode (one machine, where a local
    folder is shared by every task), a new temporary folder is used; on a
    cluster an unset folder is an error.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a shared folder before running jobs")
        path = tempfile.mkdtemp(prefix="loglens-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` materialized by a reliable checkpoint under the shared folder,
    which cuts its lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared folder for one job run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


class RoundTables:
    """The tables of an iterative job, one written per round.

    A table on shared storage cuts the lineage, survives lost executors and
    gives the next round's plan true sizes. (A checkpointed DataFrame keeps
    the size estimate of the joins that made it, which multiplies from round
    to round.) Writing a round deletes the round before the last one, so the
    job holds two at most; the final table stays for whoever reads the result.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = new_work_dir(spark, name)
        self.written = 0

    def save(self, df: DataFrame) -> DataFrame:
        path = f"{self.root}/{self.written}"
        df.write.parquet(path)
        if self.written >= 2:
            self._delete(f"{self.root}/{self.written - 2}")
        self.written += 1
        return self.spark.read.schema(df.schema).parquet(path)

    def _delete(self, path: str) -> None:
        target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)
