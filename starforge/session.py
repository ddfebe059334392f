"""Session helpers: the shared work folder and lineage cuts.

Jobs that stage data, keep streaming progress or cut long lineages write under
the folder the cluster names in `spark.checkpoint.dir`. Only a local session
without that setting gets a private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, set up for local sessions only when unset."""
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(folder)
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder that every executor shares")
    folder = tempfile.mkdtemp(prefix="starforge-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def shared_root(spark: SparkSession) -> str:
    """The shared folder as configured, the same for every session of a cluster.

    Spark keeps a session's own checkpoints in a new folder below it.
    """
    return (spark.conf.get("spark.checkpoint.dir", None) or shared_folder(spark)).rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, not yet existing folder under the shared folder for one run's output."""
    return f"{shared_folder(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize `df` in the shared checkpoint folder and drop its lineage.

    A reliable checkpoint survives the loss of the executors that computed it.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def estimated_bytes(df: DataFrame) -> int:
    """Spark's estimate of a table's size, for files their size on disk. Runs no job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def staged(df: DataFrame, purpose: str = "staged", **options: str | int) -> DataFrame:
    """Write `df` once under the shared folder, with the writer's `options`, and read it back.

    Unlike a checkpoint, the written files tell the planner their size, so a small table is
    broadcast in later joins without a size limit in this library.
    """
    folder = new_run_folder(df.sparkSession, purpose)
    df.write.options(**options).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


# Settings a job of this library works best with. They are applied only where the
# cluster's own configuration leaves them unset.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    # Small dimensions are checkpointed per job; remove those files once nothing uses them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "starforge") -> SparkSession:
    """The running session as it is, or a new one with the recommended settings wherever the
    submitted configuration is silent."""
    from pyspark import SparkConf

    running = SparkSession.getActiveSession()
    if running is not None:
        return running
    submitted = SparkConf()
    builder = SparkSession.builder.appName(app_name)
    for key, value in RECOMMENDED_SETTINGS.items():
        if not submitted.contains(key):
            builder = builder.config(key, value)
    return builder.getOrCreate()
