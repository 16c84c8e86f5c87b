"""Session and storage helpers shared by every job."""

from __future__ import annotations

import pickle
import re
import sys
import tempfile
import uuid
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "churnwise", master: str | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run
    time, and splits skewed join partitions (hot customer keys).  On a cluster
    the master and resources come from ``spark-submit``; ``master`` is only for
    local runs.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written intermediate tables.

    It is the folder the cluster names in ``spark.checkpoint.dir``, or the one
    the session was given with ``setCheckpointDir``.  A fresh local folder is
    created only for a local master, where every task runs on this machine; a
    cluster without the setting is refused, since its executors would each
    write to a disk that the others cannot read.
    """
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not path:
        if not re.match(r"local(\[[^\]]*\])?$", context.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        path = tempfile.mkdtemp(prefix="churnwise-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(path)
    return path.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, with its lineage cut."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the shared folder and read back.

    Like a checkpoint it survives lost executors; unlike one it is compressed,
    prunes columns and tells the planner its size.
    """
    path = job_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def job_dir(spark: SparkSession, name: str, fresh: bool = True) -> str:
    """A folder under the shared folder for one job's outputs.

    With ``fresh`` a new, unique sub-folder is returned so that concurrent or
    repeated runs never see each other's files.
    """
    base = f"{shared_dir(spark)}/churnwise/{name}"
    if fresh:
        base = f"{base}/{uuid.uuid4().hex}"
    return base


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Whether a write to this folder has finished."""
    mark = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
    return mark.getFileSystem(spark._jsc.hadoopConfiguration()).exists(mark)


def spread(df):
    """Spread a batch input over the cluster's cores when its scan is coarser.

    Few large row groups give few scan tasks; for CPU-heavy per-row work
    (JSON parsing) a round-robin repartition is cheaper than idle cores.
    With many input splits (the usual case at scale) nothing changes.
    """
    if df.isStreaming:
        return df
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        parts = df.rdd.getNumPartitions()
    except Exception:
        return df
    return df.repartition(cores) if parts < cores else df


def send_to_tasks(spark: SparkSession, value: object) -> Callable[[], object]:
    """Broadcast a bounded value; the returned function reads it within a task.

    Its classes travel with it, so executors need not have this package.
    """
    sent = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: pickle.loads(sent.value)


def ship_by_value(module) -> None:
    """Pickle ``module``'s functions and classes by value into Python tasks.

    Tasks then run without the package installed on the executors (no
    ``--py-files`` needed); only NumPy and pandas must be present there.
    """
    try:
        cloudpickle.register_pickle_by_value(module)
    except ValueError:
        pass


# Classes that are sent to tasks use these helpers.
ship_by_value(sys.modules[__name__])
