"""Session-derived settings: where jobs keep their work files and how finely
they split data.

Work files (stream checkpoints, sink folders, saved models, lineage cuts) go to
the folder named by ``spark.checkpoint.dir``, which on a cluster must be shared
storage that every executor can reach. Only a local-mode session without that
setting gets a fresh private folder, so tests and laptops work unchanged.
"""

from __future__ import annotations

import re
import sys
import tempfile
import uuid

from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    """Whether driver and executors are one process, as on a laptop."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def work_root(spark: SparkSession) -> str:
    """Return the shared work folder for this session.

    Reads ``spark.checkpoint.dir`` (session conf, then the SparkContext's
    checkpoint dir). When unset and the session is local, creates a private
    folder and registers it as the checkpoint dir; when unset on a cluster,
    raises, because a machine-local folder is invisible to other executors.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None) or spark.sparkContext.getConf().get(_CHECKPOINT_KEY, None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            root = jdir.get()
    if root:
        if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a shared folder (HDFS, S3, ...) before running "
            "jobs that keep work files on a cluster."
        )
    root = tempfile.mkdtemp(prefix="ledgerlens-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the work root for one run of a job."""
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists in the file system that Spark resolves it to."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle width; operators that pick an explicit partition
    count (range partitioning for exact ranks) use it so one setting sizes all
    shuffles for the cluster."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def ship_by_value(module: str) -> None:
    """Send the functions of ``module`` to executors inside the tasks, so the
    package need not be installed there."""
    register_pickle_by_value(sys.modules[module])
