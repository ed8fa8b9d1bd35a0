"""The shared work area: where jobs keep the tables and checkpoints they create.

Everything a job writes for later stages (stream checkpoints, raw and summary
tables of a run, lineage cuts) goes under the folder the cluster names in
`spark.checkpoint.dir`, which on a cluster is shared storage that outlives any
executor. Only a local session without that setting gets a fresh temporary
folder of its own, which is then also registered as its checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_SETTING = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; local sessions get one if unset."""
    root = spark.conf.get(_SETTING, None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {_SETTING} to a folder on shared storage; jobs keep their tables and checkpoints there"
        )
    root = tempfile.mkdtemp(prefix="changestream-")
    sc.setCheckpointDir(root)
    return root


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A new, empty folder for one run of a job, under the shared root."""
    return f"{shared_root(spark)}/changestream-runs/{label}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether `path` exists, on whatever file system its scheme names."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))
