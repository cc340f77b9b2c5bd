"""Where jobs put the files they write: the shared folder the cluster names
in ``spark.checkpoint.dir``.

Jobs never fall back to a machine-local temporary folder: on a cluster every
executor must see the same files, so the folder has to be configured.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The configured checkpoint folder, without a trailing slash."""
    path = spark.sparkContext.getCheckpointDir()
    if path:
        # getCheckpointDir returns a per-application subfolder; its parent is
        # the configured folder, but the subfolder is just as shared.
        return path.rstrip("/")
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs that write tables need a folder "
            "shared by every executor"
        )
    spark.sparkContext.setCheckpointDir(path)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def unique_name(prefix: str) -> str:
    """A catalog name that no other run in this session uses."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can reach."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)
