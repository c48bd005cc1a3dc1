"""Where jobs keep the tables they write.

Jobs write under the shared folder the session names in
``spark.checkpoint.dir``; the same folder backs ``DataFrame.checkpoint``.
Only a local session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """The shared root for job outputs, from ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh temporary folder, which is
    also installed as the checkpoint directory.  A cluster session without it
    is an error: a machine-local folder is not visible to the executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if root is None:
        current = sc.getCheckpointDir()
        if current is not None:
            root = current.rsplit("/", 1)[0]
    if root is None:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running marketflow jobs")
        root = tempfile.mkdtemp(prefix="marketflow-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the work root for one run of a job."""
    path = f"{work_root(spark)}/marketflow/{name}/{uuid.uuid4().hex}"
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(p)
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder this run created itself (never an input or a table)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what a folder holds, on any Hadoop file system; none if it doesn't exist."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(x.getPath().getName() for x in fs.listStatus(p)) if fs.exists(p) else []


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file, on any Hadoop file system."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(p, True).close()
