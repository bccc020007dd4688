"""Shared working folders for written tables, models and stream checkpoints.

Jobs that must cut lineage or keep intermediate results write them under the
folder the cluster names in ``spark.checkpoint.dir``, which is shared by all
executors. Nothing is written to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; an error when none is configured."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a folder shared by all executors"
        )
    return base.rstrip("/")


def new_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder below the shared root for one run of a job."""
    return f"{shared_root(spark)}/strideframe/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a path exists on the file system Spark uses for it."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    """True when a path is a directory on the file system Spark uses for it."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def stored_bytes(df: DataFrame, probes: int = 20) -> int:
    """About how many bytes the files below a frame take; 0 for frames that are not read from files.

    Only the lengths of some ``probes`` files are looked up, however many there are.
    """
    jvm, conf = df.sparkSession._jvm, df.sparkSession.sparkContext._jsc.hadoopConfiguration()
    files = sorted(df.inputFiles())
    probed = files[::max(1, len(files) // probes)]
    paths = [jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(f)) for f in probed]
    lengths = [p.getFileSystem(conf).getFileStatus(p).getLen() for p in paths]
    return sum(lengths) * len(files) // max(1, len(probed))
