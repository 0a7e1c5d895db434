"""Where jobs put their output and scratch tables.

Paths come from the session: ``spark.checkpoint.dir`` (the shared folder the
cluster names for reliable checkpoints), else the SQL warehouse directory.
Nothing is written to a machine-local temporary folder: on a cluster the
checkpoint folder must be set.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
        if root.startswith(("file:", "/")) and not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return root.rstrip("/")


def job_output_dir(spark: SparkSession, job: str, source: str) -> str:
    """A stable output folder for a named job over one input folder, under the shared root.

    Results for different inputs never replace each other.
    """
    source = source.rstrip("/")
    digest = hashlib.sha256(source.encode()).hexdigest()[:12]
    return f"{shared_root(spark)}/panelflow/{job}/{digest}"


def scratch_dir(spark: SparkSession, job: str) -> str:
    """A fresh scratch folder for one run of a job, unique to this call."""
    return f"{shared_root(spark)}/panelflow/_scratch/{job}-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """The rows computed once and kept, partition by partition, in the session's shared checkpoint folder."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_root(df.sparkSession))
    return df.checkpoint()


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder that the calling job created itself in this run."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)
