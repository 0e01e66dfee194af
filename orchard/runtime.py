"""Where jobs keep intermediate and stored results.

Jobs that cut lineage (checkpoints), store models or write result tables put
them under the folder named by ``spark.checkpoint.dir``: on a cluster it is a
shared, fault-tolerant location, so a lost executor never takes a stored
result with it. The setting is read from the session; only a local session
without one gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and stored tables.

    Uses ``spark.checkpoint.dir`` when set. A local-mode session without it
    gets a fresh temporary folder, which is then recorded in the session so
    that every job of the session uses the same one. A cluster session
    without the setting is an error: a machine-local folder would not
    survive the loss of an executor.
    """
    root = spark.conf.get(_CONF_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
        if root:
            root = os.path.dirname(root.rstrip("/"))
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder (HDFS, S3, ...) "
                "before running jobs that store intermediate results"
            )
        root = tempfile.mkdtemp(prefix="orchard-")
        spark.conf.set(_CONF_KEY, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/rdd-checkpoints")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/{name}/{uuid.uuid4().hex}"


def store_table(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet to ``path`` and return the stored table."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)
