"""Session settings and shared work folders.

The jobs read two runtime settings from the session they are given:

* ``spark.sql.variant.allowDuplicateKeys`` must be true so that a JSON object
  with a repeated member parses, keeping the last value (the upstream geo
  producer sometimes writes ``country_name`` twice).
* ``spark.checkpoint.dir`` names the shared folder (HDFS, S3, ...) where
  streaming checkpoints, state tables and persisted cell tables live.  A
  cluster must set it; only a local session gets a private folder when it
  is unset.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings every job relies on."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """Root folder for checkpoints and written tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint dir).  On a
    local session with neither set, a private folder is created and registered
    as the checkpoint dir; on a cluster a missing setting is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} must name a shared folder on a cluster"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="logtally-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the work root for one run."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(sf_dir: str, name: str) -> str:
    """Path of one Parquet table in a folder of tables."""
    return os.path.join(sf_dir, f"{name}.parquet")


def table_stream_path(sf_dir: str, name: str) -> str:
    """A glob naming exactly one table, usable by a file stream source.

    Spark's file stream source needs a directory or a glob; the braces make a
    single-file table a one-element glob.
    """
    return os.path.join(sf_dir, "{" + f"{name}.parquet" + "}")
