"""A keyed metric table written one micro-batch at a time.

Each micro-batch writes the absolute values of the keys it changed into a
folder of its own, with dynamic partition overwrite.  So:

* the write is proportional to the change, not to the table;
* a replayed batch (after a failure between write and commit) rewrites its
  own folder with the same rows and changes nothing;
* the current table is, per key, the row from the highest ``batch_id``.

Short triggers add a folder per second, so every few batches the current rows
are written as a snapshot, and later batches go below that snapshot::

    upto=-1/table                    the rows that the table starts with
    upto=-1/changes/batch_id=0 ...   batches after them
    upto=99/table                    the rows as of batch 99
    upto=99/changes/batch_id=100 ... batches after that

A reader takes the newest complete snapshot and the batches below it, and
lists no other batch, however long the stream has run.  Nothing is deleted;
replaced snapshots are left to the storage's retention policy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"
_SNAPSHOT = "upto="
_ADAPTIVE = "spark.sql.adaptive.enabled"


def write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows into partition ``batch_id`` of the table at ``path``.

    The number of writers follows the measured size of the rows: a small batch makes one
    file, and a long backlog read as one batch is spread over many tasks.  Streams switch
    adaptive execution off, which does this, so it is on for the write alone.
    """
    conf = rows.sparkSession.conf
    adaptive = conf.get(_ADAPTIVE)
    conf.set(_ADAPTIVE, "true")
    try:
        (
            rows.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
            .hint("rebalance")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH_COLUMN)
            .parquet(path)
        )
    finally:
        conf.set(_ADAPTIVE, adaptive)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Whether a write to ``folder`` has ended well."""
    done = spark._jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS")
    return done.getFileSystem(spark._jsc.hadoopConfiguration()).exists(done)


def _exists(spark: SparkSession, folder: str) -> bool:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


def _snapshot(path: str, upto: int) -> str:
    return f"{path}/{_SNAPSHOT}{upto}"


def latest_snapshot(spark: SparkSession, path: str, before: int | None = None) -> int:
    """The last batch of the newest complete snapshot, below ``before`` if given."""
    root = spark._jvm.org.apache.hadoop.fs.Path(path)
    names = [s.getPath().getName() for s in root.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(root)]
    found = sorted((int(n[len(_SNAPSHOT):]) for n in names if n.startswith(_SNAPSHOT)), reverse=True)
    for upto in found:
        if (before is None or upto < before) and is_complete(spark, f"{_snapshot(path, upto)}/table"):
            return upto
    raise FileNotFoundError(f"no complete snapshot in {path}")


def create_table(rows: DataFrame, path: str) -> None:
    """Start the table with ``rows``; a table that is there already stays as it is."""
    first = f"{_snapshot(path, -1)}/table"
    if not is_complete(rows.sparkSession, first):
        rows.write.mode("overwrite").parquet(first)


def write_changes(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write the rows that a micro-batch changed, below the snapshot before it."""
    upto = latest_snapshot(rows.sparkSession, path, before=batch_id)
    write_batch(rows, f"{_snapshot(path, upto)}/changes", batch_id)


def latest_rows(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key, the values from its highest ``batch_id``."""
    values = [c for c in history.columns if c not in keys and c != BATCH_COLUMN]
    latest = F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_v")
    return history.groupBy(*keys).agg(latest).select(*keys, "_v.*")


def _history(spark: SparkSession, path: str, upto: int) -> DataFrame:
    """A snapshot as one batch, plus the batches below it; no other folder is opened."""
    folder = _snapshot(path, upto)
    base = spark.read.parquet(f"{folder}/table").withColumn(BATCH_COLUMN, F.lit(upto).cast("bigint"))
    if not _exists(spark, f"{folder}/changes"):
        return base
    return base.unionByName(spark.read.schema(base.schema).parquet(f"{folder}/changes"))


def read_current(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The table as of the last written batch."""
    return latest_rows(_history(spark, path, latest_snapshot(spark, path)), keys)


def compact(spark: SparkSession, path: str, keys: Sequence[str], upto: int) -> None:
    """Write the current rows as of batch ``upto`` as a snapshot, unless it is there already.

    Batches after ``upto`` must not have been written yet: they belong below the new snapshot.
    """
    target = f"{_snapshot(path, upto)}/table"
    if not is_complete(spark, target):
        history = _history(spark, path, latest_snapshot(spark, path, before=upto))
        latest_rows(history, keys).write.mode("overwrite").parquet(target)
