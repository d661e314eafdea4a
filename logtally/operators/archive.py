"""Text archive of ``ip,timestamp`` lines, one folder per batch.

Every batch's usable access lines are written as text under
``<root>/<batch column>=<value>/``.  Rewriting a batch (a retried task or a
replayed micro-batch) replaces that batch's folder and never adds rows; other
batches are untouched.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.access_log import (
    archive_ip,
    archive_timestamp,
    escape_line,
    ip_timestamp_encode,
    unescape_line,
)

# Lines that a task holds at once; a batch with as many is left to Spark's writer.
HELD_LINES = 10_000
NULL_BATCH = "__HIVE_DEFAULT_PARTITION__"


def archive_lines(parsed: DataFrame, *batch: str) -> DataFrame:
    """``value = ip,timestamp`` for each line usable by last-seen, duplicates kept."""
    return parsed.filter(F.col("reason_last_seen").isNull()).select(
        *batch, ip_timestamp_encode("ip", "ts_text").alias("value")
    )


def _address(spark: SparkSession, root: str) -> str | None:
    """The URI of ``root``, or None if tasks reach it only through Spark's own readers and writers."""
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    uri = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toUri().toString()
    try:
        fs.FileSystem.from_uri(uri)
    except (OSError, ValueError, NotImplementedError):
        return None
    return uri


def _rows(batches: list[int | None], values: list[bytes | None], name: str) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(batches, pa.int64()), pa.array(values, pa.binary())], names=[name, "value"])


def _write_new(uri: str, batch: str):
    """Write batches that have no folder yet and lie in one task; give out the lines of all others."""

    def write(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = fs.FileSystem.from_uri(uri)

        def stored(key: int | None, lines: list[bytes | None]) -> bool:
            folder = f"{top}/{batch}={key}"
            if key is None or store.get_file_info(folder).type != fs.FileType.NotFound:
                return False
            store.create_dir(folder)
            with store.open_output_stream(f"{folder}/part-00000.txt") as out:
                out.write(b"".join((line or b"") + b"\n" for line in lines))
            return True

        rows = (row for part in parts for row in zip(*(c.to_pylist() for c in part.columns), strict=True))
        held = None
        for n, (key, group) in enumerate(groupby(rows, itemgetter(0))):
            if held and not stored(*held):
                yield _rows([held[0]] * len(held[1]), held[1], batch)
            lines = [line for _, line in islice(group, HELD_LINES)]
            held = (key, lines)
            # The first batch may have begun in another task.
            if n == 0 or len(lines) == HELD_LINES:
                held = None
                while lines:
                    yield _rows([key] * len(lines), lines, batch)
                    lines = [line for _, line in islice(group, HELD_LINES)]
        # The last one may go on in another task.
        if held:
            yield _rows([held[0]] * len(held[1]), held[1], batch)

    return write


def _by_batch(rows: DataFrame, root: str, batch: str) -> DataFrame:
    """Bring each batch's lines together; write small new batches and keep the lines of all others."""
    spark = rows.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = (
        rows.withColumn("value", F.col("value").cast("binary"))
        .repartitionByRange(parts, batch, "value")
        .sortWithinPartitions(batch)
    )
    uri = _address(spark, root)
    if uri:
        rows = rows.mapInArrow(_write_new(uri, batch), rows.schema)
    return rows.withColumn("value", F.col("value").cast("string"))


def write_archive(lines: DataFrame, root: str, batch: str, *, one_batch: bool = False) -> None:
    """Write archive lines into one folder per value of ``batch``, a whole number.

    Rows are range-partitioned on the batch and then the line text, so a batch
    lands in one or a few files, and a very large batch is split over several
    tasks instead of landing on one.  The partition count is fixed to the
    session's shuffle partitions: left to adaptive execution, a backfill of
    many small batches is coalesced into a single task that then creates
    every batch folder alone.

    A backfill has very many small batches, and Spark's writer takes several
    milliseconds to create and commit each folder.  So tasks themselves write the
    new batches that they hold whole.  Batches that exist, also from a task's lost
    attempt, are replaced by dynamic partition overwrite, as are those that are
    large or split over tasks.  If the write fails, writing the same lines again
    replaces what it left.

    With ``one_batch``, all lines are of the same batch, as in a stream.  Then each
    task writes the lines that it has: nothing is sampled, shuffled or sorted.

    Each value takes one line; line feeds and backslashes in it are escaped.
    """
    rows = lines.select(F.col(batch).cast("bigint").alias(batch), escape_line("value").alias("value"))
    if not one_batch:
        rows = _by_batch(rows, root, batch)
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(batch)
        .text(root)
    )


def read_archive(spark: SparkSession, root: str, batch: str) -> DataFrame:
    """The archived values with their batch, each exactly as it was given to ``write_archive``."""
    return spark.read.text(root, lineSep="\n").select(
        F.col(batch).cast("bigint").alias(batch), unescape_line("value").alias("value")
    )


def read_batches(batches: DataFrame, root: str, batch: str) -> DataFrame:
    """What ``read_archive`` gives for the distinct values of ``batch`` in ``batches``.

    Values that have no folder add nothing.

    Tasks list the folders and read the files, so that the driver never holds a
    list of them all.
    """
    spark = batches.sparkSession
    wanted = batches.select(F.col(batch).cast("bigint").alias(batch)).distinct()
    uri = _address(spark, root)
    if not uri:
        archive = read_archive(spark, root, batch)
        return archive.join(wanted.withColumnRenamed(batch, "_batch"), F.col(batch).eqNullSafe(F.col("_batch")), "left_semi")

    def files(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = fs.FileSystem.from_uri(uri)
        for part in parts:
            found = []
            for key in part.column(0).to_pylist():
                folder = fs.FileSelector(f"{top}/{batch}={NULL_BATCH if key is None else key}", allow_not_found=True)
                found += [(key, f.path.encode()) for f in store.get_file_info(folder) if f.is_file and f.base_name[0] not in "._"]
            yield _rows([k for k, _ in found], [path for _, path in found], batch)

    def values(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(uri)

        def lines() -> Iterator[tuple[int | None, bytes]]:
            for part in parts:
                for key, path in zip(*(c.to_pylist() for c in part.columns), strict=True):
                    with store.open_input_stream(path.decode()) as file:
                        for line in io.BufferedReader(file):
                            yield key, line.removesuffix(b"\n")

        found = lines()
        while some := list(islice(found, HELD_LINES)):
            yield _rows([k for k, _ in some], [line for _, line in some], batch)

    # Dealt out by file, so that a large batch is read by several tasks.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    named = wanted.mapInArrow(files, f"`{batch}` bigint, value binary").repartition(parts, "value")
    read = named.mapInArrow(values, f"`{batch}` bigint, value binary")
    return read.select(batch, unescape_line(F.col("value").cast("string")).alias("value"))


def decode_archive(archive: DataFrame) -> DataFrame:
    """Add ``ip`` and ``ts_text`` decoded from each ``ip,timestamp`` line.

    Trailing commas are dropped, then field 0 is the address and field 1 the
    timestamp; a comma list in the address therefore keeps only its first
    member.
    """
    return archive.select(
        "*", archive_ip("value").alias("ip"), archive_timestamp("value").alias("ts_text")
    )


def last_seen_from_archive(decoded: DataFrame, batch: str = "batch_ms") -> DataFrame:
    """Last-seen per address rebuilt from archive lines.

    The latest batch holding a usable line wins.  Lines inside one batch have
    no order, so the greatest text of that batch is taken to make the result
    deterministic.
    """
    good = decoded.filter(
        (F.col("ip") != "") & F.col("ts_text").isNotNull() & (F.col("ts_text") != "")
    )
    return good.groupBy("ip").agg(
        F.max(batch).alias(batch),
        F.max_by("ts_text", F.struct(batch, "ts_text")).alias("last_timestamp"),
    )
