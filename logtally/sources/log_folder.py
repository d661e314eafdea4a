"""Rotated access-log files as a source of lines.

Web servers rotate ``access.log`` into ``access.log.1``, ``access.log.2.gz``
and so on.  A rotated file is complete, so it is read whole, once.  Each line
gets its file path, its 1-based line number and the file's modification
time: together these identify the line and order it in write order, which
stands in for arrival order when there are no topic offsets.

Lines end at ``\\n`` only, so carriage returns stay part of the line.  Batch and
streaming reads both split large files across tasks, so a file may be of any
size.  Line numbers come from counting the lines of each split: a running sum of
the counts of a file's earlier splits is the number of lines before the split.
A stream cannot run that sum itself, so ``land_log_lines`` numbers the lines of each
micro-batch as it stores them.  A streaming read remembers every file it has taken
in its checkpoint, so a restart reads no file twice and later appends to a file
already read are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

LINE_COLUMNS = ["path", "line_no", "line", "modified"]
LINE_SCHEMA = "path string, line_no bigint, line string, modified timestamp"


def _split_lines(reader: DataFrame) -> DataFrame:
    return reader.select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("modified"),
        F.col("_metadata.file_block_start").alias("block"),
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """``path, line_no, line, modified`` of whole files that were read in splits.

    A line's place within its split comes from its position in the task that read it.
    Only the per-split counts are aggregated and joined back, never the lines themselves.
    """
    w = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    raw = lines.withColumn("_pos", F.monotonically_increasing_id())
    splits = (
        raw.groupBy("path", "block")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
        .select("path", "block", "_first", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_before"))
    )
    return raw.join(splits, ["path", "block"]).select(
        "path",
        (F.col("_before") + F.col("_pos") - F.col("_first") + 1).cast("bigint").alias("line_no"),
        "line",
        "modified",
    )


def read_log_folder(spark: SparkSession, folder: str) -> DataFrame:
    """All lines of the files in ``folder`` as a batch DataFrame, large files spread over many tasks."""
    return number_lines(_split_lines(spark.read.text(folder, lineSep="\n")))


def stream_log_folder(
    spark: SparkSession, folder: str, *, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The lines of new complete files in ``folder`` as a stream: ``line, path, modified, block``.

    Files are taken oldest first by modification time; ``max_files_per_trigger``
    bounds how many a micro-batch takes.  ``block`` is where a line's split starts.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _split_lines(reader.text(folder, lineSep="\n"))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (path, line_no): a file delivered twice counts once.

    The aggregation combines copies inside each map task before the shuffle,
    so a file repeated many times costs no more shuffle than a single copy.
    """
    return lines.dropDuplicates(["path", "line_no"])


def drop_redelivered(lines: DataFrame) -> DataFrame:
    """One row per (path, line_no) on a stream of delivered lines.

    A delivery table can hold a file twice, however far apart.  The state keeps an
    entry per line, in the state store; a watermark would bound it, but Spark also
    drops every row older than the watermark, so old files that arrive late would
    be lost.  A folder source needs none of this: it never reads a path twice.
    """
    return lines.dropDuplicates(["path", "line_no"])
