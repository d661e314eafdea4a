"""Pieces the training-data operators share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.session import new_work_dir, table_path

# The characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
# They are also what bytes.split() splits on, so `text.encode().split()` gives the words of a text.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def written(df: DataFrame, name: str, **options: str) -> DataFrame:
    """The same rows, stored once as Parquet in the shared work folder.

    Later steps read the stored rows instead of recomputing them, also after
    an executor is lost.  ``options`` are those of the Parquet writer.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def computed_once(df: DataFrame) -> DataFrame:
    """The same rows, with every column evaluated once.

    The optimizer would otherwise copy a column's expression into each place
    that reads it, also into lambdas that run once per array element.
    """
    return df.select(F.inline(F.array(F.struct(*[_quoted(c) for c in df.columns]))))


def whole_text(text: str) -> Column:
    """A text column for Arrow: null is an empty text, and bytes that are not UTF-8 are U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(text).cast("string"), F.lit("")))


def sliced(batch: pa.RecordBatch, column: int, size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in row ranges with about ``size`` bytes of text in ``column``, or one longer text."""
    n = pc.binary_length(batch.column(column)).to_numpy(zero_copy_only=False).astype(np.int64)
    edges = [*np.flatnonzero(np.diff((np.cumsum(n) - n) // size, prepend=-1)).tolist(), len(n)]
    for a, b in zip(edges, edges[1:], strict=False):
        yield batch.slice(a, b - a)


def without(df: DataFrame, *names: str) -> list[Column]:
    """The columns of ``df`` apart from ``names``, compared as Spark compares them."""
    dropped = {n.lower() for n in names}
    return [_quoted(c) for c in df.columns if c.lower() not in dropped]


def as_row(df: DataFrame, *names: str) -> Column:
    """The columns of ``df`` apart from ``names`` as one struct, ``_row``.

    An operator that carries the caller's columns like this can add columns of its own
    whose names the caller may have used too; ``_row.*`` gives them back.
    """
    return F.struct(*without(df, *names)).alias("_row")


def _quoted(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")
