"""Metric cells: lookup, upsert, counter merge and typed views.

The metric store is a table of cells ``(row_key, qualifier, value)`` with
``(row_key, qualifier)`` unique and every value decimal or timestamp text.
Point reads and writes become joins over whole tables of keys, so a batch
of updates costs one shuffle instead of one round trip per key.

All joins here are equi-joins on the cell key.  Both sides are aggregated or
unique per key first, so no key fans out; Spark's adaptive execution picks a
broadcast only when a side's measured size is under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.functions.cells import count_text, count_value

CELL_KEY = ["row_key", "qualifier"]
CELL_COLUMNS = ["row_key", "qualifier", "value"]

COUNT = "count"
LAST_TIMESTAMP = "last_timestamp"


def _cell_of(qualifier: str) -> F.Column:
    return F.max(F.when(F.col("qualifier") == qualifier, F.col("value")))


def visitor_cells_by_row(cells: DataFrame) -> DataFrame:
    """Per row key: the raw ``count`` and ``last_timestamp`` texts (null if absent)."""
    return (
        cells.filter(F.col("qualifier").isin(COUNT, LAST_TIMESTAMP))
        .groupBy("row_key")
        .agg(
            _cell_of(COUNT).alias("count_text"),
            _cell_of(LAST_TIMESTAMP).alias("ts_cell"),
        )
    )


def visitor_table_from_cells(cells: DataFrame) -> DataFrame:
    """Typed visitor table: one row per row key with a count or last-seen cell."""
    return visitor_cells_by_row(cells).select(
        F.col("row_key").alias("ip"),
        count_value("count_text").alias("visits"),
        F.col("ts_cell").alias("last_timestamp"),
    )


def country_table_from_cells(cells: DataFrame) -> DataFrame:
    """Typed long country table: row key is the bucket, qualifier the country."""
    return cells.select(
        F.col("row_key").alias("bucket"),
        F.col("qualifier").alias("country"),
        count_value("value").alias("visits"),
    )


def metric_lookup(keys: DataFrame, cells: DataFrame, qualifier: str = COUNT) -> DataFrame:
    """Fetch one qualifier's cell for each requested key.

    ``keys`` has one column ``ip`` of distinct keys.  ``value`` is the stored
    text or null; ``row_exists`` tells whether the row has any cell at all.
    One aggregate over the cells answers both questions, so the keys meet
    the cells in a single join.
    """
    rows = cells.groupBy("row_key").agg(_cell_of(qualifier).alias("value"))
    return keys.join(rows, keys["ip"] == rows["row_key"], "left").select(
        keys["ip"], rows["value"], rows["row_key"].isNotNull().alias("row_exists")
    )


def metric_upsert(cells: DataFrame, updates: DataFrame) -> DataFrame:
    """Insert or overwrite cells; every other cell is left as it is.

    ``updates`` holds cells with unique keys.  An update always wins, even when
    its text sorts before the stored one.  Applying the same updates twice
    gives the same table.
    """
    u = updates.select(*CELL_KEY, F.col("value").alias("_new"))
    return cells.join(u, CELL_KEY, "full_outer").select(
        *CELL_KEY, F.coalesce(F.col("_new"), F.col("value")).alias("value")
    )


def _merged(cells: DataFrame, deltas: DataFrame) -> DataFrame:
    d = deltas.select(*CELL_KEY, F.col("delta").cast("bigint").alias("delta"))
    return cells.join(d, CELL_KEY, "full_outer").select(
        *CELL_KEY, "value", "delta", count_value("value").alias("_stored")
    )


def counter_merge(cells: DataFrame, deltas: DataFrame) -> DataFrame:
    """Add count deltas to stored counts; a missing cell counts as zero.

    ``deltas`` has ``row_key, qualifier, delta`` with unique keys.  A stored
    cell that is not a valid count, or whose sum would not fit 64 bits, is left
    unchanged (see ``invalid_counter_cells``).  Merging deltas in two steps equals merging
    their sum, because absent cells start at zero and valid sums stay valid.
    """
    m = _merged(cells, deltas)
    value = (
        F.when(F.col("value").isNull(), count_text(F.col("delta")))
        .when(F.col("delta").isNull(), F.col("value"))
        .otherwise(F.coalesce(count_text(F.try_add("_stored", "delta")), F.col("value")))
    )
    return m.select(*CELL_KEY, value.alias("value"))


def invalid_counter_cells(cells: DataFrame, deltas: DataFrame) -> DataFrame:
    """Cells that received a delta but hold no count, or one too large to add it to."""
    d = deltas.select(*CELL_KEY, F.col("delta").cast("bigint").alias("delta"))
    return cells.join(d.where("delta is not null"), CELL_KEY).filter(
        F.try_add(count_value("value"), "delta").isNull()
    ).select(*CELL_COLUMNS)


def visitor_table_backfill(cells: DataFrame, profile: DataFrame) -> DataFrame:
    """Stored visitor metrics combined with a visitor profile from records.

    ``profile`` has ``ip, visits, last_timestamp``.  visits is the stored count
    plus the profile's visits; an invalid stored count or a sum over 64 bits makes it null, as does
    having neither a count cell nor records.  last_timestamp prefers the
    profile and falls back to the stored cell.
    """
    stored = visitor_cells_by_row(cells)
    j = stored.join(
        profile.withColumnRenamed("ip", "row_key"), "row_key", "full_outer"
    )
    count_cell = F.col("count_text")
    stored_n = count_value(count_cell)
    visits = (
        F.when(count_cell.isNull() & F.col("visits").isNull(), F.lit(None).cast("bigint"))
        .when(count_cell.isNotNull() & stored_n.isNull(), F.lit(None).cast("bigint"))
        .otherwise(F.try_add(F.coalesce(stored_n, F.lit(0)), F.coalesce(F.col("visits"), F.lit(0))))
    )
    return j.select(
        F.col("row_key").alias("ip"),
        visits.alias("visits"),
        F.coalesce(F.col("last_timestamp"), F.col("ts_cell")).alias("last_timestamp"),
    )


def country_table_backfill(cells: DataFrame, counts: DataFrame) -> DataFrame:
    """Stored country counts plus counts from events, per (bucket, country).

    An invalid stored count makes the combined count null.
    """
    stored = cells.select(
        F.col("row_key").alias("bucket"),
        F.col("qualifier").alias("country"),
        F.col("value").alias("_text"),
    )
    j = stored.join(counts, ["bucket", "country"], "full_outer")
    stored_n = count_value("_text")
    visits = F.when(
        F.col("_text").isNotNull() & stored_n.isNull(), F.lit(None).cast("bigint")
    ).otherwise(F.try_add(F.coalesce(stored_n, F.lit(0)), F.coalesce(F.col("visits"), F.lit(0))))
    return j.select("bucket", "country", visits.alias("visits"))


def write_cells(cells: DataFrame, path: str) -> None:
    """Persist a cell table, clustered by row key for pruned point reads."""
    (
        cells.repartitionByRange("row_key")
        .sortWithinPartitions(*CELL_KEY)
        .write.mode("overwrite")
        .parquet(path)
    )


def write_keyed_table(df: DataFrame, path: str, keys: list[str]) -> None:
    """Persist a metric table, range-clustered and sorted by its key."""
    df.repartitionByRange(*keys).sortWithinPartitions(*keys).write.mode(
        "overwrite"
    ).parquet(path)
