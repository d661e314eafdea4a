"""Totals that continue from stored ones.

The stored cells enter as rows of their own, next to the records: a stored count
is one row that adds that many visits at once, and a stored timestamp is one that
arrived before every record.  One grouped aggregate over both then gives the table
that goes on from the stored one, also for keys without new records.  A stream
reads the stored rows once and notes them in its checkpoint like any other input,
so they count exactly once however it is cut into batches, stopped or replayed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.functions.cells import count_value
from logtally.operators.cells import visitor_cells_by_row
from logtally.operators.metrics import TOPIC_ARRIVAL, arrival_key


def stored_visitors(cells: DataFrame) -> DataFrame:
    """``ip, visits, unusable, ts_text`` for every row with a count or last-seen cell."""
    return visitor_cells_by_row(cells).select(
        F.col("row_key").alias("ip"), *_stored_count("count_text"), F.col("ts_cell").alias("ts_text")
    )


def stored_countries(cells: DataFrame) -> DataFrame:
    """``bucket, country, visits, unusable`` for every cell."""
    return cells.select(
        F.col("row_key").alias("bucket"), F.col("qualifier").alias("country"), *_stored_count("value")
    )


def _stored_count(text: str) -> list[Column]:
    count = count_value(text)
    return [count.alias("visits"), (F.col(text).isNotNull() & count.isNull()).alias("unusable")]


def _one_visit() -> list[Column]:
    return [F.lit(1).cast("bigint").alias("visits"), F.lit(False).alias("unusable")]


def _totals() -> list[Column]:
    """The sum of visits, and whether there is none because a stored count or the sum is no 64-bit count."""
    total = F.try_sum("visits")
    unusable = F.max("unusable") | (total.isNull() & (F.count("visits") > 0))
    return [F.when(~unusable, total).alias("visits"), unusable.alias("unusable")]


def continued_visitors(
    lines: DataFrame, stored: DataFrame, order: Sequence[str] = TOPIC_ARRIVAL
) -> DataFrame:
    """``ip, visits, unusable, last_timestamp`` over stored visitors and parsed access lines.

    ``visits`` is null where there is neither a stored count nor a line, and where
    ``unusable`` is true.  A stored timestamp stays until a line with one arrives.
    """
    arrival = arrival_key(order)
    kind = lines.select(arrival.alias("arrival")).schema["arrival"].dataType
    never = F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in kind.fields])
    seen = F.when(F.col("reason_last_seen").isNull(), F.col("ts_text"))
    rows = lines.filter(F.col("reason_count").isNull()).select(
        "ip", *_one_visit(), seen.alias("ts_text"), arrival.alias("arrival")
    ).union(stored.select("ip", "visits", "unusable", "ts_text", never.alias("arrival")))
    last = F.max_by("ts_text", F.when(F.col("ts_text").isNotNull(), F.col("arrival")))
    return rows.groupBy("ip").agg(*_totals(), last.alias("last_timestamp"))


def continued_countries(events: DataFrame, stored: DataFrame) -> DataFrame:
    """``bucket, country, visits, unusable`` over stored countries and parsed geo events."""
    rows = events.filter(F.col("reason").isNull()).select(
        F.col("bucket_raw").alias("bucket"), "country", *_one_visit()
    ).union(stored.select("bucket", "country", "visits", "unusable"))
    return rows.groupBy("bucket", "country").agg(*_totals())
