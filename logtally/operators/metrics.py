"""The three traffic metrics and their per-batch and combined forms.

* visits per client address: one line is one visit;
* last-seen per address: timestamp text of the line that *arrived* last;
* visits per (time bucket, country).

Each is one grouped aggregate with a partial (map-side) step, so a hot
address or country is combined inside every map task and the shuffle
carries one row per key per task.  The same functions run on batch frames
and, in update mode, on streaming frames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.operators.quarantine import QUARANTINE, usable

# Arrival order of a topic record: record time, then partition, then offset.
TOPIC_ARRIVAL = ("timestamp", "partition", "seq")
# Write order of delivered log lines: file modification time, then path, then line.
FILE_ORDER = ("modified", "path", "line_no")


def arrival_key(order: Sequence[str]) -> Column:
    """A struct that sorts rows in arrival order."""
    return F.struct(*[F.col(c) for c in order])


def visits_by_ip(parsed: DataFrame, *, on_error: str = QUARANTINE) -> DataFrame:
    """Visits per address: every line with a non-empty address counts."""
    return (
        usable(parsed, "reason_count", on_error)
        .groupBy("ip")
        .agg(F.count(F.lit(1)).alias("visits"))
    )


def last_seen_by_ip(
    parsed: DataFrame,
    order: Sequence[str] = TOPIC_ARRIVAL,
    *,
    on_error: str = QUARANTINE,
) -> DataFrame:
    """Timestamp text of each address's last-arriving usable line.

    ``order`` names the columns that give arrival order.  This follows arrival,
    never the greatest text: a late line moves last-seen backwards.
    """
    return (
        usable(parsed, "reason_last_seen", on_error)
        .groupBy("ip")
        .agg(F.max_by("ts_text", arrival_key(order)).alias("last_timestamp"))
    )


def visitor_profile(
    parsed: DataFrame, order: Sequence[str] = TOPIC_ARRIVAL
) -> DataFrame:
    """Visits and last-seen per address from one aggregate.

    Equivalent to a full outer join of the two metrics: an address counts
    whenever it is non-empty, and lines without a timestamp get a null
    arrival key, which ``max_by`` skips.  One shuffle instead of three.
    """
    order_key = F.when(F.col("reason_last_seen").isNull(), arrival_key(order))
    return (
        parsed.filter(F.col("reason_count").isNull())
        .groupBy("ip")
        .agg(
            F.count(F.lit(1)).alias("visits"),
            F.max_by("ts_text", order_key).alias("last_timestamp"),
        )
    )


def join_profile(visits: DataFrame, last_seen: DataFrame) -> DataFrame:
    """Visitor profile from two stored metric tables; either side may be absent."""
    return visits.join(last_seen, "ip", "full_outer").select(
        "ip", "visits", "last_timestamp"
    )


def visits_by_country(parsed: DataFrame, *, on_error: str = QUARANTINE) -> DataFrame:
    """Events per (bucket, country) over events that pass every rule."""
    return (
        usable(parsed, "reason", on_error)
        .groupBy(F.col("bucket_raw").alias("bucket"), "country")
        .agg(F.count(F.lit(1)).alias("visits"))
    )


def batch_start(ts: Column | str, seconds: int) -> Column:
    """Start of the epoch-aligned interval of ``seconds`` holding ``ts``."""
    ts_col = F.col(ts) if isinstance(ts, str) else ts
    width = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts_col) / width) * width)


def batch_visits_by_ip(parsed: DataFrame, batch: Column | str) -> DataFrame:
    """Visits per (batch, address)."""
    b = F.col(batch) if isinstance(batch, str) else batch
    return (
        usable(parsed, "reason_count")
        .groupBy(b, "ip")
        .agg(F.count(F.lit(1)).alias("visits"))
    )


def batch_visits_by_country(parsed: DataFrame, batch: Column | str) -> DataFrame:
    """Events per (batch, bucket, country)."""
    b = F.col(batch) if isinstance(batch, str) else batch
    return (
        usable(parsed, "reason")
        .groupBy(b, F.col("bucket_raw").alias("bucket"), "country")
        .agg(F.count(F.lit(1)).alias("visits"))
    )


def country_wide_row(counts: DataFrame) -> DataFrame:
    """One row per bucket with a map from country to its count.

    A country not seen in the bucket has no entry.  A bucket holds at most
    one entry per country name, so the collected list is bounded by the
    number of distinct names, not by the traffic.
    """
    entries = F.array_sort(F.collect_list(F.struct("country", "visits")))
    return counts.groupBy("bucket").agg(F.map_from_entries(entries).alias("visits"))
