"""Set aside records a job cannot process, with the reason why.

A bad record never stops a job by default: it goes to a quarantine table and
the job carries on with the rest.  ``on_error="fail"`` restores the strict
behaviour and stops the job at the first bad record instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

QUARANTINE = "quarantine"
FAIL = "fail"

# Rule names used when quarantined records are counted.
RULE_VISITS = "visits"
RULE_LAST_SEEN = "last_seen"
RULE_COUNTRY = "country"


def usable(parsed: DataFrame, reason: str, on_error: str = QUARANTINE) -> DataFrame:
    """Rows whose ``reason`` is null; with ``fail``, a bad row raises instead."""
    if on_error == QUARANTINE:
        return parsed.filter(F.col(reason).isNull())
    if on_error == FAIL:
        guard = F.when(
            F.col(reason).isNotNull(),
            F.raise_error(F.concat(F.lit("bad record: "), F.col(reason))),
        ).otherwise(F.lit(True))
        return parsed.filter(guard)
    raise ValueError(f"on_error must be {QUARANTINE!r} or {FAIL!r}, got {on_error!r}")


def malformed_access_lines(parsed: DataFrame) -> DataFrame:
    """Access records bad under the count or the last-seen rule.

    A row is bad for last-seen whenever it is bad for counting, so the
    last-seen reason selects the rows; both reasons are reported.
    """
    return parsed.filter(F.col("reason_last_seen").isNotNull()).select(
        "partition",
        F.col("seq").alias("offset"),
        "line",
        "ip",
        "ts_text",
        "reason_count",
        "reason_last_seen",
    )


def malformed_geo_events(parsed: DataFrame) -> DataFrame:
    """Geo events with the first failing rule as ``reason``."""
    return parsed.filter(F.col("reason").isNotNull()).select(
        "partition", "offset", "line", "reason"
    )


def _rules(count: str, last_seen: str) -> Column:
    """Each row once per access rule, with that rule's ``reason``.

    Both rules come from one aggregate: a filter on either would be pushed below it and scan twice.
    """
    return F.inline(
        F.array(
            F.struct(F.lit(RULE_VISITS).alias("rule"), F.col(count).alias("reason")),
            F.struct(F.lit(RULE_LAST_SEEN).alias("rule"), F.col(last_seen).alias("reason")),
        )
    )


def reason_counts(parsed_access: DataFrame, parsed_geo: DataFrame) -> DataFrame:
    """Quarantined records per (rule, reason), for monitoring.

    Each source is aggregated map-side down to a handful of rows before the
    two are combined, so the cost is one scan of each source.
    """
    access = (
        parsed_access.filter(F.col("reason_last_seen").isNotNull())
        .groupBy("reason_count", "reason_last_seen")
        .agg(F.count(F.lit(1)).alias("records"))
    )
    access = access.select("records", _rules("reason_count", "reason_last_seen"))
    access = access.where("reason is not null").select("rule", "reason", "records")
    country = (
        parsed_geo.filter(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("records"))
        .select(F.lit(RULE_COUNTRY).alias("rule"), "reason", "records")
    )
    return (
        access.unionByName(country)
        .groupBy("rule", "reason")
        .agg(F.sum("records").cast("bigint").alias("records"))
    )


def batch_reason_counts(
    parsed_access: DataFrame, parsed_geo: DataFrame, access_batch: Column, geo_batch: Column
) -> DataFrame:
    """Quarantined records per (rule, batch, reason), beside the number of all records in the batch.

    ``access_batch`` and ``geo_batch`` give a record's batch.  One scan of each source
    counts its records by batch and reasons, good ones included; a batch then has a
    handful of rows, from which both numbers follow.
    """
    access = (
        parsed_access.groupBy(access_batch.alias("batch_start"), "reason_count", "reason_last_seen")
        .agg(F.count(F.lit(1)).alias("records"))
        .withColumn("batch_records", _size_of_batch())
        .select("batch_start", "records", "batch_records", _rules("reason_count", "reason_last_seen"))
    )
    geo = (
        parsed_geo.groupBy(geo_batch.alias("batch_start"), "reason")
        .agg(F.count(F.lit(1)).alias("records"))
        .withColumn("batch_records", _size_of_batch())
        .select("batch_start", "records", "batch_records", F.lit(RULE_COUNTRY).alias("rule"), "reason")
    )
    return (
        access.unionByName(geo)
        .where("reason is not null")
        .groupBy("rule", "batch_start", "reason")
        .agg(F.sum("records").cast("bigint").alias("records"), F.max("batch_records").alias("batch_records"))
    )


def _size_of_batch() -> Column:
    return F.sum("records").over(Window.partitionBy("batch_start"))
