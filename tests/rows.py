"""Small hand-built inputs shaped like the real tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from logtally.sources.topic import TOPIC_RECORD_SCHEMA

T0 = dt.datetime(2026, 11, 1, 0, 0, 0)


def topic_records(
    spark: SparkSession,
    values: list[str | bytes | None],
    *,
    topic: str = "Kafka-Testing",
    partition: int = 0,
    start_offset: int = 0,
    seconds: list[float] | None = None,
    key: bytes | None = b"Key",
) -> DataFrame:
    """One record per value, offsets and record times rising with position."""
    rows = []
    for i, v in enumerate(values):
        value = v.encode("utf-8") if isinstance(v, str) else v
        t = T0 + dt.timedelta(seconds=seconds[i] if seconds else i)
        rows.append((key, value, topic, partition, start_offset + i, t, 0))
    return spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)


def access_line(ip: str, ts: str = "01/Nov/2026:10:00:00", zone: str = "+0000") -> str:
    return f'{ip} - - [{ts} {zone}] "GET /index.html HTTP/1.1" 200 512 "-" "curl/8.5.0"'
