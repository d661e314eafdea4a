"""Rendering and publishing topic records.

Publishing writes ``key`` and ``value`` bytes to a topic.  The key is a
choice: the constant ``Key`` sends every record to one partition, which keeps
them in order but serialises the topic; keying by client address spreads the
records over all partitions while keeping each address's records in order.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.functions.access_log import client_ip, decode_text
from logtally.sources.topic import ACCESS_TOPIC, KAFKA

# Key written by the log shipper unless told otherwise.
DEFAULT_KEY = "Key"
# Given instead of a constant text, this keys each record by its line's client address.
KEY_BY_ADDRESS = None


def dump_messages(records: DataFrame) -> DataFrame:
    """``Received message: (<key>, <value>) at offset <n>`` per record; null shows as ``null``."""
    key = F.coalesce(decode_text("key"), F.lit("null"))
    value = F.coalesce(decode_text("value"), F.lit("null"))
    message = F.concat(
        F.lit("Received message: ("), key, F.lit(", "), value,
        F.lit(") at offset "), F.col("offset").cast("string"),
    )
    return records.select("partition", "offset", message.alias("message"))


def write_dump(messages: DataFrame, path: str | None = None) -> None:
    """Write rendered messages as text, or print them when no path is given."""
    if path is None:
        messages.select("message").show(truncate=False)
    else:
        messages.select("message").write.mode("overwrite").text(path)


def record_key(line: Column | str, key: str | None = DEFAULT_KEY) -> Column:
    """Record key bytes: a constant text, or the line's client address."""
    line_col = F.col(line) if isinstance(line, str) else line
    text = client_ip(line_col) if key is KEY_BY_ADDRESS else F.lit(key)
    return F.encode(text, "UTF-8")


def to_records(lines: DataFrame, key: str | None = DEFAULT_KEY, line: str = "line") -> DataFrame:
    """Topic records ``(key, value)`` for lines, values unchanged as UTF-8 bytes."""
    return lines.select(
        record_key(line, key).alias("key"), F.encode(F.col(line), "UTF-8").alias("value")
    )


def publish_batch(
    records: DataFrame,
    target: str,
    *,
    topic: str = ACCESS_TOPIC,
    fmt: str = KAFKA,
    options: Mapping[str, str] | None = None,
) -> None:
    """Write a bounded table of records to a topic in one job.

    ``target`` is the broker list for Kafka, or the folder of a file-backed
    topic for another format (records are appended with their topic name).
    """
    out = records.withColumn("topic", F.lit(topic))
    if fmt == KAFKA:
        writer = out.write.format(KAFKA).option("kafka.bootstrap.servers", target)
        if options:
            writer = writer.options(**options)
        writer.save()
        return
    writer = out.write.format(fmt).mode("append")
    if options:
        writer = writer.options(**options)
    writer.save(target)
