"""Message-topic sources.

A topic record has Spark's Kafka source schema (``TOPIC_RECORD_SCHEMA``).  In
production the jobs read ``format("kafka")``; any other format name reads a
folder (or glob) of files holding the same seven columns, which is how the
jobs run offline against a recorded copy of a topic.  Both paths produce the
same DataFrame, so every transform downstream is shared.

The Kafka path needs the spark-sql-kafka package on the classpath and is not
exercised by the test suite.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtally.functions.access_log import decode_text

TOPIC_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Topic names used by the shipper and the jobs.
ACCESS_TOPIC = "Kafka-Testing"
GEO_TOPIC = "retail_logs"

KAFKA = "kafka"


def _kafka_options(
    brokers: str, topics: Iterable[str], starting: str
) -> dict[str, str]:
    return {
        "kafka.bootstrap.servers": brokers,
        "subscribe": ",".join(topics),
        "startingOffsets": starting,
        # Offsets live in the query checkpoint; nothing is committed to the broker.
    }


def stream_topic(
    spark: SparkSession,
    source: str,
    topics: Iterable[str] = (ACCESS_TOPIC,),
    *,
    fmt: str = KAFKA,
    starting: str = "latest",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Subscribe to topics as a streaming DataFrame of topic records.

    ``source`` is the broker list for Kafka, or a folder/glob of recorded
    records for a file format.  ``starting`` is ``latest`` (only new records)
    or ``earliest``; a file source always starts at its first file, so it
    accepts only ``earliest``.  Offsets are tracked in the query checkpoint,
    so a restart resumes exactly where the last committed batch ended.
    """
    if starting not in ("latest", "earliest"):
        raise ValueError(f"starting must be 'latest' or 'earliest', got {starting!r}")
    reader = spark.readStream
    if fmt == KAFKA:
        reader = reader.format(KAFKA).options(**_kafka_options(source, topics, starting))
        if options:
            reader = reader.options(**options)
        return reader.load()
    if starting != "earliest":
        raise ValueError("a file-backed topic can only start at 'earliest'")
    reader = reader.format(fmt).schema(TOPIC_RECORD_SCHEMA)
    if options:
        reader = reader.options(**options)
    records = reader.load(source)
    topic_list = list(topics)
    return records.filter(F.col("topic").isin(topic_list)) if topic_list else records


def read_topic(
    spark: SparkSession,
    source: str,
    topics: Iterable[str] = (ACCESS_TOPIC,),
    *,
    fmt: str = KAFKA,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the whole retained topic (or a recorded copy) as a batch DataFrame."""
    if fmt == KAFKA:
        reader = spark.read.format(KAFKA).options(
            **{
                "kafka.bootstrap.servers": source,
                "subscribe": ",".join(topics),
                "startingOffsets": "earliest",
                "endingOffsets": "latest",
            }
        )
        if options:
            reader = reader.options(**options)
        return reader.load()
    reader = spark.read.format(fmt).schema(TOPIC_RECORD_SCHEMA)
    if options:
        reader = reader.options(**options)
    records = reader.load(source)
    topic_list = list(topics)
    return records.filter(F.col("topic").isin(topic_list)) if topic_list else records


def record_value(records: DataFrame) -> DataFrame:
    """Decode each record's value as text and keep its position.

    The key is discarded; ``seq`` is the record offset, the arrival sequence
    within its partition.  ``timestamp`` is kept because arrival order across
    partitions is (timestamp, partition, offset).
    """
    return records.select(
        "partition",
        F.col("offset").alias("seq"),
        "timestamp",
        decode_text("value").alias("line"),
    )
