"""Loading the input tables of a data folder.

A data folder holds one Parquet table per source: recorded topic records
(``access_records``, ``geo_records``), delivered log lines (``log_files``),
stored metric cells (``visitor_cells``, ``country_cells``) and an older text
archive (``traffic_archive``).  Reads name only the columns they need, so
Parquet prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtally.operators.parsing import parse_access_lines, parse_geo_events
from logtally.session import prepare_session, table_path
from logtally.sources.topic import ACCESS_TOPIC, GEO_TOPIC, read_topic, record_value


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def access_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_topic(spark, table_path(folder, "access_records"), [ACCESS_TOPIC], fmt="parquet")


def geo_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_topic(spark, table_path(folder, "geo_records"), [GEO_TOPIC], fmt="parquet")


def access_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed access lines: partition, seq, timestamp, line, ip, ts_text, reasons."""
    return parse_access_lines(record_value(access_records(spark, folder)))


def geo_events(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed geo events keyed by (partition, offset)."""
    prepare_session(spark)
    lines = record_value(geo_records(spark, folder)).withColumnRenamed("seq", "offset")
    return parse_geo_events(lines)
