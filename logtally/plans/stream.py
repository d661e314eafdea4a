"""Streaming jobs run over a data folder's recorded topics.

Each function starts the job's queries on a file-backed copy of the topic
(the same seven columns a Kafka source yields), lets them consume all of it
in bounded micro-batches, and returns the job's output table read back.  In
production the same ``logtally.streaming.jobs`` starters take a Kafka
stream and a processing-time trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtally.operators.metrics import FILE_ORDER
from logtally.operators.parsing import parse_access_lines
from logtally.operators.topic_io import DEFAULT_KEY
from logtally.plans.tables import table
from logtally.session import new_work_dir, prepare_session, table_stream_path
from logtally.sources.log_folder import LINE_SCHEMA, drop_redelivered
from logtally.sources.topic import ACCESS_TOPIC, GEO_TOPIC, TOPIC_RECORD_SCHEMA, stream_topic
from logtally.streaming import jobs as J
from logtally.streaming.state_table import read_current


def _topic_stream(
    spark: SparkSession, folder: str, name: str, topic: str, files_per_batch: int | None = None
) -> DataFrame:
    """A recorded topic as a stream; a micro-batch takes all that is there unless told otherwise."""
    return stream_topic(
        spark,
        table_stream_path(folder, name),
        [topic],
        fmt="parquet",
        starting="earliest",
        options={"maxFilesPerTrigger": str(files_per_batch)} if files_per_batch else None,
    )


def topic_stream_source_job(spark: SparkSession, folder: str) -> DataFrame:
    """Subscribe from the earliest offset and deliver every record unchanged."""
    out = new_work_dir(spark, "topic_copy")
    records = _topic_stream(spark, folder, "access_records", ACCESS_TOPIC)
    q = (
        records.writeStream.format("parquet")
        .option("path", f"{out}/records")
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(**J.available_now())
        .start()
    )
    J.finish([q])
    return spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(f"{out}/records")


def running_visits_by_ip_job(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming all-time visits per address, read back from its state table."""
    J.use_state_store(spark)
    folders = J.JobFolders(new_work_dir(spark, "visits_by_ip"))
    lines = J.access_lines(_topic_stream(spark, folder, "access_records", ACCESS_TOPIC))
    J.finish(J.start_visits_by_ip(lines, folders, trigger=J.available_now()))
    return read_current(spark, folders.table, ["ip"])


def last_seen_by_ip_job(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming last-seen per address with its per-batch text archive."""
    J.use_state_store(spark)
    folders = J.JobFolders(new_work_dir(spark, "last_seen_by_ip"))
    lines = J.access_lines(_topic_stream(spark, folder, "access_records", ACCESS_TOPIC))
    J.finish(J.start_last_seen_by_ip(lines, folders, trigger=J.available_now()))
    return read_current(spark, folders.table, ["ip"])


def running_visits_by_country_job(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming all-time events per (bucket, country)."""
    prepare_session(spark)
    J.use_state_store(spark)
    folders = J.JobFolders(new_work_dir(spark, "visits_by_country"))
    events = J.geo_events(_topic_stream(spark, folder, "geo_records", GEO_TOPIC))
    J.finish(J.start_visits_by_country(events, folders, trigger=J.available_now()))
    return read_current(spark, folders.table, ["bucket", "country"])


def visitor_profile_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming visits and last-seen per address kept by one aggregate.

    Update mode cannot join two streaming aggregates, so both metrics come
    from a single grouped aggregate; the result equals the full outer join of
    the two stored tables.
    """
    J.use_state_store(spark)
    folders = J.JobFolders(new_work_dir(spark, "visitor_profile"))
    lines = J.access_lines(_topic_stream(spark, folder, "access_records", ACCESS_TOPIC))
    J.finish(J.start_visitor_profile(lines, folders, trigger=J.available_now()))
    return read_current(spark, folders.table, ["ip"]).select("ip", "visits", "last_timestamp")


def live_visitor_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """The stored visitor table, continued by a stream over the access topic."""
    folders = J.JobFolders(new_work_dir(spark, "live_visitor_table"))
    lines = J.access_lines(_topic_stream(spark, folder, "access_records", ACCESS_TOPIC))
    cells = table(spark, folder, "visitor_cells")
    J.finish(J.start_live_visitor_table(lines, cells, folders, trigger=J.available_now()))
    return read_current(spark, folders.table, ["ip"]).select("ip", "visits", "last_timestamp")


def live_country_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """The stored per-bucket country table, continued by a stream over the geo topic."""
    folders = J.JobFolders(new_work_dir(spark, "live_country_table"))
    events = J.geo_events(_topic_stream(spark, folder, "geo_records", GEO_TOPIC))
    cells = table(spark, folder, "country_cells")
    J.finish(J.start_live_country_table(events, cells, folders, trigger=J.available_now()))
    return read_current(spark, folders.table, ["bucket", "country"]).select("bucket", "country", "visits")


def micro_batch_trigger_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cut both topics into processing-time batches (1 s and 20 s) and record them.

    Returns one row per (stream, batch) with the number of records it took;
    per stream the batches are disjoint and sum to the topic's records.
    """
    out = new_work_dir(spark, "batches")
    access = _topic_stream(spark, folder, "access_records", ACCESS_TOPIC)
    geo = _topic_stream(spark, folder, "geo_records", GEO_TOPIC)
    queries = [
        J.start_batch_monitor(access, f"{out}/access", f"{out}/_cp/access",
                              seconds=J.VISITS_INTERVAL, stream="access"),
        J.start_batch_monitor(geo, f"{out}/geo", f"{out}/_cp/geo",
                              seconds=J.COUNTRY_INTERVAL, stream="geo"),
    ]
    J.drain(queries)
    return spark.read.parquet(f"{out}/access").unionByName(spark.read.parquet(f"{out}/geo")).select(
        "stream", "batch_id", "batch_time", "records"
    )


def _delivered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered log lines as a stream, each (path, line_no) once."""
    J.use_state_store(spark)
    return drop_redelivered(
        spark.readStream.schema(LINE_SCHEMA).parquet(table_stream_path(folder, "log_files"))
    )


def topic_publish_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ship every delivered log line to the access topic under the constant key.

    A file delivered twice is published once; the checkpoint records what was
    shipped, so a restart republishes nothing.
    """
    out = new_work_dir(spark, "shipper")
    q = J.start_log_shipper(
        _delivered_lines(spark, folder), f"{out}/topic", f"{out}/_checkpoint",
        key=DEFAULT_KEY, fmt="parquet", trigger=J.available_now(),
    )
    J.finish([q])
    return spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(f"{out}/topic").select("key", "value")


def log_file_source_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered log line once, taken by a checkpointed stream."""
    out = new_work_dir(spark, "log_lines")
    q = (
        _delivered_lines(spark, folder).writeStream.format("parquet")
        .option("path", f"{out}/lines")
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(**J.available_now())
        .start()
    )
    J.finish([q])
    return spark.read.schema(LINE_SCHEMA).parquet(f"{out}/lines")


def running_visits_by_ip_from_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming all-time visits per address over delivered log lines."""
    J.use_state_store(spark)
    folders = J.JobFolders(new_work_dir(spark, "file_visits_by_ip"))
    lines = parse_access_lines(_delivered_lines(spark, folder))
    J.finish(J.start_visits_by_ip(lines, folders, trigger=J.available_now()))
    return read_current(spark, folders.table, ["ip"])


def last_seen_by_ip_from_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming last-seen per address over delivered log lines in file write order."""
    J.use_state_store(spark)
    folders = J.JobFolders(new_work_dir(spark, "file_last_seen_by_ip"))
    lines = parse_access_lines(_delivered_lines(spark, folder))
    J.finish(
        J.start_last_seen_by_ip(
            lines, folders, order=FILE_ORDER, archive=False, trigger=J.available_now()
        )
    )
    return read_current(spark, folders.table, ["ip"])
