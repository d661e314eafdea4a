"""Batch jobs over a data folder.

Every function takes ``(spark, folder)`` and returns a DataFrame over the
whole input.  Jobs whose purpose is to persist a table (cell merges,
backfills, the archive) write it under a fresh folder of the session's
checkpoint root and return the table read back, so the result is what a
reader of the stored table sees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.geo_events import BAD_GEOIP, BAD_JSON
from logtally.operators import archive as AR
from logtally.operators import cells as C
from logtally.operators import metrics as M
from logtally.operators import quarantine as Q
from logtally.operators.topic_io import DEFAULT_KEY, dump_messages, publish_batch, to_records, write_dump
from logtally.plans.tables import access_lines, access_records, geo_events, table
from logtally.session import new_work_dir
from logtally.sources.log_folder import distinct_lines
from logtally.sources.topic import ACCESS_TOPIC, TOPIC_RECORD_SCHEMA, record_value

# -- extraction -------------------------------------------------------------


def record_value_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each access record's value as text with its offset as arrival sequence."""
    return record_value(access_records(spark, folder)).select("partition", "seq", "line")


def client_ip_job(spark: SparkSession, folder: str) -> DataFrame:
    """Client address of every access line."""
    return access_lines(spark, folder).select("partition", "seq", "ip")


def log_timestamp_job(spark: SparkSession, folder: str) -> DataFrame:
    """Timestamp text of every access line."""
    return access_lines(spark, folder).select("partition", "seq", "ts_text")


def ip_timestamp_encode_job(spark: SparkSession, folder: str) -> DataFrame:
    """Archive text ``ip,timestamp`` of every line usable by last-seen."""
    lines = access_lines(spark, folder)
    return AR.archive_lines(lines, "partition", "seq").withColumnRenamed("value", "pair")


def ip_timestamp_decode_job(spark: SparkSession, folder: str) -> DataFrame:
    """The stored text archive split back into address and timestamp."""
    archive = table(spark, folder, "traffic_archive").select("batch_ms", "value")
    return AR.decode_archive(archive)


def geo_json_parse_job(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed structure of every geo event."""
    return geo_events(spark, folder).select(
        "partition", "offset", "doc_ok", "geoip_ok", "bucket_raw", "geoip_json"
    )


def country_or_default_job(spark: SparkSession, folder: str) -> DataFrame:
    """Country of every geo event whose document and geoip object are usable."""
    events = geo_events(spark, folder)
    keep = F.col("reason").isNull() | ~F.col("reason").isin(BAD_JSON, BAD_GEOIP)
    return events.filter(keep).select("partition", "offset", "country")


def time_bucket_key_job(spark: SparkSession, folder: str) -> DataFrame:
    """Time bucket of every geo event that is a JSON object."""
    events = geo_events(spark, folder)
    return events.filter("doc_ok").select(
        "partition", "offset", F.col("bucket_raw").alias("bucket")
    )


# -- quarantine -------------------------------------------------------------


def _quarantine_table(spark: SparkSession, bad: DataFrame, name: str) -> DataFrame:
    out = new_work_dir(spark, name)
    bad.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def malformed_access_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the quarantine table of access records the count or last-seen rule cannot use."""
    return _quarantine_table(spark, Q.malformed_access_lines(access_lines(spark, folder)), "access_quarantine")


def malformed_geo_events_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the quarantine table of geo events the country job cannot use."""
    return _quarantine_table(spark, Q.malformed_geo_events(geo_events(spark, folder)), "geo_quarantine")


def malformed_reason_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined records per rule and reason."""
    return Q.reason_counts(access_lines(spark, folder), geo_events(spark, folder))


# -- metrics ----------------------------------------------------------------


def visits_by_ip_job(spark: SparkSession, folder: str) -> DataFrame:
    """All-time visits per address over every access record."""
    return M.visits_by_ip(access_lines(spark, folder))


def last_seen_by_ip_job(spark: SparkSession, folder: str) -> DataFrame:
    """Last-arrived timestamp text per address over every access record."""
    return M.last_seen_by_ip(access_lines(spark, folder))


def visits_by_country_job(spark: SparkSession, folder: str) -> DataFrame:
    """All-time events per (bucket, country) over every geo record."""
    return M.visits_by_country(geo_events(spark, folder))


def visitor_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Visits and last-seen side by side per address."""
    return M.visitor_profile(access_lines(spark, folder))


def batch_visits_by_ip_job(spark: SparkSession, folder: str) -> DataFrame:
    """Visits per address within each one-second batch of record time."""
    lines = access_lines(spark, folder)
    return M.batch_visits_by_ip(lines, M.batch_start("timestamp", 1).alias("batch_start"))


def batch_visits_by_country_job(spark: SparkSession, folder: str) -> DataFrame:
    """Events per bucket and country within each twenty-second batch."""
    events = geo_events(spark, folder)
    return M.batch_visits_by_country(events, M.batch_start("timestamp", 20).alias("batch_start"))


def country_wide_row_job(spark: SparkSession, folder: str) -> DataFrame:
    """One row per bucket with a country-to-count map."""
    return M.country_wide_row(M.visits_by_country(geo_events(spark, folder)))


# -- stored cells -----------------------------------------------------------


def visitor_table_from_cells_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stored per-address cells as a typed visitor table."""
    return C.visitor_table_from_cells(table(spark, folder, "visitor_cells"))


def country_table_from_cells_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stored per-bucket country cells as a typed long table."""
    return C.country_table_from_cells(table(spark, folder, "country_cells"))


def metric_lookup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stored count cell and row existence for every address in the topic."""
    keys = (
        access_lines(spark, folder)
        .filter(F.col("reason_count").isNull())
        .select("ip")
        .distinct()
    )
    return C.metric_lookup(keys, table(spark, folder, "visitor_cells"), C.COUNT)


def _persisted_cells(spark: SparkSession, cells: DataFrame, name: str) -> DataFrame:
    out = new_work_dir(spark, name)
    C.write_cells(cells, out)
    return spark.read.parquet(out)


def metric_upsert_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write every address's last-seen timestamp into the stored cells."""
    updates = M.last_seen_by_ip(access_lines(spark, folder)).select(
        F.col("ip").alias("row_key"),
        F.lit(C.LAST_TIMESTAMP).alias("qualifier"),
        F.col("last_timestamp").alias("value"),
    )
    merged = C.metric_upsert(table(spark, folder, "visitor_cells"), updates)
    return _persisted_cells(spark, merged, "visitor_cells")


def _visit_deltas(spark: SparkSession, folder: str) -> DataFrame:
    return M.visits_by_ip(access_lines(spark, folder)).select(
        F.col("ip").alias("row_key"), F.lit(C.COUNT).alias("qualifier"), F.col("visits").alias("delta")
    )


def _country_deltas(spark: SparkSession, folder: str) -> DataFrame:
    return M.visits_by_country(geo_events(spark, folder)).select(
        F.col("bucket").alias("row_key"), F.col("country").alias("qualifier"), F.col("visits").alias("delta")
    )


def _merge_counts(spark: SparkSession, cells: DataFrame, deltas: DataFrame, name: str) -> DataFrame:
    """Merge count deltas into cells, persist the result and report invalid cells.

    The deltas (one row per key) are written once and read back, so the merge,
    its range sample and the invalid-cell report share one pass over the
    records, and a lost executor never sends the job back to the raw topic.
    """
    out = new_work_dir(spark, name)
    deltas.write.mode("overwrite").parquet(f"{out}/deltas")
    d = spark.read.parquet(f"{out}/deltas")
    C.write_cells(C.counter_merge(cells, d), f"{out}/cells")
    C.invalid_counter_cells(cells, d).write.mode("overwrite").parquet(f"{out}/invalid")
    return spark.read.parquet(f"{out}/cells")


def counter_merge_job(spark: SparkSession, folder: str) -> DataFrame:
    """Add visits per address to the stored count cells and persist them.

    Count cells that are not numbers are left as they are and written to an
    ``invalid`` table next to the merged cells.
    """
    cells = table(spark, folder, "visitor_cells")
    return _merge_counts(spark, cells, _visit_deltas(spark, folder), "visitor_counts")


def country_counter_merge_job(spark: SparkSession, folder: str) -> DataFrame:
    """Add events per (bucket, country) to the stored country cells and persist them.

    Cells whose text is not a count are left as they are and written to an
    ``invalid`` table next to the merged cells.
    """
    cells = table(spark, folder, "country_cells")
    return _merge_counts(spark, cells, _country_deltas(spark, folder), "country_counts")


def visitor_table_backfill_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the visitor table from stored cells plus every access record.

    Writes the visitor table keyed by address and the quarantined records,
    and returns the visitor table read back.
    """
    lines = access_lines(spark, folder)
    out = new_work_dir(spark, "visitor_table")
    Q.malformed_access_lines(lines).write.mode("overwrite").parquet(f"{out}/quarantine")
    visitors = C.visitor_table_backfill(table(spark, folder, "visitor_cells"), M.visitor_profile(lines))
    C.write_keyed_table(visitors, f"{out}/table", ["ip"])
    return spark.read.parquet(f"{out}/table")


def _country_backfill(spark: SparkSession, folder: str, events: DataFrame | None = None) -> DataFrame:
    events = geo_events(spark, folder) if events is None else events
    return C.country_table_backfill(table(spark, folder, "country_cells"), M.visits_by_country(events))


def country_table_backfill_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild per-bucket country counts from stored cells plus every geo event."""
    out = new_work_dir(spark, "country_table")
    # Each event's JSON is parsed once; both outputs read the narrow result.
    bad_line = F.when(F.col("reason").isNotNull(), F.col("line")).alias("line")
    geo_events(spark, folder).select(
        "partition", "offset", bad_line, "bucket_raw", "country", "reason"
    ).write.parquet(f"{out}/events")
    events = spark.read.parquet(f"{out}/events")
    Q.malformed_geo_events(events).write.mode("overwrite").parquet(f"{out}/quarantine")
    C.write_keyed_table(_country_backfill(spark, folder, events), f"{out}/table", ["bucket", "country"])
    return spark.read.parquet(f"{out}/table")


def country_wide_row_backfill_job(spark: SparkSession, folder: str) -> DataFrame:
    """Wide per-bucket country counts over stored counts plus every geo event."""
    return M.country_wide_row(_country_backfill(spark, folder))


def last_seen_from_archive_job(spark: SparkSession, folder: str) -> DataFrame:
    """Last-seen per address rebuilt from the stored text archive."""
    archive = table(spark, folder, "traffic_archive").select("batch_ms", "value")
    return AR.last_seen_from_archive(AR.decode_archive(archive))


def batch_text_archive_job(spark: SparkSession, folder: str) -> DataFrame:
    """Archive ``ip,timestamp`` lines in one folder per one-second batch.

    The batch folder is named by the batch start in epoch milliseconds; the
    archive is read back with ``batch_start`` as a timestamp.
    """
    lines = access_lines(spark, folder).withColumn(
        "batch_ms", F.unix_millis(M.batch_start("timestamp", 1))
    )
    archived = AR.archive_lines(lines, "batch_ms")
    out = new_work_dir(spark, "archive")
    AR.write_archive(archived, out, "batch_ms")
    # The batches of all lines: finding them reads no text, and one without usable lines has no folder.
    return AR.read_batches(lines, out, "batch_ms").select(
        F.timestamp_millis("batch_ms").alias("batch_start"), "value"
    )


# -- topic rendering and publishing -----------------------------------------


def topic_dump_job(spark: SparkSession, folder: str) -> DataFrame:
    """Render each access record as a ``Received message`` line; also written as text."""
    messages = dump_messages(access_records(spark, folder))
    write_dump(messages, new_work_dir(spark, "topic_dump"))
    return messages


def topic_publish_batch_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every distinct delivered log line under the constant key.

    Without a broker the topic is a folder of records with the topic schema;
    the result is the records read back from it.
    """
    lines = distinct_lines(table(spark, folder, "log_files"))
    topic = new_work_dir(spark, "topic")
    publish_batch(to_records(lines, DEFAULT_KEY), topic, topic=ACCESS_TOPIC, fmt="parquet")
    return spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(topic).select("key", "value")
