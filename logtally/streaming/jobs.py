"""The streaming jobs: visits per address, last-seen per address, visits per
country, the log shipper and a batch monitor.

Every job is a pair of Structured Streaming queries over one source:

* an *aggregate* query in update mode keeps the all-time totals in Spark's
  checkpointed state store (RocksDB by default) and, each micro-batch,
  writes the changed keys' absolute values into the job's state table
  (``logtally.streaming.state_table``);
* a *stateless* query writes the batch's quarantined records (and, for
  last-seen, the text archive).

Both outputs are keyed by the micro-batch id and written with dynamic
partition overwrite, and offsets and state are committed to the checkpoint
only after a batch's write succeeds.  A restart therefore resumes at the
first uncommitted batch, and a replayed batch rewrites its own partition:
nothing is lost and nothing is counted twice.  A new checkpoint restarts
``batch_id`` and the totals, so it must come with a new output folder; the
``JobFolders`` layout keeps the two together.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logtally.operators import quarantine as Q
from logtally.operators.archive import archive_lines, write_archive
from logtally.operators.balances import (
    continued_countries,
    continued_visitors,
    stored_countries,
    stored_visitors,
)
from logtally.operators.metrics import (
    TOPIC_ARRIVAL,
    last_seen_by_ip,
    visits_by_country,
    visits_by_ip,
    visitor_profile,
)
from logtally.operators.parsing import parse_access_lines, parse_geo_events
from logtally.operators.quarantine import QUARANTINE
from logtally.operators.topic_io import DEFAULT_KEY, to_records
from logtally.session import prepare_session
from logtally.sources.log_folder import number_lines
from logtally.sources.topic import ACCESS_TOPIC, KAFKA, record_value
from logtally.streaming.state_table import (
    BATCH_COLUMN,
    compact,
    create_table,
    is_complete,
    write_batch,
    write_changes,
)

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Batch intervals of the original jobs, in seconds.
VISITS_INTERVAL = 1
LAST_SEEN_INTERVAL = 1
COUNTRY_INTERVAL = 20

# A state table is compacted into a snapshot after every this many batches.
COMPACT_EVERY = 100


def processing_trigger(seconds: float) -> dict:
    """Disjoint processing-time micro-batches every ``seconds`` until stopped."""
    return {"processingTime": f"{seconds} seconds"}


def available_now() -> dict:
    """Process everything available now in bounded batches, then stop."""
    return {"availableNow": True}


@dataclass(frozen=True)
class JobFolders:
    """Output layout of one job: checkpoints and outputs live side by side."""

    root: str

    @property
    def table(self) -> str:
        return f"{self.root}/table"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def opening(self) -> str:
        return f"{self.root}/opening"

    @property
    def archive(self) -> str:
        return f"{self.root}/archive"

    def checkpoint(self, query: str) -> str:
        return f"{self.root}/_checkpoints/{query}"


def use_state_store(spark: SparkSession, provider: str | None = ROCKSDB_PROVIDER) -> None:
    """Select the state store for queries started from now on.

    All-time totals never expire, so the state grows with the number of keys;
    RocksDB keeps it off the JVM heap.  The choice is fixed by a query's first
    checkpoint.
    """
    if provider:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", provider)


def _start_table_writer(
    agg: DataFrame,
    path: str,
    checkpoint: str,
    trigger: Mapping,
    name: str,
    keys: Sequence[str],
    compact_every: int | None = None,
) -> StreamingQuery:
    every = compact_every or COMPACT_EVERY
    use_state_store(agg.sparkSession)
    create_table(agg.sparkSession.createDataFrame([], agg.schema), path)

    def write(rows: DataFrame, batch_id: int) -> None:
        write_changes(rows, path, batch_id)
        if batch_id > 0 and batch_id % every == 0:
            compact(rows.sparkSession, path, keys, batch_id)

    return (
        agg.writeStream.queryName(name)
        .outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def _start_batch_sink(
    frame: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: Mapping,
    name: str,
) -> StreamingQuery:
    return (
        frame.writeStream.queryName(name)
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def _quarantine_writer(path: str, select: Callable[[DataFrame], DataFrame]):
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(select(batch), path, batch_id)

    return handle


def access_lines(records: DataFrame) -> DataFrame:
    """Parsed access lines from topic records, with arrival columns."""
    return parse_access_lines(record_value(records))


def start_visits_by_ip(
    lines: DataFrame,
    folders: JobFolders,
    *,
    trigger: Mapping | None = None,
    on_error: str = QUARANTINE,
    name: str = "visits_by_ip",
) -> list[StreamingQuery]:
    """All-time visits per address from a stream of parsed access lines."""
    trigger = trigger or processing_trigger(VISITS_INTERVAL)
    queries = [
        _start_table_writer(
            visits_by_ip(lines, on_error=on_error),
            folders.table, folders.checkpoint("totals"), trigger, name, ["ip"],
        )
    ]
    if on_error == QUARANTINE:
        bad = _quarantine_writer(
            folders.quarantine, lambda b: b.filter(F.col("reason_count").isNotNull())
        )
        queries.append(
            _start_batch_sink(lines, bad, folders.checkpoint("quarantine"), trigger, f"{name}_quarantine")
        )
    return queries


def start_last_seen_by_ip(
    lines: DataFrame,
    folders: JobFolders,
    *,
    order: Sequence[str] = TOPIC_ARRIVAL,
    trigger: Mapping | None = None,
    on_error: str = QUARANTINE,
    archive: bool = True,
    name: str = "last_seen_by_ip",
) -> list[StreamingQuery]:
    """Last-arrived timestamp per address, plus each batch's text archive.

    The stateless query reads each micro-batch once (persisted) and writes
    both the archive folder ``batch_id=N`` and the batch's quarantine rows.
    """
    trigger = trigger or processing_trigger(LAST_SEEN_INTERVAL)
    queries = [
        _start_table_writer(
            last_seen_by_ip(lines, order, on_error=on_error),
            folders.table, folders.checkpoint("latest"), trigger, name, ["ip"],
        )
    ]

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if archive:
                write_archive(
                    archive_lines(batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint")), BATCH_COLUMN),
                    folders.archive,
                    BATCH_COLUMN,
                    one_batch=True,
                )
            if on_error == QUARANTINE:
                write_batch(
                    batch.filter(F.col("reason_last_seen").isNotNull()),
                    folders.quarantine,
                    batch_id,
                )
        finally:
            batch.unpersist()

    if archive or on_error == QUARANTINE:
        queries.append(
            _start_batch_sink(lines, handle, folders.checkpoint("archive"), trigger, f"{name}_archive")
        )
    return queries


def start_visitor_profile(
    lines: DataFrame,
    folders: JobFolders,
    *,
    order: Sequence[str] = TOPIC_ARRIVAL,
    trigger: Mapping | None = None,
    compact_every: int | None = None,
    name: str = "visitor_profile",
) -> list[StreamingQuery]:
    """Visits and last-seen per address as one streaming aggregate.

    Update mode cannot join two streaming aggregates, so both metrics come
    from a single grouped aggregate instead.
    """
    trigger = trigger or processing_trigger(VISITS_INTERVAL)
    return [
        _start_table_writer(
            visitor_profile(lines, order), folders.table, folders.checkpoint("profile"), trigger, name,
            ["ip"], compact_every,
        )
    ]


def _opening_stream(stored: DataFrame, path: str) -> DataFrame:
    """The stored rows as a stream, from a copy made when the job first starts.

    The copy is what the checkpoint refers to, so cells that change later are not added again.
    """
    create_table(stored, path)
    return stored.sparkSession.readStream.schema(stored.schema).parquet(f"{path}/*/table")


def start_live_visitor_table(
    lines: DataFrame,
    cells: DataFrame,
    folders: JobFolders,
    *,
    order: Sequence[str] = TOPIC_ARRIVAL,
    trigger: Mapping | None = None,
    compact_every: int | None = None,
    name: str = "live_visitor_table",
) -> list[StreamingQuery]:
    """The visitor table that goes on from stored ``cells``, kept current by a stream of lines.

    Rows are ``ip, visits, unusable, last_timestamp``; ``unusable`` marks addresses whose
    stored count, or its sum with the new visits, is no 64-bit count.
    """
    trigger = trigger or processing_trigger(VISITS_INTERVAL)
    opening = _opening_stream(stored_visitors(cells), folders.opening)
    return [
        _start_table_writer(
            continued_visitors(lines, opening, order),
            folders.table, folders.checkpoint("totals"), trigger, name, ["ip"], compact_every,
        ),
        _start_batch_sink(
            lines, _quarantine_writer(folders.quarantine, Q.malformed_access_lines),
            folders.checkpoint("quarantine"), trigger, f"{name}_quarantine",
        ),
    ]


def start_live_country_table(
    events: DataFrame,
    cells: DataFrame,
    folders: JobFolders,
    *,
    trigger: Mapping | None = None,
    compact_every: int | None = None,
    name: str = "live_country_table",
) -> list[StreamingQuery]:
    """The per-bucket country table that goes on from stored ``cells``, kept current by a stream.

    Rows are ``bucket, country, visits, unusable``, as in ``start_live_visitor_table``.
    """
    trigger = trigger or processing_trigger(COUNTRY_INTERVAL)
    opening = _opening_stream(stored_countries(cells), folders.opening)
    return [
        _start_table_writer(
            continued_countries(events, opening),
            folders.table, folders.checkpoint("totals"), trigger, name, ["bucket", "country"], compact_every,
        ),
        _start_batch_sink(
            events, _quarantine_writer(folders.quarantine, Q.malformed_geo_events),
            folders.checkpoint("quarantine"), trigger, f"{name}_quarantine",
        ),
    ]


def start_visits_by_country(
    events: DataFrame,
    folders: JobFolders,
    *,
    trigger: Mapping | None = None,
    on_error: str = QUARANTINE,
    name: str = "visits_by_country",
) -> list[StreamingQuery]:
    """All-time events per (bucket, country) from a stream of parsed geo events."""
    trigger = trigger or processing_trigger(COUNTRY_INTERVAL)
    queries = [
        _start_table_writer(
            visits_by_country(events, on_error=on_error),
            folders.table, folders.checkpoint("totals"), trigger, name, ["bucket", "country"],
        )
    ]
    if on_error == QUARANTINE:
        bad = _quarantine_writer(
            folders.quarantine, lambda b: b.filter(F.col("reason").isNotNull())
        )
        queries.append(
            _start_batch_sink(events, bad, folders.checkpoint("quarantine"), trigger, f"{name}_quarantine")
        )
    return queries


def geo_events(records: DataFrame) -> DataFrame:
    """Parsed geo events from topic records."""
    prepare_session(records.sparkSession)
    return parse_geo_events(record_value(records).withColumnRenamed("seq", "offset"))


def start_log_shipper(
    lines: DataFrame,
    target: str,
    checkpoint: str,
    *,
    key: str | None = DEFAULT_KEY,
    topic: str = ACCESS_TOPIC,
    fmt: str = KAFKA,
    trigger: Mapping | None = None,
    options: Mapping[str, str] | None = None,
    name: str = "log_shipper",
) -> StreamingQuery:
    """Publish every line of a line stream to a topic, values unchanged.

    ``target`` is the broker list for Kafka or the folder of a file-backed
    topic.  The checkpoint records which input files were shipped, so a
    restart republishes nothing that was committed.
    """
    records = to_records(lines, key).withColumn("topic", F.lit(topic))
    writer = records.writeStream.queryName(name).option("checkpointLocation", checkpoint)
    if fmt == KAFKA:
        writer = writer.format(KAFKA).option("kafka.bootstrap.servers", target)
    else:
        writer = writer.format(fmt).option("path", target)
    if options:
        writer = writer.options(**options)
    return writer.trigger(**(trigger or available_now())).start()


def start_log_landing(
    lines: DataFrame,
    path: str,
    checkpoint: str,
    *,
    trigger: Mapping | None = None,
    name: str = "log_landing",
) -> StreamingQuery:
    """Store the lines of new log files with their line numbers, for jobs that need write order.

    ``lines`` comes from ``stream_log_folder``.  The stored table has the columns of delivered
    log lines and can itself be streamed: a batch that is complete is never written again.
    """

    def land(batch: DataFrame, batch_id: int) -> None:
        folder = f"{path}/{BATCH_COLUMN}={batch_id}"
        if not is_complete(batch.sparkSession, folder):
            number_lines(batch).write.mode("overwrite").parquet(folder)

    return _start_batch_sink(lines, land, checkpoint, trigger or available_now(), name)


def start_batch_monitor(
    source: DataFrame,
    path: str,
    checkpoint: str,
    *,
    seconds: float,
    stream: str,
) -> StreamingQuery:
    """Record, per processing-time micro-batch, how many records it took.

    Each batch writes one row ``(stream, batch_id, batch_time, records)``; the
    batches are disjoint and together hold every record once.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        summary = batch.agg(F.count(F.lit(1)).alias("records")).select(
            F.lit(stream).alias("stream"),
            F.current_timestamp().alias("batch_time"),
            "records",
        )
        write_batch(summary, path, batch_id)

    return _start_batch_sink(
        source, handle, checkpoint, processing_trigger(seconds), f"{stream}_monitor"
    )


def drain(queries: Sequence[StreamingQuery]) -> None:
    """Wait until every query has processed all available input, then stop it."""
    for q in queries:
        q.processAllAvailable()
    for q in queries:
        q.stop()
    for q in queries:
        if q.exception() is not None:
            raise q.exception()


def finish(queries: Sequence[StreamingQuery]) -> None:
    """Wait for bounded (available-now) queries to end; surface any failure."""
    for q in queries:
        q.awaitTermination()
