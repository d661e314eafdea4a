"""Streams that continue from stored totals: restarts, replays, snapshots and unusable counts."""

from __future__ import annotations

from logtally.operators.cells import country_table_backfill, visitor_table_backfill
from logtally.operators.metrics import visitor_profile, visits_by_country
from logtally.operators.parsing import parse_access_lines, parse_geo_events
from logtally.sources.topic import GEO_TOPIC, TOPIC_RECORD_SCHEMA, record_value, stream_topic
from logtally.streaming import jobs as J
from logtally.streaming.state_table import latest_snapshot, read_current
from test_streaming import access_batch, forget_last_commit, geo_batch, stage, table

CELLS = "row_key string, qualifier string, value string"
VISITORS = [
    ("198.51.100.77", "count", "100"), ("198.51.100.77", "last_timestamp", "31/Dec/2026:10:00:00"),
    ("10.0.0.1", "count", " 17"), ("10.0.0.2", "count", str(2**63 - 1)), ("10.0.0.2", "first_seen", "x"),
    ("10.0.0.9", "last_timestamp", "30/Oct/2026:10:00:00"), ("gone", "count", "-3"), ("quiet", "last_timestamp", ""),
    ("never", "first_seen", "x"), ("", "count", "5"), ("wide", "count", str(2**63)),
]
COUNTRIES = [
    ("2026-11-01 10:00", "ALIEN", "40"), ("2026-11-01 10:00", "India", "7 "), ("2026-10-01 10:00", "India", "1"),
]


def source(spark, path, topic):
    return stream_topic(spark, path, [topic], fmt="parquet", starting="earliest", options={"maxFilesPerTrigger": "1"})


def test_stored_totals_count_once_over_restart_replay_and_snapshots(spark, scratch):
    topic, geo = f"{scratch}/topic", f"{scratch}/geo"
    visitors, countries = J.JobFolders(f"{scratch}/visitors"), J.JobFolders(f"{scratch}/countries")
    visitor_cells, country_cells = (spark.createDataFrame(c, CELLS) for c in (VISITORS, COUNTRIES))

    def run(visitor_cells=visitor_cells):
        now = {"trigger": J.available_now(), "compact_every": 2}
        lines, events = J.access_lines(source(spark, topic, "Kafka-Testing")), J.geo_events(source(spark, geo, GEO_TOPIC))
        J.finish(
            J.start_live_visitor_table(lines, visitor_cells, visitors, **now)
            + J.start_live_country_table(events, country_cells, countries, **now)
        )

    for b in range(4):
        stage(access_batch(spark, b), topic, "a")
        stage(geo_batch(spark, b), geo, "g")
        run()
    for folders in (visitors, countries):
        forget_last_commit(folders.checkpoint("totals"))
    # Cells that change after the first start are not added again.
    run(visitor_cells.withColumn("value", visitor_cells.row_key))

    lines = parse_access_lines(record_value(spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(topic)))
    got = read_current(spark, visitors.table, ["ip"])
    want = visitor_table_backfill(visitor_cells, visitor_profile(lines))
    assert table(got.drop("unusable"), ["ip"]) == table(want, ["ip"])
    assert table(got, ["ip"])["198.51.100.77",][0] == 108
    assert {r.ip for r in got.where("unusable").collect()} == {"10.0.0.1", "10.0.0.2", "wide"}
    assert latest_snapshot(spark, visitors.table) == 2

    events = parse_geo_events(record_value(spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(geo)))
    got = read_current(spark, countries.table, ["bucket", "country"])
    want = country_table_backfill(country_cells, visits_by_country(events))
    assert table(got.drop("unusable"), ["bucket", "country"]) == table(want, ["bucket", "country"])
    bad = spark.read.parquet(countries.quarantine)
    assert bad.count() == events.where("reason is not null").count()
