"""Inputs that are rare but legal: several files, far-apart deliveries, damaged JSON, huge counts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logtally.operators import archive as AR
from logtally.operators import cells as C
from logtally.operators.parsing import parse_geo_events
from logtally.operators.topic_io import KEY_BY_ADDRESS, record_key
from logtally.plans import stream
from logtally.sources.topic import TOPIC_RECORD_SCHEMA
from logtally.streaming import jobs as J

LINE = '{ip} - - [01/Nov/2026:00:00:00 +0000] "GET / HTTP/1.1" 200 5 "-" "-"'
EVENT = '{"rounded_timestamp":"2026-11-03 14:00","geoip":{"country_name":"India"}}'


@pytest.fixture(scope="module")
def delivered(spark, tmp_path_factory):
    """Four files a month apart, the newest delivered first and one of them twice."""
    folder = tmp_path_factory.mktemp("delivered")
    for day in (31, 16, 1, 16):
        at = dt.datetime(2026, 10, day)
        rows = [(f"/logs/{day}", n, LINE.format(ip=f"10.0.{day}.{n % 3}"), at) for n in range(1, 11)]
        table = spark.createDataFrame(rows, "path string, line_no bigint, line string, modified timestamp")
        table.coalesce(1).write.mode("append").parquet(f"{folder}/log_files.parquet")
    return str(folder)


def test_every_line_of_every_file_arrives_once(spark, delivered):
    assert stream.log_file_source_job(spark, delivered).select("path", "line_no").distinct().count() == 30
    assert stream.log_file_source_job(spark, delivered).count() == 30
    assert stream.topic_publish_stream_job(spark, delivered).count() == 30
    visits = stream.running_visits_by_ip_from_files_job(spark, delivered)
    assert visits.agg(F.sum("visits")).first()[0] == 30
    assert stream.last_seen_by_ip_from_files_job(spark, delivered).count() == 9


def test_empty_topic_gives_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], TOPIC_RECORD_SCHEMA).write.parquet(f"{tmp_path}/access_records.parquet")
    visits = stream.running_visits_by_ip_job(spark, str(tmp_path))
    assert visits.columns == ["ip", "visits"] and visits.count() == 0


@pytest.mark.parametrize("tail", [" trailing", EVENT, "}", "]", "," + EVENT, ',"end of line"', '],["x"'])
def test_text_after_the_object_is_bad_json(spark, tail):
    rows = spark.createDataFrame([(EVENT,), (f" {EVENT}\t",), (EVENT + tail,)], "line string")
    assert [r.reason for r in parse_geo_events(rows).collect()] == [None, None, "bad_json"]


def test_event_job_sets_what_it_needs(spark):
    spark.conf.unset("spark.sql.variant.allowDuplicateKeys")
    event = '{"rounded_timestamp":"b","geoip":{"country_name":"India","country_name":"Peru"}}'
    record = [(None, event.encode(), "t", 0, 0, dt.datetime(2026, 11, 1), 0)]
    assert J.geo_events(spark.createDataFrame(record, TOPIC_RECORD_SCHEMA)).first().country == "Peru"


def test_count_at_the_limit_stays_and_is_reported(spark):
    cells = spark.createDataFrame([("a", "count", str(2**63 - 1)), ("b", "count", "1")], "row_key string, qualifier string, value string")
    deltas = spark.createDataFrame([("a", "count", 1), ("b", "count", 1)], "row_key string, qualifier string, delta bigint")
    assert {r.row_key: r.value for r in C.counter_merge(cells, deltas).collect()} == {"a": str(2**63 - 1), "b": "2"}
    assert [r.row_key for r in C.invalid_counter_cells(cells, deltas).collect()] == ["a"]


def test_any_text_can_be_the_constant_key(spark):
    line = spark.createDataFrame([(LINE.format(ip="10.0.0.1"),)], "line string")
    keys = line.select(record_key("line", "address"), record_key("line", KEY_BY_ADDRESS)).first()
    assert list(map(bytes, keys)) == [b"address", b"10.0.0.1"]


def test_archive_keeps_carriage_returns(spark, tmp_path):
    lines = spark.createDataFrame([(1, "a\r,b\r"), (1, "c,d")], "batch_ms bigint, value string")
    AR.write_archive(lines, str(tmp_path), "batch_ms")
    assert sorted(r.value for r in AR.read_archive(spark, str(tmp_path), "batch_ms").collect()) == ["a\r,b\r", "c,d"]


def test_monitored_batches_hold_every_record_once(spark, tmp_path):
    one = [(None, b"x", "t", 0, n, dt.datetime(2026, 11, 1), 0) for n in range(7)]
    for _ in range(3):
        spark.createDataFrame(one, TOPIC_RECORD_SCHEMA).write.mode("append").parquet(f"{tmp_path}/topic")
    source = spark.readStream.schema(TOPIC_RECORD_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/topic")
    J.drain([J.start_batch_monitor(source, f"{tmp_path}/out", f"{tmp_path}/cp", seconds=0.1, stream="t")])
    batches = spark.read.parquet(f"{tmp_path}/out")
    assert batches.count() > 1 and batches.agg(F.sum("records")).first()[0] == 21
