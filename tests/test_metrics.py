"""Visits, last-seen and per-batch metrics over hand-built topic records."""

from __future__ import annotations

from pyspark.sql import functions as F

from logtally.operators import metrics as M
from logtally.operators.parsing import parse_access_lines
from logtally.sources.topic import record_value
from rows import access_line, topic_records


def lines_for(spark, entries, **kw):
    return parse_access_lines(record_value(topic_records(spark, entries, **kw)))


def test_last_seen_follows_arrival_not_text(spark):
    # The late line arrives last with an older timestamp: last-seen moves back.
    entries = [
        access_line("10.0.0.1", "01/Nov/2026:10:00:00"),
        access_line("10.0.0.1", "03/Nov/2026:10:00:00"),
        access_line("10.0.0.1", "02/Nov/2026:10:00:00"),
        "10.0.0.1 - -",  # no timestamp: counts as a visit, ignored for last-seen
    ]
    lines = lines_for(spark, entries)
    assert {r.ip: r.last_timestamp for r in M.last_seen_by_ip(lines).collect()} == {
        "10.0.0.1": "02/Nov/2026:10:00:00"
    }
    assert {r.ip: r.visits for r in M.visits_by_ip(lines).collect()} == {"10.0.0.1": 4}


def test_arrival_order_spans_partitions(spark):
    # Record time orders partitions; offsets only order within one.
    a = topic_records(spark, [access_line("10.0.0.1", "A")], partition=1, start_offset=900, seconds=[5])
    b = topic_records(spark, [access_line("10.0.0.1", "B")], partition=0, start_offset=10, seconds=[9])
    c = topic_records(spark, [access_line("10.0.0.1", "C")], partition=2, start_offset=1, seconds=[9])
    lines = parse_access_lines(record_value(a.unionByName(b).unionByName(c)))
    assert M.last_seen_by_ip(lines).first().last_timestamp == "C"


def test_visitor_profile_equals_outer_join(spark):
    entries = [
        access_line("10.0.0.1", "x1"),
        "10.0.0.2",
        access_line("10.0.0.3", "x3"),
        access_line("10.0.0.3", "y3"),
        " bad",
    ]
    lines = lines_for(spark, entries)
    one = {tuple(r) for r in M.visitor_profile(lines).collect()}
    joined = {tuple(r) for r in M.join_profile(M.visits_by_ip(lines), M.last_seen_by_ip(lines)).collect()}
    assert one == joined == {("10.0.0.1", 1, "x1"), ("10.0.0.2", 1, None), ("10.0.0.3", 2, "y3")}


def test_batch_visits_sum_to_totals(spark):
    entries = [access_line(f"10.0.0.{i % 3}") for i in range(12)]
    lines = lines_for(spark, entries, seconds=[i * 0.4 for i in range(12)])
    per_batch = M.batch_visits_by_ip(lines, M.batch_start("timestamp", 1).alias("batch_start"))
    assert per_batch.select("batch_start").distinct().count() == 5
    summed = {r.ip: r.n for r in per_batch.groupBy("ip").agg(F.sum("visits").alias("n")).collect()}
    assert summed == {r.ip: r.visits for r in M.visits_by_ip(lines).collect()}


def test_twenty_second_batches_align_to_epoch(spark):
    df = spark.createDataFrame([("2026-11-01 00:00:19.999999",), ("2026-11-01 00:00:20",)], "t string")
    out = [r.b for r in df.select(M.batch_start(F.to_timestamp("t"), 20).alias("b")).collect()]
    assert [x.second for x in out] == [0, 20]
