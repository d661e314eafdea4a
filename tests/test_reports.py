"""Sessions, page reports and quarantine alerts on small rows made here."""

from __future__ import annotations

import datetime as dt

from logtally.functions.access_log import is_failed, requested_page
from logtally.operators import quarantine as Q
from logtally.operators import reports as R
from logtally.operators import sessions as S
from logtally.operators.metrics import batch_start
from logtally.operators.parsing import parse_access_lines, parse_geo_events
from logtally.session import prepare_session
from logtally.sources.topic import record_value
from rows import T0, topic_records


def lines(spark, requests):
    """Parsed lines of (seconds, address, page, status)."""
    values = [f'{ip} - - [x +0000] "GET {page} HTTP/1.1" {status} 5' for _, ip, page, status in requests]
    records = topic_records(spark, values, seconds=[r[0] for r in requests]).repartition(3)
    parsed = parse_access_lines(record_value(records))
    return parsed.withColumns({"page": requested_page("line"), "failed": is_failed("line")})


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_sessions_end_after_thirty_idle_minutes(spark):
    visits = [(0, "a", "/", 200), (1799.999999, "a", "/", 200), (3599.999998, "a", "/", 200), (5399.999998, "a", "/", 200),
              (5399.999998, "a", "/", 200), (10, "b", "/", 200), (7, "", "/", 200)]
    assert rows(S.visitor_sessions(lines(spark, visits))) == {
        ("a", at(0), at(3599.999998), 3), ("a", at(5399.999998), at(5399.999998), 2), ("b", at(10), at(10), 1),
    }
    assert S.visitor_sessions(lines(spark, visits).limit(0)).count() == 0


def test_page_flow_follows_sessions_across_spans(spark):
    visits = [(1700, "a", "/x", 200), (1701, "a", "/x?q", 200), (1900, "a", "?", 200), (3650, "a", "/y", 200),
              (9000, "a", "/x", 200), (5, "b", "/y", 404), (6, "c", "?", 200)]
    assert rows(S.page_flow(lines(spark, visits))) == {
        ("", "/x", 2, 1), ("/x", "/x", 1, 1), ("/x", "/y", 1, 1), ("/y", "", 2, 2), ("/x", "", 1, 1), ("", "/y", 1, 1),
    }


def test_busiest_minute_starts_at_any_instant(spark):
    visits = [(t, "a", "/", 200) for t in (0, 50, 59, 59, 70, 109.999999, 110, 200)] + [(3, "b", "/", 200), (63, "b", "/", 200)]
    assert rows(S.peak_request_rate(lines(spark, visits))) == {("a", 5, at(50)), ("b", 1, at(3))}


def test_page_traffic_counts_visitors_once(spark):
    day = 86_400
    visits = [(0, "a", "/x?1", 200), (1, "a", "/x", 404), (2, "b", "/x", 500), (3, "", "/x", 302), (day - 0.000001, "b", "/x/", 400),
              (day, "b", "/x", 4000), (4, "a", "?only", 200)]
    assert rows(R.page_traffic_by_day(lines(spark, visits))) == {
        (T0.date(), "/x", 4, 2, 2), (T0.date(), "/x/", 1, 1, 1), (at(day).date(), "/x", 1, 1, 0),
    }
    odd = ['a "GET /x" 404', 'a "GET /x 404', 'a "GET" 404', 'a "GET /x"404 ', 'a "GET  /x" 200', 'a "GET /x" 5030', 'a "G /x" 503', None]
    got = spark.createDataFrame([(v,) for v in odd], "line string").select(requested_page("line"), is_failed("line"))
    assert [tuple(r) for r in got.collect()] == [
        ("/x", True), (None, False), (None, True), ("/x", False), (None, False), ("/x", False), ("/x", True), (None, False),
    ]


def geo(spark, docs):
    """Events as (geoip members, seconds)."""
    prepare_session(spark)
    values = ['{"rounded_timestamp":"2026-11-01 10:00","geoip":{%s}}' % d for d, _ in docs]
    records = topic_records(spark, values, topic="retail_logs", seconds=[t for _, t in docs])
    return parse_geo_events(record_value(records.repartition(3)))


def test_the_last_named_country_locates_an_address(spark):
    events = geo(spark, [
        ('"ip":"a","country_name":"India"', 5), ('"ip":"a","country_name":"Chile"', 9), ('"ip":"a"', 10),
        ('"ip":"a","country_name":null', 11), ('"ip":"b"', 1), ('"ip":7,"country_name":"Chile"', 1),
        ('"ip":"c","country_name":"ALIEN"', 1), ('"ip":"d","country_name":"chile"', 1),
    ])
    visits = lines(spark, [(i, ip, "/", 200) for i, ip in enumerate(["a", "a", "b", "c", "d", "7", ""])])
    assert rows(R.access_visits_by_country(visits, R.country_of_address(events))) == {
        ("Chile", 2, 1), ("ALIEN", 3, 3), ("chile", 1, 1),
    }


def test_quarantine_by_batch_sums_to_all_reasons(spark):
    visits = lines(spark, [(0, "a", "/", 200), (0.5, "", "/", 200), (0.9, "", "/", 200), (1, "b", "/", 200), (2, "", "/", 200)])
    events = geo(spark, [('"country_name":1', 0), ("", 19), ('"country_name":1', 20), ('"country_name":2', 39.9), ("", 41)])
    got = Q.batch_reason_counts(visits, events, batch_start("timestamp", 1), batch_start("timestamp", 20))
    access = {(at(0), "empty_ip", 2, 3), (at(2), "empty_ip", 1, 1)}
    assert rows(got) == {
        *(("visits", *r[:1], *r[1:]) for r in access), *(("last_seen", *r) for r in access),
        ("country", at(0), "bad_country", 1, 2), ("country", at(20), "bad_country", 2, 2),
    }
    totals = {}
    for r in got.collect():
        totals[r.rule, r.reason] = totals.get((r.rule, r.reason), 0) + r.records
    assert totals == {(r.rule, r.reason): r.records for r in Q.reason_counts(visits, events).collect()}


def test_returning_visitors_keep_their_first_day(spark):
    day = 86_400
    visits = lines(spark, [(0, "a", "/", 200), (1, "a", "/", 200), (day, "a", "/", 200), (day, "b", "/", 200), (day, "old", "/", 200)])
    cells = spark.createDataFrame([("old", "first_seen", "x"), ("old", "count", "1")], "row_key string, qualifier string, value string")
    first, second = T0.date(), at(day).date()
    assert rows(R.visitor_retention(visits, cells)) == {
        (str(first), first, 1, 2), (str(first), second, 1, 1), (str(second), second, 1, 1), ("earlier", second, 1, 1),
    }


def test_a_silent_country_appears_a_week_later(spark):
    table = [("2026-11-01 10:00", "X", 5), ("2026-11-01T10:00:00Z", "X", 2), ("2026-11-08 10:00", "Y", None),
             ("2026-11-08 11:00", "X", 1), ("2026-11-08 25:00", "X", 1), ("soon", "X", 1), ("2026-02-30 10:00", "X", 1)]
    got = R.traffic_week_over_week(spark.createDataFrame(table, "bucket string, country string, visits bigint"))
    hour = dt.datetime(2026, 11, 8, 10)
    assert rows(got) == {(hour, "X", 0, 7), (hour, "Y", None, 0), (hour + dt.timedelta(hours=1), "X", 1, 0)}
    assert R.traffic_week_over_week(spark.createDataFrame([], "bucket string, country string, visits bigint")).count() == 0
