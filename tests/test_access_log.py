"""Address and timestamp extraction from access-log lines, and their quarantine rules."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logtally.operators import quarantine as Q
from logtally.operators.parsing import parse_access_lines
from logtally.operators.metrics import visits_by_ip
from logtally.functions import access_log as A
from rows import access_line, topic_records
from logtally.sources.topic import record_value

# (line, ip, ts_text, reason_count, reason_last_seen)
CASES = [
    (access_line("10.0.0.1"), "10.0.0.1", "01/Nov/2026:10:00:00", None, None),
    # The zone in the fifth token is dropped.
    (access_line("10.0.0.1", zone="-0800"), "10.0.0.1", "01/Nov/2026:10:00:00", None, None),
    # A double space after the address shifts the tokens.
    ('10.0.0.2  - - [01/Nov/2026:10:00:00 +0000] "GET / HTTP/1.1" 200 1', "10.0.0.2", "-", None, None),
    # A leading space gives an empty address.
    (" 10.0.0.3 - - [01/Nov/2026:10:00:00 +0000] x", "", "-", "empty_ip", "empty_ip"),
    # Tabs do not separate.
    ("10.0.0.4\t-\t-\t[01/Nov/2026:10:00:00\t+0000]", "10.0.0.4\t-\t-\t[01/Nov/2026:10:00:00\t+0000]", None, None, "missing_timestamp"),
    # A line cut after "- -" (trailing spaces removed) has three tokens.
    ("10.0.0.5 - - ", "10.0.0.5", None, None, "missing_timestamp"),
    # Empty brackets give empty text.
    ('10.0.0.6 - - [] "GET / HTTP/1.1" 200 1', "10.0.0.6", "", None, "missing_timestamp"),
    # No zone: the bracket closes inside the fourth token.
    ('10.0.0.7 - - [01/Nov/2026:10:00:00] "GET /"', "10.0.0.7", "01/Nov/2026:10:00:00", None, None),
    # A trailing carriage return stays part of the last token.
    ("10.0.0.8 - - [01/Nov/2026:10:00:00\r", "10.0.0.8", "01/Nov/2026:10:00:00\r", None, None),
    # A comma list of addresses is one address.
    ("10.0.0.9,10.0.0.10 - - [01/Nov/2026:10:00:00 +0000]", "10.0.0.9,10.0.0.10", "01/Nov/2026:10:00:00", None, None),
    # IPv6 address.
    ("2001:db8::1 - - [01/Nov/2026:10:00:00 +0000]", "2001:db8::1", "01/Nov/2026:10:00:00", None, None),
    # The bare test record.
    ("Value", "Value", None, None, "missing_timestamp"),
    ("", "", None, "empty_ip", "empty_ip"),
    (None, None, None, "empty_ip", "empty_ip"),
]


@pytest.fixture(scope="module")
def parsed(spark):
    records = topic_records(spark, [c[0] for c in CASES])
    return {r.seq: r for r in parse_access_lines(record_value(records)).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_extraction_and_reasons(parsed, i):
    line, ip, ts, reason_count, reason_last_seen = CASES[i]
    row = parsed[i]
    assert row.line == line
    assert (row.ip, row.ts_text) == (ip, ts)
    assert (row.reason_count, row.reason_last_seen) == (reason_count, reason_last_seen)


def test_filter_on_reason_extracts_each_field_once(spark):
    lines = parse_access_lines(record_value(topic_records(spark, [access_line("10.0.0.1"), None, ""])))
    good = lines.filter(F.col("reason_last_seen").isNull()).select("partition")
    plan = good._jdf.queryExecution().optimizedPlan().toString()
    assert (plan.count("substring_index("), plan.count("split(")) == (1, 1)
    assert good.count() == 1


def test_invalid_utf8_decodes_to_text(spark):
    # Made-up record whose bytes are not valid UTF-8.
    bad = b'10.0.0.1 - - [01/Nov/2026:10:00:00 +0000] "GET / HTTP/1.1 \xff\xfe" 200 1'
    row = parse_access_lines(record_value(topic_records(spark, [bad]))).first()
    assert row.line is not None and "�" in row.line
    assert (row.ip, row.ts_text) == ("10.0.0.1", "01/Nov/2026:10:00:00")


def test_fail_mode_stops_on_bad_record(spark):
    records = topic_records(spark, [access_line("10.0.0.1"), " leading space"])
    lines = parse_access_lines(record_value(records))
    assert visits_by_ip(lines, on_error=Q.QUARANTINE).count() == 1
    with pytest.raises(Exception, match="empty_ip"):
        visits_by_ip(lines, on_error=Q.FAIL).collect()
    with pytest.raises(ValueError):
        visits_by_ip(lines, on_error="ignore")


def test_valid_plus_quarantined_equals_input(spark):
    values = [c[0] for c in CASES] * 3
    lines = parse_access_lines(record_value(topic_records(spark, values)))
    bad = Q.malformed_access_lines(lines)
    total = lines.count()
    good_last_seen = lines.filter(F.col("reason_last_seen").isNull()).count()
    assert good_last_seen + bad.count() == total
    good_count = lines.filter(F.col("reason_count").isNull()).count()
    assert good_count + bad.filter(F.col("reason_count").isNotNull()).count() == total


field = st.text(
    alphabet=st.characters(blacklist_characters=",", blacklist_categories=("Cs",)), min_size=1, max_size=12
)


@settings(max_examples=25, deadline=None)
@given(pairs=st.lists(st.tuples(field, field), min_size=1, max_size=6))
def test_archive_decode_inverts_encode(spark, pairs):
    df = spark.createDataFrame(pairs, "ip string, ts string")
    enc = df.select("ip", "ts", A.ip_timestamp_encode("ip", "ts").alias("pair"))
    out = enc.select("ip", "ts", A.archive_ip("pair").alias("ip2"), A.archive_timestamp("pair").alias("ts2"))
    for r in out.collect():
        assert (r.ip2, r.ts2) == (r.ip, r.ts)


@pytest.mark.parametrize(
    "text, ip, ts",
    [
        ("a,t", "a", "t"),
        ("a,", "a", None),
        (",t", "", "t"),
        ("a,b,t", "a", "b"),
        ("Value,", "Value", None),
        ("a,,,", "a", None),
        ("a,-", "a", "-"),
    ],
)
def test_archive_decode_rules(spark, text, ip, ts):
    r = spark.createDataFrame([(text,)], "v string").select(
        A.archive_ip("v").alias("ip"), A.archive_timestamp("v").alias("ts")
    ).first()
    assert (r.ip, r.ts) == (ip, ts)
