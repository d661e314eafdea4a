"""Geo JSON parsing: document and geoip checks, country default, bucket text, reasons."""

from __future__ import annotations

import pytest

from logtally.operators import quarantine as Q
from logtally.operators.metrics import visits_by_country
from logtally.operators.parsing import parse_geo_events
from logtally.session import prepare_session

GEO = '"geoip":{"ip":"10.0.0.1","country_name":"India","latitude":1.5}'
B = '"rounded_timestamp":"2026-11-03 14:00"'

# (line, doc_ok, geoip_ok, bucket_raw, country, reason)
CASES = [
    ("{" + B + "," + GEO + "}", True, True, "2026-11-03 14:00", "India", None),
    # The name key is case-sensitive: only Country_Name means absent.
    ('{' + B + ',"geoip":{"Country_Name":"India"}}', True, True, "2026-11-03 14:00", "ALIEN", None),
    ('{' + B + ',"geoip":{}}', True, True, "2026-11-03 14:00", "ALIEN", None),
    # A repeated member keeps its last value.
    ('{' + B + ',"geoip":{"country_name":"Unknown","country_name":"Chile"}}', True, True, "2026-11-03 14:00", "Chile", None),
    ('{' + B + ',"geoip":{"country_name":null}}', True, True, "2026-11-03 14:00", None, "bad_country"),
    ('{' + B + ',"geoip":{"country_name":5}}', True, True, "2026-11-03 14:00", None, "bad_country"),
    # Names are kept byte for byte.
    ('{' + B + ',"geoip":{"country_name":"Germany "}}', True, True, "2026-11-03 14:00", "Germany ", None),
    ('{' + B + ',"geoip":{"country_name":""}}', True, True, "2026-11-03 14:00", "", None),
    ('{' + B + ',"geoip":"India"}', True, False, "2026-11-03 14:00", None, "bad_geoip"),
    ('{' + B + ',"geoip":null}', True, False, "2026-11-03 14:00", None, "bad_geoip"),
    ("{" + B + "}", True, False, "2026-11-03 14:00", None, "bad_geoip"),
    # Buckets are taken verbatim; a number or an empty text is unusable.
    ('{"rounded_timestamp":"2026-11-03T14:00:00Z",' + GEO + "}", True, True, "2026-11-03T14:00:00Z", "India", None),
    ('{"rounded_timestamp":2026,' + GEO + "}", True, True, None, "India", "bad_bucket"),
    ('{"rounded_timestamp":"",' + GEO + "}", True, True, "", "India", "bad_bucket"),
    ("{" + GEO + "}", True, True, None, "India", "bad_bucket"),
    ("[{" + B + "," + GEO + "}]", False, False, None, None, "bad_json"),
    ('{"rounded_timestamp":"2026-11-03 14:00","geoip":{"country', False, False, None, None, "bad_json"),
    ("null", False, False, None, None, "bad_json"),
    ("", False, False, None, None, "bad_json"),
    (None, False, False, None, None, "bad_json"),
    # Text after the object, also text that closes an array around it.
    ("{" + B + "," + GEO + '},"end of line"]', False, False, None, None, "bad_json"),
    ("{" + B + "," + GEO + "},1] more", False, False, None, None, "bad_json"),
    ("{" + B + "," + GEO + "} {}", False, False, None, None, "bad_json"),
]


@pytest.fixture(scope="module")
def parsed(spark):
    prepare_session(spark)
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "offset bigint, line string")
    return {r.offset: r for r in parse_geo_events(df).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_geo_fields_and_reason(parsed, i):
    _, doc_ok, geoip_ok, bucket, country, reason = CASES[i]
    r = parsed[i]
    assert (r.doc_ok, r.geoip_ok, r.bucket_raw, r.country, r.reason) == (
        doc_ok, geoip_ok, bucket, country, reason
    )


def test_geoip_json_is_compact_object(parsed):
    assert parsed[0].geoip_json == '{"country_name":"India","ip":"10.0.0.1","latitude":1.5}'
    assert parsed[8].geoip_json is None


def test_fail_mode_and_counts(spark):
    prepare_session(spark)
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "offset bigint, line string")
    events = parse_geo_events(df)
    counts = {(r.bucket, r.country): r.visits for r in visits_by_country(events).collect()}
    valid = sum(1 for c in CASES if c[5] is None)
    assert sum(counts.values()) == valid
    assert counts[("2026-11-03 14:00", "ALIEN")] == 2
    with pytest.raises(Exception, match="bad_"):
        visits_by_country(events, on_error=Q.FAIL).collect()
