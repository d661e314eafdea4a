"""Metric cells: typed views, lookup, upsert and counter merge."""

from __future__ import annotations

from logtally.operators import cells as C

CELLS = [
    ("10.0.0.1", "count", "17"),
    ("10.0.0.1", "last_timestamp", "30/Oct/2026:10:00:00"),
    ("10.0.0.2", "count", " 17"),
    ("10.0.0.3", "count", "17.0"),
    ("10.0.0.4", "count", ""),
    ("10.0.0.5", "count", "2147483647"),
    ("10.0.0.6", "first_seen", "01/Oct/2026:00:00:00"),
    ("10.0.0.7", "last_timestamp", ""),
    ("Value", "count", "-3"),
]
SCHEMA = "row_key string, qualifier string, value string"


def cells(spark, rows=CELLS):
    return spark.createDataFrame(rows, SCHEMA)


def deltas(spark, rows):
    return spark.createDataFrame(rows, "row_key string, qualifier string, delta bigint")


def as_dict(df):
    return {(r.row_key, r.qualifier): r.value for r in df.collect()}


def test_visitor_table_from_cells(spark):
    out = {r.ip: (r.visits, r.last_timestamp) for r in C.visitor_table_from_cells(cells(spark)).collect()}
    assert out == {
        "10.0.0.1": (17, "30/Oct/2026:10:00:00"),
        "10.0.0.2": (None, None),
        "10.0.0.3": (None, None),
        "10.0.0.4": (None, None),
        "10.0.0.5": (2147483647, None),
        "10.0.0.7": (None, ""),
        "Value": (-3, None),
    }


def test_country_table_from_cells(spark):
    df = cells(spark, [("2026-11-01 10:00", "India", "5"), ("2026-11-01 10:00", "Germany ", "7 ")])
    out = {(r.bucket, r.country): r.visits for r in C.country_table_from_cells(df).collect()}
    assert out == {("2026-11-01 10:00", "India"): 5, ("2026-11-01 10:00", "Germany "): None}


def test_metric_lookup(spark):
    keys = spark.createDataFrame([("10.0.0.1",), ("10.0.0.6",), ("10.0.0.4",), ("10.9.9.9",)], "ip string")
    out = {r.ip: (r.value, r.row_exists) for r in C.metric_lookup(keys, cells(spark)).collect()}
    assert out == {
        "10.0.0.1": ("17", True),
        "10.0.0.6": (None, True),
        "10.0.0.4": ("", True),
        "10.9.9.9": (None, False),
    }


def test_counter_merge_rules(spark):
    d = deltas(spark, [
        ("10.0.0.1", "count", 3),  # valid: added
        ("10.0.0.2", "count", 3),  # leading space: unchanged
        ("10.0.0.4", "count", 3),  # empty: unchanged
        ("10.0.0.5", "count", 1),  # wrapped 32-bit counter keeps growing in 64 bits
        ("10.0.0.6", "count", 2),  # row exists without a count cell
        ("Value", "count", 3),     # negative stored count
        ("10.9.9.9", "count", 4),  # absent row
    ])
    out = as_dict(C.counter_merge(cells(spark), d))
    expected = {(k, q): v for k, q, v in CELLS}
    expected.update({
        ("10.0.0.1", "count"): "20",
        ("10.0.0.5", "count"): "2147483648",
        ("10.0.0.6", "count"): "2",
        ("Value", "count"): "0",
        ("10.9.9.9", "count"): "4",
    })
    assert out == expected
    invalid = {(r.row_key, r.value) for r in C.invalid_counter_cells(cells(spark), d).collect()}
    assert invalid == {("10.0.0.2", " 17"), ("10.0.0.4", "")}


def test_counter_merge_two_parts_equals_sum(spark):
    a = [("10.0.0.1", "count", 3), ("10.9.9.9", "count", 4), ("10.0.0.3", "count", 1)]
    b = [("10.0.0.1", "count", 5), ("10.8.8.8", "count", 1), ("10.0.0.3", "count", 1)]
    total = {}
    for k, q, n in a + b:
        total[(k, q)] = total.get((k, q), 0) + n
    both = deltas(spark, [(k, q, n) for (k, q), n in total.items()])
    step = C.counter_merge(C.counter_merge(cells(spark), deltas(spark, a)), deltas(spark, b))
    assert as_dict(step) == as_dict(C.counter_merge(cells(spark), both))


def test_metric_upsert_overwrites_and_is_idempotent(spark):
    updates = spark.createDataFrame(
        [("10.0.0.1", "last_timestamp", "01/Jan/2000:00:00:00"), ("10.9.9.9", "last_timestamp", "x")], SCHEMA
    )
    once = C.metric_upsert(cells(spark), updates)
    out = as_dict(once)
    # The update wins although its text sorts earlier.
    assert out[("10.0.0.1", "last_timestamp")] == "01/Jan/2000:00:00:00"
    assert out[("10.0.0.1", "count")] == "17"
    assert out[("10.9.9.9", "last_timestamp")] == "x"
    assert len(out) == len(CELLS) + 1
    assert as_dict(C.metric_upsert(once, updates)) == out


def test_visitor_table_backfill(spark):
    profile = spark.createDataFrame(
        [("10.0.0.1", 2, "01/Nov/2026:00:00:00"), ("10.0.0.2", 1, None), ("10.9.9.9", 1, "t")],
        "ip string, visits bigint, last_timestamp string",
    )
    out = {r.ip: (r.visits, r.last_timestamp) for r in C.visitor_table_backfill(cells(spark), profile).collect()}
    assert out["10.0.0.1"] == (19, "01/Nov/2026:00:00:00")
    assert out["10.0.0.2"] == (None, None)  # invalid stored count
    assert out["10.0.0.5"] == (2147483647, None)  # stored only
    assert out["10.0.0.7"] == (None, "")  # neither count cell nor records
    assert out["10.9.9.9"] == (1, "t")
    assert "10.0.0.6" not in out  # only other qualifiers


def test_country_backfill_and_wide_row(spark):
    from logtally.operators.metrics import country_wide_row

    stored = cells(spark, [("b1", "India", "5"), ("b1", "india", "1"), ("b2", "Chile", "3 ")])
    counts = spark.createDataFrame(
        [("b1", "India", 2), ("b2", "Chile", 1), ("b3", "ALIEN", 4)], "bucket string, country string, visits bigint"
    )
    back = C.country_table_backfill(stored, counts)
    out = {(r.bucket, r.country): r.visits for r in back.collect()}
    assert out == {("b1", "India"): 7, ("b1", "india"): 1, ("b2", "Chile"): None, ("b3", "ALIEN"): 4}
    wide = {r.bucket: r.visits for r in country_wide_row(back).collect()}
    assert wide == {"b1": {"India": 7, "india": 1}, "b2": {"Chile": None}, "b3": {"ALIEN": 4}}
