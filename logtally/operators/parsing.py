"""Turn raw lines into typed columns plus a quarantine reason.

Both functions keep every input column and add the extracted fields, so the
same frame feeds the metric, quarantine and archive outputs.  They work on
batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.functions import access_log as A
from logtally.functions import geo_events as G


def parse_access_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``ip``, ``ts_text``, ``reason_count`` and ``reason_last_seen``.

    ``reason_count`` is set when the visit count cannot use the line (empty
    address); ``reason_last_seen`` also covers a missing timestamp.  A line
    with only ``reason_last_seen`` set still counts as a visit.
    """
    ip = A.client_ip(line)
    ts = A.log_timestamp(line)
    return lines.select(
        "*", ip.alias("ip"), ts.alias("ts_text")
    ).select(
        "*",
        A.count_reason("ip").alias("reason_count"),
        A.last_seen_reason("ip", "ts_text").alias("reason_last_seen"),
    )


def parse_geo_events(events: DataFrame, line: str = "line") -> DataFrame:
    """Add the parsed fields of a geo JSON event and its quarantine reason.

    Added columns: ``doc_ok`` (one JSON object), ``geoip_ok`` (its ``geoip``
    member is an object), ``bucket_raw`` (``rounded_timestamp`` when a
    string; the time bucket), ``geoip_json`` (``geoip`` re-serialised),
    ``geoip_address`` (its ``ip`` when a string),
    ``names_country`` (it has a ``country_name`` member), ``country`` (name, ``ALIEN``
    or null) and ``reason`` (first failing rule: bad_json, bad_geoip,
    bad_country, bad_bucket).

    The variant is parsed once: the parse sits in a one-element ``explode``.
    A filter on the reason (or on anything derived from the document) cannot
    be pushed below that generator, whereas through a plain projection the
    optimizer would inline the parse into the filter once per use.
    """
    parsed = events.select("*", G.end_mark(line).alias("_mark"))
    parsed = parsed.select("*", F.explode(F.array(G.parse_event(line, "_mark"))).alias("_all"))
    parsed = parsed.select("*", F.explode(F.array(G.only_value(F.col("_all"), "_mark"))).alias("_doc"))
    parsed = parsed.drop("_all", "_mark")
    parsed = parsed.select(
        "*",
        (F.col("_doc").isNotNull() & G.is_object_text(line)).alias("doc_ok"),
    )
    doc = F.when(F.col("doc_ok"), F.col("_doc"))
    parsed = parsed.select(
        "*", G.geoip_member(doc).alias("_geoip"), G.bucket_text(doc).alias("bucket_raw")
    )
    geoip = F.col("_geoip")
    geoip_ok = F.col("doc_ok") & G.is_object(geoip)
    parsed = parsed.select("*", geoip_ok.alias("geoip_ok"))
    ok_geoip = F.when(F.col("geoip_ok"), geoip)
    reason: Column = (
        F.when(~F.col("doc_ok"), F.lit(G.BAD_JSON))
        .when(~F.col("geoip_ok"), F.lit(G.BAD_GEOIP))
        .when(G.country_is_bad(ok_geoip), F.lit(G.BAD_COUNTRY))
        .when(F.col("bucket_raw").isNull() | (F.col("bucket_raw") == ""), F.lit(G.BAD_BUCKET))
    )
    out = parsed.select(
        "*",
        ok_geoip.alias("_ok_geoip"),
        F.when(F.col("geoip_ok"), G.country_name(ok_geoip)).alias("country"),
        reason.alias("reason"),
    ).drop("_doc", "_geoip")
    # These are built after the fence, so jobs that do not read them never build them.
    out = _fenced(out)
    cols = [c for c in out.columns if c not in ("_ok_geoip", "country", "reason")]
    geoip = F.col("_ok_geoip")
    return out.select(
        *cols,
        G.geoip_json(geoip).alias("geoip_json"),
        G.geoip_address(geoip).alias("geoip_address"),
        F.coalesce(G.names_country(geoip), F.lit(False)).alias("names_country"),
        "country",
        "reason",
    )


def _fenced(df: DataFrame) -> DataFrame:
    """The same rows, with every column computed once.

    A one-row ``inline`` is a barrier to filter pushdown, so a later filter on
    ``reason`` reads the finished column instead of re-evaluating the variant
    checks it was built from.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))
