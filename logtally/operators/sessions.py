"""Sessions of requests by one client address, and what visitors do in them.

A session ends when an address has been idle for ``GAP`` seconds.  Two requests in the
same span of ``GAP`` seconds are always closer than that, so requests are first combined
by address and span, inside each map task.  What is left of an address grows with the
time it was active and not with its traffic: one that sends a third of all requests
has as many rows as any other that never rests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logtally.operators.metrics import TOPIC_ARRIVAL, arrival_key

# Idle seconds that end a session.
GAP = 30 * 60
# Stands for "outside the site" before a session's first page and after its last.
OUTSIDE = ""


def _span(seconds: int) -> Column:
    return F.floor(F.unix_micros("timestamp") / (seconds * 1_000_000)).alias("span")


def _session_spans(lines: DataFrame, gap: int, *more: Column) -> DataFrame:
    """One row per address and span, with the ``session`` it belongs to."""
    by_time = Window.partitionBy("ip").orderBy("span")
    idle = F.unix_micros("first") - F.unix_micros(F.lag("last").over(by_time))
    return (
        lines.filter(F.col("reason_count").isNull())
        .groupBy("ip", _span(gap))
        .agg(
            F.min("timestamp").alias("first"),
            F.max("timestamp").alias("last"),
            F.count(F.lit(1)).alias("requests"),
            *more,
        )
        .select("*", F.coalesce(idle >= gap * 1_000_000, F.lit(True)).cast("int").alias("_starts"))
        .withColumn("session", F.sum("_starts").over(by_time))
    )


def visitor_sessions(lines: DataFrame, gap: int = GAP) -> DataFrame:
    """``ip, session_start, session_end, requests`` over parsed access lines with record times.

    A request that comes exactly ``gap`` seconds after the one before it starts a new session.
    """
    return (
        _session_spans(lines, gap)
        .groupBy("ip", "session")
        .agg(
            F.min("first").alias("session_start"),
            F.max("last").alias("session_end"),
            F.sum("requests").alias("requests"),
        )
        .drop("session")
    )


def page_flow(lines: DataFrame, gap: int = GAP) -> DataFrame:
    """Moves between pages within sessions: ``from_page, to_page, moves, visitors``.

    ``lines`` also has ``page``; requests without one are passed over but keep a
    session going.  A session comes from ``OUTSIDE`` and returns there.  Moves inside a
    span of ``gap`` seconds are found within that span; the others lead from one span's
    last page to the next one's first.
    """
    order = arrival_key(TOPIC_ARRIVAL)
    within = Window.partitionBy("ip", "span").orderBy(*TOPIC_ARRIVAL)
    inner = (
        lines.filter(F.col("reason_count").isNull() & F.col("page").isNotNull())
        .select("ip", _span(gap), *TOPIC_ARRIVAL, "page")
        .select("ip", F.lag("page").over(within).alias("from_page"), F.col("page").alias("to_page"))
        .where("from_page is not null")
    )
    of_page = F.when(F.col("page").isNotNull(), order)
    spans = _session_spans(
        lines, gap, F.min_by("page", of_page).alias("first_page"), F.max_by("page", of_page).alias("last_page")
    ).where("first_page is not null")
    in_session = Window.partitionBy("ip", "session").orderBy("span")
    arrives = F.struct(
        F.coalesce(F.lag("last_page").over(in_session), F.lit(OUTSIDE)).alias("from_page"),
        F.col("first_page").alias("to_page"),
    )
    leaves = F.when(
        F.lead("first_page").over(in_session).isNull(),
        F.struct(F.col("last_page").alias("from_page"), F.lit(OUTSIDE).alias("to_page")),
    )
    border = spans.select("ip", F.array_compact(F.array(arrives, leaves)).alias("_moves")).select(
        "ip", F.inline("_moves")
    )
    return (
        inner.unionByName(border)
        .groupBy("from_page", "to_page", "ip")
        .agg(F.count(F.lit(1)).alias("moves"))
        .groupBy("from_page", "to_page")
        .agg(F.sum("moves").alias("moves"), F.count(F.lit(1)).alias("visitors"))
    )


def peak_request_rate(lines: DataFrame, seconds: int = 60) -> DataFrame:
    """Each address's busiest stretch of ``seconds``: ``ip, peak_requests, peak_start``.

    A stretch starts at a request and may start at any instant.  It reaches into the
    following span of ``seconds`` at most, so each span is counted by itself with the
    one after it at hand, and a busy address is spread over its spans.
    """
    here = Window.partitionBy("ip", "of").orderBy("micros").rangeBetween(0, seconds * 1_000_000 - 1)
    moments = (
        lines.filter(F.col("reason_count").isNull())
        .groupBy("ip", F.unix_micros("timestamp").alias("micros"))
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("span", F.floor(F.col("micros") / (seconds * 1_000_000)))
    )
    starts = (
        moments.select("*", F.explode(F.array("span", F.col("span") - 1)).alias("of"))
        .select("ip", "micros", "span", "of", F.sum("n").over(here).alias("requests"))
        .where("span = of")
    )
    best = F.max(F.struct("requests", (-F.col("micros")).alias("minus_start"))).alias("best")
    return starts.groupBy("ip").agg(best).select(
        "ip",
        F.col("best.requests").alias("peak_requests"),
        F.timestamp_micros(-F.col("best.minus_start")).alias("peak_start"),
    )
