"""Site reports: pages by day, countries of visitors, returning visitors, week over week.

Distinct addresses are counted exactly in two steps, first by address and then by what
is reported.  So a very popular page is spread over tasks by its visitors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logtally.functions.access_log import utc_day
from logtally.functions.geo_events import DEFAULT_COUNTRY
from logtally.operators.metrics import TOPIC_ARRIVAL, arrival_key, visits_by_ip

# Cohort of the addresses that were stored before.
EARLIER = "earlier"
_WEEK = 7 * 24


def page_traffic_by_day(lines: DataFrame) -> DataFrame:
    """``day, page, requests, visitors, errors`` over access lines with ``page`` and ``failed``.

    Lines without a page are left out; those without an address are requests of no visitor.
    """
    return (
        lines.where("page is not null")
        .groupBy(utc_day("timestamp").alias("day"), "page", "ip")
        .agg(F.count(F.lit(1)).alias("requests"), F.count_if("failed").alias("errors"))
        .groupBy("day", "page")
        .agg(
            F.sum("requests").alias("requests"),
            F.count_if(F.col("ip") != "").alias("visitors"),
            F.sum("errors").alias("errors"),
        )
    )


def country_of_address(events: DataFrame) -> DataFrame:
    """``ip, country``: the country that the last event to arrive for an address names.

    Only usable events whose geoip object has an address and a country count.
    """
    named = F.col("reason").isNull() & F.col("names_country") & F.col("geoip_address").isNotNull()
    return (
        events.filter(named)
        .groupBy(F.col("geoip_address").alias("ip"))
        .agg(F.max_by("country", arrival_key(TOPIC_ARRIVAL)).alias("country"))
    )


def access_visits_by_country(lines: DataFrame, countries: DataFrame) -> DataFrame:
    """``country, visits, addresses``: visits and addresses by the country last reported for an address.

    Visits are counted by address before they meet ``countries``, so both sides of the
    join have one row per address.
    """
    return (
        visits_by_ip(lines)
        .join(countries, "ip", "left")
        .groupBy(F.coalesce("country", F.lit(DEFAULT_COUNTRY)).alias("country"))
        .agg(F.sum("visits").alias("visits"), F.count(F.lit(1)).alias("addresses"))
    )


def visitor_retention(lines: DataFrame, cells: DataFrame) -> DataFrame:
    """``cohort, day, visitors, requests``: who comes each day, by the day of their first visit.

    Addresses that have a stored cell of any kind are of the cohort ``EARLIER``.
    """
    known = cells.select(F.col("row_key").alias("ip"), F.lit(EARLIER).alias("stored")).distinct()
    first = F.min("day").over(Window.partitionBy("ip"))
    return (
        lines.filter(F.col("reason_count").isNull())
        .groupBy("ip", utc_day("timestamp").alias("day"))
        .agg(F.count(F.lit(1)).alias("requests"))
        .withColumn("first_day", first)
        .join(known, "ip", "left")
        .groupBy(F.coalesce("stored", F.col("first_day").cast("string")).alias("cohort"), "day")
        .agg(F.count(F.lit(1)).alias("visitors"), F.sum("requests").alias("requests"))
    )


def _hour_of_bucket() -> F.Column:
    """Hours since 1970 of a bucket text in either form, or null."""
    usual = F.col("bucket").rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:00|T[0-9]{2}:00:00Z)\z")
    day = F.substring("bucket", 1, 10).try_cast("date")
    hour = F.substring("bucket", 12, 2).try_cast("int")
    real = usual & (F.substring("bucket", 1, 4) != "0000") & (hour < 24)
    return F.when(real, F.unix_date(day) * 24 + hour)


def traffic_week_over_week(table: DataFrame) -> DataFrame:
    """``hour, country, visits, week_before`` from a table of visits by bucket and country.

    Both spellings of an hour are added up; other buckets are left out.  A country has a
    row for an hour if it has visits then or a week earlier.
    """
    hours = (
        table.select(_hour_of_bucket().alias("h"), "country", "visits")
        .where("h is not null")
        .groupBy("h", "country")
        .agg(F.when(F.count("visits") == F.count(F.lit(1)), F.try_sum("visits")).alias("visits"))
    )
    span = hours.agg(F.min("h").alias("first"), F.max("h").alias("last")).first()
    if span["first"] is None:
        span = {"first": 0, "last": -1}
    # Each total stands in its own hour and, as the week before, in the same hour a week later.
    places = F.inline(
        F.array(
            F.struct(F.col("h").alias("at"), F.lit(0).alias("before")),
            F.struct((F.col("h") + _WEEK).alias("at"), F.lit(1).alias("before")),
        )
    )

    def total(before: int) -> F.Column:
        here = F.col("before") == before
        return F.when(F.count_if(here) == 0, F.lit(0)).otherwise(F.max(F.when(here, F.col("visits"))))

    return (
        hours.select("country", "visits", places)
        .where(F.col("at").between(span["first"] + _WEEK, span["last"]))
        .groupBy("at", "country")
        .agg(total(0).alias("visits"), total(1).alias("week_before"))
        .select(F.timestamp_seconds(F.col("at").cast("bigint") * 3600).alias("hour"), "country", "visits", "week_before")
    )
