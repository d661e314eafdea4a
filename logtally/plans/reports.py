"""Site reports over a data folder, ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtally.functions.access_log import is_failed, requested_page
from logtally.operators import quarantine as Q
from logtally.operators import reports as R
from logtally.operators import sessions as S
from logtally.operators.metrics import batch_start
from logtally.plans.batch import country_table_backfill_job
from logtally.plans.tables import access_lines, geo_records, table
from logtally.operators.parsing import parse_geo_events
from logtally.session import prepare_session
from logtally.sources.topic import record_value
from logtally.streaming.jobs import COUNTRY_INTERVAL, VISITS_INTERVAL


def _geo_events(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed geo events with the arrival columns of a topic record."""
    prepare_session(spark)
    return parse_geo_events(record_value(geo_records(spark, folder)))


def _page_requests(spark: SparkSession, folder: str) -> DataFrame:
    return access_lines(spark, folder).withColumns(
        {"page": requested_page("line"), "failed": is_failed("line")}
    )


def visitor_sessions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each address's requests grouped into sessions that end after 30 idle minutes."""
    return S.visitor_sessions(access_lines(spark, folder))


def page_flow_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which page visitors open next, with entry and exit pages."""
    return S.page_flow(_page_requests(spark, folder))


def peak_request_rate_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each address's busiest minute, for setting rate limits."""
    return S.peak_request_rate(access_lines(spark, folder))


def page_traffic_by_day_job(spark: SparkSession, folder: str) -> DataFrame:
    """Requests, distinct visitors and failed requests of every page, by day."""
    return R.page_traffic_by_day(_page_requests(spark, folder))


def access_visits_by_country_job(spark: SparkSession, folder: str) -> DataFrame:
    """Site visits by the country that the geo topic last reported for an address."""
    countries = R.country_of_address(_geo_events(spark, folder))
    return R.access_visits_by_country(access_lines(spark, folder), countries)


def visitor_retention_job(spark: SparkSession, folder: str) -> DataFrame:
    """Visitors of each day by the day of their first visit."""
    return R.visitor_retention(access_lines(spark, folder), table(spark, folder, "visitor_cells"))


def country_traffic_week_over_week_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each hour's visits per country beside those of a week earlier, stored history included."""
    return R.traffic_week_over_week(country_table_backfill_job(spark, folder))


def quarantine_by_batch_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined records of each batch, rule and reason, beside the batch's size."""
    return Q.batch_reason_counts(
        access_lines(spark, folder),
        _geo_events(spark, folder),
        batch_start("timestamp", VISITS_INTERVAL),
        batch_start("timestamp", COUNTRY_INTERVAL),
    )
