"""Physical plans: no Python evaluation, one exchange per aggregate, pruned scans."""

from __future__ import annotations

import os

import pytest

from logtally.plans import batch
from rows import access_line, topic_records

JOBS = [
    "visits_by_ip_job",
    "last_seen_by_ip_job",
    "visitor_profile_job",
    "visits_by_country_job",
    "country_wide_row_job",
    "metric_lookup_job",
    "malformed_reason_counts_job",
    "batch_visits_by_ip_job",
    "last_seen_from_archive_job",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_evaluation(spark, data_root, name):
    plan = plan_text(getattr(batch, name)(spark, os.path.join(data_root, "sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan


@pytest.mark.parametrize("name", ["visits_by_ip_job", "last_seen_by_ip_job", "visitor_profile_job", "visits_by_country_job"])
def test_one_exchange_per_aggregate(spark, data_root, name):
    plan = plan_text(getattr(batch, name)(spark, os.path.join(data_root, "sf0.001")))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_" in plan  # map-side combine before the shuffle


def test_scan_reads_only_needed_columns(spark, data_root):
    plan = plan_text(batch.visits_by_ip_job(spark, os.path.join(data_root, "sf0.001")))
    assert "ReadSchema: struct<value:binary,topic:string>" in plan
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,Kafka-Testing)]" in plan


def test_geo_document_parsed_once(spark, data_root):
    plan = plan_text(batch.visits_by_country_job(spark, os.path.join(data_root, "sf0.001")))
    assert plan.count("parseJson") == 1


def test_text_archive_is_read_back_without_the_lines(spark, scratch):
    # Made-up lines: the third second has only a line without a timestamp, the fourth only a null.
    values = [access_line("10.0.0.1"), access_line("10.0.0.2"), access_line("10.0.0.2"), "10.0.0.3 - -", None]
    topic_records(spark, values, seconds=[0, 1, 1.5, 2, 3]).write.parquet(f"{scratch}/access_records.parquet")
    archive = batch.batch_text_archive_job(spark, scratch)
    assert "ReadSchema: struct<topic:string,timestamp:timestamp>" in plan_text(archive)
    assert sorted((r.batch_start.second, r.value) for r in archive.collect()) == [
        (0, "10.0.0.1,01/Nov/2026:10:00:00"), *[(1, "10.0.0.2,01/Nov/2026:10:00:00")] * 2,
    ]
