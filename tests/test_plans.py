"""Physical plans: no Python in the hot path, bounded broadcasts, top-k, pushdown and pruning."""

from __future__ import annotations

import re

import pytest

from quakespark.operators import waveform
from quakespark.plans import inputs, log_jobs, reports
from tests.conftest import scale_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_reports_use_bounded_sort(spark):
    src = scale_dir("sf0.01")
    for job in (reports.network_hotspots, reports.network_counts, reports.most_significant, reports.daily_trend):
        assert "TakeOrderedAndProject" in plan(job(spark, src)), job.__name__


def test_reports_read_only_needed_columns(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    text = plan(reports.network_hotspots(spark, scale_dir("sf0.01")))
    read = re.search(r"ReadSchema: struct<(.*?)>", text)[1]
    assert {c.split(":")[0] for c in read.split(",")} == {"mag", "latitude", "longitude", "depth_km", "net", "event_type", "tsunami"}
    assert "EqualTo(event_type,earthquake)" in text
    assert "partial_count" in text


def test_waveform_expiry_reaches_the_scan(spark):
    rows = waveform.waveform_rows(inputs.waveform_samples(spark, scale_dir("sf0.01")), "2027-04-20 00:00:00")
    text = plan(rows)
    assert "PushedFilters: [IsNotNull(received_at), GreaterThan(received_at" in text


def test_first_arrival_combines_before_the_shuffle(spark):
    text = plan(log_jobs.dedup_first_seen(spark, scale_dir("sf0.01")))
    assert "partial_min" in text
    assert "ReadSchema: struct<offset:bigint,partition:int,timestamp:timestamp,event_id:string,mag:double>" in text
