"""Reconciliation, trigger coverage, the published log and the SQL reports."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quakespark.operators import reconcile
from quakespark.plans import analytics_jobs, feed_jobs, reports
from quakespark.schemas import CLEAN_SCHEMA
from quakespark.sources.log import read_log, write_log
from tests.conftest import assert_same_rows, duck, scale_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job, sql",
    [
        (analytics_jobs.store_reconciliation, analytics_jobs.STORE_RECONCILIATION_SQL),
        (analytics_jobs.waveform_trigger_coverage, analytics_jobs.WAVEFORM_TRIGGER_COVERAGE_SQL),
    ],
    ids=["store_reconciliation", "waveform_trigger_coverage"],
)
def test_matches_expected_sql(spark, job, sql, folder):
    got = [tuple(tuple(x) if isinstance(x, list) else x for x in row) for row in job(spark, scale_dir(folder)).collect()]
    want = [tuple(tuple(x) if isinstance(x, list) else x for x in row) for row in duck(scale_dir(folder)).sql(sql).fetchall()]
    assert_same_rows(got, want)


def test_every_status(spark):
    arrival = "timestamp timestamp, partition int, offset long"
    log = spark.createDataFrame(
        [("a", 1.0, None, 0, 1), ("a", 2.0, None, 0, 2), ("b", 3.0, None, 0, 3), ("c", 4.0, None, 0, 4), ("d", 5.0, None, 0, 5), (None, 9.0, None, 0, 6)],
        f"event_id string, mag double, {arrival}",
    )
    stored = spark.createDataFrame([("a", 1.0), ("b", 3.0), ("b", 2.5), ("c", 4.0), ("e", 1.0)], "event_id string, mag double")
    assert sorted(map(tuple, reconcile.store_status(log, stored).collect())) == [
        ("a", "stale", 2.0, 1, [1.0]), ("b", "superseded", 3.0, 2, [2.5, 3.0]), ("c", "current", 4.0, 1, [4.0]),
        ("d", "missing", 5.0, 0, []), ("e", "orphan", None, 1, [1.0]),
    ]


def test_sql_gives_the_reports(spark):
    source = scale_dir("sf0.01")
    got = {}
    for row in analytics_jobs.sql_analytics(spark, source).orderBy("report", "position").collect():
        got.setdefault(row.report, []).append((row.label, row.events, row.avg_mag, row.max_mag))
    want = {
        1: [(f"{r.net}/{r.depth_band}", r.total_events, r.avg_magnitude, r.max_magnitude) for r in reports.network_hotspots(spark, source).collect()],
        2: [(r.mag_class, r.event_count, None, None) for r in reports.mag_distribution(spark, source).collect()],
        3: [(r.depth_band, r.n, r.avg_mag, r.max_mag) for r in reports.depth_profile(spark, source).collect()],
        4: [(None if r.hour_of_day is None else str(r.hour_of_day), r.events, r.avg_mag, r.max_mag) for r in reports.hourly_activity(spark, source).collect()],
        5: [(r.net, r.tsunami_events, r.avg_mag, r.max_mag) for r in reports.tsunami_risk(spark, source).collect()],
        6: [(r.event_id, None, r.mag, r.mag) for r in reports.most_significant(spark, source).collect()],
        7: [(r.event_date and r.event_date.isoformat(), r.daily_count, r.avg_mag, r.max_mag) for r in reports.daily_trend(spark, source).collect()],
    }
    assert got == want
    assert spark.sql("SELECT count(*) FROM seismic_events").first()[0] > 0


def test_log_offsets_go_on_without_gaps(spark, tmp_path):
    path = str(tmp_path / "log")
    for start in (0, 50):
        messages = spark.range(start, start + 50).selectExpr("CAST(id AS STRING) AS key", "'{}' AS value", "id").repartition(7)
        write_log(messages, path, "t", order=["id"])
    rows = read_log(spark, path).orderBy("offset").collect()
    assert [(r.offset, r.partition, bytes(r.key).decode()) for r in rows] == [(i, 0, str(i)) for i in range(100)]


def test_clean_events_from_the_feed(spark):
    source = scale_dir("sf0.01")
    found = feed_jobs.feed_to_clean_events(spark, source)
    assert found.columns == ["offset", "timestamp", *CLEAN_SCHEMA.names]
    published = feed_jobs.publish_feed_log(spark, source)
    assert 0 < found.count() < published.count()
    assert found.agg(F.max("offset")).first()[0] < published.count()
    ordered = [r.timestamp for r in found.orderBy("offset").collect()]
    assert ordered == sorted(ordered)
    in_feed = duck(source).sql("SELECT DISTINCT f.id, f.properties.mag FROM (SELECT unnest(features) AS f FROM feed_snapshots)").fetchall()
    assert {(r.event_id, r.mag) for r in found.collect()} <= set(in_feed)
