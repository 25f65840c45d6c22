"""Sources and sinks: GeoJSON documents, clean-event datasets, SQL over events, the log round trip."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F

from quakespark.operators import feed, reports
from quakespark.plans import inputs
from quakespark.schemas import CLEAN_FIELDS
from quakespark.sources.feed import read_feed
from quakespark.sources.log import read_log, write_log
from quakespark.sources.store import read_clean, write_events
from tests.conftest import scale_dir


def test_geojson_documents_flatten(spark):
    folder = tempfile.mkdtemp(prefix="geojson-")
    # A made-up feed document with a short coordinate list and a null geometry.
    doc = {
        "type": "FeatureCollection",
        "metadata": {"generated": 1700000000000, "url": "feed"},
        "features": [
            {"id": "x1", "properties": {"mag": 1.2, "place": "somewhere", "time": 1500, "type": "earthquake"},
             "geometry": {"coordinates": [10.5, -3.25, 7.0]}},
            {"id": "x2", "properties": {"mag": None, "time": 0}, "geometry": {"coordinates": [1.0, 2.0]}},
            {"id": "x3", "properties": {"time": 1000}, "geometry": None},
        ],
    }
    with open(os.path.join(folder, "all_hour_1.json"), "w") as fh:
        json.dump(doc, fh, indent=2)
    snaps = read_feed(spark, folder)
    rows = {r["event_id"]: r for r in feed.flatten_features(snaps).collect()}
    assert snaps.first()["feed"] == "all_hour" and snaps.first()["generated_ms"] == 1700000000000
    assert (rows["x1"]["longitude"], rows["x1"]["latitude"], rows["x1"]["depth_km"]) == (10.5, -3.25, 7.0)
    assert rows["x1"]["time_iso"] == "1970-01-01T00:00:01.500000"
    assert rows["x2"]["depth_km"] is None and rows["x2"]["time_iso"] is None
    assert rows["x3"]["longitude"] is None and rows["x3"]["time_iso"] == "1970-01-01T00:00:01"


def test_clean_dataset_round_trips_in_both_formats(spark):
    clean = inputs.clean(spark, scale_dir("odd"))
    for fmt in ("parquet", "json"):
        path = tempfile.mkdtemp(prefix=f"clean-{fmt}-")
        write_events(clean, path, fmt)
        back = read_clean(spark, path, fmt)
        assert back.columns == CLEAN_FIELDS
        assert sorted(back.collect()) == sorted(clean.collect())


def test_sql_over_events_matches_dataframe_report(spark):
    clean = inputs.clean(spark, scale_dir("sf0.01"))
    by_sql = reports.sql_over_events(
        clean,
        "SELECT net, count(*) AS event_count FROM seismic_events GROUP BY net ORDER BY event_count DESC, net LIMIT 10",
    )
    assert by_sql.collect() == reports.network_counts(clean).collect()


def test_published_log_round_trips(spark):
    folder = tempfile.mkdtemp(prefix="log-")
    messages = spark.createDataFrame([("k1", '{"event_id": "k1", "mag": null}'), ("k2", '{"event_id": "k2"}')], "key string, value string")
    write_log(messages, folder, "seismic-events")
    back = read_log(spark, folder).select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"), "topic")
    assert sorted((r["key"], r["value"], r["topic"]) for r in back.collect()) == [
        ("k1", '{"event_id": "k1", "mag": null}', "seismic-events"),
        ("k2", '{"event_id": "k2"}', "seismic-events"),
    ]
