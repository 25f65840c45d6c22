"""History, repair, map, field audit, backfill, recordings and scoring jobs against SQL, laws and small cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quakespark.models import magnitude
from quakespark.operators import audit, history, reconcile
from quakespark.plans import analytics_jobs, inputs, model_jobs, stream_jobs
from quakespark.schemas import LOG_SCHEMA
from tests.conftest import assert_same_rows, duck, scale_dir

CASES = {
    "repair": (analytics_jobs.repair_event_store, analytics_jobs.REPAIR_EVENT_STORE_SQL),
    "history": (analytics_jobs.event_version_history, analytics_jobs.EVENT_VERSION_HISTORY_SQL),
    "tiles": (analytics_jobs.map_tiles, analytics_jobs.MAP_TILES_SQL),
    "backfill": (stream_jobs.backfill_then_stream, stream_jobs.BACKFILL_THEN_STREAM_SQL),
    "recordings": (stream_jobs.stream_trigger_recordings, stream_jobs.STREAM_TRIGGER_RECORDINGS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_jobs_match_expected_sql(spark, name, scale):
    job, sql = CASES[name]
    assert_same_rows(job(spark, scale_dir(scale)).collect(), duck(scale_dir(scale)).execute(sql).fetchall())


def test_repairing_twice_changes_nothing(spark):
    source = scale_dir("odd")
    repaired = analytics_jobs.repair_event_store(spark, source)
    logged = analytics_jobs.shape_rows(inputs.clean_with_arrival(spark, source), analytics_jobs.LOAD_DATE, analytics_jobs.ARRIVAL_ORDER)
    again = reconcile.repaired_store(logged, repaired.drop("action"))
    assert {r["action"] for r in again.select("action").distinct().collect()} <= {"kept", "unmatched"}
    assert sorted(map(str, again.drop("action").collect())) == sorted(map(str, repaired.drop("action").collect()))


def test_versions_of_an_event(spark):
    # Invented messages: (minutes, magnitude). Equal neighbours are one version, a return to 2.0 is a new one.
    mags = [(0, 2.0), (1, 2.0), (90, 2.0), (91, None), (200, None), (300, 2.0), (301, 3.0), (302, 3.0)]
    start = dt.datetime(2026, 10, 1)
    rows = [(i, 0, start + dt.timedelta(minutes=m), "a", mag) for i, (m, mag) in enumerate(mags)]
    log = spark.createDataFrame(rows, "offset long, partition int, timestamp timestamp, event_id string, mag double")
    others = [F.lit(None).cast(inputs.PARSED_LOG_SCHEMA[c].dataType).alias(c) for c in history.STATE if c != "mag"]
    found = history.event_versions(log.select("*", *others)).orderBy("version").collect()
    at = lambda minutes: start + dt.timedelta(minutes=minutes)
    assert [(r["version"], r["valid_from"], r["valid_to"], r["messages"], r["mag"]) for r in found] == [
        (1, at(0), at(91), 3, 2.0), (2, at(91), at(300), 2, None), (3, at(300), at(301), 1, 2.0), (4, at(301), None, 2, 3.0),
    ]


def test_fields_of_made_up_messages(spark):
    texts = ['{"mag": 2.5, "place": null, "extra": 1}', '{"mag": "2.5", "nst": 3, "extra": null}', '{"place": 7}', "[1]", "", None]
    rows = [(None, None if text is None else text.encode(), "t", 0, i, dt.datetime(2026, 10, 1)) for i, text in enumerate(texts)]
    found = {r["field"]: tuple(r)[1:] for r in audit.wire_fields(spark.createDataFrame(rows, LOG_SCHEMA)).collect()}
    assert found["mag"] == (True, 1, 0, 1, 1, 1)
    assert found["place"] == (True, 1, 1, 1, 0, 2)
    assert found["nst"] == (True, 2, 0, 0, 1, None)
    assert found["extra"] == (False, 1, 1, 0, 1, None)
    assert found["event_id"] == (True, 3, 0, 0, 0, None) and len(found) == 19


def test_field_counts_add_up_on_the_log(spark):
    source = scale_dir("odd")
    rows = analytics_jobs.wire_field_audit(spark, source).collect()
    objects = inputs.parsed(spark, source, with_object_flag=True).where("is_object").count()
    assert {r["absent"] + r["nulls"] + r["mistyped"] + r["valid"] for r in rows} == {objects}
    assert sum(r["known"] for r in rows) == 18


def test_magnitudes_without_the_significance_score(spark, tmp_path):
    source = scale_dir("sf0.01")
    rows = model_jobs.magnitude_without_sig(spark, source).collect()
    split = model_jobs.train_test_split(spark, source).where("side = 'test'").collect()
    assert sorted(r["event_id"] for r in rows) == sorted(r["event_id"] for r in split)
    errors = {c: sum((r["actual_mag"] - r[c]) ** 2 for r in rows) for c in ("predicted_with_sig", "predicted_without_sig")}
    mean = sum(r["actual_mag"] for r in rows) / len(rows)
    assert errors["predicted_with_sig"] < errors["predicted_without_sig"] < sum((r["actual_mag"] - mean) ** 2 for r in rows)

    scored = stream_jobs.stream_magnitude_scoring(spark, source)
    again = stream_jobs.stream_magnitude_scoring(spark, source)
    assert sorted(scored.collect(), key=lambda r: r["offset"]) == sorted(again.collect(), key=lambda r: r["offset"])
    located = inputs.parsed(spark, source).where("event_type = 'earthquake' AND latitude IS NOT NULL AND longitude IS NOT NULL AND depth_km IS NOT NULL")
    model = magnitude.load_model(model_jobs.paths(spark, source)["without_sig"])
    filled = stream_jobs.impute_defaults(located).select("offset", *model_jobs.RAW_FEATURES)
    batch = {r["offset"]: r["prediction"] for r in magnitude.predict_magnitude(model, filled).select("offset", "prediction").collect()}
    assert {r["offset"]: r["predicted_mag"] for r in scored.collect()} == batch
    assert scored.where("mag IS NULL").count() > 0
