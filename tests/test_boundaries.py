"""Boundary rows: every threshold, every default, event dates, clusters, and upsert properties."""

from __future__ import annotations

import os
import random
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quakespark.functions import alert_level, depth_band, mag_class, significance_flag
from quakespark.operators.clean import clean_events, event_table_rows
from quakespark.schemas import PARSED_SCHEMA
from quakespark.sources.store import read_table, upsert


def _one_col(spark, values, kind="double"):
    return spark.createDataFrame([(v,) for v in values], f"x {kind}")


def test_depth_bands(spark):
    df = _one_col(spark, [-1.0, 69.99, 70.0, 299.99, 300.0, None])
    got = [r[0] for r in df.select(depth_band("x")).collect()]
    assert got == ["shallow", "shallow", "intermediate", "intermediate", "deep", "deep"]


def test_magnitude_classes(spark):
    df = _one_col(spark, [-0.5, 2.49, 2.5, 4.0, 5.0, 6.0, 7.0])
    got = [r[0] for r in df.select(mag_class("x")).collect()]
    assert got == ["micro", "micro", "minor", "light", "moderate", "strong", "major"]


def test_alert_and_significance_ladders(spark):
    df = _one_col(spark, [4.0, 4.99, 5.0, 6.0, 7.0, None])
    assert [r[0] for r in df.select(alert_level("x")).collect()][:5] == ["green", "green", "yellow", "orange", "red"]
    assert [r[0] for r in df.select(significance_flag("x")).collect()] == ["", "", "significant", "significant", "major event", ""]


def _parsed(spark, rows):
    names = [f.name for f in PARSED_SCHEMA.fields]
    full = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, PARSED_SCHEMA)


def test_clean_defaults_and_filters(spark):
    base = {"event_id": "e", "mag": 1.0, "latitude": 1.0, "longitude": 2.0, "depth_km": 5.0, "event_type": "earthquake"}
    rows = [
        base,
        {**base, "event_id": "blast", "event_type": "quarry blast"},
        {**base, "event_id": "upper", "event_type": "Earthquake"},
        {**base, "event_id": "nodepth", "depth_km": None},
        {**base, "event_id": "filled", "gap": None, "rms": None, "nst": None, "net": None, "tsunami": None, "sig": None},
    ]
    got = {r["event_id"]: r for r in clean_events(_parsed(spark, rows)).collect()}
    assert set(got) == {"e", "filled"}
    f = got["filled"]
    assert (f["gap"], f["rms"], f["nst"], f["net"], f["tsunami_flag"], f["sig"]) == (180.0, 0.0, 0, "unknown", 0, None)


def test_event_dates(spark):
    base = {"event_id": "e", "mag": 1.0, "latitude": 1.0, "longitude": 2.0, "depth_km": 5.0, "event_type": "earthquake"}
    rows = [
        {**base, "event_id": "none", "time_iso": None},
        {**base, "event_id": "empty", "time_iso": ""},
        {**base, "event_id": "junk", "time_iso": "junk"},
        {**base, "event_id": "late", "time_iso": "2026-10-21T23:59:59.999999"},
        {**base, "event_id": "whole", "time_iso": "2026-10-21T06:19:53"},
    ]
    got = {r["event_id"]: r["event_date"].isoformat() for r in event_table_rows(clean_events(_parsed(spark, rows)), "2026-11-01").collect()}
    assert got == {"none": "2026-11-01", "empty": "2026-11-01", "late": "2026-10-21", "whole": "2026-10-21"}


_batch = st.lists(st.tuples(st.integers(0, 4), st.integers(0, 9), st.integers(0, 99)), min_size=1, max_size=6)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batches=st.lists(_batch, min_size=1, max_size=3), seed=st.integers(0, 1000))
def test_upsert_keeps_latest_version_in_any_order(spark, batches, seed):
    folder = tempfile.mkdtemp(prefix="upsert-")
    path = os.path.join(folder, "table")
    order = list(range(len(batches))) + [0]
    random.Random(seed).shuffle(order)
    for i in order:
        rows = spark.createDataFrame(batches[i], "k int, v int, payload int").withColumn("part", F.col("k") % 2)
        upsert(spark, rows, path, key=["k"], version=["v", "payload"], partition_by=["part"])
    want = {}
    for batch in batches:
        for k, v, p in batch:
            want[k] = max(want.get(k, (v, p)), (v, p))
    got = {r["k"]: (r["v"], r["payload"]) for r in read_table(spark, path, ["k"]).collect()}
    assert got == want


_arrivals = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 40 * 60)), min_size=1, max_size=30)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(arrivals=_arrivals)
def test_horizon_dedup_bounds_hold_for_any_arrivals(spark, arrivals):
    import datetime as dt

    from tests.test_streaming import deduplicated

    base = dt.datetime(2024, 1, 1)
    rows = [(i, 0, base + dt.timedelta(minutes=m), e) for i, (e, m) in enumerate(arrivals)]
    df = spark.createDataFrame(rows, "offset long, partition int, timestamp timestamp, event_id string")
    kept = {r["offset"] for r in deduplicated(df, 2, batches=3).collect()}
    horizon = dt.timedelta(hours=2)
    for event in {e for e, _ in arrivals}:
        mine = sorted((r for r in rows if r[3] == event), key=lambda r: (r[2], r[1], r[0]))
        assert mine[0][0] in kept
        last = None
        for offset, _, ts, _ in mine:
            if last is not None and ts - last < horizon:
                assert offset not in kept
            if last is not None and ts - last > 2 * horizon:
                assert offset in kept
            if offset in kept:
                last = ts


def test_results_do_not_depend_on_row_order(spark):
    from tests.conftest import scale_dir

    from quakespark.operators import feed, waveform
    from quakespark.operators.dedup import first_arrival
    from quakespark.plans import inputs

    src = scale_dir("odd")
    parsed = inputs.parsed(spark, src)
    snaps = inputs.snapshots(spark, src)
    samples = inputs.waveform_samples(spark, src)
    for build, table in (
        (lambda t: first_arrival(t), parsed),
        (lambda t: feed.combine_feeds(feed.flatten_features(t)), snaps),
        (lambda t: waveform.waveform_rows(t, "2027-04-20 00:00:00"), samples),
    ):
        shuffled = table.repartition(7, F.rand(seed=3))
        assert sorted(build(table).collect()) == sorted(build(shuffled).collect())
