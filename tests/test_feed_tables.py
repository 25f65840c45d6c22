"""Feed, waveform and keyed-table jobs against expected-result SQL, plus round trips and replays."""

from __future__ import annotations

import json

import pytest

from quakespark.plans import feed_jobs
from quakespark.schemas import WIRE_FIELDS
from tests.conftest import duck, scale_dir


def _flat(rows):
    out = []
    for r in rows:
        out.append(tuple(tuple(x) if hasattr(x, "__fields__") else x for x in r))
    return out


def test_published_messages_follow_the_wire_format(spark):
    src = scale_dir("odd")
    messages = feed_jobs.publish_feed_log(spark, src).collect()
    keys = duck(src).sql(feed_jobs.PUBLISHED_KEYS_SQL).fetchall()
    assert sorted((m["snapshot_id"], m["position"], m["key"]) for m in messages) == sorted(keys)
    flat = {(r["snapshot_id"], r["position"]): r for r in feed_jobs.flatten_feed(spark, src).collect()}
    for m in messages:
        value = json.loads(m["value"])
        assert list(value) == WIRE_FIELDS
        row = flat[(m["snapshot_id"], m["position"])]
        assert value["event_id"] == m["key"] == row["event_id"]
        for name in ("mag", "place", "time_ms", "time_iso", "depth_km", "longitude", "latitude", "nst", "status"):
            assert value[name] == row[name], name


def test_publishing_twice_gives_the_same_messages(spark):
    src = scale_dir("odd")
    first = sorted(feed_jobs.publish_feed_log(spark, src).collect())
    second = sorted(feed_jobs.publish_feed_log(spark, src).collect())
    assert first == second
