"""Aftershock sequences against the rule applied one earthquake at a time."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from quakespark.operators.aftershocks import aftershock_sequences
from quakespark.plans import added_jobs, log_jobs
from tests.conftest import scale_dir

SCHEMA = "event_id string, event_time timestamp, mag double, latitude double, longitude double"


def distance(a, b):
    rise, turn = math.radians(b[3] - a[3]) / 2, math.radians(b[4] - a[4]) / 2
    chord = math.sin(rise) ** 2 + math.cos(math.radians(a[3])) * math.cos(math.radians(b[3])) * math.sin(turn) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(chord, 1)))


def sequences(events):
    claimed, found = set(), {}
    for m in sorted((e for e in events if e[2] >= 6), key=lambda e: (-e[2], e[1], e[0])):
        if m[0] in claimed:
            continue
        km = 10 ** (0.1238 * m[2] + 0.983)
        days = 10 ** (0.032 * m[2] + 2.7389) if m[2] >= 6.5 else 10 ** (0.5409 * m[2] - 0.547)
        own = [
            e for e in events
            if e[0] not in claimed and e[2] <= m[2] and 0 < (e[1] - m[1]).total_seconds() <= days * 86400 and distance(m, e) <= km
        ]
        claimed |= {e[0] for e in own}
        last = max(((e[1] - m[1]).total_seconds() / 3600 for e in own), default=None)
        found[m[0]] = (len(own), max((e[2] for e in own), default=None), last, max((distance(m, e) for e in own), default=None))
    return found


def check(result, events):
    got = {r["mainshock_id"]: tuple(r)[3:] for r in result.collect()}
    want = sequences(events)
    assert got.keys() == want.keys()
    for key, row in want.items():
        assert got[key] == pytest.approx(row, abs=1e-6), key
    return want


def test_sequences_across_the_date_line_and_poles(spark):
    rng, events = random.Random(4), []
    # Invented swarms: in the open, across longitude 180, at a pole and near one.
    for lat, lon in ((10, 20), (-20, 180), (89.9, 0), (85, -179.9)):
        for _ in range(120):
            mag = round(rng.choice([rng.uniform(2, 6), rng.uniform(6, 8), 6.5]), 1)
            east = lon + rng.uniform(-2, 2) / max(math.cos(math.radians(lat)), 0.02)
            at = dt.datetime(2026, 1, 1) + dt.timedelta(hours=rng.randrange(30_000))
            events.append((f"e{len(events)}", at, mag, max(-90.0, min(90.0, lat + rng.uniform(-0.8, 0.8))), (east + 180) % 360 - 180))
    want = check(aftershock_sequences(spark.createDataFrame(events, SCHEMA)), events)
    assert sum(row[0] for row in want.values()) > 100


def test_sequences_of_the_log(spark):
    source = scale_dir("sf0.01")
    events = []
    for row in log_jobs.dedup_clean(spark, source).collect():
        try:
            events.append((row["event_id"], dt.datetime.fromisoformat(row["time_iso"]), row["mag"], row["latitude"], row["longitude"]))
        except (TypeError, ValueError):
            continue
    check(added_jobs.aftershock_sequences(spark, source), events)


def test_no_strong_events(spark):
    assert aftershock_sequences(spark.createDataFrame([], SCHEMA)).count() == 0
