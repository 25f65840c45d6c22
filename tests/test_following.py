"""Outputs that follow a growing log, tables that survive broken writes, and strict reading of messages."""

from __future__ import annotations

import datetime
import os
import shutil

import pytest
from pyspark.sql import functions as F

from quakespark.functions import is_json_object, is_single_json_value, parse_iso_utc
from quakespark.operators.parse import parse_events, peek_fields
from quakespark import config
from quakespark.plans import inputs, reports, stream_jobs, validation_jobs
from quakespark.schemas import  LOG_SCHEMA
from quakespark.sources import store
from quakespark.streaming.events import stream_events
from tests.conftest import scale_dir


@pytest.fixture
def growing(tmp_path):
    """A folder whose log has one file, and a function that adds a file to it."""
    log = tmp_path / "in" / "quake_log.parquet"
    log.mkdir(parents=True)

    def add(name: str) -> None:
        shutil.copy(os.path.join(scale_dir("sf0.001"), "quake_log.parquet"), log / name)

    add("a.parquet")
    return tmp_path / "in", add


@pytest.mark.parametrize("scheme", ["", "file://"])
def test_new_log_files_are_read(spark, growing, scheme):
    folder, add = growing
    source = f"{scheme}{folder}"
    total = inputs.log(spark, source).count()
    first = reports.stage_counts(spark, source).collect()
    add("b.parquet")
    assert inputs.parsed(spark, source).count() == 2 * total
    assert reports.stage_counts(spark, source).collect() == [tuple(2 * count for count in row) for row in first]
    assert reports.clean_events_etl(spark, source).count() == inputs.clean(spark, source).count()


def test_each_log_file_is_parsed_once(spark, growing, monkeypatch):
    folder, add = growing
    parsed = []
    real = inputs.parse_files
    monkeypatch.setattr(inputs, "parse_files", lambda spark, files: parsed.append([os.path.basename(f) for f in files]) or real(spark, files))
    for _ in range(2):
        inputs.parsed(spark, str(folder))
    add("b.parquet")
    for _ in range(2):
        inputs.parsed(spark, str(folder))
    assert parsed == [["a.parquet"], ["b.parquet"]]


def test_streams_follow_a_log_whose_files_are_added_and_replaced(spark, growing):
    folder, add = growing
    log = folder / "quake_log.parquet"

    def check() -> int:
        source = str(folder)
        kept = reports.stage_counts(spark, source).collect()
        monitored = stream_jobs.stream_monitor(spark, source)
        alerts = stream_jobs.stream_alerts(spark, source)
        batch = stream_events(inputs.parsed(spark, source))
        assert sorted(r["offset"] for r in monitored.collect()) == sorted(r["offset"] for r in batch.collect()), kept
        strong = batch.where("mag >= 4 AND event_ts IS NOT NULL").select("event_id", "event_ts").distinct()
        assert alerts.count() == strong.count()
        return monitored.count()

    first = check()
    add("b.parquet")
    assert check() == 2 * first
    inputs.log(spark, scale_dir("sf0.01")).limit(2000).coalesce(1).write.parquet(str(folder / "new"))
    os.replace(next((folder / "new").glob("*.parquet")), log / "a.parquet")
    for crc in log.glob(".*.crc"):
        crc.unlink()
    assert check() != 2 * first


def _rows(spark, *rows):
    return spark.createDataFrame(rows, "k int, v int")


def test_upserts_keep_all_rows_without_success_markers(spark, tmp_path):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        for k in (1, 2, 3):
            store.upsert(spark, _rows(spark, (k, k)), str(tmp_path), ["k"], ["v"])
    finally:
        conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
    assert sorted(map(tuple, store.read_table(spark, str(tmp_path), ["k"]).collect())) == [(1, 1), (2, 2), (3, 3)]


def test_a_write_that_stops_midway_changes_nothing(spark, tmp_path):
    store.upsert(spark, _rows(spark, (1, 1), (2, 2)), str(tmp_path), ["k"], ["v"])
    # One of many tasks fails; the others have written their rows by then.
    rows = spark.range(3, 5000, 1, 50).selectExpr("CAST(id AS INT) AS k", "IF(id = 4999, CAST(raise_error('stopped') AS INT), CAST(id AS INT)) AS v")
    with pytest.raises(Exception, match="stopped"):
        store.upsert(spark, rows, str(tmp_path), ["k"], ["v"])
    assert sorted(map(tuple, store.read_table(spark, str(tmp_path), ["k"]).collect())) == [(1, 1), (2, 2)]


def test_replay_writes_nothing_null_keys_included(spark, tmp_path):
    rows = _rows(spark, (None, 1), (1, 1))
    files = set()
    for _ in range(3):
        store.upsert(spark, rows, str(tmp_path), ["k"], ["v"])
        files.add(tuple(store.list_names(spark, str(tmp_path))))
    assert len(files) == 1
    assert store.read_table(spark, str(tmp_path), ["k"]).count() == 2


def test_rows_of_an_earlier_load_rank_below_all_others(spark, tmp_path):
    base = _rows(spark, (1, 100), (2, 100))
    for _ in range(2):
        stored = store.upsert(spark, _rows(spark, (1, 1), (3, 3)), str(tmp_path), ["k"], ["v"], base=base)
    assert sorted(map(tuple, stored.collect())) == [(1, 1), (2, 100), (3, 3)]


def test_datasets_have_a_newest_version(spark, tmp_path):
    path = str(tmp_path / "set")
    assert not store.version_exists(spark, path)
    first = store.write_version(_rows(spark, (1, 1)), path)
    store.write_version(_rows(spark, (2, 2)), path)
    assert [tuple(r) for r in store.read_version(spark, path).collect()] == [(2, 2)]
    assert [tuple(r) for r in first.collect()] == [(1, 1)]


# Made-up messages: (text, whether it is one JSON value, whether it is an object).
MESSAGES = [
    ('{"a":1}', True, True), (' {"a":1} ', True, True), ("[1]", True, False), ("null", True, False), ("12", True, False),
    ("{'a':1}", False, False), ('{"a":1}] garbage', False, False), ('{"a":1}],[{"b":2}', False, False), ('{"a":"x\ny"}', False, False),
    ('{"a":NaN}', False, False), ("{bad", False, False), ("", False, False), ('{"a":1} {"b":2}', False, False), ("<html>", False, False),
]


def test_only_the_json_grammar_counts(spark):
    frame = spark.createDataFrame([(i, m[0]) for i, m in enumerate(MESSAGES)], "i int, t string")
    got = frame.select("i", is_single_json_value("t"), is_json_object("t")).orderBy("i").collect()
    assert [tuple(r)[1:] for r in got] == [m[1:] for m in MESSAGES]
    broken = spark.createDataFrame([(bytearray(b'{"a":"\xff"}'),)], "b binary").select(is_json_object(F.col("b").cast("string")))
    assert broken.first()[0] is False


def _log(spark, *values):
    at = datetime.datetime(2026, 10, 1)
    return spark.createDataFrame([(i, bytearray(v.encode()), at) for i, v in enumerate(values)], "offset long, value binary, timestamp timestamp").select(
        *[F.col(f.name) if f.name in ("offset", "value", "timestamp") else F.lit(None).cast(f.dataType).alias(f.name) for f in LOG_SCHEMA.fields]
    )


def test_numbers_must_be_numbers(spark):
    log = _log(spark, '{"mag":"NaN"}', '{"mag":"Infinity"}', '{"mag":"12d"}', '{"mag":"2.5"}', '{"mag":2.5}')
    assert [r["mag"] for r in parse_events(log).orderBy("offset").collect()] == [None, None, None, None, 2.5]
    assert [r["magnitude"] for r in peek_fields(log).orderBy("offset").collect()] == [None, None, None, 2.5, 2.5]


def test_only_full_times_without_a_zone_are_times(spark):
    texts = ["2026-10-01T12:30:00", "2026-10-01T12:30:00.123456", "12:30:00", "2026", "2026-10-01", "2026-10-01T12:30:00Z", "", "unknown", None]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r[0] for r in frame.orderBy("i").select(parse_iso_utc("t")).collect()]
    assert got == [datetime.datetime(2026, 10, 1, 12, 30), datetime.datetime(2026, 10, 1, 12, 30, 0, 123456)] + [None] * 7


def test_validation_reports_on_a_missing_store_and_an_empty_log(spark, tmp_path):
    _log(spark).write.parquet(str(tmp_path / "quake_log.parquet"))
    rows = {r["name"]: r["status"] for r in validation_jobs.validation_report(spark, str(tmp_path)).collect()}
    assert len(rows) == 17
    assert {rows[name] for name in ("log not empty", "events stored", "alerts stored", "predictions stored", "model reload", "clean volume")} == {"FAIL"}
