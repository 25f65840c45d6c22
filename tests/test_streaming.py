"""Streaming jobs: expected-result SQL, window invariants, dedup bounds, late data and restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quakespark.operators.parse import parse_events
from quakespark.plans import inputs, stream_jobs
from quakespark.schemas import ALERT_FIELDS, ALERT_KEY, LOG_SCHEMA, REGION_STATS_KEY
from quakespark.sources.log import read_log_stream
from quakespark.sources.store import read_table
from quakespark.streaming import dedup, sinks, windows
from quakespark.streaming.events import stream_events
from tests.conftest import assert_same_rows, duck, scale_dir

CASES = {
    "stream_monitor": (stream_jobs.stream_monitor, stream_jobs.STREAM_MONITOR_SQL),
    "stream_alerts": (stream_jobs.stream_alerts, stream_jobs.STREAM_ALERTS_SQL),
    "window_stats": (stream_jobs.window_stats, stream_jobs.WINDOW_STATS_SQL),
    "stream_window_stats": (stream_jobs.stream_window_stats, stream_jobs.STREAM_WINDOW_STATS_SQL),
    "live_streams": (stream_jobs.live_streams, stream_jobs.LIVE_STREAMS_SQL),
    "stream_late_drops": (stream_jobs.stream_late_drops, stream_jobs.STREAM_LATE_DROPS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_jobs_match_expected_sql(spark, name, scale):
    job, sql = CASES[name]
    src = scale_dir(scale)
    assert_same_rows(job(spark, src).collect(), duck(src).sql(sql).fetchall())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_region_stats_keep_latest_window(spark, scale):
    src = scale_dir(scale)
    got = stream_jobs.stream_region_stats(spark, src).drop("updated_at").collect()
    assert_same_rows(got, duck(src).sql(stream_jobs.STREAM_REGION_STATS_SQL).fetchall())


def test_window_counts_are_twice_the_timed_rows(spark):
    src = scale_dir("sf0.01")
    total = stream_jobs.window_stats(spark, src).agg(F.sum("event_count")).first()[0]
    timed = stream_jobs.stream_monitor(spark, src).where("event_ts IS NOT NULL").count()
    assert total == 2 * timed


def deduplicated(messages, hours: int, batches: int):
    """What the dedup stream keeps of messages that come in a number of micro-batches, with a restart after each."""
    spark, folder = messages.sparkSession, tempfile.mkdtemp(prefix="dedup-")
    order = Window.orderBy("timestamp", "partition", "offset")
    placed = messages.withColumn("batch", F.ntile(batches).over(order)).persist()
    schema = "offset long, partition int, timestamp timestamp, event_id string"
    for i in range(1, batches + 1):
        placed.where(F.col("batch") == i).drop("batch").coalesce(2).write.parquet(f"{folder}/in/{i}")
        kept = dedup.dedup_stream(spark.readStream.schema(schema).parquet(f"{folder}/in/*"), hours)
        sinks.await_streams([sinks.start_file_sink(kept, f"{folder}/out", f"{folder}/checkpoint")])
    return spark.read.schema("offset long, event_id string, timestamp timestamp").parquet(f"{folder}/out")


@pytest.mark.parametrize("batches", [1, 4])
def test_horizon_dedup_bounds(spark, batches):
    hours = 6
    messages = inputs.parsed(spark, scale_dir("odd")).select("offset", "partition", "timestamp", "event_id")
    kept = deduplicated(messages, hours, batches).toPandas()
    assert kept["offset"].is_unique
    allm = messages.where("event_id IS NOT NULL").toPandas().sort_values(["timestamp", "partition", "offset"])
    kept_set = set(kept["offset"])
    horizon = pd.Timedelta(hours=hours)
    for _, group in allm.groupby("event_id"):
        rows = list(group.itertuples())
        assert rows[0].offset in kept_set
        last = None
        for r in rows:
            if last is not None:
                gap = r.timestamp - last
                if gap < horizon:
                    assert r.offset not in kept_set
                if gap > 2 * horizon:
                    assert r.offset in kept_set
            if r.offset in kept_set:
                last = r.timestamp


def test_horizon_dedup_on_whole_log_keeps_first_arrivals(spark):
    src = scale_dir("sf0.01")
    kept = stream_jobs.dedup_stream(spark, src)
    first = duck(src).sql(
        f"WITH {inputs.PARSED_EVENTS_CTES} SELECT min_by(\"offset\", (\"timestamp\", \"partition\", \"offset\")) "
        "FROM parsed WHERE event_id IS NOT NULL GROUP BY event_id"
    ).fetchall()
    kept_offsets = {r["offset"] for r in kept.collect()}
    assert {o for (o,) in first} <= kept_offsets


def _log_rows(spark, rows):
    """Made-up log messages: (offset, append time, event id, event time text, magnitude)."""
    data = []
    for offset, appended, event_id, time_iso, mag in rows:
        value = (
            '{"event_id": "%s", "mag": %s, "place": "test", "time_iso": "%s", "depth_km": 10.0, '
            '"latitude": 1.0, "longitude": 2.0, "net": "tt", "event_type": "earthquake", "tsunami": 0}'
        ) % (event_id, mag, time_iso, )
        data.append((event_id.encode(), value.encode(), "seismic-events", 0, offset, appended))
    return spark.createDataFrame(data, LOG_SCHEMA)


def test_watermark_late_data_scenario(spark):
    folder = tempfile.mkdtemp(prefix="late-")
    day = dt.datetime(2024, 1, 1)
    batches = [["00:01", "00:07"], ["00:40"], ["00:02", "00:41"], ["00:03", "00:42"]]
    offset = 0
    for i, times in enumerate(batches):
        rows = []
        for t in times:
            rows.append((offset, day + dt.timedelta(hours=1, minutes=i), f"e{offset}", f"2024-01-01T{t}:00", 1.5))
            offset += 1
        _log_rows(spark, rows).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"batch={i}"))
        os.rename(
            [os.path.join(folder, f"batch={i}", f) for f in os.listdir(os.path.join(folder, f"batch={i}")) if f.endswith(".parquet")][0],
            os.path.join(folder, f"part-{i}.parquet"),
        )
    stream = read_log_stream(spark, folder, max_files_per_trigger=1)
    events = stream_events(parse_events(stream)).withWatermark("event_ts", "15 minutes")
    query = (
        windows.window_stats(events).writeStream.format("memory").queryName("late_windows").outputMode("append")
        .option("checkpointLocation", os.path.join(folder, "_checkpoint"))
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    got = {(r["window_start"].strftime("%H:%M"), r["event_count"]) for r in spark.sql("SELECT * FROM late_windows").collect()}
    assert got == {("23:55", 2), ("00:00", 3), ("00:05", 1)}


def test_alert_stream_resumes_without_loss_or_doubles(spark):
    src = scale_dir("odd")
    folder = tempfile.mkdtemp(prefix="alerts-")
    log = inputs.log(spark, src)
    first, second = log.where("offset % 2 = 0"), log.where("offset % 2 = 1")
    first.write.parquet(os.path.join(folder, "log", "a"))
    table = os.path.join(folder, "alerts")
    checkpoint = os.path.join(folder, "checkpoint")

    def run():
        stream = read_log_stream(spark, os.path.join(folder, "log", "*"))
        q = sinks.start_alert_sink(stream_events(parse_events(stream)), table, checkpoint, available_now=True)
        q.awaitTermination()

    run()
    second.write.parquet(os.path.join(folder, "log", "b"))
    run()
    run()
    got = read_table(spark, table, ALERT_KEY).select(*ALERT_FIELDS).collect()
    assert_same_rows(got, duck(src).sql(stream_jobs.STREAM_ALERTS_SQL).fetchall())


def _scenario_folder(spark):
    """Made-up late-data scenario: four arrival batches, one file each, one minute apart."""
    folder = tempfile.mkdtemp(prefix="scenario-")
    day = dt.datetime(2024, 1, 1)
    batches = [["00:01", "00:07"], ["00:40"], ["00:02", "00:41"], ["00:03", "00:42"]]
    offset = 0
    for i, times in enumerate(batches):
        rows = []
        for t in times:
            rows.append((offset, day + dt.timedelta(hours=1, minutes=i), f"e{offset}", f"2024-01-01T{t}:00", 4.5))
            offset += 1
        _log_rows(spark, rows).coalesce(1).write.parquet(os.path.join(folder, "log", f"{i}"))
    return folder


def test_region_stats_sink_keeps_latest_window_per_band_and_date(spark):
    folder = _scenario_folder(spark)
    stream = read_log_stream(spark, os.path.join(folder, "log", "*"), max_files_per_trigger=1)
    table = os.path.join(folder, "region_stats")
    q = sinks.start_stats_sink(stream_events(parse_events(stream)), table, os.path.join(folder, "ck"), available_now=True)
    q.awaitTermination()
    got = {(r["stat_date"].isoformat(), r["event_count"]) for r in read_table(spark, table, REGION_STATS_KEY).collect()}
    assert got == {("2023-12-31", 2), ("2024-01-01", 1)}


def test_streams_run_side_by_side(spark):
    folder = _scenario_folder(spark)
    stream = read_log_stream(spark, os.path.join(folder, "log", "*"))
    events = stream_events(parse_events(stream))
    queries = sinks.run_streams(
        events, os.path.join(folder, "alerts"), os.path.join(folder, "stats"), os.path.join(folder, "ck"),
        trigger="1 second", monitor_format="memory",
    )
    try:
        for q in queries:
            q.processAllAvailable()
    finally:
        for q in queries:
            q.stop()
    assert spark.sql("SELECT count(*) FROM monitor").first()[0] == 7
    alerts = read_table(spark, os.path.join(folder, "alerts"), ALERT_KEY).collect()
    assert len(alerts) == 7 and {r["alert_level"] for r in alerts} == {"green"}


def test_streaming_dedup_suppresses_within_horizon(spark):
    folder = tempfile.mkdtemp(prefix="dedup-")
    base = dt.datetime(2024, 1, 1)
    # Made-up arrivals: id a at 0 h and 1 h (within a 2 h horizon), other ids keep the
    # watermark moving, then a again 11 h after its kept message.
    hour = dt.timedelta(hours=1)
    batches = [[(0, base, "a")], [(1, base + hour, "a"), (2, base + hour, "b")],
               [(3, base + 5 * hour, "c")], [(4, base + 6 * hour, "d")], [(5, base + 11 * hour, "a")]]
    for i, rows in enumerate(batches):
        data = [(e.encode(), ('{"event_id": "%s"}' % e).encode(), "t", 0, o, ts) for o, ts, e in rows]
        spark.createDataFrame(data, LOG_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, "log", str(i)))
    stream = read_log_stream(spark, os.path.join(folder, "log", "*"), max_files_per_trigger=1)
    messages = parse_events(stream)
    q = (dedup.dedup_stream(messages, horizon_hours=2).writeStream.format("memory").queryName("deduped")
         .option("checkpointLocation", os.path.join(folder, "ck")).trigger(availableNow=True).start())
    q.awaitTermination()
    kept = sorted(r["offset"] for r in spark.sql("SELECT offset FROM deduped").collect())
    assert kept == [0, 2, 3, 4, 5]


def test_stats_sink_resumes_with_its_window_state(spark):
    one_go = _scenario_folder(spark)
    stream = read_log_stream(spark, os.path.join(one_go, "log", "*"), max_files_per_trigger=1)
    q = sinks.start_stats_sink(stream_events(parse_events(stream)), os.path.join(one_go, "t"), os.path.join(one_go, "ck"), available_now=True)
    q.awaitTermination()
    want = sorted(read_table(spark, os.path.join(one_go, "t"), REGION_STATS_KEY).drop("updated_at").collect())

    # The same batches with a stop after the first file, while its windows are still open:
    # the restarted query must count those rows from its saved state.
    staged = _scenario_folder(spark)
    later = os.path.join(staged, "later")
    os.makedirs(later)
    for name in ("1", "2", "3"):
        os.rename(os.path.join(staged, "log", name), os.path.join(later, name))
    table, checkpoint = os.path.join(staged, "t"), os.path.join(staged, "ck")
    for step in range(2):
        stream = read_log_stream(spark, os.path.join(staged, "log", "*"), max_files_per_trigger=1)
        q = sinks.start_stats_sink(stream_events(parse_events(stream)), table, checkpoint, available_now=True)
        q.awaitTermination()
        if step == 0:
            assert not os.path.exists(table)
            for name in ("1", "2", "3"):
                os.rename(os.path.join(later, name), os.path.join(staged, "log", name))
    got = sorted(read_table(spark, table, REGION_STATS_KEY).drop("updated_at").collect())
    assert got == want


def test_clean_stream_equals_batch_etl(spark):
    from quakespark.plans import reports
    from quakespark.schemas import CLEAN_SCHEMA

    src = scale_dir("odd")
    folder = tempfile.mkdtemp(prefix="clean-stream-")
    log = inputs.log(spark, src)
    log.where("offset % 3 = 0").write.parquet(os.path.join(folder, "log", "a"))
    out, checkpoint = os.path.join(folder, "clean"), os.path.join(folder, "ck")
    for extra in ("offset % 3 = 1", "offset % 3 = 2", None):
        stream = read_log_stream(spark, os.path.join(folder, "log", "*"))
        sinks.start_clean_sink(stream, out, checkpoint, available_now=True).awaitTermination()
        if extra:
            log.where(extra).write.parquet(os.path.join(folder, "log", extra[-1]))
    got = spark.read.schema(CLEAN_SCHEMA).parquet(out).collect()
    assert sorted(got) == sorted(reports.clean_events_etl(spark, src).collect())


@pytest.mark.parametrize("files_per_batch", [1, 2, 10])
def test_late_rows_do_not_depend_on_micro_batches(spark, files_per_batch):
    folder = _scenario_folder(spark)
    pattern = os.path.join(folder, "log", "*")
    events = stream_events(parse_events(spark.read.schema(LOG_SCHEMA).parquet(pattern)))
    bounds = windows.watermark_bounds(windows.arrival_batches(events))
    # Bounds of the arrival minutes: none, 23:52, 00:25, 00:26.  The 00:02 row of the third minute is already
    # past both its windows (ends 00:05 and 00:10).  Emitted: windows ending by 00:42 - 15 min = 00:27.
    stream = stream_events(parse_events(read_log_stream(spark, pattern, files_per_batch)))
    query = sinks.start_file_sink(windows.closed_window_stats(stream, bounds), f"{folder}/out", f"{folder}/ck")
    sinks.await_streams([query])
    got = {(r["window_start"].strftime("%H:%M"), r["event_count"]) for r in spark.read.parquet(f"{folder}/out").collect()}
    assert got == {("23:55", 1), ("00:00", 2), ("00:05", 1)}
    drops = {r["event_id"]: r["dropped_windows"] for r in windows.late_drops(events).collect()}
    assert drops == {"e3": 2, "e5": 2}


def test_statistics_of_a_log_in_parts_equal_those_of_the_whole(spark, tmp_path):
    log = inputs.log(spark, scale_dir("sf0.001")).withColumn("day", F.to_date("timestamp"))
    days = sorted(r["day"] for r in log.select("day").distinct().collect())
    half = F.lit(days[len(days) // 2])
    for part in (log.where(F.col("day") < half), log.where(F.col("day") >= half)):
        part.drop("day").coalesce(1).write.mode("append").parquet(str(tmp_path / "quake_log.parquet"))
        jobs = (stream_jobs.stream_window_stats, stream_jobs.live_streams, stream_jobs.dedup_stream)
        got = [job(spark, str(tmp_path)) for job in jobs]
    whole = scale_dir("sf0.001")
    assert_same_rows(got[0].collect(), duck(whole).execute(stream_jobs.STREAM_WINDOW_STATS_SQL).fetchall())
    assert_same_rows(got[1].collect(), duck(whole).execute(stream_jobs.LIVE_STREAMS_SQL).fetchall())
    assert sorted(got[2].collect()) == sorted(stream_jobs.dedup_stream(spark, whole).collect())


def test_a_failing_stream_stops_the_others(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "in"))
    source = spark.readStream.schema("id long").parquet(str(tmp_path / "in"))
    good = source.writeStream.format("noop").option("checkpointLocation", str(tmp_path / "a")).start()
    bad = sinks.start_file_sink(source.selectExpr("raise_error('broken') AS x"), str(tmp_path / "out"), str(tmp_path / "b"))
    with pytest.raises(Exception, match="broken"):
        sinks.await_streams([good, bad])
    assert not good.isActive and not bad.isActive


def test_a_stream_can_start_at_the_end_of_the_log(spark, tmp_path):
    log = inputs.log(spark, scale_dir("sf0.001"))
    middle = log.selectExpr("percentile(offset, 0.5)").first()[0]
    path, position = str(tmp_path / "log"), str(tmp_path / "start")
    for i, part in enumerate((log.where(F.col("offset") <= middle), log.where(F.col("offset") > middle))):
        part.coalesce(1).write.mode("append").parquet(path)
        rows = read_log_stream(spark, path, latest_from=position).select("offset")
        sinks.await_streams([sinks.start_file_sink(rows, str(tmp_path / "out"), str(tmp_path / "ck"))])
        found = spark.read.schema("offset long").parquet(str(tmp_path / "out")).collect()
        assert len(found) == (0 if i == 0 else part.count())
