"""Streaming jobs over the log: monitor, alerts, window statistics, region stats, late rows, dedup.

Each job runs its stream over all of the log that it hasn't seen (available-now trigger) and returns what the stream
has delivered so far.  Streams have their own checkpoints: running a job again goes on where it ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quakespark.config import output_dir, use_utc
from quakespark.models import magnitude
from quakespark.operators.clean import clean_events, event_table_rows, impute_defaults, is_earthquake
from quakespark.operators.parse import parse_events
from quakespark.plans import inputs, model_jobs, table_jobs
from quakespark.plans.inputs import PARSED_EVENTS_CTES, round_sql, table_path
from quakespark.schemas import (
    ALERT_FIELDS,
    ALERT_KEY,
    ARRIVAL_ORDER,
    EVENT_TABLE_KEY,
    EVENT_TABLE_LAYOUT,
    REGION_STATS_FIELDS,
    REGION_STATS_KEY,
    WAVEFORM_SCHEMA,
)
from quakespark.sources.follow import stream_dir
from quakespark.sources.log import read_file_stream, read_log_stream
from quakespark.sources.store import create_text, path_exists, read_table, read_text, table_exists, upsert
from quakespark.streaming import dedup, sinks, windows
from quakespark.streaming.alerts import alerts
from quakespark.streaming.events import STREAM_EVENT_COLUMNS, stream_events
from quakespark.streaming.recordings import trigger_recordings


# Largest number of log files one micro-batch takes, so a long backlog is read in bounded batches.
LOG_FILES_PER_BATCH = 1000
# Messages from then on reach a new events table as a stream, earlier ones in one batch.
CUT_OVER = "2026-10-30 00:00:00"
WINDOW_STATS = (
    "window_start timestamp, window_end timestamp, depth_band string, event_count bigint, max_mag double, "
    "avg_mag double, avg_depth double, tsunami_count bigint"
)
REGION_STATS = (
    "region_code string, stat_date date, event_count int, max_mag double, avg_mag double, avg_depth double, "
    "tsunami_count int, updated_at timestamp"
)


def _events(spark: SparkSession, source_dir: str) -> DataFrame:
    return stream_events(inputs.parsed(spark, source_dir))


def _messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The log as a stream of parsed messages."""
    use_utc(spark)
    log = read_log_stream(spark, table_path(source_dir, "quake_log"), LOG_FILES_PER_BATCH)
    return parse_events(log)


def _place(spark: SparkSession, source_dir: str, name: str, *others: str) -> str:
    """Where the stream ``name`` keeps its output and checkpoint, until a known file of the log or the ``others`` changes."""
    sources = [table_path(source_dir, table) for table in ("quake_log", *others)]
    return stream_dir(spark, sources, output_dir(spark, source_dir, f"streams/{name}"))


def _bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per arrival minute of the log, the time that windows must end after to still count its events."""
    timed = windows.arrival_batches(_events(spark, source_dir).where(F.col("event_ts").isNotNull()))
    return windows.watermark_bounds(timed)


def _start_monitor(spark: SparkSession, source_dir: str) -> StreamingQuery:
    place = _place(spark, source_dir, "monitor")
    events = stream_events(_messages(spark, source_dir)).select(*STREAM_EVENT_COLUMNS)
    return sinks.start_file_sink(events, f"{place}/events", f"{place}/checkpoint")


def _start_alerts(spark: SparkSession, source_dir: str) -> StreamingQuery:
    place = _place(spark, source_dir, "alerts")
    events = stream_events(_messages(spark, source_dir))
    return sinks.start_alert_sink(events, f"{place}/table", f"{place}/checkpoint", available_now=True)


def _start_region_stats(spark: SparkSession, source_dir: str) -> StreamingQuery:
    place = _place(spark, source_dir, "region_stats")
    events, bounds = stream_events(_messages(spark, source_dir)), _bounds(spark, source_dir)
    return sinks.start_stats_sink(events, f"{place}/table", f"{place}/checkpoint", available_now=True, bounds=bounds)


def _monitored(spark: SparkSession, source_dir: str) -> DataFrame:
    schema = _events(spark, source_dir).select(*STREAM_EVENT_COLUMNS).schema
    return spark.read.schema(schema).parquet(f"{_place(spark, source_dir, 'monitor')}/events")


def stored_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The alerts table as the alert stream has left it; empty if no alert has streamed through yet."""
    table = f"{_place(spark, source_dir, 'alerts')}/table"
    if not table_exists(spark, table):
        return spark.createDataFrame([], alerts(_events(spark, source_dir)).schema)
    return read_table(spark, table, ALERT_KEY).select(*ALERT_FIELDS)


def _region_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    table = f"{_place(spark, source_dir, 'region_stats')}/table"
    if not table_exists(spark, table):
        return spark.createDataFrame([], REGION_STATS)
    return read_table(spark, table, REGION_STATS_KEY).select(*REGION_STATS_FIELDS)


def stream_monitor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every stream event with its depth band and event time, as the monitor stream shows them."""
    sinks.await_streams([_start_monitor(spark, source_dir)])
    return _monitored(spark, source_dir)


def stream_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Alert rows of all strong earthquakes, from the table that the alert stream keeps."""
    sinks.await_streams([_start_alerts(spark, source_dir)])
    return stored_alerts(spark, source_dir)


def window_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sliding-window statistics over all timed stream events, nothing dropped as late."""
    return windows.window_stats(_events(spark, source_dir))


def stream_window_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Window statistics of the watermarked stream: each window once, after the watermark has passed its end."""
    place = _place(spark, source_dir, "window_stats")
    stats = windows.closed_window_stats(stream_events(_messages(spark, source_dir)), _bounds(spark, source_dir))
    sinks.await_streams([sinks.start_file_sink(stats, f"{place}/windows", f"{place}/checkpoint")])
    return spark.read.schema(WINDOW_STATS).parquet(f"{place}/windows")


def stream_late_drops(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream events the watermark kept out of one or both of their windows."""
    return windows.late_drops(_events(spark, source_dir))


def stream_region_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """The region_stats table that the statistics stream keeps: per band and date, the latest closed window."""
    sinks.await_streams([_start_region_stats(spark, source_dir)])
    return _region_stats(spark, source_dir)


def dedup_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Messages kept by the horizon dedup (168 hours of arrival time), which remembers ids between runs."""
    place = _place(spark, source_dir, "dedup")
    kept = dedup.dedup_stream(_messages(spark, source_dir))
    sinks.await_streams([sinks.start_file_sink(kept, f"{place}/messages", f"{place}/checkpoint")])
    return spark.read.schema(kept.schema).parquet(f"{place}/messages")


def live_streams(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the alert, statistics and monitor streams side by side; rows and largest magnitude per stream and day.

    They keep the same outputs as when each runs alone.  If one fails, the
    others are stopped and the job fails.
    """
    starts = (_start_alerts, _start_region_stats, _start_monitor)
    sinks.await_streams([start(spark, source_dir) for start in starts])
    delivered = [
        ("alerts", stored_alerts(spark, source_dir), F.col("alert_date"), "mag"),
        ("region_stats", _region_stats(spark, source_dir), F.col("stat_date"), "max_mag"),
        ("monitor", _monitored(spark, source_dir), F.to_date("event_ts"), "mag"),
    ]
    days = [
        rows.groupBy(F.lit(sink).alias("sink"), day.alias("day")).agg(F.count(F.lit(1)).alias("row_count"), F.max(mag).alias("max_mag"))
        for sink, rows, day, mag in delivered
    ]
    return days[0].unionByName(days[1]).unionByName(days[2])


def backfill_then_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the log's history into a new events table in one batch, and stream all later messages into it.

    Returns each stored key with the message that gave its row, and which
    side took that message.  The stream starts once the backfill is stored.
    """
    place = _place(spark, source_dir, "backfill")
    table, checkpoint = f"{place}/table", f"{place}/checkpoint"

    def load(messages: DataFrame, phase: str) -> None:
        rows = event_table_rows(clean_events(messages, ARRIVAL_ORDER), table_jobs.LOAD_DATE, ARRIVAL_ORDER)
        upsert(spark, rows.withColumn("phase", F.lit(phase)), table, EVENT_TABLE_KEY, ARRIVAL_ORDER, EVENT_TABLE_LAYOUT)

    history = F.col("timestamp") < F.lit(CUT_OVER).cast("timestamp")
    if not path_exists(spark, checkpoint):
        load(inputs.parsed(spark, source_dir).where(history), "backfill")
    later = _messages(spark, source_dir).where(~history)
    sinks.await_streams([sinks.start_batches(later, lambda batch: load(batch, "stream"), checkpoint)])
    return read_table(spark, table, EVENT_TABLE_KEY).select(*EVENT_TABLE_KEY, "sig", "offset", "phase")


def stream_trigger_recordings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each waveform trigger with the station packets that arrive within an hour of it, joined as streams."""
    place = _place(spark, source_dir, "recordings", "waveform_samples")
    packets = read_file_stream(spark, table_path(source_dir, "waveform_samples"), WAVEFORM_SCHEMA, LOG_FILES_PER_BATCH)
    pairs = trigger_recordings(_messages(spark, source_dir), packets)
    sinks.await_streams([sinks.start_file_sink(pairs, f"{place}/pairs", f"{place}/checkpoint")])
    return spark.read.schema(pairs.schema).parquet(f"{place}/pairs")


def stream_magnitude_scoring(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every streamed earthquake with the magnitude that the saved model estimates from its raw measurements.

    The stream keeps to the model that was saved when it first started.
    """
    place = _place(spark, source_dir, "scores")
    if not path_exists(spark, f"{place}/model"):
        saved = model_jobs.paths(spark, source_dir)["without_sig"]
        if not path_exists(spark, f"{saved}/metadata"):
            model_jobs.magnitude_without_sig(spark, source_dir)
        create_text(spark, f"{place}/model", saved)
    model = magnitude.load_model(read_text(spark, f"{place}/model"))
    located = [F.col(c).isNotNull() for c in ("latitude", "longitude", "depth_km")]
    earthquakes = _messages(spark, source_dir).where(is_earthquake() & located[0] & located[1] & located[2])
    rows = impute_defaults(earthquakes).select("offset", "event_id", "mag", *model_jobs.RAW_FEATURES)
    scored = magnitude.predict_magnitude(model, rows).select("offset", "event_id", "mag", F.col("prediction").alias("predicted_mag"))
    sinks.await_streams([sinks.start_file_sink(scored, f"{place}/scores", f"{place}/checkpoint")])
    return spark.read.schema(scored.schema).parquet(f"{place}/scores")


# Expected-result SQL (DuckDB dialect over quake_log), used to test the jobs above.
_R = round_sql
_STREAM_CTES = f"""{PARSED_EVENTS_CTES},
stream AS (
  SELECT "offset", "partition", "timestamp", event_id, mag, place,
    CASE WHEN depth_km < 70 THEN 'shallow' WHEN depth_km < 300 THEN 'intermediate' ELSE 'deep' END AS depth_band,
    depth_km, net, tsunami AS tsunami_flag, TRY_CAST(time_iso AS TIMESTAMP) AS event_ts, latitude, longitude
  FROM parsed WHERE event_type = 'earthquake' AND mag IS NOT NULL
),
timed AS (SELECT *, date_trunc('minute', "timestamp") AS batch_start FROM stream WHERE event_ts IS NOT NULL),
bounds AS (
  SELECT batch_start, max(latest) OVER (ORDER BY batch_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
         - INTERVAL 15 MINUTE AS bound
  FROM (SELECT batch_start, max(event_ts) AS latest FROM timed GROUP BY batch_start)
),
win AS (
  SELECT t.*, b.bound, ws AS window_start, ws + INTERVAL 10 MINUTE AS window_end
  FROM timed t JOIN bounds b USING (batch_start),
       unnest([make_timestamp((epoch_us(event_ts) // 300000000) * 300000000),
               make_timestamp((epoch_us(event_ts) // 300000000) * 300000000 - 300000000)]) AS u(ws)
)"""

_WINDOW_AGGS = f"""count(*) AS event_count, max(mag) AS max_mag, {_R('avg(mag)', 2)} AS avg_mag,
  {_R('avg(depth_km)', 2)} AS avg_depth, CAST(sum(tsunami_flag) AS BIGINT) AS tsunami_count"""

STREAM_MONITOR_SQL = f"""WITH {_STREAM_CTES}
SELECT "offset", event_id, mag, place, depth_band, depth_km, net, tsunami_flag, event_ts FROM stream"""

STORED_ALERTS_CTES = f"""{_STREAM_CTES},
stored_alerts AS (
  SELECT alert_date, alert_time, event_id, mag, alert_level, tsunami_flag, place, latitude, longitude FROM (
    SELECT CAST(event_ts AS DATE) AS alert_date, event_ts AS alert_time, event_id, mag,
      CASE WHEN mag >= 7 THEN 'red' WHEN mag >= 6 THEN 'orange' WHEN mag >= 5 THEN 'yellow' ELSE 'green' END AS alert_level,
      tsunami_flag, place, latitude, longitude,
      row_number() OVER (PARTITION BY CAST(event_ts AS DATE), event_ts, event_id
                         ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
    FROM stream WHERE mag >= 4.0 AND event_ts IS NOT NULL) WHERE rn = 1
)"""

STREAM_ALERTS_SQL = f"""WITH {STORED_ALERTS_CTES}
SELECT * FROM stored_alerts"""

WINDOW_STATS_SQL = f"""WITH {_STREAM_CTES}
SELECT window_start, window_end, depth_band, {_WINDOW_AGGS}
FROM win GROUP BY window_start, window_end, depth_band"""

STREAM_WINDOW_STATS_SQL = f"""WITH {_STREAM_CTES}
SELECT window_start, window_end, depth_band, {_WINDOW_AGGS}
FROM win
WHERE (bound IS NULL OR window_end > bound)
  AND window_end <= (SELECT max(event_ts) FROM stream) - INTERVAL 15 MINUTE
GROUP BY window_start, window_end, depth_band"""

STREAM_LATE_DROPS_SQL = f"""WITH {_STREAM_CTES}
SELECT "offset", event_id, event_ts, timezone('UTC', batch_start) AS batch_minute,
  CAST(count(*) AS INTEGER) AS dropped_windows
FROM win WHERE bound IS NOT NULL AND window_end <= bound
GROUP BY "offset", event_id, event_ts, batch_start"""

_REGION_STATS_CTES = f"""emitted AS (
  SELECT window_start, window_end, depth_band, {_WINDOW_AGGS}
  FROM win
  WHERE (bound IS NULL OR window_end > bound)
    AND window_end <= (SELECT max(event_ts) FROM stream) - INTERVAL 15 MINUTE
  GROUP BY window_start, window_end, depth_band
),
region_stats AS (
  SELECT region_code, stat_date, event_count, max_mag, avg_mag, avg_depth, tsunami_count FROM (
    SELECT depth_band AS region_code, CAST(window_start AS DATE) AS stat_date, CAST(event_count AS INTEGER) AS event_count,
      max_mag, avg_mag, avg_depth, CAST(tsunami_count AS INTEGER) AS tsunami_count,
      row_number() OVER (PARTITION BY depth_band, CAST(window_start AS DATE) ORDER BY window_start DESC) AS rn
    FROM emitted) WHERE rn = 1
)"""

STREAM_REGION_STATS_SQL = f"""WITH {_STREAM_CTES}, {_REGION_STATS_CTES}
SELECT region_code, stat_date, event_count, max_mag, avg_mag, avg_depth, tsunami_count FROM region_stats"""

LIVE_STREAMS_SQL = f"""WITH {STORED_ALERTS_CTES}, {_REGION_STATS_CTES}
SELECT 'alerts' AS sink, alert_date AS day, count(*) AS row_count, max(mag) AS max_mag FROM stored_alerts GROUP BY alert_date
UNION ALL SELECT 'region_stats', stat_date, count(*), max(max_mag) FROM region_stats GROUP BY stat_date
UNION ALL SELECT 'monitor', CAST(event_ts AS DATE), count(*), max(mag) FROM stream GROUP BY CAST(event_ts AS DATE)"""


BACKFILL_THEN_STREAM_SQL = f"""WITH {table_jobs.EVENT_ROWS_CTES}
SELECT depth_band, event_date, mag, event_id, sig, "offset",
  CASE WHEN "timestamp" < TIMESTAMP '{CUT_OVER}' THEN 'backfill' ELSE 'stream' END AS phase
FROM event_rows QUALIFY row_number() OVER (PARTITION BY depth_band, event_date, mag, event_id
                                          ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1"""

STREAM_TRIGGER_RECORDINGS_SQL = f"""WITH {PARSED_EVENTS_CTES},
packets AS (
  SELECT DISTINCT packet_id, event_id, station_id, received_at,
    greatest(CASE WHEN NOT isnan(bhz) THEN abs(bhz) END, CASE WHEN NOT isnan(bhn) THEN abs(bhn) END,
             CASE WHEN NOT isnan(bhe) THEN abs(bhe) END) AS peak_amplitude
  FROM waveform_samples
)
SELECT "offset", packet_id, p.event_id, station_id, mag, "timestamp" AS triggered_at, received_at, peak_amplitude
FROM parsed p JOIN packets w ON p.event_id = w.event_id AND abs(epoch_us("timestamp") - epoch_us(received_at)) <= 3600000000
WHERE event_type = 'earthquake' AND mag >= 2.5"""
