"""Producer-side jobs over landed feed documents, and the waveform store."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakespark.config import derived_dir, output_dir
from quakespark.functions import utf8
from quakespark.operators import feed, waveform
from quakespark.operators.clean import CLEAN_FIELDS, clean_events
from quakespark.operators.parse import parse_events
from quakespark.plans import inputs
from quakespark.sources.log import read_log, write_log
from quakespark.sources.store import upsert, write_version

LOG_TOPIC = "seismic-events"
# Clock of the waveform store's retention check.
WAVEFORM_AS_OF = "2027-04-20 00:00:00"

_FLAT_COLUMNS = [
    "snapshot_id", "position", "event_id", "mag", "place", "time_ms", "time_iso", "updated_ms",
    "longitude", "latitude", "depth_km", "gap", "rms", "nst", "dmin", "sig", "net", "mag_type",
    "event_type", "alert", "tsunami", "felt", "status", "ingested_at",
]
_COMBINED_COLUMNS = [
    "event_id", "snapshot_id", "mag", "place", "time_ms", "time_iso", "updated_ms", "longitude",
    "latitude", "depth_km", "gap", "rms", "nst", "sig", "net", "mag_type", "event_type", "tsunami",
    "status",
]


def flatten_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every feature of every distinct snapshot as a typed wire-event row."""
    snaps = feed.distinct_snapshots(inputs.snapshots(spark, source_dir))
    return feed.flatten_features(snaps).select(*_FLAT_COLUMNS)


def combine_feeds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month backfill and hourly snapshots merged to one row per event id, the earliest snapshot winning."""
    features = feed.flatten_features(inputs.snapshots(spark, source_dir))
    return feed.combine_feeds(features).select(*_COMBINED_COLUMNS)


def _published(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    snaps = inputs.snapshots(spark, source_dir)
    runs = feed.producer_runs(snaps)
    return runs, feed.published_features(snaps, runs)


def publish_feed_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Producer job: publish each event id once per producer run as a log message.

    The messages are written to a Parquet log (key and value as UTF-8
    bytes, with the snapshot and position they came from) and read back.
    """
    return spark.read.parquet(_publish(spark, source_dir)).select(
        "snapshot_id", "position", utf8("key").alias("key"), utf8("value").alias("value")
    )


def _publish(spark: SparkSession, source_dir: str) -> str:
    """Write the published log anew, in the order of its snapshots, and return its path."""
    _, published = _published(spark, source_dir)
    path = derived_dir(spark, source_dir, f"published_log-{uuid.uuid4().hex}", "feed_snapshots")
    order = ("timestamp", "snapshot_id", "position")
    write_log(feed.wire_message(published), path, LOG_TOPIC, extra=("snapshot_id", "position"), order=order)
    return path


def feed_to_clean_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """From landed feed documents to clean events: publish them to a log, read that back and clean it.

    Returns each clean event with the offset and time of its message; the
    14 clean columns are also kept as a dataset.
    """
    log = read_log(spark, _publish(spark, source_dir))
    clean = clean_events(parse_events(log, keep=("offset", "timestamp")), keep=("offset", "timestamp"))
    path = derived_dir(spark, source_dir, "feed_clean_events", "feed_snapshots")
    return write_version(clean.select("offset", "timestamp", *CLEAN_FIELDS), path)


def poll_publish_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per fetched snapshot: events published and ids its producer run had seen so far."""
    snaps = inputs.snapshots(spark, source_dir)
    runs = feed.producer_runs(snaps)
    # Counting takes ids and their order only, none of the features' other fields.
    published = feed.published_features(snaps, runs, ("snapshot_id",))
    return feed.poll_counts(runs, published)


def new_feed_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feed events whose id was never published to the message log."""
    features = feed.flatten_features(inputs.snapshots(spark, source_dir))
    keys = inputs.log(spark, source_dir).select(utf8("key").alias("event_id")).where(F.col("event_id").isNotNull())
    return feed.unpublished_events(features, keys)


def waveform_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Waveform store rows: newest version per row key, expired keys dropped, upserted into the store.

    The store is laid out by sample day (part of the row key), so an
    upsert reads only the days that receive packets.
    """
    rows = waveform.waveform_rows(inputs.waveform_samples(spark, source_dir), WAVEFORM_AS_OF)
    stored = upsert(
        spark,
        rows,
        output_dir(spark, source_dir, "waveforms"),
        key=["row_key"],
        version=["received_at", "packet_id"],
        partition_by=["sample_date"],
    )
    # Keys that expired since they were stored are not part of the store any more.
    return waveform.live(stored, WAVEFORM_AS_OF).select("row_key", "amplitude", "meta", "quality", "received_at")


# Expected-result SQL (DuckDB dialect over table feed_snapshots and quake_log), used to test the jobs.
_FLAT_CTES = """snap AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_id) AS copy FROM feed_snapshots) WHERE copy = 1
),
feat AS (
  SELECT snapshot_id, feed, fetched_at, CAST(generate_subscripts(features, 1) - 1 AS INTEGER) AS position,
         unnest(features) AS f
  FROM snap
),
flat AS (
  SELECT snapshot_id, feed, fetched_at, position, f.id AS event_id, f.properties.mag AS mag,
    f.properties.place AS place, f.properties.time AS time_ms,
    CASE WHEN f.properties.time IS NOT NULL AND f.properties.time <> 0 THEN
      strftime(make_timestamp(f.properties.time * 1000), '%Y-%m-%dT%H:%M:%S')
      || CASE WHEN f.properties.time % 1000 <> 0
              THEN '.' || lpad(CAST(((f.properties.time % 1000) + 1000) % 1000 * 1000 AS VARCHAR), 6, '0') ELSE '' END
    END AS time_iso,
    f.properties.updated AS updated_ms,
    f.geometry.coordinates[1] AS longitude, f.geometry.coordinates[2] AS latitude,
    f.geometry.coordinates[3] AS depth_km,
    f.properties.gap AS gap, f.properties.rms AS rms, f.properties.nst AS nst, f.properties.dmin AS dmin,
    f.properties.sig AS sig, f.properties.net AS net, f.properties.magType AS mag_type,
    f.properties.type AS event_type, f.properties.alert AS alert, f.properties.tsunami AS tsunami,
    f.properties.felt AS felt, f.properties.status AS status, timezone('UTC', fetched_at) AS ingested_at
  FROM feat
)"""

FLATTEN_FEED_SQL = f"""WITH {_FLAT_CTES}
SELECT {", ".join(_FLAT_COLUMNS)} FROM flat"""

COMBINE_FEEDS_SQL = f"""WITH {_FLAT_CTES}
SELECT {", ".join(_COMBINED_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY fetched_at, snapshot_id, position) AS rn
  FROM flat WHERE event_id IS NOT NULL) WHERE rn = 1"""

_PUBLISHED_CTES = f"""{_FLAT_CTES},
runs AS (
  SELECT snapshot_id, feed, fetched_at,
    sum(CASE WHEN feed = 'all_month' THEN 1 ELSE 0 END) OVER (ORDER BY fetched_at, snapshot_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM snap
),
published AS (
  SELECT * FROM (
    SELECT flat.*, runs.run,
      row_number() OVER (PARTITION BY runs.run, flat.event_id ORDER BY flat.fetched_at, flat.snapshot_id, flat.position) AS rn
    FROM flat JOIN runs USING (snapshot_id)) WHERE rn = 1
)"""

POLL_PUBLISH_COUNTS_SQL = f"""WITH {_PUBLISHED_CTES},
per AS (SELECT snapshot_id, count(*) AS n FROM published GROUP BY snapshot_id)
SELECT runs.snapshot_id, runs.feed, timezone('UTC', runs.fetched_at) AS fetched_at,
  CAST(COALESCE(per.n, 0) AS BIGINT) AS new_events,
  CAST(sum(COALESCE(per.n, 0)) OVER (PARTITION BY runs.run ORDER BY runs.fetched_at, runs.snapshot_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total_seen
FROM runs LEFT JOIN per USING (snapshot_id)"""

PUBLISHED_KEYS_SQL = f"""WITH {_PUBLISHED_CTES}
SELECT snapshot_id, position, event_id AS key FROM published"""

NEW_FEED_EVENTS_SQL = f"""WITH {_FLAT_CTES},
keys AS (SELECT DISTINCT TRY(decode(key)) AS event_id FROM quake_log WHERE key IS NOT NULL)
SELECT event_id, min(timezone('UTC', fetched_at)) AS first_seen_at, count(DISTINCT snapshot_id) AS snapshots
FROM flat WHERE event_id IS NOT NULL AND event_id NOT IN (SELECT event_id FROM keys WHERE event_id IS NOT NULL)
GROUP BY event_id"""

WAVEFORM_ROWS_SQL = """SELECT row_key, {'bhz': bhz, 'bhn': bhn, 'bhe': bhe} AS amplitude,
  {'sampling_rate': sampling_rate, 'units': units, 'network_code': network_code} AS meta,
  {'snr': snr, 'gaps_count': gaps_count, 'completeness_pct': completeness_pct} AS quality,
  timezone('UTC', received_at) AS received_at
FROM (
  SELECT *, event_id || '#' || station_id || '#' || CAST(timestamp_ms AS VARCHAR) AS row_key,
    row_number() OVER (PARTITION BY event_id || '#' || station_id || '#' || CAST(timestamp_ms AS VARCHAR)
                       ORDER BY received_at DESC, packet_id DESC) AS rn
  FROM waveform_samples)
WHERE rn = 1 AND received_at + INTERVAL 180 DAY > TIMESTAMPTZ '2027-04-20 00:00:00+00'"""
