"""Jobs over the raw message log: decoding, parsing, audits, dedup and routing."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from quakespark.config import output_dir
from quakespark.operators import audit, dedup, routing
from quakespark.operators.clean import clean_events, flag_significant as flag_rows
from quakespark.operators.parse import peek_fields, unparsable_messages as quarantine
from quakespark.plans import inputs
from quakespark.plans.inputs import PARSED_EVENTS_CTES
from quakespark.schemas import PARSED_FIELDS
from quakespark.sources import export
from quakespark.sources.log import decode_envelope as decode, preview
from quakespark.sources.store import read_dataset, write_dataset

_log = logging.getLogger(__name__)


def parse_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every log message parsed into typed wire-event columns, keyed by offset."""
    return inputs.parsed(spark, source_dir).select("offset", *PARSED_FIELDS)


def decode_envelope(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bounded read of the whole log from the earliest offset, decoded to text."""
    return decode(inputs.log(spark, source_dir))


def log_field_peek(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingestion check: total messages, and magnitude, place and depth read without a schema."""
    return peek_fields(inputs.log(spark, source_dir))


def log_preview(spark: SparkSession, source_dir: str, n: int = 15) -> DataFrame:
    """The first ``n`` messages of the log, as a console consumer shows them."""
    return preview(inputs.log(spark, source_dir), n)


def export_log_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export every valid JSON message as one line of a JSON Lines dataset; returns the lines."""
    lines = export.json_lines(inputs.spread(inputs.log(spark, source_dir)))
    counts = export.export_log_json(lines, output_dir(spark, source_dir, "log_export"))
    _log.info("exported %d JSON lines, skipped %d messages", counts["written"], counts["skipped"])
    return lines.where("ok").select("offset", "line")


def flag_significant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Console-consumer view: significance flag, short time and default place of each JSON message."""
    return flag_rows(inputs.parsed(spark, source_dir, with_object_flag=True))


def unparsable_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine messages without a JSON object into their own dataset and return it."""
    path = output_dir(spark, source_dir, "quarantine")
    write_dataset(quarantine(inputs.log(spark, source_dir)), path)
    return read_dataset(spark, path)


def dedup_first_seen(spark: SparkSession, source_dir: str) -> DataFrame:
    """First arrival of each event id: its offset, append time and magnitude."""
    # Only the needed columns enter the aggregate's packed row.
    candidates = inputs.parsed(spark, source_dir).select("event_id", "offset", "partition", "timestamp", "mag")
    return dedup.first_arrival(candidates).select("event_id", "offset", "timestamp", "mag")


def dedup_clean(spark: SparkSession, source_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Clean rules applied to the first arrival of each event id only."""
    needed = ["event_id", "offset", "partition", "timestamp", "mag", "latitude", "longitude", "depth_km", "gap",
              "rms", "nst", "sig", "net", "event_type", "tsunami", "time_iso"]
    candidates = inputs.parsed(spark, source_dir).select(*needed)
    return clean_events(dedup.first_arrival(candidates), keep=keep)


def dedup_clean_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """End-to-end clean events with repeats removed: one row per event id."""
    return dedup_clean(spark, source_dir)


def republish_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.republish_profile(inputs.parsed(spark, source_dir))


def revised_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.revised_events(inputs.parsed(spark, source_dir))


def approx_distinct_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.approx_distinct_events(inputs.clean(spark, source_dir))


def route_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return routing.route_events(inputs.parsed(spark, source_dir))


# Expected-result SQL (DuckDB dialect over table quake_log), used to test the jobs above.
DECODE_ENVELOPE_SQL = """SELECT "offset", TRY(decode(key)) AS event_id, TRY(decode(value)) AS raw_json,
  timezone('UTC', "timestamp") AS "timestamp"
FROM quake_log"""

LOG_PREVIEW_SQL = """SELECT "offset", timezone('UTC', "timestamp") AS "timestamp", TRY(decode(key)) AS event_id,
  TRY(decode(value)) AS raw_json
FROM quake_log ORDER BY "timestamp", "partition", "offset" LIMIT 15"""

LOG_FIELD_PEEK_SQL = """WITH r AS (SELECT *, TRY(decode(value)) AS text FROM quake_log),
t AS (SELECT *, CASE WHEN json_valid(text) THEN CASE WHEN json_type(text) = 'OBJECT' THEN text END END AS v FROM r)
SELECT "offset", TRY(decode(key)) AS event_id,
  TRY_CAST(json_extract_string(v, '$.mag') AS DOUBLE) AS magnitude,
  json_extract_string(v, '$.place') AS place,
  TRY_CAST(json_extract_string(v, '$.depth_km') AS DOUBLE) AS depth_km,
  timezone('UTC', "timestamp") AS "timestamp", count(*) OVER () AS messages
FROM t"""

FLAG_SIGNIFICANT_SQL = f"""WITH {PARSED_EVENTS_CTES}
SELECT "offset", event_id, mag, COALESCE(place, 'Unknown') AS place, substr(time_iso, 1, 19) AS time,
  CASE WHEN mag >= 7 THEN 'major event' WHEN mag >= 5 THEN 'significant' ELSE '' END AS flag
FROM parsed WHERE is_object"""

UNPARSABLE_MESSAGES_SQL = f"""WITH {PARSED_EVENTS_CTES}
SELECT "offset", "partition", timezone('UTC', "timestamp") AS "timestamp", TRY(decode(key)) AS event_id,
  TRY(decode(value)) AS raw,
  CASE WHEN value IS NULL THEN 'null value' ELSE 'not a JSON object' END AS reason
FROM parsed WHERE NOT is_object"""

_FIRST_ARRIVAL_CTES = f"""{PARSED_EVENTS_CTES},
first_arrival AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY "timestamp", "partition", "offset") AS rn
    FROM parsed WHERE event_id IS NOT NULL) WHERE rn = 1
)"""

DEDUP_FIRST_SEEN_SQL = f"""WITH {_FIRST_ARRIVAL_CTES}
SELECT event_id, "offset", timezone('UTC', "timestamp") AS "timestamp", mag FROM first_arrival"""

DEDUP_CLEAN_CTES = f"""{_FIRST_ARRIVAL_CTES},
dedup_clean AS (
  SELECT event_id, mag, depth_km, latitude, longitude,
    CASE WHEN depth_km < 70 THEN 'shallow' WHEN depth_km < 300 THEN 'intermediate' ELSE 'deep' END AS depth_band,
    CASE WHEN mag < 2.5 THEN 'micro' WHEN mag < 4 THEN 'minor' WHEN mag < 5 THEN 'light'
         WHEN mag < 6 THEN 'moderate' WHEN mag < 7 THEN 'strong' ELSE 'major' END AS mag_class,
    COALESCE(gap, 180) AS gap, COALESCE(rms, 0) AS rms, COALESCE(nst, 0) AS nst, sig,
    COALESCE(tsunami, 0) AS tsunami_flag, COALESCE(net, 'unknown') AS net, time_iso
  FROM first_arrival
  WHERE event_type = 'earthquake' AND mag IS NOT NULL AND latitude IS NOT NULL
    AND longitude IS NOT NULL AND depth_km IS NOT NULL
)"""

DEDUP_CLEAN_EVENTS_SQL = f"""WITH {DEDUP_CLEAN_CTES}
SELECT * FROM dedup_clean"""

REPUBLISH_PROFILE_SQL = f"""WITH {PARSED_EVENTS_CTES},
c AS (SELECT event_id, count(*) AS copies FROM parsed WHERE event_id IS NOT NULL GROUP BY event_id)
SELECT copies, count(*) AS events, copies * count(*) AS messages FROM c GROUP BY copies"""

REVISED_EVENTS_SQL = f"""WITH {PARSED_EVENTS_CTES},
m AS (SELECT * FROM parsed WHERE event_id IS NOT NULL AND mag IS NOT NULL)
SELECT event_id, count(*) AS copies, count(DISTINCT mag) AS distinct_mags, min(mag) AS min_mag,
  max(mag) AS max_mag, arg_min(mag, ("timestamp", "partition", "offset")) AS first_mag,
  arg_max(mag, ("timestamp", "partition", "offset")) AS last_mag
FROM m GROUP BY event_id HAVING count(DISTINCT mag) >= 2"""

ROUTE_EVENTS_SQL = f"""WITH {PARSED_EVENTS_CTES},
q AS (SELECT * FROM parsed WHERE event_id IS NOT NULL AND event_type = 'earthquake')
SELECT "offset", 'seismic-events' AS topic, event_id, mag, CAST(NULL AS VARCHAR) AS alert_level FROM q
UNION ALL
SELECT "offset", 'seismic-alerts', event_id, mag,
  CASE WHEN mag >= 7 THEN 'red' WHEN mag >= 6 THEN 'orange' WHEN mag >= 5 THEN 'yellow' ELSE 'green' END
FROM q WHERE mag >= 4.5
UNION ALL
SELECT "offset", 'seismic-waveforms', event_id, mag, NULL FROM q WHERE mag >= 2.5"""
