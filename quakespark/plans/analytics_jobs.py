"""Reconciling tables with the log, and answering all reports by SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quakespark.config import output_dir
from quakespark.operators import audit, history, reconcile, reports
from quakespark.operators.clean import event_table_rows as shape_rows
from quakespark.operators.reports import sql_over_events
from quakespark.plans import inputs, log_jobs
from quakespark.plans.inputs import CLEAN_EVENTS_CTES, PARSED_EVENTS_CTES
from quakespark.plans.log_jobs import DEDUP_CLEAN_CTES
from quakespark.plans.table_jobs import EVENT_ROWS_CTES, LOAD_DATE
from quakespark.schemas import ARRIVAL_ORDER, EVENT_TABLE_FIELDS
from quakespark.sources.store import write_version


def store_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which events the stored table lacks, holds with old magnitudes, or has without the log knowing them."""
    return reconcile.store_status(inputs.clean_with_arrival(spark, source_dir), inputs.event_store(spark, source_dir))


def repair_event_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored events table in line with the log, written as the table's newest version, with what was done to each row."""
    logged = shape_rows(inputs.clean_with_arrival(spark, source_dir), LOAD_DATE, ARRIVAL_ORDER)
    repaired = reconcile.repaired_store(logged, inputs.event_store(spark, source_dir))
    return write_version(repaired, output_dir(spark, source_dir, "repaired_events"))


def event_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every state published for each event and the time it held, kept as a lasting table."""
    return write_version(history.event_versions(inputs.parsed(spark, source_dir)), output_dir(spark, source_dir, "event_history"))


def wire_field_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each field of the logged events is absent, null or mistyped."""
    return audit.wire_fields(inputs.log(spark, source_dir))


def map_tiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Earthquakes and the largest one in every map tile, from the whole world down to zoom level 8."""
    return reports.map_tiles(log_jobs.dedup_clean(spark, source_dir))


def waveform_trigger_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which triggered events have station data, from whom and how strong, and which data has no trigger."""
    return reconcile.trigger_coverage(inputs.parsed(spark, source_dir), inputs.waveform_samples(spark, source_dir))


def _mean(column: str, places: int) -> str:
    return f"CAST(round(try_cast(avg({column}) AS DECIMAL(28,9)), {places}) AS DOUBLE)"


_TIME = r"CASE WHEN time_iso RLIKE '^\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,9})?$' THEN try_to_timestamp(time_iso) END"

# The seven reports in Spark SQL over the view seismic_events.  Each ranks its rows once they are
# aggregated or cut to its length, so that no window sees more than a report's rows.
ALL_REPORTS = f"""
WITH timed AS (SELECT mag, {_TIME} AS at FROM seismic_events WHERE time_iso <> ''),
hotspots AS (
  SELECT net, depth_band, count(*) AS events, {_mean("mag", 3)} AS avg_mag, max(mag) AS max_mag
  FROM seismic_events GROUP BY net, depth_band ORDER BY events DESC, net, depth_band LIMIT 10
),
classes AS (SELECT mag_class, count(*) AS events FROM seismic_events GROUP BY mag_class),
bands AS (
  SELECT depth_band, count(*) AS events, {_mean("mag", 3)} AS avg_mag, max(mag) AS max_mag
  FROM seismic_events GROUP BY depth_band
),
hours AS (SELECT hour(at) AS hour, count(*) AS events, {_mean("mag", 3)} AS avg_mag, max(mag) AS max_mag FROM timed GROUP BY 1),
tsunamis AS (
  SELECT net, count(*) AS events, {_mean("mag", 2)} AS avg_mag, max(mag) AS max_mag
  FROM seismic_events WHERE tsunami_flag = 1 GROUP BY net
),
significant AS (
  SELECT event_id, mag, sig, time_iso, depth_km, net, tsunami_flag FROM seismic_events
  ORDER BY sig DESC NULLS LAST, event_id, mag DESC, time_iso, depth_km, net, tsunami_flag LIMIT 10
),
days AS (
  SELECT to_date(at) AS day, count(*) AS events, {_mean("mag", 3)} AS avg_mag, max(mag) AS max_mag
  FROM timed GROUP BY 1 ORDER BY day DESC NULLS LAST LIMIT 30
)
SELECT 1 AS report, row_number() OVER (ORDER BY events DESC, net, depth_band) AS position,
  net || '/' || depth_band AS label, events, avg_mag, max_mag FROM hotspots
UNION ALL SELECT 2, row_number() OVER (ORDER BY events DESC, mag_class), mag_class, events, NULL, NULL FROM classes
UNION ALL SELECT 3, row_number() OVER (ORDER BY avg_mag DESC, depth_band), depth_band, events, avg_mag, max_mag FROM bands
UNION ALL SELECT 4, row_number() OVER (ORDER BY hour NULLS LAST), CAST(hour AS STRING), events, avg_mag, max_mag FROM hours
UNION ALL SELECT 5, row_number() OVER (ORDER BY events DESC, net), net, events, avg_mag, max_mag FROM tsunamis
UNION ALL SELECT 6, row_number() OVER (ORDER BY sig DESC NULLS LAST, event_id, mag DESC, time_iso, depth_km, net, tsunami_flag),
  event_id, NULL, mag, mag FROM significant
UNION ALL SELECT 7, row_number() OVER (ORDER BY day DESC NULLS LAST), date_format(day, 'yyyy-MM-dd'), events, avg_mag, max_mag FROM days
"""


def sql_analytics(spark: SparkSession, source_dir: str) -> DataFrame:
    """All seven reports in one result, by SQL over the view ``seismic_events``, which stays open for further queries."""
    return sql_over_events(inputs.clean(spark, source_dir), ALL_REPORTS)


# Expected-result SQL (DuckDB dialect over the input tables), used to test the jobs above.
STORE_RECONCILIATION_SQL = f"""WITH {CLEAN_EVENTS_CTES},
logged AS (
  SELECT event_id, arg_max(mag, ("timestamp", "partition", "offset")) AS log_mag
  FROM clean WHERE event_id IS NOT NULL GROUP BY event_id
),
held AS (SELECT event_id, count(*) AS stored_rows, list_sort(list(DISTINCT mag)) AS stored_mags FROM event_store GROUP BY event_id)
SELECT event_id,
  CASE WHEN stored_rows IS NULL THEN 'missing' WHEN log_mag IS NULL THEN 'orphan'
       WHEN NOT list_contains(stored_mags, log_mag) THEN 'stale' WHEN len(stored_mags) > 1 THEN 'superseded' ELSE 'current' END AS status,
  log_mag, COALESCE(stored_rows, 0) AS stored_rows, COALESCE(stored_mags, []) AS stored_mags
FROM logged FULL JOIN held USING (event_id)"""

WAVEFORM_TRIGGER_COVERAGE_SQL = f"""WITH {PARSED_EVENTS_CTES},
triggers AS (
  SELECT event_id, arg_max(mag, ("timestamp", "partition", "offset")) AS mag FROM parsed
  WHERE event_type = 'earthquake' AND event_id IS NOT NULL AND mag >= 2.5 GROUP BY event_id
),
newest AS (
  SELECT event_id, station_id, list_max([CASE WHEN NOT isnan(v) THEN abs(v) END FOR v IN [bhz, bhn, bhe]]) AS peak
  FROM waveform_samples
  QUALIFY row_number() OVER (PARTITION BY event_id, station_id, timestamp_ms ORDER BY received_at DESC, packet_id DESC) = 1
),
recorded AS (
  SELECT event_id, count(DISTINCT station_id) AS stations, count(*) AS samples, max(peak) AS peak_amplitude FROM newest GROUP BY event_id
),
strongest AS (
  SELECT event_id, min(station_id) AS peak_station FROM newest JOIN recorded USING (event_id) WHERE peak = peak_amplitude GROUP BY event_id
)
SELECT event_id, t.event_id IS NOT NULL AS triggered, mag, COALESCE(stations, 0) AS stations, COALESCE(samples, 0) AS samples,
  peak_amplitude, peak_station
FROM triggers t FULL JOIN recorded r USING (event_id) LEFT JOIN strongest s USING (event_id)"""

_FIELDS = ", ".join(EVENT_TABLE_FIELDS)
_STATE = "mag, place, time_ms, time_iso, latitude, longitude, depth_km, gap, rms, nst, sig, net, mag_type, event_type, alert, tsunami"

REPAIR_EVENT_STORE_SQL = f"""WITH {EVENT_ROWS_CTES},
true_rows AS (
  SELECT {_FIELDS} FROM event_rows WHERE event_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1
),
same AS (SELECT event_id FROM (SELECT {_FIELDS} FROM true_rows INTERSECT SELECT {_FIELDS} FROM event_store)),
held AS (SELECT event_id, count(*) AS held FROM event_store GROUP BY event_id)
SELECT {_FIELDS}, CASE WHEN held IS NULL THEN 'inserted'
    WHEN held = 1 AND event_id IN (SELECT event_id FROM same) THEN 'kept' ELSE 'updated' END AS action
FROM true_rows LEFT JOIN held USING (event_id)
UNION ALL SELECT {_FIELDS}, 'unmatched' FROM event_store WHERE event_id NOT IN (SELECT event_id FROM true_rows)"""

EVENT_VERSION_HISTORY_SQL = f"""WITH {PARSED_EVENTS_CTES},
ordered AS (
  SELECT *, row({_STATE}) AS state, row_number() OVER arrival AS number, lag(row({_STATE})) OVER arrival AS previous,
    count(*) OVER (PARTITION BY event_id) AS total
  FROM parsed WHERE event_id IS NOT NULL WINDOW arrival AS (PARTITION BY event_id ORDER BY "timestamp", "partition", "offset")
),
opened AS (SELECT * FROM ordered WHERE number = 1 OR state IS DISTINCT FROM previous)
SELECT event_id, row_number() OVER versions AS version, "timestamp" AS valid_from, lead("timestamp") OVER versions AS valid_to,
  coalesce(lead(number) OVER versions, total + 1) - number AS messages, event_type, mag, depth_km, sig, place
FROM opened WINDOW versions AS (PARTITION BY event_id ORDER BY number)"""

MAP_TILES_SQL = f"""WITH {DEDUP_CLEAN_CTES},
placed AS (
  SELECT event_id, mag, longitude, radians(greatest(-85.0511, least(85.0511, latitude))) AS p, CAST(z AS INTEGER) AS zoom, 2 ** z AS n
  FROM dedup_clean, range(9) AS t(z) WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
),
tiles AS (
  SELECT event_id, mag, zoom, CAST(greatest(0, least(n - 1, floor(n * (longitude + 180) / 360))) AS INTEGER) AS x,
    CAST(greatest(0, least(n - 1, floor(n * (1 - ln(tan(p) + 1 / cos(p)) / pi()) / 2))) AS INTEGER) AS y
  FROM placed
)
SELECT zoom, x, y, count(*) AS events, max(mag) AS max_mag, min_by(event_id, (-mag, event_id)) AS top_event_id
FROM tiles GROUP BY zoom, x, y"""
