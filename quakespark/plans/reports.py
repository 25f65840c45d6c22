"""Report jobs over the clean events of a job folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quakespark.operators import reports
from quakespark.plans import inputs
from quakespark.plans.inputs import CLEAN_EVENTS_CTES, round_sql


def clean_events_etl(spark: SparkSession, source_dir: str) -> DataFrame:
    """Batch ETL: read the whole log, keep valid earthquakes, classify, fill defaults, write the dataset."""
    return inputs.write_clean(spark, source_dir)


def stage_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.stage_counts(inputs.clean_flagged(spark, source_dir))


def network_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.network_counts(inputs.clean(spark, source_dir))


def depth_band_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.depth_band_counts(inputs.clean(spark, source_dir))


def mag_class_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.mag_class_stats(inputs.clean(spark, source_dir))


def mag_range(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.mag_range(inputs.clean(spark, source_dir))


def with_band_total(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.with_band_total(inputs.clean(spark, source_dir))


def network_hotspots(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.network_hotspots(inputs.clean(spark, source_dir))


def mag_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.mag_distribution(inputs.clean(spark, source_dir))


def depth_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.depth_profile(inputs.clean(spark, source_dir))


def hourly_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.hourly_activity(inputs.clean(spark, source_dir))


def tsunami_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.tsunami_risk(inputs.clean(spark, source_dir))


def most_significant(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.most_significant(inputs.clean(spark, source_dir))


def daily_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.daily_trend(inputs.clean(spark, source_dir))


# Expected-result SQL (DuckDB dialect over table quake_log) for each report, used to test the jobs.
_R = round_sql
STAGE_COUNTS_SQL = f"""WITH {CLEAN_EVENTS_CTES}
SELECT (SELECT count(*) FROM quake_log) AS raw_messages, (SELECT count(*) FROM clean) AS clean_events"""

NETWORK_COUNTS_SQL = f"""WITH {CLEAN_EVENTS_CTES}
SELECT net, count(*) AS event_count FROM clean GROUP BY net
ORDER BY event_count DESC, net LIMIT 10"""

DEPTH_BAND_COUNTS_SQL = f"""WITH {CLEAN_EVENTS_CTES}
SELECT depth_band, count(*) AS event_count FROM clean GROUP BY depth_band"""

MAG_CLASS_STATS_SQL = f"""WITH {CLEAN_EVENTS_CTES}
SELECT mag_class, {_R('avg(mag)', 3)} AS avg_mag, count(*) AS count FROM clean GROUP BY mag_class
ORDER BY mag_class"""

MAG_RANGE_SQL = f"""WITH {CLEAN_EVENTS_CTES}
SELECT {_R('min(mag)', 2)} AS min_mag, {_R('max(mag)', 2)} AS max_mag, {_R('avg(mag)', 2)} AS mean_mag
FROM clean"""

WITH_BAND_TOTAL_SQL = f"""WITH {CLEAN_EVENTS_CTES}
SELECT event_id, mag, depth_km, depth_band, net, time_iso,
       count(*) OVER (PARTITION BY depth_band) AS band_total
FROM clean"""

NETWORK_HOTSPOTS_SQL = f"""WITH {CLEAN_EVENTS_CTES}
SELECT net, depth_band, count(*) AS total_events, {_R('avg(mag)', 3)} AS avg_magnitude,
       max(mag) AS max_magnitude, CAST(sum(tsunami_flag) AS BIGINT) AS tsunami_events
FROM clean GROUP BY net, depth_band
ORDER BY total_events DESC, net, depth_band LIMIT 10"""

MAG_DISTRIBUTION_SQL = f"""WITH {CLEAN_EVENTS_CTES}
SELECT mag_class, count(*) AS event_count,
       {_R('count(*) * 100.0 / sum(count(*)) OVER ()', 2)} AS pct
FROM clean GROUP BY mag_class ORDER BY event_count DESC, mag_class"""

DEPTH_PROFILE_SQL = f"""WITH {CLEAN_EVENTS_CTES}
SELECT depth_band, count(*) AS n, {_R('avg(mag)', 3)} AS avg_mag, {_R('avg(depth_km)', 1)} AS avg_depth,
       {_R('avg(gap)', 1)} AS avg_gap, {_R('avg(rms)', 3)} AS avg_rms, max(mag) AS max_mag
FROM clean GROUP BY depth_band ORDER BY avg_mag DESC, depth_band"""

HOURLY_ACTIVITY_SQL = f"""WITH {CLEAN_EVENTS_CTES}
SELECT CAST(hour(TRY_CAST(time_iso AS TIMESTAMP)) AS INTEGER) AS hour_of_day, count(*) AS events,
       {_R('avg(mag)', 3)} AS avg_mag, max(mag) AS max_mag
FROM clean WHERE time_iso IS NOT NULL AND time_iso <> ''
GROUP BY 1 ORDER BY 1 NULLS LAST"""

TSUNAMI_RISK_SQL = f"""WITH {CLEAN_EVENTS_CTES}
SELECT net, count(*) AS tsunami_events, {_R('avg(mag)', 2)} AS avg_mag,
       {_R('avg(depth_km)', 1)} AS avg_depth, max(mag) AS max_mag
FROM clean WHERE tsunami_flag = 1 GROUP BY net ORDER BY tsunami_events DESC, net"""

MOST_SIGNIFICANT_SQL = f"""WITH {CLEAN_EVENTS_CTES}
SELECT CAST(row_number() OVER (ORDER BY sig DESC NULLS LAST, event_id NULLS FIRST, mag DESC NULLS LAST,
         time_iso NULLS FIRST, depth_km NULLS FIRST, net NULLS FIRST, tsunami_flag NULLS FIRST) AS INTEGER) AS rank,
       event_id, mag, depth_km, depth_band, net, sig, tsunami_flag, time_iso
FROM clean ORDER BY rank LIMIT 10"""

DAILY_TREND_SQL = f"""WITH {CLEAN_EVENTS_CTES}
SELECT CAST(TRY_CAST(time_iso AS TIMESTAMP) AS DATE) AS event_date, count(*) AS daily_count,
       {_R('avg(mag)', 3)} AS avg_mag, max(mag) AS max_mag
FROM clean WHERE time_iso IS NOT NULL AND time_iso <> ''
GROUP BY 1 ORDER BY 1 DESC NULLS LAST LIMIT 30"""
