"""Further analyses of the same data: seismicity, waveform quality and revision lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakespark.config import shared_dir
from quakespark.functions import parse_iso_utc
from quakespark.operators import aftershocks, audit, reports, seismicity, waveform
from quakespark.plans import inputs, log_jobs, stream_jobs
from quakespark.plans.feed_jobs import WAVEFORM_AS_OF
from quakespark.plans.inputs import CLEAN_EVENTS_CTES, PARSED_EVENTS_CTES, round_sql
from quakespark.plans.log_jobs import DEDUP_CLEAN_CTES


def magnitude_b_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gutenberg-Richter b-value per network over deduplicated clean events."""
    return seismicity.b_values(log_jobs.dedup_clean(spark, source_dir))


def aftershock_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """The aftershock sequence of every strong earthquake: how many events followed it nearby, how large, long and far."""
    shared_dir(spark)  # a local session without a checkpoint folder gets one here
    timed = log_jobs.dedup_clean(spark, source_dir).withColumn("event_time", parse_iso_utc("time_iso"))
    return aftershocks.aftershock_sequences(timed.where(F.col("event_time").isNotNull()))


def waveform_station_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per station and day: packets, mean SNR and completeness, gaps, packets missing a channel."""
    return waveform.station_quality(inputs.waveform_samples(spark, source_dir), WAVEFORM_AS_OF)


def alert_level_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored alerts per day and colour level, with the largest magnitude and tsunami-flagged alerts."""
    stored = stream_jobs.stream_alerts(spark, source_dir)
    return (
        stored.groupBy("alert_date", "alert_level")
        .agg(
            F.count(F.lit(1)).alias("alerts"),
            F.max("mag").alias("max_mag"),
            F.count_if(F.col("tsunami_flag") == 1).alias("tsunami_alerts"),
        )
        .orderBy("alert_date", "alert_level")
    )


def band_class_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean events per depth band and magnitude class, with band subtotals and a grand total."""
    return reports.band_class_matrix(inputs.clean(spark, source_dir))


def revision_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per revised event: how long its magnitude kept changing, and by how much."""
    return audit.revision_lag(inputs.parsed(spark, source_dir))


# Expected-result SQL (DuckDB dialect), used to test the jobs above.
MAGNITUDE_B_VALUE_SQL = f"""WITH {DEDUP_CLEAN_CTES},
binned AS (
  SELECT net, mag, CAST(CAST(floor(round(mag / 0.1, 6)) * 0.1 AS DECIMAL(10,1)) AS DOUBLE) AS bin
  FROM dedup_clean WHERE mag IS NOT NULL
),
per_bin AS (SELECT net, bin, count(*) AS n FROM binned GROUP BY net, bin),
mc AS (SELECT net, arg_max(bin, (n, -bin)) AS completeness_mag FROM per_bin GROUP BY net),
fitted AS (
  SELECT b.net, mc.completeness_mag, count(*) AS events_above, avg(b.mag) AS mean_mag
  FROM binned b JOIN mc USING (net) WHERE b.bin >= mc.completeness_mag GROUP BY b.net, mc.completeness_mag
),
valued AS (
  SELECT *, log10(exp(1)) / (mean_mag - (completeness_mag - 0.005)) AS b_value FROM fitted
)
SELECT net, completeness_mag, events_above, mean_mag, b_value, b_value / sqrt(events_above) AS b_stderr,
  log10(events_above) + b_value * completeness_mag AS a_value
FROM valued"""

WAVEFORM_STATION_QUALITY_SQL = """WITH newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id || '#' || station_id || '#' || CAST(timestamp_ms AS VARCHAR)
                                 ORDER BY received_at DESC, packet_id DESC) AS rn
    FROM waveform_samples
    WHERE received_at + INTERVAL 180 DAY > TIMESTAMPTZ '2027-04-20 00:00:00+00'
      AND event_id IS NOT NULL AND station_id IS NOT NULL AND timestamp_ms IS NOT NULL) WHERE rn = 1
)
SELECT station_id, CAST(make_timestamp(timestamp_ms * 1000) AS DATE) AS sample_date, count(*) AS packets,
  avg(snr) AS mean_snr, avg(completeness_pct) AS mean_completeness_pct, CAST(sum(gaps_count) AS BIGINT) AS gaps,
  count(*) FILTER (WHERE bhz IS NULL OR bhn IS NULL OR bhe IS NULL) AS packets_missing_channel
FROM newest GROUP BY 1, 2"""

REVISION_LAG_SQL = f"""WITH {PARSED_EVENTS_CTES},
m AS (SELECT * FROM parsed WHERE event_id IS NOT NULL AND mag IS NOT NULL),
e AS (
  SELECT event_id, count(DISTINCT mag) AS distinct_mags, min("timestamp") AS first_at, max("timestamp") AS last_at,
    arg_min(mag, ("timestamp", "partition", "offset")) AS first_mag,
    arg_max(mag, ("timestamp", "partition", "offset")) AS last_mag
  FROM m GROUP BY event_id HAVING count(DISTINCT mag) >= 2
)
SELECT event_id, timezone('UTC', first_at) AS first_at, timezone('UTC', last_at) AS last_at,
  (epoch_us(last_at) - epoch_us(first_at)) / 3600000000.0 AS lag_hours,
  first_mag, last_mag, last_mag - first_mag AS mag_change
FROM e"""

ALERT_LEVEL_COUNTS_SQL = f"""WITH {stream_jobs.STORED_ALERTS_CTES}
SELECT alert_date, alert_level, count(*) AS alerts, max(mag) AS max_mag,
  count(*) FILTER (WHERE tsunami_flag = 1) AS tsunami_alerts
FROM stored_alerts GROUP BY alert_date, alert_level ORDER BY alert_date, alert_level"""

BAND_CLASS_MATRIX_SQL = f"""WITH {CLEAN_EVENTS_CTES}
SELECT depth_band, mag_class, count(*) AS events, {round_sql('avg(mag)', 3)} AS avg_mag,
  CAST(grouping(depth_band, mag_class) AS INTEGER) AS level
FROM clean GROUP BY ROLLUP (depth_band, mag_class)
ORDER BY depth_band NULLS LAST, mag_class NULLS LAST"""
