"""Waveform store rows: composite row key, three column families, newest version, time to live."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakespark.sources.store import latest_per_key

TTL_DAYS = 180


def row_key() -> Column:
    """``event_id#station_id#timestamp_ms``; any null part makes the key null (concat, not concat_ws)."""
    return F.concat(F.col("event_id"), F.lit("#"), F.col("station_id"), F.lit("#"), F.col("timestamp_ms").cast("string"))


def live(rows: DataFrame, as_of: str | Column, ttl_days: int = TTL_DAYS) -> DataFrame:
    """Rows received less than the time to live before ``as_of``."""
    cutoff = (F.lit(as_of).cast("timestamp") if isinstance(as_of, str) else as_of) - F.expr(f"INTERVAL {ttl_days} DAYS")
    return rows.where(F.col("received_at") > cutoff)


def waveform_rows(samples: DataFrame, as_of: str | Column, ttl_days: int = TTL_DAYS) -> DataFrame:
    """One row per row key from its newest version (latest received_at, then larger packet_id).

    ``sample_date`` (the UTC day of the samples) is kept for laying out the
    store.  A key is dropped when its newest version expired (received_at + ttl <=
    as_of).  Older versions were received earlier, so they are expired
    whenever the newest is: the expiry filter runs before the aggregate
    and reaches the Parquet scan.
    """
    keyed = live(samples, as_of, ttl_days).select(
        row_key().alias("row_key"),
        "received_at",
        "packet_id",
        F.struct("bhz", "bhn", "bhe").alias("amplitude"),
        F.struct("sampling_rate", "units", "network_code").alias("meta"),
        F.struct("snr", "gaps_count", "completeness_pct").alias("quality"),
        F.to_date(F.timestamp_millis("timestamp_ms")).alias("sample_date"),
    )
    newest = latest_per_key(keyed, ["row_key"], ["received_at", "packet_id"])
    return newest.select("row_key", "amplitude", "meta", "quality", "received_at", "packet_id", "sample_date")


def station_quality(samples: DataFrame, as_of: str | Column, ttl_days: int = TTL_DAYS) -> DataFrame:
    """Per station and sample day, over the newest live version of each packet key.

    Packets, mean signal-to-noise ratio and completeness (nulls ignored),
    total gap count and the number of packets with a missing channel.
    """
    rows = live(samples, as_of, ttl_days).select(
        row_key().alias("row_key"), "received_at", "packet_id", "station_id", "timestamp_ms",
        "snr", "completeness_pct", "gaps_count",
        (F.col("bhz").isNull() | F.col("bhn").isNull() | F.col("bhe").isNull()).alias("missing_channel"),
    )
    newest = latest_per_key(rows.where(F.col("row_key").isNotNull()), ["row_key"], ["received_at", "packet_id"])
    return (
        newest.withColumn("sample_date", F.to_date(F.timestamp_millis("timestamp_ms")))
        .groupBy("station_id", "sample_date")
        .agg(
            F.count(F.lit(1)).alias("packets"),
            F.avg("snr").alias("mean_snr"),
            F.avg("completeness_pct").alias("mean_completeness_pct"),
            F.sum("gaps_count").cast("bigint").alias("gaps"),
            F.count_if("missing_channel").alias("packets_missing_channel"),
        )
    )
