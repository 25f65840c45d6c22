"""Alerts for strong earthquakes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakespark.functions import alert_level
from quakespark.schemas import ALERT_FIELDS

ALERT_MIN_MAG = 4.0


def alerts(events: DataFrame, min_mag: float = ALERT_MIN_MAG, keep: tuple[str, ...] = ()) -> DataFrame:
    """One alert row per stream event of magnitude ``min_mag`` or more, with its colour level.

    Stateless (no watermark), so alerts are never dropped as late.  Events
    without an event time cannot be keyed and are left out.
    """
    rows = events.where((F.col("mag") >= min_mag) & F.col("event_ts").isNotNull())
    return rows.select(
        F.to_date("event_ts").alias("alert_date"),
        F.col("event_ts").alias("alert_time"),
        "event_id",
        "mag",
        alert_level("mag").alias("alert_level"),
        "tsunami_flag",
        "place",
        "latitude",
        "longitude",
        *keep,
    ).select(*ALERT_FIELDS, *keep)
