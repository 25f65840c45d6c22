"""Routing logged earthquakes to the events, alerts and waveform-trigger topics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakespark.functions import alert_level
from quakespark.operators.clean import is_earthquake

EVENTS_TOPIC = "seismic-events"
ALERTS_TOPIC = "seismic-alerts"
WAVEFORMS_TOPIC = "seismic-waveforms"
ALERT_MIN_MAG = 4.5
WAVEFORM_MIN_MAG = 2.5


def route_events(parsed: DataFrame) -> DataFrame:
    """One row per (message, topic): every earthquake to events, M4.5+ to alerts, M2.5+ to waveforms.

    A single projection and explode; no shuffle.  ``alert_level`` is set on
    the alerts topic only, and a null magnitude routes only to events.
    """
    mag = F.col("mag")
    none = F.lit(None).cast("string")
    routes = F.filter(
        F.array(
            F.struct(F.lit(EVENTS_TOPIC).alias("topic"), none.alias("alert_level")),
            F.when(mag >= ALERT_MIN_MAG, F.struct(F.lit(ALERTS_TOPIC).alias("topic"), alert_level(mag).alias("alert_level"))),
            F.when(mag >= WAVEFORM_MIN_MAG, F.struct(F.lit(WAVEFORMS_TOPIC).alias("topic"), none.alias("alert_level"))),
        ),
        lambda r: r.isNotNull(),
    )
    return (
        parsed.where(F.col("event_id").isNotNull() & is_earthquake())
        .select("offset", "event_id", "mag", F.explode(routes).alias("_r"))
        .select("offset", F.col("_r.topic").alias("topic"), "event_id", "mag", F.col("_r.alert_level").alias("alert_level"))
    )
