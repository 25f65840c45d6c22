"""Waveform triggers joined with the station packets that arrive close to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakespark.operators.clean import is_earthquake
from quakespark.operators.routing import WAVEFORM_MIN_MAG

WITHIN = "1 hour"


def trigger_recordings(messages: DataFrame, packets: DataFrame, within: str = WITHIN) -> DataFrame:
    """One row per trigger and packet of the same event that arrive at most ``within`` apart, either first.

    Both are streams in arrival order.  Their watermarks lag by ``within``,
    so that each side is remembered until no partner can come any more; a
    packet that is sent again is known by its id and arrival for as long.
    """
    triggers = messages.where(is_earthquake() & F.col("event_id").isNotNull() & (F.col("mag") >= WAVEFORM_MIN_MAG)).select(
        "offset", "event_id", "mag", F.col("timestamp").alias("triggered_at")
    )
    peak = F.greatest(*[F.when(~F.isnan(c), F.abs(c)) for c in ("bhz", "bhn", "bhe")])
    recorded = packets.select("packet_id", F.col("event_id").alias("recorded_id"), "station_id", "received_at", peak.alias("peak_amplitude"))
    once = recorded.withWatermark("received_at", within).dropDuplicates(["packet_id", "received_at"])
    near = F.expr(f"received_at BETWEEN triggered_at - INTERVAL {within} AND triggered_at + INTERVAL {within}")
    pairs = triggers.withWatermark("triggered_at", within).join(once, (F.col("event_id") == F.col("recorded_id")) & near)
    return pairs.select("offset", "packet_id", "event_id", "station_id", "mag", "triggered_at", "received_at", "peak_amplitude")
