"""Stream events: the earthquakes every streaming job consumes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakespark.functions import depth_band, parse_iso_utc
from quakespark.operators.clean import is_earthquake

STREAM_EVENT_COLUMNS = ["offset", "event_id", "mag", "place", "depth_band", "depth_km", "net", "tsunami_flag", "event_ts"]


def stream_events(parsed: DataFrame) -> DataFrame:
    """Exact 'earthquake' messages with a magnitude; repeats kept, no position filter, no defaults.

    ``event_ts`` is ``time_iso`` read as UTC (null when empty or invalid);
    a null depth is classed 'deep'; ``tsunami_flag`` keeps a null tsunami.
    Envelope and position columns are carried for the alert and
    statistics jobs.
    """
    return parsed.where(is_earthquake() & F.col("mag").isNotNull()).select(
        "offset", "partition", "timestamp", "event_id", "mag", "place",
        depth_band("depth_km").alias("depth_band"), "depth_km", "net",
        F.col("tsunami").alias("tsunami_flag"), parse_iso_utc("time_iso").alias("event_ts"),
        "latitude", "longitude",
    )
