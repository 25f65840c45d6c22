"""Schemas of the log, the wire event, clean events and the keyed tables.

Each schema is declared once here; readers never infer a schema.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


# Envelope of a message-log record, as a Kafka source returns it.
LOG_SCHEMA = _struct(
    ("key", BinaryType()),
    ("value", BinaryType()),
    ("topic", StringType()),
    ("partition", IntegerType()),
    ("offset", LongType()),
    ("timestamp", TimestampType()),
)

# The 22 fields of a wire event, in the order the producer writes them.
WIRE_FIELDS = [
    "event_id", "mag", "place", "time_ms", "time_iso", "updated_ms", "longitude",
    "latitude", "depth_km", "gap", "rms", "nst", "dmin", "sig", "net", "mag_type",
    "event_type", "alert", "tsunami", "felt", "status", "ingested_at",
]

# Fields read back from a log message; updated_ms, dmin, felt and status are not read.
PARSED_SCHEMA = _struct(
    ("event_id", StringType()),
    ("mag", DoubleType()),
    ("place", StringType()),
    ("time_ms", LongType()),
    ("time_iso", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("depth_km", DoubleType()),
    ("gap", DoubleType()),
    ("rms", DoubleType()),
    ("nst", IntegerType()),
    ("sig", IntegerType()),
    ("net", StringType()),
    ("mag_type", StringType()),
    ("event_type", StringType()),
    ("alert", StringType()),
    ("tsunami", IntegerType()),
    ("ingested_at", StringType()),
)
PARSED_FIELDS = [f.name for f in PARSED_SCHEMA.fields]

# The clean events dataset written by the batch ETL and read by every later batch job.
CLEAN_SCHEMA = _struct(
    ("event_id", StringType()),
    ("mag", DoubleType()),
    ("depth_km", DoubleType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("depth_band", StringType()),
    ("mag_class", StringType()),
    ("gap", DoubleType()),
    ("rms", DoubleType()),
    ("nst", IntegerType()),
    ("sig", IntegerType()),
    ("tsunami_flag", IntegerType()),
    ("net", StringType()),
    ("time_iso", StringType()),
)
CLEAN_FIELDS = [f.name for f in CLEAN_SCHEMA.fields]

# Keyed `events` table: clean events plus the event date.
EVENT_TABLE_FIELDS = [
    "depth_band", "event_date", "event_id", "mag", "mag_class", "latitude", "longitude",
    "depth_km", "net", "gap", "rms", "nst", "sig", "tsunami_flag", "time_iso",
]
EVENT_TABLE_KEY = ["depth_band", "event_date", "mag", "event_id"]
EVENT_TABLE_LAYOUT = ["depth_band", "event_date"]

PREDICTION_FIELDS = [
    "event_id", "actual_mag", "predicted_mag", "prediction_error", "depth_km",
    "depth_band", "nst", "gap", "rms", "predicted_at",
]
PREDICTION_KEY = ["event_id"]

ALERT_FIELDS = [
    "alert_date", "alert_time", "event_id", "mag", "alert_level", "tsunami_flag",
    "place", "latitude", "longitude",
]
ALERT_KEY = ["alert_date", "alert_time", "event_id"]
ALERT_LAYOUT = ["alert_date"]

REGION_STATS_FIELDS = [
    "region_code", "stat_date", "event_count", "max_mag", "avg_mag", "avg_depth",
    "tsunami_count", "updated_at",
]
REGION_STATS_KEY = ["region_code", "stat_date"]

# Properties of one GeoJSON feature, as landed from the feed.
FEATURE_PROPERTIES = _struct(
    ("mag", DoubleType()),
    ("place", StringType()),
    ("time", LongType()),
    ("updated", LongType()),
    ("gap", DoubleType()),
    ("rms", DoubleType()),
    ("nst", IntegerType()),
    ("dmin", DoubleType()),
    ("sig", IntegerType()),
    ("net", StringType()),
    ("magType", StringType()),
    ("type", StringType()),
    ("alert", StringType()),
    ("tsunami", IntegerType()),
    ("felt", IntegerType()),
    ("status", StringType()),
)
FEATURE_SCHEMA = _struct(
    ("id", StringType()),
    ("properties", FEATURE_PROPERTIES),
    ("geometry", _struct(("coordinates", ArrayType(DoubleType())))),
)
SNAPSHOT_SCHEMA = _struct(
    ("snapshot_id", LongType()),
    ("feed", StringType()),
    ("fetched_at", TimestampType()),
    ("generated_ms", LongType()),
    ("features", ArrayType(FEATURE_SCHEMA)),
)

WAVEFORM_SCHEMA = _struct(
    ("packet_id", LongType()),
    ("event_id", StringType()),
    ("station_id", StringType()),
    ("timestamp_ms", LongType()),
    ("bhz", DoubleType()),
    ("bhn", DoubleType()),
    ("bhe", DoubleType()),
    ("sampling_rate", DoubleType()),
    ("units", StringType()),
    ("network_code", StringType()),
    ("snr", DoubleType()),
    ("gaps_count", IntegerType()),
    ("completeness_pct", DoubleType()),
    ("received_at", TimestampType()),
)

EVENT_STORE_SCHEMA = _struct(
    ("depth_band", StringType()),
    ("event_date", DateType()),
    ("event_id", StringType()),
    ("mag", DoubleType()),
    ("mag_class", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("depth_km", DoubleType()),
    ("net", StringType()),
    ("gap", DoubleType()),
    ("rms", DoubleType()),
    ("nst", IntegerType()),
    ("sig", IntegerType()),
    ("tsunami_flag", IntegerType()),
    ("time_iso", StringType()),
)

# Arrival order of a log message: timestamp, then partition, then offset.
ARRIVAL_ORDER = ["timestamp", "partition", "offset"]
