"""Comparing what different parts of the system hold about the same events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakespark.operators.clean import is_earthquake
from quakespark.schemas import ARRIVAL_ORDER
from quakespark.sources.store import latest_per_key

# Magnitude from which on station data is requested for an event.
TRIGGER_MAG = 2.5


def store_status(clean: DataFrame, stored: DataFrame) -> DataFrame:
    """One row per event id in the log or the stored table, with how well the two agree.

    ``clean`` has clean events with their arrival order; an event's last
    message counts.  The status is ``missing`` (not stored), ``orphan``
    (unknown to the log), ``stale`` (stored, but never with the log's
    magnitude), ``superseded`` (stored with another magnitude too) or ``current``.
    """
    events = clean.where(F.col("event_id").isNotNull()).select("event_id", "mag", *ARRIVAL_ORDER)
    logged = latest_per_key(events, ["event_id"], ARRIVAL_ORDER).select("event_id", F.col("mag").alias("log_mag"))
    held = stored.where(F.col("event_id").isNotNull()).groupBy("event_id").agg(
        F.count(F.lit(1)).alias("stored_rows"), F.array_sort(F.collect_set("mag")).alias("stored_mags")
    )
    agrees = F.array_contains("stored_mags", F.col("log_mag"))
    status = (
        F.when(F.col("stored_rows").isNull(), "missing")
        .when(F.col("log_mag").isNull(), "orphan")
        .when(~agrees, "stale")
        .when(F.size("stored_mags") > 1, "superseded")
        .otherwise("current")
    )
    return logged.join(held, "event_id", "full").select(
        "event_id", status.alias("status"), "log_mag", F.coalesce("stored_rows", F.lit(0)).cast("bigint").alias("stored_rows"),
        F.coalesce("stored_mags", F.array().cast("array<double>")).alias("stored_mags"),
    )


def trigger_coverage(messages: DataFrame, samples: DataFrame) -> DataFrame:
    """One row per event that triggered station recordings or has any: who recorded it, and how strongly.

    An event triggers if any of its messages is an earthquake of magnitude
    2.5 or more; ``mag`` is that of the last such message.  Each sample
    counts in its newest version.
    """
    triggering = messages.where(is_earthquake() & F.col("event_id").isNotNull() & (F.col("mag") >= TRIGGER_MAG))
    triggers = latest_per_key(triggering.select("event_id", "mag", *ARRIVAL_ORDER), ["event_id"], ARRIVAL_ORDER)
    # Of a sample's three channels only the strongest value is carried along.
    strength = F.greatest(*[F.when(~F.isnan(c), F.abs(c)) for c in ("bhz", "bhn", "bhe")])
    key = ["event_id", "station_id", "timestamp_ms"]
    newest = latest_per_key(samples.select(*key, "received_at", "packet_id", strength.alias("peak")), key, ["received_at", "packet_id"])
    by_station = newest.groupBy("event_id", "station_id").agg(F.count(F.lit(1)).alias("samples"), F.max("peak").alias("peak"))
    # The smallest of (minus strength, station) is the strongest one, ties to the smallest station id.
    first = F.min(F.when(F.col("peak").isNotNull(), F.struct((-F.col("peak")).alias("minus"), "station_id")))
    recorded = by_station.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("stations"), F.sum("samples").alias("samples"), F.max("peak").alias("peak_amplitude"),
        first["station_id"].alias("peak_station"),
    )
    joined = triggers.select("event_id", "mag", F.lit(True).alias("triggered")).join(recorded, "event_id", "full")
    return joined.select(
        "event_id", F.coalesce("triggered", F.lit(False)).alias("triggered"), "mag",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("stations", "samples")], "peak_amplitude", "peak_station",
    )


def repaired_store(logged: DataFrame, stored: DataFrame) -> DataFrame:
    """The stored table in line with the log: one row per logged event, and what was done as ``action``.

    ``logged`` has rows of the stored table's columns with their arrival
    order.  An event's last one replaces all rows stored for it.  Rows of
    events that the log doesn't have stay (``unmatched``); the others are
    ``inserted``, ``kept`` (one equal row was stored) or ``updated``.
    """
    columns = stored.columns
    known = logged.where(F.col("event_id").isNotNull()).select(*columns, *ARRIVAL_ORDER)
    true = latest_per_key(known, ["event_id"], ARRIVAL_ORDER).select(*columns)
    row = F.struct(*columns)
    held = stored.groupBy("event_id").agg(F.count(F.lit(1)).alias("_rows"), F.min(row).alias("_held"))
    action = F.when(F.col("_rows").isNull(), "inserted").when((F.col("_rows") == 1) & F.col("_same"), "kept").otherwise("updated")
    # Numbers are compared as they will be stored.
    typed = true.select(*[F.col(c).cast(stored.schema[c].dataType).alias(c) for c in columns]).withColumn("_true", row)
    replaced = typed.join(held, "event_id", "left").withColumn("_same", F.col("_true").eqNullSafe(F.col("_held")))
    unmatched = stored.join(true.select("event_id"), "event_id", "left_anti").withColumn("action", F.lit("unmatched"))
    return replaced.select(*columns, action.alias("action")).unionByName(unmatched)
