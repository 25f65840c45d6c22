"""Audits of the log: how often events were republished and revised, and approximate counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakespark.functions import utf8
from quakespark.operators.parse import parse_events
from quakespark.schemas import ARRIVAL_ORDER, PARSED_FIELDS


def republish_profile(parsed: DataFrame) -> DataFrame:
    """Number of event ids (and of messages) per copy count."""
    copies = parsed.where(F.col("event_id").isNotNull()).groupBy("event_id").agg(F.count(F.lit(1)).alias("copies"))
    return (
        copies.groupBy("copies")
        .agg(F.count(F.lit(1)).alias("events"))
        .withColumn("messages", F.col("copies") * F.col("events"))
    )


def revised_events(parsed: DataFrame) -> DataFrame:
    """Events whose copies carry at least two distinct magnitudes, with first and last published values."""
    arrival = F.struct(*[F.col(c) for c in ARRIVAL_ORDER])
    return (
        parsed.where(F.col("event_id").isNotNull() & F.col("mag").isNotNull())
        .groupBy("event_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("mag").alias("distinct_mags"),
            F.min("mag").alias("min_mag"),
            F.max("mag").alias("max_mag"),
            F.min_by("mag", arrival).alias("first_mag"),
            F.max_by("mag", arrival).alias("last_mag"),
        )
        .where(F.col("distinct_mags") >= 2)
    )


def approx_distinct_events(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct event ids per network (HyperLogLog++, relative error about ``rsd``)."""
    return clean.groupBy("net").agg(F.approx_count_distinct("event_id", rsd).alias("approx_events"))


def revision_lag(parsed: DataFrame) -> DataFrame:
    """Events whose magnitude was revised: first and last arrival with a magnitude, lag and change.

    ``lag_hours`` runs from the first to the last message carrying a
    magnitude; ``mag_change`` is the last published value minus the first.
    """
    arrival = F.struct(*[F.col(c) for c in ARRIVAL_ORDER])
    per_event = (
        parsed.where(F.col("event_id").isNotNull() & F.col("mag").isNotNull())
        .groupBy("event_id")
        .agg(
            F.count_distinct("mag").alias("distinct_mags"),
            F.min("timestamp").alias("first_at"),
            F.max("timestamp").alias("last_at"),
            F.min_by("mag", arrival).alias("first_mag"),
            F.max_by("mag", arrival).alias("last_mag"),
        )
        .where(F.col("distinct_mags") >= 2)
    )
    lag = (F.unix_micros("last_at") - F.unix_micros("first_at")) / F.lit(3_600_000_000.0)
    return per_event.select(
        "event_id", "first_at", "last_at", lag.alias("lag_hours"), "first_mag", "last_mag",
        (F.col("last_mag") - F.col("first_mag")).alias("mag_change"),
    )


def wire_fields(log: DataFrame) -> DataFrame:
    """One row per field of the logged JSON objects: in how many it is absent, null, mistyped or valid.

    The fixed schema reads a mistyped value as null, which this tells apart
    from a published null.  Fields beyond the schema have no required type.
    """
    rows = parse_events(log, keep=("offset", "value", "is_object")).where("is_object")
    found = rows.withColumn("_found", F.from_json(utf8("value"), "map<string,string>"))
    entry = lambda name, parsed: F.struct(F.lit(name).alias("field"), F.lit(True).alias("known"), F.map_contains_key("_found", F.lit(name)).alias("present"), F.col("_found")[name].isNull().alias("empty"), parsed.isNull().alias("unread"))
    known = F.array(*[entry(name, F.col(name)) for name in PARSED_FIELDS])
    others = F.transform(
        F.filter(F.map_entries("_found"), lambda e: ~e["key"].isin(PARSED_FIELDS)),
        lambda e: F.struct(e["key"].alias("field"), F.lit(False).alias("known"), F.lit(True).alias("present"), e["value"].isNull().alias("empty"), F.lit(False).alias("unread")),
    )
    fields = found.select("offset", F.explode(F.concat(known, others)).alias("f")).select("offset", "f.*")
    mistyped = F.col("present") & ~F.col("empty") & F.col("unread")
    counts = fields.groupBy("field", "known").agg(
        F.count_if("present").alias("present"), F.count_if(F.col("present") & F.col("empty")).alias("nulls"),
        F.count_if(mistyped).alias("mistyped"), F.min(F.when(mistyped, F.col("offset"))).alias("first_mistyped"),
    )
    total = rows.select(F.count(F.lit(1))).scalar()
    return counts.select(
        "field", "known", (total - F.col("present")).alias("absent"), "nulls", "mistyped",
        (F.col("present") - F.col("nulls") - F.col("mistyped")).alias("valid"), "first_mistyped",
    )
