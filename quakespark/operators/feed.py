"""GeoJSON feed documents: flattening, merging, and the producer's publish rule.

A landed snapshot row holds one fetched document: ``features`` is an
array of GeoJSON features (newest first) with ``id``, ``properties`` and
``geometry.coordinates`` = [longitude, latitude, depth_km].
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quakespark.functions import iso_text, iso_text_from_millis
from quakespark.schemas import WIRE_FIELDS
from quakespark.sources.store import earliest_per_key

MONTH_FEED = "all_month"
SNAPSHOT_ORDER = ["fetched_at", "snapshot_id"]
OCCURRENCE_ORDER = ["fetched_at", "snapshot_id", "position"]

def _prop(name: str) -> Column:
    return F.col(f"_f.properties.{name}")


def flatten_features(snapshots: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One typed wire-event row per feature of each snapshot row.

    ``position`` is the 0-based index in ``features``.  Coordinates are
    read with ``get``, so a null geometry, an empty or short coordinate
    list, or a null element gives null instead of an error.  ``time_iso``
    is UTC text, null when ``time`` is null or 0.  Values are not trimmed
    or recased.
    """
    coords = F.col("_f.geometry.coordinates")
    exploded = snapshots.select(
        "snapshot_id", "feed", "fetched_at", *keep, F.posexplode("features").alias("position", "_f")
    )
    return exploded.select(
        *keep,
        "snapshot_id",
        "feed",
        "fetched_at",
        F.col("position").cast("int").alias("position"),
        F.col("_f.id").alias("event_id"),
        _prop("mag").alias("mag"),
        _prop("place").alias("place"),
        _prop("time").alias("time_ms"),
        iso_text_from_millis(_prop("time")).alias("time_iso"),
        _prop("updated").alias("updated_ms"),
        F.get(coords, 0).alias("longitude"),
        F.get(coords, 1).alias("latitude"),
        F.get(coords, 2).alias("depth_km"),
        *[_prop(p).alias(p) for p in ("gap", "rms", "nst", "dmin", "sig", "net")],
        _prop("magType").alias("mag_type"),
        _prop("type").alias("event_type"),
        *[_prop(p).alias(p) for p in ("alert", "tsunami", "felt", "status")],
        F.col("fetched_at").alias("ingested_at"),
    )


def distinct_snapshots(snapshots: DataFrame) -> DataFrame:
    """One row per snapshot id of landed files: documents landed twice are identical copies.

    The first copy stays, by file and place in it.  Only ids and places are
    shuffled, and only ids that have copies are joined, so documents stay
    where they are read.
    """
    placed = snapshots.withColumn("_place", F.struct("_metadata.file_path", "_metadata.row_index"))
    copied = placed.groupBy(F.col("snapshot_id").alias("_copied")).agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_n"))
    later = F.col("snapshot_id").eqNullSafe(F.col("_copied")) & (F.col("_place") > F.col("_first"))
    return placed.join(copied.where("_n > 1"), later, "left_anti").drop("_place")


def combine_feeds(features: DataFrame) -> DataFrame:
    """One row per event id: its occurrence in the earliest snapshot (fetched_at, snapshot_id, position).

    A min-by aggregate, so copies of a document or of an event never need
    de-duplicating first and the result does not depend on row order.
    """
    return earliest_per_key(features.where(F.col("event_id").isNotNull()), ["event_id"], OCCURRENCE_ORDER)


def producer_runs(snapshots: DataFrame) -> DataFrame:
    """Snapshot id, feed and fetch time with ``run``: each month document starts a new producer run.

    Runs are numbered by a running count of month documents in fetch order.
    This window sees one small row per distinct snapshot (fetch metadata,
    not features), so evaluating it in one partition is cheap.
    """
    meta = snapshots.select("snapshot_id", "feed", "fetched_at").dropDuplicates(["snapshot_id"])
    order = Window.orderBy(*SNAPSHOT_ORDER).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return meta.withColumn("run", F.sum(F.when(F.col("feed") == MONTH_FEED, 1).otherwise(0)).over(order))


def published_features(snapshots: DataFrame, runs: DataFrame, columns: tuple[str, ...] = ()) -> DataFrame:
    """Features the producer publishes: the first occurrence of each id within a run.

    ``snapshots`` are landed documents (copies of a document may be
    present); ``runs`` comes from :func:`producer_runs`.  The run is
    attached per document, before the features are exploded, so the join
    has one or two rows per key even for a month document of many
    features.  ``columns`` limits the features' fields to those named.
    """
    tagged = snapshots.join(runs.select("snapshot_id", "run"), "snapshot_id")
    features = flatten_features(tagged, keep=("run",))
    if columns:
        features = features.select(*dict.fromkeys(["run", "event_id", *OCCURRENCE_ORDER, *columns]))
    return earliest_per_key(features, ["run", "event_id"], OCCURRENCE_ORDER)


def wire_message(published: DataFrame) -> DataFrame:
    """Key and JSON value of each published feature; the 22 wire fields in order, nulls kept."""
    fields = {name: F.col(name) for name in WIRE_FIELDS}
    fields["ingested_at"] = iso_text("ingested_at")
    value = F.to_json(F.struct(*[fields[n].alias(n) for n in WIRE_FIELDS]), {"ignoreNullFields": "false"})
    return published.select(
        "snapshot_id", "position", F.col("event_id").alias("key"), value.alias("value"), F.col("ingested_at").alias("timestamp")
    )


def poll_counts(runs: DataFrame, published: DataFrame) -> DataFrame:
    """Per snapshot: events it published and distinct ids its run had seen after it."""
    per_snapshot = published.groupBy("snapshot_id").agg(F.count(F.lit(1)).alias("_new"))
    counted = runs.join(per_snapshot, "snapshot_id", "left").withColumn("new_events", F.coalesce("_new", F.lit(0)).cast("bigint"))
    # One row per snapshot, partitioned by run.
    in_run = Window.partitionBy("run").orderBy(*SNAPSHOT_ORDER).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counted.select(
        "snapshot_id", "feed", "fetched_at", "new_events", F.sum("new_events").over(in_run).cast("bigint").alias("total_seen")
    )


def unpublished_events(features: DataFrame, published_ids: DataFrame) -> DataFrame:
    """Feed event ids never published to the log, with first fetch time and number of snapshots.

    Features are aggregated to one row per id first, and the published ids
    are de-duplicated before the anti join, so an id published millions of
    times costs one row per task rather than a skewed join partition.
    """
    per_id = (
        features.where(F.col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(F.min("fetched_at").alias("first_seen_at"), F.count_distinct("snapshot_id").alias("snapshots"))
    )
    return per_id.join(published_ids.distinct(), "event_id", "left_anti")
