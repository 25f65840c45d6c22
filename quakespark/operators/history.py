"""Every state that the log has published for an event, with the time it held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quakespark.schemas import ARRIVAL_ORDER, PARSED_FIELDS

STATE = [name for name in PARSED_FIELDS if name not in ("event_id", "ingested_at")]
_SPAN = ["event_id", "span"]


def event_versions(parsed: DataFrame, span: str = "hour") -> DataFrame:
    """One row per version of an event: a run of messages, in arrival order, whose fields are all the same.

    A return to an earlier state is a new version.  Messages are compared
    with their neighbours within spans of arrival time; what one span must
    know of the others (the state before it, messages up to it, the next
    version after it) is one row per event and span.  So an event with a
    large share of the log isn't walked through in one task.
    """
    messages = parsed.where(F.col("event_id").isNotNull()).select(
        "event_id", *ARRIVAL_ORDER, F.struct(*STATE).alias("state"), F.date_trunc(span, "timestamp").alias("span")
    )
    arrival, own, spans = F.struct(*ARRIVAL_ORDER), Window.partitionBy(*_SPAN), Window.partitionBy("event_id").orderBy("span")
    until_now, later = spans.rowsBetween(Window.unboundedPreceding, -1), spans.rowsBetween(1, Window.unboundedFollowing)

    per_span = messages.groupBy(*_SPAN).agg(F.count(F.lit(1)).alias("size"), F.max_by("state", arrival).alias("last"))
    known = per_span.select(
        *_SPAN, F.lag("last").over(spans).alias("before"), F.coalesce(F.sum("size").over(until_now), F.lit(0)).alias("earlier"),
        F.sum("size").over(Window.partitionBy("event_id")).alias("total"),
    )
    ordered = own.orderBy(*ARRIVAL_ORDER)
    placed = messages.withColumns({"place": F.row_number().over(ordered), "previous": F.lag("state").over(ordered)}).join(known, _SPAN)
    previous = F.when(F.col("place") == 1, F.col("before")).otherwise(F.col("previous"))
    number = F.col("earlier") + F.col("place")
    opened = placed.where((number == 1) | ~F.col("state").eqNullSafe(previous)).select(*_SPAN, "state", "total", "timestamp", number.alias("number"))

    start = F.struct("number", "timestamp")
    per_span = opened.groupBy(*_SPAN).agg(F.count(F.lit(1)).alias("size"), F.min(start).alias("first"))
    known = per_span.select(*_SPAN, F.coalesce(F.sum("size").over(until_now), F.lit(0)).alias("earlier"), F.first("first").over(later).alias("after"))
    ordered = own.orderBy("number")
    versions = opened.withColumns({"place": F.row_number().over(ordered), "next": F.lead(start).over(ordered)}).join(known, _SPAN)
    following = F.coalesce("next", "after")
    return versions.select(
        "event_id", (F.col("earlier") + F.col("place")).cast("bigint").alias("version"), F.col("timestamp").alias("valid_from"),
        following["timestamp"].alias("valid_to"),
        (F.coalesce(following["number"], F.col("total") + 1) - F.col("number")).cast("bigint").alias("messages"),
        *[F.col(f"state.{name}").alias(name) for name in ("event_type", "mag", "depth_km", "sig", "place")],
    )
