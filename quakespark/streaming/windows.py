"""Sliding-window statistics per depth band, and the watermark's effect on them.

Windows are ``size`` long and start every ``slide`` since the epoch, so
with the defaults every event falls in two windows.  ``window_stats`` is
the plain aggregate.  ``closed_window_stats`` is the statistics stream: each
window is emitted once, after the watermark has passed its end.

Which rows are late must not depend on how the log is cut into micro-batches.
So ``watermark_bounds`` states it by arrival minute: the watermark of a minute
is the latest event time seen in earlier minutes minus the allowed delay, and
a row only counts in windows that end after it.  The stream is joined with
these bounds, one row per minute, before Spark's own window state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quakespark.functions import round_half_up
from quakespark.sources.store import latest_per_key

WINDOW_SIZE_MIN = 10
WINDOW_SLIDE_MIN = 5
WATERMARK_DELAY_MIN = 15


def _window_aggs() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("event_count"),
        F.max("mag").alias("max_mag"),
        round_half_up(F.avg("mag"), 2).alias("avg_mag"),
        round_half_up(F.avg("depth_km"), 2).alias("avg_depth"),
        F.sum("tsunami_flag").cast("bigint").alias("tsunami_count"),
    ]


def with_lateness(events: DataFrame, delay_min: int = WATERMARK_DELAY_MIN) -> DataFrame:
    """Watermark on event time: rows for windows that closed more than ``delay_min`` ago are dropped."""
    return events.withWatermark("event_ts", f"{delay_min} minutes")


def _in_windows(events: DataFrame, size_min: int, slide_min: int) -> DataFrame:
    """One row per timed event and ``window`` that holds it."""
    timed = events.where(F.col("event_ts").isNotNull())
    return timed.withColumn("window", F.window("event_ts", f"{size_min} minutes", f"{slide_min} minutes"))


def _per_window(rows: DataFrame) -> DataFrame:
    return rows.groupBy("window", "depth_band").agg(*_window_aggs()).select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "depth_band", "event_count", "max_mag", "avg_mag", "avg_depth", "tsunami_count",
    )


def window_stats(events: DataFrame, size_min: int = WINDOW_SIZE_MIN, slide_min: int = WINDOW_SLIDE_MIN) -> DataFrame:
    """Per (window, depth band): count, largest and mean magnitude, mean depth, tsunami count."""
    return _per_window(_in_windows(events, size_min, slide_min))


def closed_window_stats(
    events: DataFrame,
    bounds: DataFrame | None = None,
    size_min: int = WINDOW_SIZE_MIN,
    slide_min: int = WINDOW_SLIDE_MIN,
    delay_min: int = WATERMARK_DELAY_MIN,
) -> DataFrame:
    """:func:`window_stats` of a stream, each window emitted once when the watermark has passed its end.

    With ``bounds`` (from :func:`watermark_bounds` over the same log), a row
    counts in a window only if the window ends after the bound of the row's
    arrival minute.  Minutes without a bound, and all rows without
    ``bounds``, are left to Spark's watermark, which moves on with every
    micro-batch and is never ahead of the bounds.
    """
    rows = _in_windows(arrival_batches(with_lateness(events, delay_min)), size_min, slide_min)
    if bounds is not None:
        rows = rows.join(bounds, "batch_start", "left").where(F.col("bound").isNull() | (F.col("window.end") > F.col("bound")))
    return _per_window(rows)


def arrival_batches(events: DataFrame, unit: str = "minute") -> DataFrame:
    """Adds ``batch_start``: messages appended in the same ``unit`` form one arrival batch."""
    return events.withColumn("batch_start", F.date_trunc(unit, "timestamp"))


def watermark_bounds(batched: DataFrame, delay_min: int = WATERMARK_DELAY_MIN) -> DataFrame:
    """Per arrival batch, ``bound`` = latest event time in earlier batches minus the delay (null for the first).

    One row per batch: the running max is a window over these few rows.
    """
    per_batch = batched.groupBy("batch_start").agg(F.max("event_ts").alias("_latest"))
    earlier = Window.orderBy("batch_start").rowsBetween(Window.unboundedPreceding, -1)
    return per_batch.select(
        "batch_start", (F.max("_latest").over(earlier) - F.expr(f"INTERVAL {delay_min} MINUTES")).alias("bound")
    )


def _window_starts(size_min: int, slide_min: int) -> Column:
    """Starts of the windows holding ``event_ts``: multiples of the slide, newest first."""
    slide_s = slide_min * 60
    last = F.timestamp_seconds(F.floor(F.unix_micros("event_ts") / F.lit(slide_s * 1_000_000)) * F.lit(slide_s))
    count = size_min // slide_min
    return F.array(*[last - F.expr(f"INTERVAL {i * slide_min} MINUTES") for i in range(count)])


def _bounded(events: DataFrame, delay_min: int) -> DataFrame:
    timed = arrival_batches(events.where(F.col("event_ts").isNotNull()))
    bounds = watermark_bounds(timed, delay_min)
    return timed.join(bounds, "batch_start")


def late_drops(
    events: DataFrame,
    size_min: int = WINDOW_SIZE_MIN,
    slide_min: int = WINDOW_SLIDE_MIN,
    delay_min: int = WATERMARK_DELAY_MIN,
) -> DataFrame:
    """Timed stream events kept out of one or both of their windows by the watermark."""
    rows = _bounded(events, delay_min)
    ends = F.transform(_window_starts(size_min, slide_min), lambda s: s + F.expr(f"INTERVAL {size_min} MINUTES"))
    dropped = F.size(F.filter(ends, lambda e: F.col("bound").isNotNull() & (e <= F.col("bound"))))
    return rows.select(
        "offset", "event_id", "event_ts", F.col("batch_start").alias("batch_minute"), dropped.cast("int").alias("dropped_windows")
    ).where(F.col("dropped_windows") > 0)


def region_stats_rows(windows: DataFrame, updated_at: Column | None = None) -> DataFrame:
    """Closed windows as region_stats rows: the region is the depth band, the date that of the window start."""
    at = F.current_timestamp() if updated_at is None else updated_at
    return windows.select(
        F.col("depth_band").alias("region_code"),
        F.to_date("window_start").alias("stat_date"),
        F.col("event_count").cast("int").alias("event_count"),
        "max_mag", "avg_mag", "avg_depth",
        F.col("tsunami_count").cast("int").alias("tsunami_count"),
        at.alias("updated_at"),
        "window_start",
    )


def latest_window_per_day(rows: DataFrame) -> DataFrame:
    """region_stats keeps, per band and date, the window with the latest start; windows are never summed."""
    return latest_per_key(rows, ["region_code", "stat_date"], ["window_start"])
