"""Structured Streaming queries that keep the alerts and region_stats tables and show a monitor.

Each keyed sink upserts every non-empty micro-batch with ``foreachBatch``: the
version of a row (arrival order for alerts, window start for statistics)
decides which row a key keeps, so a micro-batch replayed after a failure
leaves the table unchanged.  Each query has its own checkpoint and resumes
from it after a stop.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quakespark.operators.clean import clean_events
from quakespark.operators.parse import parse_events
from quakespark.schemas import ALERT_KEY, ALERT_LAYOUT, ARRIVAL_ORDER, REGION_STATS_KEY
from quakespark.sources.store import upsert
from quakespark.streaming.alerts import alerts
from quakespark.streaming.windows import (
    WATERMARK_DELAY_MIN,
    closed_window_stats,
    latest_window_per_day,
    region_stats_rows,
)

TRIGGER = "30 seconds"
MONITOR_COLUMNS = ["event_id", "mag", "place", "depth_band", "depth_km", "net", "tsunami_flag", "event_ts"]


def _trigger(writer, trigger: str | None, available_now: bool):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger or TRIGGER)


def start_alert_sink(
    events: DataFrame, table: str, checkpoint: str, trigger: str | None = TRIGGER, available_now: bool = False
) -> StreamingQuery:
    """Upsert alert rows into the ``alerts`` table, keyed by (alert_date, alert_time, event_id)."""
    rows = alerts(events, keep=tuple(ARRIVAL_ORDER))

    def write(batch: DataFrame, _batch_id: int) -> None:
        # The upsert reads the micro-batch more than once; keep it for the duration.
        rows = batch.persist()
        try:
            if not rows.isEmpty():
                upsert(rows.sparkSession, rows, table, key=ALERT_KEY, version=ARRIVAL_ORDER, partition_by=ALERT_LAYOUT)
        finally:
            rows.unpersist()

    writer = rows.writeStream.foreachBatch(write).outputMode("append").option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger, available_now).queryName("alerts").start()


def start_stats_sink(
    events: DataFrame,
    table: str,
    checkpoint: str,
    trigger: str | None = TRIGGER,
    available_now: bool = False,
    delay_min: int = WATERMARK_DELAY_MIN,
    bounds: DataFrame | None = None,
) -> StreamingQuery:
    """Upsert closed windows' statistics into ``region_stats``, the latest window per band and date winning."""
    stats = closed_window_stats(events, bounds, delay_min=delay_min)

    def write(batch: DataFrame, _batch_id: int) -> None:
        closed = batch.persist()
        try:
            if not closed.isEmpty():
                rows = latest_window_per_day(region_stats_rows(closed))
                upsert(closed.sparkSession, rows, table, key=REGION_STATS_KEY, version=["window_start"])
        finally:
            closed.unpersist()

    writer = stats.writeStream.foreachBatch(write).outputMode("append").option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger, available_now).queryName("region_stats").start()


def start_monitor(events: DataFrame, fmt: str = "console", rows: int = 10, trigger: str | None = TRIGGER) -> StreamingQuery:
    """Show every stream event, untruncated, ``rows`` per batch; no checkpoint is kept."""
    writer = events.select(*MONITOR_COLUMNS).writeStream.format(fmt).outputMode("append")
    if fmt == "console":
        writer = writer.option("numRows", rows).option("truncate", "false")
    else:
        writer = writer.queryName("monitor")
    return writer.trigger(processingTime=trigger or TRIGGER).start()


def start_file_sink(rows: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append a stream to Parquet files (exactly once, tracked by the sink's own log and checkpoint)."""
    writer = rows.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    return _trigger(writer, None, available_now).outputMode("append").start()


def start_batches(rows: DataFrame, write: Callable[[DataFrame], None], checkpoint: str) -> StreamingQuery:
    """Hand every micro-batch of what has arrived to ``write``, which must change nothing when given one again."""
    writer = rows.writeStream.foreachBatch(lambda batch, _: write(batch)).option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True).start()


def start_clean_sink(
    log: DataFrame, path: str, checkpoint: str, trigger: str | None = TRIGGER, available_now: bool = False
) -> StreamingQuery:
    """Keep the clean events dataset up to date from a log stream.

    Each micro-batch parses and cleans only the messages that arrived since
    the last one and appends them (with their arrival order) to the
    dataset, exactly once through the file sink's own log; a growing log
    is never parsed again as a whole.
    """
    rows = clean_events(parse_events(log), keep=tuple(ARRIVAL_ORDER))
    writer = rows.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger, available_now).outputMode("append").queryName("clean_events").start()


def await_streams(queries: list[StreamingQuery], poll_seconds: int = 1) -> None:
    """Wait until all queries have ended.  If one fails, the others are stopped and its exception is raised."""
    try:
        while any(query.isActive for query in queries):
            for query in queries:
                query.awaitTermination(poll_seconds)
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def run_streams(
    events: DataFrame,
    alerts_table: str,
    stats_table: str,
    checkpoint_root: str,
    trigger: str | None = TRIGGER,
    monitor_format: str = "console",
) -> list[StreamingQuery]:
    """Start the alert, statistics and monitor queries side by side over one event stream.

    The keyed sinks resume from their own checkpoints under
    ``checkpoint_root``; wait on them with :func:`await_streams`.
    """
    return [
        start_alert_sink(events, alerts_table, f"{checkpoint_root}/alerts", trigger),
        start_stats_sink(events, stats_table, f"{checkpoint_root}/region_stats", trigger),
        start_monitor(events, fmt=monitor_format, trigger=trigger),
    ]
