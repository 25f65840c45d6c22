"""Suppressing repeats of an event id within a horizon of arrival time.

The first message of an id is kept.  After it, messages of the id are suppressed until one arrives a horizon or more
after the last kept one.  The state is that one time for each id, until nothing can be suppressed by it any more.  Ids
are dealt to buckets, which share a timer and one call for each micro-batch.

Before messages are dealt out, each task thins its own: an id keeps its first message of every period one horizon long.
So an id that is sent again and again costs a few rows per task.  A message thinned out arrived less than a horizon
after another that was kept or suppressed, so less than two horizons after the last kept one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from quakespark.schemas import ARRIVAL_ORDER

HORIZON_HOURS = 168
#: Groups of ids with a common state.  A micro-batch rewrites the state of those that it has messages for, so a stream
#: with many millions of ids in a horizon should have more.  A stream keeps the number that it was started with.
BUCKETS = 1024
_KEPT = "offset bigint, event_id string, timestamp timestamp"


def dedup_stream(messages: DataFrame, horizon_hours: int = HORIZON_HOURS, buckets: int = BUCKETS) -> DataFrame:
    """The kept messages of a stream in arrival order: ``offset``, ``event_id``, ``timestamp``.

    For every id the earliest message is kept, one less than the horizon
    after the last kept one never, and one more than twice the horizon after
    it always.  Messages may arrive out of order by up to a horizon.  Those
    without an id are left out.
    """
    horizon = horizon_hours * 3_600_000_000  # in microseconds, as all times here

    def thin(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            ordered = frame.assign(period=frame["timestamp"] // horizon).sort_values(ARRIVAL_ORDER)
            yield ordered.drop_duplicates(["event_id", "period"]).drop(columns="period")

    def keep(_: tuple[int], frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        last = dict(zip(*state.get)) if state.exists else {}
        kept = []
        for at, _, offset, event_id in sorted(row for frame in frames for row in zip(*(frame[c].tolist() for c in [*ARRIVAL_ORDER, "event_id"]))):
            if event_id not in last or at - last[event_id] >= horizon:
                kept.append((offset, event_id, at))
                last[event_id] = at
        complete = state.getCurrentWatermarkMs() * 1000
        last = {event_id: at for event_id, at in last.items() if at + horizon > complete}
        if last:
            state.update((list(last), list(last.values())))
            state.setTimeoutTimestamp((max(last.values()) + horizon) // 1000 + 1)
        elif state.exists:
            state.remove()
        if kept:
            offsets, ids, times = zip(*kept)
            yield pd.DataFrame({"offset": offsets, "event_id": ids, "timestamp": np.array(times, "datetime64[us]")})

    known = messages.where(F.col("event_id").isNotNull()).select("event_id", *ARRIVAL_ORDER)
    known = known.withColumn("timestamp", F.unix_micros("timestamp"))
    few = known.mapInPandas(thin, known.schema).withColumn("arrived", F.timestamp_micros("timestamp"))
    dealt = few.withWatermark("arrived", f"{horizon_hours} hours").withColumn("bucket", F.pmod(F.xxhash64("event_id"), F.lit(buckets)))
    state = "ids array<string>, kept_at array<bigint>"
    return dealt.groupBy("bucket").applyInPandasWithState(keep, _KEPT, state, "append", GroupStateTimeout.EventTimeTimeout)
