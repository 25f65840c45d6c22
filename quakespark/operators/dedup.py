"""First arrival of each event id in the log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakespark.schemas import ARRIVAL_ORDER
from quakespark.sources.store import earliest_per_key


def first_arrival(parsed: DataFrame) -> DataFrame:
    """For each event id, the message that arrived first (timestamp, partition, offset).

    Only messages whose JSON carries an event id take part; later copies
    and revisions are ignored.  Implemented as a min-by aggregate, which
    combines map-side, so an id re-sent millions of times costs one row
    per task before the shuffle.  Applying it to its own output changes
    nothing.
    """
    return earliest_per_key(parsed.where(F.col("event_id").isNotNull()), ["event_id"], ARRIVAL_ORDER)
