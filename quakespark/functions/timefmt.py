"""Reading and writing the zone-less ISO times of the feed.

All feed times are UTC; jobs pin the session time zone to UTC before
using these expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS = "yyyy-MM-dd'T'HH:mm:ss"
_FULL = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?$"


def parse_iso_utc(text: Column | str) -> Column:
    """Zone-less ISO text (with or without a fraction) to a timestamp; null for anything else.

    Spark would also read a time without a date (as today's), a year alone or text with a zone.
    """
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t.rlike(_FULL), F.try_to_timestamp(t))


def iso_text(ts: Column | str) -> Column:
    """Timestamp to ``yyyy-MM-ddTHH:mm:ss``, plus ``.ffffff`` only when the fraction is not zero."""
    t = F.col(ts) if isinstance(ts, str) else ts
    micros = F.date_format(t, "SSSSSS")
    return F.concat(
        F.date_format(t, _SECONDS),
        F.when(micros != F.lit("000000"), F.concat(F.lit("."), micros)).otherwise(F.lit("")),
    )


def iso_text_from_millis(ms: Column | str) -> Column:
    """Epoch milliseconds to ISO text; null when the value is null or 0."""
    m = F.col(ms) if isinstance(ms, str) else ms
    return F.when(m.isNotNull() & (m != 0), iso_text(F.timestamp_millis(m)))
