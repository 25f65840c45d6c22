"""Cleaning parsed events: keep valid earthquakes, classify them and fill defaults."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakespark.functions import depth_band, mag_class, parse_iso_utc, significance_flag
from quakespark.schemas import CLEAN_FIELDS, EVENT_TABLE_FIELDS

EARTHQUAKE = "earthquake"
# Fields a batch-clean event must have.
REQUIRED = ("mag", "latitude", "longitude", "depth_km")
# Defaults for missing values in clean events.
CLEAN_DEFAULTS = {"gap": 180.0, "rms": 0.0, "nst": 0, "net": "unknown"}


def is_earthquake(event_type: Column | str = "event_type") -> Column:
    """Exact, case-sensitive test; malformed messages have a null type and fail it."""
    c = F.col(event_type) if isinstance(event_type, str) else event_type
    return F.coalesce(c == F.lit(EARTHQUAKE), F.lit(False))


def is_clean(required: Sequence[str] = REQUIRED) -> Column:
    """The batch ETL's row predicate: an earthquake with magnitude, position and depth."""
    cond = is_earthquake()
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return cond


def filter_earthquakes(df: DataFrame) -> DataFrame:
    """Rows whose event type is exactly 'earthquake'; malformed rows (null type) drop out."""
    return df.where(F.col("event_type") == EARTHQUAKE)


def require_fields(df: DataFrame, cols: Sequence[str] = REQUIRED) -> DataFrame:
    """Rows with a value in every one of ``cols`` (the batch ETL needs magnitude, position and depth)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def impute_defaults(df: DataFrame) -> DataFrame:
    """gap 180, rms 0, nst 0, net 'unknown'; tsunami_flag = tsunami or 0.  sig stays null."""
    return df.withColumns(
        {
            **{c: F.coalesce(F.col(c), F.lit(v)) for c, v in CLEAN_DEFAULTS.items()},
            "tsunami_flag": F.coalesce(F.col("tsunami"), F.lit(0)),
        }
    )


def clean_events(parsed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parsed messages to the 14-column clean events.

    Keeps exact 'earthquake' rows with magnitude, latitude, longitude and
    depth; classifies depth and magnitude; fills defaults.  Repeats are
    not removed, and there is no lower bound on magnitude or depth.
    ``keep`` carries extra columns (such as the arrival order) along.
    """
    rows = require_fields(filter_earthquakes(parsed))
    rows = impute_defaults(rows).withColumns(
        {"depth_band": depth_band("depth_km"), "mag_class": mag_class("mag")}
    )
    return rows.select(*CLEAN_FIELDS, *keep)


def event_table_rows(clean: DataFrame, as_of: str | Column | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Clean events shaped as rows of the keyed ``events`` table.

    ``event_date`` is the UTC date of ``time_iso``; a null or empty time
    takes the load date ``as_of`` (today when not given); text that is not
    a timestamp leaves a null key part, so the row is dropped.
    """
    if as_of is None:
        load_date = F.current_date()
    elif isinstance(as_of, str):
        load_date = F.lit(as_of).cast("date")
    else:
        load_date = as_of
    missing = F.col("time_iso").isNull() | (F.col("time_iso") == F.lit(""))
    rows = clean.withColumn(
        "event_date", F.when(missing, load_date).otherwise(F.to_date(parse_iso_utc("time_iso")))
    )
    return rows.where(F.col("event_date").isNotNull()).select(*EVENT_TABLE_FIELDS, *keep)


def flag_significant(parsed: DataFrame) -> DataFrame:
    """Console view of every JSON-object message: a significance flag, short time, default place.

    ``parsed`` must carry ``is_object`` (whether the message is a JSON object).
    """
    return parsed.where(F.col("is_object")).select(
        "offset",
        "event_id",
        "mag",
        F.coalesce(F.col("place"), F.lit("Unknown")).alias("place"),
        F.substring(F.col("time_iso"), 1, 19).alias("time"),
        significance_flag("mag").alias("flag"),
    )
