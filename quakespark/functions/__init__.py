"""Column expressions used across operators.  All are built-in Spark functions."""

from quakespark.functions.classify import (
    alert_level,
    depth_band,
    mag_class,
    significance_flag,
)
from quakespark.functions.json import is_json_object, is_single_json_value, utf8
from quakespark.functions.numeric import round_half_up
from quakespark.functions.timefmt import iso_text, iso_text_from_millis, parse_iso_utc

__all__ = [
    "alert_level",
    "depth_band",
    "is_json_object",
    "is_single_json_value",
    "iso_text",
    "iso_text_from_millis",
    "mag_class",
    "parse_iso_utc",
    "round_half_up",
    "significance_flag",
    "utf8",
]
