"""Threshold ladders that classify events by depth and magnitude."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Depth bands in km: shallow below 70, intermediate below 300, deep otherwise.
SHALLOW_LIMIT_KM = 70.0
INTERMEDIATE_LIMIT_KM = 300.0
DEPTH_BANDS = ["shallow", "intermediate", "deep"]

# Magnitude classes: upper bounds (exclusive) of micro, minor, light, moderate, strong; major above.
MAG_CLASS_LADDER = [(2.5, "micro"), (4.0, "minor"), (5.0, "light"), (6.0, "moderate"), (7.0, "strong")]
MAG_CLASS_TOP = "major"

# Alert colours by magnitude: red from 7, orange from 6, yellow from 5, green below.
ALERT_LADDER = [(7.0, "red"), (6.0, "orange"), (5.0, "yellow")]
ALERT_BOTTOM = "green"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def depth_band(depth_km: Column | str) -> Column:
    """'shallow' below 70 km, 'intermediate' below 300 km, else 'deep'.

    A null depth falls through to 'deep'; batch cleaning drops such rows
    before classifying, the stream keeps them.
    """
    d = _col(depth_km)
    return (
        F.when(d < SHALLOW_LIMIT_KM, F.lit("shallow"))
        .when(d < INTERMEDIATE_LIMIT_KM, F.lit("intermediate"))
        .otherwise(F.lit("deep"))
    )


def mag_class(mag: Column | str) -> Column:
    """Magnitude class; no lower bound, so negative magnitudes are 'micro'."""
    m = _col(mag)
    expr = None
    for bound, name in MAG_CLASS_LADDER:
        expr = F.when(m < bound, F.lit(name)) if expr is None else expr.when(m < bound, F.lit(name))
    return expr.otherwise(F.lit(MAG_CLASS_TOP))


def alert_level(mag: Column | str) -> Column:
    """Alert colour of an event at or above the alert threshold."""
    m = _col(mag)
    expr = None
    for bound, name in ALERT_LADDER:
        expr = F.when(m >= bound, F.lit(name)) if expr is None else expr.when(m >= bound, F.lit(name))
    return expr.otherwise(F.lit(ALERT_BOTTOM))


def significance_flag(mag: Column | str) -> Column:
    """'major event' from magnitude 7, 'significant' from 5, else '' (also for null)."""
    m = _col(mag)
    return (
        F.when(m >= 7.0, F.lit("major event"))
        .when(m >= 5.0, F.lit("significant"))
        .otherwise(F.lit(""))
    )
