"""Aftershock sequences by space-time windows around strong earthquakes.

Strong events are taken from the largest down. One that no larger sequence has claimed is a mainshock, and claims
the smaller events after it that are near enough in time and space; both windows grow with its magnitude.

Each strong event is dealt to the map cells that its circle touches, so that it meets only events nearby. Which of the
strong events are mainshocks is settled among them first. After that every event belongs to the largest mainshock that
reaches it, which is one aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_MAINSHOCK_MAG = 6.0
EARTH_RADIUS_KM = 6371.0
_DAY_US = 86_400_000_000


def reach_km(mag: Column) -> Column:
    return F.pow(F.lit(10.0), 0.1238 * mag + 0.983)


def reach_days(mag: Column) -> Column:
    return F.pow(F.lit(10.0), F.when(mag >= 6.5, 0.032 * mag + 2.7389).otherwise(0.5409 * mag - 0.547))


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance between two epicentres."""
    rise, turn = (F.sin(F.radians(b - a) / 2) for a, b in ((lat_a, lat_b), (lon_a, lon_b)))
    chord = rise * rise + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * turn * turn
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def _cells(strong: DataFrame) -> DataFrame:
    """Each strong event once for every one-degree cell that its circle may touch, as ``cell_lat`` and ``cell_lon``."""
    angle = reach_km(F.col("mag")) / EARTH_RADIUS_KM * 1.001
    lat, lon = F.radians("latitude"), F.col("longitude")
    # Around a pole the circle touches all meridians.
    side = F.when(F.abs(lat) + angle < F.pi() / 2, F.degrees(F.asin(F.sin(angle) / F.cos(lat))))
    whole = F.sequence(F.lit(0), F.lit(359))
    degrees = F.transform(F.sequence(F.floor(lon - side), F.floor(lon + side)), lambda d: F.pmod(d, F.lit(360)).cast("int"))
    rows = F.sequence(F.floor(F.degrees(lat - angle)), F.floor(F.degrees(lat + angle)))
    columns = F.when(side.isNull() | (side >= 179), whole).otherwise(degrees)
    return strong.withColumn("cell_lat", F.explode(rows)).withColumn("cell_lon", F.explode(columns))


def _reached(strong: DataFrame, events: DataFrame) -> DataFrame:
    """Pairs of a strong event ``m`` and an event ``e`` in its windows, with ``after_us`` and ``km`` between them."""
    placed = events.withColumns({"cell_lat": F.floor("latitude"), "cell_lon": F.pmod(F.floor("longitude"), F.lit(360)).cast("int")})
    m, e = (lambda c: F.col(f"m.{c}")), (lambda c: F.col(f"e.{c}"))
    pairs = _cells(strong).alias("m").join(placed.alias("e"), (m("cell_lat") == e("cell_lat")) & (m("cell_lon") == e("cell_lon")))
    after = F.unix_micros(e("event_time")) - F.unix_micros(m("event_time"))
    km = distance_km(m("latitude"), m("longitude"), e("latitude"), e("longitude"))
    inside = (e("mag") <= m("mag")) & (after > 0) & (after <= reach_days(m("mag")) * _DAY_US) & (km <= reach_km(m("mag")))
    columns = [m("event_id").alias("mainshock_id"), m("mag").alias("main_mag"), m("event_time").alias("main_time")]
    return pairs.where(inside).select(*columns, e("event_id").alias("event_id"), e("mag").alias("mag"), after.alias("after_us"), km.alias("km"))


def mainshocks(strong: DataFrame) -> DataFrame:
    """The strong events that no other one's sequence claims.

    A strong event that none reaches is free, and what it reaches is
    claimed and claims nothing itself.  Taking claimed events away frees
    others, until no pair is left; each round is a join of what remains.
    """
    open_pairs = _reached(strong, strong).select("mainshock_id", "event_id").checkpoint()
    claimed = open_pairs.select("event_id").limit(0)
    while not open_pairs.isEmpty():
        free = open_pairs.join(open_pairs.select(F.col("event_id").alias("mainshock_id")).distinct(), "mainshock_id", "left_anti")
        now = free.select("event_id").distinct().checkpoint()
        claimed = claimed.union(now)
        left = open_pairs.join(now, "event_id", "left_anti")
        open_pairs = left.join(now.withColumnRenamed("event_id", "mainshock_id"), "mainshock_id", "left_anti").checkpoint()
    return strong.join(claimed, "event_id", "left_anti")


def aftershock_sequences(events: DataFrame, min_mag: float = MIN_MAINSHOCK_MAG) -> DataFrame:
    """One row per mainshock of magnitude ``min_mag`` or more: its aftershocks' number, largest magnitude, hours to the
    latest and distance of the farthest one.

    ``events`` are distinct earthquakes with ``event_id``, ``event_time``,
    ``mag``, ``latitude`` and ``longitude``, none null.  Equally large strong
    events are taken by time, then by id.
    """
    events = events.select("event_id", "event_time", "mag", "latitude", "longitude")
    main = mainshocks(events.where(F.col("mag") >= min_mag)).checkpoint()
    rank = F.struct((-F.col("main_mag")).alias("mag"), F.col("main_time").alias("time"), F.col("mainshock_id").alias("id"))
    claims = _reached(main, events).groupBy("event_id").agg(F.min_by(F.struct("mainshock_id", "mag", "after_us", "km"), rank).alias("c"))
    figures = claims.groupBy(F.col("c.mainshock_id").alias("event_id")).agg(
        F.count(F.lit(1)).alias("aftershocks"), F.max("c.mag").alias("largest_aftershock"),
        (F.max("c.after_us") / 3_600_000_000).alias("last_after_hours"), F.max("c.km").alias("farthest_km"),
    )
    return main.join(figures, "event_id", "left").select(
        F.col("event_id").alias("mainshock_id"), "mag", "event_time", F.coalesce("aftershocks", F.lit(0)).cast("bigint").alias("aftershocks"),
        "largest_aftershock", "last_after_hours", "farthest_km",
    )
