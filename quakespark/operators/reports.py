"""Aggregate reports over clean events.

Every report is a plain grouped aggregate (partial aggregation before the
shuffle, final after it); top-k reports keep the limit next to the sort so
Spark plans a bounded top-k instead of a full sort.  Ties are broken by the
group key so results are deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quakespark.functions import parse_iso_utc, round_half_up


def stage_counts(parsed: DataFrame, clean_flag: str = "is_clean") -> DataFrame:
    """Raw message count and the number of messages the batch ETL keeps, in one pass."""
    return parsed.agg(
        F.count(F.lit(1)).alias("raw_messages"),
        F.count_if(F.col(clean_flag)).alias("clean_events"),
    )


def network_counts(clean: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` networks with the most clean events."""
    return (
        clean.groupBy("net")
        .agg(F.count(F.lit(1)).alias("event_count"))
        .orderBy(F.desc("event_count"), F.asc("net"))
        .limit(k)
    )


def depth_band_counts(clean: DataFrame) -> DataFrame:
    """Clean events per depth band."""
    return clean.groupBy("depth_band").agg(F.count(F.lit(1)).alias("event_count"))


def with_band_total(clean: DataFrame, columns: tuple[str, ...] = ("event_id", "mag", "depth_km", "depth_band", "net", "time_iso")) -> DataFrame:
    """Every clean event plus ``band_total``, the number of clean events in its depth band.

    The band counts have at most one row per depth band (three), so they
    are broadcast: no shuffle of the event rows and no skew from having
    only three keys.
    """
    totals = depth_band_counts(clean).withColumnRenamed("event_count", "band_total")
    return clean.select(*columns).join(F.broadcast(totals), "depth_band", "left").select(*columns, "band_total")


def mag_class_stats(clean: DataFrame) -> DataFrame:
    """Mean magnitude (3 places) and count per magnitude class, by class name."""
    return (
        clean.groupBy("mag_class")
        .agg(round_half_up(F.avg("mag"), 3).alias("avg_mag"), F.count(F.lit(1)).alias("count"))
        .orderBy("mag_class")
    )


def mag_range(clean: DataFrame) -> DataFrame:
    """Smallest, largest and mean magnitude over all clean events, to 2 places."""
    return clean.agg(
        round_half_up(F.min("mag"), 2).alias("min_mag"),
        round_half_up(F.max("mag"), 2).alias("max_mag"),
        round_half_up(F.avg("mag"), 2).alias("mean_mag"),
    )


def network_hotspots(clean: DataFrame, k: int = 10) -> DataFrame:
    """Report 1: the ``k`` (network, depth band) pairs with the most clean events."""
    return (
        clean.groupBy("net", "depth_band")
        .agg(
            F.count(F.lit(1)).alias("total_events"),
            round_half_up(F.avg("mag"), 3).alias("avg_magnitude"),
            F.max("mag").alias("max_magnitude"),
            F.sum("tsunami_flag").cast("bigint").alias("tsunami_events"),
        )
        .orderBy(F.desc("total_events"), F.asc("net"), F.asc("depth_band"))
        .limit(k)
    )


def share_of_total(counts: DataFrame, col: str, places: int = 2) -> DataFrame:
    """Adds ``pct`` = ``col`` * 100 / grand total, rounded half up.

    Meant for already aggregated rows (a handful of groups): the total is
    a window over the whole, which Spark evaluates in one partition.
    """
    total = F.sum(col).over(Window.partitionBy())
    return counts.withColumn("pct", round_half_up(F.col(col) * 100.0 / total, places))


def mag_distribution(clean: DataFrame) -> DataFrame:
    """Report 2: count and percentage share of clean events per magnitude class."""
    counts = clean.groupBy("mag_class").agg(F.count(F.lit(1)).alias("event_count"))
    return share_of_total(counts, "event_count").orderBy(F.desc("event_count"), F.asc("mag_class"))


def depth_profile(clean: DataFrame) -> DataFrame:
    """Report 3: per band, count and mean magnitude, depth, gap and rms, plus the largest magnitude."""
    return (
        clean.groupBy("depth_band")
        .agg(
            F.count(F.lit(1)).alias("n"),
            round_half_up(F.avg("mag"), 3).alias("avg_mag"),
            round_half_up(F.avg("depth_km"), 1).alias("avg_depth"),
            round_half_up(F.avg("gap"), 1).alias("avg_gap"),
            round_half_up(F.avg("rms"), 3).alias("avg_rms"),
            F.max("mag").alias("max_mag"),
        )
        .orderBy(F.desc("avg_mag"), F.asc("depth_band"))
    )


def _timed(clean: DataFrame) -> DataFrame:
    """Rows whose time text is neither null nor empty, with the parsed UTC time."""
    return clean.where(F.col("time_iso").isNotNull() & (F.col("time_iso") != F.lit(""))).withColumn(
        "_ts", parse_iso_utc("time_iso")
    )


def hourly_activity(clean: DataFrame) -> DataFrame:
    """Report 4: clean events per UTC hour of day; invalid times form a null hour, listed last."""
    return (
        _timed(clean)
        .groupBy(F.hour("_ts").alias("hour_of_day"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            round_half_up(F.avg("mag"), 3).alias("avg_mag"),
            F.max("mag").alias("max_mag"),
        )
        .orderBy(F.asc_nulls_last("hour_of_day"))
    )


def tsunami_risk(clean: DataFrame) -> DataFrame:
    """Report 5: per network, clean events flagged for tsunami."""
    return (
        clean.where(F.col("tsunami_flag") == 1)
        .groupBy("net")
        .agg(
            F.count(F.lit(1)).alias("tsunami_events"),
            round_half_up(F.avg("mag"), 2).alias("avg_mag"),
            round_half_up(F.avg("depth_km"), 1).alias("avg_depth"),
            F.max("mag").alias("max_mag"),
        )
        .orderBy(F.desc("tsunami_events"), F.asc("net"))
    )


def most_significant(clean: DataFrame, k: int = 10) -> DataFrame:
    """Report 6: the ``k`` clean events with the highest significance score, ranked 1..k."""
    order = [
        F.desc_nulls_last("sig"),
        F.asc("event_id"),
        F.desc("mag"),
        F.asc("time_iso"),
        F.asc("depth_km"),
        F.asc("net"),
        F.asc("tsunami_flag"),
    ]
    cols = ["event_id", "mag", "depth_km", "depth_band", "net", "sig", "tsunami_flag", "time_iso"]
    top = clean.select(*cols).orderBy(*order).limit(k)
    # Ranking the k kept rows is a window over at most k rows.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *cols)


def daily_trend(clean: DataFrame, days: int = 30) -> DataFrame:
    """Report 7: count, mean and largest magnitude for the latest ``days`` dates with events.

    Invalid time text gives a null date, a group that sorts after every real date.
    """
    return (
        _timed(clean)
        .groupBy(F.to_date("_ts").alias("event_date"))
        .agg(
            F.count(F.lit(1)).alias("daily_count"),
            round_half_up(F.avg("mag"), 3).alias("avg_mag"),
            F.max("mag").alias("max_mag"),
        )
        .orderBy(F.desc_nulls_last("event_date"))
        .limit(days)
    )


def band_class_matrix(clean: DataFrame) -> DataFrame:
    """Clean events per (depth band, magnitude class), with a subtotal per band and a grand total.

    One rollup aggregate: subtotal rows have a null ``mag_class``, the
    grand total also a null ``depth_band``; ``level`` tells them apart
    (0 for a cell, 1 for a band subtotal, 3 for the grand total).
    """
    return (
        clean.rollup("depth_band", "mag_class")
        .agg(
            F.count(F.lit(1)).alias("events"),
            round_half_up(F.avg("mag"), 3).alias("avg_mag"),
            F.grouping_id().cast("int").alias("level"),
        )
        .orderBy(F.asc_nulls_last("depth_band"), F.asc_nulls_last("mag_class"))
    )


def sql_over_events(clean: DataFrame, query: str, view: str = "seismic_events") -> DataFrame:
    """Run Spark SQL over clean events exposed as the temporary view ``view``."""
    clean.createOrReplaceTempView(view)
    return clean.sparkSession.sql(query)


def preview(df: DataFrame, n: int, order_by: list[str], columns: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows by ``order_by`` (a bounded top-k), optionally only some columns."""
    top = df.orderBy(*order_by).limit(n)
    return top.select(*columns) if columns else top


MAX_ZOOM = 8
#: The latitude at which a square world map ends.
MAP_EDGE = 85.0511


def map_tiles(events: DataFrame, max_zoom: int = MAX_ZOOM) -> DataFrame:
    """Events, their largest magnitude and its event in every map tile of each zoom level.

    Events are counted once, in the tiles of the highest level; each tile
    of a lower one adds up those below it.  Of equally large events the
    smallest id is named.
    """
    on_map = events.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
    side = 2**max_zoom
    lat = F.radians(F.greatest(F.lit(-MAP_EDGE), F.least(F.lit(MAP_EDGE), F.col("latitude"))))
    x = F.floor(side * (F.col("longitude") + 180) / 360)
    y = F.floor(side * (1 - F.log(F.tan(lat) + 1 / F.cos(lat)) / F.pi()) / 2)
    inside = lambda c: F.greatest(F.lit(0), F.least(F.lit(side - 1), c)).cast("int")
    top = F.min(F.struct((-F.col("mag")).alias("minus"), F.col("event_id").alias("id")))
    finest = on_map.groupBy(inside(x).alias("x"), inside(y).alias("y")).agg(F.count(F.lit(1)).alias("events"), top.alias("top"))
    levels = finest.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(max_zoom))))
    up = lambda c: F.expr(f"CAST(shiftright({c}, {max_zoom} - zoom) AS INT)").alias(c)
    tiles = levels.select("zoom", up("x"), up("y"), "events", "top").groupBy("zoom", "x", "y").agg(F.sum("events").alias("events"), F.min("top").alias("top"))
    return tiles.select("zoom", "x", "y", "events", (-F.col("top.minus")).alias("max_mag"), F.col("top.id").alias("top_event_id"))
