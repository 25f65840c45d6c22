"""Seismicity statistics: the Gutenberg-Richter b-value of each network.

The magnitude-frequency law log10 N(>= M) = a - b M is fitted per network
by maximum likelihood (Aki-Utsu): b = log10(e) / (mean(M) - (Mc - dM/2)),
over events at or above the completeness magnitude Mc, taken as the lower
edge of the 0.1-wide magnitude bin holding the most events (maximum
curvature); dM is the resolution magnitudes are reported to.  Events should
be deduplicated first; repeats would weight an event more than once.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BIN_WIDTH = 0.1
# Magnitudes in the feed carry two decimals.
RESOLUTION = 0.01
LOG10_E = math.log10(math.e)


def magnitude_bin(mag: str = "mag", width: float = BIN_WIDTH):
    """Lower edge of the magnitude bin, computed on a fixed decimal grid (no binary drift)."""
    scaled = F.floor(F.round(F.col(mag) / F.lit(width), 6))
    return (scaled * F.lit(width)).cast("decimal(10,1)").cast("double")


def b_values(
    events: DataFrame, width: float = BIN_WIDTH, resolution: float = RESOLUTION
) -> DataFrame:
    """Per network: completeness magnitude, events above it, mean magnitude, b-value, its error and a-value.

    Small networks are listed too; their standard error tells how little their b-value says.
    """
    binned = events.where(F.col("mag").isNotNull()).withColumn("_bin", magnitude_bin("mag", width))
    per_bin = binned.groupBy("net", "_bin").agg(F.count(F.lit(1)).alias("_n"))
    # The most populated bin; ties go to the smaller magnitude.
    top = F.max(F.struct(F.col("_n").alias("n"), (-F.col("_bin")).alias("neg_bin")))
    mc = per_bin.groupBy("net").agg(top.alias("_top")).select("net", (-F.col("_top.neg_bin")).alias("completeness_mag"))
    above = binned.join(mc, "net").where(F.col("_bin") >= F.col("completeness_mag"))
    fitted = above.groupBy("net", "completeness_mag").agg(
        F.count(F.lit(1)).alias("events_above"), F.avg("mag").alias("mean_mag")
    )
    b = F.lit(LOG10_E) / (F.col("mean_mag") - (F.col("completeness_mag") - F.lit(resolution / 2)))
    return (
        fitted.withColumn("b_value", b)
        .withColumn("b_stderr", F.col("b_value") / F.sqrt(F.col("events_above")))
        .withColumn("a_value", F.log10(F.col("events_above")) + F.col("b_value") * F.col("completeness_mag"))
        .select("net", "completeness_mag", "events_above", "mean_mag", "b_value", "b_stderr", "a_value")
    )
