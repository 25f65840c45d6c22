"""Profiles of the keyed events table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stored_table_profile(table: DataFrame, k: int = 10) -> DataFrame:
    """Row count, rows per depth band and the ``k`` biggest networks of a stored events table."""
    bands = table.groupBy("depth_band").agg(F.count(F.lit(1)).alias("count"))
    total = bands.agg(F.sum("count").cast("bigint").alias("count")).select(
        F.lit("rows").alias("measure"), F.lit(None).cast("string").alias("name"), "count"
    )
    per_band = bands.select(F.lit("band").alias("measure"), F.col("depth_band").alias("name"), "count")
    nets = (
        table.groupBy("net")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), F.asc("net"))
        .limit(k)
        .select(F.lit("net").alias("measure"), F.col("net").alias("name"), "count")
    )
    return total.unionByName(per_band).unionByName(nets)
