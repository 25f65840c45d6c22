"""Reading landed GeoJSON feed documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from quakespark.schemas import FEATURE_SCHEMA

# A GeoJSON FeatureCollection as the feed serves it; only the fields used are read.
GEOJSON_SCHEMA = StructType(
    [
        StructField("type", StringType(), True),
        StructField("metadata", StructType([StructField("generated", LongType(), True), StructField("url", StringType(), True)]), True),
        StructField("features", ArrayType(FEATURE_SCHEMA), True),
    ]
)


def read_feed(spark: SparkSession, path: str, feed: str | None = None) -> DataFrame:
    """Landed GeoJSON documents (one JSON document per file) as snapshot rows.

    ``snapshot_id`` is derived from the file path, ``fetched_at`` is the
    file's modification time and ``generated_ms`` the document's own
    timestamp.  ``feed`` names the feed the files came from (for example
    ``all_hour``); by default it is taken from the file name.
    """
    docs = spark.read.schema(GEOJSON_SCHEMA).option("multiLine", "true").json(path)
    name = F.regexp_extract(F.col("_metadata.file_name"), r"^([A-Za-z]+_[A-Za-z]+)", 1)
    return docs.select(
        F.xxhash64(F.col("_metadata.file_path")).alias("snapshot_id"),
        (F.lit(feed) if feed else name).alias("feed"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.col("metadata.generated").alias("generated_ms"),
        F.coalesce(F.col("features"), F.array().cast(ArrayType(FEATURE_SCHEMA))).alias("features"),
    )
