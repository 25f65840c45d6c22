"""The message log: bounded and unbounded reads, decoding and publishing.

A log record has the envelope of a Kafka source: ``key`` and ``value`` as
bytes, ``topic``, ``partition``, ``offset`` and the append ``timestamp``.
The same envelope can live in Parquet files (the default here) or in a
Kafka topic.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quakespark.functions import utf8
from quakespark.schemas import LOG_SCHEMA
from quakespark.sources.store import create_text, path_exists, read_text

LOG_COLUMNS = [f.name for f in LOG_SCHEMA.fields]


def read_log(spark: SparkSession, *paths: str) -> DataFrame:
    """Bounded scan of a whole log kept as Parquet files, from the earliest record."""
    return spark.read.schema(LOG_SCHEMA).parquet(*paths)


def read_kafka_log(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting: str = "earliest",
) -> DataFrame:
    """Bounded scan of a Kafka topic; lost offsets are tolerated rather than fatal."""
    return (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .option("endingOffsets", "latest")
        .option("failOnDataLoss", "false")
        .load()
        .select(*LOG_COLUMNS)
    )


def _after_end(spark: SparkSession, path: str, position: str) -> Column:
    """Whether a message is not in the log yet, as the log is when ``position`` is first written."""
    if not path_exists(spark, position):
        ends = read_log(spark, path).groupBy("partition").agg(F.max("offset").alias("end")).collect()
        create_text(spark, position, json.dumps([[row["partition"], row["end"]] for row in ends]))
    after = F.lit(True)
    for partition, end in json.loads(read_text(spark, position)):
        after &= (F.col("partition") != partition) | (F.col("offset") > end)
    return after


def read_log_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None, latest_from: str | None = None
) -> DataFrame:
    """Unbounded read of a log kept as Parquet files: each new file is new input.

    ``path`` is a folder of log files, or a single file (then its folder is
    watched for that file name only).  The stream starts with the log's first
    message, or with ``latest_from`` after its last one: that path keeps the
    offsets at the first start, so that a restart loses nothing.  Keep it
    beside the stream's checkpoint.
    """
    start = F.lit(True) if latest_from is None else _after_end(spark, path, latest_from)
    return read_file_stream(spark, path, LOG_SCHEMA, max_files_per_trigger).where(start)


def read_file_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Unbounded read of a table kept as Parquet files, in a folder or as a single file."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        reader = reader.option("pathGlobFilter", hpath.getName())
        path = hpath.getParent().toString()
    return reader.parquet(path)


def read_kafka_log_stream(
    spark: SparkSession, bootstrap_servers: str, topic: str, starting: str = "latest"
) -> DataFrame:
    """Unbounded read of a Kafka topic from the latest offsets, tolerating lost offsets."""
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .option("failOnDataLoss", "false")
        .load()
        .select(*LOG_COLUMNS)
    )


def decode_envelope(log: DataFrame) -> DataFrame:
    """Event id (the key as text), raw JSON text and append time of every message.

    Nothing is dropped, trimmed or validated; a null key or value stays null.
    """
    return log.select(
        "offset",
        utf8("key").alias("event_id"),
        utf8("value").alias("raw_json"),
        "timestamp",
    )


def preview(log: DataFrame, n: int = 15) -> DataFrame:
    """The first ``n`` messages by arrival (timestamp, partition, offset), decoded.

    Their places are found first, so that no other message's text is sorted.
    """
    order = ["timestamp", "partition", "offset"]
    first = F.broadcast(log.select(*order).orderBy(*order).limit(n))
    return log.join(first, order, "left_semi").orderBy(*order).select(
        "offset", "timestamp", utf8("key").alias("event_id"), utf8("value").alias("raw_json")
    )


def to_log_records(messages: DataFrame, topic: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Messages with text ``key`` and ``value`` as log records: UTF-8 bytes plus the topic."""
    return messages.select(
        F.encode(F.col("key"), "UTF-8").alias("key"),
        F.encode(F.col("value"), "UTF-8").alias("value"),
        F.lit(topic).alias("topic"),
        *extra,
    )


def _with_offsets(placed: DataFrame, first: int) -> DataFrame:
    """Turns ``_place`` (partition and row in it) into ``offset``, from ``first`` on without gaps.

    Only the number of rows in each partition comes back to the driver.
    """
    partition = F.shiftright("_place", 33)
    counts = placed.groupBy(partition.alias("partition")).count().orderBy("partition").collect()
    starts, at = [], first
    for row in counts:
        starts += [F.lit(row["partition"]), F.lit(at)]
        at += row["count"]
    start = F.create_map(*starts)[partition] if starts else F.lit(first)
    place = F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.withColumn("offset", (start + place).cast("long")).drop("_place")


def write_log(
    messages: DataFrame,
    path: str,
    topic: str,
    extra: tuple[str, ...] = (),
    mode: str = "append",
    order: Sequence[str] = (),
) -> None:
    """Append messages to one partition of a Parquet-backed log, in the order of ``order``.

    Offsets go on from the log's last one.  The append time is the messages'
    ``timestamp``, or the time of writing if they have none.  ``extra``
    columns (such as where a message came from) are stored beside the
    envelope; readers of the fixed log schema do not see them.
    ``mode="overwrite"`` replaces the log instead of appending to it.
    """
    spark = messages.sparkSession
    first = 0
    if mode == "append" and path_exists(spark, path):
        last = read_log(spark, path).agg(F.max("offset")).first()[0]
        first = 0 if last is None else last + 1
    time = F.col("timestamp") if "timestamp" in messages.columns else F.current_timestamp()
    placed = (messages.orderBy(*order) if order else messages).withColumn("_place", F.monotonically_increasing_id()).persist()
    try:
        records = _with_offsets(placed, first).withColumns({"timestamp": time, "partition": F.lit(0)})
        to_log_records(records, topic, ("partition", "offset", "timestamp", *extra)).write.mode(mode).parquet(path)
    finally:
        placed.unpersist()


def write_kafka_log(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish messages to a Kafka topic, key and value as UTF-8 bytes."""
    (
        to_log_records(messages, topic)
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )
