"""Input tables of a job folder and the clean events derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from quakespark.config import input_files, output_dir, use_utc
from quakespark.operators.clean import clean_events, is_clean
from quakespark.operators.parse import parse_events
from quakespark.schemas import (
    ARRIVAL_ORDER,
    CLEAN_SCHEMA,
    EVENT_STORE_SCHEMA,
    LOG_SCHEMA,
    PARSED_SCHEMA,
    SNAPSHOT_SCHEMA,
    WAVEFORM_SCHEMA,
)
from quakespark.sources.log import read_log
from quakespark.sources.follow import follow, read_batches


PARSED_KEEP = ("offset", "partition", "timestamp", "is_object")
PARSED_LOG_SCHEMA = StructType(
    [LOG_SCHEMA[c] for c in ("offset", "partition", "timestamp")]
    + [StructField("is_object", BooleanType(), True)]
    + PARSED_SCHEMA.fields
)


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def log(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return read_log(spark, table_path(source_dir, "quake_log"))


def snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return spark.read.schema(SNAPSHOT_SCHEMA).parquet(table_path(source_dir, "feed_snapshots"))


def waveform_samples(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return spark.read.schema(WAVEFORM_SCHEMA).parquet(table_path(source_dir, "waveform_samples"))


def event_store(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return spark.read.schema(EVENT_STORE_SCHEMA).parquet(table_path(source_dir, "event_store"))


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the cores when a scan yields fewer partitions than there are cores.

    JSON parsing is CPU-bound; a log of a few large files would otherwise
    be parsed by a few tasks.  A log of many files already has enough
    partitions and is left alone (no shuffle).
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def parse_files(spark: SparkSession, files: list[str]) -> DataFrame:
    """Every message in some files of the log, parsed with the wire schema."""
    return parse_events(spread(read_log(spark, *files)), keep=PARSED_KEEP)


def _parsed_batches(spark: SparkSession, source_dir: str) -> list[str]:
    """The folders of the parsed log, after files that it lacks have been parsed."""
    files = input_files(spark, table_path(source_dir, "quake_log"))
    return follow(spark, files, output_dir(spark, source_dir, "parsed_log"), lambda new: parse_files(spark, new))


def parsed(spark: SparkSession, source_dir: str, with_object_flag: bool = False) -> DataFrame:
    """Every log message parsed with the wire schema, keyed by offset, with its arrival order.

    The JSON of each log file is parsed once: the parsed log is kept as a
    columnar dataset that later jobs, also of other applications, scan with
    column pruning.  Files that were added since are parsed first.
    ``with_object_flag`` keeps ``is_object`` (whether the message is a JSON
    object), which the parse records alongside the fields.
    """
    use_utc(spark)
    rows = read_batches(spark, _parsed_batches(spark, source_dir), PARSED_LOG_SCHEMA)
    return rows if with_object_flag else rows.drop("is_object")


def clean_from_log(spark: SparkSession, source_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Clean events computed straight from the log (every kept message is a row)."""
    return clean_events(parsed(spark, source_dir), keep=keep)


def write_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Batch ETL: write the clean events of the whole log as a dataset and read it back.

    Only messages of log files that were added since the last run are cleaned.
    """
    use_utc(spark)
    batches = {path: path for path in _parsed_batches(spark, source_dir)}
    clean_new = lambda paths: clean_events(read_batches(spark, paths, PARSED_LOG_SCHEMA))
    return read_batches(spark, follow(spark, batches, output_dir(spark, source_dir, "clean_events"), clean_new), CLEAN_SCHEMA)


def clean_with_arrival(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean events with the arrival order of the message each row came from."""
    return clean_from_log(spark, source_dir, keep=tuple(ARRIVAL_ORDER))


def clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean events with their fixed schema.

    They are a filter and a few expressions over the parsed log, which is
    columnar, so that no second copy of it is kept for them.
    """
    return clean_from_log(spark, source_dir)


def clean_flagged(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parsed messages with ``is_clean``, the batch ETL's keep-or-drop decision."""
    return parsed(spark, source_dir).withColumn("is_clean", F.coalesce(is_clean(), F.lit(False)))


# Expected-result SQL (DuckDB dialect) for the parsed and clean events, used to test the
# jobs above.  ``PARSED_EVENTS_CTES`` reads table ``quake_log`` and defines ``parsed``
# (one row per message, fields null when absent or of the wrong JSON type);
# ``CLEAN_EVENTS_CTES`` adds ``clean``.
def _json_field(name: str, kind: str) -> str:
    path = f"'$.{name}'"
    if kind == "text":
        test, value = f"json_type(v, {path}) = 'VARCHAR'", f"json_extract_string(v, {path})"
    elif kind == "double":
        test = f"json_type(v, {path}) IN ('DOUBLE', 'UBIGINT', 'BIGINT')"
        value = f"CAST(json_extract(v, {path}) AS DOUBLE)"
    else:
        test = f"json_type(v, {path}) IN ('UBIGINT', 'BIGINT')"
        value = f"CAST(json_extract(v, {path}) AS {'BIGINT' if kind == 'bigint' else 'INTEGER'})"
    return f"CASE WHEN {test} THEN {value} END AS {name}"


_PARSED_KINDS = [
    ("event_id", "text"), ("mag", "double"), ("place", "text"), ("time_ms", "bigint"),
    ("time_iso", "text"), ("latitude", "double"), ("longitude", "double"), ("depth_km", "double"),
    ("gap", "double"), ("rms", "double"), ("nst", "int"), ("sig", "int"), ("net", "text"),
    ("mag_type", "text"), ("event_type", "text"), ("alert", "text"), ("tsunami", "int"),
    ("ingested_at", "text"),
]

PARSED_EVENTS_CTES = (
    """raw_log AS (
  SELECT "offset", "partition", "timestamp", key, value, TRY(decode(value)) AS v FROM quake_log
),
object_log AS (
  SELECT "offset", "partition", "timestamp", key, value,
    CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' ELSE FALSE END AS is_object, v AS text
  FROM raw_log
),
parsed AS (
  SELECT "offset", "partition", "timestamp", key, value, is_object,
    """
    + ",\n    ".join(_json_field(n, k) for n, k in _PARSED_KINDS)
    + """
  FROM (SELECT *, CASE WHEN is_object THEN text END AS v FROM object_log)
)"""
)

CLEAN_EVENTS_CTES = (
    PARSED_EVENTS_CTES
    + """,
clean AS (
  SELECT event_id, mag, depth_km, latitude, longitude,
    CASE WHEN depth_km < 70 THEN 'shallow' WHEN depth_km < 300 THEN 'intermediate' ELSE 'deep' END AS depth_band,
    CASE WHEN mag < 2.5 THEN 'micro' WHEN mag < 4 THEN 'minor' WHEN mag < 5 THEN 'light'
         WHEN mag < 6 THEN 'moderate' WHEN mag < 7 THEN 'strong' ELSE 'major' END AS mag_class,
    COALESCE(gap, 180) AS gap, COALESCE(rms, 0) AS rms, COALESCE(nst, 0) AS nst, sig,
    COALESCE(tsunami, 0) AS tsunami_flag, COALESCE(net, 'unknown') AS net, time_iso,
    "offset", "partition", "timestamp"
  FROM parsed
  WHERE event_type = 'earthquake' AND mag IS NOT NULL AND latitude IS NOT NULL
    AND longitude IS NOT NULL AND depth_km IS NOT NULL
)"""
)

# Rounding half up as the jobs do it: fix to nine decimals first.
def round_sql(expr: str, places: int) -> str:
    return f"CAST(ROUND(CAST({expr} AS DECIMAL(28,9)), {places}) AS DOUBLE)"


CLEAN_EVENTS_SQL = f"""WITH {CLEAN_EVENTS_CTES}
SELECT event_id, mag, depth_km, latitude, longitude, depth_band, mag_class, gap, rms, nst, sig,
       tsunami_flag, net, time_iso
FROM clean"""

PARSE_EVENTS_SQL = f"""WITH {PARSED_EVENTS_CTES}
SELECT "offset", event_id, mag, place, time_ms, time_iso, latitude, longitude, depth_km, gap, rms,
       nst, sig, net, mag_type, event_type, alert, tsunami, ingested_at
FROM parsed"""
