"""Datasets and keyed tables on a shared file system, written and read by Spark alone.

A keyed table is a Parquet folder to which rows are only ever appended, each with its version. ``upsert`` appends
what is newer than the stored row of its key, and reading takes the newest row of each key. So re-applying the same
rows appends nothing, and a write that stops midway is completed by repeating it.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_VERSION = "_version"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the visible files and folders in a folder; none if it does not exist."""
    fs, hpath = _fs(spark, path)
    names = [status.getPath().getName() for status in fs.listStatus(hpath)] if fs.exists(hpath) else []
    return [name for name in names if not name.startswith((".", "_"))]


def read_text(spark: SparkSession, path: str) -> str:
    fs, hpath = _fs(spark, path)
    stream = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new small text file; it appears under its name once it is complete."""
    fs, hpath = _fs(spark, path)
    hidden = hpath.suffix(f".{uuid.uuid4().hex}.tmp")
    hidden = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(hpath.getParent(), f".{hidden.getName()}")
    stream = fs.create(hidden)
    stream.write(bytearray(text.encode()))
    stream.close()
    if fs.exists(hpath) or not fs.rename(hidden, hpath):
        raise RuntimeError(f"{path} was written by another job")


def write_version(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the newest version of the dataset at ``path`` and read it back; older ones stay as they are."""
    folder = f"{path}/{time.time_ns():020d}-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _newest(spark: SparkSession, path: str) -> str | None:
    """The newest version that Spark has marked as written to the end."""
    whole = [name for name in list_names(spark, path) if path_exists(spark, f"{path}/{name}/_SUCCESS")]
    return f"{path}/{max(whole)}" if whole else None


def version_exists(spark: SparkSession, path: str) -> bool:
    return _newest(spark, path) is not None


def read_version(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of the dataset at ``path``, which must exist."""
    return spark.read.parquet(_newest(spark, path) or path)


def _laid_out(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Group rows by their folder before a partitioned write.

    Without it every task writes a file into every folder it has rows
    for.  The rebalance hint co-locates each folder's rows while letting
    adaptive execution split a folder that is much larger than the others.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def write_dataset(
    df: DataFrame, path: str, fmt: str = "parquet", partition_by: Sequence[str] = ()
) -> None:
    """Replace a dataset with ``df``."""
    writer = _laid_out(df, partition_by).write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_dataset(
    spark: SparkSession, path: str, schema: StructType | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Read a dataset, with a fixed schema when one is given."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def materialize(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Write ``build()`` as a dataset at ``path`` unless there is one, and read it."""
    return read_version(spark, path) if version_exists(spark, path) else write_version(build(), path)


def latest_per_key(df: DataFrame, key: Sequence[str], version: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``version`` (compared left to right).

    A max over a struct is an ordinary aggregate, so it combines map-side
    before the shuffle; a key holding a large share of all rows costs one
    partial row per task, not one task holding all its rows.
    """
    payload = [c for c in df.columns if c not in key and c not in version]
    packed = F.struct(*[F.col(c) for c in version], *[F.col(c) for c in payload])
    out = df.groupBy(*key).agg(F.max(packed).alias("_row"))
    return out.select(*key, *[F.col(f"_row.{c}").alias(c) for c in list(version) + payload])


def earliest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row that comes first by ``order`` (compared left to right)."""
    payload = [c for c in df.columns if c not in key and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload])
    out = df.groupBy(*key).agg(F.min(packed).alias("_row"))
    return out.select(*key, *[F.col(f"_row.{c}").alias(c) for c in list(order) + payload])


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether rows were ever stored in the keyed table at ``path``."""
    return bool(list_names(spark, path))


def _reached(stored: DataFrame, rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """The stored rows in folders that ``rows`` may belong to; other folders are not read."""
    if partition_by:
        for name, values in rows.agg(*[F.collect_set(c).alias(c) for c in partition_by]).first().asDict().items():
            stored = stored.where(F.col(name).isin(values) | F.col(name).isNull())
    return stored


def upsert(
    spark: SparkSession,
    rows: DataFrame,
    path: str,
    key: Sequence[str],
    version: Sequence[str],
    partition_by: Sequence[str] = (),
    base: DataFrame | None = None,
) -> DataFrame:
    """Upsert ``rows`` into the keyed table at ``path`` and return the table as stored.

    For every key the row with the greatest ``version`` wins, among the
    stored rows and the new ones; rows of other keys stay as they are, and
    nothing is deleted.  Null keys are equal to each other.  The version
    columns are stored with the table (packed in ``_version``), which makes a
    replayed batch a no-op and the result independent of the order batches
    arrive in.

    ``partition_by`` names key columns that divide the table into folders;
    only folders that get new rows are read.  ``base`` holds the rows of an
    earlier load kept elsewhere; they rank below every new row.
    """
    new = rows.withColumn(_VERSION, F.struct(F.lit(1).alias("_rank"), *[F.col(c) for c in version]))
    cols = list(new.columns)
    if base is not None:
        typed = [(F.col(c) if c in base.columns else F.lit(None)).cast(rows.schema[c].dataType).alias(c) for c in rows.columns]
        unversioned = [F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in version]
        new = new.unionByName(base.select(*typed).withColumn(_VERSION, F.struct(F.lit(0).alias("_rank"), *unversioned)))
    new = latest_per_key(new, key, [_VERSION]).select(*cols).persist()
    newer = new
    try:
        if table_exists(spark, path):
            stored = _reached(spark.read.schema(new.schema).parquet(path), new, partition_by)
            stored = stored.select(*[F.col(c).alias(f"_stored_{c}") for c in [*key, _VERSION]])
            same = [F.col(c).eqNullSafe(F.col(f"_stored_{c}")) for c in key]
            newer = new.join(stored, [*same, F.col(f"_stored_{_VERSION}") >= F.col(_VERSION)], "left_anti").persist()
        if not table_exists(spark, path) or not newer.isEmpty():
            _laid_out(newer, partition_by).write.mode("append").partitionBy(*partition_by).parquet(path)
    finally:
        newer.unpersist()
        new.unpersist()
    return _latest(spark.read.schema(new.schema).parquet(path), key)


def _latest(stored: DataFrame, key: Sequence[str]) -> DataFrame:
    columns = [c for c in stored.columns if c != _VERSION]
    return latest_per_key(stored, key, [_VERSION]).select(*columns)


def read_table(spark: SparkSession, path: str, key: Sequence[str]) -> DataFrame:
    """The keyed table written by :func:`upsert` with this ``key``: the newest row of each key."""
    return _latest(spark.read.parquet(path), key)


def write_events(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace a clean or clustered events dataset (Parquet by default, or JSON Lines)."""
    write_dataset(df, path, fmt)


def read_clean(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan clean events with the fixed 14-column schema, never inferred."""
    from quakespark.schemas import CLEAN_SCHEMA

    return read_dataset(spark, path, CLEAN_SCHEMA, fmt)
