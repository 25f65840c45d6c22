"""Session settings shared by every job."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> None:
    """All feed times are UTC; zone-less ISO text must be read as UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and the tables jobs write.

    On a cluster this is the folder named by ``spark.checkpoint.dir``, which
    every executor can reach.  Only a local-mode session without that setting
    gets a fresh temporary folder, which is then also set as the checkpoint
    folder of the session.
    """
    configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder for "
            "checkpoints and tables on a cluster"
        )
    folder = tempfile.mkdtemp(prefix="quakespark-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def _tag(text: str) -> str:
    return hashlib.sha1(text.encode()).hexdigest()[:12]


def output_dir(spark: SparkSession, source_dir: str, name: str) -> str:
    """Where jobs over ``source_dir`` keep the table or stream checkpoint ``name``.

    The place depends on nothing but the input folder, so that a later
    application goes on where an earlier one ended.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source_dir)
    full = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path)
    return f"{shared_dir(spark)}/quakespark/{_tag(full.toString())}/{name}"


def derived_dir(spark: SparkSession, source_dir: str, name: str, table: str = "quake_log") -> str:
    """Where jobs keep ``name``, made from the input table as it is now.

    The place changes with the table's files, so that nothing made from an
    older state of the table is taken for current.
    """
    state = "\n".join(sorted(input_files(spark, f"{source_dir.rstrip('/')}/{table}.parquet")))
    return output_dir(spark, source_dir, f"{_tag(state)}/{name}")


def input_files(spark: SparkSession, path: str) -> dict[str, str]:
    """Data files under ``path`` by a key that changes when a file does (path, size and time of change).

    Hadoop's file system lists them, so any store that Spark reads will do.
    """
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = {}
    if fs.exists(root):
        files = fs.listFiles(root, True)
        while files.hasNext():
            status = files.next()
            name = status.getPath().toString()
            if not status.getPath().getName().startswith(("_", ".")):
                found[f"{name}|{status.getLen()}|{status.getModificationTime()}"] = name
    return found
