"""A dataset that follows a growing input table, file by file."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quakespark.config import input_files
from quakespark.sources.store import create_text, list_names, read_text


def follow(spark: SparkSession, files: dict[str, str], path: str, build: Callable[[list[str]], DataFrame]) -> list[str]:
    """The folders under ``path`` that hold what ``build`` makes of ``files``, built once for each file.

    ``files`` are paths by a key that changes when a file does, as
    :func:`quakespark.config.input_files` lists them.

    Files are built in batches.  A batch counts once the list of its files
    is written, which is the last step, so that a run that stops midway
    leaves nothing behind that is read.  If a file has changed or is gone,
    its batch no longer counts and the batch's other files are built again.
    """
    covered: set[str] = set()
    batches = []
    for name in sorted(list_names(spark, f"{path}/batches")):
        built = set(read_text(spark, f"{path}/batches/{name}").splitlines())
        if built <= files.keys() and not built & covered:
            covered |= built
            batches.append(f"{path}/data/{name}")
    if new := sorted(files.keys() - covered):
        name = uuid.uuid4().hex
        build([files[key] for key in new]).write.parquet(f"{path}/data/{name}")
        create_text(spark, f"{path}/batches/{name}", "\n".join(new))
        batches.append(f"{path}/data/{name}")
    return batches


def read_batches(spark: SparkSession, batches: list[str], schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(*batches) if batches else spark.createDataFrame([], schema)


def stream_dir(spark: SparkSession, sources: list[str], root: str) -> str:
    """The folder under ``root`` where a stream over ``sources`` keeps its output and checkpoint.

    Spark's file stream knows files by name and so misses what changes
    within one.  The folder stays the same while files are only added; once
    a known file has changed or is gone, the stream starts again in a new one.
    """
    files = {key: path for source in sources for key, path in input_files(spark, source).items()}
    for name in sorted(list_names(spark, root), reverse=True):
        lists = f"{root}/{name}/files"
        known = {key for part in list_names(spark, lists) for key in read_text(spark, f"{lists}/{part}").splitlines()}
        if known <= files.keys():
            break
    else:
        name, known = f"{time.time_ns():020d}", set()
    if new := sorted(files.keys() - known):
        create_text(spark, f"{root}/{name}/files/{uuid.uuid4().hex}", "\n".join(new))
    return f"{root}/{name}"
