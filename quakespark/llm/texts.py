"""Document texts as Arrow batches of bounded size, and small helpers on ids."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakespark.config import shared_dir

SLICE_BYTES = 8 << 20

_ARROW = {
    "long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(),
    "string": pa.string(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64()),
}


def arrow_schema(ddl: str) -> pa.Schema:
    """The Arrow schema of a flat column list such as `doc_id long, score double`."""
    return pa.schema([(name, _ARROW[kind]) for name, kind in (part.split() for part in ddl.split(","))])


def id_and_text(docs: DataFrame) -> DataFrame:
    """Only `doc_id` (long) and `text`, null texts as empty ones."""
    return docs.select(*id_and_text_columns())


def id_and_text_columns() -> list[Column]:
    return [F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")]


def with_rest(docs: DataFrame) -> DataFrame:
    """`doc_id` and `text` as in `id_and_text`, and all other columns packed in `rest`, so that none of their
    names can clash with an operator's own."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select(*id_and_text_columns(), F.struct(*(others or [F.lit(0).alias("none")])).alias("rest"))


def unpacked(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The documents' own `columns` again, from rows made by `with_rest`."""
    return rows.select(*(F.col(c) if c in ("doc_id", "text") else F.col("rest").getField(c).alias(c) for c in columns))


def fold(doc_id: Column, folds: int) -> Column:
    """Fold number of a document: CRC-32 of its id written as text, modulo `folds`."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut so that the text of each holds at most `limit` bytes, or is one document."""
    for batch in batches:
        ends = flat(batch.column(column))[1]
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(ends, ends[start] + limit, side="right")) - 1
            stop = min(max(stop, start + 1), batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A text column without nulls as its UTF-8 bytes and the offsets at which texts start and end."""
    column = column.cast(pa.large_binary())
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def as_bytes(column: pa.Array) -> list[bytes]:
    return column.cast(pa.large_binary()).to_pylist()


def map_texts(docs: DataFrame, process: Callable[[pa.RecordBatch], dict], ddl: str, limit: int = SLICE_BYTES) -> DataFrame:
    """Apply `process` to slices of the documents; it returns the columns of `ddl` by name."""
    schema = arrow_schema(ddl)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=limit):
            yield pa.RecordBatch.from_pydict(process(part), schema=schema)

    return docs.mapInArrow(run, ddl)


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to a new table in the shared checkpoint folder and read that. It cuts lineage and, unlike
    the plan that made it, has a known size and stays the same when executors are lost."""
    path = f"{shared_dir(rows.sparkSession)}/quakespark-llm/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def training_rows(labelled: DataFrame, limit: int) -> DataFrame:
    """At most `limit` of the rows (`doc_id` and few narrow columns), chosen by a hash of the id and so
    spread evenly over the table. The bound makes the result small enough to broadcast."""
    return F.broadcast(labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
