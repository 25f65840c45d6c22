"""Whitening of embeddings: coordinates along the directions of largest variance, each with unit variance.

Every task reduces its vectors, centred, to the triangular factor of their QR decomposition, block by block, and
factors are merged in a tree of tasks. The last factor has the singular values of all centred vectors, and its
size depends on their dimension only. So no covariance is formed, which would lose half of the digits.

Entries are counted in units of 1/1024 and taken as whole numbers, so that sums and deviations are exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakespark.llm.bidiagonal import largest_singular
from quakespark.llm.texts import materialize

COMPONENTS = 8
UNITS = 1024
#: Rows reduced at once, and factors merged in one task.
BLOCK_ROWS, FAN_IN = 4096, 16
_FACTOR = "n long, sums binary, factor binary"


class Factor(NamedTuple):
    """Number of vectors, their sums by dimension, and a triangular factor of the centred vectors."""

    n: int
    sums: np.ndarray
    r: np.ndarray


class Whitening(NamedTuple):
    """`n` vectors with their exact `sums`, and for each component its direction (columns), variance and the share
    of all variance. Components without variance have a direction of zeros."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def usable(embeddings: DataFrame, vector: str = "embedding") -> DataFrame:
    """The rows with a vector whose entries are all finite. Of vectors of several lengths, the commonest stays."""
    values = F.col(vector).cast("array<double>")
    finite = F.forall(values, lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    rows = embeddings.where(finite & (F.size(values) > 0))
    length = rows.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), "length").first()
    return rows.where(F.size(vector) == length["length"]) if length else rows


def _units(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of whole numbers."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    return np.floor(UNITS * values).astype(np.int64).reshape(len(column), -1)


def _merged(parts: Iterable[Factor]) -> Factor | None:
    """One factor for all the parts' vectors."""
    whole = None
    for part in parts:
        if whole is None:
            whole = part
            continue
        n = whole.n + part.n
        # What both parts lost by centring: the distance of their means, weighted.
        apart = (whole.sums / whole.n - part.sums / part.n) * np.sqrt(whole.n * (part.n / n))
        whole = Factor(n, whole.sums + part.sums, np.linalg.qr(np.vstack([whole.r, part.r, apart]), mode="r"))
    return whole


def _packed(factor: Factor | None) -> pa.RecordBatch:
    held = [factor] if factor else []
    columns = [pa.array([f.n for f in held], pa.int64())] + [pa.array([getattr(f, c).tobytes() for f in held], pa.binary()) for c in ("sums", "r")]
    return pa.RecordBatch.from_arrays(columns, ["n", "sums", "factor"])


def _unpacked(n: int, sums: bytes, factor: bytes) -> Factor:
    sums = np.frombuffer(sums, np.int64)
    return Factor(n, sums, np.frombuffer(factor, float).reshape(-1, len(sums)))


def _reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def blocks() -> Iterator[Factor]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                x = _units(batch.column(0).slice(start, BLOCK_ROWS))
                sums = x.sum(axis=0)
                yield Factor(len(x), sums, np.linalg.qr((len(x) * x - sums) / len(x), mode="r"))

    yield _packed(_merged(blocks()))


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield _packed(_merged(_unpacked(*row.values()) for batch in batches for row in batch.to_pylist()))


def fit(rows: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """The directions of largest variance of all `rows` (as `usable` leaves them); nothing for no rows."""
    factors = materialize(rows.select(vector).mapInArrow(_reduce, _FACTOR))
    while (count := factors.count()) > FAN_IN:
        factors = materialize(factors.repartition(-(-count // FAN_IN)).mapInArrow(_merge, _FACTOR))
    whole = _merged(_unpacked(*row) for row in factors.collect())
    if whole is None:
        return None
    square = np.zeros((len(whole.sums),) * 2)
    square[: len(whole.r)] = whole.r
    values, directions = largest_singular(square, components)
    total = np.square(square).sum()
    some = values > total * 1e-24
    share = values / total if total else np.zeros(len(values))
    return Whitening(whole.n, whole.sums, directions * some, values / whole.n, share)


def _row_columns(model: Whitening, vector: str, rows: DataFrame) -> DataFrame:
    """Adds `deviation` and `coordinates` to the rows."""
    names = [*rows.columns, "deviation", "coordinates"]
    scales = np.sqrt(np.where(model.directions.any(axis=0), model.variances, np.inf))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            far = model.n * _units(batch.column(vector)) - model.sums
            if len(far) and int(np.abs(far).max()) ** 2 * far.shape[1] >= 2**63:
                far = far.astype(object)  # whole numbers of any size
            squares = pa.array([str(v) for v in (far * far).sum(axis=1)], pa.string())
            white = (far.astype(float) / model.n) @ model.directions / scales
            lists = pa.ListArray.from_arrays(np.arange(len(white) + 1, dtype=np.int32) * white.shape[1], white.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, squares, lists], names)

    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in rows.schema)}, deviation string, coordinates array<double>"
    return rows.mapInArrow(run, schema)


def identity_error(coordinates: DataFrame, components: int) -> float:
    """How far the covariance of `coordinates` (an array column) is from the identity, in its worst entry."""
    entry = lambda i: F.col("coordinates")[i]
    pairs = [(i, j) for i in range(components) for j in range(i + 1)]
    found = coordinates.agg(*(F.covar_pop(entry(i), entry(j)).alias(f"c{i}_{j}") for i, j in pairs)).first()
    return max(abs(value - (i == j)) for (i, j), value in zip(pairs, found))


def whiten(embeddings: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """One row for each usable vector and component, numbered from 1 by falling variance: `vec_id`, `component`, `n`
    vectors, `deviation` (n^2 times the squared distance from their mean, exact), the `whitened` coordinate,
    `explained` (the component's share of all variance) and `identity_error` (how far the covariance of all whitened
    coordinates is from the identity).

    Vectors that are null or hold null or non-finite entries are left out, and so are those of another length than
    most. There are as many components as dimensions at most; one without variance has null coordinates. Repeated
    rows count as often as they occur, rows without an id too. A deviation beyond 64 bits is null.
    """
    rows = usable(embeddings.select(F.col(key).alias("vec_id"), F.col(vector).alias("vector")), "vector")
    model = fit(rows, "vector", components)
    columns = "vec_id {}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None:
        return embeddings.sparkSession.createDataFrame([], columns.format(rows.schema["vec_id"].dataType.simpleString()))
    placed = materialize(_row_columns(model, "vector", rows).drop("vector"))
    real = int(model.directions.any(axis=0).sum())
    error = identity_error(placed, real) if real else None
    shares = F.array(*map(F.lit, model.explained.tolist()))
    each = placed.select("vec_id", F.expr("try_cast(deviation AS bigint)").alias("deviation"), F.posexplode("coordinates").alias("place", "value"))
    whitened: Column = F.when(F.col("place") < real, F.col("value"))
    return each.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
        whitened.alias("whitened"), F.get(shares, F.col("place")).alias("explained"), F.lit(error).cast("double").alias("identity_error"),
    )
