"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakespark.llm.texts import arrow_schema, materialize

#: Links that one task connects at once.
TASK_LINKS = 200_000


def _roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each node of the links and the smallest one connected to it, without those that are smallest themselves."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        least = np.minimum(root[a], root[b])
        for end in (root[a], root[b], a, b):
            np.minimum.at(root, end, least)
        while (root[root] != root).any():
            root = root[root]
    other = root != np.arange(len(nodes))
    return nodes[other], nodes[root[other]]


def _contracted(links: DataFrame, count: int) -> DataFrame:
    """Links that connect the same nodes, where tasks have replaced the paths among their own links by stars."""
    schema = arrow_schema("a long, b long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size >= TASK_LINKS:
                yield finish(held)
                held, size = [], 0
        if held:
            yield finish(held)

    def finish(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        whole = pa.concat_batches(held)
        return pa.RecordBatch.from_arrays([pa.array(c) for c in _roots(*(whole.column(c).to_numpy() for c in "ab"))], schema=schema)

    return materialize(links.coalesce(count // TASK_LINKS + 1).mapInArrow(run, "a long, b long").distinct())


def _least(links: DataFrame) -> DataFrame:
    """The smallest neighbour of each `a`; materialised, so that Spark can split hot nodes in the join."""
    return materialize(links.groupBy("a").agg(F.min("b").alias("least")))


def _are_stars(links: DataFrame) -> bool:
    """Whether each node has one link to a smaller one, or none but from larger ones."""
    ends = links.select("a", F.lit(1).alias("up")).union(links.select("b", F.lit(0)).distinct())
    return ends.groupBy("a").agg(F.sum("up").alias("up"), F.count("*").alias("n")).where("up > 1 OR up = 1 AND n > 1").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """`node` and `component` (its smallest node) of all nodes in `links` (`a`, `b`, long).

    Alternates two steps until nothing is left to do: each node hands its larger neighbours to its smallest one, then
    its smaller ones. Paths shrink to stars in a number of rounds that grows with the logarithm of their length.
    Before each round tasks connect what links they have, so that a small graph takes no round at all.
    """
    links = materialize(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        links = _contracted(links, links.count())
        if _are_stars(links):
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = F.least("least", "a")
        large = materialize(both.join(_least(both), "a").where("b > a").select(F.col("b").alias("a"), least.alias("b")).distinct())
        joined = large.join(_least(large), "a")
        small = joined.where("b != least").select("b", "least").union(joined.select("a", "least"))
        links = materialize(small.toDF("a", "b").distinct())
