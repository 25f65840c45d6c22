"""An exact similarity join of documents as sets of shingles, with signature trees.

1. Shingles are counted over all documents. To save shuffling, only those with the lowest quarter of hashes are,
   which is enough for nearly all documents.
2. Two documents that are similar enough share one of the rarest shingles of both. Documents that have too many
   shingles of their own for that are done; the others form clusters by these shingles.
3. In each cluster, documents are the leaves of a signature tree that is traversed against itself, and what is left
   of its pairs is confirmed on the full sets. Large clusters are compared in blocks, and a join of their rarest
   shingles finds what is similar across blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakespark.llm.components import components
from quakespark.llm.near_dedup import BLOCK_SHINGLES, SLICE, in_blocks, links_in_clusters, rarest_shared, shingle_sets
from quakespark.llm.texts import arrow_schema, id_and_text, materialize, slices

PERCENT = 90
WIDTH = 3
#: Shingles with hashes below this are counted.
COUNTED = np.uint64(2**62)


def shingle_profiles(docs: DataFrame, percent: int = PERCENT, width: int = WIDTH) -> DataFrame:
    """`doc_id`, `copy` (a hash of the text), `n_shingles`, `node` (a digest of the set) and `tokens`: the shingles with
    counted hashes, or more where these are fewer than a similar set may lack."""
    ddl = "doc_id long, copy long, n_shingles long, node long, tokens array<long>"
    schema = arrow_schema(ddl)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=SLICE):
            sets = shingle_sets(part, width)
            least = [(100 - percent) * len(s) // 100 + 1 for s in sets]
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id"), "copy": part.column("copy"), "n_shingles": [len(s) for s in sets],
                "node": np.array([s.sum() for s in sets], np.uint64).view(np.int64),
                "tokens": [s[: max(n, np.searchsorted(s, COUNTED))].view(np.int64) for s, n in zip(sets, least)],
            }, schema=schema)

    return id_and_text(docs).withColumn("copy", F.xxhash64("text")).mapInArrow(run, ddl)


def _clusters(sets: DataFrame, percent: int) -> DataFrame:
    """`node` and `cluster` of all `sets` (`node`, `n_shingles`, `tokens`) that may be similar to another."""
    rows = sets.select("node", F.col("n_shingles").alias("size"), F.size("tokens").alias("keys"), F.explode("tokens").alias("key"))
    rarest = materialize(rarest_shared(rows, rows.groupBy("key").count().where("count > 1"), percent))
    # All nodes with a key are linked to one of them; both steps combine before the shuffle or can be split.
    centre = materialize(rarest.groupBy("key").agg(F.min("node").alias("a")))
    links = rarest.join(centre, "key").where("a != node").select("a", F.col("node").alias("b")).distinct()
    return components(links).withColumnRenamed("component", "cluster")


def similar_groups(docs: DataFrame, percent: int = PERCENT, width: int = WIDTH, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """`doc_id`, `n_shingles` and `component_id`: the smallest id reachable over links between documents that share at
    least `percent` per cent of their shingles of `width` words.

    Fewer words are one shingle. Texts without words and rows without an id are linked with nothing. Every row is a
    document of its own, so repeated rows and different texts with one id are found by their own texts.
    """
    found = materialize(shingle_profiles(docs, percent, width))
    # Documents with equal sets are one node, for which one of their texts is read again.
    linkable = found.where("n_shingles > 0 AND doc_id IS NOT NULL")
    sets = linkable.groupBy("node", "n_shingles").agg(F.min(F.struct("doc_id", "copy")).alias("one"), F.first("tokens").alias("tokens"))
    clusters = _clusters(sets, percent)
    nodes = materialize(linkable.groupBy("node", "n_shingles").agg(F.min(F.struct("doc_id", "copy")).alias("one")))
    members = materialize(in_blocks(materialize(nodes.join(clusters, "node")), block_shingles))
    wanted = members.select("node", "cluster", "blocks", F.col("one.doc_id").alias("doc_id"), F.col("one.copy").alias("copy"))
    texts = materialize(id_and_text(docs).withColumn("copy", F.xxhash64("text")).join(wanted.hint("shuffle_hash"), ["doc_id", "copy"]).dropDuplicates(["node"]))
    links = links_in_clusters(texts, percent, width)

    group = nodes.join(components(links), "node", "left").select("node", F.coalesce("component", "node").alias("group"), F.col("one.doc_id").alias("first"))
    least = group.groupBy("group").agg(F.min("first").alias("component"))
    named = materialize(group.join(materialize(least), "group").select("node", "component"))
    linked = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", "node").join(named, "node", "left").select("doc_id", "n_shingles", linked.alias("component_id"))
