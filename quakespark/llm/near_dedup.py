"""Near-duplicate groups by MinHash signatures and a multi-index join.

A document is the set of its shingles, by default of 2 words. Its signature has 112 components of 16 bits; two documents
agree in each with a probability equal to their similarity. Signatures are split into 14 chunks of 8. By the
pigeonhole principle, signatures that differ in at most 27 components have a chunk with at most one error,
so an index key for each chunk and place of that error brings all such pairs together. At a similarity of
0.8 this misses one pair in 17,000, and fewer above.

Documents with a common key form clusters. Within a cluster, links are confirmed on the full sets. Large clusters
are compared in blocks. What the blocks leave apart is joined by its rarest shingles, counted within the cluster:
two sets that are similar enough share one of them, and pages that have only a template in common do not.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quakespark.llm.components import components
from quakespark.llm.hashing import mix, pair_hashes, powers, word_bounds, word_hashes
from quakespark.llm.prefilter import listed
from quakespark.llm.signature_tree import similar_links
from quakespark.llm.texts import arrow_schema, flat, id_and_text, materialize, slices

CHUNKS, CHUNK = 14, 8
PERCENT = 80
#: Shingles and texts compared in one task; larger clusters are compared in blocks of about this size.
BLOCK_SHINGLES, BLOCK_TEXTS = 2_000_000, 5_000
SLICE = 1 << 20
_rng = np.random.default_rng(7)
_FACTORS = _rng.integers(0, 2**63, CHUNKS * CHUNK).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_WEIGHTS = _rng.integers(0, 2**63, (CHUNKS, CHUNK)).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(part: pa.RecordBatch, width: int = 2) -> list[np.ndarray]:
    """The sorted hashes of each text's shingles of `width` words. Fewer words are one shingle; no word, no shingle."""
    data, offsets = flat(part.column("text"))
    starts, ends, words = word_bounds(data, offsets)
    hashes = shingles = word_hashes(data, starts, ends)
    for i in range(1, width):
        shingles = pair_hashes(shingles[:-1], hashes[i:])

    def one(a: int, b: int) -> np.ndarray:
        if 0 < b - a < width:
            return mix((hashes[a:b] * powers(b - a)).sum(keepdims=True))
        return np.unique(shingles[a : max(a, b - width + 1)])

    return [one(a, b) for a, b in zip(words, words[1:])]


def signature(shingles: np.ndarray) -> bytes:
    """The 16-bit components of a non-empty set."""
    least = np.full(len(_FACTORS), np.uint64(2**64 - 1))
    for start in range(0, len(shingles), 4096):
        own = shingles[start : start + 4096]
        least = np.minimum(least, (own[:, None] * _FACTORS).min(axis=0))
    return (mix(least) >> np.uint64(48)).astype("<u2").tobytes()


def profiles(docs: DataFrame, width: int = 2) -> DataFrame:
    """`doc_id`, `n_shingles`, a 128-bit digest of the shingle set (`set_a`, `set_b`) and its `signature`."""
    ddl = "doc_id long, n_shingles long, set_a long, set_b long, signature binary"
    schema = arrow_schema(ddl)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=SLICE):
            sets = shingle_sets(part, width)
            digests = np.array([[s.sum(), mix(s).sum()] for s in sets], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id"), "n_shingles": [len(s) for s in sets], "set_a": digests[:, 0],
                "set_b": digests[:, 1], "signature": [signature(s) if len(s) else b"" for s in sets],
            }, schema=schema)

    return id_and_text(docs).mapInArrow(run, ddl)


def _index_links(texts: DataFrame) -> DataFrame:
    """Links `a`, `b` that connect all of `texts` (`node`, `signature`) with a common index key. Each key's
    nodes are linked in a row, so a key's links grow with its nodes, not with their pairs.

    Nodes that meet in a batch are linked there, and one of them stands for all. So a key that very many texts
    share is shuffled as one row for each batch."""
    keyed, linked = arrow_schema("key long, node long, other long"), arrow_schema("a long, b long")

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = np.frombuffer(b"".join(batch.column("signature").to_pylist()), "<u2").astype(np.uint64)
            terms = mix(parts.reshape(-1, CHUNKS, CHUNK) + np.uint64(1)) * _WEIGHTS
            # A chunk's sum without one term is the key under which an error at that place is allowed.
            key = mix(terms.sum(axis=2, keepdims=True) - terms + _WEIGHTS).view(np.int64).ravel()
            order = np.argsort(key)
            key, node = key[order], np.repeat(batch.column("node").to_numpy(), CHUNKS * CHUNK)[order]
            again = np.append(False, key[1:] == key[:-1])[: len(key)]
            yield pa.RecordBatch.from_arrays([pa.array(key[~again]), pa.array(node[~again]), pa.nulls(int((~again).sum()), pa.int64())], schema=keyed)
            # These links are complete and only travel along, spread by their nodes.
            pairs = np.unique(np.stack([node[:-1][again[1:]], node[1:][again[1:]]]), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(mix(pairs[0].view(np.uint64)).view(np.int64)), pa.array(pairs[0]), pa.array(pairs[1])], schema=keyed)

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_key, last_node = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            complete = batch.column("other").is_valid()
            yield pa.RecordBatch.from_arrays(batch.select(["node", "other"]).filter(complete).columns, schema=linked)
            batch = batch.filter(batch.column("other").is_null())
            key = np.concatenate([last_key, batch.column("key").to_numpy()])
            node = np.concatenate([last_node, batch.column("node").to_numpy()])
            same = (key[1:] == key[:-1]) & (node[1:] != node[:-1])
            pairs = np.unique(np.stack([node[:-1][same], node[1:][same]]), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], schema=linked)
            last_key, last_node = key[-1:], node[-1:]

    index = texts.mapInArrow(keys, "key long, node long, other long").repartition("key").sortWithinPartitions("key", "node")
    return index.mapInArrow(links, "a long, b long").distinct()


def _compare(members: DataFrame, percent: int, width: int) -> DataFrame:
    """Confirmed links within each group of `members` (`cluster`, `block`, `node`, `text`)."""
    schema = arrow_schema("a long, b long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def finish() -> pa.RecordBatch:
            found = list(similar_links(*held, percent)) if len(held[0]) > 1 else []
            return pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)], schema=schema)

        group, held = None, ([], [])
        for part in slices(batches, limit=SLICE):
            columns = [part.column(c).to_pylist() for c in ("cluster", "block", "node")]
            for cluster, block, node, shingles in zip(*columns, shingle_sets(part, width)):
                if (cluster, block) != group:
                    yield finish()
                    group, held = (cluster, block), ([], [])
                for values, value in zip(held, (node, shingles)):
                    values.append(value)
        yield finish()

    placed = members.repartition("cluster", "block").sortWithinPartitions("cluster", "block", "node")
    return placed.mapInArrow(run, "a long, b long")


def _rarest(texts: DataFrame, percent: int, width: int) -> DataFrame:
    """The rarest shingles of each text, as `key` with the cluster: `node`, `size` of the set and `place` in its order.
    They are so many that a similar set in the cluster has one of them. Shingles that no other text of the cluster
    has come first and are left out, as nothing can be found by them."""
    ddl = "key long, node long, size long"
    schema = arrow_schema(ddl)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=SLICE):
            sets = shingle_sets(part, width)
            size = np.array([len(s) for s in sets])
            key = pair_hashes(np.repeat(part.column("cluster").to_numpy().view(np.uint64), size), np.concatenate(sets))
            columns = [key.view(np.int64), np.repeat(part.column("node").to_numpy(), size), np.repeat(size, size)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], schema=schema)

    every = materialize(texts.mapInArrow(run, ddl))
    return rarest_shared(every.withColumn("keys", F.col("size")), every.groupBy("key").count().where("count > 1"), percent)


def rarest_shared(rows: DataFrame, shared: DataFrame, percent: int) -> DataFrame:
    """Those of the `rows` (`key`, `node`, `size`, `keys`) whose key is `shared` (`key`, `count`) and among the rarest
    of its node, with their `place`. A node has `keys` rows, of which those that aren't shared come first."""
    own = Window.partitionBy("node")
    alone = F.col("keys") - F.count("*").over(own)
    placed = rows.join(shared, "key").withColumn("place", alone + F.row_number().over(own.orderBy("count", "key")) - 1)
    return placed.where(F.col("place") <= F.floor((100 - percent) * F.col("size") / 100)).select("key", "node", "size", "place")


def _similar(pairs: DataFrame, texts: DataFrame, percent: int, width: int) -> DataFrame:
    """Those of the `pairs` (`a`, `b`) whose texts are similar enough."""
    schema = arrow_schema("a long, b long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "left", SLICE):
            left, right = (shingle_sets(pa.RecordBatch.from_arrays([part.column(c)], ["text"]), width) for c in ("left", "right"))
            common = [len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(left, right)]
            near = [100 * n >= percent * (len(x) + len(y) - n) for x, y, n in zip(left, right, common)]
            yield pa.RecordBatch.from_arrays([part.column("a"), part.column("b")], schema=schema).filter(pa.array(near, pa.bool_()))

    left = texts.select(F.col("node").alias("a"), F.col("text").alias("left"))
    right = texts.select(F.col("node").alias("b"), F.col("text").alias("right"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(run, "a long, b long")


def _links_between_blocks(texts: DataFrame, links: DataFrame, percent: int, width: int) -> DataFrame:
    """Links that `links` lack to connect all similar `texts` (`cluster`, `node`, `text`).

    First, groups that may be similar are compared by one member of each, which connects the parts of a group of
    copies. Then all members that may be similar and are still apart are compared, pair by pair."""
    rarest = materialize(_rarest(texts, percent, width))

    def fits(a: str, b: str) -> Column:
        """Whether what follows the shared shingle on both sides is enough."""
        return (100 + percent) * F.least(f"{a}.room", f"{b}.room") >= percent * (F.col(f"{a}.size") + F.col(f"{b}.size"))

    def apart(links: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The rarest shingles that several groups have, and the pairs of groups that may be similar by them."""
        rows = rarest.join(components(links), "node", "left").withColumn("own", F.coalesce("component", "node")).drop("component")
        mixed = rows.groupBy("key").agg(F.min("own").alias("low"), F.max("own").alias("high")).where("low < high").select("key")
        rows = materialize(rows.join(mixed, "key", "left_semi").withColumn("room", F.col("size") - F.col("place")))
        # The smaller set of a pair has the shared shingle even earlier.
        early = (100 + percent) * F.col("place") <= (100 - percent) * F.col("size")
        best = [F.min("size").alias("size"), F.max("room").alias("room"), F.min_by("node", "place").alias("node")]
        few, every = (materialize(side.groupBy("key", "own").agg(*best)) for side in (rows.where(early), rows))
        met = few.alias("s").join(every.alias("l"), (F.col("s.key") == F.col("l.key")) & (F.col("s.own") != F.col("l.own")) & fits("s", "l"))
        columns = [F.col("s.key").alias("key"), *(F.col(f"{side}.{c}").alias(f"{side}_{c}") for c in ("own", "node") for side in "sl")]
        return rows.withColumn("early", early), materialize(met.select(*columns))

    def ordered(a: str, b: str) -> list[Column]:
        return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]

    _, groups = apart(links)
    own = [F.least("s_own", "l_own").alias("low"), F.greatest("s_own", "l_own").alias("high")]
    one = groups.groupBy(*own).agg(F.min(F.struct(*ordered("s_node", "l_node"))).alias("pair")).select("pair.a", "pair.b")
    tried = materialize(one)
    found = materialize(_similar(tried, texts, percent, width))

    rows, groups = apart(links.unionByName(found))
    small = groups.select("key", F.col("s_own").alias("own"), "l_own").join(rows.where("early"), ["key", "own"])
    small = small.select("key", "l_own", "node", "size", "room").alias("s")
    same = (F.col("s.key") == F.col("l.key")) & (F.col("s.l_own") == F.col("l.own"))
    pairs = small.join(rows.alias("l"), same & fits("s", "l")).select(*ordered("s.node", "l.node")).distinct()
    return found.unionByName(_similar(materialize(pairs.join(tried, ["a", "b"], "left_anti")), texts, percent, width))


def in_blocks(members: DataFrame, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Adds to `members` (`node`, `cluster`, `n_shingles`) the number of `blocks` that their cluster is compared in."""
    parts = [F.ceil(F.sum("n_shingles") / block_shingles), F.ceil(F.count("*") / BLOCK_TEXTS)]
    return members.join(materialize(members.groupBy("cluster").agg(F.greatest(*parts).cast("int").alias("blocks"))), "cluster")


def links_in_clusters(texts: DataFrame, percent: int, width: int) -> DataFrame:
    """Links `a`, `b` that connect all `texts` (`cluster`, `blocks`, `node`, `text`) of a cluster that are similar enough."""
    # One block of a large cluster is compared as a whole; a few members take part in all its blocks and so
    # connect them.
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    everywhere = F.pmod(F.xxhash64("node", F.lit(1)), F.col("blocks") * 50) == 0
    place = F.when((F.col("blocks") > 1) & everywhere, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(block))
    links = materialize(_compare(texts.select("cluster", "node", F.explode(place).alias("block"), "text"), percent, width))
    large = materialize(texts.where("blocks > 1").select("cluster", "node", "text"))
    return links if large.isEmpty() else materialize(links.unionByName(_links_between_blocks(large, links, percent, width)))


def near_groups(docs: DataFrame, percent: int = PERCENT, block_shingles: int = BLOCK_SHINGLES, width: int = 2) -> DataFrame:
    """`doc_id`, `n_shingles`, `component_id` (smallest id reachable over links of at least `percent` per cent
    similarity of their shingles of `width` words) and `kept` (it is that smallest id).

    Texts without words are linked with nothing. Rows without an id are linked with nothing and kept.
    Repeated rows get the same result. Of different texts with one id, only one, any of them, is compared.
    """
    found = materialize(profiles(docs, width))
    # Documents with equal sets are one node, named by their smallest id.
    same = ["set_a", "set_b"]
    classes = materialize(found.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*same, "n_shingles", "signature").agg(F.min("doc_id").alias("node")))
    clusters = components(_index_links(classes.select("node", "signature"))).withColumnRenamed("component", "cluster")
    members = materialize(in_blocks(materialize(classes.join(clusters, "node").select("node", "cluster", "n_shingles")), block_shingles))
    # Only texts that share an index key with another are needed again.
    some = id_and_text(docs).where(listed(members.select(F.xxhash64("node").alias("node")), F.xxhash64("doc_id")))
    texts = materialize(some.withColumnRenamed("doc_id", "node").join(members, "node").dropDuplicates(["node"]))
    links = links_in_clusters(texts, percent, width)

    named = classes.join(components(links), "node", "left").select(*same, F.coalesce("component", "node").alias("component"))
    result = found.drop("signature").join(materialize(named), same, "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    component = F.when(F.col("doc_id").isNotNull(), component)
    return result.select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))
