"""Reversible line dedup.

A line's key is the line without white space at its ends, in lower case. The index counts exactly in how
many documents each key occurs; documents can be added to it and taken out again. Keys found in enough
documents are *repeated*: each stays only in the document with the largest id. Cuckoo filters, one per
shard of the key space, hold the repeated keys, and let most lines pass without a look at the tables.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakespark.llm.cuckoo import CuckooFilter, build
from quakespark.llm.texts import arrow_schema, as_bytes, id_and_text, materialize, slices, with_rest

SPACES = b" \t\n\r\x0b\x0c"
_CONTINUATION = bytes(range(0x80, 0xC0))
MIN_CHARS = 20
#: Repeated keys that a shard's filter is first made for, and filters that executors hold at once, in bytes.
SHARD_KEYS = 200_000
FILTER_BYTES = 64 << 20


@dataclass(frozen=True)
class LineIndex:
    references: DataFrame  # key, doc_id: one row for each document and key in it
    counts: DataFrame  # key, n_docs, keeper (largest document id)
    filters: DataFrame  # shard, held: the cuckoo filter of the shard's repeated keys
    shards: int
    min_docs: int


def line_key(line: bytes, min_chars: int = MIN_CHARS) -> bytes | None:
    """A 128-bit digest of the line's key; None if that has fewer than `min_chars` code points."""
    key = line.strip(SPACES).lower()
    if len(key) < min_chars or len(key.translate(None, _CONTINUATION)) < min_chars:
        return None
    return xxhash.xxh3_128_digest(key)


def line_references(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """`key` and `doc_id` of every line long enough, once per document. Rows without an id have none."""
    schema = arrow_schema("key binary, doc_id long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            keys, ids = [], []
            for doc_id, text in zip(part.column("doc_id").to_pylist(), as_bytes(part.column("text"))):
                own = {line_key(line, min_chars) for line in text.split(b"\n")} - {None}
                keys += own
                ids += [doc_id] * len(own)
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(ids, pa.int64())], schema=schema)

    return id_and_text(docs).where("doc_id IS NOT NULL").mapInArrow(run, "key binary, doc_id long").distinct()


def _counted(references: DataFrame) -> DataFrame:
    return references.groupBy("key").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper"))


def _hashes(keys: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(bytes(k[:8]) for k in keys), np.uint64)


def _shard(shards: int) -> Column:
    return F.conv(F.hex(F.substring("key", 9, 2)), 16, 10).cast("int") % shards


def _filters(repeated: DataFrame, shards: int) -> DataFrame:
    def one(shard: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"shard": shard["shard"][:1], "held": [build(_hashes(shard["key"])).dump()]})

    return repeated.select(_shard(shards).alias("shard"), "key").groupBy("shard").applyInPandas(one, "shard int, held binary")


def _changed_filters(index: LineIndex, counts: DataFrame, changed: DataFrame) -> DataFrame:
    """The filters after `changed` keys got new counts: keys that became repeated are inserted, keys that no
    longer are repeated are deleted. Each key comes once, so no shard gets more than its share."""
    before = index.counts.select("key", (F.col("n_docs") >= index.min_docs).alias("was"))
    now = counts.select("key", (F.col("n_docs") >= index.min_docs).alias("is"))
    moved = changed.join(before, "key", "left").join(now, "key", "left").fillna(False, ["was", "is"]).where("was != is")

    def update(old: pd.DataFrame, keys: pd.DataFrame) -> pd.DataFrame:
        shard = pd.concat([old["shard"], keys["shard"]]).iloc[0]
        held = CuckooFilter.load(old["held"].iloc[0]) if len(old) else CuckooFilter(0)
        held.delete(_hashes(keys.loc[~keys["is"], "key"]))
        fits = held.insert(_hashes(keys.loc[keys["is"], "key"]))
        return pd.DataFrame({"shard": [shard], "held": [held.dump()], "full": [not fits]})

    moved = moved.select(_shard(index.shards).alias("shard"), "key", "is")
    updated = materialize(index.filters.groupBy("shard").cogroup(moved.groupBy("shard")).applyInPandas(update, "shard int, held binary, full boolean"))
    # A filter that has become too small is built anew from the exact counts.
    full = updated.where("full").select("shard")
    rebuilt = _filters(counts.where(F.col("n_docs") >= index.min_docs).join(full, _shard(index.shards) == full["shard"], "left_semi"), index.shards)
    return updated.where("NOT full").select("shard", "held").unionByName(rebuilt)


def new_index(docs: DataFrame, min_docs: int = 3, min_chars: int = MIN_CHARS) -> LineIndex:
    """The index of a first set of documents. Lines found in `min_docs` documents or more are repeated.

    There are as many shards as this set's repeated keys need. Filters grow with documents that are added later."""
    references = materialize(line_references(docs, min_chars))
    counts = materialize(_counted(references))
    repeated = counts.where(F.col("n_docs") >= min_docs)
    shards = repeated.count() // SHARD_KEYS + 1
    return LineIndex(references, counts, materialize(_filters(repeated, shards)), shards, min_docs)


def insert(index: LineIndex, docs: DataFrame, min_chars: int = MIN_CHARS) -> LineIndex:
    """The index with further documents; those that it already holds change nothing."""
    added = materialize(line_references(docs, min_chars).join(index.references, ["key", "doc_id"], "left_anti"))
    both = index.counts.unionByName(_counted(added)).groupBy("key")
    counts = materialize(both.agg(F.sum("n_docs").alias("n_docs"), F.max("keeper").alias("keeper")))
    filters = _changed_filters(index, counts, added.select("key").distinct())
    return LineIndex(materialize(index.references.unionByName(added)), counts, materialize(filters), index.shards, index.min_docs)


def remove(index: LineIndex, doc_ids: DataFrame) -> LineIndex:
    """The index as if the documents in `doc_ids` (column `doc_id`) had never been inserted."""
    gone = doc_ids.select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
    changed = materialize(index.references.join(gone, "doc_id", "left_semi").select("key").distinct())
    references = materialize(index.references.join(gone, "doc_id", "left_anti").select("key", "doc_id"))
    recounted = _counted(references.join(changed, "key", "left_semi"))
    counts = materialize(index.counts.join(changed, "key", "left_anti").unionByName(recounted))
    return LineIndex(references, counts, materialize(_changed_filters(index, counts, changed)), index.shards, index.min_docs)


def _maybe_repeated(index: LineIndex) -> DataFrame:
    """The references whose key passes the filters: all of repeated keys and few others. Filters that are too large
    to be held at once are applied in turn, each to the references of its shards."""
    sizes = index.filters.select("shard", F.length("held").alias("size")).orderBy("shard").collect()
    passes: list[list[int]] = []
    room = 0
    for shard, size in sizes:
        if size > room:
            passes.append([])
            room = FILTER_BYTES
        passes[-1].append(shard)
        room -= size
    found = [_passing(index.filters, index.references.where(_shard(index.shards).isin(own)), own, index.shards) for own in passes]
    return reduce(DataFrame.unionByName, found, index.references.limit(0))


def _passing(filters: DataFrame, references: DataFrame, shards: list[int], count: int) -> DataFrame:
    """Those of the references, all of the given `shards` out of `count`, whose key is in its shard's filter."""
    own = filters.where(F.col("shard").isin(shards)).collect()
    held = references.sparkSession.sparkContext.broadcast({row.shard: row.held for row in own})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded = {shard: CuckooFilter.load(bytes(data)) for shard, data in held.value.items()}
        for batch in batches:
            keys = np.frombuffer(b"".join(batch.column("key").to_pylist()), np.uint64).reshape(-1, 2)
            shard = (keys[:, 1] & np.uint64(0xFFFF)).astype(np.uint16).byteswap().astype(np.int64) % count
            found = np.zeros(len(keys), bool)
            order = np.argsort(shard, kind="stable")
            for here in np.split(order, np.flatnonzero(np.diff(shard[order])) + 1) if len(order) else []:
                found[here] = loaded[int(shard[here[0]])].contains(keys[here, 0])
            yield batch.filter(pa.array(found))

    return references.mapInArrow(run, references.schema)


def drop_lines(docs: DataFrame, index: LineIndex, min_chars: int = MIN_CHARS) -> DataFrame:
    """Documents without their repeated lines: `doc_id`, `text`, `rest` (all other columns), `n_lines` before
    and `n_dropped`.

    Of a repeated line, all copies within the document with the largest id stay. A null or empty text has one
    empty line. Rows that share an id count as one document; rows without an id stay as they are.
    """
    repeated = index.counts.where(F.col("n_docs") >= index.min_docs)
    dropped = _maybe_repeated(index).join(repeated, "key").where("doc_id != keeper")
    dropped = dropped.groupBy(F.col("doc_id").alias("dropped_from")).agg(F.collect_list("key").alias("keys"))
    rows = with_rest(docs)
    rows = rows.join(dropped, rows["doc_id"] == dropped["dropped_from"], "left").drop("dropped_from")

    def clean(text: bytes, keys: list[bytes] | None) -> tuple[bytes, int, int]:
        lines = text.split(b"\n")
        if not keys:
            return text, len(lines), 0
        gone = set(keys)
        kept = [line for line in lines if line_key(line, min_chars) not in gone]
        return b"\n".join(kept), len(lines), len(lines) - len(kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts, n_lines, n_dropped = zip(*map(clean, as_bytes(part.column("text")), part.column("keys").to_pylist()))
            text = pa.array(texts, pa.binary()).cast(part.schema.field("text").type)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), text, part.column("rest"), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())],
                ["doc_id", "text", "rest", "n_lines", "n_dropped"],
            )

    schema = rows.drop("keys").withColumns({"n_lines": F.lit(0).cast("long"), "n_dropped": F.lit(0).cast("long")}).schema
    return rows.mapInArrow(run, schema)
