"""Ranked lexical search: the documents that match each item of a query set best.

A document's score for an item adds up, over the item's terms, the term's weight (rare terms weigh more) times a
share that grows with its occurrences and shrinks with the document's length. All of it is whole numbers, so equal
documents score equally wherever they are.

Every task holds its documents as a K2-treap over the grid of terms and documents and returns its best ones for
each item; the best of these are the result. Items are taken in blocks, so that what tasks need of them is bounded.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quakespark.llm.hashing import word_bounds, word_hashes
from quakespark.llm.texts import flat, id_and_text, materialize, slices
from quakespark.llm.treap import Treap

TOP = 50
#: Items searched for in one pass over the documents.
BLOCK_ITEMS = 1000
#: Documents in one grid, and cells (documents times terms of the longest item) that a search may hold.
GRID_DOCS, GRID_CELLS = 16_384, 1 << 25
#: Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
BETWEEN = np.ones(256, bool)
BETWEEN[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False


class Item(NamedTuple):
    """An item and its distinct terms: hashes, or places in a list of terms."""

    item_id: int | None
    terms: np.ndarray


class Corpus(NamedTuple):
    """Documents with a term, occurrences of all terms, and the weight of each term searched for."""

    n_docs: int
    n_terms: int
    weights: np.ndarray


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms, A-Z as a-z, and how many come before the end of each text (with a zero in front)."""
    data, offsets = flat(texts)
    starts, ends, words = word_bounds(data, offsets, BETWEEN)
    return word_hashes(data, starts, ends), words


def _items(items: DataFrame) -> Iterator[Item]:
    """The items one by one. Those without a term match nothing and are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            hashes, words = _terms(part.column("text"))
            terms = [np.unique(hashes[a:b]).view(np.int64) for a, b in zip(words, words[1:])]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(terms, pa.list_(pa.int64()))], ["item_id", "terms"])

    named = id_and_text(items.select(F.col("item_id").alias("doc_id"), "text"))
    for row in named.mapInArrow(run, "item_id long, terms array<long>").where(F.size("terms") > 0).toLocalIterator():
        yield Item(row.item_id, np.array(row.terms, np.int64).view(np.uint64))


def postings(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """Documents with a term: `doc_id`, `n` terms with repeats, and the `terms` (places in the sorted hashes
    `terms`) that occur in them, `counts` times. Whole texts are read."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            hashes, words = _terms(part.column("text"))
            place = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
            hit = np.flatnonzero(terms[place] == hashes)
            owner = np.searchsorted(words, hit, side="right") - 1
            pair, count = np.unique(owner * len(terms) + place[hit], return_counts=True)
            ends = np.searchsorted(pair, np.arange(part.num_rows + 1) * len(terms)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(ends, pa.array(values.astype(np.int32))) for values in (pair % len(terms), count)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.diff(words)), *lists], ["doc_id", "n", "terms", "counts"])

    return id_and_text(docs).mapInArrow(run, "doc_id long, n long, terms array<int>, counts array<int>").where("n > 0")


def _weigh(found: DataFrame, size: int) -> Corpus:
    """Counts over all documents. Only one number for each term searched for comes to the driver."""
    totals = found.agg(F.count("*").alias("docs"), F.sum("n").alias("terms")).first()
    weights = np.zeros(size, np.int64)
    for term, df in found.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * totals["docs"] + 2) / (2 * df + 1)))
    return Corpus(totals["docs"], totals["terms"] or 0, weights)


def _impacts(part: pa.RecordBatch, corpus: Corpus) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What each term adds to the score of each document: places of terms and documents, and impacts above 0."""
    column = np.repeat(np.arange(part.num_rows), np.diff(part.column("terms").offsets.to_numpy()))
    row, count = (part.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
    length = 50 + 50 * part.column("n").to_numpy() * corpus.n_docs // corpus.n_terms
    impact = corpus.weights[row] * (1_000_000_000 * count // (1000 * count + 20 * length[column]))
    some = impact > 0
    return row[some], column[some], impact[some]


def _best(found: DataFrame, items: list[Item], corpus: Corpus, top: int) -> DataFrame:
    """The best documents of each task for each of the `items`: `item` (its place), `item_id`, `doc_id`, `score`."""
    grid = max(256, min(GRID_DOCS, GRID_CELLS // max(len(item.terms) for item in items)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(pa.array([], pa.int64()), np.zeros(0, np.int64)) for _ in items]

        def search(held: list[pa.RecordBatch]) -> None:
            table = pa.Table.from_batches(held).sort_by("doc_id").combine_chunks()  # rows without an id come last
            part = table.to_batches()[0]
            treap = Treap(*_impacts(part, corpus))
            for i, item in enumerate(items):
                ids, scores = best[i]
                columns, sums = treap.best_columns(item.terms, top, int(scores[-1]) if len(scores) == top else 1)
                if len(columns):
                    ids = pa.concat_arrays([ids, part.column("doc_id").take(pa.array(columns))])
                    scores = np.append(scores, sums)
                    rank = np.lexsort([ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(zero_copy_only=False), -scores])[:top]
                    best[i] = ids.take(pa.array(rank)), scores[rank]

        held, size = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, grid):
                held.append(batch.slice(start, grid))
                size += held[-1].num_rows
                if size >= grid:
                    search(held)
                    held, size = [], 0
        if size:
            search(held)
        for i, (item, (ids, scores)) in enumerate(zip(items, best)):
            columns = [pa.array([v] * len(ids), pa.int64()) for v in (i, item.item_id)]
            yield pa.RecordBatch.from_arrays([*columns, ids, pa.array(scores)], ["item", "item_id", "doc_id", "score"])

    return found.mapInArrow(run, "item long, item_id long, doc_id long, score long")


def rank(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The `top` documents of highest score for each of the `items` (`item_id`, `text`): `item_id`, `rank` from 1,
    `doc_id`, `score`. Of equal scores, smaller ids rank first and rows without an id last.

    Only documents that score above 0 are listed, so items and documents without a term are not. Every row is an
    item or a document of its own, so repeated documents follow each other and repeated items have equal lists.
    """
    result = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in batched(_items(items), BLOCK_ITEMS):
        terms = np.unique(np.concatenate([item.terms for item in block]))
        found = materialize(postings(docs, terms))
        placed = [Item(item.item_id, np.searchsorted(terms, item.terms)) for item in block]
        best = _best(found, placed, _weigh(found, len(terms)), top)
        order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        result = result.unionByName(ranked.select("item_id", "rank", "doc_id", "score"))
    return result
