"""Ranked search against a plain scan of all documents."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from quakespark.llm import search
from quakespark.llm.treap import Treap

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return Counter(t.encode().lower() for t in TERM.findall(text or ""))


def ranked(rows, items, top):
    bags = [(doc_id, terms(text)) for doc_id, text in rows]
    bags = [(doc_id, bag) for doc_id, bag in bags if bag]
    n_docs, n_terms = len(bags), sum(sum(bag.values()) for _, bag in bags)
    df = Counter(t for _, bag in bags for t in bag)
    want = Counter()
    for item_id, text in items:
        found = []
        for doc_id, bag in bags:
            length = 100 - 50 + 50 * sum(bag.values()) * n_docs // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (1_000_000_000 * bag[t] // (1000 * bag[t] + 20 * length))
                for t in terms(text) if t in bag
            )
            if score > 0:
                found.append((-score, doc_id is None, doc_id))
        want.update((item_id, i + 1, doc_id, -score) for i, (score, _, doc_id) in enumerate(sorted(found, key=lambda f: f[:2] + (f[2] or 0,))[:top]))
    return want


@pytest.mark.parametrize("top, block, grid", [(50, 1000, 16_384), (5, 3, 256)])
def test_ranks_of_all_documents(spark, docs, rows, monkeypatch, top, block, grid):
    monkeypatch.setattr(search, "BLOCK_ITEMS", block)
    monkeypatch.setattr(search, "GRID_DOCS", grid)
    items = [(i, text) for i, (_, text) in enumerate(rows[:6])] + [(20, None), (21, ""), (22, " -- "), (23, "nowhere-else"), (3, rows[3][1]), (None, "AB ab'the É")]
    found = search.rank(docs, spark.createDataFrame([(*item, 1, "x") for item in items], "item_id long, text string, doc_id int, score string"), top)
    assert Counter(map(tuple, found.select("item_id", "rank", "doc_id", "score").collect())) == ranked(rows, items, top)


def test_empty_tables(spark, docs, no_docs):
    items = spark.createDataFrame([(1, "the")], "item_id long, text string")
    assert search.rank(no_docs, items).count() == 0
    assert search.rank(docs, items.where("item_id = 2")).count() == 0


def test_best_columns_of_a_grid():
    rng = np.random.default_rng(5)
    grid = np.where(rng.random((37, 3000)) < 0.2, rng.integers(1, 9, (37, 3000)), 0)
    rows, columns = np.nonzero(grid)
    treap = Treap(rows, columns, grid[rows, columns])
    for some in ([0], [3, 4, 36], [*range(37)]):
        sums = grid[some].sum(axis=0)
        want = np.lexsort([np.arange(3000), -sums])[:50]
        found = treap.best_columns(np.array(some), 50)
        assert found[0].tolist() == want.tolist() and found[1].tolist() == sums[want].tolist()
    assert not len(Treap(*np.zeros((3, 0), int)).best_columns(np.array([1]), 5)[0])
