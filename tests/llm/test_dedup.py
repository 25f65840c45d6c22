"""Exact copies, near copies, repeated lines and repeated passages against brute force."""

from __future__ import annotations

import hashlib
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from quakespark.llm import exact_dedup, jaccard_join, line_dedup, near_dedup, repeats
from quakespark.llm.components import components
from quakespark.llm.cuckoo import build
from quakespark.llm.signature_tree import similar_links
from tests.llm.conftest import sentence

SPACES = b" \t\n\r\x0b\x0c"


def lower(text: str | None) -> bytes:
    return (text or "").encode().lower()  # bytes.lower() changes A-Z only


def bag(frame, *columns):
    return Counter(map(tuple, frame.select(*columns).collect()))


@pytest.mark.parametrize("block_chars", [7, 16384])
def test_exact_groups(docs, rows, block_chars):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[lower(text)].append(doc_id)
    want = Counter()
    for doc_id, text in rows:
        ids = groups[lower(text)]
        keep = max((i for i in ids if i is not None), default=None)
        want[doc_id, keep, len(ids), doc_id == keep, hashlib.sha256(lower(text)).hexdigest()] += 1
    # Blocks of 7 characters make long texts go through many levels of names.
    some = docs if block_chars > 7 else docs.where("length(text) < 600 OR text IS NULL")
    got = bag(exact_dedup.exact_groups(some, block_chars), "doc_id", "keep_id", "group_size", "kept", "text_sha256")
    if block_chars == 7:
        short = {hashlib.sha256(lower(t)).hexdigest() for _, t in rows if len(t or "") < 600}
        want = Counter({k: n for k, n in want.items() if k[4] in short})
    assert got == want


def near(a: frozenset, b: frozenset) -> bool:
    return 100 * len(a & b) >= 80 * len(a | b)


@pytest.mark.parametrize("block_shingles", [500, 2_000_000])
def test_near_groups(docs, rows, block_shingles):
    sets = []
    for _, text in rows:
        words = lower(text).split()
        sets.append(frozenset(zip(words, words[1:])) or frozenset(words))
    component = [doc_id for doc_id, _ in rows]
    for _ in rows:  # the smallest id spreads over links
        for i, a in enumerate(sets):
            linked = [component[j] for j, b in enumerate(sets) if a and component[i] is not None and component[j] is not None and near(a, b)]
            component[i] = min(linked, default=component[i])
    want = Counter((doc_id, len(s), c, doc_id == c) for (doc_id, _), s, c in zip(rows, sets, component))
    got = bag(near_dedup.near_groups(docs, block_shingles=block_shingles), "doc_id", "n_shingles", "component_id", "kept")
    assert got == want


@pytest.mark.parametrize("percent, width, block_shingles", [(90, 3, 2_000_000), (90, 3, 500), (60, 1, 2_000_000)])
def test_similar_groups(docs, rows, percent, width, block_shingles):
    sets = []
    for _, text in rows:
        words = lower(text).split()
        sets.append(frozenset(zip(*(words[i:] for i in range(width)))) or frozenset([tuple(words)] if words else ()))
    component = [doc_id for doc_id, _ in rows]
    for _ in rows:  # the smallest id spreads over links
        for i, a in enumerate(sets):
            linked = [
                component[j] for j, b in enumerate(sets)
                if a and component[i] is not None and component[j] is not None and 100 * len(a & b) >= percent * len(a | b)
            ]
            component[i] = min(linked, default=component[i])
    want = Counter((doc_id, len(s), c) for (doc_id, _), s, c in zip(rows, sets, component))
    got = bag(jaccard_join.similar_groups(docs, percent, width, block_shingles), "doc_id", "n_shingles", "component_id")
    assert got == want


def test_different_texts_with_one_id(spark):
    # Invented texts; id 5 stands for two of them.
    one, two = (sentence(random.Random(i), 60) for i in range(2))
    docs = spark.createDataFrame([(5, one), (5, two), (3, f"{one} end"), (4, f"{two} end"), (9, one), (9, one)], "doc_id long, text string")
    found = bag(jaccard_join.similar_groups(docs), "doc_id", "component_id")
    assert found == Counter({(5, 3): 1, (5, 4): 1, (3, 3): 1, (4, 4): 1, (9, 3): 2})


@pytest.mark.parametrize("percent", [30, 60, 90])
@pytest.mark.parametrize("kind", ["copies", "small", "long"])
def test_signature_tree(percent, kind):
    rng = np.random.default_rng(percent)
    base = rng.integers(0, 2**63, 9000 if kind == "long" else 100).astype(np.uint64)
    sets = []
    for _ in range(20 if kind == "long" else 150):
        if kind == "small":
            own = rng.integers(0, 15, rng.integers(1, 12)).astype(np.uint64)
        else:
            kept = base[rng.random(len(base)) < rng.choice([0.2, 0.5, 0.95, 1])]
            own = np.append(kept, rng.integers(0, 2**63, 3).astype(np.uint64))
        sets.append(np.unique(own))
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            common = len(np.intersect1d(a, b))
            if 100 * common >= percent * (len(a) + len(b) - common):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    found = list(range(len(sets)))
    for i, j in similar_links(list(range(len(sets))), sets, percent):
        assert found[i] != found[j]
        found = [min(found[i], found[j]) if g in (found[i], found[j]) else g for g in found]
    assert found == group


def test_pages_of_one_template_are_compared_in_bounded_blocks(spark, monkeypatch):
    # Invented pages that share 100 of 125 words, so that hardly any two are near copies; the last ten are copies
    # of the first ten but for a word.
    template = sentence(random.Random(0), 100)
    pages = [f"{template} {sentence(random.Random(i), 25)}" for i in range(1, 91)]
    pages += [f"{page} end" for page in pages[:10]]
    sizes, compare = [], near_dedup._compare

    def counted(members, *args):
        sizes.extend(row["count"] for row in members.groupBy("cluster", "block").count().collect())
        return compare(members, *args)

    monkeypatch.setattr(near_dedup, "_compare", counted)
    docs = spark.createDataFrame(list(enumerate(pages)), "doc_id long, text string")
    found = {row.doc_id: row.component_id for row in near_dedup.near_groups(docs, block_shingles=1500).collect()}
    assert found == {i: i if i < 90 else i - 90 for i in range(100)}
    assert len(sizes) > 5 and max(sizes) < 40


def test_pages_of_a_large_template_are_hardly_compared(spark, monkeypatch):
    # Invented pages that share 180 of 225 words. None is a near copy of another but for the last two.
    template = sentence(random.Random(0), 180)
    pages = [f"{template} {sentence(random.Random(i), 45)}" for i in range(1, 399)]
    pages += [f"{pages[0]} end", f"{pages[397]} end"]
    compared, similar = [], near_dedup._similar

    def counted(pairs, *args):
        compared.append(pairs.count())
        return similar(pairs, *args)

    monkeypatch.setattr(near_dedup, "_similar", counted)
    docs = spark.createDataFrame(list(enumerate(pages)), "doc_id long, text string")
    found = {row.doc_id: row.component_id for row in near_dedup.near_groups(docs, block_shingles=5000).collect()}
    assert found == {i: {398: 0, 399: 397}.get(i, i) for i in range(400)}
    assert compared and sum(compared) < 400 * 399 / 2 / 100


def test_a_block_holds_a_bounded_number_of_texts(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_TEXTS", 10)
    text = sentence(random.Random(2), 90)
    docs = spark.createDataFrame([(i, f"{text} {i}") for i in range(95)], "doc_id long, text string")
    members = near_dedup.in_blocks(docs.selectExpr("doc_id AS node", "0L AS cluster", "90L AS n_shingles"))
    assert {row.blocks for row in members.collect()} == {10}
    assert {row.component_id for row in near_dedup.near_groups(docs).collect()} == {0}


@pytest.mark.parametrize("width", [2, 5])
def test_shingles_of_a_number_of_words(width):
    texts = ["", "a", "a b c d", "a b c d e f", "x a b c d e", "a b a b a b a b", " "]
    sets = near_dedup.shingle_sets(pa.RecordBatch.from_pydict({"text": texts}), width)
    words = [text.split() for text in texts]
    want = [{tuple(w[i : i + width]) for i in range(max(len(w) - width + 1, min(len(w), 1)))} for w in words]
    assert [len(s) for s in sets] == [len(w) for w in want]
    assert all(len(np.intersect1d(a, b)) == len(v & w) for a, v in zip(sets, want) for b, w in zip(sets, want))


@pytest.mark.parametrize("task_links", [5, 200_000])
def test_components_of_a_long_path(spark, monkeypatch, task_links):
    monkeypatch.setattr("quakespark.llm.components.TASK_LINKS", task_links)
    path = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in components(path).collect()}
    assert found == {i: 0 for i in range(201)} | {500: 500, 501: 500}


def line_keys(text: str | None) -> list[bytes]:
    return [line.strip(SPACES).lower() for line in (text or "").encode().split(b"\n")]


def cleaned_lines(rows, indexed=None) -> Counter:
    """Results with an index of the documents in `indexed` (default: all)."""
    holders = defaultdict(set)
    for doc_id, text in indexed if indexed is not None else rows:
        for key in line_keys(text):
            if doc_id is not None and len(key.decode()) >= 20:
                holders[key].add(doc_id)
    want = Counter()
    for doc_id, text in rows:
        lines, keys = (text or "").encode().split(b"\n"), line_keys(text)
        kept = [line for line, key in zip(lines, keys) if len(holders[key]) < 3 or doc_id not in holders[key] or max(holders[key]) == doc_id]
        want[doc_id, b"\n".join(kept).decode(), len(lines), len(lines) - len(kept)] += 1
    return want


@pytest.mark.parametrize("shard_keys, filter_bytes", [(200_000, 64 << 20), (3, 1)])
def test_repeated_lines(docs, rows, monkeypatch, shard_keys, filter_bytes):
    monkeypatch.setattr(line_dedup, "SHARD_KEYS", shard_keys)
    monkeypatch.setattr(line_dedup, "FILTER_BYTES", filter_bytes)
    got = bag(line_dedup.drop_lines(docs, line_dedup.new_index(docs)), "doc_id", "text", "n_lines", "n_dropped")
    assert got == cleaned_lines(rows)
    assert any(dropped for *_, dropped in got)


def test_line_index_forgets_and_learns(spark, docs, rows):
    first, second = docs.where("doc_id % 2 = 0"), docs.where("doc_id % 2 = 1")
    index = line_dedup.insert(line_dedup.insert(line_dedup.new_index(first), second), second)
    columns = ("doc_id", "text", "n_lines", "n_dropped")
    assert bag(line_dedup.drop_lines(docs, index), *columns) == cleaned_lines(rows)
    index = line_dedup.remove(index, second.select("doc_id"))
    even = [row for row in rows if row[0] is not None and row[0] % 2 == 0]
    assert bag(line_dedup.drop_lines(first, index), *columns) == cleaned_lines(even)
    whole = line_dedup.new_index(first)
    assert bag(index.counts, "key", "n_docs", "keeper") == bag(whole.counts, "key", "n_docs", "keeper")


@pytest.mark.parametrize("width", [100, 400])
def test_repeated_passages(docs, rows, width):
    texts = [(text or "").encode() for _, text in rows]
    starts = Counter(t[i : i + width] for t in texts for i in range(len(t) - width + 1))
    want = Counter()
    for (doc_id, _), text in zip(rows, texts):
        covered = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - width + 1):
            if starts[text[i : i + width]] > 1:
                covered[i : i + width] = True
        kept = bytes(np.frombuffer(text, np.uint8)[~covered[:-1]])
        want[doc_id, len(text), int(covered.sum()), int((covered[1:] < covered[:-1]).sum()), kept] += 1
    cell = 92 if width == 400 else 20
    found = repeats.remove_repeats(docs, width, cell).select("doc_id", "n_bytes", "n_removed", "n_spans", "data").collect()
    assert Counter((*row[:4], bytes(row[4])) for row in found) == want


def test_repeated_passages_where_many_cells_share_a_core(docs, rows, monkeypatch):
    monkeypatch.setattr(repeats, "CROWD", 2)
    test_repeated_passages(docs, rows, 100)


def test_strings_at_the_edges_of_a_passage_are_not_listed_one_by_one(spark):
    # Invented texts that share 1,000 bytes.
    passage, *others = (sentence(random.Random(i), 400).encode()[:1000].decode(errors="ignore") for i in range(5))
    texts = [(i, i, f"{others[i]}{passage}{others[i + 2]}") for i in range(2)]
    found = repeats.repeated_strings(spark.createDataFrame(texts, "row long, doc_id long, text string")).collect()
    assert len(found) == 2 and all(len(row.spans) < 25 for row in found)


@pytest.mark.parametrize("width, cell", [(20, 5), (51, 12)])
def test_repeated_passages_of_words(docs, rows, width, cell):
    texts = [[(m.start(), m.end(), m[0]) for m in re.finditer(rb"[^ \t\n\r\x0b\x0c]+", (text or "").encode())] for _, text in rows]
    strings = [[tuple(w for *_, w in words[i : i + width]) for i in range(len(words) - width + 1)] for words in texts]
    starts = Counter(s for own in strings for s in own)
    want = Counter()
    for (doc_id, text), words, own in zip(rows, texts, strings):
        kept = bytearray((text or "").encode())
        covered = np.zeros(len(kept), bool)
        for i, string in enumerate(own):
            if starts[string] > 1:
                covered[words[i][0] : words[i + width - 1][1]] = True
        want[doc_id, int(covered.sum()), bytes(np.frombuffer(kept, np.uint8)[~covered])] += 1
    found = repeats.remove_repeats(docs, width, cell, words=True).select("doc_id", "n_removed", "data").collect()
    assert Counter((*row[:2], bytes(row[2])) for row in found) == want


def test_cuckoo_filter_holds_what_was_inserted():
    hashes = np.random.default_rng(1).integers(0, 2**63, 20_000).astype(np.uint64) * np.uint64(2)
    held = build(hashes[:10_000])
    assert held.contains(hashes[:10_000]).all() and held.contains(hashes[10_000:]).mean() < 0.001
    held.delete(hashes[:5_000])
    assert held.contains(hashes[5_000:10_000]).all() and held.contains(hashes[:5_000]).mean() < 0.01


def test_empty_tables(no_docs):
    assert exact_dedup.exact_groups(no_docs).count() == 0
    assert near_dedup.near_groups(no_docs).count() == 0
    assert jaccard_join.similar_groups(no_docs).count() == 0
    assert line_dedup.drop_lines(no_docs, line_dedup.new_index(no_docs)).count() == 0
    assert repeats.remove_repeats(no_docs).count() == 0


def test_memory_of_a_slice_of_cells():
    data = np.random.default_rng(4).integers(97, 123, repeats.SLICE, np.uint8)
    tracemalloc.start()
    repeats.Cells(data, np.array([0, len(data)]), repeats.WIDTH, repeats.CELL)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 32 << 20
