"""Removal of repeated passages by a depth-limited radix sort of suffixes.

A string of `width` bytes is repeated if it starts at two places. Suffixes therefore need an order only as far
as their first `width` bytes. They are sorted by most significant digit first, and only suffixes that share a
digit with others go on to the next pass; those that share all digits are the repeated strings.

So that not every suffix is a row, neighbouring ones travel together. Each string has an anchor, its 24 bytes
with the smallest hash; equal strings have it at the same place. Strings that start up to `CELL` bytes apart
around one anchor form a cell, and the bytes that all of them contain are the cell's core.

1. The first digit is the core. Most cells end here, as nothing else has their core.
2. The second digit is all that the cell's strings cover beyond the core. If two cells share that too, all
   their strings are repeated.
3. Where cells share the core but not the rest, at the edges of passages, the remaining bytes of each string are
   the last digit. The cells of one core meet in one task, which compares their strings. Only if very many
   different cells have a core, each of their strings is a row of its own, so that they are spread over tasks.

Strings can also be made of words instead of bytes. Each word is then one symbol, its hash, and white space
between words doesn't matter.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakespark.llm.hashing import BASE, BYTE_VALUES, mix, powers, word_bounds, word_hashes
from quakespark.llm.prefilter import listed
from quakespark.llm.texts import arrow_schema, as_bytes, flat, materialize, slices, with_rest

WIDTH = 400
ANCHOR = 24
CELL = 92
#: The same for strings of words: the shortest passage of over 50 words.
WORDS, WORD_ANCHOR, WORD_CELL = 51, 6, 12
#: Bytes of text, and of what cells cover beyond their cores, that a task works on at once. A byte of text takes about 90 more.
SLICE, EDGES = 1 << 18, 1 << 17
#: The most different cells with one core that a task compares at once. Each takes about 1,300 bytes.
CROWD = 20_000
_PLACE_BITS = np.uint64(32)
_INVERSE = pow(BASE, -1, 2**64)
_STEP = np.uint64(0x9FB21C651E98DF25)


def _symbols(column: pa.Array, words: bool) -> tuple[np.ndarray, np.ndarray]:
    """What the strings of a text column are made of, bytes or hashes of words, and where texts start and end."""
    data, offsets = flat(column)
    if not words:
        return data, offsets
    starts, ends, offsets = word_bounds(data, offsets)
    return word_hashes(data, starts, ends, BYTE_VALUES), offsets


class Rolling:
    """Hashes of any substrings of a text, given as bytes or as hashes of words."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        values = BYTE_VALUES[data] if data.dtype == np.uint8 else data
        np.cumsum(values * powers(len(data))[: len(data)], out=self.sums[1:])
        self.back = powers(len(data) + 1, _INVERSE)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.back[start] + (end - start).astype(np.uint64))


def _spread(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """first[0], first[0] + 1, ... (count[0] values), then the same for the next, and so on."""
    return np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)


def _anchors(hashes: Rolling, size: int, width: int, anchor: int) -> np.ndarray:
    """For each start, the place of the string's anchor: of equally small hashes, the first."""
    span = width - anchor + 1
    places = np.arange(size - anchor + 1)
    value = hashes(places, places + anchor) >> _PLACE_BITS << _PLACE_BITS | places.astype(np.uint64)
    blocks = np.full(-(-len(value) // span) * span, np.uint64(2**64 - 1))
    blocks[: len(value)] = value
    blocks = blocks.reshape(-1, span)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    least = np.minimum(ahead[: size - width + 1], behind[span - 1 : span - 1 + size - width + 1])
    return (least & np.uint64(2**32 - 1)).astype(np.int64)


class Cells:
    """The cells of all texts in a slice: number of the text, start and digest of the core."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, width: int, cell: int):
        sizes = np.diff(offsets)
        self.hashes = Rolling(data)
        self.core_size = width - cell + 1
        starts = _spread(offsets[:-1], np.maximum(sizes - width + 1, 0))
        if not len(starts):
            self.text = self.start = np.zeros(0, np.int64)
            self.core = np.zeros(0, np.uint64)
            return
        anchor = _anchors(self.hashes, len(data), width, ANCHOR if data.dtype == np.uint8 else WORD_ANCHOR)[starts]
        new = np.ones(len(starts), bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (starts[1:] != starts[:-1] + 1)
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(starts)) - 1
        anchor = anchor[first]
        low, high = (anchor - starts[last]) // cell, (anchor - starts[first]) // cell
        number = _spread(low, high - low + 1)
        self.start = np.repeat(anchor, high - low + 1) - cell * number
        self.text = np.searchsorted(offsets, self.start, side="right") - 1
        self.core = mix(self.hashes(self.start, self.start + self.core_size) + number.astype(np.uint64) * _STEP)


Emit = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def _shared(source: DataFrame, emit: Emit, ddl: str, keys: list[str], other: str) -> DataFrame:
    """Those of the rows that `emit` makes of `source` whose `keys` (long) occur more than once.

    Rows are dealt out by their last key and sorted, so that equal ones are neighbours. Rows that meet an equal one in
    their batch already need no such neighbour. One of them stands for all, and the rest are dealt out by the
    column `other`, so that a key that very many rows have doesn't end up in one task."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in emit(batches):
            values = np.stack([batch.column(key).to_numpy() for key in keys])
            order = np.lexsort(values[::-1])
            equal = (values[:, order[1:]] == values[:, order[:-1]]).all(axis=0)
            met = np.zeros(batch.num_rows, np.int32)
            met[order[:-1][equal]] = 1
            met[order[1:][equal]] = 2
            yield batch.append_column("met", pa.array(met))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, before = [], None  # the last row, which waits for its neighbour, and the keys in front of it
        for batch in batches:
            batch = pa.concat_batches([*held, batch])
            if not batch.num_rows:
                continue
            values = np.stack([batch.column(key).to_numpy() for key in keys])
            equal = (values[:, 1:] == values[:, :-1]).all(axis=0)
            keep = np.append(before is not None and (values[:, 0] == before).all(), equal)[:-1] | equal
            keep |= batch.column("met").to_numpy()[:-1] > 0
            yield batch.slice(0, batch.num_rows - 1).filter(pa.array(keep, pa.bool_())).drop_columns("met")
            held = [batch.slice(batch.num_rows - 1)]
            before = values[:, -2] if batch.num_rows > 1 else before
        if held:
            last = held[0].to_pylist()[0]
            if last["met"] or (before is not None and [last[key] for key in keys] == before.tolist()):
                yield held[0].drop_columns("met")

    rows = source.mapInArrow(mark, f"{ddl}, met int")
    return rows.repartition(F.when(F.col("met") < 2, F.col(keys[-1])).otherwise(F.col(other))).sortWithinPartitions(*keys).mapInArrow(run, ddl)


def _shared_cores(rows: DataFrame, width: int, cell: int, words: bool) -> DataFrame:
    """`row` and the `cores` in it that occur more than once."""
    ddl = "core long, row long"
    schema = arrow_schema(ddl)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=SLICE):
            found = Cells(*_symbols(part.column("text"), words), width, cell)
            owner = part.column("row").to_numpy()[found.text]
            yield pa.RecordBatch.from_arrays([pa.array(found.core.view(np.int64)), pa.array(owner)], schema=schema)

    long = rows.select("row", "text").where(F.octet_length("text") >= (2 * width - 1 if words else width))
    return _shared(long, emit, ddl, ["core"], "row").groupBy(F.col("row").alias("listed_row")).agg(F.collect_set("core").alias("cores"))


def _shared_cells(rows: DataFrame, cores: DataFrame, width: int, cell: int, words: bool) -> DataFrame:
    """The cells with a shared core: digest `whole` of all their symbols, and the symbols `beyond` the core, of
    which `before` lie in front of it."""
    ddl = "row long, doc_id long, start long, core long, whole long, before long, beyond binary"
    schema = arrow_schema(ddl)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=SLICE):
            data, offsets = _symbols(part.column("text"), words)
            found = Cells(data, offsets, width, cell)
            wanted = part.column("cores").flatten().to_numpy()
            own = np.flatnonzero(np.isin(found.core.view(np.int64), wanted))
            text, start = found.text[own], found.start[own]
            end = start + found.core_size
            left, right = np.maximum(offsets[text], start - cell + 1), np.minimum(offsets[text + 1], end + cell - 1)
            before = start - left
            whole = mix(found.hashes(left, right) + before.astype(np.uint64) * _STEP)
            raw = data.tobytes()
            cuts = (np.stack([left, start, end, right]) * data.itemsize).tolist()
            yield pa.RecordBatch.from_pydict({
                "row": part.column("row").to_numpy()[text], "doc_id": part.column("doc_id").take(pa.array(text)),
                "start": start - offsets[text], "core": found.core[own].view(np.int64), "whole": whole.view(np.int64), "before": before,
                "beyond": [raw[a:b] + raw[c:d] for a, b, c, d in zip(*cuts)],
            }, schema=schema)

    some = rows.select("row", "doc_id", "text").where(listed(cores.select("listed_row"), F.col("row")))
    # The shuffle of a merge join ends the filter's stage, so that a task has one Python worker at a time.
    return some.join(cores.hint("merge"), F.col("row") == F.col("listed_row")).drop("listed_row").mapInArrow(run, ddl)


def _strings(part: pa.RecordBatch, cell: int, words: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The strings of cells: number of the cell, how far the string starts ahead of the core, and its digest."""
    data, offsets = flat(part.column("beyond"))
    if words:
        data, offsets = data.view(np.uint64), offsets // 8
    count = np.maximum(np.diff(offsets) - cell + 2, 0)
    start, cell_of = _spread(offsets[:-1], count), np.repeat(np.arange(len(count)), count)
    ahead = part.column("before").to_numpy()[cell_of] - (start - offsets[cell_of])
    return cell_of, ahead, mix(Rolling(data)(start, start + cell - 1) + ahead.astype(np.uint64) * _STEP)


def _whole_cores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by `core`, in batches that each hold all rows of their cores."""
    held = []
    for batch in batches:
        if batch.num_rows:
            batch = pa.concat_batches([*held, batch])
            core = batch.column("core").to_numpy()
            last = int(np.searchsorted(core, core[-1]))
            yield batch.slice(0, last)
            held = [batch.slice(last)]
    yield from held


def _shared_runs(cells: DataFrame, cell: int, words: bool) -> DataFrame:
    """Which strings of different cells another cell with their core has too: those that start from `least` to
    `most` symbols ahead of the core, a row for each such run. Cells with `n` above 1 are only compared with."""
    ddl = "core long, whole long, least long, most long"
    schema = arrow_schema(ddl)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _whole_cores(batches):
            count = np.unique(part.column("core").to_numpy(), return_counts=True)[1]
            part = part.filter(pa.array(np.repeat(count, count) > 1, pa.bool_()))
            core = part.column("core").to_numpy()
            digests, exists = np.zeros((cell, len(core)), np.uint64), np.zeros((cell, len(core)), bool)
            done = 0
            for piece in slices(iter([part]), "beyond", EDGES):
                cell_of, ahead, digest = _strings(piece, cell, words)
                digests[ahead, done + cell_of], exists[ahead, done + cell_of] = digest, True
                done += piece.num_rows
            shared = np.zeros((cell + 2, len(core)), np.int8)  # with an empty row at both ends, where no run goes on
            for ahead, digest in enumerate(digests):
                some = np.flatnonzero(exists[ahead])
                some = some[np.lexsort((digest[some], core[some]))]
                equal = (core[some[1:]] == core[some[:-1]]) & (digest[some[1:]] == digest[some[:-1]])
                shared[ahead + 1, some[1:][equal]] = shared[ahead + 1, some[:-1][equal]] = 1
            shared[:, part.column("n").to_numpy() > 1] = 0
            change = np.diff(shared, axis=0).T
            (own, least), most = np.nonzero(change == 1), np.nonzero(change == -1)[1] - 1
            columns = core[own], part.column("whole").to_numpy()[own], least, most
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], schema=schema)

    return cells.repartition("core").sortWithinPartitions("core").mapInArrow(run, ddl)


def _shared_strings(cells: DataFrame, cell: int, words: bool) -> DataFrame:
    """The same as `_shared_runs` for any number of cells with one core, with a row for each string."""
    ddl = "core long, whole long, n long, ahead long, digest long"
    schema = arrow_schema(ddl)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "beyond", EDGES):
            cell_of, ahead, digest = _strings(part, cell, words)
            own = [part.column(c).to_numpy()[cell_of] for c in ("core", "whole", "n")]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*own, ahead, digest.view(np.int64))], schema=schema)

    found = _shared(cells, run, ddl, ["core", "digest"], "whole").where("n = 1")
    return found.select("core", "whole", F.col("ahead").alias("least"), F.col("ahead").alias("most"))


def repeated_strings(rows: DataFrame, width: int = WIDTH, cell: int = CELL, words: bool = False) -> DataFrame:
    """`row`, `doc_id` and `spans`: the bytes, or `words`, that repeated strings cover in each row. A span is one
    number, its start times 2 ** 32 plus its end."""
    cells = materialize(_shared_cells(rows, materialize(_shared_cores(rows, width, cell, words)), width, cell, words))
    key = ["core", "whole"]
    distinct = materialize(cells.groupBy(*key).agg(F.count("*").alias("n"), F.first("before").alias("before"), F.first("beyond").alias("beyond")))
    # Where a whole cell is repeated, its strings start from `before` symbols ahead of the core on, without a gap.
    size = F.shiftright(F.octet_length("beyond"), 3 if words else 0)
    found = distinct.where("n > 1").select(*key, (F.col("before") - size + (cell - 1)).alias("least"), F.col("before").alias("most")).where("least <= most")
    crowded = materialize(distinct.groupBy("core").count().where(F.col("count") > CROWD).select("core"))
    if crowded.isEmpty():
        found = found.unionByName(_shared_runs(distinct, cell, words))
    else:
        found = found.unionByName(_shared_runs(distinct.join(crowded, "core", "left_anti"), cell, words))
        found = found.unionByName(_shared_strings(distinct.join(crowded, "core", "left_semi"), cell, words))
    span = F.shiftleft(F.col("start") - F.col("most"), 32) + F.col("start") - F.col("least") + width
    return cells.select("row", "doc_id", "start", *key).join(materialize(found), key).groupBy("row", "doc_id").agg(F.collect_set(span).alias("spans"))


def _without(text: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int]:
    """The text without its spans, and the number of runs removed."""
    kept, at, runs, end = [], 0, 0, -1
    for first, last in sorted(spans):
        if first > end:
            runs += 1
            kept.append(text[at:first])
        at = end = max(end, last)
    return b"".join([*kept, text[at:]]), runs


def _in_bytes(texts: pa.Array, spans: list[list[tuple[int, int]]]) -> list[list[tuple[int, int]]]:
    """Spans of words as spans of bytes, from the first word's start to the last one's end."""
    data, offsets = flat(texts)
    starts, ends, words = word_bounds(data, offsets)
    return [
        [(int(starts[word + first] - at), int(ends[word + end - 1] - at)) for first, end in own]
        for own, word, at in zip(spans, words, offsets)
    ]


def has_long_words(text: Column) -> Column:
    """Whether any `WIDTH` bytes of a text hold fewer than `WORDS` whole words, as where words are long or not
    separated. Strings of `WIDTH` bytes in all other texts contain a string of `WORDS` words."""

    @F.pandas_udf("boolean")
    def test(texts: pd.Series) -> pd.Series:
        found = []
        for raw in (text.encode() for text in texts):
            data = np.frombuffer(raw, np.uint8)
            starts, ends, _ = word_bounds(data, np.array([0, len(data)]))
            # The fewest whole words follow a place where a word has just begun, or the text.
            places = np.append(0, starts)
            last = np.searchsorted(starts, places, side="right") + WORDS - 1
            ends = np.append(ends, np.full(WORDS + 1, len(data) + WIDTH))
            found.append(bool(((places + WIDTH <= len(data)) & (ends[last] >= places + WIDTH)).any()))
        return pd.Series(found, dtype=bool)

    return test(F.coalesce(text, F.lit("")))


def remove_repeats(docs: DataFrame, width: int = WIDTH, cell: int = CELL, words: bool = False) -> DataFrame:
    """Documents without any byte that a string of `width` bytes covers which also starts elsewhere in the
    corpus (with `words`, a string of `width` words): `doc_id`, `data` (what is left, in bytes, as cuts may split a character), `rest` (all other columns),
    `n_bytes` before, `n_removed` and `n_spans`.

    Null texts are empty. Every row is a document, so the texts of repeated rows are repeats of each other.
    """
    rows = with_rest(docs).withColumn("row", F.xxhash64("doc_id", "text"))
    repeats = materialize(repeated_strings(rows, width, cell, words)).withColumnsRenamed({"row": "found_row", "doc_id": "found_id"})
    size = F.octet_length("text").cast("long")
    has = listed(repeats.select("found_row").distinct(), F.col("row"))
    marked = rows.withColumn("has", has)
    clean = marked.where("NOT has").select("doc_id", F.col("text").cast("binary").alias("data"), "rest", size.alias("n_bytes"), F.lit(0).cast("long").alias("n_removed"), F.lit(0).cast("long").alias("n_spans"))
    columns = clean.columns
    same = (F.col("row") == F.col("found_row")) & F.col("doc_id").eqNullSafe(F.col("found_id"))
    cut = marked.where("has").join(repeats.hint("merge"), same, "left").select("doc_id", "text", "rest", "spans")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = as_bytes(part.column("text"))
            spans = [[divmod(span, 1 << 32) for span in own or ()] for own in part.column("spans").to_pylist()]
            left, runs = zip(*map(_without, texts, _in_bytes(part.column("text"), spans) if words else spans))
            sizes = [pa.array(v, pa.int64()) for v in (map(len, texts), (len(t) - len(k) for t, k in zip(texts, left)), runs)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(left, pa.binary()), part.column("rest"), *sizes], columns)

    return clean.unionByName(cut.mapInArrow(run, clean.schema))
