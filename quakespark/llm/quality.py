"""Line-first quality rules.

Lines are judged one by one: walls of symbols or exclamation marks, menus, boilerplate notices and
stuttering lines are removed. A document that loses too much of its text that way, is very short, or
repeats itself is rejected as a whole.

Menus are bars between words, or several very short lines in a row without the end of a sentence. Notices
are learned from the corpus, in any language: short lines that many documents have in different places.
Copies of a document don't make its lines notices, as these have the same neighbours in all of them.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakespark.llm.texts import arrow_schema, as_bytes, id_and_text, map_texts, materialize, slices

SPACES = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
_CONTINUATION = bytes(range(0x80, 0xC0))
#: Ends of sentences, also those of East Asian and Indic scripts.
SENTENCE_END = tuple(c.encode() for c in ".!?…:;,。！？।\"'”»)")
#: Notices that are known from the start.
BOILERPLATE = re.compile(
    rb"all rights reserved|terms of (?:use|service)|privacy policy|cookie policy|(?:accept|use) (?:all )?cookies"
    rb"|enable javascript|click here|sign up for|subscribe to our|skip to (?:main )?content"
)


@dataclass(frozen=True)
class Rules:
    """Limits of the line and document rules; shares are between 0 and 1."""

    max_marks_per_word: float = 0.5  # symbols and exclamation marks
    max_separators_per_word: float = 0.25  # free-standing bars between menu entries
    min_distinct_words: float = 0.25  # of a line with at least `stutter_words` words
    stutter_words: int = 12
    boilerplate_words: int = 20  # longer lines may mention such a notice
    menu_lines: int = 4  # in a row, of at most `menu_words` words each
    menu_words: int = 3
    min_words: int = 50
    max_repeated: float = 0.5
    max_lost: float = 0.4


def line_fails(line: bytes, words: list[bytes], rules: Rules) -> str | None:
    """The name of the rule that a line with words breaks, or None."""
    n = len(words)
    bars = words.count(b"|")
    if n >= 4 and bars > rules.max_separators_per_word * n:
        return "navigation"
    marks = len(line) - len(line.translate(None, SYMBOLS + b"!")) - bars
    if n >= 4 and marks > rules.max_marks_per_word * n:
        return "punctuation"
    if n <= rules.boilerplate_words and BOILERPLATE.search(line.lower()):
        return "boilerplate"
    if n >= rules.stutter_words and len(set(words)) < rules.min_distinct_words * n:
        return "stutter"
    return None


def in_menus(lines: list[list[bytes]], rules: Rules) -> set[int]:
    """Places of those of the lines, given as their words, that are entries of a menu. Empty lines don't end one."""
    found: set[int] = set()
    run: list[int] = []
    for i, words in enumerate([*lines, [b"."]]):
        if not words:
            continue
        if len(words) <= rules.menu_words and not words[-1].endswith(SENTENCE_END):
            run.append(i)
            continue
        if len(run) >= rules.menu_lines:
            found.update(run)
        run = []
    return found


def line_hash(words: list[bytes]) -> int:
    return int.from_bytes(xxhash.xxh3_64_digest(b" ".join(words).lower()), "big", signed=True)


def _with_row(docs: DataFrame) -> DataFrame:
    return id_and_text(docs).withColumn("row", F.xxhash64("doc_id", "text"))


def _short_lines(rows: DataFrame, rules: Rules) -> DataFrame:
    """The lines of at most `boilerplate_words` words in each `row`: hashes of the `line` and of its `place`, which is
    the pair of its neighbours."""
    ddl = "row long, line long, place long"
    schema = arrow_schema(ddl)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found: set[tuple[int, int, int]] = set()
            for i, text in enumerate(as_bytes(part.column("text"))):
                lines = [words for words in map(bytes.split, text.split(b"\n")) if words]
                hashes = [0, *map(line_hash, lines), 0]
                for before, own, after, words in zip(hashes, hashes[1:], hashes[2:], lines):
                    if len(words) <= rules.boilerplate_words:
                        found.add((i, own, hash((before, after))))
            values = np.array(list(found), np.int64).reshape(-1, 3)
            columns = part.column("row").to_numpy()[values[:, 0]], values[:, 1], values[:, 2]
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], schema=schema)

    return rows.select("row", "text").mapInArrow(run, ddl)


def learn_notices(docs: DataFrame, min_places: int = 10, rules: Rules = Rules()) -> DataFrame:
    """The hash, as `line`, of every line that is a notice: these have at most `boilerplate_words` words and `min_places`
    different pairs of neighbours or more, which are at least half as many as their documents."""
    places = _short_lines(_with_row(docs), rules).groupBy("line", "place").count()
    lines = places.groupBy("line").agg(F.count("*").alias("places"), F.sum("count").alias("docs"))
    return materialize(lines.where((F.col("places") >= min_places) & (2 * F.col("places") >= F.col("docs"))).select("line"))


def _with_notices(docs: DataFrame, notices: DataFrame, rules: Rules) -> DataFrame:
    """Documents with the `notices` among their own lines, or null."""
    rows = _with_row(docs)
    found = _short_lines(rows, rules).select("row", "line").join(notices, "line", "left_semi")
    found = materialize(found.groupBy("row").agg(F.collect_set("line").alias("notices")))
    return rows.join(found.hint("shuffle_hash"), "row", "left").select("doc_id", "text", "notices")


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words found twice or more in the text."""
    if len(words) < 4:
        return 0
    names: dict[bytes, int] = {}
    ids = np.fromiter((names.setdefault(w, len(names)) for w in words), np.int64, len(words))
    pairs = np.unique(ids[:-1] * len(names) + ids[1:], return_inverse=True)[1]
    _, window, count = np.unique(pairs[:-1] * len(names) + ids[2:], return_inverse=True, return_counts=True)
    starts = np.flatnonzero(count[window] > 1)
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[starts + shift] = True
    return int(covered.sum())


def judge(text: bytes, rules: Rules, notices: Collection[int] = ()) -> dict:
    """Statistics of a text, the text without failing lines, and whether the document is kept."""
    words = text.split()
    letters = len(text.translate(None, SPACES + _CONTINUATION))
    seen: set[bytes] = set()
    kept, lost, duplicates = [], 0, 0
    lines = text.split(b"\n")
    split = [line.split() for line in lines]
    menus = in_menus(split, rules)
    for i, (line, own) in enumerate(zip(lines, split)):
        if own:
            duplicates += line in seen
            seen.add(line)
            if i in menus or line_fails(line, own, rules) or (notices and len(own) <= rules.boilerplate_words and line_hash(own) in notices):
                lost += len(line.translate(None, SPACES + _CONTINUATION))
                continue
        kept.append(line)
    repeated = repeated_words(words)
    failed = len(words) < rules.min_words or repeated > rules.max_repeated * len(words)
    return {
        "n_words": len(words), "word_chars": letters, "n_symbols": len(text) - len(text.translate(None, SYMBOLS)),
        "n_dup_lines": duplicates, "n_repeat_words": repeated, "base_failed": failed,
        "kept": not failed and lost <= rules.max_lost * letters,
        "lost_chars": lost, "clean_text": b"\n".join(kept).decode("utf-8", "replace"),
    }


COLUMNS = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, lost_chars long"
)


def clean_lines(docs: DataFrame, rules: Rules = Rules(), with_text: bool = True, notices: DataFrame | None = None) -> DataFrame:
    """One row per document: statistics, the verdict and, `with_text`, the text without failing lines. `notices` are
    the lines that `learn_notices` found in this corpus or in another one.

    A null or empty text has no words, so it is not kept. Words are runs of characters other than ASCII
    white space. Rows are judged one by one: repeated rows give repeated results.
    """
    ddl = COLUMNS + (", clean_text string" if with_text else "")
    names = [part.split()[0] for part in ddl.split(",")]

    def process(part: pa.RecordBatch) -> dict:
        own = part.column("notices").to_pylist() if "notices" in part.schema.names else [None] * part.num_rows
        rows = [judge(text, rules, frozenset(lines or ())) for text, lines in zip(as_bytes(part.column("text")), own)]
        return {"doc_id": part.column("doc_id")} | {k: [row[k] for row in rows] for k in names[1:]}

    return map_texts(id_and_text(docs) if notices is None else _with_notices(docs, notices, rules), process, ddl)
