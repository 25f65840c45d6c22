"""Toxicity by a weighted lexicon.

Texts are folded first: look-alike letters and digits used as letters become the letter they stand for,
accents go, and punctuation becomes a space. Lexicon entries are beginnings of words that occur mostly in
toxic documents, weighted by their log odds. One Aho-Corasick pass finds them; a match inside an exception
phrase, known from clean documents, doesn't count. The sum of weights is divided by the text's length.
"""

from __future__ import annotations

import math
import pickle
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakespark.llm.texts import arrow_schema, as_bytes, id_and_text_columns, map_texts, slices, training_rows, with_rest

TRAINING_DOCS = 20_000
#: Toxic documents that an entry must occur in.
LEAST_DOCS = 3
PREFIXES = range(3, 8)
#: Cyrillic and Greek letters, digits and signs that are written for the Latin letter in the second row.
HOMOGLYPHS = str.maketrans("аеорсухіѕјԁһαερονικτυ013457@$", "aeopcyxisjdhaeponiktuoieastas")
_BLANKS = str.maketrans({c: " " for c in "\t\n\r\x0b\x0c!\"#%&'()*+,-./:;<=>?[\\]^_`{|}~"})
_FOLDED = HOMOGLYPHS | _BLANKS


def fold_text(text: str) -> str:
    """The text as the lexicon sees it, with a space at both ends."""
    text = text.lower()
    if not text.isascii():
        text = "".join(c for c in unicodedata.normalize("NFKD", text) if not "\u0300" <= c <= "\u036f")
    return f" {text.translate(_FOLDED)} "


@dataclass
class Lexicon:
    """Weights of entries (a space and the beginning of a word) and phrases in which they are harmless. A text
    whose weight per `word_scale` words equals `half` scores 0.5."""

    weights: dict[str, float]
    exceptions: set[str] = field(default_factory=set)
    half: float = 1.0
    word_scale: float = 100.0

    def __post_init__(self) -> None:
        self.finder = ahocorasick.Automaton()
        for entry in self.weights:
            self.finder.add_word(entry, len(entry))
        if self.weights:
            self.finder.make_automaton()

    def matches(self, folded: str) -> Iterator[tuple[str, str]]:
        """Each entry found, with the phrase of its word and the next one. Of entries that begin at the same
        place, the shortest counts."""
        if not self.weights:
            return
        last = -1
        for end, length in self.finder.iter(folded):
            start = end + 1 - length
            if start == last:
                continue
            last = start
            words = folded[start + 1 : start + 80].split(" ", 1)
            yield folded[start : end + 1], f"{words[0]} {words[1].split(' ', 1)[0] if len(words) > 1 else ''}"

    def density(self, text: str) -> float:
        """Weight found in a text for every `word_scale` words, short texts taken as half as long as that."""
        folded = fold_text(text)
        found = sum(self.weights[entry] for entry, phrase in self.matches(folded) if phrase not in self.exceptions)
        return found and found / max(0.5, len(folded.split()) / self.word_scale)

    def score(self, text: str) -> float:
        density = self.density(text)
        return density / (density + self.half)


def _entries(folded: str) -> set[str]:
    words = {word for word in folded.split() if len(word) >= PREFIXES[0]}
    return {f" {word[:n]}" for word in words for n in PREFIXES if len(word) >= n}


def learn(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCS) -> Lexicon:
    """A lexicon from `labels` (`doc_id`, `toxic` 0 or 1) of at most `limit` documents. Without toxic examples
    it is empty, and every text scores 0."""
    chosen = training_rows(labels.where("toxic IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "toxic").distinct(), limit)
    sample = docs.select(*id_and_text_columns()).join(chosen, "doc_id").select("doc_id", "text", F.col("toxic").cast("int").alias("toxic"))
    schema = arrow_schema("entry string, toxic long, clean long")

    def counted(found: Iterator[tuple[int, set[str]]]) -> pa.RecordBatch:
        by_label = (Counter(), Counter())
        for toxic, entries in found:
            by_label[toxic].update(entries)
        keys = list(by_label[0] | by_label[1])
        return pa.RecordBatch.from_pydict({"entry": keys, "toxic": [by_label[1][k] for k in keys], "clean": [by_label[0][k] for k in keys]}, schema=schema)

    def texts(part: pa.RecordBatch) -> Iterator[tuple[int, str]]:
        return zip(part.column("toxic").to_pylist(), (fold_text(t.decode("utf-8", "replace")) for t in as_bytes(part.column("text"))))

    def totals(found: DataFrame) -> DataFrame:
        return found.groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            yield counted((toxic, _entries(text) | {""}) for toxic, text in texts(part))

    counts = totals(sample.mapInArrow(entries, "entry string, toxic long, clean long")).persist()
    size = counts.where("entry = ''").first()
    if not size or not size.toxic:
        counts.unpersist()
        return Lexicon({})
    odds = F.log((F.col("toxic") + 0.5) / (size.toxic + 1)) - F.log((F.col("clean") + 0.5) / (size.clean + 1))
    frequent = counts.where((F.col("entry") != "") & (F.col("toxic") >= LEAST_DOCS)).withColumn("weight", odds)
    # Ten times likelier in toxic texts, by the estimate less one standard error.
    sure = F.col("weight") - F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5)) > math.log(10)
    best = frequent.where(sure).collect()  # no more than `limit` documents hold
    counts.unpersist()
    weights: dict[str, float] = {}
    for row in sorted(best, key=lambda r: (len(r.entry), r.entry)):
        # A longer beginning adds nothing to a shorter one that is as telling.
        if not any(row.entry[:n] in weights for n in range(2, len(row.entry))):
            weights[row.entry] = row.weight
    lexicon = Lexicon(weights)

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            yield counted((toxic, {phrase for _, phrase in lexicon.matches(text)}) for toxic, text in texts(part))

    harmless = totals(sample.mapInArrow(phrases, "entry string, toxic long, clean long")).where("clean >= 3 AND clean > 4 * toxic")
    lexicon.exceptions = {row.entry for row in harmless.collect()}

    def densities(part: pa.RecordBatch) -> dict:
        return {"toxic": part.column("toxic"), "density": [lexicon.density(t.decode("utf-8", "replace")) for t in as_bytes(part.column("text"))]}

    rows = map_texts(sample, densities, "toxic int, density double").collect()  # two numbers for each of `limit` documents
    density, toxic = np.array([r.density for r in rows]), np.array([r.toxic for r in rows])
    order = np.argsort(-density)
    density, hits = density[order], np.cumsum(toxic[order])
    f1 = 2 * hits / (np.arange(1, len(hits) + 1) + toxic.sum())
    f1[density <= 0] = 0
    best_at = int(np.argmax(f1))
    below = density[best_at + 1] if best_at + 1 < len(density) else 0.0
    lexicon.half = float(max((density[best_at] + below) / 2, 1e-9))
    return lexicon


def score(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Documents as `doc_id`, `text`, `rest` (all other columns) and `score`, from 0 to 1. A null or empty text
    scores 0; repeated rows score alike."""
    data = docs.sparkSession.sparkContext.broadcast(pickle.dumps((lexicon.weights, lexicon.exceptions, lexicon.half)))
    rows = with_rest(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Lexicon(*pickle.loads(data.value))
        for part in slices(batches):
            scores = [own.score(t.decode("utf-8", "replace")) for t in as_bytes(part.column("text"))]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores, pa.float64())], [*part.schema.names, "score"])

    return rows.mapInArrow(run, rows.withColumn("score", F.lit(0.0)).schema)
