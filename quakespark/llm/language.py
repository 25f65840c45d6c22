"""Language identification that looks at words first.

A known word counts by its log frequency in each language. An unseen word backs off to its character
n-grams, from the longest to the shortest: the first length of which any n-gram is known decides.
"""

from __future__ import annotations

import math
import pickle
import uuid
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakespark.llm.texts import arrow_schema, as_bytes, id_and_text, id_and_text_columns, map_texts, slices, training_rows

UNDETERMINED = "und"
TRAINING_DOCS = 20_000
LENGTHS = (5, 4, 3, 2, 1)
#: Size of the model: words, and n-grams of all lengths, that it keeps for each language.
WORDS, GRAMS = 30_000, 30_000
REMEMBERED_WORDS = 300_000
LETTER = regex.compile(r"\p{L}")
WORD = regex.compile(r"\p{L}[\p{L}\p{M}'’]*")


def grams(word: str, length: int) -> list[str]:
    """The n-grams of a word with its ends marked; single letters come without the marks."""
    padded = word if length == 1 else f"<{word}>"
    return [padded[i : i + length] for i in range(len(padded) - length + 1)]


class Model(dict):
    """Remembers a row of log frequencies, one per language, for each of the last words seen. `tables` holds
    for whole words under 0, and for n-grams under their length, the row of each in `logs`."""

    def __init__(self, languages: list[str], tables: dict[int, dict[str, int]], logs: np.ndarray):
        self.languages, self.tables, self.logs = languages, tables, logs
        self.rows = np.zeros((REMEMBERED_WORDS + 1, len(languages)))

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = len(self)
        self.rows[self[word]] = sum((self.frequencies(part) for part in WORD.findall(word)), np.zeros(len(self.languages)))
        return self[word]

    def frequencies(self, word: str) -> np.ndarray:
        if (known := self.tables[0].get(word)) is not None:
            return self.logs[known]
        for length in LENGTHS:
            table = self.tables[length]
            if found := [table[g] for g in grams(word, length) if g in table]:
                return self.logs[found].mean(axis=0)
        return np.zeros(len(self.languages))

    def predict(self, text: str) -> tuple[str, float]:
        """The likeliest language and its share of the probability, tempered by the number of words."""
        if not self.languages or not LETTER.search(text):
            return UNDETERMINED, 0.0
        total, size = np.zeros(len(self.languages)), 0
        words = text.lower().split()
        for start in range(0, len(words), REMEMBERED_WORDS // 4):
            if len(self) > REMEMBERED_WORDS * 3 // 4:
                self.clear()  # no row may be replaced before it is added up
            own = words[start : start + REMEMBERED_WORDS // 4]
            total += self.rows[np.fromiter(map(self.__getitem__, own), np.int64, len(own))].sum(axis=0)
            size += len(own)
        share = np.exp((total - total.max()) / math.sqrt(size))
        best = int(np.argmax(share))
        return self.languages[best], float(share[best] / share.sum())


def learn(docs: DataFrame, limit: int = TRAINING_DOCS, words_kept: int = WORDS, grams_kept: int = GRAMS) -> Model:
    """A model from `text` and `lang` of at most `limit` documents that have both.

    It keeps the `words_kept` most frequent words and the `grams_kept` most frequent n-grams of each language, which
    bounds what every executor holds. Rarer words are scored by their n-grams."""
    labelled = docs.where("lang IS NOT NULL AND text IS NOT NULL")
    chosen = training_rows(labelled.select(F.col("doc_id").cast("long").alias("doc_id")).distinct(), limit)
    sample = labelled.select(*id_and_text_columns(), "lang").join(chosen, "doc_id")
    ddl = "lang string, unit int, gram string, count long"
    schema = arrow_schema(ddl)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words: dict[str, Counter[str]] = defaultdict(Counter)
            for lang, text in zip(part.column("lang").to_pylist(), as_bytes(part.column("text"))):
                words[lang].update(WORD.findall(text.decode("utf-8", "replace").lower()))
            counts: Counter[tuple[str, int, str]] = Counter()
            for lang, own in words.items():
                for word, n in own.items():
                    counts[lang, 0, word] += n
                    for length in LENGTHS:
                        for gram in grams(word, length):
                            counts[lang, length, gram] += n
            columns = list(zip(*counts)) or [[], [], []]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip([*columns, counts.values()], schema)], schema=schema)

    counts = sample.mapInArrow(run, ddl).groupBy("lang", "unit", "gram").agg(F.sum("count").alias("count")).persist()
    totals = {(r.lang, r.unit): r.total for r in counts.groupBy("lang", "unit").agg(F.sum("count").alias("total")).collect()}
    languages = sorted({lang for lang, _ in totals})
    # The most frequent units of each language, so that the model's size is bounded.
    kept = None
    for lang in languages:
        for units, size in (("unit = 0", words_kept), ("unit > 0", grams_kept)):
            top = counts.where((F.col("lang") == lang) & F.expr(units) & (F.col("count") > 1)).orderBy(F.desc("count"), "unit", "gram").limit(size)
            kept = top if kept is None else kept.unionByName(top)
    tables: dict[int, dict[str, int]] = {unit: {} for unit in (0, *LENGTHS)}
    sizes = np.array([[totals.get((lang, unit), 0) + 1 for lang in languages] for unit in range(max(LENGTHS) + 1)], float)
    top = kept.toPandas() if kept is not None else None
    counts.unpersist()
    if top is None or not len(top):
        return Model([], tables, np.zeros((0, 0)))
    found, rows = np.unique(pd.util.hash_array(top["gram"].to_numpy()) ^ top["unit"].to_numpy().astype(np.uint64), return_inverse=True)
    logs = np.zeros((len(found), len(languages)))
    logs[rows, np.searchsorted(languages, top["lang"])] = top["count"]
    units = np.zeros(len(found), int)
    units[rows] = top["unit"]
    for unit in tables:
        own = (top["unit"] == unit).to_numpy()
        tables[unit] = dict(zip(top["gram"][own], rows[own].tolist()))
    return Model(languages, tables, np.log((logs + 0.5) / sizes[units]))


#: The model that this process loaded last, by its name.
_loaded: dict[str, Model] = {}


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """`doc_id`, `lang_pred` and `score` (0 to 1) of every document. A text that is null or has no letter is
    `und` with score 0, as is every text if nothing was learned. Of equally likely languages the first by name is
    taken; repeated rows get the same result."""
    data = docs.sparkSession.sparkContext.broadcast(pickle.dumps((model.languages, model.tables, model.logs)))
    name = uuid.uuid4().hex

    def process(part: pa.RecordBatch) -> dict:
        if name not in _loaded:
            _loaded.clear()
            _loaded[name] = Model(*pickle.loads(data.value))
        found = [_loaded[name].predict(text.decode("utf-8", "replace")) for text in as_bytes(part.column("text"))]
        return {"doc_id": part.column("doc_id"), "lang_pred": [f[0] for f in found], "score": [f[1] for f in found]}

    return map_texts(id_and_text(docs), process, "doc_id long, lang_pred string, score double")
