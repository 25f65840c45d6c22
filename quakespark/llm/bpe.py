"""Byte-pair encoding and decoding with a word-end vocabulary and a compiled lexicon.

Texts are normalised (NFC, lower case) and split into words, numbers and runs of other characters. The
corpus's frequent words are encoded once and compiled into a minimal acyclic transducer, which executors map
into memory. Words that it lacks are merged pair by pair, with the same result, and many of them at once.
"""

from __future__ import annotations

import json
import os
import tempfile
import unicodedata
import uuid
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakespark.llm.automaton import Transducer, write
from quakespark.llm.packing import byte_alphabet
from quakespark.llm.texts import arrow_schema, as_bytes, flat, id_and_text, materialize, slices

WORD_END = "</w>"
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
WHITE_SPACE = regex.compile(r"\p{White_Space}+")
#: Characters at which str.split() splits although they are no white space.
SEPARATORS = ("\x1c", "\x1d", "\x1e", "\x1f")
#: Words in the lexicon, and words that a process remembers. Both change only the speed.
LEXICON_WORDS = 50_000
REMEMBERED_WORDS = 250_000
LONG_PIECE = 200
#: Fewer pieces than this are merged one by one.
FEW_PIECES = 50
SLICE = 2 << 20


_NO_RANK = 2**31 - 1


class Vocabulary:
    """Merges and tokens of a BPE vocabulary with word ends, from the text of its JSON file."""

    def __init__(self, content: str):
        model = json.loads(content)
        self.ids = model["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.tokens = {i: t for t, i in (self.ids | self.special).items()}
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(model["model"]["merges"])}
        self.letters = {byte: letter for letter, byte in byte_alphabet().items()}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        # The same merges as arrays: pairs of ids in order, the rank of each, and the id that each rank makes.
        merges = [(self.ids[a] << 32 | self.ids[b], rank, self.ids[a + b]) for (a, b), rank in self.ranks.items()]
        pairs, ranks, made = np.array(merges, np.int64).reshape(-1, 3).T
        order = np.argsort(pairs)
        self.pairs, self.pair_ranks = np.append(pairs[order], -1), np.append(ranks[order], _NO_RANK)
        self.made = np.zeros(ranks.max(initial=0) + 1, np.int64)
        self.made[ranks] = made
        self.inner, self.final = (np.array([self.ids.get(self.letters[b] + end, 0) for b in range(256)]) for end in ("", WORD_END))

    def merge(self, piece: bytes) -> list[int]:
        """Ids of one piece: its bytes, with the pair of the lowest rank merged again and again."""
        parts = [self.letters[b] for b in piece]
        parts[-1] += WORD_END
        if len(parts) > LONG_PIECE:
            return [self.ids[part] for part in self._merge_long(parts)]
        rank, unknown = self.ranks.get, len(self.ranks)
        ranks = [rank(pair, unknown) for pair in zip(parts, parts[1:])]
        while ranks and (least := min(ranks)) < unknown:
            i = ranks.index(least)
            parts[i] += parts.pop(i + 1)
            del ranks[i]
            if i:
                ranks[i - 1] = rank((parts[i - 1], parts[i]), unknown)
            if i < len(ranks):
                ranks[i] = rank((parts[i], parts[i + 1]), unknown)
        return [self.ids[part] for part in parts]

    def _merge_long(self, parts: list[str]) -> list[str]:
        """The same for a long piece: all occurrences of a pair at once, as what a merge makes only ever takes
        part in merges of a higher rank."""
        while pair := min((p for p in set(zip(parts, parts[1:])) if p in self.ranks), key=self.ranks.__getitem__, default=None):
            merged, i = [], 0
            while i < len(parts):
                whole = parts[i] == pair[0] and i + 1 < len(parts) and parts[i + 1] == pair[1]
                merged.append(pair[0] + pair[1] if whole else parts[i])
                i += 1 + whole
            parts = merged
        return parts

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of pairs of ids, `_NO_RANK` for those that are never merged."""
        pairs = left << 32 | right
        at = np.searchsorted(self.pairs[:-1], pairs)
        return np.where(self.pairs[at] == pairs, self.pair_ranks[at], _NO_RANK)

    def merge_all(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of many pieces (32 bits each). In every round, each piece has its first pair of the lowest rank merged."""
        found = {i: array("I", self.merge(piece)).tobytes() for i, piece in enumerate(pieces) if len(piece) > LONG_PIECE}
        short = [i for i in range(len(pieces)) if i not in found]
        sizes = np.array([len(pieces[i]) for i in short], np.int64)
        data = np.frombuffer(b"".join(pieces[i] for i in short), np.uint8)
        ids, owner = self.inner[data], np.repeat(np.array(short, np.int64), sizes)
        last = np.cumsum(sizes) - 1
        ids[last] = self.final[data[last]]
        rank = np.full(len(ids), _NO_RANK, np.int64)
        rank[:-1] = np.where(owner[1:] == owner[:-1], self._rank(ids[:-1], ids[1:]), _NO_RANK)
        while len(ids):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            least = np.minimum.reduceat(rank << 32 | np.arange(len(ids)), starts)
            done = least >> 32 == _NO_RANK
            if done.any():
                raw, ends = ids.astype("<u4").tobytes(), np.append(starts[1:], len(ids))
                for i, start, end in zip(owner[starts[done]].tolist(), (4 * starts[done]).tolist(), (4 * ends[done]).tolist()):
                    found[i] = raw[start:end]
                left = np.repeat(~done, ends - starts)
                ids, owner, rank = ids[left], owner[left], rank[left]
                if len(done) - done.sum() < FEW_PIECES:
                    break
                continue
            if len(starts) < FEW_PIECES:
                break
            at = least & (2**32 - 1)
            ids[at] = self.made[least >> 32]
            left = np.ones(len(ids), bool)
            left[at + 1] = False
            ids, owner, rank = ids[left], owner[left], rank[left]
            at -= np.arange(len(at))
            for first in (at[at > 0] - 1, at):
                second = np.minimum(first + 1, len(ids) - 1)
                same = (owner[first] == owner[second]) & (first < second)
                rank[first] = np.where(same, self._rank(ids[first], ids[second]), _NO_RANK)
        return [found[i] if i in found else array("I", self.merge(piece)).tobytes() for i, piece in enumerate(pieces)]


def pieces(word: str) -> list[bytes]:
    """The pieces of a word without white space, normalised."""
    if not word.isascii():
        word = unicodedata.normalize("NFC", word).replace("Σ", "σ")  # lower() knows a final sigma, the vocabulary doesn't
    elif word.isalpha():
        return [word.lower().encode()]
    return [piece.encode() for piece in PIECES.findall(word.lower())]


class Encoder(dict):
    """Words to the bytes of their ids (little-endian, 32 bits); remembers a bounded number of words."""

    def __init__(self, vocabulary: Vocabulary, lexicon: Transducer | None):
        self.vocabulary, self.lexicon = vocabulary, lexicon
        self.special = {token: array("I", [i]).tobytes() for token, i in vocabulary.special.items()}

    def _parts(self, word: str) -> list[str | bytes]:
        """The special tokens in a word, and the pieces of what is between them."""
        if "<" not in word or not self.vocabulary.specials:
            return pieces(word)
        return [p for part in self.vocabulary.specials.split(word) for p in ([part] if part in self.special else pieces(part))]

    def learn(self, words: Iterable[str]) -> None:
        """Encode and remember words, all together."""
        parts = {word: self._parts(word) for word in words}
        known, unknown = dict(self.special), []
        for piece in set(chain.from_iterable(parts.values())).difference(known):
            ids = self.lexicon.get(piece) if self.lexicon else None
            if ids is None:
                unknown.append(piece)
            else:
                known[piece] = ids.tobytes()
        known.update(zip(unknown, self.vocabulary.merge_all(unknown)))
        self.update((word, b"".join(map(known.__getitem__, own))) for word, own in parts.items())

    def encode(self, text: str) -> bytes:
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str]) -> list[bytes]:
        split = [WHITE_SPACE.split(text) if any(c in text for c in SEPARATORS) else text.split() for text in texts]
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self.learn(set(chain.from_iterable(split)).difference(self))
        return [b"".join(map(self.__getitem__, words)) for words in split]


@lru_cache(maxsize=2)
def _encoder(content: str, lexicon: str | None) -> Encoder:
    return Encoder(_vocabulary(content), Transducer(SparkFiles.get(lexicon)) if lexicon else None)


@lru_cache(maxsize=2)
def _vocabulary(content: str) -> Vocabulary:
    return Vocabulary(content)


def word_counts(docs: DataFrame, held: int = 300_000) -> DataFrame:
    """`word` and `count` over all texts. Tasks add up what they read and pass it on whenever they hold
    `held` words."""
    schema = arrow_schema("word binary, count long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for part in slices(batches):
            for text in as_bytes(part.column("text")):
                counts.update(text.split())
            if len(counts) > held:
                yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], schema=schema)
                counts.clear()
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], schema=schema)

    return id_and_text(docs).mapInArrow(run, "word binary, count long").groupBy("word").agg(F.sum("count").alias("count"))


def share_lexicon(docs: DataFrame, vocabulary: str, size: int = LEXICON_WORDS) -> str | None:
    """Compile the pieces of the `size` most frequent words and send the file to all executors, also to those
    that join later. Returns its name there, or None for a corpus without words."""
    counts = materialize(word_counts(docs).where("length(word) < 100"))
    # The lowest frequency, in steps of a tenth, from which on no more than `size` words are left.
    level, words, least = F.floor(F.log("count") * 10), 0, None
    for row in counts.groupBy(level.alias("level")).agg(F.count("*").alias("words")).orderBy(F.desc("level")).collect():
        words += row.words
        if words > size and least is not None:
            break
        least = row.level
    frequent = counts.where(level >= least).limit(size).collect() if least is not None else []
    known = _vocabulary(vocabulary)
    found = {piece for row in frequent for piece in pieces(bytes(row.word).decode("utf-8", "replace"))}
    if not found:
        return None
    path = os.path.join(tempfile.mkdtemp(prefix="lexicon-"), f"{uuid.uuid4().hex}.bin")
    write(path, {piece: known.merge(piece) for piece in found})
    docs.sparkSession.sparkContext.addFile(path)
    return os.path.basename(path)


def encode(docs: DataFrame, vocabulary: str, lexicon: str | None = None) -> DataFrame:
    """`doc_id` and `ids` (little-endian unsigned 32-bit integers) of every text; no ids for a null text or
    one of white space only. `vocabulary` is the text of the JSON file, `lexicon` comes from `share_lexicon`."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # a file of fixed size
    schema = arrow_schema("doc_id long, ids binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value, lexicon)
        for part in slices(batches, limit=SLICE):
            ids = encoder.encode_all([text.decode("utf-8", "replace") for text in as_bytes(part.column("text"))])
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.binary())], schema=schema)

    return id_and_text(docs).mapInArrow(run, "doc_id long, ids binary")


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """`encoded` with the tokens of its `ids`, word ends included, joined by spaces as `decoded`."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)
    schema = arrow_schema("doc_id long, ids binary, decoded string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _vocabulary(shared.value)
        tokens = pa.array([known.tokens.get(i, "") for i in range(max(known.tokens) + 1)])
        for part in slices(batches, "ids", SLICE):
            data, ends = flat(part.column("ids"))
            lists = pa.ListArray.from_arrays(pa.array(ends // 4, pa.int32()), tokens.take(pa.array(data.view("<u4"))))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("ids"), pc.binary_join(lists, " ")], schema=schema)

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, decoded string")
