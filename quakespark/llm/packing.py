"""Harmonic packing of tokenised documents into training sequences without padding.

A sequence holds `capacity` tokens. Pieces belong to reciprocal-capacity classes: a piece of class k has
exactly capacity / k tokens, for k = 1, 2, 4, ..., and k of them fill a sequence. A document is cut into
as many full sequences as it has and then one piece for each binary digit of the rest, largest first.
Every partition fills the bins of each class on its own, so packing needs no shuffle. What is left in the
open bins when a partition ends is closed in groups of 1, 2, 4, ... pieces: these are shorter sequences
whose length is a power of two, which need no padding either.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

from quakespark.llm.texts import arrow_schema, as_bytes, id_and_text, slices

CAPACITY = 1024
END_OF_TEXT = 0
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
COLUMNS = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def byte_alphabet() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves, the others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(maxsize=2)
def byte_bpe(vocabulary: str) -> tiktoken.Encoding:
    """The encoder of a byte-level BPE vocabulary whose ids follow the order of its merges."""
    content = json.loads(vocabulary)
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    alphabet = byte_alphabet()
    ranks = {bytes(alphabet[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def cut(length: int, capacity: int = CAPACITY) -> list[int]:
    """Piece lengths of a document: full sequences, then the powers of two that make up the rest."""
    rest = length % capacity
    return [capacity] * (length // capacity) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


class Bins:
    """The open bins of one partition. Sequence ids are unique across partitions and repeat on a retry."""

    def __init__(self, partition: int, capacity: int = CAPACITY):
        self.next_id = partition << 36
        self.capacity = capacity
        self.open: dict[int, list[tuple]] = {}

    def add(self, piece: tuple, length: int) -> list[tuple]:
        """Put a piece into its class's bin; returns the placed pieces if that fills the bin."""
        held = self.open.setdefault(length, [])
        held.append(piece)
        return self._close(length, self.capacity // length) if len(held) * length == self.capacity else []

    def _close(self, length: int, count: int) -> list[tuple]:
        held = self.open[length]
        placed = [(*piece, self.next_id, i * length) for i, piece in enumerate(held[:count])]
        del held[:count]
        self.next_id += 1
        return placed

    def rest(self) -> Iterator[tuple]:
        """Close the open bins as sequences of a power-of-two length."""
        for length, held in sorted(self.open.items()):
            while held:
                yield from self._close(length, 1 << (len(held).bit_length() - 1))


def pack(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """Encode documents with a byte-level BPE vocabulary (the text of its JSON file), end each with id 0 and
    pack them. One row per piece: where it starts in its document and in its sequence, and a CRC-32 of its
    ids. `capacity` is a power of two. A null or empty text is a document of one token; repeated rows are
    packed as often as they occur.
    """
    if capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")
    schema = arrow_schema(COLUMNS)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # a file of fixed size

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [[]] * len(schema)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_bpe(shared.value)
        bins = Bins(TaskContext.get().partitionId(), capacity)
        for part in slices(batches):
            placed = []
            for doc_id, text in zip(part.column("doc_id").to_pylist(), as_bytes(part.column("text"))):
                ids = np.append(encoding.encode_to_numpy(text.decode("utf-8", "replace"), allowed_special="all"), END_OF_TEXT)
                data, start = memoryview(ids.astype("<u4").tobytes()), 0
                for length in cut(len(ids), capacity):
                    crc = zlib.crc32(data[4 * start : 4 * (start + length)])
                    placed += bins.add((doc_id, start, length, crc, len(ids)), length)
                    start += length
            yield batch(placed)
        yield batch(list(bins.rest()))

    return id_and_text(docs).mapInArrow(run, COLUMNS)
