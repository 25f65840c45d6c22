"""Text scores by a bigram model with deleted interpolation.

The probability of a token is a mixture of its frequency after the token before it and its frequency overall.
How much the former counts depends on how often that context was seen: contexts fall into buckets by the
logarithm of their frequency, and each bucket has its own weight. The weights come from
expectation-maximisation on documents deleted from the counts: those that most resemble unseen text.

Counts cover the whole corpus and may be larger than any one machine's memory. The corpus is cut into chunks; a
chunk sends the sorted hashes of its distinct tokens and pairs to the shards that hold them and gets their
counts back in the same order, so that a text is never broken up into rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakespark.llm.hashing import pair_hashes, word_bounds, word_hashes
from quakespark.llm.texts import arrow_schema, as_bytes, id_and_text_columns, materialize, slices

#: Text in a chunk, and text for which a shard holds the counts. Chunks times shards is the number of messages.
CHUNK_BYTES = 8 << 20
SHARD_BYTES = 12 << 20
SMOOTHING = 0.1
#: Stands for the end of a text, and as a context for its beginning.
END = np.uint64(0x5851F42D4C957F2D)
COUNTED, DELETED, SCORED = 0, 1, 2
BINS, LEAST = 1280, -40.0  # ratios of the two frequencies, in sixteenths of a power of two


def _chunks(docs: DataFrame) -> DataFrame:
    """Documents (`doc_id`, `text`, `role`) packed by role: `chunk`, `role`, `doc_ids`, `ends` and `data`."""
    ddl = "chunk long, role int, doc_ids array<long>, ends array<long>, data binary"
    schema = arrow_schema(ddl)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        open_: dict[int, tuple[list, list]] = {}
        packer = zstandard.ZstdCompressor(level=3)

        def close(role: int) -> pa.RecordBatch:
            nonlocal number
            ids, texts = open_.pop(role)
            number += 1
            row = [number, role, ids, np.cumsum([len(t) for t in texts]), packer.compress(b"".join(texts))]
            return pa.RecordBatch.from_arrays([pa.array([value], field.type) for value, field in zip(row, schema)], schema=schema)

        held = dict.fromkeys((COUNTED, DELETED, SCORED), 0)
        for part in slices(batches):
            for doc_id, text, role in zip(part.column("doc_id").to_pylist(), as_bytes(part.column("text")), part.column("role").to_pylist()):
                if held[role] and held[role] + len(text) > CHUNK_BYTES:
                    yield close(role)
                    held[role] = 0
                ids, texts = open_.setdefault(role, ([], []))
                ids.append(doc_id)
                texts.append(text)
                held[role] += len(text) + 1
        for role in list(open_):
            yield close(role)

    return docs.mapInArrow(run, ddl)


@dataclass
class Tokens:
    """The tokens of a chunk: hashes of each and of each with the one before it, and where texts end."""

    token: np.ndarray
    pair: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, data: bytes, ends: list[int]) -> Tokens:
        text = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
        starts, stops, words = word_bounds(text, np.array([0, *ends], np.int64))
        token = np.insert(word_hashes(text, starts, stops), words[1:], END)
        before = np.roll(token, 1)  # the last token is an end, which also begins the first text
        return cls(token, pair_hashes(before, token), words[1:] + np.arange(1, len(words)))


def _bounds(shards: int) -> np.ndarray:
    """The hashes at which shards begin, without the first."""
    return np.array([(i << 64) // shards for i in range(1, shards)], np.uint64)


def _add_up(rows: pd.DataFrame) -> pd.DataFrame:
    """The answers of one shard to the chunks that sent it their hashes, and its summary."""
    hashes = [np.frombuffer(h, np.uint64) for h in rows["hashes"]]
    counts = [np.frombuffer(zstandard.decompress(c), "<u4") for c in rows["counts"]]
    distinct, place = np.unique(np.concatenate(hashes), return_inverse=True)
    role = np.repeat(rows["role"].to_numpy(), [len(h) for h in hashes])
    every = np.concatenate(counts)
    # A chunk's own counts fit 32 bits, totals of a large corpus don't.
    kept, deleted = (np.bincount(place[role == r], every[role == r], len(distinct)).astype("<i8") for r in (COUNTED, DELETED))
    total = kept + deleted
    back, at = [], 0
    for own, of_role in zip(hashes, rows["role"]):
        here = place[at : at + len(own)]
        at += len(own)
        found = np.concatenate([total[here], kept[here]]) if of_role == DELETED else total[here]
        back.append(zstandard.compress(found.tobytes(), 1))
    shard = int(rows["shard"].iloc[0])
    answers = pd.DataFrame({"chunk": rows["chunk"], "shard": shard, "counts": back, "known": 0})
    summary = pd.DataFrame({"chunk": [None], "shard": [shard], "counts": [b""], "known": [int((total > 0).sum())]})
    return pd.concat([answers.astype({"chunk": "Int64"}), summary.astype({"chunk": "Int64"})])


def _counts(chunks: DataFrame, shards: int) -> DataFrame:
    """For each `chunk` and `shard`, `counts` of its distinct hashes in training texts, in their order; in deleted
    chunks followed by the counts without deleted texts. Rows without a chunk hold a shard's number of distinct
    training tokens as `known`. Tokens have even shard numbers, pairs odd ones."""
    ddl = "chunk long, role int, shard int, hashes binary, counts binary"
    schema = arrow_schema(ddl)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                tokens = Tokens.of(row["data"], row["ends"])
                for kind, hashes in enumerate((tokens.token, tokens.pair)):
                    distinct, count = np.unique(hashes, return_counts=True)
                    cuts = np.searchsorted(distinct, _bounds(shards))
                    own = [(h.tobytes(), zstandard.compress(c.astype("<u4").tobytes(), 1)) for h, c in zip(np.split(distinct, cuts), np.split(count, cuts))]
                    yield pa.RecordBatch.from_pydict({
                        "chunk": [row["chunk"]] * shards, "role": [row["role"]] * shards, "shard": range(kind, 2 * shards, 2),
                        "hashes": [o[0] for o in own], "counts": [o[1] for o in own],
                    }, schema=schema)

    return chunks.mapInArrow(send, ddl).groupBy("shard").applyInPandas(_add_up, "chunk long, shard int, counts binary, known long")


@dataclass(frozen=True)
class Model:
    """Number of training tokens and of distinct ones, and the weight of pairs for each context bucket."""

    tokens: int
    known: int
    weights: np.ndarray

    def overall(self, count: np.ndarray) -> np.ndarray:
        return (count + SMOOTHING) / (self.tokens + SMOOTHING * (self.known + 1))


def bucket(context: np.ndarray) -> np.ndarray:
    """0 for a context never seen, then one bucket for each power of two."""
    return np.frexp(context.astype(float))[1]


def _answered(row: dict, kinds: int = 1) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per token of a chunk its count, that of its context, that of both together, and where texts end. With two
    `kinds`, first by all training texts, then without deleted ones."""
    tokens = Tokens.of(row["data"], row["ends"])
    found = []
    for kind, hashes in enumerate((tokens.token, tokens.pair)):
        place = np.unique(hashes, return_inverse=True)[1]
        parts = [np.frombuffer(zstandard.decompress(a["counts"]), "<i8") for a in row["answers"] if a["shard"] % 2 == kind]
        found.append([np.concatenate([p.reshape(kinds, -1)[k] for p in parts])[place] for k in range(kinds)])
    for token, pair in zip(*found):
        yield token, np.roll(token, 1), pair, tokens.ends


def _map_chunks(rows: DataFrame, process: Callable[[dict], dict], ddl: str) -> DataFrame:
    schema = arrow_schema(ddl)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield pa.RecordBatch.from_pydict(process(batch.slice(i, 1).to_pylist()[0]), schema=schema)

    return rows.mapInArrow(run, ddl)


def learn_weights(found: np.ndarray, rounds: int = 200) -> np.ndarray:
    """The weight of pairs per context bucket, by expectation-maximisation on `found`: how many deleted tokens
    there are by bucket and by ratio of the two frequencies. Unseen contexts have weight 0."""
    ratio = np.exp2(LEAST + (np.arange(BINS) + 0.5) / 16)
    ratio[0] = 0  # the pair was never seen
    weights = np.full(len(found), 0.5)
    weights[0] = 0
    for _ in range(rounds):
        share = weights[:, None] * ratio / (weights[:, None] * ratio + 1 - weights[:, None])
        # One virtual token for and against keeps weights inside (0, 1) where little was seen.
        weights = ((share * found).sum(axis=1) + 1) / (found.sum(axis=1) + 2)
        weights[0] = 0
    return weights


def score_texts(docs: DataFrame, role: Column) -> DataFrame:
    """Score all documents; `role` is COUNTED, DELETED (counted too, and used to learn the weights) or SCORED.

    Returns `doc_id`, `held_out` (role SCORED), `n_tokens`, `n_known` (tokens seen in training), `train_tokens`,
    `base_score` (by smoothed overall frequencies) and `score` (by the mixture), both log10 of a probability. A
    null or empty text has one token, its end. Each row is a text of its own, repeated or not.
    """
    chunks = materialize(_chunks(docs.select(*id_and_text_columns(), role.cast("int").alias("role"))))
    size = chunks.agg(F.sum(F.element_at("ends", -1)), F.sum(F.when(F.col("role") != SCORED, F.size("ends")))).first()
    shards = int(size[0] or 0) // SHARD_BYTES + 1
    counts = materialize(_counts(chunks, shards))
    known = counts.where("chunk IS NULL AND shard % 2 = 0").agg(F.sum("known")).first()[0] or 0
    answers = counts.where("chunk IS NOT NULL").groupBy("chunk").agg(F.sort_array(F.collect_list(F.struct("shard", "counts"))).alias("answers"))
    answered = chunks.join(answers, "chunk")

    def ratios(row: dict) -> dict:
        """Deleted tokens by context bucket and ratio, from counts without them; and their number."""
        _, (token, context, pair, _) = _answered(row, 2)
        of_pair, overall = pair / np.maximum(context, 1), token + SMOOTHING
        place = np.where(pair > 0, np.clip((np.log2(np.maximum(of_pair, 1e-12) / overall) - LEAST) * 16, 1, BINS - 1), 0)
        cell, count = np.unique(bucket(context) * BINS + place.astype(np.int64), return_counts=True)
        return {"cell": cell, "count": count}

    def lengths(row: dict) -> dict:
        return {"tokens": [len(Tokens.of(row["data"], row["ends"]).token)]}

    total = _map_chunks(chunks.where(F.col("role") != SCORED), lengths, "tokens long").agg(F.sum("tokens")).first()[0] or 0
    deleted = answered.where(F.col("role") == DELETED)
    table = np.zeros((64, BINS))
    for row in _map_chunks(deleted, ratios, "cell long, count long").groupBy("cell").agg(F.sum("count").alias("count")).collect():
        # Ratios were taken against counts; dividing by all tokens makes those frequencies.
        cell, place = divmod(row.cell, BINS)
        shifted = min(BINS - 1, place + round(16 * np.log2(total + SMOOTHING * (known + 1)))) if place else 0
        table[cell, shifted] += row["count"]
    model = Model(total, known, learn_weights(table))

    def scores(row: dict) -> dict:
        token, context, pair, ends = next(_answered(row, 2 if row["role"] == DELETED else 1))
        base = model.overall(token)
        weight = model.weights[bucket(context)]
        mixed = weight * pair / np.maximum(context, 1) + (1 - weight) * base
        starts = np.append(0, ends[:-1])
        n = len(ends)
        return {
            "doc_id": row["doc_ids"], "held_out": [row["role"] == SCORED] * n, "n_tokens": ends - starts,
            "n_known": np.add.reduceat((token > 0).astype(np.int64), starts), "train_tokens": [total] * n,
            "base_score": np.add.reduceat(np.log10(base), starts), "score": np.add.reduceat(np.log10(mixed), starts),
        }

    ddl = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return _map_chunks(answered, scores, ddl)
