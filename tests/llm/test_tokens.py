"""Encoding, decoding and packing against the tokenizers library."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from quakespark.llm import automaton, bpe, packing
from quakespark.llm.jobs import tokenizer_file


def ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def words():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_pieces_merge_alike_alone_and_together():
    vocabulary = bpe.Vocabulary(tokenizer_file("word_bpe_49k.json"))
    rng = random.Random(6)
    found = ["".join(rng.choices("aabeeinorstthéß漢", k=rng.choice([1, 2, 5, 9, 30, 250]))).encode() for _ in range(500)]
    for count in (0, 1, 500):
        assert [np.frombuffer(i, "<u4").tolist() for i in vocabulary.merge_all(found[:count])] == [vocabulary.merge(p) for p in found[:count]]


def test_random_texts_encode_alike(words):
    encoder = bpe.Encoder(bpe.Vocabulary(tokenizer_file("word_bpe_49k.json")), None)
    rng = random.Random(5)
    letters = "aAbBéÉ'srtvemld 0١²\n\t\x1c\x85 ΣσςİIǅ!?.<|>é́ȩﬁ漢字😀\x00ÅK"
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 30))) for _ in range(3000)]
    texts += ["a" * 1000, "th" * 700 + "<|startoftext|>x", "ⅷ" * 300]
    for text in texts:
        assert list(memoryview(encoder.encode(text)).cast("I")) == ids(words, text), repr(text)


def test_round_trip_over_a_corpus(docs, rows, words):
    vocabulary = tokenizer_file("word_bpe_49k.json")
    encoded = bpe.encode(docs, vocabulary, bpe.share_lexicon(docs, vocabulary, size=200))
    got = Counter((r.doc_id, bytes(r.ids), r.decoded) for r in bpe.decode(encoded, vocabulary).collect())
    want = Counter()
    for doc_id, text in rows:
        own = ids(words, text)
        want[doc_id, np.array(own, "<u4").tobytes(), words.decode(own, skip_special_tokens=False)] += 1
    assert got == want


def test_corpus_without_words(no_docs):
    vocabulary = tokenizer_file("word_bpe_49k.json")
    assert bpe.share_lexicon(no_docs, vocabulary) is None
    assert bpe.decode(bpe.encode(no_docs, vocabulary), vocabulary).count() == 0


def test_transducer(tmp_path):
    rng = random.Random(2)
    outputs = {bytes(rng.choices(b"abcd\xff", k=rng.randint(1, 7))): [rng.randrange(100) for _ in range(rng.randrange(4))] for _ in range(800)}
    automaton.write(str(tmp_path / "words"), outputs)
    found = automaton.Transducer(str(tmp_path / "words"))
    for word, output in outputs.items():
        assert list(found.get(word)) == output
    others = {bytes(rng.choices(b"abcde\xff", k=rng.randint(0, 8))) for _ in range(800)} - outputs.keys()
    assert all(found.get(word) is None for word in others)


@pytest.mark.parametrize("capacity", [64, 1024])
def test_packing_places_every_token_once_without_padding(docs, rows, capacity):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.pack(docs, tokenizer_file("byte_bpe_50k.json"), capacity).collect()
    sequences, parts = defaultdict(list), Counter()
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
        parts[piece.doc_id, piece.start, piece.length, piece.ids_crc32, piece.doc_tokens] += 1
    for own in sequences.values():
        ends = np.cumsum([length for _, length in sorted(own)])
        assert [offset for offset, _ in sorted(own)] == [0, *ends[:-1]]
        assert ends[-1] <= capacity and ends[-1] & (ends[-1] - 1) == 0
    want = Counter()
    for doc_id, text in rows:
        own, start = np.array([*ids(tokenizer, text), 0], "<u4"), 0
        for length in packing.cut(len(own), capacity):
            want[doc_id, start, length, zlib.crc32(own[start : start + length].tobytes()), len(own)] += 1
            start += length
        assert start == len(own)
    assert parts == want


def test_packing_nothing(no_docs):
    assert packing.pack(no_docs, tokenizer_file("byte_bpe_50k.json")).count() == 0
