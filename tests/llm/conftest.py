"""Small corpora with everything that real ones have: copies, edits, shared lines, odd and missing values."""

from __future__ import annotations

import random

import pytest

#: Columns that an operator might use itself.
SCHEMA = "doc_id long, text string, row string, `key` int, name string, rest int"
_SYLLABLES = "an the or in ti re sh ou ea ble st nd éa ß ñ".split()


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(words))


def corpus(seed: int = 1, size: int = 60) -> list[tuple[int | None, str | None]]:
    """Invented texts: new ones, exact and edited copies, shared lines and passages, and odd rows."""
    rng = random.Random(seed)
    shared = [sentence(rng, 8) for _ in range(4)]
    passage = sentence(rng, 120)
    texts = [sentence(rng, rng.choice([3, 60, 150, 400])) for _ in range(size // 2)]
    while len(texts) < size:
        text = rng.choice(texts)
        words = text.split(" ")
        for _ in range(rng.choice([0, 1, 3, 12])):
            words[rng.randrange(len(words))] = sentence(rng, 1)
        text = " ".join(words)
        text = {0: text.upper(), 1: f"{text}\n  {rng.choice(shared)}\t\n{text[:50]}", 2: text[:200] + passage + text[200:]}.get(rng.randrange(5), text)
        texts.append(text)
    rows: list[tuple[int | None, str | None]] = [(3 * i + 1, text) for i, text in enumerate(texts)]
    odd = [None, "", " \t\n", "a", "a", "\n\n", "É" * 500, "ab " * 400, shared[0], "x" * 30_000, "<|endoftext|> \x1c don't"]
    rows += [(1000 + i, text) for i, text in enumerate(odd)]
    return [*rows, rows[5], rows[5], (None, texts[2]), (None, None)]


@pytest.fixture(scope="session")
def rows():
    return corpus()


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame([(*row, "r", 1, "n", 2) for row in rows], SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
