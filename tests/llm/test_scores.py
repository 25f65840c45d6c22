"""Quality rules, language identification, toxicity and language-model scores."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import zstandard
from pyspark.sql import functions as F

from quakespark.llm import language, language_model, quality, toxicity
from tests.llm.conftest import sentence


def windows(words: list[bytes]) -> int:
    found = Counter(zip(words, words[1:], words[2:]))
    return len({i + k for i in range(len(words) - 2) if found[tuple(words[i : i + 3])] > 1 for k in range(3)})


def test_quality_statistics(docs, rows):
    want = Counter()
    for doc_id, text in rows:
        text = text or ""
        words = text.encode().split()
        lines = [line for line in text.split("\n") if line.encode().split()]
        again = windows(words)
        failed = len(words) < 50 or 100 * again > 50 * len(words)
        letters = sum(len(w.decode()) for w in words)
        want[doc_id, len(words), letters, sum(map(text.count, "#*$%&|<>")), len(lines) - len(set(lines)), again, failed] += 1
    columns = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert Counter(map(tuple, quality.clean_lines(docs).select(*columns).collect())) == want


def test_lines_are_judged_before_documents(spark):
    rng = random.Random(3)
    good = sentence(rng, 80)
    bar, wall = " | ".join(sentence(rng, 40).split()), "!! ".join(sentence(rng, 200).split()) + "!!"
    texts = [good, f"{bar}\n{good}\nAll rights reserved.", f"{good}\n{wall}", wall]
    found = quality.clean_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.kept for r in found] == [True, True, False, False]
    assert [r.clean_text for r in found] == [good, good, good, ""]


def test_menus_and_notices_in_any_language(spark):
    # Invented pages: a menu without bars, a notice in an invented language, and prose of their own.
    rng = random.Random(8)
    menu, notice = "Hjem\nOm oss\n\nKontakt\nLogg inn", "Ala retoj gardataj de la posedanto."
    prose = [f"{sentence(rng, 60)}.\n{sentence(rng, 30)}." for _ in range(40)]
    pages = [f"{menu}\n{text}\n{notice}" for text in prose[:20]] + prose[20:] + [prose[30]] * 30
    docs = spark.createDataFrame(list(enumerate(pages)), "doc_id long, text string")
    found = {r.doc_id: r for r in quality.clean_lines(docs, notices=quality.learn_notices(docs)).collect()}
    assert [found[i].clean_text.strip() for i in range(70)] == prose + [prose[30]] * 30
    assert all(found[i].kept for i in range(70))


def test_any_number_of_notices(spark):
    # Invented notices, each in ten pages of its own, among 1.2 million that no page has.
    rng = random.Random(9)
    notices = [f"{sentence(rng, 5)} {i}" for i in range(30)]
    prose = [sentence(rng, 60) for _ in range(300)]
    docs = spark.createDataFrame([(i, f"{text}\n{notices[i % 30]}") for i, text in enumerate(prose)], "doc_id long, text string")
    learned = quality.learn_notices(docs)
    assert {r.line for r in learned.collect()} == {quality.line_hash(n.encode().split()) for n in notices}
    others = spark.range(1_200_000).select(F.xxhash64("id").alias("line"))
    found = quality.clean_lines(docs, notices=others.unionByName(learned)).orderBy("doc_id").collect()
    assert [r.clean_text for r in found] == prose


#: Invented languages, each with words of its own.
LANGUAGES = {"xa": "lor mip dan tuv keb", "xb": "össa ürin zähl krün", "xc": "quell zorra ñalo pirra"}


def spoken(rng: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(rng.choices(LANGUAGES[lang].split(), k=rng.randint(1, 3))) for _ in range(words)).capitalize()


def test_languages_of_unseen_texts(spark):
    rng = random.Random(4)
    rows = [(i, spoken(rng, lang, 12), lang) for i, lang in enumerate(rng.choices(list(LANGUAGES), k=300))]
    model = language.learn(spark.createDataFrame([*rows[:150], (900, None, "xa"), (901, "text", None)], "doc_id long, text string, lang string"))
    unseen = [*[row[:2] for row in rows[150:]], (902, None), (903, "12 !?"), (904, "")]
    found = {r.doc_id: r for r in language.identify(spark.createDataFrame(unseen, "doc_id long, text string"), model).collect()}
    assert sum(found[i].lang_pred == lang for i, _, lang in rows[150:]) >= 148
    assert {found[i].lang_pred for i in (902, 903, 904)} == {"und"}
    assert all(0 <= r.score <= 1 for r in found.values())


def test_language_without_examples(spark, docs):
    model = language.learn(docs.withColumn("lang", F.lit(None).cast("string")))
    assert {r.lang_pred for r in language.identify(docs, model).collect()} == {"und"}


def test_toxicity_of_unseen_texts(spark):
    """The insults are made up for the test, as are disguised forms of them."""
    rng = random.Random(6)
    insults = ["grobnik", "zlopper", "fremdoz"]

    def text(toxic: bool, disguised: bool = False) -> str:
        words = sentence(rng, rng.randint(20, 90)).split()
        for _ in range(toxic * (1 + len(words) // 30)):
            words.insert(rng.randrange(len(words)), rng.choice(insults))
        joined = " ".join(words)
        return joined.replace("grob", "gr0b").replace("zlo", "zlо").replace("fremdoz", "Frémd0z!") if disguised else joined

    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(400)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    lexicon = toxicity.learn(frame.drop("toxic"), frame.select("doc_id", "toxic"))
    unseen = [(i, text(i % 2 == 0, True)) for i in range(100)] + [(1000, None), (1001, "")]
    found = {r.doc_id: r.score for r in toxicity.score(spark.createDataFrame(unseen, "doc_id long, text string"), lexicon).collect()}
    assert sum((found[i] >= 0.5) == (i % 2 == 0) for i in range(100)) >= 95
    assert found[1000] == found[1001] == 0


def test_exception_phrases_do_not_count():
    lexicon = toxicity.Lexicon({" grob": 3.0}, {"grobnik museum"})
    assert lexicon.score("the Grobnik museum") == 0 < lexicon.score("the grobnik, really")


def test_toxicity_without_examples(docs):
    labels = docs.select("doc_id", F.lit(0).alias("toxic"))
    assert {r.score for r in toxicity.score(docs, toxicity.learn(docs, labels)).collect()} == {0.0}


def test_language_model_scores(monkeypatch, docs, rows):
    role = F.when(F.coalesce("doc_id", F.lit(0)) % 5 == 0, language_model.SCORED).when(F.col("doc_id") % 5 == 1, language_model.DELETED).otherwise(language_model.COUNTED)
    monkeypatch.setattr(language_model, "SHARD_BYTES", 20_000)
    found = language_model.score_texts(docs, role).collect()

    def tokens(text):
        return [*(text or "").encode().lower().split(), 0]

    counts = Counter(token for doc_id, text in rows if (doc_id or 0) % 5 for token in tokens(text))
    total, known = sum(counts.values()), len(counts)
    want = Counter()
    for doc_id, text in rows:
        own = tokens(text)
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (known + 1))) for t in own)
        want[doc_id, (doc_id or 0) % 5 == 0, len(own), sum(counts[t] > 0 for t in own), total, round(base, 5)] += 1
    assert Counter((*r[:5], round(r.base_score, 5)) for r in found) == want
    assert all(math.isfinite(r.score) and r.score < 0 for r in found)


def test_mixture_is_a_distribution_and_its_weights_fit():
    found = np.zeros((64, language_model.BINS))
    found[5, 0], found[5, 1000] = 30, 70  # of 100 tokens after such a context, 70 were far likelier by pairs
    weights = language_model.learn_weights(found)
    assert weights[0] == 0 and weights[5] == pytest.approx(0.7, abs=0.02)


def test_empty_tables(no_docs):
    assert quality.clean_lines(no_docs, notices=quality.learn_notices(no_docs)).count() == 0
    assert toxicity.score(no_docs, toxicity.learn(no_docs, no_docs.select("doc_id", F.lit(1).alias("toxic")))).count() == 0
    assert language.identify(no_docs, language.learn(no_docs.withColumn("lang", F.lit("xa")))).count() == 0
    assert language_model.score_texts(no_docs, F.lit(0)).count() == 0


def test_counts_beyond_32_bits():
    # Made-up messages of two chunks in which one token occurs three billion times each.
    hashes = np.array([5, 9], np.uint64).tobytes()
    counts = zstandard.compress(np.array([3_000_000_000, 1], "<u4").tobytes())
    rows = pd.DataFrame({"chunk": [1, 2], "role": [language_model.COUNTED, language_model.DELETED], "shard": 0, "hashes": [hashes] * 2, "counts": [counts] * 2})
    found = language_model._add_up(rows)
    answers = [np.frombuffer(zstandard.decompress(c), "<i8").tolist() for c in found["counts"][:2]]
    assert answers == [[6_000_000_000, 2], [6_000_000_000, 2, 3_000_000_000, 1]]
    assert found["known"].iloc[-1] == 2
