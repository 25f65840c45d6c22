"""The five stages over a small corpus with odd rows."""

from __future__ import annotations

import random

import corpus_pipeline
from quakespark.llm import repeats
from quakespark.llm.texts import materialize
from tests.llm.conftest import corpus, sentence


def test_stages_keep_clean_documents_and_their_columns(spark, tmp_path):
    rows = corpus(seed=8)
    docs = spark.createDataFrame([(*row, "en", "s", len(row[1] or "")) for row in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    docs.selectExpr("doc_id", "1 AS quality", "0 AS toxic").write.parquet(str(tmp_path / "labels.parquet"))
    kept = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.materialize(stage(spark, kept, str(tmp_path)))
        assert kept.columns == docs.columns, name
    assert kept.where("n_chars != char_length(coalesce(text, ''))").isEmpty()
    ids = [r.doc_id for r in kept.where("doc_id IS NOT NULL").collect()]
    assert len(ids) == len(set(ids)) < len({row[0] for row in rows})
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(ids) | {None}


def test_shared_passages_of_over_50_words_go(spark, tmp_path):
    # Invented texts: documents 1 and 2 share 51 short words, 3 and 4 share 50, and 5 and 6 share 450 letters.
    own = [sentence(random.Random(i), 80) for i in range(6)]
    over, under, letters = " ".join(f"w{i}" for i in range(51)), " ".join(f"v{i}" for i in range(50)), "".join(chr(0x4E00 + i) for i in range(150))
    texts = [f"{text} {shared} {text[::-1]}" for text, shared in zip(own, [over, over, under, under, letters, letters])]
    docs = spark.createDataFrame(list(enumerate(texts, 1)), "doc_id long, text string")
    left = {row.doc_id: row.text for row in corpus_pipeline.drop_passages(spark, docs, str(tmp_path)).collect()}
    assert [left[i] for i in (1, 2)] == [f"{text}  {text[::-1]}" for text in own[:2]]
    assert [left[i] for i in (3, 4)] == texts[2:4]
    assert letters[1:-1] not in left[5] + left[6] and all(text[:-1] in left[i] for i, text in enumerate(own[4:], 5))


def test_near_copies_share_shingles_of_five_words(spark, tmp_path):
    # Invented texts: every 30th word differs in document 2, every 60th in document 4. By pairs of words all are near copies.
    first, second = (sentence(random.Random(i), 600).split() for i in (1, 2))
    edited = [[f"new{i}" if i % step == 0 else word for i, word in enumerate(words)] for words, step in ((first, 30), (second, 60))]
    texts = [" ".join(words) for words in (first, edited[0], second, edited[1])]
    docs = spark.createDataFrame(list(enumerate(texts, 1)), "doc_id long, text string")
    assert {row.doc_id for row in corpus_pipeline.drop_near_copies(spark, docs, str(tmp_path)).collect()} == {1, 2, 3}


def _python_steps(plan) -> int:
    """The most Python steps that one task of a plan runs, each of which has a worker process of its own."""
    most = 0

    def walk(node) -> int:
        nonlocal most
        if node.nodeName() == "AdaptiveSparkPlan":
            return walk(node.initialPlan())
        children = node.children()
        below = max((walk(children.apply(i)) for i in range(children.size())), default=0)
        own = below + any(kind in node.nodeName() for kind in ("Python", "Arrow", "Pandas"))
        most = max(most, own)
        return 0 if "Exchange" in node.nodeName() else own

    walk(plan)
    return most


def test_tasks_of_passage_removal_have_one_python_worker(spark, tmp_path, monkeypatch):
    steps = []

    def noted(rows):
        steps.append(_python_steps(rows._jdf.queryExecution().executedPlan()))
        return materialize(rows)

    monkeypatch.setattr(corpus_pipeline, "materialize", noted)
    monkeypatch.setattr(repeats, "materialize", noted)
    docs = materialize(spark.createDataFrame(corpus(seed=3), "doc_id long, text string"))
    noted(corpus_pipeline.drop_passages(spark, docs, str(tmp_path)))
    assert max(steps) == 1
