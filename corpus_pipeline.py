"""From raw documents to packed training sequences, in five stages.

Each stage takes all documents that the one before it kept, and its result is written as a table before the
next one starts. All but the last return the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakespark.llm import jobs, line_dedup, near_dedup, packing, repeats, toxicity
from quakespark.llm.texts import materialize, unpacked


def _documents(rows: DataFrame, like: DataFrame) -> DataFrame:
    """The columns of `like`, with the number of characters of the text as it is now."""
    docs = unpacked(rows, like.columns)
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the lexicon, learned from the labelled ones, doesn't find toxic."""
    return _documents(toxicity.score(docs, jobs.learn_toxicity(spark, folder, docs)).where("score < 0.5"), docs)


def drop_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that three or more of them have; each line stays in one."""
    return _documents(line_dedup.drop_lines(docs, line_dedup.new_index(docs)), docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80 % of its 5-word shingles, once. Rows without an id are all kept."""
    groups = near_dedup.near_groups(docs, width=5).where("kept AND doc_id IS NOT NULL").select("doc_id").distinct()
    kept = docs.join(materialize(groups), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.where("doc_id IS NULL"))


def drop_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of over 50 words that occur elsewhere. Where words are long or not separated, as
    in some languages, passages of 400 bytes go too. Where a cut halves a character, it goes."""
    cut = repeats.remove_repeats(docs, repeats.WORDS, repeats.WORD_CELL, words=True)
    left = materialize(_documents(cut.withColumn("text", F.col("data").cast("string")), docs))
    # Written on its own, so that no task needs two Python workers at once, which then stay in the executor's memory.
    long_words = materialize(left.where(repeats.has_long_words(F.col("text"))))
    return left.where(~repeats.has_long_words(F.col("text"))).unionByName(_drop_long_strings(long_words))


def _drop_long_strings(docs: DataFrame) -> DataFrame:
    cut = repeats.remove_repeats(docs)
    text = F.make_valid_utf8(F.col("data").cast("string"))
    text = F.when(F.col("n_removed") > 0, F.translate(text, "�", "")).otherwise(text)
    return _documents(cut.withColumn("text", text), docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack(docs, jobs.tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_lines),
    ("near-duplicate removal", drop_near_copies),
    ("repeated passages", drop_passages),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the `documents` table of a folder."""
    docs = jobs.read_documents(spark, folder)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder))
    return docs
