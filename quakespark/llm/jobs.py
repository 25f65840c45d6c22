"""Corpus jobs: each applies one operator to the whole `documents` table of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakespark.llm import bpe, exact_dedup, jaccard_join, language, language_model, line_dedup, near_dedup, packing, quality, repeats, search, toxicity, whitening
from quakespark.llm.texts import fold


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer_file(name: str) -> str:
    """The content of a vocabulary file in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Sizes and a digest of each document after all passages of 400 bytes that occur elsewhere are cut out."""
    cleaned = repeats.remove_repeats(read_documents(spark, folder).select("doc_id", "text"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("data", 256).alias("kept_sha256"))


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 per cent of their word pairs; one of each group stays."""
    return near_dedup.near_groups(read_documents(spark, folder))


def encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of each document's BPE ids and of the text decoded from them."""
    docs, vocabulary = read_documents(spark, folder), tokenizer_file("word_bpe_49k.json")
    encoded = bpe.encode(docs, vocabulary, bpe.share_lexicon(docs, vocabulary))
    return bpe.decode(encoded, vocabulary).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequences of at most 1024 tokens: where each piece of each document lies."""
    return packing.pack(read_documents(spark, folder), tokenizer_file("byte_bpe_50k.json"))


def learn_toxicity(spark: SparkSession, folder: str, docs: DataFrame) -> toxicity.Lexicon:
    """The lexicon learned from labelled documents outside the held-out fifth."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return toxicity.learn(docs, labels.where(fold(F.col("doc_id"), 5) != 0))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is, from 0 to 1. One fifth of the documents never serves for learning."""
    docs = read_documents(spark, folder)
    scored = toxicity.score(docs, learn_toxicity(spark, folder, docs))
    return scored.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def predict_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, by a model that one quarter of them never serves to learn."""
    docs = read_documents(spark, folder)
    model = language.learn(docs.where(fold(F.col("doc_id"), 4) != 2))
    found = language.identify(docs, model)
    return found.select("doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), "lang_pred", "score")


def score_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's log probability under a model that one tenth of them never serves to learn."""
    part = fold(F.col("doc_id"), 10)
    role = F.when(part == 0, language_model.SCORED).when(part == 1, language_model.DELETED).otherwise(language_model.COUNTED)
    return language_model.score_texts(read_documents(spark, folder), role)


def drop_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts and a digest of each document after repeated lines are gone from all but one document."""
    docs = read_documents(spark, folder)
    cleaned = line_dedup.drop_lines(docs, line_dedup.new_index(docs))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality statistics of each document and whether it survives line-first cleaning."""
    docs = read_documents(spark, folder)
    return quality.clean_lines(docs, with_text=False, notices=quality.learn_notices(docs))


def find_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, the copy that stays of all texts equal to it but for A-Z in lower case."""
    return exact_dedup.exact_groups(read_documents(spark, folder))


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The eight whitened coordinates of every usable vector of the `embeddings` table."""
    return whitening.whiten(spark.read.parquet(f"{folder}/embeddings.parquet"))


def search_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each item of the `benchmark` table best."""
    return search.rank(read_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def group_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by at least 90 per cent of their runs of three words."""
    return jaccard_join.similar_groups(read_documents(spark, folder))
