"""Exact dedup by deterministic block naming.

Texts are cut into blocks of a fixed number of characters, and the distinct blocks are sorted into
integer names. Adjacent names are then named as pairs, level by level, until each document has one
name: documents of one size have the same name exactly if their texts are equal.

A document's first name is its size with a checksum. Where only one document has that name, it already
is an identity, and its text takes no further part; texts that may have an equal are cut and compared.
Everything is a DataFrame expression.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakespark.llm.texts import id_and_text, materialize

BLOCK_CHARS = 16384


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case, all other characters as they are."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _named(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Add `name`, the place of the row's `keys` in sorted order: by checksum, then by the keys themselves, so
    that common beginnings spread over all tasks. Names are materialised, so that losing an executor cannot
    change them."""
    names = rows.select(*keys).distinct().withColumn("checksum_", F.xxhash64(*keys))
    names = names.repartitionByRange("checksum_").sortWithinPartitions("checksum_", *keys).drop("checksum_")
    names = names.withColumn("name", F.monotonically_increasing_id())
    return rows.join(materialize(names), keys)


def block_names(texts: DataFrame, key: list[str], block_chars: int = BLOCK_CHARS) -> DataFrame:
    """`key`, `n_blocks` and `name` of texts (`key`, `text`); equal in both exactly if the texts are."""
    n = F.greatest(F.ceil(F.length("text") / block_chars), F.lit(1)).cast("int")
    starts = F.sequence(F.lit(0), F.col("n_blocks") - 1)
    cut = F.transform(starts, lambda i: F.substring(F.col("text"), i * block_chars + 1, F.lit(block_chars)))
    blocks = texts.withColumn("n_blocks", n).select(*key, "n_blocks", F.posexplode(cut).alias("place", "block"))
    level = materialize(_named(blocks, ["block"]).drop("block").withColumn("left_over", F.col("n_blocks")))
    finished = level.where("left_over = 1")
    while not (level := level.where("left_over > 1")).isEmpty():
        side = lambda k: F.min(F.when(F.col("place") % 2 == k, F.col("name")))
        pairs = level.groupBy(*key, "n_blocks", F.ceil(F.col("left_over") / 2).cast("int").alias("left_over"), F.floor(F.col("place") / 2).cast("int").alias("place"))
        pairs = pairs.agg(side(0).alias("first"), F.coalesce(side(1), F.lit(-1)).alias("second"))
        level = materialize(_named(pairs, ["first", "second"]).drop("first", "second"))
        finished = finished.unionByName(level.where("left_over = 1"))
    return finished.select(*key, "n_blocks", "name")


def exact_groups(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Per document row: `doc_id`, `keep_id` (largest id with an equal text), `group_size` (rows), `kept`
    and `text_sha256`. Texts are equal if they are after lower-casing A-Z.

    A null text counts as empty. Rows without an id stay only if no equal text has one. Repeated rows with
    the id that stays all count as kept.
    """
    texts = id_and_text(docs).withColumn("text", ascii_lower(F.col("text")))
    texts = texts.select("doc_id", F.length("text").alias("size"), F.xxhash64("text").alias("checksum"), "text")
    heads = materialize(texts.select("doc_id", "size", "checksum", F.sha2("text", 256).alias("text_sha256")))
    first_name = ["size", "checksum"]
    shared = materialize(heads.groupBy(*first_name).count().where("count > 1").select(*first_name))
    names = block_names(texts.join(shared, first_name, "left_semi"), ["doc_id", *first_name], block_chars)
    names = names.select(F.col("doc_id").alias("named_id"), F.col("checksum").alias("named_checksum"), "name").distinct()
    same = F.col("doc_id").eqNullSafe(F.col("named_id")) & (F.col("checksum") == F.col("named_checksum"))
    named = materialize(heads.join(names, same, "left").select("doc_id", *first_name, "name", "text_sha256"))

    identity = [*first_name, "name"]
    groups = named.where("name IS NOT NULL").groupBy(*identity).agg(F.max("doc_id").alias("largest"), F.count("*").alias("rows"))
    found = named.join(materialize(groups), identity, "left")
    keep = F.when(F.col("rows").isNull(), F.col("doc_id")).otherwise(F.col("largest"))
    return found.select(
        "doc_id", keep.alias("keep_id"), F.coalesce("rows", F.lit(1)).cast("long").alias("group_size"),
        keep.eqNullSafe(F.col("doc_id")).alias("kept"), "text_sha256",
    )
