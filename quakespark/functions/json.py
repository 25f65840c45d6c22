"""Helpers for log payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Reader options that keep to the JSON grammar.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def utf8(raw: Column | str) -> Column:
    """Binary key or value as UTF-8 text; null stays null."""
    c = F.col(raw) if isinstance(raw, str) else raw
    return c.cast("string")


def is_single_json_value(text: Column | str) -> Column:
    """True when the text is exactly one JSON value of any kind (white space around it allowed).

    Spark's JSON functions are lenient, so three things must hold: the text
    counts as one element of an array, also with another element after it
    (text that closes the array early fails one of the two); it is valid
    UTF-8; and a parser that allows neither single quotes nor ``NaN`` takes
    it as the field of an object.  A null input gives false.
    """
    t = F.col(text) if isinstance(text, str) else text
    alone = F.json_array_length(F.concat(F.lit("["), t, F.lit("]"))) == 1
    followed = F.json_array_length(F.concat(F.lit("["), t, F.lit(",0]"))) == 2
    options = STRICT_JSON | {"columnNameOfCorruptRecord": "_bad"}
    field = F.from_json(F.concat(F.lit('{"v":'), t, F.lit("}")), "_bad string", options)
    return F.coalesce(alone & followed & F.is_valid_utf8(t) & field["_bad"].isNull(), F.lit(False))


def is_json_object(text: Column | str) -> Column:
    """True when the text is a single JSON object (white space around it allowed).

    Empty text, arrays, scalars such as ``null``, truncated text, an
    object followed by more text and other malformed text give false, and
    so does a null input.
    """
    t = F.col(text) if isinstance(text, str) else text
    return F.coalesce(t.rlike(r"^[ \t\r\n]*\{"), F.lit(False)) & is_single_json_value(t)
