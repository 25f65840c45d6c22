"""Parsing log messages into wire-event columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pyspark.sql.types import StringType, StructField, StructType, VariantType

from quakespark.functions import is_json_object, utf8
from quakespark.functions.json import STRICT_JSON
from quakespark.schemas import PARSED_FIELDS, PARSED_SCHEMA

ENVELOPE = ["offset", "partition", "timestamp"]
_TEXT_FIELDS = {f.name for f in PARSED_SCHEMA.fields if isinstance(f.dataType, StringType)}
# Text fields are read as variants so that their JSON type can be checked: Spark's
# JSON reader would otherwise turn a number or boolean into its text.
_READ_SCHEMA = StructType(
    [StructField(f.name, VariantType() if f.name in _TEXT_FIELDS else f.dataType, True) for f in PARSED_SCHEMA.fields]
)


def _typed(name: str):
    c = F.col(f"_e.{name}")
    if name in _TEXT_FIELDS:
        return F.when(F.schema_of_variant(c) == F.lit("STRING"), F.variant_get(c, "$", "string"))
    return c


def parse_events(log: DataFrame, keep: tuple[str, ...] = ("offset", "partition", "timestamp")) -> DataFrame:
    """Parse each message's JSON value with the fixed wire schema.

    One row per message.  A field that is absent, null or of the wrong JSON
    type (a string where a number belongs, a fraction for an int) is null
    while the row's other fields keep their values; a null value or a
    value that is not a JSON object gives a row whose fields are all null.
    The schema is fixed, never inferred.  ``keep`` names envelope columns
    carried along (arrival order is timestamp, partition, offset); keeping
    ``is_object`` adds whether the message is a JSON object.
    """
    text = utf8("value")
    flagged = log.withColumn("is_object", is_json_object(text))
    parsed = F.when(F.col("is_object"), F.from_json(text, _READ_SCHEMA, STRICT_JSON))
    return flagged.select(*keep, parsed.alias("_e")).select(*keep, *[_typed(f).alias(f) for f in PARSED_FIELDS])


def _number(text: Column) -> Column:
    """Text of a decimal number as a double; null for other text, ``NaN`` and ``12d`` included."""
    return F.when(text.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"), text.try_cast("double"))


def peek_fields(log: DataFrame) -> DataFrame:
    """Read magnitude, place and depth from each message without a schema.

    A number written as a JSON string ("2.3") still reads as a number here;
    text that is not a number, and messages that are not a JSON object,
    give null.
    ``messages`` is the total number of log rows, repeated on every row.
    """
    text = utf8("value")
    obj = is_json_object(text)
    total = log.select(F.count(F.lit(1))).scalar()
    return log.select(
        "offset",
        utf8("key").alias("event_id"),
        F.when(obj, _number(F.get_json_object(text, "$.mag"))).alias("magnitude"),
        F.when(obj, F.get_json_object(text, "$.place")).alias("place"),
        F.when(obj, _number(F.get_json_object(text, "$.depth_km"))).alias("depth_km"),
        "timestamp",
        total.alias("messages"),
    )


def unparsable_messages(log: DataFrame) -> DataFrame:
    """Messages that carry no JSON object, with the reason, kept apart for inspection.

    A null value is 'null value'; empty text, truncated JSON, arrays, the
    literal null, HTML and binary are 'not a JSON object'.  Objects with
    mistyped fields are valid messages and are not listed.
    """
    text = utf8("value")
    return log.where(~is_json_object(text)).select(
        "offset",
        "partition",
        "timestamp",
        utf8("key").alias("event_id"),
        text.alias("raw"),
        F.when(F.col("value").isNull(), F.lit("null value")).otherwise(F.lit("not a JSON object")).alias("reason"),
    )
