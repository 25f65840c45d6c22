"""Exporting log messages as JSON Lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from quakespark.functions import is_single_json_value, utf8


def json_lines(log: DataFrame) -> DataFrame:
    """Each message whose value is one valid JSON value (any kind), on one line.

    ``ok`` tells whether the message yields a line; null, empty and invalid
    values do not.  JSON strings cannot hold a raw line break, so every
    line break in valid JSON text lies between tokens: replacing them with
    spaces gives one line that parses to a value equal to the original,
    with text (and Unicode) kept as written.
    """
    text = utf8("value")
    ok = is_single_json_value(text)
    return log.select(
        "offset",
        ok.alias("ok"),
        F.when(ok, F.trim(F.regexp_replace(text, r"[\r\n]+", " "))).alias("line"),
    )


def export_log_json(lines: DataFrame, path: str) -> dict[str, int]:
    """Write the lines of :func:`json_lines` as a JSON Lines dataset; return lines written and skipped.

    Both are counted while the lines are written.
    """
    counts = Observation()
    seen = lines.observe(counts, F.count_if("ok").alias("written"), F.count_if(~F.col("ok")).alias("skipped"))
    seen.where("ok").select("line").write.mode("overwrite").text(path)
    return {name: int(count) for name, count in counts.get.items()}
