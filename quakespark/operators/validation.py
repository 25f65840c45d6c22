"""Acceptance checks: each returns (name, status, value, criteria); an error fails its check."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakespark.functions import parse_iso_utc

_log = logging.getLogger(__name__)
PASS, FAIL = "PASS", "FAIL"
RESULT_SCHEMA = "name string, status string, value string, criteria string"


@dataclass
class Check:
    name: str
    criteria: str
    measure: Callable[[], object]
    passes: Callable[[object], bool]


def run_check(check: Check) -> tuple[str, str, str, str]:
    """Evaluate one check; any error while measuring or judging makes it fail, never the job."""
    try:
        value = check.measure()
        ok = bool(check.passes(value))
        shown = f"{value:.4f}" if isinstance(value, float) else str(value)
        return (check.name, PASS if ok else FAIL, shown, check.criteria)
    except Exception as exc:  # a broken input is a failed check, reported with its error
        _log.warning("check %s failed with %s", check.name, exc)
        return (check.name, FAIL, f"error: {type(exc).__name__}", check.criteria)


def validation_report(spark: SparkSession, checks: list[Check]) -> DataFrame:
    """All check results plus a final 'pass rate' row (passed * 100 / number of checks, 1 place)."""
    results = [run_check(c) for c in checks]
    passed = sum(1 for r in results if r[1] == PASS)
    rate = round(passed * 100.0 / len(results) + 1e-12, 1) if results else 0.0
    summary = ("pass rate", PASS if passed == len(results) else FAIL, f"{rate:.1f}", f"{passed} of {len(results)} checks pass")
    return spark.createDataFrame(results + [summary], RESULT_SCHEMA)


def row_count(df: DataFrame) -> int:
    return int(df.count())


# The checks.  Each takes a function returning its input, so that an input which cannot be
# read fails that check alone.
def check_log_not_empty(log: Callable[[], DataFrame]) -> Check:
    return Check("log not empty", "messages > 0", lambda: row_count(log()), lambda v: v > 0)


def clean_measures(clean: DataFrame, bands: list[str]) -> dict[str, int]:
    """All that is checked of the clean events, from one scan of them.

    ``banded`` are the rows in one of the ``bands``.  The others are the
    numbers of rows that summary reports by network, class, band and hour
    return; their values are few, so sets of them stay small.
    """
    timed = F.when(F.col("time_iso") != "", F.hour(parse_iso_utc("time_iso")))
    hours = F.collect_set(timed)
    unknown = F.when(F.max(timed.isNull() & (F.col("time_iso") != "")), 1).otherwise(0)  # times that can't be read are a group too
    values = {"networks": F.col("net"), "classes": F.col("mag_class"), "bands": F.col("depth_band"), "tsunami_networks": F.when(F.col("tsunami_flag") == 1, F.col("net"))}
    row = clean.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("mag").isNull()).alias("null_mags"),
        F.count_if(F.col("depth_band").isin(*bands)).alias("banded"),
        (F.size(hours) + unknown).alias("hours"),
        *[F.size(F.collect_set(value)).alias(name) for name, value in values.items()],
    ).first()
    return {name: int(value) for name, value in row.asDict().items()}


def check_no_null_mag(measures: Callable[[], dict]) -> Check:
    return Check("no null magnitude", "clean rows with null mag = 0", lambda: measures()["null_mags"], lambda v: v == 0)


def check_band_coverage(measures: Callable[[], dict]) -> Check:
    """The known bands' counts add up to all clean rows (a null band is not a band)."""
    return Check(
        "depth band coverage", "shallow + intermediate + deep = clean rows",
        lambda: (measures()["banded"], measures()["rows"]), lambda v: v[0] == v[1],
    )


def check_stored(name: str, table: Callable[[], DataFrame]) -> Check:
    return Check(f"{name} stored", f"{name} table rows > 0", lambda: row_count(table()), lambda v: v > 0)


def check_model_metrics(metrics: Callable[[], dict], max_rmse: float, min_r2: float, max_mae: float) -> list[Check]:
    """RMSE, R2 and MAE of stored predictions against their gates (three checks)."""
    return [
        Check("model rmse", f"RMSE < {max_rmse}", lambda: float(metrics()["rmse"]), lambda v: v < max_rmse),
        Check("model r2", f"R2 > {min_r2}", lambda: float(metrics()["r2"]), lambda v: v > min_r2),
        Check("model mae", f"MAE < {max_mae}", lambda: float(metrics()["mae"]), lambda v: v < max_mae),
    ]


def check_model_reload(scored: Callable[[], DataFrame], n: int) -> Check:
    return Check("model reload", f"reloaded model scores exactly {n} rows", lambda: row_count(scored()), lambda v: v == n)


def check_reports(measures: Callable[[], dict]) -> list[Check]:
    """Each summary report over the clean events returns rows."""
    reports = [
        ("report top networks", "top 5 networks return rows", lambda: min(5, measures()["networks"])),
        ("report class counts", "count per magnitude class returns rows", lambda: measures()["classes"]),
        ("report band means", "mean magnitude per depth band returns rows", lambda: measures()["bands"]),
        ("report hourly counts", "five hourly counts return rows", lambda: min(5, measures()["hours"])),
        ("report tsunami networks", "tsunami count per network returns rows", lambda: measures()["tsunami_networks"]),
    ]
    return [Check(name, criteria, rows, lambda v: v > 0) for name, criteria, rows in reports]


def check_volume(measures: Callable[[], dict], minimum: int) -> Check:
    return Check("clean volume", f"clean rows > {minimum}", lambda: measures()["rows"], lambda v: v > minimum)
