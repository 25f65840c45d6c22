"""Magnitude model jobs: features, split, training, stored predictions, metrics and reload."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakespark.config import derived_dir, output_dir
from quakespark.models import magnitude as mm
from quakespark.plans import inputs, log_jobs
from quakespark.plans.inputs import CLEAN_EVENTS_CTES
from quakespark.schemas import ARRIVAL_ORDER, PREDICTION_FIELDS, PREDICTION_KEY
from quakespark.sources.store import (
    materialize,
    path_exists,
    read_table,
    read_version,
    table_exists,
    upsert,
    version_exists,
    write_version,
)

_log = logging.getLogger(__name__)
# Fixed clock of the stand-in prediction rows.
FIXED_PREDICTED_AT = "2026-11-01 00:00:00"
RELOAD_ROWS = 100
# The features that are measured rather than derived from the magnitude.
RAW_FEATURES = [name for name in mm.FEATURES if name != "sig"]


def paths(spark: SparkSession, source_dir: str) -> dict[str, str]:
    """Where the model of the log as it is now is kept, and its predictions and split sizes."""
    return {
        "model": derived_dir(spark, source_dir, "magnitude_model"),
        "without_sig": derived_dir(spark, source_dir, "magnitude_model_without_sig"),
        "predictions": derived_dir(spark, source_dir, "magnitude_predictions"),
        "sizes": derived_dir(spark, source_dir, "magnitude_split_sizes"),
    }


def regression_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Model input rows over all clean events (repeats kept): label and eight filled features."""
    return mm.regression_features(inputs.clean(spark, source_dir))


def standardized_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return mm.standardized_features(regression_features(spark, source_dir))


def model_input(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicated clean events (first arrival per id) with the label, regression features and split side.

    Kept as a dataset per input, so that fitting, scoring and the split
    sizes scan it instead of deduplicating the log again.
    """

    def build() -> DataFrame:
        rows = mm.regression_features(log_jobs.dedup_clean(spark, source_dir), keep=("depth_band",))
        return rows.withColumn("side", mm.side())

    return materialize(spark, derived_dir(spark, source_dir, "model_input"), build)


def train_test_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train or test side of every deduplicated event id, about 80/20, from a seeded hash of the id."""
    return log_jobs.dedup_clean(spark, source_dir).select("event_id", mm.side().alias("side"))


def magnitude_model_training(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train on the train side, save the model, upsert test predictions by event id and return them."""
    places = paths(spark, source_dir)
    rows = model_input(spark, source_dir)
    train = rows.where(F.col("side") == "train")
    test = rows.where(F.col("side") == "test")
    model = mm.fit_magnitude_model(train)
    mm.save_model(model, places["model"])
    sizes = rows.groupBy("side").agg(F.count(F.lit(1)).alias("rows"))
    write_version(sizes, places["sizes"])
    scored = mm.predict_magnitude(model, test)
    stored = upsert(
        spark, mm.prediction_rows(scored), places["predictions"], key=PREDICTION_KEY, version=["predicted_at"]
    )
    metrics = mm.regression_metrics(stored).first()
    _log.info("hold-out rmse %.4f r2 %.4f mae %.4f", metrics["rmse"], metrics["r2"], metrics["mae"])
    return stored.select(*PREDICTION_FIELDS)


def ensure_trained(spark: SparkSession, source_dir: str) -> dict[str, str]:
    """Train once per input; later jobs reuse the saved model and stored predictions."""
    places = paths(spark, source_dir)
    ready = (
        path_exists(spark, f"{places['model']}/metadata")
        and table_exists(spark, places["predictions"])
        and version_exists(spark, places["sizes"])
    )
    if not ready:
        magnitude_model_training(spark, source_dir)
    return places


def magnitude_model_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """RMSE, R2 and MAE of the stored hold-out predictions, with train and test sizes."""
    places = ensure_trained(spark, source_dir)
    stored = read_table(spark, places["predictions"], PREDICTION_KEY)
    sizes = {r["side"]: int(r["rows"]) for r in read_version(spark, places["sizes"]).collect()}
    return mm.regression_metrics(stored).select(
        "rmse", "r2", "mae",
        F.lit(sizes.get("train", 0)).cast("bigint").alias("train_rows"),
        F.lit(sizes.get("test", 0)).cast("bigint").alias("test_rows"),
    )


def magnitude_without_sig(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test events with the magnitudes that two models predict: the full one, and one that doesn't know ``sig``.

    The significance score is derived from the magnitude, so the full model
    can't judge events without one.  The other model is saved for that.
    """
    places = ensure_trained(spark, source_dir)
    rows = model_input(spark, source_dir)
    model = mm.fit_magnitude_model(rows.where(F.col("side") == "train"), features=RAW_FEATURES)
    mm.save_model(model, places["without_sig"])
    test = rows.where(F.col("side") == "test").select("event_id", mm.LABEL, *mm.FEATURES)
    predicted = lambda of, name: mm.predict_magnitude(of, test).select("event_id", F.col(mm.LABEL).alias("actual_mag"), F.col("prediction").alias(name))
    both = predicted(mm.load_model(places["model"]), "predicted_with_sig").join(
        predicted(model, "predicted_without_sig").drop("actual_mag"), "event_id"
    )
    compared = write_version(both, derived_dir(spark, source_dir, "magnitude_comparison"))
    for name in ("predicted_with_sig", "predicted_without_sig"):
        found = mm.regression_metrics(compared.select("actual_mag", F.col(name).alias("predicted_mag"))).first()
        _log.info("%s: rmse %s r2 %s mae %s", name, found["rmse"], found["r2"], found["mae"])
    return compared


def feature_importances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Importance of each of the eight features in the saved model, largest first."""
    places = ensure_trained(spark, source_dir)
    return mm.feature_importances(spark, mm.load_model(places["model"]))


def model_reload_scoring(spark: SparkSession, source_dir: str, n: int = RELOAD_ROWS) -> DataFrame:
    """Load the stored model and score the ``n`` model-input rows with the smallest event ids."""
    places = ensure_trained(spark, source_dir)
    model = mm.load_model(places["model"])
    sample = model_input(spark, source_dir).drop("side").orderBy("event_id").limit(n)
    return mm.predict_magnitude(model, sample).select("event_id", "prediction")


def regression_metrics_fixed(spark: SparkSession, source_dir: str) -> DataFrame:
    """RMSE, R2 and MAE of the fixed stand-in prediction over all model input rows."""
    rows = regression_features(spark, source_dir).select(
        F.col(mm.LABEL).alias("actual_mag"), mm.stand_in_prediction().alias("predicted_mag")
    )
    return mm.regression_metrics(rows)


def prediction_rows_fixed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stand-in predictions of clean events upserted by event id; the latest-arriving row of an id is stored."""
    clean = inputs.clean_with_arrival(spark, source_dir)
    scored = clean.select(
        "event_id", F.col("mag").alias(mm.LABEL), mm.stand_in_prediction().alias("prediction"),
        "depth_km", "depth_band", "nst", "gap", "rms", *ARRIVAL_ORDER,
    )
    rows = mm.prediction_rows(scored, FIXED_PREDICTED_AT, keep=tuple(ARRIVAL_ORDER))
    stored = upsert(
        spark, rows, output_dir(spark, source_dir, "stand_in_predictions"), key=PREDICTION_KEY, version=ARRIVAL_ORDER
    )
    return stored.select(*PREDICTION_FIELDS)


# Expected-result SQL (DuckDB dialect over quake_log), used to test the jobs above.
_REGRESSION_CTES = f"""{CLEAN_EVENTS_CTES},
features AS (
  SELECT event_id, mag AS label, depth_km, COALESCE(gap, 180) AS gap, COALESCE(rms, 0.5) AS rms,
    COALESCE(nst, 5) AS nst, COALESCE(sig, 0) AS sig, latitude, longitude,
    COALESCE(tsunami_flag, 0) AS tsunami_flag, depth_band, "timestamp", "partition", "offset"
  FROM clean
  WHERE mag IS NOT NULL AND depth_km IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
)"""

REGRESSION_FEATURES_SQL = f"""WITH {_REGRESSION_CTES}
SELECT event_id, label, depth_km, gap, rms, nst, sig, latitude, longitude, tsunami_flag FROM features"""

REGRESSION_METRICS_FIXED_SQL = f"""WITH {_REGRESSION_CTES},
p AS (SELECT label AS y, sqrt(sig * 650.0) / 100 AS p FROM features)
SELECT count(*) AS n, sqrt(avg((y - p) * (y - p))) AS rmse,
  1 - sum((y - p) * (y - p)) / (var_pop(y) * count(*)) AS r2, avg(abs(y - p)) AS mae
FROM p"""

PREDICTION_ROWS_FIXED_SQL = f"""WITH {CLEAN_EVENTS_CTES},
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
    FROM clean) WHERE rn = 1
)
SELECT event_id, mag AS actual_mag, sqrt(COALESCE(sig, 0) * 650.0) / 100 AS predicted_mag,
  abs(mag - sqrt(COALESCE(sig, 0) * 650.0) / 100) AS prediction_error, depth_km, depth_band, nst, gap, rms,
  TIMESTAMP '{FIXED_PREDICTED_AT}' AS predicted_at
FROM latest"""
