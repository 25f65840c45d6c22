"""The validation job: sixteen acceptance checks over the log, clean events, stored tables and model."""

from __future__ import annotations

import logging
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from quakespark.functions.classify import DEPTH_BANDS
from quakespark.models import magnitude as mm
from quakespark.operators import validation as v
from quakespark.plans import inputs, model_jobs, stream_jobs, table_jobs
from quakespark.schemas import EVENT_TABLE_KEY, PREDICTION_KEY
from quakespark.sources.store import read_table, table_exists

_log = logging.getLogger(__name__)
# Acceptance thresholds.
MAX_RMSE = 0.65
MIN_R2 = 0.70
MAX_MAE = 0.45
MIN_CLEAN_ROWS = 500
RELOAD_ROWS = 100


def _ensure_outputs(spark: SparkSession, source_dir: str) -> None:
    """Run the load, alert and model jobs whose outputs are not there yet."""
    jobs = [stream_jobs.stream_alerts, model_jobs.ensure_trained]
    if not table_exists(spark, table_jobs.events_table_path(spark, source_dir)):
        jobs.insert(0, table_jobs.load_event_table)
    for job in jobs:
        try:
            job(spark, source_dir)
        except Exception as exc:  # the checks of its outputs fail and are reported
            _log.warning("%s failed with %s", job.__name__, exc)


def validation_report(spark: SparkSession, source_dir: str, run_missing: bool = True) -> DataFrame:
    """Run every check; a failed check never stops the others, and metrics come from stored rows."""
    if run_missing:
        _ensure_outputs(spark, source_dir)
    paths = model_jobs.paths(spark, source_dir) | {
        "events": table_jobs.events_table_path(spark, source_dir),
    }

    @cache
    def measures() -> dict:
        return v.clean_measures(inputs.clean(spark, source_dir), DEPTH_BANDS)

    @cache
    def metrics() -> dict:
        return mm.regression_metrics(read_table(spark, paths["predictions"], PREDICTION_KEY)).first().asDict()

    def reloaded() -> DataFrame:
        model = mm.load_model(paths["model"])
        sample = model_jobs.model_input(spark, source_dir).drop("side").orderBy("event_id").limit(RELOAD_ROWS)
        return mm.predict_magnitude(model, sample).select("event_id", "prediction")

    checks = [
        v.check_log_not_empty(lambda: inputs.log(spark, source_dir)),
        v.check_no_null_mag(measures),
        v.check_band_coverage(measures),
        v.check_stored("events", lambda: read_table(spark, paths["events"], EVENT_TABLE_KEY)),
        v.check_stored("predictions", lambda: read_table(spark, paths["predictions"], PREDICTION_KEY)),
        v.check_stored("alerts", lambda: stream_jobs.stored_alerts(spark, source_dir)),
        *v.check_model_metrics(metrics, MAX_RMSE, MIN_R2, MAX_MAE),
        v.check_model_reload(reloaded, RELOAD_ROWS),
        *v.check_reports(measures),
        v.check_volume(measures, MIN_CLEAN_ROWS),
    ]
    return v.validation_report(spark, checks)
