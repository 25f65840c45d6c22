"""The validation job passes on the real tables and fails checks on broken inputs."""

from __future__ import annotations

import os
import shutil
import tempfile

from quakespark.plans import validation_jobs
from tests.conftest import scale_dir


def test_all_sixteen_checks_pass(spark):
    rows = validation_jobs.validation_report(spark, scale_dir("sf0.01")).collect()
    assert len(rows) == 17
    checks = [r for r in rows if r["name"] != "pass rate"]
    assert all(r["status"] == "PASS" for r in checks), [r for r in checks if r["status"] != "PASS"]
    assert rows[-1]["name"] == "pass rate" and rows[-1]["value"] == "100.0"


def test_missing_tables_fail_their_checks_only(spark):
    folder = tempfile.mkdtemp(prefix="broken-")
    shutil.copy(os.path.join(scale_dir("sf0.001"), "quake_log.parquet"), folder)
    rows = {r["name"]: r for r in validation_jobs.validation_report(spark, folder, run_missing=False).collect()}
    assert rows["log not empty"]["status"] == "PASS"
    for name in ("events stored", "predictions stored", "alerts stored", "model rmse", "model reload", "clean volume"):
        assert rows[name]["status"] == "FAIL", name
    passed = sum(1 for n, r in rows.items() if n != "pass rate" and r["status"] == "PASS")
    assert rows["pass rate"]["value"] == f"{passed * 100 / 16:.1f}"


def test_each_check_fails_on_input_built_to_break_it(spark):
    from quakespark.operators import validation as v

    # Made-up clean rows: a null magnitude, a row without a known band, too few rows.
    clean = spark.createDataFrame(
        [("a", None, "shallow", "n1", 2, "minor", None), ("b", 2.0, None, "n1", 0, "minor", "2026-10-01T05:00:00")],
        "event_id string, mag double, depth_band string, net string, tsunami_flag int, mag_class string, time_iso string",
    )
    measures = v.clean_measures(clean, ["shallow", "intermediate", "deep"])
    assert measures == {
        "rows": 2, "null_mags": 1, "banded": 1, "hours": 1, "networks": 1, "classes": 1, "bands": 1, "tsunami_networks": 0,
    }
    none = v.clean_measures(clean.limit(0), ["shallow"])
    empty_log = spark.createDataFrame([], "offset long")
    bad_metrics = {"rmse": 2.0, "r2": 0.1, "mae": 1.5}
    checks = [
        v.check_log_not_empty(lambda: empty_log),
        v.check_no_null_mag(lambda: measures),
        v.check_band_coverage(lambda: measures),
        v.check_stored("events", lambda: spark.read.parquet("/nonexistent/events")),
        *v.check_model_metrics(lambda: bad_metrics, 0.65, 0.70, 0.45),
        v.check_model_reload(lambda: clean.limit(3), 100),
        *v.check_reports(lambda: none),
        v.check_volume(lambda: measures, 500),
    ]
    results = [v.run_check(c) for c in checks]
    assert [r[1] for r in results] == ["FAIL"] * len(checks), results
    assert results[3][2].startswith("error:")
