"""Seismicity, waveform quality and revision lag jobs against expected-result SQL."""

from __future__ import annotations


import pytest

from quakespark.operators import seismicity
from quakespark.plans import added_jobs
from tests.conftest import assert_same_rows, duck, scale_dir

CASES = {
    "magnitude_b_value": (added_jobs.magnitude_b_value, added_jobs.MAGNITUDE_B_VALUE_SQL),
    "waveform_station_quality": (added_jobs.waveform_station_quality, added_jobs.WAVEFORM_STATION_QUALITY_SQL),
    "revision_lag": (added_jobs.revision_lag, added_jobs.REVISION_LAG_SQL),
    "alert_level_counts": (added_jobs.alert_level_counts, added_jobs.ALERT_LEVEL_COUNTS_SQL),
    "band_class_matrix": (added_jobs.band_class_matrix, added_jobs.BAND_CLASS_MATRIX_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_added_jobs_match_expected_sql(spark, name, scale):
    job, sql = CASES[name]
    src = scale_dir(scale)
    assert_same_rows(job(spark, src).collect(), duck(src).sql(sql).fetchall())


def test_b_value_recovers_a_known_slope(spark):
    # Made-up catalogue: magnitudes drawn so that counts fall tenfold per unit (b = 1).
    import numpy as np

    rng = np.random.default_rng(7)
    mags = np.round(2.0 - 0.05 + rng.exponential(1 / np.log(10), 20000), 2)
    rows = [("t", float(m)) for m in mags]
    df = spark.createDataFrame(rows, "net string, mag double")
    got = seismicity.b_values(df).first()
    assert abs(got["b_value"] - 1.0) < 0.05
    assert got["completeness_mag"] == pytest.approx(1.9, abs=0.11)
