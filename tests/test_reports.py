"""Reports and the clean events ETL against their expected-result SQL, at two scales."""

from __future__ import annotations

import pytest

from quakespark.plans import inputs, reports
from tests.conftest import assert_same_rows, duck, scale_dir

CASES = {
    "clean_events_etl": (reports.clean_events_etl, inputs.CLEAN_EVENTS_SQL, False),
    "stage_counts": (reports.stage_counts, reports.STAGE_COUNTS_SQL, False),
    "network_counts": (reports.network_counts, reports.NETWORK_COUNTS_SQL, True),
    "depth_band_counts": (reports.depth_band_counts, reports.DEPTH_BAND_COUNTS_SQL, False),
    "mag_class_stats": (reports.mag_class_stats, reports.MAG_CLASS_STATS_SQL, True),
    "mag_range": (reports.mag_range, reports.MAG_RANGE_SQL, False),
    "with_band_total": (reports.with_band_total, reports.WITH_BAND_TOTAL_SQL, False),
    "network_hotspots": (reports.network_hotspots, reports.NETWORK_HOTSPOTS_SQL, True),
    "mag_distribution": (reports.mag_distribution, reports.MAG_DISTRIBUTION_SQL, True),
    "depth_profile": (reports.depth_profile, reports.DEPTH_PROFILE_SQL, True),
    "hourly_activity": (reports.hourly_activity, reports.HOURLY_ACTIVITY_SQL, True),
    "tsunami_risk": (reports.tsunami_risk, reports.TSUNAMI_RISK_SQL, True),
    "most_significant": (reports.most_significant, reports.MOST_SIGNIFICANT_SQL, True),
    "daily_trend": (reports.daily_trend, reports.DAILY_TREND_SQL, True),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_expected_sql(spark, name, scale):
    job, sql, ordered = CASES[name]
    src = scale_dir(scale)
    got = job(spark, src).collect()
    want = duck(src).sql(sql).fetchall()
    assert_same_rows(got, want, ordered=ordered)


def test_parse_events_matches_expected_sql(spark):
    from quakespark.plans import log_jobs

    src = scale_dir("odd")
    got = log_jobs.parse_events(spark, src).collect()
    want = duck(src).sql(inputs.PARSE_EVENTS_SQL).fetchall()
    assert_same_rows(got, want)
