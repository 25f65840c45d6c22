"""Log jobs against their expected-result SQL, on the small and the odd tables."""

from __future__ import annotations

import json

import pytest

from quakespark.plans import inputs, log_jobs
from tests.conftest import assert_same_rows, duck, scale_dir

CASES = {
    "parse_events": (log_jobs.parse_events, inputs.PARSE_EVENTS_SQL, False),
    "decode_envelope": (log_jobs.decode_envelope, log_jobs.DECODE_ENVELOPE_SQL, False),
    "log_preview": (log_jobs.log_preview, log_jobs.LOG_PREVIEW_SQL, True),
    "log_field_peek": (log_jobs.log_field_peek, log_jobs.LOG_FIELD_PEEK_SQL, False),
    "flag_significant": (log_jobs.flag_significant, log_jobs.FLAG_SIGNIFICANT_SQL, False),
    "unparsable_messages": (log_jobs.unparsable_messages, log_jobs.UNPARSABLE_MESSAGES_SQL, False),
    "dedup_first_seen": (log_jobs.dedup_first_seen, log_jobs.DEDUP_FIRST_SEEN_SQL, False),
    "dedup_clean_events": (log_jobs.dedup_clean_events, log_jobs.DEDUP_CLEAN_EVENTS_SQL, False),
    "republish_profile": (log_jobs.republish_profile, log_jobs.REPUBLISH_PROFILE_SQL, False),
    "revised_events": (log_jobs.revised_events, log_jobs.REVISED_EVENTS_SQL, False),
    "route_events": (log_jobs.route_events, log_jobs.ROUTE_EVENTS_SQL, False),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_log_job_matches_expected_sql(spark, name, scale):
    job, sql, ordered = CASES[name]
    src = scale_dir(scale)
    got = job(spark, src).collect()
    want = duck(src).sql(sql).fetchall()
    assert_same_rows(got, want, ordered=ordered)


def test_dedup_first_seen_is_idempotent(spark):
    from quakespark.operators.dedup import first_arrival

    parsed = inputs.parsed(spark, scale_dir("odd"))
    once = first_arrival(parsed)
    twice = first_arrival(once)
    assert sorted(once.collect()) == sorted(twice.select(*once.columns).collect())


def test_approx_distinct_within_five_percent(spark):
    src = scale_dir("sf0.01")
    got = {r["net"]: r["approx_events"] for r in log_jobs.approx_distinct_events(spark, src).collect()}
    exact = dict(duck(src).sql(
        f"WITH {inputs.CLEAN_EVENTS_CTES} SELECT net, count(DISTINCT event_id) FROM clean GROUP BY net"
    ).fetchall())
    assert set(got) == set(exact)
    for net, n in exact.items():
        assert got[net] >= 1 and abs(got[net] - n) <= 0.05 * n, (net, got[net], n)


def test_export_lines_round_trip(spark):
    src = scale_dir("odd")
    lines = {r["offset"]: r["line"] for r in log_jobs.export_log_json(spark, src).collect()}
    con = duck(src)
    valid = con.sql(
        'SELECT "offset", TRY(decode(value)) FROM quake_log WHERE json_valid(TRY(decode(value)))'
    ).fetchall()
    assert set(lines) == {o for o, _ in valid}
    for offset, text in valid:
        assert "\n" not in lines[offset]
        assert json.loads(lines[offset]) == json.loads(text)


def test_parse_rules_on_hand_written_messages(spark):
    from quakespark.operators.parse import parse_events
    from quakespark.schemas import LOG_SCHEMA

    # Made-up messages: mistyped fields, non-objects, case-sensitive names, padding.
    values = [
        '{"event_id": "a1", "mag": 2.5, "nst": 3, "place": " x "}',
        '{"event_id": 12, "mag": "2.3", "nst": 3.5, "place": true, "gap": 20}',
        '[]', 'null', '', '{bad', '{"Event_ID": "up", "mag": 1e2}', None,
        '  {"event_id": "pad", "net": "ab"}  ',
    ]
    rows = [(None, v.encode() if v is not None else None, "t", 0, i, None) for i, v in enumerate(values)]
    got = {r["offset"]: r for r in parse_events(spark.createDataFrame(rows, LOG_SCHEMA)).collect()}
    assert (got[0]["event_id"], got[0]["mag"], got[0]["nst"], got[0]["place"]) == ("a1", 2.5, 3, " x ")
    assert (got[1]["event_id"], got[1]["mag"], got[1]["nst"], got[1]["place"], got[1]["gap"]) == (None, None, None, None, 20.0)
    for i in (2, 3, 4, 5, 7):
        assert all(got[i][f] is None for f in ("event_id", "mag", "place", "net")), i
    assert got[6]["event_id"] is None and got[6]["mag"] == 100.0
    assert got[8]["event_id"] == "pad" and got[8]["net"] == "ab"


def test_object_detection_is_exact(spark):
    from pyspark.sql import functions as F

    from quakespark.functions import is_json_object, is_single_json_value

    # Made-up payloads around the edges of the JSON grammar.
    cases = [
        ('{"a": 1}', True, True), ('  {"a": 1}\n', True, True), ('{"a": 1} tail', False, False),
        ('{"a": 1}{"b": 2}', False, False), ('{"a": 1, "a": 2}', True, True), ("[]", False, True),
        ("null", False, True), ('"text"', False, True), ("", False, False), ("{bad", False, False),
        ('{"event_id": "', False, False), ("1, 2", False, False), (None, False, False),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "v string")
    got = df.select(is_json_object("v").alias("o"), is_single_json_value("v").alias("s")).collect()
    assert [(r["o"], r["s"]) for r in got] == [(c[1], c[2]) for c in cases]
    assert df.select(F.lit(1)).count() == len(cases)
