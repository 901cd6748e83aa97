"""Data checks pass and fail where they should."""

from __future__ import annotations

from builders import readings

from transitflow.operators import checks as ck


def _violations(df):
    return {r["check"]: r["violations"] for r in df.collect()}


def test_range_checks_include_bounds_and_fail_nulls(spark):
    rows = readings(spark, [dict(lon=180.0), dict(lon=180.1), dict(lon=None)])
    assert _violations(ck.check_longitude_range(rows)) == {"longitude_range": 2}


def test_hdop_limit_and_null_pass(spark):
    rows = readings(spark, [dict(hdop=10.0), dict(hdop=10.5), dict(hdop=None)])
    assert _violations(ck.check_hdop(rows)) == {"hdop": 1}


def test_meters_negative_and_missing_fail(spark):
    rows = readings(spark, [dict(meters=0), dict(meters=-1), dict(meters=None)])
    assert _violations(ck.check_meters(rows)) == {"meters": 2}


def test_three_copies_are_two_violations_and_nothing_is_removed(spark):
    rows = readings(spark, [dict(seq=1), dict(seq=2), dict(seq=3), dict(seq=4, act=9)])
    out = ck.check_duplicate_rows(rows).collect()[0]
    assert (out["rows_checked"], out["violations"], out["passed"]) == (4, 2, False)


def test_quality_report_has_nine_checks_and_passes_clean_rows(spark):
    rows = readings(spark, [dict(seq=i, act=100 + i, meters=i) for i in range(5)])
    report = ck.quality_report(rows).collect()
    assert len(report) == 9 and all(r["passed"] for r in report)


def test_vehicle_without_stop_ids_fails(spark):
    rows = readings(spark, [dict(vehicle=1, stop=None), dict(vehicle=2)])
    got = {r["vehicle_id"]: r["passed"] for r in ck.check_vehicle_event_ids(rows).collect()}
    assert got == {1: False, 2: True}
