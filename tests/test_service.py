"""Ridership, headways, speed outliers and failing readings on small invented feeds."""

from __future__ import annotations

import datetime as dt

from builders import readings

from transitflow.operators import checks as ck
from transitflow.operators import service as sv
from transitflow.plans import check_jobs

DAY = dt.date(2026, 9, 6)
TRIPS = [(1, 30, "Out", "Weekday"), (2, 30, "Out", "Weekday"), (3, None, None, None)]


def _trips(spark):
    return spark.createDataFrame(TRIPS, "trip_id bigint, route_id bigint, direction string, service_key string")


def _stops(spark, rows):
    rows = [(trip, 99, "Back", place, DAY, at and dt.datetime(2026, 9, 6, 8, 0, at), ons, offs, load)
            for trip, place, at, ons, offs, load in rows]
    return spark.createDataFrame(rows, "trip_id bigint, route_id bigint, direction string, location_id bigint,"
                                       " service_date date, stop_time timestamp_ntz, ons int, offs int, estimated_load int")


def test_ridership_sums_stops_by_the_route_of_their_trip(spark):
    stops = _stops(spark, [(1, 5, 10, 2, None, 7), (1, 6, 20, 1, 3, None), (2, 5, 30, 4, 0, 9), (3, 5, 40, 1, 1, None),
                           (None, 5, 50, 2, 0, None)])
    got = {r["route_id"]: tuple(r)[2:] for r in sv.route_ridership(stops, _trips(spark)).collect()}
    assert got == {30: ("Out", 2, 7, 3, 9), None: (None, 1, 3, 1, None)}


def test_headways_count_each_visit_once(spark):
    stops = _stops(spark, [(2, 5, 30, 0, 0, 0), (1, 5, 10, 0, 0, 0), (1, 5, 25, 0, 0, 0), (3, 5, 12, 0, 0, 0), (1, 5, None, 0, 0, 0),
                           (1, None, 11, 0, 0, 0)])
    got = {r["trip_id"]: r["headway_seconds"] for r in sv.stop_headways(stops, _trips(spark)).collect()}
    assert got == {1: None, 2: 20, 3: None}


def test_outliers_lie_more_than_the_limit_above_the_median(spark):
    speeds = [(1, 5.0), (1, 6.0), (2, 7.0), (2, 27.0), (1, 28.0), (1, None), (3, 1.0), (3, 2.0), (3, 90.0), (4, 99.0)]
    crumbs = spark.createDataFrame([(i, 3001, trip, None, speed) for i, (trip, speed) in enumerate(speeds)],
                                   "seq bigint, vehicle_id bigint, trip_id bigint, tstamp timestamp_ntz, speed double")
    got = {r["speed"]: r["usual_speed"] for r in sv.speed_outliers(crumbs, _trips(spark)).collect()}
    assert got == {28.0: 7.0, 90.0: 2.0}


def test_failing_readings_are_listed_once_for_each_check(spark):
    rows = readings(spark, [dict(seq=1, meters=None), dict(seq=2, meters=None), dict(seq=3), dict(seq=4, lon=200.0)])
    got = sorted((r["check"], r["seq"]) for r in ck.failing_readings(rows).collect())
    assert got == [("duplicate_rows", 2), ("longitude_range", 4), ("meters", 1), ("meters", 2),
                   ("missing_values", 1), ("missing_values", 2)]


def test_failing_readings_number_the_violations_of_the_report(spark, sf001):
    listed = {r["check"]: r["count"] for r in check_jobs.run_readings_failing_checks(spark, sf001).groupBy("check").count().collect()}
    report = {r["check"]: r["violations"] for r in check_jobs.run_quality_report(spark, sf001).collect()}
    assert listed == {name: n for name, n in report.items() if n and name not in ("vehicle_event_ids", "single_service_date")}
