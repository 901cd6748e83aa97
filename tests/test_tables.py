"""Calendar, trips, stops, table rules, timeline and reports on hand-built rows."""

from __future__ import annotations

import datetime as dt

from builders import readings, stop_events

from transitflow.functions.calendar import event_timestamp, operating_date, service_key
from transitflow.operators import constraints as cs
from transitflow.operators import reports as rp
from transitflow.operators import speeds as sp
from transitflow.operators import stops as st
from transitflow.operators import timeline as tl
from transitflow.operators import trips as tr


def test_calendar_rolls_past_midnight_without_daylight_saving(spark):
    df = spark.createDataFrame([("06JAN2024:00:00:00", 90000), ("10mar2024:00:00:00", 9000), ("bad", 5)],
                               "d string, s bigint")
    out = df.select(event_timestamp("d", "s").alias("t"), service_key(operating_date("d")).alias("k")).collect()
    assert out[0]["t"] == dt.datetime(2024, 1, 7, 1, 0) and out[0]["k"] == "Saturday"
    assert out[1]["t"] == dt.datetime(2024, 3, 10, 2, 30) and out[1]["k"] == "Sunday"
    assert out[2]["t"] is None and out[2]["k"] is None


def test_trip_takes_first_arrival_not_earliest_event(spark):
    rows = [dict(trip=10, vehicle=3002, act=500), dict(trip=10, vehicle=3001, act=100)]
    trips = tr.trips_from_readings(readings(spark, rows)).collect()
    assert len(trips) == 1 and trips[0]["vehicle_id"] == 3002
    assert trips[0]["route_id"] == 0 and trips[0]["direction"] == "NotDefined"


def test_last_arrived_stop_sets_route_and_direction(spark):
    trips = tr.trips_from_readings(readings(spark, [dict(trip=10), dict(trip=11, vehicle=3005)]))
    stops = st.build_stops(stop_events(spark, [
        dict(seq=2, trip=10, route=21, direction=0), dict(seq=1, trip=10, route=20, direction=1),
        dict(seq=3, trip=99, route=5)]))
    got = {r["trip_id"]: r for r in tr.enrich_trips(trips, stops).collect()}
    assert (got[10]["route_id"], got[10]["direction"]) == (21, "Back")
    assert (got[11]["route_id"], got[11]["direction"]) == (0, "NotDefined")
    assert set(got) == {10, 11}


def test_codes_decode_to_null_and_rows_stay(spark):
    rows = stop_events(spark, [dict(direction=2, service_key="X"), dict(direction=None, service_key=" W"),
                               dict(direction=1, service_key="U")])
    out = st.decode_stop_codes(rows).orderBy("seq").collect()
    assert [(r["direction"], r["service_key"]) for r in out] == [(None, None), (None, None), ("Out", "Sunday")]


def test_sentinel_trip_dropped_and_unknown_trip_rejected(spark):
    trips = tr.trips_from_readings(readings(spark, [dict(trip=10)]))
    stops = st.build_stops(stop_events(spark, [dict(seq=1, trip=1), dict(seq=2, trip=10), dict(seq=3, trip=77)]))
    assert sorted(r["seq"] for r in stops.collect()) == [2, 3]
    rejects = cs.reject_unknown_trips(stops, trips, "stop").collect()
    assert [(r["seq"], r["reason"]) for r in rejects] == [(3, "unknown_trip")]


def _timeline(spark, crumbs, stops):
    raw = readings(spark, crumbs)
    stop_rows = st.build_stops(stop_events(spark, stops))
    trips = tr.enrich_trips(tr.trips_from_readings(raw), stop_rows)
    return tl.fill_stop_positions(tl.trip_timeline(trips, sp.build_breadcrumbs(raw), stop_rows))


def test_stop_takes_position_of_row_just_before(spark):
    # Invented: one trip, 08:00:00 = 28800 s.
    crumbs = [dict(seq=1, act=28805, lat=45.5), dict(seq=2, act=28810, lat=None, lon=None)]
    stops = [dict(seq=11, stop_time=28800), dict(seq=12, stop_time=28807), dict(seq=13, stop_time=28808),
             dict(seq=14, stop_time=28810)]
    got = {(r["record_type"], r["seq"]): r["latitude"] for r in _timeline(spark, crumbs, stops).collect()}
    assert got[("Stop", 11)] is None
    assert got[("Stop", 12)] == 45.5
    assert got[("Stop", 13)] is None
    assert got[("Stop", 14)] == 0.0


def test_busiest_vehicle_tie_goes_to_lowest_id(spark):
    rows = []
    for vehicle, trips in ((3000, [1, 2, 3]), (3001, [4, 5]), (3002, [6, 7])):
        rows += [dict(trip=t, vehicle=vehicle) for t in trips]
    trips = tr.trips_from_readings(readings(spark, rows))
    stops = st.build_stops(stop_events(spark, [dict(trip=t, route=1 if t <= 3 else 2) for t in range(1, 8)]))
    top = rp.busiest_vehicle(rp.vehicle_trip_counts(tr.enrich_trips(trips, stops))).collect()
    assert [(r["vehicle_id"], r["trip_count"]) for r in top] == [(3001, 2)]


def test_crowded_threshold_is_strict(spark):
    trips = tr.trips_from_readings(readings(spark, [dict(trip=1), dict(trip=2)]))
    stops = st.build_stops(stop_events(spark, [dict(trip=1, load=22), dict(trip=1, load=24), dict(trip=2, load=23),
                                               dict(trip=2, load=24), dict(trip=2, load=None)]))
    crowded = rp.crowded_trips(rp.trip_average_load(trips, stops)).collect()
    assert [r["trip_id"] for r in crowded] == [2]


def test_timeline_keeps_route_and_vehicle_of_the_trip(spark):
    df = _timeline(spark, [dict(trip=10, vehicle=3001)], [dict(trip=10, vehicle=9999, route=42)])
    stop = [r for r in df.collect() if r["record_type"] == "Stop"][0]
    assert stop["vehicle_id"] == 3001 and stop["route_id"] == 42 and stop["speed"] == 0.0


def test_report_plans_have_no_python_or_cartesian_steps(spark, sf0001):
    from transitflow.plans import report_jobs

    plan = report_jobs.run_busiest_vehicle_track(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_stop_positions_same_when_trips_are_split(spark):
    import random

    rng = random.Random(3)
    crumbs, stops = [], []
    for i in range(200):
        act = rng.randrange(0, 5 * 3600, 3)
        if rng.random() < 0.6:
            crumbs.append(dict(seq=i, trip=10 + i % 2, act=act, lat=None if rng.random() < 0.1 else 45.0 + i / 1000))
        else:
            stops.append(dict(seq=1000 + i, trip=10 + i % 2, stop_time=act))
    raw = readings(spark, crumbs)
    stop_rows = st.build_stops(stop_events(spark, stops))
    trips = tr.enrich_trips(tr.trips_from_readings(raw), stop_rows)
    timeline = tl.trip_timeline(trips, sp.build_breadcrumbs(raw), stop_rows)
    plain = sorted(tuple(r) for r in tl.fill_stop_positions(timeline).collect())
    split = sorted(tuple(r) for r in tl.fill_stop_positions(timeline, hot_trip_rows=10).collect())
    assert plain == split


def test_weekday_labels_fixed_and_legacy(spark):
    from transitflow.operators.summaries import avg_speed_by_day

    # Invented rows: a Monday and a Saturday.
    rows = spark.createDataFrame([(dt.datetime(2026, 9, 7, 8), 5.0), (dt.datetime(2026, 9, 12, 8), 7.0)],
                                 "tstamp timestamp_ntz, speed double")
    fixed = {r["day_of_week"]: r["day_type"] for r in avg_speed_by_day(rows).collect()}
    legacy = {r["day_of_week"]: r["day_type"] for r in avg_speed_by_day(rows, legacy_labels=True).collect()}
    assert fixed == {0: "Weekday", 5: "Weekend"}
    assert legacy == {0: "Weekend", 5: "Weekday"}


def test_event_times_do_not_depend_on_session_time_zone(spark):
    # Invented readings around a daylight-saving change in the session zone.
    rows = readings(spark, [dict(opd="10MAR2024:00:00:00", act=9000), dict(opd="03NOV2024:00:00:00", act=5400)])
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        out = sorted(r["tstamp"] for r in sp.build_breadcrumbs(rows).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert out == [dt.datetime(2024, 3, 10, 2, 30), dt.datetime(2024, 11, 3, 1, 30)]
