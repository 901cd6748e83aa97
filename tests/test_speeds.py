"""Speeds: previous-reading differences, in-trip backfill, clipping, and the legacy whole-order speeds."""

from __future__ import annotations

import math
import re

from builders import readings
from pyspark.sql import functions as F

from transitflow.operators import speeds as sp

# Invented readings, in arrival order, all on one operating day.
SPEED_CASE = [
    dict(trip=10, act=100, meters=0),
    dict(trip=10, act=105, meters=50),
    dict(trip=10, act=110, meters=40),
    dict(trip=20, act=200, meters=500),
    dict(trip=30, act=86395, meters=0),
    dict(trip=30, act=86400, meters=20),
    dict(trip=30, act=86400, meters=30),
    dict(trip=30, act=86405, meters=60),
    dict(trip=40, act=300, meters=0),
]


def _by_seq(df, col):
    return {r["seq"]: r[col] for r in df.collect()}


def test_filled_speeds_stay_in_their_trip(spark):
    got = _by_seq(sp.speeds(readings(spark, SPEED_CASE)), "speed")
    assert [got[i] for i in range(9)] == [10.0, 10.0, 0.0, None, 4.0, 4.0, 6.0, 6.0, None]


def test_raw_speed_is_null_on_first_row_and_zero_elapsed(spark):
    got = _by_seq(sp.derive_speed(sp.with_event_time(readings(spark, SPEED_CASE))), "raw_speed")
    assert got[0] is None and got[3] is None and got[6] is None
    assert got[2] == -2.0


def test_reference_speeds_fill_across_trips_and_keep_infinity(spark):
    got = _by_seq(sp.reference_speeds(readings(spark, SPEED_CASE)), "speed")
    assert [got[i] for i in (0, 1, 2, 3, 4, 5, 7, 8)] == [10.0, 10.0, 0.0, 4.0, 4.0, 4.0, 6.0, None]
    assert math.isinf(got[6]) and got[6] > 0


def test_reference_speed_carries_over_many_empty_trips(spark):
    # Invented: trips 1..5 have one reading each (no speed), trip 6 moves.
    rows = [dict(trip=t, act=100, meters=0) for t in range(1, 6)]
    rows += [dict(trip=6, act=100, meters=0), dict(trip=6, act=110, meters=70)]
    got = _by_seq(sp.reference_speeds(readings(spark, rows)), "speed")
    assert all(got[i] == 7.0 for i in range(7))


def test_trip_less_readings_have_no_speed(spark):
    rows = [dict(trip=None, act=100 + i, meters=10 * i) for i in range(4)]
    got = _by_seq(sp.speeds(readings(spark, rows)), "speed")
    assert set(got.values()) == {None}


def test_build_breadcrumbs_keeps_every_row_and_zero_fills_positions(spark):
    rows = SPEED_CASE + [dict(trip=50, act=1, lon=None, lat=None), dict(trip=None, act=2, lat=None)]
    df = sp.build_breadcrumbs(readings(spark, rows))
    out = df.collect()
    assert len(out) == len(rows)
    assert all(r["latitude"] is not None and r["longitude"] is not None for r in out)
    assert all(r["speed"] is None or r["speed"] >= 0 for r in out)


def test_speeds_do_not_depend_on_partitioning(spark):
    df = readings(spark, SPEED_CASE * 3)
    a = sorted(sp.build_breadcrumbs(df).collect())
    b = sorted(sp.build_breadcrumbs(df.repartition(7)).collect())
    assert a == b


def _brute_force(rows, infinite):
    """Row-at-a-time speeds: in-trip (infinite=False) or the legacy whole-order fill."""
    def key(r):
        t = 86400 * 0 + r["act"]
        return (r["trip"] is None, r["trip"] or 0, t, r["vehicle"] is None, r["vehicle"] or 0, r["seq"])
    ordered = sorted(rows, key=key)
    raw = {}
    prev = None
    for r in ordered:
        value = None
        if r["trip"] is not None and prev is not None and prev["trip"] == r["trip"]:
            if r["meters"] is not None and prev["meters"] is not None:
                dm, dt = r["meters"] - prev["meters"], r["act"] - prev["act"]
                if dt != 0:
                    value = dm / dt
                elif infinite and dm != 0:
                    value = math.inf if dm > 0 else -math.inf
        raw[r["seq"]] = value
        prev = r
    out, nxt, nxt_trip = {}, None, object()
    for r in reversed(ordered):
        if not infinite and r["trip"] != nxt_trip:
            nxt = None
        if raw[r["seq"]] is not None:
            nxt = raw[r["seq"]]
        nxt_trip = r["trip"]
        v = raw[r["seq"]] if raw[r["seq"]] is not None else nxt
        if r["trip"] is None and not infinite:
            v = None
        out[r["seq"]] = None if v is None else (0.0 if v < 0 else v)
    return out


def test_chunked_speeds_match_brute_force(spark):
    import random

    rng = random.Random(7)
    rows = []
    for seq in range(600):
        trip = rng.choice([1, 2, 3, 4, None]) if seq % 50 else 5
        rows.append(dict(seq=seq, trip=trip, act=rng.randrange(0, 6 * 3600, 7),
                         meters=None if rng.random() < 0.1 else rng.randrange(0, 40000),
                         vehicle=rng.choice([3001, 3002, None])))
    df = readings(spark, rows)
    want = _brute_force(rows, infinite=False)
    want_ref = _brute_force(rows, infinite=True)
    # Default: no trip is hot.  hot_trip_rows=20: every trip is split into hour chunks.
    for hot_trip_rows in (sp.HOT_TRIP_ROWS, 20):
        got = _by_seq(sp.speeds(df, hot_trip_rows), "speed")
        assert all((got[s] is None and want[s] is None) or abs(got[s] - want[s]) < 1e-9 for s in want)
        raw = _by_seq(sp.derive_speed(df, hot_trip_rows), "raw_speed")
        plain = _by_seq(sp.derive_speed(df), "raw_speed")
        assert raw == plain
        got_ref = _by_seq(sp.reference_speeds(df, hot_trip_rows), "speed")
        for s in want_ref:
            a, b = got_ref[s], want_ref[s]
            assert (a is None and b is None) or a == b or abs(a - b) < 1e-9, (hot_trip_rows, s, a, b)


def test_splitting_a_trip_with_untimed_readings_changes_nothing(spark):
    # Invented: the operating day of two readings does not parse, so they have no event time and come last.
    rows = readings(spark, [dict(trip=10, act=100 + 4000 * i, meters=500 * i) for i in range(5)])
    rows = rows.withColumn("OPD_DATE", F.when(F.col("seq") < 3, F.col("OPD_DATE")).otherwise("unknown"))
    for build in (sp.build_breadcrumbs, sp.reference_speeds):
        whole, split = (sorted(map(str, build(rows, hot_trip_rows=n).collect())) for n in (2_000_000, 1))
        assert len(whole) == 5 and split == whole


def test_a_hot_trip_is_spread_even_after_a_join_by_trip(spark):
    # Invented readings of one long trip; without broadcasts the join leaves a trip's rows in one partition.
    rows = readings(spark, [dict(trip=10, act=600 * i, meters=i) for i in range(40)])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        chosen = rows.join(rows.select("EVENT_NO_TRIP").distinct(), "EVENT_NO_TRIP", "left_semi")
        found = sp.speeds(chosen, hot=[10])
        speeds = _by_seq(found, "speed")
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert re.search(r"hashpartitioning\(EVENT_NO_TRIP#\d+L, _chunk#\d+L, \d+\), REPARTITION_BY_COL", plan)
    assert speeds == _by_seq(sp.speeds(rows, hot=[]), "speed")
