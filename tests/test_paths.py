"""Usual paths of routes, and readings matched to them."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
from builders import readings

from transitflow.operators.paths import likeliest_in_runs, likeliest_places, match_to_paths, usual_paths
from transitflow.operators.speeds import with_event_time


def test_matching_finds_the_cheapest_of_all_sequences():
    rng = np.random.default_rng(8)
    for _ in range(30):
        latitude, longitude = 45.5 + rng.uniform(0, 1e-3, 5), -122.6 + rng.uniform(0, 1e-3, 5)
        nearby = [np.column_stack([45.5 + rng.uniform(0, 1e-3, n), -122.6 + rng.uniform(0, 1e-3, n)]) for n in rng.integers(1, 5, 5)]

        def metres(a, b, shrink=math.cos(math.radians(latitude[0]))):
            return 111_320 * math.hypot(a[0] - b[0], (a[1] - b[1]) * shrink)

        def cost(chosen):
            here = list(zip(latitude, longitude))
            there = [near[i] for near, i in zip(nearby, chosen)]
            return (sum((metres(a, b) / 20) ** 2 / 2 for a, b in zip(here, there))
                    + sum(abs(metres(here[i], here[i - 1]) - metres(there[i], there[i - 1])) / 20 for i in range(1, 5)))

        best = min(itertools.product(*[range(len(near)) for near in nearby]), key=cost)
        assert tuple(likeliest_places(latitude, longitude, nearby)) == best


def test_runs_matched_together_match_as_each_alone():
    rng = np.random.default_rng(9)
    lengths, counts = np.array([3, 1, 7, 7, 2]), rng.integers(1, 10, 20)
    firsts, begins = np.cumsum(lengths) - lengths, np.cumsum(counts) - counts
    readings_, places = (np.array([45.5, -122.6]) + rng.uniform(0, 1e-3, (n, 2)) for n in (20, counts.sum()))
    together = likeliest_in_runs(readings_, firsts, places, counts) - begins
    nearby = np.split(places, begins[1:])
    alone = [likeliest_places(*readings_[a:a + n].T, nearby[a:a + n]) for a, n in zip(firsts, lengths)]
    assert together.tolist() == list(itertools.chain(*alone))


def test_runs_go_on_over_batches(spark):
    # Invented trips on one street, matched in batches of three readings and in one.
    rng = random.Random(7)
    rows = [dict(trip=trip, vehicle=trip if trip < 13 else None, act=700 * i, lat=45.50025 + 2e-4 * i + rng.uniform(-5e-5, 5e-5), lon=-122.6005)
            for trip in (10, 11, 12, 13) for i in range(12)]
    trips = spark.createDataFrame([(t, 30, "Out") for t in range(10, 14)], "trip_id bigint, route_id bigint, direction string")
    timed = with_event_time(readings(spark, rows))
    paths, size = usual_paths(timed, trips), "spark.sql.execution.arrow.maxRecordsPerBatch"
    whole = sorted(match_to_paths(timed, trips, paths).collect())
    before = spark.conf.get(size)
    spark.conf.set(size, "3")
    try:
        assert sorted(match_to_paths(timed, trips, paths).collect()) == whole
    finally:
        spark.conf.set(size, before)
    assert len(whole) == 48 and all(r["path_latitude"] for r in whole)


def test_readings_match_their_route_and_detours_do_not(spark):
    # Invented trips: five follow one street with small errors, the last of them turns off half way; trip 20 has no route.
    rng = random.Random(6)
    rows = [dict(trip=trip, vehicle=trip, act=30 * i, lat=45.50025 + 5e-4 * i + rng.uniform(-5e-5, 5e-5),
                 lon=-122.6005 + (1e-3 * (i - 10) if trip == 14 and i > 10 else 0) + rng.uniform(-5e-5, 5e-5))
            for trip in (10, 11, 12, 13, 14, 20) for i in range(20)]
    rows += [dict(trip=10, vehicle=10, act=5, lat=None), dict(trip=10, vehicle=10, act=7, lat=95.0)]
    trips = spark.createDataFrame([(t, 30, "Out") for t in range(10, 15)] + [(20, 0, "NotDefined")], "trip_id bigint, route_id bigint, direction string")
    timed = with_event_time(readings(spark, rows))
    paths = usual_paths(timed, trips)
    assert all(abs(p["longitude"] + 122.6005) < 1e-4 and p["trips"] > 1 for p in paths.collect())
    found = {r["seq"]: r for r in match_to_paths(timed, trips, paths).collect()}
    assert sorted(found) == list(range(100))
    for seq, row in found.items():
        turned = seq >= 80 and seq % 20 > 11
        assert (row["path_latitude"] is None) == turned
        assert turned or row["metres_off"] < 150
    assert match_to_paths(timed.where("false"), trips, paths).count() == 0
