"""Passenger flows against a count in fractions, rider group by rider group."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction

import pytest
from builders import stop_events

from transitflow.operators.flows import passenger_flows
from transitflow.operators.stops import build_stops

TRIPS = "trip_id bigint, route_id bigint, direction string"


def _flows(stops):
    """Flows of one trip, exactly."""
    flows, riders = Counter(), []
    for stop in sorted(stops, key=lambda s: (s["stop_time"], s["seq"])):
        aboard = sum(n for _, n in riders)
        leaving = min(max(stop["offs"] or 0, 0), aboard)
        for place, n in riders:
            flows[place, stop["location_id"]] += n * leaving / aboard if aboard else 0
        riders = [(place, n - n * leaving / aboard) for place, n in riders if aboard > leaving]
        riders.append((stop["location_id"], Fraction(max(stop["ons"] or 0, 0))))
    return flows


def test_riders_leave_in_proportion(spark):
    # Invented: 3 and 1 are aboard, 2 leave.
    stops = [dict(stop_time=i, location_id=i, ons=ons, offs=offs) for i, (ons, offs) in enumerate([(3, 0), (1, 0), (0, 2)])]
    found = passenger_flows(build_stops(stop_events(spark, stops)), spark.createDataFrame([(10, 20, "Out")], TRIPS)).collect()
    assert sorted(tuple(r) for r in found) == [(20, "Out", 0, 2, 1.5), (20, "Out", 1, 2, 0.5)]


@pytest.mark.parametrize("part_stops", [1000, 7])
def test_flows_equal_a_count_in_fractions(spark, part_stops):
    # Invented stops with missing and negative counts, unknown places and equal times; some trips share a route, one has none.
    rng = random.Random(3)
    stops = [dict(seq=i, trip=rng.choice([10, 11, 12, 13]), stop_time=rng.choice([None, *range(0, 9000, 30)]), location_id=rng.choice([None, *range(1, 9)]),
                  ons=rng.choice([None, -2, 0, 1, 2, 5]), offs=rng.choice([None, -1, 0, 1, 3, 6])) for i in range(400)]
    lines = {10: (20, "Out"), 11: (20, "Out"), 12: (20, None), 13: (None, None)}
    expected = Counter()
    for trip, line in lines.items():
        for pair, n in _flows([s for s in stops if s["trip"] == trip and s["stop_time"] is not None]).items():
            expected[line + pair] += n
    expected = {key: float(n) for key, n in expected.items() if n >= 1e-6}
    trips = spark.createDataFrame([(trip, *line) for trip, line in lines.items()], TRIPS)
    found = {tuple(r)[:4]: r["passengers"] for r in passenger_flows(build_stops(stop_events(spark, stops)), trips, part_stops).collect()}
    assert len(expected) > 100 and found == pytest.approx(expected)
