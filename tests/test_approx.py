"""Approximate summaries stay within their stated error of the exact answer."""

from __future__ import annotations

from pyspark.sql import functions as F

from transitflow.operators import summaries as sm
from transitflow.plans import inputs


def test_distinct_trip_estimates_within_five_percent(spark, sf001):
    raw = inputs.readings(spark, sf001)
    exact = {r[0]: r[1] for r in raw.where(F.col("VEHICLE_ID").isNotNull()).groupBy("VEHICLE_ID")
             .agg(F.count_distinct("EVENT_NO_TRIP")).collect()}
    est = {r["vehicle_id"]: r["est_trips"] for r in sm.approx_trips_per_vehicle(raw).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[v] - exact[v]) <= 0.05 * exact[v] for v in exact)


def test_quantiles_within_one_percent_rank(spark, sf001):
    trips, crumbs = inputs.trips(spark, sf001), inputs.breadcrumbs(spark, sf001)
    got = {r["service_key"]: r for r in sm.approx_speed_quantiles(trips, crumbs).collect()}
    speeds = crumbs.where(F.col("speed").isNotNull()).join(trips.select("trip_id", "service_key"), "trip_id")
    for key, row in got.items():
        values = sorted(r[0] for r in speeds.where(F.col("service_key") == key).select("speed").collect())
        n = len(values)
        assert row["readings"] == n
        for q, v in ((0.5, row["p50"]), (0.9, row["p90"])):
            below = sum(1 for x in values if x < v) / n
            at_or_below = sum(1 for x in values if x <= v) / n
            assert below <= q + 0.01 and at_or_below >= q - 0.01
