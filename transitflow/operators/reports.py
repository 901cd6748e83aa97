"""Fleet reports over the timeline: busiest vehicle and crowded trips.

Rewrites applied by hand, all exact:

* Per-trip facts (route, vehicle) come from the trip table, so trip selection
  happens on the small trip table and the large breadcrumb side is cut down
  with a semi join *before* any window runs.  A window partition is a whole
  trip, so selecting trips never changes the rows that remain.
* Every trip has at least one breadcrumb (breadcrumbs create trips), so the
  distinct trips of a vehicle on the timeline are its trips in the trip table.
* Mean loads read only stop rows; no breadcrumb is touched.
* The not-null position filter runs *after* the stop-position fill; earlier,
  it would delete every stop row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitflow.operators.speeds import build_breadcrumbs, hot_trips
from transitflow.operators.timeline import fill_stop_positions, positioned, trip_timeline

# Routes numbered above this take part in the busiest-vehicle report; it
# leaves out placeholder route 0 and route 1.
ROUTE_ABOVE = 1

# Trips whose mean estimated load is strictly above this many passengers are crowded.
CROWDED_LOAD = 23.0


def vehicle_trip_counts(trips: DataFrame, route_above: int = ROUTE_ABOVE) -> DataFrame:
    """Distinct trips per vehicle on routes numbered above ``route_above``.

    Accepts the trip table or a timeline (anything with ``trip_id``,
    ``route_id`` and ``vehicle_id``); a null vehicle is one group.
    """
    return (trips.where(F.col("route_id") > route_above)
            .groupBy("vehicle_id").agg(F.count_distinct("trip_id").alias("trip_count")))


def busiest_vehicle(counts: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` vehicles with most trips; ties go to the lowest id, null last."""
    return counts.orderBy(F.col("trip_count").desc(), F.col("vehicle_id").asc_nulls_last()).limit(k)


def busiest_vehicle_trips(trips: DataFrame, route_above: int = ROUTE_ABOVE) -> DataFrame:
    """Trips of the busiest vehicle on routes above ``route_above``."""
    top = busiest_vehicle(vehicle_trip_counts(trips, route_above)).select(
        F.col("vehicle_id").alias("_top"))
    chosen = trips.where(F.col("route_id") > route_above)
    return chosen.join(top, chosen["vehicle_id"].eqNullSafe(top["_top"]), "left_semi")


def trip_average_load(trips: DataFrame, stops: DataFrame) -> DataFrame:
    """Mean non-null estimated load of each known trip's stops."""
    loads = (stops.where(F.col("estimated_load").isNotNull())
             .groupBy("trip_id").agg(F.avg("estimated_load").alias("average_estimated_load")))
    return loads.join(trips.select("trip_id", "route_id", "vehicle_id"), "trip_id").select(
        "trip_id", "route_id", "vehicle_id", "average_estimated_load")


def crowded_trips(average_loads: DataFrame, threshold: float = CROWDED_LOAD) -> DataFrame:
    """Trips whose mean load is strictly above ``threshold``."""
    return average_loads.where(F.col("average_estimated_load") > threshold).select("trip_id").distinct()


def crowded_trip_rows(trips: DataFrame, stops: DataFrame, threshold: float = CROWDED_LOAD) -> DataFrame:
    """Trip rows (with route and vehicle) of the crowded trips."""
    loads = trip_average_load(trips, stops).where(F.col("average_estimated_load") > threshold)
    return loads.select("trip_id", "route_id", "vehicle_id")


def selected_timeline(chosen_trips: DataFrame, readings: DataFrame, stops: DataFrame) -> DataFrame:
    """Positioned timeline rows of ``chosen_trips`` (trip rows with route and vehicle) only.

    Readings are cut down to the chosen trips before breadcrumbs are built, so
    the speed windows run over those trips alone.
    """
    ids = chosen_trips.select("trip_id")
    kept_readings = readings.join(ids.withColumnRenamed("trip_id", "EVENT_NO_TRIP"), "EVENT_NO_TRIP",
                                  "left_semi")
    kept_stops = stops.join(ids, "trip_id", "left_semi")
    hot = hot_trips(kept_readings, kept_stops)
    timeline = trip_timeline(chosen_trips, build_breadcrumbs(kept_readings, hot=hot), kept_stops)
    return positioned(fill_stop_positions(timeline, hot=hot))


def busiest_vehicle_track(filled: DataFrame) -> DataFrame:
    """Track columns of positioned rows."""
    return filled.select(
        "record_type", "seq", "longitude", "latitude", "speed", "vehicle_id", "trip_id",
        "route_id", F.col("event_time").alias("tstamp"), "estimated_load", "train_mileage",
    )


def crowded_trip_tracks(filled: DataFrame) -> DataFrame:
    """Track columns of positioned rows."""
    return filled.select(
        "record_type", "seq", "longitude", "latitude", "speed", "vehicle_id", "trip_id",
        "route_id", "estimated_load", "train_mileage", "event_time",
    )
