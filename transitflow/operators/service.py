"""How the service ran: riders per route, time between buses, and implausible speeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A speed so far above the usual one (metres per second) points to a faulty odometer or clock.
EXCESS_SPEED = 20.0


def _on_trips(stops: DataFrame, trips: DataFrame) -> DataFrame:
    """``stops`` with the route and direction of their trip instead of their own; both null without a trip."""
    return stops.drop("route_id", "direction").join(trips.select("trip_id", "route_id", "direction"), "trip_id", "left")


def route_ridership(stops: DataFrame, trips: DataFrame) -> DataFrame:
    """Trips, riders getting on and off, and greatest load per service date, route and direction.

    Stops are summed per trip first, so a busy route is reduced before its trips are counted.
    """
    keys = ["service_date", "route_id", "direction"]
    per_trip = _on_trips(stops, trips).groupBy(*keys, "trip_id").agg(
        F.sum(F.coalesce("ons", F.lit(0))).alias("ons"), F.sum(F.coalesce("offs", F.lit(0))).alias("offs"),
        F.max("estimated_load").alias("peak_load"))
    return per_trip.groupBy(*keys).agg(F.count("trip_id").alias("trips"), F.sum("ons").alias("ons"),
                                       F.sum("offs").alias("offs"), F.max("peak_load").alias("peak_load"))


def stop_headways(stops: DataFrame, trips: DataFrame) -> DataFrame:
    """Every trip's visit to a stop location, with the seconds since the bus of the same route before it.

    A visit is a trip's earliest stop at a location on a service date.  Stops
    without a place or time are left out.  The first visit of a day has no headway.
    """
    visits = stops.where(F.col("location_id").isNotNull() & F.col("stop_time").isNotNull()).groupBy(
        "trip_id", "location_id", "service_date").agg(F.min("stop_time").alias("visit_time"))
    line = Window.partitionBy("location_id", "route_id", "direction", "service_date").orderBy("visit_time", "trip_id")
    seconds = F.timestamp_diff("SECOND", F.lag("visit_time").over(line), F.col("visit_time"))
    return _on_trips(visits, trips).select("service_date", "route_id", "direction", "location_id", "trip_id", "visit_time",
                                           seconds.alias("headway_seconds"))


def stop_running_times(visits: DataFrame, trips: DataFrame) -> DataFrame:
    """Usual and slow running times from each stop location to the next, per service day type.

    ``visits`` are those of :func:`stop_headways`.  ``median_seconds`` and
    ``slow_seconds``, which nine runs out of ten don't exceed, are exact: runs are
    counted per number of seconds first, so a busy link has few rows to order.
    """
    trip = Window.partitionBy("trip_id", "service_date").orderBy("visit_time", "location_id")
    runs = visits.select("trip_id", F.col("location_id").alias("from_location"), F.lead("location_id").over(trip).alias("to_location"),
                         F.timestamp_diff("SECOND", F.col("visit_time"), F.lead("visit_time").over(trip)).alias("seconds")
                         ).where("to_location is not null")
    link = ["from_location", "to_location", "service_key"]
    counted = (runs.join(trips.select("trip_id", "service_key"), "trip_id", "left").groupBy(*link, "seconds")
               .agg(F.count(F.lit(1)).alias("n")))
    ranked = counted.withColumns({"up_to": F.sum("n").over(Window.partitionBy(*link).orderBy("seconds")),
                                  "runs": F.sum("n").over(Window.partitionBy(*link))})

    def smallest(enough: str) -> Column:
        return F.min(F.when(F.expr(enough), F.col("seconds")))

    return ranked.groupBy(*link).agg(
        F.max("runs").alias("runs"), ((smallest("2 * up_to >= runs") + smallest("2 * up_to > runs")) / 2).alias("median_seconds"),
        smallest("10 * up_to >= 9 * runs").alias("slow_seconds"))


def speed_outliers(breadcrumbs: DataFrame, trips: DataFrame, excess: float = EXCESS_SPEED) -> DataFrame:
    """Readings more than ``excess`` above the median speed of their route and service day type.

    The median is exact.  It is taken over counts of distinct speeds, which whole
    metres and seconds keep few however many readings a route has.
    """
    keys = ["route_id", "service_key"]
    speeds = breadcrumbs.where(F.col("speed").isNotNull()).join(trips.select("trip_id", *keys), "trip_id")
    usual = speeds.groupBy(*keys).agg(F.median("speed").alias("usual_speed")).select(
        F.struct(*keys).alias("_line"), "usual_speed")  # structs are equal where both hold null
    rows = speeds.withColumn("_line", F.struct(*keys)).join(usual, "_line")
    return rows.where(F.col("speed") - F.col("usual_speed") > excess + 1e-9).select(
        "seq", "vehicle_id", "trip_id", *keys, "tstamp", "speed", "usual_speed")
