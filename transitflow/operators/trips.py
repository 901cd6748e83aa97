"""The trip table: one row per trip, built from breadcrumbs, enriched by stops.

Breadcrumbs create trips.  A trip takes its vehicle and operating day from the
first of its readings to arrive (lowest ``seq``), whatever that reading's event
time.  Route and direction are not in the breadcrumb feed; they start as
placeholders and are set later from the last stop event to arrive for the trip.

Both steps are aggregations with map-side partial aggregation
(``min``/``max`` of a struct led by ``seq``), so a trip or a trip-less group
holding a large share of the rows is reduced before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitflow.functions.calendar import operating_date, service_key
from transitflow.functions.codes import PLACEHOLDER_DIRECTION, PLACEHOLDER_ROUTE

TRIP_COLUMNS = ["trip_id", "route_id", "vehicle_id", "service_key", "direction", "service_date"]


def first_record_per_trip(readings: DataFrame) -> DataFrame:
    """Each trip's first-arrived reading: ``trip_id, seq, vehicle_id, opd_date``.

    Readings without a trip id form one more group, reported with a null
    ``trip_id``.
    """
    first = F.min(F.struct("seq", "VEHICLE_ID", "OPD_DATE")).alias("_first")
    return readings.groupBy(F.col("EVENT_NO_TRIP").alias("trip_id")).agg(first).select(
        "trip_id",
        F.col("_first.seq").alias("seq"),
        F.col("_first.VEHICLE_ID").alias("vehicle_id"),
        F.col("_first.OPD_DATE").alias("opd_date"),
    )


def build_trips(first_records: DataFrame) -> DataFrame:
    """Trip rows from first-arrived readings, with placeholder route and direction."""
    day = operating_date("opd_date")
    return first_records.where(F.col("trip_id").isNotNull()).select(
        "trip_id",
        F.lit(PLACEHOLDER_ROUTE).cast("bigint").alias("route_id"),
        "vehicle_id",
        service_key(day).alias("service_key"),
        F.lit(PLACEHOLDER_DIRECTION).alias("direction"),
        day.alias("service_date"),
    )


def trips_from_readings(readings: DataFrame) -> DataFrame:
    """``build_trips(first_record_per_trip(readings))``."""
    return build_trips(first_record_per_trip(readings))


def last_stop_per_trip(stops: DataFrame) -> DataFrame:
    """Route and direction of each trip's last stop event to arrive (highest seq)."""
    last = F.max(F.struct("seq", "route_id", "direction")).alias("_last")
    return stops.where(F.col("trip_id").isNotNull()).groupBy("trip_id").agg(last).select(
        "trip_id", F.col("_last.route_id").alias("_stop_route"),
        F.col("_last.direction").alias("_stop_direction"), F.lit(True).alias("_from_stop"))


def enrich_trips(trips: DataFrame, stops: DataFrame, flag: bool = False) -> DataFrame:
    """Set each trip's route and direction from its last-arrived stop event.

    Both values come from the same stop row, nulls included.  Trips without
    stops keep their values; no trip is added or removed.  With ``flag`` the
    result carries ``from_stop``, true where a stop set the values.
    """
    joined = trips.join(last_stop_per_trip(stops), "trip_id", "left")
    matched = F.col("_from_stop").isNotNull()
    cols = [
        "trip_id",
        F.when(matched, F.col("_stop_route")).otherwise(F.col("route_id")).alias("route_id"),
        "vehicle_id", "service_key",
        F.when(matched, F.col("_stop_direction")).otherwise(F.col("direction")).alias("direction"),
        "service_date",
    ]
    if flag:
        cols.append(matched.alias("from_stop"))
    return joined.select(*cols)
