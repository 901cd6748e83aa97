"""What the network maps show: speeds per small cell, and passenger loads at stop locations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitflow.operators.speeds import event_hour

# Map cells to a degree, each way.
CELLS_PER_DEGREE = 1000


def on_earth(latitude: str, longitude: str) -> Column:
    """True where both coordinates are present and in range."""
    return F.coalesce(F.col(latitude).between(-90, 90) & F.col(longitude).between(-180, 180), F.lit(False))


def map_cell(coordinate: str, per_degree: int = CELLS_PER_DEGREE) -> Column:
    # Decimals hold a coordinate as it prints: 1000 times the double 39.561 is just below 39561.
    return F.floor(F.col(coordinate).cast("decimal(24,20)") * per_degree).cast("bigint")


def cell_speeds(breadcrumbs: DataFrame) -> DataFrame:
    """Readings and mean speed per map cell: ``lat_cell, lon_cell, readings, avg_speed``.

    ``breadcrumbs`` keep missing coordinates as null; those, coordinates out of
    range and rows without a speed are left out.
    """
    rows = breadcrumbs.where(F.col("speed").isNotNull() & on_earth("latitude", "longitude"))
    return rows.groupBy(map_cell("latitude").alias("lat_cell"), map_cell("longitude").alias("lon_cell")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("speed").alias("avg_speed"))


def located_stops(stops: DataFrame, readings: DataFrame) -> DataFrame:
    """``stops`` with ``latitude`` and ``longitude`` of the last usable reading of their trip up to ``stop_time``.

    ``readings`` have an event time (``tstamp``).  Both are null for a stop
    without a trip, a time or such a reading.

    Trips are searched in chunks of an hour, so a trip of any size is spread over
    tasks.  A stop before the first reading of its chunk takes the last one of an
    earlier chunk, from a table with one row per trip and hour.
    """
    order = ["_time", "_no_vehicle", "_vehicle", "_seq"]  # as the speeds order a trip: unknown vehicles last
    usable = readings.where(F.col("tstamp").isNotNull() & F.col("EVENT_NO_TRIP").isNotNull() & on_earth("GPS_LATITUDE", "GPS_LONGITUDE"))
    fixes = usable.select(
        F.col("EVENT_NO_TRIP").alias("trip_id"), event_hour("tstamp").alias("_hour"), F.col("tstamp").alias("_time"),
        F.struct(F.col("tstamp").alias("_time"), F.col("VEHICLE_ID").isNull().alias("_no_vehicle"),
                 F.col("VEHICLE_ID").alias("_vehicle"), F.col("seq").alias("_seq"),
                 F.col("GPS_LATITUDE").alias("latitude"), F.col("GPS_LONGITUDE").alias("longitude")).alias("_fix"))
    placeable = F.col("trip_id").isNotNull() & F.col("stop_time").isNotNull()
    timed = stops.where(placeable).select("trip_id", event_hour("stop_time").alias("_hour"), F.col("stop_time").alias("_time"),
                                          F.struct(*stops.columns).alias("_stop"))
    both = fixes.unionByName(timed, allowMissingColumns=True)

    # At equal times a reading counts for the stop, so readings come first.
    chunk = Window.partitionBy("trip_id", "_hour").orderBy("_time", F.col("_stop").isNotNull(), *[f"_fix.{c}" for c in order])
    found = both.withColumn("_last", F.last("_fix", ignorenulls=True).over(chunk)).where(F.col("_stop").isNotNull())
    earlier = Window.partitionBy("trip_id").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = both.groupBy("trip_id", "_hour").agg(F.max("_fix").alias("_fix")).select(
        "trip_id", "_hour", F.last("_fix", ignorenulls=True).over(earlier).alias("_carried"))
    placed = found.join(carried, ["trip_id", "_hour"]).withColumn("_at", F.coalesce("_last", "_carried")).select(
        "_stop.*", "_at.latitude", "_at.longitude")
    return placed.unionByName(stops.where(~placeable), allowMissingColumns=True)


def stop_crowding(stops: DataFrame) -> DataFrame:
    """Place, stop count and mean load per stop location, over :func:`located_stops`.

    A location lies at the exact median of its stops' positions.  Locations
    without any position are left out.
    """
    return stops.where(F.col("location_id").isNotNull()).groupBy("location_id").agg(
        F.median("latitude").alias("latitude"), F.median("longitude").alias("longitude"),
        F.count(F.lit(1)).alias("stops"), F.avg("estimated_load").alias("avg_load")).where(F.col("latitude").isNotNull())
