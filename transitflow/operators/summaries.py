"""Speed, load, delay and distance summaries over the stored tables.

All are grouped aggregations: Spark aggregates partially on the map side, so a
group holding a large share of the rows is reduced before the shuffle, and the
shuffled data is one small row per group and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitflow.functions.calendar import event_timestamp, operating_date, weekday_type
from transitflow.functions.colors import speed_band, speed_color


def avg_speed_by_day(breadcrumbs: DataFrame, legacy_labels: bool = False) -> DataFrame:
    """Mean speed per weekday of the event time (Monday = 0).

    ``legacy_labels`` reproduces the legacy day types (see
    :func:`transitflow.functions.calendar.weekday_type`); the means are the same.
    """
    rows = breadcrumbs.where(F.col("tstamp").isNotNull()).withColumn(
        "day_of_week", F.weekday("tstamp"))
    return rows.groupBy("day_of_week").agg(F.avg("speed").alias("avg_speed")).select(
        weekday_type(F.col("day_of_week"), legacy_labels).alias("day_type"), "day_of_week", "avg_speed")


def speed_by_day_partials(breadcrumbs: DataFrame, keys: list[str]) -> DataFrame:
    """Re-combinable pieces of :func:`avg_speed_by_day`: sum and count of speeds."""
    rows = breadcrumbs.where(F.col("tstamp").isNotNull()).withColumn(
        "day_of_week", F.weekday("tstamp"))
    return rows.groupBy(*keys, "day_of_week").agg(
        F.sum("speed").alias("speed_sum"), F.count("speed").alias("speed_count"))


def avg_speed_by_day_from_partials(partials: DataFrame) -> DataFrame:
    """Combine :func:`speed_by_day_partials` into the weekday summary."""
    return partials.groupBy("day_of_week").agg(
        (F.sum("speed_sum") / F.sum("speed_count")).alias("avg_speed")).select(
        weekday_type(F.col("day_of_week")).alias("day_type"), "day_of_week", "avg_speed")


def speed_by_hour(breadcrumbs: DataFrame) -> DataFrame:
    """Readings and mean speed per hour of the event time."""
    rows = breadcrumbs.where(F.col("tstamp").isNotNull())
    return rows.groupBy(F.hour("tstamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("speed").alias("avg_speed"))


def late_readings(readings: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per service date: readings, late arrivals, and the largest delay in seconds.

    The delay is arrival time (``ingest_ts``) minus event time.
    """
    tstamp = event_timestamp("OPD_DATE", "ACT_TIME")
    delay = F.timestamp_diff("MICROSECOND", tstamp, F.col("ingest_ts").cast("timestamp_ntz")) \
        / F.lit(1_000_000.0)
    rows = readings.select(operating_date("OPD_DATE").alias("service_date"), delay.alias("_delay"))
    return rows.groupBy("service_date").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("_delay") > late_after_seconds).alias("late"),
        F.max("_delay").alias("max_delay_seconds"))


def trip_distances(readings: DataFrame) -> DataFrame:
    """Greatest minus least valid odometer value per trip (0 without one)."""
    valid = F.when(F.col("METERS") >= 0, F.col("METERS"))
    return readings.where(F.col("EVENT_NO_TRIP").isNotNull()).groupBy(
        F.col("EVENT_NO_TRIP").alias("trip_id")).agg(
        F.coalesce(F.max(valid) - F.min(valid), F.lit(0)).cast("bigint").alias("distance"))


def vehicle_day_mileage(trips: DataFrame, readings: DataFrame) -> DataFrame:
    """Trips and summed trip distances per vehicle and service date."""
    joined = trips.select("trip_id", "vehicle_id", "service_date").join(
        trip_distances(readings), "trip_id", "left")
    return joined.groupBy("vehicle_id", "service_date").agg(
        F.count(F.lit(1)).alias("trips"),
        F.coalesce(F.sum("distance"), F.lit(0)).cast("bigint").alias("meters"))


def route_speed_by_day_type(trips: DataFrame, breadcrumbs: DataFrame) -> DataFrame:
    """Readings and mean speed per route and service day type of known trips."""
    joined = breadcrumbs.select("trip_id", "speed").join(
        trips.select("trip_id", "route_id", "service_key"), "trip_id")
    return joined.groupBy("route_id", "service_key").agg(
        F.count(F.lit(1)).alias("readings"), F.avg("speed").alias("avg_speed"))


def trip_summary(trips: DataFrame, breadcrumbs: DataFrame, stops: DataFrame) -> DataFrame:
    """One line per trip: readings, time span, mean speed, stop count, mean load."""
    crumbs = breadcrumbs.where(F.col("trip_id").isNotNull()).groupBy("trip_id").agg(
        F.count(F.lit(1)).alias("readings"), F.min("tstamp").alias("first_time"),
        F.max("tstamp").alias("last_time"), F.avg("speed").alias("avg_speed"))
    stop_rows = stops.where(F.col("trip_id").isNotNull()).groupBy("trip_id").agg(
        F.count(F.lit(1)).alias("stops"), F.avg("estimated_load").alias("avg_load"))
    joined = (trips.select("trip_id", "route_id", "vehicle_id")
              .join(crumbs, "trip_id", "left").join(stop_rows, "trip_id", "left"))
    return joined.select(
        "trip_id", "route_id", "vehicle_id",
        F.coalesce("readings", F.lit(0)).cast("bigint").alias("readings"),
        "first_time", "last_time", "avg_speed",
        F.coalesce("stops", F.lit(0)).cast("bigint").alias("stops"), "avg_load")


def speed_colors(breadcrumbs: DataFrame) -> DataFrame:
    """Ramp colour of every breadcrumb with a speed."""
    rows = breadcrumbs.where(F.col("speed").isNotNull()).withColumn(
        "_rgb", speed_color(F.col("speed")))
    return rows.select("seq", "speed", F.col("_rgb.r").alias("r"), F.col("_rgb.g").alias("g"),
                       F.col("_rgb.b").alias("b"))


def speed_color_histogram(trips: DataFrame, breadcrumbs: DataFrame) -> DataFrame:
    """Breadcrumbs per ramp band and service day type of their trip."""
    joined = breadcrumbs.select("trip_id", "speed").join(
        trips.select("trip_id", "service_key"), "trip_id", "left")
    return joined.groupBy("service_key", speed_band(F.col("speed")).alias("band")).agg(
        F.count(F.lit(1)).alias("readings"))


def stop_location_load_profile(stops: DataFrame) -> DataFrame:
    """Stop count, mean load and mean dwell per stop location."""
    return stops.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("stops"), F.avg("estimated_load").alias("avg_load"),
        F.avg("dwell").alias("avg_dwell"))


def stop_dwell_by_hour(stops: DataFrame) -> DataFrame:
    """Stop count, mean dwell and mean load per stop location and hour of the stop time."""
    return stops.groupBy("location_id", F.hour("stop_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("stops"), F.avg("dwell").alias("avg_dwell"),
        F.avg("estimated_load").alias("avg_load"))


def approx_trips_per_vehicle(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct trips per vehicle (1% relative std. error)."""
    return readings.where(F.col("VEHICLE_ID").isNotNull()).groupBy(
        F.col("VEHICLE_ID").alias("vehicle_id")).agg(
        F.approx_count_distinct("EVENT_NO_TRIP", rsd).cast("double").alias("est_trips"))


def approx_speed_quantiles(trips: DataFrame, breadcrumbs: DataFrame,
                           accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th-percentile speed per service day type.

    ``percentile_approx`` keeps a bounded sketch per group and task; the rank
    error is about ``1 / accuracy``.
    """
    joined = breadcrumbs.where(F.col("speed").isNotNull()).select("trip_id", "speed").join(
        trips.select("trip_id", "service_key"), "trip_id")
    q = F.percentile_approx("speed", [0.5, 0.9], accuracy)
    return joined.groupBy("service_key").agg(
        F.count(F.lit(1)).alias("readings"), q.alias("_q")).select(
        "service_key", "readings", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
