"""Jobs over trips and stops: trip table, stop rows, table rules, trip summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitflow.operators import constraints as cs
from transitflow.operators import service as sv
from transitflow.operators import stops as st
from transitflow.operators import summaries as sm
from transitflow.operators import trips as tr
from transitflow.operators.encounters import vehicle_encounters
from transitflow.operators.flows import passenger_flows
from transitflow.operators.halts import halting_cells, halting_places, halts_by_trip
from transitflow.operators.paths import match_to_paths, usual_paths
from transitflow.operators.speeds import derive_speed, speeds, with_event_time
from transitflow.plans import inputs
from transitflow.session import ensure_checkpoint_dir, new_run_dir


def run_first_record_per_trip(spark: SparkSession, root: str) -> DataFrame:
    """First-arrived reading of every trip id (trip-less readings as one group)."""
    return tr.first_record_per_trip(inputs.readings(spark, root))


def run_build_trips(spark: SparkSession, root: str) -> DataFrame:
    """Trip table from breadcrumbs alone."""
    return inputs.trips(spark, root)


def run_decode_stop_codes(spark: SparkSession, root: str) -> DataFrame:
    """Decoded direction and service key of every stop event."""
    return st.decode_stop_codes(inputs.stop_events(spark, root)).select("seq", "direction", "service_key")


def run_drop_sentinel_trips(spark: SparkSession, root: str) -> DataFrame:
    """Stop events without the placeholder trip."""
    return st.drop_sentinel_trips(inputs.stop_events(spark, root)).select("seq", "trip_id")


def run_build_stops(spark: SparkSession, root: str) -> DataFrame:
    """Stored stop rows."""
    return inputs.stops(spark, root)


def run_enrich_trips(spark: SparkSession, root: str) -> DataFrame:
    """Trips with route and direction from their last-arrived stop."""
    return inputs.enriched_trips(spark, root)


def _rejects(spark: SparkSession, root: str) -> DataFrame:
    raw = inputs.readings(spark, root)
    firsts = tr.first_record_per_trip(raw.select("seq", "EVENT_NO_TRIP", "VEHICLE_ID", "OPD_DATE"))
    trips = tr.build_trips(firsts)
    crumbs = raw.select("seq", raw["EVENT_NO_TRIP"].alias("trip_id"))
    return cs.enforce_constraints(firsts, crumbs, inputs.stops(spark, root).select("seq", "trip_id"), trips)


def run_enforce_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Candidate rows rejected by the table rules, with the reason."""
    return _rejects(spark, root)


def run_rejected_rows_by_reason(spark: SparkSession, root: str) -> DataFrame:
    """Rejected candidate rows per table and reason."""
    return cs.rejected_rows_by_reason(_rejects(spark, root))


def run_vehicle_day_mileage(spark: SparkSession, root: str) -> DataFrame:
    """Trips and distance per vehicle and service date."""
    return sm.vehicle_day_mileage(inputs.trips(spark, root), inputs.readings(spark, root))


def run_route_speed_by_day_type(spark: SparkSession, root: str) -> DataFrame:
    """Mean speed per route and service day type."""
    return sm.route_speed_by_day_type(inputs.enriched_trips(spark, root), inputs.breadcrumbs(spark, root))


def run_trip_summary(spark: SparkSession, root: str) -> DataFrame:
    """One line per trip: readings, time span, mean speed, stops, mean load."""
    return sm.trip_summary(inputs.enriched_trips(spark, root), inputs.breadcrumbs(spark, root),
                           inputs.stops(spark, root))


def run_stop_location_load_profile(spark: SparkSession, root: str) -> DataFrame:
    """Stop count, mean load and mean dwell per stop location, over stored stops."""
    stops = inputs.stops(spark, root)
    known = cs.split_by_trip(stops, inputs.trips(spark, root))
    return sm.stop_location_load_profile(known.where("known_trip"))


def run_stop_dwell_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Crowding profile: stops, mean dwell and mean load per stop location and hour, over stored stops."""
    known = cs.split_by_trip(inputs.stops(spark, root), inputs.trips(spark, root))
    return sm.stop_dwell_by_hour(known.where("known_trip"))


def run_route_ridership(spark: SparkSession, root: str) -> DataFrame:
    """Riders per route, direction and service date; a stop that was delivered again counts once."""
    events = inputs.stop_events(spark, root)
    stops = st.build_stops(events.dropDuplicates([c for c in events.columns if c not in ("seq", "ingest_ts")]))
    trips = inputs.enriched_trips(spark, root)
    return sv.route_ridership(cs.split_by_trip(stops, trips).where("known_trip"), trips)


def run_stop_headways(spark: SparkSession, root: str) -> DataFrame:
    """Seconds between successive buses of a route at each stop location."""
    trips = inputs.enriched_trips(spark, root)
    return sv.stop_headways(cs.split_by_trip(inputs.stops(spark, root), trips).where("known_trip"), trips)


def run_stop_running_times(spark: SparkSession, root: str) -> DataFrame:
    """Usual and slow running times between successive stop locations."""
    return sv.stop_running_times(run_stop_headways(spark, root), inputs.enriched_trips(spark, root))


def run_vehicle_speed_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Readings far faster than usual on their route and day type."""
    moves = speeds(inputs.readings(spark, root)).select(
        "seq", F.col("VEHICLE_ID").alias("vehicle_id"), F.col("EVENT_NO_TRIP").alias("trip_id"), "tstamp", "speed")
    return sv.speed_outliers(moves, inputs.enriched_trips(spark, root))


def run_vehicle_encounters(spark: SparkSession, root: str) -> DataFrame:
    """Vehicles that came within 50 metres and 30 seconds of each other."""
    return vehicle_encounters(with_event_time(inputs.readings(spark, root)))


def run_route_shapes(spark: SparkSession, root: str) -> DataFrame:
    """Learn the usual path of every route, store it, and match all readings to it."""
    readings, trips = with_event_time(inputs.readings(spark, root)), inputs.enriched_trips(spark, root)
    stored = new_run_dir(spark, "route-shapes") + "/paths"
    usual_paths(readings, trips).write.parquet(stored)
    return match_to_paths(readings, trips, spark.read.parquet(stored))


def run_discovered_stops(spark: SparkSession, root: str) -> DataFrame:
    """Places where buses of several trips halt, whether or not a stop is listed there."""
    ensure_checkpoint_dir(spark)
    stored = new_run_dir(spark, "discovered-stops")
    halts_by_trip(derive_speed(inputs.readings(spark, root))).write.parquet(f"{stored}/halts")
    by_trip = spark.read.parquet(f"{stored}/halts")
    halting_cells(by_trip).write.parquet(f"{stored}/cells")
    return halting_places(by_trip, spark.read.parquet(f"{stored}/cells"))


def run_passenger_flows(spark: SparkSession, root: str) -> DataFrame:
    """How many passengers ride between each pair of stop locations; a stop that was delivered again counts once."""
    events = inputs.stop_events(spark, root)
    once = events.groupBy(*[c for c in events.columns if c not in ("seq", "ingest_ts")]).agg(F.min("seq").alias("seq"))
    trips = inputs.enriched_trips(spark, root)
    return passenger_flows(cs.split_by_trip(st.build_stops(once), trips).where("known_trip"), trips)
