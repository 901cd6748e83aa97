"""Timeline and report jobs: busiest vehicle, crowded trips and their maps.

The report jobs select trips on the trip table first and build breadcrumbs
(with their per-trip speed windows) only for the chosen trips; see
:mod:`transitflow.operators.reports` for why this is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitflow.operators import geo, maps
from transitflow.operators import reports as rp
from transitflow.operators.constraints import split_by_trip
from transitflow.operators.speeds import build_breadcrumbs, hot_trips, with_event_time
from transitflow.operators.timeline import fill_stop_positions, trip_timeline
from transitflow.operators.tracks import simplified_tracks
from transitflow.plans import inputs
from transitflow.session import ensure_checkpoint_dir, new_run_dir
from transitflow.sinks.geojson import read_feature_collections, write_feature_collections


def run_trip_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Breadcrumbs and stops of known trips, merged."""
    return trip_timeline(inputs.enriched_trips(spark, root), inputs.breadcrumbs(spark, root),
                         inputs.stops(spark, root))


def run_fill_stop_positions(spark: SparkSession, root: str) -> DataFrame:
    """The timeline with stop positions taken from the preceding row."""
    readings = inputs.readings(spark, root)
    stops = inputs.stops(spark, root)
    hot = hot_trips(readings, stops)
    timeline = trip_timeline(inputs.enriched_trips(spark, root), build_breadcrumbs(readings, hot=hot), stops)
    return fill_stop_positions(timeline, hot=hot)


def run_vehicle_trip_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct trips per vehicle on routes above 1."""
    return rp.vehicle_trip_counts(inputs.enriched_trips(spark, root))


def run_busiest_vehicle(spark: SparkSession, root: str) -> DataFrame:
    """The vehicle with most distinct trips on routes above 1."""
    return rp.busiest_vehicle(rp.vehicle_trip_counts(inputs.enriched_trips(spark, root)))


def _materialized(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Compute a small selection once and cut its lineage (reliable checkpoint).

    The selection is read by several branches of the report; without this
    each branch would re-derive the trip table from the raw feeds.
    """
    ensure_checkpoint_dir(spark)
    return df.checkpoint()


def busiest_vehicle_track(spark: SparkSession, root: str) -> DataFrame:
    """Positioned timeline rows of the busiest vehicle's trips on routes above 1."""
    chosen = _materialized(spark, rp.busiest_vehicle_trips(inputs.enriched_trips(spark, root)).select(
        "trip_id", "route_id", "vehicle_id"))
    filled = rp.selected_timeline(chosen, inputs.readings(spark, root), inputs.stops(spark, root))
    return rp.busiest_vehicle_track(filled)


def run_busiest_vehicle_track(spark: SparkSession, root: str) -> DataFrame:
    """The busiest vehicle's positioned track, in time order."""
    return busiest_vehicle_track(spark, root).orderBy(F.col("tstamp").asc_nulls_last(), "trip_id")


def run_trip_average_load(spark: SparkSession, root: str) -> DataFrame:
    """Mean estimated load per trip."""
    return rp.trip_average_load(inputs.enriched_trips(spark, root), inputs.stops(spark, root))


def run_crowded_trips(spark: SparkSession, root: str) -> DataFrame:
    """Trips whose mean load is above 23."""
    return rp.crowded_trips(run_trip_average_load(spark, root))


def crowded_trip_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Positioned timeline rows of the crowded trips."""
    stops = inputs.stops(spark, root)
    chosen = _materialized(spark, rp.crowded_trip_rows(inputs.enriched_trips(spark, root), stops))
    filled = rp.selected_timeline(chosen, inputs.readings(spark, root), stops)
    return rp.crowded_trip_tracks(filled)


def run_crowded_trip_tracks(spark: SparkSession, root: str) -> DataFrame:
    """The crowded trips' positioned tracks, in time order."""
    return crowded_trip_tracks(spark, root).orderBy(F.col("event_time").asc_nulls_last(), "trip_id", "vehicle_id")


def run_speed_features(spark: SparkSession, root: str) -> DataFrame:
    """The busiest vehicle's track as simple speed features."""
    return geo.speed_features(busiest_vehicle_track(spark, root))


def run_track_features(spark: SparkSession, root: str) -> DataFrame:
    """The busiest vehicle's track as full point features."""
    return geo.track_features(busiest_vehicle_track(spark, root)).select(
        "record_type", "seq", F.col("speed_int").alias("speed"), "timestamp", "feature")


_ORDER = ["_time", "trip_id", "seq"]


def _collections(features: DataFrame, time_col: str) -> DataFrame:
    keyed = features.withColumns({"_time": F.col(time_col), "service_date": F.to_date(F.col(time_col))})
    return geo.feature_collections(keyed, ["vehicle_id", "service_date"], _ORDER)


def run_write_feature_collections(spark: SparkSession, root: str) -> DataFrame:
    """The busiest vehicle's features as one FeatureCollection per vehicle and day.

    The collections are also written, one file each, and the returned rows are
    the files read back.
    """
    collections = _collections(geo.track_features(busiest_vehicle_track(spark, root)), "tstamp")
    path = new_run_dir(spark, "feature-collections") + "/collections"
    write_feature_collections(collections, path)
    return read_feature_collections(spark, path).select("vehicle_id", "service_date", "collection")


def _map(spark: SparkSession, track: DataFrame, time_col: str, job: str) -> DataFrame:
    collections = _collections(geo.track_features(track, time_col), time_col)
    path = new_run_dir(spark, job) + "/collections"
    write_feature_collections(collections, path)
    return read_feature_collections(spark, path).select("vehicle_id", "service_date", "features")


def run_busiest_vehicle_map(spark: SparkSession, root: str) -> DataFrame:
    """Whole report: the busiest vehicle's track written as GeoJSON collections."""
    return _map(spark, busiest_vehicle_track(spark, root), "tstamp", "busiest-vehicle-map")


def run_crowded_trips_map(spark: SparkSession, root: str) -> DataFrame:
    """Whole report: the crowded trips' tracks written as GeoJSON collections."""
    return _map(spark, crowded_trip_tracks(spark, root), "event_time", "crowded-trips-map")


def run_network_speed_map(spark: SparkSession, root: str) -> DataFrame:
    """Mean speed of all vehicles per map cell, also written as GeoJSON points at the cells' centres."""
    cells = _materialized(spark, maps.cell_speeds(build_breadcrumbs(inputs.readings(spark, root), missing_position=None)))
    centre = {name: (F.col(cell) + 0.5) / maps.CELLS_PER_DEGREE for name, cell in (("latitude", "lat_cell"), ("longitude", "lon_cell"))}
    points = geo.point_features(cells.withColumns(centre).withColumnRenamed("avg_speed", "speed"), ["speed", "readings"])
    write_feature_collections(geo.tiled_collections(points), new_run_dir(spark, "network-speed-map") + "/collections",
                              ("tile_lat", "tile_lon"))
    return cells


def run_stop_crowding_map(spark: SparkSession, root: str) -> DataFrame:
    """Every stop location's place and mean load, also written as GeoJSON points."""
    known = split_by_trip(inputs.stops(spark, root), inputs.trips(spark, root)).where("known_trip")
    stops = known.select("trip_id", "stop_time", "location_id", "estimated_load")
    places = _materialized(spark, maps.stop_crowding(maps.located_stops(stops, with_event_time(inputs.readings(spark, root)))))
    points = geo.point_features(places, ["location_id", "stops", "avg_load"])
    write_feature_collections(geo.tiled_collections(points), new_run_dir(spark, "stop-crowding-map") + "/collections",
                              ("tile_lat", "tile_lon"))
    return places


# Points in a file of track lines, about.
_FILE_POINTS = 100_000


def run_simplified_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Every trip's track with few points, also written as GeoJSON lines in files of bounded size."""
    tracks = _materialized(spark, simplified_tracks(with_event_time(inputs.readings(spark, root))))
    files = 1 + tracks.count() // _FILE_POINTS
    lines = geo.line_features(tracks, "trip_id", "point_no").withColumn("part", F.pmod(F.xxhash64("trip_id"), F.lit(files)))
    write_feature_collections(geo.feature_collections(lines, ["part"], ["trip_id"]), new_run_dir(spark, "simplified-tracks") + "/collections",
                              ("part",))
    return tracks
