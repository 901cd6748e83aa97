"""GeoJSON point features and feature collections for the speed map.

Features are built with ``to_json`` over nested structs, entirely in the JVM.
A collection holds one vehicle's features of one service day: that shard is
bounded by a day of one vehicle's readings, so collecting it into one row never
gathers an unbounded group.  Features inside it keep track order by sorting an
array of (order keys, feature) structs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitflow.functions.calendar import timestamp_text


def _finite(c: str) -> Column:
    col = F.col(c)
    return col.isNotNull() & ~F.isnan(col) & (F.abs(col) != F.lit(float("inf")))


def _drawable(track: DataFrame) -> DataFrame:
    return track.where(_finite("longitude") & _finite("latitude") & _finite("speed"))


def _point(properties: Column) -> Column:
    return F.struct(
        F.lit("Feature").alias("type"),
        F.struct(F.lit("Point").alias("type"),
                 F.array(F.col("longitude"), F.col("latitude")).alias("coordinates")).alias("geometry"),
        properties.alias("properties"))


def speed_features(track: DataFrame) -> DataFrame:
    """Point features carrying the speed truncated toward zero to an integer.

    Rows with a missing or non-finite longitude, latitude or speed are skipped.
    """
    rows = _drawable(track).withColumn("speed", F.col("speed").try_cast("int"))
    return rows.select("record_type", "seq", "longitude", "latitude", "speed",
                       F.to_json(_point(F.struct("speed"))).alias("feature"))


def track_features(track: DataFrame, time_col: str = "tstamp") -> DataFrame:
    """Point features with speed, vehicle, route, load, mileage and time.

    The speed is rounded to two decimals (halves away from zero) and then
    truncated to an integer; the time is written ``yyyy-MM-dd HH:mm:ss``
    without any zone conversion.  Missing values are written as JSON null.
    Keeps the track's own columns next to ``speed_int``, ``timestamp`` and
    ``feature``.
    """
    rows = _drawable(track).withColumns({
        "speed_int": F.round(F.col("speed"), 2).try_cast("int"),
        "timestamp": timestamp_text(time_col),
    })
    props = F.struct(F.col("speed_int").alias("speed"), "vehicle_id", "route_id", "estimated_load",
                     "train_mileage", "timestamp")
    return rows.withColumn("feature", F.to_json(_point(props), {"ignoreNullFields": "false"}))


def point_features(places: DataFrame, properties: list[str]) -> DataFrame:
    """``places`` with a point ``feature`` that carries ``properties``, missing ones as JSON null."""
    return places.withColumn("feature", F.to_json(_point(F.struct(*properties)), {"ignoreNullFields": "false"}))


def line_features(points: DataFrame, key: str, order: str) -> DataFrame:
    """One line ``feature`` per ``key``, its only property, through its ``points`` in ``order``; a single point stays a point."""
    place = F.array("longitude", "latitude")
    lines = points.groupBy(key).agg(F.sort_array(F.collect_list(F.struct(order, place.alias("place")))).alias("_places"))

    def feature(shape: str, coordinates: Column) -> Column:
        return F.to_json(F.struct(
            F.lit("Feature").alias("type"), F.struct(F.lit(shape).alias("type"), coordinates.alias("coordinates")).alias("geometry"),
            F.struct(key).alias("properties")))

    return lines.select(key, F.when(F.size("_places") == 1, feature("Point", F.col("_places")[0]["place"]))
                        .otherwise(feature("LineString", F.col("_places.place"))).alias("feature"))


def tiled_collections(features: DataFrame, tiles_per_degree: int = 10) -> DataFrame:
    """One FeatureCollection per square map tile (``tile_lat, tile_lon``), so that none grows with the network."""
    tiled = features.withColumns({
        name: F.floor(F.col(c) * tiles_per_degree) for name, c in (("tile_lat", "latitude"), ("tile_lon", "longitude"))})
    return feature_collections(tiled, ["tile_lat", "tile_lon"], ["latitude", "longitude"])


def feature_collections(features: DataFrame, shard: list[str], order: list[str]) -> DataFrame:
    """One FeatureCollection document per ``shard`` group, features in ``order``.

    ``features`` needs the ``shard`` and ``order`` columns and ``feature``
    (a GeoJSON text).  Returns the shard columns, ``features`` (the count) and
    ``collection`` (the document).
    """
    entry = F.struct(*[F.col(c) for c in order], F.col("feature"))
    grouped = features.groupBy(*shard).agg(F.sort_array(F.collect_list(entry)).alias("_entries"))
    body = F.array_join(F.transform("_entries", lambda e: e["feature"]), ",")
    return grouped.select(
        *shard, F.size("_entries").cast("bigint").alias("features"),
        F.concat(F.lit('{"type":"FeatureCollection","features":['), body, F.lit("]}")).alias("collection"))
