"""The per-trip timeline: breadcrumbs and stop events of known trips, merged.

Route and vehicle always come from the trip, never from a stop row.  A stop has
no position of its own; it borrows the position of the row just before it in
its trip (one step only -- this is not a forward fill).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitflow.operators.speeds import HOT_TRIP_ROWS, event_hour

TIMELINE_COLUMNS = ["record_type", "seq", "event_time", "route_id", "trip_id", "vehicle_id",
                    "latitude", "longitude", "speed", "train_mileage", "estimated_load"]


def trip_breadcrumbs(trips: DataFrame, breadcrumbs: DataFrame) -> DataFrame:
    """Breadcrumbs of known trips as timeline rows (tag 'Breadcrumb')."""
    joined = breadcrumbs.join(trips.select("trip_id", "route_id", "vehicle_id"), "trip_id")
    return joined.select(
        F.lit("Breadcrumb").alias("record_type"), "seq", F.col("tstamp").alias("event_time"),
        "route_id", "trip_id", "vehicle_id", "latitude", "longitude", "speed",
        F.lit(None).cast("double").alias("train_mileage"),
        F.lit(None).cast("int").alias("estimated_load"))


def trip_stops(trips: DataFrame, stops: DataFrame) -> DataFrame:
    """Stops of known trips as timeline rows (tag 'Stop', speed 0, no position)."""
    joined = stops.select("seq", "trip_id", "stop_time", "train_mileage", "estimated_load").join(
        trips.select("trip_id", "route_id", "vehicle_id"), "trip_id")
    return joined.select(
        F.lit("Stop").alias("record_type"), "seq", F.col("stop_time").alias("event_time"),
        "route_id", "trip_id", "vehicle_id",
        F.lit(None).cast("double").alias("latitude"), F.lit(None).cast("double").alias("longitude"),
        F.lit(0.0).alias("speed"), "train_mileage", "estimated_load")


def trip_timeline(trips: DataFrame, breadcrumbs: DataFrame, stops: DataFrame) -> DataFrame:
    """Breadcrumbs and stops of known trips, one row each (``UNION ALL``)."""
    return trip_breadcrumbs(trips, breadcrumbs).unionByName(trip_stops(trips, stops))


def fill_stop_positions(timeline: DataFrame, hot_trip_rows: int = HOT_TRIP_ROWS,
                        hot: list | None = None) -> DataFrame:
    """Give a row without a coordinate the original one of the row just before it.

    Rows of a trip are ordered by event time (nulls last), 'Breadcrumb' before
    'Stop', then ``seq``.  Latitude and longitude are filled separately, from
    the preceding row's original values.

    The window is partitioned by trip.  Trips with more than ``hot_trip_rows``
    rows are split into hour chunks of event time; the first row of a chunk
    takes the preceding row from the last row of the previous chunk, carried
    by a small edge table of the hot trips only.  ``hot`` may be passed in
    (for example the hot trips of the readings the timeline was built from);
    which trips are split never changes the result.
    """
    if hot is None:
        counts = timeline.groupBy("trip_id").agg(F.count(F.lit(1)).alias("_n"))
        hot = [r[0] for r in counts.where(F.col("_n") > hot_trip_rows).select("trip_id").collect()
               if r[0] is not None]
    chunk = F.when(F.col("trip_id").isin(hot), event_hour("event_time")).otherwise(F.lit(0)) if hot else F.lit(0)
    rows = timeline.withColumn("_chunk", chunk.cast("bigint"))
    if hot:
        # Joined rows lie together by trip, which would do for the window; a hot trip has to be spread.
        rows = rows.repartition("trip_id", "_chunk")
    w = Window.partitionBy("trip_id", "_chunk").orderBy(
        F.col("event_time").asc_nulls_last(), F.col("record_type").asc(), F.col("seq").asc())
    rows = rows.withColumns({
        "_plat": F.lag("latitude").over(w), "_plon": F.lag("longitude").over(w),
        "_first": F.lag(F.lit(1)).over(w).isNull(),
    })
    if hot:
        last = F.lead(F.lit(1)).over(w).isNull()
        edges = (rows.where(F.col("trip_id").isin(hot)).withColumn("_last", last).where("_last")
                 .groupBy("trip_id", "_chunk").agg(F.max(F.struct("latitude", "longitude")).alias("_l")))
        across = Window.partitionBy("trip_id").orderBy(F.col("_chunk").asc_nulls_last())
        edges = edges.select("trip_id", "_chunk", F.lit(True).alias("_hot"),
                             F.lag("_l.latitude").over(across).alias("_elat"),
                             F.lag("_l.longitude").over(across).alias("_elon"))
        rows = rows.join(edges, ["trip_id", "_chunk"], "left")
        from_edge = F.col("_first") & F.col("_hot").isNotNull()
        rows = rows.withColumns({
            "_plat": F.when(from_edge, F.col("_elat")).otherwise(F.col("_plat")),
            "_plon": F.when(from_edge, F.col("_elon")).otherwise(F.col("_plon")),
        }).drop("_hot", "_elat", "_elon")
    out = rows.withColumns({
        "latitude": F.coalesce(F.col("latitude"), F.col("_plat")),
        "longitude": F.coalesce(F.col("longitude"), F.col("_plon")),
    })
    return out.select(*timeline.columns)


def positioned(timeline: DataFrame) -> DataFrame:
    """Rows with both coordinates present (0.0 counts as present)."""
    return timeline.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
