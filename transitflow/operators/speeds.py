"""Event times and speeds of breadcrumb readings.

A reading's speed is the distance it covered since the previous reading of the
same trip divided by the time that passed.  Readings of one trip are ordered by
event time, then vehicle (nulls last), then arrival (``seq``), so that equal
times still have one defined order.  A missing speed takes the next speed of
the same trip, however far ahead; negative speeds are then clipped to zero.

Plan shape.  The windows are partitioned by trip: one shuffle of the readings
on the trip id and two sorts (forward for the previous reading, reverse for the
backfill).  A trip is normally one vehicle's run of one day, but a feed can
send a sentinel trip id for many readings, so trips with more than
``hot_trip_rows`` readings are found first (a count per trip, pre-aggregated
on the map side) and split into *chunks* of one hour of event time.  Chunks
are contiguous in trip order; what crosses a chunk boundary -- the previous
reading of a chunk's first row, and the next speed after a chunk's last gap --
is carried by a small edge table (first and last row of every chunk),
windowed per trip and joined back.  Only the hot trips' rows feed that extra
branch, so without hot trips the plan is the plain single-shuffle window.
Readings without a trip id get no speed; they are spread by a hash of their
arrival key instead of sharing one null partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitflow.functions.calendar import event_timestamp, operating_date

TRIP = "EVENT_NO_TRIP"

# Width of a chunk of a hot trip, in seconds of event time.
CHUNK_SECONDS = 3600

# Chunk of the readings without an event time: the last one, as they come last in a trip.
UNTIMED_CHUNK = 1 << 62

# Trips with more readings than this are split into chunks.
HOT_TRIP_ROWS = 2_000_000


def event_hour(time: str) -> Column:
    """Number of the hour chunk that a zone-less ``time`` lies in; the last one without a time."""
    seconds = F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(time))
    return F.coalesce(F.floor(seconds / F.lit(CHUNK_SECONDS)), F.lit(UNTIMED_CHUNK))


def with_event_time(readings: DataFrame) -> DataFrame:
    """Add ``tstamp`` (operating day plus ACT_TIME) and ``service_date``."""
    return readings.withColumns({
        "tstamp": event_timestamp("OPD_DATE", "ACT_TIME"),
        "service_date": operating_date("OPD_DATE"),
    })


def hot_trips(readings: DataFrame, stops: DataFrame | None = None, hot_trip_rows: int = HOT_TRIP_ROWS) -> list:
    """Trip ids with more than ``hot_trip_rows`` readings and stops (usually none)."""
    rows = readings.select(TRIP)
    if stops is not None:
        rows = rows.union(stops.select("trip_id"))
    counts = rows.where(F.col(TRIP).isNotNull()).groupBy(TRIP).agg(F.count(F.lit(1)).alias("_n"))
    return [r[0] for r in counts.where(F.col("_n") > hot_trip_rows).select(TRIP).collect()]


def _with_chunk(rows: DataFrame, hot: list) -> DataFrame:
    chunk = F.when(F.col(TRIP).isNull(), F.xxhash64("seq"))
    if hot:
        chunk = chunk.when(F.col(TRIP).isin(hot), event_hour("tstamp"))
    return rows.withColumn("_chunk", chunk.otherwise(F.lit(0).cast("bigint")))


def chunk_order(reverse: bool = False) -> Window:
    """Window over one chunk of a trip, in trip order (or its reverse)."""
    if reverse:
        order = [F.col("tstamp").desc_nulls_first(), F.col("VEHICLE_ID").desc_nulls_first(),
                 F.col("seq").desc()]
    else:
        order = [F.col("tstamp").asc_nulls_last(), F.col("VEHICLE_ID").asc_nulls_last(),
                 F.col("seq").asc()]
    return Window.partitionBy(TRIP, "_chunk").orderBy(*order)


def _speed(dm: Column, dt: Column, infinite: bool) -> Column:
    """Metres per second from odometer and clock differences."""
    speed = F.when(dt != 0, F.try_divide(dm, dt))
    if infinite:
        speed = speed.when(dm > 0, F.lit(float("inf"))).when(dm < 0, F.lit(float("-inf")))
    return F.when(F.col(TRIP).isNotNull(), speed)


def _speed_chain(readings: DataFrame, fill: bool, infinite: bool = False,
                 hot_trip_rows: int = HOT_TRIP_ROWS, hot: list | None = None) -> DataFrame:
    """Readings with ``raw_speed`` and, with ``fill``, the unclipped in-trip fill ``_filled``.

    ``hot`` lists the trips to split; when None it is found with :func:`hot_trips`.
    Which trips are split never changes the result, only how work is spread.
    """
    rows = readings if "tstamp" in readings.columns else with_event_time(readings)
    if hot is None:
        hot = hot_trips(rows, hot_trip_rows=hot_trip_rows)
    rows = _with_chunk(rows, hot)
    if hot:
        # Joined readings may lie together by trip, which would do for the windows; a hot trip has to be spread.
        rows = rows.repartition(TRIP, "_chunk")
    w = chunk_order()
    rows = rows.withColumns({
        "_raw": _speed(F.col("METERS") - F.lag("METERS").over(w),
                       F.col("ACT_TIME") - F.lag("ACT_TIME").over(w), infinite),
        "_first": F.lag(F.lit(1)).over(w).isNull(),
    })
    if fill:
        rows = rows.withColumn("_after", F.last("_raw", ignorenulls=True).over(
            chunk_order(reverse=True).rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    if not hot:
        out = rows.withColumns({"raw_speed": F.col("_raw"), "_is_trip_start": F.col("_first")})
        return out.withColumn("_filled", F.col("_after")) if fill else out

    # Edge table of the hot trips: first and last row of every chunk.
    w_hot = chunk_order()
    edge_rows = rows.where(F.col(TRIP).isin(hot)).withColumn("_last", F.lead(F.lit(1)).over(w_hot).isNull())
    first_fields = [F.col("METERS"), F.col("ACT_TIME")] + ([F.col("_after")] if fill else [])
    edges = (edge_rows.where(F.col("_first") | F.col("_last"))
             .groupBy(TRIP, "_chunk").agg(
                 F.max(F.when(F.col("_first"), F.struct(*first_fields))).alias("_f"),
                 F.max(F.when(F.col("_last"), F.struct("METERS", "ACT_TIME"))).alias("_l")))
    across = Window.partitionBy(TRIP).orderBy(F.col("_chunk").asc_nulls_last())
    has_prev = F.lag(F.lit(1)).over(across).isNotNull()
    edges = edges.withColumns({
        "_first_raw": F.when(has_prev, _speed(
            F.col("_f.METERS") - F.lag("_l.METERS").over(across),
            F.col("_f.ACT_TIME") - F.lag("_l.ACT_TIME").over(across), infinite)),
        "_chunk_start": ~has_prev,
    })
    keep = [TRIP, "_chunk", "_first_raw", "_chunk_start"]
    if fill:
        edges = edges.withColumn("_chunk_first", F.coalesce(F.col("_first_raw"), F.col("_f._after")))
        later = Window.partitionBy(TRIP).orderBy(F.col("_chunk").desc_nulls_first()) \
            .rowsBetween(Window.unboundedPreceding, -1)
        edges = edges.withColumn("_next", F.last("_chunk_first", ignorenulls=True).over(later))
        keep.append("_next")

    joined = rows.join(edges.select(*keep), [TRIP, "_chunk"], "left").select(*rows.columns, *keep[2:])
    stitched = F.col("_first_raw").isNotNull() | F.col("_chunk_start").isNotNull()
    joined = joined.withColumns({
        "raw_speed": F.when(stitched & F.col("_first"), F.col("_first_raw")).otherwise(F.col("_raw")),
        "_is_trip_start": F.col("_first") & F.coalesce(F.col("_chunk_start"), F.lit(True)),
    })
    if fill:
        joined = joined.withColumn("_filled", F.coalesce(F.col("raw_speed"), F.col("_after"), F.col("_next")))
    return joined


_INTERNAL = ["_chunk", "_raw", "_first", "_after", "_first_raw", "_next", "_chunk_start",
             "_is_trip_start", "_filled"]


def _clip(c: Column) -> Column:
    return F.when(c < 0, F.lit(0.0)).otherwise(c)


def derive_speed(readings: DataFrame, hot_trip_rows: int = HOT_TRIP_ROWS,
                 hot: list | None = None) -> DataFrame:
    """Add ``raw_speed``: metres per second since the trip's previous reading.

    Null on a trip's first reading, when either odometer value is missing, when
    no time passed, and for readings without a trip id.  Negative values stay.
    """
    out = _speed_chain(readings, fill=False, hot_trip_rows=hot_trip_rows, hot=hot)
    return out.drop(*[c for c in _INTERNAL if c in out.columns])


def speeds(readings: DataFrame, hot_trip_rows: int = HOT_TRIP_ROWS, hot: list | None = None) -> DataFrame:
    """Readings with ``tstamp``, ``service_date``, ``raw_speed`` and ``speed``.

    ``speed`` is the raw speed, or the nearest later raw speed of the same trip
    when it is missing (never one of another trip), clipped at zero.
    """
    out = _speed_chain(readings, fill=True, hot_trip_rows=hot_trip_rows, hot=hot).withColumn(
        "speed", _clip(F.col("_filled")))
    return out.drop(*[c for c in _INTERNAL if c in out.columns])


def fill_missing_position(readings: DataFrame, value: float | None = 0.0) -> DataFrame:
    """Replace each missing coordinate, separately, by ``value`` (None keeps nulls)."""
    if value is None:
        return readings
    return readings.withColumns({
        "GPS_LATITUDE": F.coalesce(F.col("GPS_LATITUDE"), F.lit(float(value))),
        "GPS_LONGITUDE": F.coalesce(F.col("GPS_LONGITUDE"), F.lit(float(value))),
    })


def build_breadcrumbs(readings: DataFrame, missing_position: float | None = 0.0,
                      hot_trip_rows: int = HOT_TRIP_ROWS, hot: list | None = None) -> DataFrame:
    """Stored breadcrumb rows, one per reading (repeats and trip-less rows kept).

    Columns: seq, tstamp, latitude, longitude, speed, trip_id, service_date.
    """
    rows = fill_missing_position(speeds(readings, hot_trip_rows, hot), missing_position)
    return rows.select(
        "seq", "tstamp",
        F.col("GPS_LATITUDE").alias("latitude"),
        F.col("GPS_LONGITUDE").alias("longitude"),
        "speed",
        F.col(TRIP).alias("trip_id"),
        "service_date",
    )


# --- legacy speeds: one fill over the whole order ---------------------------

# Trips are grouped into id ranges of this width for the cross-trip fill.
_TRIP_BUCKET_WIDTH = 1 << 20


def reference_speeds(readings: DataFrame, hot_trip_rows: int = HOT_TRIP_ROWS) -> DataFrame:
    """Legacy speeds, kept for comparison with earlier loads.

    The legacy rule sorts the whole batch by trip (nulls last), event time,
    vehicle and arrival, takes differences within each trip, turns zero
    elapsed time into +/-infinity (or null without movement), and then fills
    each gap from the next value in the *whole* order, so a trip's trailing
    gap takes the first speed of a later trip.  Negatives, -infinity included,
    become 0.0 at the end.

    The whole-order fill is done in levels so that no task sees all rows:
    within each trip (chunked as above), then across trips through each
    trip's first value, itself filled within id ranges and then across a
    one-row-per-range table.  Returns ``seq, speed``.
    """
    rows = _speed_chain(readings, fill=True, infinite=True, hot_trip_rows=hot_trip_rows)

    # One row per trip: the trip's first value, taken from its first chunk.
    firsts = (rows.where(F.col(TRIP).isNotNull() & F.col("_is_trip_start"))
              .select(F.col(TRIP).alias("_trip"), F.col("_filled").alias("_first_value")))
    firsts = firsts.withColumn("_bucket", F.floor(F.col("_trip") / _TRIP_BUCKET_WIDTH))
    later_in_bucket = Window.partitionBy("_bucket").orderBy(F.col("_trip").desc()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    firsts = firsts.withColumn("_next_in_bucket",
                               F.last("_first_value", ignorenulls=True).over(later_in_bucket))
    buckets = firsts.groupBy("_bucket").agg(F.min_by(
        "_first_value", F.when(F.col("_first_value").isNotNull(), F.col("_trip"))).alias("_bucket_first"))
    later_bucket = Window.orderBy(F.col("_bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("_next_bucket", F.last("_bucket_first", ignorenulls=True).over(later_bucket))
    carry = firsts.join(buckets.select("_bucket", "_next_bucket"), "_bucket").select(
        "_trip", F.coalesce("_next_in_bucket", "_next_bucket").alias("_carry"))

    joined = rows.join(carry, rows[TRIP] == carry["_trip"], "left")
    return joined.select("seq", _clip(F.coalesce(F.col("_filled"), F.col("_carry"))).alias("speed"))
