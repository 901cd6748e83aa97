"""Load jobs: check, transform and store the trip, breadcrumb and stop tables.

Stored layout under a ``store`` folder (all Parquet, partitioned by
``service_date`` unless noted):

* ``trip``, ``breadcrumb``, ``stop`` -- the tables;
* ``trip_rejected``, ``stop_rejected`` -- rejected candidates with a reason;
  rejected stops keep all their columns;
* ``file_rejected`` (by ``ingest_date``), ``page_rejected`` -- unreadable inputs;
* ``quality_report`` -- the checks of the last load (one folder per batch when
  loaded incrementally).

Every write replaces only the partitions it produces (dynamic partition
overwrite), so re-running a load on the same input leaves the same tables.
Breadcrumbs create the trips that stops refer to.  A stop that arrives before
its trip waits among the rejected ones; loading breadcrumbs accepts it, and gives
every trip it writes the route and direction of the stops stored so far.

Incremental loads (streams, late readings) keep the arrived records in a raw
table and recompute whole service dates.  A trip can carry readings of two
operating days (a faulty reading with the previous day), and a new reading can
change the speeds of its whole trip.  So a batch rewrites the dates of its own
readings and the other dates of their trips, and no more.

Three small tables say which dates a batch has to read.  ``reading_dates`` and
``stop_dates`` keep the dates of each trip's readings and stops, in folders by a
hash of the trip; ``date_links`` keeps the dates that share a trip.  They are only
ever appended to: a pair that is repeated or out of date makes a load read a date
more, and never changes its result.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitflow.functions.calendar import operating_date
from transitflow.operators import checks as ck
from transitflow.operators import constraints as cs
from transitflow.operators import speeds as sp
from transitflow.operators import stops as st
from transitflow.operators import trips as tr
from transitflow.session import ensure_checkpoint_dir, new_run_dir
from transitflow.sinks.tables import (has_data, on_dates, partition_counts, read_stored, replace_dates,
                                      table_location, write_partitioned)

SUMMARY_COLUMNS = ["table_name", "service_date", "rows"]


#: Folders of the tables that keep each trip's dates.
TRIP_FOLDERS = 16


# --- dates of trips ----------------------------------------------------------

def _in_folders(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn("folder", F.pmod(F.xxhash64("trip_id"), F.lit(TRIP_FOLDERS)).cast("int"))


def note_dates(pairs: DataFrame, path: str) -> None:
    """Append the pairs of ``trip_id`` and ``service_date`` that aren't noted yet; those without a trip are left out."""
    pairs = pairs.where(F.col("trip_id").isNotNull()).distinct()
    if has_data(pairs.sparkSession, path):
        noted = pairs.sparkSession.read.parquet(path).drop("folder").alias("noted")
        pairs = pairs.alias("new").join(noted, (F.col("new.trip_id") == F.col("noted.trip_id"))
                                        & F.col("new.service_date").eqNullSafe(F.col("noted.service_date")), "left_anti")
    (_in_folders(pairs).hint("rebalance", F.col("folder"))
     .write.mode("append").partitionBy("folder").parquet(path))


def _noted_dates(spark: SparkSession, path: str, trips: DataFrame) -> DataFrame:
    """Noted pairs of ``trips`` (``trip_id``), read from the folders that can hold them."""
    folders = [r[0] for r in _in_folders(trips.select("trip_id")).select("folder").distinct().collect()]
    if not has_data(spark, path):
        return spark.createDataFrame([], "trip_id bigint, service_date date")
    noted = spark.read.parquet(path).where(F.col("folder").isin(folders)).drop("folder")
    return noted.join(trips.select("trip_id"), "trip_id", "left_semi").distinct()


def dates_of_trips(spark: SparkSession, path: str, trips: DataFrame) -> list:
    """Service dates noted for any of ``trips``."""
    return [r[0] for r in _noted_dates(spark, path, trips).select("service_date").distinct().collect()]


# --- breadcrumbs -------------------------------------------------------------

def _null_key_rejects(firsts: DataFrame) -> DataFrame:
    """Rejected trip candidates with the service date of their first reading."""
    return cs.reject_null_trip_keys(firsts).join(
        firsts.select("seq", operating_date("opd_date").alias("service_date")), "seq")


def _with_stored_routes(trips: DataFrame, store: str) -> DataFrame:
    """``trips`` with route and direction from their stored stops, those still waiting for a trip included."""
    spark = trips.sparkSession
    for_routes = ["trip_id", "seq", "route_id", "direction"]
    dates = dates_of_trips(spark, table_location(store, "stop_dates"), trips.select("trip_id"))
    stops = [read_stored(spark, path).where(on_dates(dates)).select(*for_routes)
             for path in (table_location(store, "stop"), table_location(store, "stop_rejected")) if dates and has_data(spark, path)]
    return tr.enrich_trips(trips, reduce(DataFrame.unionByName, stops)) if stops else trips


def _accept_waiting_stops(spark: SparkSession, store: str, new_trips: DataFrame) -> None:
    """Judge the stops of every date anew on which a rejected stop has one of ``new_trips``."""
    waiting_path, stop_path = table_location(store, "stop_rejected"), table_location(store, "stop")
    if not has_data(spark, waiting_path):
        return
    near = dates_of_trips(spark, table_location(store, "stop_dates"), new_trips)
    waiting = read_stored(spark, waiting_path).where(on_dates(near)).drop("reason")
    dates = [r[0] for r in waiting.join(new_trips, "trip_id", "left_semi").select("service_date").distinct().collect()]
    if dates:
        if has_data(spark, stop_path):
            # A run that ended between the two writes of store_stops left rows in both tables.
            waiting = waiting.unionByName(read_stored(spark, stop_path)).dropDuplicates()
        trips = read_stored(spark, table_location(store, "trip")).select("trip_id")
        store_stops(waiting.where(on_dates(dates)), trips, store, dates)


def _write_breadcrumb_tables(readings: DataFrame, store: str) -> None:
    # One row per trip, computed once and shared by the trip table and its rejects.
    ensure_checkpoint_dir(readings.sparkSession)
    firsts = tr.first_record_per_trip(readings).checkpoint()
    trips = tr.build_trips(firsts)
    write_partitioned(_with_stored_routes(trips, store), table_location(store, "trip"))
    _accept_waiting_stops(readings.sparkSession, store, trips.select("trip_id"))
    _null_key_rejects(firsts).write.mode("overwrite").parquet(table_location(store, "trip_rejected"))
    write_partitioned(sp.build_breadcrumbs(readings), table_location(store, "breadcrumb"))


def breadcrumb_summary(spark: SparkSession, store: str) -> DataFrame:
    """Stored rows per table and service date, read back from the store."""
    out = partition_counts(spark, table_location(store, "trip"), "trip")
    out = out.unionByName(partition_counts(spark, table_location(store, "breadcrumb"), "breadcrumb"))
    return out.unionByName(partition_counts(spark, table_location(store, "trip_rejected"), "trip_rejected"))


def load_breadcrumbs(spark: SparkSession, readings: DataFrame, store: str) -> DataFrame:
    """Check, transform and store readings; returns rows per table and service date.

    ``readings`` has ``seq`` (any orderable arrival key), ``ingest_ts`` and the
    ten feed fields.
    """
    ck.quality_report(readings).write.mode("overwrite").parquet(table_location(store, "quality_report"))
    _write_breadcrumb_tables(readings, store)
    return breadcrumb_summary(spark, store)


# --- stops -------------------------------------------------------------------

def store_stops(stops: DataFrame, trips: DataFrame, store: str, dates: list | None = None) -> DataFrame:
    """Store ``stops`` as accepted or rejected, as all that is known of ``dates`` (by default, their own).

    Returns the accepted ones.
    """
    ensure_checkpoint_dir(stops.sparkSession)
    judged = cs.split_by_trip(stops, trips.select("trip_id")).select(*stops.columns, "known_trip").checkpoint()
    if dates is None:
        dates = [r[0] for r in judged.select("service_date").distinct().collect()]
    note_dates(judged.select("trip_id", "service_date"), table_location(store, "stop_dates"))
    accepted = judged.where("known_trip").drop("known_trip")
    rejected = judged.where(~F.col("known_trip")).drop("known_trip").withColumn("reason", F.lit("unknown_trip"))
    replace_dates(accepted, table_location(store, "stop"), dates)
    replace_dates(rejected, table_location(store, "stop_rejected"), dates)
    return accepted


def enrich_stored_trips(spark: SparkSession, store: str, stops: DataFrame,
                         dates: list | None = None) -> None:
    """Rewrite stored trips (of ``dates``, or all) with route and direction from stops."""
    ensure_checkpoint_dir(spark)
    trips = read_stored(spark, table_location(store, "trip"))
    if dates is not None:
        trips = trips.where(on_dates(dates))
    current = trips.select(*tr.TRIP_COLUMNS).checkpoint()
    enriched = tr.enrich_trips(current, stops.join(current.select("trip_id"), "trip_id", "left_semi"))
    write_partitioned(enriched, table_location(store, "trip"))


def stop_summary(spark: SparkSession, store: str) -> DataFrame:
    """Stored stops, rejected stops and trips set from a stop, per service date."""
    stops = read_stored(spark, table_location(store, "stop"))
    trips = read_stored(spark, table_location(store, "trip"))
    enriched = trips.join(stops.select("trip_id"), "trip_id", "left_semi").groupBy("service_date").agg(
        F.count(F.lit(1)).alias("rows")).select(F.lit("trip_enriched").alias("table_name"), "service_date", "rows")
    return (partition_counts(spark, table_location(store, "stop"), "stop")
            .unionByName(partition_counts(spark, table_location(store, "stop_rejected"), "stop_rejected"))
            .unionByName(enriched))


def load_stops(spark: SparkSession, stop_records: DataFrame, store: str) -> DataFrame:
    """Transform stop records, store accepted and rejected rows, enrich trips.

    ``stop_records`` has ``seq``, ``trip_id``, ``timestamp`` and the sixteen
    stop fields.  The trip table must exist.
    """
    trips = read_stored(spark, table_location(store, "trip"))
    accepted = store_stops(st.build_stops(stop_records), trips, store)
    enrich_stored_trips(spark, store, accepted)
    return stop_summary(spark, store)


# --- incremental recompute ---------------------------------------------------

def append_arrivals(records: DataFrame, raw_path: str, batch_id: int,
                    partition_by: str = "service_date") -> None:
    """Store one batch of arrived records, replacing that batch's partitions on retry."""
    write_partitioned(records.withColumn("batch_id", F.lit(batch_id)), raw_path,
                      [partition_by, "batch_id"])


def _linked_dates(new: DataFrame, store: str) -> list:
    """Service dates of ``new`` pairs of trip and date, and all other dates of their trips."""
    spark = new.sparkSession
    path = table_location(store, "reading_dates")
    note_dates(new, path)
    links = (new.join(_noted_dates(spark, path, new).withColumnRenamed("service_date", "other_date"), "trip_id")
             .select("service_date", "other_date").distinct().checkpoint())
    crossing = links.where(~F.col("service_date").eqNullSafe(F.col("other_date")))
    if not crossing.isEmpty():
        crossing.coalesce(1).write.mode("append").parquet(table_location(store, "date_links"))
    return [r[0] for r in new.select("service_date").union(links.select("other_date")).distinct().collect()]


def _dates_sharing_a_trip(spark: SparkSession, store: str, dates: list) -> set:
    """Other dates on which a trip of ``dates`` has readings."""
    path = table_location(store, "date_links")
    if not has_data(spark, path):
        return set()
    links = spark.read.parquet(path)
    both_ways = links.unionByName(links.select(F.col("other_date").alias("service_date"), F.col("service_date").alias("other_date")))
    return {r[0] for r in both_ways.where(on_dates(dates)).select("other_date").distinct().collect()}


def recompute_breadcrumb_dates(spark: SparkSession, raw_path: str, store: str, batch_id: int,
                               hot: list | None = None) -> list:
    """Rebuild trips and breadcrumbs of every service date that the arrivals of ``batch_id`` can change.

    Trips with a row on such a date are read whole, whichever dates they cross.
    ``hot`` optionally lists trips to split in the speed windows (see
    :mod:`transitflow.operators.speeds`); by default they are found anew.
    Returns the service dates rewritten.
    """
    ensure_checkpoint_dir(spark)
    raw = read_stored(spark, raw_path)
    new = (raw.where(F.col("batch_id") == batch_id)
           .select(F.col("EVENT_NO_TRIP").alias("trip_id"), "service_date").distinct().checkpoint())
    dates = _linked_dates(new, store)
    reach = list(set(dates) | _dates_sharing_a_trip(spark, store, dates))
    readings = raw.where(on_dates(reach)).drop("service_date", "batch_id")

    trips = tr.trips_from_readings(readings).where(on_dates(dates)).checkpoint()
    replace_dates(_with_stored_routes(trips, store).checkpoint(), table_location(store, "trip"), dates)
    _accept_waiting_stops(spark, store, trips.select("trip_id"))
    write_partitioned(sp.build_breadcrumbs(readings, hot=hot).where(on_dates(dates)), table_location(store, "breadcrumb"))
    rejected_path = table_location(store, "trip_rejected")
    if not has_data(spark, rejected_path) or not new.where(F.col("trip_id").isNull()).isEmpty():
        # The trip-less candidate is a single group over every arrival: recompute it whole.
        firsts = tr.first_record_per_trip(raw.where(F.col("EVENT_NO_TRIP").isNull()).drop("service_date", "batch_id"))
        _null_key_rejects(firsts).write.mode("overwrite").parquet(rejected_path)
    return dates


def replay_late_readings(spark: SparkSession, readings: DataFrame, store: str) -> list[tuple]:
    """Load readings one arrival day at a time, recomputing each touched service date.

    Returns ``(ingest_date, service_dates)`` pairs, one per arrival day.  After
    the last day the stored tables equal a one-shot :func:`load_breadcrumbs`.
    """
    raw_path = table_location(store, "raw_readings")
    dated = readings.withColumns({"_ingest_date": F.to_date("ingest_ts"),
                                  "service_date": operating_date("OPD_DATE")})
    # Stored by arrival day once, so that each day's load reads its own arrivals and not all readings.
    arrivals = new_run_dir(spark, "arrivals")
    write_partitioned(dated, arrivals, ["_ingest_date"])
    days = dated.groupBy("_ingest_date").agg(F.count_distinct("service_date").alias("dates")).collect()
    # A trip hot in any day's recompute is hot over all readings, so one search covers every day.
    hot = sp.hot_trips(readings)
    out = []
    for batch_id, (day, dates) in enumerate(sorted(days)):
        arrived = spark.read.parquet(arrivals).where(F.col("_ingest_date") == F.lit(day)).drop("_ingest_date")
        append_arrivals(arrived, raw_path, batch_id)
        recompute_breadcrumb_dates(spark, raw_path, store, batch_id, hot)
        out.append((day, dates))
    ck.quality_report(readings).write.mode("overwrite").parquet(table_location(store, "quality_report"))
    return out


def as_date(value) -> dt.date | None:
    """A date value as ``datetime.date`` (Spark may hand back a datetime)."""
    return value.date() if isinstance(value, dt.datetime) else value
