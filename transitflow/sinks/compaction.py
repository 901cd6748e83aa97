"""Compaction of the stored tables: few files for each service date, with rows that are read together kept together.

Repeated loads leave many small files, which slow every report.  Compaction
writes the tables anew into a folder of their own and leaves the old store as it
is.  Reports can go on meanwhile, and a run that fails loses nothing; once it is
complete, the new table folders take the place of the old ones.

Breadcrumbs of a date are ordered along a space-filling curve, so that a file, and
each row group in it, covers a small part of the map and a report on one area can skip
the others.  Trips and stops are ordered by trip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitflow.operators.maps import on_earth
from transitflow.session import new_run_dir
from transitflow.sinks.tables import has_data, on_dates, read_stored, table_location

# Rows that a file of a large date holds, about, and at most.
FILE_ROWS = 750_000
MOST_ROWS = 1_000_000

# Cells of the curve along each side of the map are two to this power: about 300 metres at the equator.
_CURVE_BITS = 17

# Trips in a row that are counted together when a date is cut into files.
_TRIPS_TOGETHER = 1000


def curve_cell(latitude: str, longitude: str, bits: int = _CURVE_BITS) -> Column:
    """Number of a place's map cell along a Z-shaped curve; -1 for places that aren't on earth.

    The bits of both cell numbers take turns, so near numbers mostly lie near each other.
    """
    side = 1 << bits
    y, x = (F.least(F.floor((F.col(c) / span + 0.5) * side), F.lit(side - 1)).cast("bigint") for c, span in ((latitude, 180), (longitude, 360)))
    # Binary digits read as digits to base 4 leave a free bit before each one.
    spread_y, spread_x = (F.conv(F.bin(axis), 4, 10).cast("bigint") for axis in (y, x))
    return F.when(on_earth(latitude, longitude), spread_y * 2 + spread_x).otherwise(F.lit(-1).cast("bigint"))


def _with_file(rows: DataFrame, work: str, file_rows: int) -> DataFrame:
    """``rows`` with the number of their ``file`` within their service date, by their ``place``.

    Places are counted only on dates too large for one file.  A file holds a stretch of places, and rows of one place may be dealt to several.
    """
    spark = rows.sparkSession
    sizes = rows.groupBy("service_date").agg(F.count(F.lit(1)).alias("n"))
    large = [r[0] for r in sizes.where(F.col("n") > file_rows).select("service_date").collect()]
    if not large:
        return rows.withColumn("file", F.lit(0).cast("bigint"))
    in_order = Window.partitionBy("service_date").orderBy("place")
    counts = rows.where(on_dates(large)).groupBy("service_date", "place").agg(F.count(F.lit(1)).alias("here"))
    counts = counts.withColumn("after", F.sum("here").over(in_order)).withColumn("before", F.col("after") - F.col("here"))
    # Only the places where a file ends are kept: at most one row for each file, whatever the number of places.
    ends = counts.where(F.floor(F.col("before") / file_rows) < F.floor(F.col("after") / file_rows))
    (ends.select(F.col("service_date").alias("day"), F.col("place").alias("end"), F.lead("place").over(in_order).alias("next_end"), "here", "before", "after")
     .write.parquet(f"{work}/ends"))
    at_or_past = (F.col("place") >= F.col("end")) & (F.col("next_end").isNull() | (F.col("place") < F.col("next_end")))
    joined = rows.join(F.broadcast(spark.read.parquet(f"{work}/ends")), F.col("service_date").eqNullSafe(F.col("day")) & at_or_past, "left")
    dealt = F.col("before") + F.pmod(F.xxhash64(*rows.columns), F.col("here"))
    number = F.floor(F.when(F.col("place") == F.col("end"), dealt).otherwise(F.col("after")) / file_rows)
    return joined.select(*rows.columns, F.coalesce(number, F.lit(0)).alias("file"))


def compact_table(rows: DataFrame, place: Column, order: list[str], path: str, file_rows: int = FILE_ROWS, most_rows: int = MOST_ROWS) -> None:
    """Write ``rows`` to the new folder ``path`` by service date, in files of about ``file_rows`` rows sorted by ``place`` and ``order``.

    Every row stays as it is, repeats included.  No file holds more than ``most_rows`` rows.
    """
    placed = _with_file(rows.withColumn("place", F.coalesce(place, F.lit(-1))), new_run_dir(rows.sparkSession, "compaction"), file_rows)
    (placed.repartition("service_date", "file").sortWithinPartitions("service_date", "file", "place", *order).drop("place", "file")
     .write.option("maxRecordsPerFile", most_rows).partitionBy("service_date").parquet(path))


def compact_store(spark: SparkSession, store: str, compacted: str) -> None:
    """Write the trip, breadcrumb and stop tables of ``store`` compacted into the new folder ``compacted``; tables without rows are left out."""
    together = F.floor(F.col("trip_id") / _TRIPS_TOGETHER)
    for name, place, order in (("trip", together, ["trip_id"]), ("breadcrumb", curve_cell("latitude", "longitude"), ["tstamp"]),
                               ("stop", together, ["trip_id", "stop_time"])):
        if has_data(spark, table_location(store, name)):
            compact_table(read_stored(spark, table_location(store, name)), place, order, table_location(compacted, name))


def file_summary(spark: SparkSession, store: str) -> DataFrame:
    """Rows, different trips and files per stored table and service date: ``table_name, service_date, rows, trips, files``."""
    summary = spark.createDataFrame([], "table_name string, service_date date, rows bigint, trips bigint, files bigint")
    for name in ("trip", "breadcrumb", "stop"):
        if has_data(spark, table_location(store, name)):
            rows = spark.read.parquet(table_location(store, name)).select(
                F.col("service_date").cast("date"), "trip_id", F.col("_metadata.file_path").alias("file"))
            # One row per trip and file first, so that no date is counted in one task.
            summary = summary.unionByName(rows.groupBy("service_date", "trip_id", "file").agg(F.count(F.lit(1)).alias("n")).groupBy("service_date").agg(
                F.sum("n").alias("rows"), F.count_distinct("trip_id").alias("trips"), F.count_distinct("file").alias("files")
            ).select(F.lit(name).alias("table_name"), "service_date", "rows", "trips", "files"))
    return summary
