"""Whole load jobs from the raw tables into a fresh store folder.

Each ``run_*`` function creates a new store inside the shared folder (see
:func:`transitflow.session.new_run_dir`), loads it, and returns the rows it
stored per table and service date, read back from storage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitflow.plans import inputs, loads
from transitflow.schemas import FEED_FIELDS
from transitflow.session import new_run_dir
from transitflow.sinks.tables import partition_counts, table_location, write_partitioned
from transitflow.sources import landed_files as lf
from transitflow.sources import messages as ms
from transitflow.sources import stop_pages as sp
from transitflow.sources.tables import read_table


def run_load_breadcrumb_batch(spark: SparkSession, root: str) -> DataFrame:
    """Check, transform and load all breadcrumb readings."""
    store = new_run_dir(spark, "breadcrumb-load")
    return loads.load_breadcrumbs(spark, inputs.readings(spark, root), store)


def run_load_landed_breadcrumbs(spark: SparkSession, root: str) -> DataFrame:
    """Scan landed payload files, then check, transform and load them."""
    store = new_run_dir(spark, "landed-load")
    files = read_table(spark, root, "breadcrumb_files")
    rejected = lf.rejected_files(files)
    write_partitioned(rejected, table_location(store, "file_rejected"), ["ingest_date"])
    summary = loads.load_breadcrumbs(spark, lf.readings_from_files(files), store)
    file_counts = partition_counts(spark, table_location(store, "file_rejected"), "file_rejected",
                                   key="ingest_date")
    return summary.unionByName(file_counts)


def run_load_stop_batch(spark: SparkSession, root: str) -> DataFrame:
    """Load breadcrumbs, then stop events: stored, rejected, and trips enriched."""
    store = new_run_dir(spark, "stop-load")
    loads.load_breadcrumbs(spark, inputs.readings(spark, root), store)
    return loads.load_stops(spark, inputs.stop_events(spark, root), store)


def run_ingest_stop_pages(spark: SparkSession, root: str) -> DataFrame:
    """Load breadcrumbs, then stop events extracted from fetched pages."""
    store = new_run_dir(spark, "page-load")
    loads.load_breadcrumbs(spark, inputs.readings(spark, root), store)
    pages = read_table(spark, root, "stop_pages")
    rejected = sp.rejected_pages(pages).withColumn("service_date", F.to_date("fetched_at"))
    write_partitioned(rejected, table_location(store, "page_rejected"))
    summary = loads.load_stops(spark, sp.stop_records_from_pages(pages), store)
    return summary.unionByName(partition_counts(spark, table_location(store, "page_rejected"), "page_rejected"))


def run_replay_late_readings(spark: SparkSession, root: str) -> DataFrame:
    """Load readings day by day as they arrived, recomputing touched service dates."""
    store = new_run_dir(spark, "replay")
    days = loads.replay_late_readings(spark, inputs.readings(spark, root), store)
    schema = T.StructType([T.StructField("ingest_date", T.DateType()),
                           T.StructField("service_dates", T.LongType())])
    return spark.createDataFrame([(loads.as_date(d), int(n)) for d, n in days], schema)


def _all_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings of the table, then of the message queue, then of the landed files, in this order of arrival."""
    def arrival(source: int, at: Column, name: Column, number: Column) -> Column:
        return F.struct(F.lit(source).alias("source"), at.cast("timestamp_ntz").alias("at"),
                        name.cast("string").alias("name"), number.cast("bigint").alias("number"))

    none = F.lit(None)
    records = lf.scan_breadcrumb_json(read_table(spark, root, "breadcrumb_files")).withColumn("ingest_ts", F.col("ingest_date"))
    parts = [
        (inputs.readings(spark, root), arrival(1, none, none, F.col("seq"))),
        (ms.readings_from_messages(read_table(spark, root, "breadcrumb_messages")),
         arrival(2, F.col("seq.publish_ts"), none, F.col("seq.message_id"))),
        (records, arrival(3, F.col("ingest_date"), F.col("file_name"), F.col("position")))]
    return reduce(DataFrame.unionByName, [
        rows.select(seq.alias("seq"), F.col("ingest_ts").cast("timestamp_ntz").alias("ingest_ts"), *FEED_FIELDS) for rows, seq in parts])


def _all_stops(spark: SparkSession, root: str) -> DataFrame:
    """Stop events of the table, then those of the fetched pages, in this order of arrival."""
    def arrival(source: int, number: str, table: Column, row: Column) -> Column:
        return F.struct(F.lit(source).alias("source"), F.col(number).alias("number"),
                        table.cast("int").alias("table_index"), row.cast("int").alias("row_index")).alias("seq")

    events = inputs.stop_events(spark, root).select(arrival(1, "seq", F.lit(0), F.lit(0)), *sp.RECORD_COLUMNS)
    pages = sp.extract_stop_events(read_table(spark, root, "stop_pages"))
    return events.unionByName(pages.select(arrival(2, "page_id", F.col("table_index"), F.col("row_index")), *sp.RECORD_COLUMNS))


def rebuild_store(spark: SparkSession, root: str, store: str) -> DataFrame:
    """Load the trip, breadcrumb and stop tables from all feeds in ``root``; unreadable inputs are stored with a reason."""
    unreadable = {
        "message_rejected": ms.corrupt_messages(read_table(spark, root, "breadcrumb_messages")).withColumn(
            "reason", F.lit("not_a_json_object")),
        "file_rejected": lf.rejected_files(read_table(spark, root, "breadcrumb_files")),
        "page_rejected": sp.rejected_pages(read_table(spark, root, "stop_pages"))}
    for name, rows in unreadable.items():
        rows.write.mode("overwrite").parquet(table_location(store, name))
    # The feeds are decoded once; the checks and tables read them several times.
    readings_path = table_location(store, "readings")
    _all_readings(spark, root).write.mode("overwrite").parquet(readings_path)
    loads.load_breadcrumbs(spark, spark.read.parquet(readings_path), store)
    stop_rows = loads.load_stops(spark, _all_stops(spark, root), store)
    return loads.breadcrumb_summary(spark, store).unionByName(stop_rows)


def run_rebuild_store(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild all stored tables from all five feeds; rows stored per table and service date."""
    return rebuild_store(spark, root, new_run_dir(spark, "rebuild"))
