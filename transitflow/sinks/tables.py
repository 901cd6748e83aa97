"""Partitioned, re-runnable table writes.

Tables are Parquet folders partitioned by ``service_date``.  Writes use dynamic
partition overwrite: a run replaces exactly the partitions it produces and
leaves the others alone, so running a job twice on the same input leaves the
same table, and a retried task or job never duplicates rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def table_location(store: str, name: str) -> str:
    """Folder of stored table ``name`` inside ``store``."""
    return f"{store.rstrip('/')}/{name}"


def write_partitioned(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` to ``path``, replacing only the partitions it contains.

    Rows are rebalanced by partition value first, so the number of files follows
    the size of the table and not tasks times dates.  Adaptive execution splits
    a large date among several writers and lets small ones share a task.
    """
    keys = partition_by or ["service_date"]
    (df.hint("rebalance", *[F.col(key) for key in keys]).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*keys).parquet(path))


def replace_dates(df: DataFrame, path: str, dates: list[dt.date | None]) -> None:
    """Write ``df`` to ``path`` as all that it holds for the service ``dates``.

    Dynamic overwrite leaves a partition alone that has no new rows, so those
    of ``dates`` without any are overwritten with an empty table.  ``df`` is
    read twice and should be stored or cheap.
    """
    left = set(dates) - {row[0] for row in df.select("service_date").distinct().collect()}
    write_partitioned(df, path)
    for date in left:
        folder = f"{path}/service_date={date or '__HIVE_DEFAULT_PARTITION__'}"
        if has_data(df.sparkSession, folder):
            df.where("false").drop("service_date").write.mode("overwrite").parquet(folder)


def on_dates(dates: list[dt.date | None]) -> Column:
    """True for rows whose ``service_date`` is one of ``dates``, null included."""
    known = F.coalesce(F.col("service_date").isin([d for d in dates if d is not None]), F.lit(False))
    return known | F.col("service_date").isNull() if None in dates else known


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored table back, with ``service_date`` typed as a date."""
    df = spark.read.parquet(path)
    if "service_date" in df.columns:
        df = df.withColumn("service_date", F.col("service_date").cast("date"))
    return df


def has_data(spark: SparkSession, path: str) -> bool:
    """True when a stored table has at least one data file (an empty write leaves none)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return False
    files = fs.listFiles(hpath, True)
    while files.hasNext():
        name = files.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return True
    return False


def partition_counts(spark: SparkSession, path: str, table_name: str,
                     key: str = "service_date") -> DataFrame:
    """``table_name, service_date, rows`` of a stored table, read back from storage.

    A table that holds no rows gives no rows.
    """
    if not has_data(spark, path):
        return spark.createDataFrame([], "table_name string, service_date date, rows bigint")
    df = read_stored(spark, path)
    return df.groupBy(F.col(key).cast("date").alias("service_date")).agg(
        F.count(F.lit(1)).alias("rows")).select(F.lit(table_name).alias("table_name"), "service_date", "rows")
