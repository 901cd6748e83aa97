"""Where every vehicle is now: its latest position, kept up to date from the message queue.

The stream's state is one row per vehicle, the latest usable record so far, and
lives in the checkpoint folder.  Each batch stores the vehicles whose position
it changed; the latest row of each vehicle is its position.  Late and
redelivered messages compare as older or equal, so they change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitflow.functions.calendar import event_timestamp
from transitflow.operators.maps import on_earth
from transitflow.sinks.tables import has_data
from transitflow.sources.messages import decode_breadcrumb_messages

_LATEST = ("struct<tstamp:timestamp_ntz, publish_ts:timestamp_ntz, message_id:bigint, trip_id:bigint, "
           "latitude:double, longitude:double>")


def latest_positions(messages: DataFrame) -> DataFrame:
    """The newest record with a place and a time of each vehicle: ``vehicle_id, latest``.

    Newest is the latest event time, then publish time, then message id.
    """
    records = decode_breadcrumb_messages(messages).where("not corrupt").withColumn("tstamp", event_timestamp("OPD_DATE", "ACT_TIME"))
    usable = records.where(F.col("VEHICLE_ID").isNotNull() & F.col("tstamp").isNotNull() & on_earth("GPS_LATITUDE", "GPS_LONGITUDE"))
    latest = F.struct("tstamp", F.col("publish_ts").cast("timestamp_ntz"), "message_id", "EVENT_NO_TRIP", "GPS_LATITUDE", "GPS_LONGITUDE")
    return usable.groupBy(F.col("VEHICLE_ID").alias("vehicle_id")).agg(F.max(latest.cast(_LATEST)).alias("latest"))


def track_positions(messages: DataFrame, path: str, checkpoint: str) -> None:
    """Drain a stream of queue messages into the positions stored at ``path``."""
    def store(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    (latest_positions(messages).writeStream.outputMode("update").foreachBatch(store)
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())


def read_positions(spark: SparkSession, path: str) -> DataFrame:
    """Stored positions: ``vehicle_id, trip_id, tstamp, latitude, longitude``, one row per vehicle."""
    changes = spark.read.parquet(path) if has_data(spark, path) else spark.createDataFrame([], f"vehicle_id bigint, latest {_LATEST}")
    return changes.groupBy("vehicle_id").agg(F.max("latest").alias("latest")).select(
        "vehicle_id", *[f"latest.{c}" for c in ("trip_id", "tstamp", "latitude", "longitude")])
