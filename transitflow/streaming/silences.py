"""Vehicles that have gone quiet: alerts raised while the message queue drains.

What is kept for a vehicle is not its messages but its *stretches*: times without
a gap of more than the allowed silence.  A gap between two stretches is a silence,
and so is the time after a vehicle's last stretch once other messages are that
much newer.  Joining stretches gives the same ones in any order and however often
a message comes, so late and redelivered messages need no special care; a late
message can also show that a vehicle was not silent after all.

Each batch stores all stretches anew, as many as there were silences, and the
alerts that it raised.  Messages without a vehicle, corrupt ones included, form
stretches too, because they move the clock.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitflow.sinks.tables import has_data, table_location
from transitflow.sources.messages import decode_breadcrumb_messages

# A vehicle is silent after so many seconds without a message.
SILENCE_SECONDS = 1800

_STRETCHES = "vehicle_id bigint, start timestamp_ntz, last struct<publish_ts:timestamp_ntz, message_id:bigint, trip_id:bigint>"


def _silent(since: Column, until: Column, seconds: int) -> Column:
    return F.timestamp_diff("MICROSECOND", since, until) > seconds * 1_000_000


def _stretches(messages: DataFrame, seconds: int) -> DataFrame:
    """First and last message of each vehicle in each slot of the clock, which is too short for a silence."""
    records = decode_breadcrumb_messages(messages).withColumn("publish_ts", F.col("publish_ts").cast("timestamp_ntz"))
    slot = F.floor(F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("publish_ts")) / seconds)
    return records.groupBy(F.col("VEHICLE_ID").alias("vehicle_id"), slot.alias("slot")).agg(
        F.min("publish_ts").alias("start"),
        F.max(F.struct("publish_ts", "message_id", F.col("EVENT_NO_TRIP").alias("trip_id"))).alias("last")).drop("slot")


def _joined(stretches: DataFrame, seconds: int) -> DataFrame:
    """Stretches without a silence between them as one."""
    in_order = Window.partitionBy("vehicle_id").orderBy("start", "last")
    heard = F.max("last.publish_ts").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = stretches.withColumn("new", F.coalesce(_silent(heard, F.col("start"), seconds), F.lit(True)).cast("int"))
    return (starts.withColumn("number", F.sum("new").over(in_order)).groupBy("vehicle_id", "number")
            .agg(F.min("start").alias("start"), F.max("last").alias("last")).drop("number"))


def _silences(stretches: DataFrame, seconds: int) -> DataFrame:
    clock = stretches.agg(F.max("last.publish_ts")).first()[0]
    again = F.lead("start").over(Window.partitionBy("vehicle_id").orderBy("start"))
    return (stretches.withColumn("heard_again", again).where("vehicle_id is not null")
            .where(F.col("heard_again").isNotNull() | _silent(F.col("last.publish_ts"), F.lit(clock).cast("timestamp_ntz"), seconds))
            .select("vehicle_id", F.col("last.publish_ts").alias("last_heard"), "last.trip_id", "heard_again"))


def _latest(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """Stretches as the last batch stored them, or the last one before a given batch."""
    if not has_data(spark, path):
        return spark.createDataFrame([], _STRETCHES)
    stored = spark.read.parquet(path)
    if before is not None:
        stored = stored.where(F.col("batch_id") < before)
    last = stored.agg(F.max("batch_id")).first()[0]
    return stored.where(F.col("batch_id") == last).drop("batch_id")


def _remove(spark: SparkSession, folder: str) -> None:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def watch_silences(spark: SparkSession, messages: DataFrame, store: str, checkpoint: str, seconds: int = SILENCE_SECONDS) -> None:
    """Drain a stream of queue messages; each batch adds its alerts to the table ``alerts`` of ``store``.

    An alert is a silence that the batch revealed, or that it saw end: a row as
    :func:`read_silences` gives it, with the ``batch_id``.  A batch that is run
    again after a failure replaces its own alerts.
    """
    path = table_location(store, "stretches")
    made: list[str] = []

    def handle(batch: DataFrame, batch_id: int) -> None:
        before = _latest(spark, path, batch_id)
        folder = f"{path}/batch_id={batch_id}"
        _joined(before.unionByName(_stretches(batch, seconds)), seconds).write.mode("overwrite").parquet(folder)
        now = _silences(spark.read.parquet(folder), seconds)
        (now.exceptAll(_silences(before, seconds)).write.mode("overwrite")
         .parquet(f"{table_location(store, 'alerts')}/batch_id={batch_id}"))
        # A restart needs the stretches before the last batch; those that this run stored earlier can go.
        made.append(folder)
        if len(made) > 2:
            _remove(spark, made.pop(0))

    (messages.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def read_silences(spark: SparkSession, store: str, seconds: int = SILENCE_SECONDS) -> DataFrame:
    """All silences known so far: ``vehicle_id, last_heard, trip_id, heard_again`` (null while it lasts)."""
    return _silences(_latest(spark, table_location(store, "stretches")), seconds)
