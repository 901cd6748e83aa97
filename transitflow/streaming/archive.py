"""Raw archive and de-duplication of the queue message stream.

The archive keeps every distinct message once, as one text line per message
in a folder per publish date (``archive_date=YYYY-MM-DD``).  A line is the
message id, a tab, and the message text as received, so the archive can be
replayed and still be de-duplicated by id.  The id has no tab, so the first one
always separates the two.  Line breaks, which JSON allows between its tokens,
would split a line; they are stored as an escape character and a letter, and
reading the archive restores them.  A message without text has no tab.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitflow.sinks.tables import has_data
from transitflow.streaming.exactly_once import land


ESCAPE = "\x1b"
#: What stands for each character that can't be in a line; the escape character comes first, and last in reading.
ESCAPED = {ESCAPE: ESCAPE + "e", "\n": ESCAPE + "n", "\r": ESCAPE + "r"}


def to_line(text: Column) -> Column:
    """``text`` without line breaks."""
    for plain, escaped in ESCAPED.items():
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def from_line(line: Column) -> Column:
    """The text that :func:`to_line` was given."""
    for plain, escaped in reversed(ESCAPED.items()):
        line = F.replace(line, F.lit(escaped), F.lit(plain))
    return line


def _drain(stream: DataFrame, handler, checkpoint: str) -> None:
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def dedup_messages(spark: SparkSession, messages: DataFrame, store: str, checkpoint: str) -> None:
    """Drain the message stream into ``store`` keeping each message id once."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        land(spark, batch.withColumn("publish_date", F.to_date("publish_ts")), store, "message_id",
             "publish_date", batch_id)
    _drain(messages, handle, checkpoint)


def read_unique_messages(spark: SparkSession, store: str) -> DataFrame:
    """The de-duplicated messages: ``message_id, publish_ts, data``."""
    if not has_data(spark, store):
        return spark.createDataFrame([], "message_id bigint, publish_ts timestamp_ntz, data string")
    return spark.read.parquet(store).select("message_id", "publish_ts", "data")


def _archived_ids(spark: SparkSession, archive: str, dates: list, batch_id: int) -> DataFrame:
    lines = spark.read.text(archive).where(
        F.col("archive_date").cast("date").isin(dates) & (F.col("batch_id") < batch_id))
    return lines.select(F.substring_index("value", "\t", 1).cast("bigint").alias("message_id"))


def archive_messages(spark: SparkSession, messages: DataFrame, archive: str, checkpoint: str) -> None:
    """Drain the message stream into a text archive, one line per distinct message."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        unique = batch.dropDuplicates(["message_id"]).withColumn("archive_date", F.to_date("publish_ts"))
        if has_data(spark, archive):
            dates = [r[0] for r in unique.select("archive_date").distinct().collect()]
            unique = unique.join(_archived_ids(spark, archive, dates, batch_id), "message_id", "left_anti")
        lines = unique.select(
            "archive_date", F.lit(batch_id).alias("batch_id"),
            F.concat_ws("\t", F.col("message_id").cast("string"), to_line(F.col("data"))).alias("value"))
        # Adaptive execution splits a day with many messages among several writers.
        (lines.hint("rebalance", F.col("archive_date")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("archive_date", "batch_id").text(archive))
    _drain(messages, handle, checkpoint)


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """Archived lines read back: ``archive_date, message_id, line``."""
    if not has_data(spark, archive):
        return spark.createDataFrame([], "archive_date date, message_id bigint, line string")
    text = spark.read.text(archive)
    cut = F.instr("value", "\t")
    return text.select(F.col("archive_date").cast("date").alias("archive_date"),
                       F.substring_index("value", "\t", 1).cast("bigint").alias("message_id"),
                       F.when(cut > 0, from_line(F.expr("substring(value, instr(value, '\t') + 1)"))).alias("line"))
