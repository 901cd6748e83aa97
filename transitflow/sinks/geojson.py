"""GeoJSON FeatureCollection files, one per vehicle and service day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_feature_collections(collections: DataFrame, path: str,
                              shard: tuple[str, ...] = ("vehicle_id", "service_date")) -> None:
    """Write each collection as one file under ``path/vehicle_id=../service_date=../``.

    Rows are shuffled by shard first, so every shard is written by exactly one
    task and its folder holds exactly one file.
    """
    keys = list(shard)
    (collections.select(*keys, "collection").repartition(*keys)
     .write.mode("overwrite").partitionBy(*keys).text(path))


def read_feature_collections(spark: SparkSession, path: str) -> DataFrame:
    """Written collections parsed back: ``vehicle_id, service_date, features, collection``.

    ``features`` counts the features of the parsed document, so a file that does
    not parse as a FeatureCollection shows up as a null count.
    """
    text = spark.read.text(path)
    parsed = F.from_json("value", "struct<type:string, features:array<string>>")
    return text.select(
        F.col("vehicle_id").cast("bigint").alias("vehicle_id"),
        F.col("service_date").cast("date").alias("service_date"),
        F.when(parsed["type"] == "FeatureCollection", F.size(parsed["features"]).cast("bigint")).alias("features"),
        F.col("value").alias("collection"))
