"""Joins of large tables with facts about their keys, where a few keys may hold most of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A key with more than one in so many rows is hot.  There can't be more hot keys than that.
HOT_KEYS = 4096


def join_facts(rows: DataFrame, facts: DataFrame, key: str, size: str, spread: Column) -> DataFrame:
    """``rows`` with all other columns of ``facts``, null where it lacks the ``key``.

    ``facts`` has one row for each key and in ``size`` how many rows share it; it
    is read several times, so it should be stored.  A plain join would send all
    rows of a key to one task.  Here the facts of hot keys, few by definition,
    are broadcast, and their rows are dealt out evenly by the hash ``spread``.
    """
    names = [name for name in facts.columns if name != key]
    total, keys = facts.agg(F.sum(size), F.count(F.lit(1))).first()
    told = facts.select(F.col(key).alias("_key"), F.struct(*names).alias("_told"))
    if keys <= HOT_KEYS:
        joined = rows.join(F.broadcast(told), F.col(key) == F.col("_key"), "left")
        return joined.select(*rows.columns, *[F.col("_told")[name].alias(name) for name in names])
    hot = told.where(F.col("_told")[size] * HOT_KEYS > total).select(F.col("_key").alias("_hot_key"), F.col("_told").alias("_hot"))
    marked = rows.join(F.broadcast(hot), F.col(key) == F.col("_hot_key"), "left")
    # Rows that have their facts look for a second key that no fact has, a different one each.
    marked = marked.withColumn("_place", F.when(F.col("_hot").isNull(), F.lit(0)).otherwise(F.abs(spread % (1 << 30)) + 1).cast("bigint"))
    joined = marked.join(told.withColumn("_at", F.lit(0).cast("bigint")), (F.col(key) == F.col("_key")) & (F.col("_place") == F.col("_at")), "left")
    return joined.select(*rows.columns, *[F.coalesce(F.col("_hot")[name], F.col("_told")[name]).alias(name) for name in names])
