"""Removal of boilerplate lines that many sites share.

How far a line spreads is the number of different sites that carry it.  Each
line hash gets a HyperLogLog sketch of its sites; partial sketches are merged by
the aggregation, so a line on millions of pages costs one small sketch for each
task.  A sketch is exact only for few sites, so lines whose estimate lies near the
threshold are counted exactly.

A line that reaches the threshold stays in one place, its first in the document
with the smallest id, and is removed everywhere else.  So no text is lost, also
where whole documents were copied from site to site.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitflow.llm.joins import join_facts
from transitflow.session import ensure_checkpoint_dir

#: A line on at least so many sites is boilerplate.
MIN_SITES = 5
#: Estimates within this share of the threshold are checked by exact counts; over three standard errors of a sketch.
NEAR = 0.25
#: A sketch has two to this power registers.
SKETCH_BITS = 8

_WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def _lines(documents: DataFrame) -> DataFrame:
    """``key``, ``doc_id``, ``site``, ``number`` and ``line`` hash of every line that isn't blank."""
    rows = documents.select(F.xxhash64("text", "doc_id").alias("key"), "doc_id", F.coalesce("source", F.lit("")).alias("site"),
                            F.posexplode(F.split("text", "\n")).alias("number", "content"))
    content = F.trim("content", F.lit(_WHITE_SPACE))
    return rows.where(content != "").select("key", "doc_id", "site", "number", F.xxhash64(content).alias("line"))


def spread_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """``line``, ``first`` place and number ``n`` of occurrences of the lines on at least ``min_sites`` sites."""
    sketches = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS)).alias("sites"),
        F.min(F.struct("doc_id", "number", "key")).alias("first"), F.count(F.lit(1)).alias("n"))
    candidates = sketches.where(F.col("sites") >= min_sites * (1 - NEAR)).checkpoint()
    near = candidates.where(F.col("sites") <= min_sites * (1 + NEAR))
    carried = join_facts(lines.select("line", "site", "key"), near.select("line", "n"), "line", "n", F.col("key")).where("n is not null")
    exact = (carried.select("line", "site").dropDuplicates()
             .groupBy("line").count().where(F.col("count") >= min_sites).select("line"))
    return (candidates.where(F.col("sites") > min_sites * (1 + NEAR)).select("line", "first", "n")
            .unionByName(near.join(exact, "line").select("line", "first", "n")))


def remove_shared_lines(documents: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """``documents`` with boilerplate lines taken out of ``text``, and ``removed_lines``.

    Lines are compared without the white space around them, and blank ones stay.
    Short lines are judged like any other, as menus are made of them.  Null texts stay
    null, and documents whose lines all go keep an empty text.  A null source is
    a site of its own.  Repeated rows with one id and text are treated alike.
    A column that is already named ``removed_lines`` is replaced.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    lines = _lines(documents)
    spread = spread_lines(lines, min_sites).checkpoint()
    dropped = (join_facts(lines.select("key", "number", "line"), spread, "line", "n", F.col("key"))
               .where(F.col("n").isNotNull()).where((F.col("key") != F.col("first.key")) | (F.col("number") != F.col("first.number")))
               .groupBy("key").agg(F.collect_list("number").alias("dropped")))
    names = [name for name in documents.columns if name != "removed_lines"]

    @F.pandas_udf("string")
    def keep(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, numbers in batches:
            yield pd.Series([text if text is None or gone is None else _without(text, set(gone))
                             for text, gone in zip(texts, numbers, strict=True)], dtype=object)

    rows = documents.select(F.struct(*names).alias("row"), F.xxhash64("text", "doc_id").alias("key")).join(dropped, "key", "left")
    columns = [keep("row.text", "dropped").alias("text") if name == "text" else F.col("row")[name].alias(name) for name in names]
    return rows.select(*columns, F.coalesce(F.size("dropped"), F.lit(0)).alias("removed_lines"))


def _without(text: str, numbers: set[int]) -> str:
    return "\n".join([line for i, line in enumerate(text.split("\n")) if i not in numbers])
