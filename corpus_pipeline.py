"""A cleaning pipeline for a text corpus: five stages, each over all that the one before it kept.

A stage takes a session, the documents and the folder of tables that they came
from, and returns documents.  ``run`` writes every stage's result as Parquet and
reads it again, so a stage never repeats the work of earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitflow.llm.decontamination import find_in_documents
from transitflow.llm.jobs import piece_model, toxicity_model
from transitflow.llm.lines import remove_shared_lines
from transitflow.llm.pieces import encode_pieces
from transitflow.llm.simhash import near_duplicates
from transitflow.llm.toxicity import score_toxicity
from transitflow.session import new_run_dir
from transitflow.sources.tables import read_table


def _with_length(documents: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of the documents, with ``n_chars`` brought up to date where it is one of them."""
    if "n_chars" in columns:
        documents = documents.withColumn("n_chars", F.length("text").cast("bigint"))
    return documents.select(*columns)


def _keyed(documents: DataFrame) -> DataFrame:
    """``key``, ``text`` and the whole ``row`` of each document.

    Ids may be null or repeated, so rows go by a key of id and text.  Rows that
    share one are copies and are judged alike.  Columns of any name are safe in ``row``.
    """
    return documents.select(F.xxhash64("text", "doc_id").alias("key"), "text", F.struct(*documents.columns).alias("row"))


def drop_toxic(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Leave out documents that are more likely toxic than not.

    Null and empty texts stay.  Repeated rows, and rows without an id, are judged by their text like any other.
    """
    model = toxicity_model(documents, read_table(spark, root, "labels"))
    return score_toxicity(_keyed(documents), model).where("toxicity < 0.5").select("row.*")


def drop_shared_lines(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Take boilerplate lines out of all texts; every document stays.

    Null texts stay null, and a text whose lines all go is empty.  Copies of a row lose the same lines.
    """
    return _with_length(remove_shared_lines(documents), documents.columns)


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Keep one row of each group of near duplicates, the one with the smallest id; null ids come last.

    Null and empty texts are near duplicates of each other.  Of repeated rows one stays.
    """
    keyed = _keyed(documents)
    groups = near_duplicates(keyed.select(F.col("key").alias("doc_id"), "text")).select(F.col("doc_id").alias("key"), "component_id")
    ids = keyed.select("key", "row.doc_id").dropDuplicates(["key"])
    first = groups.join(ids, "key").groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias("first"))
    return keyed.dropDuplicates(["key"]).join(first.select("first.key"), "key", "left_semi").select("row.*")


def drop_benchmark_passages(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Leave out documents that hold a passage of a benchmark item.

    Null and empty texts hold none and stay.  Of several rows with one id, or without any, only those with a passage go.
    """
    keyed = _keyed(documents)
    found = find_in_documents(keyed.select(F.col("key").alias("doc_id"), "text"), read_table(spark, root, "benchmark"))
    held = found.where(F.size("hits") > 0).select(F.col("doc_id").alias("key"))
    return keyed.join(held, "key", "left_anti").select("row.*")


def tokenize(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Add the ids of each text's pieces, and where in the text each one ends.

    Null and empty texts get just the begin and end ids.  Repeated rows are encoded each.
    """
    return encode_pieces(documents, piece_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("SentencePiece encoding", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` in ``root``; the last one's result."""
    folder = new_run_dir(spark, "corpus-pipeline")
    documents = read_table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, documents, root).write.parquet(path)
        documents = spark.read.parquet(path)
    return documents
