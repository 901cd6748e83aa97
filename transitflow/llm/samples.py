"""Bounded samples of labelled texts for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str | Column, folds: int = 5) -> Column:
    """A number from 0 to ``folds - 1`` that depends on the id alone."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def labelled_texts(documents: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """``label`` and ``text`` (bytes) of at most ``max_rows`` labelled documents.

    The rows are chosen by a hash of their id, so that the choice is the same in
    every run.  Rows without an id or a label are left out; of several labels of
    one document the largest counts.  The chosen ids are few by construction and
    are broadcast, so the documents are read once and not shuffled.
    """
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col("label").isNotNull())
              .groupBy("doc_id").agg(F.max("label").cast("double").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    return (documents.select("doc_id", F.col("text").cast("binary").alias("text"))
            .join(F.broadcast(chosen), "doc_id").select("label", "text"))
