"""Quality classifier: hashed word n-grams, logistic regression, follow-the-regularised-leader updates.

A text is seen as two sequences: its lower-cased words, and the *shapes* of its
words (``Than***`` has the shape ``Aa*``; a word that repeats the one before it
is marked).  One- and two-word sequences of the first and one- to three-word
sequences of the second are hashed to places in one weight table.  A text's
score is the logistic function of a sparse dot product: the mean weight of its
n-grams in each view, summed.

The model is fitted on the driver from at most ``max_rows`` labelled texts,
turned into sparse vectors on the executors; that bound keeps both the sample
and the weight table small whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitflow.llm.samples import labelled_texts
from transitflow.llm.words import SPACED, LETTERS, chunks, find_words, hash_spans, lay_out, mix, sums_by_text

#: The weight table has two to this power places.
TABLE_BITS = 20
#: Most labelled texts that a model is fitted on.
MAX_ROWS = 10_000

_SHAPES = np.arange(256, dtype=np.uint8)
_SHAPES[ord("a"):ord("z") + 1] = ord("a")
_SHAPES[0x80:] = ord("a")
_SHAPES[ord("A"):ord("Z") + 1] = ord("A")
_SHAPES[ord("0"):ord("9") + 1] = ord("0")


def _ngrams(hashes: np.ndarray, cuts: np.ndarray, most: int, salt: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places in the weight table of all n-grams of up to ``most`` words, and each text's share of them."""
    words = np.diff(cuts)
    text = np.repeat(np.arange(len(words)), words)
    grams = hashes
    for n in range(1, most + 1):
        if n > 1:
            grams = mix(grams[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[n - 1:]) if len(hashes) >= n else hashes[:0]
        whole = text[:len(grams)] == text[n - 1:] if n > 1 else slice(None)
        kept = mix(grams[whole] + np.uint64(salt * 8 + n)) >> np.uint64(64 - TABLE_BITS)
        yield kept.astype(np.int64), np.concatenate([[0], np.cumsum(np.maximum(words - n + 1, 0))])


def text_features(texts: Iterable[bytes | None]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each kind of n-gram: places in the weight table, and which of them belong to each text."""
    buffer, offsets = lay_out(texts)
    lowered = np.frombuffer(buffer.tobytes().lower(), dtype=np.uint8)
    starts, ends = find_words(lowered, LETTERS)
    views = list(_ngrams(hash_spans(lowered, starts, ends), np.searchsorted(starts, offsets), 2, 0))

    starts, ends = find_words(buffer, SPACED)
    whole = hash_spans(buffer, starts, ends)
    shapes = _SHAPES[buffer]
    turns = np.ones(len(shapes), dtype=bool)  # only the first byte of a run of one kind stays
    turns[1:] = shapes[1:] != shapes[:-1]
    turns[starts] = True
    places = np.concatenate([[0], np.cumsum(turns)])
    hashes = hash_spans(shapes[turns], places[starts], places[ends])
    hashes[1:] += (whole[1:] == whole[:-1]).astype(np.uint64)
    return views + list(_ngrams(hashes, np.searchsorted(starts, offsets), 3, 1))


def _sparse_vectors(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        places, values = [], []
        for text in batch["text"]:
            views = [(p, np.full(len(p), 1 / max(len(p), 1))) for p, _ in text_features([text])]
            seen, inverse = np.unique(np.concatenate([p for p, _ in views]), return_inverse=True)
            places.append(seen.astype(np.int32).tobytes())
            values.append(np.bincount(inverse, np.concatenate([v for _, v in views]), len(seen)).astype(np.float32).tobytes())
        yield pd.DataFrame({"label": batch["label"], "places": places, "values": values})


def follow_the_leader(vectors: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, passes: int = 4,
                      alpha: float = 20.0, beta: float = 0.05, l1: float = 1e-4, l2: float = 1e-3,
                      seed: int = 0) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic regression, fitted one text at a time.

    Each weight keeps the sum of its gradients and of their squares; its value
    is the minimiser of that linear loss plus both penalties, so weights whose
    gradients stay small are exactly zero.
    """
    size = (1 << TABLE_BITS) + 1  # the last place is the intercept
    leader, squares = np.zeros(size), np.zeros(size)

    def weights(at: np.ndarray) -> np.ndarray:
        z = leader[at]
        return np.where(np.abs(z) <= l1, 0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(squares[at])) / alpha + l2))

    order = np.random.default_rng(seed)
    for _ in range(passes):
        for i in order.permutation(len(vectors)):
            at, x = vectors[i]
            w = weights(at)
            miss = 1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - labels[i]
            gradient = miss * x
            before = squares[at]
            after = before + gradient * gradient
            leader[at] += gradient - (np.sqrt(after) - np.sqrt(before)) / alpha * w
            squares[at] = after
    fitted = weights(np.arange(size))
    return fitted[:-1].astype(np.float32), float(fitted[-1])


def fit_quality(documents: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS) -> tuple[np.ndarray, float]:
    """Fit a model from ``documents`` (doc_id, text) and ``labels`` (doc_id, label 0 or 1).

    At most ``max_rows`` labelled documents are used, chosen by a hash of their
    id.  Without any labelled row the model is all zero and scores 0.5.
    """
    rows = (labelled_texts(documents, labels, max_rows)
            .mapInPandas(_sparse_vectors, "label double, places binary, values binary").collect())
    last = np.array([1 << TABLE_BITS])
    vectors = [(np.concatenate([np.frombuffer(r.places, dtype=np.int32), last]),
                np.concatenate([np.frombuffer(r["values"], dtype=np.float32), [1.0]])) for r in rows]
    return follow_the_leader(vectors, np.array([r.label for r in rows]))


def score_texts(texts: list[bytes | None], weights: np.ndarray, intercept: float) -> np.ndarray:
    """The probability that each text is of good quality."""
    total = np.full(len(texts), intercept)
    for places, cuts in text_features(texts):
        total += sums_by_text(weights[places], cuts) / np.maximum(np.diff(cuts), 1)
    return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def score_quality(documents: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every document.

    Whole texts are scored.  Null and empty texts have no n-grams and get the
    score of the intercept.  Repeated rows are scored each.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = list(batch["text"])
            scores = [score_texts(texts[part], *shared.value) for part in chunks(texts)]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": np.concatenate([np.zeros(0), *scores])})

    # Ids travel as text: pandas would turn long ones into doubles wherever one is null.
    rows = documents.select(F.col("doc_id").cast("string"), F.col("text").cast("binary"))
    return rows.mapInPandas(score, "doc_id string, score double").withColumn("doc_id", F.col("doc_id").cast("bigint"))
