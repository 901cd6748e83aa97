"""Toxicity classifier learned from confirmed toxic texts and unlabelled text.

Confirmed toxic texts are the only labelled class.  All other text is treated
as unlabelled, that is, as a mixture that holds toxic texts at a known rate,
the *class prior*.  The risk of calling clean text toxic is then the risk over
the unlabelled texts less the part that toxic ones contribute; that difference
can't be negative for any true classifier, so where a batch makes it negative,
the step goes the other way instead of fitting the noise further.

The features of a text are the words that it holds, out of a vocabulary of all
words that are much more frequent in toxic texts.
Several linear classifiers are trained in numpy, each on its own part of the
unlabelled texts, and their logits are averaged.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitflow.llm.samples import labelled_texts
from transitflow.llm.words import LETTERS, chunks, split_words

#: Most texts of either kind that a model is fitted on.
MAX_ROWS = 6_000


class ToxicityModel(NamedTuple):
    """Sorted hashes of the vocabulary's words, their weights, and the intercept."""

    words: np.ndarray
    weights: np.ndarray
    intercept: float


def non_negative_risk_step(positive: np.ndarray, unlabelled: np.ndarray, weights: np.ndarray, prior: float,
                           slack: float = 0.0) -> tuple[float, np.ndarray]:
    """Risk of a linear classifier under the sigmoid loss, and the direction to step against.

    Both matrices hold one row per text and one column per weight.
    """
    p, u = (1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))) for x in (positive, unlabelled))
    slope_p, slope_u = positive.T @ (p * (1 - p)) / len(p), unlabelled.T @ (u * (1 - u)) / len(u)
    missed, clean = prior * (1 - p).mean(), u.mean() - prior * p.mean()
    clean_slope = slope_u - prior * slope_p
    if clean < -slack:
        return missed, -clean_slope
    return missed + clean, clean_slope - prior * slope_p


def train_classifier(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 2000,
                     batch: int = 512, rate: float = 0.15, decay: float = 1e-6, seed: int = 0) -> np.ndarray:
    """Weights (the last is the intercept) by Adam steps on the non-negative risk."""
    rng = np.random.default_rng(seed)
    ones = [np.hstack([x, np.ones((len(x), 1), dtype=x.dtype)]) for x in (positive, unlabelled)]
    weights = np.zeros(positive.shape[1] + 1)
    weights[-1] = -1.0
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        picks = [x[rng.integers(0, len(x), min(batch, len(x)))].astype(np.float64) for x in ones]
        _, gradient = non_negative_risk_step(*picks, weights, prior)
        gradient = gradient + decay * np.append(weights[:-1], 0)
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient * gradient
        weights = weights - rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return weights


def _word_sets(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        words = [np.unique(split_words([text], LETTERS, lower=True).hashes).tobytes() for text in batch["text"]]
        yield pd.DataFrame({"label": batch["label"], "words": words})


def _matrix(texts: list[np.ndarray], vocabulary: np.ndarray) -> np.ndarray:
    held = np.zeros((len(texts), len(vocabulary)), dtype=np.uint8)
    for row, words in zip(held, texts, strict=True):
        row[np.isin(vocabulary, words, assume_unique=True)] = 1
    return held


def choose_vocabulary(positive: list[np.ndarray], unlabelled: list[np.ndarray],
                      min_share: float = 0.01, min_excess: float = 2.0) -> np.ndarray:
    """Words held by at least ``min_share`` of the toxic texts, and by far more than chance would have it."""
    words, held = np.unique(np.concatenate(positive), return_counts=True)
    often = held >= max(2, min_share * len(positive))
    words, held = words[often], held[often]
    others = np.zeros(len(words))
    for text in unlabelled:
        others += np.isin(words, text, assume_unique=True)
    expected = others * len(positive) / max(len(unlabelled), 1)
    excess = (held - expected) / np.sqrt(expected + 1)  # in standard deviations of a chance count
    return words[excess > min_excess]


def fit_toxicity(documents: DataFrame, confirmed: DataFrame, unlabelled: DataFrame, prior: float,
                 max_rows: int = MAX_ROWS, members: int = 3) -> ToxicityModel:
    """Fit a model from the texts of ``documents`` with the ``doc_id`` of ``confirmed`` toxic and of ``unlabelled`` ones.

    ``prior`` is the share of toxic texts in the unlabelled ones.  At most ``max_rows``
    confirmed and as many unlabelled texts are used, chosen by a hash of their
    id.  Equal texts count once.  Without any confirmed text, the model calls
    every text clean.
    """
    positive = labelled_texts(documents, confirmed.select("doc_id", F.lit(1).alias("label")), max_rows)
    others = labelled_texts(documents, unlabelled.select("doc_id", F.lit(0).alias("label")), max_rows)
    sets: dict[float, dict[bytes, None]] = {1.0: {}, 0.0: {}}
    for row in positive.unionByName(others).mapInPandas(_word_sets, "label double, words binary").toLocalIterator():
        sets[row.label][bytes(row.words)] = None
    toxic, mixed = ([np.frombuffer(words, dtype=np.uint64) for words in sorted(sets[k])] for k in (1.0, 0.0))
    nothing = ToxicityModel(np.zeros(0, dtype=np.uint64), np.zeros(0), -5.0)
    if not toxic or not mixed:
        return nothing
    vocabulary = choose_vocabulary(toxic, mixed)
    held, rest = _matrix(toxic, vocabulary), _matrix(mixed, vocabulary)
    rest = rest[np.random.default_rng(0).permutation(len(rest))]
    parts = [rest[i::members] for i in range(members) if len(rest[i::members])]
    weights = np.mean([train_classifier(held, part, prior, seed=i) for i, part in enumerate(parts)], axis=0)
    return ToxicityModel(vocabulary, weights[:-1], float(weights[-1]))


def score_texts(texts: list[bytes | None], model: ToxicityModel) -> np.ndarray:
    """The toxicity of each text, from 0 to 1."""
    total = np.full(len(texts), model.intercept)
    if len(model.words):
        words = split_words(texts, LETTERS, lower=True)
        place = np.minimum(np.searchsorted(model.words, words.hashes), len(model.words) - 1)
        found = np.flatnonzero(model.words[place] == words.hashes)
        text = np.searchsorted(words.cuts, found, side="right") - 1
        held = np.unique(text * len(model.words) + place[found])  # a word counts once for each text
        total += np.bincount(held // len(model.words), model.weights[held % len(model.words)], len(texts))
    return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """All columns of ``documents`` and ``toxicity`` (0 to 1, higher: more likely toxic).

    Whole texts are scored; null and empty texts get the intercept's score,
    which is low.  A column that is already named ``toxicity`` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tuple(model))

    @F.pandas_udf("double")
    def toxicity(texts: pd.Series) -> pd.Series:
        rows, fitted = list(texts), ToxicityModel(*shared.value)
        return pd.Series(np.concatenate([np.zeros(0), *(score_texts(rows[part], fitted) for part in chunks(rows))]))

    return documents.withColumn("toxicity", toxicity(F.col("text").cast("binary")))
