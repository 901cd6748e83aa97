"""Language-model scores by cross-entropy difference.

Two word-pair models are counted over the whole corpus: one over *target*
documents, one over all others, the *background*.  They share one vocabulary,
all words of the corpus, so their losses can be compared token by token.  A
document's score is its mean loss under the target model less that under the
background model; the lower, the more it reads like the target.

Word and pair counts grow with the corpus, so no task holds them all.  Documents
are cut into chunks; a chunk sends each bucket of words and pairs the counts of
its own different ones, the bucket adds up all chunks and sends back the sums,
and the chunk looks up its tokens in them.  Common words and pairs are counted
within a chunk first, so none is a hot key.  The number of buckets grows with
the square root of the number of chunks, which keeps the number of messages in
hand, until a bucket would hold the counts of ``BUCKET_BYTES`` of text; from there
on it grows with the corpus, so that the buckets don't.

Words and pairs are told apart by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitflow.llm.words import LETTERS, chunks, mix, split_words, sums_by_text
from transitflow.session import ensure_checkpoint_dir

#: Bytes of text in a chunk.
CHUNK_BYTES = 24 << 20
#: Bytes of text whose counts one bucket adds up at most.
BUCKET_BYTES = 512 << 20
#: Weight of the pair model against the single-word model.
PAIR_WEIGHT = 0.7

_BASE = np.uint64(0x9E3779B97F4A7C15)


class Totals(NamedTuple):
    """Different words of the corpus, and the tokens and the texts with words of one model."""

    words: int
    tokens: int
    texts: int


def pack(numbers: np.ndarray) -> bytes:
    """Numbers from 0 on in as few bytes each as the largest needs, all lowest bytes first."""
    width = max(1, (int(numbers.max(initial=0)).bit_length() + 7) // 8)
    return numbers.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def unpack(packed: bytes, n: int) -> np.ndarray:
    """The ``n`` numbers that were packed."""
    numbers = np.zeros((n, 8), dtype=np.uint8)
    if n:
        planes = np.frombuffer(packed, dtype=np.uint8).reshape(-1, n)
        numbers[:, :len(planes)] = planes.T
    return numbers.view("<i8").ravel()


class Chunk:
    """The tokens of some texts, with their different words and pairs.

    ``words`` are the sorted hashes of the different words, ``tokens`` places in
    them, and text ``i`` has the tokens from ``cuts[i]`` to ``cuts[i + 1]``.  A pair
    is a token with the one before it; a text's first token stands after the
    text's start, which has number 0 in ``before``.
    """

    def __init__(self, words: bytes, tokens: bytes, lengths: np.ndarray, targets: np.ndarray | None):
        self.words = np.frombuffer(words, dtype=np.uint64)
        self.cuts = np.append(0, np.cumsum(lengths, dtype=np.int64))
        self.tokens = unpack(tokens, int(self.cuts[-1]))
        self.is_target = np.zeros(len(lengths), dtype=bool)
        if targets is not None:
            self.is_target[np.asarray(targets, dtype=np.int64)] = True
        self.in_target = np.repeat(self.is_target, lengths)
        before = np.append(0, self.tokens + 1)[:-1]
        before[self.cuts[:-1][np.diff(self.cuts) > 0]] = 0
        pairs, self.pair = np.unique(before << 32 | self.tokens, return_inverse=True)
        self.before, self.word = pairs >> 32, pairs & 0xFFFFFFFF

    def by_bucket(self, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The codes of all words, then of all pairs; their order by bucket, and where each bucket begins in it.

        A code's bucket depends on the code alone.
        """
        codes = np.append(self.words, mix(np.append(np.uint64(0), self.words)[self.before] * _BASE + self.words[self.word]))
        bucket = (codes * _BASE >> np.uint64(33)) % np.uint64(buckets)
        order = np.argsort(bucket, kind="stable")
        return codes, order, np.searchsorted(bucket[order], np.arange(buckets + 1))

    def counts(self, chosen: np.ndarray | slice = slice(None)) -> np.ndarray:
        """How often each word, then each pair, occurs among the chosen tokens."""
        return np.append(np.bincount(self.tokens[chosen], minlength=len(self.words)), np.bincount(self.pair[chosen], minlength=len(self.word)))

    def losses(self, counts: np.ndarray, totals: Totals, own: np.ndarray) -> np.ndarray:
        """The loss of each token under a model with these ``counts`` of the chunk's words and pairs.

        A token doesn't vouch for itself: where ``own`` is 1, it was counted in the
        model and is taken out.
        """
        singles, pairs = counts[:len(self.words)], counts[len(self.words):]

        def loss(own: int) -> np.ndarray:
            alone = (np.maximum(singles - own, 0) + 1) / (max(totals.tokens - own, 0) + totals.words)
            following = np.maximum(pairs - own, 0) / np.maximum(np.append(totals.texts, singles)[self.before] - own, 1)
            return -np.log(PAIR_WEIGHT * following + (1 - PAIR_WEIGHT) * alone[self.word])

        return np.where(own, loss(1)[self.pair], loss(0)[self.pair])


def cut_chunks(documents: DataFrame) -> DataFrame:
    """``documents`` (doc_id, text) as chunks: ``chunk``, ``ids`` and ``lengths`` of its texts, ``words`` and ``tokens``."""

    def cut(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            texts, ids = list(batch["text"]), list(batch["doc_id"])
            for part in chunks(texts, CHUNK_BYTES):
                rows, hashes, lengths = texts[part], [], []
                for run in chunks(rows):
                    found = split_words(rows[run], LETTERS, lower=True)
                    hashes.append(found.hashes)
                    lengths.append(np.diff(found.cuts))
                words, tokens = np.unique(np.concatenate(hashes), return_inverse=True)
                yield pd.DataFrame({"chunk": [chunk], "ids": [ids[part]], "lengths": [np.concatenate(lengths)],
                                    "words": [words.tobytes()], "tokens": [pack(tokens)]})
                chunk += 1

    return documents.mapInPandas(cut, "chunk bigint, ids array<string>, lengths array<bigint>, words binary, tokens binary")


def count_words(chunked: DataFrame, buckets: int) -> int:
    """The number of different words in all chunks."""

    def send(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for words in batch["words"]:
                words = np.frombuffer(words, dtype=np.uint64)
                bucket = words % np.uint64(buckets)
                yield pd.DataFrame([(b, words[bucket == b].tobytes()) for b in range(buckets)], columns=["bucket", "words"])

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"n": [len(np.unique(np.frombuffer(b"".join(rows["words"]), dtype=np.uint64)))]})

    sent = chunked.select("words").mapInPandas(send, "bucket int, words binary")
    return sent.groupBy("bucket").applyInPandas(count, "n bigint").agg(F.sum("n")).first()[0] or 0


def score_documents(documents: DataFrame, target: DataFrame) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``loss_difference`` of every document.

    ``target`` lists the ``doc_id`` of the target documents; repeated and unknown ids
    change nothing.  Texts without words, null ones too, have no tokens and a
    null difference.  Repeated rows are counted and scored each.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    # Ids travel as strings, in which null and large ones stay as they are.
    texts = documents.select(F.col("doc_id").cast("string"), F.col("text").cast("binary").alias("text"))
    size_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(16 * math.ceil(math.sqrt(size_bytes / CHUNK_BYTES + 1)), math.ceil(size_bytes / BUCKET_BYTES))
    # The chunks are stored, so each holds the same documents when its answers come back.
    chunked = cut_chunks(texts).checkpoint()

    # The target can be of any size, so it meets the ids of the documents alone, never their tokens.
    chosen = target.select(F.col("doc_id").cast("string").alias("id")).dropDuplicates().withColumn("in_target", F.lit(True))
    places = (chunked.select("chunk", F.posexplode(F.arrays_zip("ids", "lengths")).alias("place", "text"))
              .select("chunk", "place", F.col("text.ids").alias("id"), F.col("text.lengths").alias("n")))
    targets = places.join(chosen.hint("merge"), "id").select("chunk", "place", "n").checkpoint()
    marked = chunked.join(targets.groupBy("chunk").agg(F.collect_list("place").alias("targets")), "chunk", "left")

    n_words = count_words(chunked, buckets)
    sums = [[x or 0 for x in rows.agg(F.sum("n"), F.count_if(F.col("n") > 0)).first()] for rows in (places, targets)]
    in_target = Totals(n_words, *sums[1])
    in_background = Totals(n_words, sums[0][0] - sums[1][0], sums[0][1] - sums[1][1])

    def send(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                chunk = Chunk(row.words, row.tokens, row.lengths, row.targets)
                codes, order, edges = chunk.by_bucket(buckets)
                counts, target = chunk.counts(), chunk.counts(chunk.in_target)
                for b in range(buckets):
                    part = order[edges[b]:edges[b + 1]]
                    if len(part):
                        yield pd.DataFrame({"bucket": [b], "chunk": [row.chunk], "codes": [codes[part].tobytes()],
                                            "counts": [pack(counts[part])], "target": [pack(target[part])]})

    def add_up(rows: pd.DataFrame) -> pd.DataFrame:
        """The sums over all chunks for each code that a chunk sent, in the same order."""
        sizes = [len(codes) // 8 for codes in rows["codes"]]
        unique, inverse = np.unique(np.frombuffer(b"".join(rows["codes"]), dtype=np.uint64), return_inverse=True)
        answers = {"chunk": rows["chunk"], "bucket": rows["bucket"], "n": sizes}
        for name in ("counts", "target"):
            sent = np.concatenate([unpack(x, n) for x, n in zip(rows[name], sizes, strict=True)])
            sums = np.bincount(inverse, sent, len(unique)).astype(np.int64)[inverse]
            answers[name] = [pack(x) for x in np.split(sums, np.cumsum(sizes)[:-1])]
        return pd.DataFrame(answers)

    def score(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        done = [pd.DataFrame({"doc_id": [], "n_tokens": [], "loss_difference": []})]
        answers = answers.sort_values("bucket")
        for row in rows.itertuples():
            chunk = Chunk(row.words, row.tokens, row.lengths, row.targets)
            total = np.zeros(len(chunk.cuts) - 1)
            if len(chunk.tokens):
                _, order, _ = chunk.by_bucket(buckets)
                counts, target = np.empty((2, len(order)), dtype=np.int64)
                for sums, name in ((counts, "counts"), (target, "target")):
                    sums[order] = np.concatenate([unpack(x, n) for x, n in zip(answers[name], answers["n"], strict=True)])
                difference = chunk.losses(target, in_target, chunk.in_target) - chunk.losses(counts - target, in_background, ~chunk.in_target)
                total = sums_by_text(difference, chunk.cuts)
            n = np.diff(chunk.cuts)
            done.append(pd.DataFrame({"doc_id": row.ids, "n_tokens": n, "loss_difference": np.where(n > 0, total / np.maximum(n, 1), np.nan)}))
        return pd.concat(done[1:] or done)

    answers = (marked.mapInPandas(send, "bucket int, chunk bigint, codes binary, counts binary, target binary")
               .groupBy("bucket").applyInPandas(add_up, "chunk bigint, bucket int, n bigint, counts binary, target binary"))
    scored = marked.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInPandas(
        score, "doc_id string, n_tokens bigint, loss_difference double")
    return scored.select(F.col("doc_id").cast(documents.schema["doc_id"].dataType), "n_tokens",
                         F.nanvl("loss_difference", F.lit(None).cast("double")).alias("loss_difference"))
