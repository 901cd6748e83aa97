"""Benchmark decontamination over a distributed positional inverted index.

The index has one row for each *shard*, a run of neighbouring documents: the
sorted term hashes of its texts, and for each term the ascending positions at
which it stands.  It is built where the documents are read, holds every token,
and needs no shuffle; it can be stored and searched for any number of
benchmarks.

A search looks for phrases.  In each shard it starts from a phrase's rarest
term, shifts the term's positions to where the phrase would begin, and
intersects them with the positions of the next rarest term, until no start is
left or all terms agree.  With ``slack`` above zero, each term may stand up to
that many words away from its place in the phrase, which finds reworded
passages.  Benchmarks of any size are searched in blocks of ``BLOCK_WINDOWS``
phrases, so what is sent to the executors at once is bounded.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitflow.llm.words import LETTERS, chunks, split_words
from transitflow.session import ensure_checkpoint_dir

#: Words of a benchmark item that must occur together.
WINDOW_WORDS = 10
#: Phrases that one pass over the index looks for.
BLOCK_WINDOWS = 1 << 18
#: Positions left free between two documents.
GAP = 64

INDEX_SCHEMA = ("shard bigint, gap int, doc_ids array<string>, starts binary, terms binary, term_starts binary,"
                " positions binary")


def _index(batches: Iterable[pd.DataFrame], gap: int) -> Iterator[pd.DataFrame]:
    """One index row for each run of neighbouring documents."""
    shard = TaskContext.get().partitionId() << 32
    for batch in batches:
        texts, ids = list(batch["text"]), list(batch["doc_id"])
        for part in chunks(texts):
            words = split_words(texts[part], LETTERS, lower=True)
            starts = words.cuts + gap * np.arange(len(words.cuts))
            positions = np.arange(len(words.hashes)) + np.repeat(gap * np.arange(len(words.cuts) - 1), np.diff(words.cuts))
            order = np.argsort(words.hashes, kind="stable")
            terms = words.hashes[order]
            firsts = np.flatnonzero(np.diff(terms, prepend=~terms[:1]))
            yield pd.DataFrame({
                "shard": [shard], "gap": [gap],
                "doc_ids": [ids[part]],
                "starts": [starts.astype(np.int64).tobytes()],
                "terms": [terms[firsts].tobytes()],
                "term_starts": [np.append(firsts, len(order)).astype(np.int64).tobytes()],
                "positions": [positions[order].astype(np.int32).tobytes()],
            })
            shard += 1


def build_index(documents: DataFrame, gap: int = GAP) -> DataFrame:
    """One row for each shard of ``documents`` (doc_id, text).

    ``starts`` holds the position of each document's first word and, last, where
    one more document would begin; documents lie ``gap`` positions apart, so no
    match with less slack than that spans two of them.  Null and empty texts
    take part without words; repeated rows are documents of their own.
    """
    return _texts(documents).mapInPandas(lambda batches: _index(batches, gap), INDEX_SCHEMA)


def _texts(documents: DataFrame) -> DataFrame:
    # Ids travel as text: pandas would turn long ones into doubles wherever one is null.
    return documents.select(F.col("doc_id").cast("string"), F.col("text").cast("binary"))


def phrases(items: Iterable[tuple[object, str | None]], window: int = WINDOW_WORDS) -> dict[tuple[int, ...], set[str]]:
    """The item ids (as strings) of each distinct run of ``window`` words.

    A shorter item is one phrase; an item without words has none.
    """
    found: dict[tuple[int, ...], set[str]] = {}
    for item_id, text in items:
        hashes = split_words([(text or "").encode()], LETTERS, lower=True).hashes.tolist()
        for i in range(max(len(hashes) - window + 1, min(len(hashes), 1))):
            found.setdefault(tuple(hashes[i:i + window]), set()).add(str(item_id))
    return found


class Postings:
    """The positions of every term of one shard."""

    def __init__(self, terms: np.ndarray, term_starts: np.ndarray, positions: np.ndarray):
        self.terms, self.term_starts, self.positions = terms, term_starts, positions

    def places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last place in ``positions`` of each term; equal where the shard lacks it."""
        if not len(self.terms):
            return np.zeros(hashes.shape, dtype=np.int64), np.zeros(hashes.shape, dtype=np.int64)
        at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        first = self.term_starts[at]
        return first, np.where(self.terms[at] == hashes, self.term_starts[at + 1], first)

    def find(self, phrase_terms: np.ndarray, slack: int = 0,
             most: int = 1 << 21) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Matches of phrases of one length (a row each): the row, and first and last position.

        The phrases are intersected side by side, as many at once as start from
        about ``most`` positions together.
        """
        first, last = self.places(phrase_terms)
        alive = np.flatnonzero((last > first).all(axis=1))
        if not len(alive):
            return
        order = np.argsort((last - first)[alive], axis=1, kind="stable")
        counts = (last - first)[alive, order[:, 0]]
        runs = np.flatnonzero(np.diff(np.cumsum(counts) // most, prepend=-1))
        for a, b in zip(runs, np.append(runs[1:], len(alive)), strict=True):
            yield self._intersect(alive[a:b], order[a:b], counts[a:b], first, last, slack)

    def _intersect(self, alive: np.ndarray, order: np.ndarray, counts: np.ndarray, first: np.ndarray,
                   last: np.ndarray, slack: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Take the positions of each phrase's rarest term, then keep those that every other term confirms."""
        which = np.repeat(np.arange(len(alive)), counts)
        row, offset = alive[which], order[which, 0]
        within = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        low = high = self.positions[first[row, offset] + within].astype(np.int64)
        begin = low - offset
        for k in range(1, order.shape[1]):
            offset = order[which, k]
            wanted, stop = begin + offset, last[row, offset]
            place = self._search(first[row, offset], stop, wanted - slack)
            there = self.positions[np.minimum(place, len(self.positions) - 1)]
            hit = (place < stop) & (there <= wanted + slack)
            row, which, begin = row[hit], which[hit], begin[hit]
            low, high = np.minimum(low[hit], there[hit]), np.maximum(high[hit], there[hit])
        return row, low, high

    def _search(self, start: np.ndarray, stop: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """For each element, the first place from ``start`` to ``stop`` whose position isn't below ``wanted``."""
        start, stop = start.copy(), stop.copy()
        while (open_ := start < stop).any():
            middle = (start + stop) // 2
            below = open_ & (self.positions[np.minimum(middle, len(self.positions) - 1)] < wanted)
            start = np.where(below, middle + 1, start)
            stop = np.where(open_ & ~below, middle, stop)
        return start


def find_phrases(index: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, slack: int = 0) -> DataFrame:
    """Every indexed document with what it shares with ``items`` (item_id, text).

    Columns: ``doc_id``, ``n_words``, ``hits`` (array of first and last word of
    each stretch covered by matching phrases, counted from 0) and ``item_ids``
    (sorted as strings).  Several items with one id count as one; an item
    without an id has the id ``None``.  Documents without a match have empty
    arrays.
    """
    return _find(index, items, window, slack, lambda shards: shards)


def find_in_documents(documents: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, slack: int = 0) -> DataFrame:
    """The same as :func:`find_phrases` on the index of ``documents``, without storing it.

    Each shard is searched as soon as it is built and never leaves its task.
    """
    return _find(_texts(documents), items, window, slack, lambda batches: _index(batches, GAP + slack))


def _find(rows: DataFrame, items: DataFrame, window: int, slack: int, shards: Callable) -> DataFrame:
    """Search the index rows that ``shards`` makes of each task's ``rows``, in one pass for each block of phrases."""
    passes: list[DataFrame] = []
    block: dict[tuple[int, ...], set[str]] = {}
    for item in items.select("item_id", "text").toLocalIterator():
        for terms, ids in phrases([tuple(item)], window).items():
            block.setdefault(terms, set()).update(ids)
        if len(block) >= BLOCK_WINDOWS:
            if not passes:  # several passes read one stored index, so that its shards keep their numbers
                ensure_checkpoint_dir(rows.sparkSession)
                rows, shards = rows.mapInPandas(shards, INDEX_SCHEMA).checkpoint(), iter
            passes.append(_search(rows, block, slack, shards))
            block = {}
    if block or not passes:
        passes.append(_search(rows, block, slack, shards))
    found = passes[0] if len(passes) == 1 else _merge(passes)
    return found.select(F.col("doc_id").cast("bigint"), "n_words", "hits", "item_ids")


def _search(rows: DataFrame, found: dict[tuple[int, ...], set[str]], slack: int, shards: Callable) -> DataFrame:
    """One pass for one block of phrases."""
    by_length: dict[int, list[tuple[int, ...]]] = {}
    for terms in found:
        by_length.setdefault(len(terms), []).append(terms)
    shared = rows.sparkSession.sparkContext.broadcast([
        (np.array(group, dtype=np.uint64), [sorted(found[terms]) for terms in group]) for group in by_length.values()])

    def match(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in shards(batches):
            for shard in batch.itertuples():
                yield _search_shard(shard, shared.value, slack)

    return rows.mapInPandas(match, "shard bigint, place int, doc_id string, n_words bigint,"
                                   " hits array<struct<first:int,last:int>>, item_ids array<string>")


def _merge(passes: list[DataFrame]) -> DataFrame:
    """One row for each document from several passes over the same index."""

    def extend(done: Column, hit: Column) -> Column:
        end = F.element_at(done, -1)
        longer = F.struct(end["first"].alias("first"), F.greatest(end["last"], hit["last"]).alias("last"))
        return F.when((F.size(done) > 0) & (hit["first"] <= F.try_element_at(done, F.lit(-1))["last"] + 1),
                      F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))).otherwise(F.concat(done, F.array(hit)))

    rows = passes[0]
    for found in passes[1:]:
        rows = rows.unionByName(found.where(F.size("item_ids") > 0))
    rows = rows.groupBy("shard", "place").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
        F.array_sort(F.flatten(F.collect_list("hits"))).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias("item_ids"))
    return rows.withColumn("hits", F.aggregate("hits", F.expr("cast(array() as array<struct<first:int,last:int>>)"), extend))


def _search_shard(shard: tuple, blocks: list, slack: int) -> pd.DataFrame:
    """The matches of all phrases in one shard, gathered by document."""
    ids, starts = list(shard.doc_ids), np.frombuffer(shard.starts, dtype=np.int64)
    postings = Postings(np.frombuffer(shard.terms, dtype=np.uint64), np.frombuffer(shard.term_starts, dtype=np.int64),
                        np.frombuffer(shard.positions, dtype=np.int32))
    edges = np.zeros(int(starts[-1]) + 1, dtype=np.int64)
    items: dict[int, set[str]] = {}
    for terms, names in blocks:
        for row, low, high in postings.find(terms, slack):
            edges += np.bincount(low, minlength=len(edges)) - np.bincount(high + 1, minlength=len(edges))
            document = np.searchsorted(starts, low, side="right") - 1
            for pair in np.unique(document * len(names) + row).tolist():
                items.setdefault(pair // len(names), set()).update(names[pair % len(names)])
    turns = np.flatnonzero(np.diff(np.cumsum(edges) > 0, prepend=False))
    document = np.searchsorted(starts, turns[::2], side="right") - 1
    hits: dict[int, list[dict[str, int]]] = {}
    for i, first, last in zip(document.tolist(), (turns[::2] - starts[document]).tolist(),
                              (turns[1::2] - 1 - starts[document]).tolist(), strict=True):
        hits.setdefault(i, []).append({"first": first, "last": last})
    places = range(len(ids))
    return pd.DataFrame({"shard": shard.shard, "place": places, "doc_id": ids, "n_words": np.diff(starts) - shard.gap,
                         "hits": [hits.get(i, []) for i in places], "item_ids": [sorted(items.get(i, ())) for i in places]})
