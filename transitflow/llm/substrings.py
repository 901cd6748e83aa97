"""Removal of passages that occur more than once in a corpus.

A *window* is a run of ``window`` words of one document.  Every word of a window
whose word sequence also starts somewhere else, in any document, is removed.

Comparing all texts with all others would not scale, so texts are cut where
their content says so.  Each window has an *anchor*, the short word sequence in
it with the smallest hash; equal windows have equal anchors.  Neighbouring
windows with one anchor form a *segment*.  Segments whose anchor occurs once can't
be repeated and go first.  Equal segments are counted, which settles all exact copies.  Different segments with one anchor may still share
windows, so they go to one shard, which builds a compressed FM-index of them and
searches it backwards for every window of those segments.  The number of
segments in a shard is bounded: where an anchor has very many different
segments, their windows are dealt out by their first and last words.

Words, segments and rows are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitflow.llm.fm_index import repeated_windows
from transitflow.llm.joins import join_facts
from transitflow.llm.words import SPACED, Words, chunks, mix, split_words
from transitflow.session import ensure_checkpoint_dir

WINDOW_WORDS = 35
#: Different segments with one anchor that are searched together, and words in one index.
GROUP_SEGMENTS = 2_000
INDEX_WORDS = 1 << 20
#: Segments to search for are broadcast up to this size; one of them takes about ``ASKED_BYTES``.
BROADCAST_BYTES = 64 << 20
ASKED_BYTES = 64

_BASE = 0x9E3779B97F4A7C15
_BLOCK = 1 << 22


def _anchor_words(window: int) -> int:
    """Words in an anchor: few enough to be shared, and so many that a segment's windows fit a 64-bit mask."""
    return max(window // 4, window - 62, 1)


def run_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of ``n`` neighbouring words."""
    total, length, power, size = None, 0, hashes, 1
    while True:  # runs of 1, 2, 4 ... words, put together by the bits of n
        if n & size:
            if total is None:
                total = power
            else:
                keep = len(hashes) - length - size + 1
                total = total[:keep] * np.uint64(pow(_BASE, size, 1 << 64)) + power[length:length + keep]
            length += size
        if size * 2 > n:
            return mix(total)
        power = power[:-size] * np.uint64(pow(_BASE, size, 1 << 64)) + power[size:]
        size *= 2


def find_segments(words: Words, window: int) -> pd.DataFrame:
    """The segments of a batch of texts: ``text``, ``first`` window, number of ``windows``, ``anchor`` and ``segment`` hash."""
    gram = _anchor_words(window)
    places = window - gram + 1
    found = []
    for begin in range(0, max(len(words.hashes) - window + 1, 0), _BLOCK - window + 1):  # blocks share words, but no window
        hashes = words.hashes[begin:begin + _BLOCK]
        grams, whole = run_hashes(hashes, gram), run_hashes(hashes, window)
        # The smallest of each window's anchors, its place in the lowest bits; equal ones go by place.
        least = (grams >> np.uint64(22) << np.uint64(22)) | np.arange(len(grams), dtype=np.uint64)
        size = 1
        while size * 2 <= places:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        least = np.minimum(least[:len(least) - (places - size)], least[places - size:])
        anchor = (least & np.uint64(_BLOCK - 1)).astype(np.int64)
        start = np.arange(len(anchor)) + begin
        text = np.searchsorted(words.cuts, start, side="right") - 1
        inside = start + window <= words.cuts[text + 1]
        turns = np.flatnonzero(np.diff(anchor, prepend=-1) | np.diff(text, prepend=-1) | np.diff(inside.astype(np.int8), prepend=-1))
        ends = np.append(turns[1:], len(anchor))
        turns, ends = turns[inside[turns]], ends[inside[turns]]
        found.append(pd.DataFrame({
            "text": text[turns], "first": start[turns] - words.cuts[text[turns]], "windows": ends - turns,
            "anchor": grams[anchor[turns]].view(np.int64),
            "segment": mix(whole[turns] * np.uint64(3) + whole[ends - 1] * np.uint64(5) + (ends - turns).astype(np.uint64)).view(np.int64)}))
    return pd.concat(found) if found else pd.DataFrame({c: np.zeros(0, np.int64) for c in ("text", "first", "windows", "anchor", "segment")})


def _keyed(documents: DataFrame) -> DataFrame:
    """``doc_id`` as text, ``text`` as bytes and a ``key`` that tells rows with one id and different texts apart."""
    return documents.select(F.col("doc_id").cast("string"), F.col("text").cast("binary"), F.xxhash64("text", "doc_id").alias("key"))


def _segments(documents: DataFrame, window: int) -> DataFrame:
    def cut(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, keys = list(batch["text"]), batch["key"].to_numpy()
            for part in chunks(texts):
                rows = find_segments(split_words(texts[part], SPACED), window)
                yield rows.assign(key=keys[part][rows.pop("text")])

    return _keyed(documents).select("key", "text").mapInPandas(
        cut, "first int, windows int, anchor bigint, segment bigint, key bigint")


def _asked(segments: DataFrame) -> DataFrame:
    """For each text the segments to search for, one place of each; ``parts`` says how finely to deal them out."""
    others = segments.groupBy("anchor").agg(F.count(F.lit(1)).alias("others")).checkpoint()
    return (join_facts(segments, others, "anchor", "others", F.col("segment"))
            .select("place.*", "anchor", "segment", "copies", F.ceil(F.col("others") / GROUP_SEGMENTS).cast("int").alias("parts"))
            .groupBy("key").agg(F.collect_list(F.struct("first", "windows", "anchor", "segment", "copies", "parts")).alias("asked")))


def _shared_windows(documents: DataFrame, segments: DataFrame, window: int) -> DataFrame:
    """``segment`` and ``mask`` of those of ``segments`` whose windows partly occur in others."""
    asked = _asked(segments).checkpoint()
    wanted = asked.agg(F.coalesce(F.sum(F.size("asked")), F.lit(0))).first()[0]
    if wanted * ASKED_BYTES <= BROADCAST_BYTES:  # small enough to go to the texts; else both sides are shuffled
        asked = F.broadcast(asked)

    def read(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The words of each segment; those with many others are cut into runs of windows with one part."""
        for batch in batches:
            texts, lists = list(batch["text"]), list(batch["asked"])
            for part in chunks(texts):
                words = split_words(texts[part], SPACED)
                rows = []
                for cut, segments in zip(words.cuts.tolist(), lists[part], strict=False):
                    for s in segments:
                        first = cut + s["first"]
                        groups = np.zeros(s["windows"], dtype=np.uint64)
                        if s["parts"] > 1:
                            edges = words.hashes[first:first + s["windows"]] ^ mix(words.hashes[first + window - 1:][:s["windows"]])
                            groups = mix(edges) % np.uint64(s["parts"])
                        runs = np.flatnonzero(np.diff(groups.astype(np.int64), prepend=-1)).tolist()
                        for a, b in zip(runs, [*runs[1:], s["windows"]], strict=True):
                            rows.append((s["anchor"], int(groups[a]), s["segment"], s["copies"], a,
                                         words.hashes[first + a:first + b + window - 1].tobytes()))
                yield pd.DataFrame(rows, columns=["anchor", "part", "segment", "copies", "offset", "words"])

    runs = (_keyed(documents).select("key", "text").join(asked, "key").select("text", "asked")
            .mapInPandas(read, "anchor bigint, part int, segment bigint, copies bigint, offset int, words binary"))

    def search(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def masks(rows: pd.DataFrame) -> pd.DataFrame:
            lengths = rows["words"].map(len).to_numpy() // 8
            alone = rows["copies"].to_numpy() == 1
            found = repeated_windows(np.frombuffer(b"".join(rows["words"]), dtype=np.uint64), lengths, alone, window)
            hit = found != 0
            return pd.DataFrame({"segment": rows["segment"][hit], "mask": found[hit] << rows["offset"].to_numpy()[hit]})

        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch["words"].map(len).sum() // 8
            if size >= INDEX_WORDS:  # index all groups but the last, which may go on
                rows = pd.concat(held, ignore_index=True)
                last = (rows["anchor"] == rows["anchor"].iloc[-1]) & (rows["part"] == rows["part"].iloc[-1])
                if not last.all():
                    yield masks(rows[~last])
                held, size = [rows[last]], rows["words"][last].map(len).sum() // 8
        if held:
            yield masks(pd.concat(held, ignore_index=True))

    return (runs.repartition("anchor", "part").sortWithinPartitions("anchor", "part")
            .mapInPandas(search, "segment bigint, mask bigint")
            .groupBy("segment").agg(F.bit_or("mask").alias("mask")))


def remove_repeated(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id``, the kept words as ``text``, ``n_words`` and ``n_removed`` of every document.

    Words are parted by ASCII white space and joined by one space.  All
    occurrences of a repeated window are removed, the first one too.  Null and
    empty texts have no words; documents shorter than a window are kept whole.
    Repeated rows count as other places, so their long passages go.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    placed = _segments(documents, window)
    repeated = (placed.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), (F.min("segment") != F.max("segment")).alias("differ"))
                .where("n > 1").checkpoint())
    placed = join_facts(placed, repeated, "anchor", "n", F.col("key")).where("n is not null").drop("n").checkpoint()
    segments = placed.groupBy("segment").agg(
        F.min("anchor").alias("anchor"), F.max("differ").alias("differ"), F.count(F.lit(1)).alias("copies"),
        F.min(F.struct("key", "first", "windows")).alias("place")).checkpoint()
    full = F.expr("shiftleft(1L, place.windows) - 1")
    marks = (segments.where("copies > 1").select("segment", "copies", full.alias("mask"))
             .unionByName(_shared_windows(documents, segments.where("differ"), window).withColumn("copies", F.lit(1).cast("bigint")))
             .groupBy("segment").agg(F.max("copies").alias("copies"), F.bit_or("mask").alias("mask")).checkpoint())
    covered = (join_facts(placed.select("key", "first", "segment"), marks, "segment", "copies", F.col("key")).where("mask is not null")
               .groupBy("key").agg(F.collect_set(F.struct("first", "mask")).alias("marks")))

    def keep(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, counts, removed = [], [], []
            for text, marks in zip(batch["text"], batch["marks"], strict=True):
                words = (text or b"").split()
                if marks is not None and len(marks):
                    first = np.array([m["first"] for m in marks], dtype=np.int64)
                    mask = np.array([m["mask"] for m in marks], dtype=np.int64)
                    row, bit = np.nonzero((mask[:, None] >> np.arange(63)) & 1)
                    edges = np.zeros(len(words) + 1, dtype=np.int64)
                    np.add.at(edges, first[row] + bit, 1)
                    np.add.at(edges, first[row] + bit + window, -1)
                    kept = np.flatnonzero(np.cumsum(edges[:-1]) == 0)
                    texts.append(b" ".join([words[i] for i in kept.tolist()]))
                    removed.append(len(words) - len(kept))
                else:
                    texts.append(b" ".join(words))
                    removed.append(0)
                counts.append(len(words))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "text": texts, "n_words": counts, "n_removed": removed})

    rows = _keyed(documents).join(covered, "key", "left").select("doc_id", "text", "marks")
    return (rows.mapInPandas(keep, "doc_id string, text binary, n_words bigint, n_removed bigint")
            .withColumns({"doc_id": F.col("doc_id").cast("bigint"), "text": F.col("text").cast("string")}))
