"""Groups of spelling variants: words one letter apart, under their most frequent form.

Words are compared through the *grams* that they hold, pieces of two to
``LONGEST`` letters.  A gram dictionary is built from the words first: a piece
that is rare ends there, and a frequent one is extended by its next letter, so
that no gram is on very many words.  A word is cut into the longest gram at each
letter, and those that lie within an earlier one are left out.

One changed letter can only affect grams that end at that letter or up to
``LONGEST - 1`` letters later, so each word has a small bound on how many of its
grams one edit affects.  Two words one edit apart then share all their other
grams, at the same distance from the start or from the end.  So the rarest gram
that they share is among the rarest of each word, one more than its bound.  The
index lists a word under just those; its lists are merged by comparing, for
words on a common list, the sets of all their grams against both bounds, and
what is left is verified letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitflow.llm.joins import join_facts
from transitflow.session import ensure_checkpoint_dir

#: Letters of the shortest and of the longest gram.
SHORTEST, LONGEST = 2, 4
#: A gram on more than one in so many places is extended, and one on more than one in ``KNOWN`` counts as frequent.
EXTENDED = 1 << 12
KNOWN = 1 << 16
#: Words on one list that are compared directly; longer lists are dealt out by halves of their words.
LIST_WORDS = 4096
#: Rows of whole lists that are held at once, and pairs that are compared at once.
HELD_ROWS = 1 << 17
PAIRS = 1 << 18
#: Letters that are compared for many pairs at once.
TABLE_LETTERS = 32

_LETTERS = "[a-zÀ-ÿ]"
_START, _END = "\x02", "\x03"


def count_words(documents: DataFrame, min_letters: int = 6, min_count: int = 5) -> DataFrame:
    """``word`` and ``n`` of the words that occur at least ``min_count`` times in all texts.

    A word is a whole run of Latin letters with A-Z lower-cased.  Null and empty
    texts have none; repeated rows count each.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            return pa.record_batch([pa.array(list(held), pa.string()), pa.array(list(held.values()), pa.int64())], ["word", "n"])

        held: Counter[str] = Counter()
        whole_word = re.compile(f"{_LETTERS}{{{min_letters},}}")  # takes all letters of a run, or none of it
        for batch in batches:
            for text in batch.column(0):
                held.update(whole_word.findall((text.as_py() or b"").lower().decode()))  # bytes have no upper case beyond A-Z
                if len(held) > HELD_ROWS:
                    yield rows()
                    held.clear()
        yield rows()

    return (documents.select(F.col("text").cast("binary")).mapInArrow(count, "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def gram_dictionary(words: DataFrame) -> dict[str, float]:
    """The share of all places that each frequent gram has.  There are at most ``KNOWN`` of each length."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()
        for batch in batches:
            for word in batch.column(0).to_pylist():
                padded = _START + word + _END
                held.update(padded[i:i + size] for size in range(SHORTEST, LONGEST + 1) for i in range(len(padded) - size + 1))
            yield pa.record_batch([pa.array(list(held), pa.string()), pa.array(list(held.values()), pa.int64())], ["gram", "n"])
            held.clear()

    places = words.agg(F.sum(F.length("word") + 1)).first()[0] or 0
    grams = words.select("word").mapInArrow(count, "gram string, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))
    return {gram: n / places for gram, n in grams.where(F.col("n") * KNOWN > places).collect()}


def cut_word(word: str, shares: dict[str, float]) -> list[tuple[int, str]]:
    """Start and text of each gram of a word; ``shares`` is the gram dictionary."""
    padded, found, reach = _START + word + _END, [], 0
    for start in range(len(padded) - SHORTEST + 1):
        size = SHORTEST
        while size < min(LONGEST, len(padded) - start) and shares.get(padded[start:start + size], 0) * EXTENDED > 1:
            size += 1
        if start + size > reach:
            reach = start + size
            found.append((start, padded[start:reach]))
    return found


def affected_grams(grams: list[tuple[int, str]]) -> int:
    """The most grams of a word that one edit can affect."""
    ends = [start + len(gram) for start, gram in grams]
    most = first = 0
    for last, end in enumerate(ends):
        while end - ends[first] >= LONGEST:
            first += 1
        most = max(most, last - first + 1)
    return most


def _listed(words: DataFrame, shares: dict[str, float]) -> DataFrame:
    """Each word on the lists of its rarest grams, with its bound and a set of all its grams in 64 bits."""
    known = words.sparkSession.sparkContext.broadcast(shares)

    def index(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shares = known.value
        for batch in batches:
            rows = []
            for word, n in zip(batch["word"], batch["n"], strict=True):
                grams = cut_word(word, shares)
                bound, held = affected_grams(grams), 0
                for _, gram in grams:
                    held |= 1 << (xxhash.xxh32_intdigest(gram) & 63)
                held -= (held >> 63) << 64  # as a signed number
                rarest = sorted(grams, key=lambda place: (shares.get(place[1], 0), place[1], place[0]))[:bound + 1]
                for start, gram in rarest:
                    rows.append((f"{gram}<{start}", word, n, bound, held))
                    rows.append((f"{gram}>{len(word) + 2 - start - len(gram)}", word, n, bound, held))
            yield pd.DataFrame(rows, columns=["list", "word", "n", "bound", "grams"])

    return words.mapInPandas(index, "list string, word string, n bigint, bound int, grams bigint")


def one_edit_apart(a: str, b: str) -> bool:
    """Whether the words differ by exactly one inserted, deleted or replaced code point."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    first = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[first + (len(a) == len(b)):] == b[first + 1:]


def _one_edit_apart(words: np.ndarray, letters: np.ndarray, left: np.ndarray, right: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The same for pairs of rows at once, where the right word is as long as the left one or a letter longer.

    ``table`` has the first letters of each word, and a last column without any; longer words are compared one by one.
    """
    a, b = table[left], table[right]
    differ = a != b
    after = np.arange(table.shape[1] - 1) >= differ.argmax(axis=1)[:, None]
    near = np.where(letters[left] == letters[right], differ.sum(axis=1) == 1, ~((a[:, :-1] != b[:, 1:]) & after).any(axis=1))
    for i in np.flatnonzero(letters[right] >= table.shape[1]):
        near[i] = one_edit_apart(words[left[i]], words[right[i]])
    return near


def _near_on_lists(rows: pd.DataFrame) -> pd.DataFrame:
    """Pairs of near words on the same list; the rows are sorted by list and number of letters."""
    words, counts = rows["word"].to_numpy(), rows["n"].to_numpy()
    bound, grams = rows["bound"].to_numpy(), rows["grams"].to_numpy().view(np.uint64)
    lists = np.cumsum(rows["list"].ne(rows["list"].shift()).to_numpy())
    letters = rows["letters"].to_numpy()
    order = lists * (1 << 32) + letters
    width = min(int(letters.max(initial=0)), TABLE_LETTERS) + 1
    table = np.array(words.tolist(), dtype=f"U{width}").view(np.uint32).reshape(-1, width)
    partners = np.searchsorted(order, order + 1, side="right") - np.arange(len(order)) - 1  # later rows with at most one letter more
    found = []
    runs = np.flatnonzero(np.diff(np.cumsum(partners) // PAIRS, prepend=-1))
    for begin, stop in zip(runs, [*runs[1:], len(order)], strict=True):
        left = np.repeat(np.arange(begin, stop), partners[begin:stop])
        right = np.arange(len(left)) - np.repeat(np.cumsum(partners[begin:stop]) - partners[begin:stop], partners[begin:stop]) + left + 1
        alike = ((np.bitwise_count(grams[left] & ~grams[right]) <= bound[left])
                 & (np.bitwise_count(grams[right] & ~grams[left]) <= bound[right]))
        left, right = left[alike], right[alike]
        near = _one_edit_apart(words, letters, left, right, table)
        found.append(np.stack([left[near], right[near]]))
    a, b = np.concatenate([np.zeros((2, 0), dtype=np.int64), *found], axis=1)
    return pd.DataFrame({"a": words[a], "a_n": counts[a], "b": words[b], "b_n": counts[b]}).drop_duplicates()


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of ``words`` (word, n) one edit apart, from both sides: ``word``, ``n``, ``near``, ``near_n``.

    Words are different and have at least ``2 * LONGEST - 2`` letters; fewer might share no gram after an edit.
    """
    ensure_checkpoint_dir(words.sparkSession)
    listed = _listed(words, gram_dictionary(words)).withColumn("letters", F.length("word")).checkpoint()
    long = listed.groupBy("list").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > LIST_WORDS).checkpoint()
    listed = join_facts(listed, long, "list", "size", F.xxhash64("word"))
    # Of two words one edit apart, either the first or the last half of the shorter one is the same in both.
    halves = F.array(*[F.concat_ws(" ", F.col("list"), F.lit(mark), short.cast("string"), half)
                       for short in (F.col("letters"), F.col("letters") - 1)
                       for mark, half in (("<", F.left("word", F.floor(short / 2))), (">", F.right("word", F.ceil(short / 2))))])
    rows = listed.where("size is null").drop("size").unionByName(
        listed.where("size is not null").drop("size").withColumn("list", F.explode(F.array_distinct(halves))))

    def merge(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= HELD_ROWS:  # compare all lists but the last, which may go on
                rows = pd.concat(held, ignore_index=True)
                last = rows["list"] == rows["list"].iloc[-1]
                yield _near_on_lists(rows[~last])
                held = [rows[last]]
        if held:
            yield _near_on_lists(pd.concat(held, ignore_index=True))

    # Few bytes make much work here, so the number of tasks must not follow the size of the rows.
    tasks = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = (rows.repartition(tasks, "list").sortWithinPartitions("list", "letters")
             .mapInPandas(merge, "a string, a_n bigint, b string, b_n bigint"))
    sides = F.array(F.struct(F.col("a").alias("word"), F.col("a_n").alias("n"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
                    F.struct(F.col("b").alias("word"), F.col("b_n").alias("n"), F.col("a").alias("near"), F.col("a_n").alias("near_n")))
    return pairs.select(F.explode(sides).alias("side")).select("side.*").dropDuplicates()


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root`` for words that have a ``form``; each round doubles the steps that are followed."""
    links = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        followed = links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        followed = followed.checkpoint()
        if followed.where("moved").isEmpty():
            return links
        links = followed.drop("moved")


def group_variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """``words`` (word, n) with their more frequent spellings.

    ``n_near`` counts the words one edit apart.  ``form`` is the most frequent of
    them (``form_n`` times; of equal ones the first in code-point order) if it is
    ``ratio`` times as frequent as the word, else null.  ``root`` follows the
    forms to the last; a word without a form is its own root.
    """
    ensure_checkpoint_dir(words.sparkSession)
    words = words.select("word", "n").checkpoint()
    best = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"), F.first("n").alias("n"))
    better = -F.col("best.less") >= F.col("n") * ratio
    best = best.select("word", "n_near", F.when(better, F.col("best.near")).alias("form"), F.when(better, -F.col("best.less")).alias("form_n")).checkpoint()
    roots = _roots(best.where("form is not null"))
    return words.join(best, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
