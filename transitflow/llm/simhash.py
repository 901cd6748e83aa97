"""Near-duplicate documents by SimHash, linked with a self-join of binary tries.

A document's fingerprint has 64 bits; a bit is set if more than half of the
hashes of its word shingles have it set.  Documents whose fingerprints differ
in at most ``distance`` bits are linked, and linked documents form components.

Equal fingerprints are merged first, so a group of exact copies costs one row.
The distinct fingerprints are dealt out by the value of one of ``distance + 1``
equal blocks of bits: two fingerprints within the distance agree in at least
one block, so every link is found in some group.  In each group the fingerprints
form a binary trie.  The search goes down pairs of its nodes together, adds up
the bits in which their paths differ, and drops a pair once that exceeds the
distance.  Of the links found, a task returns a spanning forest: enough to
connect the same documents, and never more rows than it was given.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitflow.operators.components import connected_components
from transitflow.session import ensure_checkpoint_dir

SEED = 42
#: Fingerprints that share a block's value and are searched in one group; larger groups are dealt out once more.
GROUP_ROWS = 1 << 16
#: Fingerprints in one trie, and node pairs that are followed at once.
TRIE_ROWS = 1 << 18
PAIRS = 1 << 20


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """The SimHash of a text's lower-cased word shingles, repeats included.

    A text with fewer words has one shingle; a text without words gives 0.
    """
    joined = b" ".join((text or b"").lower().split())
    if not joined:
        return 0
    gaps = np.flatnonzero(np.frombuffer(joined, dtype=np.uint8) == 0x20)
    starts, ends = np.append(0, gaps + 1), np.append(gaps, len(joined))
    n = min(shingle_words, len(starts))
    starts, ends = starts[:len(starts) - n + 1], ends[n - 1:]
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(starts), 1 << 15):
        spans = zip(starts[i:i + (1 << 15)].tolist(), ends[i:i + (1 << 15)].tolist(), strict=True)
        ones += _bit_counts(b"".join([xxhash.xxh64_digest(joined[a:b], SEED) for a, b in spans]))
    return int(np.packbits(ones * 2 > len(starts)).view(">u8")[0])


def _bit_counts(hashes: bytes) -> np.ndarray:
    """How many of the 8-byte hashes have each bit set, the highest first."""
    bits = np.unpackbits(np.frombuffer(hashes, dtype=np.uint8)).reshape(-1, 64)
    even = len(bits) // 255 * 255  # sums of up to 255 bits fit a byte and are fast
    counts = bits[even:].sum(axis=0, dtype=np.uint8).astype(np.int64)
    return counts + bits[:even].reshape(-1, 255, 64).sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)


def fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``bits`` (the fingerprint as a signed long) of every document."""

    def hash_texts(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = np.array([fingerprint(text, shingle_words) for text in batch["text"]], dtype=np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "bits": bits.view(np.int64)})

    # Ids travel as text: pandas would turn long ones into doubles wherever one is null.
    rows = documents.select(F.col("doc_id").cast("string"), F.col("text").cast("binary"))
    return rows.mapInPandas(hash_texts, "doc_id string, bits bigint").withColumn("doc_id", F.col("doc_id").cast("bigint"))


class Forest:
    """Which of ``n`` elements are connected, as links are added in bulk."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while len(left):
            left, right = self.root[left], self.root[right]
            apart = left != right
            left, right = left[apart], right[apart]
            np.minimum.at(self.root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(up := self.root[self.root], self.root):
                self.root = up


def join_trie(groups: np.ndarray, bits: np.ndarray, distance: int) -> np.ndarray:
    """For each fingerprint, the first one that it is connected to within its group.

    The rows are sorted by group, then by fingerprint, so every node of a
    group's trie is a run of rows.
    """
    forest = Forest(len(bits))
    edges = np.flatnonzero(np.diff(groups, prepend=groups[:1] ^ 1, append=groups[-1:] ^ 1))
    ones: dict[int, np.ndarray] = {}

    def split(depth: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Where the rows with a set bit at this depth begin in each node."""
        if depth not in ones:
            ones[depth] = np.append(0, np.cumsum((bits >> np.uint64(63 - depth)) & np.uint64(1), dtype=np.int32)).astype(np.int32)
        return high - (ones[depth][high] - ones[depth][low])

    first, last = edges[:-1], edges[1:]
    stack = [(0, np.stack([first, last, first, last, np.zeros_like(first)])[:, last - first > 1])]
    while stack:
        depth, pairs = stack.pop()
        if pairs.shape[1] > PAIRS:
            stack += [(depth, half) for half in np.array_split(pairs, 2, axis=1)]
            continue
        if not pairs.shape[1]:
            continue
        a, a_end, b, b_end, differ = pairs
        if depth == 64:
            forest.link(a, b)
            continue
        a_mid, b_mid = split(depth, a, a_end), split(depth, b, b_end)
        same = a == b
        children = np.concatenate([
            np.stack([a, a_mid, b, b_mid, differ]),
            np.stack([a_mid, a_end, b_mid, b_end, differ]),
            np.stack([a, a_mid, b_mid, b_end, differ + 1]),
            np.stack([a_mid, a_end, b, b_mid, differ + 1])[:, ~same],
        ], axis=1)
        a, a_end, b, b_end, differ = children
        sizes = (a_end - a) * (b_end - b)
        children = children[:, (sizes > 0) & (differ <= distance) & ((sizes > 1) | (a != b))]
        leaves = (children[1] - children[0]) * (children[3] - children[2]) == 1
        left, right = children[0, leaves], children[2, leaves]
        close = np.bitwise_count(bits[left] ^ bits[right]) <= distance
        forest.link(left[close], right[close])
        stack.append((depth + 1, children[:, ~leaves]))
    return forest.root


def _deal(rows: DataFrame, width: int, blocks: int, copies: int) -> DataFrame:
    """Each fingerprint once for each of ``copies`` blocks of bits after its ``block``, in a new ``group``.

    There are ``blocks`` blocks of ``width`` bits; after the last comes the first.
    """
    shares = []
    for n in range(copies):
        block = (F.col("block") + n) % blocks
        value = F.expr(f"shiftrightunsigned(bits, cast((block + {n}) % {blocks} * {width} as int))").bitwiseAND((1 << width) - 1)
        shares.append(F.struct(F.xxhash64("group", block, value).alias("group"), block.alias("block")))
    return rows.select("bits", "id", F.explode(F.array(*shares)).alias("to")).select("bits", "id", "to.*")


def link_fingerprints(distinct: DataFrame, distance: int = 3) -> DataFrame:
    """Links ``a``, ``b`` between the ids of fingerprints that differ in at most ``distance`` bits.

    ``distinct`` holds ``bits`` and ``id``, each once.  The links connect exactly
    what all such pairs connect.
    """
    if distance < 1:
        return distinct.where("false").select(F.col("id").alias("a"), F.col("id").alias("b"))
    blocks = distance + 1
    width = 64 // blocks
    start = distinct.select("bits", "id", F.lit(0).cast("bigint").alias("group"), F.lit(0).alias("block"))
    dealt = _deal(start, width, blocks, blocks)
    full = dealt.groupBy("group").count().where(F.col("count") > GROUP_ROWS).select("group", F.lit(True).alias("full"))
    marked = dealt.join(full, "group", "left")
    # A full group is dealt out again by blocks half as wide.  Outside the block that its members share there are
    # at least distance + 1 of those, and two fingerprints within the distance agree in one of them.
    again = marked.where("full").select("bits", "id", "group", (F.col("block") * 2 + 2).alias("block"))
    rows = marked.where("full is null").select("bits", "id", "group").unionByName(
        _deal(again, width // 2, 2 * blocks, blocks).select("bits", "id", "group"))

    def search(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def links(rows: pd.DataFrame) -> pd.DataFrame:
            ids = rows["id"].to_numpy()
            root = join_trie(rows["group"].to_numpy(), rows["bits"].to_numpy().view(np.uint64), distance)
            child = np.flatnonzero(root != np.arange(len(root)))
            return pd.DataFrame({"a": ids[child], "b": ids[root[child]]})

        held: list[pd.DataFrame] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= TRIE_ROWS:  # search all groups but the last, which may go on
                rows = pd.concat(held, ignore_index=True)
                whole = int(np.searchsorted(rows["group"].to_numpy(), rows["group"].iloc[-1]))
                if whole:
                    yield links(rows.iloc[:whole])
                held = [rows.iloc[whole:]]
        if held:
            yield links(pd.concat(held, ignore_index=True))

    # The order of a group's fingerprints is that of unsigned numbers, as the trie needs it.
    return (rows.repartition("group").sortWithinPartitions("group", F.col("bits") < 0, "bits")
            .select("group", "bits", "id").mapInPandas(search, "a bigint, b bigint"))


def near_duplicates(documents: DataFrame, shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links,
    the document itself included.  Null and empty texts have fingerprint zero
    and are linked like any other.  Repeated rows are kept.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    hashed = fingerprints(documents, shingle_words).checkpoint()
    distinct = hashed.groupBy("bits").agg(F.min("doc_id").alias("id")).checkpoint()
    components = connected_components(link_fingerprints(distinct, distance))
    named = distinct.join(components.withColumnRenamed("node", "id"), "id", "left").select(
        "bits", F.coalesce("component", "id").alias("component_id"))
    return hashed.join(named, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
