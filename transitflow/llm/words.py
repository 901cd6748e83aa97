"""Words of a batch of texts as numpy arrays.

A batch of texts (UTF-8 bytes) is laid end to end in one buffer.  Words are
found and hashed for the whole buffer at once, which costs a few nanoseconds a
byte.  The hash of a word depends on its bytes alone: it is a polynomial in an
odd 64-bit base over random byte values, so two different words share one with
a probability near 2^-64.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

_BLOCK = 1 << 16
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def _byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


#: Bytes of words parted by ASCII white space.
SPACED = ~_byte_class((0x09, 0x0D), (0x20, 0x20))
#: Bytes of words made of digits, lower-case letters and everything beyond ASCII.
LETTERS = _byte_class((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))

_BYTE_VALUES = np.random.default_rng(20260901).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[str, np.ndarray] = {}


def _power_tables() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64, one for each place in a block."""
    if not _powers:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(_BLOCK + 1, base & _MASK, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that any of their bits can serve as a hash."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


class Words(NamedTuple):
    """``hashes`` of all words in order; text ``i`` has those from ``cuts[i]`` to ``cuts[i + 1]``.

    ``starts`` and ``ends`` are places in ``buffer``; text ``i`` begins at ``offsets[i]``.
    """

    hashes: np.ndarray
    cuts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    buffer: np.ndarray
    offsets: np.ndarray


def lay_out(texts: Iterable[bytes | None], lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """One buffer with a space before and after every text, and where each text begins in it."""
    parts = [text or b"" for text in texts]
    lengths = np.fromiter(map(len, parts), dtype=np.int64, count=len(parts))
    joined = b" " + b" ".join(parts) + b" "
    if lower:
        joined = joined.lower()
    offsets = np.ones(len(parts) + 1, dtype=np.int64)
    np.cumsum(lengths + 1, out=offsets[1:])
    offsets[1:] += 1
    return np.frombuffer(joined, dtype=np.uint8), offsets


def find_words(buffer: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of a laid-out buffer starts and ends."""
    inside = word_bytes[buffer]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    return edges[::2], edges[1::2]


def hash_spans(buffer: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; spans are in order and don't overlap."""
    up, down = _power_tables()
    hashes = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        begin = int(starts[first])
        last = max(first + 1, int(np.searchsorted(ends, begin + _BLOCK, side="right")))
        stop = int(ends[last - 1])
        if stop - begin <= _BLOCK:
            sums = np.zeros(stop - begin + 1, dtype=np.uint64)
            np.cumsum(_BYTE_VALUES[buffer[begin:stop]] * up[:stop - begin], out=sums[1:])
            low = starts[first:last] - begin
            hashes[first:last] = (sums[ends[first:last] - begin] - sums[low]) * down[low]
        first = last
    hashes = mix(hashes)
    for i in np.flatnonzero(ends - starts > _BLOCK // 2):  # such a word may not fit a block
        whole = hashlib.blake2b(buffer[starts[i]:ends[i]].tobytes(), digest_size=8).digest()
        hashes[i] = int.from_bytes(whole, "little")
    return hashes


def split_words(texts: Iterable[bytes | None], word_bytes: np.ndarray, lower: bool = False) -> Words:
    """Find and hash the words of a batch of texts; null texts have none."""
    buffer, offsets = lay_out(texts, lower)
    starts, ends = find_words(buffer, word_bytes)
    cuts = np.searchsorted(starts, offsets)
    return Words(hash_spans(buffer, starts, ends), cuts, starts, ends, buffer, offsets)


def sums_by_text(values: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """The sum of the values of each text's words."""
    sums = np.zeros(len(values) + 1)
    np.cumsum(values, out=sums[1:])
    return sums[cuts[1:]] - sums[cuts[:-1]]


def chunks(texts: list, size: int = 2 << 20) -> Iterable[slice]:
    """Runs of neighbouring texts of about ``size`` bytes together, one text at least."""
    first = total = 0
    for i, text in enumerate(texts):
        if total and total + len(text or b"") > size:
            yield slice(first, i)
            first, total = i, 0
        total += len(text or b"") + 1
    if first < len(texts):
        yield slice(first, len(texts))
