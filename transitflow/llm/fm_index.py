"""A compressed full-text index (FM-index) over sequences of words, in numpy.

The index keeps the Burrows-Wheeler transform of all sequences as a wavelet
tree: one packed bit vector for each bit of the word numbers, with a running
count for each 64 bits.  Searches run backwards, word by word, and all searches
advance together.
"""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray, is_end: np.ndarray, longest: int) -> np.ndarray:
    """Suffixes in order.  ``is_end`` marks the mark after each sequence; marks sort by place, before all words."""
    ends = int(is_end.sum())
    rank = np.where(is_end, np.cumsum(is_end) - 1, symbols + ends).astype(np.int64)
    order = np.argsort(rank, kind="stable")
    step = 1
    while step <= longest:
        later = np.zeros_like(rank)
        later[:-step] = rank[step:] + 1
        key = rank * (len(rank) + int(rank.max()) + 2) + later
        order = np.argsort(key, kind="stable")
        rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[0]]) != 0)
        step *= 2
    return order


class FmIndex:
    """``sequences`` laid end to end as word hashes; ``lengths`` says where each ends."""

    def __init__(self, sequences: np.ndarray, lengths: np.ndarray):
        self.words, numbers = np.unique(sequences, return_inverse=True)
        ends = np.cumsum(lengths)
        symbols = np.insert(numbers + 1, ends, 0)  # 0 marks the end of a sequence
        order = suffix_order(symbols, symbols == 0, int(lengths.max(initial=0)))
        transform = symbols[order - 1]
        self.firsts = np.searchsorted(symbols[order], np.arange(len(self.words) + 2))
        self.levels = []
        place = transform
        for bit in range(int(len(self.words)).bit_length() - 1, -1, -1):
            ones = (place >> bit) & 1
            padded = np.zeros((len(ones) // 64 + 1) * 64, dtype=np.uint8)
            padded[:len(ones)] = ones
            packed = np.packbits(padded, bitorder="little").view("<u8")
            before = np.append(0, np.cumsum(np.bitwise_count(packed), dtype=np.int64))[:-1]
            self.levels.append((bit, packed, before, len(ones) - int(ones.sum())))
            place = np.concatenate([place[ones == 0], place[ones == 1]])
        # Where the occurrences of each symbol begin below the last level.
        self.floor = np.zeros(len(self.words) + 2, dtype=np.int64)
        starts = np.flatnonzero(np.diff(place, prepend=-1))
        self.floor[place[starts]] = starts

    def numbers(self, words: np.ndarray) -> np.ndarray:
        """The number of each word, which must be in the index."""
        return np.searchsorted(self.words, words) + 1

    def extend(self, low: np.ndarray, high: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes that begin with a symbol and go on as those from ``low`` to ``high``."""
        both = np.concatenate([low, high])
        twice = np.concatenate([symbols, symbols])
        for bit, packed, before, zeros in self.levels:
            word = both >> 6
            inside = packed[word] & ((np.uint64(1) << (both & 63).astype(np.uint64)) - np.uint64(1))
            ones = before[word] + np.bitwise_count(inside)
            both = np.where((twice >> bit) & 1, zeros + ones, both - ones)
        both = both - self.floor[twice] + self.firsts[twice]
        return both[:len(low)], both[len(low):]

    def repeated_back_from(self, symbols: np.ndarray, ends: np.ndarray, most: int) -> np.ndarray:
        """Matching statistics: how many of the words up to each end (at most ``most``) occur twice in the index.

        ``symbols`` is a text as word numbers and ``ends`` holds places in it; every text searched for is itself in
        the index, so a passage has another occurrence if two suffixes begin with it.
        """
        length = np.zeros(len(ends), dtype=np.int64)
        alive = np.arange(len(ends))
        low, high = self.firsts[symbols[ends]], self.firsts[symbols[ends] + 1]
        for step in range(1, most + 1):
            twice = high - low >= 2
            alive, low, high = alive[twice], low[twice], high[twice]
            length[alive] = step
            if step < most and len(alive):
                low, high = self.extend(low, high, symbols[ends[alive] - step])
        return length


def repeated_windows(sequences: np.ndarray, lengths: np.ndarray, asked: np.ndarray, window: int) -> np.ndarray:
    """For each sequence a mask of its windows that occur elsewhere; bit ``i`` is the window that starts at word ``i``.

    Only the sequences marked in ``asked`` are searched for; all are searched in.
    A failed search shows a shortest passage without a second occurrence, and
    every window that holds that passage is skipped.
    """
    index = FmIndex(sequences, lengths)
    symbols = index.numbers(sequences)
    masks = np.zeros(len(lengths), dtype=np.int64)
    begins = np.cumsum(lengths) - lengths
    alive = np.flatnonzero(asked & (lengths >= window))
    start = np.zeros(len(alive), dtype=np.int64)
    while len(alive):
        found = index.repeated_back_from(symbols, begins[alive] + start + window - 1, window)
        whole = found == window
        masks[alive[whole]] |= np.int64(1) << start[whole]
        start = np.where(whole, start + 1, start + window - found)
        more = start + window <= lengths[alive]
        alive, start = alive[more], start[more]
    return masks
