"""Compression of vectors to short codes, one small codebook for each part of a vector.

A vector is cut into equal parts, and each part is replaced by the number of the
nearest entry in the codebook of its place.  Components are whole steps of
1 / ``scale``, so every result is exact and the same on any cluster.

The nearest entry is found by an equal-average search.  Entries are sorted by
the sum of their components, and the search moves outward from the part's own
sum.  The squared distance of two parts is at least the square of the gap
between their sums over their dimension, so a part is done once that bound
exceeds its best distance.

Fitting alternates between assigning all parts and moving each entry to the mean
of its parts.  Tasks return sums and counts for each entry, never vectors; the
Spark driver holds nothing but the codebooks.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class Codebooks(NamedTuple):
    """``entries`` by part, number and position within the part, in steps of 1 / ``scale``."""

    entries: np.ndarray
    scale: int


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each part (a row) the number of its nearest entry and their squared distance; ties go to the lower number."""
    width, last = parts.shape[1], len(entries) - 1
    order = np.argsort(entries.sum(axis=1), kind="stable")
    sums, own = entries.sum(axis=1)[order], parts.sum(axis=1)
    high = np.searchsorted(sums, own)
    low = high - 1
    nearest, error = np.full(len(parts), -1), np.full(len(parts), -1, dtype=parts.dtype)
    rows = np.arange(len(parts))
    while len(rows):
        below, above = own[rows] - sums[np.maximum(low[rows], 0)], sums[np.minimum(high[rows], last)] - own[rows]
        down = (low[rows] >= 0) & ((high[rows] > last) | (below <= above).astype(bool))
        gap = np.where(down, below, above)
        best = error[rows]
        open_ = ((low[rows] >= 0) | (high[rows] <= last)) & ((best < 0) | (gap * gap <= best * width)).astype(bool)
        rows, down, best = rows[open_], down[open_], best[open_]
        number = order[np.where(down, low[rows], high[rows])]
        distance = ((parts[rows] - entries[number]) ** 2).sum(axis=1)
        better = ((best < 0) | (distance < best) | ((distance == best) & (number < nearest[rows]))).astype(bool)
        nearest[rows[better]], error[rows[better]] = number[better], distance[better]
        low[rows[down]] -= 1
        high[rows[~down]] += 1
    return nearest, error


def whole_steps(vectors: pa.Array, width: int, scale: int) -> np.ndarray:
    """A matrix of components rounded down to steps; vectors that end early have zeros in their missing dimensions."""
    lengths = np.diff(vectors.offsets.to_numpy())
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    if np.abs(matrix).max(initial=0) * scale * width < 1 << 29:  # then no square of a sum of gaps leaves 64 bits
        return np.floor(matrix * scale).astype(np.int64)
    exact = np.empty(matrix.shape, dtype=object)
    exact.flat = [math.floor(Fraction(x) * scale) for x in matrix.flat]
    return exact


def _usable(vectors: DataFrame, vector_column: str) -> DataFrame:
    """Rows whose vector is there and holds nothing but finite numbers."""
    vector = F.col(vector_column).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.withColumn(vector_column, vector).where(vector.isNotNull() & finite)


def _assign(matrix: np.ndarray, entries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each place of a part: the parts, the numbers of their entries, and the squared distances."""
    width = entries.shape[2]
    if matrix.dtype != entries.dtype:
        matrix, entries = matrix.astype(object), entries.astype(object)
    for place, book in enumerate(entries):
        parts = matrix[:, place * width:(place + 1) * width]
        yield parts, *nearest_entries(parts, book)


def _digits(total: int) -> Iterator[int]:
    """A number of any size as digits of 32 bits, the lowest first; the last one has the sign and what is left."""
    while abs(total) >= 1 << 40:
        yield total & 0xFFFFFFFF
        total >>= 32
    yield total


def _moved(vectors: DataFrame, books: Codebooks) -> np.ndarray:
    """The entries, each at the mean (rounded down) of the parts that are nearest to it; unused ones stay."""
    entries, scale = books
    places, size, width = entries.shape

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((places, size, width + 1), dtype=object)  # the last column counts
        for batch in batches:
            matrix = whole_steps(batch.column(0), places * width, scale)
            for place, (parts, nearest, _) in enumerate(_assign(matrix, entries)):
                held = np.zeros((size, width + 1), dtype=parts.dtype)
                np.add.at(held, nearest, np.column_stack([parts, np.ones(len(parts), dtype=parts.dtype)]))
                sums[place] += held
        shares = [(at, digit, share) for at in np.flatnonzero(np.repeat(sums[:, :, -1].ravel() > 0, width + 1)).tolist()
                  for digit, share in enumerate(_digits(sums.flat[at]))]
        yield pa.RecordBatch.from_pylist([dict(zip(columns.names, share, strict=True)) for share in shares], columns)

    columns = pa.schema([("at", pa.int64()), ("digit", pa.int32()), ("total", pa.int64())])
    totals = vectors.mapInArrow(add_up, "at bigint, digit int, total bigint").groupBy("at", "digit").agg(F.sum("total")).collect()
    sums = np.zeros(places * size * (width + 1), dtype=object)
    for at, digit, total in totals:
        sums[at] += total << 32 * digit
    sums = sums.reshape(places, size, width + 1)
    moved = np.where(sums[:, :, -1:] > 0, sums[:, :, :-1] // np.maximum(sums[:, :, -1:], 1), entries)
    return moved.astype(entries.dtype)


def fit_codebooks(vectors: DataFrame, parts: int = 8, size: int = 16, rounds: int = 6, scale: int = 4096,
                  id_column: str = "vec_id", vector_column: str = "embedding") -> Codebooks:
    """Codebooks of ``size`` entries for each of ``parts`` equal parts of the vectors.

    They start as the parts of the vectors with the smallest ids (null ids come
    last, equal ones go by vector) and are moved ``rounds`` times.  Vectors that
    are null or hold a null or non-finite component take no part; shorter ones
    end in zeros.  With fewer than ``size`` vectors there are fewer entries.
    A code has two hex digits for each part, so ``size`` is 256 at most.
    """
    if not 0 < size <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    usable = _usable(vectors, vector_column).select(id_column, vector_column)
    longest = usable.agg(F.max(F.size(vector_column))).first()[0] or 0
    width = -(-longest // parts)
    first = usable.orderBy(F.col(id_column).asc_nulls_last(), vector_column).limit(size).collect()
    start = whole_steps(pa.array([row[1] for row in first], pa.list_(pa.float64())), parts * width, scale)
    books = Codebooks(start.reshape(len(first), parts, width).transpose(1, 0, 2), scale)
    for _ in range(rounds if first else 0):
        books = Codebooks(_moved(usable.select(vector_column), books), scale)
    return books


def encode_vectors(vectors: DataFrame, books: Codebooks, vector_column: str = "embedding") -> DataFrame:
    """All usable rows of ``vectors`` with ``code`` and ``error`` in place of the vector.

    ``code`` holds two hex digits for each part, and ``error`` is the squared
    distance, in steps, between the vector and what its code stands for (at most
    the largest long).  Other columns stay, but for those called ``code`` or
    ``error``; rows without a usable vector are left out, repeated ones stay.
    """
    places, size, width = books.entries.shape
    usable = _usable(vectors, vector_column)
    kept = [name for name in vectors.columns if name not in (vector_column, "code", "error")]
    schema = T.StructType([*[vectors.schema[name] for name in kept], T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])
    if not size:
        return usable.where("false").select(*kept, F.lit("").alias("code"), F.lit(0).cast("bigint").alias("error"))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(_assign(whole_steps(batch.column(0), places * width, books.scale), books.entries))
            codes = np.column_stack([nearest for _, nearest, _ in found]).astype(np.uint8)
            errors = [min(int(e), (1 << 63) - 1) for e in sum(error.astype(object) for _, _, error in found)]
            yield pa.record_batch([*batch.columns[1:], pa.array([code.tobytes().hex() for code in codes], pa.string()),
                                   pa.array(errors, pa.int64())], [*kept, "code", "error"])

    return usable.select(vector_column, *kept).mapInArrow(encode, schema)


def decode_vectors(codes: DataFrame, books: Codebooks) -> DataFrame:
    """``codes`` with the ``vector`` that each ``code`` stands for."""
    entries = F.lit((books.entries.astype(np.float64) / books.scale).tolist())
    numbers = F.transform(F.sequence(F.lit(0), F.lit(len(books.entries) - 1)), lambda place: F.get(
        F.get(entries, place), F.conv(F.substr("code", place * 2 + 1, F.lit(2)), 16, 10).cast("int")))
    return codes.withColumn("vector", F.flatten(numbers))
