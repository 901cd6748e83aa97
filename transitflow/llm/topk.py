"""Exact top-k search by inner product, pruned with MaxScore.

Vectors are rounded down to whole steps of 1 / ``scale`` and kept in shards:
one row for each run of neighbouring vectors, with a posting list (a column of
values) for each dimension.  A dimension is a query term.  Within a shard its
contribution to a query's score is bounded by its smallest and largest value.

Terms are sorted by that bound.  Those whose bounds together stay below the
query's k-th best score so far are not essential: no vector gets into the result
through them alone.  The essential postings are scored for every vector of the
shard; the others are probed, strongest first, only for vectors that can still
compete.
Each shard gives its k best vectors of each query, and a ranking over the
shards' results gives the final ones.

The queries are stored in the shared folder.  Each task reads them there block by
block, so they may be any number and never pass through the Spark driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitflow.session import new_run_dir
from transitflow.storage import open_location, qualified

#: Vectors of one shard, and queries that are searched for at once.
SHARD_ROWS = 8192
BLOCK_QUERIES = 4096
#: Vectors that a task goes through for each block of queries, in bytes.
HELD_BYTES = 64 << 20


def _whole_steps(vectors: DataFrame, id_column: str, vector_column: str, scale: int) -> DataFrame:
    """``id`` and ``steps`` (long array) of the vectors whose components are all finite numbers."""
    parts = F.transform(F.col(vector_column), lambda x: x.cast("double"))
    finite = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return (vectors.select(F.col(id_column).alias("id"), parts.alias("parts"))
            .where(F.col("id").isNotNull() & F.col("parts").isNotNull() & finite)
            .select("id", F.transform("parts", lambda x: F.floor(x * scale)).alias("steps")))


def _matrix(rows: Iterable[np.ndarray]) -> np.ndarray:
    """Rows of one length; a vector that ends early has zeros in its missing dimensions."""
    rows = list(rows)
    matrix = np.zeros((len(rows), max(map(len, rows), default=0)), dtype=np.int64)
    for row, values in zip(matrix, rows, strict=True):
        row[:len(values)] = values
    return matrix


def _exact_type(queries: np.ndarray, postings: np.ndarray) -> type:
    """Doubles hold sums of products exactly up to 2^53, and multiply much faster."""
    largest = [float(np.abs(x.astype(np.float64)).max(initial=0)) for x in (queries, postings)]
    return np.float64 if largest[0] * largest[1] * max(queries.shape[1], 1) < 2 ** 53 else np.int64


def search_shard(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int,
                 floor: np.ndarray, group: int = 8) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query the shard's k best vectors: its place, their ids and scores, best first.

    ``ids`` ascend.  ``floor`` holds each query's k-th best score so far and is
    raised in place; vectors that can't reach it are left out.
    """
    width = max(queries.shape[1], vectors.shape[1])
    queries, vectors = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (queries, vectors))
    kind = _exact_type(queries, vectors)
    queries, postings = queries.astype(kind), vectors.T.astype(kind)
    least, most = postings.min(axis=1), postings.max(axis=1)
    for place, query in enumerate(queries):
        upper = np.maximum(query * least, query * most)
        terms = np.argsort(-upper, kind="stable")
        rest = np.append(np.cumsum(upper[terms][::-1])[::-1], 0)  # bound of all terms from each one on
        idle = np.flatnonzero(rest < floor[place])  # the tails that can't reach the k-th best on their own
        essential = min(width, max(group, int(idle[0]))) if len(idle) else width
        scores = query[terms[:essential]] @ postings[terms[:essential]]
        left = np.flatnonzero((scores + rest[essential] >= floor[place]) & (ids != query_ids[place]))
        scores = scores[left]
        for begin in range(essential, width, group):
            probed = terms[begin:begin + group]
            scores = scores + query[probed] @ postings[np.ix_(probed, left)]
            competitive = scores + rest[min(begin + group, width)] >= floor[place]
            left, scores = left[competitive], scores[competitive]
        if len(left) >= k:
            bar = np.partition(scores, len(scores) - k)[len(scores) - k]
            floor[place] = max(floor[place], bar)
            left, scores = left[scores >= bar], scores[scores >= bar]
        best = np.lexsort((ids[left], -scores))[:k]
        yield place, ids[left[best]], scores[best]


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256, id_column: str = "vec_id",
          vector_column: str = "embedding") -> DataFrame:
    """Each query's ``k`` best vectors: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

    A query never finds the vector with its own id; ties go to the smaller id.
    Vectors that are null or hold a null or non-finite component take no part.
    A repeated vector row is a candidate of its own; a repeated query counts once.
    Queries are read in blocks of ``BLOCK_QUERIES``, so what a task holds is bounded.
    """
    spark = vectors.sparkSession
    candidates = _whole_steps(vectors, id_column, vector_column, scale)
    stored = new_run_dir(spark, "top-k") + "/queries"
    _whole_steps(queries, id_column, vector_column, scale).dropDuplicates(["id"]).write.parquet(stored)
    location = qualified(spark, stored)

    def query_blocks() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        filesystem, folder = open_location(location)
        for file in sorted(filesystem.get_file_info(fs.FileSelector(folder)), key=lambda info: info.path):
            if file.path.endswith(".parquet"):
                with filesystem.open_input_file(file.path) as data:
                    for rows in pq.ParquetFile(data).iter_batches(BLOCK_QUERIES, columns=["id", "steps"]):
                        yield rows.column(0).to_numpy(), _matrix(rows.column(1).to_numpy(zero_copy_only=False))

    def match(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for shards in _held_shards(batches):
            for query_ids, matrix in query_blocks():
                floor = np.full(len(query_ids), -np.inf)
                hits = [hit for ids, rows in shards for hit in search_shard(query_ids, matrix, ids, rows, k, floor)]
                found = pd.DataFrame({
                    "query_id": np.repeat(query_ids[[place for place, _, _ in hits]], [len(ids) for _, ids, _ in hits]),
                    "vec_id": np.concatenate([ids for _, ids, _ in hits]),
                    "score": np.concatenate([scores for _, _, scores in hits]).astype(np.int64)})
                yield found[found["score"] >= np.repeat(floor[[place for place, _, _ in hits]], [len(ids) for _, ids, _ in hits])]

    found = candidates.mapInPandas(match, "query_id bigint, vec_id bigint, score bigint")
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _held_shards(batches: Iterable[pd.DataFrame]) -> Iterator[list[tuple[np.ndarray, np.ndarray]]]:
    """Ids (ascending) and vectors of a task's shards, as many at once as fit ``HELD_BYTES``."""
    held, size = [], 0
    for batch in batches:
        for begin in range(0, len(batch), SHARD_ROWS):
            part = batch.iloc[begin:begin + SHARD_ROWS].sort_values("id")
            held.append((part["id"].to_numpy(), _matrix(part["steps"])))
            size += held[-1][1].nbytes
            if size > HELD_BYTES:
                yield held
                held, size = [], 0
    if held:
        yield held
