"""Nearest neighbours by cosine, from products of int8 tiles with error bounds.

Vectors are scaled to length 1 and rounded to int8 with a scale of their own. What
rounding loses is known per vector, so a product of two int8 tiles bounds every cosine
from above and below. Only pairs whose upper bound reaches the k-th best lower bound
are worked out again on the original vectors; heaps keep each query's best over the
tiles of a task.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineyard.llm.tables import Batches, read, stored
from lineyard.llm.vectors import CANDIDATE_ROWS, QUERY_ROWS, blocks, few_copies, matrix, ranked, same_width, tiles, usable

# Components whose int8 products a float32 sum holds exactly.
EXACT_WIDTH = (1 << 24) // 127 ** 2


def lengths(rows: np.ndarray) -> np.ndarray:
    return np.sqrt((rows * rows).sum(axis=1))


def quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """int8 rows, their scales, and the length of what rounding lost per row."""
    scale = np.abs(unit).max(axis=1, keepdims=True) / 127
    small = np.rint(unit / scale).astype(np.int8)
    return small, scale[:, 0], lengths(unit - small * scale)


def bounds(q: np.ndarray, c: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For all pairs of rows of length 1: the product of their int8 forms, and how far off it can be."""
    (small_q, scale_q, lost_q), (small_c, scale_c, lost_c) = quantised(q), quantised(c)
    product = np.zeros((len(q), len(c)))
    for at in range(0, q.shape[1], EXACT_WIDTH):
        part = slice(at, at + EXACT_WIDTH)
        product += small_q[:, part].astype(np.float32) @ small_c[:, part].astype(np.float32).T
    off = lost_q[:, None] + (1 + lost_q[:, None]) * lost_c + 1e-9
    return product * scale_q[:, None] * scale_c, off


def _nearest(k: int):
    def run(batches: Batches) -> Batches:
        best: dict[int, list[tuple[float, int]]] = {}  # heaps of (cosine, -vec_id), the worst first
        for batch in batches:
            for row in batch.to_pylist():
                (query_ids, q), (ids, c) = matrix(row["q_ids"], row["q_data"]), matrix(row["c_ids"], row["c_data"])
                q, c = same_width(q, c)
                size_q, size_c = lengths(q), lengths(c)
                near, off = bounds(q / size_q[:, None], c / size_c[:, None])
                low = np.where(query_ids[:, None] == ids, -np.inf, near - off)
                at = min(k, len(ids))
                least = -np.partition(-low, at - 1, axis=1)[:, at - 1]
                held = [best.get(i, ()) for i in query_ids.tolist()]
                least = np.maximum(least, [h[0][0] - 1e-9 if len(h) == k else -np.inf for h in held])
                i, j = np.nonzero((near + off >= least[:, None]) & (query_ids[:, None] != ids))
                cosine = (q[i] * c[j]).sum(axis=1) / (size_q[i] * size_c[j])
                for query, vec, score in zip(query_ids[i].tolist(), ids[j].tolist(), cosine.tolist()):
                    heap = best.setdefault(query, [])
                    (heapq.heappush if len(heap) < k else heapq.heappushpop)(heap, (score, -vec))
        found = [(query, -vec, score) for query, heap in best.items() for score, vec in heap]
        columns = list(zip(*found)) or [(), (), ()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.float64())],
            names=["query_id", "vec_id", "score"])
    return run


def nearest(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` vectors with the largest cosine per query.

    Both tables have vec_id, unique, and vector, an array of finite doubles; zero
    vectors have no direction and are left out. A query's own id is no candidate; ties
    go to the smaller id; a query with fewer candidates gets all of them. The bounds
    leave no neighbour out. Shorter vectors count as filled up with zeros.
    """
    pointing = F.exists("vector", lambda x: x != 0)
    queries, vectors = queries.filter(pointing), vectors.filter(pointing)
    asked, _ = blocks(queries, QUERY_ROWS, queries.count())
    held, parts = blocks(few_copies(vectors, k + 1), CANDIDATE_ROWS, vectors.count())
    found = tiles(asked, held, parts).mapInArrow(_nearest(k), "query_id long, vec_id long, score double")
    return ranked(found, k, F.col("score")).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 nearest embeddings of every fiftieth one."""
    vectors = stored(usable(read(spark, tables_dir, "embeddings")), "vectors")
    return nearest(vectors.filter("vec_id % 50 = 0"), vectors, 5)
