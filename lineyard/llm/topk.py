"""Exact top-k search by inner product with a uniform threshold, in three phases.

The components are split into slices, each with its own list of partial scores.
First, every slice's best entries in every block are gathered and scored in full; the
k-th best of them is a safe cutoff, since the final k-th score can't be lower. A vector
that reaches the cutoff has at least one slice that reaches its even share of it, so
second, only such entries are collected; and third, only their remaining slices are
worked out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineyard.llm.tables import Batches, read, stored
from lineyard.llm.vectors import CANDIDATE_ROWS, QUERY_ROWS, blocks, few_copies, matrix, ranked, same_width, tiles, usable

SLICES = 2
FOUND = "query_id long, vec_id long, score double"


def _pairs(query_ids: np.ndarray, ids: np.ndarray, q: np.ndarray, c: np.ndarray, score: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"query_id": query_ids[q], "vec_id": ids[c], "score": score})


def _local_lists(k: int):
    """Phase 1: the k best entries of each slice in each tile, with their full scores."""
    def run(batches: Batches) -> Batches:
        for batch in batches:
            for row in batch.to_pylist():
                (query_ids, q), (ids, c) = matrix(row["q_ids"], row["q_data"]), matrix(row["c_ids"], row["c_data"])
                q, c = same_width(q, c)
                own = query_ids[:, None] == ids
                listed = np.zeros(own.shape, bool)
                for s in range(SLICES):
                    part = np.where(own, -np.inf, q[:, s::SLICES] @ c[:, s::SLICES].T)
                    best = np.argpartition(-part, min(k, len(ids)) - 1, axis=1)[:, :k]
                    np.put_along_axis(listed, best, True, axis=1)
                i, j = np.nonzero(listed & ~own)
                yield _pairs(query_ids, ids, i, j, np.einsum("ij,ij->i", q[i], c[j]))
    return run


def _above_share(batches: Batches) -> Batches:
    """Phases 2 and 3: entries that reach their share of the cutoff, then their full scores."""
    for batch in batches:
        for row in batch.to_pylist():
            (query_ids, q), (ids, c) = matrix(row["q_ids"], row["q_data"]), matrix(row["c_ids"], row["c_data"])
            q, c = same_width(q, c)
            least = np.frombuffer(row["q_cutoffs"], np.float64)[:, None]
            reached = np.zeros((len(q), len(c)), bool)
            for s in range(SLICES):
                reached |= SLICES * (q[:, s::SLICES] @ c[:, s::SLICES].T) >= least
            i, j = np.nonzero(reached & (query_ids[:, None] != ids))
            for at in range(0, len(i), 1 << 16):
                a, b = i[at:at + (1 << 16)], j[at:at + (1 << 16)]
                score = np.einsum("ij,ij->i", q[a], c[b])
                keep = score >= least[a, 0]
                yield _pairs(query_ids, ids, a[keep], b[keep], score[keep])


def _with_cutoffs(blocks: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """The query blocks with the cutoff of each query; those without one get minus infinity."""
    def merge(block: pa.Table, found: pa.Table) -> pa.Table:
        least = dict(zip(found.column("query_id").to_pylist(), found.column("score").to_pylist()))
        listed = [np.array([least.get(i, -np.inf) for i in np.frombuffer(ids, np.int64).tolist()]).tobytes()
                  for ids in block.column("ids").to_pylist()]
        return block.append_column("cutoffs", pa.array(listed, pa.binary()))

    return blocks.groupBy("part").cogroup(cutoffs.groupBy("part")).applyInArrow(
        merge, "part int, ids binary, data binary, cutoffs binary")


def top_k(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` largest inner products per query.

    Both tables have vec_id, unique, and vector, an array of whole numbers as doubles;
    products are exact up to 2^53. A query's own id is no candidate; ties go to the
    smaller id; a query with fewer candidates gets all of them. Shorter vectors count
    as filled up with zeros.
    """
    asked, n_parts = blocks(queries, QUERY_ROWS, queries.count())
    asked = stored(asked, "queries")
    # Every list of a query's best needs at most k copies of a vector besides itself.
    rows = few_copies(vectors, k + 1)
    held, parts = blocks(rows, CANDIDATE_ROWS, vectors.count())
    held = stored(held, "candidates")
    lists = tiles(asked, held, parts).mapInArrow(_local_lists(k), FOUND)
    cutoffs = ranked(lists, k, F.col("score")).filter(F.col("rank") == k).select(
        "query_id", "score", F.pmod(F.xxhash64("query_id"), F.lit(n_parts)).cast("int").alias("part"))
    found = tiles(_with_cutoffs(asked, cutoffs), held, parts).mapInArrow(_above_share, FOUND)
    return ranked(found, k, F.col("score")).select("query_id", "rank", "vec_id", "score")


def largest_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 largest integer inner products for every fiftieth embedding."""
    vectors = usable(read(spark, tables_dir, "embeddings")).withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x * 256).cast("double")))
    vectors = stored(vectors, "vectors")
    found = top_k(vectors.filter("vec_id % 50 = 0"), vectors, 5)
    return found.withColumn("score", F.col("score").cast("long"))
