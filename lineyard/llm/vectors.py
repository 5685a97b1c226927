"""Vectors in blocks: a query set against all rows, as a grid of matrix tiles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERY_ROWS = 1024
CANDIDATE_ROWS = 8192
# Most copies of the queries that a search sends through its shuffle.
GROUPS = 32

BLOCK = "ids binary, data binary"


def usable(table: DataFrame, vector: str = "embedding", vec_id: str = "vec_id") -> DataFrame:
    """(vec_id, vector as doubles), one row per id, of the vectors that can be compared.

    Null vectors, those with null, infinite or not-a-number components, and rows
    without an id are left out. Of several vectors under one id the smallest counts.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    return rows.filter(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & finite).groupBy("vec_id").agg(
        F.min("vector").alias("vector"))


def few_copies(vectors: DataFrame, most: int) -> DataFrame:
    """Of each group of equal vectors the ``most`` smallest ids, which win all ties."""
    by_id = Window.partitionBy("vector").orderBy("vec_id")
    return vectors.withColumn("_copy", F.row_number().over(by_id)).filter(F.col("_copy") <= most).drop("_copy")


def matrix(ids: bytes, data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The ids and the rows of a block."""
    ids = np.frombuffer(ids, np.int64)
    return ids, np.frombuffer(data, np.float64).reshape(len(ids), -1)


def same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both matrices with as many columns as the wider one; missing components are 0."""
    width = max(a.shape[1], b.shape[1])
    return tuple(np.pad(m, ((0, 0), (0, width - m.shape[1]))) if m.shape[1] < width else m for m in (a, b))


def _block(table: pa.Table) -> pa.Table:
    """One block of all rows of a group, by id."""
    rows = sorted(zip(table.column("vec_id").to_pylist(), table.column("vector").to_pylist()))
    data = np.zeros((len(rows), max(1, *(len(v) for _, v in rows)) if rows else 1))
    for i, (_, vector) in enumerate(rows):
        data[i, :len(vector)] = vector
    return pa.table({"part": table.column("part").slice(0, 1), "ids": [np.array([i for i, _ in rows], np.int64).tobytes()],
                     "data": [data.tobytes()]})


def blocks(vectors: DataFrame, rows: int, count: int) -> tuple[DataFrame, int]:
    """(part, ids, data): about ``rows`` vectors in each block, dealt by a hash of the id."""
    parts = max(1, -(-count // rows))
    dealt = vectors.select("vec_id", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias("part"))
    return dealt.groupBy("part").applyInArrow(_block, f"part int, {BLOCK}"), parts


def tiles(queries: DataFrame, candidates: DataFrame, parts: int) -> DataFrame:
    """Each query block beside each candidate block: q_* and c_* columns.

    Candidate blocks are dealt to at most ``GROUPS`` groups, and every group gets a copy
    of the query blocks through the shuffle. The join is never a broadcast: the planner
    takes the queries for small, as it doesn't count their copies.
    """
    groups = min(parts, GROUPS)
    sent = queries.select(*[F.col(c).alias(f"q_{c}") for c in queries.columns if c != "part"],
                          F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"))
    held = candidates.select((F.col("part") % groups).alias("group"),
                             *[F.col(c).alias(f"c_{c}") for c in candidates.columns if c != "part"])
    return held.hint("merge").join(sent, "group")


def ranked(found: DataFrame, k: int, score: Column) -> DataFrame:
    """The ``k`` best rows per query_id with their rank from 1; ties go to the smaller vec_id."""
    best = Window.partitionBy("query_id").orderBy(score.desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
