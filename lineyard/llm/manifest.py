"""Merkle manifest of a data set: one digest for all of it, and a proof for every row.

Rows are leaves of one tree for each group, in the order of their ids; the trees' roots
are the leaves of one more tree. The manifest is kept as records that lead from a node's
digest to those of its children, ``SEGMENT_LEVELS`` levels of a tree to a stored row, so
building and reading a tree takes one shuffle for each such segment, not for each level.

A proof is read from the root down: the digits of a leaf's rank choose the child at each
node, the children not chosen are collected, and the path is turned round at the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineyard.llm.ordering import numbered
from lineyard.llm.tables import Batches, stored

CHILDREN = 2
SEGMENT_LEVELS = 8
SEGMENT = CHILDREN ** SEGMENT_LEVELS

_NODES = "array<struct<digest: string, children: array<string>>>"
_PATH = "array<struct<place: int, others: array<string>>>"
_NODES_ARROW = pa.list_(pa.struct([("digest", pa.string()), ("children", pa.list_(pa.string()))]))
_PATH_ARROW = pa.list_(pa.struct([("place", pa.int32()), ("others", pa.list_(pa.string()))]))


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 of a row: each value with its length in bytes before it, null as a dash."""
    def framed(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(framed, fields)), 256)


def _digest(parts: list[str]) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _build_segment(table: pa.Table) -> pa.Table:
    """The record of one segment: the nodes above up to ``SEGMENT`` neighbouring nodes of a tree.

    All nodes of a level but a tree's root have a parent, those without a neighbour, too.
    """
    rows = sorted(zip(table["rank"].to_pylist(), table["digest"].to_pylist()))
    tree, size = table["tree"][0].as_py(), table["size"][0].as_py()
    level, nodes, steps = [digest for _, digest in rows], [], 0
    while steps < SEGMENT_LEVELS and CHILDREN ** steps < size:
        runs = [level[i:i + CHILDREN] for i in range(0, len(level), CHILDREN)]
        level = [_digest(run) for run in runs]
        nodes += [{"digest": d, "children": run} for d, run in zip(level, runs)]
        steps += 1
    return pa.table({"tree": [tree], "rank": [rows[0][0] // SEGMENT], "digest": level, "size": [-(-size // SEGMENT)],
                     "leaves": [len(rows)], "levels": [steps], "nodes": pa.array([nodes], _NODES_ARROW)})


def build(leaves: DataFrame) -> list[DataFrame]:
    """The records of trees over (tree, rank, digest, size), lowest segments first.

    Ranks count from 0 in each tree, which has ``size`` leaves. The last table holds one
    row for each tree, with its root.
    """
    nodes, rounds = leaves.select("tree", "rank", "digest", "size"), []
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while not rounds or largest > 1:
        of_segment = nodes.withColumn("segment", F.floor(F.col("rank") / SEGMENT)).groupBy("tree", "segment")
        rounds.append(stored(of_segment.applyInArrow(
            _build_segment, f"tree long, rank long, digest string, size long, leaves long, levels long, nodes {_NODES}"), "manifest"))
        nodes, largest = rounds[-1].select("tree", "rank", "digest", "size"), -(-largest // SEGMENT)
    return rounds


def _descend(record: dict, rank: int) -> list[dict]:
    """The steps from a segment's root to one of its lowest nodes: the place taken, the other children."""
    steps, node = [], record["digest"]
    for level in range(record["levels"] - 1, -1, -1):
        place = rank // CHILDREN ** level % CHILDREN
        children = record["children"][node]
        steps.append({"place": place, "others": children[:place] + children[place + 1:]})
        node = children[place]
    return steps


def _records(batch: pa.RecordBatch | pa.Table) -> Iterator[dict]:
    for row in batch.to_pylist():
        yield row | {"children": {n["digest"]: n["children"] for n in row["nodes"]}}


def _with_paths(records: DataFrame, above: DataFrame) -> DataFrame:
    """Records with the path from the root to each, from ``above``: (tree, rank, path)."""
    return records.join(above, ["tree", "rank"])


def paths(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """(tree, rank, path) of every node below ``rounds``, from its root down.

    ``above`` holds the path to the root of each tree: (tree, rank 0, path).
    """
    def run(batches: Batches) -> Batches:
        for batch in batches:
            for record in _records(batch):
                found = [record["path"] + _descend(record, i) for i in range(record["leaves"])]
                yield pa.RecordBatch.from_pydict({
                    "tree": [record["tree"]] * len(found), "path": pa.array(found, _PATH_ARROW),
                    "rank": pa.array([record["rank"] * SEGMENT + i for i in range(len(found))], pa.int64())})

    for records in reversed(rounds):
        above = _with_paths(records, above).mapInArrow(run, f"tree long, path {_PATH}, rank long")
    return above


def _fold(digest: str, steps: list[dict]) -> str:
    """The root that a node and the other children on its way up lead to."""
    for step in steps:
        digest = _digest([*step["others"][:step["place"]], digest, *step["others"][step["place"]:]])
    return digest


def _prove_segment(claims: pa.Table, records: pa.Table) -> pa.Table:
    """Proof and folded root of the claims for the leaves of one segment."""
    record = next(_records(records))
    above = record["path"][::-1]
    tops: dict[str, str] = {}
    proofs, roots = [], []
    for rank, claim in zip(claims["rank"].to_pylist(), claims["claim"].to_pylist()):
        steps = _descend(record, rank)[::-1]
        proofs.append(_digest([d for step in steps + above for d in step["others"]]))
        top = _fold(claim, steps)
        if top not in tops:  # all sound claims of a segment meet in its root
            tops[top] = _fold(top, above)
        roots.append(tops[top])
    return claims.select(["doc_id", "tree", "leaf"]).append_column("proof_sha256", pa.array(proofs, pa.string())).append_column(
        "folded_root", pa.array(roots, pa.string()))


def audit(rows: DataFrame) -> DataFrame:
    """Build the manifest of a data set and check a received copy of each row against it.

    ``rows`` has doc_id, group, leaf (the digest of the row) and claim (that of the copy
    received). Leaves are in order of doc_id, nulls first; trees in order of their group,
    null first. Repeated rows are leaves of their own. Returns doc_id, leaf, subroot (of
    the group's tree), root, proof_sha256 (of the proof's digests, lowest first),
    folded_root (that the claim leads to) and verified. An empty table gives no rows.
    """
    placed = numbered(rows.select("doc_id", "group", "leaf", "claim"), F.asc("group"), F.asc("doc_id"), F.asc("leaf"))
    groups = numbered(placed.groupBy("group").agg(F.min("position").alias("first"), F.count("*").alias("size")),
                      F.asc("group"), name="tree")
    tree_of = groups.select(F.col("group").alias("_group"), "first", "tree", "size")
    leaves = placed.join(tree_of, F.col("group").eqNullSafe(F.col("_group"))).select(
        "doc_id", "tree", (F.col("position") - F.col("first")).alias("rank"), "leaf", "claim", "size")

    rounds = build(leaves.withColumnRenamed("leaf", "digest"))
    subroots = rounds[-1].select("tree", F.col("digest").alias("subroot"))
    top = build(subroots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("rank"), F.col("subroot").alias("digest"),
                                F.lit(groups.count()).alias("size")))
    start = top[-1].select("tree", "rank", F.expr(f"cast(array() as {_PATH})").alias("path"))
    to_trees = paths(top, start).select(F.col("rank").alias("tree"), F.lit(0).cast("long").alias("rank"), "path")

    segments = _with_paths(rounds[0], paths(rounds[1:], to_trees)).withColumnRenamed("rank", "segment")
    claims = leaves.withColumn("segment", F.floor(F.col("rank") / SEGMENT))
    proved = claims.groupBy("tree", "segment").cogroup(segments.groupBy("tree", "segment")).applyInArrow(
        _prove_segment, "doc_id long, tree long, leaf string, proof_sha256 string, folded_root string")
    whole = top[-1].first()
    root = F.lit(whole["digest"] if whole else None).cast("string")
    return proved.join(subroots, "tree").select(
        "doc_id", "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root",
        (F.col("folded_root") == root).alias("verified"))
