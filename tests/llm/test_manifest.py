"""The Merkle manifest against trees built plainly, on small made-up rows."""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from lineyard.llm import manifest

SCHEMA = "doc_id long, group string, leaf string, claim string"


def digest(text):
    return sha256(text.encode()).hexdigest()


def tree(level):
    levels = [level]
    while len(level) > 1:
        level = [digest("".join(level[i:i + 2])) for i in range(0, len(level), 2)]
        levels.append(level)
    return levels


def siblings(levels, at):
    for level in levels[:-1]:
        yield at % 2, [d for i, d in enumerate(level[at // 2 * 2:][:2]) if i != at % 2]
        at //= 2


def plain(rows):
    first_null = lambda v: (v is not None, v)
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda r: (first_null(r[0]), r[2])):
        groups[row[1]].append(row)
    names = sorted(groups, key=first_null)
    trees = {g: tree([r[2] for r in groups[g]]) for g in names}
    top = tree([trees[g][-1][0] for g in names])
    for n, g in enumerate(names):
        for i, (doc_id, _, leaf, folded) in enumerate(groups[g]):
            steps = [*siblings(trees[g], i), *siblings(top, n)]
            for place, others in steps:
                folded = digest("".join([*others[:place], folded, *others[place:]]))
            yield (doc_id, leaf, trees[g][-1][0], top[-1][0], digest("".join(d for _, o in steps for d in o)), folded,
                   folded == top[-1][0])


@pytest.mark.parametrize("sizes", [{"a": 700, None: 3, "": 1, "é": 257, "b": 256}, {"a": 1}, {"a": 513}])
def test_proofs_equal_plain_trees(spark, sizes):
    rows = [(i, g, digest(f"{g}{i}"), digest(f"{g}{i}" if i % 5 else "tampered")) for g, n in sizes.items() for i in range(n)]
    rows += [(None, "a", digest("no id"), digest("no id")), *rows[:2]]  # without an id; repeated
    got = manifest.audit(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(plain(rows), key=str)


def test_empty_table_has_no_proofs(spark):
    assert manifest.audit(spark.createDataFrame([], SCHEMA)).count() == 0


def test_leaf_digest_frames_its_fields(spark):
    row = spark.range(1).select(manifest.leaf_digest(F.lit(12), F.lit(None).cast("string"), F.lit("é:"), F.lit("")).alias("d"))
    assert row.first()["d"] == digest("2:12-3:é:0:")
