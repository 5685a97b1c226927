"""Importance resampling against a plain recomputation on small made-up texts."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lineyard.llm import importance
from lineyard.llm.ordering import numbered

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def runs(text, longest):
    words = WORD.findall((text or "").translate(LOWER))
    return [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def plain(docs, target, percent, least_words, longest, buckets):
    bucket = lambda run: zlib.crc32(run.encode()) % buckets
    s, t = (Counter(bucket(r) for text in texts for r in runs(text, longest)) for texts in ([d[1] for d in docs], target))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
    out = []
    for doc_id, text in docs:
        found = runs(text, longest)
        weight = sum(gain(bucket(r)) for r in found)
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        out.append([doc_id, len(runs(text, 1)), len(found), weight,
                    weight + math.floor(-1000 * math.log(-math.log((h + .5) / 2**32))), None])
    drawn = sorted((r for r in out if r[1] >= least_words), key=lambda r: (-r[4], r[0] is not None, r[0]))
    for rank, row in enumerate(drawn[:len(drawn) * percent // 100]):
        row[5] = rank + 1
    return sorted(map(tuple, out), key=str)


@pytest.mark.parametrize("longest", [1, 3])
def test_draw_equals_plain_recomputation(make, odd_texts, longest):
    docs = odd_texts + [(20 + i, f"Made up text {i % 4} about ÉTÉ-été and year {2000 + i}") for i in range(30)]
    target = ["made up text about the year 2003", None, "", "ÉTÉ"]
    got = importance.resample(make(docs), make([(1, t) for t in target]), 50, 5, longest, buckets=97)
    assert got.columns == ["doc_id", "n_words", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, got.collect()), key=str) == plain(docs, target, 50, 5, longest, 97)


def test_runs_stay_within_their_text():
    found = list(importance.features(pa.array(["a b", "", "c", "d e f"]), 2, 1 << 31))
    pairs = dict(zip(found[1][0].tolist(), found[1][1].tolist()))
    assert pairs == {zlib.crc32(r) % (1 << 31): o for r, o in ((b"a b", 0), (b"d e", 3), (b"e f", 3))}


def test_empty_tables_give_no_rows(make):
    assert importance.resample(make([]), make([])).count() == 0


def test_numbers_follow_the_order_over_all_partitions(spark):
    rows = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("v"), F.lit("x").alias("_range0")).repartition(7)
    assert numbered(rows, F.desc("v")).filter("position != 999 - v").isEmpty()
