"""Document fingerprints that stay alike when a text is edited: context-triggered piecewise hashing.

A rolling hash over the last few bytes decides where a text is cut, so an edit moves only
the cuts around it. Each chunk gives one character of a signature. Cuts come in levels, each
with about half the cuts of the one below; a fingerprint holds the signature of the lowest
level with few enough chunks and that of the next one, for texts up to twice as long.
"""

from __future__ import annotations

import string
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lineyard.llm.tables import Batches, in_slices, texts_of

WINDOW = 7
# Fewer cuts than this in a signature; texts of usual wording have half as many at least.
MOST_CUTS = 64
ALPHABET = string.ascii_letters + string.digits + "+/"
# Chunks in a row that two signatures must share to count as alike at all.
LEAST_RUN = 4

_FACTOR = 0x9E3779B1  # odd, with well-mixed bits
_PORTION = 4_000_000


def _portion_levels(data: np.ndarray) -> np.ndarray:
    rolling = np.zeros(len(data), np.uint32)
    for back in range(min(WINDOW, len(data))):
        rolling[back:] += data[:len(data) - back] * np.uint32(pow(_FACTOR, back + 1, 1 << 32))
    rolling ^= rolling >> np.uint32(15)
    rolling *= np.uint32(_FACTOR)
    rolling ^= rolling >> np.uint32(13)
    return np.bitwise_count(~rolling & (rolling - np.uint32(1)))  # zero bits at the end


def cut_levels(data: np.ndarray) -> np.ndarray:
    """The level of the cut after each byte: level n comes once in 2**n bytes, or higher."""
    found = np.empty(len(data), np.uint8)
    for start in range(0, len(data), _PORTION):
        before = min(start, WINDOW - 1)
        found[start:start + _PORTION] = _portion_levels(data[start - before:start + _PORTION])[before:]
    return found


def _signature(text: memoryview, cuts: list[int]) -> str:
    if not cuts or cuts[-1] < len(text):
        cuts = [*cuts, len(text)]
    return "".join([ALPHABET[crc32(text[a:b]) >> 26] for a, b in zip([0, *cuts], cuts)])


def _fingerprint(text: bytes, levels: np.ndarray) -> str:
    if not text:
        return "0::"
    at_least = np.cumsum(np.bincount(levels, minlength=34)[::-1])[::-1]
    level = int(np.argmax(at_least < MOST_CUTS))
    cuts = np.flatnonzero(levels >= level)
    view = memoryview(text)
    return ":".join([str(level), _signature(view, (cuts + 1).tolist()),
                     _signature(view, (cuts[levels[cuts] > level] + 1).tolist())])


def fingerprints(texts: list[bytes]) -> list[str]:
    """The fingerprints of texts, whose cuts are found in one go."""
    gap = b"\0" * (WINDOW - 1)  # keeps each text's first cuts free of the text before it
    levels = cut_levels(np.frombuffer(gap.join(texts), np.uint8))
    found, start = [], 0
    for text in texts:
        found.append(_fingerprint(text, levels[start:start + len(text)]))
        start += len(text) + len(gap)
    return found


def with_fingerprint(df: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of a text column; a column already called ``name`` is replaced.

    Null counts as empty. Rows and their order stay as they are. A text that repeats a few
    windows only, such as one line over and over, may have a single chunk.
    """
    kept = [c for c in df.columns if c != name]

    def run(batches: Batches) -> Batches:
        for batch in in_slices(batches, text):
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(fingerprints(texts_of(batch, text)))],
                                             names=[*kept, name])

    return df.mapInArrow(run, StructType([*(df.schema[c] for c in kept), StructField(name, StringType())]))


def _common(a: str, b: str) -> int:
    """The length of the longest common subsequence, a row of the table held in one number."""
    where: dict[str, int] = {}
    for i, c in enumerate(a):
        where[c] = where.get(c, 0) | 1 << i
    every = row = (1 << len(a)) - 1
    for c in b:
        met = row & where.get(c, 0)
        row = (row + met | row - met) & every
    return len(a) - row.bit_count()


def _alike(a: str, b: str) -> float:
    """1 less the share of chunks to delete or insert to turn one signature into the other."""
    if a == b:
        return 1.0
    run = min(LEAST_RUN, max(1, min(len(a), len(b)) // 2))
    if {a[i:i + run] for i in range(len(a) - run + 1)}.isdisjoint(b[i:i + run] for i in range(len(b) - run + 1)):
        return 0.0
    return 2 * _common(a, b) / (len(a) + len(b))


@lru_cache(maxsize=10_000)
def compare(a: str, b: str) -> float:
    """How alike two fingerprints are, from 0 to 1; 0 where no chunk sizes are comparable."""
    (level_a, *of_a), (level_b, *of_b) = a.split(":"), b.split(":")
    signatures_a = {int(level_a) + i: s for i, s in enumerate(of_a)}
    signatures_b = {int(level_b) + i: s for i, s in enumerate(of_b)}
    if not of_a[0] or not of_b[0]:
        return float(of_a[0] == of_b[0])
    return max((_alike(signatures_a[n], signatures_b[n]) for n in signatures_a.keys() & signatures_b.keys()), default=0.0)


def likeness(a: Column, b: Column) -> Column:
    """How alike the texts of two fingerprints are, from 0 to 1; null if one is null."""
    @F.pandas_udf("double")
    def compared(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([None if x is None or y is None else compare(x, y) for x, y in zip(a, b)], dtype="float64")

    return compared(a, b)
