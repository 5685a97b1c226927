"""Substring search by grams, for any number of search strings at once.

A document can only hold a string if it holds each of the string's grams, its runs of
three bytes. The grams of all search strings are counted over the documents first. Then
each string is looked for only where its rarest gram stands. There are 2^24 grams, so a
bit for each tells a task all it needs in 2 MB, however many strings are searched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineyard.session import broadcast_if_small, shared_dir

Batches = Iterator[pa.RecordBatch]

# The number of the first gram of one, two and three bytes; shorter ones serve shorter strings.
FIRST = {1: 1, 2: 1 + 256, 3: 1 + 256 + 256 ** 2}
# Grams in one bitmap of Spark's bitmap functions.
BITMAP = 8 * 4096
# Bytes of text looked at together.
SLICE_BYTES = 2_000_000


def gram_numbers(data: np.ndarray, size: int) -> np.ndarray:
    """The number of the gram that starts at each byte but the last ones."""
    n, numbers = max(len(data) - size + 1, 0), FIRST[size]
    for i in range(size):
        numbers = numbers + (data[i:i + n].astype(np.int32) << 8 * (size - 1 - i))
    return numbers


def grams_held(texts: list[bytes], wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's index beside each distinct gram that it holds and ``wanted`` marks."""
    data, ends = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([len(t) for t in texts], dtype=np.int64)
    pairs = [np.zeros(0, np.int64)]
    for size, first in FIRST.items():
        if not wanted[first:first + 256 ** size].any():
            continue
        numbers = gram_numbers(data, size)
        at = np.flatnonzero(wanted[numbers])
        text = np.searchsorted(ends, at, side="right")
        whole = at + size <= ends[text]  # not across two texts
        pairs.append(text[whole] * len(wanted) + numbers[at[whole]])
    return np.divmod(np.unique(np.concatenate(pairs)), len(wanted))


def _marks(grams: DataFrame) -> bytes:
    """One bit for each gram, set for those in the column ``gram``: 2 MB at most."""
    maps = grams.groupBy(F.bitmap_bucket_number("gram").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("gram")).alias("bits")).collect()
    found = {r.bucket: bytes(r.bits) for r in maps}
    return b"".join(found.get(i + 1, bytes(BITMAP // 8)) for i in range((FIRST[3] + 256 ** 3) // BITMAP + 1))


def _held(batches: Batches, marks: bytes) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the batches, with the rows and grams of ``grams_held``."""
    wanted = np.concatenate([[False], np.unpackbits(np.frombuffer(marks, np.uint8), bitorder="little").astype(bool)])
    for batch in batches:
        texts = batch.column("text").cast(pa.binary()).to_pylist()
        part = np.cumsum([len(t) for t in texts], dtype=np.int64) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start), *grams_held(texts[start:end], wanted)


def _query_grams(batches: Batches) -> Batches:
    for batch in batches:
        grams = [np.unique(gram_numbers(np.frombuffer(t, np.uint8), min(len(t), 3)))
                 for t in batch.column("text").cast(pa.binary()).to_pylist()]
        rows = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
        yield pa.RecordBatch.from_pydict({
            "query": batch.column("query").take(pa.array(rows)),
            "gram": pa.array(np.concatenate([np.zeros(0, np.int64), *grams]), pa.int64())})


def substring_matches(documents: DataFrame, queries: DataFrame) -> DataFrame:
    """(source_id, line_no, query) wherever a document's text holds a query, in any case.

    ``documents`` has one row (source_id, line_no, text) per document. Null texts, null
    queries and empty queries match nothing.
    """
    documents = documents.select("source_id", "line_no", F.lower("text").alias("text")).filter("text != ''")
    grams = queries.select("query", F.lower("query").alias("text")).distinct().filter("text != ''").mapInArrow(
        _query_grams, "query string, gram long")
    asked = _marks(grams)
    shared_dir(documents.sparkSession)  # where the checkpoint below goes

    def count(batches: Batches) -> Batches:
        for _, _, found in _held(batches, asked):
            gram, n = np.unique(found, return_counts=True)
            yield pa.RecordBatch.from_pydict({"gram": pa.array(gram, pa.int64()), "n": pa.array(n, pa.int64())})

    counts = documents.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    # A query with a gram that no document holds is looked for by that one, in vain.
    rarest = grams.join(counts, "gram", "left").groupBy("query").agg(
        F.min_by("gram", F.struct(F.coalesce("n", F.lit(0)), "gram")).alias("gram")).checkpoint()
    looked_up = _marks(rarest)

    def candidates(batches: Batches) -> Batches:
        for batch, rows, found in _held(batches, looked_up):
            yield batch.take(pa.array(rows)).append_column("gram", pa.array(found, pa.int64()))

    return documents.mapInArrow(candidates, "source_id string, line_no long, text string, gram long").join(
        broadcast_if_small(rarest), "gram").filter(F.contains("text", F.lower("query"))).select("source_id", "line_no", "query")
