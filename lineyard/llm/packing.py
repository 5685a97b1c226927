"""Pack tokenised documents into fixed-length training sequences by cutting stock.

Documents are cut into pieces of one sequence length; what is left of each is a
piece to be combined with others. A histogram of piece sizes, whose length doesn't
depend on the number of documents, is the demand of a cutting-stock problem. Its
linear program is solved by column generation: a knapsack over the sequence length
finds the pattern of sizes that the current prices favour most. Whole multiples of
the patterns are filled with the ranked pieces of each size, the few sizes left by
rounding with first-fit patterns.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lineyard.llm.bpe import default_tokenizer
from lineyard.llm.tables import Batches, in_slices, read, stored, texts_of
from lineyard.llm.word_table import WordTable
from lineyard.operators.numbering import dense_numbers

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
# Sizes are counted in steps of a 128th of a sequence, rounded up.
STEPS = 128
# Rows of one size that are ranked together in a task.
BLOCK_ROWS = 100_000


@lru_cache(maxsize=2)
def _words(path: str) -> WordTable:
    """Ids by the tokenizers library, once per distinct word of a worker process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [e.ids for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        counts = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter(chain.from_iterable(ids), np.int32, int(counts.sum())), counts

    return WordTable(encode)


def token_pieces(docs: DataFrame, tokenizer: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise documents, end each with an end token, and cut them every ``length`` tokens.

    One row per piece: doc_id, start (tokens of the document before it), length,
    doc_tokens and ids (32-bit little-endian). A null or empty text is its end token
    alone. Repeated rows are documents of their own.
    """
    def run(batches: Batches) -> Batches:
        for batch in in_slices(batches):
            flat, counts = _words(tokenizer).encode(texts_of(batch))
            ends = np.cumsum(counts)
            flat = np.insert(flat, ends, END_OF_DOCUMENT).astype("<i4")
            counts = counts + 1
            pieces = -(-counts // length)
            row = np.repeat(np.arange(len(counts)), pieces)
            start = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * length
            size = np.minimum(length, counts[row] - start)
            offsets = np.concatenate([[0], np.cumsum(size)]) * 4
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").take(pa.array(row)),
                "start": pa.array(start, pa.int64()),
                "length": pa.array(size, pa.int64()),
                "doc_tokens": pa.array(counts[row], pa.int64()),
                "ids": pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(row), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(flat)],
                ).cast(pa.binary()),
            })

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, start long, length long, doc_tokens long, ids binary")


def best_pattern(prices: np.ndarray) -> tuple[float, np.ndarray]:
    """The most valuable multiset of sizes 1, 2, ... that fits into ``len(prices)`` steps."""
    room = len(prices)
    value, last = np.zeros(room + 1), np.zeros(room + 1, np.int64)
    for space in range(1, room + 1):
        options = value[space - 1::-1][:space] + prices[:space]
        size = int(np.argmax(options))
        value[space], last[space] = value[space - 1], 0  # a step may stay free
        if options[size] > value[space] + 1e-12:
            value[space], last[space] = options[size], size + 1
    pattern, space = np.zeros(room, np.int64), room
    while space > 0:
        if last[space]:
            pattern[last[space] - 1] += 1
        space -= max(last[space], 1)
    return value[room], pattern


def cutting_patterns(demand: np.ndarray, gap: float = 0.001) -> list[tuple[np.ndarray, int]]:
    """Patterns of sizes, and how often each is used, that hold at least ``demand``.

    ``demand[s - 1]`` counts the pieces of size s; sequences have ``len(demand)``
    steps. Columns are added until the linear program is within ``gap`` of its
    optimum. They are priced near the best prices so far, since those of the
    current patterns alone swing too much.
    """
    room = len(demand)
    sizes = np.arange(1, room + 1)
    inverse = np.diag(1 / (room // sizes))  # one pattern per size, filled with it alone
    columns = [np.where(sizes == s, room // s, 0) for s in sizes]
    uses = inverse @ demand.astype(float)
    steady = sizes / room  # under these prices no pattern is worth more than one sequence
    bound = steady @ demand
    while uses.sum() > bound * (1 + gap):
        current = inverse.sum(axis=0)
        for weight in (0.9, 0.5, 0):
            prices = np.maximum(weight * steady + (1 - weight) * current, 0)
            if not weight:
                prices = current
            value, pattern = best_pattern(prices)
            if weight and (better := prices @ demand / max(value, 1)) > bound:
                bound, steady = better, prices / max(value, 1)
            if current @ pattern > 1 + 1e-7:
                break
        else:
            break  # optimal
        change = inverse @ pattern
        ratio = np.where(change > 1e-9, uses / np.where(change > 1e-9, change, 1), np.inf)
        out = int(np.argmin(ratio))
        uses = np.maximum(uses - ratio[out] * change, 0)
        uses[out] = ratio[out]
        pivot = inverse[out] / change[out]
        inverse -= np.outer(change, pivot)
        inverse[out] = pivot
        columns[out] = pattern
    left = demand.astype(np.int64).copy()
    chosen = []
    for pattern, times in zip(columns, np.floor(uses + 1e-6).astype(np.int64)):
        if times:
            chosen.append((pattern, int(times)))
            left -= times * pattern
    # What rounding down leaves: a few pieces of each size, however many documents there are.
    left = np.maximum(left, 0)
    while left.any():
        pattern, space = np.zeros(room, np.int64), room
        for size in range(room, 0, -1):
            pattern[size - 1] = fits = min(left[size - 1], space // size)
            space -= fits * size
        times = int((left[pattern > 0] // pattern[pattern > 0]).min())
        chosen.append((pattern, times))
        left -= times * pattern
    return chosen


def pack(pieces: DataFrame, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give each piece a sequence and its place there: adds sequence_id and offset.

    ``pieces`` has doc_id, start, length (1 to ``length``) and any other columns,
    which stay; each row is placed once. Pieces lie gapless from offset 0. An empty
    table stays empty.
    """
    step = -(-length // STEPS)
    steps = length // step
    sized = stored(pieces.drop("sequence_id", "offset").withColumn(
        "_size", F.ceil(F.col("length") / step).cast("int")), "pieces")
    histogram = {r["_size"]: r["count"] for r in sized.groupBy("_size").count().collect()}  # at most STEPS rows
    demand = np.array([histogram.get(s, 0) for s in range(1, steps + 1)], np.int64)
    slots, used, first = [], np.zeros(steps, np.int64), 0
    for pattern, times in cutting_patterns(demand):
        for size in np.flatnonzero(pattern).tolist():
            each = int(pattern[size])
            slots.append((size + 1, int(used[size]), int(used[size]) + each * times, each, first))
            used[size] += each * times
        first += times
    # A few hundred patterns of a few sizes each, at any number of documents.
    slots = pieces.sparkSession.createDataFrame(
        slots, "_size int, _from long, _to long, _each long, _first long")
    blocks = 1 + int(demand.sum()) // BLOCK_ROWS
    ranked = dense_numbers(
        sized, ["_size"], ["doc_id", "start"], [F.pmod(F.xxhash64("doc_id", "start"), F.lit(blocks))], out="_rank")
    placed = ranked.join(F.broadcast(slots), "_size").filter(
        (F.col("_rank") > F.col("_from")) & (F.col("_rank") <= F.col("_to")))
    placed = placed.withColumn(
        "sequence_id", F.col("_first") + F.floor((F.col("_rank") - 1 - F.col("_from")) / F.col("_each")))
    before = Window.partitionBy("sequence_id").orderBy(F.desc("_size"), "_rank").rowsBetween(
        Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0))).drop(
        "_size", "_rank", "_from", "_to", "_each", "_first")


def packed(docs: DataFrame) -> DataFrame:
    """Tokenise and pack documents; each piece with a checksum of its ids in their place."""
    pieces = token_pieces(docs, default_tokenizer()).withColumn("ids_crc32", F.crc32("ids"))
    return pack(pieces.drop("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences."""
    return packed(read(spark, tables_dir, "documents"))
