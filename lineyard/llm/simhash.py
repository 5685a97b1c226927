"""Near-duplicate documents by SimHash fingerprints and anchor points.

A fingerprint has 64 bits; documents link when theirs differ in few of them. To find
the links without comparing all fingerprints, anchors are taken from a covering code:
two blocks of 23 bits are each covered by the perfect binary Golay code, in which
every word has exactly one codeword within 3 bits. A fingerprint's home is its nearest
anchor. Another one that differs in ``t`` bits lies within the covering radius plus
``t`` of that home, so that each fingerprint visits all anchors within that distance
and is compared there with those at home.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineyard.llm.components import components
from lineyard.llm.tables import Batches, read, stored, texts_of

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42

# The perfect Golay code: its word length, covering radius and generator polynomial.
BLOCK_BITS, RADIUS, GENERATOR = 23, 3, 0b110001110101


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """The majority bits of the hashes of all runs of ``words`` words; 0 without words."""
    parts = text.lower().split()  # of bytes: changes A-Z, cuts at ASCII white space
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    last = ends[min(words, len(parts)) - 1:].tolist()
    first = [0, *(ends[:len(last) - 1] + 1).tolist()]
    hashed = xxhash.xxh64_intdigest
    hashes = np.array([hashed(joined[a:b], SEED) for a, b in zip(first, last)], "<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 18):
        part = hashes[i:i + (1 << 18)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint as a signed long) of every row; null texts count as empty."""
    def run(batches: Batches) -> Batches:
        for batch in batches:
            found = np.array([fingerprint(t, words) for t in texts_of(batch)], np.uint64)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "fingerprint": pa.array(found.view(np.int64))})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, fingerprint long")


def _syndromes(words: np.ndarray) -> np.ndarray:
    """The remainders of 23-bit words by the generator: 0 for codewords."""
    rest = words.copy()
    for bit in range(BLOCK_BITS - 1, 10, -1):
        rest ^= np.where(rest >> bit & 1, GENERATOR << (bit - 11), 0)
    return rest


@lru_cache(maxsize=4)
def _errors(max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """By syndrome: the bit patterns that lead to codewords, and their distance beyond the radius."""
    found = [(sum(1 << b for b in bits), max(0, weight - RADIUS))
             for weight in range(RADIUS + max_bits + 1) for bits in combinations(range(BLOCK_BITS), weight)]
    pattern, beyond = np.array(found, np.int64).T
    syndrome = _syndromes(pattern)
    order = np.lexsort((beyond, syndrome))
    cuts = np.searchsorted(syndrome[order], np.arange(1, 1 << 11))
    return list(zip(np.split(pattern[order], cuts), np.split(beyond[order], cuts)))


def anchors(value: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """For each fingerprint the anchors it visits, its home first, and how many they are."""
    errors, mask = _errors(max_bits), (1 << BLOCK_BITS) - 1
    low, high = value & mask, value >> BLOCK_BITS & mask
    visited = []
    for a, b, x, y in zip(low, high, _syndromes(low), _syndromes(high)):
        (one, beyond), (other, further) = errors[x], errors[y]
        near = beyond[:, None] + further <= max_bits
        visited.append((((b ^ other) << BLOCK_BITS) | (a ^ one)[:, None])[near])
    return np.concatenate(visited or [np.zeros(0, np.int64)]), np.fromiter(map(len, visited), np.int64, len(visited))


def close_pairs(values: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(a, b), a < b: all pairs of the distinct ``fingerprint`` values that differ in ``max_bits`` bits or fewer."""
    def visit(batches: Batches) -> Batches:
        for batch in batches:
            value = batch.column("fingerprint").to_numpy()
            for i in range(0, len(value), 2000):  # some 60 anchors each
                part = value[i:i + 2000]
                where, counts = anchors(part, max_bits)
                home = np.zeros(len(where), bool)
                home[np.cumsum(counts) - counts] = True
                yield pa.RecordBatch.from_pydict({
                    "anchor": pa.array(where), "fingerprint": pa.array(np.repeat(part, counts)), "home": pa.array(home)})

    visits = values.mapInArrow(visit, "anchor long, fingerprint long, home boolean")
    at_home = visits.filter("home").select("anchor", F.col("fingerprint").alias("a"))
    guests = visits.select("anchor", F.col("fingerprint").alias("b"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return guests.join(at_home.hint("shuffle_hash"), "anchor").filter((F.col("a") < F.col("b")) & near).select("a", "b")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row.

    ``component_id`` is the smallest doc_id that can be reached over links, the
    document's own included. Equal fingerprints are handled as one, so that large
    groups of copies cost no pairs. Rows without a doc_id have a fingerprint and link
    others, but give no component its id.
    """
    marked = stored(fingerprints(docs, words), "fingerprints")
    groups = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = components(close_pairs(groups.select("fingerprint"), max_bits))
    groups = groups.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint"))
    ids = groups.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marked.join(groups.join(ids, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents, all columns, without near duplicates: the smallest doc_id of each component stays.

    Of rows that repeat a doc_id one stays. Rows without a doc_id all stay.
    """
    found = near_duplicates(docs, words, max_bits)
    first = found.filter("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).unionByName(docs.filter("doc_id is null"))


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return near_duplicates(read(spark, tables_dir, "documents")).withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
