"""Importance resampling: draw the documents that read most like a target text collection.

Runs of words are hashed into buckets. How much likelier a bucket is in the target than
in the documents is its gain; a document's weight is the sum of the gains of its runs.
Weights with Gumbel noise, the highest taken, are a draw without replacement in
proportion to importance. Texts are split, coded and summed by Arrow kernels and numpy,
a slice of a batch at a time.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineyard.llm.ordering import numbered
from lineyard.llm.tables import Batches, in_slices, read, stored

# Everything but ASCII letters and digits and the characters beyond ASCII parts words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BUCKETS = 10_000
SEED = 2024


def _words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of all texts, dictionary-coded, and the text that each is from."""
    lists = pc.split_pattern_regex(pc.ascii_lower(texts), SEPARATORS)
    words, owner = pc.list_flatten(lists), pc.list_parent_indices(lists)
    real = pc.greater(pc.binary_length(words), 0)
    return pc.dictionary_encode(words.filter(real)), owner.filter(real).to_numpy()


def features(texts: pa.Array, longest: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length of run up to ``longest``: the bucket of every run, and the text that it is from.

    A run is known by the number of its first words' run and that of its last word, so
    only distinct runs are ever spelled out and hashed.
    """
    coded, owner = _words(texts)
    names, word = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
    spelled, run, start = names, word, np.arange(len(word))
    for last in range(longest):
        if last:
            inside = start < len(word) - last
            inside[inside] = owner[start[inside]] == owner[start[inside] + last]
            start = start[inside]
            pairs, run = np.unique(run[inside] * max(len(names), 1) + word[start + last], return_inverse=True)
            first, second = np.divmod(pairs, max(len(names), 1))
            spelled = pc.binary_join_element_wise(spelled.take(pa.array(first)), names.take(pa.array(second)), " ")
        bucket = np.fromiter(map(zlib.crc32, spelled.cast(pa.binary()).to_pylist()), np.int64, len(spelled)) % buckets
        yield bucket[run], owner[start]


def bucket_counts(texts: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of a ``text`` column fall into each bucket; null texts have none.

    Each task sums its own texts first; the driver gets one number for each bucket.
    """
    def run(batches: Batches) -> Batches:
        counts = np.zeros(buckets, np.int64)
        for batch in in_slices(batches):
            for bucket, _ in features(batch.column("text"), longest, buckets):
                counts += np.bincount(bucket, minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"bucket": used, "n": counts[used]})

    total = np.zeros(buckets, np.int64)
    found = texts.select(F.col("text").cast("string")).mapInArrow(run, "bucket long, n long")
    for bucket, n in found.groupBy("bucket").agg(F.sum("n")).collect():
        total[bucket] = n
    return total


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the source.

    Every bucket counts one feature more than it has, so that empty ones have a share, too.
    """
    s, t = source.astype(float), target.astype(float)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + len(s)) / ((s + 1) * (t.sum() + len(t))))).astype(np.int64)


def weighted(docs: DataFrame, gain: np.ndarray, longest: int = 1) -> DataFrame:
    """(doc_id, n_words, n_features, weight) of every document; without words all three are 0."""
    def run(batches: Batches) -> Batches:
        for batch in in_slices(batches):
            n = batch.num_rows
            sums = np.zeros((3, n), np.int64)
            for length, (bucket, owner) in enumerate(features(batch.column("text"), longest, len(gain))):
                count = np.bincount(owner, minlength=n)
                sums += [count if length == 0 else 0 * count, count,
                         np.bincount(owner, gain[bucket], n).astype(np.int64)]  # exact: far below 2**53
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch.column("doc_id"), "n_words": sums[0], "n_features": sums[1], "weight": sums[2]})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_words long, n_features long, weight long")


def with_noise(weights: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``score``: the weight with Gumbel noise that depends on seed and doc_id alone."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return weights.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance))))


def draw(scored: DataFrame, percent: int, least_words: int) -> DataFrame:
    """Add ``rank``, from 1, to the ``percent`` of documents with the highest scores, else null.

    Documents of fewer than ``least_words`` words are never drawn, nor do they count.
    Ties go to the smaller doc_id.
    """
    enough = F.col("n_words") >= least_words
    eligible = scored.filter(enough)
    size = eligible.count() * percent // 100
    ranked = numbered(eligible, F.desc("score"), F.asc("doc_id"))
    return ranked.withColumn("rank", F.when(F.col("position") < size, F.col("position") + 1)).drop("position").unionByName(
        scored.filter(~enough).withColumn("rank", F.lit(None).cast("long")))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1,
             buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """(doc_id, n_words, n_features, weight, score, rank) of every document.

    ``docs`` has doc_id and text, ``target`` has text; other columns are passed over.
    Repeated rows are documents of their own; a null doc_id has noise of its own, too,
    and goes first in a tie. Empty tables give no gain, or no rows.
    """
    gain = gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    return draw(stored(with_noise(weighted(docs, gain, longest), seed), "importance"), percent, least_words)


def drawn_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw a tenth of the documents, by likeness to the benchmark texts."""
    return resample(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark")).select(
        "doc_id", "n_features", "weight", "score", "rank")
