"""Toxicity scores by logistic regression over hashed words, word pairs and skip-grams.

The weights are learned online with FTRL-proximal steps: each weight has its own
learning rate, and an L1 penalty keeps most of them at exactly zero, so that the
model stays small enough to send to every task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineyard.llm.hashing import FACTOR, Slices, mixed
from lineyard.llm.tables import Batches, held_out, read
from lineyard.llm.training import labelled_sample

# Weights; the largest size of the model.
BUCKETS = 1 << 20
TEXTS_PER_CLASS = 8000
PASSES = 5

_WORD_BYTES = np.array([chr(b).isalnum() or b > 127 for b in range(256)])


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word (letters and digits, in lower case) of a text."""
    data = np.frombuffer(text.lower().encode(), np.uint8)
    if not len(data):
        return np.zeros(0, np.uint64)
    inside = np.concatenate([[False], _WORD_BYTES[data], [False]])
    start, end = np.flatnonzero(np.diff(inside.astype(np.int8))).reshape(-1, 2).T
    return Slices(data)(start, end)


def features(text: str) -> np.ndarray:
    """The distinct weights that a text uses: of its words, neighbours and words two apart."""
    word = word_hashes(text)
    grams = np.concatenate([
        word, word[:-1] * np.uint64(3) + word[1:] * np.uint64(5) + np.uint64(1),
        word[:-2] * np.uint64(7) + word[2:] * np.uint64(11) + np.uint64(2)])
    return np.unique(mixed(grams) >> np.uint64(64 - 20)).astype(np.int32)


def train(examples: list[tuple[np.ndarray, int]], passes: int = PASSES, rate: float = 1.0, smooth: float = 1.0,
          l1: float = 3.0, l2: float = 0.0) -> np.ndarray:
    """FTRL-proximal weights; the last one is the intercept."""
    z, n = np.zeros((2, BUCKETS + 1))

    def weights(i):
        pull = np.where(np.abs(z[i]) <= l1, 0, z[i] - np.sign(z[i]) * l1)
        return -pull / ((smooth + np.sqrt(n[i])) / rate + l2)

    for turn in range(passes):
        for k in np.argsort(np.arange(1, len(examples) + 1, dtype=np.uint64) * (FACTOR << np.uint64(turn))):
            i, label = examples[k]
            i = np.append(i, BUCKETS)
            w = weights(i)
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            root = np.sqrt(n[i])
            n[i] += g * g
            z[i] += g - (np.sqrt(n[i]) - root) / rate * w
    return weights(slice(None))


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = TEXTS_PER_CLASS) -> np.ndarray:
    """Weights learned from at most ``per_class`` labelled texts of each class.

    Texts are turned into features in parallel; one task learns from the bounded
    sample and returns the weights that aren't zero. Without labels all are zero.
    """
    def to_features(batches: Batches) -> Batches:
        for batch in batches:
            used = [features(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "used": pa.array([u.tobytes() for u in used], pa.binary()), "label": batch.column("label")})

    def learn(batches: Batches) -> Batches:
        examples = sorted((u, y) for b in batches for u, y in zip(b.column("used").to_pylist(), b.column("label").to_pylist()))
        w = train([(np.frombuffer(u, np.int32), y) for u, y in examples])
        at = np.flatnonzero(w)
        yield pa.RecordBatch.from_pydict({"at": pa.array(at, pa.int32()), "weight": pa.array(w[at], pa.float64())})

    sample, shift = labelled_sample(docs, labels, "toxic", per_class)
    sample = sample.mapInArrow(to_features, "used binary, label int")
    found = sample.repartition(1).mapInArrow(learn, "at int, weight double").toPandas()  # at most BUCKETS + 1 rows
    weights = np.zeros(BUCKETS + 1, np.float32)
    weights[found["at"].to_numpy(np.int64)] = found["weight"]
    weights[BUCKETS] += shift
    return weights


def score_toxicity(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """(doc_id, score) of every row; null and empty texts have no features but the intercept."""
    at = np.flatnonzero(weights).astype(np.int32)
    model = docs.sparkSession.sparkContext.broadcast((at, weights[at]))

    def run(batches: Batches) -> Batches:
        at, values = model.value
        w = np.zeros(BUCKETS + 1, np.float32)
        w[at] = values
        for batch in batches:
            total = np.array([w[features(t or "")].sum() for t in batch.column("text").to_pylist()], float) + w[-1]
            score = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "score": pa.array(score, pa.float64())})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, score double")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the toxicity of every document, held-out ones marked."""
    docs = read(spark, tables_dir, "documents")
    weights = fit_toxicity(docs, read(spark, tables_dir, "labels"))
    return score_toxicity(docs, weights).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
