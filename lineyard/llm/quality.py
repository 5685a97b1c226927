"""Quality scores from compression: a text is like the texts whose dictionary shrinks it most.

Two zstandard dictionaries are built from labelled texts, one from good and one from
bad ones. Every text is compressed with both, block by block, since later parts of a
long text would otherwise lean on its own beginning. The difference of the two sizes
per byte of text is turned into a probability by a logistic curve that is fitted on
labelled texts the dictionaries haven't seen.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineyard.llm.tables import Batches, held_out, keep_rows, read, texts_of
from lineyard.llm.training import labelled_sample

# Labelled texts of each class that are fetched for fitting, the blocks fetched of one,
# and the bytes kept of all.
TEXTS_PER_CLASS = 4000
BLOCKS_PER_TEXT = 16
BYTES_PER_CLASS = 16_000_000
DICTIONARY_BYTES = 30_000
BLOCK_BYTES = 1000
LEVEL = 3
KEEP_FROM = 0.3


def blocks_of(text: bytes) -> list[bytes]:
    """The whole text in blocks; an empty one is one empty block."""
    return [text[i:i + BLOCK_BYTES] for i in range(0, len(text), BLOCK_BYTES)] or [text]


def excerpt(text: bytes) -> bytes:
    """The text, or ``BLOCKS_PER_TEXT`` blocks spread evenly from its first to its last."""
    blocks, last = blocks_of(text), BLOCKS_PER_TEXT - 1
    return text if len(blocks) <= last + 1 else b"".join(blocks[i * (len(blocks) - 1) // last] for i in range(last + 1))


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries and the logistic curve; about 60 kB, whatever the corpus."""

    good: bytes
    bad: bytes
    slope: float
    offset: float

    def differences(self, texts: list[bytes]) -> np.ndarray:
        """Per text (size with the bad dictionary - size with the good one) / its bytes."""
        blocks = [blocks_of(t) for t in texts]
        first = np.cumsum([0] + [len(b) for b in blocks])[:-1]
        more = np.zeros(len(texts))
        for dictionary, sign in ((self.bad, 1), (self.good, -1)):
            prepared = zstandard.ZstdCompressionDict(dictionary)
            prepared.precompute_compress(level=LEVEL)
            compress = zstandard.ZstdCompressor(
                level=LEVEL, dict_data=prepared, write_content_size=False, write_dict_id=False).compress
            sizes = np.array([len(compress(block)) for b in blocks for block in b], float)
            if len(texts):
                more += sign * np.add.reduceat(sizes, first)
        return more / (np.array([len(t) for t in texts]) + 30)  # 30: a few bytes say little

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Probability that each text is good; near the curve's middle for an empty one."""
        return 1 / (1 + np.exp(-np.clip(self.slope * self.differences(texts) + self.offset, -30, 30)))


def _within(texts: list[bytes], most: int) -> list[bytes]:
    """The first texts, whole, that hold ``most`` bytes together."""
    return [t for t, end in zip(texts, np.cumsum([len(t) for t in texts])) if end <= most]


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset by Newton steps, with a slight pull to zero."""
    scale = x.std() or 1.0
    points = np.stack([x / scale, np.ones(len(x))], axis=1)
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(points @ w, -30, 30)))
        hessian = (points * (p * (1 - p))[:, None]).T @ points + 0.1 * np.eye(2)
        w -= np.linalg.solve(hessian, points.T @ (p - y) + 0.1 * w)
    return w[0] / scale, w[1]


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = TEXTS_PER_CLASS,
                max_bytes: int = BYTES_PER_CLASS) -> QualityModel:
    """Fit on a bounded sample: ``per_class`` texts and ``max_bytes`` of each class at most.

    Of long texts the sample holds an excerpt, so that none outweighs the others. Two
    thirds of the sample make the dictionaries, one third fits the curve. With too few
    labelled texts of a class every text scores 0.5.
    """
    def shorten(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({
                "label": batch.column("label"), "text": pa.array(map(excerpt, texts_of(batch)), pa.binary())})

    sample, shift = labelled_sample(docs, labels, "quality", per_class)
    rows = sorted((r["label"], bytes(r["text"])) for r in sample.mapInArrow(shorten, "label int, text binary").collect())
    dictionaries, rest = {}, {}
    for label in (0, 1):
        texts = [t for y, t in rows if y == label]
        texts = _within([t for part in range(7) for t in texts[part::7]], max_bytes)
        known = texts[:len(texts) * 2 // 3]
        rest[label] = texts[len(known):]
        if len(known) < 8:
            return QualityModel(b"", b"", 0.0, 0.0)
        try:
            dictionaries[label] = zstandard.train_dictionary(
                DICTIONARY_BYTES, [block for t in known for block in blocks_of(t)]).as_bytes()
        except zstandard.ZstdError:  # too little text to select from: take all of it
            dictionaries[label] = b"".join(known)[-DICTIONARY_BYTES:]
    model = QualityModel(dictionaries[1], dictionaries[0], 0.0, 0.0)
    x = model.differences(rest[0] + rest[1])
    slope, offset = _logistic(x, np.repeat([0.0, 1.0], [len(rest[0]), len(rest[1])]))
    return QualityModel(model.good, model.bad, float(slope), float(offset) + shift)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score) of every row; null and empty texts are scored as empty."""
    def run(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "score": pa.array(model.scores(texts_of(batch)), pa.float64())})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, score double")


def keep_good(docs: DataFrame, model: QualityModel, least: float = KEEP_FROM) -> DataFrame:
    """The rows, with all columns, whose text scores at least ``least``."""
    return docs.mapInArrow(
        lambda batches: keep_rows(batches, lambda batch: list(model.scores(texts_of(batch)) >= least)), docs.schema)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the quality of every document, held-out ones marked."""
    docs = read(spark, tables_dir, "documents")
    model = fit_quality(docs, read(spark, tables_dir, "labels"))
    return score_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))
