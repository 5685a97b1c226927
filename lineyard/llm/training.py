"""Bounded, reproducible samples of labelled documents for fitting classifiers."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineyard.llm.tables import held_out


def training_labels(labels: DataFrame, label: str) -> DataFrame:
    """(doc_id, label) of the documents to learn from, never held-out ones.

    Labels other than 0 and 1 are passed over; a document labelled both ways counts
    as 1.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).filter(
        F.col("label").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
    return known.groupBy("doc_id").agg(F.max("label").alias("label"))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> tuple[DataFrame, float]:
    """(text, label) of at most ``per_class`` documents of each class, and a correction.

    Which ones depends on the ids alone. Texts are whole; null and empty ones are left
    out. The correction is what the log-odds of class 1 among all labels exceed those
    in the sample by; add it to what a model learns from the sample.
    """
    known = training_labels(labels, label)
    total = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    shift = [math.log(max(total.get(c, 0), 1) / max(min(total.get(c, 0), per_class), 1)) for c in (0, 1)]
    classes = [known.filter(F.col("label") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
               for c in (0, 1)]
    chosen = F.broadcast(classes[0].union(classes[1]))  # at most 2 * per_class ids
    sample = docs.select("doc_id", "text").join(chosen, "doc_id").filter(F.length("text") > 0)
    return sample.select("text", "label"), shift[1] - shift[0]
