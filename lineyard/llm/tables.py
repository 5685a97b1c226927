"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineyard.functions.batches import in_slices
from lineyard.session import new_shared_path

Batches = Iterator[pa.RecordBatch]


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a folder of Parquet tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The UTF-8 bytes of a text column; null counts as empty."""
    return [t or b"" for t in batch.column(column).cast(pa.binary()).to_pylist()]


def keep_rows(batches: Batches, decide: Callable[[pa.RecordBatch], list[bool]]) -> Batches:
    """The rows of each batch for which ``decide`` says yes."""
    for batch in batches:
        yield batch.filter(pa.array(decide(batch), pa.bool_()))


def with_text(batch: pa.RecordBatch, texts: list[str | None]) -> pa.RecordBatch:
    """A batch of documents with new texts; ``n_chars``, if there, follows them."""
    columns = dict(zip(batch.schema.names, batch.columns))
    columns["text"] = pa.array(texts, batch.schema.field("text").type)
    if "n_chars" in columns:
        lengths = [None if t is None else len(t) for t in texts]
        columns["n_chars"] = pa.array(lengths, pa.int64()).cast(batch.schema.field("n_chars").type)
    return pa.RecordBatch.from_arrays(list(columns.values()), schema=batch.schema)


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept out of training: a fifth of them, by checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df`` written once to the cluster's shared folder and read back.

    Cuts the lineage: a lost executor costs no recomputation, and several later
    passes read the written columns instead of running the query again.
    """
    path = new_shared_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
