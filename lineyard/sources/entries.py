"""The entries table: every non-blank line of every source, parsed or kept as an error.

``LogStore`` reads the landed tables of one folder and derives, lazily, the
tables all jobs work on: topic and file entries, their union, the field index
and the term postings. Within one session each derived table is built once,
checkpointed to the shared folder and shared by every job over the same
folder, the way a deployed ingest writes the entries table once and queries
read it. When tables of the folder have changed since, all is derived anew.
"""

from __future__ import annotations

import threading

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lineyard.functions.documents import analyze_documents
from lineyard.operators.filters import text_postings
from lineyard.sources import files, topics
from lineyard.plans.table_set import TableSet
from lineyard.session import folder_state, shared_dir
from lineyard.sources.tables import read_table

def topic_entries(records: DataFrame, registry: DataFrame, base: Column | None = None) -> DataFrame:
    """Entries of topic records: one per distinct non-blank record value."""
    numbered = topics.number_topic_lines(topics.topic_lines(records, registry), base=base)
    shaped = numbered.select(
        "source_id", "line_no", F.lit("topic").alias("source_kind"), "partition", "offset",
        "record_ts", F.lit(None).cast("long").alias("byte_start"), "raw_line",
    )
    return analyze_documents(shaped)


def file_entries_from_lines(lines: DataFrame, base: Column | None = None) -> DataFrame:
    numbered = files.number_file_lines(lines, base=base)
    shaped = numbered.select(
        F.col("source_path").alias("source_id"), "line_no", F.lit("file").alias("source_kind"),
        F.lit(None).cast("int").alias("partition"), F.lit(None).cast("long").alias("offset"),
        F.lit(None).cast("timestamp").alias("record_ts"), "byte_start", "raw_line",
    )
    return analyze_documents(shaped)


def file_entries(appends: DataFrame) -> DataFrame:
    """Entries of files: terminated non-blank lines of the kept content."""
    return file_entries_from_lines(files.physical_lines(appends))


def field_index(entries: DataFrame) -> DataFrame:
    """One row per scalar leaf under the root header/headers objects."""
    return entries.filter("is_parsed").select(
        "source_id", "line_no", F.explode("header_leaves").alias("leaf")
    ).select("source_id", "line_no", "leaf.*")


class LogStore:
    """Landed tables of one folder and the tables derived from them."""

    _lock = threading.Lock()
    _stores: dict[tuple[str, str], tuple[list, "LogStore"]] = {}

    def __init__(self, spark: SparkSession, tables_dir: str, materialize: bool = True):
        self.spark = spark
        self.tables_dir = tables_dir
        self.materialize = materialize
        self._cache: dict[str, DataFrame] = {}
        # Derived request-side tables that jobs over this store share.
        self.shared: dict[str, object] = {}

    @classmethod
    def of(cls, spark: SparkSession, tables_dir: str) -> "LogStore":
        """The session's shared store for a folder, a new one when the folder has changed."""
        key = (spark.sparkContext.applicationId, tables_dir.rstrip("/"))
        state = folder_state(spark, key[1])
        with cls._lock:
            if key not in cls._stores or cls._stores[key][0] != state:
                cls._stores[key] = state, cls(spark, tables_dir)
            return cls._stores[key][1]

    @classmethod
    def attach(cls, spark: SparkSession, tables_dir: str, published_dir: str) -> "LogStore":
        """Make jobs over ``tables_dir`` read the tables an ingest published below
        ``published_dir`` (``python -m lineyard``) instead of deriving them again."""
        store, tables = cls.of(spark, tables_dir), TableSet(spark, published_dir)
        store.shared.clear()
        store._cache.clear()
        for name in ("entries", "field_index", "postings"):
            rows = tables.read(name)
            if rows is not None:
                store._cache[name] = rows
        for kind in ("topic", "file"):
            store._cache[f"{kind}_entries"] = store.entries().filter(F.col("source_kind") == kind)
        return store

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    def _kept(self, name: str, build) -> DataFrame:
        """Build a derived table once; with ``materialize`` it is checkpointed to the
        shared folder, so later plans start from the written table."""
        if name not in self._cache:
            df = build()
            if self.materialize:
                shared_dir(self.spark)
                df = df.checkpoint(eager=True)
            self._cache[name] = df
        return self._cache[name]

    def topic_entries(self) -> DataFrame:
        return self._kept("topic_entries", lambda: topic_entries(
            self.table("topic_records"), self.table("source_registry")))

    def file_lines(self) -> DataFrame:
        return self._kept("file_lines", lambda: files.physical_lines(self.table("file_appends")))

    def file_entries(self) -> DataFrame:
        return self._kept("file_entries", lambda: file_entries_from_lines(self.file_lines()))

    def entries(self) -> DataFrame:
        if "entries" in self._cache:
            return self._cache["entries"]
        return self.topic_entries().unionByName(self.file_entries())

    def field_index(self) -> DataFrame:
        return self._kept("field_index", lambda: field_index(self.entries()))

    def postings(self) -> DataFrame:
        """(source_id, line_no, term) for each distinct term of each parsed entry."""
        return self._kept("postings", lambda: text_postings(self.entries()))

    def passing_postings(self) -> DataFrame:
        """The postings for a job that reads them once: the stored ones if there are any, else
        derived in passing, since writing all terms takes longer than looking up a few."""
        return self._cache["postings"] if "postings" in self._cache else text_postings(self.entries())
