"""Tables that change together: nothing of a change is readable before all of it is.

A change first writes its rows into new folders. Its commit then adds one manifest, a
small file that names every folder readable from then on and appears under its final
name in one step. Readers follow the newest manifest only, so a change that stops half
way leaves nothing they see, and a second change begun at the same time fails at its
commit instead of undoing the first.

Rows are never deleted in place: a change can mark sources as emptied, and readers pass
over all rows of theirs that earlier changes wrote.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lineyard.session import list_names, read_text, write_text_once

EMPTIED = "emptied_sources"


def spread(df: DataFrame, *cols: str) -> DataFrame:
    """Rows hashed over as many tasks as their measured size asks for."""
    return df.hint("rebalance", *cols)


class TableSet:
    """The tables below one folder of the shared storage."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def version(self) -> int:
        """The number of changes made so far."""
        return max((int(name.removesuffix(".json")) for name in list_names(self.spark, f"{self.root}/manifests")
                    if name.endswith(".json")), default=0)

    def manifest(self, version: int | None = None) -> dict:
        version = self.version() if version is None else version
        return json.loads(read_text(self.spark, f"{self.root}/manifests/{version:012}.json")) if version else {}

    def read(self, name: str) -> DataFrame | None:
        """The readable rows of a table; None before anything was written to it."""
        manifest = self.manifest()
        if name not in manifest:
            return None
        rows = self._folders(manifest[name])
        if EMPTIED in manifest and "source_id" in rows.columns and name != EMPTIED:
            marks = self._folders(manifest[EMPTIED]).filter((F.col("_table") == "") | (F.col("_table") == name))
            rows = rows.join(marks.groupBy("source_id").agg(F.max("_since").alias("_since")), "source_id", "left") \
                .filter(F.col("_since").isNull() | (F.col("_version") >= F.col("_since"))).drop("_since")
        return rows.drop("_version")

    def _folders(self, table: dict) -> DataFrame:
        return self.spark.read.schema(T.StructType.fromJson(table["schema"])).parquet(*table["folders"])

    def change(self) -> "Change":
        return Change(self)


class Change:
    """One change of a table set; unseen until :meth:`commit`."""

    def __init__(self, tables: TableSet):
        self._tables = tables
        self._before = tables.version()
        self._manifest = tables.manifest(self._before)
        self.version = self._before + 1

    def _write(self, name: str, rows: DataFrame, sort: Sequence[str] = ()) -> dict:
        rows = rows.withColumn("_version", F.lit(self.version).cast("long"))
        if sort:
            rows = spread(rows, *sort).sortWithinPartitions(*sort)
        folder = f"{self._tables.root}/{name}/{uuid.uuid4().hex}"
        rows.write.parquet(folder)
        # Read back, every column can be null.
        return {"schema": json.loads(T.StructType([T.StructField(f.name, f.dataType) for f in rows.schema]).json()),
                "folders": [folder]}

    def add(self, name: str, rows: DataFrame, sort: Sequence[str] = ()) -> DataFrame:
        """Append rows to a table; returns them as written.

        Rows sorted by source first let readers of one source skip most row groups.
        """
        added = self._write(name, rows, sort)
        old = self._manifest.get(name)
        if old and old["schema"] != added["schema"]:
            raise ValueError(f"{name}: other columns than the table has")
        self._manifest[name] = {**added, "folders": (old["folders"] if old else []) + added["folders"]}
        return self._tables._folders(added).drop("_version")

    def replace(self, name: str, rows: DataFrame, sort: Sequence[str] = ()) -> DataFrame:
        """Put rows in place of a whole table; returns them as written."""
        self._manifest[name] = self._write(name, rows, sort)
        return self._tables._folders(self._manifest[name]).drop("_version")

    def empty(self, sources: DataFrame, table: str = "") -> None:
        """Let readers pass over what earlier changes wrote for these sources (source_id), to one table or to all."""
        marks = sources.select("source_id", F.lit(table).alias("_table"), F.lit(self.version).cast("long").alias("_since"))
        if EMPTIED in self._manifest:
            marks = self._tables._folders(self._manifest[EMPTIED]).drop("_version").unionByName(marks)
        self.replace(EMPTIED, marks.groupBy("source_id", "_table").agg(F.max("_since").alias("_since")))

    def commit(self) -> int:
        """Make the change readable; FileExistsError if another one was committed since it began."""
        write_text_once(self._tables.spark, f"{self._tables.root}/manifests/{self.version:012}.json",
                        json.dumps(self._manifest))
        return self.version
