"""Stored match counts, kept right while sources go on changing.

A count can take long, and its source may change meanwhile. So keys due for a count are
first marked as pending at the revision that is about to be counted. A count is stored only
if, in the very change that stores it, the source still has that revision; otherwise its
key stays pending and is due again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineyard.plans.table_set import TableSet
from lineyard.session import shared_dir

KEY = ["source_id", "request_hash"]


def due_keys(keys: DataFrame, snapshots: DataFrame, state: DataFrame) -> DataFrame:
    """Requested keys without a ready count at their source's revision, with that revision, ``_now``."""
    revision = state.select("source_id", F.col("source_revision").alias("_now"))
    asked = keys.select(*KEY).distinct().join(revision, "source_id", "left").withColumn("_now", F.coalesce("_now", F.lit(0)))
    ready = snapshots.filter("status = 'ready'").select(*KEY, F.col("computed_revision").alias("_now"))
    return asked.join(ready, [*KEY, "_now"], "left_anti")


def _marked(snapshots: DataFrame, due: DataFrame) -> DataFrame:
    """Snapshots with the due keys pending; what was counted for them before is kept."""
    marked = snapshots.join(due, KEY, "full")
    is_due = F.col("_now").isNotNull()
    return marked.withColumns({
        "source_revision": F.coalesce("_now", "source_revision"),
        "status": F.when(is_due, "pending").otherwise(F.col("status"))}).select(*snapshots.columns)


def _with_counts(snapshots: DataFrame, counts: DataFrame, state: DataFrame) -> DataFrame:
    """Snapshots with the counts whose source is still at the revision counted."""
    revision = state.select("source_id", F.col("source_revision").alias("_current"))
    found = snapshots.join(counts.select(*KEY, "_now", F.col("match_count").alias("_count")), KEY, "left").join(
        revision, "source_id", "left")
    fits = F.col("_count").isNotNull() & (F.col("status") == "pending") & (F.col("source_revision") == F.col("_now")) \
        & (F.coalesce("_current", F.lit(0)) == F.col("_now"))
    fresh = {"computed_revision": F.col("_now"), "match_count": F.col("_count"), "status": F.lit("ready"),
             "last_computed_at": F.current_timestamp()}
    return found.select(*[F.when(fits, fresh[c]).otherwise(F.col(c)).alias(c) if c in fresh else c for c in snapshots.columns])


def _committed(tables: TableSet, change_snapshots: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """Change the snapshots by what they and the state are now; begin again if either changed meanwhile."""
    while True:
        change = tables.change()
        written = change.replace("count_snapshots", change_snapshots(tables.read("count_snapshots"), tables.read("ingest_state")))
        try:
            change.commit()
            return written
        except FileExistsError:
            continue


def update_snapshots(tables: TableSet, keys: DataFrame, count: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Count what is due among the requested keys and return the snapshots after it.

    ``tables`` holds ``count_snapshots`` and ``ingest_state``. ``count`` gets the due keys
    and returns (source_id, request_hash, match_count), null where a key can't be counted;
    such keys stay pending.
    """
    shared_dir(tables.spark)
    due = due_keys(keys, tables.read("count_snapshots"), tables.read("ingest_state")).checkpoint()
    if due.isEmpty():
        return tables.read("count_snapshots")
    _committed(tables, lambda snapshots, _: _marked(snapshots, due))
    counts = count(due).join(due, KEY).checkpoint()
    return _committed(tables, lambda snapshots, state: _with_counts(snapshots, counts, state))
