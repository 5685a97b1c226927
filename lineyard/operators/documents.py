"""Events: the members of a document that say who did what and when."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineyard.functions.timestamps import parse_event_time


def events(entries: DataFrame) -> DataFrame:
    """Parsed object entries with their members: user, action, value, flag and event_ts."""
    objects = entries.filter(F.col("is_parsed") & (F.col("root_type") == "object"))
    return objects.select("source_id", "line_no", "header_slots", "event.*").withColumn(
        "event_ts", parse_event_time(F.col("timestamp_text")))


def event_timestamps(entries: DataFrame) -> DataFrame:
    """Parsed object entries with a root ``timestamp``: its JSON as written, and the instant."""
    return events(entries).filter(F.col("raw_timestamp").isNotNull()).select(
        "source_id", "line_no", "raw_timestamp", "event_ts")
