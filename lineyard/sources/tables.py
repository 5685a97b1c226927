"""Explicit schemas of the landed input tables and a reader for them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lineyard.session import apply_session_conf

TOPIC_RECORDS = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestamp_type", T.IntegerType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

FILE_APPENDS = T.StructType([
    T.StructField("source_path", T.StringType()),
    T.StructField("write_seq", T.LongType()),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("kind", T.StringType()),
    T.StructField("data", T.BinaryType()),
    T.StructField("truncate_to", T.LongType()),
])

SOURCE_REGISTRY = T.StructType([
    T.StructField("source_id", T.StringType()),
    T.StructField("mode", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("explicit_source_id", T.StringType()),
    T.StructField("max_bytes_per_pass", T.LongType()),
    T.StructField("poll_delay_ms", T.IntegerType()),
    T.StructField("starting_offsets", T.StringType()),
    T.StructField("max_poll_records", T.IntegerType()),
    T.StructField("concurrency", T.IntegerType()),
    T.StructField("security_protocol", T.StringType()),
    T.StructField("registered_at", T.TimestampType()),
])

INGEST_CHECKPOINTS = T.StructType([
    T.StructField("source_id", T.StringType()),
    T.StructField("byte_offset", T.LongType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("last_ingested_at", T.TimestampType()),
    T.StructField("total_count", T.LongType()),
    T.StructField("parsed_count", T.LongType()),
    T.StructField("error_count", T.LongType()),
    T.StructField("source_revision", T.LongType()),
    T.StructField("indexed_revision", T.LongType()),
    T.StructField("ingest_status", T.StringType()),
])

CONSUMER_OFFSETS = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("committed_offset", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
])

FILTER_SPEC = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("fieldPath", T.StringType()),
    T.StructField("op", T.StringType()),
    T.StructField("valueContains", T.StringType()),
    T.StructField("query", T.StringType()),
])

COUNT_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("source_id", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("filters_op", T.StringType()),
    T.StructField("filters", T.ArrayType(FILTER_SPEC)),
    T.StructField("legacy_field_path", T.StringType()),
    T.StructField("legacy_value_contains", T.StringType()),
    T.StructField("sort_dir", T.StringType()),
    T.StructField("page_limit", T.IntegerType()),
    T.StructField("cursor_line_no", T.LongType()),
    T.StructField("cursor_dir", T.StringType()),
])

COUNT_SNAPSHOTS = T.StructType([
    T.StructField("source_id", T.StringType()),
    T.StructField("request_hash", T.StringType()),
    T.StructField("source_revision", T.LongType()),
    T.StructField("computed_revision", T.LongType()),
    T.StructField("match_count", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("last_computed_at", T.TimestampType()),
])

ADMIN_ACTIONS = T.StructType([
    T.StructField("action_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("source_id", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("requested_by", T.StringType()),
])

SCHEMAS = {
    "topic_records": TOPIC_RECORDS,
    "file_appends": FILE_APPENDS,
    "source_registry": SOURCE_REGISTRY,
    "ingest_checkpoints": INGEST_CHECKPOINTS,
    "consumer_offsets": CONSUMER_OFFSETS,
    "count_requests": COUNT_REQUESTS,
    "count_snapshots": COUNT_SNAPSHOTS,
    "admin_actions": ADMIN_ACTIONS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema (no inference).

    The session gets the engine's SQL settings first (UTC time zone above all:
    hours and ISO local times are read as UTC).
    """
    apply_session_conf(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_stream(spark: SparkSession, tables_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read one landed table as a stream of its files, schema declared.

    The path is given as a glob so that a table stored as a single file is read
    as a stream too.
    """
    apply_session_conf(spark)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = table_path(tables_dir, name)
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")
