"""Kafka topic records → entry lines: source resolution, decoding, numbering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lineyard.functions.text import is_kafka_mode, trim_control, utf8_text
from lineyard.operators.numbering import dense_numbers
from lineyard.session import broadcast_if_small

# Offsets per numbering block: a block (topic partition, offset range) holds at
# most this many records, so no task ever holds more of one hot partition.
OFFSET_BLOCK = 1 << 16

# Reader defaults when the registry leaves a setting empty.
DEFAULT_STARTING_OFFSETS = "latest"
DEFAULT_MAX_POLL_RECORDS = 500
DEFAULT_CONCURRENCY = 1
DEFAULT_SECURITY_PROTOCOL = "PLAINTEXT"


def kafka_sources(registry: DataFrame) -> DataFrame:
    """One row per topic with a Kafka registry row: ``topic, source_id, ...``.

    The source id is the explicit id if any, else ``kafka:<topic>``. Should two
    rows name one topic, the earliest registered wins.
    """
    kafka = registry.filter(is_kafka_mode(F.col("mode")))
    first = Window.partitionBy("location").orderBy("registered_at", "source_id")
    return (
        kafka.withColumn("_rank", F.row_number().over(first))
        .filter("_rank = 1")
        .select(
            F.col("location").alias("topic"),
            F.coalesce("explicit_source_id", F.concat(F.lit("kafka:"), "location")).alias("source_id"),
            F.col("starting_offsets"),
            F.col("max_poll_records"),
            F.col("concurrency"),
            F.col("security_protocol"),
        )
    )


def with_topic_source(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Add ``source_id`` to topic records (``kafka:<topic>`` without a registry row)."""
    topics = broadcast_if_small(kafka_sources(registry).select(
        F.col("topic").alias("_reg_topic"), F.col("source_id").alias("_reg_source")))
    joined = records.join(topics, records["topic"] == topics["_reg_topic"], "left")
    return joined.withColumn(
        "source_id", F.coalesce("_reg_source", F.concat(F.lit("kafka:"), F.col("topic")))
    ).drop("_reg_topic", "_reg_source")


def record_text(value: Column) -> Column:
    """Record value as a trimmed line (null value stays null)."""
    return trim_control(utf8_text(value))


def topic_lines(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Non-blank record values with their source: no numbering, copies kept."""
    with_source = with_topic_source(records, registry)
    return (
        with_source.select(
            "source_id", "topic", "partition", "offset",
            F.col("timestamp").alias("record_ts"),
            record_text(F.col("value")).alias("raw_line"),
        )
        .filter(F.col("raw_line").isNotNull() & (F.col("raw_line") != ""))
    )


def number_topic_lines(lines: DataFrame, base: Column | None = None) -> DataFrame:
    """Dense ``line_no`` per source in (partition, offset) order; copies once.

    Copies of a record (same topic, partition and offset) sort next to each other
    inside one block and all but the first are dropped in the same pass.
    """
    return dense_numbers(
        lines,
        keys=["source_id"],
        order=["partition", "offset", "topic"],
        blocks=[F.col("partition"), F.floor(F.col("offset") / OFFSET_BLOCK)],
        base=base,
        drop_repeats_of=["partition", "offset", "topic"],
    )


def distinct_records(records: DataFrame) -> DataFrame:
    """Topic records with redelivered copies removed (copies are equal rows)."""
    return records.dropDuplicates(["topic", "partition", "offset"])


def reader_options(registry: DataFrame) -> DataFrame:
    """Structured Streaming Kafka reader options of each Kafka source.

    ``startingOffsets`` ← starting_offsets (default latest), ``maxOffsetsPerTrigger``
    ← max_poll_records (500), ``minPartitions`` ← concurrency (1),
    ``kafka.security.protocol`` ← security_protocol (PLAINTEXT).
    """
    kafka = registry.filter(is_kafka_mode(F.col("mode")))
    return kafka.select(
        "source_id",
        F.col("location").alias("topic"),
        F.coalesce(F.lower(trim_control(F.col("starting_offsets"))),
                   F.lit(DEFAULT_STARTING_OFFSETS)).alias("starting_offsets"),
        F.coalesce(F.col("max_poll_records").cast("long"),
                   F.lit(DEFAULT_MAX_POLL_RECORDS).cast("long")).alias("max_offsets_per_trigger"),
        F.coalesce(F.col("concurrency"), F.lit(DEFAULT_CONCURRENCY)).cast("int").alias("min_partitions"),
        F.coalesce(F.upper(F.col("security_protocol")),
                   F.lit(DEFAULT_SECURITY_PROTOCOL)).alias("security_protocol"),
    )


def kafka_stream_options(row) -> dict[str, str]:
    """``spark.readStream.format('kafka')`` options for one ``reader_options`` row."""
    return {
        "subscribe": row["topic"],
        "startingOffsets": row["starting_offsets"],
        "maxOffsetsPerTrigger": str(row["max_offsets_per_trigger"]),
        "minPartitions": str(row["min_partitions"]),
        "kafka.security.protocol": row["security_protocol"],
    }
