"""Ingest jobs: entries from topics and files, file layout, passes, resumption."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineyard.functions.documents import analyze_documents
from lineyard.functions.text import trim_control
from lineyard.operators.numbering import blocked_running_extreme
from lineyard.plans import resume
from lineyard.plans.catch_up import catch_up
from lineyard.plans.commanded import ingest_commanded
from lineyard.plans.passes import plan_passes
from lineyard.plans.table_set import TableSet
from lineyard.session import new_shared_path
from lineyard.sources import files, topics
from lineyard.sources.entries import LogStore
from lineyard.sources.tables import read_table

def ingest_topic_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All topic records as entries of their sources, with dense line numbers.

    The entries are the session's store of the folder: built once here and read
    by every later job, as the written entries table would be.
    """
    return LogStore.of(spark, tables_dir).topic_entries().select(
        "source_id", "line_no", "partition", "offset", "raw_line", "is_parsed", "parse_error",
        "cleaned_json")


def ingest_file_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All kept file lines as entries, unterminated tails held back.

    Like the topic entries, these are the session store's entries of the folder.
    """
    return LogStore.of(spark, tables_dir).file_entries().select(
        "source_id", "line_no", "byte_start", "raw_line", "is_parsed", "parse_error", "cleaned_json")


def split_file_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every physical line of each file's kept content with its byte span."""
    lines = LogStore.of(spark, tables_dir).file_lines()
    return lines.select("source_path", "line_index", "byte_start", "byte_end", "has_cr", "is_blank",
                        "terminated")


def held_back_tails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose content ends in an unterminated line."""
    lines = LogStore.of(spark, tables_dir).file_lines()
    return lines.filter(~F.col("terminated")).select(
        "source_path", F.col("byte_start").alias("tail_start"),
        (F.col("byte_end") - F.col("byte_start")).alias("tail_bytes"))


def plan_ingest_passes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounded passes a tailing reader takes through each file."""
    store = LogStore.of(spark, tables_dir)
    return plan_passes(store.file_lines(), store.table("source_registry"))


def detect_truncated_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File sources whose content shrank below the stored ingest offset."""
    store = LogStore.of(spark, tables_dir)
    state = resume.file_state(store.table("file_appends"), store.table("ingest_checkpoints"))
    return state.filter(F.col("byte_offset") > F.col("size")).select(
        "source_path", F.col("byte_offset").alias("stored_offset"),
        F.col("size").alias("current_size"), "stored_line_no")


def resume_file_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New entries of each file from its stored offset (byte 0 after a shrink)."""
    store = LogStore.of(spark, tables_dir)
    cut = resume.new_file_lines(store.file_lines(), store.table("file_appends"), store.table("ingest_checkpoints"))
    numbered = files.number_file_lines(cut, base=F.col("_base"))
    shaped = numbered.select(F.col("source_path").alias("source_id"), "line_no", "byte_start",
                             "raw_line", "restarted")
    return analyze_documents(shaped).select(
        "source_id", "line_no", "byte_start", "raw_line", "is_parsed", "restarted")


def _kafka_topics(store: LogStore) -> DataFrame:
    return topics.kafka_sources(store.table("source_registry"))


def resume_topic_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries of records after the committed positions, numbered after the checkpoint."""
    store = LogStore.of(spark, tables_dir)
    numbered = resume.new_topic_lines(store.table("topic_records"), store.table("source_registry"),
                                      store.table("consumer_offsets"), store.table("ingest_checkpoints"))
    shaped = numbered.select("source_id", "line_no", "partition", "offset", "raw_line")
    return analyze_documents(shaped).select(
        "source_id", "line_no", "partition", "offset", "raw_line", "is_parsed")


def publish_ingest_passes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take every file and topic from its stored position to its end, publish entries,
    index rows and state together, and return the state after each pass."""
    store = LogStore.of(spark, tables_dir)
    return catch_up(TableSet(spark, new_shared_path(spark, "tables")), store.file_lines(),
                    *map(store.table, ("file_appends", "topic_records", "source_registry", "ingest_checkpoints",
                                       "consumer_offsets")))


def ingest_under_admin_commands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries that remain readable when pauses and restarts act on what had arrived by then."""
    store = LogStore.of(spark, tables_dir)
    return ingest_commanded(
        TableSet(spark, new_shared_path(spark, "tables")),
        *map(store.table, ("file_appends", "topic_records", "source_registry", "admin_actions"))).select(
        "source_id", "line_no", "raw_line", "is_parsed")


def kafka_reader_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream reader options of every registered Kafka source."""
    return topics.reader_options(read_table(spark, tables_dir, "source_registry"))


def kafka_resume_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: where a restarted consumer resumes and what lies ahead."""
    store = LogStore.of(spark, tables_dir)
    kafka = _kafka_topics(store).select(
        "topic", (F.lower(trim_control(F.col("starting_offsets"))) == "earliest").alias("_earliest"))
    offsets = store.table("topic_records").select("topic", "partition", "offset").distinct()
    present = offsets.join(kafka, "topic", "left_semi")
    bounds = present.groupBy("topic", "partition").agg(
        F.min("offset").alias("_min"), F.max("offset").alias("_max"))
    starts = bounds.join(kafka, "topic").join(
        resume.committed_positions(store.table("consumer_offsets")), ["topic", "partition"], "left").select(
        "topic", "partition",
        F.coalesce("committed_offset",
                   F.when(F.coalesce("_earliest", F.lit(False)), F.col("_min")).otherwise(F.col("_max") + 1))
        .cast("long").alias("start_offset"),
        F.col("committed_offset").isNotNull().alias("committed"),
    )
    behind = present.join(starts, ["topic", "partition"]).groupBy("topic", "partition").agg(
        F.count_if(F.col("offset") >= F.col("start_offset")).alias("records_behind"))
    return starts.join(behind, ["topic", "partition"]).select(
        "topic", "partition", "start_offset", "records_behind", "committed")


def redelivered_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic records landed more than once, with their number of copies."""
    records = read_table(spark, tables_dir, "topic_records")
    return records.groupBy("topic", "partition", "offset").agg(F.count(F.lit(1)).alias("copies")) \
        .filter(F.col("copies") > 1)


def late_topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records older than some record at a smaller offset of the same partition.

    Copies of a record share offset and time, so they cannot make each other
    late; they are folded only in the (small) result instead of shuffling every
    record once more to drop them first.
    """
    records = read_table(spark, tables_dir, "topic_records").select("topic", "partition", "offset", "timestamp")
    prior = blocked_running_extreme(
        records, keys=["topic", "partition"], order=["offset"],
        blocks=[F.floor(F.col("offset") / topics.OFFSET_BLOCK)],
        value=F.col("timestamp"), out="_prior_max", inclusive=False,
    )
    late = prior.filter(F.col("_prior_max") > F.col("timestamp"))
    seconds = (F.unix_micros("_prior_max") - F.unix_micros("timestamp")) / 1e6
    return late.select("topic", "partition", "offset", "timestamp", seconds.alias("lateness_seconds")) \
        .dropDuplicates(["topic", "partition", "offset"])


_BAD_SCHEMA = pa.schema([("topic", pa.string()), ("partition", pa.int32()), ("offset", pa.int64()),
                         ("value_bytes", pa.int64()), ("first_bad_byte", pa.int64())])


def _first_bad_batches(batches):
    for batch in batches:
        firsts = []
        for value in batch.column("value").to_pylist():
            try:
                value.decode("utf-8")
                firsts.append(None)
            except UnicodeDecodeError as exc:
                firsts.append(exc.start)
        yield pa.RecordBatch.from_arrays(
            [batch.column("topic"), batch.column("partition"), batch.column("offset"),
             batch.column("value_bytes"), pa.array(firsts, pa.int64())], schema=_BAD_SCHEMA)


def invalid_utf8_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose value is not valid UTF-8, with the first bad byte position.

    Validity is checked in the JVM; only the invalid values go through Python to
    locate the first bad sequence.
    """
    records = read_table(spark, tables_dir, "topic_records")
    bad = records.filter(F.col("value").isNotNull() & ~F.is_valid_utf8(F.col("value").cast("string")))
    shaped = topics.distinct_records(bad).select("topic", "partition", "offset", "value",
                        F.octet_length("value").cast("long").alias("value_bytes"))
    return shaped.mapInArrow(_first_bad_batches,
                             "topic string, partition int, offset long, value_bytes long, first_bad_byte long")


def checkpoint_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored file checkpoints checked against a recount up to their offsets."""
    store = LogStore.of(spark, tables_dir)
    ckpt = store.table("ingest_checkpoints")
    sizes = files.content_sizes(store.table("file_appends"))
    sources = ckpt.join(sizes, ckpt["source_id"] == sizes["source_path"]) \
        .filter(F.col("byte_offset") <= F.col("size"))
    offsets = sources.select("source_path", "byte_offset")
    entries = store.file_entries().select(F.col("source_id").alias("source_path"), "byte_start", "raw_line",
                                          "is_parsed")
    lines = store.file_lines().select("source_path", "byte_end")
    with_end = entries.join(store.file_lines().select("source_path", "byte_start", "byte_end"),
                            ["source_path", "byte_start"])
    before = with_end.join(offsets, "source_path").filter(F.col("byte_end") < F.col("byte_offset"))
    recount = before.groupBy("source_path").agg(
        F.count(F.lit(1)).alias("recount_lines"),
        F.count_if("is_parsed").alias("recount_parsed"),
        F.count_if(~F.col("is_parsed")).alias("recount_errors"))
    boundary = lines.join(offsets, "source_path").filter(F.col("byte_end") + 1 == F.col("byte_offset")) \
        .select("source_path").distinct().withColumn("_on_line_end", F.lit(True))
    out = sources.join(recount, "source_path", "left").join(boundary, "source_path", "left")
    on_boundary = (F.col("byte_offset") == 0) | F.coalesce("_on_line_end", F.lit(False))
    r_lines = F.coalesce("recount_lines", F.lit(0))
    r_parsed = F.coalesce("recount_parsed", F.lit(0))
    r_errors = F.coalesce("recount_errors", F.lit(0))
    drift = (r_lines != F.col("line_no")) | (r_parsed != F.col("parsed_count")) | \
        (r_errors != F.col("error_count")) | ~on_boundary
    return out.select(
        "source_id", r_lines.cast("long").alias("recount_lines"), r_parsed.cast("long").alias("recount_parsed"),
        r_errors.cast("long").alias("recount_errors"), on_boundary.alias("offset_on_boundary"),
        drift.alias("drift"))



# DuckDB statements of the same results, read straight from the landed tables.
REDELIVERED_RECORDS_SQL = """
SELECT topic, "partition", "offset", count(*) AS copies
FROM topic_records GROUP BY 1, 2, 3 HAVING count(*) > 1
"""

LATE_TOPIC_RECORDS_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM topic_records),
p AS (
  SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM r)
SELECT topic, "partition", "offset", "timestamp",
       (epoch_us(prior_max) - epoch_us("timestamp")) / 1e6 AS lateness_seconds
FROM p WHERE prior_max > "timestamp"
"""

KAFKA_READER_OPTIONS_SQL = """
SELECT source_id, location AS topic,
       coalesce(lower(regexp_replace(starting_offsets, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')), 'latest')
         AS starting_offsets,
       coalesce(CAST(max_poll_records AS BIGINT), 500) AS max_offsets_per_trigger,
       CAST(coalesce(concurrency, 1) AS INTEGER) AS min_partitions,
       coalesce(upper(security_protocol), 'PLAINTEXT') AS security_protocol
FROM source_registry
WHERE lower(regexp_replace(mode, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) = 'kafka'
"""

KAFKA_RESUME_POSITIONS_SQL = """
WITH k AS (
  SELECT location AS topic,
         lower(regexp_replace(starting_offsets, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) = 'earliest' AS earliest
  FROM source_registry
  WHERE lower(regexp_replace(mode, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) = 'kafka'
  QUALIFY row_number() OVER (PARTITION BY location ORDER BY registered_at, source_id) = 1),
o AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_records WHERE topic IN (SELECT topic FROM k)),
c AS (SELECT topic, "partition", max(committed_offset) AS committed_offset FROM consumer_offsets GROUP BY 1, 2),
s AS (
  SELECT o.topic, o."partition",
         coalesce(c.committed_offset, CASE WHEN coalesce(k.earliest, false) THEN min(o."offset")
                                           ELSE max(o."offset") + 1 END) AS start_offset,
         c.committed_offset IS NOT NULL AS committed
  FROM o JOIN k USING (topic) LEFT JOIN c USING (topic, "partition")
  GROUP BY o.topic, o."partition", c.committed_offset, k.earliest)
SELECT s.topic, s."partition", s.start_offset,
       (SELECT count(*) FROM o WHERE o.topic = s.topic AND o."partition" = s."partition"
                                 AND o."offset" >= s.start_offset) AS records_behind,
       s.committed
FROM s
"""

DETECT_TRUNCATED_SOURCES_SQL = """
WITH w AS (SELECT DISTINCT source_path, write_seq, kind, data FROM file_appends),
t AS (SELECT source_path, max(write_seq) AS last_truncate FROM w WHERE kind = 'truncate' GROUP BY 1),
s AS (
  SELECT p.source_path,
         coalesce(sum(octet_length(w.data)) FILTER (WHERE w.kind = 'append'
                  AND (t.last_truncate IS NULL OR w.write_seq > t.last_truncate)), 0) AS size
  FROM (SELECT DISTINCT source_path FROM w) p JOIN w USING (source_path) LEFT JOIN t USING (source_path)
  GROUP BY p.source_path)
SELECT s.source_path, c.byte_offset AS stored_offset, s.size AS current_size, c.line_no AS stored_line_no
FROM s JOIN ingest_checkpoints c ON c.source_id = s.source_path
WHERE c.byte_offset > s.size
"""
