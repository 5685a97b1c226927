"""Per-source state: counters, stats, checkpoints, revisions, snapshots, admin."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lineyard.functions.display import size_text
from lineyard.functions.text import is_kafka_mode
from lineyard.operators import filters as flt
from lineyard.plans.admin import RESTARTS, recognised, replay_commands
from lineyard.plans.table_set import TableSet
from lineyard.session import new_shared_path
from lineyard.sources import files
from lineyard.sources.entries import LogStore, field_index

DESTRUCTIVE_ACTIONS = RESTARTS


def _counters(entries: DataFrame) -> DataFrame:
    return entries.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("total_count"),
        F.count_if("is_parsed").alias("parsed_count"),
        F.count_if(~F.col("is_parsed")).alias("error_count"),
        F.max("line_no").alias("max_line_no"),
    )


def source_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries, parsed entries and parse errors per source."""
    return _counters(LogStore.of(spark, tables_dir).entries()).select(
        "source_id", "total_count", "parsed_count", "error_count")


def last_line_per_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest line number and newest input time per source."""
    store = LogStore.of(spark, tables_dir)
    topic = store.topic_entries().groupBy("source_id").agg(
        F.max("line_no").alias("max_line_no"), F.max("record_ts").alias("last_input_at"))
    file_max = store.file_entries().groupBy("source_id").agg(F.max("line_no").alias("max_line_no"))
    written = files.content_sizes(store.table("file_appends")).select(
        F.col("source_path").alias("source_id"), F.col("last_written_at").alias("last_input_at"))
    return topic.unionByName(file_max.join(written, "source_id", "left"))


def _admin(store: LogStore) -> DataFrame:
    """Recognised admin actions with the action word normalised."""
    return recognised(store.table("admin_actions"))


def _control_state(store: LogStore) -> DataFrame:
    actions = _admin(store)
    order = F.struct("requested_at", "action_id")
    toggles = F.when(F.col("action").isin("pause", "resume"), F.struct(order.alias("o"), F.col("action").alias("a")))
    return actions.groupBy("source_id").agg(
        F.coalesce(F.max(toggles)["a"] == "pause", F.lit(False)).alias("paused"),
        F.count_if(F.col("action").isin(*DESTRUCTIVE_ACTIONS)).alias("destructive_actions"),
        F.max_by("action", order).alias("last_action"),
        F.max_by("requested_at", order).alias("last_action_at"),
    )


def apply_admin_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Control state of each source after replaying its operator commands."""
    return _control_state(LogStore.of(spark, tables_dir))


def admin_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ingest state every source ends in after its operator commands."""
    store = LogStore.of(spark, tables_dir)
    return replay_commands(store.table("ingest_checkpoints"), store.table("admin_actions"),
                           files.content_sizes(store.table("file_appends")))


def revision_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revisions and status after each recognised admin action."""
    store = LogStore.of(spark, tables_dir)
    ckpt = store.table("ingest_checkpoints").select("source_id", "source_revision", "indexed_revision")
    actions = _admin(store).join(ckpt, "source_id", "left")
    upto = Window.partitionBy("source_id").orderBy("requested_at", "action_id") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    raised = F.sum(F.col("action").isin(*DESTRUCTIVE_ACTIONS).cast("long")).over(upto)
    out = actions.withColumn("_raised", raised)
    source_rev = F.coalesce("source_revision", F.lit(0)) + F.col("_raised")
    indexed_rev = F.when(F.col("_raised") > 0, source_rev).otherwise(F.coalesce("indexed_revision", F.lit(0)))
    return out.select(
        "action_id", "source_id", "action", source_rev.cast("long").alias("source_revision"),
        indexed_rev.cast("long").alias("indexed_revision"),
        F.when(indexed_rev < source_rev, "building").otherwise("ready").alias("ingest_status"),
    )


def source_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored counters, search status, byte progress and exact-count availability."""
    store = LogStore.of(spark, tables_dir)
    ckpt = store.table("ingest_checkpoints")
    kafka = store.table("source_registry").filter(is_kafka_mode(F.col("mode"))) \
        .select("source_id").distinct().withColumn("_kafka", F.lit(True))
    sizes = files.content_sizes(store.table("file_appends")).select(
        F.col("source_path").alias("source_id"), F.col("size").alias("_size"))
    control = _control_state(store).select("source_id", "paused")
    out = ckpt.join(kafka, "source_id", "left").join(sizes, "source_id", "left") \
        .join(control, "source_id", "left")
    is_kafka = F.coalesce("_kafka", F.lit(False))
    target = F.when(is_kafka, F.lit(None)).otherwise(F.col("_size"))
    ingested = F.when(is_kafka, F.lit(None)).otherwise(F.col("byte_offset"))
    paused = F.coalesce("paused", F.lit(False))
    return out.select(
        "source_id", "total_count", "parsed_count", "error_count", "last_ingested_at", "source_revision",
        F.when(F.col("indexed_revision") < F.col("source_revision"), "building").otherwise("ready")
        .alias("search_status"),
        ingested.cast("long").alias("ingested_bytes"), target.cast("long").alias("target_bytes"),
        paused.alias("paused"),
        (paused | target.isNull() | (ingested >= target)).alias("exact_count_available"),
    )


def pending_index_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sources whose index lags their revision, oldest ingest first.

    The checkpoint table holds one row per source, so the queue is ranked with
    a window over that small table.
    """
    ckpt = LogStore.of(spark, tables_dir).table("ingest_checkpoints")
    pending = ckpt.filter(F.col("indexed_revision") < F.col("source_revision"))
    pos = F.row_number().over(Window.orderBy(F.asc_nulls_last("last_ingested_at"), "source_id"))
    return pending.select(
        "source_id", pos.cast("long").alias("queue_pos"), "last_ingested_at",
        (F.col("source_revision") - F.col("indexed_revision")).alias("lag"))


def ingest_size_display(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingested and target byte sizes of file sources as MB or GB text."""
    store = LogStore.of(spark, tables_dir)
    ckpt = store.table("ingest_checkpoints")
    sizes = files.content_sizes(store.table("file_appends"))
    out = ckpt.join(sizes, ckpt["source_id"] == sizes["source_path"]) \
        .filter((F.col("byte_offset") >= 0) & (F.col("size") >= 0))
    return out.select(
        "source_id",
        size_text(F.col("byte_offset"), F.col("size")).alias("current_value"),
        size_text(F.col("size"), F.col("size")).alias("target_value"),
        (F.col("byte_offset") == F.col("size")).alias("matches"),
    )


def _count_fingerprints(store: LogStore) -> DataFrame:
    """(source_id, request_hash, has_filters) of count requests."""
    req = flt.normalized_requests(store.table("count_requests")).filter(F.col("kind") == "count")
    return req.select("request_id", "source_id", "request_hash", (F.size("effective") > 0).alias("has_filters"))


def _snapshots(store: LogStore) -> DataFrame:
    return store.table("count_snapshots").dropDuplicates(["source_id", "request_hash"])


def reuse_count_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per requested fingerprint: reuse the stored count or compute it again."""
    store = LogStore.of(spark, tables_dir)
    keys = _count_fingerprints(store).filter("has_filters").groupBy("source_id", "request_hash").agg(
        F.count(F.lit(1)).alias("requests"))
    ckpt = store.table("ingest_checkpoints").select("source_id", F.col("source_revision").alias("_rev"))
    snaps = _snapshots(store).select("source_id", "request_hash", "status", "computed_revision", "match_count")
    out = keys.join(ckpt, "source_id", "left").join(snaps, ["source_id", "request_hash"], "left")
    current = F.coalesce("_rev", F.lit(0))
    reuse = F.coalesce((F.col("status") == "ready") & (F.col("computed_revision") == current), F.lit(False))
    return out.select(
        "source_id", "request_hash", current.cast("long").alias("current_revision"),
        F.when(reuse, "reuse").otherwise("compute").alias("decision"),
        F.when(reuse, F.col("match_count")).cast("long").alias("stored_count"),
        "requests",
    )


def stale_count_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored count snapshots that can no longer be served, with the reason."""
    store = LogStore.of(spark, tables_dir)
    ckpt = store.table("ingest_checkpoints").select("source_id", F.col("source_revision").alias("_rev"))
    asked = _count_fingerprints(store).select("source_id", "request_hash").distinct() \
        .withColumn("_asked", F.lit(True))
    out = _snapshots(store).join(ckpt, "source_id", "left").join(asked, ["source_id", "request_hash"], "left")
    reason = (
        F.when(F.col("_rev").isNull(), "no_source")
        .when(F.col("status") != "ready", "pending")
        .when(F.col("computed_revision").isNull() | (F.col("computed_revision") < F.col("_rev")), "old_revision")
    )
    return out.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(
        "source_id", "request_hash", "reason", F.coalesce("_asked", F.lit(False)).alias("requested"))


def refresh_ingest_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-source state recomputed from entries and merged into the checkpoints."""
    store = LogStore.of(spark, tables_dir)
    counted = _counters(store.entries())
    ends = store.file_lines().filter("terminated").groupBy(F.col("source_path").alias("source_id")).agg(
        (F.max("byte_end") + 1).alias("_end"))
    ckpt = store.table("ingest_checkpoints")
    merged = counted.join(ckpt.select(
        "source_id", F.col("total_count").alias("_t"), F.col("parsed_count").alias("_p"),
        F.col("error_count").alias("_e"), F.col("line_no").alias("_l"),
        F.col("source_revision").alias("_sr"), F.col("indexed_revision").alias("_ir"),
    ), "source_id", "full").join(ends, "source_id", "left")
    file_paths = store.table("file_appends").select(F.col("source_path").alias("source_id")).distinct() \
        .withColumn("_is_file", F.lit(True))
    merged = merged.join(file_paths, "source_id", "left")
    total = F.coalesce("total_count", F.lit(0))
    parsed = F.coalesce("parsed_count", F.lit(0))
    errors = F.coalesce("error_count", F.lit(0))
    line_no = F.coalesce("max_line_no", F.lit(0))
    stored = F.col("_sr").isNotNull()
    changed = (total != F.col("_t")) | (parsed != F.col("_p")) | (errors != F.col("_e")) | (line_no != F.col("_l"))
    source_rev = F.when(stored & changed, F.col("_sr") + 1).when(stored, F.col("_sr")) \
        .otherwise(F.when(total > 0, 1).otherwise(0))
    indexed_rev = F.when(stored & changed, F.col("_sr") + 1).when(stored, F.col("_ir")).otherwise(0)
    offset = F.when(F.col("_is_file"), F.coalesce("_end", F.lit(0))).otherwise(F.lit(0))
    return merged.select(
        "source_id", offset.cast("long").alias("byte_offset"), line_no.cast("long").alias("line_no"),
        total.cast("long").alias("total_count"), parsed.cast("long").alias("parsed_count"),
        errors.cast("long").alias("error_count"), source_rev.cast("long").alias("source_revision"),
        indexed_rev.cast("long").alias("indexed_revision"),
        F.when(indexed_rev < source_rev, "building").otherwise("ready").alias("ingest_status"),
    )


def rebuild_pending_indexes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the field index of lagging sources and report their new state."""
    store = LogStore.of(spark, tables_dir)
    tables = TableSet(spark, new_shared_path(spark, "rebuild"))
    change = tables.change()
    change.replace("ingest_state", store.table("ingest_checkpoints"))
    change.commit()
    rebuilt = reindex_pending(tables, store.entries()).filter("rebuilt")
    rows = tables.read("field_index").groupBy("source_id").agg(F.count(F.lit(1)).alias("index_rows"))
    return rebuilt.join(rows, "source_id", "left").select(
        "source_id", F.coalesce("index_rows", F.lit(0)).cast("long").alias("index_rows"),
        "source_revision", "indexed_revision", "ingest_status")


def source_revision_after_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the state, rebuild the indexes that lag behind it, and report each source's revisions.

    The refreshed state is published before the rebuild reads it; the rebuilt index rows
    and the state that names them follow in one change.
    """
    store = LogStore.of(spark, tables_dir)
    tables = TableSet(spark, new_shared_path(spark, "tables"))
    change = tables.change()
    change.replace("ingest_state", refresh_ingest_state(spark, tables_dir))
    change.commit()
    return reindex_pending(tables, store.entries()).select(
        "source_id", "source_revision", "indexed_revision", "ingest_status", "rebuilt")


def reindex_pending(tables: TableSet, entries: DataFrame) -> DataFrame:
    """Replace the index rows of sources whose index lags their revision; the state after it, with ``rebuilt``."""
    state = tables.read("ingest_state")
    lags = F.col("indexed_revision") < F.col("source_revision")
    pending = state.filter(lags).select("source_id")
    change = tables.change()
    change.empty(pending, "field_index")
    change.add("field_index", field_index(entries.join(pending, "source_id", "left_semi")),
               sort=("source_id", "field_key", "line_no"))
    after = change.replace("ingest_state", state.withColumn("rebuilt", lags).withColumn(
        "indexed_revision", F.greatest("indexed_revision", "source_revision")).withColumn("ingest_status", F.lit("ready")))
    change.commit()
    return after


# DuckDB statements of the same results, read straight from the landed tables.
APPLY_ADMIN_ACTIONS_SQL = """
WITH a AS (
  SELECT source_id, action_id, requested_at,
         lower(regexp_replace(action, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) AS action
  FROM admin_actions)
SELECT source_id,
       coalesce(arg_max(action, (requested_at, action_id)) FILTER (WHERE action IN ('pause', 'resume')) = 'pause',
                false) AS paused,
       count(*) FILTER (WHERE action IN ('reset', 'reload', 'delete')) AS destructive_actions,
       arg_max(action, (requested_at, action_id)) AS last_action,
       arg_max(requested_at, (requested_at, action_id)) AS last_action_at
FROM a WHERE action IN ('pause', 'resume', 'reset', 'reload', 'delete')
GROUP BY source_id
"""

REVISION_TIMELINE_SQL = """
WITH a AS (
  SELECT source_id, action_id, requested_at,
         lower(regexp_replace(action, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) AS action
  FROM admin_actions),
r AS (
  SELECT a.*, coalesce(c.source_revision, 0) AS sr, coalesce(c.indexed_revision, 0) AS ir,
         sum(CASE WHEN a.action IN ('reset', 'reload', 'delete') THEN 1 ELSE 0 END)
           OVER (PARTITION BY a.source_id ORDER BY a.requested_at, a.action_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS raised
  FROM a LEFT JOIN ingest_checkpoints c USING (source_id)
  WHERE a.action IN ('pause', 'resume', 'reset', 'reload', 'delete'))
SELECT action_id, source_id, action, sr + raised AS source_revision,
       CASE WHEN raised > 0 THEN sr + raised ELSE ir END AS indexed_revision,
       CASE WHEN (CASE WHEN raised > 0 THEN sr + raised ELSE ir END) < sr + raised
            THEN 'building' ELSE 'ready' END AS ingest_status
FROM r
"""

PENDING_INDEX_SOURCES_SQL = """
SELECT source_id,
       row_number() OVER (ORDER BY last_ingested_at ASC NULLS LAST, source_id) AS queue_pos,
       last_ingested_at, source_revision - indexed_revision AS lag
FROM ingest_checkpoints WHERE indexed_revision < source_revision
"""

# Kept content size of every file that has writes, and whether each source is
# paused after its commands (shared by the two statements below).
SIZES_AND_PAUSES_CTE = """
WITH w AS (SELECT DISTINCT source_path, write_seq, kind, data FROM file_appends),
t AS (SELECT source_path, max(write_seq) AS last_truncate FROM w WHERE kind = 'truncate' GROUP BY 1),
sizes AS (
  SELECT w.source_path,
         coalesce(sum(octet_length(w.data)) FILTER (WHERE w.kind = 'append'
                  AND (t.last_truncate IS NULL OR w.write_seq > t.last_truncate)), 0) AS size
  FROM w LEFT JOIN t USING (source_path)
  GROUP BY w.source_path),
a AS (
  SELECT source_id, action_id, requested_at,
         lower(regexp_replace(action, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) AS action
  FROM admin_actions),
pauses AS (
  SELECT source_id, arg_max(action, (requested_at, action_id)) = 'pause' AS paused
  FROM a WHERE action IN ('pause', 'resume') GROUP BY source_id),
kafka AS (
  SELECT DISTINCT source_id FROM source_registry
  WHERE lower(regexp_replace(mode, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) = 'kafka')
"""

SOURCE_STATS_SQL = SIZES_AND_PAUSES_CTE + """
SELECT c.source_id, c.total_count, c.parsed_count, c.error_count, c.last_ingested_at, c.source_revision,
       CASE WHEN c.indexed_revision < c.source_revision THEN 'building' ELSE 'ready' END AS search_status,
       CASE WHEN k.source_id IS NULL THEN c.byte_offset END AS ingested_bytes,
       CASE WHEN k.source_id IS NULL THEN z.size END AS target_bytes,
       coalesce(p.paused, false) AS paused,
       coalesce(p.paused, false)
         OR (CASE WHEN k.source_id IS NULL THEN z.size END) IS NULL
         OR c.byte_offset >= z.size AS exact_count_available
FROM ingest_checkpoints c
LEFT JOIN kafka k USING (source_id)
LEFT JOIN sizes z ON z.source_path = c.source_id
LEFT JOIN pauses p USING (source_id)
"""

INGEST_SIZE_DISPLAY_SQL = SIZES_AND_PAUSES_CTE + """
SELECT c.source_id,
       CASE WHEN z.size >= 1000000000
            THEN CAST(round(CAST(c.byte_offset AS DECIMAL(38, 0)) / 1000000000, 2) AS DECIMAL(38, 2))::VARCHAR || ' GB'
            ELSE CAST(round(CAST(c.byte_offset AS DECIMAL(38, 0)) / 1000000, 0) AS DECIMAL(38, 0))::VARCHAR || ' MB'
       END AS current_value,
       CASE WHEN z.size >= 1000000000
            THEN CAST(round(CAST(z.size AS DECIMAL(38, 0)) / 1000000000, 2) AS DECIMAL(38, 2))::VARCHAR || ' GB'
            ELSE CAST(round(CAST(z.size AS DECIMAL(38, 0)) / 1000000, 0) AS DECIMAL(38, 0))::VARCHAR || ' MB'
       END AS target_value,
       c.byte_offset = z.size AS matches
FROM ingest_checkpoints c JOIN sizes z ON z.source_path = c.source_id
WHERE c.byte_offset >= 0 AND z.size >= 0
"""

ADMIN_STATE_SQL = SIZES_AND_PAUSES_CTE.rstrip() + """,
per AS (
  SELECT source_id,
         count(*) FILTER (WHERE action IN ('reset', 'reload', 'delete')) AS restarts,
         arg_max(action, (requested_at, action_id)) FILTER (WHERE action IN ('reset', 'reload', 'delete'))
           AS last_restart
  FROM a WHERE action IN ('pause', 'resume', 'reset', 'reload', 'delete') GROUP BY source_id)
SELECT source_id,
       CASE WHEN coalesce(p.restarts, 0) = 0 THEN coalesce(c.byte_offset, 0)
            WHEN p.last_restart = 'reload' THEN 0 ELSE coalesce(z.size, 0) END AS byte_offset,
       CASE WHEN coalesce(p.restarts, 0) > 0 THEN 0 ELSE coalesce(c.line_no, 0) END AS line_no,
       CASE WHEN coalesce(p.restarts, 0) > 0 THEN NULL ELSE c.last_ingested_at END AS last_ingested_at,
       CASE WHEN coalesce(p.restarts, 0) > 0 THEN 0 ELSE coalesce(c.total_count, 0) END AS total_count,
       CASE WHEN coalesce(p.restarts, 0) > 0 THEN 0 ELSE coalesce(c.parsed_count, 0) END AS parsed_count,
       CASE WHEN coalesce(p.restarts, 0) > 0 THEN 0 ELSE coalesce(c.error_count, 0) END AS error_count,
       coalesce(c.source_revision, 0) + coalesce(p.restarts, 0) AS source_revision,
       CASE WHEN coalesce(p.restarts, 0) > 0 THEN coalesce(c.source_revision, 0) + p.restarts
            ELSE coalesce(c.indexed_revision, 0) END AS indexed_revision,
       CASE WHEN (CASE WHEN coalesce(p.restarts, 0) > 0 THEN coalesce(c.source_revision, 0) + p.restarts
                       ELSE coalesce(c.indexed_revision, 0) END)
                 < coalesce(c.source_revision, 0) + coalesce(p.restarts, 0)
            THEN 'building' ELSE 'ready' END AS ingest_status,
       coalesce(q.paused, false) AS paused
FROM ingest_checkpoints c
FULL JOIN per p USING (source_id)
LEFT JOIN sizes z ON z.source_path = source_id
LEFT JOIN pauses q USING (source_id)
"""
