"""DuckDB SQL stating the results of the jobs computable from the landed tables
alone (the tables registered as views under their names)."""

from __future__ import annotations

from lineyard.jobs import ingest, search, state


def oracle_queries() -> dict[str, str]:
    return {
        "redelivered_records": ingest.REDELIVERED_RECORDS_SQL,
        "late_topic_records": ingest.LATE_TOPIC_RECORDS_SQL,
        "kafka_reader_options": ingest.KAFKA_READER_OPTIONS_SQL,
        "kafka_resume_positions": ingest.KAFKA_RESUME_POSITIONS_SQL,
        "detect_truncated_sources": ingest.DETECT_TRUNCATED_SOURCES_SQL,
        "apply_admin_actions": state.APPLY_ADMIN_ACTIONS_SQL,
        "revision_timeline": state.REVISION_TIMELINE_SQL,
        "pending_index_sources": state.PENDING_INDEX_SOURCES_SQL,
        "request_fingerprints": search.REQUEST_FINGERPRINTS_SQL,
        "normalize_filter_requests": search.NORMALIZE_FILTER_REQUESTS_SQL,
        "reuse_count_snapshots": search.REUSE_COUNT_SNAPSHOTS_SQL,
        "stale_count_snapshots": search.STALE_COUNT_SNAPSHOTS_SQL,
        "source_stats": state.SOURCE_STATS_SQL,
        "ingest_size_display": state.INGEST_SIZE_DISPLAY_SQL,
        "admin_state": state.ADMIN_STATE_SQL,
    }
