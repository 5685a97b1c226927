"""Multi-step plans: ingest passes, the resumable file tail, admin replay, table writers."""
