"""lineyard: JSON-lines log ingest and search on Spark.

Landed Kafka records and file writes become entries (raw line, parse result,
cleaned document, dense line number per source), a narrow header field index
and term postings; jobs in :mod:`lineyard.jobs` answer filter requests, page
through matches, keep per-source state and profile the data.
"""
