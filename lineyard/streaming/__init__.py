"""Structured Streaming queries over landed records and file writes."""
