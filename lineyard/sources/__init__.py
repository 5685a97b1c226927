"""Landed table schemas and readers; topic and file entries; the per-session store."""
