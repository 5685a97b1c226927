"""Column expressions (text, timestamps, display) and the per-document JSON helper."""
