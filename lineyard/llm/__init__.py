"""Operators of a training-data pipeline: search, packing, scoring, archives,
near-duplicates, repeated passages, tokens and secrets, each a Spark job."""
