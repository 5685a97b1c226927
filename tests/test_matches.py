"""Hourly matches of stored filters against a recomputation, and over a restart."""

from collections import Counter

import pytest

import brute
from lineyard.sources.tables import COUNT_REQUESTS, read_table
from lineyard.streaming.matches import StoredFilters, hourly_matches


def recomputed(t):
    sources = brute.by_source(brute.topic_entries(t))
    out = Counter()
    for source, (op, filters) in _keys(t):
        for e in brute.answer(sources.get(source, []), op, filters) or []:
            hour = e["record_ts"].replace(minute=0, second=0, microsecond=0, tzinfo=None)
            out[source, brute.fingerprint(op, filters), hour] += 1
    return dict(out)


def _keys(t):
    keys = {}
    for r in t["count_requests"]:
        if r["kind"] == "count":
            op, filters = brute.normalize(r)
            keys[r["source_id"], brute.fingerprint(op, filters)] = r["source_id"], (op, filters)
    return keys.values()


def counts(df):
    return {(r.source_id, r.request_hash, r.hour_start.replace(tzinfo=None)): r.match_count for r in df.collect()}


def test_hits_are_gathered_by_64_offsets(spark):
    requests = spark.createDataFrame([], COUNT_REQUESTS)
    hits = spark.createDataFrame([], "source_id string, topic string, partition int, offset long, hour_start timestamp, "
                                     "spec_id string, name string, needed int")
    hits = hits.union(spark.range(9).selectExpr("'s'", "'t'", "0", "id", "timestamp'2026-01-01'", "'x'", "'n'", "1"))
    plan = hourly_matches(hits, StoredFilters(requests))._jdf.queryExecution().executedPlan().toString()
    shuffled = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffled and not any("offset#" in line for line in shuffled)
