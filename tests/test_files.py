"""File layout, passes, resumption and checkpoint checks against recomputation."""

import datetime as dt

import pytest

import brute
from paths import data_dir
from lineyard.jobs import ingest


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request):
    folder = data_dir(request.param)
    return folder, brute.load(folder)


def test_split_and_tails(spark, case):
    folder, t = case
    kept = brute.kept_content(t["file_appends"])
    want, tails = [], []
    for path, content in kept.items():
        for i, start, end, term, part in brute.physical_lines(content):
            has_cr = term and part.endswith(b"\r")
            body = part[:-1] if has_cr else part
            want.append((path, i, start, end, has_cr, not brute.trim(body.decode("utf-8", "replace")), term))
            if not term:
                tails.append((path, start, end - start))
    got = sorted(tuple(r) for r in ingest.split_file_lines(spark, folder).collect())
    assert got == sorted(want)
    assert sorted(tuple(r) for r in ingest.held_back_tails(spark, folder).collect()) == sorted(tails)


def test_passes(spark, case):
    folder, t = case
    cap = brute.caps(t["source_registry"])
    want = []
    for path, content in brute.kept_content(t["file_appends"]).items():
        c = cap.get(path, 3_145_728)
        if c > 0:
            want += [(path,) + p for p in brute.passes(content, c)]
    got = sorted(tuple(r) for r in ingest.plan_ingest_passes(spark, folder).collect())
    assert got == sorted(want)


def test_resume_files(spark, case):
    folder, t = case
    kept = brute.kept_content(t["file_appends"])
    ckpt = {r["source_id"]: r for r in t["ingest_checkpoints"]}
    paths = {r["source_path"] for r in t["file_appends"]}
    want, truncated = [], []
    for path in paths:
        content = kept.get(path, b"")
        c = ckpt.get(path)
        start, base = (c["byte_offset"], c["line_no"]) if c else (0, 0)
        restarted = start > len(content)
        if restarted:
            truncated.append((path, start, len(content), c["line_no"]))
            start, base = 0, 0
        want += [(path, n, b, raw, restarted) for n, b, raw in brute.resumed_file_lines(content, start, base)]
    got = sorted(tuple(r) for r in ingest.resume_file_ingest(spark, folder)
                 .select("source_id", "line_no", "byte_start", "raw_line", "restarted").collect())
    assert got == sorted(want)
    got_t = sorted(tuple(r) for r in ingest.detect_truncated_sources(spark, folder).collect())
    assert got_t == sorted(truncated)


def test_checkpoint_drift(spark, case):
    folder, t = case
    kept = brute.kept_content(t["file_appends"])
    want = []
    for c in t["ingest_checkpoints"]:
        content = kept.get(c["source_id"])
        if content is None or c["byte_offset"] > len(content):
            continue
        off = c["byte_offset"]
        lines = [x for x in brute.physical_lines(content[:off]) if x[3]]
        raws = [brute.trim(x[4].decode("utf-8", "replace")) for x in lines]
        raws = [r for r in raws if r]
        parsed = sum(1 for r in raws if brute.jsondoc.parse(r)[0])
        boundary = off == 0 or content[off - 1:off] == b"\n"
        drift = (len(raws), parsed, len(raws) - parsed) != (c["line_no"], c["parsed_count"], c["error_count"]) \
            or not boundary
        want.append((c["source_id"], len(raws), parsed, len(raws) - parsed, boundary, drift))
    got = sorted(tuple(r) for r in ingest.checkpoint_drift(spark, folder).collect())
    assert got == sorted(want)


def test_resume_topics(spark, case):
    folder, t = case
    src = brute.topic_source(t["source_registry"])
    earliest = {}
    for r in sorted(t["source_registry"], key=lambda r: (r["registered_at"], r["source_id"])):
        if brute.kafka_mode(r["mode"]) and r["location"] not in earliest:
            so = r["starting_offsets"]
            earliest[r["location"]] = so is not None and brute.trim(so).lower() == "earliest"
    committed = {}
    for c in t["consumer_offsets"]:
        key = (c["topic"], c["partition"])
        committed[key] = max(committed.get(key, c["committed_offset"]), c["committed_offset"])
    base = {c["source_id"]: c["line_no"] for c in t["ingest_checkpoints"]}
    recs = {}
    for r in t["topic_records"]:
        recs[(r["topic"], r["partition"], r["offset"])] = r
    per = {}
    for (topic, part, off), r in recs.items():
        start = committed.get((topic, part))
        take = off >= start if start is not None else earliest.get(topic, False)
        if not take or r["value"] is None:
            continue
        raw = brute.trim(r["value"].decode("utf-8", "replace"))
        if raw:
            per.setdefault(src.get(topic, "kafka:" + topic), []).append((part, off, topic, raw))
    want = []
    for sid, rows in per.items():
        for i, (part, off, _, raw) in enumerate(sorted(rows), base.get(sid, 0) + 1):
            want.append((sid, i, part, off, raw, brute.jsondoc.parse(raw)[0]))
    got = sorted(tuple(r) for r in ingest.resume_topic_ingest(spark, folder).collect())
    assert got == sorted(want)
