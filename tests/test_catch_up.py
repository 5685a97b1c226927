"""Publishing passes: the state after each one, restarts and runs in sequence."""

import datetime as dt
from collections import defaultdict

import pytest

import brute
from paths import data_dir
from lineyard.jobs import ingest


def new_entries(t):
    """source -> (restarted, [(pass_no, end offset, [raw lines])]), recomputed plainly."""
    ckpt = {r["source_id"]: r for r in t["ingest_checkpoints"]}
    caps, out = brute.caps(t["source_registry"]), {}
    for path, content in brute.kept_content(t["file_appends"]).items():
        start = ckpt[path]["byte_offset"] if path in ckpt else 0
        restarted = start > len(content)
        start = 0 if restarted else start
        cap = caps.get(path, 3_145_728)
        passes = []
        if cap > 0:
            for n, a, b, _, _ in brute.passes(content[start:], cap):
                raws = [brute.trim(x.decode("utf-8", "replace")) for x in content[start + a:start + b].split(b"\n")]
                passes.append((n, start + b, [r for r in raws if r]))
        out[path] = restarted, passes
    return out


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_states_follow_the_passes(spark, name):
    folder = data_dir(name)
    t = brute.load(folder)
    plan = new_entries(t)
    topics = defaultdict(list)
    for r in ingest.resume_topic_ingest(spark, folder).orderBy("line_no").collect():
        topics[r.source_id].append(r.raw_line)
    plan |= {source: (False, [(1, 0, raws)]) for source, raws in topics.items()}
    ckpt = {r["source_id"]: r for r in t["ingest_checkpoints"]}
    want = []
    for source, (restarted, passes) in plan.items():
        c = ckpt.get(source, defaultdict(int))
        line_no, parsed, errors, total = (0 if restarted else c[k] for k in ("line_no", "parsed_count", "error_count", "total_count"))
        revision, indexed = c["source_revision"], c["indexed_revision"]
        for n, end, raws in passes:
            es = [brute.analyzed(r) for r in raws]
            good = [e for e in es if e["is_parsed"]]
            line_no, total = line_no + len(es), total + len(es)
            parsed, errors = parsed + len(good), errors + len(es) - len(good)
            if es or (restarted and n == 1):
                revision = indexed = revision + 1
            want.append((source, n, end, line_no, total, parsed, errors, sum(len(brute.leaves(e)) for e in good), revision,
                         indexed, "building" if indexed < revision else "ready"))
    got = [tuple(r) for r in ingest.publish_ingest_passes(spark, folder).collect()]
    assert sorted(got) == sorted(want) and got
