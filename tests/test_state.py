"""Per-source state jobs against recomputation."""

from collections import defaultdict

import pytest

import brute
from paths import data_dir
from lineyard.jobs import state


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request):
    folder = data_dir(request.param)
    t = brute.load(folder)
    return folder, t, brute.entries(t)


def counters(es):
    out = defaultdict(lambda: [0, 0, 0, 0])
    for e in es:
        c = out[e["source_id"]]
        c[0] += 1
        c[1] += e["is_parsed"]
        c[2] += not e["is_parsed"]
        c[3] = max(c[3], e["line_no"])
    return out


def test_refresh_ingest_state(spark, case):
    folder, t, es = case
    c = counters(es)
    kept = brute.kept_content(t["file_appends"])
    ckpt = {r["source_id"]: r for r in t["ingest_checkpoints"]}
    file_sources = set(kept)
    want = []
    for sid in set(c) | set(ckpt):
        total, parsed, errors, line_no = c.get(sid, [0, 0, 0, 0])
        if sid in file_sources:
            content = kept[sid]
            offset = content.rfind(b"\n") + 1
        else:
            offset = 0
        k = ckpt.get(sid)
        if k:
            changed = (total, parsed, errors, line_no) != (k["total_count"], k["parsed_count"], k["error_count"],
                                                           k["line_no"])
            sr = k["source_revision"] + changed
            ir = sr if changed else k["indexed_revision"]
        else:
            sr, ir = (1 if total > 0 else 0), 0
        want.append((sid, offset, line_no, total, parsed, errors, sr, ir, "building" if ir < sr else "ready"))
    got = sorted(tuple(r) for r in state.refresh_ingest_state(spark, folder).collect())
    assert got == sorted(want)


def test_snapshots(spark, case):
    folder, t, es = case
    rev = {r["source_id"]: r["source_revision"] for r in t["ingest_checkpoints"]}
    snaps = {(s["source_id"], s["request_hash"]): s for s in t["count_snapshots"]}
    keys = defaultdict(int)
    asked = set()
    for r in t["count_requests"]:
        if r["kind"] != "count":
            continue
        op, fl = brute.normalize(r)
        key = (r["source_id"], brute.fingerprint(op, fl))
        asked.add(key)
        if fl:
            keys[key] += 1
    want = []
    for (sid, h), n in keys.items():
        cur = rev.get(sid, 0)
        s = snaps.get((sid, h))
        reuse = s is not None and s["status"] == "ready" and s["computed_revision"] == cur
        want.append((sid, h, cur, "reuse" if reuse else "compute", s["match_count"] if reuse else None, n))
    got = sorted(tuple(r) for r in state.reuse_count_snapshots(spark, folder).collect())
    assert got == sorted(want)
    stale = []
    for (sid, h), s in snaps.items():
        if sid not in rev:
            reason = "no_source"
        elif s["status"] != "ready":
            reason = "pending"
        elif s["computed_revision"] is None or s["computed_revision"] < rev[sid]:
            reason = "old_revision"
        else:
            continue
        stale.append((sid, h, reason, (sid, h) in asked))
    assert sorted(tuple(r) for r in state.stale_count_snapshots(spark, folder).collect()) == sorted(stale)


def test_size_display(spark, case):
    folder, t, _ = case
    kept = brute.kept_content(t["file_appends"])

    def fmt(v, target):
        if target >= 1_000_000_000:
            return f"{v / 1e9:.2f} GB"
        return f"{int(v / 1_000_000 + 0.5)} MB"

    want = [(c["source_id"], fmt(c["byte_offset"], len(kept[c["source_id"]])),
             fmt(len(kept[c["source_id"]]), len(kept[c["source_id"]])), c["byte_offset"] == len(kept[c["source_id"]]))
            for c in t["ingest_checkpoints"] if c["source_id"] in kept and c["byte_offset"] >= 0]
    assert sorted(tuple(r) for r in state.ingest_size_display(spark, folder).collect()) == sorted(want)


def test_admin_replay(spark, case):
    folder, t, _ = case
    kept = brute.kept_content(t["file_appends"])
    ckpt = {c["source_id"]: c for c in t["ingest_checkpoints"]}
    cmds = defaultdict(list)
    for a in t["admin_actions"]:
        word = brute.trim(a["action"]).lower()
        if word in ("pause", "resume", "reset", "reload", "delete"):
            cmds[a["source_id"]].append((a["requested_at"], a["action_id"], word))
    want = []
    for sid in set(ckpt) | set(cmds):
        c = ckpt.get(sid) or {"byte_offset": 0, "line_no": 0, "last_ingested_at": None, "total_count": 0,
                              "parsed_count": 0, "error_count": 0, "source_revision": 0, "indexed_revision": 0}
        row = dict(c)
        paused = False
        for _, _, word in sorted(cmds.get(sid, [])):
            if word in ("pause", "resume"):
                paused = word == "pause"
                continue
            row.update(line_no=0, last_ingested_at=None, total_count=0, parsed_count=0, error_count=0)
            row["source_revision"] += 1
            row["indexed_revision"] = row["source_revision"]
            row["byte_offset"] = 0 if word == "reload" else len(kept.get(sid, b""))
        status = "building" if row["indexed_revision"] < row["source_revision"] else "ready"
        want.append((sid, row["byte_offset"], row["line_no"], row["last_ingested_at"], row["total_count"],
                     row["parsed_count"], row["error_count"], row["source_revision"], row["indexed_revision"],
                     status, paused))
    got = sorted(tuple(r) for r in state.admin_state(spark, folder).collect())
    norm = lambda rows: sorted(tuple(v.replace(tzinfo=None) if hasattr(v, "tzinfo") and v is not None else v
                                     for v in r) for r in rows)
    assert norm(got) == norm(want)


def test_rebuild_pending_indexes(spark, case):
    folder, t, es = case
    rows = defaultdict(int)
    for e in es:
        if e["is_parsed"]:
            rows[e["source_id"]] += len(brute.leaves(e))
    want = sorted((r["source_id"], rows[r["source_id"]], r["source_revision"], r["source_revision"], "ready")
                  for r in t["ingest_checkpoints"] if r["indexed_revision"] < r["source_revision"])
    assert sorted(map(tuple, state.rebuild_pending_indexes(spark, folder).collect())) == want and want
