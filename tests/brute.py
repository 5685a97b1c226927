"""Plain-Python recomputations over the landed tables, for tests.

Everything here works row by row on Python lists, written from the rules of
each job and independent of the Spark plans under test (only the per-document
parser is shared).
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import defaultdict

import pyarrow.parquet as pq

from lineyard.functions import jsondoc

TABLES = ["topic_records", "file_appends", "source_registry", "ingest_checkpoints", "consumer_offsets",
          "count_requests", "count_snapshots", "admin_actions"]


def load(tables_dir):
    return {t: pq.read_table(f"{tables_dir}/{t}.parquet").to_pylist() for t in TABLES}


def trim(s):
    i, j = 0, len(s)
    while i < j and ord(s[i]) <= 32:
        i += 1
    while j > i and ord(s[j - 1]) <= 32:
        j -= 1
    return s[i:j]


def kafka_mode(mode):
    return mode is not None and trim(mode).lower() == "kafka"


def topic_source(registry):
    out = {}
    for r in sorted(registry, key=lambda r: (r["registered_at"], r["source_id"])):
        if kafka_mode(r["mode"]) and r["location"] not in out:
            out[r["location"]] = r["explicit_source_id"] or "kafka:" + r["location"]
    return out


def analyzed(raw):
    ok, err, doc = jsondoc.parse(raw)
    e = {"raw_line": raw, "is_parsed": ok, "doc": None, "slots": [], "cleaned_json": None}
    if ok:
        doc, slots, changed, replaced = jsondoc.clean(doc)
        e.update(doc=doc, slots=slots, cleaned_json=jsondoc.dumps(doc), changed=changed, replaced=replaced)
    return e


def topic_entries(t):
    src = topic_source(t["source_registry"])
    recs = {}
    for r in t["topic_records"]:
        recs[(r["topic"], r["partition"], r["offset"])] = r
    per = defaultdict(list)
    for (topic, part, off), r in recs.items():
        if r["value"] is None:
            continue
        raw = trim(r["value"].decode("utf-8", "replace"))
        if raw:
            per[src.get(topic, "kafka:" + topic)].append((part, off, topic, r["timestamp"], raw))
    out = []
    for sid, rows in per.items():
        for i, (part, off, topic, ts, raw) in enumerate(sorted(rows), 1):
            e = analyzed(raw)
            e.update(source_id=sid, line_no=i, partition=part, offset=off, record_ts=ts)
            out.append(e)
    return out


def kept_content(appends):
    by = defaultdict(dict)
    for r in appends:
        by[r["source_path"]][r["write_seq"]] = r
    out = {}
    for path, writes in by.items():
        content, last = b"", None
        for seq in sorted(writes):
            w = writes[seq]
            if w["kind"] == "truncate":
                content = b""
            else:
                content += w["data"] or b""
            last = w["written_at"] if w["kind"] != "truncate" else last
        out[path] = content
    return out


def physical_lines(content):
    """(index, start, end, terminated, bytes) of each physical line."""
    lines, pos = [], 0
    parts = content.split(b"\n")
    for i, part in enumerate(parts):
        terminated = i < len(parts) - 1
        if not terminated and not part:
            break
        lines.append((i, pos, pos + len(part), terminated, part))
        pos += len(part) + 1
    return lines


def file_entries(t):
    out = []
    for path, content in kept_content(t["file_appends"]).items():
        n = 0
        for _, start, _, terminated, part in physical_lines(content):
            raw = trim(part.decode("utf-8", "replace"))
            if terminated and raw:
                n += 1
                e = analyzed(raw)
                e.update(source_id=path, line_no=n, byte_start=start)
                out.append(e)
    return out


def entries(t):
    return topic_entries(t) + file_entries(t)


# --- filters --------------------------------------------------------------------

def normalize(req):
    op = "or" if trim(req["filters_op"] or "").lower() == "or" else "and"
    out = []
    if req["filters"]:
        for f in req["filters"]:
            if f is None:
                continue
            ftype = trim(f["type"] or "")
            if ftype.lower() == "field":
                fop = trim(f["op"] or "").lower().replace("-", "_").replace(" ", "_")
                fop = fop if fop in ("null", "not_null", "empty", "not_empty") else "contains"
                out.append((ftype, f["fieldPath"], fop, f["valueContains"], None))
            elif ftype.lower() == "text":
                q = trim(f["query"] or "")
                if q:
                    out.append((ftype, None, None, None, q))
    else:
        path = trim(req["legacy_field_path"] or "")
        if path:
            out.append(("field", path, "contains", req["legacy_value_contains"], None))
    return op, out


def fingerprint(op, filters):
    text = op + "".join("\n" + "|".join(x or "" for x in f) for f in filters)
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


def like(value, pattern):
    """ILIKE '%'+pattern+'%'; None if the pattern is invalid."""
    out, i = [], 0
    p = pattern.lower()
    while i < len(p):
        c = p[i]
        if c == "\\":
            if i + 1 == len(p):
                return None
            out.append(re.escape(p[i + 1]))
            i += 2
            continue
        out.append(".*" if c == "%" else "." if c == "_" else re.escape(c))
        i += 1
    return re.fullmatch("(?s).*" + "".join(out) + ".*", value.lower()) is not None


def leaves(e):
    return jsondoc.header_leaves(e["doc"]) if e["is_parsed"] else []


def terms_of(e):
    found = set()

    def walk(node):
        if isinstance(node, jsondoc.JObject):
            for k, v in node:
                found.update(re.findall(r"[^\W_]+", k.lower()))
                walk(v)
        elif isinstance(node, list):
            for v in node:
                walk(v)
        elif node is None:
            found.add("null")
        elif node is True or node is False:
            found.add("true" if node else "false")
        else:
            found.update(re.findall(r"[^\W_]+", str.__str__(node).lower()))

    walk(e["doc"])
    return found


def field_match(e, key, op, value):
    for path, k, vtype, text, is_null, is_empty in leaves(e):
        if k != key:
            continue
        if op == "contains":
            if text is not None and like(text, value or ""):
                return True
        elif op == "null" and is_null:
            return True
        elif op == "not_null" and not is_null:
            return True
        elif op == "empty" and is_empty:
            return True
        elif op == "not_empty" and not is_empty and not is_null:
            return True
    return False


def text_match(e, query):
    q = set(re.findall(r"[^\W_]+", query.lower()))
    return bool(q) and e["is_parsed"] and q <= terms_of(e)


def answer(entries_of_source, op, filters):
    """Matching entries, or None when a contains pattern is invalid."""
    active = []
    for ftype, path, fop, value, query in filters:
        if ftype.lower() == "field":
            key = trim(path or "")
            if not key:
                continue
            if fop == "contains" and like("", value or "") is None:
                return None
            active.append(("field", key, fop, value))
        else:
            active.append(("text", query))
    if not active:
        return list(entries_of_source)

    def hit(e, f):
        return field_match(e, *f[1:]) if f[0] == "field" else text_match(e, f[1])

    combine = any if op == "or" else all
    return [e for e in entries_of_source if e["is_parsed"] and combine(hit(e, f) for f in active)]


def by_source(es):
    out = defaultdict(list)
    for e in es:
        out[e["source_id"]].append(e)
    return out


def count_answers(t, es):
    src = by_source(es)
    out = {}
    for r in t["count_requests"]:
        if r["kind"] != "count":
            continue
        op, fl = normalize(r)
        got = answer(src.get(r["source_id"], []), op, fl)
        out[r["request_id"]] = (r["source_id"], fingerprint(op, fl), None if got is None else len(got))
    return out


def combined_counts(t, es):
    """(request_id, position) -> matches of the filter alone, of all and of any filter."""
    src, out = by_source(es), {}
    for r in t["count_requests"]:
        if r["kind"] == "count":
            mine, filters = src.get(r["source_id"], []), normalize(r)[1]
            both = [answer(mine, op, filters) for op in ("and", "or")]
            for i, f in enumerate(filters):
                counts = [answer(mine, "and", [f]), *both]
                out[r["request_id"], i + 1] = tuple(None if None in both else len(c) for c in counts)
    return out


def preview_answers(t, es):
    """request_id -> list of (rank, line_no, page_full) and page totals."""
    src = by_source(es)
    pages, totals, keyset = {}, {}, {}
    for r in t["count_requests"]:
        if r["kind"] != "preview":
            continue
        d = trim(r["sort_dir"]).lower() if r["sort_dir"] is not None else "desc"
        if d not in ("asc", "desc"):
            continue
        cd = trim(r["cursor_dir"]).lower() if r["cursor_dir"] is not None else None
        if cd is not None and cd != d:
            continue
        limit = 10 if r["page_limit"] is None else min(max(r["page_limit"], 1), 500)
        op, fl = normalize(r)
        got = answer(src.get(r["source_id"], []), op, fl)
        if got is None:
            continue
        lines = sorted((e["line_no"] for e in got), reverse=(d == "desc"))
        totals[r["request_id"]] = (len(lines), limit, max(1, math.ceil(len(lines) / limit)))
        c = r["cursor_line_no"]
        if c is not None:
            lines = [x for x in lines if (x > c if d == "asc" else x < c)]
        page = lines[:limit]
        pages[r["request_id"]] = [(i + 1, x, len(page) == limit) for i, x in enumerate(page)]
        keyset[r["request_id"]] = [(i // limit + 1, x, len(lines) // limit + 1) for i, x in enumerate(lines)]
    return pages, totals, keyset


# --- files ------------------------------------------------------------------------

def caps(registry):
    out = {}
    for r in sorted(registry, key=lambda r: (r["registered_at"], r["source_id"])):
        if not kafka_mode(r["mode"]) and r["location"] not in out:
            out[r["location"]] = r["max_bytes_per_pass"]
    return out


def passes(content, cap):
    """(pass_no, start, end, lines, entries) as a tailing reader takes them."""
    lines = [x for x in physical_lines(content) if x[3]]
    out, i, n = [], 0, 0
    while i < len(lines):
        start = lines[i][1]
        j = i + 1
        while j < len(lines) and lines[j][1] - start < cap:
            j += 1
        taken = lines[i:j]
        n += 1
        blank = sum(1 for x in taken if not trim(x[4].decode("utf-8", "replace")))
        out.append((n, start, taken[-1][2] + 1, len(taken), len(taken) - blank))
        i = j
    return out


def resumed_file_lines(content, start, base):
    """(line_no, byte_start, raw_line) of lines from byte ``start`` on."""
    out, n, pos = [], base, start
    rest = content[start:]
    parts = rest.split(b"\n")
    for part in parts[:-1]:
        raw = trim(part.decode("utf-8", "replace"))
        if raw:
            n += 1
            out.append((n, pos, raw))
        pos += len(part) + 1
    return out


# --- timestamps -------------------------------------------------------------------

_DT = r"(\d{4})-(\d{2})-(\d{2})[Tt](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?"
_ZONE = r"(?:([Zz])|([+-])(\d{2}):(\d{2})(?::(\d{2}))?)"


def _iso(text, zone_required):
    import datetime as dt

    m = re.fullmatch(_DT + (_ZONE if zone_required else r"()()()()()"), text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, z, sign, zh, zm, zs = m.groups()
    try:
        value = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s or 0),
                            int((frac or "0").ljust(6, "0")[:6]), tzinfo=dt.timezone.utc)
    except ValueError:
        return None
    if sign:
        off = dt.timedelta(hours=int(zh), minutes=int(zm), seconds=int(zs or 0))
        value = value - off if sign == "+" else value + off
    return value


def event_time(text):
    """The instant of a timestamp text under the documented rules, or None."""
    import datetime as dt

    if text is None:
        return None
    t = trim(text)
    if not t:
        return None
    if re.fullmatch(r"[+-]?[0-9]+", t):
        n = int(t)
        epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        return epoch + (dt.timedelta(milliseconds=n) if n > 10 ** 12 else dt.timedelta(seconds=n))
    for candidate in (t, t.replace(" ", "T") if t.count(" ") == 1 else None):
        if candidate is None:
            continue
        found = _iso(candidate, True) or _iso(candidate, False)
        if found:
            return found
    return None


def timestamp_text(doc):
    """Text of the root timestamp member (string or number), else None; and presence."""
    if not isinstance(doc, jsondoc.JObject):
        return False, None
    for k, v in doc:
        if k == "timestamp":
            if isinstance(v, str):
                return True, str.__str__(v)
            return True, None
    return False, None
