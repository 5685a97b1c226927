"""More jobs against recomputation: annotations, invalid UTF-8, users and actions."""

import json

import pytest

import brute
from paths import data_dir
from lineyard.functions import jsondoc
from lineyard.jobs import ingest


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request):
    folder = data_dir(request.param)
    t = brute.load(folder)
    return folder, t, brute.entries(t)


def plain_annotations(node, path="", below=False):
    """Printable-base64 strings below auth-like members, walking json.loads output."""
    if isinstance(node, dict):
        for k, v in node.items():
            yield from plain_annotations(v, f"{path}.{k}" if path else k,
                                         below or k.lower() in ("header", "headers", "authorization", "auth"))
    elif isinstance(node, list):
        for i, v in enumerate(node):
            yield from plain_annotations(v, f"{path}[{i}]", below)
    elif below and isinstance(node, str):
        decoded = jsondoc.printable_base64(node)
        if decoded is not None:
            yield path, node, decoded


def test_invalid_utf8(spark, case):
    folder, t, _ = case
    recs = {}
    for r in t["topic_records"]:
        recs[(r["topic"], r["partition"], r["offset"])] = r["value"]
    want = set()
    for key, value in recs.items():
        if value is None:
            continue
        try:
            value.decode("utf-8")
        except UnicodeDecodeError as exc:
            want.add(key + (len(value), exc.start))
    assert {tuple(r) for r in ingest.invalid_utf8_records(spark, folder).collect()} == want


def user_of(e):
    if not e["is_parsed"] or not isinstance(e["doc"], jsondoc.JObject):
        return None, None, None
    members = dict(e["doc"])
    user, action = members.get("user"), members.get("action")
    details = members.get("details")
    text = lambda v: v if isinstance(v, str) and not isinstance(v, jsondoc.RawNumber) else None
    value = flag = None
    if isinstance(details, jsondoc.JObject):
        d = dict(details)
        value = float(d["value"]) if isinstance(d.get("value"), jsondoc.RawNumber) else None
        flag = d.get("flag") is True
    return text(user), text(action), (value, flag)
