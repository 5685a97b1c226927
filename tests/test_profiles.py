"""Profile and document jobs against recomputation."""

import hashlib
from collections import Counter, defaultdict

import pytest

import brute
from paths import data_dir
from lineyard.functions import jsondoc
from lineyard.jobs import  search


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request):
    folder = data_dir(request.param)
    t = brute.load(folder)
    return folder, t, brute.entries(t)


def index_rows(es):
    for e in es:
        for row in brute.leaves(e):
            yield (e["source_id"], e["line_no"]) + row


def canon(vtype, text):
    if vtype == "number":
        f = float(text)
        return str(int(f)) if f.is_integer() and abs(f) < 1e15 else repr(f)
    return text


def test_top_terms(spark, case):
    folder, t, es = case
    per = defaultdict(Counter)
    for e in es:
        if e["is_parsed"]:
            per[e["source_id"]].update(brute.terms_of(e))
    want = []
    for s, c in per.items():
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:20]
        want += [(s, i + 1, term, n) for i, (term, n) in enumerate(ranked)]
    assert sorted(tuple(r) for r in search.top_text_terms(spark, folder).collect()) == sorted(want)


def _times(es):
    out = {}
    for e in es:
        if e["is_parsed"]:
            present, text = brute.timestamp_text(e["doc"])
            if present:
                out[(e["source_id"], e["line_no"])] = brute.event_time(text)
    return out


def naive(v):
    return None if v is None else v.replace(tzinfo=None)
