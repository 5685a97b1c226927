"""Request normalising, fingerprints, counts, pages and searches against recomputation."""

import re
from collections import Counter

import pytest

import brute
from paths import data_dir
from lineyard.jobs import search
from lineyard.operators.filters import like_regex
from lineyard.sources.entries import LogStore


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark):
    folder = data_dir(request.param)
    t = brute.load(folder)
    return folder, t, brute.entries(t)


def test_fingerprints(spark, case):
    folder, t, _ = case
    got = {r.request_id: r.request_hash for r in search.request_fingerprints(spark, folder).collect()}
    want = {r["request_id"]: brute.fingerprint(*brute.normalize(r)) for r in t["count_requests"]}
    assert got == want


def test_normalized_filters(spark, case):
    folder, t, _ = case
    got = sorted(tuple(r) for r in search.normalize_filter_requests(spark, folder).collect())
    want = []
    for r in t["count_requests"]:
        op, fl = brute.normalize(r)
        want += [(r["request_id"], i + 1, op) + f for i, f in enumerate(fl)]
    assert got == sorted(want)


def test_count_answers(spark, case):
    folder, t, es = case
    got = {r.request_id: (r.source_id, r.request_hash, r.match_count)
           for r in search.answer_count_requests(spark, folder).collect()}
    assert got == brute.count_answers(t, es)


def test_combined_counts(spark, case):
    folder, t, es = case
    got = {(r.request_id, r.position): (r.filter_matches, r.all_matches, r.any_matches)
           for r in search.combined_filter_counts(spark, folder).collect()}
    assert got == brute.combined_counts(t, es)


def test_estimates_are_close(spark, case):
    folder, t, es = case
    exact = brute.count_answers(t, es)
    got = {r.request_id: r.approx_count for r in search.estimate_match_counts(spark, folder).collect()}
    assert got.keys() == exact.keys()
    for rid, (_, _, n) in exact.items():
        if n is None:
            assert got[rid] is None
        else:
            assert abs(got[rid] - n) <= max(50, 0.05 * n)


def test_preview_pages_and_totals(spark, case):
    folder, t, es = case
    pages, totals, keyset = brute.preview_answers(t, es)
    got = {}
    for r in search.answer_preview_requests(spark, folder).collect():
        got.setdefault(r.request_id, []).append((r.rank, r.line_no, r.page_full))
    assert {k: sorted(v) for k, v in got.items()} == {k: v for k, v in pages.items() if v}
    got_totals = {r.request_id: (r.match_count, r.page_limit, r.total_pages)
                  for r in search.total_pages(spark, folder).collect()}
    assert got_totals == totals
    got_keys = {}
    for r in search.keyset_pages(spark, folder).collect():
        got_keys.setdefault(r.request_id, []).append((r.page_no, r.line_no, r.pages))
    want_keys = {k: v for k, v in keyset.items() if v}
    assert {k: sorted(v, key=lambda x: (x[0], x[1])) for k, v in got_keys.items()} == \
        {k: sorted(v, key=lambda x: (x[0], x[1])) for k, v in want_keys.items()}


def test_text_search_counts(spark, case):
    folder, t, es = case
    queries = {brute.trim(f[4]) for r in t["count_requests"] for f in brute.normalize(r)[1] if f[0].lower() == "text"}
    want = Counter()
    sub = Counter()
    for e in es:
        for q in queries:
            if brute.text_match(e, q):
                want[(e["source_id"], q)] += 1
            if not e["is_parsed"] or q.lower() in e["cleaned_json"].lower():
                sub[(e["source_id"], q)] += 1
    got = {(r.source_id, r.query): r.match_count for r in search.full_text_search(spark, folder).collect()}
    assert got == dict(want)
    got_sub = {(r.source_id, r.query): r.match_count for r in search.substring_search(spark, folder).collect()}
    assert got_sub == dict(sub)


def test_like_patterns(spark):
    values = ["a%b", "x_y", "50%", "back\\slash", "A.B", "mixedCASE", "line\nbreak", "é"]
    patterns = ["%", "_", "a\\%b", "x\\_y", "\\\\", "a.b", "case", "e\nb", "É", "bad\\", "1", ""]
    df = spark.createDataFrame([(v, p) for v in values for p in patterns], "v string, p string")
    out = df.select("v", "p", like_regex(df.p).alias("rx")).collect()
    for r in out:
        want = brute.like(r.v, r.p)
        if want is None:
            assert r.rx is None
        else:
            assert (re.search(r.rx.replace("(?s)", "(?s)").replace("\\z", "\\Z"), r.v.lower()) is not None) == want, (r.v, r.p)


def test_next_cursor(spark, case):
    folder, t, es = case
    pages, _, _ = brute.preview_answers(t, es)
    direction = {}
    for r in t["count_requests"]:
        if r["kind"] == "preview":
            direction[r["request_id"]] = brute.trim(r["sort_dir"]).lower() if r["sort_dir"] is not None else "desc"
    want = sorted((rid, direction[rid], rows[-1][1]) for rid, rows in pages.items() if rows and rows[-1][2])
    got = sorted(tuple(r) for r in search.preview_next_cursor(spark, folder).collect())
    assert got == want


def test_pages_without_filters_follow_line_numbers(spark):
    sizes = {"full": 5, "none": None}
    cursors = [None, -3, 0, 1, 3, 5, 6, 2 ** 63 - 1, -2 ** 63]
    rows = [(i, source, way, size, cursor, sizes[source]) for i, (source, way, size, cursor) in enumerate(
        (s, w, n, c) for s in sizes for w in ("asc", "desc") for n in (1, 2, 10) for c in cursors)]
    asked = spark.createDataFrame(
        rows, "request_id long, source_id string, direction string, page_size int, cursor_line_no long, total long")
    want = []
    for i, _, way, size, cursor, total in rows:
        lines = [n for n in range(1, (total or 0) + 1)
                 if cursor is None or (n > cursor if way == "asc" else n < cursor)]
        page = (lines if way == "asc" else lines[::-1])[:size]
        want += [(i, rank, n, len(page)) for rank, n in enumerate(page, 1)]
    got = search.line_pages(asked).select("request_id", "rank", "line_no", "_rows").collect()
    assert sorted(tuple(r) for r in got) == want


def test_answers_need_no_stored_postings(spark, small_dir):
    counts = lambda store: sorted(map(tuple, search._Answers.of(store).payload_counts().collect()), key=str)
    passing, stored = LogStore(spark, small_dir), LogStore(spark, small_dir)
    stored.postings()
    assert counts(passing) == counts(stored)
    assert "postings" not in passing._cache
