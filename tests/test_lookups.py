"""Substring search by grams and suggestions for misspelt words, against plain comparison."""

from collections import defaultdict

import pytest

import brute
from paths import data_dir
from lineyard.jobs import search
from lineyard.operators.substrings import substring_matches

TEXTS = ["", "a", "ab", "ABC", "abcabd", "xabx", "a\nb\nc", "\U0001f600ab\U0001f600", "naïve Ärger", "%_\\", "aaaaaaaa", None, "abcabd"]
QUERIES = ["a", "B", "ab", "abc", "abd", "bca", "abcabd", "abcabe", "\nb", "a\nb\nc", "\U0001f600", "\U0001f600a", "b\U0001f600", "ÄRG", "_", "\\",
           "aaaaaaaaa", "aaaa", "", None, "ab"]


def test_substrings(spark):
    docs = spark.createDataFrame([("s" if i % 2 else "t", i, t) for i, t in enumerate(TEXTS)], "source_id string, line_no long, text string")
    got = sorted((r.line_no, r.query) for r in substring_matches(docs, spark.createDataFrame([(q,) for q in QUERIES], "query string")).collect())
    assert got == sorted((i, q) for i, t in enumerate(TEXTS) for q in set(QUERIES) if t and q and q.lower() in t.lower())


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def nearest(asked, known):
    """Suggestions for one word among {word: entries}."""
    most = 0 if len(asked) <= 2 else 1 if len(asked) <= 5 else 2
    found = [(d, -n, w) for w, n in known.items() if abs(len(w) - len(asked)) <= most and (d := edits(asked.lower(), w.lower())) <= most]
    return [(i, w, d, -n) for i, (d, n, w) in enumerate(sorted(found)[:5], 1)]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_suggestions_of_requests(spark, name):
    t = brute.load(data_dir(name))
    known = defaultdict(lambda: defaultdict(int))
    for e in brute.entries(t):
        if e["is_parsed"]:
            for word in brute.terms_of(e):
                known[e["source_id"], "text"][word] += 1
            for key in {leaf[1] for leaf in brute.leaves(e)}:
                known[e["source_id"], "field"][key] += 1
    asked = set()
    for r in t["count_requests"]:
        for kind, path, _, _, query in brute.normalize(r)[1]:
            if kind.lower() == "text":
                asked |= {(r["source_id"], "text", w) for w in brute.terms_of({"doc": query})}
            elif brute.trim(path or ""):
                asked.add((r["source_id"], "field", brute.trim(path)))
    want = {(s, k, w, *found) for s, k, w in asked if w not in known[s, k] for found in nearest(w, known[s, k])}
    assert {tuple(r) for r in search.search_suggestions(spark, data_dir(name)).collect()} == want
