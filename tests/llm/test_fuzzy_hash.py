"""Piecewise hashing: equal texts, edited texts and odd ones, all made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lineyard.llm import fuzzy_hash


def prose(seed, words):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=pick.randint(2, 9))) for _ in range(words)).encode()


def mark(text):
    return fuzzy_hash.fingerprints([text])[0]


@pytest.mark.parametrize("words", [8, 40, 300, 5000])
def test_edited_texts_stay_alike_and_others_are_not(words):
    text, other = prose(1, words), prose(2, words)
    cut = len(text) // 4
    assert fuzzy_hash.compare(mark(text), mark(text)) == 1
    assert fuzzy_hash.compare(mark(text), mark(text[:-cut] + other[:cut])) > .5
    assert fuzzy_hash.compare(mark(text), mark(text[:cut] + b"new words" + text[cut:])) > .7
    assert fuzzy_hash.compare(mark(text), mark(other)) < .2


def test_fingerprint_does_not_depend_on_the_other_texts():
    texts = [b"", b"a", prose(3, 50), b"\0" * 20, prose(4, 900), "é😀".encode() * 30]
    assert fuzzy_hash.fingerprints(texts) == [mark(t) for t in texts]


def test_long_texts_are_cut_alike_in_portions(monkeypatch):
    data = np.frombuffer(prose(5, 4000), np.uint8)
    whole = fuzzy_hash.cut_levels(data)
    monkeypatch.setattr(fuzzy_hash, "_PORTION", 101)
    assert (fuzzy_hash.cut_levels(data) == whole).all()


def test_common_subsequence_equals_the_table():
    pick = random.Random(6)
    for _ in range(200):
        a, b = ("".join(pick.choices("abcd", k=pick.randint(0, 12))) for _ in range(2))
        row = [0] * (len(b) + 1)
        for x in a:
            row = _next_row(row, x, b)
        assert fuzzy_hash._common(a, b) == row[-1]


def _next_row(row, x, b):
    new = [0]
    for j, y in enumerate(b):
        new.append(row[j] + 1 if x == y else max(row[j + 1], new[j]))
    return new


def test_columns_of_documents(make, odd_texts):
    docs = make([(*row, 1.0, "kept") for row in odd_texts])
    marked = fuzzy_hash.with_fingerprint(docs, name="ids")
    rows = marked.withColumn("same", fuzzy_hash.likeness(F.col("ids"), F.col("ids"))).collect()
    assert sorted((str(r["doc_id"]), r["ids"]) for r in rows) == sorted((str(i), mark((t or "").encode())) for i, t in odd_texts)
    assert {r["same"] for r in rows} == {1.0} and {r["score"] for r in rows} == {1.0}
    assert fuzzy_hash.with_fingerprint(make([])).count() == 0
