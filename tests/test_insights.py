"""Route health and distinguishing values against recomputation."""

import math
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import brute
from paths import data_dir
from lineyard.jobs import  search


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request):
    folder = data_dir(request.param)
    t = brute.load(folder)
    return folder, t, brute.entries(t)


def plain(kind, text):
    if kind != "number":
        return text
    text = format(Decimal(text), "f")
    text = text.rstrip("0").rstrip(".") if "." in text else text
    return "0" if text in ("-0", "") else text


def test_distinguishing_values(spark, case):
    folder, t, es = case
    sources = brute.by_source(es)
    values = {(e["source_id"], e["line_no"]): {(path, kind, plain(kind, text)) for path, _, kind, text, *_ in brute.leaves(e) if text is not None}
              for e in es if e["is_parsed"]}
    everywhere = defaultdict(Counter)
    for (source, _), found in values.items():
        everywhere[source].update(found)
    want = {}
    for r in t["count_requests"]:
        op, filters = brute.normalize(r)
        if r["kind"] != "count" or not any(f[0].lower() != "field" or brute.trim(f[1] or "") for f in filters):
            continue
        source = r["source_id"]
        matches = brute.answer(sources.get(source, []), op, filters) or []
        total = sum(e["is_parsed"] for e in sources.get(source, []))
        for value, n in Counter(v for e in matches for v in values[source, e["line_no"]]).items():
            if n * 100 >= len(matches) and n * total > everywhere[source][value] * len(matches):
                want[(source, brute.fingerprint(op, filters), *value)] = len(matches), n, everywhere[source][value]
    got = {tuple(r)[:5]: tuple(r)[5:8] for r in search.distinguishing_match_values(spark, folder).collect()}
    assert got == want and want


def test_matches_meet_every_value_that_is_frequent_enough(spark):
    pairs = spark.range(1, 400).withColumnRenamed("id", "held").crossJoin(spark.range(1, 400).withColumnRenamed("id", "times")) \
        .withColumn("matched", F.col("held") * F.col("times"))
    # A value that is held often enough never has a lower level than the matches; a rare one mostly has.
    assert pairs.filter(search._level(F.col("matched")) < search._level(F.col("held"))).count() == 0
    rare = spark.range(1000, 2000).withColumn("level", search._level(F.col("id") * 100))
    assert rare.filter(F.col("level") <= search._level(F.lit(100))).count() == 0
