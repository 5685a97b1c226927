"""Terms of compact documents."""

from pyspark.sql import functions as F

from lineyard.functions.text import document_terms


def test_terms_with_and_without_escapes(spark):
    texts = {r'{"Key":"Straße 7b"}': ["key", "straße", "7b"], r'{"a":"x\ny\\z\u0001w"}': ["a", "x", "y", "z", "w"], "{}": []}
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", document_terms(F.col("text")).alias("terms"))
    assert {r.text: r.terms for r in rows.collect()} == texts
