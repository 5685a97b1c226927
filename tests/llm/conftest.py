"""Tables that the tests of the training-data operators share."""

import pytest


@pytest.fixture(scope="session")
def make(spark):
    """A DataFrame from rows; documents get a column that clashes with inner names."""
    def build(rows, schema="doc_id long, text string, score double, ids string"):
        width = len(schema.split(","))
        return spark.createDataFrame([(*r, *[None] * (width - len(r))) for r in rows], schema)

    return build


@pytest.fixture(scope="session")
def odd_texts():
    """Made-up documents with null, empty, long, repeated and oddly written texts."""
    long = " ".join(f"word{i % 977} of-{i % 13}." for i in range(20_000))
    return [
        (1, "Hello, World. It's 12 o'clock; we'll go... "), (2, None), (3, ""), (4, " \t\n "), (5, long),
        (6, "a<|endoftext|>b <|ENDOFTEXT|> <|x"), (7, "Ünïcödé é. É, ×. a?. b , ΟΔΟΣ İ 日本語 😀😀"),
        (None, "no id"), (8, "aaaaaaa aaaa!!!! ....."), (8, "aaaaaaa aaaa!!!! ....."), (9, "a\x1cb\x00 c d")]
