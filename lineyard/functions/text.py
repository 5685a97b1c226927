"""Column expressions for line text: decoding, trimming, lengths and terms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character at or below U+0020 counts as white space at the ends of a line
# (the rule of Java's String.trim, not Spark's trim, which drops spaces only).
_CONTROL_CHARS = "".join(chr(c) for c in range(0x21))
# A search term: a maximal run of Unicode letters and digits.
# Common ones are named first, which spares most characters the look-up of their class.
TERM_PATTERN = r"[a-z0-9\p{L}\p{N}]+"
# A JSON escape inside compact document text: quote, backslash or a control
# character. None of them is a letter or digit, so for terms it is a separator.
_JSON_ESCAPE = r"\\(?:u[0-9a-fA-F]{4}|.)"


def trim_control(col: Column) -> Column:
    return F.btrim(col, F.lit(_CONTROL_CHARS))


def utf8_text(binary: Column) -> Column:
    """Bytes as text; invalid UTF-8 sequences become U+FFFD."""
    return F.make_valid_utf8(binary.cast("string"))


def is_kafka_mode(mode: Column) -> Column:
    """A registry mode means Kafka when it reads 'kafka' trimmed, in any case."""
    return F.coalesce(F.lower(trim_control(mode)) == "kafka", F.lit(False))


def text_terms(text: Column) -> Column:
    """Distinct lower-cased letter/digit runs of plain text."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(TERM_PATTERN), 0))


def _without_escapes(cleaned_json: Column) -> Column:
    """A compact JSON document with a blank for each escape; most documents have none."""
    return F.when(F.contains(cleaned_json, F.lit("\\")), F.regexp_replace(cleaned_json, _JSON_ESCAPE, " ")) \
        .otherwise(cleaned_json)


def document_terms(cleaned_json: Column) -> Column:
    """Distinct terms of a compact JSON document: member names and scalar values.

    Escapes are separators; numbers count as written, literals as true/false/null.
    """
    return text_terms(_without_escapes(cleaned_json))


def code_points(text: Column) -> Column:
    return F.length(text).cast("long")


# Word splitting in the style of PostgreSQL's default text-search parser, as far
# as a regular expression can follow it: e-mail addresses, host names, version
# numbers, signed floats and integers and hyphenated words are single terms
# (hyphenated words also give their parts); everything else is letter/digit runs.
_STORE_TOKEN = "|".join([
    r"[\p{L}\p{N}._+-]+@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
    r"(?:[\p{L}\p{N}](?:[\p{L}\p{N}-]*[\p{L}\p{N}])?\.)+\p{L}{2,}(?![\p{L}\p{N}])",
    r"\d+(?:\.\d+){2,}(?![\p{L}\p{N}])",
    r"[+-]?\d+(?:\.\d+)?e[+-]?\d+(?![\p{L}\p{N}])",
    r"[+-]?\d+\.\d+(?![\p{L}\p{N}])",
    r"[+-]?\d+(?![\p{L}\p{N}])",
    r"[\p{L}\p{N}]+(?:-[\p{L}\p{N}]+)+",
    r"[\p{L}\p{N}]+",
])


def store_terms(text: Column) -> Column:
    """Distinct terms of plain text under the PostgreSQL-style word splitting."""
    tokens = F.regexp_extract_all(F.lower(text), F.lit(_STORE_TOKEN), 0)
    hyphen_parts = F.transform(
        tokens, lambda t: F.when(t.rlike(r"^[\p{L}\p{N}]+(-[\p{L}\p{N}]+)+$"), F.split(t, "-"))
        .otherwise(F.array().cast("array<string>")))
    return F.array_distinct(F.concat(tokens, F.flatten(hyphen_parts)))


def document_store_terms(cleaned_json: Column) -> Column:
    """PostgreSQL-style terms of a compact JSON document."""
    return store_terms(_without_escapes(cleaned_json))
