"""Filter requests: normalising, fingerprinting and matching them against entries.

A request carries a list of field filters (contains / null / not_null / empty /
not_empty on a header key) and full-text filters, joined by AND or OR. Matching
never evaluates a request against every entry on its own. Requests are reduced to
distinct *filter specs*; each spec is matched once, by an equi-join of the small
spec table with the field index (on source and key) or with the term postings
(on source and term), giving words of 64 lines; requests then combine the words of
their specs with one group-by. Repeated payloads share all of this work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineyard.functions.text import TERM_PATTERN, document_terms, trim_control
from lineyard.operators.line_words import as_words
from lineyard.session import broadcast_if_small

FIELD_OPS = ("null", "not_null", "empty", "not_empty")


def normalized_op(op: Column) -> Column:
    """Field op: trimmed, lower-cased, '-' and ' ' as '_'; unknown is contains."""
    norm = F.translate(F.lower(trim_control(op)), "- ", "__")
    return F.when(norm.isin(*FIELD_OPS), norm).otherwise(F.lit("contains"))


def normalized_connective(filters_op: Column) -> Column:
    return F.when(F.lower(trim_control(filters_op)) == "or", F.lit("or")).otherwise(F.lit("and"))


def _effective(f: Column) -> Column:
    """One raw filter as a normalised struct, or null when it has no effect."""
    ftype = trim_control(f["type"])
    lower_type = F.lower(ftype)
    query = trim_control(f["query"])
    none = F.lit(None).cast("string")
    field = F.struct(ftype.alias("type"), f["fieldPath"].alias("field_path"),
                     normalized_op(f["op"]).alias("op"), f["valueContains"].alias("value_contains"),
                     none.alias("query"))
    text = F.struct(ftype.alias("type"), none.alias("field_path"), none.alias("op"),
                    none.alias("value_contains"), query.alias("query"))
    return (
        F.when(f.isNull(), F.lit(None))
        .when(lower_type == "field", field)
        .when((lower_type == "text") & (F.coalesce(query, F.lit("")) != ""), text)
    )


def with_effective_filters(requests: DataFrame) -> DataFrame:
    """Add ``connective`` and ``effective`` (array of normalised filters).

    A non-empty ``filters`` list is used alone; otherwise a non-blank legacy field
    path gives one contains filter.
    """
    from_list = F.filter(F.transform("filters", _effective), lambda x: x.isNotNull())
    legacy_path = trim_control(F.col("legacy_field_path"))
    legacy = F.array(F.struct(
        F.lit("field").alias("type"), legacy_path.alias("field_path"), F.lit("contains").alias("op"),
        F.col("legacy_value_contains").alias("value_contains"), F.lit(None).cast("string").alias("query"),
    ))
    empty = F.filter(legacy, lambda x: F.lit(False))
    effective = (
        F.when(F.col("filters").isNotNull() & (F.size("filters") > 0), from_list)
        .when(F.coalesce(legacy_path, F.lit("")) != "", legacy)
        .otherwise(empty)
    )
    return requests.withColumn("connective", normalized_connective(F.col("filters_op"))) \
        .withColumn("effective", effective)


def request_hash(connective: Column, effective: Column) -> Column:
    """SHA-256 hex of the connective then '\\n' + type|field_path|op|value|query per filter."""
    parts = F.transform(effective, lambda f: F.concat(
        F.lit("\n"), F.coalesce(f["type"], F.lit("")), F.lit("|"),
        F.coalesce(f["field_path"], F.lit("")), F.lit("|"),
        F.coalesce(f["op"], F.lit("")), F.lit("|"),
        F.coalesce(f["value_contains"], F.lit("")), F.lit("|"),
        F.coalesce(f["query"], F.lit("")),
    ))
    return F.sha2(F.concat(connective, F.array_join(parts, "")), 256)


def normalized_requests(requests: DataFrame) -> DataFrame:
    """Requests with ``connective``, ``effective`` and ``request_hash``."""
    eff = with_effective_filters(requests)
    return eff.withColumn("request_hash", request_hash(F.col("connective"), F.col("effective")))


def exploded_filters(requests: DataFrame) -> DataFrame:
    """One row per effective filter: ``request_id, position, filters_op, ...``."""
    norm = with_effective_filters(requests)
    return norm.select(
        "request_id", "source_id", F.col("connective").alias("filters_op"),
        F.posexplode("effective").alias("_pos", "f"),
    ).select(
        "request_id", "source_id", (F.col("_pos") + 1).cast("int").alias("position"), "filters_op",
        F.col("f.type").alias("type"), F.col("f.field_path").alias("field_path"),
        F.col("f.op").alias("op"), F.col("f.value_contains").alias("value_contains"),
        F.col("f.query").alias("query"),
    )


# --- specs --------------------------------------------------------------------

def like_regex(value: Column) -> Column:
    """Case-folded regex for ILIKE '%'+value+'%' (null when the pattern is invalid).

    '%' is any run, '_' any one character, a backslash makes the next character
    literal; a trailing unpaired backslash makes the pattern invalid.
    """
    tokens = F.regexp_extract_all(F.lower(value), F.lit(r"(?s)\\.|\\|."), 0)

    def token_regex(t):
        literal = F.when(F.length(t) == 2, F.substring(t, 2, 1)).otherwise(t)
        quoted = F.when(literal.rlike(r"^[\p{L}\p{N}]$"), literal).otherwise(F.concat(F.lit("\\"), literal))
        return (
            F.when(t == "%", F.lit(".*"))
            .when(t == "_", F.lit("."))
            .otherwise(quoted)
        )

    body = F.array_join(F.transform(tokens, token_regex), "")
    invalid = F.exists(tokens, lambda t: t == "\\")
    return F.when(invalid, F.lit(None)).otherwise(F.concat(F.lit("(?s)^.*"), body, F.lit(".*\\z")))


def with_pattern(specs: DataFrame) -> DataFrame:
    """Add what ``field_predicate`` needs for contains filters: ``pattern`` (null if invalid)
    and ``plain``, set for values without wildcards, which need no regex."""
    return specs.withColumn("pattern", F.when(F.col("op") == "contains", like_regex(F.col("value")))) \
        .withColumn("plain", ~F.col("value").rlike(r"[%_\\]"))


def filter_specs(filters: DataFrame) -> DataFrame:
    """Distinct matchable specs of exploded filters.

    Columns: ``source_id, spec_kind`` ('field' or 'text'), ``field_key, op, value,
    query, pattern, plain, valid``.
    """
    kind = F.lower(F.col("type"))
    key = F.coalesce(trim_control(F.col("field_path")), F.lit(""))
    value = F.coalesce(F.col("value_contains"), F.lit(""))
    field = filters.filter(kind == "field").select(
        "source_id", F.lit("field").alias("spec_kind"), key.alias("field_key"), "op",
        F.when(F.col("op") == "contains", value).otherwise(F.lit("")).alias("value"),
        F.lit("").alias("query"),
    )
    text = filters.filter(kind == "text").select(
        "source_id", F.lit("text").alias("spec_kind"), F.lit("").alias("field_key"),
        F.lit("").alias("op"), F.lit("").alias("value"), F.col("query"),
    )
    return with_pattern(field.unionByName(text).distinct()).withColumn(
        "valid", (F.col("spec_kind") != "field") | (F.col("op") != "contains") | F.col("pattern").isNotNull()
    )


SPEC_KEY = ["source_id", "spec_kind", "field_key", "op", "value", "query"]


def field_predicate(leaf: Column | None = None) -> Column:
    """Whether an index row satisfies the field filter beside it (``op, value, pattern, plain``).

    ``leaf`` is the row's struct of ``text`` (its value in lower case), ``is_null`` and
    ``is_empty``; without it the row's own columns count.
    """
    op = F.col("op")
    text = F.lower(F.col("value_text")) if leaf is None else leaf["text"]
    is_null, is_empty = (F.col("is_null"), F.col("is_empty")) if leaf is None else (leaf["is_null"], leaf["is_empty"])
    return (
        F.when(op == "null", is_null)
        .when(op == "not_null", ~is_null)
        .when(op == "empty", is_empty)
        .when(op == "not_empty", ~is_empty & ~is_null)
        .otherwise(text.isNotNull() & F.when(F.col("plain"), F.contains(text, F.lower(F.col("value"))))
                   .otherwise(F.regexp_like(text, F.col("pattern"))))
    )


def index_leaf() -> Column:
    """An index row's value as ``field_predicate`` takes it."""
    return F.struct(F.lower("value_text").alias("text"), "is_null", "is_empty")


def match_field_specs(field_index: DataFrame, specs: DataFrame) -> DataFrame:
    """(spec_id, word, bits) of the entries some index row of the key satisfies."""
    fs = broadcast_if_small(specs.filter((F.col("spec_kind") == "field") & F.col("valid")).select(
        "spec_id", "source_id", "field_key", "op", "value", "pattern", "plain"))
    index = field_index.select("source_id", "field_key", "line_no", index_leaf().alias("leaf"))
    return as_words(index.join(fs, ["source_id", "field_key"]).filter(field_predicate(F.col("leaf"))), "spec_id")


def query_terms(query: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(query), F.lit(TERM_PATTERN), 0))


def text_postings(entries: DataFrame) -> DataFrame:
    """(source_id, term, line_no) for each distinct term of each parsed entry."""
    return entries.filter("is_parsed").select(
        "source_id", "line_no", F.explode(document_terms(F.col("cleaned_json"))).alias("term")
    )


def match_text_specs(postings: DataFrame, specs: DataFrame) -> DataFrame:
    """(spec_id, word, bits) of the entries holding every term of the query.

    Each asked-for term of a source is looked up once; a query's entries are those
    that all its terms have in common. A query without terms matches nothing.
    """
    asked = specs.filter(F.col("spec_kind") == "text").withColumn("_terms", query_terms(F.col("query"))).select(
        "spec_id", "source_id", F.size("_terms").alias("_nterms"), F.explode("_terms").alias("term"))
    found = as_words(postings.join(broadcast_if_small(asked.select("source_id", "term").distinct()), ["source_id", "term"]),
                     "source_id", "term")
    return found.join(asked, ["source_id", "term"]).groupBy("spec_id", "_nterms", "word").agg(
        F.bit_and("bits").alias("bits"), F.count(F.lit(1)).alias("_hits")).filter(
        (F.col("_hits") == F.col("_nterms")) & (F.col("bits") != 0)).select("spec_id", "word", "bits")


def spec_matches(field_index: DataFrame, postings: DataFrame, specs: DataFrame) -> DataFrame:
    return match_field_specs(field_index, specs).unionByName(match_text_specs(postings, specs))


# --- request answers ----------------------------------------------------------

def names_no_field(ftype: Column, field_path: Column) -> Column:
    """Whether a field filter has a null or blank path. It is part of its request's
    fingerprint, but skipped when the request is answered."""
    return (F.lower(ftype) == "field") & (F.coalesce(trim_control(field_path), F.lit("")) == "")


def request_specs(filters: DataFrame) -> DataFrame:
    """Per (source_id, request_hash): its distinct filter specs."""
    kind = F.lower(F.col("type"))
    key = F.coalesce(trim_control(F.col("field_path")), F.lit(""))
    value = F.coalesce(F.col("value_contains"), F.lit(""))
    spec = filters.select(
        "source_id", "request_hash", "filters_op",
        F.when(kind == "field", F.lit("field")).otherwise(F.lit("text")).alias("spec_kind"),
        F.when(kind == "field", key).otherwise(F.lit("")).alias("field_key"),
        F.when(kind == "field", F.col("op")).otherwise(F.lit("")).alias("op"),
        F.when((kind == "field") & (F.col("op") == "contains"), value).otherwise(F.lit("")).alias("value"),
        F.when(kind == "text", F.col("query")).otherwise(F.lit("")).alias("query"),
    )
    return spec.distinct()


def payload_matches(of_payload: DataFrame, matches: DataFrame) -> DataFrame:
    """(payload_id, word, any_bits, all_bits): entries that some and that all specs of a payload match.

    ``of_payload`` has a row (payload_id, spec_id, specs) for each of a payload's ``specs`` specs.
    """
    met = matches.join(broadcast_if_small(of_payload), "spec_id").groupBy("payload_id", "specs", "word").agg(
        F.bit_or("bits").alias("any_bits"), F.bit_and("bits").alias("_all"), F.count(F.lit(1)).alias("_n"))
    return met.select("payload_id", "word", "any_bits",
                      F.when(F.col("_n") == F.col("specs"), F.col("_all")).otherwise(0).alias("all_bits"))


def payload_validity(req_specs: DataFrame, specs: DataFrame) -> DataFrame:
    """(source_id, request_hash, valid, matchable) per payload with specs."""
    return req_specs.join(specs.select(*SPEC_KEY, "valid"), SPEC_KEY, "left").groupBy(
        "source_id", "request_hash").agg(F.bool_and(F.coalesce("valid", F.lit(True))).alias("valid"))
