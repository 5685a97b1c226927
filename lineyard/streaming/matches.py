"""Matching a stream of topic records against stored filters.

The filters are the index: each entry is taken apart into what a filter can ask for (its
header fields, its terms, and that it is there at all), and these parts are joined with
the filters that name them. So an entry meets only filters on fields and terms it has,
however many are stored. The stream keeps no state. It appends one narrow row per part
that satisfied a filter to a file sink, whose commit log makes a restarted query go on
without writing anything twice. Redelivered records and late ones are settled when the
sink is read: hits are counted by record, in the record's own hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineyard.functions.documents import analyze_documents
from lineyard.functions.text import document_terms
from lineyard.operators import filters as flt
from lineyard.operators.line_words import as_words, size
from lineyard.session import broadcast_if_small
from lineyard.sources.topics import topic_lines

RECORD = ("topic", "partition", "offset")
_PART = "struct<kind: string, name: string, value_text: string, is_null: boolean, is_empty: boolean>"


class StoredFilters:
    """The distinct filter lists of count requests, made ready to be looked up."""

    def __init__(self, requests: DataFrame):
        normal = flt.normalized_requests(requests.filter("kind = 'count'"))
        self.payloads = normal.select("source_id", "request_hash", F.col("connective").alias("filters_op")).distinct()
        applied = normal.select(
            "source_id", "request_hash", F.col("connective").alias("filters_op"), F.explode("effective").alias("f")).select(
            "source_id", "request_hash", "filters_op", "f.*").filter(~flt.names_no_field(F.col("type"), F.col("field_path")))
        specs = flt.filter_specs(applied)
        spec_id = F.sha2(F.to_json(F.struct(*flt.SPEC_KEY)), 256)  # the same after a restart
        requested = flt.request_specs(applied)
        refused = flt.payload_validity(requested, specs).filter(~F.col("valid"))
        self.payloads = self.payloads.join(refused, ["source_id", "request_hash"], "left_anti")
        self.requested = requested.select("source_id", "request_hash", spec_id.alias("spec_id"))
        self.specs = specs.filter("valid").withColumn("spec_id", spec_id)

    def lookup(self) -> DataFrame:
        """(source_id, kind, name, ...): a row for each part an entry must have; ``needed`` of a text filter's terms."""
        whole = self.payloads.join(self.requested, ["source_id", "request_hash"], "left_anti").select(
            "source_id", F.lit("entry").alias("kind"), F.lit("").alias("name"), F.lit("").alias("spec_id")).distinct()
        fields = self.specs.filter("spec_kind = 'field'").select(
            "source_id", F.lit("field").alias("kind"), F.col("field_key").alias("name"), "spec_id", "op", "value", "pattern", "plain")
        terms = self.specs.filter("spec_kind = 'text'").withColumn("_terms", flt.query_terms(F.col("query"))).select(
            "source_id", F.lit("term").alias("kind"), F.explode("_terms").alias("name"), "spec_id", F.size("_terms").alias("needed"))
        return fields.unionByName(terms, allowMissingColumns=True).unionByName(whole, allowMissingColumns=True)


def _parts() -> Column:
    """What filters can ask of an entry, as one array."""
    none = F.lit(None)
    fields = F.transform("header_leaves", lambda x: F.struct(
        F.lit("field"), x["field_key"], x["value_text"], x["is_null"], x["is_empty"]).cast(_PART))
    terms = F.transform(document_terms(F.col("cleaned_json")), lambda t: F.struct(F.lit("term"), t, none, none, none).cast(_PART))
    whole = F.array(F.struct(F.lit("entry"), F.lit(""), none, none, none).cast(_PART))
    nothing = F.array().cast(f"array<{_PART}>")
    return F.concat(whole, F.coalesce(fields, nothing), F.coalesce(terms, nothing))


def filter_hits(records: DataFrame, registry: DataFrame, stored: StoredFilters) -> DataFrame:
    """A row for each part of a record's entry that a stored filter looks for; no state, copies kept."""
    lines = topic_lines(records, registry)
    parts = analyze_documents(lines).select(
        "source_id", *RECORD, F.date_trunc("hour", "record_ts").alias("hour_start"), F.explode(_parts()).alias("part")).select(
        "source_id", *RECORD, "hour_start", "part.*")
    met = parts.join(broadcast_if_small(stored.lookup()), ["source_id", "kind", "name"])
    return met.filter((F.col("kind") != "field") | flt.field_predicate()).select(
        "source_id", *RECORD, "hour_start", "spec_id", "name", "needed")


def hourly_matches(hits: DataFrame, stored: StoredFilters) -> DataFrame:
    """(source_id, request_hash, hour_start, match_count) of all hits so far, each record once.

    Records are handled as words of 64 neighbouring offsets, in which copies fall together.
    """
    place = ["source_id", "topic", "partition", "hour_start"]
    parts = as_words(hits.withColumnRenamed("offset", "line_no"), *place, "spec_id", "needed", "name")
    met = parts.groupBy(*place, "word", "spec_id", "needed").agg(F.bit_and("bits").alias("bits"), F.count("*").alias("_found")) \
        .filter((F.col("_found") >= F.coalesce("needed", F.lit(1))) & (F.col("bits") != 0))
    asked = stored.requested.groupBy("source_id", "request_hash").agg(F.count("*").alias("_filters"))
    payloads = stored.payloads.join(asked, ["source_id", "request_hash"], "left")
    of_payload = stored.requested.unionByName(
        payloads.filter("_filters is null").select("source_id", "request_hash", F.lit("").alias("spec_id")))
    counted = met.join(of_payload, ["source_id", "spec_id"]).groupBy("request_hash", *place, "word").agg(
        F.bit_or("bits").alias("_any"), F.bit_and("bits").alias("_all"), F.count("*").alias("_met"))
    lines = F.when(F.col("filters_op") != "and", size("_any")).when(F.col("_met") < F.col("_filters"), 0).otherwise(size("_all"))
    return counted.join(payloads, ["source_id", "request_hash"]).groupBy("source_id", "request_hash", "hour_start").agg(
        F.sum(lines).alias("match_count")).filter("match_count > 0")
