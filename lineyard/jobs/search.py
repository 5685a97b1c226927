"""Jobs that answer filter requests: normalising, counting, paging and searching."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lineyard.functions.text import code_points, document_store_terms, store_terms, trim_control
from lineyard.jobs.profiles import plain_value
from lineyard.operators import filters as flt
from lineyard.operators import line_words as words
from lineyard.operators.numbering import blocked_running_sums
from lineyard.operators.spelling import close_words
from lineyard.operators.substrings import substring_matches
from lineyard.plans.snapshots import update_snapshots
from lineyard.plans.table_set import TableSet
from lineyard.session import new_shared_path, shared_dir
from lineyard.sources.entries import LogStore

SNIPPET_CHARS = 500
DEFAULT_PAGE_LIMIT = 10
MAX_PAGE_LIMIT = 500
# Known words suggested for each unknown one.
SUGGESTIONS = 5
# Words of a request's matches that are numbered together.
RANK_BLOCK = 1 << 16
# Percent of a filter's matches that must carry a value for it to be reported.
LEAST_SHARE = 1


def _requests(store: LogStore) -> DataFrame:
    return store.table("count_requests")


def normalize_filter_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Effective normalised filters of every request, one row per filter."""
    return flt.exploded_filters(_requests(LogStore.of(spark, tables_dir))).select(
        "request_id", "position", "filters_op", "type", "field_path", "op", "value_contains", "query")


def request_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SHA-256 fingerprint of each request's normalised filters and connective."""
    return flt.normalized_requests(_requests(LogStore.of(spark, tables_dir))).select(
        "request_id", "source_id", "request_hash")


def field_filter_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per asked-for field filter and source: entries the field index matches."""
    store = LogStore.of(spark, tables_dir)
    fl = flt.exploded_filters(_requests(store)).filter(F.lower("type") == "field")
    params = fl.select(
        trim_control(F.col("field_path")).alias("field_key"), "op",
        F.coalesce("value_contains", F.lit("")).alias("value"),
    ).filter(F.col("field_key") != "").distinct()
    params = flt.with_pattern(params)
    params = params.filter((F.col("op") != "contains") | F.col("pattern").isNotNull())
    # Lines with the same values under a key match the same filters, so they are counted first.
    held = store.field_index().groupBy("source_id", "field_key", "line_no").agg(
        F.sort_array(F.collect_set(flt.index_leaf())).alias("leaves"))
    held = held.groupBy("source_id", "field_key", "leaves").agg(F.count(F.lit(1)).alias("lines"))
    hits = held.join(flt.broadcast_if_small(params), "field_key").filter(F.exists("leaves", flt.field_predicate))
    return hits.groupBy("source_id", "field_key", "op", "value").agg(F.sum("lines").alias("match_count"))


def _text_queries(store: LogStore) -> DataFrame:
    fl = flt.exploded_filters(_requests(store)).filter(F.lower("type") == "text")
    return fl.select("query").distinct()


def build_text_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Term postings of all parsed entries: (source_id, term, line_no)."""
    return LogStore.of(spark, tables_dir).postings().select("source_id", "term", "line_no")


def full_text_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per asked-for text query and source: entries holding all of its terms."""
    store = LogStore.of(spark, tables_dir)
    queries = _text_queries(store).withColumn("_terms", flt.query_terms(F.col("query")))
    queries = queries.withColumn("_nterms", F.size("_terms")).filter(F.col("_nterms") > 0)
    qterms = flt.broadcast_if_small(queries.select("query", "_nterms", F.explode("_terms").alias("term")))
    hits = store.postings().join(qterms, "term").groupBy("source_id", "query", "line_no", "_nterms").agg(
        F.count(F.lit(1)).alias("_hits"))
    return hits.filter(F.col("_hits") == F.col("_nterms")).groupBy("source_id", "query").agg(
        F.count(F.lit(1)).alias("match_count"))


def full_text_search_store_parity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full-text counts as full_text_search, with PostgreSQL-style word
    splitting: host names, e-mail addresses, versions, signed numbers and
    hyphenated words (plus their parts) are terms of their own."""
    store = LogStore.of(spark, tables_dir)
    queries = _text_queries(store).withColumn("_terms", store_terms(F.col("query")))
    queries = queries.withColumn("_nterms", F.size("_terms")).filter(F.col("_nterms") > 0)
    qterms = flt.broadcast_if_small(queries.select("query", "_nterms", F.explode("_terms").alias("term")))
    postings = store.entries().filter("is_parsed").select(
        "source_id", "line_no", F.explode(document_store_terms(F.col("cleaned_json"))).alias("term"))
    hits = postings.join(qterms, "term").groupBy("source_id", "query", "line_no", "_nterms").agg(
        F.count(F.lit(1)).alias("_hits"))
    return hits.filter(F.col("_hits") == F.col("_nterms")).groupBy("source_id", "query").agg(
        F.count(F.lit(1)).alias("match_count"))


def substring_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per asked-for text query and source: entries whose document text contains it.

    Unparsed entries match every query.
    """
    store = LogStore.of(spark, tables_dir)
    queries, entries = _text_queries(store), store.entries()
    parsed = substring_matches(
        entries.filter("is_parsed").select("source_id", "line_no", F.col("cleaned_json").alias("text")), queries)
    unparsed = entries.filter(~F.col("is_parsed")).groupBy("source_id").agg(F.count(F.lit(1)).alias("n"))
    # One row per source beside each query; every such pair is a row of the result.
    everywhere = queries.crossJoin(unparsed).select("source_id", "query", "n")
    return parsed.groupBy("source_id", "query").agg(F.count(F.lit(1)).alias("n")).unionByName(everywhere).groupBy(
        "source_id", "query").agg(F.sum("n").alias("match_count"))


def search_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known words and field names close to those that requests ask for in vain."""
    store = LogStore.of(spark, tables_dir)
    filters = flt.exploded_filters(_requests(store))
    terms = filters.filter(F.lower("type") == "text").select(
        "source_id", F.lit("text").alias("kind"), F.explode(flt.query_terms(F.col("query"))).alias("asked"))
    fields = filters.filter(F.lower("type") == "field").select(
        "source_id", F.lit("field").alias("kind"), trim_control(F.col("field_path")).alias("asked")).filter("asked != ''")
    words = store.postings().select("source_id", F.lit("text").alias("kind"), F.col("term").alias("word"))
    keys = store.field_index().select("source_id", F.lit("field").alias("kind"), F.col("field_key").alias("word"), "line_no") \
        .distinct().drop("line_no")
    known = words.unionByName(keys).groupBy("source_id", "kind", "word").agg(F.count(F.lit(1)).alias("entries"))
    unknown = terms.unionByName(fields).distinct().join(
        known.withColumnRenamed("word", "asked"), ["source_id", "kind", "asked"], "left_anti")
    return close_words(unknown, known, SUGGESTIONS)


# --- request answering ---------------------------------------------------------

def _kept(df: DataFrame) -> DataFrame:
    """A derived table that several branches or jobs read, checkpointed to the
    shared folder: computed once, and later plans start from it instead of
    carrying (and re-optimising) its whole lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


class _Answers:
    """Shared pieces for answering requests: normalised requests, their filter
    specs, the entries each spec matches, payload matches and counts.

    Everything here is built once per store (``of``) and checkpointed, for the
    requests of every kind together, so count, page and total jobs share one
    pass of spec matching.
    """

    @classmethod
    def of(cls, store: LogStore) -> "_Answers":
        if "answers" not in store.shared:
            store.shared["answers"] = cls(store)
        return store.shared["answers"]

    def __init__(self, store: LogStore):
        self.store = store
        self.requests = _kept(flt.normalized_requests(_requests(store)))
        filters = self.requests.select(
            "source_id", "request_hash", F.col("connective").alias("filters_op"),
            F.posexplode("effective").alias("_pos", "f"),
        ).select("source_id", "request_hash", "filters_op", "_pos", "f.*") \
            .filter(~flt.names_no_field(F.col("type"), F.col("field_path")))
        self.req_specs = _kept(flt.request_specs(filters))
        self.specs = _kept(flt.filter_specs(filters.select(
            "source_id", "type", "field_path", "op", "value_contains", "query"))
            .withColumn("spec_id", F.monotonically_increasing_id()))
        payload = ["source_id", "request_hash"]
        self.payloads = _kept(
            self.requests.select(*payload, "connective").distinct()
            .join(self.req_specs.groupBy(*payload).agg(F.count(F.lit(1)).alias("specs")), payload, "left")
            .join(flt.payload_validity(self.req_specs, self.specs), payload, "left")
            .withColumn("payload_id", F.monotonically_increasing_id()))
        of_payload = self.req_specs.join(self.specs, flt.SPEC_KEY).join(self.payloads, payload).select(
            "payload_id", "spec_id", "specs")
        self.matches = _kept(flt.spec_matches(store.field_index(), store.passing_postings(), self.specs))
        self.words = _kept(flt.payload_matches(of_payload, self.matches))
        self.totals = _kept(store.entries().groupBy("source_id").agg(F.count(F.lit(1)).alias("total")))
        self._counts: dict[bool, DataFrame] = {}

    def of_kind(self, kind: str) -> DataFrame:
        return self.requests.filter(F.col("kind") == kind)

    def unfiltered(self, requests: DataFrame) -> DataFrame:
        """The requests or payloads that have no filter to apply."""
        return requests.join(self.req_specs, ["source_id", "request_hash"], "left_anti")

    def matched(self) -> DataFrame:
        """(payload_id, source_id, request_hash, word, bits): matches of valid payloads with filters."""
        bits = F.when(F.col("connective") == "or", F.col("any_bits")).otherwise(F.col("all_bits"))
        valid = flt.broadcast_if_small(self.payloads.filter("valid").drop("valid", "specs"))
        return self.words.join(valid, "payload_id").select(
            "payload_id", "source_id", "request_hash", "word", bits.alias("bits")).filter("bits != 0")

    def payload_counts(self, approximate: bool = False) -> DataFrame:
        """(source_id, request_hash, match_count) of every payload, null if invalid."""
        if approximate not in self._counts:
            self._counts[approximate] = _kept(self._payload_counts(approximate))
        return self._counts[approximate]

    def _payload_counts(self, approximate: bool) -> DataFrame:
        if approximate:
            counted = words.with_lines(self.matched().select("payload_id", "word", "bits")).groupBy("payload_id").agg(
                F.approx_count_distinct("line_no", 0.01).alias("_n"))
        else:
            counted = self.matched().groupBy("payload_id").agg(F.sum(words.size()).alias("_n"))
        out = self.payloads.join(counted, "payload_id", "left").join(self.totals, "source_id", "left")
        total = F.coalesce("total", F.lit(0))
        n = F.when(F.col("specs").isNull(), total) \
            .when(~F.col("valid"), F.lit(None)) \
            .otherwise(F.least(F.coalesce("_n", F.lit(0)), total))
        return out.select("source_id", "request_hash", n.cast("long").alias("match_count"))


def _updated_snapshots(store: LogStore) -> DataFrame:
    """Count snapshots after every count request with filters has a count at its source's revision."""
    ans = _Answers.of(store)
    tables = TableSet(store.spark, new_shared_path(store.spark, "count_snapshots"))
    change = tables.change()
    change.replace("count_snapshots", store.table("count_snapshots").dropDuplicates(["source_id", "request_hash"]))
    change.replace("ingest_state", store.table("ingest_checkpoints"))
    change.commit()
    return update_snapshots(tables, ans.of_kind("count").filter(F.size("effective") > 0),
                            lambda due: ans.payload_counts().join(due, ["source_id", "request_hash"], "left_semi"))


def count_snapshot_upserts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored match counts once all count requests are answered."""
    return _updated_snapshots(LogStore.of(spark, tables_dir))


def answer_count_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact match count of every count request over its source's entries.

    Requests without filters take the source's entry counter; the counts of the
    others are stored back as ready count snapshots at the current revision.
    """
    store = LogStore.of(spark, tables_dir)
    ans = _Answers.of(store)
    _updated_snapshots(store)
    return ans.of_kind("count").select("request_id", "source_id", "request_hash").join(
        ans.payload_counts(), ["source_id", "request_hash"], "left").select(
        "request_id", "source_id", "request_hash", "match_count")


def estimate_match_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate match count per count request (HyperLogLog over matched lines)."""
    ans = _Answers.of(LogStore.of(spark, tables_dir))
    counts = ans.payload_counts(approximate=True)
    return ans.of_kind("count").select("request_id", "source_id", "request_hash").join(
        counts, ["source_id", "request_hash"], "left").select(
        "request_id", F.col("match_count").alias("approx_count"))


def combined_filter_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per count request and effective filter: its own count, AND and OR counts.

    A field filter without a path is skipped in the combined counts; alone it leaves
    every entry of the source.
    """
    ans = _Answers.of(LogStore.of(spark, tables_dir))
    spec_counts = ans.matches.groupBy("spec_id").agg(F.sum(words.size()).alias("_spec_n")).join(
        ans.specs.select("spec_id", *flt.SPEC_KEY), "spec_id").drop("spec_id")
    # Per payload: lines hit by any spec (OR) and by all of them (AND).
    combos = ans.words.groupBy("payload_id").agg(
        F.sum(words.size("any_bits")).alias("_any"), F.sum(words.size("all_bits")).alias("_all"))
    payloads = ans.payloads.join(combos, "payload_id", "left").drop("payload_id", "connective")
    per_filter = ans.of_kind("count").select(
        "request_id", "source_id", "request_hash", F.posexplode("effective").alias("_pos", "f")
    ).select(
        "request_id", "source_id", "request_hash", (F.col("_pos") + 1).cast("int").alias("position"),
        F.when(F.lower("f.type") == "field", F.lit("field")).otherwise(F.lit("text")).alias("spec_kind"),
        F.when(F.lower("f.type") == "field", F.coalesce(trim_control(F.col("f.field_path")), F.lit("")))
        .otherwise(F.lit("")).alias("field_key"),
        F.when(F.lower("f.type") == "field", F.col("f.op")).otherwise(F.lit("")).alias("op"),
        F.when((F.lower("f.type") == "field") & (F.col("f.op") == "contains"),
               F.coalesce("f.value_contains", F.lit(""))).otherwise(F.lit("")).alias("value"),
        F.when(F.lower("f.type") == "text", F.col("f.query")).otherwise(F.lit("")).alias("query"),
        flt.names_no_field(F.col("f.type"), F.col("f.field_path")).alias("_skipped"),
    )
    joined = (
        per_filter.join(spec_counts, flt.SPEC_KEY, "left")
        .join(payloads, ["source_id", "request_hash"], "left")
        .join(ans.totals, "source_id", "left")
    )
    total = F.coalesce("total", F.lit(0))
    valid = F.coalesce("valid", F.lit(True))
    no_specs = F.col("specs").isNull()
    filter_n = F.when(~valid, None).when(F.col("_skipped"), total).otherwise(F.coalesce("_spec_n", F.lit(0)))
    all_n = F.when(~valid, None).when(no_specs, total).otherwise(F.coalesce("_all", F.lit(0)))
    any_n = F.when(~valid, None).when(no_specs, total).otherwise(F.coalesce("_any", F.lit(0)))
    return joined.select(
        "request_id", "position",
        filter_n.cast("long").alias("filter_matches"),
        all_n.cast("long").alias("all_matches"),
        any_n.cast("long").alias("any_matches"),
    )


def _level(n: Column) -> Column:
    """Levels of numbers, each up to eight times the one before; a larger number never has a lower one."""
    return F.floor(F.log2(n) / 3)


def distinguishing_match_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header values that a filter's matches carry more often than their source's entries do.

    A value must be carried by at least ``LEAST_SHARE`` percent of the matches. Matches and
    values have a level by their number, and matches only meet values that are frequent
    enough to reach that share, so ids and other one-off values meet small filters alone.
    """
    store = LogStore.of(spark, tables_dir)
    ans = _Answers.of(store)
    asked = ans.of_kind("count").select("source_id", "request_hash").distinct()
    matches = ans.matched().join(asked, ["source_id", "request_hash"], "left_semi")
    parsed = store.entries().filter("is_parsed").groupBy("source_id").agg(F.count(F.lit(1)).alias("_parsed"))
    sizes = _kept(matches.groupBy("payload_id", "source_id", "request_hash").agg(F.sum(words.size()).alias("match_count"))
        .join(parsed, "source_id"))

    value = ["source_id", "field_path", "value_type", "value_text"]
    carried = store.field_index().filter(F.col("value_text").isNotNull()).select(
        "source_id", "line_no", "field_path", "value_type", plain_value(F.col("value_type"), F.col("value_text")).alias("value_text")).distinct()
    least = sizes.groupBy("source_id").agg(F.min("match_count").alias("_least"))
    common = _kept(carried.groupBy(*value).agg(F.count(F.lit(1)).alias("source_entries")).join(least, "source_id")
        .filter(F.col("source_entries") * 100 >= F.col("_least") * LEAST_SHARE).drop("_least")
        .withColumn("value_id", F.monotonically_increasing_id()).withColumn("level", _level(F.col("source_entries") * 100)))
    carriers = words.as_words(carried.join(common, value), "source_id", "value_id", "level").withColumnRenamed("bits", "_carried")
    levels = flt.broadcast_if_small(sizes.select("payload_id", F.explode(F.sequence(
        _level(F.col("match_count") * LEAST_SHARE), _level(F.col("_parsed") * 100))).alias("level")))
    found = matches.join(levels, "payload_id").join(carriers, ["source_id", "word", "level"]).groupBy("payload_id", "value_id").agg(
        F.sum(words.size(F.col("bits").bitwiseAND(F.col("_carried")))).alias("match_entries"))
    shares = found.join(sizes, "payload_id").join(common.drop("source_id", "level"), "value_id")
    # Shares are compared as whole numbers, so equal ones never differ by rounding.
    more = F.col("match_entries").cast("decimal(19,0)") * F.col("_parsed") > F.col("source_entries").cast("decimal(19,0)") * F.col("match_count")
    lift = (F.col("match_entries") / F.col("match_count")) / (F.col("source_entries") / F.col("_parsed"))
    return shares.filter((F.col("match_entries") * 100 >= F.col("match_count") * LEAST_SHARE) & more).select(
        "source_id", "request_hash", *value[1:], "match_count", "match_entries", "source_entries", lift.alias("lift"))


def _preview_requests(ans: _Answers) -> DataFrame:
    """Valid preview requests with ``direction``, ``page_size`` and cursor."""
    if "preview_requests" not in ans.store.shared:
        ans.store.shared["preview_requests"] = _kept(_valid_previews(ans))
    return ans.store.shared["preview_requests"]


def _preview_words(requests: DataFrame, matched: DataFrame, keys: list[str]) -> DataFrame:
    """The words of matches after each request's cursor, with ``_before``, the matches on earlier ones."""
    found = requests.join(matched.select(*keys, "word", "bits"), keys).withColumn("bits", words.after_cursor()) \
        .filter("bits != 0").withColumn("_key", F.when(F.col("direction") == "asc", F.col("word")).otherwise(-F.col("word")))
    return blocked_running_sums(found, keys=["request_id"], order=["_key"], blocks=[F.floor(F.col("_key") / RANK_BLOCK)],
                                values={"_before": words.size()}, inclusive=False).drop("_key")


def _valid_previews(ans: _Answers) -> DataFrame:
    direction = F.coalesce(F.lower(trim_control(F.col("sort_dir"))), F.lit("desc"))
    cursor_dir = F.lower(trim_control(F.col("cursor_dir")))
    size = F.least(F.greatest(F.coalesce("page_limit", F.lit(DEFAULT_PAGE_LIMIT)), F.lit(1)),
                   F.lit(MAX_PAGE_LIMIT))
    req = ans.of_kind("preview").select(
        "request_id", "source_id", "request_hash", direction.alias("direction"),
        size.cast("int").alias("page_size"), "cursor_line_no", cursor_dir.alias("_cursor_dir"),
    )
    ok = F.col("direction").isin("asc", "desc") & (
        F.col("_cursor_dir").isNull() | (F.col("_cursor_dir") == F.col("direction")))
    return req.filter(ok).drop("_cursor_dir")


def line_pages(requests: DataFrame) -> DataFrame:
    """One page of lines per request without filters, worked out from the line numbers alone.

    A source's lines are numbered 1 to ``total`` without gaps, so no entry is read.
    ``requests`` has request_id, source_id, direction, page_size, cursor_line_no and
    total (null: no lines). Adds ``rank``, ``line_no`` and ``_rows``, the page's length;
    requests with nothing after their cursor have no rows.
    """
    last = F.coalesce("total", F.lit(0))
    ascending = F.col("direction") == "asc"
    start = F.coalesce("cursor_line_no", F.when(ascending, F.lit(0)).otherwise(last + 1))
    start = F.least(F.greatest(start, F.lit(0)), last + 1)
    left = F.when(ascending, last - start).otherwise(start - 1)
    pages = requests.withColumn("_start", start).withColumn("_rows", F.least(left, "page_size")).filter("_rows > 0")
    step = F.when(ascending, F.col("rank")).otherwise(-F.col("rank"))
    return pages.withColumn("rank", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_rows").cast("long")))) \
        .withColumn("line_no", F.col("_start") + step) \
        .select("request_id", "source_id", "line_no", "page_size", "rank", "_rows")


def answer_preview_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One page of matches per valid preview request, in line order after its cursor.

    Requests with filters rank the matches that ``_Answers`` holds; of the others only
    the lines of the page itself are looked up.
    """
    store = LogStore.of(spark, tables_dir)
    ans = _Answers.of(store)
    req = _preview_requests(ans)
    per_request = Window.partitionBy("request_id")
    first = _preview_words(req, ans.matched(), ["source_id", "request_hash"]).filter(F.col("_before") < F.col("page_size"))
    page = words.with_lines(first).withColumn("rank", F.col("_before") + F.col("_at") + 1) \
        .filter(F.col("rank") <= F.col("page_size")) \
        .withColumn("_rows", F.count(F.lit(1)).over(per_request)) \
        .select("request_id", "source_id", "line_no", "page_size", "rank", "_rows")
    page = page.unionByName(line_pages(ans.unfiltered(req).join(ans.totals, "source_id", "left")))
    entries = store.entries().select("source_id", "line_no", "is_parsed", "raw_line", "event.headers")
    out = page.join(entries, ["source_id", "line_no"])
    chars = code_points(F.col("raw_line"))
    return out.select(
        "request_id", F.col("rank").cast("int").alias("rank"), "source_id", "line_no",
        # Headers nested too deeply for a variant stay as the document has them.
        F.coalesce(F.to_json(F.try_parse_json("headers")), "headers").alias("headers_json"),
        F.when(~F.col("is_parsed"), F.substring("raw_line", 1, SNIPPET_CHARS)).alias("raw_snippet"),
        F.when(~F.col("is_parsed"), chars > SNIPPET_CHARS).alias("raw_truncated"),
        (F.col("_rows") == F.col("page_size")).alias("page_full"),
    )


def keyset_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every match after each preview request's cursor, split into its pages."""
    store = LogStore.of(spark, tables_dir)
    ans = _Answers.of(store)
    req = _preview_requests(ans)
    every = words.as_words(store.entries().select("source_id", "line_no"), "source_id")
    found = _kept(_preview_words(req, ans.matched(), ["source_id", "request_hash"]).unionByName(
        _preview_words(ans.unfiltered(req), every, ["source_id"])))
    counts = found.groupBy("request_id").agg(F.sum(words.size()).alias("_n"))
    rank = F.col("_before") + F.col("_at")
    return words.with_lines(found.join(flt.broadcast_if_small(counts), "request_id")).select(
        "request_id",
        (F.floor(rank / F.col("page_size")) + 1).cast("long").alias("page_no"),
        "line_no",
        (F.floor(F.col("_n") / F.col("page_size")) + 1).cast("long").alias("pages"),
    )


def total_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match count and page total of each valid preview request (cursor ignored)."""
    ans = _Answers.of(LogStore.of(spark, tables_dir))
    req = _preview_requests(ans)
    counts = ans.payload_counts()
    out = req.join(counts, ["source_id", "request_hash"]).filter(F.col("match_count").isNotNull())
    pages = F.greatest(F.lit(1), F.ceil(F.col("match_count") / F.col("page_size")))
    return out.select("request_id", "match_count", F.col("page_size").alias("page_limit"),
                      pages.cast("long").alias("total_pages"))


def _cursor_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = LogStore.of(spark, tables_dir)
    req = _requests(store).filter(F.col("cursor_line_no").isNotNull()).select(
        "request_id", "source_id", F.col("cursor_line_no").alias("line_no"))
    return req.join(store.entries(), ["source_id", "line_no"])


def entry_detail_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed detail of the entry each request's cursor points at."""
    return _cursor_entries(spark, tables_dir).select(
        "request_id", "source_id", "line_no", "is_parsed", "parse_error", "cleaned_json")


def raw_line_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full raw line of the entry each request's cursor points at."""
    return _cursor_entries(spark, tables_dir).select("request_id", "source_id", "line_no", "raw_line")


def top_text_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty terms found in most entries of each source."""
    postings = LogStore.of(spark, tables_dir).postings()
    counts = postings.groupBy("source_id", "term").agg(F.count(F.lit(1)).alias("entries"))
    rank = F.row_number().over(Window.partitionBy("source_id").orderBy(F.desc("entries"), "term"))
    return counts.withColumn("rank", rank).filter(F.col("rank") <= 20).select(
        "source_id", F.col("rank").cast("int").alias("rank"), "term", "entries")



def preview_next_cursor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cursor of the next page of each preview request whose page is full:
    its direction and the line number of the page's last entry. Requests with a
    short page (the end of their matches) get no cursor."""
    pages = answer_preview_requests(spark, tables_dir).filter("page_full")
    req = _preview_requests(_Answers.of(LogStore.of(spark, tables_dir)))
    last = pages.groupBy("request_id").agg(F.max_by("line_no", "rank").alias("line_no"))
    return last.join(req.select("request_id", F.col("direction").alias("sort_dir")), "request_id").select(
        "request_id", "sort_dir", "line_no")


# DuckDB statements of the same results, read straight from the landed tables.
# Normalised effective filters of every request (shared by the two below).
NORMALIZED_REQUESTS_CTE = """
WITH r AS (
  SELECT request_id, source_id, kind, filters, legacy_field_path, legacy_value_contains,
         CASE WHEN lower(regexp_replace(coalesce(filters_op, ''), '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) = 'or'
              THEN 'or' ELSE 'and' END AS filters_op
  FROM count_requests),
n AS (
  SELECT request_id, source_id, kind, filters_op,
    CASE
      WHEN filters IS NOT NULL AND len(filters) > 0 THEN
        list_filter(list_transform(filters, lambda x: CASE
          WHEN x IS NULL THEN NULL
          WHEN lower(regexp_replace(coalesce(x.type, ''), '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) = 'field' THEN
            {'type': regexp_replace(x.type, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), 'field_path': x.fieldPath,
             'op': CASE WHEN replace(replace(lower(regexp_replace(coalesce(x.op, ''), '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')), '-', '_'), ' ', '_')
                             IN ('null', 'not_null', 'empty', 'not_empty')
                        THEN replace(replace(lower(regexp_replace(x.op, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')), '-', '_'), ' ', '_')
                        ELSE 'contains' END,
             'value_contains': x.valueContains, 'query': NULL::VARCHAR}
          WHEN lower(regexp_replace(coalesce(x.type, ''), '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) = 'text'
               AND regexp_replace(coalesce(x.query, ''), '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') <> '' THEN
            {'type': regexp_replace(x.type, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), 'field_path': NULL::VARCHAR,
             'op': NULL::VARCHAR, 'value_contains': NULL::VARCHAR,
             'query': regexp_replace(x.query, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')}
          ELSE NULL END), lambda y: y IS NOT NULL)
      WHEN regexp_replace(coalesce(legacy_field_path, ''), '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') <> '' THEN
        [{'type': 'field', 'field_path': regexp_replace(legacy_field_path, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'),
          'op': 'contains', 'value_contains': legacy_value_contains, 'query': NULL::VARCHAR}]
      ELSE [] END AS effective
  FROM r)
"""

# Fingerprint of every request, as a further CTE ``fp`` (kind, has_filters kept).
FINGERPRINTS_CTE = NORMALIZED_REQUESTS_CTE.rstrip() + """,
fp AS (
  SELECT request_id, source_id, kind, len(effective) > 0 AS has_filters,
         sha256(filters_op || array_to_string(list_transform(effective, lambda f: chr(10) || coalesce(f.type, '') || '|' ||
                coalesce(f.field_path, '') || '|' || coalesce(f.op, '') || '|' || coalesce(f.value_contains, '') || '|' ||
                coalesce(f.query, '')), '')) AS request_hash
  FROM n)
"""

REUSE_COUNT_SNAPSHOTS_SQL = FINGERPRINTS_CTE + """
SELECT k.source_id, k.request_hash, coalesce(c.source_revision, 0) AS current_revision,
       CASE WHEN s.status = 'ready' AND s.computed_revision = coalesce(c.source_revision, 0)
            THEN 'reuse' ELSE 'compute' END AS decision,
       CASE WHEN s.status = 'ready' AND s.computed_revision = coalesce(c.source_revision, 0)
            THEN s.match_count END AS stored_count,
       k.requests
FROM (SELECT source_id, request_hash, count(*) AS requests FROM fp WHERE kind = 'count' AND has_filters
      GROUP BY source_id, request_hash) k
LEFT JOIN ingest_checkpoints c USING (source_id)
LEFT JOIN (SELECT DISTINCT source_id, request_hash, status, computed_revision, match_count FROM count_snapshots) s
  USING (source_id, request_hash)
"""

STALE_COUNT_SNAPSHOTS_SQL = FINGERPRINTS_CTE + """
SELECT * FROM (
  SELECT s.source_id, s.request_hash,
         CASE WHEN c.source_id IS NULL THEN 'no_source'
              WHEN s.status <> 'ready' THEN 'pending'
              WHEN s.computed_revision IS NULL OR s.computed_revision < c.source_revision THEN 'old_revision'
         END AS reason,
         EXISTS (SELECT 1 FROM fp WHERE fp.kind = 'count' AND fp.source_id = s.source_id
                 AND fp.request_hash = s.request_hash) AS requested
  FROM (SELECT DISTINCT * FROM count_snapshots) s LEFT JOIN ingest_checkpoints c USING (source_id))
WHERE reason IS NOT NULL
"""

REQUEST_FINGERPRINTS_SQL = NORMALIZED_REQUESTS_CTE + """
SELECT request_id, source_id,
       sha256(filters_op || array_to_string(list_transform(effective, lambda f: chr(10) || coalesce(f.type, '') || '|' ||
              coalesce(f.field_path, '') || '|' || coalesce(f.op, '') || '|' || coalesce(f.value_contains, '') || '|' ||
              coalesce(f.query, '')), '')) AS request_hash
FROM n
"""

NORMALIZE_FILTER_REQUESTS_SQL = NORMALIZED_REQUESTS_CTE + """
SELECT request_id, CAST(pos AS INTEGER) AS position, filters_op, f.type, f.field_path, f.op,
       f.value_contains, f.query
FROM (SELECT request_id, filters_op, unnest(effective) AS f, unnest(range(1, len(effective) + 1)) AS pos FROM n)
"""
