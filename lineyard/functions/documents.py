"""Arrow-batched document analysis: one pass of :mod:`jsondoc` per entry.

``analyze_documents`` appends the parse result, the cleaned document text and
everything later jobs need from the document tree (header slots, header leaves,
cleaning counts, shape) in one ``mapInArrow`` over the entry rows. It is narrow:
no shuffle, rows stay in their partitions, and the documents of one slice of an
Arrow batch are in memory at a time.
"""

from __future__ import annotations

import gc
from contextlib import contextmanager
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lineyard.functions import jsondoc
from lineyard.functions.batches import in_slices

# Bytes of text whose documents are held as Python objects at a time.
SLICE_BYTES = 1_000_000

SLOT_TYPE = T.StructType([
    T.StructField("header_key", T.StringType()),
    T.StructField("original", T.StringType()),
    T.StructField("decoded", T.StringType()),
    T.StructField("final_value", T.StringType()),
])

LEAF_TYPE = T.StructType([
    T.StructField("field_path", T.StringType()),
    T.StructField("field_key", T.StringType()),
    T.StructField("value_type", T.StringType()),
    T.StructField("value_text", T.StringType()),
    T.StructField("is_null", T.BooleanType()),
    T.StructField("is_empty", T.BooleanType()),
])

EVENT_TYPE = T.StructType([
    T.StructField("raw_timestamp", T.StringType()),
    T.StructField("timestamp_text", T.StringType()),
    T.StructField("user", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("flag", T.BooleanType()),
    T.StructField("headers", T.StringType()),
])

ANALYSIS_FIELDS = [
    T.StructField("is_parsed", T.BooleanType()),
    T.StructField("parse_error", T.StringType()),
    T.StructField("cleaned_json", T.StringType()),
    T.StructField("root_type", T.StringType()),
    T.StructField("depth", T.IntegerType()),
    T.StructField("leaves", T.LongType()),
    T.StructField("values_changed", T.LongType()),
    T.StructField("replacements", T.LongType()),
    T.StructField("header_slots", T.ArrayType(SLOT_TYPE)),
    T.StructField("header_leaves", T.ArrayType(LEAF_TYPE)),
    T.StructField("event", EVENT_TYPE),
]

_SLOT_ARROW = pa.list_(pa.struct([(f.name, pa.string()) for f in SLOT_TYPE.fields]))
_LEAF_ARROW = pa.list_(pa.struct([
    ("field_path", pa.string()), ("field_key", pa.string()), ("value_type", pa.string()),
    ("value_text", pa.string()), ("is_null", pa.bool_()), ("is_empty", pa.bool_()),
]))
_EVENT_ARROW = pa.struct(list(zip(EVENT_TYPE.names, [pa.string()] * 4 + [pa.float64(), pa.bool_(), pa.string()])))
_ARROW_TYPES = [pa.bool_(), pa.string(), pa.string(), pa.string(), pa.int32(), pa.int64(),
                pa.int64(), pa.int64(), _SLOT_ARROW, _LEAF_ARROW, _EVENT_ARROW]

_safe = jsondoc.storable


def analyze_text(text):
    """Analysis tuple of one trimmed line, in ``ANALYSIS_FIELDS`` order."""
    ok, error, doc = jsondoc.parse(text)
    if not ok:
        return (False, error) + (None,) * (len(ANALYSIS_FIELDS) - 2)
    storable = jsondoc.is_storable(text)
    doc, slots, changed, replaced = jsondoc.clean(doc, storable)
    leaves, event = jsondoc.header_leaves(doc), jsondoc.event_members(doc)
    if not storable:
        slots = [tuple(map(_safe, slot)) for slot in slots]
        leaves = [(_safe(p), _safe(k), t, _safe(v), n, e) for p, k, t, v, n, e in leaves]
        event = tuple(_safe(m) if isinstance(m, str) else m for m in event)
    compact, depth, scalars = jsondoc.described(doc)
    return (True, None, compact, jsondoc.root_type(doc), depth, scalars, changed, replaced, slots, leaves,
            dict(zip(EVENT_TYPE.names, event)))


def _structs(rows, kind):
    """Tuples as an array of structs; None gives null."""
    columns = list(zip(*[r or (None,) * kind.num_fields for r in rows])) or [()] * kind.num_fields
    arrays = [pa.array(column, field.type) for column, field in zip(columns, kind)]
    return pa.StructArray.from_arrays(arrays, fields=list(kind), mask=pa.array([r is None for r in rows], pa.bool_()))


def _arrow(column, kind):
    """One analysis column as Arrow data; structs are taken apart first, which is faster than from Python objects."""
    if pa.types.is_struct(kind):
        return _structs([members and tuple(members.values()) for members in column], kind)
    if pa.types.is_list(kind):
        ends = list(accumulate((len(rows or ()) for rows in column), initial=0))
        held = _structs([row for rows in column for row in rows or ()], kind.value_type)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), held, type=kind, mask=pa.array([r is None for r in column], pa.bool_()))
    return pa.array(column, kind)


@contextmanager
def _no_collector():
    """Without Python's cycle collector: documents hold no cycles, and it takes a third of the time."""
    running = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if running:
            gc.enable()


def _analyzed(texts):
    """The analysis columns of some lines."""
    results = [analyze_text(t) if t is not None else (None,) * len(ANALYSIS_FIELDS) for t in texts]
    columns = list(zip(*results)) if results else [[] for _ in _ARROW_TYPES]
    return [_arrow(column, kind) for column, kind in zip(columns, _ARROW_TYPES)]


def _analyze_batches(text_col):
    def run(batches):
        for batch in in_slices(batches, text_col, SLICE_BYTES):
            with _no_collector():
                arrays = _analyzed(batch.column(text_col).to_pylist())
            yield pa.RecordBatch.from_arrays(
                batch.columns + arrays,
                names=batch.schema.names + [f.name for f in ANALYSIS_FIELDS],
            )
    return run


def analyze_documents(df: DataFrame, text_col: str = "raw_line") -> DataFrame:
    """Append the document analysis columns to every row of ``df``."""
    schema = T.StructType(df.schema.fields + ANALYSIS_FIELDS)
    return df.mapInArrow(_analyze_batches(text_col), schema)


def _annotate_batches(batches):
    for batch in in_slices(batches, "cleaned_json", SLICE_BYTES):
        rows = {"source_id": [], "line_no": [], "path": [], "original": [], "decoded": []}
        for sid, line_no, text in zip(batch.column("source_id").to_pylist(),
                                      batch.column("line_no").to_pylist(),
                                      batch.column("cleaned_json").to_pylist()):
            ok, _, doc = jsondoc.parse(text)
            if not ok:
                continue
            for path, original, decoded in jsondoc.annotate_base64(doc):
                rows["source_id"].append(sid)
                rows["line_no"].append(line_no)
                rows["path"].append(_safe(path))
                rows["original"].append(_safe(original))
                rows["decoded"].append(_safe(decoded))
        yield pa.RecordBatch.from_pydict(rows, schema=pa.schema([
            ("source_id", pa.string()), ("line_no", pa.int64()), ("path", pa.string()),
            ("original", pa.string()), ("decoded", pa.string()),
        ]))


def annotate_decoded_headers(entries: DataFrame) -> DataFrame:
    """Base64 strings below header/headers/authorization/auth members, any depth."""
    parsed = entries.filter(F.col("is_parsed")).select("source_id", "line_no", "cleaned_json")
    return parsed.mapInArrow(
        _annotate_batches,
        "source_id string, line_no long, path string, original string, decoded string",
    )
