"""Growing log files, rebuilt from their append history and cut into lines.

A file's content is its appends in ``write_seq`` order after the last truncate.
The content is never assembled per file: each append learns its byte position and
the number of newlines before it from blocked running sums, is split into pieces
at its own newlines, and only the pieces that straddle append boundaries are
regrouped by line. So the largest unit of work is one append or one line, never
one file, however much of the data a hot file holds.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineyard.functions.batches import in_slices
from lineyard.functions.text import trim_control, utf8_text
from lineyard.operators.numbering import blocked_running_sums, dense_numbers

# Writes per running-sum block and lines per numbering block.
WRITE_BLOCK = 1 << 16
LINE_BLOCK = 1 << 16


def kept_appends(appends: DataFrame) -> DataFrame:
    """Appends after each file's last truncate, copies dropped, with positions.

    Adds ``size`` (bytes), ``newlines``, ``start`` (byte position of the append in
    the kept content) and ``newlines_before``.
    """
    last_truncate = (
        appends.filter(F.col("kind") == "truncate")
        .groupBy("source_path")
        .agg(F.max("write_seq").alias("_last_truncate"))
    )
    kept = (
        appends.filter(F.col("kind") == "append")
        .join(last_truncate, "source_path", "left")
        .filter(F.col("_last_truncate").isNull() | (F.col("write_seq") > F.col("_last_truncate")))
        .drop("_last_truncate")
        .withColumn("data", F.coalesce(F.col("data"), F.lit(b"").cast("binary")))
        .withColumn("size", F.octet_length("data").cast("long"))
        .withColumn(
            "newlines",
            (F.col("size") - F.octet_length(F.replace(F.col("data").cast("string"), F.lit("\n"), F.lit("")))).cast("long"),
        )
    )
    return blocked_running_sums(
        kept,
        keys=["source_path"],
        order=["write_seq"],
        blocks=[F.floor(F.col("write_seq") / WRITE_BLOCK)],
        values={"start": F.col("size"), "newlines_before": F.col("newlines")},
        inclusive=False,
        drop_repeats_of=["write_seq"],
    )


def content_sizes(appends: DataFrame) -> DataFrame:
    """Per file with any write: kept content ``size`` (0 when everything was
    truncated away) and ``last_written_at`` of the kept appends."""
    paths = appends.select("source_path").distinct()
    kept = kept_appends(appends).groupBy("source_path").agg(
        F.sum("size").cast("long").alias("size"),
        F.max("written_at").alias("last_written_at"),
    )
    return paths.join(kept, "source_path", "left").select(
        "source_path", F.coalesce("size", F.lit(0)).cast("long").alias("size"), "last_written_at")


_PIECE_SCHEMA = pa.schema([
    ("source_path", pa.string()), ("line_index", pa.int64()), ("write_seq", pa.int64()),
    ("piece_start", pa.int64()), ("piece", pa.binary()), ("terminated", pa.bool_()),
    ("whole", pa.bool_()),
])


def _split_batches(batches):
    for batch in in_slices(batches, "data"):
        out = {name: [] for name in _PIECE_SCHEMA.names}
        cols = [batch.column(c).to_pylist() for c in
                ("source_path", "write_seq", "start", "newlines_before", "data")]
        for path, seq, start, before, data in zip(*cols):
            parts = data.split(b"\n")
            last = len(parts) - 1
            pos = start
            for j, part in enumerate(parts):
                terminated = j < last
                if not terminated and not part:
                    break
                out["source_path"].append(path)
                out["line_index"].append(before + j)
                out["write_seq"].append(seq)
                out["piece_start"].append(pos)
                out["piece"].append(part)
                out["terminated"].append(terminated)
                out["whole"].append(terminated and j > 0)
                pos += len(part) + 1
        yield pa.RecordBatch.from_pydict(out, schema=_PIECE_SCHEMA)


def line_pieces(positioned: DataFrame) -> DataFrame:
    """Split each positioned append at its newlines (narrow, Arrow batches)."""
    return positioned.select("source_path", "write_seq", "start", "newlines_before", "data") \
        .mapInArrow(_split_batches,
                    "source_path string, line_index long, write_seq long, piece_start long, "
                    "piece binary, terminated boolean, whole boolean")


def _line_text(line_bytes: Column, has_cr: Column) -> Column:
    body = F.when(has_cr, F.expr("substring(line_bytes, 1, octet_length(line_bytes) - 1)")) \
        .otherwise(line_bytes)
    return trim_control(utf8_text(body))


def describe_lines(lines: DataFrame) -> DataFrame:
    """Add ``byte_end``, ``has_cr``, ``raw_line`` and ``is_blank`` to raw lines."""
    has_cr = F.expr(
        "terminated AND octet_length(line_bytes) > 0 AND substring(line_bytes, -1, 1) = X'0D'"
    )
    return (
        lines.withColumn("byte_end", F.col("byte_start") + F.octet_length("line_bytes"))
        .withColumn("has_cr", has_cr)
        .withColumn("raw_line", _line_text(F.col("line_bytes"), F.col("has_cr")))
        .withColumn("is_blank", F.col("raw_line") == "")
    )


def physical_lines(appends: DataFrame) -> DataFrame:
    """Every physical line of every file's kept content.

    Columns: ``source_path, line_index, byte_start, byte_end, terminated,
    line_bytes, has_cr, raw_line, is_blank``. The bytes after the last newline, if
    any, are one line with ``terminated`` false.
    """
    pieces = line_pieces(kept_appends(appends))
    whole = pieces.filter("whole").select(
        "source_path", "line_index", F.col("piece_start").alias("byte_start"),
        F.col("piece").alias("line_bytes"), F.col("terminated"),
    )
    edges = (
        pieces.filter(~F.col("whole"))
        .groupBy("source_path", "line_index")
        .agg(
            F.min("piece_start").alias("byte_start"),
            F.sort_array(F.collect_list(F.struct("write_seq", "piece"))).alias("_parts"),
            F.max(F.col("terminated").cast("int")).alias("_terminated"),
        )
        .select(
            "source_path", "line_index", "byte_start",
            F.aggregate("_parts", F.lit(b"").cast("binary"),
                        lambda acc, p: F.concat(acc, p["piece"])).alias("line_bytes"),
            (F.col("_terminated") == 1).alias("terminated"),
        )
    )
    return describe_lines(whole.unionByName(edges))


def number_file_lines(lines: DataFrame, base: Column | None = None) -> DataFrame:
    """Dense ``line_no`` per file over terminated non-blank lines, in file order."""
    kept = lines.filter(F.col("terminated") & ~F.col("is_blank"))
    return dense_numbers(
        kept,
        keys=["source_path"],
        order=["line_index"],
        blocks=[F.floor(F.col("line_index") / LINE_BLOCK)],
        base=base,
    )


def lines_from_offset(lines: DataFrame, start: Column) -> DataFrame:
    """Lines of the content from byte ``start`` on; a cut line keeps its rest.

    ``start`` is a per-row column (the file's resume offset). Lines ending before
    it are dropped; the line it falls inside becomes the piece from ``start``.
    """
    cut = (F.col("byte_start") < start) & (start <= F.col("byte_end"))
    kept = lines.filter((F.col("byte_start") >= start) | cut)
    rest = F.when(cut, F.expr("substring(line_bytes, cast(_cut_at as int))")).otherwise(F.col("line_bytes"))
    return describe_lines(
        kept.withColumn("_cut_at", start - F.col("byte_start") + 1)
        .withColumn("line_bytes", rest)
        .withColumn("byte_start", F.greatest(F.col("byte_start"), start))
        .drop("_cut_at", "byte_end", "has_cr", "raw_line", "is_blank")
    )
