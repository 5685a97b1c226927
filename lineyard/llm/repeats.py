"""Remove passages that repeat across documents, found by suffix sorting.

A byte goes if a string of ``WINDOW`` bytes that covers it also starts earlier: in a
document with a smaller id, or further up in the same one. The corpus never meets in
one place:

1. Every window is filed under an anchor, the 20 bytes in it whose hash is smallest, so
   that equal windows have equal anchors. Neighbouring windows mostly share theirs and
   form one stretch of text.
2. Of equal stretches within a batch only the first goes on; the others repeat it.
3. Stretches whose anchor occurs in no other stretch can't repeat. The rest is dealt out
   by anchor, and each shard is suffix-sorted with disk-backed queues; equal windows
   are then neighbours, and all but the first in document order are repeats.
4. An anchor can have more different stretches than a shard holds: a common phrase with
   changing text around it. Their windows are dealt out one by one, by digest.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineyard.llm.hashing import Slices, mixed
from lineyard.llm.induced_sort import suffix_order
from lineyard.llm.tables import Batches, in_slices, read, stored, texts_of, with_text

WINDOW = 100
ANCHOR = 20
# Bytes of text that are suffix-sorted together, and the most that one anchor may add to them.
SHARD_BYTES = 3_000_000
NO_ID = (1 << 63) - 1

KEY = ["_order", "_text_hash"]


def keyed(docs: DataFrame) -> DataFrame:
    """The documents with their place in the corpus: by id, rows without one last."""
    return docs.withColumns({
        "_order": F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)),
        "_text_hash": F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit("")))})


def stretches(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The windows of a text grouped by anchor: anchor hash, first and last start, hash of the stretch."""
    hashes = Slices(text)
    grams = mixed(hashes.of_length(ANCHOR))
    span = WINDOW - ANCHOR + 1
    # The smallest hash decides, the place only between equal ones (and up to 16 MB apart).
    low = np.uint64((1 << 24) - 1)
    keys = (grams & ~low) | (np.arange(len(grams), dtype=np.uint64) & low)
    padded = np.full(-(-len(keys) // span) * span, ~np.uint64(0))
    padded[:len(keys)] = keys
    parts = padded.reshape(-1, span)
    ahead = np.minimum.accumulate(parts, axis=1).ravel()
    behind = np.minimum.accumulate(parts[:, ::-1], axis=1)[:, ::-1].ravel()
    windows = len(text) - WINDOW + 1
    smallest = np.minimum(behind[:windows], ahead[span - 1:span - 1 + windows])
    first = np.concatenate([[0], np.flatnonzero(np.diff(smallest)) + 1])
    last = np.append(first[1:] - 1, windows - 1)
    start = np.arange(windows)[first]
    place = start + ((smallest[first] - start.astype(np.uint64)) & low).astype(np.int64)
    return grams[place], first, last, hashes(first, last + WINDOW) ^ (last - first).astype(np.uint64)


def runs(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of spans sorted by start: touching and overlapping ones become one."""
    reach = np.maximum.accumulate(end) if len(end) else end
    new = np.flatnonzero(start[1:] > reach[:-1]) + 1
    return start[np.concatenate([[0], new])] if len(start) else start, reach[np.append(new - 1, len(end) - 1)] if len(end) else end


def _anchored(batches: Batches) -> Batches:
    """Stretches with their anchors, and, without an anchor, the spans that repeat another in the batch."""
    for batch in in_slices(batches, most=16_000_000):
        texts = texts_of(batch)
        found = [(n, stretches(np.frombuffer(t, np.uint8))) for n, t in enumerate(texts) if len(t) >= WINDOW]
        if not found:
            continue
        doc = np.repeat([n for n, _ in found], [len(f[0]) for _, f in found])
        anchor, first, last, whole = (np.concatenate([f[i] for _, f in found]) for i in range(4))
        order, text_hash = (batch.column(c).to_numpy()[doc] for c in KEY)
        by = np.lexsort((first, text_hash, order, whole))
        same = np.append(False, whole[by][1:] == whole[by][:-1])
        original = by[np.maximum.accumulate(np.where(same, 0, np.arange(len(by))))]
        again, original = by[same], original[same]
        # Equal hashes are taken for equal stretches only if the bytes agree.
        equal = np.fromiter((texts[d][a:b + WINDOW] == texts[e][c:f + WINDOW] for d, a, b, e, c, f in zip(
            *(x.tolist() for x in (doc[again], first[again], last[again], doc[original], first[original], last[original])))),
            bool, len(again))
        itself = (order[again] == order[original]) & (text_hash[again] == text_hash[original]) & (first[again] == first[original])
        again = np.sort(again[equal & ~itself])  # a repeated row doesn't repeat itself
        goes_on = np.ones(len(doc), bool)
        goes_on[again] = False
        # Spans of one document in a row are joined; those of the next start beyond them.
        far = doc[again] * (1 << 40)
        start, end = runs(far + first[again], far + last[again] + WINDOW)
        owner = start >> 40
        columns = {
            "anchor": pa.array(np.append(anchor.view(np.int64)[goes_on], np.zeros(len(start), np.int64)),
                               mask=np.append(np.zeros(goes_on.sum(), bool), np.ones(len(start), bool))),
            "start": np.append(first[goes_on], start - (owner << 40)),
            "end": np.append(last[goes_on] + WINDOW, end - (owner << 40))}
        rows = np.append(doc[goes_on], owner)
        yield pa.RecordBatch.from_pydict({**{c: batch.column(c).take(pa.array(rows)) for c in KEY}, **columns})


def _shared(batches: Batches) -> Batches:
    """Of stretches in anchor order those whose anchor also stands elsewhere, and all rows without one.

    Copies of a whole text have the same anchors in the same places; those alone don't
    count. ``common`` says that an anchor has more text than a shard may hold. The rows of
    an anchor are held back until that is known, so never more than a shard's.
    """
    held, known = None, None
    for batch in chain(batches, [None]):
        at_end = batch is None
        if not at_end:
            repeats = batch.column("anchor").is_null()
            settled = batch.filter(repeats)
            yield settled.append_column("common", pa.array(np.zeros(settled.num_rows, bool)))
            batch = batch.filter(pc.invert(repeats))
        if held is not None:
            batch = held if at_end else pa.concat_batches([held, batch])
        if batch is None or not batch.num_rows:
            continue
        anchor, text_hash, start, end = (batch.column(c).to_numpy() for c in ("anchor", "_text_hash", "start", "end"))
        group = np.concatenate([[0], np.flatnonzero(np.diff(anchor)) + 1])
        rows = np.diff(np.append(group, len(anchor)))
        first = np.repeat(group, rows)
        common = np.add.reduceat(end - start, group) > SHARD_BYTES
        common[0] |= anchor[0] == known
        shared = common | np.logical_or.reduceat((text_hash != text_hash[first]) | (start != start[first]), group)
        known = anchor[-1] if common[-1] else None
        done = len(anchor) if at_end or common[-1] else int(group[-1])
        goes_on = np.repeat(shared, rows)[:done]
        yield batch.slice(0, done).filter(pa.array(goes_on)).append_column(
            "common", pa.array(np.repeat(common, rows)[:done][goes_on]))
        held = batch.slice(done) if done < len(anchor) else None


def _single_windows(places: list[tuple[int, int, int, int]], texts: list[bytes]) -> Iterator[tuple]:
    """Each window once, as (row, digest's first bytes, start, end, digest), and without a digest the spans that repeat one.

    ``places`` are (order, text hash, start, row) of windows.
    """
    first, again = {}, []
    for *place, row in sorted(places):
        start = place[2]
        digest = hashlib.blake2b(texts[row][start:start + WINDOW], digest_size=16).digest()
        if digest not in first:
            first[digest] = place
            yield row, int.from_bytes(digest[:8], "little", signed=True), start, start + WINDOW, digest
        elif first[digest] != place:  # a repeated row doesn't repeat itself
            again.append(row * (1 << 40) + start)
    again = np.array(sorted(again), np.int64)
    for start, end in zip(*(x.tolist() for x in runs(again, again + WINDOW))):
        row = start >> 40
        yield row, None, start - (row << 40), end - (row << 40), None


def _cut_out(batches: Batches) -> Batches:
    """The bytes of each document's stretches; of those with a common anchor the digests of their windows."""
    for batch in in_slices(batches):
        texts, rows, places = texts_of(batch), [], []
        keys = list(zip(*(batch.column(c).to_pylist() for c in KEY)))
        for i, (t, wanted) in enumerate(zip(texts, batch.column("_stretches").to_pylist())):
            for s in wanted:
                if s["common"]:
                    places += [(*keys[i], at, i) for at in range(s["start"], s["end"] - WINDOW + 1)]
                else:
                    rows.append((i, s["anchor"], s["start"], s["end"], t[s["start"]:s["end"]]))
        rows += _single_windows(places, texts)
        doc, anchor, start, end, data = zip(*rows) if rows else ((),) * 5
        yield pa.RecordBatch.from_pydict({
            **{c: batch.column(c).take(pa.array(doc, pa.int64())) for c in KEY}, "anchor": pa.array(anchor, pa.int64()),
            "start": pa.array(start, pa.int64()), "end": pa.array(end, pa.int64()), "data": pa.array(data, pa.binary())})


def repeats_in(rows: list[tuple[int, int, int, bytes, int]]) -> list[tuple[int, int, int, int]]:
    """Of different stretches (order, text hash, start, bytes, anchor): the spans that repeat an earlier window.

    A stretch that is the only one with its anchor is left out: two equal windows never
    share one occurrence of it. So are digests, which stand for one window each.
    """
    per_anchor = Counter(row[4] for row in rows)
    rows = sorted(row for row in rows if per_anchor[row[4]] > 1 and len(row[3]) >= WINDOW)
    return _windows_again(rows) if rows else []


def _windows_again(rows: list[tuple[int, int, int, bytes, int]]) -> list[tuple[int, int, int, int]]:
    """Suffix-sort stretches that are all different and come in corpus order."""
    sizes = np.fromiter((len(r[3]) for r in rows), np.int64, len(rows))
    data = np.frombuffer(b"\0".join(r[3] for r in rows) + b"\0" * 8, np.uint8)
    base = np.cumsum(sizes + 1) - sizes - 1
    letters = data[:-7].astype(np.int16) + 2
    letters[base + sizes] = 1
    letters = np.append(letters, 0).astype(np.int16)
    holds = np.zeros(len(letters), bool)  # where a whole window starts
    windows = sizes - WINDOW + 1
    holds[np.repeat(base - np.cumsum(windows) + windows, windows) + np.arange(windows.sum())] = True
    order = suffix_order(letters, WINDOW)
    order = order[holds[order]].astype(np.int64)
    words = np.ndarray(len(data) - 7, np.uint64, data, strides=(1,))
    same = np.arange(1, len(order))  # neighbours in order whose windows agree so far
    for at in [*range(0, WINDOW - 8, 8), WINDOW - 8]:
        same = same[words[order[same] + at] == words[order[same - 1] + at]]
    starts_group = np.ones(len(order), bool)
    starts_group[same] = False
    group = np.flatnonzero(starts_group)
    first = np.repeat(np.minimum.reduceat(order, group), np.diff(np.append(group, len(order))))
    again = np.sort(order[order != first])
    owner = np.searchsorted(base, again, "right") - 1
    far = owner * (1 << 40) - base[owner]
    start, end = runs(far + again, far + again + WINDOW)
    return [(*rows[r][:2], rows[r][2] + a - (r << 40), rows[r][2] + b - (r << 40))
            for r, a, b in zip((start >> 40).tolist(), start.tolist(), end.tolist())]


def _sorted_repeats(batches: Batches) -> Batches:
    """The spans that repeat an earlier window, given stretches in anchor and corpus order.

    Equal stretches, and windows of equal digest, repeat the first of them as a whole.
    The different ones are sorted, as many together as a shard may hold.
    """
    def spans(found: list[tuple[int, int, int, int]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({
            name: pa.array(values, pa.int64()) for name, values in zip((*KEY, "start", "end"), list(zip(*found)) or [()] * 4)})

    rows, size, current, first = [], 0, None, {}
    for batch in batches:
        again = []
        for anchor, *place, end, data in zip(*(batch.column(c).to_pylist() for c in ("anchor", *KEY, "start", "end", "data"))):
            if anchor is None:
                again.append((*place, end))
                continue
            if anchor != current:
                if size >= SHARD_BYTES:
                    yield spans(repeats_in(rows))
                    rows, size = [], 0
                current, first = anchor, {}
            if data not in first:
                first[data] = place
                rows.append((*place, data, anchor))
                size += max(len(data), WINDOW)
            elif first[data] != place:
                again.append((*place, end))
        yield spans(again)
    yield spans(repeats_in(rows))


def with_repeats(docs: DataFrame) -> DataFrame:
    """The documents, all rows and columns, with ``_repeats``: the spans to remove, null if none.

    Null texts count as empty. Rows equal in id and text are one document and get the
    same spans; rows without an id come after all others. Spans may overlap.
    """
    marked = keyed(docs)
    texts = marked.select(*KEY, F.col("text").cast("string"))
    key = "_order long, _text_hash long"
    row = f"{key}, anchor long, start long, end long"
    # The first step leaves at most one of equal stretches per batch.
    dealt = texts.mapInArrow(_anchored, row).repartition(F.coalesce("anchor", F.xxhash64(*KEY)))
    found = stored(dealt.sortWithinPartitions("anchor").mapInArrow(_shared, f"{row}, common boolean"), "stretches")
    # Copies of a whole text have all their windows in the first one.
    copies = texts.filter(F.octet_length("text") >= WINDOW).select(*KEY, F.octet_length("text").cast("long").alias("end"))
    first_copy = copies.groupBy("_text_hash", "end").agg(F.min("_order").alias("first"), F.count("*").alias("n"))
    copies = copies.join(first_copy.filter("n > 1"), ["_text_hash", "end"]).filter("_order > first").select(
        *KEY, F.lit(0).cast("long").alias("start"), "end").distinct()
    copies = stored(copies, "copies")
    wanted = found.filter("anchor is not null").groupBy(*KEY).agg(
        F.collect_list(F.struct("anchor", "start", "end", "common")).alias("_stretches")).join(copies, KEY, "left_anti")
    cut = texts.join(wanted.hint("shuffle_hash"), KEY).mapInArrow(
        _cut_out, f"{row}, data binary")
    spans = cut.repartition(F.coalesce("anchor", F.xxhash64(*KEY))).sortWithinPartitions("anchor", *KEY, "start").mapInArrow(
        _sorted_repeats, f"{key}, start long, end long")
    spans = spans.union(found.filter("anchor is null").select(*KEY, "start", "end")).union(copies)
    spans = spans.groupBy(*KEY).agg(F.collect_list(F.struct("start", "end")).alias("_repeats"))
    return marked.join(spans.hint("shuffle_hash"), KEY, "left")


def kept(text: bytes, spans: list[dict] | None) -> tuple[bytes, int]:
    """What is left of a text, and how many runs of bytes went."""
    if not spans:
        return text, 0
    start, end = runs(*np.array(sorted((s["start"], s["end"]) for s in spans), np.int64).T)
    edges = [0, *np.stack([start, end], axis=1).ravel().tolist(), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])), len(start)


def without_repeats(docs: DataFrame) -> DataFrame:
    """The documents, all rows and columns, without their repeated passages.

    A character that is cut in two by the edge of a passage goes with it. Null texts
    stay null; a document of which nothing is left has an empty text.
    """
    columns = docs.columns

    def run(batches: Batches) -> Batches:
        for batch in batches:
            spans = batch.column("_repeats").to_pylist()
            texts = [kept(t, s)[0].decode("utf-8", "ignore") if s else text for t, s, text in zip(
                texts_of(batch), spans, batch.column("text").to_pylist())]
            yield with_text(batch.select(columns), texts)

    return with_repeats(docs).mapInArrow(run, docs.schema)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and runs removed from every document, and a digest of what stays."""
    def run(batches: Batches) -> Batches:
        for batch in batches:
            texts = texts_of(batch)
            left = [kept(t, s) for t, s in zip(texts, batch.column("_repeats").to_pylist())]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"),
                "n_bytes": pa.array(map(len, texts), pa.int64()),
                "n_removed": pa.array([len(t) - len(k) for t, (k, _) in zip(texts, left)], pa.int64()),
                "n_spans": pa.array([n for _, n in left], pa.int64()),
                "kept_sha256": pa.array([hashlib.sha256(k).hexdigest() for k, _ in left], pa.string())})

    docs = read(spark, tables_dir, "documents").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return with_repeats(docs).mapInArrow(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
